"""Credentials in texts, found through a trigram index.

A rule is a regular expression.  Text that matches ``token *[:=] *...`` must hold the
trigrams ``tok`` and ``ken``; ``trigram_query`` derives such conditions from a rule as
an OR of ANDs.  The index lists the texts that hold each trigram (``postings``), the
lists are intersected per text, and only the texts left are searched with the rule.
A rule such as a run of hexadecimal digits has no such trigram and scans every text.

Null texts count as empty.  Rows that repeat both id and text share their
entries in the index and are all returned.
"""

from __future__ import annotations

from re import _constants as kind
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.llm.documents import read_documents
from stay_analytics.llm.spans import labelled, with_spans, written

BASE_RULES = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
# Formats that issuers publish for their keys.
ISSUER_RULES = {
    "private_key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----",
    "github": r"(?<![A-Za-z0-9])ghp_[A-Za-z0-9]{36,}",
    "slack": r"xox[abprs]-[A-Za-z0-9-]{10,}",
    "google": r"(?<![A-Za-z0-9_-])AIza[A-Za-z0-9_-]{35}",
    "jwt": r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+",
}
RULES = BASE_RULES | ISSUER_RULES
MIN_ASSIGNED = 12
_GAP = "\0"  # anything may stand here
_MAX_ALTERNATIVES = 64


def _literals(tree) -> set[str]:
    """What a match must contain, one string for each way to match."""
    ways = {""}
    for op, arg in tree:
        if op is kind.LITERAL:
            part = {chr(arg).lower()}
        elif op is kind.IN and len(arg) < 3 and all(k is kind.LITERAL for k, _ in arg):
            part = {chr(c).lower() for _, c in arg}
        elif op is kind.SUBPATTERN:
            part = _literals(arg[3])
        elif op is kind.BRANCH:
            part = set().union(*map(_literals, arg[1]))
        elif op is kind.MAX_REPEAT and arg[0] > 0:
            part = {x + _GAP for x in _literals(arg[2])}
        elif op is kind.MAX_REPEAT and arg[1] == 1:
            part = {""} | _literals(arg[2])
        elif op in (kind.AT, kind.ASSERT, kind.ASSERT_NOT):
            part = {""}
        else:
            part = {_GAP}
        if len(ways) * len(part) > _MAX_ALTERNATIVES:
            part = {_GAP}
        ways = {a + b for a in ways for b in part}
    return ways


def trigram_query(pattern: str) -> list[list[str]] | None:
    """Sets of trigrams of which a match holds one set in full; None if it need not hold any.

    The first and last trigram of each literal are enough to narrow the texts down.
    """
    query = set()
    for way in _literals(parser.parse(pattern)):
        runs = [r for r in way.split(_GAP) if len(r) > 2]
        if not runs:
            return None
        query.add(tuple(sorted({t for r in runs for t in (r[:3], r[-3:])})))
    return [list(x) for x in sorted(query)]


def _document() -> Column:
    """Names a text by its id as well, so that copies of one text are spread over the tasks."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, document) for each text that holds the trigram, ignoring case."""
    lowered = docs.select(_document().alias("document"),
                          F.lower(F.coalesce("text", F.lit(""))).alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t))
                                     for t in trigrams]))
    return lowered.select("document", F.explode(held).alias("trigram"))


def _candidates(index: DataFrame, queries: dict[str, list[list[str]]]) -> DataFrame:
    """(document, rules): the rules whose trigrams a text holds."""
    held = index.groupBy("document").agg(F.collect_set("trigram").alias("held"))
    every = lambda need: F.size(F.array_intersect("held", F.array(*map(F.lit, need)))) == len(need)
    rules = [F.when(_any([every(need) for need in query]), F.lit(rule))
             for rule, query in queries.items()]
    return held.select("document", F.array_compact(F.array(*rules)).alias("rules")).where(
        F.size("rules") > 0)


def _any(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and, for each rule, the spans it finds in the document's text."""
    queries = {rule: trigram_query(p) for rule, p in RULES.items()}
    indexed = {rule: q for rule, q in queries.items() if q}
    index = postings(docs, sorted({t for q in indexed.values() for need in q for t in need}))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        _document().alias("document"))
    texts = texts.join(_candidates(index, indexed), "document", "left")
    wanted = {rule: F.array_contains("rules", rule) for rule in indexed}
    found = with_spans(texts, "text", RULES, wanted)
    value = lambda s: F.regexp_extract(s["found"], RULES["assign"], 1)
    long_enough = F.filter("assign", lambda s: F.char_length(value(s)) >= MIN_ASSIGNED)
    return found.withColumn("assign", long_enough).select("doc_id", *RULES)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the base rules and all spans, per document."""
    found = find_secrets(read_documents(spark, data_dir))
    spans = found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in BASE_RULES],
                         F.array_sort(labelled({k: F.col(k) for k in RULES})).alias("all"))
    base = F.filter("all", lambda x: x["rank"] < len(BASE_RULES))
    return spans.select("doc_id", *[f"n_{k}" for k in BASE_RULES],
                        F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("all")).alias("spans"))
