"""Personal data in texts: format rules, and a boosted model for what they miss.

Email addresses, IP addresses, payment cards and international phone numbers have
rules of their own.  Other runs of digits are proposed generously, and gradient-boosted
trees decide on them from their format and the words around them.  The trees learn from
the corpus itself: a run that one of the rules covers is a positive example, and features
that would give the rule away are left out.  The threshold is the lowest score at which
nearly all held-out runs above it are positive.

The trees are turned into SQL conditions, so scoring happens where the text is read.
Null texts count as empty; repeated rows are all returned.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.llm.documents import read_documents
from stay_analytics.llm.spans import labelled, with_spans, written
from stay_analytics.session import checkpoint_root

# Possessive repeats: a long run of letters or digits is read once, not once per start.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+",
}
KINDS = ["email", "ip", "card", "phone"]
CONTEXT = 24  # characters before a run that the model looks at
WORDS = "(?i)phone|tel|call|fax|mobile|card|account|iban|ssn|passport"
FEATURES = ["digits", "separators", "brackets", "dots", "hyphens", "named", "after_letter"]
MIN_PRECISION = 0.98


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right; every second digit from the right counts double."""
    n = F.char_length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, i, F.lit(1)).cast("int")
        double = (n - i) % 2 == 1
        return total + F.when(double & (digit > 4), 2 * digit - 9).when(
            double, 2 * digit).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    found = span["found"]
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    digits = F.char_length(_digits(found))
    if kind == "card":
        return F.when(digits.between(16, 19), _luhn(_digits(found))).otherwise(False)
    return digits.between(8, 15) if kind == "phone" else F.lit(True)


def _features(text: Column, span: Column, taken: Column) -> Column:
    """Format and context of one run of digits, and whether a rule covers it."""
    found, size = span["found"], F.char_length(span["found"])
    before = F.substr(text, F.greatest(span["start"] + 1 - CONTEXT, F.lit(1)).cast("int"),
                      F.least(span["start"], F.lit(CONTEXT)).cast("int"))
    count = lambda chars: (size - F.char_length(F.regexp_replace(found, chars, ""))).cast("double")
    flag = lambda c: c.cast("double")
    return F.struct(
        span["start"].alias("start"), span["end"].alias("end"), found.alias("found"),
        count("[0-9]").alias("digits"), count("[^0-9]").alias("separators"),
        count("[()]").alias("brackets"), count("[.]").alias("dots"), count("-").alias("hyphens"),
        flag(before.rlike(WORDS)).alias("named"),
        flag(before.rlike("[A-Za-z_=/]$")).alias("after_letter"),
        F.exists(taken, lambda t: (t["start"] < span["end"]) & (span["start"] < t["end"]))
        .alias("taken"))


def rule_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, the spans of each rule, and all ``candidates`` with their features."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = with_spans(texts, "text", PATTERNS, {"email": F.contains("text", F.lit("@")),
                                                 "phone": F.contains("text", F.lit("+"))})

    def valid(kind: str) -> Column:
        return F.filter(kind, lambda s: _valid(kind, s))

    found = found.withColumns({k: valid(k) for k in KINDS})
    found = found.withColumn("taken", F.concat(*KINDS))
    candidates = F.transform("number", lambda s: _features(F.col("text"), s, F.col("taken")))
    return found.select("doc_id", *KINDS, candidates.alias("candidates"))


def _tree(lines: list[str]) -> str:
    """One printed regression tree as a SQL expression; consumes its lines."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return line.split(":")[1].strip() + "D"
    feature, bound = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    yes = _tree(lines)
    lines.pop(0)
    return f"IF(x.{FEATURES[int(feature)]} <= {bound}D, {yes}, {_tree(lines)})"


def _score(model: GBTClassificationModel) -> str:
    """The boosted sum of all trees for a candidate ``x``; above 0 leans to personal data."""
    return " + ".join(f"{weight}D * {_tree(tree.toDebugString.strip().splitlines()[1:])}"
                      for tree, weight in zip(model.trees, model.treeWeights, strict=True))


def fit(candidates: DataFrame) -> tuple[str, float] | None:
    """(score, threshold) from all candidates; None if the corpus has no example to learn from.

    Runs with the same features and label are one row, weighted by their number.
    """
    runs = candidates.select("doc_id", F.explode("candidates").alias("x")).select(
        (F.pmod(F.xxhash64("doc_id", "x.start", "x.found"), F.lit(3)) == 0).alias("held_out"), "x.*")
    runs = (runs.groupBy("held_out", F.col("taken").cast("double").alias("label"), *FEATURES)
            .agg(F.count("*").cast("double").alias("n"))
            .withColumn("features", array_to_vector(F.array(*FEATURES))).checkpoint())
    train = runs.where("NOT held_out")
    if train.select("label").distinct().count() < 2:
        return None
    score = _score(GBTClassifier(maxDepth=3, maxIter=8, seed=1, weightCol="n").fit(train))
    scored = runs.where("held_out").select("label", "n", F.struct(*FEATURES).alias("x")).select(
        "label", "n", F.expr(score).alias("score"))
    by_score = scored.groupBy("score").agg(
        F.sum(F.col("label") * F.col("n")).alias("good"), F.sum("n").alias("n"))
    good = n = 0
    threshold = float("inf")
    for r in sorted(by_score.collect(), key=lambda r: -r["score"]):
        good, n = good + r["good"], n + r["n"]
        if good >= MIN_PRECISION * n:
            threshold = r["score"]
    return score, threshold


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the spans of each kind; ``number`` holds what the model adds."""
    checkpoint_root(docs.sparkSession)
    found = rule_spans(docs).checkpoint()
    model = fit(found)
    chosen = F.lit(False)
    if model and model[1] < float("inf"):
        chosen = F.expr(f"transform(candidates, x -> NOT x.taken AND {model[0]} >= {model[1]}D)")
        chosen = F.transform(F.filter(F.arrays_zip("candidates", chosen.alias("chosen")),
                                      lambda z: z["chosen"]), lambda z: z["candidates"])
    else:
        chosen = F.filter("candidates", lambda x: F.lit(False))
    return found.select("doc_id", *KINDS, chosen.alias("number"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the format rules and all spans, per document."""
    found = find_personal_data(read_documents(spark, data_dir))
    by_kind = lambda kinds: written(F.concat(*[
        F.array_sort(labelled({k: F.col(k)})) for k in kinds]))
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(by_kind(KINDS), 256).alias("base_sha256"),
                        by_kind([*KINDS, "number"]).alias("spans"))
