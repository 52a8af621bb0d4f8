from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from stay_analytics.llm import conversations as c

TURNS = "conv_id long, turn int, role string, text string"


def trie(turns, ids=()):
    """The same nodes from lists of members."""
    told = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            told[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    told = {conv: [t[1:] for t in sorted(told.get(conv, []))] for conv in {*told, *ids}}
    members, children = defaultdict(list), defaultdict(list)
    for conv, said in told.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def leaves(path):
        return sum(map(leaves, children[path])) or 1

    def saved(path):
        own = (len(members[path]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        return own + sum(map(saved, children[path]))

    out = set()
    for path, convs in members.items():
        ends = ",".join(str(x) for x in sorted(convs) if len(told[x]) == len(path))
        out.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                 len(children[path]), leaves(path), saved(path), hashlib.sha256(ends.encode()).hexdigest()))
    return out


# All chat turns below are made up for the tests.
def made_up_turns():
    rng = random.Random(4)
    turns = []
    for conv in range(300):
        for turn in range(rng.randint(1, 6)):
            turns.append((conv, turn, ["user", "assistant", None][turn % 3],
                          rng.choice(["yes", "no thank you", "", None, "tell me\nmore"])))
    return turns


def test_nodes_match_lists_of_members(spark):
    turns = made_up_turns()
    got = c.trie_report(spark.createDataFrame(turns, TURNS)).collect()
    assert {tuple(r) for r in got} == trie(turns)
    assert len(got) == len(trie(turns))


def test_many_equal_conversations(spark):
    turns = [(conv, turn, "user", f"hello {turn}") for conv in range(30_000) for turn in range(2)]
    assert {tuple(r) for r in c.trie_report(spark.createDataFrame(turns, TURNS)).collect()} == {
        (0, 0, None, 30_000, 1, 1, 4 * 29_999, hashlib.sha256(b"").hexdigest()),
        (0, 1, 0, 30_000, 1, 1, 4 * 29_999, hashlib.sha256(b"").hexdigest()),
        (0, 2, 0, 30_000, 0, 1, 2 * 29_999,
         hashlib.sha256(",".join(map(str, range(30_000))).encode()).hexdigest())}


def test_odd_rows(spark):
    turns = [(1, None, "user", "b"), (1, 0, None, "a"), (1, 0, None, "a"), (1, 0, "user", None),
             (2, None, "user", "b"), (None, 1, "user", "lost"), (-3, 5, "us", "er:b"),
             (4, 0, "user", "long " * 50_000)]
    df = spark.createDataFrame(turns, TURNS).selectExpr("*", "text path", "turn depth")
    ids = spark.createDataFrame([(1,), (9,), (None,)], "conv_id long")
    assert {tuple(r) for r in c.trie_report(df, ids).collect()} == trie(turns, {1, 9})
    assert c.trie_report(spark.createDataFrame([], TURNS)).count() == 0
    assert {tuple(r) for r in c.trie_report(spark.createDataFrame([], TURNS), ids).collect()} == trie(
        [], {1, 9})
