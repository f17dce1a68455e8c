"""The trie of conversation prefixes against a plain dictionary of prefixes, on conversations made up here."""

import hashlib
import random
from collections import defaultdict

import pytest

from meterwise.llm.conversation_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, part string, chunk string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]


def made_up_turns(seed, conversations, copies):
    """Invented chat turns: few different ones, so that beginnings repeat; conversation 7 has ``copies`` copies."""
    rng = random.Random(seed)
    talks = {c: [(rng.choice("ua"), rng.choice(["hé", "yes", "", None])) for _ in range(rng.randrange(1, 7))] for c in range(conversations)}
    talks |= {1000 + c: talks[7] for c in range(copies)}
    rows = [(c, t if t else None, role, text, "x", "y") for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    return rows


def plain_trie(rows, alone=()):
    talks = defaultdict(list, {c: [] for c in alone})
    for conv, turn, role, text, *_ in rows:
        talks[conv].append((turn or 0, role or "", text or ""))
    talks = {c: tuple(t[1:] for t in sorted(talk)) for c, talk in talks.items()}
    members = defaultdict(list)
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return {
        (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(own) if talks[c] == node).encode()).hexdigest())
        for node, own in members.items()
    }


@pytest.fixture
def many_parts(spark):
    """Keep partitions small and apart, so that nodes reach over many borders."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.execution.arrow.maxRecordsPerBatch": "9"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes_over_many_borders_equal_a_plain_trie(spark, many_parts, seed):
    rows = made_up_turns(seed, 150, 60)
    alone = [5, 2000, 2001]
    turns = spark.createDataFrame(rows, TURNS)
    trie = conversation_trie(turns, spark.createDataFrame([(c,) for c in alone], "conv_id long"))
    found = [tuple(r) for r in trie.select(*COLUMNS).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(rows, alone)


def test_odd_rows(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
    # A repeated row is a further turn; a row without a conversation is left out.
    rows = [(1, 0, "u", "a", "", ""), (1, 0, "u", "a", "", ""), (2, 0, "u", "a", "", "")]
    trie = conversation_trie(spark.createDataFrame([*rows, (None, 0, "u", "a", "", "")], TURNS))
    assert {tuple(r) for r in trie.select(*COLUMNS).collect()} == plain_trie(rows)
    long = [(3, t, "u", "word " * (t % 3), "", "") for t in range(3000)]
    trie = conversation_trie(spark.createDataFrame(long + rows, TURNS))
    assert {tuple(r) for r in trie.select(*COLUMNS).collect()} == plain_trie(long + rows)
