"""The conversation trie on small made-up chats, for every band height."""

import hashlib

import pytest

from tidepool.llm.conversation_trie import prefix_trie


def digest(*ids):
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


@pytest.mark.parametrize("height", [None, 1, 2, 3])
def test_nodes_and_totals(spark, height):
    # made-up chats: 1 and 2 share two turns, 3 is equal to 1, 4 has a null text, 5 has no turns
    chats = {1: ["hi", "yes", "so"], 2: ["hi", "yes", "no", "é"], 3: ["hi", "yes", "so"], 4: [None]}
    rows = [(c, i, "user", t, "x") for c, ts in chats.items() for i, t in enumerate(ts)] + [(None, 1, "user", "lost", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    every = spark.createDataFrame([(c,) for c in (1, 2, 3, 4, 5, 5)], "conv_id long")
    got = sorted(map(tuple, prefix_trie(turns, every, height).collect()))
    none = digest()
    assert got == sorted([
        (1, 0, None, 5, 2, 3, 2 * 2 + 3 * 2 + 2, digest(5)),
        (1, 1, 1, 3, 1, 2, 2 * 2 + 3 * 2 + 2, none),
        (1, 2, 1, 3, 2, 2, 3 * 2 + 2, none),
        (1, 3, 1, 2, 0, 1, 2, digest(1, 3)),
        (2, 3, 1, 1, 1, 1, 0, none),
        (2, 4, 2, 1, 0, 1, 0, digest(2)),
        (4, 1, 1, 1, 0, 1, 0, digest(4)),
    ])


def test_long_conversation_and_empty_table(spark):
    schema = "conv_id long, turn int, role string, text string"
    long = spark.createDataFrame([(c, i, "user", "a") for c in (7, 8) for i in range(150)], schema)
    nodes = prefix_trie(long)
    assert nodes.count() == 151
    assert sorted(r.saved_tokens for r in nodes.collect()) == [*range(1, 151), 150]
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0
