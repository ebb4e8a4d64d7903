"""Packing: as few sequences as an exhaustive search finds, and no token lost or moved."""

import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from tidepool.llm import packing
from tidepool.llm.byte_pairs import read_ranks


def fewest_by_search(items, limit):
    items, best = sorted(items, reverse=True), [len(items)]

    def place(i, bins):
        if len(bins) >= best[0]:
            return
        if i == len(items):
            best[0] = len(bins)
            return
        for size in {b for b in bins if b + items[i] <= limit}:
            j = bins.index(size)
            place(i + 1, [*bins[:j], size + items[i], *bins[j + 1:]])
        place(i + 1, [*bins, items[i]])

    place(0, [])
    return best[0]


def test_plans_are_as_small_as_possible():
    rng, better = random.Random(1), 0
    for trial in range(200):
        limit = rng.choice([10, 20, 50])
        low = 1 if trial % 2 else limit // 5
        counts = Counter(rng.randint(low, limit // (1 + trial % 3)) for _ in range(rng.randint(0, 11)))
        plan = packing.plan(counts, limit)
        held = Counter()
        for lengths, number in plan:
            assert sum(lengths) <= limit
            for length in lengths:
                held[length] += number
        assert held == counts
        size, least = sum(n for _, n in plan), fewest_by_search(list(counts.elements()), limit)
        assert packing.fewest(counts, limit) <= least == size
        better += size < sum(n for _, n in packing.best_fit(counts, limit))
    assert better  # the search improves on best fit


def test_packed_sequences_hold_every_token_once(spark):
    folder = os.environ["TOKENIZER_DIR"]
    ranks = read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    rng, limit = random.Random(2), 64
    texts = ["", None, "x", "Ünï ☃ \x00\n\n", "a" * 5000] + [" ".join(rng.choice(["the", "Sea", "it's", "42", "größer"]) for _ in range(rng.randint(1, 150)))
                                                          for _ in range(120)]
    texts += ["the same text"] * 30
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, salt string")
    packed = packing.pack(packing.pieces(docs, ranks, limit, keep_ids=True), limit)
    rows = packed.collect()

    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for doc, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert all(r.length == limit for r in own[1:]) and (len(ids) > limit or len(own) == 1)
        assert [i for r in own for i in r.ids] == ids
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)

    by_sequence = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == len(by_sequence.setdefault(r.sequence_id, []))
        by_sequence[r.sequence_id] += r.ids
    assert max(map(len, by_sequence.values())) <= limit
    assert len(by_sequence) == packing.fewest(Counter(r.length for r in rows), limit)
    assert {r.sequence_id: r.ids for r in packing.sequences(packed).collect()} == by_sequence


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.pieces(docs, {b"a": 0}, 8), 8).count() == 0
