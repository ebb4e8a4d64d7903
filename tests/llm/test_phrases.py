"""Phrases against a count of every phrase in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tidepool.llm.phrases import HatTrie, collocations
from tidepool.llm.text_arrays import mix


def plain(rows, least, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, 6):
                counts.update((lang, *words[i:i + n]) for i in range(len(words) - n + 1))
    wanted = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    found = []
    for (lang, *p), a in wanted.items():
        if any(f >= a and q[0] == lang and len(q) > len(p) + 1 and any(list(q[i:i + len(p)]) == p for i in range(1, len(q) - len(p) + 1))
               for q, f in wanted.items()):
            continue
        cuts = [(counts[(lang, *p[:k])], counts[(lang, *p[k:])]) for k in range(1, len(p))]
        score, _, (left, right) = min((1000 * a * total[lang] // (x * y), k, (x, y)) for k, (x, y) in enumerate(cuts))
        found.append((lang, -score, -a, " ".join(p).encode(), left, right))
    ranked, seen = [], Counter()
    for lang, score, a, p, left, right in sorted(found):
        seen[lang] += 1
        if seen[lang] <= top:
            ranked.append((lang, seen[lang], p.decode(), -a, left, right, total[lang], -score))
    return ranked


@pytest.mark.parametrize("most", [1_000_000, 200])
def test_equals_plain_counts(spark, most):
    rng = random.Random(3)
    words = ["the", "The", "old", "red", "sea", "über", "ÜBER", "a", "x y", "New", "york", "city"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n"])
                                                    for _ in range(rng.randint(0, 60)))) for _ in range(150)]
    rows += [("en", "new york city is the old red sea")] * 9 + [("en", None), (None, ""), (None, None)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string")
    got = [tuple(r) for r in collocations(df, least=8, top=40, most=most).orderBy("lang", "rank").collect()]
    assert got == plain(rows, 8, 40)
    assert len(got) > 50


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_containers_burst_and_subtrees_leave_whole():
    rng = np.random.default_rng(1)
    trie, want, got, burst = HatTrie(2, burst=50, most=400), Counter(), Counter(), False
    words = mix(np.arange(40, dtype=np.uint64))

    def take(runs):
        for keys, counts, ids in runs:
            assert (np.diff(keys.astype(object)) > 0).all()
            for n, *phrase in zip(counts.tolist(), *ids.tolist(), strict=True):
                got[tuple(phrase)] += n

    for _ in range(30):
        ids = words[rng.integers(0, 40, (2, 100)) ** 2 // 40]
        want.update(zip(*ids.tolist(), strict=True))
        trie.add(mix(ids[0] * np.uint64(3) + ids[1]), np.ones(100, np.int64), ids)
        burst |= any(isinstance(node, list) for node in trie.root)
        take(trie.spill())
        assert trie.held() <= 500
    assert got and burst
    take(trie.spill(everything=True))
    assert trie.held() == 0 and got == want
