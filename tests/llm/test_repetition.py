import random

import numpy as np

from starmart.llm.repetition import RepetitionRules, longest_repeats, repetition_verdict


def _plain(words):
    n = len(words)
    out = []
    for i in range(n):
        best = 0
        for j in range(n):
            k = 0
            while i != j and max(i, j) + k < n and words[i + k] == words[j + k]:
                k += 1
            best = max(best, k)
        out.append(best)
    return out


def test_longest_repeats_equal_a_plain_search():
    rng = random.Random(3)
    for size in [0, 1, 2, 3, *range(5, 60, 5)]:
        for letters in (1, 2, 5):
            words = [rng.randrange(letters) for _ in range(size)]
            assert longest_repeats(np.array(words, dtype=np.int64)).tolist() == _plain(words)


def test_figures_equal_a_plain_count():
    rng = random.Random(4)
    texts = ["", "  \n ", "one", "a b c a b c\na b c a b c\n\n\n", "#a b|c é\x85x　y"]
    texts += [" ".join(rng.choices(["a", "b", "c\nd", "A", "*"], k=rng.randrange(200))) for _ in range(40)]
    for text, row in zip(texts, RepetitionRules().judge(texts), strict=True):
        words = text.encode().split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        dup = sum(line in lines[:i] for i, line in enumerate(lines))
        symbols = sum(c in "#*$%&|<>" for c in text)
        assert row[:5] == (len(words), sum(len(w.decode()) for w in words), symbols, dup, len(hit))
        assert row[7] == (len(words) < 50 or 100 * len(hit) > 50 * len(words))


def test_verdict_needs_no_help_from_short_windows():
    rng = random.Random(5)
    fresh = [f"w{rng.randrange(10**9)}" for _ in range(700)]
    assert RepetitionRules().judge([" ".join(fresh)])[0][-1]
    once_more = fresh + fresh[:100]
    covered = fresh + fresh[:150]
    rows = RepetitionRules().judge([" ".join(once_more), " ".join(covered)])
    assert [(r[5], r[6], r[7], r[8]) for r in rows] == [(200, 100, False, True), (300, 150, False, False)]


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "x " * 200_000), (3, "x " * 200_000)]
    data = spark.createDataFrame(rows, "doc_id long, text string")
    out = data.select("doc_id", repetition_verdict("text").alias("r")).select("doc_id", "r.*")
    got = sorted((r.doc_id, r.n_words, r.longest_repeat, r.base_failed, r.kept) for r in out.collect())
    assert got == [(1, 0, 0, True, False), (2, 0, 0, True, False)] + [(3, 200_000, 199_999, True, False)] * 2
    assert out.where("false").collect() == []
