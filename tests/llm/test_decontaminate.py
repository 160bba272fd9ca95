import random
import re

from pyspark.sql import functions as F

from starmart.llm.decontaminate import contamination, is_contaminated


def _words(text):
    lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _plain(text, items, window, changed):
    words, hit, found, near = _words(text), set(), set(), set()
    for item_id, item in items:
        item = _words(item)
        n = min(window, len(item))
        for start in range(len(item) - n + 1 if item else 0):
            for at in range(len(words) - n + 1):
                if words[at : at + n] == item[start : start + n]:
                    hit |= set(range(at, at + n))
                    found.add(str(item_id))
            for at in range(-n, len(words)) if n == window else []:
                there = [words[at + i] if 0 <= at + i < len(words) else None for i in range(n)]
                if sum(a != b for a, b in zip(there, item[start : start + n], strict=True)) <= changed:
                    near.add(str(item_id))
    return len(words), len(hit), sorted(found), sorted(found | near)


def test_equals_a_plain_search(spark):
    rng = random.Random(6)
    pool = ["the", "É", "é", "of", "a1", "b", "rare"]
    items = [(i, " ".join(rng.choices(pool, k=rng.randrange(0, 12)))) for i in range(12)]
    items += [(20, None), (21, " ... "), (22, "Solo"), (3, items[3][1]), (3, "of of of the b")]
    docs = [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(pool, k=rng.randrange(60)))) for i in range(40)]
    docs += [(i + 50, f"x y, {items[i][1]}! z {items[i][1][4:]}") for i in range(12)]
    docs += [(100, None), (101, ""), (102, "solo"), (102, "solo"), (102, "SOLO and the b"), (None, "solo"), (103, "solo b " * 5_000)]
    rows = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, item int, words string")
    test = spark.createDataFrame(items, "item_id long, text string")
    for window, changed in ((4, 1), (2, 0)):
        got = contamination(rows, test, window, changed).collect()
        got = sorted(((r.doc_id or -1, r.n_words, r.n_hit, r["items"], r.near_items) for r in got), key=str)
        want = sorted(((d or -1, *_plain(t, items, window, changed)) for d, t in docs), key=str)
        assert got == want


def test_passages_with_every_tenth_word_changed_are_near(spark):
    item = [f"w{i}" for i in range(40)]
    edited = ["unseen" if i % 10 == 5 else w for i, w in enumerate(item)]
    docs = [(1, "a b " + " ".join(edited) + " c"), (2, " ".join(item[::-1])), (3, " ".join(item[:10]))]
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    found = contamination(rows, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id: (r.n_hit, r["items"], r.near_items) for r in found.collect()} == {1: (0, [], ["7"]), 2: (0, [], []), 3: (0, [], [])}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert contamination(docs.where("false"), items).collect() == []
    row = contamination(docs, items.where("false")).first()
    assert (row.n_words, row.n_hit, row["items"]) == (3, 0, [])


def test_contaminated_share(spark):
    rows = spark.createDataFrame([(0, 0), (0, 10), (5, 100), (4, 100)], "hit long, n long")
    got = rows.select(is_contaminated(F.col("hit"), F.col("n"))).collect()
    assert [r[0] for r in got] == [False, False, True, False]
