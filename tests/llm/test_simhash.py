import random

import xxhash
from pyspark.sql import functions as F

from starmart.llm.components import components
from starmart.llm.simhash import near_duplicates, near_links, simhash, without_near_duplicates


def _connected(nodes, linked):
    """Smallest reachable node of each, by plain search."""
    least = {}
    for start in sorted(nodes):
        todo = [] if start in least else [start]
        while todo:
            node = todo.pop()
            if node not in least:
                least[node] = start
                todo += [other for other in nodes if linked(node, other)]
    return least


def test_fingerprint_bits_follow_the_majority():
    for text in ["A b c d e f a b c", "one", "one TWO", "é  x\ny z"]:
        words = "".join(c.lower() if c < "\x80" else c for c in text).split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert simhash(text, 3) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash(" \n", 3) == 0


def test_components_equal_a_plain_search(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    links += [(1000 + i, 1001 + i) for i in range(60)] + [(3000, 2000 + i) for i in range(50)]
    both = {*links, *((b, a) for a, b in links)}
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = _connected({x for link in links for x in link}, lambda a, b: (a, b) in both)
    assert {n: got.get(n, n) for n in want} == want


def test_near_links_connect_all_close_fingerprints(spark):
    rng = random.Random(7)
    for most in (1, 2, 3):
        values = {0}
        for _ in range(60):
            base = rng.choice([rng.getrandbits(63), *values])
            values.add(base ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(5))))
        data = spark.createDataFrame([(v,) for v in values], "fingerprint long")
        links = near_links(data, most)
        assert links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) > most).isEmpty()
        found = {r.node: r.component for r in components(links).collect()}
        want = _connected(values, lambda a, b, most=most: 0 < (a ^ b).bit_count() <= most)
        assert {v: found.get(v, v) for v in values} == want


def test_odd_rows_and_one_row_of_each_group(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [
        (5, long, "a"), (3, long + " ", "b"), (3, long + " ", "b"), (4, None, None), (7, "", None), (None, "x y z", "n"),
        (None, "x y z", "n"), (9, "other words here", "c"), (9, "same id but other text", "c"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    groups = near_duplicates(docs).collect()
    assert len(groups) == len(rows)
    assert {(r.doc_id, r.component_id) for r in groups} == {(5, 3), (3, 3), (4, 4), (7, 4), (None, None), (9, 9)}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, "x y z"), (3, long + " "), (4, ""), (9, "other words here"), (9, "same id but other text"),
    ]
    assert without_near_duplicates(docs.where("false")).collect() == []
