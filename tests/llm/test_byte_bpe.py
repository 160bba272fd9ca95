import os
import random

import pytest
from pyspark.sql import functions as F

from starmart.llm.byte_bpe import decoded, encode, encoded, encoding, safe_parts


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_parts_encode_like_the_whole_text(rank_file):
    rng = random.Random(1)
    pool = ["the", " ", "  ", "\n", "\n\n ", "\t", "'s", "é", "123", "!?", "\x1c", "\x85", "　", "日本", "<|endoftext|>", "🙂"]
    for _ in range(300):
        text = "".join(rng.choices(pool, k=rng.randrange(80)))
        assert "".join(safe_parts(text, 3)) == text
        whole = encoding(rank_file).encode_ordinary(text)
        assert encode(text, rank_file, part_chars=3).tolist() == whole
        assert encoding(rank_file).decode_bytes(whole) == text.encode()


def test_round_trip_of_odd_rows(spark, rank_file):
    texts = [None, "", "a", "a", "x" * 300_000, " " * 300_000, "word " * 100_000, "ß\0\n�"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = rows.withColumn("ids", encoded("text", rank_file)).withColumn("back", decoded("ids", rank_file))
    got = out.select("doc_id", F.size("ids").alias("n"), (F.col("back") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("same"))
    rows = got.collect()
    assert all(r.same for r in rows)
    assert {r.doc_id: r.n for r in rows if r.doc_id < 4} == {0: 0, 1: 0, 2: 1, 3: 1}
    assert out.where("doc_id > 99").collect() == []


def test_long_white_space(rank_file):
    core, rng = encoding(rank_file), random.Random(2)
    blanks = " \t\n\r\x0b\x0c\x85\xa0\u2003\u3000"
    for _ in range(60):
        pool = [rng.choice(["a", "1", "!", "'s", "\x1c", "é"]), "".join(rng.choices(blanks, k=rng.randrange(10_000, 12_000))), " ", "\n"]
        text = "".join(rng.choices(pool, k=rng.randrange(1, 6)))
        assert encode(text, rank_file).tolist() == core.encode_ordinary(text)
    for text in (" " * 5_000_000, "a" + " " * 5_000_000 + "word", "x" * 3_000_000):
        assert core.decode_bytes(encode(text, rank_file).tolist()) == text.encode()
    assert encode("a" + " " * 5_000_000 + "word", rank_file)[-1] == core.encode_ordinary(" word")[0]
