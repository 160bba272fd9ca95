"""The corpus pipeline on a small corpus with one planted case for each stage."""

import os
import random

import corpus_pipeline
from starmart.llm.byte_bpe import encoding

ENGLISH = "the of and river stone window garden letter summer walking quiet morning bread under history yellow".split()
GERMAN = "der die und straße fenster garten brief sommer gehen ruhig morgen brot unter geschichte gelb über".split()
SCHEMA = "doc_id long, source string, lang string, text string, n_chars long, text_hash int, key int, id int, hash int, row int, copy int"


def _corpus() -> tuple[list[tuple], str]:
    rng = random.Random(7)

    def prose(words: list[str], n: int = 120) -> str:
        return " ".join(f"{rng.choice(words)}{rng.choice(['', '', 's', 'n'])}" for _ in range(n))

    texts = {i: (prose(GERMAN if i % 2 else ENGLISH), "de" if i % 2 else "en") for i in range(60)}
    passage = prose(ENGLISH, 40)
    texts[100] = (texts[10][0].upper(), "en")  # a copy but for its case
    texts[101] = (f"{prose(ENGLISH, 50)} {passage} {prose(ENGLISH, 50)}", "en")
    texts[102] = (f'{prose(ENGLISH)} password = "made-up-for-this-test" {prose(ENGLISH)}', None)
    texts[103] = (None, "en")
    texts[104] = ("", None)
    texts[105] = ("1234 !!", "de")
    rows = [(i, "web", lang, text, len(text or ""), *range(6)) for i, (text, lang) in texts.items()]
    rows += [rows[3], (None, None, None, prose(GERMAN), None, *[None] * 6), (None, None, None, prose(GERMAN), None, *[None] * 6)]
    return rows, passage


def test_each_stage_takes_effect_and_clean_documents_stay(spark, out_dir):
    rows, passage = _corpus()
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([("b1", passage), ("b2", None)], "item_id string, text string").write.parquet(f"{out_dir}/benchmark.parquet")

    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, out_dir)
        assert kept.schema.simpleString() == docs.schema.simpleString()

    tokens = corpus_pipeline.run(spark, out_dir).collect()
    # Ids 0-59 are clean, 102 has a secret; the copies, the benchmark passage and what isn't language went.
    assert sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in tokens) == [-1, -1, *range(60), 102]
    bpe = encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    text = {r["doc_id"]: bpe.decode(r["token_ids"]) for r in tokens}
    assert "[secret]" in text[102] and "made-up" not in text[102]
    assert text[10] == rows[10][3]
    assert {r["lang"] for r in tokens if r["doc_id"] is not None and r["doc_id"] % 2} == {"de"}


def test_an_empty_corpus_gives_no_tokens(spark, out_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, out_dir).isEmpty()


def test_short_foreign_texts_go_and_unlabelled_corpora_stay(spark):
    rows, _ = _corpus()
    rows = [r for r in rows if r[0] is not None and r[0] < 60]
    short = [(200, "web", None, "the river and the stone"), (201, "web", None, "окно и река"), (202, "web", None, "der fluss und die straße")]
    docs = spark.createDataFrame(rows + [(*r, len(r[3]), *range(6)) for r in short], SCHEMA)
    kept = {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert kept == {*range(60), 200, 202}
    unlabelled = spark.createDataFrame([(*r[:2], None, *r[3:]) for r in rows[:20]], SCHEMA)
    assert corpus_pipeline.identify_language(spark, unlabelled, "").count() == 20
