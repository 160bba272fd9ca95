import random

from pyspark.sql import functions as F

from starmart.llm.language_id import NO_LANGUAGE, fit_languages, language

# Made-up languages: words of a few syllables each.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ren"], "bb": ["schu", "ß", "tz", "ein"], "cc": ["ço", "éa", "que", "ux"]}


def _text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


def test_held_out_texts_and_rejection(spark):
    rng = random.Random(1)
    rows = [(i, lang, _text(rng, lang, rng.randrange(1, 300))) for i, lang in enumerate(list(SYLLABLES) * 60)]
    rows += [(900, None, "ka lo mi"), (901, "aa", None), (902, "aa", " 12 "), (1, "bb", rows[1][2])]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = fit_languages(docs.where("doc_id % 5 != 0"), per_language=30)
    assert set(model.languages) == set(SYLLABLES) and len(model.languages) > 3

    held_out = docs.where("doc_id % 5 = 0 and doc_id < 900").withColumn("p", language("text", model)).collect()
    assert sum(r.lang == r.p.lang for r in held_out) >= 0.95 * len(held_out)
    assert not any(r.p.rejected for r in held_out)

    odd = [(0, None), (1, ""), (2, "123 !"), (3, "k"), (4, "привет " * 100), (5, _text(rng, "cc", 200_000))]
    got = spark.createDataFrame(odd, "n int, text string").select("n", language("text", model).alias("p")).select("n", "p.*")
    got = {r.n: r for r in got.collect()}
    assert [got[n].lang for n in range(3)] == [NO_LANGUAGE] * 3
    assert [got[n].rejected for n in range(6)] == [True, True, True, False, True, False]
    assert got[5].lang == "cc" and all(0 <= r.score <= 1 for r in got.values())


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, None, "text")], "doc_id long, lang string, text string")
    model = fit_languages(docs)
    assert docs.select(language("text", model)["lang"]).first()[0] == NO_LANGUAGE
    assert docs.where(F.lit(False)).select(language("text", model)).collect() == []
