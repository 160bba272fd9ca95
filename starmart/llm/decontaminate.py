"""Find passages of benchmark items in training documents, with a positional index of the documents' words.

The index holds a posting (word, document, position) for every place of a word
that any item uses. A passage of ``window`` words occurs in a document only
where its words stand at fitting positions, so the search starts from the
rarest words of each window: their postings, moved by the word's place in the
item, must mostly agree on where the item would begin. The few places where they
do are then compared word by word, which tells exact passages from near ones, in
which a few words were changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import new_run_dir
from starmart.sources.sinks import stored_copy

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: How many of the rarest words of a window have to agree on where its item begins.
_AGREE = 3


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased; none for NULL."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _rare_places(items: DataFrame, index: DataFrame, window: int, changed: int) -> DataFrame:
    """Places (item, word, place) that are among the rarest of a window.

    With up to ``changed`` of them elsewhere, enough are left to agree.
    Windows with more words than that which no document has go.
    """
    frequency = index.groupBy("word").agg(F.count(F.lit(1)).alias("postings"))
    counted = (
        items.select("item", F.posexplode("words").alias("place", "word"))
        .join(frequency, "word", "left")
        .groupBy("item")
        .agg(F.array_sort(F.collect_list(F.struct("place", F.coalesce("postings", F.lit(0)).alias("n"), "word"))).alias("terms"))
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("terms") - window, F.lit(0)))

    def rarest(start: Column) -> Column:
        terms = F.array_sort(F.transform(F.slice("terms", start + 1, window), lambda t: F.struct(t["n"], t["place"], t["word"])))
        may_miss = F.when(F.size("terms") >= window, changed).otherwise(0)
        return F.when(F.get(terms, may_miss)["n"] > 0, F.slice(terms, 1, _AGREE + changed))

    places = F.array_distinct(F.flatten(F.filter(F.transform(starts, rarest), lambda w: w.isNotNull())))
    return counted.select("item", F.explode(places).alias("t")).select("item", "t.word", "t.place")


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, changed: int = 2) -> DataFrame:
    """Which words of documents lie in passages of ``window`` words of an item.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns
    are ignored. An item with fewer words is one passage as a whole; one
    without words never occurs. Returns one row per row of ``docs``: doc_id,
    text_hash, n_words, n_hit (words inside passages), items (ids of the items
    found, each once, sorted as text) and near_items. These are the items found
    and those of which a passage stands there with up to ``changed`` (fewer than
    ``window``) of its words replaced. NULL texts have no words.
    """
    folder = new_run_dir(docs.sparkSession, "contamination")
    key = [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]
    items = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).distinct().withColumn("item", F.xxhash64("item_id", "words"))
    items = stored_copy(items, f"{folder}/items")
    vocabulary = items.select(F.explode("words").alias("word")).distinct()
    postings = docs.select(*key, F.posexplode(words(F.col("text"))).alias("position", "word"))
    index = stored_copy(postings.join(vocabulary, "word"), f"{folder}/index")

    rare = stored_copy(_rare_places(items, index, window, changed), f"{folder}/rare")
    begins = (
        index.join(rare, "word")
        .groupBy("doc_id", "text_hash", "item", (F.col("position") - F.col("place")).alias("begin"))
        .agg(F.countDistinct("place").alias("agree"))
        .join(items, "item")
        .where(F.col("agree") >= F.least(F.size("words"), F.lit(min(_AGREE, window - changed))))
    )
    found = begins.groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("begin", "item_id", F.col("words").alias("item_words"))).alias("begins")
    )
    found = stored_copy(found.withColumnRenamed("doc_id", "id").withColumnRenamed("text_hash", "hash"), f"{folder}/begins")

    rows = docs.select(*key, "text")
    same = rows["doc_id"].eqNullSafe(found["id"]) & (rows["text_hash"] == found["hash"])
    # Places found grow with the documents, so they aren't sent to every task even where they happen to be few.
    rows = rows.join(found.hint("merge"), same, "left").select("doc_id", "text_hash", words(F.col("text")).alias("words"), "begins")
    places = F.coalesce(F.transform("begins", _compared), F.array())
    hits = F.transform(places, lambda p: F.struct(p["item_id"], _hit_positions(p, window).alias("hit"), _is_near(p, window, changed).alias("near")))
    rows = rows.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), hits.alias("hits"))
    rows = rows.withColumn("hits", F.filter("hits", lambda h: h["near"] | (F.size(h["hit"]) > 0)))
    exact = F.filter("hits", lambda h: F.size(h["hit"]) > 0)
    return rows.select(
        "doc_id",
        "text_hash",
        "n_words",
        F.size(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["hit"])))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform(exact, lambda h: h["item_id"]))).alias("items"),
        F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item_id"]))).alias("near_items"),
    )


def _compared(begin: Column) -> Column:
    """An item where it would begin, with its places that differ from the document's words, between -1 and its size."""
    item, at = begin["item_words"], begin["begin"]
    differs = F.filter(F.sequence(F.lit(0), F.size(item) - 1), lambda p: ~F.get("words", at + p).eqNullSafe(F.get(item, p)))
    return F.struct(begin["item_id"], at.alias("at"), F.concat(F.array(F.lit(-1)), differs, F.array(F.size(item))).alias("differs"))


def _hit_positions(place: Column, window: int) -> Column:
    """Positions in the document's words that lie in whole windows of the item: runs of equal words that are long enough."""
    at, differs = place["at"], place["differs"]
    length = F.least(F.element_at(differs, -1), F.lit(window))
    runs = F.filter(F.sequence(F.lit(0), F.size(differs) - 2), lambda i: F.get(differs, i + 1) - F.get(differs, i) > length)
    return F.flatten(F.transform(runs, lambda i: F.sequence(at + F.get(differs, i) + 1, at + F.get(differs, i + 1) - 1)))


def _is_near(place: Column, window: int, changed: int) -> Column:
    """Whether a window of the item has no more than ``changed`` places that differ."""
    differs = place["differs"]
    last = F.size(differs) - 1

    def wide(i: Column) -> Column:
        return F.get(differs, F.least(i + changed + 1, last)) - F.get(differs, i) > window

    return F.exists(F.sequence(F.lit(0), last - 1), wide)


def is_contaminated(n_hit: Column, n_words: Column, one_in: int = 20) -> Column:
    """Whether at least one in ``one_in`` words of a document lies in benchmark passages, so that it has to go."""
    return (n_hit > 0) & (n_hit * one_in >= n_words)
