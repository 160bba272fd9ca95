"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed letter n-grams, weighted by TF-IDF and scaled to
length one. Each language has several centroids, found by clustering its
labelled texts, so that prose, lists and shouting of one language need not
share an average. A text gets the language of the centroid with the largest
cosine, and is rejected if that cosine is far below what labelled texts of at
least its length reach.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.texts import TextFunction, text_function
from starmart.session import new_run_dir
from starmart.sources.sinks import stored_copy

GRAM_BITS = 12
NO_LANGUAGE = "und"

_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


def gram_counts(text: str) -> np.ndarray:
    """How often each bucket of letter n-grams (2 and 3 bytes of UTF-8, words set apart by a space) occurs."""
    letters = b" ".join([b"", *text.lower().encode().translate(_LETTERS).split(), b""])
    counts = np.zeros(1 << GRAM_BITS, dtype=np.int64)
    part = 1_000_000
    for start in range(0, len(letters), part):
        codes = np.frombuffer(letters[start : start + part + 2], dtype=np.uint8).astype(np.uint32)
        for n in (2, 3):
            inside = min(part, len(codes) - n + 1)
            if inside > 0:
                mixed = sum(codes[i : i + inside] * _FACTORS[i] for i in range(n)) * np.uint32(2 * n + 1)
                mixed ^= mixed >> np.uint32(15)
                counts += np.bincount((mixed * _FACTORS[0]) >> np.uint32(32 - GRAM_BITS), minlength=1 << GRAM_BITS)
    return counts


def _vectors(texts: list[str], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit TF-IDF vectors of texts, and the power of two of their n-gram numbers."""
    counts = np.array([gram_counts(text) for text in texts], dtype=np.float32)
    sizes = np.log2(counts.sum(axis=1) + 1).astype(np.int64)
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9), sizes


def _clustered(vectors: np.ndarray, clusters: int, steps: int = 10) -> np.ndarray:
    """Unit centroids by k-means on cosine, started from texts far from each other."""
    chosen = vectors.mean(axis=0, keepdims=True)
    while len(chosen) < min(clusters, len(vectors)):
        chosen = np.vstack([chosen, vectors[np.argmin((vectors @ chosen.T).max(axis=1))]])
    for _ in range(steps):
        nearest = np.argmax(vectors @ chosen.T, axis=1)
        sums = [vectors[nearest == k].sum(axis=0) for k in range(len(chosen)) if (nearest == k).any()]
        chosen = np.array([s / max(np.linalg.norm(s), 1e-9) for s in sums], dtype=np.float32)
    return chosen


@dataclass
class LanguageModel:
    languages: list[str]
    """Language of each centroid."""
    centroids: np.ndarray
    idf: np.ndarray
    floors: np.ndarray
    """Least cosine that is accepted, by the power of two of a text's n-gram number."""

    def predict(self, texts: list[str]) -> list[tuple[str, float, bool]]:
        rows: list[tuple[str, float, bool]] = []
        for start in range(0, len(texts), 256):
            part = texts[start : start + 256]
            if not self.languages:
                rows += [(NO_LANGUAGE, 0.0, True)] * len(part)
                continue
            vectors, sizes = _vectors(part, self.idf)
            cosines = vectors @ self.centroids.T
            best = np.argmax(cosines, axis=1)
            for text, row, k, size in zip(part, cosines, best, sizes, strict=True):
                if any(map(str.isalpha, text)):
                    score = float(min(max(row[k], 0.0), 1.0))
                    rows.append((self.languages[k], score, score < self.floors[min(size, len(self.floors) - 1)]))
                else:
                    rows.append((NO_LANGUAGE, 0.0, True))
        return rows


def _sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """At most ``per_language`` different texts of each language, picked by a hash of the text alone."""
    sizes = labelled.groupBy("lang").count().collect()  # one row per language, as in the model
    if not sizes:
        return labelled.select("lang", "text")
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, 1.5 * per_language / r["count"]))])
    marked = labelled.select("lang", "text", F.xxhash64("text").alias("hash"))
    likely = marked.where(F.pmod("hash", F.lit(1 << 30)) / (1 << 30) < share[F.col("lang")]).dropDuplicates(["lang", "hash"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.pmod("hash", F.lit(1 << 30)), "hash"))
    return likely.withColumn("place", place).where(F.col("place") <= per_language).select("lang", "text")


def fit_languages(
    labelled: DataFrame, per_language: int = 1500, clusters: int = 4, slack: float = 0.5, least_grams: int = 128
) -> LanguageModel:
    """Fit a model on the rows of ``labelled`` (text, lang) that have both.

    At most ``per_language`` texts of each language are used; the clustering
    of one language holds that many vectors in one task. ``slack`` is the
    share of the usual cosine below which a text is rejected. What is usual
    for texts with fewer than ``least_grams`` n-grams is learned from the
    beginnings of the labelled ones.
    """
    folder = new_run_dir(labelled.sparkSession, "languages")
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = stored_copy(_sample(known, per_language), f"{folder}/sample")

    def start() -> TextFunction:
        return lambda texts: [(np.flatnonzero(gram_counts(text)).tolist(),) for text in texts]

    grams = sample.select(F.explode(text_function(start, "grams array<int>")("text")["grams"]).alias("gram"))
    frequency = np.zeros(1 << GRAM_BITS)
    for row in grams.groupBy("gram").count().collect():  # one row per bucket at most
        frequency[row["gram"]] = row["count"]
    idf = np.log((1 + sample.count()) / (1 + frequency)).astype(np.float32) + 1

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [_vectors(rows["text"].iloc[at : at + 256].tolist(), idf) for at in range(0, len(rows), 256)]
        vectors, sizes = (np.concatenate(part) for part in zip(*parts, strict=True))
        centroids = _clustered(vectors, clusters)
        cosines = (vectors @ centroids.T).max(axis=1)
        long = int(np.log2(least_grams))
        usual = [[size, float(np.quantile(cosines[sizes >= size], 0.01))] for size in range(long, sizes.max() + 1)]
        short: dict[int, list[float]] = {size: [] for size in range(long)}
        for chars in (1, 2, 4, 8, 16, 32, 64):
            for at in range(0, len(rows), 256):
                cut, cut_sizes = _vectors([text[:chars] for text in rows["text"].iloc[at : at + 256]], idf)
                for size, cosine in zip(cut_sizes, (cut @ centroids.T).max(axis=1), strict=True):
                    if size in short:
                        short[size].append(float(cosine))
        usual += [[size, float(np.quantile(found, 0.01)) if found else 0.0] for size, found in short.items()]
        values = [*centroids.tolist(), *usual]
        kinds = ["centroid"] * len(centroids) + ["usual"] * len(usual)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "kind": kinds, "numbers": values})

    fitted = sample.groupBy("lang").applyInPandas(fit, "lang string, kind string, numbers array<double>").collect()
    centroids = sorted((r["lang"], r["numbers"]) for r in fitted if r["kind"] == "centroid")
    floors = np.ones(64)
    for size, cosine in (r["numbers"] for r in fitted if r["kind"] == "usual"):
        floors[int(size)] = min(floors[int(size)], slack * cosine)
    known_sizes = np.flatnonzero(floors < 1)
    floors[known_sizes.max(initial=0) + 1 :] = floors[known_sizes[-1]] if len(known_sizes) else 0
    return LanguageModel([c[0] for c in centroids], np.array([c[1] for c in centroids], dtype=np.float32), idf, floors)


def language(text: Column | str, model: LanguageModel) -> Column:
    """Struct of ``lang`` (a learned one, or ``und`` for texts without a letter), ``score`` (cosine) and ``rejected``.

    Texts that are NULL or have no letter are rejected, as are all if nothing was learned.
    """

    def start() -> TextFunction:
        return model.predict

    return text_function(start, "lang string, score double, rejected boolean")(text)
