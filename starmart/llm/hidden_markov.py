"""Score texts with a hidden Markov language model learned from the corpus.

Latent states emit word classes (words by their ending), and a class emits its
words by their smoothed counts, so any word has a probability. Baum-Welch
training adds up expected counts over all partitions; the likelihood of a text
is exact, by the forward recursion with scaling. Counts of frequent words
travel to every task. A word is frequent if it makes up at least one in
``HEAD`` tokens, so there are at most ``HEAD`` of them; counts of all others
are joined to the texts that use them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import TextFunction, chunks, spaced_words, text_function
from starmart.session import new_run_dir
from starmart.sources.sinks import stored_copy

CLASSES = 2048
"""Classes of words; the end of a text is one more."""
HEAD = 1_000_000

_CHUNK = 6_000_000


_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_FACTOR, _SHIFT = 0x9E3779B1, 32 - CLASSES.bit_length() + 1


def word_class(word: bytes) -> int:
    """A hash of the word's last three bytes."""
    return (int.from_bytes(word[-3:], "big") * _FACTOR & 0xFFFFFFFF) >> _SHIFT


def class_sequences(texts: list[str]) -> list[np.ndarray]:
    """The classes of each text's words and of its end, found for all texts at once."""
    encoded = [text.encode().lower() for text in texts]
    # Blanks in front, so that a word always has two bytes before its last one.
    data = np.frombuffer(b"  " + b" ".join([*encoded, b""]), dtype=np.uint8)
    inside = ~_SPACE[data]
    last = np.flatnonzero(inside[:-1] & ~inside[1:]) if len(data) > 2 else np.empty(0, dtype=np.int64)
    second = inside[last - 1]
    ending = data[last].astype(np.uint32)
    ending += np.where(second, data[last - 1].astype(np.uint32) << np.uint32(8), np.uint32(0))
    ending += np.where(second & inside[last - 2], data[last - 2].astype(np.uint32) << np.uint32(16), np.uint32(0))
    classes = (ending * np.uint32(_FACTOR) >> np.uint32(_SHIFT)).astype(np.int32)
    text_ends = np.searchsorted(last, 2 + np.cumsum([len(text) + 1 for text in encoded]))
    return np.split(np.insert(classes, text_ends, CLASSES), (text_ends + np.arange(1, len(texts) + 1))[:-1]) if texts else []


@dataclass
class _Steps:
    """Class sequences side by side: all first tokens, then all second ones, each time from the longest text on."""

    classes: np.ndarray
    texts: np.ndarray
    """The text of each token."""
    ends: np.ndarray
    """Where each step ends."""

    @classmethod
    def of(cls, texts: list[np.ndarray]) -> _Steps:
        sizes = np.array([len(t) for t in texts])
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        ends = np.cumsum(np.searchsorted(-sizes, -np.arange(sizes[0]), side="left"))
        begins = np.append(0, ends[:-1])
        classes, owners = np.empty(ends[-1], dtype=np.int32), np.empty(ends[-1], dtype=np.int32)
        for rank, (text, size) in enumerate(zip(order, sizes, strict=True)):
            places = begins[:size] + rank
            classes[places], owners[places] = texts[text], text
        return cls(classes, owners, ends)

    def slices(self) -> list[tuple[int, int]]:
        ends = self.ends.tolist()
        return list(zip([0, *ends[:-1]], ends, strict=True))


@dataclass
class HiddenMarkov:
    start: np.ndarray
    """Probability of each state for a text's first token."""
    move: np.ndarray
    """Probability of a state (column) after another (row)."""
    emit: np.ndarray
    """Probability of a class (row) in a state (column)."""

    @classmethod
    def guess(cls, states: int, seed: int = 7) -> HiddenMarkov:
        draw = np.random.default_rng(seed).random
        model = cls(np.ones(states), 0.2 + draw((states, states)) + 3 * np.eye(states), 0.5 + draw((CLASSES + 1, states)))
        return model._scaled()

    def _scaled(self) -> HiddenMarkov:
        move, emit = self.move / self.move.sum(axis=1, keepdims=True), self.emit / self.emit.sum(axis=0)
        return HiddenMarkov(self.start / self.start.sum(), move, emit)

    def _forward(self, steps: _Steps, states: np.ndarray | None = None) -> np.ndarray:
        """Each token's share in the likelihood; ``states`` takes the states' probabilities after each token."""
        scales, emit, move, state = np.empty(len(steps.classes)), np.ascontiguousarray(self.emit.T), self.move.T, None
        for begin, end in steps.slices():
            state = self.start[:, None] if state is None else move @ state[:, : end - begin]
            state = state * emit.take(steps.classes[begin:end], axis=1)
            state /= state.sum(axis=0, out=scales[begin:end])
            if states is not None:
                states[:, begin:end] = state
        return scales

    def log_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural-log likelihood of each class sequence (none may be empty)."""
        steps = _Steps.of(texts)
        return np.bincount(steps.texts, weights=np.log(self._forward(steps)), minlength=len(texts))

    def expected_counts(self, texts: list[np.ndarray]) -> np.ndarray:
        """Expected starts, moves and emissions in class sequences, one after the other."""
        steps = _Steps.of(texts)
        share, moves = np.empty((len(self.start), len(steps.classes))), np.zeros_like(self.move)
        scales = self._forward(steps, share)
        emit, after = np.ascontiguousarray(self.emit.T), np.ones((len(self.start), len(texts)))
        slices = steps.slices()
        for t in range(len(slices) - 1, -1, -1):
            begin, end = slices[t]
            n = end - begin
            share[:, begin:end] *= after[:, :n]
            if t:
                ahead = emit.take(steps.classes[begin:end], axis=1)
                ahead *= after[:, :n]
                ahead /= scales[begin:end]
                before = slices[t - 1][0]
                moves += share[:, before : before + n] @ ahead.T
                after[:, :n] = self.move @ ahead
        emits = np.array([np.bincount(steps.classes, weights=row, minlength=CLASSES + 1) for row in share]).T
        return np.concatenate([share[:, : len(texts)].sum(axis=1), (moves * self.move).ravel(), emits.ravel()])

    def learned(self, counts: np.ndarray) -> HiddenMarkov:
        """The model of expected counts, with a little added to each so that nothing is impossible."""
        n = len(self.start)
        start, move, emit = np.split(counts + 0.01, [n, n + n * n])
        return HiddenMarkov(start, move.reshape(n, n), emit.reshape(CLASSES + 1, n))._scaled()


def _sequences(texts: DataFrame) -> DataFrame:
    """The class sequence of each text, as the bytes of 16-bit numbers."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks((batch.column(0) for batch in batches), _CHUNK):
            found = [classes.astype(np.int16).tobytes() for classes in class_sequences(part)]
            yield pa.RecordBatch.from_pydict({"classes": pa.array(found, type=pa.binary())})

    return texts.select("text").mapInArrow(convert, "classes binary")


def _trained(sequences: DataFrame, model: HiddenMarkov) -> HiddenMarkov:
    """One Baum-Welch step over all rows of ``sequences``; one row per parameter comes back."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for part in chunks((batch.column(0) for batch in batches), _CHUNK // 3):
            if part:
                total += model.expected_counts([np.frombuffer(classes, dtype=np.int16) for classes in part])
        if not isinstance(total, float):
            yield pa.RecordBatch.from_pydict({"cell": np.arange(len(total), dtype=np.int32), "value": total})

    cells = sequences.mapInArrow(count, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    counts = np.zeros(len(model.start) + model.move.size + model.emit.size)
    for row in cells.collect():
        counts[row["cell"]] = row["value"]
    return model.learned(counts)


def _word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs: (word, class, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            classes = np.array([word_class(w) for w in seen], dtype=np.int32)
            counts = np.fromiter(seen.values(), dtype=np.int64, count=len(seen))
            return pa.RecordBatch.from_pydict({"word": pa.array(seen, type=pa.binary()), "class": classes, "n": counts})

        for part in chunks((batch.column(0) for batch in batches), 1_000_000):
            for text in part:
                seen.update(spaced_words(text))
            if len(seen) > 400_000:
                yield rows()
                seen.clear()
        yield rows()

    counted = texts.select("text").mapInArrow(count, "word binary, class int, n long")
    return counted.groupBy("word", "class").agg(F.sum("n").alias("n"))


def language_model_scores(docs: DataFrame, states: int = 6, first_steps: int = 4) -> DataFrame:
    """Score every text by a model learned from the rows where ``learn`` is true.

    ``docs`` has doc_id, text and learn (NULL: false). The model takes
    ``first_steps`` training steps and a last one, each over all texts to
    learn from. Tokens are a text's words and its end, so a NULL or empty text has one. Returns one row per row of
    ``docs``: doc_id, n_tokens, n_known (tokens seen in learning),
    train_tokens, unigram_score and score, both log10 probabilities.
    """
    folder = new_run_dir(docs.sparkSession, "language_model")
    train = docs.where("learn").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = stored_copy(_word_counts(train), f"{folder}/words")
    by_class = words.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    ends = train.count()
    train_tokens = sum(r["n"] for r in by_class) + ends
    distinct = sum(r["words"] for r in by_class) + (ends > 0)
    smoothed = np.ones(CLASSES + 1)
    for row in by_class:
        smoothed[row["class"]] += row["n"] + row["words"]
    # The end is its class's only word.
    smoothed[CLASSES] = ends + 1

    model = HiddenMarkov.guess(states)
    if ends:
        sequences = stored_copy(_sequences(train), f"{folder}/sequences")
        for _ in range(first_steps + 1):
            model = _trained(sequences, model)

    head = words.where(F.col("n") * HEAD >= train_tokens).select("word", "n").toArrow()
    scored = stored_copy(
        docs.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            _scores("text", model, head, np.log10(smoothed), ends).alias("s"),
        ).select("doc_id", "row", "s.*"),
        f"{folder}/scored",
    )
    rare = scored.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.times")
    rare = rare.join(words.where(F.col("n") * HEAD < train_tokens), "word").groupBy("row")
    rare = rare.agg(F.sum("times").alias("times"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs"))
    rare_logs = F.coalesce("logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("times", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs_known") + rare_logs - F.col("n_tokens") * math.log10(train_tokens + distinct + 1)).alias("unigram_score"),
        (F.col("logs_known") + rare_logs + F.col("chain")).alias("score"),
    )


def _scores(text: str, model: HiddenMarkov, head: pa.Table, log_smoothed: np.ndarray, ends: int):
    """What frequent words and the states add to a text's scores, and the rare words that are left to look up."""

    def start() -> TextFunction:
        place = {word: i for i, word in enumerate(head["word"].to_pylist())}
        logs = np.log10(np.append(head["n"].to_numpy(), 0) + 1.0)

        def rows(texts: list[str]) -> list[tuple]:
            found, sequences = [], class_sequences(texts)
            for value, sequence in zip(texts, sequences, strict=True):
                words = spaced_words(value)
                places = np.fromiter(map(place.get, words, repeat(-1)), dtype=np.int64, count=len(words))
                rare = Counter(words[i] for i in np.flatnonzero(places < 0))
                known = len(words) - rare.total() + (ends > 0)
                logs_known = float(logs[places].sum()) + math.log10(ends + 1)
                found.append((len(words) + 1, known, logs_known, -float(log_smoothed[sequence].sum()), list(rare.items())))
            chains = model.log_likelihoods(sequences) / math.log(10) if sequences else []
            return [(*row[:3], row[3] + float(chain), row[4]) for row, chain in zip(found, chains, strict=True)]

        return rows

    returns = "n_tokens long, n_known long, logs_known double, chain double, rare array<struct<word: binary, times: long>>"
    return text_function(start, returns, chunk_chars=_CHUNK)(text)
