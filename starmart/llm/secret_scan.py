"""Find secrets in texts: known forms by pattern, unknown ones by how random they look.

Every long run of key characters is a candidate. Its encoding (hexadecimal,
base32 or base64) is inferred from its characters, and three tests follow:

- chi-squared: are the characters spread evenly over the encoding's alphabet,
  or as unevenly as in words and names?
- serial correlation: is a character independent of the one before, or does it
  follow it as in words and names?
- runs: do letters and digits, or upper and lower case, change more often than in names?

What is clearly uneven or correlated is thrown out. For the rest, the tests
give one chance that an ordinary name looks like this. How names look is
learned from the pairs of characters in all texts and all candidates. The
first two tests add up to a likelihood ratio, and names exceed a ratio of r
with a chance of 1 / r at most. Which chances count as finds is settled over
all candidates of similar length together, so that at most a set share of the
finds is expected to be false (Benjamini and Hochberg's rule).

Texts of any length are searched whole; time grows with their length.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import TextFunction, chunks, text_function

#: Kinds of secrets in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])")

#: Form and alphabet of each encoding, and how often the kind of character (digit, lower or upper case) changes from
#: one to the next in numbers, constants and camel-case names of that form.
_ENCODINGS = (
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), "0123456789abcdef", 0.15),
    (re.compile(r"[A-Z2-7]+"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.1),
    (re.compile(r".+"), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.33),
)
_CELLS = 8
#: Chi-squared with 7 degrees of freedom is above this with chance 0.001; a standard normal value is beyond 3.29 with it.
_UNEVEN, _CORRELATED = 24.32, 3.29
#: Chances are kept as whole steps of a quarter of a power of ten.
_STEPS, _MOST_STEPS = 4, 80
#: Candidates are compared with those below the same length.
_LENGTHS = (32, 48, 96)

SPANS = "spans array<struct<kind: string, start: long, value_start: long, end: long, length_class: int, steps: int>>"


#: Place of each byte in the base64 alphabet; other bytes come after its end.
_BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_PLACES = np.full(256, 64, dtype=np.uint8)
_PLACES[list(_BASE64.encode())] = range(64)
_PLACES[list(b"-_")] = 62, 63
#: Upper case, lower case, digit or sign.
_KINDS_OF_PLACE = np.repeat([0, 1, 2, 3], [26, 26, 10, 2])
_CHANGE = _KINDS_OF_PLACE[:, None] != _KINDS_OF_PLACE
_LETTERS = (_KINDS_OF_PLACE[:, None] < 3) & (_KINDS_OF_PLACE < 3)


def pair_counts(data: bytes) -> np.ndarray:
    """How often each character of the base64 alphabet follows each (64 rows and columns)."""
    counts = np.zeros(65 * 65, dtype=np.int64)
    for start in range(0, len(data) - 1, 1_000_000):
        places = _PLACES[np.frombuffer(data[start : start + 1_000_001], dtype=np.uint8)].astype(np.int16)
        counts += np.bincount(places[:-1] * 65 + places[1:], minlength=65 * 65)
    return counts.reshape(65, 65)[:64, :64]


@dataclass(frozen=True)
class Names:
    """How characters follow each other in words and names."""

    follow: np.ndarray
    """Chance of a character of the base64 alphabet (column) after another (row)."""

    @classmethod
    def of(cls, texts: np.ndarray, candidates: np.ndarray) -> Names:
        """From pair counts of all texts and of the candidates, which weigh the same."""
        parts = []
        for counts in (texts, candidates):
            counts = counts + 1 / 64
            # After a rare character names go on as they do on the whole, so that a few random keys don't decide it.
            parts.append(counts + counts.sum(axis=0) / 64)
        return cls(sum(part / part.sum(axis=1, keepdims=True) for part in parts) / 2)

    @lru_cache(maxsize=8)
    def evidence(self, alphabet: str) -> np.ndarray:
        """Log-likelihood ratio of random characters to names, for each pair."""
        own = np.zeros(64, dtype=bool)
        own[_PLACES[list(alphabet.encode())]] = True
        within = np.where(own, self.follow, 0.0)
        with np.errstate(divide="ignore"):
            ratio = -np.log(within / within.sum(axis=1, keepdims=True)) - math.log(len(alphabet))
        return np.where(own & own[:, None], ratio, 0.0)

    def __hash__(self) -> int:
        return id(self)

    def __eq__(self, other: object) -> bool:
        return self is other


def steps_of_chance(candidate: str, names: Names | None = None) -> int:
    """How unlikely names are to look like this, in quarter powers of ten; 0 for what isn't random."""
    value = candidate.rstrip("=")
    alphabet, p = next((letters, p) for form, letters, p in _ENCODINGS if form.fullmatch(value))
    if len(alphabet) == 16:
        value = value.lower()
    n, data = len(value), value.encode()
    pairs = pair_counts(data)
    counts = pairs.sum(axis=1)
    counts[_PLACES[data[-1]]] += 1
    rank = np.zeros(64)
    rank[_PLACES[list(alphabet.encode())]] = range(len(alphabet))
    cells = np.bincount((rank * _CELLS // len(alphabet)).astype(np.int64), weights=counts, minlength=_CELLS)
    if (cells**2).sum() * _CELLS / n - n > _UNEVEN:
        return 0
    spread = rank - (counts @ rank) / n
    correlation = (spread @ pairs @ spread) / max(counts @ spread**2, 1e-9)
    if abs(correlation * n + 1) / math.sqrt(n) > _CORRELATED:
        return 0
    # Chernoff's bound on the chance of so many changes.
    total, changes = pairs[_LETTERS].sum(), pairs[_LETTERS & _CHANGE].sum()
    share = min(changes / max(total, 1), 1 - 1e-9)
    runs = total * (share * math.log(share / p) + (1 - share) * math.log((1 - share) / (1 - p))) if share > p else 0.0
    ratio = float((pairs * names.evidence(alphabet)).sum()) if names else 0.0
    # Either way of looking may give the smaller chance, so it counts twice.
    return max(0, min(_MOST_STEPS, int(_STEPS * (max(runs, ratio) - math.log(2)) / math.log(10))))


@dataclass(frozen=True)
class SecretScanner:
    """``least_steps`` holds, by length class, from which steps on a random-looking run is a secret; none without it."""

    least_steps: dict[int, int] = field(default_factory=dict)
    names: Names | None = None

    def known(self, text: str) -> list[tuple]:
        spans = [("assign", m.start(), m.start(1), m.end()) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= 6]
        spans += [("access", m.start(), m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
        spans += [("hex", m.start(), m.start(), m.end()) for m in _HEX.finditer(text)]
        return [(*span, None, None) for span in spans]

    def candidates(self, text: str) -> list[tuple]:
        """Random-looking runs, found secrets or not."""
        found = []
        for m in _CANDIDATE.finditer(text):
            steps = steps_of_chance(m[0], self.names)
            found.append(("random", m.start(), m.start(), m.end(), sum(len(m[0]) >= n for n in _LENGTHS), steps))
        return found

    def secrets(self, text: str) -> list[tuple]:
        known = sorted(self.known(text), key=lambda span: span[1])
        starts, reach = [span[1] for span in known], [-1]
        for span in known:
            reach.append(max(reach[-1], span[3]))

        def is_known(span: tuple) -> bool:
            # Of the known spans that begin before this one ends, one reaches into it.
            return reach[bisect_left(starts, span[3])] > span[1]

        enough = self.least_steps
        new = [s for s in self.candidates(text) if s[5] >= enough.get(s[4], _MOST_STEPS + 1) and not is_known(s)]
        return sorted(known + new, key=lambda span: (span[1], KINDS.index(span[0])))

    def redacted(self, text: str, mark: str) -> str:
        parts, at = [], 0
        for _, _, start, end, *_ in sorted(self.secrets(text), key=lambda span: span[2]):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]])


def fit_secret_scanner(docs: DataFrame, text_column: str = "text", false_share: float = 0.01) -> SecretScanner:
    """Settle over all candidates in ``docs`` which random-looking runs are secrets.

    Of those found in each length class, a share of ``false_share`` at most is
    expected to be ordinary names. Only counts by pair of characters, and by
    class and steps, are gathered (a few thousand rows at most).
    """
    scanner = SecretScanner(names=_names(docs.select(text_column)))

    def start() -> TextFunction:
        return lambda texts: [(scanner.candidates(text),) for text in texts]

    runs = docs.select(F.explode(text_function(start, SPANS)(text_column)["spans"]).alias("run"))
    counts = runs.groupBy("run.length_class", "run.steps").count().collect()
    least: dict[int, int] = {}
    for length_class in {r["length_class"] for r in counts}:
        own = {r["steps"]: r["count"] for r in counts if r["length_class"] == length_class}
        total, found = sum(own.values()), 0
        for steps in sorted(own, reverse=True):
            found += own[steps]
            if steps and 10 ** (-steps / _STEPS) <= false_share * found / total:
                least[length_class] = steps
    return SecretScanner(least, scanner.names)


def _names(texts: DataFrame) -> Names:
    """Learn how characters follow each other in all of one text column and in its candidates."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 64, 64), dtype=np.int64)
        for part in chunks((batch.column(0) for batch in batches), 2_000_000):
            total[0] += pair_counts("\n".join(part).encode())
            total[1] += pair_counts("\n".join(m[0] for text in part for m in _CANDIDATE.finditer(text)).encode())
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size, dtype=np.int32), "n": total.ravel()})

    cells = texts.mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(2 * 64 * 64)
    for row in cells:
        total[row["cell"]] = row["n"]
    return Names.of(*total.reshape(2, 64, 64))


def secret_spans(text: Column | str, scanner: SecretScanner) -> Column:
    """Secrets of a text column: array of structs (kind, start, value_start, end), by start and kind.

    Positions are code points, ends exclusive; ``value_start`` is where the
    secret itself begins. A NULL or empty text has none.
    """

    def start() -> TextFunction:
        return lambda texts: [(scanner.secrets(text),) for text in texts]

    return text_function(start, SPANS)(text)["spans"]


def without_secrets(text: Column | str, scanner: SecretScanner, mark: str = "[secret]") -> Column:
    """The text with ``mark`` in place of every secret; NULL stays NULL."""

    def start() -> TextFunction:
        return lambda texts: [(scanner.redacted(text, mark),) for text in texts]

    column = F.col(text) if isinstance(text, str) else text
    return F.when(column.isNotNull(), text_function(start, "text string")(column)["text"])
