"""Judge texts by the passages they repeat, found with a suffix array over their words.

The words of many texts are sorted as one sequence of suffixes (words of
different texts never count as equal). Neighbours in that order share the
longest prefixes, so the longest common prefix with either neighbour is the
longest passage starting at a word that the text holds elsewhere too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from starmart.llm.texts import TextFunction, text_function

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "covered_words long, longest_repeat long, base_failed boolean, kept boolean"
)

_SPACE = b"\t\n\x0b\x0c\r "
_SYMBOLS = b"#*$%&|<>"


def longest_repeats(words: np.ndarray) -> np.ndarray:
    """For every position, the length of the longest run starting there that also starts elsewhere."""
    n = len(words)
    if n < 2:
        return np.zeros(n, dtype=np.int64)
    # A rank is the place of the first suffix with an equal start of 1, 2, 4, ... words; the last entry ends the text.
    order = np.argsort(words, kind="stable")
    ranks = [_ranks(order, words[order], np.zeros(n, dtype=np.int64), np.full(n + 1, -1, dtype=np.int64))]
    shared = order[_tied(words[order])]
    while len(shared):
        known, step = ranks[-1], 1 << (len(ranks) - 1)
        key = known[shared] * (n + 1) + known[np.minimum(shared + step, n)] + 1
        by_key = np.argsort(key, kind="stable")
        shared, key = shared[by_key], key[by_key]
        ranks.append(_ranks(shared, key, known[shared], known.copy()))
        shared = shared[_tied(key)]
    order = np.empty(n, dtype=np.int64)
    order[ranks[-1][:n]] = np.arange(n)
    left, right = order[:-1], order[1:]
    common = np.zeros(n - 1, dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        rank = ranks[level]
        common += (rank[left + common] == rank[right + common]).astype(np.int64) << level
    longest = np.zeros(n, dtype=np.int64)
    longest[left] = common
    longest[right] = np.maximum(longest[right], common)
    return longest


def _ranks(suffixes: np.ndarray, keys: np.ndarray, before: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Put the ranks of suffixes, sorted by their keys, into ``ranks``; ``before`` are their ranks so far."""
    at = np.arange(len(keys))
    first = np.maximum.accumulate(np.where(np.diff(keys, prepend=keys[0] - 1) != 0, at, 0))
    group = np.maximum.accumulate(np.where(np.diff(before, prepend=before[0] - 1) != 0, at, 0))
    ranks[suffixes] = before + first - group
    return ranks


def _tied(keys: np.ndarray) -> np.ndarray:
    same = keys[1:] == keys[:-1]
    return np.append(same, False) | np.append(False, same)


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Whether each of ``n`` positions lies in any of the spans."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


@dataclass(frozen=True)
class RepetitionRules:
    """A text fails if it has few words, or if repeats make up too much of it.

    ``window``-word windows found twice or more may hold up to
    ``max_window_share`` of its words. Repeated passages of ``passage`` or
    more words may cover up to ``max_covered_share`` of it, and none may be
    longer than ``max_repeat`` words.
    """

    min_words: int = 50
    window: int = 3
    max_window_share: float = 0.5
    passage: int = 10
    max_covered_share: float = 0.3
    max_repeat: int = 200

    def judge(self, texts: list[str]) -> list[tuple]:
        parts = [text.encode() for text in texts]
        ids: list[int] = []
        ends = [0]
        for part in parts:
            own: dict[bytes, int] = {}
            base = len(ids)
            ids += [own.setdefault(word, base + len(own)) for word in part.split()]
            ends.append(len(ids))
        n = len(ids)
        longest = longest_repeats(np.asarray(ids, dtype=np.int64))
        sums = []
        for least in (self.window, self.passage):
            at = np.flatnonzero(longest >= least)
            lengths = np.full(len(at), least) if least == self.window else longest[at]
            sums.append(np.append(0, np.cumsum(_covered(at, lengths, n))))
        rows = []
        for text, part, start, end in zip(texts, parts, ends[:-1], ends[1:], strict=True):
            words = end - start
            repeated, covered = (int(s[end] - s[start]) for s in sums)
            most = int(longest[start:end].max(initial=0))
            failed = words < self.min_words or repeated > self.max_window_share * words
            kept = not failed and covered <= self.max_covered_share * words and most <= self.max_repeat
            spaces = len(part) - len(part.translate(None, _SPACE))
            symbols = len(part) - len(part.translate(None, _SYMBOLS))
            rows.append(
                (words, len(text) - spaces, symbols, _repeated_lines(part), repeated, covered, most, failed, kept)
            )
        return rows


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def repetition_verdict(text: Column | str, rules: RepetitionRules = RepetitionRules()) -> Column:
    """Repetition figures of a text column and the verdict of ``rules``, as a struct.

    A NULL or empty text has no words and fails.
    """

    def start() -> TextFunction:
        return rules.judge

    return text_function(start, RESULT)(text)
