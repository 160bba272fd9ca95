"""Byte-level BPE: texts to token ids by a rank file, and ids back to the exact bytes."""

from __future__ import annotations

import re
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import types as T

from starmart.llm.texts import arrow_function, chunks

#: Splits a text into the pieces that are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: No piece runs from a character that isn't white space into white space, so a text may be cut there.
_SAFE_CUT = re.compile(r"(?<=\S)[ \n]")

#: Long runs of what the split pattern takes for white space; its regex engine runs out of stack in very long ones.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=4)
def encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file (a base64 token and its rank per line), loaded once per process."""
    with open(rank_file, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding(rank_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str, part_chars: int) -> Iterator[str]:
    """``text`` in parts of ``part_chars`` or somewhat more, cut only where no piece of the split pattern is."""
    start = 0
    while len(text) - start > part_chars and (cut := _SAFE_CUT.search(text, start + part_chars)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(text: str, rank_file: str, part_chars: int = 50_000) -> np.ndarray:
    """Token ids of a text; special tokens' strings are ordinary text.

    Texts may be of any length: long ones are encoded in parts, and long runs
    of white space as the one piece that the split pattern makes of them.
    """
    core, found, start = encoding(rank_file), [], 0
    for run in _LONG_SPACE.finditer(text):
        # The run's last character belongs to the piece that follows, if any.
        end = run.end() - (run.end() < len(text))
        found += [core.encode_ordinary(part) for part in safe_parts(text[start : run.start()], part_chars)]
        found.append(core._encode_single_piece(text[run.start() : end]))
        start = end
    found += [core.encode_ordinary(part) for part in safe_parts(text[start:], part_chars)]
    return np.concatenate([np.asarray(ids, dtype=np.int32) for ids in found])


def encoded(text: Column | str, rank_file: str) -> Column:
    """Token ids (array<int>) of a text column; a NULL or empty text has none.

    ``rank_file`` is a path that every executor can open.
    """

    def apply(batches):
        for texts in chunks(batches, 1_000_000):
            ids = [encode(value, rank_file) for value in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.empty(0, dtype=np.int32)]))

    return arrow_function(apply, T.ArrayType(T.IntegerType()))(text)


def decoded(ids: Column | str, rank_file: str) -> Column:
    """The bytes (binary) that token ids stand for; cut-off characters stay as they are. NULL gives no bytes."""

    def apply(batches):
        core = encoding(rank_file)
        for values in chunks(batches, 500_000):
            yield pa.array([core.decode_bytes(value) for value in values], type=pa.binary())

    return arrow_function(apply, T.BinaryType())(ids)
