"""Run plain Python over whole texts inside Spark tasks, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Maps every byte of a UTF-8 text to itself, to its lower case (A-Z) or to a space (other ASCII than 0-9a-z).
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

TextFunction = Callable[[list[str]], list[tuple]]


def alphanumeric_words(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, as UTF-8."""
    return text.encode().translate(_WORD_BYTES).split()


def spaced_words(text: str) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z lower-cased, as UTF-8."""
    return text.encode().lower().split()


def chunks(batches: Iterator[pa.Array], size: int) -> Iterator[list]:
    """The values of text or list columns in lists of about ``size`` characters or elements; NULL becomes empty."""
    for batch in batches:
        nothing = "" if pa.types.is_string(batch.type) or pa.types.is_large_string(batch.type) else []
        chunk, held = [], 0
        for scalar in batch:
            value = scalar.as_py() or nothing
            if chunk and held + len(value) > size:
                yield chunk
                chunk, held = [], 0
            chunk.append(value)
            held += len(value)
        yield chunk


def arrow_function(apply: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], returns: T.DataType):
    """A column function from one that maps the Arrow arrays of a column, in order, to as many values."""
    apply.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(apply, returnType=returns)


def text_function(start: Callable[[], TextFunction], returns: str, chunk_chars: int = 2_000_000):
    """A column function that maps a text column to a struct of the DDL type ``returns``.

    ``start`` runs once per task and gives the function that takes a list of
    texts and returns one tuple per text. It gets texts of about
    ``chunk_chars`` characters at a time (a longer text comes alone and
    whole), so memory follows the chunk and the longest text, not the
    partition. A NULL text is passed on as an empty one.
    """
    struct = T.StructType.fromDDL(returns)
    arrow = to_arrow_type(struct)

    def apply(batches):
        rows_of = start()
        for texts in chunks(batches, chunk_chars):
            yield pa.array(rows_of(texts), type=arrow)

    return arrow_function(apply, struct)
