"""Near-duplicate vectors, found by binary codes of randomly rotated vectors.

Every unit vector is rotated at random into a longer space and reduced to the
signs of its coordinates: its code. The code is cut into bands, and vectors
that agree in a band are compared. The inner product of a vector with a code,
divided by the code's stored correction factor, is an unbiased estimate of the
cosine with a known error, so most pairs are ruled out by the estimate's upper
bound and only the others are computed exactly.

Equal vectors are compared once. Vectors that meet in a very common band are
compared in tiles of bounded size, each tile in one group of rows. A tile gives
every vector its number of links and one vector that it is connected to, never
the pairs themselves; a pair that meets in several bands counts in the first.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from starmart.llm.components import components
from starmart.llm.texts import arrow_function
from starmart.operators.joins import common_keys, lookup
from starmart.session import new_run_dir
from starmart.sources.sinks import stored_copy

TILE = 1024
"""Vectors on each side of a tile."""
DEVIATIONS = 6.0
"""Standard errors between an estimate and its upper bound."""


def bands_for(vectors: int, min_cosine: float, missed: float = 1e-4) -> tuple[int, int]:
    """(bits per band, bands) for a number of vectors.

    Unrelated vectors agree in a band about once in four tries each, and two
    vectors at ``min_cosine`` agree in none with probability ``missed``;
    closer ones still more rarely.
    """
    bits = min(32, max(8, math.ceil(math.log2(max(vectors, 1))) + 2))
    agree = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log(1 - agree)) if agree < 1 else 1


@lru_cache(maxsize=8)
def rotation(dimensions: int, size: int) -> np.ndarray:
    """A random rotation of vectors into ``size`` dimensions, at least their own, as orthonormal rows."""
    gauss = np.random.default_rng(11).standard_normal((size, dimensions))
    return np.ascontiguousarray(np.linalg.qr(gauss)[0].T)


def _codes(units: np.ndarray, bits: int, bands: int) -> tuple[np.ndarray, np.ndarray]:
    """A 32-bit number per vector and band, and each vector's inner product with its code.

    Long vectors get further bands, so that a code has a bit for every dimension at least.
    """
    bands = max(bands, math.ceil(units.shape[1] / bits))
    rotated = units @ rotation(units.shape[1], bits * bands)
    signs = (rotated > 0).reshape(len(units), bands, bits)
    codes = signs @ (1 << np.arange(bits, dtype=np.uint64))
    return codes.astype("<u4"), np.abs(rotated).sum(axis=1) / math.sqrt(bits * bands)


def _marks(vector: Column | str, bits: int, bands: int) -> Column:
    """A digest, the unit vector, the code and its correction factor; NULLs for vectors that link with nothing."""
    returns = T.StructType.fromDDL("node binary, unit binary, code binary, factor double")

    def marked(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        found = {name: np.full(len(lengths), None, dtype=object) for name in ("node", "unit", "code")}
        factors = np.full(len(lengths), np.nan)
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            entries = values[starts[rows][:, None] + np.arange(length)]
            usable = np.isfinite(entries).all(axis=1) & (entries != 0).any(axis=1)
            # Adding zero makes -0.0 and 0.0 one value.
            rows, entries = rows[usable], entries[usable] + 0.0
            # Scaled first, so that squares of very large or small entries stay in range.
            units = entries / np.abs(entries).max(axis=1, keepdims=True)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            codes, factors[rows] = _codes(units, bits, bands)
            for row, entry, unit, code in zip(rows, entries, units, codes, strict=True):
                found["node"][row] = hashlib.blake2b(entry.tobytes(), digest_size=16).digest()
                found["unit"][row], found["code"][row] = unit.tobytes(), code.tobytes()
        arrays = [pa.array(found[name], type=pa.binary()) for name in found] + [pa.array(factors)]
        return pa.StructArray.from_arrays(arrays, fields=list(to_arrow_type(returns)))

    def apply(batches):
        for batch in batches:
            parts = []
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                lengths = pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False)
                values = part.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
                parts.append(marked(values, np.cumsum(lengths) - lengths, lengths))
            yield pa.concat_arrays(parts) if parts else pa.array([], type=to_arrow_type(returns))

    return arrow_function(apply, returns)(vector)


def _bits_of(codes: np.ndarray, bits: int) -> np.ndarray:
    """Codes (rows of bands) as rows of -1 and 1."""
    signs = (codes[:, :, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return signs.reshape(len(codes), -1).astype(np.float32) * 2 - 1


def tile_links(
    units: np.ndarray, codes: np.ndarray, factors: np.ndarray, split: int, band: int, bits: int, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the linked pairs of a tile for which ``band`` is the first one that they agree in.

    With ``split`` 0 all rows are compared with each other, else the first
    ``split`` ones with the rest.
    """
    a, b = (slice(0, split), slice(split, None)) if split else (slice(None), slice(None))
    meet = codes[a, band, None] == codes[None, b, band]
    for earlier in range(band):
        meet &= codes[a, earlier, None] != codes[None, b, earlier]
    size = bits * codes.shape[1]
    rotated = units[a].astype(np.float32) @ rotation(units.shape[1], size).astype(np.float32)
    estimate = rotated @ _bits_of(codes[b], bits).T / (math.sqrt(size) * factors[b])
    error = np.sqrt((1 - np.minimum(factors[b] ** 2, 1)) / factors[b] ** 2 / max(size - 1, 1))
    meet &= estimate + DEVIATIONS * error + 1e-4 >= min_cosine
    left, right = np.nonzero(meet if split else np.triu(meet, 1))
    right = right + split
    linked = np.empty(len(left), dtype=bool)
    for i in range(0, len(left), 65_536):
        part = slice(i, i + 65_536)
        linked[part] = np.einsum("ij,ij->i", units[left[part]], units[right[part]]) >= min_cosine
    return left[linked], right[linked]


def _roots(rows: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest row that each row is connected to."""
    root = np.arange(rows)
    while True:
        low = np.minimum(root[left], root[right])
        if (root[left] == low).all() and (root[right] == low).all():
            return root
        for end in (left, right):
            np.minimum.at(root, root[end], low)
            np.minimum.at(root, end, low)
        root = root[root]


def _compared(tiles: DataFrame, bits: int, min_cosine: float) -> DataFrame:
    """Number of links and one connected node for every linked node of sorted tiles: (node, n_links, other)."""
    key = ["met", "first_block", "second_block"]

    def links(tile: pa.Table) -> pa.RecordBatch | None:
        columns = {name: tile[name].to_numpy(zero_copy_only=False) for name in ("block", "copies", "factor", "node")}
        units = np.frombuffer(b"".join(tile["unit"].to_pylist()), dtype=np.float64).reshape(len(tile), -1)
        codes = np.frombuffer(b"".join(tile["code"].to_pylist()), dtype="<u4").reshape(len(tile), -1)
        one, other = tile["first_block"][0].as_py(), tile["second_block"][0].as_py()
        split = int((columns["block"] == one).sum()) if one != other else 0
        if one != other and split in (0, len(tile)):
            return None
        left, right = tile_links(units, codes, columns["factor"], split, tile["band"][0].as_py(), bits, min_cosine)
        if not len(left):
            return None
        n_links = np.zeros(len(tile), dtype=np.int64)
        np.add.at(n_links, left, columns["copies"][right])
        np.add.at(n_links, right, columns["copies"][left])
        linked = np.union1d(left, right)
        nodes, root = columns["node"], _roots(len(tile), left, right)
        return pa.RecordBatch.from_pydict(
            {
                "node": pa.array(nodes[linked], type=pa.binary()),
                "n_links": n_links[linked],
                "other": pa.array(nodes[root[linked]], type=pa.binary()),
            }
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
            keys = np.stack([table[k].to_numpy() for k in key])
            starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()] if len(table) else [0]
            for start, end in zip(starts, starts[1:], strict=False):
                if end - start > 1 and (found := links(table.slice(start, end - start))):
                    yield found
            rest = table.slice(starts[-1])
        if rest is not None and len(rest) > 1 and (found := links(rest)):
            yield found

    ordered = tiles.repartition(*key).sortWithinPartitions(*key, "block", "node")
    return ordered.mapInArrow(compare, "node binary, n_links long, other binary")


def vector_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``min_cosine``, and group them by their links.

    Returns one row per row of ``vectors``: vec_id, n_links (other rows linked
    directly), component_id (the smallest id reachable; NULL if the group has
    none) and kept (the row names its group). No pair below ``min_cosine``
    links; a pair at the very threshold is missed once in 10,000 times, closer
    ones more rarely. Vectors of different length don't link. Rows whose label is NULL, and
    vectors that are NULL, empty, all zero or hold a NULL or non-finite entry,
    link with nothing and are their own group. Repeated rows link with each
    other.
    """
    folder = new_run_dir(vectors.sparkSession, "vector_duplicates")
    bits, bands = bands_for(vectors.count(), min_cosine)
    rows = vectors.select(
        F.col(id_column).alias("vec_id"),
        F.struct(F.col(label_column).isNotNull().alias("known"), F.xxhash64(label_column, F.size(vector_column)).alias("group")).alias("l"),
        _marks(vector_column, bits, bands).alias("m"),
    )
    node = F.when(F.col("l.known"), F.concat(F.unhex(F.lpad(F.hex("l.group"), 16, "0")), "m.node"))
    rows = stored_copy(
        rows.select("vec_id", node.alias("node"), F.col("l.group").alias("group"), "m.unit", "m.code", "m.factor"), f"{folder}/rows"
    )
    one = [F.first(c).alias(c) for c in ("group", "unit", "code", "factor")]
    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"), *one)
    nodes = stored_copy(nodes, f"{folder}/nodes")

    numbers = F.array(*[F.substring("code", 4 * band + 1, 4) for band in range(bands)])
    met = nodes.select("node", "group", F.posexplode(numbers).alias("band", "number"))
    met = met.select("node", "band", F.xxhash64("group", "band", "number").alias("met"))
    shared = met.groupBy("met").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = lookup(met, shared, ["met"], "inner", common=common_keys(met, ["met"]))
    blocks = F.ceil(F.col("members") / TILE)
    shared = shared.select("node", "met", "band", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).alias("block"))
    tiles = shared.join(nodes.select("node", "copies", "unit", "code", "factor"), "node")
    tiles = tiles.withColumn("other_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tiles = tiles.withColumn("first_block", F.least("block", "other_block")).withColumn("second_block", F.greatest("block", "other_block"))
    compared = stored_copy(_compared(tiles.drop("blocks", "other_block"), bits, min_cosine), f"{folder}/compared")

    groups = components(compared.select(F.col("node").alias("a"), F.col("other").alias("b")).distinct())
    links = compared.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    named = nodes.select("node", "copies", "first_id").join(groups, "node", "left").join(links, "node", "left")
    named = stored_copy(named.withColumn("component", F.coalesce("component", "node")), f"{folder}/named")
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = lookup(named, names, ["component"], common=common_keys(named, ["component"]))
    named = named.select("node", "component_id", (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"))
    found = lookup(rows.select("vec_id", "node"), named, ["node"], common=common_keys(rows, ["node"]))
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
