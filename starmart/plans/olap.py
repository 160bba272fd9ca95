"""Cubes over a star: descriptions and the operators that answer cube queries.

A cube is a fact with measures plus dimensions that each join to the fact on
a foreign key and expose attributes, some of them ordered into hierarchies.
Queries are DataFrame functions over that description, not MDX text.

Every operator works in two steps. First the fact is summed by the foreign
keys the query touches into *partial* measures (sums and counts only), which
Spark combines map-side; then the small result meets the dimensions and is
grouped again. Averages are carried as sum and count and divided at the very
end, so they are exact at every level and over pre-aggregated facts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup


@dataclass(frozen=True)
class Measure:
    """A cube measure: ``kind`` is 'sum', 'avg', 'count' (rows) or 'count_distinct'."""

    name: str
    kind: str
    column: str | None = None
    dtype: str | None = None

    def partials(self) -> list[Column]:
        if self.kind == "sum":
            return [F.sum(self.column).alias(f"{self.name}__s")]
        if self.kind == "avg":
            return [F.sum(self.column).alias(f"{self.name}__s"), F.count(self.column).alias(f"{self.name}__c")]
        if self.kind == "count":
            return [F.count(F.lit(1)).alias(f"{self.name}__c")]
        if self.kind == "count_distinct":
            return []
        raise ValueError(f"unknown measure kind {self.kind!r}")

    def merges(self) -> list[Column]:
        if self.kind == "sum":
            return [F.sum(f"{self.name}__s").alias(f"{self.name}__s")]
        if self.kind == "avg":
            return [F.sum(f"{self.name}__s").alias(f"{self.name}__s"), F.sum(f"{self.name}__c").alias(f"{self.name}__c")]
        if self.kind == "count":
            return [F.sum(f"{self.name}__c").alias(f"{self.name}__c")]
        return [F.count_distinct(self.column).alias(f"{self.name}__d")]

    def final(self) -> Column:
        if self.kind == "sum":
            out = F.col(f"{self.name}__s")
        elif self.kind == "avg":
            out = F.try_divide(F.col(f"{self.name}__s").cast("double"), F.col(f"{self.name}__c").cast("double"))
        elif self.kind == "count":
            out = F.coalesce(F.col(f"{self.name}__c"), F.lit(0))
        else:
            out = F.col(f"{self.name}__d")
        return (out.cast(self.dtype) if self.dtype else out).alias(self.name)


@dataclass(frozen=True)
class Hierarchy:
    """Ordered levels, top level first, under an All member."""

    name: str
    levels: tuple[str, ...]
    all_label: str = "All"


@dataclass(frozen=True)
class Dimension:
    """A dimension table joined to the fact on ``foreign_key`` = ``key``.

    With ``unknown_member`` set, fact rows whose foreign key is NULL are booked
    to a visible Unknown member instead of counting only towards All.
    """

    name: str
    table: DataFrame
    key: str
    foreign_key: str
    hierarchies: tuple[Hierarchy, ...] = ()
    unknown_member: bool = False


@dataclass(frozen=True)
class Cube:
    fact: DataFrame
    dimensions: dict[str, Dimension]
    measures: dict[str, Measure] = field(default_factory=dict)

    def pick(self, names: Sequence[str]) -> list[Measure]:
        return [self.measures[n] for n in names]

    def with_fact(self, fact: DataFrame) -> "Cube":
        return Cube(fact, self.dimensions, self.measures)


Attr = tuple[str, str]  # (dimension name, attribute column)


def partial_fact(cube: Cube, foreign_keys: Sequence[str], measures: Sequence[Measure]) -> DataFrame:
    """The fact summed by ``foreign_keys`` into partial measures (combined map-side)."""
    keys = list(dict.fromkeys(foreign_keys))
    keys += [m.column for m in measures if m.kind == "count_distinct" and m.column not in keys]
    parts = [p for m in measures for p in m.partials()]
    if not parts:
        parts = [F.count(F.lit(1)).alias("__rows")]
    return cube.fact.groupBy(*keys).agg(*parts)


def _attach(cube: Cube, partial: DataFrame, attrs: Sequence[Attr], how: str = "inner") -> DataFrame:
    """Join the partial fact to each dimension named in ``attrs`` (only those dimensions)."""
    out = partial
    by_dim: dict[str, list[str]] = {}
    for dim, col in attrs:
        by_dim.setdefault(dim, [])
        if col not in by_dim[dim]:
            by_dim[dim].append(col)
    for dim_name, cols in by_dim.items():
        dim = cube.dimensions[dim_name]
        table = dim.table.select(F.col(dim.key).alias(dim.foreign_key), *cols)
        join_how = "left" if dim.unknown_member or how == "left" else how
        out = lookup(out, table, [dim.foreign_key], join_how) if join_how == "left" else out.join(table, dim.foreign_key, join_how)
    return out


def _fks(cube: Cube, attrs: Sequence[Attr]) -> list[str]:
    return list(dict.fromkeys(cube.dimensions[d].foreign_key for d, _ in attrs))


def cube_totals(cube: Cube, measures: Sequence[str]) -> DataFrame:
    """Every dimension at All; one row, also over an empty fact."""
    ms = cube.pick(measures)
    aggs = [p for m in ms for p in m.partials()]
    aggs += [F.count_distinct(m.column).alias(f"{m.name}__d") for m in ms if m.kind == "count_distinct"]
    return cube.fact.agg(*aggs).select(*[m.final() for m in ms])


def cube_by_levels(cube: Cube, attrs: Sequence[Attr], measures: Sequence[str]) -> DataFrame:
    """Cells at the given attributes (pass a level with its ancestors to identify it by path).

    Only cells with fact rows appear.
    """
    ms = cube.pick(measures)
    partial = partial_fact(cube, _fks(cube, attrs), ms)
    joined = _attach(cube, partial, attrs)
    cols = list(dict.fromkeys(c for _, c in attrs))
    return joined.groupBy(*cols).agg(*[x for m in ms for x in m.merges()]).select(*cols, *[m.final() for m in ms])


def cube_rollup(
    cube: Cube, path: Sequence[Attr], measures: Sequence[str], level_names: Sequence[str], all_name: str = "all"
) -> DataFrame:
    """Totals at every level of a hierarchy path, top first, plus the All member.

    ``level`` names the row's level; columns below it are NULL, so a rolled-up
    column is never mistaken for a real NULL value. The All row is always
    present, also for an empty fact.
    """
    ms = cube.pick(measures)
    partial = partial_fact(cube, _fks(cube, path), ms)
    joined = _attach(cube, partial, path)
    cols = [c for _, c in path]
    merges = [x for m in ms for x in m.merges()]
    levels = None
    for depth in range(1, len(cols) + 1):
        keep = cols[:depth]
        part = joined.groupBy(*keep).agg(*merges).select(
            F.lit(level_names[depth - 1]).alias("level"),
            *[F.col(c) if c in keep else F.lit(None).cast(joined.schema[c].dataType).alias(c) for c in cols],
            *[m.final() for m in ms],
        )
        levels = part if levels is None else levels.unionByName(part)
    top = partial.agg(*merges).select(
        F.lit(all_name).alias("level"),
        *[F.lit(None).cast(joined.schema[c].dataType).alias(c) for c in cols],
        *[m.final() for m in ms],
    )
    return top.unionByName(levels)


def cube_drill_down(
    cube: Cube, dimension: str, path: dict[str, object], child: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """The children of one member: every dimension member under ``path``, with or without sales."""
    ms = cube.pick(measures)
    dim = cube.dimensions[dimension]
    cond = F.lit(True)
    for col, value in path.items():
        cond = cond & (F.col(col) == F.lit(value))
    members = dim.table.where(cond).select(F.col(dim.key).alias(dim.foreign_key), *path.keys(), *child)
    partial = partial_fact(cube.with_fact(cube.fact.join(members.select(dim.foreign_key), dim.foreign_key, "left_semi")), [dim.foreign_key], ms)
    joined = members.join(partial, dim.foreign_key, "left")
    cols = [*path.keys(), *child]
    return joined.groupBy(*cols).agg(*[x for m in ms for x in m.merges()]).select(*cols, *[m.final() for m in ms])


def cube_slice(cube: Cube, members: dict[str, dict[str, object]], measures: Sequence[str]) -> DataFrame:
    """Measures at one member tuple; unconstrained dimensions stay at All. Always one row."""
    ms = cube.pick(measures)
    fact = cube.fact
    for dim_name, values in members.items():
        dim = cube.dimensions[dim_name]
        cond = F.lit(True)
        for col, value in values.items():
            cond = cond & (F.col(col) == F.lit(value))
        keys = dim.table.where(cond).select(F.col(dim.key).alias(dim.foreign_key))
        fact = fact.join(keys, dim.foreign_key, "left_semi")
    return cube_totals(cube.with_fact(fact), [m.name for m in ms])


def cube_members(cube: Cube, dimension: str, attribute: str, measures: Sequence[str]) -> DataFrame:
    """The All member, every member of ``attribute`` (also without sales) and the Unknown member.

    member_type is 'all', 'member' values or 'unknown'; members without sales
    have empty (NULL) measures; the Unknown row collects fact rows whose key
    is NULL. Members plus Unknown add up to All.
    """
    ms = cube.pick(measures)
    dim = cube.dimensions[dimension]
    partial = partial_fact(cube, [dim.foreign_key], ms)
    merges = [x for m in ms for x in m.merges()]
    finals = [m.final() for m in ms]
    members = dim.table.select(F.col(dim.key).alias(dim.foreign_key), attribute)
    per_member = (
        members.join(partial.where(F.col(dim.foreign_key).isNotNull()), dim.foreign_key, "left")
        .groupBy(attribute)
        .agg(*merges)
        .select(F.lit("member").alias("member_type"), F.col(attribute), *finals)
    )
    null_attr = F.lit(None).cast(members.schema[attribute].dataType).alias(attribute)
    total = partial.agg(*merges).select(F.lit("all").alias("member_type"), null_attr, *finals)
    unknown = (
        partial.where(F.col(dim.foreign_key).isNull())
        .agg(*merges)
        .select(F.lit("unknown").alias("member_type"), null_attr, *finals)
    )
    return total.unionByName(per_member).unionByName(unknown)


def cube_unknown_member(cube: Cube, dimension: str, attribute: str, measures: Sequence[str]) -> DataFrame:
    """Cells by ``attribute`` with fact rows lacking the dimension booked to an Unknown member.

    ``is_unknown`` separates the Unknown member from a member whose attribute
    is NULL. Only cells with fact rows appear.
    """
    ms = cube.pick(measures)
    dim = cube.dimensions[dimension]
    partial = partial_fact(cube, [dim.foreign_key], ms)
    table = dim.table.select(F.col(dim.key).alias(dim.foreign_key), attribute)
    joined = lookup(partial, table, [dim.foreign_key], "left").withColumn(
        "is_unknown", F.col(dim.foreign_key).isNull()
    )
    return joined.groupBy(attribute, "is_unknown").agg(*[x for m in ms for x in m.merges()]).select(
        attribute, "is_unknown", *[m.final() for m in ms]
    )


def cube_preaggregate(
    cube: Cube, grain: Sequence[Attr], measures: Sequence[str], names_members: bool = False
) -> DataFrame:
    """The fact summed to ``grain`` with partial measures kept as sums and counts.

    The result can replace the detail fact for queries at or above the grain.
    With ``names_members`` the grain holds a natural key of each of its
    dimensions, so the sums by foreign key are final and aren't shuffled again.
    """
    ms = cube.pick(measures)
    partial = partial_fact(cube, _fks(cube, grain), ms)
    joined = _attach(cube, partial, grain)
    cols = [c for _, c in grain]
    if names_members:
        return joined.select(*cols, *[c for c in partial.columns if c not in _fks(cube, grain)])
    return joined.groupBy(*cols).agg(*[x for m in ms for x in m.merges()])
