"""Loading a text dump of INSERT statements.

Another warehouse exported its fact table as SQL text, one ``INSERT INTO
FACT_SALES (columns) VALUES (values);`` per line between DDL and COMMIT lines.
The dump is read as a table of lines and parsed with built-in expressions:
row-local work with no shuffle, so it scales with the number of lines. Values
bind to columns by the statement's own column list, never by position in the
table. Lines that start an INSERT but do not parse completely are kept apart
in a quarantine with the reason, instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns of the exported fact table and the type each value must parse to.
FACT_EXPORT_COLUMNS = {
    "CUSTOMER_KEY": "bigint",
    "SELLER_KEY": "bigint",
    "ARTICLE_KEY": "bigint",
    "GROUP_KEY": "bigint",
    "DATE_KEY": "bigint",
    "QUANTITY": "int",
    "PRICE": "decimal(6,2)",
}
# Keys that the exported table declares NOT NULL.
MANDATORY_KEYS = ("seller_key", "article_key", "group_key", "date_key")

_INSERT_START = r"(?i)^\s*insert\b"
_STATEMENT = r"(?i)^\s*insert\s+into\s+fact_sales\s*\(([^()]*)\)\s*values\s*\(([^()]*)\)\s*;\s*$"
_INTEGER = r"^[+-]?[0-9]+$"
_MONEY = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"


def _parsed_value(raw: Column, dtype: str) -> tuple[Column, Column]:
    """(typed value, ok flag) of one column's raw text; an unlisted column is NULL."""
    is_null_word = F.lower(raw) == F.lit("null")
    pattern = _MONEY if dtype.startswith("decimal") else _INTEGER
    typed = F.when(raw.isNull() | is_null_word, F.lit(None).cast(dtype)).otherwise(
        F.when(raw.rlike(pattern), raw.try_cast(dtype))
    )
    ok = raw.isNull() | is_null_word | typed.isNotNull()
    return typed, ok


def parse_insert_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Classify and parse dump lines.

    Adds ``is_insert`` (the line starts an INSERT), the seven typed fact
    columns and ``parse_error`` (NULL for a complete, well-formed statement).
    """
    line = F.col(line_col)
    # Regex splits instead of per-element lambdas keep the projection in
    # generated code: blanks around separators go with the separator. The
    # split arrays are computed once in their own projection and referenced
    # by every later expression.
    split = lines.select(
        "*",
        line.rlike(_INSERT_START).alias("is_insert"),
        line.rlike(_STATEMENT).alias("__complete"),
        F.split(F.upper(F.trim(F.regexp_extract(line, _STATEMENT, 1))), r"\s*,\s*").alias("__names"),
        F.split(F.trim(F.regexp_extract(line, _STATEMENT, 2)), r"\s*,\s*").alias("__values"),
    )
    names, values = F.col("__names"), F.col("__values")
    positions = split.select(
        *lines.columns,
        "is_insert",
        "__complete",
        "__names",
        F.size(values).alias("__value_count"),
        *[F.get(values, F.array_position(names, F.lit(c)) - 1).alias(f"__raw_{c}") for c in FACT_EXPORT_COLUMNS],
    )
    parsed, oks = {}, []
    for column, dtype in FACT_EXPORT_COLUMNS.items():
        typed, ok = _parsed_value(F.col(f"__raw_{column}"), dtype)
        parsed[column.lower()] = typed
        oks.append(ok)
    values_ok = oks[0]
    for ok in oks[1:]:
        values_ok = values_ok & ok
    counts_match = F.size(names) == F.col("__value_count")
    known = F.size(F.array_except(names, F.array(*[F.lit(c) for c in FACT_EXPORT_COLUMNS]))) == 0
    error = (
        F.when(~F.col("__complete"), F.lit("incomplete_statement"))
        .when(~counts_match, F.lit("value_count_mismatch"))
        .when(F.size(F.array_distinct(names)) != F.size(names), F.lit("duplicate_column"))
        .when(~known, F.lit("unknown_column"))
        .when(~values_ok, F.lit("unparsable_value"))
    )
    return positions.select(*lines.columns, "is_insert", error.alias("parse_error"), *[v.alias(k) for k, v in parsed.items()])


def parsed_rows(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    """The fact rows of parsed dump lines: complete, well-formed INSERT statements only."""
    keep = [c for c in parsed.columns if c not in (line_col, "is_insert", "parse_error", *[k.lower() for k in FACT_EXPORT_COLUMNS])]
    return parsed.where(F.col("is_insert") & F.col("parse_error").isNull()).select(
        *keep, *[c.lower() for c in FACT_EXPORT_COLUMNS]
    )


def quarantined_lines(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    """The INSERT lines that failed to parse, with the reason."""
    keep = [c for c in parsed.columns if c not in ("is_insert", "parse_error", *[k.lower() for k in FACT_EXPORT_COLUMNS])]
    return parsed.where(F.col("is_insert") & F.col("parse_error").isNotNull()).select(*keep, "parse_error")


def read_insert_dump(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split dump lines into parsed fact rows and quarantined INSERT lines.

    Returns (rows, quarantine). ``rows`` keeps every column of ``lines`` except
    the text and adds the typed fact columns; identical statements stay
    identical rows. ``quarantine`` holds the INSERT lines that failed, with
    the reason. Comment, blank and DDL lines go to neither. When both outputs
    are written, write the result of ``parse_insert_lines`` once and split
    that, so every line is parsed a single time.
    """
    parsed = parse_insert_lines(lines, line_col)
    return parsed_rows(parsed, line_col), quarantined_lines(parsed, line_col)
