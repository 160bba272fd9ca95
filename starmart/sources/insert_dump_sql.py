"""Reference SQL (DuckDB dialect) for parsing the INSERT dump."""

_STATEMENT = r"(?i)^\s*insert\s+into\s+fact_sales\s*\(([^()]*)\)\s*values\s*\(([^()]*)\)\s*;\s*$"
_INTEGER = r"^[+-]?[0-9]+$"
_MONEY = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"


def _typed(column: str, dtype: str) -> str:
    pattern = _MONEY if dtype.startswith("DECIMAL") else _INTEGER
    raw = f"vals[list_position(names, '{column}')]"
    return (
        f"CASE WHEN {raw} IS NULL OR lower({raw}) = 'null' THEN NULL "
        f"WHEN regexp_matches({raw}, '{pattern}') THEN TRY_CAST({raw} AS {dtype}) END"
    )


_COLUMNS = {
    "CUSTOMER_KEY": "BIGINT",
    "SELLER_KEY": "BIGINT",
    "ARTICLE_KEY": "BIGINT",
    "GROUP_KEY": "BIGINT",
    "DATE_KEY": "BIGINT",
    "QUANTITY": "INTEGER",
    "PRICE": "DECIMAL(6,2)",
}

_typed_cols = ",\n       ".join(f"{_typed(c, t)} AS {c.lower()}" for c, t in _COLUMNS.items())
_raw_ok = " AND ".join(
    f"(vals[list_position(names, '{c}')] IS NULL OR lower(vals[list_position(names, '{c}')]) = 'null' "
    f"OR {c.lower()} IS NOT NULL)"
    for c in _COLUMNS
)
_known = ", ".join(f"'{c}'" for c in _COLUMNS)

IMPORT_FACT_EXPORT_SQL = f"""
WITH p AS (
    SELECT line_no, file_name, line,
           regexp_matches(line, '{_STATEMENT}') AS complete,
           list_transform(string_split(regexp_extract(line, '{_STATEMENT}', 1), ','), lambda x: upper(trim(x))) AS names,
           list_transform(string_split(regexp_extract(line, '{_STATEMENT}', 2), ','), lambda x: trim(x)) AS vals
    FROM fact_export_lines
),
t AS (
    SELECT line_no, file_name, complete, names, vals,
       {_typed_cols}
    FROM p
)
SELECT line_no, file_name, customer_key, seller_key, article_key, group_key, date_key, quantity, price
FROM t
WHERE complete AND len(names) = len(vals) AND len(list_distinct(names)) = len(names)
  AND list_bool_and(list_transform(names, lambda n: n IN ({_known})))
  AND {_raw_ok}
"""
