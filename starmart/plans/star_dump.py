"""Move a star to another warehouse as text: table definitions, INSERT statements and key constraints.

Text values may hold anything, line breaks and semicolons included, so a line
of the dump isn't always a statement; quotes tell where one ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.integrity import LoadRejected, check_foreign_keys, check_not_null, check_primary_key
from starmart.operators.joins import lookup
from starmart.plans.star import Star
from starmart.sources.quoted_text import read_records
from starmart.sources.schemas import STAR_TABLES
from starmart.sources.sinks import write_table
from starmart.sources.tables import read_if_there, star_table_path

SCHEMA_NAME = "WAREHOUSE"
PRIMARY_KEYS = {f"dim_{name}": f"{name}_key" for name in ("customer", "seller", "article", "group", "date")}
ROWS_PER_FILE = 1_000_000
MANDATORY_FACT_KEYS = ("seller_key", "article_key", "group_key", "date_key")

_INSERT = r"(?is)\Ainsert\s+into\s+\w+\.(\w+)\s*\(([^)]*)\)\s*values\s*\((.*)\);\z"
_VALUE = r"'[^']*+(?:''[^']*+)*+'|[^',\s]+"
_CREATE = r"(?is)\Acreate\s+table\s+\w+\.(\w+)\s*\((.*)\);\z"
_PRIMARY = r"(?is)\Aalter\s+table\s+\w+\.(\w+)\s.*\sprimary\s+key\s*\((\w+)\);\z"
_FOREIGN = r"(?is)\Aalter\s+table\s+\w+\.(\w+)\s.*\sforeign\s+key\s*\((\w+)\)\s*references\s+\w+\.(\w+)\s*\((\w+)\);\z"


def _literal(column: str, dtype: T.DataType) -> Column:
    text = F.col(column).cast("string")
    quoted = F.concat(F.lit("'"), F.replace(text, F.lit("'"), F.lit("''")), F.lit("'"))
    return F.coalesce(text if isinstance(dtype, T.NumericType) else quoted, F.lit("null"))


def _definitions() -> list[str]:
    found = []
    for table, schema in STAR_TABLES.items():
        mandatory = MANDATORY_FACT_KEYS if table == "fact_sales" else (PRIMARY_KEYS[table],)
        columns = [f"{f.name} {f.dataType.simpleString()}{' not null' * (f.name in mandatory)}" for f in schema]
        found.append(f"Create table {SCHEMA_NAME}.{table} ({', '.join(columns)});".upper())
    return found


def _constraints() -> list[str]:
    found = [f"Alter table {SCHEMA_NAME}.{t} add constraint pk_{t} primary key ({k});" for t, k in PRIMARY_KEYS.items()]
    for table, key in PRIMARY_KEYS.items():
        link = f"foreign key ({key}) references {SCHEMA_NAME}.{table} ({key})"
        found.append(f"Alter table {SCHEMA_NAME}.fact_sales add constraint fk_{key} {link};")
    return [statement.upper() for statement in found]


def write_star_dump(star: Star, path: str) -> None:
    """Write all tables of a star below ``path`` as text, one statement per row.

    Rows of numbers alone, as the fact's, repeat little but the statement's
    words, so their files are compressed; each is read by one task and holds a
    limited number of rows.
    """
    spark = star.fact_sales.sparkSession
    for name, statements in (("definitions", _definitions()), ("constraints", _constraints())):
        spark.createDataFrame([(s,) for s in statements], "value string").coalesce(1).write.text(f"{path}/{name}", lineSep="\n")
    for table, schema in STAR_TABLES.items():
        start = f"Insert into {SCHEMA_NAME}.{table.upper()} ({','.join(schema.fieldNames()).upper()}) values ("
        values = F.concat_ws(", ", *[_literal(f.name, f.dataType) for f in schema])
        rows = getattr(star, table).select(F.concat(F.lit(start), values, F.lit(");")).alias("value"))
        numbers = all(isinstance(f.dataType, T.NumericType) for f in schema)
        writer = rows.write.option("maxRecordsPerFile", ROWS_PER_FILE) if numbers else rows.write
        writer.text(f"{path}/rows/{table}", compression="gzip" if numbers else "none", lineSep="\n")


def _typed(value: Column, dtype: T.DataType) -> Column:
    inner = F.replace(F.substring(value, F.lit(2), F.length(value) - 2), F.lit("''"), F.lit("'"))
    text = F.when(value.startswith("'"), inner).when(F.lower(value) != "null", value)
    return text.cast(dtype)


def _matched(statements: DataFrame, pattern: str, groups: int) -> list[tuple[str, ...]]:
    found = statements.where(F.col("statement").rlike(pattern))
    rows = found.select(*[F.lower(F.regexp_extract("statement", pattern, g + 1)).alias(f"g{g}") for g in range(groups)])
    return [tuple(row) for row in rows.collect()]


def rebuild_star(spark: SparkSession, dump: str, target: str) -> Star:
    """Build the star again from a text dump alone, below the new folder ``target``.

    Values are bound by each statement's column list. The dump's constraints
    are checked on the stored tables; a violated one raises LoadRejected.
    """
    statements = read_records(spark, dump, "'").withColumnRenamed("record", "statement")
    insert = F.col("statement").rlike(_INSERT)
    table = F.when(insert, F.lower(F.regexp_extract("statement", _INSERT, 1))).otherwise("definitions")
    write_table(statements.withColumn("table_name", table), f"{target}/statements", partition_by=["table_name"])

    def stored(name: str) -> DataFrame:
        return read_if_there(spark, T.StructType.fromDDL("statement string"), f"{target}/statements/table_name={name}")

    # One statement per table or constraint.
    definitions = stored("definitions")
    schemas = {name: T.StructType.fromDDL(columns) for name, columns in _matched(definitions, _CREATE, 2)}
    for name, schema in schemas.items():
        split = stored(name).select(
            F.split(F.lower(F.regexp_extract("statement", _INSERT, 2)), r"\s*,\s*").alias("names"),
            F.regexp_extract_all(F.regexp_extract("statement", _INSERT, 3), F.lit(_VALUE), F.lit(0)).alias("values"),
        )
        columns = [_typed(F.get("values", F.array_position("names", F.lit(f.name)) - 1), f.dataType).alias(f.name) for f in schema]
        write_table(split.select(*columns), star_table_path(target, name))
    star = Star.read(spark, target)

    failed = []
    for name, schema in schemas.items():
        mandatory = [f.name for f in schema if not f.nullable]
        failed += [f"{name}.{r['column']} is null" for r in check_not_null(getattr(star, name), mandatory).where("nulls > 0").collect()]
    for name, key in _matched(definitions, _PRIMARY, 2):
        if not check_primary_key(getattr(star, name), [key]).isEmpty():
            failed.append(f"{name}.{key} isn't unique")
    links = [(f"{t}.{k}", k, getattr(star, parent), pk) for t, k, parent, pk in _matched(definitions, _FOREIGN, 4) if t == "fact_sales"]
    orphans = check_foreign_keys(star.fact_sales, links).where("orphan_keys > 0").collect() if links else []
    failed += [f"{r['relation']} has no parent" for r in orphans]
    if failed:
        raise LoadRejected(failed)
    return star


def sales_with_members(star: Star) -> DataFrame:
    """One row per fact row with attributes of the members it points to; NULL customer columns for anonymous sales.

    The large dimensions come first: where a join has to shuffle the sales, they carry few texts yet.
    """
    rows = star.fact_sales
    for dim, key in (
        (star.dim_article.drop("group_code"), "article_key"),
        (star.dim_customer, "customer_key"),
        (star.dim_seller.drop("birth_date"), "seller_key"),
        (star.dim_group, "group_key"),
        (star.dim_date, "date_key"),
    ):
        rows = lookup(rows, dim, [key])
    return rows.select(
        "branch",
        "seller_name",
        "home_town",
        "sale_date",
        "article_no",
        "article_name",
        "group_name",
        "customer_no",
        "last_name",
        "address",
        "quantity",
        "price",
    )
