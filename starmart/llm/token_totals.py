"""Token totals by source, language and tokenizer, kept up to date by batches of changes.

Each batch is reduced to signed sums per group and written to a new folder.
One entry in a log makes it count once it is whole, and a batch that is in the
log is not committed again, so a repeated or stopped commit changes nothing.
Totals are the sums over all committed batches. Old batches can be merged into
one, which takes their place by a log entry of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.sinks import publish, publish_log

GROUP = ("source", "lang", "tokenizer")
_BATCH, _MERGE = "batch:", "merge"
_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"


def signed_sums(changes: DataFrame) -> DataFrame:
    """Signed sums per group of changes (change, source, lang, tokenizer, n_tokens, old_tokens).

    ``insert`` adds a document, ``delete`` takes it away, ``revise`` replaces
    its count ``old_tokens``; a document that changes its group is a delete
    and an insert. NULL counts are 0; rows of other changes add nothing;
    NULL groups are groups of their own.
    """
    new, old = (F.coalesce(F.col(c), F.lit(0)) for c in ("n_tokens", "old_tokens"))

    def by_change(insert: Column, delete: Column, revise: Column) -> Column:
        change = F.col("change")
        return F.when(change == "insert", insert).when(change == "delete", delete).when(change == "revise", revise).otherwise(0)

    return changes.groupBy(*GROUP).agg(
        F.sum(by_change(F.lit(1), F.lit(-1), F.lit(0))).cast("long").alias("documents"),
        F.sum(by_change(new, -new, new - old)).cast("long").alias("tokens"),
    )


def _committed(spark: SparkSession, folder: str) -> tuple[list[str], list[str]]:
    """Names of all committed batches, and the folders that hold their sums."""
    rows = publish_log(spark, folder).orderBy("published_at", "run_id").collect()  # one row per commit or merge
    merges = [row["path"] for row in rows if row["label"] == _MERGE]
    merged = [r["batch"] for r in spark.read.schema("batch string").parquet(f"{merges[-1]}/batches").collect()] if merges else []
    paths: dict[str, str] = {}
    for row in rows:
        if row["label"] != _MERGE and row["label"].removeprefix(_BATCH) not in merged:
            # Two commits of one batch at the same time: the first counts.
            paths.setdefault(row["label"].removeprefix(_BATCH), row["path"])
    return [*merged, *paths], [f"{path}/sums" for path in [*merges[-1:], *paths.values()]]


def commit_batch(changes: DataFrame, folder: str, batch: str) -> None:
    """Add a batch of changes to the totals in ``folder``; committing it again changes nothing."""
    spark = changes.sparkSession
    if batch in _committed(spark, folder)[0]:
        return
    path = f"{folder}/runs/{uuid.uuid4().hex}"
    signed_sums(changes).write.parquet(f"{path}/sums")
    publish(spark, folder, path, f"{_BATCH}{batch}")


def merge_batches(spark: SparkSession, folder: str) -> None:
    """Put the sums of all committed batches into one, so that reading the totals stays cheap.

    A batch committed meanwhile still counts. Only one merge may run at a time.
    """
    batches, paths = _committed(spark, folder)
    if len(paths) > 1:
        path = f"{folder}/runs/{uuid.uuid4().hex}"
        _summed(spark, paths).write.parquet(f"{path}/sums")
        spark.createDataFrame([(b,) for b in batches], "batch string").write.parquet(f"{path}/batches")
        publish(spark, folder, path, _MERGE)


def _summed(spark: SparkSession, paths: list[str]) -> DataFrame:
    sums = spark.read.schema(_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], _SCHEMA)
    return sums.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens per group over all committed batches; groups without documents and tokens are left out.

    A folder without batches has no totals.
    """
    return _summed(spark, _committed(spark, folder)[1]).where("documents != 0 or tokens != 0")
