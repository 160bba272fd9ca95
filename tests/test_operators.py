import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.functions import blank_to_null, key_to_date, round_half_up_ratio
from starmart.operators import cleanse, integrity, joins
from starmart.operators.analytics import rank_by, share_of_total
from starmart.operators.keys import assign_surrogate_keys, extend_surrogate_keys
from starmart.sources.schemas import RECEIPT_LINES


def test_round_half_up_ratio_is_exact(spark):
    rows = [(2, 3), (1, 3), (1, 2000), (1, 2002), (-2, 3), (5, 0), (None, 3), (1, None)]
    df = spark.createDataFrame(rows, "a long, b long")
    out = [r[0] for r in df.select(round_half_up_ratio("a", "b", 3)).collect()]
    assert out == [0.667, 0.333, 0.001, 0.0, -0.667, None, None, None]


def test_round_half_up_ratio_on_cents(spark):
    df = spark.createDataFrame([(D("0.05"), D("100.00")), (D("1.00"), D("3.00"))], "a decimal(27,2), b decimal(27,2)")
    out = [r[0] for r in df.select(round_half_up_ratio("a", "b", 3, scale=2)).collect()]
    assert out == [0.001, 0.333]


def test_key_to_date_rejects_non_dates(spark):
    df = spark.createDataFrame([(20230228,), (20230230,), (2022035,), (None,), (20240229,)], "k int")
    out = [r[0] for r in df.select(key_to_date("k")).collect()]
    assert out == [dt.date(2023, 2, 28), None, None, None, dt.date(2024, 2, 29)]


def test_blank_to_null_trims_spaces_only(spark):
    df = spark.createDataFrame([("  a b ",), ("   ",), ("",), (None,), ("\tx",)], "s string")
    assert [r[0] for r in df.select(blank_to_null("s")).collect()] == ["a b", None, None, None, "\tx"]


def test_resolve_chains_follows_chains_and_blanks_cycles(spark):
    recodes = spark.createDataFrame(
        [(1, 2, None), (2, 3, None), (3, 4, None), (10, 11, None), (11, 10, None), (20, 20, None), (30, 10, None), (40, 41, None)],
        "bad_article_no long, good_article_no long, noted_on date",
    )
    out = {r[0]: (r[1], r[2]) for r in cleanse.resolve_chains(recodes).collect()}
    assert out == {
        1: (4, 3),
        2: (4, 2),
        3: (4, 1),
        10: (None, None),
        11: (None, None),
        20: (None, None),
        30: (None, None),
        40: (41, 1),
    }


def _lines(spark, rows):
    return spark.createDataFrame(rows, RECEIPT_LINES)


def test_cleanse_receipts_applies_every_rule_in_order(spark):
    ts = dt.datetime(2021, 5, 1, 12, 0)
    rows = [
        ("  A  ", dt.date(2121, 3, 5), 5, 1, D("1200.00"), " Ada ", 7, ts),  # made-up dirty line
        ("", dt.date(2021, 3, 5), 1, 1, D("1.00"), "Bo", None, ts),
        (None, None, None, None, None, None, None, ts),
        ("B", dt.date(2021, 3, 5), 1, None, None, "", 999, ts),
        ("B", dt.date(2021, 3, 5), 1, None, None, "", 999, ts),
    ]
    recodes = spark.createDataFrame([(5, 6, None), (6, 8, None)], "bad_article_no long, good_article_no long, noted_on date")
    customers = spark.createDataFrame([(7,), (None,)], "customer_no long").selectExpr(
        "customer_no", "'x' first_name", "'y' last_name", "'s' street", "'01234' postcode", "'c' city"
    )
    out = cleanse.cleanse_receipts(_lines(spark, rows), recodes, customers).collect()
    assert len(out) == 3
    first = [r for r in out if r["branch"] == "A"][0]
    assert (first["sale_date"], first["article_no"], first["price"], first["seller_name"], first["customer_no"]) == (
        dt.date(2021, 3, 5),
        8,
        D("1.49"),
        "Ada",
        7,
    )
    repeated = [r for r in out if r["branch"] == "B"]
    assert len(repeated) == 2 and all(r["customer_no"] is None and r["seller_name"] is None for r in repeated)


def test_impute_outliers_uses_the_most_common_ordinary_price_lower_on_ties(spark):
    ts = dt.datetime(2021, 1, 1)
    rows = [
        ("A", None, 1, 1, D("2.00"), "x", None, ts),
        ("A", None, 1, 1, D("3.00"), "x", None, ts),
        ("A", None, 1, 1, D("1500.00"), "x", None, ts),
        ("A", None, 2, 1, D("1500.00"), "x", None, ts),
        ("A", None, None, 1, D("1500.00"), "x", None, ts),
    ]
    out = [r["price"] for r in cleanse.impute_outliers(_lines(spark, rows), "price", D("1000.00"), "article_no").collect()]
    assert sorted(out, key=repr) == sorted([D("2.00"), D("3.00"), D("2.00"), None, None], key=repr)


def test_remap_codes_applies_once(spark):
    ts = dt.datetime(2021, 1, 1)
    rows = [("A", None, 5, 1, None, "x", None, ts), ("A", None, None, 1, None, "x", None, ts)]
    recodes = spark.createDataFrame([(5, 6, None), (6, 8, None)], "bad_article_no long, good_article_no long, noted_on date")
    out = [r["article_no"] for r in cleanse.remap_codes(_lines(spark, rows), "article_no", recodes, "bad_article_no", "good_article_no").collect()]
    assert sorted(out, key=repr) == sorted([6, None], key=repr)


def test_surrogate_keys_are_dense_and_independent_of_partitioning(spark):
    df = spark.createDataFrame([(i, f"n{i % 7}") for i in range(500)], "no long, name string")
    a = {r["no"]: r["k"] for r in assign_surrogate_keys(df, ["no"], "k", buckets=5).collect()}
    b = {r["no"]: r["k"] for r in assign_surrogate_keys(df.repartition(13), ["no"], "k", buckets=5).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 501))
    new = spark.createDataFrame([(i, "m") for i in range(495, 510)], "no long, name string")
    added = {r["no"]: r["k"] for r in extend_surrogate_keys(df.select("no").withColumn("k", F.lit(None).cast("long")).limit(0).unionByName(
        assign_surrogate_keys(df, ["no"], "k", buckets=5).select("no", "k")), new, ["no"], "k").collect()}
    assert sorted(added) == list(range(500, 510)) and sorted(added.values()) == list(range(501, 511))


def test_rank_by_matches_a_single_partition_rank(spark):
    random.seed(7)
    data = [(random.choice(["m1", "m2", "m3"]), random.choice([None, *range(30)])) for _ in range(400)]
    data += [("m1", 5)] * 150  # a value that holds a large share of the rows
    df = spark.createDataFrame(data, "part string, v long")
    for parts in ([], ["part"]):
        w = Window.partitionBy(*parts).orderBy(F.col("v").desc_nulls_first()) if parts else Window.orderBy(F.col("v").desc_nulls_first())
        expected = sorted((tuple(r) for r in df.withColumn("rank", F.rank().over(w)).collect()), key=repr)
        got = sorted((tuple(r) for r in rank_by(df, "v", parts, "rank", buckets=4).collect()), key=repr)
        assert got == expected


def test_share_of_total_keeps_null_partitions_apart(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, None), ("b", 0)], "p string, v long")
    got = sorted((tuple(r) for r in share_of_total(df, "v", ["p"]).collect()), key=repr)
    assert got == sorted([("a", 1, 0.333), ("a", 2, 0.667), (None, 3, 1.0), (None, None, None), ("b", 0, None)], key=repr)


def test_not_in_has_sql_semantics(spark):
    probes = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    assert sorted(r[0] for r in joins.not_in(probes, spark.createDataFrame([(1,)], "k long"), "k").collect()) == [2]
    assert joins.not_in(probes, spark.createDataFrame([(1,), (None,)], "k long"), "k").count() == 0
    assert joins.not_in(probes, spark.createDataFrame([], "k long"), "k").count() == 3


def test_lookup_spreads_null_keys_and_keeps_them(spark):
    left = spark.createDataFrame([(None, i) for i in range(50)] + [(1, 99)], "k long, v long")
    right = spark.createDataFrame([(1, "one")], "k long, name string")
    out = joins.lookup(left, right, ["k"]).collect()
    assert len(out) == 51 and sum(1 for r in out if r["name"] == "one") == 1


def test_check_foreign_keys_counts_nulls_and_orphans(spark):
    fact = spark.createDataFrame([(1, 1), (None, 1), (9, 1), (9, None)], "a long, b long")
    dim = spark.createDataFrame([(1,)], "k long")
    out = {r[0]: tuple(r[1:]) for r in integrity.check_foreign_keys(fact, [("a", "a", dim, "k"), ("b", "b", dim, "k")]).collect()}
    assert out == {"a": (4, 1, 2), "b": (4, 1, 0)}


def test_check_hierarchy_lists_sorted_parents(spark):
    df = spark.createDataFrame([("x", "B"), ("x", "A"), ("x", "A"), ("y", "A"), ("z", None)], "c string, p string")
    out = [tuple(r) for r in integrity.check_hierarchy(df, "c->p", F.col("c"), F.col("p")).collect()]
    assert out == [("c->p", "x", 2, ["A", "B"])]


def test_lookup_spreads_copies_with_null_keys_over_join_tasks(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # One anonymous line delivered 4000 times over eight input tasks, plus one keyed line.
        copies = spark.range(4000).repartition(8).select(F.lit(None).cast("long").alias("customer_no"), F.lit(3).alias("quantity"))
        left = copies.unionByName(spark.createDataFrame([(7, 1)], "customer_no long, quantity int"))
        right = spark.createDataFrame([(7, 70)], "customer_no long, customer_key long")
        joined = joins.lookup(left, right, ["customer_no"])
        tasks = joined.where(F.col("customer_no").isNull()).select(F.spark_partition_id().alias("task")).distinct().count()
        assert tasks > 1
        assert joined.count() == 4001
        assert joined.where(F.col("customer_key") == 70).count() == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_a_common_unknown_card_is_spread_over_join_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    previous = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        # One unknown and one known card on a third of all lines each.
        card = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 3 == 1, 5).otherwise(F.col("id"))
        lines = spark.range(6000, numPartitions=8).select(card.alias("customer_no"), "id")
        customers = spark.range(3000).select(F.col("id").alias("customer_no"))
        found = joins.lookup(lines, customers, ["customer_no"], common=joins.common_keys(lines, ["customer_no"]))
        for common in (-1, 5):
            tasks = found.where(F.col("customer_no") == common).select(F.spark_partition_id()).distinct()
            assert tasks.count() > 1
        cleaned = cleanse.nullify_unknown_keys(lines, "customer_no", customers, "customer_no")
        assert cleaned.count() == 6000
        assert cleaned.where("customer_no IS NULL").count() == 2000 + 1000
        assert cleaned.where("customer_no = 5").count() == 2000 + 1
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def test_share_of_total_spreads_a_hot_partition_over_join_tasks(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        hot = spark.range(4000).select(F.lit("01-2020").alias("month"), F.col("id").alias("customer"), F.lit(2).alias("units"))
        df = hot.unionByName(spark.createDataFrame([("02-2020", 1, 5), (None, 2, 3)], "month string, customer long, units int"))
        shares = share_of_total(df, "units", ["month"])
        tasks = shares.where(F.col("month") == "01-2020").select(F.spark_partition_id()).distinct().count()
        assert tasks > 1
        got = {(r["month"], r["share"]) for r in shares.select("month", "share").distinct().collect()}
        assert got == {("01-2020", 0.0), ("02-2020", 1.0), (None, 1.0)}
        assert shares.count() == 4002
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_rank_by_spreads_a_common_value_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    previous = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        same = spark.range(4000, numPartitions=8).select(F.lit(5).cast("long").alias("v"))
        ranked = rank_by(same.unionByName(spark.createDataFrame([(9,), (1,)], "v long")), "v", buckets=4)
        assert ranked.where("v = 5").select(F.spark_partition_id()).distinct().count() > 1
        assert {tuple(r) for r in ranked.distinct().collect()} == {(9, 1), (5, 2), (1, 4002)}
        assert ranked.count() == 4002
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def test_lookup_reads_only_the_columns_asked_for(spark, out_dir):
    spark.range(5).selectExpr("id AS k", "id AS v", "id AS unused").write.parquet(f"{out_dir}/lines")
    names = spark.createDataFrame([(1, "one")], "k long, name string")
    found = joins.lookup(spark.read.parquet(f"{out_dir}/lines"), names, ["k"]).select("v", "name")
    assert "unused" not in found._jdf.queryExecution().executedPlan().toString()
