import datetime as dt
from decimal import Decimal as D

from pyspark.sql import types as T

from starmart.sources import delimited, sinks
from starmart.sources.insert_dump import read_insert_dump


def test_insert_dump_binds_by_column_list_and_quarantines_bad_lines(spark):
    # Made-up dump lines for the test, including truncated and malformed ones.
    lines = [
        (1, "f.sql", "-- comment"),
        (2, "f.sql", "CREATE TABLE FACT_SALES (QUANTITY NUMBER(*,0));"),
        (3, "f.sql", "INSERT INTO FACT_SALES (CUSTOMER_KEY, SELLER_KEY, ARTICLE_KEY, GROUP_KEY, DATE_KEY, QUANTITY, PRICE) VALUES (3,1,2,1,27,2,4.16);"),
        (4, "f.sql", "insert into fact_sales (PRICE,QUANTITY,DATE_KEY,GROUP_KEY,ARTICLE_KEY,SELLER_KEY,CUSTOMER_KEY) values (1.5,1,28,2,3,4,NULL);"),
        (5, "f.sql", "INSERT INTO FACT_SALES (CUSTOMER_KEY, SELLER_KE"),
        (6, "f.sql", "INSERT INTO FACT_SALES (CUSTOMER_KEY, PRICE) VALUES (1, 4.167);"),
        (7, "f.sql", "INSERT INTO FACT_SALES (CUSTOMER_KEY, PRICE) VALUES (1);"),
        (8, "f.sql", "COMMIT;"),
        (9, "f.sql", "INSERT INTO FACT_SALES (CUSTOMER_KEY, SELLER_KEY, ARTICLE_KEY, GROUP_KEY, DATE_KEY, QUANTITY, PRICE) VALUES (3,1,2,1,27,2,4.16);"),
    ]
    df = spark.createDataFrame(lines, "line_no long, file_name string, line string")
    rows, quarantine = read_insert_dump(df)
    got = {r["line_no"]: r for r in rows.collect()}
    assert sorted(got) == [3, 4, 9]
    assert (got[4]["customer_key"], got[4]["seller_key"], got[4]["date_key"], got[4]["price"]) == (None, 4, 28, D("1.50"))
    assert got[3]["price"] == D("4.16") and got[3]["quantity"] == 2
    bad = {r["line_no"]: r["parse_error"] for r in quarantine.collect()}
    assert bad == {5: "incomplete_statement", 6: "unparsable_value", 7: "value_count_mismatch"}


def test_read_delimited_binds_by_position_and_trims(spark, out_dir):
    path = f"{out_dir}/customers.txt"
    # Made-up customer file with blanks after the separators and a renamed header.
    with open(path, "w", encoding="utf-8") as f:
        f.write("Nr, Vorname, Name, Strasse, PLZ, Ort\n1, Ann, Berg, Weg 1, 01234, Köln\n2, Bea, , Platz 2, 50667, Bonn \n")
    schema = T.StructType(
        [T.StructField(n, T.LongType() if n == "customer_no" else T.StringType()) for n in
         ["customer_no", "first_name", "last_name", "street", "postcode", "city"]]
    )
    out = delimited.read_delimited(spark, path, schema, sep=",").orderBy("customer_no").collect()
    assert [tuple(r) for r in out] == [(1, "Ann", "Berg", "Weg 1", "01234", "Köln"), (2, "Bea", None, "Platz 2", "50667", "Bonn")]


def test_snapshot_is_replaced_whole(spark, out_dir):
    first = spark.createDataFrame([(1,), (2,)], "x int")
    snap = sinks.materialize(first, f"{out_dir}/snap", "numbers")
    assert sorted(r[0] for r in snap.collect()) == [1, 2]
    sinks.materialize(spark.createDataFrame([(3,)], "x int"), f"{out_dir}/snap", "numbers")
    assert [r[0] for r in sinks.read_snapshot(spark, f"{out_dir}/snap", "numbers").collect()] == [3]


def test_a_view_follows_its_tables_in_every_session(spark, out_dir):
    sinks.reset_tables(spark, ["numbers_source"])
    sinks.create_table(spark, "numbers_source", T.StructType.fromDDL("x int, y int"), f"{out_dir}/numbers")
    view = sinks.create_view(spark, "numbers_view", "SELECT x FROM numbers_source", "numbers")
    assert view.collect() == []
    sinks.append_rows(spark.createDataFrame([(1, 5)], "y int, x int"), "numbers_source")
    other = spark.newSession()
    assert [r[0] for r in other.table("numbers_view").collect()] == [5]
    assert (sinks.view_source(other, "numbers_view"), sinks.view_source(other, "no_such_view")) == ("numbers", None)


def test_clustered_write_keeps_rows_and_partitions_by_month(spark, out_dir):
    rows = [(f"2021-0{m}", m, i) for m in (1, 2, 3) for i in range(20)] + [("2021-01", 1, 0)]
    df = spark.createDataFrame(rows, "sale_month string, a int, b int")
    sinks.write_clustered(df, f"{out_dir}/clustered", "sale_month", ["a", "b"], files_per_write=4, bloom_filter_columns=["b"])
    back = spark.read.parquet(f"{out_dir}/clustered").select("sale_month", "a", "b")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    stats = sinks.file_key_statistics(back, ["a"]).collect()
    assert sum(r["rows"] for r in stats) == len(rows)


def test_customer_file_keeps_records_that_do_not_fit(spark, out_dir):
    header = "Kundennummer, Vorname, Name, Strasse, PLZ, Ort"
    # Made-up deliveries, some of them damaged.
    records = {
        '7, Ann ,"Berg, jun.","Weg ""1""\n\nHinterhaus",01234,': (7, "Ann", "Berg, jun.", 'Weg "1"\n\nHinterhaus', "01234", None, None),
        "8,Bea,Tal,Platz 2": "fields",
        "8,Bea,Tal,Platz 2,1,Bonn,": "fields",
        "x9,Bea,Tal,Platz 2,50667,Bonn": "number",
        ",,,,,": "number",
        "1.5,,,,,": "number",
        "99999999999999999999,,,,,": "number",
        "10,,,,123456,": "width",
        '11,"' + "x" * 51 + '\r\n",,,,': "width",
        "12,,,,,": (12, None, None, None, None, None, None),
    }
    spark.createDataFrame([(r,) for r in [header, *records]], "value string").coalesce(1).write.text(f"{out_dir}/file", lineSep="\n")
    found = delimited.import_customer_file(spark, f"{out_dir}/file", header, out_dir, f"{out_dir}/run").collect()
    want = [(None,) * 6 + (v, k) if isinstance(v, str) else (*v, None) for k, v in records.items()]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert spark.read.parquet(f"{out_dir}/run").where("table_name = 'customers'").count() == 2
