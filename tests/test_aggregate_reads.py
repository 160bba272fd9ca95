"""Cube queries over the stored aggregate read the published version instead of rebuilding it."""

from starmart import jobs


def test_cube_query_reads_the_published_aggregate(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    stored = jobs.preaggregate_receipt_cube_job(spark, folder)
    cells = jobs.receipt_cube_from_aggregate_job(spark, folder)
    folder_of = {f.split("/data/")[0] for f in stored.inputFiles()}
    assert {f.split("/months/")[0] for f in cells.inputFiles()} == folder_of
    assert cells.count() > 0
