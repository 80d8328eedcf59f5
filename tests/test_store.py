"""Stored tables: replaced groups, stopped and repeated runs, and row numbers over many rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from karatflow.operators.rollup import read_weight
from karatflow.sources import store, tables
from karatflow.streaming import books


def test_withdrawn_group_is_emptied_and_stopped_run_changes_nothing(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="kf-store-"), "t")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "batch_id bigint, error string")
    store.replace_groups(spark, rows, rows, path)
    store.replace_groups(spark, rows.limit(0), rows.filter("batch_id = 1"), path)
    assert [tuple(r) for r in store.read_groups(spark, path).collect()] == [(2, "b")]
    # A run that stopped after its rows and before its log entry.
    rows.write.parquet(os.path.join(path, "rows", "version=vstopped"))
    assert [tuple(r) for r in store.read_groups(spark, path).collect()] == [(2, "b")]


def test_versions_are_merged_and_readers_open_only_live_ones(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="kf-merge-"), "t")
    for n in range(7):
        rows = spark.createDataFrame([(n % 3, n), (10 + n, n)], "batch_id bigint, n int")
        store.replace_groups(spark, rows, rows, path, merged_every=3)
    want = {(4 % 3, 4), (5 % 3, 5), (6 % 3, 6), *((10 + n, n) for n in range(7))}
    found = store.read_groups(spark, path)
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(want)
    assert len({os.path.dirname(f) for f in found.inputFiles() if "version=" in f}) <= 3
    assert len(os.listdir(os.path.join(path, "rows"))) > 7


def test_the_package_is_shipped_wherever_the_checkpoint_folder_is(spark):
    from karatflow import session

    session._SHIPPED.clear()
    session.ship_package(spark)
    (folder,) = session._SHIPPED.values()
    assert [f.startswith("karatflow-") and f.endswith(".zip") for f in os.listdir(folder.name)] == [True]

    def look(batches):
        import sys

        for batch in batches:
            yield batch.assign(found=any("karatflow-" in p and p.endswith(".zip") for p in sys.path))[["found"]]

    assert spark.range(4).repartition(2).mapInPandas(look, "found boolean").where("found").count() == 4


def test_intake_counts_positions_whose_counts_were_not_written(spark):
    work = tempfile.mkdtemp(prefix="kf-intake-")
    batch = spark.sql("select 1L batch_id, 1 file_no, id row_no, timestamp'2025-01-02 03:04:05' received_at from range(1, 4)")
    lost = books.intake_batch_writer(f"{work}/positions", f"{work}/lost")
    lost(batch, 0)  # positions stored; the counts went elsewhere, as if never written
    books.intake_batch_writer(f"{work}/positions", f"{work}/result")(batch, 0)
    assert [r["lines"] for r in books.read_result(spark, work, "", "day").collect()] == [3]


def test_only_touched_buckets_are_read(spark):
    path = tempfile.mkdtemp(prefix="kf-lines-") + "/lines"
    lines = spark.range(100).select(F.col("id").alias("batch_id"))
    lines.withColumn("book_bucket", store.book_bucket(F.col("batch_id"))).write.partitionBy("book_bucket").parquet(path)
    found = books.read_books(spark, path, lines.filter("batch_id = 7"))
    assert [r[0] for r in found.collect()] == [7]
    assert "book_bucket" in found._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1][:80]


def test_csv_columns_go_by_name_and_quotes_are_doubled(spark):
    path = tempfile.mkdtemp(prefix="kf-csv-") + "/xref.csv"
    with open(path, "w") as f:
        f.write('maker_design_code,retail_design_code\n"M ""1"", a",R1\nM2,R2\n')
    rows = [tuple(r) for r in tables.read_design_xref_csv(spark, path).select("ord", "retail_design_code", "maker_design_code").orderBy("ord").collect()]
    assert rows == [(1, "R1", 'M "1", a'), (2, "R2", "M2")]


def test_number_that_no_total_holds_is_unreadable(spark):
    # A made-up barcode typed into the weight column.
    rows = spark.createDataFrame([("8901234567890123",), (" 0.25 ",)], "w string")
    assert [r[0] is None for r in rows.select(read_weight(F.col("w"))).collect()] == [True, False]


def test_intermediate_results_can_be_removed(spark):
    kept = store.materialize(spark.range(3), "three")
    assert kept.count() == 3
    assert store.remove_intermediates(spark) > 0
    with pytest.raises(Exception):
        spark.read.parquet(kept.inputFiles()[0]).count()
