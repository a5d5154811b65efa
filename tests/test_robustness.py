"""Flat data, files that change, shuffled headers, future dates: cases that once gave partial results."""

import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators.approx import frequent_items
from tarmac.operators.relational import broadcast_if_small
from tarmac.sources.csv import in_one_partition, read_csv
from tarmac.streaming import devices as S
from test_streaming import dated, drop_file, run_once


@pytest.mark.parametrize("hot,flat,rows", [(0, 60_000, 10), (3, 60_000, 10), (0, 4, 4)])
def test_frequent_items_fill_up_on_flat_data(spark, hot, flat, rows):
    ids = spark.range(flat).select(F.concat(F.lit("f"), F.col("id").cast("string")).alias("k"))
    for i in range(hot):
        ids = ids.union(spark.range(5_000).select(F.lit(f"hot{i}")))
    got = [r.k for r in frequent_items(ids, "k", 10, "n").collect()]
    assert len(set(got)) == len(got) == rows
    assert set(got[:hot]) == {f"hot{i}" for i in range(hot)}


def test_size_check_sees_a_rewritten_file(spark, scratch):
    path = os.path.join(scratch, "t")
    hinted = lambda: "broadcast" in broadcast_if_small(spark.read.parquet(path), 5)._jdf.queryExecution().logical().toString()
    spark.range(1).write.parquet(path)
    assert hinted()
    spark.range(1000).write.mode("overwrite").parquet(path)
    assert not hinted()


def test_csv_columns_are_found_by_name(spark, scratch):
    path = os.path.join(scratch, "t.csv")
    with open(path, "w") as f:
        f.write('x.y,surface,id\n1,"two\nlines",7\n2,GRS,no number\n')
    got = read_csv(spark, path, "id bigint, surface string", multiLine=True)
    assert [tuple(r) for r in got.collect()] == [(7, "two\nlines"), (None, "GRS")]
    assert read_csv(spark, path, multiLine=True).columns == ["x.y", "surface", "id"]
    with pytest.raises(ValueError, match="length_ft"):
        read_csv(spark, path, "id bigint, length_ft bigint")


def test_one_partition_keeps_the_order_and_the_work_parallel(spark):
    rows = in_one_partition(spark.range(0, 50_000, 1, 7).orderBy(F.desc("id")))
    assert [r.id for r in rows.collect()] == list(range(49_999, -1, -1))
    assert rows.rdd.getNumPartitions() == 1
    assert "Exchange SinglePartition" in rows._jdf.queryExecution().toString()


def test_a_future_date_closes_no_day(spark, scratch):
    source, checkpoint, output, aside = (os.path.join(scratch, d) for d in ("in", "ckpt", "out", "aside"))
    future = dated(9, "2099-01-01T00:00:00Z", ["x"])
    days = ["2026-01-01", "2026-01-05", "2026-01-09", "2026-01-13"]
    for i, day in enumerate(days):
        drop_file(source, f"part-{i}.txt", [dated(1, f"{day}T10:00:00Z", ["g"])] + [future] * (i == 0))
        run_once(S.start_daily_stream, spark, source, checkpoint, output)
    assert sorted(str(r.day) for r in S.read_daily(spark, output).collect()) == days[:3]
    S.start_future_stream(spark, source, checkpoint + "2", aside, available_now=True).awaitTermination()
    assert [r.value for r in spark.read.text(aside).collect()] == [future]


def test_readers_keep_the_last_complete_histogram(spark, scratch):
    source, checkpoint, output = (os.path.join(scratch, d) for d in ("in", "ckpt", "out"))
    drop_file(source, "a.txt", [dated(1, "2026-01-01T10:00:00Z", ["g"])])
    run_once(S.start_histogram_stream, spark, source, checkpoint, output)
    os.makedirs(os.path.join(output, "version=999999999999"))  # a version still being written
    assert [tuple(r) for r in S.read_histogram(spark, output).collect()] == [("G", 1)]
