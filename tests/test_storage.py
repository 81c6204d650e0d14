"""Storage round trips, partition rules and column resolution."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteloom.operators import features as fe
from quoteloom.sources import normalize, storage
from quoteloom.sources.tables import read_table


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="quoteloom-store-")


def test_ticks_are_filed_by_their_own_time(spark):
    ticks = spark.createDataFrame(
        [(86_400_000 - 1, "x", "S", 1.0), (86_400_000, "x", "S", 2.0), (3_600_000 * 5 + 7, "x", "S", 3.0)],
        "ts_recv_ms long, exchange string, symbol string, bid_px double")
    root = _fresh() + "/ticks"
    storage.write_ticks(ticks, root, "ts_recv_ms")
    back = storage.scan_ticks(spark, root).select("ts_recv_ms", "date", "hour").orderBy("ts_recv_ms")
    assert [tuple(r) for r in back.collect()] == [
        (3_600_000 * 5 + 7, "1970-01-01", "05"), (86_400_000 - 1, "1970-01-01", "23"),
        (86_400_000, "1970-01-02", "00")]
    assert os.path.isdir(f"{root}/exchange=x/symbol=S/date=1970-01-02/hour=00")


def test_feature_store_replaces_only_written_dates(spark, data_root):
    feats = fe.quote_features(read_table(spark, f"{data_root}/sf0.001", "book_ticks"))
    store = _fresh() + "/features"
    storage.write_features(feats, store, "200ms")
    dates = sorted(r[0] for r in feats.select("date").distinct().collect())
    assert len(dates) == 2
    first = [os.path.join(d, f) for d, _, fs in os.walk(store) for f in fs
             if f"date={dates[0]}" in d and f.endswith(".parquet")]
    before = {f: os.stat(f).st_mtime_ns for f in first}
    storage.write_features(feats.filter(F.col("date") == dates[1]), store, "200ms")
    assert {f: os.stat(f).st_mtime_ns for f in first} == before
    schema = StructType([feats.schema[c] for c in feats.columns])
    back = storage.read_features(spark, store, schema, "200ms").select(*feats.columns)
    assert back.count() == feats.count()
    assert back.exceptAll(feats).count() == 0


def test_metrics_csv_stamped_and_latest(spark):
    grid = spark.createDataFrame([("x", "S", 0.6, 1.5)], "exchange string, symbol string, "
                                                          "thr double, avg_net_bps double")
    folder = _fresh()
    storage.save_metrics(grid, folder, "taker_grid", datetime(2030, 1, 2, 3, 4, 5, tzinfo=timezone.utc))
    storage.save_metrics(grid, folder, "taker_grid", datetime(2030, 1, 2, 3, 4, 5, tzinfo=timezone.utc))
    assert sorted(os.listdir(folder)) == ["taker_grid_20300102_030405", "taker_grid_20300102_030406",
                                          "taker_grid_latest"]
    back = storage.read_metrics(spark, f"{folder}/taker_grid_latest", grid.schema)
    assert [tuple(r) for r in back.collect()] == [("x", "S", 0.6, 1.5)]


def test_metrics_are_computed_in_parallel_and_saved_in_order(spark):
    def with_task(batches):
        for rows in batches:
            yield rows.assign(task=TaskContext.get().partitionId())
    grid = spark.range(0, 80, numPartitions=4).selectExpr("79 - id AS id").mapInPandas(with_task, "id long, task int")
    folder = _fresh()
    storage.save_metrics(grid, folder, "grid")
    back = storage.read_metrics(spark, f"{folder}/grid_latest", grid.schema).collect()
    assert [r.id for r in back] == list(range(80)) and len({r.task for r in back}) == 4


def test_first_available_root_names_every_root(spark):
    roots = [_fresh(), _fresh() + "/missing"]
    with pytest.raises(FileNotFoundError) as err:
        storage.scan_first_available(spark, roots)
    assert all(r in str(err.value) for r in roots)


def test_date_selection(spark):
    df = spark.createDataFrame([("x", "S", "2030-01-01"), ("x", "S", "2030-01-02"),
                                ("x", "S", "junk"), ("y", "T", "2030-01-01")],
                               "exchange string, symbol string, date string")
    newest = sorted(tuple(r) for r in storage.select_dates(df).collect())
    assert newest == [("x", "S", "2030-01-02"), ("y", "T", "2030-01-01")]
    assert storage.select_dates(df, "*").count() == 4
    assert storage.select_dates(df, "2030-01-01").count() == 2
    with pytest.raises(ValueError):
        storage.select_dates(df, "2031-01-01")
    ranks = sorted(tuple(r) for r in storage.well_formed_dates(df).collect())
    assert ranks == [("x", "S", "2030-01-01", 1), ("x", "S", "2030-01-02", 2),
                     ("y", "T", "2030-01-01", 1)]


def test_alias_resolution(spark):
    df = spark.createDataFrame([(1_000, 1.0, 2.0)], "TS_MS long, Best_Bid double, best_ask double")
    r = normalize.normalize_quotes(df).collect()[0]
    assert r["ts"] == datetime(1970, 1, 1, 0, 0, 1)
    assert (r["bid"], r["ask"], r["bid_qty"], r["ask_qty"]) == (1.0, 2.0, 0.0, 0.0)
    ns = spark.createDataFrame([(1_500_000_123, 1.0, 2.0)], "ts_ns long, bid double, ask double")
    assert normalize.normalize_quotes(ns).select(F.unix_micros("ts")).first()[0] == 1_500_000
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        clash = spark.createDataFrame([(1, 1.0, 2.0, 3.0)], "ts long, b double, B double, a double")
        with pytest.raises(normalize.AmbiguousColumnError):
            normalize.normalize_quotes(clash)
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")
    with pytest.raises(ValueError):
        normalize.normalize_quotes(spark.createDataFrame([(1, 1.0)], "ts long, bid double"))


def test_text_times_parse_strictly(spark):
    texts = ["2030-01-02 03:04:05", "2030-01-02 03:04:05.25", "2030-01-02 24:00:00", "n/a", "",
             None, "2030-02-30 00:00:00"]
    df = spark.createDataFrame([(t, 1.0, 2.0) for t in texts], "timestamp string, bid double, "
                                                              "ask double")
    got = [r[0] for r in normalize.normalize_quotes(df).select(F.unix_millis("ts")).collect()]
    base = int(datetime(2030, 1, 2, 3, 4, 5, tzinfo=timezone.utc).timestamp() * 1000)
    assert got == [base, base + 250, None, None, None, None, None]
