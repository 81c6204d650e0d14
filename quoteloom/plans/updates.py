"""Keeping stored features up to date: daily runs and rebuilds after late ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom import SERIES
from quoteloom.functions import measures as m
from quoteloom.operators import features as fe
from quoteloom.operators.ordering import series_windows, with_row_index
from quoteloom.session import prepare, scratch_path, stage
from quoteloom.sources import storage
from quoteloom.sources.tables import read_table


def reached_dates(stored: DataFrame, buckets: DataFrame, rows: int) -> DataFrame:
    """The (series, date) partitions of a stored grid that a change of ``buckets`` can reach.

    A changed or new bucket changes its own row and, through forward returns, up to
    ``rows`` grid rows before it, which may lie on earlier dates. Series without such
    buckets are not read.
    """
    series = buckets.select(*SERIES).distinct()
    grid = (stored.join(series, list(SERIES), "left_semi").select(*SERIES, "ts", F.lit(False).alias("touched"))
            .unionByName(buckets.select(*SERIES, "ts", F.lit(True).alias("touched")))
            .groupBy(*SERIES, "ts").agg(F.max("touched").alias("touched")))

    def ahead(w: Window):
        return {"reached": F.max("touched").over(w.rowsBetween(0, rows))}
    marked = series_windows(with_row_index(grid, total=None), [ahead], ahead=rows)
    return marked.where("reached").select(*SERIES, m.utc_date_text(m.epoch_ms("ts")).alias("date")).distinct()


def rebuild_touched_dates(spark: SparkSession, ticks: DataFrame, late: DataFrame, store: str, step_ms: int = 200,
                          fwd_secs: int = 2) -> list[tuple]:
    """Bring stored quote features up to date after the ticks in ``late`` have landed among ``ticks``.

    Only series with late ticks are read, from the first date that the late ticks
    reach. Of the reached (series, date) partitions those are rewritten whose rows
    change. Returns them. The store then equals a full build from ``ticks``.
    """
    resample = f"{step_ms}ms"
    bucket = m.right_label_ms("ts_recv_ms", step_ms)
    schema = fe.quote_features(ticks, step_ms, fwd_secs).schema
    stored = storage.read_features(spark, store, schema, resample)
    buckets = stage(late.select(*SERIES, F.timestamp_millis(bucket).alias("ts")).distinct(), "late_buckets", cache=False)
    reach = max(m.horizon_rows(step_ms, fwd_secs), m.rows_per_second(step_ms))
    dates = stage(reached_dates(stored, buckets, reach), "reached_dates", cache=False)
    first = dates.groupBy(*SERIES).agg(F.min("date").alias("first_date"))
    # offsets only look ahead, so rows before the first reached date are not needed
    part = ticks.join(first, list(SERIES)).where(m.utc_date_text(bucket) >= F.col("first_date")).select(*ticks.columns)
    return storage.rewrite_changed(spark, fe.quote_features(part, step_ms, fwd_secs), dates, store, resample)


def build_features(ticks: DataFrame, trades: DataFrame, store: str, date: str | None = None, step_ms: int = 200,
                   fwd_secs: int = 2) -> DataFrame:
    """Quote and trade features of each series' newest storage date, one named date or all (``'*'``), added to ``store``.

    Stored features of other dates stay. Returns the rows of this run.
    """
    chosen = storage.select_dates(ticks, date)
    built = stage(fe.quote_trade_features(chosen, trades, step_ms, fwd_secs), "built_features", cache=False)
    storage.merge_features(built, store, f"{step_ms}ms")
    return built


def newest_date_features_table(spark: SparkSession, root: str) -> DataFrame:
    """The daily run: features of each series' newest storage date only."""
    prepare(spark)
    return build_features(read_table(spark, root, "book_ticks"), read_table(spark, root, "trade_ticks"),
                          scratch_path(spark, "daily_features"))
