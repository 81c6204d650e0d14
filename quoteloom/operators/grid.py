"""Bucketing ticks onto a time grid.

Each grid is one aggregate on a computed bucket key. Spark aggregates
partially on the map side, so each task ships at most one row per series and
bucket it saw before the single shuffle on (series, bucket). Empty buckets
give no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom import SERIES
from quoteloom.functions.measures import (
    left_label_ms, nan_to_null, right_label_ms, utc_date_text, utc_hour_text)

QUOTE_VALUES = ("bid", "ask", "bid_qty", "ask_qty")


def book_ticks_as_quotes(ticks: DataFrame) -> DataFrame:
    """Landed best-quote ticks in the grid's quote columns, NaN as NULL.

    ``t_ms`` is the receive time; ``seq`` is the book update id, used to order
    ticks that share a millisecond.
    """
    return ticks.select(
        *SERIES,
        F.col("ts_recv_ms").alias("t_ms"),
        F.col("u").alias("seq"),
        nan_to_null("bid_px").alias("bid"),
        nan_to_null("ask_px").alias("ask"),
        nan_to_null("bid_sz").alias("bid_qty"),
        nan_to_null("ask_sz").alias("ask_qty"))


def resample_quotes(quotes: DataFrame, step_ms: int = 200, with_seq: bool = True) -> DataFrame:
    """Last quote per series in each bucket ``(T - step, T]``, labelled ``T``.

    ``quotes`` has the series columns, ``t_ms`` (epoch ms), optionally ``seq``,
    and ``bid, ask, bid_qty, ask_qty``. The last tick is the greatest by
    ``(t_ms, seq, bid, ask, bid_qty, ask_qty)`` with NULLs lowest, so the
    result does not depend on file order and repeated rows change nothing.
    """
    order = ["t_ms", "seq"] if with_seq else ["t_ms"]
    last = F.max(F.struct(*order, "bid", "ask", "bid_qty", "ask_qty")).alias("_last")
    return (quotes
            .groupBy(*SERIES, right_label_ms("t_ms", step_ms).alias("_t"))
            .agg(last)
            .select(*SERIES, F.timestamp_millis("_t").alias("ts"),
                    *[F.col(f"_last.{c}").alias(c) for c in QUOTE_VALUES]))


def best_quotes(depth: DataFrame) -> DataFrame:
    """Per series and event time, the highest updated bid and the lowest updated ask.

    Only the levels in that update are seen (no book is rebuilt), size-0
    deletions included; a side without levels gives NULL.
    """
    bid = F.max(F.when(F.col("side") == "bid", F.col("price"))).alias("best_bid")
    ask = F.min(F.when(F.col("side") == "ask", F.col("price"))).alias("best_ask")
    return depth.groupBy(*SERIES, "ts_event_ms").agg(bid, ask)


def resample_best_quotes(filled: DataFrame, step_ms: int = 1000) -> DataFrame:
    """Latest carried best quote per series in ``(T, T + step]``, labelled ``T``.

    Rows with either side NULL are dropped; ``date`` and ``hour`` are the UTC
    text of the label.
    """
    last = F.max(F.struct("ts_event_ms", "best_bid", "best_ask")).alias("_last")
    grid = (filled
            .groupBy(*SERIES, left_label_ms("ts_event_ms", step_ms).alias("_t"))
            .agg(last)
            .select(*SERIES, "_t",
                    F.col("_last.ts_event_ms").alias("ts_event_ms"),
                    F.col("_last.best_bid").alias("best_bid"),
                    F.col("_last.best_ask").alias("best_ask"))
            .filter(F.col("best_bid").isNotNull() & F.col("best_ask").isNotNull()))
    return grid.select(
        *SERIES, F.timestamp_millis("_t").alias("ts"), "ts_event_ms", "best_bid", "best_ask",
        ((F.col("best_bid") + F.col("best_ask")) / 2).alias("mid"),
        (F.col("best_ask") - F.col("best_bid")).alias("spread"),
        F.try_divide(F.col("best_ask") - F.col("best_bid"),
                     (F.col("best_bid") + F.col("best_ask")) / 2).alias("_sb"),
        utc_date_text("_t").alias("date"),
        utc_hour_text("_t").alias("hour"),
    ).withColumn("spread_bps", F.col("_sb") * 1e4).select(
        *SERIES, "ts", "ts_event_ms", "best_bid", "best_ask", "mid", "spread", "spread_bps",
        "date", "hour")


def bucket_trades(trades: DataFrame, step_ms: int = 200) -> DataFrame:
    """Notional per series in ``(T, T + step]`` by trade time, labelled ``T``.

    Trades where the buyer was the maker hit the bid; the rest hit the ask.
    A side without trades gives 0. Every row counts, repeats included.
    """
    hit_bid = F.col("is_buyer_maker")
    return (trades
            .groupBy(*SERIES, left_label_ms("ts_trade_ms", step_ms).alias("_t"))
            .agg(F.coalesce(F.sum(F.when(hit_bid, F.col("notional_usdt"))), F.lit(0.0))
                 .alias("hit_bid_notional"),
                 F.coalesce(F.sum(F.when(~hit_bid, F.col("notional_usdt"))), F.lit(0.0))
                 .alias("hit_ask_notional"))
            .select(*SERIES, F.timestamp_millis("_t").alias("ts"),
                    "hit_bid_notional", "hit_ask_notional"))
