"""What trades and resting orders met: the quote before each trade, later moves, and queued fills.

A trade is priced by the last quote at several times around it. Quotes and
trades are laid out in one time order per series and chunk of time, so one
window answers all of a trade's questions and no trade is copied. Each chunk
also gets the quotes of the longest horizon behind it; the last quote before it
comes from a small table with one row per chunk.

A resting order meets the trades of a fixed time after it. Each trade is sent to
the grid rows it can fill, so orders and trades meet in an equality join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom import SERIES
from quoteloom.functions import measures as m
from quoteloom.operators.evaluation import maker_cost
from quoteloom.operators.grid import book_ticks_as_quotes
from quoteloom.operators.ordering import series_windows

QUOTE_ORDER = ("t_ms", "seq", "bid", "ask", "bid_qty", "ask_qty")
MARKOUT_CHUNK_MS = 600_000


def trade_markouts(trades: DataFrame, ticks: DataFrame, horizons: Sequence[int] = (1, 5, 30),
                   chunk_ms: int = MARKOUT_CHUNK_MS) -> DataFrame:
    """Effective spread of every trade and the mid's later move in the aggressor's favour, in bps.

    The quote a trade met is the series' last one before the trade's own
    millisecond. ``markout_{h}s_bps`` compares its mid with that of the last
    quote ``h`` seconds after the trade, NULL once the series' quotes have
    ended. Repeated trades are kept; a trade before the first quote has NULLs.
    """
    ahead = 1000 * max(horizons)
    quotes = book_ticks_as_quotes(ticks).select(
        *SERIES, "t_ms", F.struct(*QUOTE_ORDER).alias("quote"), F.floor(F.col("t_ms") / chunk_ms).alias("chunk"))
    fills = trades.select(*SERIES, F.col("ts_trade_ms").alias("t_ms"), "price", "qty",
                          F.when(F.col("is_buyer_maker"), -1).when(~F.col("is_buyer_maker"), 1).alias("side"),
                          F.lit(True).alias("is_trade"), F.floor(F.col("ts_trade_ms") / chunk_ms).alias("chunk"))

    chunks = (quotes.select(*SERIES, "chunk", "quote")
              .unionByName(fills.select(*SERIES, "chunk"), allowMissingColumns=True)
              .groupBy(*SERIES, "chunk").agg(F.max("quote").alias("quote")))
    series = Window.partitionBy(*SERIES)
    before = series.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(*SERIES, "chunk", F.max("quote").over(before).alias("carried"),
                            F.max("quote.t_ms").over(series).alias("end_ms"))

    first = F.floor((F.col("t_ms") - ahead) / chunk_ms)
    seen = quotes.withColumn("chunk", F.explode(F.sequence(first, F.col("chunk"))))
    by_time = Window.partitionBy(*SERIES, "chunk").orderBy("t_ms")

    def last_quote(offset_ms: int):
        return F.max("quote").over(by_time.rangeBetween(Window.unboundedPreceding, offset_ms))

    met = (fills.unionByName(seen, allowMissingColumns=True)
           .withColumns({"met": last_quote(-1), **{f"after_{h}": last_quote(1000 * h) for h in horizons}})
           .where("is_trade").join(carried, [*SERIES, "chunk"], "left")
           .withColumn("met", F.coalesce("met", "carried")))
    mid = m.mid("met.bid", "met.ask")

    def favour(later, scale: float):
        return F.try_divide(F.lit(scale) * F.col("side") * (later - F.col("mid")), F.col("mid"))

    markouts = []
    for h in horizons:
        later = F.coalesce(f"after_{h}", "carried")
        known = F.col("t_ms") + 1000 * h <= F.col("end_ms")
        markouts.append(F.when(known, favour(m.mid(later["bid"], later["ask"]), 1e4)).alias(f"markout_{h}s_bps"))
    return met.withColumn("mid", mid).select(
        *SERIES, F.col("t_ms").alias("ts_trade_ms"), "price", "qty", "side", F.col("met.t_ms").alias("quote_ms"),
        "mid", favour(F.col("price"), 2e4).alias("eff_spread_bps"), *markouts)


def queue_fills(features: DataFrame, trades: DataFrame, step_ms: int = 200, wait_ms: int = 2000,
                exit_rows: int = 10, cap: float = 10.0) -> DataFrame:
    """When a small order queued at the best price of each grid row fills, and what its exit earns.

    ``features`` is an indexed quote grid of width ``step_ms``, which divides
    ``wait_ms``. ``pos`` 1 joins the bids, -1 the asks, behind the quantity shown
    there. An order fills once more than that quantity has traded at its price, or
    a trade goes through its price, within ``wait_ms``; with an unknown queue only
    the latter counts. The exit is ``exit_rows`` grid rows later, at the mid less half
    the spread and fees; ``net_bps`` is NULL for an unfilled order.
    """
    if wait_ms % step_ms:
        raise ValueError("wait_ms must be a multiple of step_ms")
    capped = features.withColumn("spread_clip", m.clip_signed("spread_bps", cap))
    exits = series_windows(capped, [lambda w: {"exit_mid": F.lead("mid", exit_rows).over(w),
                                               "exit_spread": F.lead("spread_clip", exit_rows).over(w)}],
                           ahead=exit_rows)
    sides = F.array(*(F.struct(F.lit(pos).alias("pos"), F.col(px).alias("limit_px"), F.col(qty).alias("queue"))
                      for pos, px, qty in ((1, "bid", "bid_qty"), (-1, "ask", "ask_qty"))))
    orders = exits.select(*SERIES, "ts", "exit_mid", "exit_spread", F.inline(sides))

    key = [*SERIES, "ts", "pos"]
    first = m.left_label_ms("ts_trade_ms", step_ms)
    flow = (trades.withColumn("pos", F.when(F.col("is_buyer_maker"), 1).when(~F.col("is_buyer_maker"), -1))
            .groupBy(*SERIES, "pos", "ts_trade_ms", "price").agg(F.sum("qty").alias("qty"))
            .withColumn("_t", F.explode(F.sequence(first - (wait_ms - step_ms), first, F.lit(step_ms))))
            .withColumn("ts", F.timestamp_millis("_t")).drop("_t"))

    # trades short of the order's price neither fill it nor shorten its queue
    met = orders.join(flow, key, "left")
    through = F.col("pos") * (F.col("limit_px") - F.col("price")) > 0
    so_far = Window.partitionBy(*key).orderBy("ts_trade_ms")  # trades of one millisecond count together
    traded = F.sum(F.when(F.col("price") == F.col("limit_px"), F.col("qty"))).over(so_far)
    fixed = ["limit_px", "queue", "exit_mid", "exit_spread"]
    filled = (met.withColumn("fill", F.when(through | (traded > F.col("queue")), F.col("ts_trade_ms")))
              .groupBy(*key).agg(*(F.first(c).alias(c) for c in fixed), F.min("fill").alias("fill_ms")))
    gross = F.try_divide(F.lit(1e4) * F.col("pos") * (F.col("exit_mid") - F.col("limit_px")), F.col("limit_px"))
    return (filled.withColumn("gross_bps", gross)
            .withColumn("net_bps", F.when(F.col("fill_ms").isNotNull(), F.col("gross_bps") - maker_cost()))
            .select(*key, "limit_px", "queue", "fill_ms", "exit_mid", "exit_spread", "gross_bps", "net_bps"))


def fill_summary(fills: DataFrame) -> DataFrame:
    """Share of orders filled and mean net result of the filled ones, per series and side."""
    return fills.groupBy(*SERIES, "pos").agg(
        F.avg(F.col("fill_ms").isNotNull().cast("double")).alias("fill_rate"), F.avg("net_bps").alias("avg_net_bps"))
