"""Backtest with at most one open position per series.

Whether a signal opens a trade depends on the trade before it, so a series would
have to be walked from its start. Instead, blocks of each series are walked on
their own, once for each number of rows that an earlier trade may still be open
at the block's start. A table with one row per block then tells which of these
walks is the real one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom import SERIES
from quoteloom.operators import evaluation as ev
from quoteloom.operators.ordering import BLOCK_ROWS
from quoteloom.session import stage

RUN = [*SERIES, "thr"]


def _openings(idx: np.ndarray, start: int, hold: int) -> np.ndarray:
    """Bit ``b`` is set where a signal opens a trade if the first ``b`` rows from ``start`` are taken."""
    following = np.searchsorted(idx, idx + hold).tolist()
    opens = [0] * len(idx)
    for taken, at in enumerate(np.searchsorted(idx, start + np.arange(hold)).tolist()):
        while at < len(opens):
            opens[at] |= 1 << taken
            at = following[at]
    return np.array(opens, np.int64)


def one_position_trades(scored: DataFrame, thresholds: Sequence[float] = ev.ROUND_TRIP_THRESHOLDS,
                        cost: Column | None = None, hold: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every trade of each series and confidence threshold, with running profit and drawdown.

    ``scored`` holds a study's rows with their scores: ``ts``, ``idx``, ``ret``,
    ``p_up``, ``p_down`` and what ``cost`` reads (default: a taker's round trip).
    The first signal opens a trade that lasts ``hold`` rows; signals meanwhile are
    ignored. ``drawdown_bps`` is how far profit stands below its peak, which is at least 0.
    """
    if not 0 < hold <= min(block_rows, 62):
        raise ValueError("hold must be between 1 and 62 rows, and no more than a block")
    cost = ev.round_trip_cost() if cost is None else cost
    cells = F.array(*(F.struct(F.lit(float(t)).alias("thr"), ev.confidence_position(t).alias("pos")) for t in thresholds))
    signals = (scored.select("*", F.inline(cells)).where("pos != 0")
               .select(*RUN, "ts", "idx", "pos", ev.gross_bps(F.col("pos")).alias("gross_bps"),
                       ev.net_bps(F.col("pos"), cost).alias("net_bps"),
                       F.floor(F.col("idx") / block_rows).alias("block")))

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("idx", ignore_index=True)
        return rows.assign(opens=_openings(rows["idx"].to_numpy(), int(rows["block"][0]) * block_rows, hold))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in signals.schema) + ", opens long"
    walked = stage(signals.groupBy(*RUN, "block").applyInPandas(walk, schema).where("opens != 0"),
                   "walked-signals", cache=False)

    # rows still taken at the next block's start, for each number taken at this one's
    left = [F.greatest(F.lit(0), F.coalesce(
        F.max(F.when(F.col("opens").bitwiseAND(1 << taken) != 0, F.col("idx"))) + hold
        - (F.first("block") + 1) * block_rows, F.lit(0))).cast("int") for taken in range(hold)]
    ends = walked.groupBy(*RUN, "block").agg(F.array(*left).alias("left"))

    def follow(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block", ignore_index=True)
        taken, previous, out = 0, None, []
        for block, after in zip(blocks["block"], blocks["left"]):
            taken = taken if previous == block - 1 else 0
            out.append(taken)
            taken, previous = int(after[taken]), block
        return blocks[[*RUN, "block"]].assign(taken=out)

    starts = ends.groupBy(*RUN).applyInPandas(
        follow, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ends.schema if f.name != "left") + ", taken int")
    trades = walked.join(starts, [*RUN, "block"]).where("shiftright(opens, taken) & 1 = 1").drop("opens", "taken")
    return _with_running_profit(trades)


def _with_running_profit(trades: DataFrame) -> DataFrame:
    """Add ``trade_no``, ``equity_bps`` and ``drawdown_bps``: sums within blocks, plus what earlier blocks left."""
    upto = Window.partitionBy(*RUN, "block").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    local = (trades.withColumns({"_n": F.count("*").over(upto), "_sum": F.sum("net_bps").over(upto)})
             .withColumn("_peak", F.max("_sum").over(upto)))
    earlier = Window.partitionBy(*RUN).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (local.groupBy(*RUN, "block")
              .agg(F.max("_n").alias("n"), F.max_by("_sum", "_n").alias("total"), F.max("_peak").alias("peak"))
              .withColumns({"n0": F.coalesce(F.sum("n").over(earlier), F.lit(0)),
                            "sum0": F.coalesce(F.sum("total").over(earlier), F.lit(0.0))})
              .withColumn("peak0", F.greatest(F.lit(0.0), F.max(F.col("sum0") + F.col("peak")).over(earlier)))
              .select(*RUN, "block", "n0", "sum0", "peak0"))
    equity = F.col("sum0") + F.col("_sum")
    return local.join(blocks, [*RUN, "block"]).select(
        *RUN, (F.col("n0") + F.col("_n")).alias("trade_no"), "ts", "idx", "pos", "gross_bps", "net_bps",
        equity.alias("equity_bps"),
        (F.greatest("peak0", F.col("sum0") + F.col("_peak")) - equity).alias("drawdown_bps"))


def profit_summary(trades: DataFrame) -> DataFrame:
    """Total net result and greatest drawdown per series and threshold."""
    return trades.groupBy(*RUN).agg(F.count("*").alias("trades"), F.sum("net_bps").alias("total_net_bps"),
                                    F.max("drawdown_bps").alias("max_drawdown_bps"))
