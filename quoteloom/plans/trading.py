"""Jobs that price trades and orders one by one, over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.operators import backtest, executions
from quoteloom.operators import evaluation as ev
from quoteloom.operators.features import quote_features
from quoteloom.plans.jobs import logistic_frame
from quoteloom.session import prepare, scratch_path, stage
from quoteloom.sources.storage import save_metrics
from quoteloom.sources.tables import read_table


def trade_markouts_table(spark: SparkSession, root: str) -> DataFrame:
    """Effective spread and 1, 5 and 30 s markouts of every trade."""
    prepare(spark)
    return executions.trade_markouts(read_table(spark, root, "trade_ticks"), read_table(spark, root, "book_ticks"))


def maker_queue_fills_table(spark: SparkSession, root: str) -> DataFrame:
    """Simulated fills of orders queued at every 200 ms grid row; fill rates are saved as CSV."""
    prepare(spark)
    features = quote_features(read_table(spark, root, "book_ticks"), keep_index=True)
    fills = stage(executions.queue_fills(features, read_table(spark, root, "trade_ticks")), "queue_fills", cache=False)
    save_metrics(executions.fill_summary(fills), scratch_path(spark, "metrics"), "queue_fills")
    return fills


def one_position_backtest_table(spark: SparkSession, root: str) -> DataFrame:
    """Trades of the round-trip rule on stand-in scores, one at a time; totals are saved as CSV."""
    scored = logistic_frame(prepare(spark), root).withColumns(ev.stand_in_scores(F.col("imb")))
    trades = stage(backtest.one_position_trades(scored), "one_position_trades", cache=False)
    save_metrics(backtest.profit_summary(trades), scratch_path(spark, "metrics"), "one_position")
    return trades
