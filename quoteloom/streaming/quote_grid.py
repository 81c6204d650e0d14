"""A quote grid that is kept up to date from a stream of best-quote messages.

Each trigger reduces its messages to the last quote of every bucket and appends
these to a store, partitioned by date. The last quote is the greatest by receive
time and tie rule, so what several triggers say about a bucket merges in any order:
a late message corrects its bucket however late it is, and a trigger that is repeated
after a failure changes nothing. The stream itself keeps no state that could grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteloom import SERIES
from quoteloom.functions.measures import right_label_ms, utc_date_text
from quoteloom.operators import features as fe
from quoteloom.operators import grid as g
from quoteloom.sources import feeds
from quoteloom.streaming.ingest import DEFAULT_TRIGGER

GRID_COLUMNS = (*SERIES, "ts", *fe.QUOTE_FEATURE_COLUMNS, "date")
_STORED = ("exchange string, symbol string, bucket long, last struct<t_ms: long, seq: long, bid: double, ask: double, "
           "bid_qty: double, ask_qty: double>, date string")
# Writer tasks, and so files, per trigger and date.
FILES_PER_DATE = 4


def last_quotes(messages: DataFrame, step_ms: int = 200) -> DataFrame:
    """The last quote of every bucket that accepted ``messages`` fall into, as it is stored."""
    quotes = g.book_ticks_as_quotes(feeds.decode_quotes(messages))
    last = F.max(F.struct("t_ms", "seq", *g.QUOTE_VALUES)).alias("last")
    return (quotes.groupBy(*SERIES, right_label_ms("t_ms", step_ms).alias("bucket")).agg(last)
            .withColumn("date", utc_date_text("bucket")))


def stream_quote_grid(raw: DataFrame, store: str, checkpoint: str, step_ms: int = 200,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep the grid at ``store`` up to date from a stream of quote messages.

    Started again with the same ``checkpoint``, it resumes after the last
    finished trigger. Read the grid with ``read_quote_grid``.
    """
    def update(batch: DataFrame, _: int) -> None:
        spread = F.pmod(F.xxhash64(*SERIES, "bucket"), F.lit(FILES_PER_DATE))
        (last_quotes(batch, step_ms).repartition("date", spread)
         .write.mode("append").partitionBy("date").parquet(store))
    return (raw.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def read_quote_grid(spark: SparkSession, store: str, date: str | None = None) -> DataFrame:
    """The grid as of now: one row per series and bucket with quotes, of all dates or one."""
    stored = spark.read.schema(_STORED).parquet(store)
    if date is not None:
        stored = stored.where(F.col("date") == date)
    grid = stored.groupBy(*SERIES, "bucket", "date").agg(F.max("last").alias("last")).select(
        *SERIES, F.timestamp_millis("bucket").alias("ts"), *(F.col(f"last.{c}").alias(c) for c in g.QUOTE_VALUES), "date")
    return fe.add_quote_measures(grid).select(*GRID_COLUMNS)
