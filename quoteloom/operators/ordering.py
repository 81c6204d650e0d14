"""Row order within a series, without putting a whole series into one task.

Every shift, horizon and fold here counts rows of a series in time order.
The plain way, a window partitioned by series, sends a whole series' history
to one task; one busy instrument can hold a large share of all rows. So:

* ``with_row_index`` numbers rows with a per-(series, hour) row number plus
  the running count of earlier hours, taken from a small table of counts.
* ``series_windows`` cuts each series into blocks of consecutive row
  positions and copies the few rows a window looks back or ahead at into the
  neighbouring block, so offsets work across block edges; the copies are
  dropped afterwards.
* ``forward_fill`` fills within (series, hour) and patches each hour's leading
  NULLs from a small table of every hour's last known value.

The work per task is bounded by the block and hour sizes, not by the series.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType, TimestampNTZType

from quoteloom import SERIES

# Rows per window block; far larger than any look-back or look-ahead used here.
BLOCK_ROWS = 50_000
# Width of the time chunks used to number rows and to carry values forward.
CHUNK_MS = 3_600_000

Stage = Callable[[Window], Mapping[str, Column]]


def _chunk_of(df: DataFrame, order: str, chunk_ms: int) -> Column:
    dtype = df.schema[order].dataType
    ms = F.unix_millis(F.col(order)) if isinstance(dtype, (TimestampType, TimestampNTZType)) \
        else F.col(order)
    return F.floor(ms / chunk_ms)


def with_row_index(df: DataFrame, order: str = "ts", keys: Sequence[str] = SERIES,
                   idx: str = "idx", total: str | None = "n",
                   chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Add ``idx``, the 0-based position of each row within its series by ``order``.

    ``order`` must be unique within a series (grid tables are). ``total``, when
    given, names a column holding the series' row count.
    """
    keys = list(keys)
    d = df.withColumn("_chunk", _chunk_of(df, order, chunk_ms))
    counts = d.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_cnt"))
    by_series = Window.partitionBy(*keys)
    earlier = by_series.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, "_chunk",
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).cast("long").alias("_off"),
        *([F.sum("_cnt").over(by_series).cast("long").alias(total)] if total else []))
    local = Window.partitionBy(*keys, "_chunk").orderBy(order)
    return (d.join(offsets, [*keys, "_chunk"])
             .withColumn(idx, (F.col("_off") + F.row_number().over(local) - 1).cast("long"))
             .drop("_chunk", "_off"))


def series_windows(df: DataFrame, stages: Sequence[Stage], back: int = 0, ahead: int = 0,
                   keys: Sequence[str] = SERIES, idx: str = "idx",
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Apply row-offset window expressions per series, in ``idx`` order.

    Each stage maps the window spec (ordered by ``idx``) to new columns; a later
    stage may use an earlier stage's columns. ``back`` and ``ahead`` bound the
    total rows all stages together look behind and ahead of a row. Offsets
    beyond a series' ends see nothing, as in a plain window.
    """
    keys = list(keys)
    size = max(block_rows, 2 * (back + ahead) + 1)
    i = F.col(idx)
    home = F.floor(i / size)
    pos = i - home * size
    targets = [home]
    if ahead > 0:
        targets.append(F.when(pos < ahead, home - 1))
    if back > 0:
        targets.append(F.when(pos >= size - back, home + 1))
    d = df.withColumn("_home", home)
    if len(targets) > 1:
        d = (d.withColumn("_blk", F.explode(F.array(*targets)))
              .filter(F.col("_blk").isNotNull() & (F.col("_blk") >= 0)))
    else:
        d = d.withColumn("_blk", F.col("_home"))
    w = Window.partitionBy(*keys, "_blk").orderBy(idx)
    for stage in stages:
        d = d.withColumns(dict(stage(w)))
    return d.filter(F.col("_blk") == F.col("_home")).drop("_blk", "_home")


def forward_fill(df: DataFrame, cols: Sequence[str], order: str,
                 keys: Sequence[str] = SERIES, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Replace NULLs in ``cols`` with the series' latest earlier non-NULL value, without limit."""
    keys = list(keys)
    d = df.withColumn("_chunk", _chunk_of(df, order, chunk_ms))
    upto = (Window.partitionBy(*keys, "_chunk").orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0))
    d = d.withColumns({c: F.last(c, ignorenulls=True).over(upto) for c in cols})
    last_known = d.groupBy(*keys, "_chunk").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_last_{c}")
          for c in cols])
    before = (Window.partitionBy(*keys).orderBy("_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = last_known.select(
        *keys, "_chunk",
        *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in cols])
    out = d.join(carry, [*keys, "_chunk"], "left")
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"_carry_{c}")) for c in cols})
    return out.drop("_chunk", *[f"_carry_{c}" for c in cols])
