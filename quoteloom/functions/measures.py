"""Column expressions for quote measures, labels, clean-up and UTC time text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Divisions use ``try_divide`` so that a zero denominator gives
NULL instead of an error or an infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# Added to the size sum so that an empty book side does not divide by zero.
SIZE_EPS = 1e-9


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that ordering, averages and null tests agree."""
    x = col(c)
    return F.when(~F.isnan(x), x)


def mid(bid: str | Column, ask: str | Column) -> Column:
    return (col(bid) + col(ask)) / 2


def spread_bps(bid: str | Column, ask: str | Column) -> Column:
    return F.try_divide(col(ask) - col(bid), mid(bid, ask)) * 1e4


def imbalance(bid_qty: str | Column, ask_qty: str | Column) -> Column:
    bq, aq = col(bid_qty), col(ask_qty)
    return F.try_divide(bq - aq, bq + aq + SIZE_EPS)


def microprice(bid: str | Column, ask: str | Column,
               bid_qty: str | Column, ask_qty: str | Column) -> Column:
    bq, aq = col(bid_qty), col(ask_qty)
    return F.try_divide(col(ask) * bq + col(bid) * aq, bq + aq + SIZE_EPS)


def micro_edge_bps(micro: str | Column, mid_col: str | Column) -> Column:
    return F.try_divide(col(micro) - col(mid_col), col(mid_col)) * 1e4


def relative_change(x: str | Column, base: str | Column) -> Column:
    """``x / base - 1``; NULL when base is 0 or either side is NULL."""
    return F.try_divide(col(x), col(base)) - 1


def direction(ret: str | Column) -> Column:
    """1 for a positive return, -1 for a negative one, 0 for zero or NULL."""
    r = col(ret)
    return F.when(r > 0, F.lit(1)).when(r < 0, F.lit(-1)).otherwise(F.lit(0)).cast("int")


def clip_signed(x: str | Column, cap: float) -> Column:
    """Cap the magnitude at ``cap`` keeping the sign; NULL stays NULL."""
    v = col(x)
    return F.when(F.abs(v) > cap, F.signum(v) * cap).otherwise(v)


def replace_wide_spread(spread: str | Column, cap: float = 15.0) -> Column:
    """A spread with magnitude above ``cap`` becomes ``+cap`` (the sign is dropped)."""
    v = col(spread)
    return F.when(F.abs(v) > cap, F.lit(cap)).otherwise(v)


def zero_large_return(ret: str | Column, cap_bps: float = 50.0) -> Column:
    """A return whose magnitude in bps exceeds ``cap_bps`` becomes 0."""
    v = col(ret)
    return F.when(F.abs(v * 1e4) > cap_bps, F.lit(0.0)).otherwise(v)


def right_label_ms(ms: str | Column, step_ms: int) -> Column:
    """Least multiple of ``step_ms`` at or after ``ms``: buckets closed on the right."""
    m = col(ms)
    return m + F.pmod(-m, F.lit(step_ms))


def left_label_ms(ms: str | Column, step_ms: int) -> Column:
    """``T`` with ``T < ms <= T + step_ms``: right-closed buckets labelled by their left edge."""
    return right_label_ms(ms, step_ms) - step_ms


def utc_date_text(ms: str | Column) -> Column:
    """'YYYY-MM-DD' of epoch milliseconds in UTC, independent of the session zone."""
    days = F.floor(col(ms) / MS_PER_DAY).cast("int")
    return F.date_from_unix_date(days).cast("string")


def utc_hour_text(ms: str | Column) -> Column:
    """'HH' of epoch milliseconds in UTC."""
    hours = F.pmod(F.floor(col(ms) / MS_PER_HOUR), F.lit(24))
    return F.lpad(hours.cast("string"), 2, "0")


def epoch_ms(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp column."""
    return F.unix_millis(col(ts))


def rows_per_second(step_ms: int) -> int:
    return max(1, 1000 // step_ms)


def horizon_rows(step_ms: int, secs: int) -> int:
    """Rows of a ``step_ms`` grid spanning ``secs`` seconds, at least 1."""
    return max(1, (1000 // step_ms) * secs)
