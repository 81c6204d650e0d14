"""Resolving quote tables whose time, price and size columns carry other names.

Resolution is driver-side inspection of ``df.schema`` followed by one
``select``; no data is read to decide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, NumericType, StringType, TimestampNTZType,
                               TimestampType)

# Time-column aliases in priority order; numbers under these are epoch milliseconds.
TIME_MS_ALIASES = ("ts", "ts_ms", "ts_recv_ms", "timestamp_ms", "event_time_ms", "event_ms", "e",
                   "t", "time_ms", "event_time", "timestamp", "time", "recv_ts_ms", "ws_ts_ms")
# Then these, whose numbers are epoch nanoseconds.
TIME_NS_ALIASES = ("ts_ns", "timestamp_ns")
# Price and size aliases in priority order.
BID_ALIASES = ("bid", "best_bid", "b", "bid_px")
ASK_ALIASES = ("ask", "best_ask", "a", "ask_px")
BID_QTY_ALIASES = ("bid_qty", "bq", "bid_size", "best_bid_qty", "bidsz", "bid_sz")
ASK_QTY_ALIASES = ("ask_qty", "aq", "ask_size", "best_ask_qty", "asksz", "ask_sz")

TEXT_TIME_PATTERN = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})"
                     r"(?:\.([0-9]+))?$")


class AmbiguousColumnError(ValueError):
    pass


def resolve(columns: Sequence[str], aliases: Sequence[str]) -> str | None:
    """The column matching the first alias present, ignoring case.

    Raises when the winning alias matches two columns that differ only by case.
    """
    by_lower: dict[str, list[str]] = {}
    for c in columns:
        by_lower.setdefault(c.lower(), []).append(c)
    for alias in aliases:
        hits = by_lower.get(alias.lower(), [])
        if len(hits) > 1:
            raise AmbiguousColumnError(f"columns {hits} differ only by case")
        if hits:
            return hits[0]
    return None


def parse_utc_text(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS[.fff]' as a UTC timestamp; anything else, or impossible
    fields such as hour 24, gives NULL."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, TEXT_TIME_PATTERN, i).cast("int")
    digits = F.regexp_extract(text, TEXT_TIME_PATTERN, 7)
    frac = F.substring(F.concat(digits, F.lit("000000")), 1, 6)
    secs = F.concat(F.regexp_extract(text, TEXT_TIME_PATTERN, 6), F.lit("."), frac)
    secs = secs.cast("decimal(8,6)")
    ok = text.rlike(TEXT_TIME_PATTERN) & (part(6) < 60)
    return F.when(ok, F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5), secs,
                                           F.lit("UTC")))


def time_column(df: DataFrame) -> Column:
    """The quote time as a timestamp from the first time alias present."""
    name = resolve(df.columns, TIME_MS_ALIASES + TIME_NS_ALIASES)
    if name is None:
        raise ValueError(f"no time column among {list(TIME_MS_ALIASES + TIME_NS_ALIASES)}")
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (TimestampType, TimestampNTZType, DateType)):
        return c.cast("timestamp")
    if isinstance(dtype, StringType):
        return parse_utc_text(c)
    if isinstance(dtype, NumericType):
        if name.lower() in TIME_NS_ALIASES:
            return F.timestamp_micros(F.expr(f"CAST(`{name}` AS BIGINT) div 1000"))
        return F.timestamp_millis(c.cast("long"))
    raise ValueError(f"time column {name} has unsupported type {dtype.simpleString()}")


def normalize_quotes(df: DataFrame) -> DataFrame:
    """Typed ``ts, bid, ask, bid_qty, ask_qty`` (plus any series columns) from aliases.

    A missing price column is an error; a missing size column gives 0.0.
    """
    cols = df.columns
    out = [time_column(df).alias("ts")]
    out += [F.col(c) for c in ("exchange", "symbol") if c in cols]
    for target, aliases, required in (("bid", BID_ALIASES, True), ("ask", ASK_ALIASES, True),
                                      ("bid_qty", BID_QTY_ALIASES, False),
                                      ("ask_qty", ASK_QTY_ALIASES, False)):
        name = resolve(cols, aliases)
        if name is None and required:
            raise ValueError(f"no {target} column among {list(aliases)}")
        out.append((F.col(name).cast("double") if name else F.lit(0.0)).alias(target))
    return df.select(*out)
