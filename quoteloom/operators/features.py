"""Grid features: quote measures, forward labels, lags, order flow and trade flow.

All offsets count rows of the grid table, not elapsed time, and run across
date boundaries. Every window goes through ``ordering.series_windows``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom import SERIES
from quoteloom.functions import measures as m
from quoteloom.operators import grid as g
from quoteloom.operators.ordering import forward_fill, series_windows, with_row_index

QUOTE_FEATURE_COLUMNS = ("bid", "ask", "bid_qty", "ask_qty", "mid", "spread_bps", "imb",
                         "microprice")


def label_columns(fwd_secs: int) -> list[str]:
    cols = [f"ret_{fwd_secs}s", f"dir_{fwd_secs}s"]
    if fwd_secs != 1:
        cols += ["ret_1s", "dir_1s"]
    return cols


def quote_feature_columns(fwd_secs: int = 2) -> list[str]:
    return [*SERIES, "ts", *QUOTE_FEATURE_COLUMNS, *label_columns(fwd_secs), "date"]


def add_quote_measures(grid: DataFrame) -> DataFrame:
    """mid, spread_bps, imb and microprice of ``bid, ask, bid_qty, ask_qty``."""
    return grid.withColumns({
        "mid": m.mid("bid", "ask"),
        "spread_bps": m.spread_bps("bid", "ask"),
        "imb": m.imbalance("bid_qty", "ask_qty"),
        "microprice": m.microprice("bid", "ask", "bid_qty", "ask_qty"),
    })


def tick_quote_measures(ticks: DataFrame) -> DataFrame:
    """Quote measures for every landed best-quote tick, repeats kept."""
    t = ticks.select("ts_recv_ms", *SERIES, "u",
                     *[m.nan_to_null(c).alias(c) for c in ("bid_px", "bid_sz", "ask_px", "ask_sz")])
    return t.withColumns({
        "mid": m.mid("bid_px", "ask_px"),
        "spread": F.col("ask_px") - F.col("bid_px"),
        "spread_bps": m.spread_bps("bid_px", "ask_px"),
        "imb": m.imbalance("bid_sz", "ask_sz"),
        "microprice": m.microprice("bid_px", "ask_px", "bid_sz", "ask_sz"),
    }).withColumn("micro_edge_bps", m.micro_edge_bps("microprice", "mid"))


def forward_returns(grid: DataFrame, step_ms: int = 200, fwd_secs: int = 2,
                    indexed: bool = False) -> DataFrame:
    """``ret_{k}s = mid[i + H] / mid - 1`` and ``dir_{k}s``, plus the 1 s pair.

    ``H = max(1, (1000 div step) * k)`` rows; NULL past the series' end.
    """
    h = m.horizon_rows(step_ms, fwd_secs)
    h1 = m.rows_per_second(step_ms)
    d = grid if indexed else with_row_index(grid, total=None)
    horizons = {fwd_secs: h, **({} if fwd_secs == 1 else {1: h1})}

    def leads(w: Window):
        return {f"_fwd_{s}": F.lead("mid", rows).over(w) for s, rows in horizons.items()}

    d = series_windows(d, [leads], ahead=max(horizons.values()))
    d = d.withColumns({f"ret_{s}s": m.relative_change(f"_fwd_{s}", "mid") for s in horizons})
    d = d.withColumns({f"dir_{s}s": m.direction(f"ret_{s}s") for s in horizons})
    d = d.drop(*[f"_fwd_{s}" for s in horizons])
    return d if indexed else d.drop("idx")


def quote_features(ticks: DataFrame, step_ms: int = 200, fwd_secs: int = 2,
                   keep_index: bool = False) -> DataFrame:
    """Best-quote ticks to grid features and forward labels (one row per non-empty bucket).

    ``ticks`` is a landed best-quote table (``ts_recv_ms, u, bid_px, ...``) or
    an already normalised quote table (``t_ms``, optional ``seq``,
    ``bid, ask, bid_qty, ask_qty``).
    """
    if "t_ms" in ticks.columns:
        quotes, with_seq = ticks, "seq" in ticks.columns
    else:
        quotes, with_seq = g.book_ticks_as_quotes(ticks), True
    grid = add_quote_measures(g.resample_quotes(quotes, step_ms, with_seq=with_seq))
    grid = with_row_index(grid, total="n" if keep_index else None)
    out = forward_returns(grid, step_ms, fwd_secs, indexed=True)
    out = out.withColumn("date", m.utc_date_text(m.epoch_ms("ts")))
    cols = quote_feature_columns(fwd_secs)
    return out.select(*cols, "idx", "n") if keep_index else out.select(*cols)


def multi_width_quote_features(ticks: DataFrame, steps: Sequence[int] = (100, 200, 500, 1000),
                               fwd_secs: int = 2) -> DataFrame:
    """Quote features at several grid widths, tagged ``resample = '<step>ms'``.

    Each width keeps its own row horizons; widths never mix because each is
    resampled and windowed separately before the union.
    """
    parts = [quote_features(ticks, s, fwd_secs).select(F.lit(f"{s}ms").alias("resample"), "*")
             for s in steps]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lags_and_deltas(indexed: DataFrame, spread_col: str = "spread_bps") -> DataFrame:
    """Lagged mid and microprice returns, first differences and the microprice edge.

    ``indexed`` is a grid with ``idx``. ``d_spread_bps`` differences
    ``spread_col``, so a study can difference the raw or the capped spread.
    """
    def lags(w: Window):
        return {
            "ret_mid_lag1": m.relative_change("mid", F.lag("mid", 1).over(w)),
            "ret_mid_lag2": m.relative_change("mid", F.lag("mid", 2).over(w)),
            "ret_micro_lag1": m.relative_change("microprice", F.lag("microprice", 1).over(w)),
            "d_imb": F.col("imb") - F.lag("imb", 1).over(w),
            "d_spread_bps": F.col(spread_col) - F.lag(spread_col, 1).over(w),
        }
    out = series_windows(indexed, [lags], back=2)
    return out.withColumn("micro_edge_bps", m.micro_edge_bps("microprice", "mid"))


def order_flow_stages(sizes: bool = True):
    """Window stages for ``ofi`` and its trailing 3 and 10 row sums (look-back 10 rows)."""
    def ofi(w: Window):
        if not sizes:
            return {"ofi": F.lit(0.0)}
        d_bid = F.col("bid_qty") - F.lag("bid_qty", 1).over(w)
        d_ask = F.col("ask_qty") - F.lag("ask_qty", 1).over(w)
        return {"ofi": F.coalesce(d_bid - d_ask, F.lit(0.0))}

    def sums(w: Window):
        return {"ofi_s3": F.sum("ofi").over(w.rowsBetween(-2, 0)),
                "ofi_s10": F.sum("ofi").over(w.rowsBetween(-9, 0))}
    return [ofi, sums]


def order_flow_imbalance(indexed: DataFrame) -> DataFrame:
    """``ofi`` = change in bid size minus change in ask size; 0 on a series' first row
    and wherever a size is NULL. Price moves are ignored."""
    return series_windows(indexed, order_flow_stages(), back=10)


def exit_spreads(indexed: DataFrame, cap: float = 10.0, rows: Sequence[int] = (5, 10)) -> DataFrame:
    """The capped spread ``rows`` ahead, which prices a trade's exit leg."""
    d = indexed.withColumn("spread_clip", m.clip_signed("spread_bps", cap))

    def leads(w: Window):
        return {f"exit_spread_{r // 5}s": F.lead("spread_clip", r).over(w) for r in rows}
    return series_windows(d, [leads], ahead=max(rows))


# ---------------------------------------------------------------- depth features

def depth_book_fill(depth: DataFrame) -> DataFrame:
    """Per-event best quotes with each side carried forward from the series' last known value."""
    best = g.best_quotes(depth)
    filled = forward_fill(best, ["best_bid", "best_ask"], order="ts_event_ms")
    return filled.select(*SERIES, "ts_event_ms", F.timestamp_millis("ts_event_ms").alias("ts"),
                         "best_bid", "best_ask")


def markouts(grid: DataFrame, horizons: Sequence[int] = (1, 5, 30),
             keep_index: bool = False) -> DataFrame:
    """``mid_fwd_h = mid[i + h]``, ``ret_hs = (mid_fwd_h - mid) / mid`` and ``dir_hs``."""
    d = with_row_index(grid, total=None)

    def leads(w: Window):
        return {f"mid_fwd_{h}": F.lead("mid", h).over(w) for h in horizons}
    d = series_windows(d, [leads], ahead=max(horizons))
    d = d.withColumns({f"ret_{h}s": F.try_divide(F.col(f"mid_fwd_{h}") - F.col("mid"), F.col("mid"))
                       for h in horizons})
    d = d.withColumns({f"dir_{h}s": m.direction(f"ret_{h}s") for h in horizons})
    return d if keep_index else d.drop("idx")


DEPTH_FEATURE_COLUMNS = (*SERIES, "ts", "ts_event_ms", "best_bid", "best_ask", "mid", "spread",
                         "spread_bps", "date", "hour", "mid_fwd_1", "mid_fwd_5", "mid_fwd_30",
                         "ret_1s", "ret_5s", "ret_30s", "dir_1s", "dir_5s", "dir_30s")


def depth_features(depth: DataFrame, step_ms: int = 1000,
                   horizons: Sequence[int] = (1, 5, 30), keep_index: bool = False) -> DataFrame:
    """Depth updates to 1 s grid rows with carried best quotes and forward markouts."""
    grid = g.resample_best_quotes(depth_book_fill(depth), step_ms)
    out = markouts(grid, horizons, keep_index)
    cols = [*SERIES, "ts", "ts_event_ms", "best_bid", "best_ask", "mid", "spread", "spread_bps",
            "date", "hour", *[f"mid_fwd_{h}" for h in horizons], *[f"ret_{h}s" for h in horizons],
            *[f"dir_{h}s" for h in horizons]]
    return out.select(*cols, *(["idx"] if keep_index else []))


# ---------------------------------------------------------------- trade flow

def forward_trade_notional(buckets: DataFrame, step_ms: int = 200,
                           secs: Sequence[int] = (1, 2, 5)) -> DataFrame:
    """Bid- and ask-hit notional summed over this and the next ``H - 1`` trade buckets.

    ``H = (1000 div step) * s``. Near a series' end, where fewer than ``H``
    buckets remain, the sum is NULL rather than partial.
    """
    d = with_row_index(buckets, total=None)
    spans = {s: m.horizon_rows(step_ms, s) for s in dict.fromkeys(secs)}

    def sums(w: Window):
        out = {}
        for s, h in spans.items():
            f = w.rowsBetween(0, h - 1)
            full = F.count(F.lit(1)).over(f) == h
            out[f"hit_bid_notional_fwd{s}s"] = F.when(full, F.sum("hit_bid_notional").over(f))
            out[f"hit_ask_notional_fwd{s}s"] = F.when(full, F.sum("hit_ask_notional").over(f))
        return out
    d = series_windows(d, [sums], ahead=max(spans.values()) - 1)
    cols = [c for s in spans for c in (f"hit_bid_notional_fwd{s}s", f"hit_ask_notional_fwd{s}s")]
    return d.select(*SERIES, "ts", "hit_bid_notional", "hit_ask_notional", *cols)


def trade_flow(trades: DataFrame, step_ms: int = 200, secs: Sequence[int] = (1, 2, 5)) -> DataFrame:
    return forward_trade_notional(g.bucket_trades(trades, step_ms), step_ms, secs)


def join_trade_flow(features: DataFrame, flow: DataFrame) -> DataFrame:
    """Left join trade flow onto grid rows by series and label; every double NULL becomes 0.0.

    The fill also zeroes unknown tail returns; integer labels are untouched.
    """
    joined = features.join(flow, [*SERIES, "ts"], "left")
    doubles = [f.name for f in joined.schema.fields if f.dataType.typeName() == "double"]
    if "idx" in features.columns:
        joined = joined.select(*[c for c in joined.columns if c not in ("idx", "n")], "idx",
                               *(["n"] if "n" in features.columns else []))
    return joined.na.fill(0.0, subset=doubles)


def quote_trade_features(ticks: DataFrame, trades: DataFrame, step_ms: int = 200,
                         fwd_secs: int = 2, keep_index: bool = False) -> DataFrame:
    """Quote features with bucketed and forward trade flow for 1, k and 5 seconds."""
    feats = quote_features(ticks, step_ms, fwd_secs, keep_index=keep_index)
    secs = list(dict.fromkeys((1, fwd_secs, 5)))
    return join_trade_flow(feats, trade_flow(trades, step_ms, secs))
