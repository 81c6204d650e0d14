"""Study frames: each study's clean-up, features, label, return and cost inputs.

The four studies differ in small ways that matter (which spread is
differenced, whether returns are capped, where the exit spread is read), so
each has its own builder. All return one row per kept grid row with ``idx``
renumbered from 0 over the kept rows of each series, ready for fold cutting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom import SERIES
from quoteloom.functions import measures as m
from quoteloom.operators import features as fe
from quoteloom.operators.ordering import series_windows, with_row_index
from quoteloom.session import stage

LOGISTIC_FEATURES = ("imb", "ofi", "micro_edge_bps", "d_imb", "d_spread_bps", "ofi_s3", "ofi_s10",
                     "spread_bps", "ret_mid_lag1", "ret_mid_lag2", "ret_micro_lag1")
TAKER_FEATURES = ("imb", "ofi_s3", "ofi_s10", "micro_edge_bps", "d_imb", "d_spread_bps",
                  "spread_bps", "ret_mid_lag1", "ret_mid_lag2", "ret_micro_lag1")
MAKER_FEATURES = LOGISTIC_FEATURES
BASELINE_FEATURES = ("ret_lag1", "ret_lag2", "ret_lag5", "spread_bps", "d_spread_bps")

SPREAD_CAP_BPS = 10.0
RETURN_CAP = 0.005


def _drop_incomplete(df: DataFrame, cols) -> DataFrame:
    return df.filter(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))


def _reindex(df: DataFrame) -> DataFrame:
    """Number the kept rows, which are written first: they are counted and then read, not derived twice."""
    return with_row_index(stage(df.drop("idx", "n"), "kept_rows", cache=False), total=None)


def _indexed(df: DataFrame) -> DataFrame:
    """``df`` with its row position ``idx``; grids built with an index keep theirs."""
    return df if "idx" in df.columns else with_row_index(df, total=None)


def _quote_lag_stage(diff_col: str):
    def lags(w: Window):
        return {
            "ret_mid_lag1": m.relative_change("mid", F.lag("mid", 1).over(w)),
            "ret_mid_lag2": m.relative_change("mid", F.lag("mid", 2).over(w)),
            "ret_micro_lag1": m.relative_change("microprice", F.lag("microprice", 1).over(w)),
            "d_imb": F.col("imb") - F.lag("imb", 1).over(w),
            "d_spread_bps": F.col(diff_col) - F.lag(diff_col, 1).over(w),
        }
    return lags


def logistic_model_frame(features: DataFrame, exit_rows: int = 5) -> DataFrame:
    """200 ms logistic study frame with the 1 s label.

    Spread capped at +-10 bps and ``ret_1s`` at +-0.005 first; the change in
    spread uses the capped spread; ``ofi`` is derived from size changes; the
    exit spread is the capped spread ``exit_rows`` ahead, read before the drop.
    """
    d = _indexed(features).withColumns({
        "spread_cap": m.clip_signed("spread_bps", SPREAD_CAP_BPS),
        "ret_cap": m.clip_signed("ret_1s", RETURN_CAP),
    })

    def exit_lead(w: Window):
        return {"exit_spread": F.lead("spread_cap", exit_rows).over(w)}
    d = series_windows(d, [_quote_lag_stage("spread_cap"), *fe.order_flow_stages(), exit_lead],
                       back=10, ahead=exit_rows)
    d = d.withColumn("micro_edge_bps", m.micro_edge_bps("microprice", "mid"))
    d = d.drop("spread_bps").withColumnRenamed("spread_cap", "spread_bps")
    d = _drop_incomplete(d, [*LOGISTIC_FEATURES, "ret_1s", "exit_spread"])
    d = d.select(*SERIES, "ts", *LOGISTIC_FEATURES, F.col("dir_1s").alias("y"),
                 F.col("ret_cap").alias("ret"), "exit_spread")
    d = _reindex(d)
    return d.select(*SERIES, "ts", "idx", *LOGISTIC_FEATURES, "y", "ret", "exit_spread")


def taker_model_frame(features: DataFrame, fwd_secs: int = 2, ofi: bool = False) -> DataFrame:
    """Taker study frame with the ``fwd_secs`` label.

    The spread is capped at +-10 bps but its change uses the raw spread; no
    return cap. Without an ``ofi`` column the order-flow sums are 0.
    """
    d = _indexed(features)
    stages = [_quote_lag_stage("spread_bps")]
    if ofi and "ofi" in features.columns:
        def sums(w: Window):
            return {"ofi_s3": F.sum("ofi").over(w.rowsBetween(-2, 0)),
                    "ofi_s10": F.sum("ofi").over(w.rowsBetween(-9, 0))}
        stages.append(sums)
    d = series_windows(d, stages, back=9 if len(stages) > 1 else 2)
    if len(stages) == 1:
        d = d.withColumns({"ofi_s3": F.lit(0.0), "ofi_s10": F.lit(0.0)})
    d = d.withColumns({
        "micro_edge_bps": m.micro_edge_bps("microprice", "mid"),
        "spread_bps": m.clip_signed("spread_bps", SPREAD_CAP_BPS),
    })
    label = f"ret_{fwd_secs}s"
    d = _drop_incomplete(d, [*TAKER_FEATURES, label])
    d = d.select(*SERIES, "ts", *TAKER_FEATURES, F.col(f"dir_{fwd_secs}s").alias("y"),
                 F.col(label).alias("ret"))
    d = _reindex(d)
    return d.select(*SERIES, "ts", "idx", *TAKER_FEATURES, "y", "ret")


def maker_model_frame(joined: DataFrame, fwd_secs: int = 2, exit_rows: int = 10) -> DataFrame:
    """Maker study frame from zero-filled quote and trade features.

    ``ofi`` is derived from size changes unless present, and 0 without sizes. The
    forward fill sums are those of the label's horizon, else those of 1 s, else 0,
    each side by itself. Rows with any NULL in the columns present are dropped (the zero-fill keeps tail rows, with return and label 0);
    then, on the kept rows, the exit spread is the capped spread
    ``exit_rows`` ahead, NULL on each series' last ``exit_rows`` rows.
    """
    d = _indexed(joined)
    stages = [_quote_lag_stage("spread_bps")]
    if "ofi" not in joined.columns:
        stages += fe.order_flow_stages(sizes={"bid_qty", "ask_qty"} <= set(joined.columns))
    d = series_windows(d, stages, back=10)
    d = d.withColumns({
        "micro_edge_bps": m.micro_edge_bps("microprice", "mid"),
        "spread_bps": m.clip_signed("spread_bps", SPREAD_CAP_BPS),
    })
    d = _drop_incomplete(d, [c for c in d.columns if c not in ("idx", "n")])

    def fill(side: str) -> Column:
        names = [f"hit_{side}_notional_fwd{secs}s" for secs in (fwd_secs, 1)]
        return next((F.col(c) for c in names if c in joined.columns), F.lit(0.0))
    d = d.select(*SERIES, "ts", *MAKER_FEATURES, F.col(f"dir_{fwd_secs}s").alias("y"),
                 F.col(f"ret_{fwd_secs}s").alias("ret"),
                 fill("bid").alias("bid_fwd"),
                 fill("ask").alias("ask_fwd"))
    d = _reindex(d)

    def exit_lead(w: Window):
        return {"exit_spread": F.lead("spread_bps", exit_rows).over(w)}
    d = series_windows(d, [exit_lead], ahead=exit_rows)
    return d.select(*SERIES, "ts", "idx", *MAKER_FEATURES, "y", "ret", "exit_spread",
                    "bid_fwd", "ask_fwd")


def baseline_model_frame(depth_grid: DataFrame, exit_rows: int = 1) -> DataFrame:
    """1 s depth baseline frame: glitch replacement, lagged returns, spread change, exit spread.

    A spread above 15 bps in magnitude becomes +15 and a return above 50 bps
    in magnitude becomes 0 (the label is left alone); lags and the exit spread
    use the cleaned values.
    """
    d = _indexed(depth_grid).withColumns({
        "spread_bps": m.replace_wide_spread("spread_bps", 15.0),
        "ret_clean": m.zero_large_return("ret_1s", 50.0),
    })

    def lags(w: Window):
        return {
            "exit_spread": F.lead("spread_bps", exit_rows).over(w),
            "ret_lag1": m.relative_change("mid", F.lag("mid", 1).over(w)),
            "ret_lag2": m.relative_change("mid", F.lag("mid", 2).over(w)),
            "ret_lag5": m.relative_change("mid", F.lag("mid", 5).over(w)),
            "d_spread_bps": F.col("spread_bps") - F.lag("spread_bps", 1).over(w),
        }
    d = series_windows(d, [lags], back=5, ahead=exit_rows)
    d = _drop_incomplete(d, [*BASELINE_FEATURES, "exit_spread", "ret_clean"])
    d = d.select(*SERIES, "ts", *BASELINE_FEATURES, F.col("dir_1s").alias("y"),
                 F.col("ret_clean").alias("ret"), "exit_spread")
    d = _reindex(d)
    return d.select(*SERIES, "ts", "idx", *BASELINE_FEATURES, "y", "ret", "exit_spread")
