"""Signal gates, cost models and cross-validated metrics over threshold grids.

Rows are independent trades: there is no inventory or order matching. ``pos``
is -1, 0 or 1, ``gross = 1e4 * ret * pos`` and ``net = gross - cost`` where
``pos != 0``.

A grid sweep does not multiply rows by grid cells. A cell trades the rows that
pass all of its gates, so rows are first added up by how many values of each
gate they pass, partially on the map side; only that small table is then
unpacked into one row per cell.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom import SERIES

TAKER_FEE_BPS = 5.0
MAKER_FEE_BPS = 1.0

TAKER_THRESHOLDS = (0.60, 0.65, 0.70)
TAKER_EDGES = (0.0, 0.05, 0.10)
MAKER_THRESHOLDS = (0.60, 0.65, 0.70)
MAKER_EDGES = (0.0, 0.01, 0.02)
MAKER_FILLS = (25, 50, 100)
ROUND_TRIP_THRESHOLDS = (0.55, 0.60, 0.65, 0.70)
BASELINE_THRESHOLDS = (0.55,)

Cell = Mapping[str, float]


# ------------------------------------------------------------------ scores and gates
#
# Gates and costs are written as SQL expression text, so a grid of many cells
# becomes a handful of expressions built in one call each; the Column helpers
# wrap the same text.

def stand_in_scores(signal: Column) -> dict[str, Column]:
    """Closed-form up and down probabilities from a signal in [-1, 1]."""
    return {"p_up": F.lit(0.45) + F.lit(0.45) * signal,
            "p_down": F.lit(0.45) - F.lit(0.45) * signal}


def squashed_return_signal(ret_lag: str = "ret_lag1") -> Column:
    """``s = x / (1 + |x|)`` with ``x`` the lagged return in bps, a signal in (-1, 1)."""
    x = F.col(ret_lag) * 1e4
    return x / (F.lit(1.0) + F.abs(x))


def _num(v: float) -> str:
    return f"CAST({float(v)!r} AS DOUBLE)"


def confidence_sql(thr: float, p_up: str = "p_up", p_down: str = "p_down") -> str:
    """Trade when the larger of ``p_up`` and ``p_down`` reaches ``thr``; ties go long."""
    return (f"CAST(CASE WHEN greatest({p_up}, {p_down}) >= {_num(thr)} THEN "
            f"CASE WHEN {p_up} >= {p_down} THEN 1 ELSE -1 END ELSE 0 END AS INT)")


def edge_gate_sql(pos: str, edge: float, edge_col: str = "micro_edge_bps") -> str:
    """Flat when ``|edge_col| < edge``, whatever the edge's sign."""
    return f"CAST(CASE WHEN abs({edge_col}) < {_num(edge)} THEN 0 ELSE {pos} END AS INT)"


def fill_gate_sql(pos: str, min_notional: float, bid_fwd: str = "bid_fwd",
                  ask_fwd: str = "ask_fwd") -> str:
    """Cancel a long when forward bid-hit notional is below the minimum, a short likewise
    on the ask side: a resting order needs flow to fill it."""
    lo = _num(min_notional)
    return (f"CAST(CASE WHEN {pos} = 1 AND {bid_fwd} < {lo} THEN 0 "
            f"WHEN {pos} = -1 AND {ask_fwd} < {lo} THEN 0 ELSE {pos} END AS INT)")


def confidence_position(thr: float, p_up: str = "p_up", p_down: str = "p_down") -> Column:
    return F.expr(confidence_sql(thr, p_up, p_down))


def edge_gate(pos: Column, edge: float, edge_col: str = "micro_edge_bps") -> Column:
    return F.when(F.abs(F.col(edge_col)) < F.lit(edge), F.lit(0)).otherwise(pos).cast("int")


def fill_gate(pos: Column, min_notional: float, bid_fwd: str = "bid_fwd",
              ask_fwd: str = "ask_fwd") -> Column:
    lo = F.lit(float(min_notional))
    return (F.when((pos == 1) & (F.col(bid_fwd) < lo), F.lit(0))
            .when((pos == -1) & (F.col(ask_fwd) < lo), F.lit(0))
            .otherwise(pos).cast("int"))


# ------------------------------------------------------------------ costs

def round_trip_cost_sql(spread: str = "spread_bps", exit_spread: str = "exit_spread",
                        fee: float = TAKER_FEE_BPS) -> str:
    """Taker in and out: half the spread each way plus a fee per side."""
    return f"0.5D * {spread} + 0.5D * {exit_spread} + {_num(2 * fee)}"


def taker_entry_cost_sql(spread: str = "spread_bps", fee: float = TAKER_FEE_BPS) -> str:
    """Taker entry only: one fee and half the spread."""
    return f"{_num(fee)} + 0.5D * {spread}"


def maker_cost_sql(exit_spread: str = "exit_spread", maker_fee: float = MAKER_FEE_BPS,
                   taker_fee: float = TAKER_FEE_BPS) -> str:
    """Maker entry, taker exit: half the exit spread plus both fees; no spread earned."""
    return f"0.5D * {exit_spread} + {_num(maker_fee)} + {_num(taker_fee)}"


def round_trip_cost(**kw) -> Column:
    return F.expr(round_trip_cost_sql(**kw))


def taker_entry_cost(**kw) -> Column:
    return F.expr(taker_entry_cost_sql(**kw))


def maker_cost(**kw) -> Column:
    return F.expr(maker_cost_sql(**kw))


def gross_bps(pos: Column, ret: str = "ret") -> Column:
    return F.lit(1e4) * F.col(ret) * pos


def net_bps(pos: Column, cost: Column, ret: str = "ret") -> Column:
    g = gross_bps(pos, ret)
    return F.when(pos != 0, g - cost).otherwise(g)


# ------------------------------------------------------------------ grids

def grid_cells(**axes: Sequence[float]) -> list[dict[str, float]]:
    """Every combination of the given axes, in axis order."""
    names = list(axes)
    return [dict(zip(names, values)) for values in product(*axes.values())]


PositionFn = Callable[[Cell], str]


def taker_position(cell: Cell) -> str:
    return edge_gate_sql(confidence_sql(cell["thr"]), cell["edge"])


def maker_position(cell: Cell) -> str:
    return fill_gate_sql(edge_gate_sql(confidence_sql(cell["thr"]), cell["edge"]),
                         cell["fill_usdt"])


def threshold_position(cell: Cell) -> str:
    return confidence_sql(cell["thr"])


def _literal(v) -> str:
    return _num(v) if isinstance(v, float) else f"CAST({int(v)} AS INT)"


def cell_positions(df: DataFrame, cells: Sequence[Cell], position: PositionFn,
                   keep: Sequence[str]) -> DataFrame:
    """One row per input row and cell with its position (the grid spelled out row by row)."""
    structs = ", ".join(
        "named_struct(" + ", ".join(f"'{k}', {_literal(v)}" for k, v in cell.items())
        + f", 'pos', {position(cell)})" for cell in cells)
    return df.select(*keep, F.expr(f"inline(array({structs}))"))


# What a row is measured by at each gate: it passes the values up to that. An unknown edge or fill passes.
GATES = {
    "thr": "greatest(p_up, p_down)",
    "edge": "coalesce(abs(micro_edge_bps), double('infinity'))",
    "fill_usdt": "coalesce(CASE WHEN p_up >= p_down THEN bid_fwd ELSE ask_fwd END, double('infinity'))",
}


def fold_metrics(test_scored: DataFrame, cells: Sequence[Cell], cost: str, keys: Sequence[str] = SERIES) -> DataFrame:
    """Per group, fold and cell: test rows, trades, trade rate, hit, mean gross and net, total net.

    The gates are those that the cells name: ``thr``, ``edge``, ``fill_usdt``.
    ``hit`` is NULL without trades; mean gross and net are 0 without trades;
    mean net is over trades with a known net and NULL when none has one.
    ``cost`` is the SQL text of the cost charged on a trade.
    """
    keys, gates = list(keys), list(cells[0])
    values = {g: sorted({cell[g] for cell in cells}) for g in gates}
    measured = test_scored.select(
        *keys, "fold", "y", "ret", F.expr(cost).alias("_cost"), F.expr("CASE WHEN p_up >= p_down THEN 1 ELSE -1 END").alias("_side"),
        *[F.expr(GATES[g]).alias(f"_at_{g}") for g in gates])
    passed = measured.select("*", (F.lit(1e4) * F.col("ret") * F.col("_side")).alias("_gross"), *[
        F.expr(" + ".join(f"CASE WHEN _at_{g} >= {_num(v)} THEN 1 ELSE 0 END" for v in values[g])).alias(f"_n_{g}") for g in gates])
    net = F.col("_gross") - F.col("_cost")
    sums = passed.groupBy(*keys, "fold", *[f"_n_{g}" for g in gates]).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("y") == F.col("_side")).alias("_hits"),
        F.sum("_gross").alias("_gross"), F.count(net).alias("_known"), F.sum(net).alias("_net"))
    structs = []
    for cell in cells:
        fields = [f"'{g}', {_literal(cell[g])}" for g in gates]
        trades = " AND ".join(f"_n_{g} > {values[g].index(cell[g])}" for g in gates)
        structs.append(f"named_struct({', '.join(fields)}, '_trades', {trades})")
    by_cell = sums.select("*", F.expr(f"inline(array({', '.join(structs)}))")).groupBy(*keys, *gates, "fold").agg(
        F.sum("_rows").alias("test_rows"),
        *[F.sum(F.when(F.col("_trades"), F.col(c))).alias(c) for c in ("_hits", "_gross", "_known", "_net")],
        F.sum(F.when(F.col("_trades"), F.col("_rows")).otherwise(0)).alias("trades"))
    return by_cell.select(*keys, *gates, "fold", "test_rows", "trades", *[F.expr(e) for e in (
        "trades / test_rows AS trade_rate",
        "CASE WHEN trades > 0 THEN _hits / trades END AS hit",
        "CASE WHEN trades > 0 THEN _gross / trades ELSE 0.0D END AS avg_gross_bps",
        "CASE WHEN trades = 0 THEN 0.0D WHEN _known > 0 THEN _net / _known END AS avg_net_bps",
        "coalesce(_net, 0.0D) AS total_net_bps")])


def cv_summary(folds: DataFrame, cell_keys: Sequence[str], keys: Sequence[str] = SERIES) -> DataFrame:
    """Unweighted means of fold metrics per group and cell; totals are summed.

    ``hit`` averages only folds that have one; mean net is NULL if any fold's is.
    """
    n = F.count(F.lit(1))
    return folds.groupBy(*keys, *cell_keys).agg(
        F.avg("hit").alias("hit"),
        F.avg("trade_rate").alias("trade_rate"),
        F.avg("avg_gross_bps").alias("avg_gross_bps"),
        F.when(F.count("avg_net_bps") == n, F.avg("avg_net_bps")).alias("avg_net_bps"),
        F.sum("total_net_bps").alias("total_net_bps"))


def tag_grid(summary: DataFrame, mode: str, resample: str, fwd_secs: int,
             cell_keys: Sequence[str], keys: Sequence[str] = SERIES) -> DataFrame:
    """The metrics grid layout: mode, cell keys, metrics, then grid width and horizon."""
    return summary.select(*keys, F.lit(mode).alias("mode"), *cell_keys, "hit", "trade_rate",
                          "avg_gross_bps", "avg_net_bps", F.lit(resample).alias("resample"),
                          F.lit(fwd_secs).cast("int").alias("fwd_secs"))


def metric_matrix(grid: DataFrame, index: str, column: str, values: Sequence[float],
                  names: Sequence[str], value: str = "avg_net_bps",
                  by: Sequence[str] = SERIES) -> DataFrame:
    """Pivot ``value`` into one column per ``column`` level, one row per ``by`` and ``index``.

    The levels are given, so the pivot needs no pass to discover them; a
    missing cell is NULL.
    """
    cols = [F.max(F.when(F.col(column) == F.lit(v), F.col(value))).alias(nm)
            for v, nm in zip(values, names)]
    return grid.groupBy(*by, index).agg(*cols).orderBy(*by, index)
