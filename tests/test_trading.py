"""Trade markouts, queued fills and the one-position backtest against plain Python."""

from __future__ import annotations

import random

import pytest

from quoteloom.operators import backtest, executions
from quoteloom.plans import trading

TICKS = "exchange string, symbol string, ts_recv_ms long, u long, bid_px double, bid_sz double, ask_px double, ask_sz double"
TRADES = "exchange string, symbol string, ts_trade_ms long, price double, qty double, is_buyer_maker boolean"


def replay(signals, hold=5):
    """The positions of ``(idx, net)`` signals that open a trade, with equity and drawdown after each."""
    free, equity, peak, out = None, 0.0, 0.0, []
    for idx, net in sorted(signals):
        if free is None or idx >= free:
            free, equity = idx + hold, equity + net
            peak = max(peak, equity)
            out.append((len(out) + 1, idx, equity, peak - equity))
    return out


@pytest.mark.parametrize("block_rows", [5, 7, 50_000])
def test_one_position_at_a_time(spark, block_rows):
    rng = random.Random(3)
    rows = [("x", s, i, i, rng.gauss(0, 1e-3), rng.choice([0.1, 0.6, 0.6, 0.9]), 0.2, 1.0, 2.0)
            for s in "AB" for i in range(400) if s == "A" or i % 60 < 30]
    rows += [("x", "quiet", 0, 0, 0.1, 0.1, 0.1, 1.0, 1.0)]
    scored = spark.createDataFrame(rows, "exchange string, symbol string, ts long, idx long, ret double, p_up double, "
                                         "p_down double, spread_bps double, exit_spread double")
    got = backtest.one_position_trades(scored, (0.55, 0.7), block_rows=block_rows).collect()
    for symbol in ("A", "B", "quiet"):
        for thr in (0.55, 0.7):
            mine = sorted((r.trade_no, r.idx, r.equity_bps, r.drawdown_bps) for r in got if (r.symbol, r.thr) == (symbol, thr))
            want = replay([(r[3], 1e4 * r[4] - 11.5) for r in rows if r[1] == symbol and r[5] >= thr])
            assert len(mine) == len(want)
            for a, b in zip(mine, want):
                assert a == pytest.approx(b)


def test_backtest_of_landed_ticks_keeps_trades_apart(spark, data_root):
    trades = trading.one_position_backtest_table(spark, f"{data_root}/sf0.01").toPandas()
    assert len(trades)
    for _, run in trades.sort_values("idx").groupby(["exchange", "symbol", "thr"]):
        assert (run["idx"].diff().dropna() >= 5).all()
        assert run["trade_no"].tolist() == list(range(1, len(run) + 1))
        assert run["equity_bps"].to_numpy() == pytest.approx(run["net_bps"].cumsum().to_numpy())


@pytest.mark.parametrize("chunk_ms", [700, 600_000])
def test_markouts_use_the_quote_before_the_trade(spark, chunk_ms):
    ticks = spark.createDataFrame([("x", "A", 1000, 1, 99.0, 1.0, 101.0, 1.0), ("x", "A", 2500, 2, 99.03, 1.0, 101.03, 1.0),
                                   ("x", "A", 2500, 1, 5.0, 1.0, 5.0, 1.0), ("x", "A", 7000, 3, None, 1.0, 101.0, 1.0)], TICKS)
    trades = spark.createDataFrame([("x", "A", 1500, 100.01, 1.0, False), ("x", "A", 1500, 100.01, 1.0, False),
                                    ("x", "A", 1000, 100.0, 1.0, True), ("x", "B", 1500, 1.0, 1.0, True)], TRADES)
    rows = executions.trade_markouts(trades, ticks, chunk_ms=chunk_ms).collect()
    bought = [r for r in rows if r.side == 1]
    assert len(rows) == 4 and len(bought) == 2
    for r in bought:
        assert (r.quote_ms, r.mid, r.markout_30s_bps) == (1000, 100.0, None)
        assert (r.eff_spread_bps, r.markout_1s_bps, r.markout_5s_bps) == pytest.approx((2.0, 3.0, 3.0))
    assert all(r.quote_ms is None and r.eff_spread_bps is None for r in rows if r.side == -1)


def test_orders_fill_behind_their_queue(spark):
    grid = spark.sql("""SELECT 'x' AS exchange, s AS symbol, timestamp_millis(1000) AS ts, 0L AS idx, 10D AS bid, 11D AS ask,
                        q AS bid_qty, 1D AS ask_qty, 10.5D AS mid, 4D AS spread_bps
                        FROM VALUES ('A', 2D), ('B', 3D), ('C', CAST(NULL AS DOUBLE)) AS t(s, q)""")
    trades = spark.createDataFrame(
        [("x", s, t, p, q, True) for s in "ABC"
         for t, p, q in ((1000, 10.0, 9.0), (1001, 10.0, 2.0), (1500, 10.0, 1.0), (1600, 10.5, 9.0), (3000, 9.9, 1.0), (3001, 9.0, 9.0))],
        TRADES)
    got = {(r.symbol, r.pos): r.fill_ms for r in executions.queue_fills(grid, trades).collect()}
    assert got == {("A", 1): 1500, ("B", 1): 3000, ("C", 1): 3000, ("A", -1): None, ("B", -1): None, ("C", -1): None}
