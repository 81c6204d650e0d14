"""Hand-computed cases for the grid, measure, window, fold, gate and cost operators."""

from __future__ import annotations

import collections
import math
import random

import pytest
from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from quoteloom.functions import measures as m
from quoteloom.operators import evaluation as ev
from quoteloom.operators import features as fe
from quoteloom.operators import folds as fo
from quoteloom.operators import grid as g
from quoteloom.operators.ordering import forward_fill, series_windows, with_row_index
from quoteloom.plans import jobs
from quoteloom.session import stage


def _quotes(spark, rows):
    return spark.createDataFrame(
        [("x", "S", t, None, 100.0, 101.0, 3.0, 1.0) for t in rows],
        "exchange string, symbol string, t_ms long, seq long, bid double, ask double, "
        "bid_qty double, ask_qty double")


def test_quote_buckets_close_on_the_right(spark):
    out = g.resample_quotes(_quotes(spark, [0, 1, 200, 201, 800]), 200)
    labels = sorted(r["t"] for r in out.select(F.unix_millis("ts").alias("t")).collect())
    assert labels == [0, 200, 400, 800]


def test_last_quote_in_bucket_wins_by_time_then_values(spark):
    df = spark.createDataFrame(
        [("x", "S", 150, 1, 1.0, 2.0, 1.0, 1.0), ("x", "S", 200, 2, 3.0, 4.0, 1.0, 1.0),
         ("x", "S", 200, None, 9.0, 9.0, 1.0, 1.0)],
        "exchange string, symbol string, t_ms long, seq long, bid double, ask double, "
        "bid_qty double, ask_qty double")
    row = g.resample_quotes(df, 200).collect()[0]
    assert (row["bid"], row["ask"]) == (3.0, 4.0)


def test_trade_buckets_close_on_the_right_with_left_label(spark):
    df = spark.createDataFrame([("x", "S", t, 1.0, True) for t in (1, 200, 201)],
                               "exchange string, symbol string, ts_trade_ms long, "
                               "notional_usdt double, is_buyer_maker boolean")
    out = {r["t"]: r["hit_bid_notional"] for r in g.bucket_trades(df, 200).select(
        F.unix_millis("ts").alias("t"), "hit_bid_notional").collect()}
    assert out == {0: 2.0, 200: 1.0}


def test_quote_measures_hand_case(spark):
    df = spark.createDataFrame([(100.0, 101.0, 3.0, 1.0)], "bid double, ask double, bid_qty double, "
                                                            "ask_qty double")
    r = fe.add_quote_measures(df).withColumn(
        "edge", m.micro_edge_bps("microprice", "mid")).collect()[0]
    assert r["mid"] == 100.5
    assert round(r["spread_bps"], 4) == 99.5025
    assert abs(r["imb"] - 0.5) < 1e-9
    # The 1e-9 added to the size sum moves the microprice by about 2.5e-8.
    assert abs(r["microprice"] - 100.75) < 1e-6
    assert round(r["edge"], 4) == 24.8756


def test_direction_and_clean_up(spark):
    df = spark.createDataFrame([(0.1,), (-0.1,), (0.0,), (None,)], "r double")
    assert [x[0] for x in df.select(m.direction("r")).collect()] == [1, -1, 0, 0]
    s = spark.createDataFrame([(20.0,), (-20.0,), (None,)], "s double")
    assert [x[0] for x in s.select(m.clip_signed("s", 10.0)).collect()] == [10.0, -10.0, None]
    one = spark.createDataFrame([(-20.0, 0.006)], "s double, r double").select(
        m.replace_wide_spread("s"), m.zero_large_return("r")).collect()[0]
    assert tuple(one) == (15.0, 0.0)


def test_depth_best_quotes_and_fill(spark):
    depth = spark.createDataFrame(
        [("x", "S", 100, "bid", 99.0, 1.0), ("x", "S", 100, "bid", 100.0, 0.0),
         ("x", "S", 200, "ask", 101.0, 2.0)],
        "exchange string, symbol string, ts_event_ms long, side string, price double, size double")
    best = {r["ts_event_ms"]: (r["best_bid"], r["best_ask"]) for r in g.best_quotes(depth).collect()}
    assert best == {100: (100.0, None), 200: (None, 101.0)}
    filled = {r["ts_event_ms"]: (r["best_bid"], r["best_ask"])
              for r in fe.depth_book_fill(depth).collect()}
    assert filled == {100: (100.0, None), 200: (100.0, 101.0)}


def test_forward_fill_crosses_chunks_without_limit(spark):
    rows = [("x", "S", t, 5.0 if t == 0 else None) for t in range(0, 10 * 3_600_000, 1_800_000)]
    df = spark.createDataFrame(rows, "exchange string, symbol string, t long, v double")
    out = forward_fill(df, ["v"], "t").collect()
    assert all(r["v"] == 5.0 for r in out)


def test_order_flow_and_rolling_sums(spark):
    sizes = [(5.0, 5.0), (7.0, 4.0), (6.0, 6.0), (6.0, 5.0)]
    rows = [("x", "S", i * 200, b, a) for i, (b, a) in enumerate(sizes)]
    df = spark.createDataFrame(rows, "exchange string, symbol string, t long, bid_qty double, "
                                     "ask_qty double").withColumn("ts", F.timestamp_millis("t"))
    out = fe.order_flow_imbalance(with_row_index(df, total=None)).orderBy("t").collect()
    assert [r["ofi"] for r in out] == [0.0, 3.0, -3.0, 1.0]
    assert [r["ofi_s3"] for r in out] == [0.0, 3.0, 0.0, 1.0]


def test_forward_notional_is_null_near_the_end(spark):
    rows = [("x", "S", i * 200, float(i + 1), 0.0) for i in range(4)]
    df = spark.createDataFrame(rows, "exchange string, symbol string, t long, "
                                     "hit_bid_notional double, hit_ask_notional double") \
        .withColumn("ts", F.timestamp_millis("t")).drop("t")
    out = fe.forward_trade_notional(df, 200, (1,)).orderBy("ts").collect()
    # H = 5 rows at 1 s: four buckets never fill a window.
    assert [r["hit_bid_notional_fwd1s"] for r in out] == [None] * 4
    d = with_row_index(df, total=None)

    def three(w):
        f = w.rowsBetween(0, 2)
        return {"s": F.when(F.count(F.lit(1)).over(f) == 3, F.sum("hit_bid_notional").over(f))}
    got = [r["s"] for r in series_windows(d, [three], ahead=2).orderBy("idx").collect()]
    assert got == [6.0, 9.0, None, None]


def test_trade_flow_join_zero_fills(spark):
    feats = spark.createDataFrame([("x", "S", 0, 1.0, None)], "exchange string, symbol string, "
                                  "t long, mid double, ret_2s double").withColumn(
        "ts", F.timestamp_millis("t")).drop("t")
    flow = spark.createDataFrame([("x", "S", 200, 5.0)], "exchange string, symbol string, t long, "
                                 "hit_bid_notional double").withColumn(
        "ts", F.timestamp_millis("t")).drop("t")
    r = fe.join_trade_flow(feats, flow).collect()[0]
    assert r["hit_bid_notional"] == 0.0 and r["ret_2s"] == 0.0


def test_blocked_windows_equal_plain_windows(spark):
    n = 2_000
    rows = [("x", "S", i * 200, math.sin(i) + 2.0) for i in range(n)]
    rows += [("y", "T", i * 200, math.cos(i) + 3.0) for i in range(n // 3)]
    df = spark.createDataFrame(rows, "exchange string, symbol string, t long, mid double") \
        .withColumn("ts", F.timestamp_millis("t"))
    d = with_row_index(df, total=None)

    def shifts(w):
        return {"lead30": F.lead("mid", 30).over(w), "lag9": F.lag("mid", 9).over(w),
                "roll": F.sum("mid").over(w.rowsBetween(-9, 0))}
    blocked = series_windows(d, [shifts], back=9, ahead=30, block_rows=97)
    plain_w = Window.partitionBy("exchange", "symbol").orderBy("idx")
    plain = d.withColumns(dict(shifts(plain_w)))
    a = {(r["exchange"], r["idx"]): (r["lead30"], r["lag9"], r["roll"]) for r in blocked.collect()}
    b = {(r["exchange"], r["idx"]): (r["lead30"], r["lag9"], r["roll"]) for r in plain.collect()}
    assert a.keys() == b.keys() and len(a) == n + n // 3
    for k, v in b.items():
        got = a[k]
        for x, y in zip(got, v):
            assert (x is None and y is None) or abs(x - y) < 1e-9


def test_row_index_counts_across_chunks(spark):
    rows = [("x", "S", t) for t in range(0, 5 * 3_600_000, 600_000)]
    df = spark.createDataFrame(rows, "exchange string, symbol string, t long") \
        .withColumn("ts", F.timestamp_millis("t"))
    out = with_row_index(df).orderBy("t").collect()
    assert [r["idx"] for r in out] == list(range(len(rows)))
    assert {r["n"] for r in out} == {len(rows)}


def test_purged_kfold_hand_case(spark):
    counts = spark.createDataFrame([("x", "S", 11)], "exchange string, symbol string, n long")
    b = fo.fold_bounds(counts, k=3, embargo=1).orderBy("fold").collect()
    assert [(r["test_start"], r["test_end"]) for r in b] == [(0, 4), (4, 8), (8, 11)]
    assert [r["train_rows"] for r in b] == [6, 5, 7]
    frame = spark.createDataFrame([("x", "S", i) for i in range(11)],
                                  "exchange string, symbol string, idx long")
    roles = fo.fold_roles(frame, fo.fold_bounds(counts, 3, 1)).filter(F.col("role") == "train")
    train = {f: sorted(r["idx"] for r in roles.filter(F.col("fold") == f).collect())
             for f in range(3)}
    assert train == {0: [5, 6, 7, 8, 9, 10], 1: [0, 1, 2, 9, 10], 2: [0, 1, 2, 3, 4, 5, 6]}
    tested = fo.test_rows(frame, fo.fold_bounds(counts, 3, 1), 3).collect()
    assert sorted((r["idx"], r["fold"]) for r in tested) == [
        (i, 0 if i < 4 else 1 if i < 8 else 2) for i in range(11)]


def test_confidence_ties_go_long_and_fill_gate(spark):
    df = spark.createDataFrame([(0.5, 0.5)], "p_up double, p_down double")
    assert df.select(ev.confidence_position(0.5)).collect()[0][0] == 1
    fills = spark.createDataFrame([(25.0,), (24.9,)], "bid_fwd double").withColumn(
        "ask_fwd", F.lit(0.0))
    got = [r[0] for r in fills.select(ev.fill_gate(F.lit(1), 25)).collect()]
    assert got == [1, 0]


def test_cost_models_hand_case(spark):
    df = spark.createDataFrame([(0.002, 2.0, 4.0)], "ret double, spread_bps double, "
                                                      "exit_spread double")
    pos = F.lit(1)
    r = df.select(ev.gross_bps(pos).alias("g"), ev.net_bps(pos, ev.round_trip_cost()).alias("a"),
                  ev.net_bps(pos, ev.taker_entry_cost()).alias("b"),
                  ev.net_bps(pos, ev.maker_cost()).alias("c")).collect()[0]
    assert [round(x, 9) for x in r] == [20.0, 7.0, 14.0, 12.0]


def test_fold_metrics_equal_the_grid_spelled_out(spark):
    rng = random.Random(3)
    chances, edges, fills = (None, 0.3, 0.6, 0.65, 0.69, 0.7, 0.9), (None, 0.0, -0.01, 0.015, 0.02, -1.0), (None, 0.0, 24.9, 25.0, 60.0, 100.0)
    rows = [("x", rng.choice("ST"), rng.randrange(2), rng.randrange(-1, 2), rng.choice((None, 0.0, 0.001, -0.002)), rng.random(),
             *(rng.choice(c) for c in (chances, chances, edges, fills, fills))) for _ in range(2000)]
    scored = spark.createDataFrame(rows, "exchange string, symbol string, fold int, y int, ret double, exit_spread double, "
                                         "p_up double, p_down double, micro_edge_bps double, bid_fwd double, ask_fwd double")
    cells = ev.grid_cells(thr=ev.MAKER_THRESHOLDS, edge=ev.MAKER_EDGES, fill_usdt=ev.MAKER_FILLS)
    spelled = ev.cell_positions(scored, cells, ev.maker_position, ["exchange", "symbol", "fold", "y", "ret", "exit_spread"])
    expected = collections.defaultdict(list)
    for r in spelled.collect():
        expected[r.exchange, r.symbol, r.fold, r.thr, r.edge, r.fill_usdt].append(r)
    got = ev.fold_metrics(scored, cells, ev.maker_cost_sql()).collect()
    assert len(got) == len(expected) == 4 * 27
    for r in got:
        mine = expected[r.exchange, r.symbol, r.fold, r.thr, r.edge, r.fill_usdt]
        traded = [m for m in mine if m.pos]
        gross = [1e4 * m.ret * m.pos for m in traded if m.ret is not None]
        net = [1e4 * m.ret * m.pos - 0.5 * m.exit_spread - 6 for m in traded if m.ret is not None]
        assert (r.test_rows, r.trades) == (len(mine), len(traded)) and traded
        assert r.hit == pytest.approx(sum(m.y == m.pos for m in traded) / len(traded))
        assert r.avg_gross_bps == pytest.approx(sum(gross) / len(traded))
        assert r.avg_net_bps == pytest.approx(sum(net) / len(net)) and r.total_net_bps == pytest.approx(sum(net))


def test_joins_to_written_fold_bounds_move_no_rows(spark):
    frame = stage(spark.range(1000).select(F.lit("x").alias("exchange"), F.lit("S").alias("symbol"), F.col("id").alias("idx"),
                                           F.lit(0.1).alias("imb")), "frame", cache=False)
    rows = jobs._stand_in_test_rows(frame, 5, 10, F.col("imb"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan and rows.count() == 1000


def test_cv_summary_skips_missing_hit(spark):
    folds = spark.createDataFrame([
        Row(exchange="x", symbol="S", thr=0.6, fold=0, hit=1.0, trade_rate=0.5,
            avg_gross_bps=8.0, avg_net_bps=6.0, total_net_bps=6.0),
        Row(exchange="x", symbol="S", thr=0.6, fold=1, hit=None, trade_rate=0.0,
            avg_gross_bps=0.0, avg_net_bps=0.0, total_net_bps=0.0)],
        "exchange string, symbol string, thr double, fold int, hit double, trade_rate double, "
        "avg_gross_bps double, avg_net_bps double, total_net_bps double")
    r = ev.cv_summary(folds, ["thr"]).collect()[0]
    assert r["avg_net_bps"] == 3.0 and r["hit"] == 1.0


@pytest.mark.parametrize("step,secs,rows", [(200, 2, 10), (300, 2, 6), (1000, 1, 1), (2000, 1, 1)])
def test_horizon_rows(step, secs, rows):
    assert m.horizon_rows(step, secs) == rows
