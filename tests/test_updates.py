"""Daily feature runs, frames with missing columns and study frames by date. All ticks are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quoteloom.operators import features as fe
from quoteloom.operators import frames as fr
from quoteloom.plans import studies, updates
from quoteloom.sources import storage

DAY = 86_400_000
TICKS = ("exchange string, symbol string, ts_recv_ms long, u long, bid_px double, ask_px double, bid_sz double, "
         "ask_sz double, date string")
TRADES = "exchange string, symbol string, ts_trade_ms long, notional_usdt double, is_buyer_maker boolean"


def ticks(spark, times, symbol="A", date=None):
    return spark.createDataFrame(
        [("x", symbol, t, i, 10.0 + i, 11.0 + i, 1.0 + i, 2.0, date or ("1970-01-01" if t < DAY else "1970-01-02"))
         for i, t in enumerate(times)], TICKS)


def trades(spark):
    return spark.createDataFrame([("x", "A", t, 5.0, t % 400 == 0) for t in range(DAY - 4000, DAY + 4000, 200)], TRADES)


def test_a_daily_run_keeps_what_is_stored(spark, tmp_path):
    store = str(tmp_path / "store")
    times = [DAY - 3000 + i * 200 for i in range(30)]
    both = ticks(spark, times)
    first = updates.build_features(both, trades(spark), store, "1970-01-01")
    assert first.count() == 15
    # the second date's flush also holds the last ticks of the first date
    late = both.withColumn("date", F.when(F.col("ts_recv_ms") >= DAY - 400, "1970-01-02").otherwise("1970-01-01"))
    newest = updates.build_features(late, trades(spark), store)
    assert newest.count() == 17
    stored = storage.read_features(spark, store, newest.schema, "200ms").select("ts").collect()
    assert sorted(int(r.ts.timestamp() * 1000) for r in stored) == times
    with pytest.raises(ValueError):
        updates.build_features(both, trades(spark), store, "1999-01-01")


def test_late_ticks_reach_rows_before_midnight_only_through_returns(spark):
    times = [DAY - 1000 + i * 200 for i in range(-20, 40)]
    grid = fe.quote_features(ticks(spark, times))

    def reached(t):
        bucket = spark.createDataFrame([("x", "A", t)], "exchange string, symbol string, t long").select(
            "exchange", "symbol", F.timestamp_millis("t").alias("ts"))
        return sorted(r.date for r in updates.reached_dates(grid, bucket, 10).collect())
    assert reached(DAY + 200) == ["1970-01-01", "1970-01-02"]
    assert reached(DAY + 3000) == ["1970-01-02"]
    assert reached(DAY - 1000) == ["1970-01-01"]


def test_maker_frame_without_sizes_and_fill_sums(spark):
    times = [i * 200 for i in range(1, 60)]
    flow = fe.trade_flow(spark.createDataFrame([("x", "A", t, float(t), t % 400 == 0) for t in range(200, 14_000, 200)], TRADES))
    full = fe.join_trade_flow(fe.quote_features(ticks(spark, times), fwd_secs=3), flow)
    lacking = fr.maker_model_frame(full.drop("bid_qty", "ask_qty", "hit_ask_notional_fwd1s"), 3, 15).orderBy("idx").collect()
    source = {r.ts: r for r in full.collect()}
    assert len(lacking) == 57
    for i, r in enumerate(lacking):
        assert (r.ofi, r.ofi_s3, r.ofi_s10, r.ask_fwd) == (0.0, 0.0, 0.0, 0.0)
        assert (r.bid_fwd, r.ret, r.y, r.imb) == tuple(source[r.ts][c] for c in ("hit_bid_notional_fwd1s", "ret_3s", "dir_3s", "imb"))
        assert r.exit_spread == (lacking[i + 15].spread_bps if i + 15 < len(lacking) else None)


def test_depth_study_sees_only_the_chosen_date(spark, data_root, tmp_path):
    depth = spark.read.parquet(f"{data_root}/sf0.001/depth_levels.parquet")
    dates = sorted(r.date for r in depth.select("date").distinct().collect())
    one = studies.depth_study_frame(depth, str(tmp_path / "one"), dates[0]).orderBy("exchange", "symbol", "idx").collect()
    alone = studies.depth_study_frame(depth.where(F.col("date") == dates[0]), str(tmp_path / "alone"), "*").orderBy(
        "exchange", "symbol", "idx").collect()
    assert one and one == alone
    for r in one:
        assert 0 <= r.fold <= 4 and (r.p_up is None or r.p_up + r.p_flat + r.p_down == pytest.approx(1))
    with pytest.raises(ValueError):
        studies.depth_study_frame(depth, str(tmp_path / "none"), "1999-01-01")
