"""Calibration, book signals and the studies built on them."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteloom.operators import features as fe
from quoteloom.operators.book import book_signals
from quoteloom.operators.calibration import calibrated, fit_steps, pool, pool_neighbours
from quoteloom.plans import jobs, studies
from quoteloom.sources.tables import read_table


def best_fit(points):
    """Non-decreasing least-squares fit at each score by the max-min formula."""
    scores = sorted({p for p, _ in points})
    hits = [[h for p, h in points if p == s] for s in scores]
    n, total = np.cumsum([0] + [len(h) for h in hits]), np.cumsum([0] + [sum(h) for h in hits])

    def mean(a, b):
        return (total[b + 1] - total[a]) / (n[b + 1] - n[a])
    last = len(scores)
    return {s: max(min(mean(a, b) for b in range(i, last)) for a in range(i + 1)) for i, s in enumerate(scores)}


def test_calibration_is_the_best_non_decreasing_fit(spark):
    rng = random.Random(5)
    rows = [(g, p, rng.random() < p * p) for g in "ab" for p in (round(rng.random(), 2) for _ in range(300))]
    table = spark.createDataFrame(rows + [("a", None, True)], "g string, score double, hit boolean")
    steps = fit_steps(table, ["g"], ranges=7)
    got = table.where("score is not null").join(steps, "g").select("g", "score", calibrated("score", "steps").alias("v")).collect()
    for g in "ab":
        want = best_fit([(p, h) for k, p, h in rows if k == g])
        assert all(r.v == pytest.approx(want[r.score]) for r in got if r.g == g)
    below = steps.where("g = 'a'").select(F.lit(-1.0).alias("x"), "steps").select(calibrated("x", "steps").alias("v"), "steps").first()
    assert below.v == below.steps[0].value


def test_a_batch_is_pooled_for_all_groups_at_once():
    hits = np.random.default_rng(2).integers(0, 2, 60_000)
    begins = np.arange(len(hits)) % 20_000 == 0
    first, n, left = pool_neighbours(begins, np.ones_like(hits), hits)
    assert len(first) < 600
    for start in range(0, len(hits), 20_000):
        mine = (first >= start) & (first < start + 20_000)
        want = pool(np.arange(start, start + 20_000), np.ones(20_000, int), hits[start:start + 20_000])
        got = pool(first[mine], n[mine], left[mine])
        assert all((a == b).all() for a, b in zip(got, want))


def test_signals_of_a_small_book(spark):
    rows = [("x", "A", 1, 99.0, 2.0, 101.0, 1.0), ("x", "A", 2, 98.0, 2.0, None, None),  # two bids, one ask
            ("x", "B", 1, 5.0, 1.0, None, None), ("x", "C", 1, 5.0, 1.0, 5.0, 1.0)]  # one side only; crossed
    snapshots = spark.createDataFrame(rows, "exchange string, symbol string, level int, bid_px double, bid_sz double, "
                                            "ask_px double, ask_sz double").withColumn("ts", F.timestamp_millis(F.lit(0)))
    (r,) = book_signals(snapshots).collect()
    assert r.symbol == "A"
    assert (r.imb_10, r.bid_slope, r.ask_slope, r.pressure) == pytest.approx((3 / 5, 4 / 200, 1 / 100, (3 - 1) / (3 + 1)))


def test_deep_book_study_scores_its_rows(spark, data_root):
    rows = studies.deep_book_study_table(spark, f"{data_root}/sf0.01").toPandas()
    assert len(rows) and not rows.duplicated(["exchange", "symbol", "ts"]).any()
    for _, series in rows.groupby(["exchange", "symbol"]):
        assert sorted(series["idx"]) == list(range(len(series)))
    scored = rows.dropna(subset=["p_up"])
    assert len(scored) and (scored["p_up"] + scored["p_flat"] + scored["p_down"]).to_numpy() == pytest.approx(1)


def test_one_threshold_is_chosen_for_each_block(spark, data_root):
    rows = studies.calibrated_threshold_study_table(spark, f"{data_root}/sf0.01").toPandas()
    assert len(rows) and rows["past_rows"].min() > 0
    for _, block in rows.groupby(["exchange", "symbol", "fold"]):
        assert len(block) == 4 and block["chosen"].sum() == 1
        best = block[block["past_net_bps"] >= block["past_net_bps"].max() - 1e-6]["thr"].max()
        assert block.loc[block["chosen"], "thr"].item() == best


def test_both_boosted_frames_share_their_quote_features(spark, data_root, monkeypatch):
    root, derived, features = f"{data_root}/sf0.001", [], fe.quote_features
    want = jobs.taker_frame(spark, root).toPandas(), jobs.maker_frame(spark, root).toPandas()
    monkeypatch.setattr(fe, "quote_features", lambda *a, **kw: derived.append(1) or features(*a, **kw))
    for got, frame in zip(jobs.taker_and_maker_frames(spark, root), want):
        keys = ["exchange", "symbol", "idx"]
        assert list(got.columns) == list(frame.columns) and len(frame)
        assert got.toPandas().sort_values(keys, ignore_index=True).equals(frame.sort_values(keys, ignore_index=True))
    assert len(derived) == 1


def test_a_research_run_derives_quote_features_once(spark, data_root, tmp_path, monkeypatch):
    root, seen = f"{data_root}/sf0.001", spark.sparkContext.accumulator(0)
    ticks = read_table(spark, root, "book_ticks")

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch
    counting = ticks.mapInArrow(counted, ticks.schema)
    fe.quote_features(counting).write.format("noop").mode("overwrite").save()
    once = seen.value
    monkeypatch.setattr(studies.pm, "BoostedFolds", lambda frame, *_, **__: frame)
    for study in ("taker_grid_from", "maker_grid_from"):
        monkeypatch.setattr(studies, study, lambda frame, *_: frame)
    frames = studies.research_run(spark, counting, read_table(spark, root, "trade_ticks"), str(tmp_path / "store"), str(tmp_path / "metrics"))
    assert once and seen.value == 2 * once
    assert not frames.isEmpty()
