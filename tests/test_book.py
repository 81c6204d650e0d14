"""Rebuilt order books against a version that applies the rules to all updates at every bucket."""

from __future__ import annotations

import random

import pytest

from quoteloom.operators.book import order_book_snapshots

DEPTH_SCHEMA = ("exchange string, symbol string, ts_event_ms long, side string, price double, size double, u long, "
                "date string")


def plain_snapshots(rows, levels=10):
    """``{(symbol, bucket, level): (bid_px, bid_sz, ask_px, ask_sz)}`` of depth rows."""
    out = {}
    for symbol in {r[1] for r in rows}:
        mine = sorted(((t, -1 if u is None else u, size, side, price) for _, s, t, side, price, size, u, _ in rows
                       if s == symbol))
        for bucket in {-(-r[0] // 1000) * 1000 - 1000 for r in mine}:
            seen = [r for r in mine if r[0] <= bucket + 1000]
            latest = {(side, price): (size, t) for t, _, size, side, price in seen}

            def standing(side, sign):
                other = [(t, price) for t, _, size, s, price in seen if s != side and size > 0]
                return sorted(((sign * price, size) for (s, price), (size, set_at) in latest.items() if s == side and size > 0
                               and not any(t > set_at and sign * p >= sign * price for t, p in other)))[:levels]
            bids, asks = standing("bid", -1), standing("ask", 1)
            for i in range(max(len(bids), len(asks))):
                bid = (-bids[i][0], bids[i][1]) if i < len(bids) else (None, None)
                out[symbol, bucket, i + 1] = bid + (asks[i] if i < len(asks) else (None, None))
    return out


def snapshots(spark, rows, **settings):
    got = order_book_snapshots(spark.createDataFrame(rows, DEPTH_SCHEMA).repartition(3), **settings).collect()
    found = {(r.symbol, int(r.ts.timestamp() * 1000), r.level): r for r in got}
    assert len(found) == len(got)
    return found


@pytest.mark.parametrize("settings", [{}, {"chunk_ms": 3000, "merged_chunks": 2}])
def test_books_equal_a_plain_replay(spark, settings):
    # made-up updates around a moving price: deletions, crossed prices, ties, repeats and missing ids
    rng = random.Random(11)
    rows = []
    for symbol in ("A", "B"):
        for i in range(500):
            side = rng.choice(["bid", "ask"])
            price = 100 + i // 60 + rng.randint(-12, 3) * (1 if side == "bid" else -1)
            rows.append(("x", symbol, 7000 + i * 97 // 3 * 3, side, float(price), float(rng.choice([0, 0, 1, 2, 5])),
                         rng.choice([None, i, i // 4]), "d"))
    rows += rows[::7]
    got, want = snapshots(spark, rows, **settings), plain_snapshots(rows)
    assert {k: (r.bid_px, r.bid_sz, r.ask_px, r.ask_sz) for k, r in got.items()} == want
    for (symbol, bucket, level), r in got.items():
        sides = [want[symbol, bucket, i] for i in range(1, level + 1)]
        bid, ask = sum(s[1] or 0 for s in sides), sum(s[3] or 0 for s in sides)
        assert r.cum_imb == pytest.approx((bid - ask) / (bid + ask))


def test_a_later_price_removes_what_it_meets(spark):
    rows = [("x", "A", 500, "bid", 10.0, 1.0, 1, "d"), ("x", "A", 500, "ask", 9.0, 1.0, 1, "d"),  # crossed at once: both stay
            ("x", "A", 1500, "ask", 10.0, 2.0, 2, "d"),  # meets the bid
            ("x", "A", 2500, "ask", 10.0, 0.0, 3, "d")]
    got = snapshots(spark, rows)
    assert {k[1:]: (r.bid_px, r.ask_px) for k, r in got.items()} == {
        (0, 1): (10.0, 9.0), (1000, 1): (None, 9.0), (1000, 2): (None, 10.0), (2000, 1): (None, 9.0)}


def test_an_emptied_book_has_no_rows(spark):
    assert snapshots(spark, [("x", "A", 5, "bid", 1.0, 0.0, None, "d")]) == {}
    assert order_book_snapshots(spark.createDataFrame([], DEPTH_SCHEMA)).count() == 0
