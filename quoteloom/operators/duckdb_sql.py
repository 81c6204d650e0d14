"""DuckDB SQL stating what the grid, frame, fold and evaluation queries return.

Each statement reads the landed tables as views under their own names and
is written from the definitions, independently of the Spark code, so the
tests can compare the two. Windows here are plain per-series windows: fine
for a check on small data, where the Spark jobs use blocked windows.
"""

from __future__ import annotations


def _nan_null(c: str) -> str:
    # Compared as text: DuckDB may fold isnan() to false from Parquet column statistics.
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) = 'nan' THEN NULL ELSE {c} END"


def _right_label(t: str, step: int) -> str:
    return f"({t} + ((((-{t}) % {step}) + {step}) % {step}))"


def _dir(r: str) -> str:
    return f"CAST(CASE WHEN {r} > 0 THEN 1 WHEN {r} < 0 THEN -1 ELSE 0 END AS INTEGER)"


def _clip(x: str, cap: float) -> str:
    return f"CASE WHEN abs({x}) > {cap} THEN sign({x}) * {cap} ELSE {x} END"


SERIES_WINDOW = "WINDOW w AS (PARTITION BY exchange, symbol ORDER BY tl)"


def quote_grid_ctes(step: int = 200, source: str = "book_ticks") -> str:
    """CTEs ``qg``: last quote per series and right-closed bucket ``tl`` with its measures."""
    return f"""
qt AS (
  SELECT exchange, symbol, ts_recv_ms AS t, u AS seq,
         {_nan_null('bid_px')} AS bid, {_nan_null('ask_px')} AS ask,
         {_nan_null('bid_sz')} AS bid_qty, {_nan_null('ask_sz')} AS ask_qty
  FROM {source}
), ql AS (
  SELECT *, {_right_label('t', step)} AS tl FROM qt
), qr AS (
  SELECT * FROM ql
  QUALIFY row_number() OVER (
    PARTITION BY exchange, symbol, tl
    ORDER BY t DESC NULLS LAST, seq DESC NULLS LAST, bid DESC NULLS LAST, ask DESC NULLS LAST,
             bid_qty DESC NULLS LAST, ask_qty DESC NULLS LAST) = 1
), qg AS (
  SELECT exchange, symbol, tl, bid, ask, bid_qty, ask_qty, (bid + ask) / 2 AS mid,
         (ask - bid) / NULLIF((bid + ask) / 2, 0) * 1e4 AS spread_bps,
         (bid_qty - ask_qty) / NULLIF(bid_qty + ask_qty + 1e-9, 0) AS imb,
         (ask * bid_qty + bid * ask_qty) / NULLIF(bid_qty + ask_qty + 1e-9, 0) AS microprice
  FROM qr
)"""


def quote_feature_ctes(step: int = 200, secs: int = 2, source: str = "book_ticks") -> str:
    """CTEs up to ``qf``: the grid with ``ret_{secs}s``/``dir`` and ``ret_1s``/``dir_1s``."""
    h = max(1, (1000 // step) * secs)
    h1 = max(1, 1000 // step)
    return f"""{quote_grid_ctes(step, source)}, qa AS (
  SELECT *, lead(mid, {h}) OVER w / NULLIF(mid, 0) - 1 AS ret_{secs}s,
            lead(mid, {h1}) OVER w / NULLIF(mid, 0) - 1 AS ret_1s
  FROM qg {SERIES_WINDOW}
), qf AS (
  SELECT *, {_dir(f'ret_{secs}s')} AS dir_{secs}s, {_dir('ret_1s')} AS dir_1s,
         strftime(epoch_ms(tl), '%Y-%m-%d') AS date
  FROM qa
)"""


QUOTE_FEATURE_SELECT = """exchange, symbol, epoch_ms(tl) AS ts, bid, ask, bid_qty, ask_qty, mid,
  spread_bps, imb, microprice, ret_2s, dir_2s, ret_1s, dir_1s, date"""

RESAMPLE_QUOTES = f"""WITH {quote_grid_ctes()}
SELECT exchange, symbol, epoch_ms(tl) AS ts, bid, ask, bid_qty, ask_qty FROM qg"""

QUOTE_FEATURES = f"""WITH {quote_feature_ctes()}
SELECT {QUOTE_FEATURE_SELECT} FROM qf"""

PREVIEW_FEATURES = f"""WITH {quote_feature_ctes()}
SELECT exchange, symbol, epoch_ms(tl) AS ts, mid, spread_bps, imb, microprice, ret_2s, dir_2s
FROM qf ORDER BY exchange, symbol, tl LIMIT 10"""

FORWARD_RETURNS = f"""WITH {quote_feature_ctes(200, 5)}
SELECT exchange, symbol, epoch_ms(tl) AS ts, mid, ret_5s, dir_5s, ret_1s, dir_1s FROM qf"""

SERIES_TIME_INDEX = f"""WITH {quote_grid_ctes()}
SELECT exchange, symbol, epoch_ms(tl) AS ts,
       CAST(row_number() OVER w - 1 AS BIGINT) AS idx,
       CAST(count(*) OVER (PARTITION BY exchange, symbol) AS BIGINT) AS n
FROM qg {SERIES_WINDOW}"""

QUOTE_MEASURES = f"""
SELECT ts_recv_ms, exchange, symbol, u, bid_px, bid_sz, ask_px, ask_sz,
       (bid_px + ask_px) / 2 AS mid, ask_px - bid_px AS spread,
       (ask_px - bid_px) / NULLIF((bid_px + ask_px) / 2, 0) * 1e4 AS spread_bps,
       (bid_sz - ask_sz) / NULLIF(bid_sz + ask_sz + 1e-9, 0) AS imb,
       (ask_px * bid_sz + bid_px * ask_sz) / NULLIF(bid_sz + ask_sz + 1e-9, 0) AS microprice,
       ((ask_px * bid_sz + bid_px * ask_sz) / NULLIF(bid_sz + ask_sz + 1e-9, 0)
         - (bid_px + ask_px) / 2) / NULLIF((bid_px + ask_px) / 2, 0) * 1e4 AS micro_edge_bps
FROM (SELECT ts_recv_ms, exchange, symbol, u, {_nan_null('bid_px')} AS bid_px,
             {_nan_null('bid_sz')} AS bid_sz, {_nan_null('ask_px')} AS ask_px,
             {_nan_null('ask_sz')} AS ask_sz FROM book_ticks)"""


def _lag_columns(diff: str = "spread_bps") -> str:
    return f"""mid / NULLIF(lag(mid, 1) OVER w, 0) - 1 AS ret_mid_lag1,
  mid / NULLIF(lag(mid, 2) OVER w, 0) - 1 AS ret_mid_lag2,
  microprice / NULLIF(lag(microprice, 1) OVER w, 0) - 1 AS ret_micro_lag1,
  imb - lag(imb, 1) OVER w AS d_imb,
  {diff} - lag({diff}, 1) OVER w AS d_spread_bps,
  (microprice - mid) / NULLIF(mid, 0) * 1e4 AS micro_edge_bps"""


_OFI = """coalesce((bid_qty - lag(bid_qty, 1) OVER w) - (ask_qty - lag(ask_qty, 1) OVER w), 0.0)"""

QUOTE_LAGS_AND_DELTAS = f"""WITH {quote_feature_ctes()}
SELECT exchange, symbol, epoch_ms(tl) AS ts, {_lag_columns()} FROM qf {SERIES_WINDOW}"""

ORDER_FLOW_IMBALANCE = f"""WITH {quote_feature_ctes()}, o AS (
  SELECT exchange, symbol, tl, {_OFI} AS ofi FROM qf {SERIES_WINDOW}
)
SELECT exchange, symbol, epoch_ms(tl) AS ts, ofi,
       sum(ofi) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ofi_s3,
       sum(ofi) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ofi_s10
FROM o {SERIES_WINDOW}"""

EXIT_SPREADS = f"""WITH {quote_feature_ctes()}, c AS (
  SELECT exchange, symbol, tl, {_clip('spread_bps', 10.0)} AS spread_clip FROM qf
)
SELECT exchange, symbol, epoch_ms(tl) AS ts, spread_clip,
       lead(spread_clip, 5) OVER w AS exit_spread_1s, lead(spread_clip, 10) OVER w AS exit_spread_2s
FROM c {SERIES_WINDOW}"""

MULTI_WIDTH_QUOTE_FEATURES = "\nUNION ALL\n".join(
    f"""SELECT * FROM (WITH {quote_feature_ctes(step, 2)}
SELECT '{step}ms' AS resample, {QUOTE_FEATURE_SELECT} FROM qf)""" for step in (100, 200, 500, 1000))

# ------------------------------------------------------------------ depth

DEPTH_CTES = """
db AS (
  SELECT exchange, symbol, ts_event_ms,
         max(CASE WHEN side = 'bid' THEN price END) AS best_bid,
         min(CASE WHEN side = 'ask' THEN price END) AS best_ask
  FROM depth_levels GROUP BY exchange, symbol, ts_event_ms
), dfill AS (
  SELECT exchange, symbol, ts_event_ms,
         last_value(best_bid IGNORE NULLS) OVER e AS best_bid,
         last_value(best_ask IGNORE NULLS) OVER e AS best_ask
  FROM db
  WINDOW e AS (PARTITION BY exchange, symbol ORDER BY ts_event_ms
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), dl AS (
  SELECT *, (ts_event_ms + ((((-ts_event_ms) % 1000) + 1000) % 1000)) - 1000 AS tl FROM dfill
), dg0 AS (
  SELECT * FROM dl
  QUALIFY row_number() OVER (PARTITION BY exchange, symbol, tl ORDER BY ts_event_ms DESC) = 1
), dg AS (
  SELECT exchange, symbol, tl, ts_event_ms, best_bid, best_ask,
         (best_bid + best_ask) / 2 AS mid, best_ask - best_bid AS spread,
         (best_ask - best_bid) / NULLIF((best_bid + best_ask) / 2, 0) * 1e4 AS spread_bps,
         strftime(epoch_ms(tl), '%Y-%m-%d') AS date, strftime(epoch_ms(tl), '%H') AS hour
  FROM dg0 WHERE best_bid IS NOT NULL AND best_ask IS NOT NULL
), dm AS (
  SELECT *, lead(mid, 1) OVER w AS mid_fwd_1, lead(mid, 5) OVER w AS mid_fwd_5,
            lead(mid, 30) OVER w AS mid_fwd_30
  FROM dg {w}
), dfeat AS (
  SELECT *, (mid_fwd_1 - mid) / NULLIF(mid, 0) AS ret_1s, (mid_fwd_5 - mid) / NULLIF(mid, 0) AS ret_5s,
            (mid_fwd_30 - mid) / NULLIF(mid, 0) AS ret_30s
  FROM dm
)""".replace("{w}", SERIES_WINDOW)

DEPTH_BEST_QUOTES = f"WITH {DEPTH_CTES}\nSELECT exchange, symbol, ts_event_ms, best_bid, best_ask FROM db"

DEPTH_BOOK_FILL = f"""WITH {DEPTH_CTES}
SELECT exchange, symbol, ts_event_ms, epoch_ms(ts_event_ms) AS ts, best_bid, best_ask FROM dfill"""

RESAMPLE_BEST_QUOTES = f"""WITH {DEPTH_CTES}
SELECT exchange, symbol, epoch_ms(tl) AS ts, ts_event_ms, best_bid, best_ask, mid, spread,
       spread_bps, date, hour FROM dg"""

DEPTH_FEATURES = f"""WITH {DEPTH_CTES}
SELECT exchange, symbol, epoch_ms(tl) AS ts, ts_event_ms, best_bid, best_ask, mid, spread, spread_bps,
       date, hour, mid_fwd_1, mid_fwd_5, mid_fwd_30, ret_1s, ret_5s, ret_30s,
       {_dir('ret_1s')} AS dir_1s, {_dir('ret_5s')} AS dir_5s, {_dir('ret_30s')} AS dir_30s
FROM dfeat"""

# ------------------------------------------------------------------ trades

TRADE_CTES = f"""
tb AS (
  SELECT exchange, symbol, {_right_label('ts_trade_ms', 200)} - 200 AS tl,
         coalesce(sum(CASE WHEN is_buyer_maker THEN notional_usdt END), 0.0) AS hit_bid_notional,
         coalesce(sum(CASE WHEN NOT is_buyer_maker THEN notional_usdt END), 0.0) AS hit_ask_notional
  FROM trade_ticks GROUP BY ALL
), tf AS (
  SELECT *,
    {", ".join(
        f"CASE WHEN count(*) OVER (w ROWS BETWEEN CURRENT ROW AND {h - 1} FOLLOWING) = {h} "
        f"THEN sum(hit_{side}_notional) OVER (w ROWS BETWEEN CURRENT ROW AND {h - 1} FOLLOWING) "
        f"END AS hit_{side}_notional_fwd{s}s"
        for s, h in ((1, 5), (2, 10), (5, 25)) for side in ("bid", "ask"))}
  FROM tb {SERIES_WINDOW}
)"""

FLOW_COLUMNS = ("hit_bid_notional, hit_ask_notional, hit_bid_notional_fwd1s, "
                 "hit_ask_notional_fwd1s, hit_bid_notional_fwd2s, hit_ask_notional_fwd2s, "
                 "hit_bid_notional_fwd5s, hit_ask_notional_fwd5s")

TRADE_BUCKETS = f"""WITH {TRADE_CTES}
SELECT exchange, symbol, epoch_ms(tl) AS ts, hit_bid_notional, hit_ask_notional FROM tb"""

FORWARD_TRADE_NOTIONAL = f"""WITH {TRADE_CTES}
SELECT exchange, symbol, epoch_ms(tl) AS ts, {FLOW_COLUMNS} FROM tf"""

_ZERO_FILLED = ", ".join(
    f"coalesce(q.{c}, 0.0) AS {c}" for c in
    ("bid", "ask", "bid_qty", "ask_qty", "mid", "spread_bps", "imb", "microprice"))


def quote_trade_ctes(source: str = "book_ticks") -> str:
    """CTE ``qtf``: quote and trade features of the quote ticks in ``source``."""
    return f"""{quote_feature_ctes(200, 2, source)}, {TRADE_CTES}, qtf AS (
  SELECT q.exchange, q.symbol, q.tl, {_ZERO_FILLED},
         coalesce(q.ret_2s, 0.0) AS ret_2s, q.dir_2s, coalesce(q.ret_1s, 0.0) AS ret_1s, q.dir_1s,
         q.date,
         {", ".join(f"coalesce(f.{c.strip()}, 0.0) AS {c.strip()}" for c in FLOW_COLUMNS.split(","))}
  FROM qf q LEFT JOIN tf f ON q.exchange = f.exchange AND q.symbol = f.symbol AND q.tl = f.tl
)"""


QUOTE_TRADE_CTES = quote_trade_ctes()

QUOTE_TRADE_FEATURES = f"""WITH {QUOTE_TRADE_CTES}
SELECT exchange, symbol, epoch_ms(tl) AS ts, bid, ask, bid_qty, ask_qty, mid, spread_bps, imb,
       microprice, ret_2s, dir_2s, ret_1s, dir_1s, date, {FLOW_COLUMNS} FROM qtf"""

# ------------------------------------------------------------------ study frames

_INDEX = "CAST(row_number() OVER (PARTITION BY exchange, symbol ORDER BY tl) - 1 AS BIGINT) AS idx"


def _not_null(cols) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in cols)


TAKER_FEATURES = ("imb", "ofi_s3", "ofi_s10", "micro_edge_bps", "d_imb", "d_spread_bps",
                  "spread_bps", "ret_mid_lag1", "ret_mid_lag2", "ret_micro_lag1")
LOGISTIC_FEATURES = ("imb", "ofi", "micro_edge_bps", "d_imb", "d_spread_bps", "ofi_s3", "ofi_s10",
                     "spread_bps", "ret_mid_lag1", "ret_mid_lag2", "ret_micro_lag1")

TAKER_FRAME_CTES = f"""{quote_feature_ctes()}, tk0 AS (
  SELECT exchange, symbol, tl, imb, 0.0 AS ofi_s3, 0.0 AS ofi_s10,
         {_lag_columns()}, {_clip('spread_bps', 10.0)} AS spread_cap, dir_2s AS y, ret_2s AS ret
  FROM qf {SERIES_WINDOW}
), tk AS (
  SELECT *, {_INDEX} FROM (SELECT * FROM tk0 WHERE {_not_null([c for c in TAKER_FEATURES
                                                                if c != 'spread_bps'])}
                                           AND spread_cap IS NOT NULL AND ret IS NOT NULL)
)"""

TAKER_MODEL_FRAME = f"""WITH {TAKER_FRAME_CTES}
SELECT exchange, symbol, epoch_ms(tl) AS ts, idx, imb, ofi_s3, ofi_s10, micro_edge_bps, d_imb,
       d_spread_bps, spread_cap AS spread_bps, ret_mid_lag1, ret_mid_lag2, ret_micro_lag1, y, ret
FROM tk"""

LOGISTIC_FRAME_CTES = f"""{quote_feature_ctes()}, lg0 AS (
  SELECT *, {_clip('spread_bps', 10.0)} AS spread_cap, {_clip('ret_1s', 0.005)} AS ret_cap,
         {_OFI} AS ofi
  FROM qf {SERIES_WINDOW}
), lg1 AS (
  SELECT exchange, symbol, tl, imb, ofi, ret_1s, dir_1s AS y, ret_cap AS ret,
         {_lag_columns('spread_cap')},
         sum(ofi) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ofi_s3,
         sum(ofi) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ofi_s10,
         spread_cap AS spread_bps, lead(spread_cap, 5) OVER w AS exit_spread
  FROM lg0 {SERIES_WINDOW}
), lg AS (
  SELECT *, {_INDEX} FROM (SELECT * FROM lg1 WHERE {_not_null(LOGISTIC_FEATURES)}
                                          AND ret_1s IS NOT NULL AND exit_spread IS NOT NULL)
)"""

LOGISTIC_MODEL_FRAME = f"""WITH {LOGISTIC_FRAME_CTES}
SELECT exchange, symbol, epoch_ms(tl) AS ts, idx, {", ".join(LOGISTIC_FEATURES)}, y, ret, exit_spread
FROM lg"""

MAKER_FRAME_CTES = f"""{QUOTE_TRADE_CTES}, mk0 AS (
  SELECT *, {_OFI} AS ofi FROM qtf {SERIES_WINDOW}
), mk1 AS (
  SELECT exchange, symbol, tl, imb, ofi, {_lag_columns()},
         sum(ofi) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ofi_s3,
         sum(ofi) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ofi_s10,
         {_clip('spread_bps', 10.0)} AS spread_cap, dir_2s AS y, ret_2s AS ret,
         hit_bid_notional_fwd2s AS bid_fwd, hit_ask_notional_fwd2s AS ask_fwd
  FROM mk0 {SERIES_WINDOW}
), mk2 AS (
  SELECT *, {_INDEX} FROM (SELECT * FROM mk1 WHERE {_not_null(
      [c for c in LOGISTIC_FEATURES if c != 'spread_bps'])} AND spread_cap IS NOT NULL)
), mk AS (
  SELECT *, lead(spread_cap, 10) OVER w AS exit_spread FROM mk2 {SERIES_WINDOW}
)"""

MAKER_MODEL_FRAME = f"""WITH {MAKER_FRAME_CTES}
SELECT exchange, symbol, epoch_ms(tl) AS ts, idx, imb, ofi, micro_edge_bps, d_imb, d_spread_bps,
       ofi_s3, ofi_s10, spread_cap AS spread_bps, ret_mid_lag1, ret_mid_lag2, ret_micro_lag1, y, ret,
       exit_spread, bid_fwd, ask_fwd
FROM mk"""

BASELINE_FRAME_CTES = f"""{DEPTH_CTES}, bl0 AS (
  SELECT exchange, symbol, tl, mid,
         CASE WHEN abs(spread_bps) > 15 THEN 15.0 ELSE spread_bps END AS spread_c,
         CASE WHEN abs(ret_1s * 1e4) > 50 THEN 0.0 ELSE ret_1s END AS ret_c,
         {_dir('ret_1s')} AS dir_1s
  FROM dfeat
), bl1 AS (
  SELECT exchange, symbol, tl, mid / NULLIF(lag(mid, 1) OVER w, 0) - 1 AS ret_lag1,
         mid / NULLIF(lag(mid, 2) OVER w, 0) - 1 AS ret_lag2,
         mid / NULLIF(lag(mid, 5) OVER w, 0) - 1 AS ret_lag5,
         spread_c AS spread_bps, spread_c - lag(spread_c, 1) OVER w AS d_spread_bps,
         dir_1s AS y, ret_c AS ret, lead(spread_c, 1) OVER w AS exit_spread
  FROM bl0 {SERIES_WINDOW}
), bl AS (
  SELECT *, {_INDEX} FROM (SELECT * FROM bl1 WHERE {_not_null(
      ['ret_lag1', 'ret_lag2', 'ret_lag5', 'spread_bps', 'd_spread_bps', 'exit_spread', 'ret'])})
)"""

BASELINE_MODEL_FRAME = f"""WITH {BASELINE_FRAME_CTES}
SELECT exchange, symbol, epoch_ms(tl) AS ts, idx, ret_lag1, ret_lag2, ret_lag5, spread_bps,
       d_spread_bps, y, ret, exit_spread FROM bl"""

# ------------------------------------------------------------------ folds


def fold_bound_ctes(frame: str, k: int, embargo: int) -> str:
    """CTE ``fb``: fold bounds of CTE ``frame`` (one row per series and non-skipped fold)."""
    return f"""fc AS (
  SELECT exchange, symbol, CAST(count(*) AS BIGINT) AS n FROM {frame} GROUP BY ALL
), fx AS (
  SELECT exchange, symbol, n, CAST(unnest(range({k})) AS INTEGER) AS fold FROM fc
), fs AS (
  SELECT *, fold * (n // {k}) + least(fold, n % {k}) AS test_start,
         (n // {k}) + CASE WHEN fold < n % {k} THEN 1 ELSE 0 END AS size FROM fx
), fb AS (
  SELECT exchange, symbol, fold, n, test_start, test_start + size AS test_end,
         greatest(0, test_start - {embargo}) AS purge_start,
         least(n, test_start + size + {embargo}) AS purge_end,
         n - (least(n, test_start + size + {embargo}) - greatest(0, test_start - {embargo}))
           AS train_rows
  FROM fs
  WHERE size > 0
    AND n - (least(n, test_start + size + {embargo}) - greatest(0, test_start - {embargo})) > 0
)"""


PURGED_KFOLD_BOUNDS = f"""WITH {TAKER_FRAME_CTES}, {fold_bound_ctes('tk', 5, 10)}
SELECT exchange, symbol, fold, n, CAST(test_start AS BIGINT) AS test_start,
       CAST(test_end AS BIGINT) AS test_end, CAST(purge_start AS BIGINT) AS purge_start,
       CAST(purge_end AS BIGINT) AS purge_end, CAST(train_rows AS BIGINT) AS train_rows FROM fb"""

PURGED_KFOLD_ROLES = f"""WITH {TAKER_FRAME_CTES}, {fold_bound_ctes('tk', 5, 10)}
SELECT t.exchange, t.symbol, t.idx, b.fold,
       CASE WHEN t.idx >= b.test_start AND t.idx < b.test_end THEN 'test'
            WHEN t.idx >= b.purge_start AND t.idx < b.purge_end THEN 'purged'
            ELSE 'train' END AS role
FROM tk t JOIN fb b ON t.exchange = b.exchange AND t.symbol = b.symbol"""

CROSS_SERIES_PURGED_FOLDS = f"""WITH {TAKER_FRAME_CTES}, {fold_bound_ctes('tk', 5, 10)}, roles AS (
  SELECT t.exchange, t.symbol, t.idx, t.tl, b.fold,
         CASE WHEN t.idx >= b.test_start AND t.idx < b.test_end THEN 'test'
              WHEN t.idx >= b.purge_start AND t.idx < b.purge_end THEN 'purged'
              ELSE 'train' END AS role
  FROM tk t JOIN fb b ON t.exchange = b.exchange AND t.symbol = b.symbol
), ranges AS (
  SELECT b.fold, min(t.tl) AS lo, max(t.tl) AS hi
  FROM tk t JOIN fb b ON t.exchange = b.exchange AND t.symbol = b.symbol
   AND t.idx >= b.purge_start AND t.idx < b.purge_end
  GROUP BY b.exchange, b.symbol, b.fold
)
SELECT r.exchange, r.symbol, r.idx, r.fold,
       CASE WHEN r.role = 'train' AND EXISTS (
              SELECT 1 FROM ranges g WHERE g.fold = r.fold AND r.tl BETWEEN g.lo AND g.hi)
            THEN 'purged' ELSE r.role END AS role
FROM roles r"""

# ------------------------------------------------------------------ gates, costs, grids

_STAND_IN = "0.45 + 0.45 * imb AS p_up, 0.45 - 0.45 * imb AS p_down"


def _confidence(thr: str) -> str:
    return (f"CASE WHEN greatest(p_up, p_down) >= {thr} THEN "
            f"CASE WHEN p_up >= p_down THEN 1 ELSE -1 END ELSE 0 END")


CONFIDENCE_POSITIONS = f"""WITH {TAKER_FRAME_CTES}, s AS (
  SELECT exchange, symbol, tl, {_STAND_IN}, unnest([0.60, 0.65, 0.70]) AS thr FROM tk
)
SELECT exchange, symbol, epoch_ms(tl) AS ts, CAST(thr AS DOUBLE) AS thr, p_up, p_down,
       CAST({_confidence('thr')} AS INTEGER) AS pos FROM s"""


def _cells(**axes) -> str:
    import itertools
    names = list(axes)
    items = []
    for values in itertools.product(*axes.values()):
        items.append("{" + ", ".join(f"'{n}': {v}" for n, v in zip(names, values)) + "}")
    return "[" + ", ".join(items) + "]"


MAKER_CELLS = _cells(thr=("0.60::DOUBLE", "0.65::DOUBLE", "0.70::DOUBLE"),
                     edge=("0.0::DOUBLE", "0.01::DOUBLE", "0.02::DOUBLE"),
                     fill_usdt=("25", "50", "100"))
TAKER_CELLS = _cells(thr=("0.60::DOUBLE", "0.65::DOUBLE", "0.70::DOUBLE"),
                     edge=("0.0::DOUBLE", "0.05::DOUBLE", "0.10::DOUBLE"))

_MAKER_POS = f"""CASE WHEN abs(micro_edge_bps) < c.edge THEN 0 ELSE {_confidence('c.thr')} END"""

GATED_POSITIONS = f"""WITH {MAKER_FRAME_CTES}, s AS (
  SELECT *, {_STAND_IN}, unnest({MAKER_CELLS}) AS c FROM mk
), p AS (
  SELECT exchange, symbol, tl, c.thr AS thr, c.edge AS edge, CAST(c.fill_usdt AS INTEGER) AS fill_usdt,
         {_MAKER_POS} AS pos0, bid_fwd, ask_fwd FROM s
)
SELECT exchange, symbol, epoch_ms(tl) AS ts, thr, edge, fill_usdt,
       CAST(CASE WHEN pos0 = 1 AND bid_fwd < fill_usdt THEN 0
                 WHEN pos0 = -1 AND ask_fwd < fill_usdt THEN 0 ELSE pos0 END AS INTEGER) AS pos
FROM p"""

TRADE_COSTS = f"""WITH {MAKER_FRAME_CTES}
SELECT exchange, symbol, epoch_ms(tl) AS ts, 1e4 * ret AS gross_long_bps,
       0.5 * spread_cap + 0.5 * exit_spread + 10.0 AS cost_round_trip_bps,
       5.0 + 0.5 * spread_cap AS cost_taker_entry_bps,
       0.5 * exit_spread + 1.0 + 5.0 AS cost_maker_bps
FROM mk"""


def _test_rows(frame: str) -> str:
    return f"""tr AS (
  SELECT t.*, b.fold FROM {frame} t JOIN fb b ON t.exchange = b.exchange AND t.symbol = b.symbol
   AND t.idx >= b.test_start AND t.idx < b.test_end
)"""


_FOLD_AGGS = """CAST(count(*) AS BIGINT) AS test_rows,
  CAST(count(*) FILTER (WHERE pos <> 0) AS BIGINT) AS trades,
  count(*) FILTER (WHERE pos <> 0) / count(*) AS trade_rate,
  avg(CASE WHEN y = pos THEN 1.0 ELSE 0.0 END) FILTER (WHERE pos <> 0) AS hit,
  coalesce(avg(gross) FILTER (WHERE pos <> 0), 0.0) AS avg_gross_bps,
  CASE WHEN count(*) FILTER (WHERE pos <> 0) = 0 THEN 0.0
       ELSE avg(net) FILTER (WHERE pos <> 0) END AS avg_net_bps,
  coalesce(sum(net), 0.0) AS total_net_bps"""

_TAKER_FOLDS = f"""{TAKER_FRAME_CTES}, {fold_bound_ctes('tk', 5, 10)}, {_test_rows('tk')}, s AS (
  SELECT *, {_STAND_IN}, unnest({TAKER_CELLS}) AS c FROM tr
), p AS (
  SELECT exchange, symbol, fold, y, ret, spread_cap, c.thr AS thr, c.edge AS edge,
         CASE WHEN abs(micro_edge_bps) < c.edge THEN 0 ELSE {_confidence('c.thr')} END AS pos
  FROM s
), g AS (
  SELECT *, 1e4 * ret * pos AS gross,
         CASE WHEN pos <> 0 THEN 1e4 * ret * pos - (5.0 + 0.5 * spread_cap) ELSE 1e4 * ret * pos END
           AS net
  FROM p
), fm AS (
  SELECT exchange, symbol, thr, edge, fold, {_FOLD_AGGS} FROM g GROUP BY ALL
)"""

FOLD_METRICS = f"""WITH {_TAKER_FOLDS}
SELECT exchange, symbol, thr, edge, fold, test_rows, trades, trade_rate, hit, avg_gross_bps,
       avg_net_bps FROM fm"""

_SUMMARY = """avg(hit) AS hit, avg(trade_rate) AS trade_rate, avg(avg_gross_bps) AS avg_gross_bps,
  CASE WHEN count(avg_net_bps) = count(*) THEN avg(avg_net_bps) END AS avg_net_bps"""

TAKER_GRID_CLOSED_FORM = f"""WITH {_TAKER_FOLDS}
SELECT exchange, symbol, 'taker' AS mode, thr, edge, {_SUMMARY}, '200ms' AS resample,
       CAST(2 AS INTEGER) AS fwd_secs
FROM fm GROUP BY exchange, symbol, thr, edge"""

_MAKER_FOLDS = f"""{MAKER_FRAME_CTES}, {fold_bound_ctes('mk', 5, 10)}, {_test_rows('mk')}, s AS (
  SELECT *, {_STAND_IN}, unnest({MAKER_CELLS}) AS c FROM tr
), p0 AS (
  SELECT exchange, symbol, fold, y, ret, exit_spread, bid_fwd, ask_fwd, c.thr AS thr,
         c.edge AS edge, CAST(c.fill_usdt AS INTEGER) AS fill_usdt, {_MAKER_POS} AS pos0
  FROM s
), p AS (
  SELECT *, CASE WHEN pos0 = 1 AND bid_fwd < fill_usdt THEN 0
                 WHEN pos0 = -1 AND ask_fwd < fill_usdt THEN 0 ELSE pos0 END AS pos FROM p0
), g AS (
  SELECT *, 1e4 * ret * pos AS gross,
         CASE WHEN pos <> 0 THEN 1e4 * ret * pos - (0.5 * exit_spread + 1.0 + 5.0)
              ELSE 1e4 * ret * pos END AS net
  FROM p
), fm AS (
  SELECT exchange, symbol, thr, edge, fill_usdt, fold, {_FOLD_AGGS} FROM g GROUP BY ALL
)"""

MAKER_GRID_CLOSED_FORM = f"""WITH {_MAKER_FOLDS}
SELECT exchange, symbol, 'maker' AS mode, thr, edge, fill_usdt, {_SUMMARY}, '200ms' AS resample,
       CAST(2 AS INTEGER) AS fwd_secs
FROM fm GROUP BY exchange, symbol, thr, edge, fill_usdt"""


def _round_trip(frame_ctes: str, frame: str, embargo: int, signal: str, thresholds: str) -> str:
    return f"""WITH {frame_ctes}, {fold_bound_ctes(frame, 5, embargo)}, {_test_rows(frame)}, s AS (
  SELECT *, 0.45 + 0.45 * ({signal}) AS p_up, 0.45 - 0.45 * ({signal}) AS p_down,
         unnest({thresholds}) AS thr FROM tr
), p AS (
  SELECT exchange, symbol, fold, y, ret, spread_bps, exit_spread, thr, {_confidence('thr')} AS pos
  FROM s
), g AS (
  SELECT *, 1e4 * ret * pos AS gross,
         CASE WHEN pos <> 0 THEN 1e4 * ret * pos - (0.5 * spread_bps + 0.5 * exit_spread + 10.0)
              ELSE 1e4 * ret * pos END AS net
  FROM p
), fm AS (
  SELECT exchange, symbol, thr, fold, {_FOLD_AGGS} FROM g GROUP BY ALL
)
SELECT exchange, symbol, CAST(thr AS DOUBLE) AS thr, {_SUMMARY}, sum(total_net_bps) AS total_net_bps
FROM fm GROUP BY exchange, symbol, thr"""


ROUND_TRIP_GRID_CLOSED_FORM = _round_trip(LOGISTIC_FRAME_CTES, "lg", 20, "imb",
                                          "[0.55::DOUBLE, 0.60::DOUBLE, 0.65::DOUBLE, 0.70::DOUBLE]")
BASELINE_GRID_CLOSED_FORM = _round_trip(
    BASELINE_FRAME_CTES, "bl", 10, "ret_lag1 * 1e4 / (1 + abs(ret_lag1 * 1e4))", "[0.55::DOUBLE]")

TAKER_NET_MATRIX = f"""WITH grid AS ({TAKER_GRID_CLOSED_FORM})
SELECT exchange, symbol, thr,
       max(CASE WHEN edge = 0.0 THEN avg_net_bps END) AS e0_00,
       max(CASE WHEN edge = 0.05 THEN avg_net_bps END) AS e0_05,
       max(CASE WHEN edge = 0.10 THEN avg_net_bps END) AS e0_10
FROM grid GROUP BY exchange, symbol, thr"""

MAKER_NET_MATRIX = f"""WITH grid AS ({MAKER_GRID_CLOSED_FORM})
SELECT exchange, symbol, fill_usdt, thr,
       max(CASE WHEN edge = 0.0 THEN avg_net_bps END) AS e0_00,
       max(CASE WHEN edge = 0.01 THEN avg_net_bps END) AS e0_01,
       max(CASE WHEN edge = 0.02 THEN avg_net_bps END) AS e0_02
FROM grid GROUP BY exchange, symbol, fill_usdt, thr"""


# ---------------------------------------------------------------- trades and resting orders

def _quote_at(t: str, name: str) -> str:
    return (f"ASOF LEFT JOIN q1 {name} ON t.exchange = {name}.exchange AND t.symbol = {name}.symbol "
            f"AND {t} >= {name}.t")


def _markout(h: int) -> str:
    return (f"CASE WHEN ts_trade_ms + {1000 * h} <= e.t THEN 1e4 * side * (q{h}s.mid - q.mid) / NULLIF(q.mid, 0) END "
            f"AS markout_{h}s_bps")


TRADE_MARKOUTS = f"""WITH q1 AS (
  SELECT exchange, symbol, ts_recv_ms AS t, (bid_px + ask_px) / 2 AS mid FROM book_ticks
  QUALIFY row_number() OVER (
    PARTITION BY exchange, symbol, ts_recv_ms
    ORDER BY u DESC NULLS LAST, bid_px DESC NULLS LAST, ask_px DESC NULLS LAST) = 1
), e AS (
  SELECT exchange, symbol, max(t) AS t FROM q1 GROUP BY ALL
), t AS (
  SELECT *, CAST(CASE WHEN is_buyer_maker THEN -1 ELSE 1 END AS INTEGER) AS side FROM trade_ticks
)
SELECT t.exchange, t.symbol, ts_trade_ms, price, qty, side, q.t AS quote_ms, q.mid AS mid,
       2e4 * side * (price - q.mid) / NULLIF(q.mid, 0) AS eff_spread_bps, {", ".join(_markout(h) for h in (1, 5, 30))}
FROM t {_quote_at("ts_trade_ms - 1", "q")}
{" ".join(_quote_at(f"ts_trade_ms + {1000 * h}", f"q{h}s") for h in (1, 5, 30))}
LEFT JOIN e ON t.exchange = e.exchange AND t.symbol = e.symbol"""

MAKER_QUEUE_FILLS = f"""WITH {quote_feature_ctes()}, x AS (
  SELECT *, lead(mid, 10) OVER w AS exit_mid, lead({_clip('spread_bps', 10.0)}, 10) OVER w AS exit_spread
  FROM qf {SERIES_WINDOW}
), o AS (
  SELECT exchange, symbol, tl, 1 AS pos, bid AS limit_px, bid_qty AS queue, exit_mid, exit_spread FROM x
  UNION ALL
  SELECT exchange, symbol, tl, -1, ask, ask_qty, exit_mid, exit_spread FROM x
), met AS (
  SELECT o.exchange, o.symbol, o.tl, o.pos, o.queue, t.ts_trade_ms, o.pos * (o.limit_px - t.price) > 0 AS through,
         sum(CASE WHEN t.price = o.limit_px THEN t.qty END) OVER (
           PARTITION BY o.exchange, o.symbol, o.tl, o.pos ORDER BY t.ts_trade_ms) AS traded
  FROM o JOIN trade_ticks t ON o.exchange = t.exchange AND o.symbol = t.symbol
    AND t.ts_trade_ms > o.tl AND t.ts_trade_ms <= o.tl + 2000 AND t.is_buyer_maker = (o.pos = 1)
), f AS (
  SELECT exchange, symbol, tl, pos, min(ts_trade_ms) AS fill_ms FROM met WHERE through OR traded > queue GROUP BY ALL
)
SELECT o.exchange, o.symbol, epoch_ms(o.tl) AS ts, o.pos, limit_px, queue, fill_ms, exit_mid, exit_spread,
       1e4 * o.pos * (exit_mid - limit_px) / NULLIF(limit_px, 0) AS gross_bps,
       CASE WHEN fill_ms IS NOT NULL THEN 1e4 * o.pos * (exit_mid - limit_px) / NULLIF(limit_px, 0)
                                          - (0.5 * exit_spread + 6.0) END AS net_bps
FROM o LEFT JOIN f ON o.exchange = f.exchange AND o.symbol = f.symbol AND o.tl = f.tl AND o.pos = f.pos"""
