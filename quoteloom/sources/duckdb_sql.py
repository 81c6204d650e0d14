"""DuckDB SQL stating what the feed, date and archive queries return.

Written from the message and table definitions with DuckDB's own JSON
functions, independently of the Spark decoders, so the tests can compare
the two.
"""

from __future__ import annotations

from quoteloom.operators.duckdb_sql import FLOW_COLUMNS, QUOTE_FEATURE_SELECT, quote_feature_ctes, quote_trade_ctes

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INTEGER_TYPES = "('UBIGINT', 'BIGINT')"


def _decimal(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '{_DECIMAL}') "
            f"AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END")


def _has(key: str) -> str:
    return f"coalesce(list_contains(json_keys(doc), '{key}'), false)"


# ``doc`` is the payload when it is valid JSON, else NULL, so JSON functions never see bad text.
_DOC = "CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS doc"
_OBJECT = "coalesce(json_type(doc) = 'OBJECT', false)"

QUOTE_PARSE = f"""
qp0 AS (
  SELECT *, {_DOC} FROM quote_feed
), qp AS (
  SELECT *, {_OBJECT} AS is_obj FROM qp0
), qv AS (
  SELECT *,
    CASE WHEN is_obj THEN {_decimal("json_extract_string(doc, '$.b')")} END AS bid_px,
    CASE WHEN is_obj THEN {_decimal("json_extract_string(doc, '$.B')")} END AS bid_sz,
    CASE WHEN is_obj THEN {_decimal("json_extract_string(doc, '$.a')")} END AS ask_px,
    CASE WHEN is_obj THEN {_decimal("json_extract_string(doc, '$.A')")} END AS ask_sz,
    CASE WHEN is_obj AND regexp_full_match(json_extract_string(doc, '$.u'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(doc, '$.u') AS BIGINT) END AS u
  FROM qp
), qreason AS (
  SELECT *, CASE
    WHEN NOT is_obj THEN 'malformed'
    WHEN NOT ({_has('b')} AND {_has('B')} AND {_has('a')} AND {_has('A')}) THEN 'missing_key'
    WHEN bid_px IS NULL OR bid_sz IS NULL OR ask_px IS NULL OR ask_sz IS NULL THEN 'bad_value'
  END AS reason FROM qv
)"""

DECODE_QUOTES = f"""WITH {QUOTE_PARSE}
SELECT recv_ms AS ts_recv_ms, exchange, upper(split_part(stream, '@', 1)) AS symbol, u,
       bid_px, bid_sz, ask_px, ask_sz
FROM qreason WHERE reason IS NULL"""

TRADE_PARSE = f"""
tp0 AS (
  SELECT *, {_DOC} FROM trade_feed
), tp AS (
  SELECT *, {_OBJECT} AS is_obj FROM tp0
), tv AS (
  SELECT *,
    CASE WHEN is_obj THEN {_decimal("json_extract_string(doc, '$.p')")} END AS price,
    CASE WHEN is_obj THEN {_decimal("json_extract_string(doc, '$.q')")} END AS qty,
    CASE WHEN is_obj AND json_type(doc, '$.T') IN {_INTEGER_TYPES}
         THEN TRY_CAST(json_extract(doc, '$.T') AS BIGINT) END AS ts_trade_ms,
    CASE WHEN is_obj AND json_type(doc, '$.E') IN {_INTEGER_TYPES}
         THEN TRY_CAST(json_extract(doc, '$.E') AS BIGINT) END AS ts_event_ms,
    CASE WHEN is_obj AND json_type(doc, '$.m') = 'BOOLEAN'
         THEN CAST(json_extract(doc, '$.m') AS BOOLEAN) END AS is_buyer_maker
  FROM tp
), treason AS (
  SELECT *, CASE
    WHEN NOT is_obj THEN 'malformed'
    WHEN NOT ({_has('p')} AND {_has('q')} AND {_has('T')} AND {_has('E')} AND {_has('m')})
      THEN 'missing_key'
    WHEN price IS NULL OR qty IS NULL OR ts_trade_ms IS NULL OR ts_event_ms IS NULL
      OR is_buyer_maker IS NULL THEN 'bad_value'
  END AS reason FROM tv
)"""

DECODE_TRADES = f"""WITH {TRADE_PARSE}
SELECT ts_event_ms, ts_trade_ms, price, qty, is_buyer_maker, price * qty AS notional_usdt,
       exchange, upper(split_part(stream, '@', 1)) AS symbol
FROM treason WHERE reason IS NULL"""


def _levels_ok(side: str) -> str:
    lv = f"json_extract(doc, '$.{side}')"
    first = _decimal("json_extract_string(l, '$[0]')")
    second = _decimal("json_extract_string(l, '$[1]')")
    level_ok = (f"json_type(l) = 'ARRAY' AND json_array_length(l) = 2 "
                f"AND {first} IS NOT NULL AND {second} IS NOT NULL")
    return (f"(NOT {_has(side)} OR (json_type({lv}) = 'ARRAY' AND coalesce(list_bool_and("
            f"list_transform(CAST({lv} AS JSON[]), lambda l: {level_ok})), true)))")


DEPTH_PARSE = f"""
dp0 AS (
  SELECT *, {_DOC} FROM depth_feed
), dp AS (
  SELECT *, {_OBJECT} AS is_obj FROM dp0
), dreason AS (
  SELECT *, CASE
    WHEN NOT is_obj THEN 'malformed'
    WHEN coalesce(json_extract_string(doc, '$.e') <> 'depthUpdate', true) THEN 'not_update'
    WHEN NOT ({_levels_ok('b')} AND {_levels_ok('a')}) THEN 'bad_value'
  END AS reason FROM dp
), dok AS (
  SELECT *,
    coalesce(CASE WHEN json_type(doc, '$.E') IN {_INTEGER_TYPES}
                  THEN TRY_CAST(json_extract(doc, '$.E') AS BIGINT) END, recv_ms) AS ts_event_ms,
    CASE WHEN regexp_full_match(json_extract_string(doc, '$.u'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(doc, '$.u') AS BIGINT) END AS u,
    CASE WHEN json_type(doc, '$.U') IN {_INTEGER_TYPES}
         THEN TRY_CAST(json_extract(doc, '$.U') AS BIGINT) END AS pu,
    upper(split_part(stream, '@', 1)) AS symbol
  FROM dreason WHERE reason IS NULL
)"""


def _depth_side(side: str, name: str) -> str:
    return f"""SELECT ts_event_ms, exchange, symbol, '{name}' AS side,
       TRY_CAST(json_extract_string(l, '$[0]') AS DOUBLE) AS price,
       TRY_CAST(json_extract_string(l, '$[1]') AS DOUBLE) AS size, u, pu
FROM (SELECT *, unnest(CAST(json_extract(doc, '$.{side}') AS JSON[])) AS l FROM dok
      WHERE {_has(side)})"""


DECODE_DEPTH = f"""WITH {DEPTH_PARSE}
{_depth_side('b', 'bid')}
UNION ALL
{_depth_side('a', 'ask')}"""

FEED_MESSAGE_QUARANTINE = f"""WITH {QUOTE_PARSE}, {TRADE_PARSE}, {DEPTH_PARSE}
SELECT 'quote' AS feed, msg_id, recv_ms, stream, payload, reason FROM qreason WHERE reason IS NOT NULL
UNION ALL
SELECT 'trade', msg_id, recv_ms, stream, payload, reason FROM treason WHERE reason IS NOT NULL
UNION ALL
SELECT 'depth', msg_id, recv_ms, stream, payload, reason FROM dreason WHERE reason IS NOT NULL"""

# ------------------------------------------------------------------ dates

_WELL_FORMED = "regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"

LIST_DATES = f"""
SELECT exchange, symbol, date,
       CAST(row_number() OVER (PARTITION BY exchange, symbol ORDER BY date) AS INTEGER) AS rank
FROM (SELECT DISTINCT exchange, symbol, date FROM book_ticks WHERE {_WELL_FORMED})"""

NEWEST_DATE_ROWS = f"""
SELECT b.* FROM book_ticks b
JOIN (SELECT exchange, symbol, max(date) AS date FROM book_ticks WHERE {_WELL_FORMED}
      GROUP BY ALL) n
  ON b.exchange = n.exchange AND b.symbol = n.symbol AND b.date = n.date"""

# ------------------------------------------------------------------ archive quotes

_TEXT_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"

ARCHIVE_NORMALIZED = f"""
an AS (
  SELECT exchange, symbol, CAST(best_bid AS DOUBLE) AS bid, CAST(best_ask AS DOUBLE) AS ask,
         CAST(bid_size AS DOUBLE) AS bid_qty, CAST(ask_size AS DOUBLE) AS ask_qty,
         CASE WHEN regexp_full_match("timestamp", '{_TEXT_TIME}') THEN
           try_strptime(substr("timestamp", 1, 19), '%Y-%m-%d %H:%M:%S')
           + to_microseconds(CAST(substr(rpad(coalesce(nullif(regexp_extract("timestamp",
               '\\.([0-9]+)$', 1), ''), '0'), 6, '0'), 1, 6) AS BIGINT))
         END AS ts
  FROM archive_quotes
)"""

NORMALIZE_QUOTE_COLUMNS = f"""WITH {ARCHIVE_NORMALIZED}
SELECT ts, exchange, symbol, bid, ask, bid_qty, ask_qty FROM an"""

ARCHIVE_QUOTE_FEATURES = f"""WITH {ARCHIVE_NORMALIZED}, aq AS (
  SELECT exchange, symbol, epoch_ms(ts) AS ts_recv_ms, CAST(NULL AS BIGINT) AS u, bid AS bid_px,
         ask AS ask_px, bid_qty AS bid_sz, ask_qty AS ask_sz
  FROM an WHERE ts IS NOT NULL
), {quote_feature_ctes(source='aq')}
SELECT {QUOTE_FEATURE_SELECT} FROM qf"""

# ------------------------------------------------------------------ landed and re-filed ticks

_OWN_DATE = "strftime(epoch_ms({t}), '%Y-%m-%d') AS date, strftime(epoch_ms({t}), '%H') AS hour"

INGEST_QUOTE_FEED = f"""SELECT *, {_OWN_DATE.format(t='ts_recv_ms')} FROM ({DECODE_QUOTES})"""
INGEST_TRADE_FEED = f"""SELECT *, {_OWN_DATE.format(t='ts_event_ms')} FROM ({DECODE_TRADES})"""
INGEST_DEPTH_FEED = f"""SELECT *, {_OWN_DATE.format(t='ts_event_ms')} FROM ({DECODE_DEPTH})"""

FILE_TICKS_BY_OWN_TIME = f"""
SELECT ts_recv_ms, exchange, symbol, u, bid_px, bid_sz, ask_px, ask_sz,
       {_OWN_DATE.format(t='ts_recv_ms')} FROM book_ticks"""

BOOK_TICKS_AS_LANDED = "SELECT * FROM book_ticks"
DEPTH_LEVELS_AS_LANDED = "SELECT * FROM depth_levels"
TRADE_TICK_SCAN = """
SELECT exchange, symbol, date, hour, ts_trade_ms, is_buyer_maker, notional_usdt FROM trade_ticks"""

# ------------------------------------------------------------------ grids of selected quotes

NEWEST_DATE_FEATURES = f"""WITH newest AS ({NEWEST_DATE_ROWS}), {quote_trade_ctes('newest')}
SELECT exchange, symbol, epoch_ms(tl) AS ts, bid, ask, bid_qty, ask_qty, mid, spread_bps, imb,
       microprice, ret_2s, dir_2s, ret_1s, dir_1s, date, {FLOW_COLUMNS} FROM qtf"""

QUOTE_GRID_OF_FEED = f"""WITH landed AS ({INGEST_QUOTE_FEED}), {quote_feature_ctes(200, 2, 'landed')}
SELECT exchange, symbol, epoch_ms(tl) AS ts, bid, ask, bid_qty, ask_qty, mid, spread_bps, imb,
       microprice, date FROM qf"""
