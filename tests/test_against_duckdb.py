"""Each fully specified query equals its DuckDB statement over the landed tables.

Runs on the 0.01 scale folder and on the small folder with NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from quoteloom.operators import duckdb_sql as op_sql
from quoteloom.plans import jobs, trading, updates
from quoteloom.sources import duckdb_sql as src_sql

from compare import assert_same_rows, duckdb_frame

CASES = {
    "quote_features": (jobs.quote_features_table, op_sql.QUOTE_FEATURES),
    "resample_quotes": (jobs.resample_quotes_table, op_sql.RESAMPLE_QUOTES),
    "quote_measures": (jobs.quote_measures_table, op_sql.QUOTE_MEASURES),
    "forward_returns": (jobs.forward_returns_table, op_sql.FORWARD_RETURNS),
    "series_time_index": (jobs.series_time_index_table, op_sql.SERIES_TIME_INDEX),
    "preview_features": (jobs.preview_features_table, op_sql.PREVIEW_FEATURES),
    "quote_lags_and_deltas": (jobs.quote_lags_and_deltas_table, op_sql.QUOTE_LAGS_AND_DELTAS),
    "order_flow_imbalance": (jobs.order_flow_imbalance_table, op_sql.ORDER_FLOW_IMBALANCE),
    "exit_spreads": (jobs.exit_spreads_table, op_sql.EXIT_SPREADS),
    "multi_width_quote_features": (jobs.multi_width_quote_features_table,
                                   op_sql.MULTI_WIDTH_QUOTE_FEATURES),
    "depth_best_quotes": (jobs.depth_best_quotes_table, op_sql.DEPTH_BEST_QUOTES),
    "depth_book_fill": (jobs.depth_book_fill_table, op_sql.DEPTH_BOOK_FILL),
    "resample_best_quotes": (jobs.resample_best_quotes_table, op_sql.RESAMPLE_BEST_QUOTES),
    "depth_features": (jobs.depth_features_table, op_sql.DEPTH_FEATURES),
    "trade_buckets": (jobs.trade_buckets_table, op_sql.TRADE_BUCKETS),
    "forward_trade_notional": (jobs.forward_trade_notional_table, op_sql.FORWARD_TRADE_NOTIONAL),
    "quote_trade_features": (jobs.quote_trade_features_table, op_sql.QUOTE_TRADE_FEATURES),
    "newest_date_features": (updates.newest_date_features_table, src_sql.NEWEST_DATE_FEATURES),
    "taker_model_frame": (jobs.taker_model_frame_table, op_sql.TAKER_MODEL_FRAME),
    "logistic_model_frame": (jobs.logistic_model_frame_table, op_sql.LOGISTIC_MODEL_FRAME),
    "maker_model_frame": (jobs.maker_model_frame_table, op_sql.MAKER_MODEL_FRAME),
    "baseline_model_frame": (jobs.baseline_model_frame_table, op_sql.BASELINE_MODEL_FRAME),
    "purged_kfold_bounds": (jobs.purged_kfold_bounds_table, op_sql.PURGED_KFOLD_BOUNDS),
    "purged_kfold_roles": (jobs.purged_kfold_roles_table, op_sql.PURGED_KFOLD_ROLES),
    "cross_series_purged_folds": (jobs.cross_series_purged_folds_table,
                                  op_sql.CROSS_SERIES_PURGED_FOLDS),
    "confidence_positions": (jobs.confidence_positions_table, op_sql.CONFIDENCE_POSITIONS),
    "gated_positions": (jobs.gated_positions_table, op_sql.GATED_POSITIONS),
    "trade_costs": (jobs.trade_costs_table, op_sql.TRADE_COSTS),
    "fold_metrics": (jobs.fold_metrics_table, op_sql.FOLD_METRICS),
    "taker_grid_closed_form": (jobs.taker_grid_closed_form_table, op_sql.TAKER_GRID_CLOSED_FORM),
    "maker_grid_closed_form": (jobs.maker_grid_closed_form_table, op_sql.MAKER_GRID_CLOSED_FORM),
    "round_trip_grid_closed_form": (jobs.round_trip_grid_closed_form_table,
                                    op_sql.ROUND_TRIP_GRID_CLOSED_FORM),
    "baseline_grid_closed_form": (jobs.baseline_grid_closed_form_table,
                                  op_sql.BASELINE_GRID_CLOSED_FORM),
    "taker_net_matrix": (jobs.taker_net_matrix_table, op_sql.TAKER_NET_MATRIX),
    "maker_net_matrix": (jobs.maker_net_matrix_table, op_sql.MAKER_NET_MATRIX),
    "decode_quotes": (jobs.decode_quotes_table, src_sql.DECODE_QUOTES),
    "decode_trades": (jobs.decode_trades_table, src_sql.DECODE_TRADES),
    "decode_depth": (jobs.decode_depth_table, src_sql.DECODE_DEPTH),
    "feed_message_quarantine": (jobs.feed_message_quarantine_table,
                                src_sql.FEED_MESSAGE_QUARANTINE),
    "list_dates": (jobs.list_dates_table, src_sql.LIST_DATES),
    "newest_date_rows": (jobs.newest_date_rows_table, src_sql.NEWEST_DATE_ROWS),
    "normalize_quote_columns": (jobs.normalize_quote_columns_table,
                                src_sql.NORMALIZE_QUOTE_COLUMNS),
    "archive_quote_features": (jobs.archive_quote_features_table, src_sql.ARCHIVE_QUOTE_FEATURES),
    "trade_markouts": (trading.trade_markouts_table, op_sql.TRADE_MARKOUTS),
    "maker_queue_fills": (trading.maker_queue_fills_table, op_sql.MAKER_QUEUE_FILLS),
    "save_metrics_csv": (jobs.save_metrics_csv_table, op_sql.TAKER_GRID_CLOSED_FORM),
}

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb(spark, data_root, name, folder):
    job, sql = CASES[name]
    root = f"{data_root}/{folder}"
    got = job(spark, root).toPandas()
    expected = duckdb_frame(sql, root)
    assert_same_rows(got, expected)
