"""Jobs over a folder of landed tables, one per reported result.

Each job takes a session and the folder holding ``<table>.parquet`` files
and returns a DataFrame. Jobs that store results write them under a fresh
folder inside the session's checkpoint folder and return what they stored,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteloom import SERIES
from quoteloom.functions.measures import nan_to_null
from quoteloom.operators import evaluation as ev
from quoteloom.operators import features as fe
from quoteloom.operators import folds as fo
from quoteloom.operators import frames as fr
from quoteloom.operators import grid as g
from quoteloom.operators.book import order_book_snapshots
from quoteloom.session import prepare, scratch_path, stage
from quoteloom.sources import feeds, normalize, storage
from quoteloom.sources.tables import read_table


def _book_ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, "book_ticks")


def _trade_ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, "trade_ticks")


def _depth_levels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, "depth_levels")


def _stored(spark: SparkSession, df: DataFrame, label: str, resample: str,
            columns: list[str]) -> DataFrame:
    """Write features to a fresh store and return that grid width's rows read back."""
    path = scratch_path(spark, label)
    storage.write_features(df, path, resample)
    schema = StructType([df.schema[c] for c in df.columns])
    return storage.read_features(spark, path, schema, resample).select(*columns)


# ------------------------------------------------------------------ quote grid

def quote_features_table(spark: SparkSession, root: str) -> DataFrame:
    """200 ms quote features with 2 s and 1 s labels for every series, stored by date."""
    feats = fe.quote_features(_book_ticks(spark, root))
    return _stored(spark, feats, "quote_features", "200ms", fe.quote_feature_columns(2))


def resample_quotes_table(spark: SparkSession, root: str) -> DataFrame:
    """Last best quote of each series in each right-closed 200 ms bucket."""
    quotes = g.book_ticks_as_quotes(_book_ticks(spark, root))
    return g.resample_quotes(quotes, 200)


def quote_measures_table(spark: SparkSession, root: str) -> DataFrame:
    """Mid, spread, imbalance, microprice and edge of every best-quote tick."""
    return fe.tick_quote_measures(_book_ticks(spark, root))


def forward_returns_table(spark: SparkSession, root: str) -> DataFrame:
    """5 s and 1 s forward returns and directions on the 200 ms grid."""
    feats = fe.quote_features(_book_ticks(spark, root), 200, fwd_secs=5)
    return feats.select(*SERIES, "ts", "mid", "ret_5s", "dir_5s", "ret_1s", "dir_1s")


def series_time_index_table(spark: SparkSession, root: str) -> DataFrame:
    """Row position and row count of each series' 200 ms grid rows."""
    feats = fe.quote_features(_book_ticks(spark, root), keep_index=True)
    return feats.select(*SERIES, "ts", "idx", "n")


def preview_features_table(spark: SparkSession, root: str, rows: int = 10) -> DataFrame:
    """The first rows of the quote features by series and time, for a quick look."""
    feats = fe.quote_features(_book_ticks(spark, root))
    cols = [c for c in (*SERIES, "ts", "mid", "spread_bps", "imb", "microprice", "ret_2s",
                        "dir_2s") if c in feats.columns]
    return feats.select(*cols).orderBy(*SERIES, "ts").limit(rows)


def quote_lags_and_deltas_table(spark: SparkSession, root: str) -> DataFrame:
    """Lagged returns, first differences and microprice edge on the 200 ms grid."""
    feats = fe.quote_features(_book_ticks(spark, root), keep_index=True)
    out = fe.lags_and_deltas(feats)
    return out.select(*SERIES, "ts", "ret_mid_lag1", "ret_mid_lag2", "ret_micro_lag1", "d_imb",
                      "d_spread_bps", "micro_edge_bps")


def order_flow_imbalance_table(spark: SparkSession, root: str) -> DataFrame:
    """Size-change order-flow imbalance with trailing 3 and 10 row sums."""
    feats = fe.quote_features(_book_ticks(spark, root), keep_index=True)
    return fe.order_flow_imbalance(feats).select(*SERIES, "ts", "ofi", "ofi_s3", "ofi_s10")


def exit_spreads_table(spark: SparkSession, root: str) -> DataFrame:
    """Capped spread and the capped spread 5 and 10 rows ahead."""
    feats = fe.quote_features(_book_ticks(spark, root), keep_index=True)
    return fe.exit_spreads(feats).select(*SERIES, "ts", "spread_clip", "exit_spread_1s",
                                         "exit_spread_2s")


def multi_width_quote_features_table(spark: SparkSession, root: str) -> DataFrame:
    """Quote features at 100, 200, 500 and 1000 ms, each width in its own partition."""
    feats = fe.multi_width_quote_features(_book_ticks(spark, root))
    path = scratch_path(spark, "multi_width_quote_features")
    storage.write_features(feats, path)
    schema = StructType([feats.schema[c] for c in feats.columns])
    return storage.read_features(spark, path, schema).select(*feats.columns)


def archive_quote_features_table(spark: SparkSession, root: str) -> DataFrame:
    """200 ms quote features from archived quotes with other column names and text times."""
    arch = read_table(prepare(spark), root, "archive_quotes")
    quotes = normalize.normalize_quotes(arch).filter(F.col("ts").isNotNull())
    quotes = quotes.select(*SERIES, F.unix_millis("ts").alias("t_ms"),
                           *[nan_to_null(c).alias(c) for c in g.QUOTE_VALUES])
    return fe.quote_features(quotes)


def normalize_quote_columns_table(spark: SparkSession, root: str) -> DataFrame:
    """Archived quotes resolved by alias into the typed quote schema."""
    arch = read_table(prepare(spark), root, "archive_quotes")
    return normalize.normalize_quotes(arch).select("ts", *SERIES, "bid", "ask", "bid_qty",
                                                   "ask_qty")


# ------------------------------------------------------------------ depth grid

def depth_best_quotes_table(spark: SparkSession, root: str) -> DataFrame:
    """Best updated bid and ask per depth event time."""
    return g.best_quotes(_depth_levels(spark, root))


def depth_book_fill_table(spark: SparkSession, root: str) -> DataFrame:
    """Depth best quotes with each side carried forward without limit."""
    return fe.depth_book_fill(_depth_levels(spark, root))


def resample_best_quotes_table(spark: SparkSession, root: str) -> DataFrame:
    """Carried depth best quotes on a left-labelled 1 s grid."""
    return g.resample_best_quotes(fe.depth_book_fill(_depth_levels(spark, root)), 1000)


def depth_features_table(spark: SparkSession, root: str) -> DataFrame:
    """1 s depth features with 1, 5 and 30 row markouts, stored by date."""
    feats = fe.depth_features(_depth_levels(spark, root))
    return _stored(spark, feats, "depth_features", "1000ms", list(fe.DEPTH_FEATURE_COLUMNS))


def order_book_snapshots_table(spark: SparkSession, root: str) -> DataFrame:
    """The ten best levels per side of every series' rebuilt order book, each second with updates."""
    return order_book_snapshots(_depth_levels(spark, root))


# ------------------------------------------------------------------ trade flow

def trade_buckets_table(spark: SparkSession, root: str) -> DataFrame:
    """Bid- and ask-hit notional per series in 200 ms trade buckets."""
    return g.bucket_trades(_trade_ticks(spark, root), 200)


def forward_trade_notional_table(spark: SparkSession, root: str) -> DataFrame:
    """Forward 1, 2 and 5 s bid- and ask-hit notional over trade buckets."""
    return fe.trade_flow(_trade_ticks(spark, root), 200, (1, 2, 5))


def quote_trade_features_table(spark: SparkSession, root: str) -> DataFrame:
    """Quote features joined with bucketed and forward trade flow, stored by date."""
    feats = fe.quote_trade_features(_book_ticks(spark, root), _trade_ticks(spark, root))
    return _stored(spark, feats, "quote_trade_features", "200ms", feats.columns)


# ------------------------------------------------------------------ study frames

def taker_frame(spark: SparkSession, root: str) -> DataFrame:
    feats = fe.quote_features(_book_ticks(spark, root), keep_index=True)
    return fr.taker_model_frame(feats)


def logistic_frame(spark: SparkSession, root: str) -> DataFrame:
    feats = fe.quote_features(_book_ticks(spark, root), keep_index=True)
    return fr.logistic_model_frame(feats)


def maker_frame(spark: SparkSession, root: str) -> DataFrame:
    joined = fe.quote_trade_features(_book_ticks(spark, root), _trade_ticks(spark, root),
                                     keep_index=True)
    return fr.maker_model_frame(joined)


def taker_and_maker_frames(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Both boosted study frames, from quote features that are derived once."""
    quotes = stage(fe.quote_features(_book_ticks(spark, root), keep_index=True), "quote_features", cache=False)
    joined = fe.join_trade_flow(quotes, fe.trade_flow(_trade_ticks(spark, root)))
    return fr.taker_model_frame(quotes), fr.maker_model_frame(joined)


def baseline_frame(spark: SparkSession, root: str) -> DataFrame:
    return fr.baseline_model_frame(fe.depth_features(_depth_levels(spark, root), keep_index=True))


def staged_frame(spark: SparkSession, root: str, build) -> DataFrame:
    """A study frame written once to the checkpoint folder, for jobs that read it repeatedly."""
    return stage(build(spark, root), "study_frame", cache=False)


def baseline_model_frame_table(spark: SparkSession, root: str) -> DataFrame:
    """The 1 s depth baseline study frame."""
    return baseline_frame(spark, root)


def logistic_model_frame_table(spark: SparkSession, root: str) -> DataFrame:
    """The 200 ms logistic study frame (1 s label)."""
    return logistic_frame(spark, root)


def taker_model_frame_table(spark: SparkSession, root: str) -> DataFrame:
    """The 200 ms taker study frame (2 s label)."""
    return taker_frame(spark, root)


def maker_model_frame_table(spark: SparkSession, root: str) -> DataFrame:
    """The maker study frame from quote and trade features."""
    return maker_frame(spark, root)


# ------------------------------------------------------------------ folds

def purged_kfold_bounds_table(spark: SparkSession, root: str) -> DataFrame:
    """Fold bounds of each series' taker frame (5 folds, 10-row embargo)."""
    return fo.purged_kfold_bounds(taker_frame(spark, root), 5, 10)


def purged_kfold_roles_table(spark: SparkSession, root: str) -> DataFrame:
    """Role of every taker-frame row in each fold."""
    frame = staged_frame(spark, root, taker_frame)
    return fo.fold_roles(frame, fo.purged_kfold_bounds(frame, 5, 10))


def cross_series_purged_folds_table(spark: SparkSession, root: str) -> DataFrame:
    """Pooled fold roles that keep training rows out of every series' embargoed test time."""
    frame = staged_frame(spark, root, taker_frame)
    return fo.cross_series_roles(frame, fo.purged_kfold_bounds(frame, 5, 10))


# ------------------------------------------------------------------ gates and costs

def confidence_positions_table(spark: SparkSession, root: str) -> DataFrame:
    """Positions from stand-in scores at confidence 0.60, 0.65 and 0.70."""
    frame = taker_frame(spark, root).withColumns(ev.stand_in_scores(F.col("imb")))
    cells = ev.grid_cells(thr=ev.TAKER_THRESHOLDS)
    return ev.cell_positions(frame, cells, ev.threshold_position,
                             keep=[*SERIES, "ts", "p_up", "p_down"]) \
        .select(*SERIES, "ts", "thr", "p_up", "p_down", "pos")


def gated_positions_table(spark: SparkSession, root: str) -> DataFrame:
    """Maker positions after confidence, edge and fill gates for all 27 cells."""
    frame = maker_frame(spark, root).withColumns(ev.stand_in_scores(F.col("imb")))
    cells = ev.grid_cells(thr=ev.MAKER_THRESHOLDS, edge=ev.MAKER_EDGES, fill_usdt=ev.MAKER_FILLS)
    return ev.cell_positions(frame, cells, ev.maker_position, keep=[*SERIES, "ts"])


def trade_costs_table(spark: SparkSession, root: str) -> DataFrame:
    """Gross long return and the three cost models on every maker-frame row."""
    frame = maker_frame(spark, root)
    return frame.select(*SERIES, "ts",
                        (F.lit(1e4) * F.col("ret")).alias("gross_long_bps"),
                        ev.round_trip_cost().alias("cost_round_trip_bps"),
                        ev.taker_entry_cost().alias("cost_taker_entry_bps"),
                        ev.maker_cost().alias("cost_maker_bps"))


# ------------------------------------------------------------------ closed-form grids

TAKER_CELLS = ev.grid_cells(thr=ev.TAKER_THRESHOLDS, edge=ev.TAKER_EDGES)
MAKER_CELLS = ev.grid_cells(thr=ev.MAKER_THRESHOLDS, edge=ev.MAKER_EDGES, fill_usdt=ev.MAKER_FILLS)


def _stand_in_test_rows(frame: DataFrame, k: int, embargo: int, signal) -> DataFrame:
    bounds = stage(fo.purged_kfold_bounds(frame, k, embargo), "fold_bounds")  # measured, so joins to it move no rows
    return fo.test_rows(frame, bounds, k).withColumns(ev.stand_in_scores(signal))


def taker_fold_metrics(spark: SparkSession, root: str) -> DataFrame:
    rows = _stand_in_test_rows(staged_frame(spark, root, taker_frame), 5, 10, F.col("imb"))
    return ev.fold_metrics(rows, TAKER_CELLS, ev.taker_entry_cost_sql())


def fold_metrics_table(spark: SparkSession, root: str) -> DataFrame:
    """Per-fold taker metrics on stand-in scores over the 3 x 3 grid."""
    return taker_fold_metrics(spark, root).select(
        *SERIES, "thr", "edge", "fold", "test_rows", "trades", "trade_rate", "hit",
        "avg_gross_bps", "avg_net_bps")


def taker_grid(spark: SparkSession, root: str) -> DataFrame:
    summary = ev.cv_summary(taker_fold_metrics(spark, root), ["thr", "edge"])
    return ev.tag_grid(summary, "taker", "200ms", 2, ["thr", "edge"])


def maker_grid(spark: SparkSession, root: str) -> DataFrame:
    rows = _stand_in_test_rows(staged_frame(spark, root, maker_frame), 5, 10, F.col("imb"))
    folds = ev.fold_metrics(rows, MAKER_CELLS, ev.maker_cost_sql())
    summary = ev.cv_summary(folds, ["thr", "edge", "fill_usdt"])
    return ev.tag_grid(summary, "maker", "200ms", 2, ["thr", "edge", "fill_usdt"])


def taker_grid_closed_form_table(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated taker grid on stand-in scores, saved as stamped and latest CSV."""
    return _saved_grid(spark, taker_grid(spark, root), "taker_grid")


def maker_grid_closed_form_table(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated maker grid on stand-in scores, saved as stamped and latest CSV."""
    return _saved_grid(spark, maker_grid(spark, root), "maker_grid")


def _saved_grid(spark: SparkSession, grid: DataFrame, name: str) -> DataFrame:
    folder = scratch_path(spark, "metrics")
    storage.save_metrics(grid, folder, name)
    return storage.read_metrics(spark, f"{folder}/{name}_latest", grid.schema)


def _round_trip_summary(rows: DataFrame, thresholds) -> DataFrame:
    cells = ev.grid_cells(thr=thresholds)
    folds = ev.fold_metrics(rows, cells, ev.round_trip_cost_sql())
    return ev.cv_summary(folds, ["thr"]).select(
        *SERIES, "thr", "hit", "trade_rate", "avg_gross_bps", "avg_net_bps", "total_net_bps")


def round_trip_grid_closed_form_table(spark: SparkSession, root: str) -> DataFrame:
    """Round-trip metrics on the logistic frame for four thresholds, stand-in scores."""
    rows = _stand_in_test_rows(staged_frame(spark, root, logistic_frame), 5, 20, F.col("imb"))
    return _round_trip_summary(rows, ev.ROUND_TRIP_THRESHOLDS)


def baseline_grid_closed_form_table(spark: SparkSession, root: str) -> DataFrame:
    """Round-trip metrics of the 1 s depth baseline at 0.55 on last-return stand-in scores."""
    rows = _stand_in_test_rows(staged_frame(spark, root, baseline_frame), 5, 10,
                               ev.squashed_return_signal())
    return _round_trip_summary(rows, ev.BASELINE_THRESHOLDS)


def taker_net_matrix_table(spark: SparkSession, root: str) -> DataFrame:
    """Threshold-by-edge matrix of the taker grid's mean net bps per series."""
    return ev.metric_matrix(taker_grid(spark, root), "thr", "edge", ev.TAKER_EDGES,
                            ["e0_00", "e0_05", "e0_10"])


def maker_net_matrix_table(spark: SparkSession, root: str) -> DataFrame:
    """Threshold-by-edge matrices of the maker grid's mean net bps per fill level and series."""
    return ev.metric_matrix(maker_grid(spark, root), "thr", "edge", ev.MAKER_EDGES,
                            ["e0_00", "e0_01", "e0_02"], by=[*SERIES, "fill_usdt"])


# ------------------------------------------------------------------ feeds

def decode_quotes_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed quote ticks from valid best-quote messages."""
    return feeds.decode_quotes(read_table(prepare(spark), root, "quote_feed"))


def decode_trades_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed trade ticks with notional from valid trade messages."""
    return feeds.decode_trades(read_table(prepare(spark), root, "trade_feed"))


def decode_depth_table(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per changed level of valid depth messages."""
    return feeds.decode_depth(read_table(prepare(spark), root, "depth_feed"))


def feed_message_quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages of all three feeds with their first failing rule, stored as a table."""
    prepare(spark)
    q = feeds.quarantine(read_table(spark, root, "quote_feed"), read_table(spark, root, "trade_feed"),
                         read_table(spark, root, "depth_feed"))
    path = scratch_path(spark, "quarantine")
    q.write.mode("overwrite").partitionBy("feed").parquet(path)
    return spark.read.parquet(path).select(*feeds.QUARANTINE_COLUMNS)


def _ingest(spark: SparkSession, ticks: DataFrame, label: str, time_col: str,
            columns) -> DataFrame:
    path = scratch_path(spark, label)
    storage.write_ticks(ticks, path, time_col)
    return storage.scan_ticks(spark, path).select(*columns)


def ingest_quote_feed_table(spark: SparkSession, root: str) -> DataFrame:
    """Valid quote messages landed as ticks under exchange/symbol/date/hour, read back."""
    ticks = feeds.decode_quotes(read_table(prepare(spark), root, "quote_feed"))
    return _ingest(spark, ticks, "book_ticks", "ts_recv_ms",
                   [*feeds.QUOTE_TICK_COLUMNS, "date", "hour"])


def ingest_trade_feed_table(spark: SparkSession, root: str) -> DataFrame:
    """Valid trade messages landed as ticks under exchange/symbol/date/hour, read back."""
    ticks = feeds.decode_trades(read_table(prepare(spark), root, "trade_feed"))
    return _ingest(spark, ticks, "trade_ticks", "ts_event_ms",
                   [*feeds.TRADE_TICK_COLUMNS, "date", "hour"])


def ingest_depth_feed_table(spark: SparkSession, root: str) -> DataFrame:
    """Valid depth messages flattened and landed under exchange/symbol/date/hour, read back."""
    ticks = feeds.decode_depth(read_table(prepare(spark), root, "depth_feed"))
    return _ingest(spark, ticks, "depth_levels", "ts_event_ms",
                   [*feeds.DEPTH_TICK_COLUMNS, "date", "hour"])


# ------------------------------------------------------------------ storage

def list_dates_table(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed storage dates of each quote series with their rank."""
    return storage.well_formed_dates(_book_ticks(spark, root))


def newest_date_rows_table(spark: SparkSession, root: str) -> DataFrame:
    """Quote rows from each series' newest well-formed storage date."""
    return storage.select_dates(_book_ticks(spark, root))


def file_ticks_by_own_time_table(spark: SparkSession, root: str) -> DataFrame:
    """Quote ticks re-filed under the UTC date and hour of their own receive time."""
    ticks = _book_ticks(spark, root)
    store = scratch_path(spark, "book_ticks_store")
    storage.write_ticks(ticks, store)
    storage.refile_ticks(spark, store, "ts_recv_ms")
    return storage.scan_ticks(spark, store).select(*ticks.columns)


def save_metrics_csv_table(spark: SparkSession, root: str) -> DataFrame:
    """The taker grid saved as stamped and latest CSV; the latest copy read back."""
    return _saved_grid(spark, taker_grid(spark, root), "taker_grid")
