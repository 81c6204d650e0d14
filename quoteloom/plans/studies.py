"""Cross-validated trading studies and the end-to-end research run.

Each study cuts its frame into purged folds, scores every test row out of
fold, evaluates its trading rule over a grid of gates in one aggregation and
saves fold metrics, the summary grid and, for the boosted studies, the
threshold-by-edge matrices behind the heatmaps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteloom import SERIES
from quoteloom.operators import evaluation as ev
from quoteloom.operators import features as fe
from quoteloom.operators import folds as fo
from quoteloom.operators import frames as fr
from quoteloom.operators import logistic as lo
from quoteloom.operators.book import BOOK_SIGNALS, book_signals, order_book_snapshots
from quoteloom.operators.calibration import calibrated, fit_steps
from quoteloom.operators.ordering import with_row_index
from quoteloom.plans import jobs
from quoteloom.plans import models as pm
from quoteloom.session import prepare, scratch_path, stage
from quoteloom.sources import storage
from quoteloom.sources.tables import read_table

SUMMARY_COLUMNS = (*SERIES, "thr", "hit", "trade_rate", "avg_gross_bps", "avg_net_bps",
                   "total_net_bps")


def _save(grid: DataFrame, folder: str, name: str) -> DataFrame:
    storage.save_metrics(grid, folder, name)
    return storage.read_metrics(grid.sparkSession, f"{folder}/{name}_latest", grid.schema)


def round_trip_study(scores: DataFrame, thresholds, folder: str, name: str) -> DataFrame:
    """Round-trip taker metrics per threshold; saves fold and summary metrics."""
    cells = ev.grid_cells(thr=thresholds)
    folds = stage(ev.fold_metrics(scores, cells, ev.round_trip_cost_sql()),
                  f"{name}_folds")
    storage.save_metrics(folds, folder, f"{name}_folds")
    summary = ev.cv_summary(folds, ["thr"]).select(*SUMMARY_COLUMNS)
    return _save(summary, folder, name)


def baseline_study_table(spark: SparkSession, root: str) -> DataFrame:
    """Balanced logistic model on 1 s depth features, round-trip metrics at 0.55."""
    lf = pm.baseline_folds(spark, root)
    return round_trip_study(lf.test_scores(), ev.BASELINE_THRESHOLDS,
                            scratch_path(spark, "metrics"), "baseline")


def logistic_study_table(spark: SparkSession, root: str) -> DataFrame:
    """Balanced logistic model on 200 ms quote features, round-trip metrics at four thresholds."""
    lf = pm.logistic_folds(spark, root)
    return round_trip_study(lf.test_scores(), ev.ROUND_TRIP_THRESHOLDS,
                            scratch_path(spark, "metrics"), "logistic")


def _with_scores(frame: DataFrame, scores: DataFrame, k: int) -> DataFrame:
    """Every study row with its test fold and, where that fold has a model, its probabilities."""
    counts = fo.series_counts(frame)
    rows = frame.join(counts, list(SERIES)).withColumn("fold", fo.test_fold_of(F.col("idx"), F.col("n"), k)).drop("n")
    return rows.join(scores.select(*SERIES, "idx", "p_up", "p_flat", "p_down"), [*SERIES, "idx"], "left").select(
        *frame.columns, "fold", "p_up", "p_flat", "p_down")


def depth_study_frame(depth: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """The depth baseline over the newest storage date, one named date or all (``'*'``).

    Only the chosen rows are seen, by carried prices and lags too. Returns every study
    row with its test fold and out-of-fold probabilities, NULL where the fold has no
    training rows, and saves the study's metrics per series under ``folder``.
    """
    k, embargo = pm.BASELINE_FOLDS["k"], pm.BASELINE_FOLDS["embargo"]
    chosen = storage.select_dates(depth, date)
    frame = stage(fr.baseline_model_frame(fe.depth_features(chosen, keep_index=True)), "baseline_frame", cache=False)
    study = pm.purged_logistic(frame, fr.BASELINE_FEATURES, k, embargo)
    scores = stage(study.test_scores(), "baseline_scores", cache=False)
    round_trip_study(scores, ev.BASELINE_THRESHOLDS, folder, "baseline")
    return _with_scores(frame, scores, k)


def depth_study_frame_by_date_table(spark: SparkSession, root: str, dates=("newest", "2033-05-07", "*")) -> DataFrame:
    """The depth baseline's rows and probabilities for several date choices."""
    depth = read_table(prepare(spark), root, "depth_levels")
    parts = [depth_study_frame(depth, scratch_path(spark, "metrics"), None if d == "newest" else d)
             .select(F.lit(d).alias("date_choice"), "*") for d in dates]
    return reduce(DataFrame.unionByName, parts)


def deep_book_study(depth: DataFrame, folder: str) -> DataFrame:
    """The depth baseline with four signals of the ten-level book as further features.

    Rows without an uncrossed book of both sides are left out. Returns every study row
    with its signals, test fold and out-of-fold probabilities. The baseline's metrics on the
    same rows are saved under ``folder`` as ``deep_book`` and, without the signals, ``depth_only``.
    """
    k, embargo = pm.BASELINE_FOLDS["k"], pm.BASELINE_FOLDS["embargo"]
    base = fr.baseline_model_frame(fe.depth_features(depth, keep_index=True)).drop("idx")
    features = [*fr.BASELINE_FEATURES, *BOOK_SIGNALS]
    joined = base.join(book_signals(order_book_snapshots(depth)), [*SERIES, "ts"]).dropna(subset=list(BOOK_SIGNALS))
    frame = stage(with_row_index(joined, total=None).select(*SERIES, "ts", "idx", *features, "y", "ret", "exit_spread"),
                  "deep_book_frame", cache=False)
    plain = pm.purged_logistic(frame, fr.BASELINE_FEATURES, k, embargo)
    round_trip_study(plain.test_scores(), ev.BASELINE_THRESHOLDS, folder, "depth_only")
    scores = stage(pm.purged_logistic(frame, features, k, embargo).test_scores(), "deep_book_scores", cache=False)
    round_trip_study(scores, ev.BASELINE_THRESHOLDS, folder, "deep_book")
    return _with_scores(frame, scores, k)


def deep_book_study_table(spark: SparkSession, root: str) -> DataFrame:
    """Study rows of the depth baseline with book signals and out-of-fold probabilities."""
    return deep_book_study(read_table(prepare(spark), root, "depth_levels"), scratch_path(spark, "metrics"))


def walk_forward_study(frame: DataFrame, folder: str, k: int = 5, gap: int = 20,
                       thresholds=ev.ROUND_TRIP_THRESHOLDS) -> DataFrame:
    """Trade each block of a logistic study frame by a model fitted only on earlier rows.

    The frame is cut into ``k`` blocks per series; a model's last training row is more
    than ``gap`` rows before its block, so no label reaches into it. Models are saved
    with their settings under ``folder``, and the scores come from the saved copies.
    Returns round-trip metrics per series, block and threshold.
    """
    blocks = pm.LogisticFolds(frame, fr.LOGISTIC_FEATURES, fo.walk_forward_bounds(frame, k, gap), k)
    path = f"{folder}/walk_forward_models"
    lo.save_models(blocks.models, path, {"k": k, "gap": gap, "features": blocks.features})
    scores = blocks.test_scores(lo.load_models(frame.sparkSession, path))
    metrics = ev.fold_metrics(scores, ev.grid_cells(thr=thresholds), ev.round_trip_cost_sql())
    return metrics.join(blocks.bounds.select(*SERIES, "fold", "train_rows"), [*SERIES, "fold"]).select(
        *SERIES, "fold", "thr", "train_rows", "test_rows", "hit", "trade_rate", "avg_gross_bps", "avg_net_bps",
        "total_net_bps")


def walk_forward_study_table(spark: SparkSession, root: str) -> DataFrame:
    """The logistic model evaluated forward in time, per series, block and threshold."""
    frame = stage(jobs.logistic_frame(spark, root), "logistic_frame", cache=False)
    return walk_forward_study(frame, scratch_path(spark, "walk_forward"))


def calibrated_threshold_study(frame: DataFrame, folder: str, k: int = 5, gap: int = 20,
                               thresholds=ev.ROUND_TRIP_THRESHOLDS) -> DataFrame:
    """Trade each block at the confidence threshold that earned most before it, on calibrated probabilities.

    Models and blocks are those of ``walk_forward_study``. A block's past is what earlier
    blocks' models scored up to ``gap`` rows before it; the probabilities are calibrated
    there, and each threshold's net result there decides. Equal results go to the higher
    threshold. Returns one row per series, block with a past and threshold, and saves every
    such block's model with its calibration and threshold under ``folder``.
    """
    blocks = pm.LogisticFolds(frame, fr.LOGISTIC_FEATURES, fo.walk_forward_bounds(frame, k, gap), k)
    group = list(lo.GROUP)
    scores = stage(blocks.test_scores().select(*group, "idx", "y", "ret", "spread_bps", "exit_spread",
                                               F.col("p_up").alias("raw_up"), F.col("p_down").alias("raw_down")),
                   "walk_forward_scores", cache=False)
    later = blocks.bounds.select(*SERIES, F.col("fold").alias("later"), F.col("purge_start"))
    past = (scores.join(later, list(SERIES)).where("fold < later and idx < purge_start")
            .drop("fold", "purge_start").withColumnRenamed("later", "fold"))
    up, down = (fit_steps(past.select(*group, F.col(f"raw_{side}").alias("score"), (F.col("y") == label).alias("hit")), group)
                .withColumnRenamed("steps", f"{side}_steps") for side, label in (("up", 1), ("down", -1)))
    steps = stage(up.join(down, group), "calibrations", cache=False)

    def traded(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        scored = rows.join(steps, group).withColumns(
            {"p_up": calibrated("raw_up", "up_steps"), "p_down": calibrated("raw_down", "down_steps")})
        cells = ev.grid_cells(thr=thresholds)
        return scored, ev.fold_metrics(scored, cells, ev.round_trip_cost_sql())

    def brier(up: str, down: str):
        return F.avg(F.pow(F.col(up) - (F.col("y") == 1).cast("int"), 2) + F.pow(F.col(down) - (F.col("y") == -1).cast("int"), 2))

    earned = traded(past)[1].select(*group, "thr", F.col("test_rows").alias("past_rows"),
                                    F.col("total_net_bps").alias("past_net_bps"))
    block = Window.partitionBy(*group)
    good = F.col("past_net_bps") >= F.max("past_net_bps").over(block) - 1e-6
    earned = stage(earned.withColumn("good", good).withColumn(
        "chosen", F.col("thr") == F.max(F.when(F.col("good"), F.col("thr"))).over(block)).drop("good"), "past_results")
    chosen = earned.where("chosen").select(*group, "thr")
    lo.save_models(blocks.models.join(steps, group).join(chosen, group), f"{folder}/calibrated_models",
                   {"k": k, "gap": gap, "features": blocks.features})
    scored, metrics = traded(scores)
    errors = scored.groupBy(*group).agg(brier("raw_up", "raw_down").alias("brier_raw"), brier("p_up", "p_down").alias("brier_cal"))
    return metrics.join(earned, [*group, "thr"]).join(errors, group).select(
        *group, "thr", "past_rows", "past_net_bps", "chosen", "hit", "trade_rate", "avg_gross_bps", "avg_net_bps",
        "total_net_bps", "brier_raw", "brier_cal")


def calibrated_threshold_study_table(spark: SparkSession, root: str) -> DataFrame:
    """Walk-forward results on calibrated probabilities, with the threshold chosen for each block."""
    frame = stage(jobs.logistic_frame(spark, root), "logistic_frame", cache=False)
    return calibrated_threshold_study(frame, scratch_path(spark, "calibrated"))


def taker_grid_from(boosted: pm.BoostedFolds, folder: str, resample: str = "200ms",
                    fwd_secs: int = 2) -> DataFrame:
    """Taker grid over confidence and edge from boosted scores, saved with its matrix."""
    cells = ev.grid_cells(thr=ev.TAKER_THRESHOLDS, edge=ev.TAKER_EDGES)
    folds = ev.fold_metrics(boosted.test_scores(), cells, ev.taker_entry_cost_sql())
    grid = ev.tag_grid(ev.cv_summary(folds, ["thr", "edge"]), "taker", resample, fwd_secs,
                       ["thr", "edge"])
    saved = _save(grid, folder, "taker_grid")
    matrix = ev.metric_matrix(saved, "thr", "edge", ev.TAKER_EDGES, ["e0_00", "e0_05", "e0_10"])
    storage.save_metrics(matrix, folder, "taker_net_matrix")
    return saved


def maker_grid_from(boosted: pm.BoostedFolds, folder: str, resample: str = "200ms",
                    fwd_secs: int = 2) -> DataFrame:
    """Maker grid over confidence, edge and fill from boosted scores, saved with matrices."""
    cells = ev.grid_cells(thr=ev.MAKER_THRESHOLDS, edge=ev.MAKER_EDGES, fill_usdt=ev.MAKER_FILLS)
    folds = ev.fold_metrics(boosted.test_scores(), cells, ev.maker_cost_sql())
    keys = ["thr", "edge", "fill_usdt"]
    grid = ev.tag_grid(ev.cv_summary(folds, keys), "maker", resample, fwd_secs, keys)
    saved = _save(grid, folder, "maker_grid")
    matrix = ev.metric_matrix(saved, "thr", "edge", ev.MAKER_EDGES, ["e0_00", "e0_01", "e0_02"],
                              by=[*SERIES, "fill_usdt"])
    storage.save_metrics(matrix, folder, "maker_net_matrix")
    return saved


def taker_study_table(spark: SparkSession, root: str) -> DataFrame:
    """Boosted direction scores on 200 ms quote features; taker grid and heatmap table."""
    return taker_grid_from(pm.taker_boosted(spark, root), scratch_path(spark, "metrics"))


def maker_study_table(spark: SparkSession, root: str) -> DataFrame:
    """Boosted direction scores on quote and trade features; maker grid and heatmap tables."""
    return maker_grid_from(pm.maker_boosted(spark, root), scratch_path(spark, "metrics"))


def research_run(spark: SparkSession, book_ticks: DataFrame, trade_ticks: DataFrame,
                 store: str, metrics: str, step_ms: int = 200, fwd_secs: int = 2) -> DataFrame:
    """Landed ticks to stored features, both boosted studies and their saved grids.

    Features are written under ``store`` (``features_tob`` and
    ``features_tobtrades``) and the studies read them back from there, as
    separate runs of the chain would.
    """
    resample = f"{step_ms}ms"
    quotes = stage(fe.quote_features(book_ticks, step_ms, fwd_secs), "quote_features", cache=False)
    joined = fe.join_trade_flow(quotes, fe.trade_flow(trade_ticks, step_ms,
                                                      list(dict.fromkeys((1, fwd_secs, 5)))))
    tob_path, tt_path = f"{store}/features_tob", f"{store}/features_tobtrades"
    storage.write_features(quotes, tob_path, resample)
    storage.write_features(joined, tt_path, resample)
    schema_q = StructType([quotes.schema[c] for c in quotes.columns])
    schema_j = StructType([joined.schema[c] for c in joined.columns])
    stored_q = storage.read_features(spark, tob_path, schema_q, resample).select(*quotes.columns)
    stored_j = storage.read_features(spark, tt_path, schema_j, resample).select(*joined.columns)
    taker_frame = stage(fr.taker_model_frame(stored_q, fwd_secs), "taker_frame", cache=False)
    # the exit leg is priced when the label's horizon ends; wider grids keep more rows apart
    exit_rows = round(fwd_secs * 1000 / step_ms)
    folds = pm.TAKER_FOLDS if step_ms == 200 else pm.TAKER_FOLDS | {"embargo": 20}
    maker_frame = stage(fr.maker_model_frame(stored_j, fwd_secs, exit_rows), "maker_frame", cache=False)
    taker = taker_grid_from(pm.BoostedFolds(taker_frame, fr.TAKER_FEATURES, **folds, step_ms=step_ms),
                            metrics, resample, fwd_secs)
    maker = maker_grid_from(pm.BoostedFolds(maker_frame, fr.MAKER_FEATURES, **folds, step_ms=step_ms),
                            metrics, resample, fwd_secs)
    return taker.unionByName(maker, allowMissingColumns=True)


def research_run_table(spark: SparkSession, root: str) -> DataFrame:
    """The whole chain from landed quote and trade ticks to both saved metric grids."""
    prepare(spark)
    run = scratch_path(spark, "research_run")
    out = research_run(spark, read_table(spark, root, "book_ticks"),
                       read_table(spark, root, "trade_ticks"), f"{run}/features", f"{run}/results")
    return out.select("mode", *SERIES, "thr", "edge", "fill_usdt", "hit", "trade_rate",
                      "avg_gross_bps", "avg_net_bps", "resample", "fwd_secs")

