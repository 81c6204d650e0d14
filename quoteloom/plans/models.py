"""Model jobs: fold statistics, class weights, fitted models and out-of-fold scores.

Study frames are staged as Parquet tables in the checkpoint folder before
fitting, so iterative fits read a short plan instead of recomputing the
feature pipeline, and a lost executor recomputes from the staged table.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom import SERIES
from quoteloom.operators import folds as fo
from quoteloom.operators import frames as fr
from quoteloom.operators import logistic as lo
from quoteloom.operators import models as mo
from quoteloom.plans import jobs
from quoteloom.session import stage

LOGISTIC_FOLDS = dict(k=5, embargo=20)
BASELINE_FOLDS = dict(k=5, embargo=10)
TAKER_FOLDS = dict(k=5, embargo=10)


class LogisticFolds:
    """A study frame cut into folds, with a logistic model for each series and fold.

    ``bounds`` says which rows each fold tests and which it must not train on.
    """

    def __init__(self, frame: DataFrame, features, bounds: DataFrame, k: int):
        self.features = list(features)
        self.frame = frame
        self.bounds = stage(bounds, "fold_bounds")
        self.k = k
        self.moments = stage(lo.fold_moments(frame, self.bounds, self.features), "fold_moments")
        self._models = None

    @property
    def models(self) -> DataFrame:
        if self._models is None:
            self._models = stage(lo.fit_logistic(self.frame, self.moments, self.features), "logistic_models")
            unfinished = self._models.where("not converged").select(*lo.GROUP)
            if not unfinished.isEmpty():
                names = ["/".join(map(str, r)) for r in unfinished.limit(10).collect()]
                warnings.warn(f"{unfinished.count()} logistic models did not converge, among them {', '.join(names)}")
        return self._models

    def test_scores(self, models: DataFrame | None = None) -> DataFrame:
        """Every evaluated test row with its fold and out-of-fold probabilities, from saved models if given."""
        test = fo.test_rows(self.frame, self.bounds, self.k)
        return lo.score_logistic(test, self.models if models is None else models, self.features)


def purged_logistic(frame: DataFrame, features, k: int, embargo: int) -> LogisticFolds:
    return LogisticFolds(frame, features, fo.purged_kfold_bounds(frame, k, embargo), k)


def logistic_folds(spark: SparkSession, root: str) -> LogisticFolds:
    frame = stage(jobs.logistic_frame(spark, root), "logistic_frame", cache=False)
    return purged_logistic(frame, fr.LOGISTIC_FEATURES, **LOGISTIC_FOLDS)


def baseline_folds(spark: SparkSession, root: str) -> LogisticFolds:
    frame = stage(jobs.baseline_frame(spark, root), "baseline_frame", cache=False)
    return purged_logistic(frame, fr.BASELINE_FEATURES, **BASELINE_FOLDS)


def fold_standardization_table(spark: SparkSession, root: str) -> DataFrame:
    """Training mean and population deviation of each logistic feature per series and fold."""
    lf = logistic_folds(spark, root)
    return lo.stats_long(lf.moments, lf.features)


def balanced_class_weights_table(spark: SparkSession, root: str) -> DataFrame:
    """Balanced weight of each direction label per series and logistic fold."""
    return lo.class_weights(logistic_folds(spark, root).moments)


def fit_logistic_direction_table(spark: SparkSession, root: str) -> DataFrame:
    """Fitted logistic terms per series, fold and label."""
    lf = logistic_folds(spark, root)
    return lo.logistic_terms(lf.models, lf.features)


def out_of_fold_logistic_scores_table(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold logistic probabilities of every evaluated test row."""
    scores = logistic_folds(spark, root).test_scores()
    return scores.select(*SERIES, "ts", "fold", "p_up", "p_flat", "p_down")


# ------------------------------------------------------------------ boosted

class BoostedFolds:
    """A study frame cut on shared time edges, with one pooled model per fold.

    The embargo is given in grid rows and applied as time on both sides of a test
    period, so no model trains within it on any series. Scores keep their series,
    so results are per series and fold.
    """

    def __init__(self, frame: DataFrame, features, k: int = 5, embargo: int = 10, step_ms: int = 200,
                 params: dict | None = None):
        self.frame = frame
        self.features = list(features)
        self.folds = fo.time_folds(frame, k, embargo * step_ms)
        self.models = mo.fit_boosted(frame, self.features, self.folds, params)

    def test_scores(self) -> DataFrame:
        return mo.score_boosted(fo.with_time_fold(self.frame, self.folds), self.models, self.features)

    def summary(self) -> DataFrame:
        return mo.boosted_summary(self.models, self.features, self.frame.sparkSession)


def _boosted(frame: DataFrame, mode: str, params: dict | None = None) -> BoostedFolds:
    features = {"taker": fr.TAKER_FEATURES, "maker": fr.MAKER_FEATURES}[mode]
    return BoostedFolds(stage(frame, f"{mode}_frame", cache=False), features, **TAKER_FOLDS, params=params)


def taker_boosted(spark: SparkSession, root: str, params: dict | None = None) -> BoostedFolds:
    return _boosted(jobs.taker_frame(spark, root), "taker", params)


def maker_boosted(spark: SparkSession, root: str, params: dict | None = None) -> BoostedFolds:
    return _boosted(jobs.maker_frame(spark, root), "maker", params)


def both_boosted(spark: SparkSession, root: str) -> dict[str, BoostedFolds]:
    """The models of both studies by mode."""
    return {mode: _boosted(frame, mode) for mode, frame in zip(("taker", "maker"), jobs.taker_and_maker_frames(spark, root))}


def fit_boosted_direction_table(spark: SparkSession, root: str) -> DataFrame:
    """Per study frame, fold and class: trees kept and feature importances of the pooled model."""
    return reduce(DataFrame.unionByName, [
        boosted.summary().select(F.lit(mode).alias("mode"), "*") for mode, boosted in both_boosted(spark, root).items()])


def out_of_fold_boosted_scores_table(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold boosted probabilities of every row of the taker and the maker frame."""
    columns = [*SERIES, "ts", "fold", "p_up", "p_flat", "p_down"]
    return reduce(DataFrame.unionByName, [
        boosted.test_scores().select(F.lit(mode).alias("mode"), *columns) for mode, boosted in both_boosted(spark, root).items()])
