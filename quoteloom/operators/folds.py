"""Purged k-fold cross-validation over each series' row positions.

Folds are ``k`` contiguous test blocks of a series' ``idx``; the first
``n mod k`` blocks hold one extra row. Training uses every row outside
``[test_start - embargo, test_end + embargo)``, later rows included. A fold
with an empty test or training set is skipped.

Only per-series counts and fold bounds are ever gathered into small tables;
row roles are computed by joining rows to those bounds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom import SERIES

BOUND_COLUMNS = (*SERIES, "fold", "n", "test_start", "test_end", "purge_start", "purge_end",
                 "train_rows")
# Time buckets used to look up whether a time falls in a merged embargo range.
RANGE_BUCKET_MS = 3_600_000


def fold_bounds(counts: DataFrame, k: int = 5, embargo: int = 10, skip_untrained: bool = True) -> DataFrame:
    """Per series with ``n`` rows, the bounds and training size of each non-skipped fold."""
    f = F.col("fold")
    q = F.col("n").cast("long") / F.lit(k)
    q = F.floor(q).cast("long")
    r = F.pmod(F.col("n").cast("long"), F.lit(k))
    start = f * q + F.least(f.cast("long"), r)
    size = q + F.when(f < r, F.lit(1)).otherwise(F.lit(0))
    d = counts.select(*SERIES, F.col("n").cast("long").alias("n"),
                      F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
    d = d.withColumn("test_start", start).withColumn("test_end", start + size)
    d = d.withColumns({
        "purge_start": F.greatest(F.lit(0).cast("long"), F.col("test_start") - embargo),
        "purge_end": F.least(F.col("n"), F.col("test_end") + embargo),
    }).withColumn("train_rows", F.col("n") - (F.col("purge_end") - F.col("purge_start")))
    d = d.filter(F.col("test_end") > F.col("test_start"))
    if skip_untrained:
        d = d.filter(F.col("train_rows") > 0)
    return d.select(*SERIES, F.col("fold").cast("int").alias("fold"), *BOUND_COLUMNS[3:])


def series_counts(frame: DataFrame) -> DataFrame:
    return frame.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n"))


def purged_kfold_bounds(frame: DataFrame, k: int = 5, embargo: int = 10) -> DataFrame:
    return fold_bounds(series_counts(frame), k, embargo)


def role_of(idx: Column | str = "idx") -> Column:
    i = F.col(idx) if isinstance(idx, str) else idx
    return (F.when((i >= F.col("test_start")) & (i < F.col("test_end")), F.lit("test"))
            .when((i >= F.col("purge_start")) & (i < F.col("purge_end")), F.lit("purged"))
            .otherwise(F.lit("train")))


def fold_roles(frame: DataFrame, bounds: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every frame row once per non-skipped fold of its series, with role test, purged or train."""
    joined = frame.select(*SERIES, "idx", *keep).join(bounds, list(SERIES))
    return joined.select(*SERIES, "idx", "fold", role_of().alias("role"), *keep)


def test_fold_of(idx: Column, n: Column, k: int) -> Column:
    """The fold whose test block holds row ``idx`` of a series with ``n`` rows."""
    q = F.floor(n / F.lit(k)).cast("long")
    r = F.pmod(n, F.lit(k))
    head = r * (q + 1)
    return F.when(idx < head, F.floor(idx / (q + 1))).otherwise(
        r + F.floor(F.try_divide(idx - head, q))).cast("int")


def test_rows(frame: DataFrame, bounds: DataFrame, k: int = 5) -> DataFrame:
    """Frame rows tagged with the fold that tests them, for evaluated folds only.

    The fold follows from ``idx`` and the series' row count, so rows are not
    multiplied by folds; a semi join to the bounds drops skipped folds.
    """
    counts = bounds.select(*SERIES, "n").dropDuplicates(list(SERIES))
    tagged = frame.join(counts, list(SERIES)).withColumn(
        "fold", test_fold_of(F.col("idx"), F.col("n"), k)).drop("n")
    return tagged.join(bounds.select(*SERIES, "fold"), [*SERIES, "fold"], "left_semi")


def embargo_ranges(frame: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per fold and series, the time span of its purged range ``[purge_start, purge_end)``."""
    ends = bounds.select(*SERIES, "fold", F.col("purge_start").alias("_lo_idx"),
                         (F.col("purge_end") - 1).alias("_hi_idx"))
    edges = ends.select(*SERIES, "fold", F.explode(F.array(
        F.struct(F.col("_lo_idx").alias("idx"), F.lit(0).alias("side")),
        F.struct(F.col("_hi_idx").alias("idx"), F.lit(1).alias("side")))).alias("e")) \
        .select(*SERIES, "fold", "e.idx", "e.side")
    times = frame.select(*SERIES, "idx", F.unix_millis("ts").alias("t_ms")).join(
        edges, [*SERIES, "idx"])
    return times.groupBy(*SERIES, "fold").agg(
        F.min(F.when(F.col("side") == 0, F.col("t_ms"))).alias("lo_ms"),
        F.max(F.when(F.col("side") == 1, F.col("t_ms"))).alias("hi_ms"))


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Union of each fold's ranges as disjoint ``[lo_ms, hi_ms]`` intervals (bounds included)."""
    w = Window.partitionBy("fold").orderBy("lo_ms", "hi_ms")
    prior_hi = F.max("hi_ms").over(w.rowsBetween(Window.unboundedPreceding, -1))
    d = ranges.select("fold", "lo_ms", "hi_ms").withColumn(
        "_new", F.when(prior_hi.isNull() | (F.col("lo_ms") > prior_hi), 1).otherwise(0))
    d = d.withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return d.groupBy("fold", "_grp").agg(F.min("lo_ms").alias("lo_ms"),
                                         F.max("hi_ms").alias("hi_ms")).drop("_grp")


def cross_series_roles(frame: DataFrame, bounds: DataFrame) -> DataFrame:
    """Pooled roles: a training row whose time lies in any series' purged range of the
    same fold becomes purged, so a pooled model never trains across another series'
    test period."""
    roles = fold_roles(frame, bounds, keep=("ts",))
    intervals = merged_ranges(embargo_ranges(frame, bounds))
    lookup = intervals.select(
        "fold", "lo_ms", "hi_ms",
        F.explode(F.sequence(F.floor(F.col("lo_ms") / RANGE_BUCKET_MS).cast("long"),
                             F.floor(F.col("hi_ms") / RANGE_BUCKET_MS).cast("long"))).alias("_b"))
    train = roles.filter(F.col("role") == "train").withColumn("_t", F.unix_millis("ts")) \
        .withColumn("_b", F.floor(F.col("_t") / RANGE_BUCKET_MS).cast("long"))
    cond = ((train["fold"] == lookup["fold"]) & (train["_b"] == lookup["_b"])
            & (train["_t"] >= lookup["lo_ms"]) & (train["_t"] <= lookup["hi_ms"]))
    hidden = train.join(lookup, cond, "left_semi").withColumn("role", F.lit("purged"))
    kept = train.join(lookup, cond, "left_anti")
    cols = [*SERIES, "idx", "fold", "role"]
    other = roles.filter(F.col("role") != "train")
    return other.select(*cols).unionByName(hidden.select(*cols)).unionByName(kept.select(*cols))


# ------------------------------------------------------------------ walk-forward and shared time folds

def walk_forward_bounds(frame: DataFrame, k: int = 5, gap: int = 20) -> DataFrame:
    """Bounds of the ``k`` test blocks where each trains only on rows ``gap`` or more before it.

    Everything from ``gap`` rows before a block is purged. Blocks without earlier rows are skipped.
    """
    bounds = fold_bounds(series_counts(frame), k, 0, skip_untrained=False)
    start = F.greatest(F.lit(0).cast("long"), F.col("test_start") - gap)
    return bounds.withColumns({"purge_start": start, "purge_end": F.col("n"), "train_rows": start}).where("train_rows > 0")


@dataclass(frozen=True)
class TimeFold:
    """A test period ``[start_ms, end_ms)`` that all series share, with an embargo on either side.

    The first fold has no start and the last no end.
    """

    number: int
    start_ms: int | None
    end_ms: int | None
    embargo_ms: int

    def _between(self, margin: int) -> Column:
        t = F.unix_millis("ts")
        out = F.lit(True)
        if self.start_ms is not None:
            out = out & (t >= self.start_ms - margin)
        if self.end_ms is not None:
            out = out & (t < self.end_ms + margin)
        return out

    def tests(self) -> Column:
        return self._between(0)

    def trains(self) -> Column:
        return ~self._between(self.embargo_ms)


def time_folds(frame: DataFrame, k: int = 5, embargo_ms: int = 2000) -> list[TimeFold]:
    """``k`` test periods with about equally many rows of all series together.

    Every series is cut at the same times, so a pooled model loses only the rows of
    the test period and the embargo, however the series' histories are staggered.
    Periods without rows are left out.
    """
    cuts = frame.agg(F.percentile_approx(F.unix_millis("ts"), [i / k for i in range(1, k)], 10_000)).first()[0]
    edges = [None, *sorted(set(cuts or [])), None]
    return [TimeFold(i, a, b, embargo_ms) for i, (a, b) in enumerate(zip(edges, edges[1:]))]


def with_time_fold(frame: DataFrame, folds: list[TimeFold]) -> DataFrame:
    """``frame`` with ``fold``, the number of the period that tests each row."""
    return frame.withColumn("fold", F.coalesce(*[F.when(f.tests(), F.lit(f.number)) for f in folds]).cast("int"))
