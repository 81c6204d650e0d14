"""Calibrated probabilities: non-decreasing step functions fitted per group.

The best fit pools neighbouring scores until no mean falls below the one before.
Pools of separate stretches of scores can be pooled further to the same result, so
every batch of a task's sorted rows is pooled by itself first, for all groups at once,
and only the steps that are left of a group meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges of scores, of equal width, that are pooled apart first.
SCORE_RANGES = 256
#: Times that a batch is searched for falling neighbours; few are left after that.
BATCH_PASSES = 40


def pool_neighbours(begins: np.ndarray, n: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First row, rows and hits of what is left when runs of neighbours whose means do not rise are pooled.

    Nothing is pooled across a row that ``begins`` a stretch.
    """
    first = np.arange(len(n))
    for _ in range(BATCH_PASSES):
        kept = begins[first]
        kept[1:] |= hits[:-1] * n[1:] < hits[1:] * n[:-1]
        if kept.all():
            break
        at = np.flatnonzero(kept)
        first, n, hits = first[at], np.add.reduceat(n, at), np.add.reduceat(hits, at)
    return first, n, hits


def pool(low: np.ndarray, n: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least score, rows and hits of each step of the best non-decreasing fit to points sorted by score."""
    steps: list[list[float]] = []
    for step in zip(low.tolist(), n.tolist(), hits.tolist()):
        step = list(step)
        while steps and steps[-1][2] * step[1] >= step[2] * steps[-1][1]:
            before = steps.pop()
            step = [before[0], before[1] + step[1], before[2] + step[2]]
        steps.append(step)
    low, n, hits = zip(*steps)
    return np.array(low), np.array(n, np.int64), np.array(hits, np.int64)


def fit_steps(scores: DataFrame, keys: Sequence[str], ranges: int = SCORE_RANGES) -> DataFrame:
    """``steps`` of each group of ``scores`` (``keys``, ``score``, ``hit``: boolean): an array of ``low``, ``value``.

    A step holds from its least score to the next step's. Rows without a score are left out.
    """
    keys = list(keys)
    points = (scores.where("score is not null and not isnan(score)").groupBy(*keys, F.col("score").alias("low"))
              .agg(F.count("*").alias("n"), F.count_if("hit").alias("hits"))
              .withColumn("part", F.floor(F.col("low") * ranges)))

    def shorten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                stretch = rows[[*keys, "part"]]
                begins = (stretch != stretch.shift()).any(axis=1).to_numpy()
                begins[0] = True
                first, n, hits = pool_neighbours(begins, rows["n"].to_numpy(), rows["hits"].to_numpy())
                yield rows.iloc[first][[*keys, "low"]].assign(n=n, hits=hits)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("low", ignore_index=True)
        low, n, hits = pool(rows["low"].to_numpy(), rows["n"].to_numpy(), rows["hits"].to_numpy())
        return rows.loc[:len(low) - 1, keys].assign(low=low, n=n, hits=hits)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in points.schema if f.name != "part")
    parts = points.repartition(*keys, "part").sortWithinPartitions(*keys, "part", "low").mapInPandas(shorten, schema)
    step = F.struct("low", (F.col("hits") / F.col("n")).alias("value"))
    return (parts.groupBy(*keys).applyInPandas(fit, schema)
            .groupBy(*keys).agg(F.sort_array(F.collect_list(step)).alias("steps")))


def calibrated(score: str, steps: str) -> Column:
    """The value of the step that ``score`` falls into; the first one's below all of them."""
    reached = F.array_max(F.filter(steps, lambda s: s["low"] <= F.col(score)))
    return F.when(F.col(score).isNotNull(), F.coalesce(reached["value"], F.get(steps, F.lit(0))["value"]))
