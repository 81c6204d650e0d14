"""Sorting a table once and numbering its rows without bringing them into one task.

A range-sorted table is written as runs, one for each task, and every row gets its
place within its run. What stands before a run follows from one total for each run,
a table as small as the number of tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.session import stage

_PLACE_BITS = 33  # Spark numbers the rows of a task in the low 33 bits


def sort_into_runs(rows: DataFrame, order: list[Column], label: str, tasks: int | None = None) -> DataFrame:
    """``rows`` in range-sorted runs with ``run`` and ``place``, the row's place within its run from 0.

    Without ``tasks`` Spark chooses the number of runs.
    """
    mark = F.monotonically_increasing_id()
    written = stage(rows.repartitionByRange(*([tasks] if tasks else []), *order).sortWithinPartitions(*order).withColumn("place", mark),
                    label, cache=False)
    return written.withColumns({"run": F.shiftright("place", _PLACE_BITS),
                                "place": F.col("place").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))})


def before_runs(runs: DataFrame, amount: Column) -> DataFrame:
    """``run`` and ``before``, the sum of ``amount`` over all earlier runs; one row for each run."""
    sums = runs.groupBy("run").agg(F.sum(amount).alias("amount"))
    return sums.select("run", (F.sum("amount").over(Window.orderBy("run")) - F.col("amount")).alias("before"))
