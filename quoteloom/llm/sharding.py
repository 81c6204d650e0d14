"""Deal documents to shards so that each shard covers a small range of every metadata dimension.

Each dimension is cut into ranges of equally many rows, which makes a document a
cell of a grid. Cells are visited along a Hilbert curve, whose neighbours are
neighbours in the grid, and the documents in the order of the curve are cut into
runs. A reader that filters on any of the dimensions can then skip most files by
their column statistics.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from quoteloom.llm.runs import before_runs, sort_into_runs

DIMENSIONS = ("source", "lang", "n_chars", "doc_id")
CURVE_BITS = 5
#: Text that one task sorts.
RUN_BYTES = 16 << 20
#: Leading bytes of a string that its range depends on; 48 bits are exact in a double.
TEXT_BYTES = 6


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of grid cells, one column for each dimension of ``2 ** bits`` cells."""
    x = [column.astype(np.int64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ axis) & low)  # a lower half is mirrored on the diagonal
            axis ^= swap
            x[0] ^= swap ^ np.where(upper, low, 0)  # an upper half is turned round
    for before, axis in zip(x, x[1:]):
        axis ^= before
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = (index << 1) | (((axis ^ turn) >> bit) & 1)
    return index


def as_number(docs: DataFrame, name: str) -> Column:
    """A column as a double in the same order; texts by their first bytes."""
    column = F.col(f"`{name}`")
    if isinstance(docs.schema[name].dataType, StringType):
        head = F.hex(F.substring(F.encode(column, "UTF-8"), 1, TEXT_BYTES))
        column = F.conv(F.rpad(head, 2 * TEXT_BYTES, "0"), 16, 10)
    return column.cast("double")


def range_edges(numbers: DataFrame, ranges: int) -> list[np.ndarray]:
    """For each column, the values at which the second and later of ``ranges`` equal ranges of all its rows begin.

    Every value is counted, and the counts are added up in the order of the values.
    A value that fills several ranges is one edge. NULL and NaN are left out.
    """
    values = numbers.select(F.posexplode(F.array(*numbers.columns)).alias("dimension", "value"))
    counts = values.where("value is not null and not isnan(value)").groupBy("dimension", "value").agg(F.count("*").alias("n"))
    runs = sort_into_runs(counts, [F.col("dimension"), F.col("value")], "dimension-values")
    begin, edges = 0, [np.array([]) for _ in numbers.columns]
    sizes = runs.groupBy("dimension").agg(F.sum("n").alias("rows")).orderBy("dimension").collect()
    before, last = F.lit(None).cast("long"), F.lit(None).cast("long")
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("run").orderBy("place"))
    for size in sizes:
        mine = F.col("dimension") == size.dimension
        before = F.when(mine, F.col("upto") - F.col("n") - begin).otherwise(before)
        last = F.when(mine, F.lit(max(size.rows - 1, 1))).otherwise(last)
        begin += size.rows

    def begun(place: Column) -> Column:
        """How many ranges begin before a place; range i does at i / ranges of the way to the last row."""
        return F.least(F.ceil(place * ranges / last), F.lit(ranges))
    starts = begun(before + F.col("n")) > F.greatest(begun(before), F.lit(1))
    # one row for each task of the sort, so the broadcast is small
    found = runs.join(F.broadcast(before_runs(runs, F.col("n"))), "run").withColumn("upto", upto).where(starts)
    for row in found.groupBy("dimension").agg(F.sort_array(F.collect_list("value")).alias("values")).collect():
        edges[row.dimension] = np.array(row["values"])
    return edges


def curve_position(docs: DataFrame, dimensions: tuple[str, ...], bits: int) -> Column:
    """Each row's position along the curve; NULLs belong to the lowest range of a dimension.

    A dimension has at most ``2 ** bits`` ranges, which hold equally many rows as far as equal values allow.
    """
    numbers = docs.select(*(as_number(docs, name).alias(f"d{i}") for i, name in enumerate(dimensions)))
    edges = range_edges(numbers, 2 ** bits)

    @F.pandas_udf(LongType())
    def position(*columns: pd.Series) -> pd.Series:
        cells = []
        for values, cuts in zip(columns, edges):
            cell = np.searchsorted(cuts, values.fillna(-np.inf).to_numpy(), side="right")
            cells.append((cell << bits) // (len(cuts) + 1))  # few ranges are spread over the whole axis
        return pd.Series(hilbert_index(np.stack(cells, axis=1), bits))

    return position(*(as_number(docs, name) for name in dimensions))


def write_shards(docs: DataFrame, path: str, shards: int = 24, dimensions: tuple[str, ...] = DIMENSIONS,
                 bits: int = CURVE_BITS) -> DataFrame:
    """Write ``docs`` to ``path`` as ``shard=<n>`` folders of Parquet files and read them back.

    Shards are numbered from 0 and differ by one row at most. ``slot`` is a row's
    place within its shard, from 0 without gaps. Rows of one grid cell are in the
    order of ``doc_id``, then of a hash of ``text``, so reruns agree; only rows
    that are equal in both may change places. All columns are kept, except that
    columns called ``shard`` or ``slot`` give way to the new ones. An empty table
    gives an empty table. With fewer rows than shards the last shards are empty.
    """
    names = [f"`{c}`" for c in docs.columns]
    total, text_bytes = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    rows = docs.select(F.struct(*names).alias("row"), curve_position(docs, dimensions, bits).alias("curve"),
                       F.xxhash64("text").alias("text_hash"))
    runs = sort_into_runs(rows, [F.col("curve"), F.col("row.doc_id"), F.col("text_hash")], "curve-order",
                          1 + text_bytes // RUN_BYTES)
    size, longer = divmod(total, shards)
    head = longer * (size + 1)
    position = F.col("before") + F.col("place")
    later = position - head
    # one row for each task of the sort, so the broadcast is small
    placed = runs.join(F.broadcast(before_runs(runs, F.lit(1))), "run").select(
        "row",
        F.when(position < head, F.floor(position / (size + 1))).otherwise(longer + F.floor(later / max(size, 1)))
        .cast("int").alias("shard"),
        F.when(position < head, position % (size + 1)).otherwise(later % max(size, 1)).cast("long").alias("slot"))
    kept = [f for f in docs.schema.fields if f.name.lower() not in ("shard", "slot")]
    (placed.select(*(F.col(f"row.`{f.name}`") for f in kept), "slot", "shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
    schema = StructType(kept).add("slot", LongType()).add("shard", IntegerType())
    return docs.sparkSession.read.schema(schema).parquet(path)
