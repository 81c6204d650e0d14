"""Order books rebuilt from depth updates, sampled on a time grid.

A book is the result of every update before it, so a plain replay needs a series'
whole history in one task. Here a history is cut into chunks of time:

1. each chunk is replayed from an empty book, which gives the final state of the
   levels it touched and the best price it set on each side;
2. chunks are merged into larger ones, and the book before each large chunk is
   handed down to the chunks in it, as in a parallel prefix sum;
3. each chunk is replayed again from the book before it, and sampled.

A task holds one chunk's updates and one book, however long the history is.

A level keeps the size of its latest update. It is gone when that size is 0, or
when a later update sets a price on the other side that meets or crosses it: the
exchange matched it, even if its removal was never reported.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom import SERIES
from quoteloom.functions.measures import left_label_ms
from quoteloom.session import stage

CHUNK_MS = 600_000
# Chunks merged into one larger chunk.
MERGED_CHUNKS = 64
LEVELS = 10

BOOK_SIGNALS = ("imb_10", "bid_slope", "ask_slope", "pressure")
SNAPSHOT_COLUMNS = (*SERIES, "ts", "level", "bid_px", "bid_sz", "ask_px", "ask_sz", "cum_imb")
# Final levels of a chunk, size 0 where one is gone. A row without a size holds the
# best price that the chunk set on its side.
_STATE = "exchange string, symbol string, chunk long, side string, price double, size double"
_SIGN = {"bid": 1.0, "ask": -1.0}
_OTHER = {"bid": "ask", "ask": "bid"}


class Book:
    """The price levels of one series. Prices are kept with the sign that puts the best one last."""

    def __init__(self):
        self.levels: dict[str, dict[float, tuple[float, int]]] = {"bid": {}, "ask": {}}
        self.order: dict[str, list[float]] = {"bid": [], "ask": []}

    def set(self, side: str, price: float, size: float, time: int) -> None:
        rank = _SIGN[side] * price
        levels, order = self.levels[side], self.order[side]
        if size > 0:
            if rank not in levels:
                insort(order, rank)
            levels[rank] = size, time
        elif levels.pop(rank, None):
            del order[bisect_left(order, rank)]

    def match(self, side: str, price: float, time: int) -> list[float]:
        """Remove what an order of ``side`` at ``price`` meets on the other side, if set before ``time``."""
        levels, order = self.levels[_OTHER[side]], self.order[_OTHER[side]]
        limit = -_SIGN[side] * price
        gone = [rank for rank in order[bisect_left(order, limit):] if levels[rank][1] < time]
        for rank in gone:
            del levels[rank], order[bisect_left(order, rank)]
        return [abs(rank) for rank in gone]

    def best(self, side: str, n: int) -> list[tuple[float, float]]:
        """Price and size of the ``n`` best levels, best first."""
        return [(_SIGN[side] * rank, self.levels[side][rank][0]) for rank in reversed(self.order[side][-n:])]


def _updates(table: pa.Table) -> Iterator[tuple[int, list[tuple[str, float, float]]]]:
    """The updates of each event time in turn; of several for one level, the one that counts comes last."""
    order = pc.sort_indices(table, sort_keys=[(c, "ascending") for c in ("ts_event_ms", "u", "size")],
                            null_placement="at_start")
    table = table.take(order)
    group: list[tuple[str, float, float]] = []
    now = None
    for time, *update in zip(*(table[c].to_pylist() for c in ("ts_event_ms", "side", "price", "size"))):
        if time != now and group:
            yield now, group
            group = []
        now = time
        group.append(tuple(update))
    if group:
        yield now, group


def _apply(book: Book, time: int, updates: list[tuple[str, float, float]]) -> dict[str, float]:
    """Apply the updates of one event time; returns the best price they set on each side."""
    best: dict[str, float] = {}
    for side, price, size in updates:
        book.set(side, price, size, time)
        if size > 0 and (side not in best or _SIGN[side] * price > _SIGN[side] * best[side]):
            best[side] = price
    for side, price in best.items():
        book.match(side, price, time)
    return best


def _state_table(table: pa.Table, rows: list[tuple]) -> pa.Table:
    """``rows`` of (chunk, side, price, size) under the series of ``table``."""
    chunk, side, price, size = zip(*rows) if rows else ((), (), (), ())
    return pa.table({**{k: pa.array([table[k][0].as_py()] * len(rows), pa.string()) for k in SERIES},
                     "chunk": pa.array(chunk, pa.int64()), "side": pa.array(side, pa.string()),
                     "price": pa.array(price, pa.float64()), "size": pa.array(size, pa.float64())})


def _summary(table: pa.Table) -> pa.Table:
    """What a chunk of updates does to any book before it."""
    book, touched, best = Book(), set(), {}
    for time, updates in _updates(table):
        touched.update((side, price) for side, price, _ in updates)
        for side, price in _apply(book, time, updates).items():
            best[side] = max(best.get(side, price), price, key=lambda p: _SIGN[side] * p)
    chunk = table["chunk"][0].as_py()
    rows = [(chunk, side, price, book.levels[side].get(_SIGN[side] * price, (0.0,))[0]) for side, price in touched]
    return _state_table(table, rows + [(chunk, side, price, None) for side, price in best.items()])


def _in_turn(table: pa.Table) -> Iterator[tuple[int, list[tuple], list[tuple]]]:
    """Each chunk of a summary table in time order, with its best prices and its final levels."""
    chunks: dict[int, tuple[list, list]] = {}
    for chunk, *row in zip(*(table[c].to_pylist() for c in ("chunk", "side", "price", "size"))):
        chunks.setdefault(chunk, ([], []))[row[-1] is not None].append(tuple(row))
    for chunk in sorted(chunks):
        yield chunk, *chunks[chunk]


def _merged(table: pa.Table) -> pa.Table:
    """The summary of several chunks as one."""
    book, touched, best = Book(), set(), {}
    for chunk, tops, levels in _in_turn(table):
        for side, price, _ in tops:
            book.match(side, price, chunk)
            best[side] = max(best.get(side, price), price, key=lambda p: _SIGN[side] * p)
        for side, price, size in levels:
            touched.add((side, price))
            book.set(side, price, size, chunk)
    parent = table["parent"][0].as_py()
    rows = [(parent, side, price, book.levels[side].get(_SIGN[side] * price, (0.0,))[0]) for side, price in touched]
    return _state_table(table, rows + [(parent, side, price, None) for side, price in best.items()])


def _opened(before: pa.Table) -> Book:
    book = Book()
    for side, price, size in zip(*(before[c].to_pylist() for c in ("side", "price", "size"))):
        book.set(side, price, size, -1 << 63)
    return book


def _handed_down(table: pa.Table, before: pa.Table) -> pa.Table:
    """The book before each chunk, from the summaries of the chunks and the book before the first."""
    book, rows = _opened(before), []
    for chunk, tops, levels in _in_turn(table):
        rows += [(chunk, side, price, size) for side in _SIGN for price, size in book.best(side, len(book.order[side]))]
        for side, price, _ in tops:
            book.match(side, price, chunk)
        for side, price, size in levels:
            book.set(side, price, size, chunk)
    return _state_table(table if table.num_rows else before, rows)


def books_before(summaries: DataFrame, merged_chunks: int = MERGED_CHUNKS) -> DataFrame:
    """The levels that stand in each series' book when each of its chunks begins."""
    spark = summaries.sparkSession
    children = summaries.withColumn("parent", F.floor(F.col("chunk") / merged_chunks))
    several = (children.groupBy(*SERIES).agg((F.min("parent") < F.max("parent")).alias("several"))
               .where("several").isEmpty())
    if several:
        before = spark.createDataFrame([], _STATE)
    else:
        parents = stage(children.groupBy(*SERIES, "parent").applyInArrow(_merged, _STATE), "book_chunks", cache=False)
        before = books_before(parents, merged_chunks)
    return children.groupBy(*SERIES, "parent").cogroup(before.groupBy(*SERIES, "chunk")).applyInArrow(
        _handed_down, _STATE)


def _sampled(levels: int):
    def sample(table: pa.Table, before: pa.Table) -> pa.Table:
        book, rows = _opened(before), []

        def take(bucket: int) -> None:
            bids, asks = book.best("bid", levels), book.best("ask", levels)
            bid_sum = ask_sum = 0.0
            for i in range(max(len(bids), len(asks))):
                bid, ask = (side[i] if i < len(side) else (None, None) for side in (bids, asks))
                bid_sum, ask_sum = bid_sum + (bid[1] or 0.0), ask_sum + (ask[1] or 0.0)
                rows.append((bucket, i + 1, *bid, *ask, (bid_sum - ask_sum) / (bid_sum + ask_sum)))
        bucket_of = dict(zip(table["ts_event_ms"].to_pylist(), table["bucket"].to_pylist()))
        bucket = None
        for time, updates in _updates(table):
            if bucket is not None and bucket_of[time] != bucket:
                take(bucket)
            bucket = bucket_of[time]
            _apply(book, time, updates)
        if bucket is not None:
            take(bucket)
        columns = list(zip(*rows)) or [()] * 7
        types = [pa.int64(), pa.int32()] + [pa.float64()] * 5
        names = ["bucket", *SNAPSHOT_COLUMNS[3:]]
        return pa.table({**{k: pa.array([table[k][0].as_py()] * len(rows), pa.string()) for k in SERIES},
                         **{n: pa.array(c, t) for n, c, t in zip(names, columns, types)}})
    return sample


def order_book_snapshots(depth: DataFrame, step_ms: int = 1000, levels: int = LEVELS, chunk_ms: int = CHUNK_MS,
                         merged_chunks: int = MERGED_CHUNKS) -> DataFrame:
    """The best ``levels`` price levels of each side at the end of every bucket with updates.

    Buckets ``(T, T + step_ms]`` are labelled ``T``. Level n pairs the n-th highest
    bid with the n-th lowest ask; a side with fewer levels is NULL there. ``cum_imb``
    is the difference of the bid and ask sizes of levels 1 to n over their sum. Of
    several updates of a level at one time, the greatest by ``u`` and then ``size``
    counts, NULL ``u`` lowest, so repeated rows change nothing.
    """
    bucket = left_label_ms("ts_event_ms", step_ms)
    updates = depth.select(*SERIES, "ts_event_ms", "u", "side", "price", "size", bucket.alias("bucket"),
                           F.floor(bucket / max(chunk_ms, step_ms)).alias("chunk"))
    chunks = updates.groupBy(*SERIES, "chunk")
    summaries = stage(chunks.applyInArrow(_summary, _STATE), "book_chunks", cache=False)
    before = books_before(summaries, merged_chunks)
    sampled = chunks.cogroup(before.groupBy(*SERIES, "chunk")).applyInArrow(
        _sampled(levels), "exchange string, symbol string, bucket long, level int, bid_px double, bid_sz double, "
                          "ask_px double, ask_sz double, cum_imb double")
    return sampled.withColumn("ts", F.timestamp_millis("bucket")).select(*SNAPSHOT_COLUMNS)


def book_signals(snapshots: DataFrame) -> DataFrame:
    """Imbalance, slope and pressure of each sampled book; books without a side or with crossed prices are left out.

    A side's slope is its size for each basis point between the middle and its
    farthest price. Pressure is the imbalance of sizes divided by their distance
    from the middle, so near levels weigh more.
    """
    def distance(price: Column) -> Column:
        return F.abs(price - F.col("middle"))

    def near(levels: str) -> Column:
        return F.aggregate(levels, F.lit(0.0), lambda total, level: total + F.try_divide(level["sz"], distance(level["px"])))

    def levels(side: str) -> Column:
        level = F.struct(F.col(f"{side}_px").alias("px"), F.col(f"{side}_sz").alias("sz"))
        return F.sort_array(F.collect_list(F.when(F.col(f"{side}_px").isNotNull(), level)))

    books = (snapshots.groupBy(*SERIES, "ts")
             .agg(levels("bid").alias("bids"), levels("ask").alias("asks"),
                  F.max("bid_px").alias("bid"), F.min("ask_px").alias("ask"), F.min("bid_px").alias("lowest"),
                  F.max("ask_px").alias("highest"), F.sum("bid_sz").alias("bid_size"), F.sum("ask_sz").alias("ask_size"))
             .where("bid < ask").withColumn("middle", (F.col("bid") + F.col("ask")) / 2)
             .withColumns({"bids_near": near("bids"), "asks_near": near("asks")}))

    def balance(a: str, b: str) -> Column:
        return F.try_divide(F.col(a) - F.col(b), F.col(a) + F.col(b))

    def slope(size: str, farthest: str) -> Column:
        return F.try_divide(F.col(size), F.try_divide(1e4 * distance(F.col(farthest)), F.col("middle")))

    return books.select(*SERIES, "ts", balance("bid_size", "ask_size").alias("imb_10"),
                        slope("bid_size", "lowest").alias("bid_slope"), slope("ask_size", "highest").alias("ask_slope"),
                        balance("bids_near", "asks_near").alias("pressure"))
