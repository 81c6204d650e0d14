"""A Merkle manifest: one root digest for a dataset, and a proof for every row.

Rows are leaves. Those of one group (a language, say) are put in the order of
their ids without sorting: each group has bitmaps of the ids it holds, and a row's
rank is the number of bits before its own, taken from a directory of counts and one
bitmap. Ranks are coordinates in the tree, so leaves drop into the slots of a block
of fixed size, and each pass over the blocks replaces up to four levels of the tree
by one. The proofs are handed down the same way, from the root to the rows.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteloom.llm.runs import before_runs, sort_into_runs
from quoteloom.session import stage

FANOUT = 8
BLOCK_LEVELS = 4
BLOCK_NODES = FANOUT ** BLOCK_LEVELS
#: Bits in one of Spark's bitmaps, as a power of two.
BITMAP_BITS = 15

PATH_TYPE = "array<struct<left: string, right: string>>"


# ------------------------------------------------------------------ digests as columns

def row_digest(*values: Column | str) -> Column:
    """SHA-256 in hex of the values as text, each after its length in bytes; ``-`` stands for NULL.

    The lengths keep apart rows whose values only differ in where one ends and the next begins.
    """
    parts = []
    for value in values:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a leaf leads to with the siblings in ``path``; a changed leaf leads elsewhere."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256))


def proof_digest(path: Column | str = "path") -> Column:
    """SHA-256 in hex of all siblings in ``path``, in order."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step.left, step.right)), ""), 256)


# ------------------------------------------------------------------ coordinates

def _bits_before(bitmap: str, bit: str) -> Column:
    """How many bits of ``bitmap`` are set before position ``bit``."""
    byte, rest = F.floor(F.col(bit) / 8).cast("int"), (F.col(bit) % 8).cast("int")
    whole = F.bitmap_count(F.substring(F.col(bitmap), F.lit(1), byte))
    last = F.conv(F.hex(F.substring(F.col(bitmap), byte + 1, F.lit(1))), 16, 10).cast("int")
    return whole + F.bit_count(last.bitwiseAND(F.call_function("shiftleft", F.lit(1), rest) - 1))


def with_positions(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``family``, ``number``, ``digest`` and others) with ``position`` and ``total`` in their family.

    Positions follow ``number``. Leaves that share one are told apart by ``digest``;
    only bitmaps that hold such leaves are sorted.
    """
    leaves = leaves.withColumns({"bucket": F.shiftright("number", BITMAP_BITS),
                                 "bit": F.col("number").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))})
    bitmaps = leaves.groupBy("family", "bucket").agg(F.bitmap_construct_agg("bit").alias("bitmap"),
                                                     F.count("*").alias("n"))
    runs = sort_into_runs(bitmaps, [F.col("family"), F.col("bucket")], "bitmap-directory")
    inside = F.sum("n").over(Window.partitionBy("run").orderBy("place")) - F.col("n")
    # one row for each task of the sort, so the broadcast is small
    directory = runs.join(F.broadcast(before_runs(runs, F.col("n"))), "run").select(
        "family", "bucket", "bitmap", "n", (F.col("before") + inside).alias("before"))
    families = directory.groupBy("family").agg(F.min("before").alias("start"), F.sum("n").alias("total"))
    directory = directory.join(families, "family").select(
        "family", "bucket", "bitmap", (F.col("before") - F.col("start")).alias("before"), "total",
        (F.bitmap_count("bitmap") < F.col("n")).alias("repeats"))
    found = leaves.join(directory, ["family", "bucket"])
    sorted_place = F.row_number().over(Window.partitionBy("family", "bucket").orderBy("number", "digest")) - 1
    ranked = (found.where("not repeats").withColumn("rank", _bits_before("bitmap", "bit").cast("long"))
              .unionByName(found.where("repeats").withColumn("rank", sorted_place.cast("long"))))
    return (ranked.withColumn("position", F.col("before") + F.col("rank"))
            .drop("bucket", "bit", "bitmap", "before", "repeats", "rank"))


# ------------------------------------------------------------------ levels

def levels_above(nodes: int) -> int:
    """How often runs of ``FANOUT`` nodes are joined until one remains."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


def _block(table: pa.Table) -> list[list[str]]:
    """The nodes of a block level by level, from those given, put into their slots, to the topmost."""
    nodes: list[str] = [""] * table.num_rows
    for position, digest in zip(table["position"].to_pylist(), table["digest"].to_pylist()):
        nodes[position % BLOCK_NODES] = digest
    levels = [nodes]
    for _ in range(min(BLOCK_LEVELS, levels_above(table["total"][0].as_py()))):
        nodes = [hashlib.sha256("".join(nodes[i:i + FANOUT]).encode()).hexdigest()
                 for i in range(0, len(nodes), FANOUT)]
        levels.append(nodes)
    return levels


def _tops(table: pa.Table) -> pa.Table:
    """The one node that a block leaves."""
    total = -(-table["total"][0].as_py() // BLOCK_NODES)
    return pa.table({"family": table["family"][:1], "position": [table["position"][0].as_py() // BLOCK_NODES],
                     "total": [total], "digest": _block(table)[-1]})


def _with_paths(table: pa.Table, above: pa.Table) -> pa.Table:
    """A block's nodes with their siblings, level by level, then those of the block's own node ``above``."""
    sides = []
    for nodes in _block(table)[:-1]:
        runs = [(i - i % FANOUT, i) for i in range(len(nodes))]
        sides.append([("".join(nodes[a:i]), "".join(nodes[i + 1:a + FANOUT])) for a, i in runs])
    rest = [(step["left"], step["right"]) for step in above["path"][0].as_py()]
    left, right = [], []
    for position in table["position"].to_pylist():
        slot = position % BLOCK_NODES
        for level in sides:
            left.append(level[slot][0])
            right.append(level[slot][1])
            slot //= FANOUT
        left += [step[0] for step in rest]
        right += [step[1] for step in rest]
    steps = len(sides) + len(rest)
    paths = pa.ListArray.from_arrays(
        pa.array(range(0, steps * table.num_rows + 1, steps) if steps else [0] * (table.num_rows + 1), pa.int32()),
        pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"]))
    out = table.drop_columns(["block"]).append_column("path", paths)
    for name in above.column_names:
        if name not in ("family", "position", "path"):
            out = out.append_column(name, pa.array([above[name][0].as_py()] * table.num_rows, pa.string()))
    return out


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nodes of every pass, lowest first, and the one node that remains of each family."""
    passes = []
    while True:
        nodes = nodes.withColumn("block", F.floor(F.col("position") / BLOCK_NODES))
        passes.append(nodes)
        most = nodes.agg(F.max("total")).first()[0] or 0
        nodes = stage(nodes.groupBy("family", "block").applyInArrow(
            _tops, "family string, position long, total long, digest string"), "manifest-level", cache=False)
        if most <= BLOCK_NODES:
            return passes, nodes


def _descend(passes: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest nodes with the whole ``path`` from each to the root."""
    for nodes in reversed(passes):
        extra = [f for f in above.schema.fields if f.name not in ("family", "position")]
        schema = StructType([f for f in nodes.schema.fields if f.name != "block"] + extra)
        found = nodes.groupBy("family", "block").cogroup(above.groupBy("family", "position")).applyInArrow(
            _with_paths, schema)
        above = found if nodes is passes[0] else found.select("family", "position", *(f.name for f in extra))
    return above


def seal(rows: DataFrame, digest: str = "leaf", group: str = "lang", order: str = "doc_id") -> DataFrame:
    """``rows`` with ``path``, ``subroot`` and ``root``: each row's proof, its group's digest and that of all rows.

    Each group's rows are leaves in the order of the integer column ``order``, NULL
    first; rows that share a value are all kept, in the order of their ``digest``.
    While a group has several nodes, every ``FANOUT`` neighbours become the SHA-256
    of their digests. The groups' last nodes, in the order of the UTF-8 bytes of
    ``group`` with NULL first, are joined in the same way. ``path`` lists the
    siblings to the left and right, from the row up to the root.

    Rows travel through two shuffles, so pass digests and ids, not texts. Columns
    called ``path``, ``subroot`` or ``root`` give way to the new ones. An empty
    table gives an empty table.
    """
    kept = [c for c in rows.columns if c.lower() not in ("path", "subroot", "root")]
    family = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = rows.select(
        family.alias("family"), F.coalesce(F.col(f"`{order}`").cast("long"), F.lit(-1 << 63)).alias("number"),
        F.col(f"`{digest}`").alias("digest"), F.struct(*(f"`{c}`" for c in kept)).alias("row"))
    leaves = with_positions(stage(leaves, "manifest-leaves", cache=False)).select(
        "family", "position", "total", "digest", "row")
    passes, subroots = _climb(stage(leaves, "manifest-positions", cache=False))
    # one row for each group: its place among the groups is found in one small task
    groups = stage(subroots.select(
        F.lit("").alias("family"), (F.row_number().over(Window.orderBy("family")) - 1).cast("long").alias("position"),
        F.count("*").over(Window.partitionBy()).alias("total"), "digest", F.col("family").alias("member")),
        "manifest-groups", cache=False)
    upper, root = _climb(groups)
    start = root.select("family", "position", F.array().cast(PATH_TYPE).alias("path"), F.col("digest").alias("root"))
    above = _descend(upper, start).select(
        F.col("member").alias("family"), F.lit(0).cast("long").alias("position"), "path",
        F.col("digest").alias("subroot"), "root")
    return _descend(passes, above).select("row.*", "path", "subroot", "root")
