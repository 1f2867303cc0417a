"""A Merkle tree over the rows of a table, with each row's witness.

Rows are leaves. Those of a group ascend by a key, and every ``RUN`` consecutive nodes
become one node until a single one, the group's root, is left. The groups' roots are
joined to one root for the table in the same way. A row's witness holds the digests
beside its path, so its presence can be checked with the root alone.

Leaves are appended to the tree in order. A leaf's witness grows whenever the subtree
that holds it is completed, so no subtree is visited again. Blocks of ``BLOCK`` leaves are
subtrees of their own that tasks build side by side. Their roots are appended to the
tree above them, whose witnesses then extend those of the leaves.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.llm.numbering import numbered
from sensorlake.llm.storage import stored

RUN = 8
HEIGHT = 3  # levels that one task builds
BLOCK = RUN ** HEIGHT

WITNESS = "array<struct<before: string, after: string>>"
STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, each with its length, so that no two rows read alike."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def folded_root(leaf: str | Column, witness: str | Column) -> Column:
    """The root that a leaf and its witness lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(
        F.concat(step.before, node, step.after), 256))


def with_witnesses(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add ``witness``, ``subroot`` (of the row's group) and ``root`` to a table of leaves.

    ``witness`` lists, from the leaf upwards, the digests joined before and after the
    node. Groups are ordered as text by their UTF-8 bytes; rows without one form the
    first group. Rows with the same key are ordered by their digests, so
    repeated rows are leaves of their own. Other columns stay. An empty table gives an
    empty table.
    """
    names = leaves.columns
    series = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    nodes = numbered(leaves.withColumn("_digest", F.col(leaf)).withColumn("_series", series),
                     ["_series"], [order, "_digest"], "_place")
    inner, subroots = climbed(sized(nodes))
    groups = subroots.select(F.lit("").alias("_series"), F.col("_series").alias("_group"), "_digest")
    outer, _ = climbed(sized(numbered(groups, ["_series"], ["_group"], "_place")))
    above = stored(outer.select("_group", F.col("_witness").alias("_rest"), F.col("_top").alias("root")),
                   "subroots")
    return inner.join(above, F.col("_series") == F.col("_group")).select(
        *names, F.concat("_witness", "_rest").alias("witness"), F.col("_top").alias("subroot"), "root")


def sized(nodes: DataFrame) -> DataFrame:
    """Add the number of nodes in the series."""
    nodes = stored(nodes, "leaves")
    sizes = stored(nodes.groupBy("_series").agg(F.count(F.lit(1)).alias("_size")), "sizes")
    return nodes.join(sizes, "_series")


def climbed(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes with ``_witness`` and ``_top``, the root of their series, and a table of the roots."""
    if nodes.where("_size > 1").isEmpty():
        single = nodes.withColumn("_witness", F.array().cast(WITNESS)).withColumn("_top", F.col("_digest"))
        return single, nodes.select("_series", "_digest")
    blocks = nodes.withColumn("_block", F.floor(F.col("_place") / BLOCK))
    roots = stored(blocks.select("_series", "_block", "_place", "_size", "_digest")
                   .groupBy("_series", "_block")
                   .applyInArrow(block_root, "_series string, _place long, _size long, _digest string"),
                   "block_roots")
    above, tops = climbed(roots)
    schema = T.StructType(blocks.schema.fields + T._parse_datatype_string(
        f"_witness {WITNESS}, _top string").fields)
    extended = (blocks.groupBy("_series", "_block")
                .cogroup(above.select("_series", "_place", "_witness", "_top")
                         .groupBy("_series", "_place")).applyInArrow(extend_witnesses, schema))
    return extended, tops


def append_leaves(leaves: list[str], height: int) -> tuple[list[list[tuple[str, str]]], str]:
    """The root over ``leaves``, ``height`` levels up, and each leaf's witness up to it."""
    witnesses: list[list[tuple[str, str]]] = [[] for _ in leaves]
    # Completed nodes of each level that wait for siblings: digest, first leaf, end of leaves.
    waiting: list[list[tuple[str, int, int]]] = [[] for _ in range(height + 1)]

    def complete(level: int) -> None:
        run, waiting[level] = waiting[level], []
        digests = [node[0] for node in run]
        for at, (_, first, end) in enumerate(run):
            step = "".join(digests[:at]), "".join(digests[at + 1:])
            for leaf in range(first, end):
                witnesses[leaf].append(step)
        parent = hashlib.sha256("".join(digests).encode()).hexdigest()
        waiting[level + 1].append((parent, run[0][1], run[-1][2]))

    for place, digest in enumerate(leaves):
        waiting[0].append((digest, place, place + 1))
        level = 0
        while level < height and len(waiting[level]) == RUN:
            complete(level)
            level += 1
    for level in range(height):
        if waiting[level]:
            complete(level)
    return witnesses, waiting[height][0][0]


def block_height(size: int) -> int:
    """Levels in a block of a series: all of them in a whole block, else up to the single root."""
    height = 0
    while height < HEIGHT and RUN ** height < size:
        height += 1
    return height


def built(block: pa.Table) -> tuple[pa.Table, list[list[tuple[str, str]]], str]:
    block = block.sort_by("_place")
    height = block_height(block.column("_size")[0].as_py())
    return block, *append_leaves(block.column("_digest").to_pylist(), height)


def block_root(block: pa.Table) -> pa.Table:
    """The block as one node of the tree above."""
    _, _, root = built(block)
    size = block.column("_size")[0].as_py()
    return pa.table({"_series": block.column("_series").slice(0, 1), "_place": block.column("_block").slice(0, 1),
                     "_size": pa.array([-(-size // BLOCK)], pa.int64()), "_digest": [root]})


def extend_witnesses(block: pa.Table, above: pa.Table) -> pa.Table:
    """Witnesses within the block, each followed by that of the block's root."""
    block, witnesses, _ = built(block)
    rest = [(step["before"], step["after"]) for step in above.column("_witness")[0].as_py()]
    steps = [step for own in witnesses for step in own + rest]
    each = len(steps) // len(witnesses)
    flat = pa.StructArray.from_arrays([pa.array([s[0] for s in steps], pa.string()),
                                       pa.array([s[1] for s in steps], pa.string())], fields=list(STEP))
    lists = pa.ListArray.from_arrays(pa.array(range(0, len(steps) + 1, each) if each else
                                              [0] * (len(witnesses) + 1), pa.int32()), flat)
    return (block.append_column("_witness", lists)
            .append_column("_top", pa.array([above.column("_top")[0].as_py()] * len(block), pa.string())))
