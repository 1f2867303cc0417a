"""The trie of conversations that begin with the same turns, and what sharing them saves.

Every distinct sequence of first turns is a node. Long conversations are not walked turn by
turn. They are cut at half depth, again and again, until pieces of ``HEIGHT`` turns are
left, and all pieces are worked on side by side. A cut prefix gets a name, which takes its
place for the lower piece, so a node's name costs as many steps as there are cuts above it.
Totals come back the same way: those of a lower piece are grafted onto the piece above it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.numbering import numbered
from sensorlake.llm.storage import stored

HEIGHT = 16
ROOT = ""


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
               order_col: str = "turn", role_col: str = "role",
               text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """``(nodes, ends)``: the trie, and for every conversation the node of all its turns.

    A node has ``node`` (its name), ``conv_id`` (the smallest conversation that begins with
    it), ``depth``, ``parent_conv_id`` (that of the node above; null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in its subtree) and ``saved_chars``: summed
    over its subtree, the characters of each node's last text, for every conversation but
    the first. ``ends`` has ``conv_id`` and ``node``.

    Turns are ordered by ``order_col``, nulls first; those of one place by a hash of role and
    text, so repeated rows are turns of their own. Null roles and texts count as empty.
    ``conversations`` lists all ids, also of conversations without turns, which end at
    the root; by default those that have turns. No conversations give no nodes. Other
    columns are ignored.
    """
    conv, text = F.col(id_col).alias("conv"), F.coalesce(F.col(text_col), F.lit(""))
    role = F.coalesce(F.col(role_col), F.lit(""))
    said = turns.select(conv, F.col(order_col).alias("turn"), F.char_length(text).alias("chars"),
                        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("name"))
    said = numbered(said, ["conv"], ["turn", "name"], "at")
    everyone = (turns if conversations is None else conversations).select(conv).distinct()

    rows = stored(named(said).unionByName(everyone.select(
        "conv", F.lit(0).cast("long").alias("depth"), F.lit(0).alias("chars"), F.lit(ROOT).alias("node"))),
        "turns")
    nodes = stored(with_parents(rows), "nodes")
    ends = rows.groupBy("conv").agg(F.max(F.struct("depth", "node")).alias("last")).select(
        F.col("conv").alias("conv_id"), "last.node")

    children = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children")).where("node is not null")
    nodes = stored(nodes.join(children, "node", "left")
                   .withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long")), "nodes")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"))
    whole = (nodes.join(subtree_totals(rows, nodes), "node").join(above, "parent", "left")
             .select("node", F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
                     "n_children", "n_leaves", "saved_chars"))
    return whole, ends


def named(turns: DataFrame) -> DataFrame:
    """Each turn's ``depth`` and ``node``, the name of all turns up to it."""
    within = Window.partitionBy("conv", "piece").orderBy("at")
    turns = stored(turns.withColumn("piece", F.floor(F.col("at") / HEIGHT)).withColumn(
        "node", F.md5(F.array_join(F.collect_list("name").over(within), ""))), "turns")
    pieces = turns.groupBy("conv", "piece").agg(F.max_by("node", "at").alias("value"))
    cuts = carried_down(pieces, lambda upper, lower: F.md5(F.concat(upper, lower)))
    return (turns.join(cuts, ["conv", "piece"], "left")
            .select("conv", (F.col("at") + 1).alias("depth"), "chars",
                    F.coalesce(F.md5(F.concat("above", "node")), "node").alias("node")))


def carried_down(pieces: DataFrame, join: Callable[[Column, Column], Column]) -> DataFrame:
    """``(conv, piece, value)`` to ``(conv, piece, above)``: the joined values of all pieces above.

    Two neighbours are the halves of a piece of twice the height. What lies above that
    piece lies above both halves, and above the lower one also the upper one. Pieces with
    nothing above are left out.
    """
    pieces = stored(pieces, "pieces")
    if pieces.where("piece > 0").isEmpty():
        return pieces.select("conv", "piece", F.col("value").alias("above")).where("false")

    def joined(x: str, y: str) -> Column:
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        return F.when(both, join(F.col(x), F.col(y))).otherwise(F.coalesce(x, y))

    halves = stored(pieces.groupBy("conv", F.floor(F.col("piece") / 2).alias("pair")).agg(
        F.max(F.when(F.col("piece") % 2 == 0, F.col("value"))).alias("upper"),
        F.max(F.when(F.col("piece") % 2 == 1, F.col("value"))).alias("lower")), "halves")
    taller = halves.select("conv", F.col("pair").alias("piece"), joined("upper", "lower").alias("value"))
    above = carried_down(taller, join).withColumnRenamed("piece", "pair")
    cuts = halves.join(above, ["conv", "pair"], "left").select("conv", F.inline(F.array(
        F.struct((F.col("pair") * 2).alias("piece"), F.col("above").alias("above")),
        F.struct((F.col("pair") * 2 + 1).alias("piece"), joined("above", "upper").alias("above")))))
    return cuts.where("above is not null")


def with_parents(rows: DataFrame) -> DataFrame:
    """One row per node, with the name of the node above."""
    upper = rows.select("conv", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    return rows.join(upper, ["conv", "depth"], "left").groupBy("node").agg(
        F.min("conv").alias("conv"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        F.max("chars").alias("chars"), F.count(F.lit(1)).alias("n_convs"))


def subtree_totals(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``n_leaves`` and ``saved_chars`` of each node's subtree.

    A node's own share is put on the turn of the smallest conversation that has it, which also
    has all nodes above. So each turn adds up the shares from there to the end of its
    conversation, and a node the sums of its turns.
    """
    share = nodes.select("conv", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
                         ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    # Pieces are numbered from the deepest turn upwards, as totals go up.
    up = F.floor((deepest - F.col("depth")) / HEIGHT)
    onward = Window.partitionBy("conv", "piece").orderBy(F.desc("depth"))
    sums = stored(rows.select("conv", "depth", "node").join(share, ["conv", "depth"], "left")
                  .withColumn("piece", up).select(
                      "conv", "depth", "node", "piece", *[
                          F.sum(F.coalesce(c, F.lit(0))).over(onward).alias(c) for c in ("leaves", "saved")]),
                  "sums")
    pieces = sums.groupBy("conv", "piece").agg(F.max(F.struct("leaves", "saved")).alias("value"))
    grafts = carried_down(pieces, lambda x, y: F.struct((x.leaves + y.leaves).alias("leaves"),
                                                        (x.saved + y.saved).alias("saved")))
    return sums.join(grafts, ["conv", "piece"], "left").groupBy("node").agg(*[
        F.sum(F.col(c) + F.coalesce(F.col("above")[c], F.lit(0))).alias(name)
        for c, name in (("leaves", "n_leaves"), ("saved", "saved_chars"))])
