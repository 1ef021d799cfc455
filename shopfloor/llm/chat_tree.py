"""Chat formatting as prefix trees.

Conversations that begin with the same turns share them: each distinct prefix is
one node whose text is emitted once. A tree's nodes are laid out depth-first as
one sequence. A node's positions go on where its parent's end, as if its
conversation stood alone, and it may attend only to itself and to the intervals
that its ancestors take in the sequence.

A turn reads ``<turn>role``, a line end, its text, ``</turn>`` and a line end. A
backslash stands before backslashes and tags in roles and texts, so any text can
be read back. All lengths and positions count characters.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.lineage import checkpointed
from shopfloor.functions.scans import running_sum

OPEN, CLOSE = "<turn>", "</turn>\n"
#: What gets a backslash: in texts, and in roles, which end at a line end.
TEXT_MARKS, ROLE_MARKS = r"(\\|<(?=/?turn>))", r"(\\|\n|<(?=/?turn>))"
TURN = re.compile(r"<turn>((?:[^\\\n]|\\.)*)\n((?:[^\\<]|\\.|<(?!/turn>))*)</turn>\n", re.S)
#: The role whose texts are learned.
LEARNED = "assistant"


def _escaped(text: Column, marks: str) -> Column:
    return F.regexp_replace(text, marks, r"\\$1")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of formatted turns."""
    return [(unescaped(role), unescaped(text)) for role, text in TURN.findall(formatted)]


def formatted_turns(turns: DataFrame) -> DataFrame:
    """One row for each row of ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``): its ``depth`` from 1, the formatted ``piece``, its ``length``, where in
    it the learned text starts and ends, and ``node`` and ``parent``.

    Turns stand by number, null first, then by role and text; null roles and
    texts count as empty. A node is named by two hashes of all turns up to it.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    prefix = [F.expr(f"bit_xor(xxhash64({seed}, depth, role, text))").over(upto) for seed in (1, 2)]
    head = F.concat(F.lit(OPEN), _escaped(F.col("role"), ROLE_MARKS), F.lit("\n"))
    body = _escaped(F.col("text"), TEXT_MARKS)
    learned = F.col("role") == LEARNED
    return (clean.withColumn("depth", F.row_number().over(order))
            .withColumn("node", F.struct(*(p.alias(f"h{i}") for i, p in enumerate(prefix))))
            .withColumn("parent", F.lag("node").over(order))
            .withColumn("_head", head).withColumn("_body", body)
            .select("conv_id", "depth", "node", "parent",
                    F.concat("_head", "_body", F.lit(CLOSE)).alias("piece"),
                    F.length(F.concat("_head", "_body", F.lit(CLOSE))).alias("length"),
                    F.when(learned, F.length("_head")).alias("learn_from"),
                    F.when(learned, F.length("_head") + F.length("_body")).alias("learn_to")))


def format_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Format all conversations.

    Returns the nodes and the paths. Nodes have ``tree`` (its first node),
    ``node``, ``parent``, ``depth``, ``piece``, ``start`` (in the tree's
    sequence), ``position`` (id of the first character), ``attends`` (the
    intervals of its ancestors, in order, touching ones joined), ``learn_from``
    and ``learn_to`` (within the piece, null where nothing is learned). Paths
    have ``conv_id``, ``depth`` and ``node`` for every turn. Conversations that
    are equal throughout share all nodes. No turns give no rows.
    """
    rows = checkpointed(formatted_turns(turns))
    only = lambda *names: rows.groupBy("node").agg(*(F.first(c).alias(c) for c in names))
    nodes = only("parent", "depth", "length")  # texts join when the layout is done

    # one branch for each distinct conversation, in the order of its path: that is depth-first
    path = F.transform(F.array_sort(F.collect_list(F.struct("depth", "node"))), lambda x: x["node"])
    branches = rows.groupBy("conv_id").agg(path.alias("path")).groupBy("path").agg(F.min("conv_id").alias("_conv"))
    steps = branches.select("path", F.posexplode("path").alias("_i", "node"))
    # a node is laid out with the first branch that has it
    owned = steps.groupBy("node").agg(F.min("path").alias("path")).join(nodes, "node")
    size = owned.groupBy("path").agg(F.sum("length").alias("_size"))
    # neighbouring ranges of paths are the buckets of the sum over a tree, however large it is
    ranged = checkpointed(size.withColumn("tree", F.element_at("path", 1)).repartitionByRange("path")
                          .withColumn("_range", F.spark_partition_id()))
    ends = running_sum(ranged, "tree", "_range", "path", "_size", "_end")
    within = Window.partitionBy("path").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    starts = checkpointed(owned.join(ends, "path").withColumn(
        "start", F.col("_end") - F.col("_size") + F.coalesce(F.sum("length").over(within), F.lit(0)))
        .drop("_end", "_size", "_range"))

    # what a branch's own nodes attend to: the nodes before them on its path
    spans = (steps.join(starts.select("node", "start", "length"), "node").groupBy("path")
             .agg(F.array_sort(F.collect_list(F.struct(
                 "_i", "start", (F.col("start") + F.col("length")).alias("end")))).alias("_spans")))
    before = F.expr("""aggregate(slice(_spans, 1, depth - 1), cast(array() as array<struct<start: bigint, end: bigint>>),
        (done, x) -> if(size(done) > 0 and element_at(done, -1).end = x.start,
            concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).start as start, x.end as end))),
            concat(done, array(struct(x.start as start, x.end as end)))))""")
    position = F.expr("aggregate(slice(_spans, 1, depth - 1), 0L, (n, x) -> n + x.end - x.start)")
    tree = starts.join(spans, "path").select(
        "tree", "node", "parent", "depth", "start", position.alias("position"), before.alias("attends"))
    return tree.join(only("piece", "learn_from", "learn_to"), "node"), rows.select("conv_id", "depth", "node")


def read_back(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """The formatted text of each conversation from the trees, as an array
    ``pieces`` of (depth, piece, learn_from, learn_to) in order."""
    piece = F.struct("p.depth", "piece", "learn_from", "learn_to")
    return (paths.alias("p").join(nodes.drop("depth").alias("n"), "node").groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(piece)).alias("pieces")))
