"""The prefix trie of conversations: what they share from their first turn on.

Conversations that begin alike can share one computation of their common turns.
The turns of a conversation lie in columns, a block of columns for each row, and
one SQL ``ROLLUP`` over the columns aggregates all prefixes at once; its
``grouping_id`` tells how long each is.  Longer conversations go on in further
rows, which carry the node where the row before ended.

Among the members of a node, the smallest conversation stands for it.  It then
stands for all later nodes on its own path too, so a conversation needs only
one number, how far it repeats smaller ones, for sums over whole subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardlens.sources.storage import cut_lineage

#: Turns in a row.
COLUMNS = 6

_TURNS = [f"turn{i}" for i in range(1, COLUMNS + 1)]


def turn_keys(turns: DataFrame, order: str = "turn") -> DataFrame:
    """Number the turns of each conversation from 1 and replace their content by a key.

    ``key`` has two hashes of role and text and the number of characters in the
    text.  Null roles and texts count as empty; turns without a number come
    first, and ties are ordered by content.  Rows without a ``conv_id`` are left out.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    content = [F.length(role), role, text]
    key = F.struct(F.xxhash64(*content).alias("a"), F.xxhash64(F.lit(1), *content).alias("b"), F.length(text).cast("long").alias("chars"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.col(order).alias("given"), key.alias("key"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("given"), "key"))
    return rows.select("conv_id", place.alias("place"), "key")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations as a node.

    ``turns`` has ``conv_id``, ``place`` (from 1 without gaps) and ``key`` as
    ``turn_keys`` gives them.  ``conversations`` lists each ``conv_id``, also
    those without turns; by default those that have some.  Members of a node
    are the conversations that begin with its turns.  Returns ``conv_id`` (the
    smallest member), ``depth`` (turns), ``parent_conv_id``, ``n_convs``
    (members), ``n_children``, ``n_leaves`` (nodes without children in the
    subtree, itself included), ``saved_tokens`` (over the subtree, the
    characters of each node's last text for all members but one) and
    ``ends_sha256`` of the comma-joined ids of the members that end here.

    Without conversations there are no nodes, not even the root.
    """
    rows = cut_lineage(_rows(turns, turns if conversations is None else conversations))
    nodes = cut_lineage(_rolled_up(rows, "min(conv_id) AS conv_id, count(*) AS n_convs"))
    children = nodes.where("depth > 0").groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    nodes = cut_lineage(nodes.join(children, "node", "left").fillna(0, ["n_children"]))
    # Where a conversation first stands for a node, it stops repeating smaller ones; it stands for one childless node at most.
    repeats = nodes.groupBy("conv_id").agg(F.min_by("before", "depth").alias("repeated"), F.max((F.col("n_children") == 0).cast("int")).alias("leaf"))
    ends = rows.groupBy("conv_id").agg(F.max_by(F.struct("end", "end_chars"), "row").alias("last")).select("conv_id", "last.*")
    measured = ends.join(repeats, "conv_id", "left").select(
        "conv_id", F.coalesce("repeated", "end_chars").alias("repeated"), F.coalesce("leaf", F.lit(0)).alias("leaf")
    )
    sums = _rolled_up(rows.join(measured, "conv_id"), "sum(repeated) - min_by(repeated, conv_id) AS repeated, sum(leaf) AS n_leaves")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    result = nodes.join(sums.select("node", "repeated", "n_leaves"), "node").join(parents, "parent", "left").join(_end_digests(ends), "node", "left")
    return result.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("repeated") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def _rows(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation as rows of ``COLUMNS`` turns, with the nodes where the row before and the row itself end.

    A node's name combines the hashes of its turns with their places, so it can be carried on from row to row.
    """
    hashes = F.struct(
        F.xxhash64("place", "key").alias("a"), F.xxhash64(F.lit(1), "place", "key").alias("b"), F.col("key.chars").alias("chars")
    )
    placed = turns.select("conv_id", F.expr(f"(place - 1) div {COLUMNS}").alias("row"), F.expr(f"(place - 1) % {COLUMNS}").alias("column"), hashes.alias("turn"))
    columns = [F.max(F.when(F.col("column") == i, F.col("turn"))).alias(name) for i, name in enumerate(_TURNS)]
    totals = [F.bit_xor("turn.a").alias("own_a"), F.bit_xor("turn.b").alias("own_b"), F.sum("turn.chars").alias("own_chars"), F.count("*").alias("own")]
    rows = placed.groupBy("conv_id", "row").agg(*columns, *totals)
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct().join(rows, "conv_id", "left")
    rows = rows.fillna(0, ["row", "own_a", "own_b", "own_chars", "own"])
    until = Window.partitionBy("conv_id").orderBy("row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    a, b, chars = F.bit_xor("own_a").over(until), F.bit_xor("own_b").over(until), F.sum("own_chars").over(until)
    ended = rows.select("*", a.alias("end_a"), b.alias("end_b"), chars.alias("end_chars"))
    start = F.struct(
        F.col("end_a").bitwiseXOR(F.col("own_a")).alias("a"),
        F.col("end_b").bitwiseXOR(F.col("own_b")).alias("b"),
        (F.col("end_chars") - F.col("own_chars")).alias("chars"),
    )
    end = F.struct((F.col("row") * COLUMNS + F.col("own")).alias("depth"), F.col("end_a").alias("a"), F.col("end_b").alias("b"))
    return ended.select("conv_id", "row", start.alias("start"), *_TURNS, end.alias("end"), "end_chars")


def _rolled_up(rows: DataFrame, measures: str) -> DataFrame:
    """Measures for every node: ``node``, its ``parent``, ``depth``, and the characters ``before`` its last turn."""
    turns = ", ".join(_TURNS)
    levels = rows.sparkSession.sql(
        f"""SELECT row, start, array({turns}) AS turns, {COLUMNS} - bit_count(grouping_id()) AS filled, {measures}
            FROM {{rows}} GROUP BY row, start, ROLLUP ({turns})""",
        rows=rows,
    )
    # A row's start is the end of the row before, so only the root counts among the nodes without a turn of their own.
    levels = levels.where("(filled = 0 AND row = 0) OR (filled > 0 AND get(turns, filled - 1) IS NOT NULL)")
    taken = lambda count: F.slice("turns", F.lit(1), F.greatest(count, F.lit(0)))
    xor = lambda part, count: F.aggregate(taken(count), F.col(f"start.{part}"), lambda total, turn: total.bitwiseXOR(turn[part]))
    depth = (F.col("row") * COLUMNS + F.col("filled")).cast("long")
    name = lambda back: F.struct(
        (depth - back).alias("depth"), xor("a", F.col("filled") - back).alias("a"), xor("b", F.col("filled") - back).alias("b")
    )
    before = F.aggregate(taken(F.col("filled") - 1), F.col("start.chars"), lambda total, turn: total + turn["chars"])
    return levels.withColumns({"node": name(0), "parent": F.when(depth > 0, name(1)), "depth": depth, "before": before}).drop("row", "start", "turns", "filled")


def _end_digests(ends: DataFrame) -> DataFrame:
    """For each node where conversations end, the digest of their ids in order; ids stream through it."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running, rows = None, None, []
        for batch in batches:
            for node, conv_id in zip(batch["end"].to_pylist(), batch["conv_id"].to_pylist()):
                if node == current:
                    running.update(f",{conv_id}".encode())
                    continue
                if current is not None:
                    rows.append({"node": current, "ends_sha256": running.hexdigest()})
                current, running = node, hashlib.sha256(str(conv_id).encode())
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows = []
        if current is not None:
            yield pa.RecordBatch.from_pylist([{"node": current, "ends_sha256": running.hexdigest()}], schema)

    schema = pa.schema([("node", pa.struct([("depth", pa.int64()), ("a", pa.int64()), ("b", pa.int64())])), ("ends_sha256", pa.string())])
    ordered = ends.select("end", "conv_id").repartition("end").sortWithinPartitions("end", "conv_id")
    return ordered.mapInArrow(digest, "node struct<depth: long, a: long, b: long>, ends_sha256 string")
