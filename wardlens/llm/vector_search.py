"""Nearest neighbours through learned partitions.

On a bounded sample, each vector's nearest neighbours make up a graph that is
split into balanced parts with few links between them.  A small classifier
learns which part a vector's neighbours lie in.  It places every vector of the
table in one part and sends a query to its most probable parts, where the exact
cosine decides.  How many parts that takes depends on how clustered the vectors
are, so it is measured: some queries are compared with the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Vectors that the parts are learned on, neighbours that count there, and vectors in a part of the sample at least.
FIT_VECTORS = 4096
LINKS = 10
PART_VECTORS = 64

#: Parts, and how many of them a query visits at least.
PARTS = 32
VISITS = 10

#: Queries that are compared with the whole table, and the share of their nearest vectors that the visited parts must hold.
PROBES = 512
RECALL = 0.95

#: Queries that are compared together.
QUERY_BLOCK = 1024


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one, safe for very large and very small components."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def balanced_parts(links: np.ndarray, vectors: np.ndarray, parts: int, passes: int = 12) -> np.ndarray:
    """Split a neighbour graph into equally large parts that keep most links inside.

    Starts from vectors around spread-out centres; then each pass lets vectors
    move to the part of most of their neighbours, the surest first, while there
    is room.
    """
    count, rng = len(links), np.random.default_rng(7)
    room = -(-count * 21 // (20 * parts))
    centres = vectors[[int(rng.integers(count))]]
    while len(centres) < parts:
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    wish = vectors @ centres.T
    part = np.zeros(count, int)
    for _ in range(passes):
        order = np.argsort(-(wish.max(axis=1) - wish.mean(axis=1)), kind="stable")
        free = np.full(parts, room)
        for row in order:
            choice = int(np.argmax(np.where(free > 0, wish[row], -np.inf)))
            part[row] = choice
            free[choice] -= 1
        votes = np.zeros((count, parts))
        for column in links.T:
            np.add.at(votes, (np.arange(count), part[column]), 1.0)
            np.add.at(votes, (column, part), 0.5)
        votes[np.arange(count), part] += 0.5
        wish = votes
    return part


def fit_router(vectors: np.ndarray, parts: int = PARTS, passes: int = 250) -> np.ndarray:
    """The weights of a softmax classifier from a unit vector (and a constant) to its part."""
    vectors = unit(vectors)
    parts = max(1, min(parts, len(vectors) // PART_VECTORS))
    inputs = np.column_stack([vectors, np.full(len(vectors), 0.1)])
    weights = np.zeros((inputs.shape[1], parts))
    if parts == 1:
        return weights
    near = vectors @ vectors.T
    np.fill_diagonal(near, -2)
    links = np.argpartition(-near, LINKS, axis=1)[:, :LINKS]
    part = balanced_parts(links, vectors, parts)
    # What to learn: the parts of a vector's neighbours, and its own.
    goal = np.zeros((len(vectors), parts))
    for column in [*links.T, np.arange(len(vectors))]:
        np.add.at(goal, (np.arange(len(vectors)), part[column]), 1 / (LINKS + 1))
    squares = np.full_like(weights, 1e-8)
    for _ in range(passes):
        slope = inputs.T @ (goal - _chances(inputs @ weights)) / len(inputs) - 1e-5 * weights
        squares += slope**2
        weights += slope / np.sqrt(squares)
    return weights


def _chances(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _part_scores(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.column_stack([unit(vectors), np.full(len(vectors), 0.1)]) @ weights


def _place_batches(batches: Iterator[pa.RecordBatch], weights: np.ndarray, visits: int) -> Iterator[pa.RecordBatch]:
    """The most probable parts of each vector."""
    for batch in batches:
        if len(batch):
            best = np.argsort(-_part_scores(_matrix(batch["vector"], len(weights) - 1), weights), axis=1, kind="stable")[:, :visits]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array(best.tolist(), pa.list_(pa.int32()))], ["vec_id", "vector", "parts"])


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The vectors of a batch as one row for each part."""
    for batch in batches:
        part = batch["parts"].flatten().to_numpy()
        ids, vectors = batch["vec_id"].to_numpy(), np.array(batch["vector"].flatten()).reshape(len(batch), -1) if len(batch) else None
        found = [(number, ids[part == number].tobytes(), vectors[part == number].tobytes()) for number in np.unique(part)]
        columns = zip(*found) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()))], ["part", "ids", "vectors"])


def cosines(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosines summed component by component, so equal vectors get equal values wherever they lie."""
    total = np.zeros((len(queries), len(vectors)))
    sizes = [np.zeros(len(queries)), np.zeros(len(vectors))]
    for place in range(queries.shape[1]):
        total += queries[:, place, None] * vectors[None, :, place]
        sizes[0] += queries[:, place] ** 2
        sizes[1] += vectors[:, place] ** 2
    return total / (np.sqrt(sizes[0])[:, None] * np.sqrt(sizes[1])[None, :])


def _compare_batches(batches: Iterator[pa.RecordBatch], width: int, nearest: int) -> Iterator[pa.RecordBatch]:
    """The nearest vectors of a block for each query of another."""
    for batch in batches:
        for row in range(len(batch)):
            queries = batch["queries"][row].values
            asked, sought = queries.field("vec_id").to_numpy(), _matrix(queries.field("vector"), width)
            ids = np.frombuffer(batch["ids"][row].as_buffer(), np.int64)
            score = cosines(sought, np.frombuffer(batch["vectors"][row].as_buffer()).reshape(-1, width))
            score[asked[:, None] == ids[None, :]] = -np.inf
            order = np.lexsort((np.broadcast_to(ids, score.shape), -score), axis=1)[:, :nearest]
            best = np.take_along_axis(score, order, axis=1).ravel()
            found = best > -np.inf
            columns = [np.repeat(asked, order.shape[1])[found], ids[order].ravel()[found], best[found]]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["query_id", "vec_id", "score"])


def _probe_batches(batches: Iterator[pa.RecordBatch], ids: np.ndarray, probes: np.ndarray, weights: np.ndarray, nearest: int) -> Iterator[pa.RecordBatch]:
    """The nearest of all vectors for each probe, and the place of their part in the probe's order of parts."""
    places = np.argsort(np.argsort(-_part_scores(probes, weights), axis=1, kind="stable"), axis=1)
    rows = np.arange(len(ids))[:, None]
    best = [np.full((len(ids), 0), kind) for kind in (0.0, 0, 0)]
    for batch in batches:
        if len(batch):
            vectors, found = _matrix(batch["vector"], len(weights) - 1), batch["vec_id"].to_numpy()
            score = unit(probes) @ unit(vectors).T
            score[ids[:, None] == found[None, :]] = -np.inf
            near = np.argsort(-score, axis=1, kind="stable")[:, :nearest]
            part = np.argmax(_part_scores(vectors, weights), axis=1)
            best = [np.hstack(pair) for pair in zip(best, (score[rows, near], found[near], places[rows, part[near]]))]
            order = np.argsort(-best[0], axis=1, kind="stable")[:, :nearest]
            best = [column[rows, order] for column in best]
    real = best[0] > -np.inf
    columns = [np.broadcast_to(ids[:, None], real.shape)[real], *(column[real] for column in best)]
    yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["query_id", "score", "vec_id", "place"])


def needed_visits(usable: DataFrame, probes: pa.Table, weights: np.ndarray, nearest: int, recall: float) -> int:
    """How many parts a query must visit so that they hold the given share of the probes' true neighbours."""
    if not len(probes):
        return 1
    ids, vectors = probes["vec_id"].to_numpy(), _matrix(probes["vector"].combine_chunks(), len(weights) - 1)
    schema = "query_id long, score double, vec_id long, place long"
    found = usable.mapInArrow(lambda batches: _probe_batches(batches, ids, vectors, weights, nearest), schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    places = found.withColumn("rank", rank).where(F.col("rank") <= nearest).groupBy("place").count().collect()
    held = np.zeros(weights.shape[1])
    for row in places:
        held[row["place"]] = row["count"]
    return int(np.searchsorted(np.cumsum(held), recall * held.sum())) + 1


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of rows whose components are finite and not all zero."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return rows.where("vec_id is not null and size(vector) > 0").where(F.forall("vector", finite)).where(F.exists("vector", lambda x: x != 0))


def _sampled(rows: DataFrame, share: float, seed: int) -> pa.Table:
    """About the given share of the vectors, the same in each run."""
    chosen = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1 << 20)) < int(min(1.0, share) * (1 << 20)) + 1
    return rows.where(chosen).select("vec_id", "vector").toArrow().sort_by("vec_id")


def nearest_neighbours(vectors: DataFrame, is_query: Column, nearest: int = 5, parts: int = PARTS, visits: int = VISITS, recall: float = RECALL) -> DataFrame:
    """The ``nearest`` vectors by cosine that the index finds for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    ties go to the smaller ``vec_id``.  A query visits ``visits`` parts, or more
    where a sample of the queries needs them to find the share ``recall`` of its
    true neighbours.  A query's own id is no candidate.  Rows
    with a null, zero, non-finite or missing component take no part, nor do
    vectors of another length than most.  Other columns are ignored.
    """
    usable = usable_vectors(vectors)
    widths = usable.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("rows"), F.count(F.when(is_query, 1)).alias("queries"))
    common = widths.orderBy(F.desc("rows"), "width").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = common["width"]
    usable = usable.where(F.size("vector") == width)
    sample = _sampled(usable, FIT_VECTORS / common["rows"], 3)["vector"].combine_chunks()
    weights = fit_router(_matrix(sample, width), parts) if len(sample) else np.zeros((width + 1, 1))
    probes = _sampled(usable.where(is_query), PROBES / max(1, common["queries"]), 5)
    visits = max(visits, needed_visits(usable, probes, weights, nearest, recall))
    place = lambda rows, visits: rows.mapInArrow(lambda batches: _place_batches(batches, weights, visits), "vec_id long, vector array<double>, parts array<int>")
    blocks = place(usable, 1).mapInArrow(_pack_batches, "part int, ids binary, vectors binary")
    groups = -(-max(1, common["queries"]) // QUERY_BLOCK)
    queries = (
        place(usable.where(is_query), visits)
        .select(F.explode("parts").alias("part"), F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("block"), F.struct("vec_id", "vector").alias("query"))
        .groupBy("part", "block")
        .agg(F.collect_list("query").alias("queries"))
    )
    compared = blocks.join(queries, "part").select("queries", "ids", "vectors")
    found = compared.mapInArrow(lambda batches: _compare_batches(batches, width, nearest), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
