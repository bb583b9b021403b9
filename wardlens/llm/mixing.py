"""Mixing a corpus to target shares of its sources, languages and topics.

The tokens of each (source, language, topic) cell are raked by iterative
proportional fitting until the drawn tokens of all three match their targets at
once.  Each pass fits the sources on the executors, where no chance may exceed 1,
and then languages and topics by the sums over all sources.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.textbytes import Block, find_words, hash_words, text_blocks
from wardlens.sources.storage import cut_lineage

#: Passes of the fit at most, before sources are looked at and with them, and how far the drawn tokens may be from a target, as a share of it.
FIRST_PASSES, PASSES, CLOSE = 500, 20, 1e-3

#: Cells whose chances are broadcast; more are joined by a shuffle.
MOST_BROADCAST = 500_000

#: Topics, hashed word counts that tell them apart, and the whole number that stands for a share of 1 in them.
TOPICS, WORD_GROUPS, ONE = 8, 256, 65535


def _word_shares(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Each text's words in hashed groups, as a vector of length one, and their number."""
    words = find_words(block)
    group = (hash_words(block.data, words) % np.uint64(WORD_GROUPS)).astype(int)
    rows = np.repeat(np.arange(block.rows), words.counts)
    counts = np.sqrt(np.bincount(rows * WORD_GROUPS + group, minlength=block.rows * WORD_GROUPS).reshape(-1, WORD_GROUPS))
    return counts / np.maximum(np.sqrt((counts**2).sum(axis=1, keepdims=True)), 1), words.counts


def _word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's number of words and its shares of the word groups, 2 bytes each."""
    for batch in batches:
        words, tokens = [], [np.zeros(0, int)]
        for block in text_blocks(batch["text"]):
            shares, counts = _word_shares(block)
            words += [row.tobytes() for row in np.rint(shares * ONE).astype(np.uint16)]
            tokens.append(counts)
        columns = [*(batch[name] for name in ("doc_id", "source", "lang")), pa.array(np.concatenate(tokens), pa.int64()), pa.array(words, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source", "lang", "tokens", "words"])


def _shares(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["words"].to_pylist()), np.uint16).reshape(-1, WORD_GROUPS).astype(float)


def _sum_batches(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The summed shares of the texts nearest to each centre; in whole numbers, so that their order doesn't matter."""
    sums = np.zeros((len(centres), WORD_GROUPS), np.int64)
    for batch in batches:
        shares = _shares(batch)
        nearest = np.argmax(shares @ centres.T, axis=1)
        for topic in np.unique(nearest):
            sums[topic] += shares[nearest == topic].sum(axis=0).astype(np.int64)
    topic, group = np.nonzero(sums)
    yield pa.RecordBatch.from_arrays([pa.array(topic), pa.array(group), pa.array(sums[topic, group])], ["topic", "word_group", "total"])


def _strange_batches(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The text of each batch that is least like any centre."""
    for batch in batches:
        if len(batch):
            alike = np.round((_shares(batch) @ centres.T).max(axis=1) / ONE, 9)
            least = np.flatnonzero(alike == alike.min())
            first = min(least, key=lambda row: batch["words"][row].as_py())
            yield pa.RecordBatch.from_arrays([pa.array([alike[first]]), batch["words"].take(pa.array([first]))], ["alike", "words"])


def fit_topics(known: DataFrame, topics: int = TOPICS, passes: int = 15) -> np.ndarray:
    """Topic centres: k-means by cosine over the words of all texts, from spread-out beginnings.

    The texts stay on the executors; each pass returns one sum for each topic and word group.
    """
    texts = known.where("tokens > 0").select("words")
    count = texts.count()

    def sums(centres: np.ndarray) -> np.ndarray:
        found = texts.mapInArrow(lambda batches: _sum_batches(batches, centres), "topic long, word_group long, total long")
        found = found.groupBy("topic", "word_group").agg(F.sum("total").alias("total")).toArrow()
        total = np.zeros(centres.shape)
        total[found["topic"].to_numpy(), found["word_group"].to_numpy()] = found["total"].to_numpy()
        return total

    centres = sums(np.zeros((1, WORD_GROUPS))) / (max(count, 1) * ONE)
    while len(centres) < min(topics, count):
        strange = texts.mapInArrow(lambda batches: _strange_batches(batches, centres), "alike double, words binary")
        centres = np.vstack([centres, _shares(strange.orderBy("alike", "words").limit(1).toArrow()) / ONE])
    for _ in range(passes if count else 0):
        total, before = sums(centres), centres
        length = np.sqrt((total**2).sum(axis=1, keepdims=True))
        centres = np.where(length > 0, total / np.maximum(length, 1), before)
        if np.array_equal(centres, before):
            break
    return centres


def _topic_batches(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        topics = np.argmax(_shares(batch) @ centres.T, axis=1)
        columns = [*(batch[name] for name in ("doc_id", "source", "lang")), pa.array(topics, pa.int32()), batch["tokens"]]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source", "lang", "topic", "tokens"])


def rake(tokens: np.ndarray, members: list[np.ndarray], targets: list[np.ndarray], passes: int = 200) -> np.ndarray:
    """Factors for cells so that each margin's token shares meet its targets.

    ``members`` gives each cell's place in a margin, ``targets`` the share of
    each place.  Fits one margin after the other until nothing changes.
    """
    factors, total = np.ones(len(tokens)), tokens.sum()
    for _ in range(passes):
        before = factors.copy()
        for member, target in zip(members, targets):
            now = np.bincount(member, tokens * factors, len(target)) / total
            factors = factors * np.divide(target, now, out=np.ones_like(target), where=now > 0)[member]
        if np.allclose(factors, before, rtol=1e-9):
            break
    return factors


def draw_chances(tokens: np.ndarray, factors: np.ndarray, keep: float | np.ndarray, member: np.ndarray | None = None) -> np.ndarray:
    """Chances in proportion to the factors, none above 1, that keep a share of all tokens.

    With ``member``, the place of each cell in a margin, ``keep`` has a share for each place.
    """
    if not len(tokens):
        return np.zeros(0)
    member, keep = np.zeros(len(tokens), int) if member is None else member, np.atleast_1d(keep)
    wanted = keep * np.bincount(member, tokens, len(keep))
    low, high = np.zeros(len(keep)), np.zeros(len(keep))
    np.maximum.at(high, member, 1 / factors)
    for _ in range(60):
        middle = (low + high) / 2
        short = np.bincount(member, tokens * np.minimum(1, middle[member] * factors), len(keep)) < wanted
        low, high = np.where(short, middle, low), np.where(short, high, middle)
    return np.minimum(1, high[member] * factors)


def group_chances(tokens: np.ndarray, power: float, keep: float) -> np.ndarray:
    """The share of each group's tokens to draw, so that the drawn ones are in proportion to ``tokens ** power``.

    A group that has fewer tokens than that is drawn whole, and the others make up for it.
    """
    return draw_chances(tokens, tokens ** (power - 1), keep)


def fit_factors(draw: Callable[[np.ndarray], np.ndarray], factors: np.ndarray, members: list[np.ndarray], targets: list[np.ndarray], passes: int) -> np.ndarray:
    """Raise and lower the factors until the tokens that ``draw`` gives for them meet the targets of all margins.

    Bounded chances can make that impossible; so the factors with the smallest miss are returned.
    """
    least, best = np.inf, factors
    for _ in range(passes):
        drawn = draw(factors)
        miss = max(np.abs(np.bincount(member, drawn) / target - 1).max() for member, target in zip(members, targets))
        if miss < least:
            least, best = miss, factors
        if miss < CLOSE:
            break
        for member, target in zip(members, targets):
            factors = factors * rake(drawn, [member], [target / target.sum()])
        factors = np.clip(factors / np.median(factors), 1e-9, 1e9)
    return best


def _source_chances(batch: pa.RecordBatch, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The source row, cell, tokens and chance of each cell, where each source keeps its share."""
    cells = batch["cells"].flatten()
    member = np.repeat(np.arange(len(batch)), batch["cells"].value_lengths().to_numpy())
    cell, tokens = cells.field("cell").to_numpy(), cells.field("total").to_numpy().astype(float)
    return member, cell, tokens, draw_chances(tokens, factors[cell], batch["keep"].to_numpy(), member)


def _drawn_batches(batches: Iterator[pa.RecordBatch], factors: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The tokens that are drawn of each language and topic."""
    drawn = np.zeros(len(factors))
    for batch in batches:
        if len(batch):
            _, cell, tokens, chance = _source_chances(batch, factors)
            drawn += np.bincount(cell, tokens * chance, len(factors))
    found = np.flatnonzero(drawn)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(drawn[found])], ["cell", "drawn"])


def _chance_batches(batches: Iterator[pa.RecordBatch], factors: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            member, cell, _, chance = _source_chances(batch, factors)
            yield pa.RecordBatch.from_arrays([batch["source_key"].take(pa.array(member)), pa.array(cell), pa.array(chance)], ["source_key", "cell", "chance"])


def _cell_chances(known: DataFrame, power: float, keep: float) -> DataFrame:
    """``source_key``, ``lang_key``, ``topic`` and ``chance`` of all cells that have tokens."""
    spark = known.sparkSession
    cells = cut_lineage(known.where("tokens > 0").groupBy("source_key", "lang_key", "topic").agg(F.sum("tokens").alias("total")))
    table = cells.groupBy("lang_key", "topic").agg(F.sum("total").alias("total")).toPandas().sort_values(["lang_key", "topic"])
    if not len(table):
        return cells.select("source_key", "lang_key", "topic", F.lit(0.0).alias("chance"))
    table["cell"] = np.arange(len(table))
    numbers = F.broadcast(spark.createDataFrame(table[["lang_key", "topic", "cell"]], "lang_key string, topic int, cell long"))

    # Sources of equal size have equal targets, and there are few different sizes.
    sources = cells.groupBy("source_key").agg(F.sum("total").alias("size"))
    sizes = sources.groupBy("size").agg(F.count("*").alias("sources")).toPandas().sort_values("size")
    size = sizes["size"].to_numpy(float)
    scale = float((draw_chances(size * sizes["sources"].to_numpy(), size ** (power - 1), keep) / size ** (power - 1)).max())
    rows = cells.join(numbers, ["lang_key", "topic"]).groupBy("source_key").agg(F.sum("total").alias("size"), F.collect_list(F.struct("cell", "total")).alias("cells"))
    rows = cut_lineage(rows.select("source_key", "cells", F.least(F.lit(1.0), scale * F.pow("size", F.lit(power - 1.0))).alias("keep")))

    tokens = table["total"].to_numpy(float)
    members = [np.unique(table[key], return_inverse=True)[1] for key in ("lang_key", "topic")]
    totals = [np.bincount(member, tokens) for member in members]
    targets = [total * group_chances(total, power, keep) for total in totals]

    def drawn_of_sources(factors: np.ndarray) -> np.ndarray:
        found = rows.mapInArrow(lambda batches: _drawn_batches(batches, factors), "cell long, drawn double").toArrow()
        return np.bincount(found["cell"].to_numpy(), found["drawn"].to_numpy(), len(table))

    factors = fit_factors(lambda factors: tokens * draw_chances(tokens, factors, keep), np.ones(len(table)), members, targets, FIRST_PASSES)
    factors = fit_factors(drawn_of_sources, factors, members, targets, PASSES)
    chances = rows.mapInArrow(lambda batches: _chance_batches(batches, factors), "source_key string, cell long, chance double")
    chances = chances.join(numbers, "cell").drop("cell")
    return F.broadcast(chances) if cells.count() <= MOST_BROADCAST else chances


def mix_chances(docs: DataFrame, power: float = 0.8, keep: float = 0.8) -> DataFrame:
    """Give each document its topic, tokens and chance of being drawn, and draw.

    Target shares of sources, languages and topics are their present shares of
    tokens to the given power; about ``keep`` of all tokens are drawn.  Nothing
    is drawn twice, so a group with fewer tokens than its target is drawn whole
    and the others share the rest.  Where the targets of languages and topics
    can't all be met at once, each is missed by a little.  Returns
    one row per input row: ``doc_id``, ``source``, ``lang``, ``topic``,
    ``tokens``, ``chance`` and ``drawn``.

    Missing sources and languages are groups of their own.  A document without
    words has a chance of 0 and is not drawn.  The draw depends on ``doc_id``
    and text size only, so repeated rows are drawn together and a rerun draws
    the same.  Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *(F.col(name).cast("string").alias(name) for name in ("source", "lang", "text")))
    words = cut_lineage(rows.mapInArrow(_word_batches, "doc_id long, source string, lang string, tokens long, words binary"))
    centres = fit_topics(words)
    known = words.mapInArrow(lambda batches: _topic_batches(batches, centres), "doc_id long, source string, lang string, topic int, tokens long")
    key = lambda name: F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias(f"{name}_key")
    known = known.select("*", key("source"), key("lang"))
    chances = _cell_chances(known, power, keep)
    luck = F.shiftrightunsigned(F.xxhash64("doc_id", "tokens", F.lit(41)), 11) / float(1 << 53)
    chance = F.when(F.col("tokens") > 0, F.coalesce("chance", F.lit(0.0))).otherwise(0.0)
    return (
        known.join(chances, ["source_key", "lang_key", "topic"], "left")
        .select("doc_id", "source", "lang", "topic", "tokens", chance.alias("chance"))
        .withColumn("drawn", luck < F.col("chance"))
    )


def draw_mixture(docs: DataFrame, power: float = 0.8, keep: float = 0.8) -> DataFrame:
    """The documents that :func:`mix_chances` draws, with all their columns; rows without a ``doc_id`` can't be drawn."""
    drawn = mix_chances(docs, power, keep).where("drawn and doc_id is not null").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi").select(docs.columns)
