"""Near duplicates by min-max hashing of word shingles.

Each permutation of the shingle hashes gives two signature values, its minimum
and its maximum, so half as many permutations are needed.  Documents that agree
in a band of values share a bucket.  Candidates come from buckets, links only
from comparing whole shingle sets.

Texts with equal sets are one class from the start.  In a bucket, classes are
compared with pivots instead of with each other.  Small buckets take as many
pivots as they have classes that aren't connected yet.  The
members of a large bucket that still has several components, such as thousands
of copies that were altered in different places, are dealt anew by how they
differ from one pivot.  Two similar sets, one of which isn't similar to the
pivot, always share some of these differences, so no link is lost, and copies
altered in different places never meet.  Members that even then share a large
bucket are dealt by much longer bands, which only very similar sets share.  So
work grows with the number of documents, not with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardlens.llm.components import connected_components
from wardlens.llm.textbytes import Block, factors, find_words, hash_windows, hash_words, list_array, mix, text_blocks
from wardlens.sources.storage import cut_lineage

#: Two signature values for each; a band has the four values of two permutations.
PERMUTATIONS = 40
BANDS = PERMUTATIONS // 2

#: A long band has so many values that sets at the least similarity share one band in ``BANDS_TO_SHARE`` or more.
#: There are so many bands that they are expected to share this many; they miss all of them with a chance of e**-16.
BANDS_TO_SHARE, EXPECTED_SHARED = 8, 16

#: A bucket with more classes than these and one is crowded: its members are dealt anew instead of compared.
PIVOTS = 8

#: Pairs whose ids are broadcast to pick the sets to compare; more are joined by a shuffle.
MOST_BROADCAST = 500_000

_FACTORS = factors(PERMUTATIONS, 11)[:, None]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(block: Block, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    block = block._replace(data=_LOWER[block.data])
    words = find_words(block)
    hashes = hash_words(block.data, words)
    shingles = hash_windows(hashes, size, 13)
    for first, last in zip(words.firsts[:-1].tolist(), words.firsts[1:].tolist()):
        if last - first >= size:
            yield np.unique(shingles[first : last - size + 1])
        elif last > first:
            yield hash_windows(hashes[first:last], last - first, 17 + last - first)
        else:
            yield hashes[:0]


def signature_bands(shingles: np.ndarray, permutations: np.ndarray = _FACTORS, bands: int = BANDS) -> np.ndarray:
    """One hash for each band of the set's minima and maxima."""
    least, most = np.full(len(permutations), ~np.uint64(0)), np.zeros(len(permutations), np.uint64)
    step = (1 << 19) // len(permutations)
    for start in range(0, len(shingles), step):
        values = shingles[start : start + step] * permutations
        least, most = np.minimum(least, values.min(axis=1)), np.maximum(most, values.max(axis=1))
    values = np.stack([least, most], axis=1).reshape(bands, -1)
    return mix((mix(values) * factors(values.shape[1], 19)).sum(axis=1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))


def _signature_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, keys, bands = [], [], []
        for block in text_blocks(batch["text"]):
            for shingles in shingle_sets(block, size):
                counts.append(len(shingles))
                if len(shingles):
                    total = (mix(shingles) * np.uint64(3)).sum(dtype=np.uint64)
                    keys.append(np.array([total, np.bitwise_xor.reduce(mix(shingles + np.uint64(1)))]).tobytes())
                    bands.append(signature_bands(shingles))
                else:
                    keys.append(None)
                    bands.append(np.zeros(0, np.uint64))
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in bands])])
        flat = np.concatenate(bands) if bands else np.zeros(0, np.uint64)
        columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), list_array(flat.view(np.int64), offsets, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "bands"])


def _set_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles.tobytes() for block in text_blocks(batch["text"]) for shingles in shingle_sets(block, size)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], ["class_id", "shingles"])


def probes_needed(differing: int, members: int, pivot: int, percent: int) -> int:
    """How many differences of a set from a pivot surely include one that a similar set has too.

    Call A and B similar sets, B not similar to the pivot P, and X and Y the
    differences of A and B from P.  Then A and B differ in at most
    c * (|A| + |B|) shingles and B and P in more than c * (|B| + |P|), with
    c = (100 - percent) / (100 + percent).  So X and Y share more than
    (|X| + c * (|P| - |A|)) / 2 shingles, and all but that many of X, whichever they are, include one of them.
    """
    return differing - (differing * (100 + percent) + (100 - percent) * (pivot - members)) // (2 * (100 + percent))


def _difference_batches(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Whether each class is similar to its pivot, and its differences from it as buckets, with the number to probe.

    Differences that few others in the batch have make the best probes, so they come first.
    Only classes that are neither similar to the pivot nor connected with it can be found by any difference.
    """
    for batch in batches:
        found, probes, sizes, similar = [], [], [], []
        known = batch["known"].to_pylist()
        for own, other, pivot in zip(batch["shingles"], batch["pivot_shingles"], batch["pivot"].to_pylist()):
            own, other = (np.frombuffer(side.as_buffer(), np.uint64) for side in (own, other))
            differing = np.setxor1d(own, other, assume_unique=True)
            both = (len(own) + len(other) - len(differing)) // 2
            similar.append(100 * both >= percent * (both + len(differing)))
            found.append(mix(differing ^ mix(np.array([pivot], np.int64).view(np.uint64))))
            probes.append(probes_needed(len(differing), len(own), len(other), percent))
            sizes.append(len(own))
        _, place, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_inverse=True, return_counts=True)
        times = np.split(times[place], np.cumsum([len(x) for x in found]))
        found = [each[np.argsort(count, kind="stable")] for each, count in zip(found, times)]
        offsets = np.cumsum([0, *map(len, found)])
        differences = list_array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64), offsets, pa.int64())
        linked = [near and not before for near, before in zip(similar, known)]
        open_to_all = [not near and not before for near, before in zip(similar, known)]
        columns = [batch["class_id"], batch["pivot"], pa.array(linked, pa.bool_()), pa.array(open_to_all, pa.bool_())]
        columns += [pa.array(sizes, pa.int64()), pa.array(probes, pa.int32()), differences]
        yield pa.RecordBatch.from_arrays(columns, ["class_id", "pivot", "linked", "indexed", "n_shingles", "probes", "differences"])


def long_bands(percent: int) -> tuple[int, int]:
    """The values of each long band, two for a permutation, and the number of bands."""
    share = min(percent, 99) / 100
    length = 2 * max(1, int(-np.log(BANDS_TO_SHARE) / np.log(share) / 2))
    return length, int(np.ceil(EXPECTED_SHARED / share**length))


def _long_band_batches(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    length, count = long_bands(percent)
    permutations = factors(count * length // 2, 12)[:, None]
    for batch in batches:
        bands = [signature_bands(np.frombuffer(s.as_buffer(), np.uint64), permutations, count) for s in batch["shingles"]]
        flat = np.concatenate([np.zeros(0, np.uint64), *bands]).view(np.int64)
        column = list_array(flat, np.arange(len(batch) + 1) * count, pa.int64())
        sizes = pa.array([len(s.as_buffer()) // 8 for s in batch["shingles"]], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["class_id"], sizes, column], ["class_id", "n_shingles", "bands"])


def _compare_batches(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose whole sets are similar enough."""
    for batch in batches:
        keep = []
        for left, right in zip(batch["left"], batch["right"]):
            a, b = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * both >= percent * (len(a) + len(b) - both))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Link documents whose sets of ``size``-word shingles have a Jaccard similarity of at least ``percent`` %.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` that links lead to) and ``kept`` (whether it is the
    document's own).  Words are separated by white space, and A to Z count as
    lower case.  Null and empty texts have no shingles and no links.  Rows that
    repeat a ``doc_id`` count as one document; rows without one are kept and
    have no links.  Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = cut_lineage(
        rows.mapInArrow(lambda batches: _signature_batches(batches, size), "doc_id long, n_shingles long, set_key binary, bands array<long>")
    )
    linkable = signed.where("doc_id is not null and set_key is not null")
    classes = linkable.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("class_id"), F.first("bands").alias("bands"))
    stars = _linked_classes(rows, cut_lineage(classes), percent, size)
    named = classes.join(stars, F.col("class_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "class_id").alias("component_id")
    )
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return signed.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept")
    )


def _linked_classes(rows: DataFrame, classes: DataFrame, percent: int, size: int) -> DataFrame:
    """``node`` and ``component`` of the classes that are linked with a smaller one."""
    members = _shared_buckets(_banded(classes))
    wanted = members.select(F.col("class_id").alias("doc_id")).distinct()
    texts = rows.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = cut_lineage(texts.mapInArrow(lambda batches: _set_batches(batches, size), "class_id long, shingles binary"))
    stars = _compare_with_pivots(members.withColumn("component", F.col("class_id")), sets, None, percent, 0, 1)
    for deal in (_deal_by_differences, _deal_by_long_bands):
        placed = _apart(members, stars)
        stars = _compare_with_pivots(placed.where(F.col("members") <= PIVOTS + 1), sets, stars, percent, 0, PIVOTS)
        crowded = placed.where(F.col("members") > PIVOTS + 1)
        if crowded.isEmpty():
            return stars
        stars, members = deal(crowded, sets, stars, percent)
    done, pivots = 0, PIVOTS
    placed = _apart(members, stars)
    while not placed.isEmpty():
        before, stars = stars, _compare_with_pivots(placed, sets, stars, percent, done, pivots)
        done, pivots = pivots, pivots * PIVOTS
        placed = placed.where(F.col("members") > done)
        if stars is not before:
            placed = _apart(placed.drop("component"), stars)
    return stars


def _deal_by_long_bands(crowded: DataFrame, sets: DataFrame, stars: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """New buckets for the members of crowded ones, which only very similar sets share."""
    left = cut_lineage(crowded.select("class_id").distinct())
    schema = "class_id long, n_shingles long, bands array<long>"
    again = sets.join(left, "class_id", "left_semi").mapInArrow(lambda batches: _long_band_batches(batches, percent), schema)
    return stars, _shared_buckets(_banded(again))


def _banded(classes: DataFrame) -> DataFrame:
    """A row for each band of each class."""
    return classes.select("class_id", "n_shingles", F.explode("bands").alias("bucket"), F.lit(True).alias("probe"))


def _deal_by_differences(crowded: DataFrame, sets: DataFrame, stars: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Compare the members of crowded buckets with one more pivot, and list how they differ from it.

    Buckets with common members take the same pivot, if one has more companions
    than the others: the original of a family of copies.  Returns the
    components so far, and the differences as buckets to deal the members to.
    """
    first = F.struct("companions", (-F.col("class_id")).alias("order"), F.col("component").alias("centre"))
    tops = crowded.groupBy("bucket").agg(F.max(first).alias("top"))
    best = crowded.join(tops, "bucket").groupBy("class_id").agg(F.max("top").alias("top"))
    tops = crowded.join(best, "class_id").groupBy("bucket").agg(F.max("top").alias("top"))
    pairs = crowded.join(tops, "bucket").select("class_id", (-F.col("top.order")).alias("pivot"), (F.col("component") == F.col("top.centre")).alias("known"))
    pairs = cut_lineage(pairs.where("class_id != pivot").distinct())
    wanted = _sets_of(pairs, "class_id", "pivot", sets)
    compared = pairs.join(wanted, "class_id").join(wanted.toDF("pivot", "pivot_shingles"), "pivot")
    schema = "class_id long, pivot long, linked boolean, indexed boolean, n_shingles long, probes int, differences array<long>"
    columns = ["class_id", "pivot", "known", "shingles", "pivot_shingles"]
    dealt = cut_lineage(compared.select(*columns).mapInArrow(lambda batches: _difference_batches(batches, percent), schema))
    stars = _with_links(stars, dealt.where("linked").select("class_id", "pivot"))
    places = dealt.select("class_id", "n_shingles", "indexed", "probes", F.posexplode("differences").alias("place", "bucket"))
    probe = F.col("place") < F.col("probes")
    return stars, _shared_buckets(places.where(probe | F.col("indexed")).select("class_id", "n_shingles", "bucket", probe.alias("probe")))


def _compare_pairs(pairs: DataFrame, sets: DataFrame, stars: DataFrame | None, percent: int) -> DataFrame:
    """The components after linking those pairs ``a`` and ``b`` that are similar."""
    if stars is not None and pairs.isEmpty():
        return stars
    compared = _sets_of(pairs, "a", "b", sets)
    compared = pairs.join(compared.toDF("a", "left"), "a").join(compared.toDF("b", "right"), "b").select("a", "b", "left", "right")
    links = cut_lineage(compared.mapInArrow(lambda batches: _compare_batches(batches, percent), "a long, b long"))
    return connected_components(links) if stars is None else _with_links(stars, links)


def _with_links(stars: DataFrame, links: DataFrame) -> DataFrame:
    """The components after further links."""
    return stars if links.isEmpty() else connected_components(links.toDF("a", "b").union(stars.toDF("a", "b")))


def _sets_of(pairs: DataFrame, a: str, b: str, sets: DataFrame) -> DataFrame:
    """The sets that pairs name; all of them if the pairs are too many to broadcast."""
    if pairs.count() > MOST_BROADCAST:
        return sets
    named = pairs.select(F.col(a).alias("class_id")).union(pairs.select(b)).distinct()
    return sets.join(F.broadcast(named), "class_id", "left_semi")


def _shared_buckets(places: DataFrame) -> DataFrame:
    """The classes of each bucket that has several and a probe, with the number of their companions in all buckets.

    An original has more companions than its altered copies, so it makes the better pivot.
    """
    shared = places.groupBy("bucket").agg(F.count("*").alias("members"), F.max("probe").alias("probed")).where("members > 1 and probed")
    members = cut_lineage(places.drop("probe").join(shared.drop("probed"), "bucket"))
    companions = members.groupBy("class_id").agg(F.sum("members").alias("companions"))
    return cut_lineage(members.join(companions, "class_id"))


def _compare_with_pivots(
    placed: DataFrame, sets: DataFrame, stars: DataFrame | None, percent: int, done: int, pivots: int
) -> DataFrame:
    """The components after comparing the classes of each bucket with its pivots beyond the first ``done``, up to ``pivots``.

    A bucket of at most ``pivots`` + 1 classes is then settled.
    """
    order = Window.partitionBy("bucket").orderBy(F.desc("companions"), "class_id")
    chosen = placed.withColumn("place", F.row_number().over(order)).where(F.col("place") <= pivots).where(F.col("place") > done)
    chosen = chosen.select("bucket", F.col("class_id").alias("b"), F.col("n_shingles").alias("n_b"), F.col("component").alias("component_b"))
    pairs = (
        placed.join(chosen, "bucket")
        .where("component != component_b")
        .where(100 * F.least("n_shingles", "n_b") >= percent * F.greatest("n_shingles", "n_b"))
        .select(F.least("class_id", "b").alias("a"), F.greatest("class_id", "b").alias("b"))
        .distinct()
    )
    return _compare_pairs(cut_lineage(pairs), sets, stars, percent)


def _apart(members: DataFrame, stars: DataFrame) -> DataFrame:
    """The buckets that have several components, with each class's component."""
    found = stars.select(F.col("node").alias("class_id"), "component")
    placed = members.join(found, "class_id", "left").withColumn("component", F.coalesce("component", "class_id"))
    several = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return cut_lineage(placed.join(several, "bucket", "left_semi"))
