"""Exact duplicates through content-defined chunk recipes.

A text without its white space is cut where a rolling hash of its last bytes
says so, hence equal texts are cut alike.  Chunks that share length and SHA-256
digest are one chunk, named by the first place where it occurs; a text is then
the ordered list of its chunks' names.  Texts with equal lists are equal.  Only
digests and names are shuffled, never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.textbytes import factors
from wardlens.sources.storage import cut_lineage

#: Bytes that the rolling hash looks back on, and the bits that must be zero at a cut: about 2 KB a chunk.
LOOK_BACK = 12
CUT_BITS = 11

#: Bytes below which no chunk ends early, and above which it is cut anyway.
SHORTEST, LONGEST = 256, 1 << 16

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

_GEAR = (factors(256, 7) >> np.uint64(32)).astype(np.uint32)


def chunk_borders(data: bytes) -> list[int]:
    """Where the chunks of a text end."""
    if len(data) <= SHORTEST:
        return [len(data)]
    marks = _GEAR[np.frombuffer(data, np.uint8)]
    rolling = marks.copy()
    for back in range(1, LOOK_BACK):
        rolling[back:] += marks[:-back] << np.uint32(back)
    cuts = np.flatnonzero((rolling >> np.uint32(LOOK_BACK)) % np.uint32(1 << CUT_BITS) == 0) + 1
    borders, start = [], 0
    for cut in [*cuts.tolist(), len(data)]:
        while cut - start > LONGEST:
            start += LONGEST
            borders.append(start)
        if cut - start >= SHORTEST or cut == len(data) > start:
            borders.append(cut)
            start = cut
    return borders


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, sizes, recipes = [], [], []
        for value in batch["text"]:
            text = value.as_py() or ""
            data = text.encode().translate(None, WHITE_SPACE)
            start, recipe = 0, []
            for end in chunk_borders(data):
                chunk = data[start:end]
                recipe.append({"digest": hashlib.sha256(chunk).digest(), "size": len(chunk)})
                start = end
            hashes.append(hashlib.sha256(data).hexdigest())
            sizes.append(len(text))
            recipes.append(recipe)
        columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(hashes, pa.string()), pa.array(recipes, _RECIPE)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_chars", "text_sha256", "recipe"])


_RECIPE = pa.list_(pa.struct([("digest", pa.binary()), ("size", pa.int32())]))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal without white space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (of the text with
    the most characters, then the smallest ``doc_id``), ``group_size``,
    ``kept`` and ``text_sha256`` of the text without white space.

    A null text counts as empty, and empty texts are one group.  Rows that
    repeat a ``doc_id`` each count in their group, and all those with the kept
    id are marked as kept.  A row without a ``doc_id`` is grouped too, but is
    kept only if no row of its group has one.  Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    cut = rows.mapInArrow(_cut_batches, "doc_id long, n_chars long, text_sha256 string, recipe array<struct<digest: binary, size: int>>")
    # The row number tells rows apart that repeat a doc_id; written once, it stays as it is.
    cut = cut_lineage(cut.withColumn("row", F.monotonically_increasing_id()))
    places = cut.select("row", F.posexplode("recipe").alias("place", "chunk")).select("row", "place", "chunk.*")
    names = places.groupBy("digest", "size").agg(F.min(F.struct("row", "place")).alias("name"))
    recipes = (
        places.join(names, ["digest", "size"])
        .groupBy("row")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "name"))), lambda item: item["name"]).alias("names"))
    )
    listed = cut.drop("recipe").join(recipes, "row")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), (-F.col("n_chars")).alias("size"), F.col("doc_id").alias("id"))
    groups = listed.groupBy("names").agg(F.min(order)["id"].alias("keep_id"), F.count("*").alias("group_size"))
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("doc_id").isNull() & F.col("keep_id").isNull())
    return listed.join(groups, "names").select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
