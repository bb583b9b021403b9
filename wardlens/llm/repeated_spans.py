"""Long passages that repeat earlier text, removed word by word.

Every window of consecutive words is an edge of a de Bruijn graph whose nodes
are windows one word shorter.  Neighbouring edges that share their least k-mer
(the anchor) form one piece of a path, and equal edges always share it, so
pieces with the same anchor meet in one place by a single shuffle.  There the
source coordinates decide which edge came first; the others are repeated.
Repeated edges that follow one another without a branch compact into paths,
which are joined back to the documents they come from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.textbytes import find_words, hash_windows, hash_words, mix, text_blocks

#: Words of an anchor.
ANCHOR = 6

#: Bytes of an edge's hash; the 8 bytes of the anchor's hash must agree as well.
EDGE_BYTES = 8

_PIECES = "anchor long, doc_id long, start int, lead int, edges binary"
_PATHS = "doc_id long, start int, edges int"


def _piece_batches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The path pieces of each text: where they start, how far the anchor is from there, and their edges' hashes."""
    for batch in batches:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        for block in text_blocks(batch["text"]):
            words = find_words(block)
            hashes = hash_words(block.data, words)
            if len(hashes) < window:
                continue
            anchors, edges = hash_windows(hashes, ANCHOR, 3), hash_windows(hashes, window, 5)
            nearest = np.lib.stride_tricks.sliding_window_view(anchors, window - ANCHOR + 1).argmin(axis=1) + np.arange(len(edges))
            rows = np.repeat(np.arange(block.rows), words.counts)
            whole = np.flatnonzero(rows[: len(edges)] == rows[window - 1 :])
            if not len(whole):
                continue
            new = np.ones(len(whole), bool)
            new[1:] = (np.diff(nearest[whole]) != 0) | (np.diff(whole) != 1)
            firsts = np.flatnonzero(new)
            starts, row = whole[firsts], rows[whole[firsts]]
            packed = edges[whole].tobytes()
            borders = pa.array(np.append(firsts, len(whole)) * EDGE_BYTES, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchors[nearest[starts]].view(np.int64)),
                    pa.array(ids[block.first + row].astype(np.int64)),
                    pa.array((starts - words.firsts[row]).astype(np.int32)),
                    pa.array((nearest[starts] - starts).astype(np.int32)),
                    pa.Array.from_buffers(pa.binary(), len(firsts), [None, borders.buffers()[1], pa.py_buffer(packed)]),
                ],
                ["anchor", "doc_id", "start", "lead", "edges"],
            )


def _path_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated edges as paths, from pieces in the order of anchor, document and start.

    Of the anchor that the last batch ended with, only the first place of each
    different edge is held, so memory does not grow with the number of copies.
    """
    held_anchor, held = None, (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    for batch in batches:
        if not len(batch):
            continue
        anchor, doc, start, lead = (batch[name].to_numpy() for name in ("anchor", "doc_id", "start", "lead"))
        same = anchor[1:] == anchor[:-1]
        shared = np.zeros(len(anchor), bool)
        shared[1:] |= same
        shared[:-1] |= same
        if anchor[0] == held_anchor:
            shared[0] = True
        shared |= anchor == anchor[-1]  # it may go on in the next batch
        rows = np.flatnonzero(shared)
        column = batch["edges"].take(pa.array(rows))
        sizes = np.diff(np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(rows) + 1]) // EDGE_BYTES
        edges = np.frombuffer(column.buffers()[2], np.uint64, int(sizes.sum()))
        place = np.arange(len(edges)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        # An edge is known by its anchor, the anchor's place in it and its hash.
        ahead = (np.repeat(lead[rows], sizes) - place).astype(np.uint64)
        keys = mix(np.repeat(anchor[rows].view(np.uint64), sizes) + ahead) ^ mix(edges * np.uint64(3) + np.uint64(1))
        docs, starts = np.repeat(doc[rows], sizes), np.repeat(start[rows], sizes) + place
        if anchor[0] != held_anchor:
            held = tuple(column[:0] for column in held)
        known = len(held[0])
        keys, docs, starts = (np.concatenate(pair) for pair in zip(held, (keys, docs, starts.astype(np.int64))))
        _, first, group = np.unique(keys, return_index=True, return_inverse=True)
        first = first[group]
        repeated = (docs != docs[first]) | (starts != starts[first])
        repeated[:known] = False
        last = np.concatenate([np.full(known, anchor[0] == anchor[-1]), np.repeat(anchor[rows] == anchor[-1], sizes)])
        keep = last & (first == np.arange(len(keys)))
        held_anchor, held = anchor[-1], (keys[keep], docs[keep], starts[keep])
        found = np.flatnonzero(repeated)
        if len(found):
            new = np.ones(len(found), bool)
            new[1:] = (np.diff(docs[found]) != 0) | (np.diff(starts[found]) != 1)
            firsts = np.flatnonzero(new)
            lengths = np.diff(np.append(firsts, len(found))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[found[firsts]]), pa.array(starts[found[firsts]].astype(np.int32)), pa.array(lengths)],
                ["doc_id", "start", "edges"],
            )


def repeated_paths(docs: DataFrame, window: int = 20) -> DataFrame:
    """Runs of windows that also start earlier in the corpus: ``doc_id``, ``start`` (word) and ``edges`` (windows).

    Earlier means in a document with a smaller ``doc_id``, or further ahead in
    the same one.  Rows without a text or ``doc_id`` have none.
    """
    if window <= ANCHOR:
        raise ValueError(f"a window needs more than {ANCHOR} words")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    pieces = rows.mapInArrow(lambda batches: _piece_batches(batches, window), _PIECES)
    return pieces.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start").mapInArrow(_path_batches, _PATHS)


def _cut_batches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Drop the words that a repeated window covers and join the others by one space."""
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, paths in zip(batch["text"], batch["paths"]):
            words = (text.as_py() or "").encode().translate(_ONE_SPACE).split()
            if spans := paths.as_py():
                covered = np.zeros(len(words) + 1, np.int64)
                for span in spans:
                    covered[min(span["start"], len(words))] += 1
                    covered[min(span["start"] + span["edges"] + window - 1, len(words))] -= 1
                kept = [word for word, times in zip(words, np.cumsum(covered).tolist()) if not times]
            else:
                kept = words
            texts.append(b" ".join(kept))
            counts.append(len(words))
            removed.append(len(words) - len(kept))
        columns = [batch["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed"])


#: White space other than the space becomes one; all other bytes stay.
_ONE_SPACE = bytes(32 if byte in b"\x09\x0a\x0b\x0c\x0d" else byte for byte in range(256))


def remove_repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove each word that lies in a window of words which also starts earlier.

    Returns one row per input row: ``doc_id``, the remaining words joined by one
    space as ``text``, ``n_words`` and ``n_removed``.  The first occurrence of a
    passage stays.  A null text has no words and gives an empty text.  Rows that
    repeat a ``doc_id`` count as one document and are cut alike; rows without
    one are left whole.  Other columns are ignored.
    """
    paths = repeated_paths(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "edges")).alias("paths"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.join(paths, "doc_id", "left").mapInArrow(
        lambda batches: _cut_batches(batches, window), "doc_id long, text string, n_words long, n_removed long"
    )
