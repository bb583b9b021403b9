"""Byte-level BPE: whole texts to token ids and back.

Encoding runs each piece of a text through the transducer of
:mod:`~wardlens.llm.bpe_transducer`; decoding joins token bytes and passes them
through an incremental UTF-8 decoder, so a character may span several tokens
and ids may arrive in portions.

Both keep one output row for each input row, without a shuffle.  Only the rank
file, whose size is that of a fixed vocabulary, is sent to the executors.
"""

from __future__ import annotations

import codecs
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.bpe_transducer import collect_rarely, read_ranks, transducer_from_ranks
from wardlens.llm.pieces import PieceCache, pieces
from wardlens.llm.vocabulary import share_file

#: Ids that are decoded together.
PORTION = 1 << 16

#: Texts whose ids are held at a time.
ROWS = 250


@lru_cache(maxsize=1)
def _encoder(content: bytes) -> PieceCache:
    transducer = transducer_from_ranks(content)

    def packed(piece: str) -> bytes:
        ids = transducer.encode(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    return PieceCache(packed)


@lru_cache(maxsize=1)
def token_table(content: bytes) -> np.ndarray:
    """The bytes of each id of a rank file."""
    ids = read_ranks(content)
    table = np.full(max(ids.values()) + 1, b"", object)
    for token, number in ids.items():
        table[number] = token
    return table


class StreamingDecoder:
    """Turns ids that arrive in portions into text, holding back an unfinished character."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        return self.utf8.decode(b"".join(self.tokens[ids].tolist()), final)


def decode(packed: bytes, tokens: np.ndarray) -> str:
    """The text of packed ids."""
    decoder, ids = StreamingDecoder(tokens), np.frombuffer(packed, "<u4")
    parts = [decoder.feed(ids[start : start + PORTION]) for start in range(0, len(ids), PORTION)]
    return "".join(parts) + decoder.feed(ids[:0], final=True)


def _encode_batches(batches: Iterator[pa.RecordBatch], shared: Broadcast, decoded: bool = False) -> Iterator[pa.RecordBatch]:
    collect_rarely()
    encoded = _encoder(shared.value).__getitem__
    tokens = token_table(shared.value) if decoded else None
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            ids = [b"".join(map(encoded, pieces(text.as_py() or ""))) for text in part["text"]]
            columns = {"doc_id": part["doc_id"], "token_ids": pa.array(ids, pa.binary())}
            if decoded:
                columns["decoded"] = pa.array([decode(packed, tokens) for packed in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)


def _decode_batches(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    tokens = token_table(shared.value)
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            texts = pa.array([decode(ids.as_py() or b"", tokens) for ids in part["token_ids"]], pa.string())
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["token_ids"], texts], ["doc_id", "token_ids", "decoded"])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode ``text`` by the ranks of a ``.tiktoken`` file.

    Returns one row per input row: ``doc_id``, ``token_ids`` (little-endian
    unsigned 32-bit ids, joined) and ``n_tokens``.  A null or empty text has no
    ids.  Strings that look like special tokens are ordinary text.  Repeated
    rows are encoded alike; other columns are ignored.
    """
    ranks = share_file(docs.sparkSession, ranks_path)
    encoded = _texts(docs).mapInArrow(lambda batches: _encode_batches(batches, ranks), "doc_id long, token_ids binary")
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` as :func:`encode_texts` makes them.

    Returns ``doc_id``, ``token_ids`` and the text as ``decoded``; null ids give
    an empty text, and bytes that are no UTF-8 become replacement characters.
    """
    ranks = share_file(encoded.sparkSession, ranks_path)
    rows = encoded.select("doc_id", "token_ids")
    return rows.mapInArrow(lambda batches: _decode_batches(batches, ranks), "doc_id long, token_ids binary, decoded string")


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """:func:`encode_texts` and :func:`decode_ids` in one pass over the texts.

    Returns ``doc_id``, ``token_ids`` and ``decoded``, with the same rules for
    odd rows.  Ids don't travel between two Python workers, so a task needs
    only one of them.
    """
    ranks = share_file(docs.sparkSession, ranks_path)
    return _texts(docs).mapInArrow(
        lambda batches: _encode_batches(batches, ranks, decoded=True), "doc_id long, token_ids binary, decoded string"
    )
