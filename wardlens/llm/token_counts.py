"""Token counts of whole texts, without making the tokens.

The transitions of the byte-pair transducer carry the number of tokens they
emit, so counting sums along a path.  A text is counted in chunks: each chunk
becomes a map from the state before it (text that may still belong to an
unfinished unit) to the state after it and the tokens between.  Maps compose
associatively, so neighbours are joined pairwise in a prefix-scan tree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.bpe_transducer import collect_rarely, special_tokens, transducer_from_tokenizer
from wardlens.llm.pieces import PieceCache, pieces
from wardlens.llm.vocabulary import share_file

#: Characters of a chunk.
CHUNK = 1 << 16

#: White space after another mark: no token reaches over this border.
_BORDER = re.compile(r"(?<=[^\s])(?=[ \n])")


class ChunkMap(NamedTuple):
    """What a chunk does to any state before it.

    ``head`` completes the text held back before the chunk, ``tokens`` counts
    what lies between its first and last border, and ``tail`` is held back after
    it.  A chunk without a border has all its text in ``head`` and no ``tail``.
    """

    head: str
    tokens: int = 0
    tail: str | None = None


class TokenCounter:
    """Counts the tokens of texts by one vocabulary."""

    def __init__(self, tokenizer: bytes):
        transducer = transducer_from_tokenizer(tokenizer)
        self.counts = PieceCache(lambda piece: transducer.count(piece.encode()))
        special = special_tokens(tokenizer)
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None

    def plain(self, text: str) -> int:
        """The tokens of a text that begins and ends at a border."""
        return sum(map(self.counts.__getitem__, pieces(text)))

    def chunk_map(self, chunk: str) -> ChunkMap:
        first = _BORDER.search(chunk)
        if first is None:
            return ChunkMap(chunk)
        # Search the last border from the end, in growing stretches.
        reach = 64
        while not (found := [m.start() for m in _BORDER.finditer(chunk, max(0, len(chunk) - reach))]):
            reach *= 8
        return ChunkMap(chunk[: first.start()], self.plain(chunk[first.start() : found[-1]]), chunk[found[-1] :])

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks."""
        if left.tail is None:
            return right._replace(head=left.head + right.head)
        if right.tail is None:
            return left._replace(tail=left.tail + right.head)
        return ChunkMap(left.head, left.tokens + self.plain(left.tail + right.head) + right.tokens, right.tail)

    def count(self, text: str, chunk: int = CHUNK) -> int:
        """The tokens of a text; a special token's string is one token, as the tokenizer's file says."""
        if self.special is None:
            return self._count(text, chunk)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(self._count(part, chunk) for part in parts)

    def _count(self, text: str, chunk: int) -> int:
        if len(text) <= chunk:
            return self.plain(text)
        maps = [self.chunk_map(text[start : start + chunk]) for start in range(0, len(text), chunk)]
        while len(maps) > 1:
            pairs = [self.compose(*maps[i : i + 2]) for i in range(0, len(maps) - 1, 2)]
            maps = pairs + maps[2 * len(pairs) :]
        return self.plain(maps[0].head) + maps[0].tokens + self.plain(maps[0].tail or "")


@lru_cache(maxsize=1)
def _counter(tokenizer: bytes) -> TokenCounter:
    return TokenCounter(tokenizer)


def _count_batches(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    collect_rarely()
    counter = _counter(shared.value)
    for batch in batches:
        counts = pa.array([counter.count(text.as_py() or "") for text in batch["text"]], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], counts], ["doc_id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count the tokens of ``text`` by a tokenizer's JSON file.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8) and
    ``n_tokens``.  A null text counts as empty, with no bytes and no tokens.
    Repeated rows are counted alike; other columns are ignored.
    """
    tokenizer = share_file(docs.sparkSession, tokenizer_path)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return rows.mapInArrow(lambda batches: _count_batches(batches, tokenizer), "doc_id long, n_bytes long, n_tokens long")
