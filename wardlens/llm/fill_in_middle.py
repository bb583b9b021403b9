"""Fill-in-middle examples, assembled by a secondary sort.

A text is cut between lines into prefix, middle and suffix, and the middle
moves to the end, so that a model learns to fill gaps.  Documents are cut into
pieces that carry their place in the output.  One shuffle brings the pieces of
a document together, sorted by that place, and they stream through a digest,
so the digest of a text never needs it whole.  Sorting the same pieces by the section
that the markers name gives the text back, which proves that nothing was lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What stands before prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Bytes of the longest piece.
PIECE = 16 << 10

#: The order of a text's sections, and the marker before each.
_SECTIONS = {PREFIX.encode(): 0, MIDDLE.encode(): 1, SUFFIX.encode(): 2}


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the document and the seed only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]


def cut_text(text: str, doc_id: int | None, seed: int, rate: int, spm_rate: int) -> tuple[int, str, list[str]]:
    """The number of lines, the form, and the text's three sections; a plain text has one."""
    lines = text.count("\n") + (text != "" and not text.endswith("\n"))
    first, second, chance, order = draws(doc_id, seed)
    if not text or chance % 100 >= rate or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
        return lines, "plain", [text]
    low, high = sorted((first % (lines + 1), second % (lines + 1)))
    ends, end = [], 0
    for line in range(1, high + 1):
        end = text.find("\n", end) + 1 or len(text)
        if line == low:
            ends.append(end)
    start = ends[0] if ends else 0
    return lines, "spm" if order % 100 < spm_rate else "psm", [text[:start], text[start:end], text[end:]]


def output_order(form: str, sections: list[str]) -> list[bytes]:
    """The sections in the order of the output, each behind its marker."""
    if form == "plain":
        return [sections[0].encode()]
    prefix, middle, suffix = sections
    start = [PREFIX + prefix, SUFFIX + suffix]
    return [part.encode() for part in [*(start if form == "psm" else start[::-1]), MIDDLE + middle]]


def _piece_batches(batches: Iterator[pa.RecordBatch], seed: int, rate: int, spm_rate: int) -> Iterator[pa.RecordBatch]:
    """Each document's facts with its first piece, then its other pieces."""
    rows, size = [], 0
    for batch in batches:
        for row, doc_id, text in zip(*(batch[name].to_pylist() for name in ("row", "doc_id", "text"))):
            n, form, sections = cut_text(text or "", doc_id, seed, rate, spm_rate)
            lengths = (None, None) if form == "plain" else (len(sections[0]), len(sections[1]))
            pieces = [part[i : i + PIECE] for part in output_order(form, sections) for i in range(0, max(1, len(part)), PIECE)]
            rows.append((row, 0, pieces[0], doc_id, n, form, *lengths))
            rows += [(row, place, piece, None, None, None, None, None) for place, piece in enumerate(pieces[1:], 1)]
            size += sum(map(len, pieces))
            if size > 4 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), _PIECE.types)], _PIECE.names)
                rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), _PIECE.types)], _PIECE.names)


_FACTS = [("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]
_PIECE = pa.schema([("row", pa.int64()), ("place", pa.int64()), ("piece", pa.binary()), *_FACTS])
_FACTS_SQL = "doc_id long, n long, form string, prefix_chars long, middle_chars long"


def _assemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each output piece by piece, and pass its pieces on without markers, with their section.

    A document's facts and digest follow as a row of their own, before its first section in order.
    """
    facts, digest, current, section = None, None, None, 0
    names = ["row", "section", "place", "piece", *(name for name, _ in _FACTS), "output_sha256"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), *(kind for _, kind in _FACTS), pa.string()]
    nothing = (None,) * (len(_FACTS) + 1)
    for batch in batches:
        found = []
        for row, place, piece, *given in zip(*(column.to_pylist() for column in batch.columns)):
            if row != current:
                if current is not None:
                    found.append((current, -1, 0, None, *facts, digest.hexdigest()))
                current, facts, digest, section = row, given, hashlib.sha256(), 0
            digest.update(piece)
            if facts[2] != "plain" and piece[:3] in _SECTIONS:
                section, piece = _SECTIONS[piece[:3]], piece[3:]
            found.append((row, section, place, piece, *nothing))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found), kinds)], names)
    if current is not None:
        last = (current, -1, 0, None, *facts, digest.hexdigest())
        yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(last, kinds)], names)


def _restore_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's facts with the digest of its pieces in the order of the text."""
    facts, digest = None, None
    kinds = [*(kind for _, kind in _FACTS), pa.string(), pa.string()]
    names = [*(name for name, _ in _FACTS), "output_sha256", "restored_sha256"]
    rows: list[tuple] = []
    for batch in batches:
        for _, section, _, piece, *given in zip(*(column.to_pylist() for column in batch.columns)):
            if section < 0:
                if facts is not None:
                    rows.append((*facts, digest.hexdigest()))
                facts, digest = given, hashlib.sha256()
            else:
                digest.update(piece)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)
            rows = []
    if facts is not None:
        yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip((*facts, digest.hexdigest()), kinds)], names)


def _join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's output text, complete when the next document begins."""
    facts, parts, rows = None, [], []
    finish = lambda: rows.append({"doc_id": facts[0], "form": facts[2], "text": b"".join(parts).decode()})
    for batch in batches:
        for _, place, piece, *given in zip(*(column.to_pylist() for column in batch.columns)):
            if place == 0:
                if facts is not None:
                    finish()
                facts, parts = given, []
            parts.append(piece)
        yield pa.RecordBatch.from_pylist(rows, _OUTPUT)
        rows.clear()
    if facts is not None:
        finish()
        yield pa.RecordBatch.from_pylist(rows, _OUTPUT)


_OUTPUT = pa.schema([("doc_id", pa.int64()), ("form", pa.string()), ("text", pa.string())])


def _pieces(docs: DataFrame, seed: int, rate: int, spm_rate: int) -> DataFrame:
    """All pieces of all outputs; those of one document lie together, in order."""
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    )
    cut = rows.mapInArrow(lambda batches: _piece_batches(batches, seed, rate, spm_rate), f"row long, place long, piece binary, {_FACTS_SQL}")
    return cut.repartition("row").sortWithinPartitions("row", "place")


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, spm_rate: int = 50) -> DataFrame:
    """Texts with their middle moved to the end: ``doc_id``, ``form`` and ``text``, one row per input row.

    A text is cut after two random numbers of its lines.  ``form`` is ``psm``
    (prefix, suffix, middle, each behind its marker), ``spm`` (suffix first,
    for ``spm_rate`` % of documents) or ``plain``.  Plain texts stay as they
    are: empty ones, those that hold a marker, and all but ``rate`` % of the
    others.  The draws depend on ``seed`` and ``doc_id``; rows without a
    ``doc_id`` share one draw, and repeated rows are cut alike.  A null text
    counts as empty.  Other columns are ignored.
    """
    schema = "doc_id long, form string, text string"
    return _pieces(docs, seed, rate, spm_rate).mapInArrow(_join_batches, schema)


def fill_in_middle_digests(docs: DataFrame, seed: int = 7, rate: int = 100, spm_rate: int = 50) -> DataFrame:
    """What ``fill_in_middle`` makes of each row, as digests, and proof that the text can be restored.

    Returns ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null for plain texts), ``output_sha256``, and
    ``restored_sha256`` of the text that the output's own markers lead back to.
    """
    assembled = _pieces(docs, seed, rate, spm_rate).mapInArrow(
        _assemble_batches, f"row long, section int, place long, piece binary, {_FACTS_SQL}, output_sha256 string"
    )
    restored = assembled.sortWithinPartitions("row", "section", "place")
    return restored.mapInArrow(_restore_batches, f"{_FACTS_SQL}, output_sha256 string, restored_sha256 string")
