"""Quality rules that start from lines.

Every line of a text is judged by itself: does it read like prose, like a menu
or like boilerplate?  Lines that fail go, and a document that loses too much of
its text with them is rejected as a whole.  Counts of symbols and repetitions
reject documents that no choice of lines could save.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.textbytes import WHITE_SPACE, Block, Words, byte_table, find_words, hash_windows, hash_words, mix, text_blocks

#: A document needs this many words, and at most this percentage of them may lie in repeated windows.
LEAST_WORDS, MOST_REPEATED = 20, 30
WINDOW = 8

#: A line of more words must end a sentence; more symbols or separators for each word make a menu.
SHORT_LINE = 4
MOST_SYMBOLS = 0.3

#: The share of words that a document may lose with its failed lines.
MOST_REMOVED = 0.5

SYMBOLS = byte_table(b"#*$%&|<>")

#: Last bytes of characters that end a sentence or a quotation: . ! ? : ; " ' ) ] and the last bytes of … ” ’ » 。 ！ ？
SENTENCE_ENDS = byte_table(b".!?:;\"')]" + bytes({mark.encode()[-1] for mark in "…”’»。！？"}))

#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "cookie policy",
    "click here",
    "enable javascript",
    "privacy policy",
    "read more",
    "sign in",
    "subscribe to our",
    "terms of use",
)
_BOILERPLATE = re.compile("|".join(map(re.escape, BOILERPLATE)).encode(), re.IGNORECASE)


class Lines:
    """The lines of a block, each with its line feed, and sums over them."""

    def __init__(self, block: Block, words: Words):
        breaks = np.flatnonzero(block.data == 10) + 1
        ends = np.union1d(breaks, block.offsets[1:])
        self.ends = ends[ends > 0]
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)[: len(self.ends)]
        self.texts = np.searchsorted(block.offsets, self.starts, "right") - 1
        self.words = np.searchsorted(words.starts, self.ends) - np.searchsorted(words.starts, self.starts)

    def sums(self, marks: np.ndarray) -> np.ndarray:
        """How many marked bytes each line has."""
        total = np.concatenate([[0], np.cumsum(marks)])
        return total[self.ends] - total[self.starts]


def _repeated(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each hash, its count within its text and whether it is the first: twice as columns."""
    _, first, place, times = np.unique(mix(hashes + mix(texts.astype(np.uint64))), return_index=True, return_inverse=True, return_counts=True)
    return np.stack([times[place] > 1, first[place] < np.arange(len(hashes))])


def repeated_words(block: Block, words: Words) -> np.ndarray:
    """How many words of each text lie in windows that its text has at least twice."""
    windows = hash_windows(hash_words(block.data, words), WINDOW)
    texts = np.repeat(np.arange(block.rows), words.counts)[: len(windows)]
    whole = np.flatnonzero(np.arange(len(windows)) + WINDOW <= words.firsts[1:][texts])
    again = whole[_repeated(windows[whole], texts[whole])[0]]
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    return covered[words.firsts[1:]] - covered[words.firsts[:-1]]


def failed_lines(block: Block, words: Words, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Which lines with words fail a rule, and which repeat an earlier line of their text."""
    spoken = np.flatnonzero(lines.words)
    bodies = Words(lines.starts[spoken], lines.ends[spoken] - (block.data[lines.ends[spoken] - 1] == 10), lines.starts[:0])
    again = np.zeros(len(lines.ends), bool)
    again[spoken] = _repeated(hash_words(block.data, bodies, seed=31), lines.texts[spoken])[1]
    last = np.zeros(len(lines.ends), np.uint8)
    last[spoken] = block.data[words.ends[np.searchsorted(words.starts, lines.ends[spoken]) - 1] - 1]
    unfinished = (lines.words > SHORT_LINE) & ~SENTENCE_ENDS[last]
    menu = lines.sums(SYMBOLS[block.data]) > MOST_SYMBOLS * lines.words
    furniture = np.zeros(len(lines.ends), bool)
    found = np.array([match.start() for match in _BOILERPLATE.finditer(block.data)], np.int64)
    furniture[np.searchsorted(lines.ends, found, "right")] = True
    return (lines.words > 0) & (unfinished | menu | furniture | again), again


def _clean_batches(batches: Iterator[pa.RecordBatch], most_removed: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(6)]
        texts: list[pa.Array] = [pa.array([], pa.large_string())]
        for block in text_blocks(batch["text"]):
            words = find_words(block)
            lines = Lines(block, words)
            failed, again = failed_lines(block, words, lines)
            count = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[block.offsets])
            by_text = lambda values: np.bincount(lines.texts, values, block.rows).astype(np.int64)
            characters = (block.data & 0xC0 != 0x80) & ~WHITE_SPACE[block.data]
            found = [words.counts, count(characters), count(SYMBOLS[block.data]), by_text(again), repeated_words(block, words), by_text(lines.words * failed)]
            for column, values in zip(columns, found):
                column.append(values)
            left = np.repeat(~failed, lines.ends - lines.starts)
            offsets = np.concatenate([[0], np.cumsum(left)])[block.offsets]
            buffers = [None, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(block.data[left].tobytes())]
            texts.append(pa.Array.from_buffers(pa.large_string(), block.rows, buffers))
        n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, removed = map(np.concatenate, columns)
        base_failed = (n_words < LEAST_WORDS) | (100 * n_repeat_words > MOST_REPEATED * n_words)
        kept = ~base_failed & (removed <= most_removed * n_words)
        results = [n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, results), pa.concat_arrays(texts).cast(pa.string())], _NAMES)


_NAMES = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "text"]
_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, text string"
)


def clean_lines(docs: DataFrame, most_removed: float = MOST_REMOVED) -> DataFrame:
    """Judge and clean ``text`` line by line; one row per input row.

    A line with words fails if it repeats an earlier line of its text, has more
    than ``SHORT_LINE`` words but ends no sentence, has many symbols for its
    words, or holds a phrase of page furniture.  ``text`` comes back without
    failed lines.  ``kept`` is false for documents that lose more than
    ``most_removed`` of their words that way, and for those that
    ``base_failed`` marks: too few words, or too many in repeated windows.

    The counts describe the given text: words and their characters, symbols,
    repeated lines, and words in repeated windows.  A null text counts as empty
    and fails.  Repeated rows are each judged; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(lambda batches: _clean_batches(batches, most_removed), _SCHEMA)
