"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features describe its own marks and words and
those of its neighbours; the chain adds how often good and bad lines follow one
another.  Forward-backward gives each line's chance of being good, and a
document's quality is their mean, weighted by line length and calibrated on
labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.labelled_sample import labelled_sample
from wardlens.llm.textbytes import WHITE_SPACE, Block, byte_table, find_words, hash_words, text_blocks

#: Labelled documents that the field is fitted on, and lines of a training chain.
FIT_DOCUMENTS = 6000
FIT_LINES = 32

_LINE_END = byte_table(b"\n")
_UPPER = byte_table(bytes(range(65, 91)))
_LETTER = byte_table(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
_DIGIT = byte_table(bytes(range(48, 58)))
_STOPS = byte_table(b".,;:?!'\"()-")


class Field(NamedTuple):
    """Weights of the features, log chances of one line's state after another's, and the calibration."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    slope: float
    shift: float
    prior: float


def line_features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line that is not empty, its length, and the lines before each text's first."""
    lines = find_words(block, _LINE_END)
    words = find_words(block)
    count = len(lines.starts)
    sizes = (lines.ends - lines.starts).astype(float)
    share = lambda table: np.diff(np.concatenate([[0], np.cumsum(table[block.data])])[np.stack([lines.starts, lines.ends], 1)], axis=1)[:, 0] / np.maximum(sizes, 1)
    upper, letters, digits, stops, spaces = (share(table) for table in (_UPPER, _LETTER, _DIGIT, _STOPS, WHITE_SPACE))
    line = np.searchsorted(lines.starts, words.starts, "right") - 1
    total = np.maximum(np.bincount(line, minlength=count), 1)
    hashes = hash_words(block.data, words)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    last = block.data[words.ends - 1] if len(words.ends) else block.data[:0]
    marked = ~(_LETTER | _DIGIT | _STOPS)[last]
    per_word = lambda values: np.bincount(line, values, count) / total
    own = np.stack(
        [upper, letters, digits, stops, 1 - letters - digits - stops - spaces, per_word(again), per_word(marked), np.log1p(total), sizes / total / 10], axis=1
    )
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    edges = lines.firsts[:-1][lines.counts > 0]
    before[edges] = own[edges]
    after[lines.firsts[1:][lines.counts > 0] - 1] = own[lines.firsts[1:][lines.counts > 0] - 1]
    return np.hstack([own, before, after, np.ones((count, 1))]), sizes, lines.firsts


def marginals(scores: np.ndarray, firsts: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's chance of being good by forward-backward, and the expected state pairs of neighbours.

    All chains advance together, the longest first, so a step covers the chains that are still going.
    """
    lengths = np.diff(firsts)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = firsts[:-1][order], lengths[order]
    emit = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], axis=1)
    emit /= emit.sum(axis=1, keepdims=True)
    step = np.exp(transitions)
    forward, backward = emit.copy(), np.ones_like(emit)
    alive = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    for t in range(len(alive)):
        at = starts[: alive[t]] + t
        if t:
            forward[at] = (forward[at - 1] @ step) * emit[at]
        forward[at] /= forward[at].sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(alive) - 1, 0, -1):
        at = starts[: alive[t]] + t
        ahead = emit[at] * backward[at]
        joint = forward[at - 1][:, :, None] * step * ahead[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back = ahead @ step.T
        backward[at - 1] = back / back.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


def weighted_means(chances: np.ndarray, sizes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The mean chance of each text's lines by length; not a number for texts without lines."""
    summed = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[firsts])
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.clip(summed(chances * sizes) / summed(sizes), 1e-6, 1 - 1e-6)


def fit_field(texts: pa.Array, labels: np.ndarray, passes: int = 120) -> Field:
    """Fit by gradient ascent on chains whose lines all take their document's label."""
    parts = [line_features(block) for block in text_blocks(texts)]
    features = np.concatenate([part[0] for part in parts]) if parts else np.zeros((0, 28))
    sizes = np.concatenate([part[1] for part in parts]) if parts else np.zeros(0)
    counts = np.concatenate([np.diff(part[2]) for part in parts]) if parts else np.zeros(0, int)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    prior = (labels.sum() + 1) / (len(labels) + 2)
    centre, scale = np.zeros(features.shape[1]), np.ones(features.shape[1])
    weights, transitions = np.zeros(features.shape[1]), np.zeros((2, 2))
    if not len(features) or labels.min() == labels.max():
        return Field(centre, scale, weights, transitions, 0.0, float(np.log(prior / (1 - prior))), float(prior))
    centre[:-1], scale[:-1] = features[:, :-1].mean(axis=0), features[:, :-1].std(axis=0) + 1e-3
    inputs = (features - centre) / scale
    truth = np.repeat(labels, counts).astype(float)
    # Long documents are cut into several training chains.
    cuts = np.unique(np.concatenate([firsts, *[np.arange(a, b, FIT_LINES) for a, b in zip(firsts[:-1], firsts[1:])]]))
    inner = np.ones(len(truth), bool)
    inner[cuts[:-1]] = False
    follows = np.flatnonzero(inner)
    seen = np.bincount((2 * truth[follows - 1] + truth[follows]).astype(int), minlength=4).reshape(2, 2)
    speed, squares = 0.1, [np.zeros_like(weights), np.zeros_like(transitions)]
    for _ in range(passes):
        chances, pairs = marginals(inputs @ weights, cuts, transitions)
        slopes = [inputs.T @ (truth - chances) / len(truth) - 1e-3 * weights, (seen - pairs) / len(truth) - 1e-2 * transitions]
        for value, slope, square in zip((weights, transitions), slopes, squares):
            square += slope**2
            value += speed * slope / np.sqrt(square + 1e-12)
    chances, _ = marginals(inputs @ weights, firsts, transitions)
    means = weighted_means(chances, sizes, firsts)
    known = ~np.isnan(means)
    slope, shift = calibrate(np.log(means[known] / (1 - means[known])), labels[known])
    return Field(centre, scale, weights, transitions, slope, shift, float(prior))


def calibrate(logits: np.ndarray, labels: np.ndarray, passes: int = 40) -> tuple[float, float]:
    """Slope and shift that turn logits into chances: the logistic loss by Newton steps that are halved until they help."""
    spread = float(np.std(logits)) + 1e-9
    inputs, values = np.stack([logits / spread, np.ones_like(logits)], axis=1), np.zeros(2)
    loss = lambda values: np.logaddexp(0, inputs @ values).sum() - labels @ (inputs @ values) + 0.05 * values[0] ** 2
    for _ in range(passes):
        chances = 1 / (1 + np.exp(-np.clip(inputs @ values, -30, 30)))
        slope = inputs.T @ (labels - chances) - [0.1 * values[0], 0]
        bend = (inputs * (chances * (1 - chances))[:, None]).T @ inputs + np.diag([0.1, 1e-6])
        step = np.linalg.solve(bend, slope)
        while loss(values + step) > loss(values) and np.abs(step).max() > 1e-6:
            step = step / 2
        values = values + step
    return float(max(values[0] / spread, 1e-3)), float(values[1])


def score_texts(texts: pa.Array, field: Field) -> np.ndarray:
    """The quality of each text between 0 and 1."""
    scores = np.full(len(texts), field.prior)
    for block in text_blocks(texts):
        features, sizes, firsts = line_features(block)
        if len(sizes):
            chances, _ = marginals((features - field.centre) / field.scale @ field.weights, firsts, field.transitions)
            means = weighted_means(chances, sizes, firsts)
            logits = field.slope * np.log(means / (1 - means)) + field.shift
            own = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
            scores[block.first : block.first + block.rows] = np.where(np.isnan(means), field.prior, own)
    return scores


def _score_batches(batches: Iterator[pa.RecordBatch], field: Field) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score_texts(batch["text"], field))], ["doc_id", "score"])


def score_quality(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """Score ``text`` by a field fitted on about ``fit_documents`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1 good, 0 bad).  Returns one row per
    input row: ``doc_id`` and ``score``, higher for better texts.  A text without
    lines, null included, gets the share of good documents among the labelled
    ones; so does every text when there are no labels of both kinds.  Repeated
    rows are scored alike; other columns are ignored.
    """
    sample = labelled_sample(docs, labels, fit_documents).toArrow()
    known = np.array(sample["label"].to_numpy(), int)
    field = fit_field(sample["text"].combine_chunks(), known)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(lambda batches: _score_batches(batches, field), "doc_id long, score double")
