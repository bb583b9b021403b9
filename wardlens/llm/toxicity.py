"""Toxicity by weak supervision.

Many voters each speak up when a text holds certain words: lexicons of insults,
and word beginnings that toxic documents use far more often than others.  A
generative model treats the truth as hidden and estimates from the votes how
accurate each voter is and which voters repeat one another; its posterior
labels train a linear classifier over words and word beginnings, which then
scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.labelled_sample import labelled_sample
from wardlens.llm.quality import calibrate
from wardlens.llm.textbytes import Block, Words, byte_table, find_words, hash_words, text_blocks

#: Labelled documents that the voters and the classifier are fitted on.
FIT_DOCUMENTS = 8000

#: Voters found in the labelled documents, and words and beginnings that the classifier weighs.
FOUND_VOTERS = 96
FEATURES = 4096

#: Labelled documents that a word or beginning must occur in to count.
RARE = 3

#: How far the given labels are trusted.
LABEL_ACCURACY = 0.99

#: Bytes of the word beginnings; None stands for the whole word.
BEGINNINGS = (4, 5, 6, None)

#: Common insults by language, one voter each.
LEXICONS = {
    "en": "idiot idiots moron morons stupid dumb loser losers scum trash worthless pathetic disgusting clown bastard bitch asshole retard",
    "de": "idiot dumm dummkopf trottel abschaum arschloch wertlos widerlich versager miststück schwachkopf",
    "fr": "idiot idiote imbécile crétin connard salaud ordure minable dégoûtant abruti débile",
    "es": "idiota imbécil estúpido estúpida basura escoria inútil patético asqueroso cabrón gilipollas",
}

_NO_WORD = ~byte_table(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Classifier(NamedTuple):
    """Sorted feature hashes with their weights, and the calibration of their sum."""

    keys: np.ndarray
    weights: np.ndarray
    slope: float
    shift: float


def word_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """32-bit numbers of the words and word beginnings of a block, and the text that each is in."""
    block = block._replace(data=_LOWER[block.data])
    words = find_words(block, _NO_WORD)
    rows = np.repeat(np.arange(block.rows), words.counts)
    lengths = words.ends - words.starts
    hashes, texts = [], []
    for size in BEGINNINGS:
        fits = slice(None) if size is None else lengths >= size
        kept = Words(words.starts[fits], words.ends[fits], words.firsts)
        hashes.append(_number(hash_words(block.data, kept, seed=23 if size is None else 29, longest=size)))
        texts.append(rows[fits])
    return np.concatenate(hashes), np.concatenate(texts)


def _number(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _distinct(hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature once for each text."""
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    return hashes[new], texts[new]


def lexicon_keys() -> list[np.ndarray]:
    """The whole-word hashes of each lexicon."""
    return [word_keys(words) for words in LEXICONS.values()]


def word_keys(words: str) -> np.ndarray:
    (block,) = text_blocks(pa.array([words]))
    return _number(hash_words(block.data, find_words(block, _NO_WORD), seed=23))


def label_model(votes: np.ndarray, labels: np.ndarray, passes: int = 25) -> np.ndarray:
    """Posterior chances that each text is toxic.

    Expectation maximisation estimates how often each voter speaks up in toxic
    and in other texts.  A voter's silence says nothing, but that all are silent
    counts as a vote of its own.  The given labels are one more voter, of fixed
    accuracy, which keeps the two hidden states apart.  Voters that still agree
    beyond what the truth explains are correlated, and share the weight of one.
    """
    votes = np.column_stack([votes, ~votes.any(axis=1)]).astype(float)
    given = np.where(labels > 0, 1, -1) * np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY))
    base = (labels.sum() + 0.5) / (len(labels) + 1)
    chances, shares = labels * (2 * LABEL_ACCURACY - 1) + 1 - LABEL_ACCURACY, np.ones(votes.shape[1])
    for step in range(passes):
        on = (votes.T @ chances + 0.1) / (chances.sum() + 0.2)
        off = (votes.T @ (1 - chances) + 0.1) / ((1 - chances).sum() + 0.2)
        if step % 5 == 4:
            rest = votes - np.outer(chances, on) - np.outer(1 - chances, off)
            spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
            related = np.abs(rest.T @ rest / len(rest) / np.outer(spread, spread))
            shares = 1 / np.where(related > 0.3, related, 0).sum(axis=1).clip(1)
        logits = np.log(base / (1 - base)) + given + votes @ (shares * np.log(on / off))
        chances = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
    return chances


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = []
        for block in text_blocks(batch["text"]):
            found, text = _distinct(*word_features(block))
            features += [part.tobytes() for part in np.split(found, np.searchsorted(text, np.arange(1, block.rows)))]
        yield pa.RecordBatch.from_arrays([pa.array(features, pa.binary()), batch["label"]], ["features", "label"])


def fit_classifier(features: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> Classifier:
    """Find voters, model their votes and train the classifier on the posterior labels.

    ``features`` holds the distinct word numbers of all texts one after the
    other, ``sizes`` how many each text has.  Without labelled texts nothing is
    known, and every text scores one half.
    """
    if not len(labels):
        return Classifier(np.zeros(0, np.uint32), np.zeros(0), 1.0, 0.0)
    count = len(labels)
    keys, times = np.unique(features, return_counts=True)
    keys = keys[times >= min(RARE, count)]
    feature = np.searchsorted(keys, features).clip(0, max(0, len(keys) - 1)).astype(np.int32)
    known = keys[feature] == features if len(keys) else np.zeros(len(features), bool)
    feature, row = feature[known], np.repeat(np.arange(count, dtype=np.int32), sizes)[known]
    toxic = np.bincount(feature, labels[row], len(keys)) if len(keys) else np.zeros(0)
    total = np.bincount(feature, minlength=len(keys))
    base = (labels.sum() + 0.5) / (count + 1)
    # How far a feature's share of toxic texts lies above the base rate, in standard errors.
    excess = (toxic - base * total) / np.sqrt(total * base * (1 - base) + 1)
    lexicons = [np.flatnonzero(np.isin(keys, words)) for words in lexicon_keys()]
    strong = np.argsort(-excess, kind="stable")[:FOUND_VOTERS]
    strong = strong[(excess[strong] > 4) & (toxic[strong] > 0.6 * total[strong])]
    votes = np.zeros((count, len(strong) + len(lexicons)))
    for voter, members in enumerate([*lexicons, *strong[:, None]]):
        votes[row[np.isin(feature, members)], voter] = 1
    posterior = label_model(votes, labels)
    weighted = np.bincount(feature, posterior[row], len(keys)) if len(keys) else np.zeros(0)
    share = (posterior.sum() + 0.5) / (count + 1)
    telling = np.abs(weighted - share * total) / np.sqrt(total * share * (1 - share) + 1)
    chosen = np.sort(np.argsort(-telling, kind="stable")[:FEATURES])
    place = np.full(len(keys), -1)
    place[chosen] = np.arange(len(chosen))
    used = place[feature] >= 0
    column, row = place[feature[used]], row[used]
    weights, squares, shift = np.zeros(len(chosen)), np.full(len(chosen), 1e-8), np.log(share / (1 - share))
    for _ in range(300):
        logits = shift + np.bincount(row, weights[column], count)
        error = posterior - 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
        slope = np.bincount(column, error[row], len(chosen)) - 0.02 * weights
        squares += slope**2
        weights += 0.3 * slope / np.sqrt(squares)
        shift += 0.5 * error.mean()
    logits = shift + np.bincount(row, weights[column], count)
    scale, move = calibrate(logits, labels if labels.any() else posterior.round())
    return Classifier(keys[chosen], weights, scale, scale * shift + move)


def score_texts(texts: pa.Array, model: Classifier) -> np.ndarray:
    """The chance that each text is toxic."""
    logits = np.zeros(len(texts))
    for block in text_blocks(texts):
        hashes, rows = word_features(block)
        place = np.searchsorted(model.keys, hashes).clip(0, max(0, len(model.keys) - 1))
        known = model.keys[place] == hashes if len(model.keys) else np.zeros(len(hashes), bool)
        found, rows = _distinct(place[known], rows[known])
        logits[block.first : block.first + block.rows] = np.bincount(rows, model.weights[found], block.rows)
    return 1 / (1 + np.exp(-np.clip(model.slope * logits + model.shift, -30, 30)))


def _score_batches(batches: Iterator[pa.RecordBatch], model: Classifier) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score_texts(batch["text"], model))], ["doc_id", "score"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> Classifier:
    """Fit on about ``fit_documents`` labelled documents; ``labels`` has ``doc_id`` and ``label`` (1 toxic)."""
    rows = labelled_sample(docs, labels, fit_documents).mapInArrow(_feature_batches, "features binary, label int").toArrow()
    found = rows["features"].cast(pa.large_binary()).combine_chunks()
    sizes = pc.binary_length(found).to_numpy() // 4
    features = np.concatenate([np.zeros(0, np.uint32), *(np.frombuffer(value.as_buffer(), np.uint32) for value in found)])
    return fit_classifier(features, sizes, np.array(rows["label"].to_numpy(), float))


def score_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """Score ``text``: one row per input row with ``doc_id`` and ``score``, higher for more toxic texts.

    Null and empty texts get the score of a text without any known word.
    Repeated rows are scored alike; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(lambda batches: _score_batches(batches, model), "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: Classifier, least_score: float = 0.7) -> DataFrame:
    """The documents that score below ``least_score``, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            yield batch.filter(pa.array(score_texts(texts, model) < least_score))

    return docs.mapInArrow(keep, docs.schema)
