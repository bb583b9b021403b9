"""Token operators against the libraries that the vocabularies are made for."""

import os
import random

import numpy as np
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from wardlens.llm.bpe_transducer import read_ranks, transducer_from_ranks
from wardlens.llm.byte_bpe import StreamingDecoder, decode_ids, encode_and_decode, encode_texts, token_table
from wardlens.llm.pieces import PIECE_PATTERN, pieces
from wardlens.llm.token_counts import TokenCounter, count_tokens
from wardlens.llm.vocabulary import vocabulary_path

RANKS, TOKENIZER = vocabulary_path("byte_bpe_50k.tiktoken"), vocabulary_path("byte_bpe_50k.json")


def odd_texts(count=300):
    """Made-up texts of odd marks, spaces, digits and special strings in any order."""
    rng = random.Random(4)
    parts = ["a", "the", "ing", " ", "  ", "\n", "é", "ß", "%%%", "====", "日本", "\xa0", "\x1c", "'s", "'ll", "1", "23", "²", "_", "\t", "😀", "́", "\r\n", "<|endoftext|>", "x" * 70]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(count)]
    return [None, "", *texts, " ".join(texts) * 5, "ab" * 50_000]


@pytest.fixture(scope="module")
def library():
    ranks = read_ranks(open(RANKS, "rb").read())
    return tiktoken.Encoding("own", pat_str=PIECE_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoding_equals_library_and_decodes_to_the_text(docs_of, library):
    texts = dict(enumerate(odd_texts()))
    docs = docs_of(list(texts.items()))
    rows = decode_ids(encode_texts(docs, RANKS), RANKS).collect()
    assert sorted(encode_and_decode(docs, RANKS).collect()) == sorted(rows)
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.decoded == text


def test_texts_split_alike_in_and_beyond_the_western_characters():
    characters = [chr(code) for code in range(256)]
    texts = [f"a {first}{second} 1" for first in characters for second in characters]
    for text in [*texts, *(text + "日" for text in texts[::7])]:
        assert pieces(text) == regex.findall(PIECE_PATTERN, text)


def test_states_may_be_forgotten(library):
    transducer = transducer_from_ranks(open(RANKS, "rb").read())
    transducer.most_states = 50
    for word in " internationalisation counterrevolutionary straße ========== unquestionably".split(" ") * 3:
        assert transducer.encode(word.encode()) == library.encode_ordinary(word)


def test_decoder_waits_for_whole_characters(library):
    ids = library.encode_ordinary("a😀 日本語é")
    decoder = StreamingDecoder(token_table(open(RANKS, "rb").read()))
    fed = [decoder.feed(np.array([number])) for number in ids]
    assert "".join(fed) + decoder.feed(np.array([], int), final=True) == "a😀 日本語é"
    assert "�" not in "".join(fed)


def test_counts_equal_library(docs_of):
    library = Tokenizer.from_file(TOKENIZER)
    texts = dict(enumerate(odd_texts()))
    rows = count_tokens(docs_of(list(texts.items())), TOKENIZER).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
    assert len(rows) == len(texts)


@pytest.mark.parametrize("chunk", [1, 3, 17, 100])
def test_chunk_size_does_not_change_counts(chunk):
    counter = TokenCounter(open(TOKENIZER, "rb").read())
    for text in odd_texts(60)[1:-1]:
        assert counter.count(text, chunk) == counter.count(text, 10**9)


def test_no_rows(docs_of):
    assert encode_texts(docs_of([]), RANKS).count() == 0
    assert count_tokens(docs_of([]), TOKENIZER).count() == 0
    assert os.path.exists(RANKS)
