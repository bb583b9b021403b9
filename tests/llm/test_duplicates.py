"""Duplicate operators against brute-force versions on small made-up texts."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from wardlens.llm.components import connected_components
from wardlens.llm.exact_duplicates import chunk_borders, exact_duplicates
from wardlens.llm.near_duplicates import near_duplicates, probes_needed
from wardlens.llm.repeated_spans import _path_batches, remove_repeated_spans

SPACE = re.compile("[\x20\x09-\x0d]+")


def words_of(text):
    return [word for word in SPACE.split(text or "") if word]


def odd_texts():
    """Made-up texts: passages shared between and within texts, copies with edits, empty and repetitive ones."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["é", "日本", "A", "a"]
    make = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, long = make(45), make(3000)
    texts = [None, "", " \n\t ", "one", "One", "one two", "a " * 100, "a\n" * 60, " ".join(long), " ".join(long)]
    for _ in range(12):
        base = make(rng.randint(30, 200))
        texts.append(" ".join(base))
        for _ in range(3):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
        cut = rng.randrange(len(base))
        texts.append(" ".join(base[:cut] + passage[rng.randint(0, 10) :] + base[cut:]))
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


def kept_words(rows, window):
    """Each word that no later occurrence of a window covers."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        words = words_of(text)
        gone = set()
        for start in range(len(words) - window + 1):
            edge = tuple(words[start : start + window])
            if edge in seen:
                gone.update(range(start, start + window))
            seen.add(edge)
        result[doc_id] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    return result


@pytest.mark.parametrize("window", [8, 20])
def test_repeated_spans_equal_brute_force(docs_of, window):
    rows = odd_texts()
    found = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeated_spans(docs_of(rows), window).collect()}
    assert found == kept_words(rows, window)
    assert sum(removed for _, _, removed in found.values()) > 500


def test_repeated_spans_of_odd_rows(docs_of):
    text = " ".join(f"t{i}" for i in range(30))
    found = remove_repeated_spans(docs_of([(1, text), (1, text), (2, text), (None, text), (3, None)])).collect()
    assert sorted(((r.doc_id or 0), r.n_words, r.n_removed) for r in found) == [(0, 30, 0), (1, 30, 0), (1, 30, 0), (2, 30, 30), (3, 0, 0)]
    assert remove_repeated_spans(docs_of([])).count() == 0


def test_windows_repeat_only_if_their_whole_hashes_agree():
    """Made-up hashes of one anchor: the second differs from the first in its last byte, the third equals the first."""
    hashes = [bytes(8), bytes(7) + b"\1", bytes(8)]
    numbers = [pa.array([5] * 3, pa.int64()), pa.array([1, 2, 3], pa.int64()), pa.array([0] * 3, pa.int32()), pa.array([0] * 3, pa.int32())]
    pieces = pa.RecordBatch.from_arrays([*numbers, pa.array(hashes, pa.binary())], ["anchor", "doc_id", "start", "lead", "edges"])
    assert [doc_id for batch in _path_batches(iter([pieces])) for doc_id in batch["doc_id"].to_pylist()] == [3]


def test_exact_duplicates_equal_grouping_by_text(docs_of):
    rows = odd_texts() + [(500, "x" * 200_000), (501, "x " * 200_000), (502, None)]
    groups = {}
    for doc_id, text in rows:
        groups.setdefault("".join(words_of(text)), []).append((-len(text or ""), doc_id))
    expected = {
        doc_id: (min(group)[1], len(group), min(group)[1] == doc_id, hashlib.sha256(key.encode()).hexdigest())
        for key, group in groups.items()
        for _, doc_id in group
    }
    found = exact_duplicates(docs_of(rows)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected


def test_exact_duplicates_of_odd_rows(docs_of):
    found = exact_duplicates(docs_of([(None, "a b"), (7, "ab"), (7, "ab"), (None, "lone")])).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found) == [
        (0, 0, 1, True),
        (0, 7, 3, False),
        (7, 7, 3, True),
        (7, 7, 3, True),
    ]
    assert exact_duplicates(docs_of([])).count() == 0


def test_chunks_depend_on_content_only():
    rng = random.Random(1)
    data = bytes(rng.randrange(97, 122) for _ in range(60_000))
    chunks = lambda x: {x[a:b] for a, b in zip([0, *chunk_borders(x)], chunk_borders(x))}
    assert b"".join(data[a:b] for a, b in zip([0, *chunk_borders(data)], chunk_borders(data))) == data
    assert len(chunks(data) & chunks(b"inserted" + data)) >= len(chunks(data)) - 2 > 5


def components_of(rows, percent):
    """The least id that links of all pairs lead to."""
    sets = {}
    for doc_id, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(text)]
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    least = {i: i for i in sets}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                least[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_brute_force(docs_of, percent):
    rows = odd_texts()
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs_of(rows), percent).collect()}
    assert found == components_of(rows, percent)
    assert sum(not kept for _, _, kept in found.values()) > 15


def test_large_group_of_altered_copies_keeps_its_links(docs_of):
    """Copies that each differ from the original elsewhere are linked through it only."""
    base = [f"b{i}" for i in range(120)]
    rows = [(i, " ".join(f"x{i}" if j in (7 * i % 60, 60 + 11 * i % 60) else w for j, w in enumerate(base))) for i in range(40)]
    rows += [(90, " ".join(base)), (91, "quite another text of some words"), (None, " ".join(base)), (92, None)]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs_of(rows), 85).collect()}
    assert found.pop(None) == (116, None, True)
    assert found == components_of([row for row in rows if row[0] is not None], 85)


def test_copies_linked_only_among_themselves_keep_their_links(docs_of):
    """Pairs of copies share their edits with each other only, and lie too far from the original to be linked with it."""
    base = [f"b{i}" for i in range(100)]
    rows = [(1, " ".join(base))]
    for pair in range(20):
        edits = {(17 * pair + 23 * k) % 100: f"x{pair}.{k}" for k in range(5)}
        copy = [edits.get(j, word) for j, word in enumerate(base)]
        rows += [(10 + 2 * pair, " ".join(copy)), (11 + 2 * pair, " ".join([*copy, "end"]))]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs_of(rows), 85).collect()}
    assert found == components_of(rows, 85)
    assert sum(not kept for _, _, kept in found.values()) == 20


def test_probed_differences_always_meet_a_similar_set():
    rng = random.Random(9)
    met = 0
    for _ in range(20_000):
        percent, pivot = rng.choice([50, 70, 85]), set(range(rng.randint(3, 30)))
        a, b = (pivot ^ {rng.randrange(40) for _ in range(rng.randint(0, 12))} for _ in range(2))
        b = a ^ {rng.randrange(40) for _ in range(rng.randint(0, 3))} if rng.random() < 0.7 else b
        similar = lambda x, y: 100 * len(x & y) >= percent * len(x | y)
        if a != b and a != pivot and similar(a, b) and not similar(b, pivot):
            probes = rng.sample(sorted(a ^ pivot), len(a ^ pivot))[: probes_needed(len(a ^ pivot), len(a), len(pivot), percent)]
            assert set(probes) & (b ^ pivot)
            met += 1
    assert met > 500


def test_near_duplicates_of_nothing(docs_of):
    assert near_duplicates(docs_of([])).count() == 0
    assert near_duplicates(docs_of([(1, None), (2, "")])).where("kept and n_shingles = 0").count() == 2


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(0, 60)]
    star = [(100, i) for i in range(101, 120)]
    links = spark.createDataFrame(path[::-1] + star + [(200, 200)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 120)}
