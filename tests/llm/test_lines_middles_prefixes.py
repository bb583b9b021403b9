"""Line cleaning, fill-in-middle and the prefix trie against plain versions on small made-up rows."""

import collections
import hashlib
import random
import re

import pytest

from wardlens.llm.fill_in_middle import PIECE, draws, fill_in_middle, fill_in_middle_digests
from wardlens.llm.line_cleaning import clean_lines
from wardlens.llm.prefix_trie import prefix_trie, turn_keys

WORD = re.compile("[^\x20\x09-\x0d]+")


def made_up_pages():
    """Made-up texts: prose, menus, repetitions, odd white space, empty and very long ones."""
    rng = random.Random(3)
    word = lambda: rng.choice(["river", "stone", "é", "日本", "green", "a", "under", "a|b", "#x"])
    texts = [None, "", "\n\n", " \t\n", "one", "a " * 60, "same line here\n" * 4, "\r\nx\r\nx", "long " * 30_000]
    for _ in range(40):
        lines = [" ".join(word() for _ in range(rng.randint(0, 12))) + rng.choice([".", "", " ", "\r"]) for _ in range(rng.randint(1, 9))]
        texts.append("\n".join(lines + rng.sample(lines, len(lines) // 2)))
    return list(enumerate(texts, 5))


def page_counts(text):
    text, seen, again = text or "", set(), 0
    words = WORD.findall(text)
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = collections.Counter(windows)
    covered = {j for i, window in enumerate(windows) if times[window] > 1 for j in range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), again, len(covered), failed


def test_line_counts_equal_plain_counts(docs_of):
    rows = made_up_pages()
    found = {r.doc_id: r for r in clean_lines(docs_of(rows)).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == page_counts(text)
        assert not (r.base_failed and r.kept)


def test_failed_lines_go_and_hollow_documents_are_rejected(docs_of):
    prose = "The river runs under the old bridge and turns west.\nNobody has counted the stones that lie below it, or will.\n"
    menu = "Home | News | Sport | Contact\n"
    furniture = "Read more\nCopyright, all rights reserved.\n"
    unfinished = "a list of many words that never comes to its\n"
    rows = [(1, prose + menu + furniture + prose + unfinished + "\nShort title"), (2, prose + unfinished * 3 + "another list of words " * 9), (3, prose), (None, prose), (3, prose)]
    found = collections.defaultdict(list)
    for r in clean_lines(docs_of(rows)).collect():
        found[r.doc_id].append((r.text, r.kept))
    assert found[1] == [(prose + "\nShort title", False)]  # the repeated prose lies in repeated windows
    assert found[2][0][1] is False
    assert found[3] == [(prose, True)] * 2 and found[None] == [(prose, True)]
    assert clean_lines(docs_of([])).count() == 0


def plain_middle(doc_id, text, seed, spm_rate):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    first, second, _, order = draws(doc_id, seed)
    low, high = sorted((first % (len(lines) + 1), second % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    if order % 100 < spm_rate:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("seed", [1, 7])
def test_middles_move_and_texts_come_back(docs_of, seed):
    rows = made_up_pages() + [(900, "holds <M> itself\nline"), (901, "é" * PIECE + "\n" + "日" * PIECE + "\nend"), (None, "a\nb"), (None, "a\nb"), (5, None)]
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    expected, outputs = collections.Counter(), collections.Counter()
    for doc_id, text in rows:
        *facts, output = plain_middle(doc_id, text, seed, 50)
        expected[(doc_id, *facts, digest(output), digest(text))] += 1
        outputs[(doc_id, facts[1], output)] += 1
    assert collections.Counter(map(tuple, fill_in_middle_digests(docs_of(rows), seed).collect())) == expected
    assert collections.Counter(map(tuple, fill_in_middle(docs_of(rows), seed).collect())) == outputs
    assert {form for _, form, _ in outputs} == {"plain", "spm", "psm"}
    assert fill_in_middle_digests(docs_of([])).count() == fill_in_middle(docs_of([])).count() == 0


def plain_trie(conversations):
    members = collections.defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        leaves = sum(not any(len(x) == len(other) + 1 and x[:-1] == other for x in below) for other in below)
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        children = sum(len(x) == len(node) + 1 for x in below)
        parent = members[node[:-1]][0] if node else None
        rows.add((ids[0], len(node), parent, len(ids), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_of_all_beginnings(spark):
    """Made-up turns: branches at every depth, beyond one row of columns, whole copies and null values."""
    rng = random.Random(8)
    conversations = {}
    for conv_id in range(60):
        begun = conversations[rng.randrange(conv_id)] if conv_id else []
        begun = begun[: rng.randint(0, len(begun))] if rng.random() < 0.8 else begun
        conversations[conv_id] = begun + [(rng.choice(["user", "bot"]), rng.choice(["a", "bb", "é日", ""])) for _ in range(rng.choice([0, 1, 2, 9]))]
    rows = [(c, i if i else None, role, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([(*row, 1, "x") for row in rows] + [(None, 1, "user", "a", 1, "x")], "conv_id long, turn long, role string, text string, row int, node string")
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in prefix_trie(turn_keys(turns), everyone).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(conversations)
    spoken = {c: turns for c, turns in conversations.items() if turns}
    assert {tuple(r) for r in prefix_trie(turn_keys(turns)).collect()} == plain_trie(spoken)
    assert prefix_trie(turn_keys(turns.limit(0))).count() == 0
