"""Classifiers by held-out accuracy on made-up texts; search by brute force; mixing by its targets."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wardlens.llm.mixing import draw_chances, draw_mixture, mix_chances, rake
from wardlens.llm.quality import fit_field, marginals, score_quality, score_texts
from wardlens.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from wardlens.llm.vector_search import nearest_neighbours
from wardlens.llm.widespread_lines import remove_widespread_lines, widespread_lines


def made_up_texts(count, seed):
    """Made-up documents: good lines, or mostly shouted ones; every fifth holds insults."""
    rng = random.Random(seed)
    vocabulary = ["river", "stone", "walks", "green", "under", "light", "seven", "quiet", "paper", "window"]
    rows = []
    for i in range(count):
        good, toxic = i % 3 > 0, i % 5 == 0
        lines = []
        for _ in range(rng.randint(2, 9)):
            words = rng.choices(vocabulary, k=rng.randint(4, 12))
            if toxic:
                words[rng.randrange(len(words))] = rng.choice(["idiot", "moron", "scum", "vexogar", "vexolin"])
            lines.append(" ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words))
        rows.append((i, "\n".join(lines), int(good), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def labelled(spark, docs_of):
    rows = made_up_texts(600, 3)
    labels = lambda column: spark.createDataFrame([(r[0], r[column]) for r in rows if r[0] % 2] + [(None, 1), (1, None)], "doc_id long, label int")
    odd = [(9000, None), (9001, ""), (None, "river"), (9002, "word " * 50_000)]
    return rows, docs_of([(r[0], r[1]) for r in rows] + odd), labels


def accuracy(found, rows, column, threshold=0.5):
    scores = {r.doc_id: r.score for r in found}
    assert all(0 <= score <= 1 for score in scores.values())
    assert {9000, 9001, 9002, None} <= scores.keys()
    return np.mean([(scores[r[0]] >= threshold) == r[column] for r in rows if not r[0] % 2])


def test_quality_of_texts_not_learned_from(labelled):
    rows, docs, labels = labelled
    assert accuracy(score_quality(docs, labels(2)).collect(), rows, 2) > 0.95


def test_toxicity_of_texts_not_learned_from(labelled):
    rows, docs, labels = labelled
    model = fit_toxicity(docs, labels(3))
    assert accuracy(score_toxicity(docs, model).collect(), rows, 3, 0.7) > 0.95
    left = drop_toxic(docs, model)
    assert left.columns == docs.columns
    assert left.count() < docs.count()


def test_classifiers_without_labels_or_rows(spark, docs_of):
    none = spark.createDataFrame([], "doc_id long, label int")
    docs = docs_of([(1, "some text"), (2, None)])
    assert score_quality(docs, none).count() == 2
    assert {r.score for r in score_toxicity(docs, fit_toxicity(docs, none)).collect()} == {0.5}
    assert score_quality(docs_of([]), none).count() == 0


def test_marginals_equal_sums_over_all_labellings():
    rng = np.random.default_rng(0)
    scores, transitions = rng.normal(size=7), rng.normal(size=(2, 2))
    found, _ = marginals(scores, np.array([0, 3, 3, 7]), transitions)
    for first, last in ((0, 3), (3, 7)):
        size = last - first
        weight, good = 0.0, np.zeros(size)
        for states in np.ndindex(*[2] * size):
            total = sum(s * scores[first + i] for i, s in enumerate(states)) + sum(transitions[a, b] for a, b in zip(states, states[1:]))
            weight += np.exp(total)
            good += np.exp(total) * np.array(states)
        assert np.allclose(found[first:last], good / weight)


def test_one_bad_line_among_good_ones_costs_its_share():
    rows = made_up_texts(300, 8)
    field = fit_field(pa.array([r[1] for r in rows]), np.array([r[2] for r in rows]))
    good = "\n".join(["river stone walks green under light."] * 9)
    clean, mixed, bad = score_texts(pa.array([good, good + "\nLIGHT!! SEVEN!! QUIET!!", "LIGHT!! SEVEN!! QUIET!! PAPER!!"]), field)
    assert clean >= mixed > bad


def test_search_finds_nine_in_ten_neighbours(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 24))
    vectors = centres[rng.integers(40, size=4000)] + 0.7 * rng.normal(size=(4000, 24))
    vectors[500:520] = vectors[0]
    rows = [(i, vector.tolist(), "x") for i, vector in enumerate(vectors)]
    odd = [(-50, None, ""), (-100, [0.0] * 24, ""), (-150, [float("nan")] * 24, ""), (-200, [None] * 24, ""), (None, [1.0] * 24, ""), (-250, [1.0], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank string").repartition(5)
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    size = np.linalg.norm(vectors, axis=1)
    hits = 0
    assert found.keys() == set(range(0, 4000, 50))
    for query, ranked in found.items():
        cosine = np.round(vectors @ vectors[query] / size / size[query], 12)
        cosine[query] = -2
        best = np.lexsort((np.arange(4000), -cosine))[:5]
        assert sorted(ranked) == [1, 2, 3, 4, 5]
        assert all(abs(cosine[vec_id] - score) < 1e-9 for vec_id, score in ranked.values())
        hits += len({vec_id for vec_id, _ in ranked.values()} & set(best.tolist()))
    assert [found[0][rank][0] for rank in range(1, 6)] == [500, 501, 502, 503, 504]
    assert hits >= 0.9 * 5 * len(found)


def test_search_finds_nine_in_ten_neighbours_without_clusters(spark):
    vectors = np.random.default_rng(4).normal(size=(3000, 32))
    table = spark.createDataFrame([(i, vector.tolist()) for i, vector in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine = units[::20] @ units.T
    cosine[np.arange(150), np.arange(0, 3000, 20)] = -2
    true = {(20 * query, int(i)) for query, row in enumerate(np.argsort(-cosine, axis=1)[:, :5]) for i in row}
    assert len(found & true) >= 0.9 * len(true)


def test_search_of_few_rows(spark):
    schema = "vec_id long, embedding array<double>"
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [2.0, 2.0])], schema)
    found = nearest_neighbours(few, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id) for r in found] == [(1, 1), (2, 2)]
    assert nearest_neighbours(spark.createDataFrame([], schema), F.col("vec_id") == 0).count() == 0


def test_raking_meets_all_margins():
    rng = np.random.default_rng(1)
    members = [np.repeat(np.arange(4), 6), np.tile(np.repeat(np.arange(3), 2), 4), np.tile(np.arange(2), 12)]
    tokens, targets = rng.uniform(1, 100, 24), [np.array([0.1, 0.2, 0.3, 0.4]), np.array([0.5, 0.3, 0.2]), np.array([0.4, 0.6])]
    factors = rake(tokens, members, targets)
    for member, target in zip(members, targets):
        assert np.allclose(np.bincount(member, tokens * factors) / tokens.sum(), target, atol=1e-6)
    chances = draw_chances(tokens, factors, 0.5)
    assert abs((tokens * chances).sum() / tokens.sum() - 0.5) < 1e-6 and chances.max() <= 1


def test_mixture_lifts_small_sources(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices("abcdefgh", k=40)), "en", "big" if i % 20 else "small") for i in range(4000)]
    rows += [(9000, None, None, None), (9001, "a b c", None, None), (None, "a b", "en", "big"), (9002, "", "en", "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("drawn", F.lit("x"))
    found = mix_chances(docs, power=0.5, keep=0.5).collect()
    assert len(found) == len(rows)
    share = lambda source: np.mean([r.drawn for r in found if r.source == source and r.tokens])
    assert share("small") > 1.5 * share("big")
    assert abs(sum(r.tokens for r in found if r.drawn) / sum(r.tokens for r in found) - 0.5) < 0.05
    drawn = draw_mixture(docs, power=0.5, keep=0.5)
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == {r.doc_id for r in found if r.drawn and r.doc_id is not None}
    assert mix_chances(docs.limit(0)).count() == 0


def test_mixture_lifts_each_language_by_itself(spark):
    """Rare languages, and documents without one, are weighted by their own size."""
    rng = random.Random(9)
    langs = ["en"] * 60 + ["de"] * 30 + ["da"] * 4 + ["pl"] * 4 + [None] * 2
    rows = [(i, " ".join(rng.choices("abcdefgh", k=40)), langs[i % 100], "s") for i in range(3000)]
    found = mix_chances(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), power=0.7, keep=0.3).toPandas()
    mean = {lang: group.chance.mean() for lang, group in found.groupby(found.lang.fillna("none"))}
    assert mean["none"] > 1.1 * mean["da"] > 1.1 * 1.5 * mean["de"] > 1.1 * 1.5 * mean["en"]


def test_drawn_tokens_meet_the_targets(spark):
    """Some sources are too small for their target and are drawn whole; all others reach it."""
    rng = random.Random(10)
    rows = []
    for i in range(4000):
        source = f"small{i % 200 // 10}" if i % 10 == 0 else rng.choice(["hot", "hot", "warm", "mild"])
        rows.append((i, " ".join(rng.choices("abcdefgh", k=40)), "en" if rng.random() < (0.9 if source == "hot" else 0.5) else "fr", source))
    found = mix_chances(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), power=0.6, keep=0.6).toPandas()
    found["expected"] = found.tokens * found.chance
    assert found.chance.max() <= 1
    for margin in ("source", "lang", "topic"):
        sums = found.groupby(margin)[["tokens", "expected"]].sum()
        low, high = 0.0, 1e9
        for _ in range(200):
            scale = (low + high) / 2
            target = np.minimum(sums.tokens, scale * sums.tokens**0.6)
            low, high = (scale, high) if target.sum() < 0.6 * sums.tokens.sum() else (low, scale)
        assert np.allclose(sums.expected, target, rtol=0.01), margin


def test_topics_are_learned_from_all_texts(spark):
    """Seven rare subjects among many short texts, whose groups must not depend on how the rows are dealt."""
    rows = [(n, f"common words {n % 7} in every text", "en", "a") for n in range(12_000)]
    rows += [(20_000 + n, " ".join(f"subject{n // 3}word{k}" for k in range(40)), "en", "a") for n in range(21)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    topics = [{r.doc_id: r.topic for r in mix_chances(docs.repartition(parts)).collect()} for parts in (2, 5)]
    assert topics[0] == topics[1]
    rare = [{topics[0][20_000 + 3 * subject + n] for n in range(3)} for subject in range(7)]
    assert all(len(found) == 1 for found in rare) and len(set.union(*rare)) == 7
    assert not set.union(*rare) & {topics[0][n] for n in range(12_000)}


def test_lines_on_many_sites_go(spark):
    """Site counts around the threshold, a common line on few sites, and copies of a whole document."""
    rows = []
    for site in range(40):
        lines = [f"own line number {site} of this page", "much text of its own " * 12 + str(site), "Read more"]
        lines += [f"shared by {n} sites in all" for n in (5, 7, 8, 9, 12, 30) if site < n]
        rows.append((site, "\n".join(lines), f"site{site}"))
        rows.append((100 + site, f"on one site only\nthe page {site} of one site", "site0"))
        rows.append((200 + site, "a whole document that was copied\nto many sites as it is", f"site{site}"))
    rows += [(900, None, "site1"), (901, "", None), (None, "shared by 30 sites in all\n" + "long rest " * 9, "site2"), (902, "shared by 30 sites in all", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("line", F.lit(1)).repartition(4)
    assert widespread_lines(docs).count() == 4 + 2 + 1
    cut = remove_widespread_lines(docs)
    assert cut.columns == docs.columns and cut.count() == len(rows)
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert texts[20].split("\n") == ["own line number 20 of this page", "much text of its own " * 12 + "20"]
    assert texts[7].split("\n")[2:] == []
    assert texts[6].split("\n")[2:] == ["shared by 7 sites in all"]
    assert texts.pop(902) == ""
    for doc_id, text, _ in rows:
        if doc_id in texts and (doc_id is None or doc_id >= 100):
            assert texts[doc_id] == text


def test_short_lines_on_many_sites_go(spark):
    """Lines of few characters count like others, blank ones between paragraphs stay."""
    own = [" ".join(f"w{site}x{i}" for i in range(20)) for site in range(9)]
    rows = [(site, f"{own[site]}\n\r\n\nRead more\r\n联系我们\n{'few sites' if site < 7 else 'end'}", f"site{site}") for site in range(9)]
    texts = {r.doc_id: r.text for r in remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert texts == {site: f"{own[site]}\n\r\n\n{'few sites' if site < 7 else 'end'}" for site in range(9)}


def test_short_pages_lose_boilerplate_and_copies_stay(spark):
    """Most of each page is boilerplate; only the pages of the last site are copied."""
    shared = "a long line of terms that every site shows below its pages\nand another one about its cookies"
    own = [" ".join(f"w{site}x{i}" for i in range(8)) for site in range(12)]
    rows = [(site, f"{own[site]}\n{shared}", f"site{site}") for site in range(12)] + [(50, f"{own[11]}\n{shared}", "site3")]
    texts = {r.doc_id: r.text for r in remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert texts == {site: own[site] for site in range(11)} | {11: rows[11][1], 50: rows[11][1]}


def test_pipeline_stages_take_what_is_left(spark, docs_of, tmp_path):
    rows = made_up_texts(300, 5)
    long = " ".join(f"w{i}" for i in range(80))
    docs = docs_of([(r[0], r[1]) for r in rows] + [(1000, long), (1001, long + " end"), (1002, None)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
        assert kept.count() <= before
    result = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in result.collect()}
    assert ids and not ids & {r[0] for r in rows if r[3]} and 1001 not in ids
