"""Clustering, decontamination and resampling on small made-up rows, compared with plain versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from showlake.llm import clustering, decontamination, importance
from tests.llm import brute

DOCS = "doc_id long, text string, n_words string, spans int"
ITEMS = "item_id long, text string, lang string"


def _by_id(df, *columns):
    rows = df.select(df.columns[0], *columns).collect()
    found = {r[0]: tuple(r[1:]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(scope="module")
def items():
    """Made-up items: long, short, empty, alike in parts, with a repeated and a missing id."""
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choices([f"w{i}" for i in range(30)], k=n))
    shared = text(15)
    out = [(i, text(rng.randint(10, 60))) for i in range(20)]
    out += [(20, shared + " " + text(9)), (21, text(5) + ", " + shared), (22, "Only THREE words"), (23, "three words")]
    return [*out, (24, ""), (25, None), (26, "é"), (3, shared), (None, text(12)), (27, text(5000)), out[0]]


@pytest.fixture(scope="module")
def texts(items):
    """Made-up documents, some with passages of the items."""
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choices([f"w{i}" for i in range(30)] + ["other", "É-é", "x" * 200], k=n))
    out = [None, "", "?!", "only three\twords", "É", "é é", "ONLY three, words", "long " * 20_000]
    for _ in range(120):
        words = brute.plain_words(rng.choice(items)[1])
        at = rng.randrange(len(words) + 1)
        out.append(f"{text(rng.randint(0, 40))}. {'-'.join(words[at : at + rng.randint(5, 30)]).upper()}\n{text(rng.randint(0, 40))}")
    return {3 * i - 50: t for i, t in enumerate(out)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in texts.items()], DOCS).repartition(4)


@pytest.mark.parametrize("block_words", [decontamination.BLOCK_WORDS, 1500])
def test_leaks(spark, docs, texts, items, block_words):
    """Also when the items fill several automata."""
    benchmark = spark.createDataFrame([(*i, "en") for i in items], ITEMS)
    found = decontamination.find_leaks(docs, benchmark, block_words=block_words)
    assert _by_id(found, "n_words", "n_hit", "items") == brute.leaks(texts, items)


def test_leaks_are_cut_out(spark):
    """Made-up texts; the second is mostly leaked."""
    item = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Before, ({item.upper()}) after it come many more words of the text itself, enough of them to stay.", "a", 1),
            (2, f"Just {item}", "a", 2), (2, "Same id, other text", None, 3), (None, None, None, 4)]
    benchmark = spark.createDataFrame([(1, item, None)], ITEMS)
    kept = decontamination.remove_leaks(spark.createDataFrame(rows, DOCS), benchmark)
    assert kept.columns == ["doc_id", "text", "n_words", "spans"]
    assert {r.spans: r.text for r in kept.collect()} == {
        1: "Before, () after it come many more words of the text itself, enough of them to stay.", 3: rows[2][1], 4: None}


def test_resampling(spark, docs, texts, items):
    target = spark.createDataFrame([(*i, "en") for i in items], ITEMS)
    found = _by_id(importance.resample(docs, target), "n_features", "weight", "score", "rank")
    assert found == brute.resample(texts, [t for _, t in items])
    assert sum(r[3] is not None for r in found.values()) >= 5


def test_resampling_prefers_texts_like_the_target(spark):
    rng = random.Random(9)
    text = lambda first: " ".join(f"w{first + rng.randrange(50)}" for _ in range(40))
    docs = spark.createDataFrame([(i, text(0 if i % 10 else 100)) for i in range(400)], "doc_id long, text string")
    target = spark.createDataFrame([(i, text(100)) for i in range(30)], "item_id long, text string")
    drawn = importance.resample(docs, target).where("rank is not null").collect()
    assert len(drawn) == 20 and all(r.doc_id % 10 == 0 for r in drawn)


def test_clusters(spark):
    rng = random.Random(8)
    centers = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(5)]
    vectors = {i: [x + rng.gauss(0, 0.4) for x in centers[i % 5]] for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 330)}  # ties
    vectors |= {400: None, 401: [0.5] * 63, 402: [0.5] * 63 + [None], 403: [0.5] * 63 + [float("nan")], 404: [float("inf")] * 64, 405: []}
    rows = spark.createDataFrame([(i, v, "clash") for i, v in vectors.items()], "vec_id long, embedding array<double>, cluster string")
    found = _by_id(clustering.cluster(rows.repartition(7)), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
    assert found == brute.clusters(vectors)


def test_few_or_no_rows(spark):
    some = spark.createDataFrame([(1, [0.5] * 64), (2, [0.5] * 64), (None, [-0.25] * 64)], "vec_id long, embedding array<float>")
    assert [r.distance for r in clustering.cluster(some).collect()] == [0, 0, 0]
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert clustering.cluster(some.where("false")).count() == 0
    assert decontamination.find_leaks(no_docs, no_items).count() == importance.resample(no_docs, no_items).count() == 0
    one = spark.createDataFrame([(1, "a b", None, 1)], DOCS)
    assert [r.n_hit for r in decontamination.find_leaks(one, no_items).collect()] == [0]
    assert [r["rank"] for r in importance.resample(one, no_items).collect()] == [None]
