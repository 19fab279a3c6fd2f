"""Importance resampling, language identification and centroid clustering against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from rulegate.llm import centroids, importance, languages, queries, samples

DOCS = "doc_id long, text string, lang string, score double"
SPECIAL = [None, "", " \n", "?! ...", "One", "one ONE", "x" * 300 + " y", "Größe größe É5"]


def features(text):
    low = bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode())
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    runs = (b" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return len(words), Counter(zlib.crc32(run) % 10000 for run in runs)


def expected_draw(texts, target, percent, min_words):
    corpus, wanted = Counter(), Counter()
    for text in texts.values():
        corpus.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    rows = []
    for key, text in texts.items():
        n, counts = features(text)
        weight = sum(
            c * math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000)))) for b, c in counts.items()
        )
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((key, n, sum(counts.values()), weight, score))
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[: percent * len(able) // 100])}
    return {(*r, rank.get(r[0])) for r in rows}


def test_resampling_matches_plain_counts(spark):
    rng = random.Random(5)
    make = lambda: " ".join(rng.choice(["alpha", "Beta", "gamma", "é", "7"]) for _ in range(rng.randint(1, 60)))
    texts = dict(enumerate([*SPECIAL, "w, " * 9000, *(make() for _ in range(150))]))
    docs = spark.createDataFrame([(i, t, "en", 0.5) for i, t in texts.items()], DOCS).repartition(3)
    target = spark.createDataFrame([("alpha beta",), (None,), ("",)], "text string")
    got = {tuple(r) for r in importance.resample(docs, target, percent=10, min_words=5).collect()}
    assert got == expected_draw(texts, ["alpha beta", None, ""], 10, 5)
    assert importance.resample(docs.limit(0), target).count() == 0


def test_long_texts_are_counted_in_parts():
    rng = random.Random(6)
    text = " ".join(rng.choice(["a", "bb", "c" * 90, "É,"]) for _ in range(60_000)) + " " + "z" * 400_000 + " end"
    data = np.frombuffer(text.encode(), np.uint8)
    ((_, words, counts),) = importance.bucket_counts(data, np.array([0, len(data)]))
    n, expected = features(text)
    assert words.tolist() == [n] and {b: c for b, c in enumerate(counts[0].tolist()) if c} == dict(expected)


def test_bit_planes_give_exact_products():
    rng = np.random.default_rng(1)
    counts, gain = rng.integers(0, 3000, (7, 10_000)), rng.integers(-20_000, 20_000, 10_000)
    halves = importance.planes(np.maximum(gain, 0)), importance.planes(np.maximum(-gain, 0))
    assert (importance.plane_products(counts, halves) == counts @ gain).all()


# Made-up prose: each language has its own frequent words, those of a family share some.
VOCABULARY = {
    "en": "the and house water which garden", "de": "der und haus wasser welche garten",
    "es": "los las casa agua cuando tierra", "fr": "les des maison eau quand terre", "xx": "qqa zzu kvik zmok",
}


@pytest.fixture(scope="module")
def prose(spark):
    rng = random.Random(9)
    rows = []
    for i in range(500):
        lang = rng.choice(list(VOCABULARY))
        rows.append((i, " ".join(rng.choice(VOCABULARY[lang].split()) for _ in range(rng.randint(6, 60))), lang, 0.0))
    return spark.createDataFrame(rows, DOCS)


def test_languages_of_unseen_texts_are_found(spark, prose):
    model = languages.learn_languages(prose.where("doc_id % 3 != 1"), "doc_id", max_rows=200)
    assert set(model.languages) == {"germanic", "romance", "xx"}
    unseen = languages.identify_languages(prose.where("doc_id % 3 = 1"), model, ["doc_id", "lang", "score"]).toDF("id", "lang", "own", "found", "score")
    rows = unseen.collect()
    assert sum(r.lang == r.found for r in rows) >= 0.97 * len(rows) and all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_are_undetermined(spark, prose):
    odd = spark.createDataFrame([(1, None, None, 0.0), (2, "", None, 0.0), (3, "12 !", "en", 0.0), (3, "12 !", "en", 0.0)], DOCS)
    model = languages.learn_languages(prose, "doc_id", max_rows=50)
    assert [tuple(r)[1:] for r in languages.identify_languages(odd, model, ["doc_id"]).collect()] == [("und", 0.0)] * 4
    assert languages.learn_languages(odd, "doc_id") is None
    assert {r.lang_pred for r in languages.identify_languages(prose, None, ["doc_id"]).collect()} == {"und"}
    one = languages.learn_languages(prose.where("lang = 'de'"), "doc_id")
    assert {(r.lang_pred, r.score) for r in languages.identify_languages(prose, one, ["doc_id"]).collect()} == {("de", 1.0)}
    assert languages.identify_languages(prose.limit(0), model, ["doc_id"]).count() == 0


def test_features_of_a_text_do_not_depend_on_its_neighbours():
    import pyarrow as pa

    rng = random.Random(2)
    texts = ["".join(rng.choice("abcé X.") for _ in range(rng.randint(0, 40))) for _ in range(300)] + ["ab c" * 200_000, "ab c"]
    together = np.vstack([x for _, x in languages.describe(pa.array(texts))])
    apart = np.vstack([x for t in texts for _, x in languages.describe(pa.array([t]))])
    assert np.allclose(together, apart, atol=1e-6)


def test_labelled_sample_is_bounded_and_even(spark):
    rows = spark.range(20_000).selectExpr("id", "case when id % 50 = 0 then 'rare' when id % 50 < 45 then 'common' end as label")
    taken = samples.labelled_sample(rows, "label", "id", 600)
    assert {r[0]: r[1] for r in taken.groupBy("label").count().collect()} == {"rare": 300, "common": 300}
    assert taken.exceptAll(samples.labelled_sample(rows.repartition(7), "label", "id", 600)).count() == 0


def test_uniform_sample_is_bounded_and_repeatable(spark):
    rows = spark.range(20_000).selectExpr("id as key", "id % 50 = 0 as rare")
    drawn = samples.uniform_sample(rows, "key", 2_000)
    same = samples.uniform_sample(rows.repartition(7), "key", 2_000)
    assert drawn.count() == 2_000 and drawn.exceptAll(same).count() == 0
    assert 20 < drawn.where("rare").count() < 65
    assert samples.uniform_sample(rows, "key", 30_000).count() == 20_000
    assert samples.uniform_sample(rows.limit(0), "key", 10).count() == 0


def test_hilbert_neighbours_touch():
    axes = np.array(list(product(range(8), repeat=3)))
    keys = centroids.hilbert_keys(axes, 3)
    steps = np.abs(np.diff(axes[np.argsort(keys)], axis=0)).sum(axis=1)
    assert sorted(keys) == list(range(512)) and set(steps) == {1}


def plain_clusters(vectors, k, rounds):
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    middle = [vectors[i] for i in order[:k]]
    for turn in range(rounds + 1):
        found = {}
        for i, x in vectors.items():
            away = [sum((a - b) ** 2 for a, b in zip(x, c)) for c in middle]
            found[i] = (away.index(min(away)), min(away))
        if turn < rounds:
            for c in range(len(middle)):
                own = [vectors[i] for i in vectors if found[i][0] == c]
                middle[c] = [sum(x) // len(own) for x in zip(*own)] if own else middle[c]
    return found, middle


@pytest.mark.parametrize("size", [1.0, 3e5])
def test_clusters_match_plain_rounds(spark, size):
    rng = random.Random(4)
    rows = [(i, [size * (rng.choice([-3, 3]) + rng.gauss(0, 1)) for _ in range(3)]) for i in range(700)]
    rows += [(i, rows[0][1]) for i in range(700, 1000)]  # many copies of one vector
    odd = [(-1, None), (-2, []), (-3, [1.0, None, 2.0]), (-4, [1.0, math.nan, 2.0]), (-5, [1.0, math.inf, 2.0]), (-6, [1.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, cluster string").repartition(3)
    got = centroids.cluster_vectors(table, length=3, clusters=9, rounds=2)
    want, middle = plain_clusters({i: [math.floor(64 * x) for x in v] for i, v in rows}, 9, 2)
    assert {r.id: (r.cluster, r.distance) for r in got.assigned.collect()} == want
    assert got.centroids.tolist() == middle
    assert centroids.cluster_vectors(table.where("vec_id < 0"), length=3).assigned.count() == 0


def test_boxes_rule_out_only_centroids_that_are_never_nearest():
    rng = np.random.default_rng(3)
    middle = rng.integers(-100, 100, (16, 4))
    fewer = 0
    for _ in range(50):
        x = rng.integers(-90, 90, 4) + rng.integers(-15, 15, (40, 4))
        kept = centroids.candidates(x.min(axis=0), x.max(axis=0), middle)
        assert set(centroids.nearest(x, middle)[0]) <= set(kept)
        fewer += 16 - len(kept)
    assert fewer > 50 * 8


def test_digest_columns_of_clusters(spark, tmp_path):
    rng = random.Random(7)
    rows = [(i, [rng.gauss(0, 1) for _ in range(64)]) for i in range(60)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = queries.clustered_vectors(spark, str(tmp_path)).collect()
    vectors = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in rows}
    want, middle = plain_clusters(vectors, 16, 3)
    for r in found:
        assert (r.cluster, r.distance) == want[r.vec_id]
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)
        assert r.inertia == sum(d for _, d in want.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, middle[r.cluster])).encode()).hexdigest()
    assert len(found) == 60
