"""Clustering and resampling against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from strata.llm import centroids, resampling
from strata.llm.span_crc import span_crcs


# --------------------------------------------------------------------------- clustering


def brute_force_clusters(vectors, clusters, rounds, seed):
    order = sorted(range(len(vectors)), key=lambda i: hashlib.sha256(f"{seed}:{vectors[i][0]}".encode()).hexdigest())
    means = [vectors[i][1] for i in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m, strict=True)), c) for c, m in enumerate(means))

    for _ in range(rounds):
        own = [[] for _ in means]
        for _, v in vectors:
            own[nearest(v)[1]].append(v)
        means = [[sum(x) // len(vs) for x in zip(*vs, strict=True)] if vs else m for m, vs in zip(means, own, strict=True)]
    return {i: nearest(v)[::-1] for i, v in vectors}, means


@pytest.mark.parametrize("spread", [0.002, 1.0])  # a small spread makes many equal distances
def test_clusters_equal_brute_force(spark, spread):
    draw = random.Random(4)
    rows = [(i, [draw.choice([-1, 0, 3]) * spread + draw.gauss(0, spread) / 4 for _ in range(5)]) for i in range(400)]
    rows += [(1000 + i, rows[0][1]) for i in range(200)]
    odd = [(2000, None), (2001, []), (2002, [1.0] * 4), (2003, [1.0, None, 1.0, 1.0, 1.0]), (2004, [math.nan] * 5), (2005, [math.inf] + [0.0] * 4), (2006, [1e30] * 5)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string").repartition(4)
    means = centroids.fit_centroids(table, clusters=9, rounds=4, dimensions=5)
    got = centroids.assign_clusters(table, means, dimensions=5).collect()
    want, want_means = brute_force_clusters([(i, [math.floor(1024 * x) for x in v]) for i, v in rows], 9, 4, centroids.SEED)
    assert means.tolist() == want_means
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want and len(got) == len(rows)
    assert {r.inertia for r in got} == {sum(d for _, d in want.values())}
    for r in got:
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, want_means[r.cluster])).encode()).hexdigest()


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [0.5] * 64), (None, [0.25] * 64), (1, [0.5] * 64)]):
        table = spark.createDataFrame(rows, schema)
        got = centroids.assign_clusters(table, centroids.fit_centroids(table)).collect()
        assert [r.distance for r in got] == [0] * sum(v is not None for _, v in rows)


# --------------------------------------------------------------------------- resampling


def test_crc_of_spans():
    data = np.frombuffer(random.Random(1).randbytes(400_000), np.uint8)
    sizes = np.array([1, 2, 3, 4, 5, 63, 64, 65, 127, 128, 129, 4097, 399_000])
    starts = np.arange(len(sizes)) * 7
    assert span_crcs(data, starts, starts + sizes).tolist() == [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(starts, sizes, strict=True)]


def features(text, run, buckets):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, run + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


@pytest.mark.parametrize("run", [1, 3])
def test_ranks_equal_brute_force(spark, run):
    draw = random.Random(2)
    vocabulary = ["The", "été", "Straße", "x" * 90, "won't", "3.14"] + [f"w{i}" for i in range(200)]
    texts = [None, "", "...", "one word-pair", "é" * 10_000] + [" ".join(draw.choices(vocabulary, k=draw.randint(5, 80))) for _ in range(200)]
    texts += [texts[-1]] * 5 + [" ".join(draw.choices(vocabulary, k=20_000))]
    target = [None, "", *(" ".join(draw.choices(vocabulary[:40], k=30)) for _ in range(20))]
    documents = spark.createDataFrame([(i, t, "a", 1) for i, t in enumerate(texts)], "doc_id long, text string, score string, words int").repartition(5)
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.importance_ranks(documents, benchmark, percent=30, run_words=run, buckets=500)
    own = [features(t, run, 500) for t in texts]
    corpus = Counter(b for _, f in own for b in f)
    wanted = Counter(b for t in target for b in features(t, run, 500)[1])
    s, t = corpus.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 500) / ((corpus[b] + 1) * (t + 500)))) for b in range(500)]
    want = {}
    for i, (_, f) in enumerate(own):
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"{resampling.SEED}:{i}".encode()).hexdigest()[:8], 16)
        want[i] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((i for i in want if own[i][0] >= 20), key=lambda i: (-want[i][2], i))
    ranks = {i: n for n, i in enumerate(able[: 30 * len(able) // 100], 1)}
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()} == {i: (*w, ranks.get(i)) for i, w in want.items()}
    drawn = resampling.draw_like_target(documents, benchmark, percent=30, run_words=run, buckets=500)
    assert drawn.columns == documents.columns and {r.doc_id for r in drawn.collect()} == set(ranks)


def test_resampling_without_documents_or_target(spark):
    schema = "doc_id long, text string"
    some = spark.createDataFrame([(1, "word " * 30), (1, "word " * 30), (None, "word " * 30), (2, None)], schema)
    none = some.limit(0)
    assert resampling.importance_ranks(none, some).count() == 0
    got = resampling.importance_ranks(some, none, percent=100)
    assert sorted(r["rank"] or 0 for r in got.collect()) == [0, 0, 1, 2]
