"""Clusters of embeddings and differences between sources against plain versions, over made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from bazaar.llm import centroid_search, divergence


def plain_clusters(vectors, count, rounds):
    """(cluster, squared distance) of every vector and the centroids, by comparing with all centroids each round."""
    order = sorted(vectors, key=lambda v: hashlib.sha256(f"2:{v[0]}".encode()).hexdigest())
    centroids = [v[1] for v in order[:count]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(x, c, strict=True)), k) for k, c in enumerate(centroids))[::-1] for _, x in vectors]

    for _ in range(rounds):
        members = defaultdict(list)
        for (cluster, _), (_, x) in zip(assign(), vectors, strict=True):
            members[cluster].append(x)
        centroids = [[sum(c) // len(members[k]) for c in zip(*members[k], strict=True)] if k in members else c for k, c in enumerate(centroids)]
    return assign(), centroids


@pytest.mark.parametrize(("count", "rounds", "spread"), [(12, 5, 0.4), (40, 3, 0.02), (1, 2, 1.0), (9, 4, 0.0)])
def test_clusters_match_a_full_search(spark, count, rounds, spread):
    rng = np.random.default_rng(count)
    centers = rng.normal(size=(7, 8))
    x = [[float(v) for v in np.float32(centers[k % 7] + rng.normal(size=8) * spread)] for k in range(300)]
    x[20:30] = [x[3]] * 10
    odd = [None, [], [1.0] * 7, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1e30] * 8]
    table = spark.createDataFrame([(k, v, "clash") for k, v in enumerate(x + odd)], "vec_id long, embedding array<float>, cluster string").repartition(3)
    got = centroid_search.cluster_vectors(table, count, rounds, dimensions=8).collect()
    whole = [(k, [int(np.floor(256 * c)) for c in v]) for k, v in enumerate(x)]
    found, centroids = plain_clusters(whole, count, rounds)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got} == dict(enumerate(found))
    inertia = Counter()
    for cluster, distance in found:
        inertia[cluster] += distance
    for r in got:
        shown = ",".join(map(str, centroids[r["cluster"]]))
        assert (r["cluster_inertia"], r["inertia"], r["centroid_sha256"]) == (inertia[r["cluster"]], sum(inertia.values()), hashlib.sha256(shown.encode()).hexdigest())


def test_clusters_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(5, [0.5] * 64), (None, [0.25] * 64)], "vec_id long, embedding array<double>")
    got = centroid_search.cluster_vectors(table).collect()
    assert sorted(r["distance"] for r in got) == [0, 0] and len({r["cluster"] for r in got}) == 2
    assert centroid_search.cluster_vectors(table.limit(0)).count() == 0


def made_up_texts(rng, n):
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 3))) for _ in range(200)]
    rows = []
    for _ in range(n):
        source = rng.choice(["s1", "s2", "s2", "Ž", None])
        lang = rng.choice(["aa", "aa", "bb", None])
        favourites = words[: 40 if source == "s1" else 160]
        rows.append((" ".join(rng.choice(favourites) + rng.choice(["", ".", "1", "X"]) for _ in range(rng.randint(0, 60))), lang, source))
    return rows + [(None, "aa", "s3"), ("", "cc", "s1"), ("12 !", "cc", "s2"), ("ab " * 3000, "aa", "s1"), ("only", "dd", "s1")]


def plain_divergence(rows, least, top):
    counts, texts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in [[v or "" for v in r] for r in rows]:
        found = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts[lang, source].update(found)
        texts[lang].update(set(found))
    out = []
    for lang, source in counts:
        kept = [t for t, n in texts[lang].items() if n >= least]

        def shares(groups, kept=kept):
            total = sum(sum(counts[g][t] for t in kept) for g in groups)
            return {t: 1 + 10**9 * (sum(counts[g][t] for g in groups) + 5) // (total + 5 * len(kept)) for t in kept}

        own, others = shares([(lang, source)]), [s for other, s in counts if other == lang and s != source]
        pairs = [(-sum(abs(own[t] - p) for t, p in shares([(lang, s)]).items()), s) for s in others]
        common = shares([g for g in counts if g[0] == lang])
        terms = [(common[t] - own[t], t) for t in kept if counts[lang, source][t] and own[t] > common[t]]
        for part, items in (("pair", pairs), ("term", terms)):
            items = sorted(items, key=lambda i: (i[0], i[1].encode()))[: top if part == "term" else None]
            out += [(lang, source, part, item, -value, rank + 1) for rank, (value, item) in enumerate(items)]
    return sorted(out)


def test_divergence_matches_a_plain_version(spark, monkeypatch):
    rows = made_up_texts(random.Random(4), 400)
    table = spark.createDataFrame([(*r, 0) for r in rows], "text string, lang string, source string, terms int").repartition(3)
    want = plain_divergence(rows, 10, 20)
    assert {r[2] for r in want} == {"pair", "term"}
    assert sorted(map(tuple, divergence.source_divergence(table, 10, 20).collect())) == want
    monkeypatch.setattr(divergence, "SEGMENT_TERMS", 16)
    monkeypatch.setattr(divergence, "CELL_GROUPS", 2)
    assert sorted(map(tuple, divergence.source_divergence(table, 10, 20).collect())) == want
    assert divergence.source_divergence(table.limit(0)).count() == 0


def test_shares_of_very_frequent_terms():
    counts = np.array([0, 7, 10**12, 3 * 10**14])
    total, terms = 5 * 10**14, 10**7
    assert divergence.share(counts, total, terms).tolist() == [1 + 10**9 * (int(c) + 5) // (total + 5 * terms) for c in counts]
