from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents, sentences
from trendlens.llm.cover_tree import link_vectors
from trendlens.llm.simhash import fingerprint, keep_one_per_group, near_duplicate_groups


def components(nodes, links):
    """Smallest node reachable from each, by brute force."""
    label = {x: x for x in nodes}
    while True:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
        if not changed:
            return label


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    parts = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near_copies():
    words = [f"w{k}" for k in range(200)]
    base = sentences(words, 12, 300, seed=1)
    rng = random.Random(2)
    copies = []
    for text in base[:6]:
        for _ in range(8):
            parts = text.split()
            parts[rng.randrange(300)] = "changed"
            copies.append(" ".join(parts))
    return [*ODD_TEXTS, *base, *copies, *base[:3]]


def test_fingerprint_equals_plain_count():
    for text in near_copies():
        assert fingerprint(text) == plain_fingerprint(text)


def test_groups_equal_all_pairs(spark):
    texts = near_copies()
    prints = [plain_fingerprint(t) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = components(range(len(texts)), links)
    got = {r.id: r.component_id for r in near_duplicate_groups(documents(spark, texts)).collect()}
    assert got == expected


def test_keep_one_per_group_with_repeated_and_null_ids(spark):
    docs = documents(spark, near_copies())
    odd = docs.limit(3).withColumn("doc_id", F.lit(None).cast("long"))
    kept = keep_one_per_group(docs.unionByName(docs.where("doc_id = 0")).unionByName(odd))
    groups = near_duplicate_groups(docs).select("component_id").distinct()
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(r[0] for r in groups.collect())
    assert kept.where("doc_id is null").count() == 3


def test_empty_documents(spark):
    docs = documents(spark, ["x"]).limit(0)
    assert near_duplicate_groups(docs).count() == keep_one_per_group(docs).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 8))
    near = np.repeat(centres[:10], 15, axis=0) + rng.normal(size=(150, 8)) * 0.15
    good = np.concatenate([centres, near, near[:5], 3 * near[5:9]]).astype(np.float32)
    bad = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0]]
    unit = good.astype(float) / np.linalg.norm(good.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    expected = components(range(len(good)), np.argwhere(linked).tolist())
    rows = [*good.tolist(), *bad]
    for parts in (8192, 32):  # one part, and many parts that are compared pairwise
        got = {r.id: (r.n_links, r.component_id) for r in link_vectors(vectors(spark, rows), part_rows=parts).collect()}
        assert len(got) == len(rows)
        for k in range(len(rows)):
            assert got[k] == ((linked[k].sum(), expected[k]) if k < len(good) else (0, k))


def test_vectors_on_a_line_are_pruned_and_exact(spark):
    angles = np.linspace(0, np.pi, 400)
    rows = np.stack([np.cos(angles), np.sin(angles)], axis=1).astype(np.float32)
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    counts = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = {r.id: r.n_links for r in link_vectors(vectors(spark, rows.tolist()), part_rows=50).collect()}
    assert [got[k] for k in range(400)] == counts.tolist()


def test_no_comparable_vectors(spark):
    assert [r.n_links for r in link_vectors(vectors(spark, [None, [0.0]])).collect()] == [0, 0]
    assert link_vectors(vectors(spark, [None]).limit(0)).count() == 0


def test_vectors_of_every_length_are_linked(spark):
    rows = [(k, [1.0, float(k), 0.0]) for k in range(5)] + [(10, [1.0, 2.0]), (11, [1.0, 2.0]), (12, [2.0, 4.1]), (13, [-1.0, 0.0])]
    found = {r.id: (r.n_links, r.component_id) for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert [found[k] for k in range(10, 14)] == [(2, 10), (2, 10), (2, 10), (0, 13)]
