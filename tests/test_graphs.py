"""Graph jobs against brute-force Python versions (union-find, all-pairs Jaccard, dense PageRank)."""

from collections import defaultdict

import numpy as np
import pytest

from tests.oracle import duck_rows
from trendlens import jobs
from trendlens.operators.graph import connected_components
from trendlens.operators.similarity import candidate_pairs, equal_sets, jaccard_pairs
from trendlens.plans.graphs import channel_tag_similarity_components
from trendlens.plans.reports_sql import TYPED_FEED_SQL
from trendlens.plans.tags_sql import _TAGS


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_on_a_long_chain(spark):
    # A path of 300 nodes plus a separate pair and a lone node.
    chain = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(299)] + [("x1", "x2")]
    nodes = spark.createDataFrame([(n,) for e in chain for n in e] + [("lone",)], "node string")
    edges = spark.createDataFrame(chain, "src string, dst string")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got["n0299"] == "n0000" and got["x2"] == "x1" and got["lone"] == "lone"
    assert len(set(got.values())) == 3


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_channel_identity_groups(spark, request, tables):
    d = request.getfixturevalue(tables)
    pairs = duck_rows(d, "SELECT DISTINCT video_id, channel_title FROM trend_snapshots WHERE channel_title IS NOT NULL")
    by_video = defaultdict(list)
    for v, t in pairs:
        by_video[v].append(t)
    titles = {t for _, t in pairs}
    edges = [(ts[0], t) for ts in by_video.values() for t in ts[1:]]
    comp = _union_find(titles, edges)
    sizes = defaultdict(int)
    for c in comp.values():
        sizes[c] += 1
    videos = defaultdict(int)
    for _, t in pairs:
        videos[t] += 1
    expected = {(t, comp[t], sizes[comp[t]], videos[t]) for t in titles}
    got = {tuple(r) for r in jobs.channel_identity_groups(spark, d).collect()}
    assert got == expected


def test_jaccard_pairs_match_all_pairs(spark):
    # Small made-up sets with overlaps at, above and below the threshold.
    sets = {
        "a": {"x", "y", "z", "w"}, "b": {"x", "y", "z"}, "c": {"x", "q"}, "d": {"x", "y", "q", "r"},
        "e": {"m"}, "f": {"m", "n"}, "g": {"p", "q", "r", "s", "t", "u"}, "h": {"p", "q", "r"},
    }
    members = spark.createDataFrame([(k, t) for k, v in sets.items() for t in v], "set_id string, token string")
    got = {(r.a, r.b) for r in jaccard_pairs(members, 0.5).collect()}
    keys = sorted(sets)
    expected = {(a, b) for i, a in enumerate(keys) for b in keys[i + 1:]
                if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.5}
    assert got == expected


def test_sets_with_little_in_common_are_no_candidates(spark):
    # 200 made-up sets of 20 tokens: one of five that 40 sets share, the others common to all or the set's own.
    sets = {f"s{i:03d}": {f"shared{i % 5}", *(f"all{k}" for k in range(6)), *(f"own{i}-{k}" for k in range(13))}
            for i in range(200)}
    sets["s200"] = sets["s000"] - {"own0-0"} | {"other"}
    members = spark.createDataFrame([(k, t) for k, v in sets.items() for t in v], "set_id string, token string")
    assert [(r.a, r.b) for r in candidate_pairs(members, 0.3).collect()] == [("s000", "s200")]
    assert [tuple(r) for r in jaccard_pairs(members, 0.3).collect()] == [("s000", "s200", 19 / 21)]


def test_equal_sets_have_one_first(spark):
    sets = {"b": "xy", "a": "yx", "c": "x", "d": "xyz", "e": "zyx"}
    members = spark.createDataFrame([(k, t) for k, v in sets.items() for t in v], "set_id string, token string")
    got = {r.set_id: r.first for r in equal_sets(members).select("set_id", "first").collect()}
    assert got == {"a": "a", "b": "a", "c": "c", "d": "d", "e": "d"}


def test_channels_with_the_same_tags_are_not_compared_with_each_other(spark, monkeypatch):
    """300 channels carry the same tags and one nearly the same: one community, few sets to compare."""
    compared = []

    def counted(members, threshold):
        compared.append(members.select("set_id").distinct().count())
        return jaccard_pairs(members, threshold)

    monkeypatch.setattr("trendlens.plans.graphs.jaccard_pairs", counted)
    rows = [(f"c{i:03d}", "one|two|three|four|five|six") for i in range(300)]
    rows += [("near", "one|two|three|four|five"), ("far", "a|b|c|d|e"), ("few", "one|two")]
    feed = spark.createDataFrame(rows, "channel_title string, tags string")
    got = {tuple(r) for r in channel_tag_similarity_components(feed).collect()}
    assert got == {(f"c{i:03d}", "c000", 301, 6) for i in range(300)} | {("near", "c000", 301, 5), ("far", "far", 1, 5)}
    assert compared == [3]


CHANNEL_TAGS = f"""
WITH {TYPED_FEED_SQL}, {_TAGS.replace("SELECT video_id, trending_date,", "SELECT video_id, trending_date, channel_title,", 2)}
SELECT DISTINCT channel_title, tag FROM tags_ok WHERE channel_title IS NOT NULL
"""


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_channel_tag_similarity_components(spark, request, tables):
    d = request.getfixturevalue(tables)
    sets = defaultdict(set)
    for c, t in duck_rows(d, CHANNEL_TAGS):
        sets[c].add(t)
    part = sorted(c for c, s in sets.items() if len(s) >= 5)
    edges = [(a, b) for i, a in enumerate(part) for b in part[i + 1:]
             if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.5]
    comp = _union_find(part, edges)
    sizes = defaultdict(int)
    for c in comp.values():
        sizes[c] += 1
    expected = {(c, comp[c], sizes[comp[c]], len(sets[c])) for c in part}
    got = {tuple(r) for r in jobs.channel_tag_similarity_components(spark, d).collect()}
    assert got == expected


VIDEO_TAGS = f"""
WITH {TYPED_FEED_SQL}, {_TAGS}
SELECT DISTINCT video_id, tag FROM tags_ok
"""


def test_tag_cooccurrence_rank(spark, odd):
    by_video = defaultdict(set)
    for v, t in duck_rows(odd, VIDEO_TAGS):
        by_video[v].add(t)
    tags = sorted({t for s in by_video.values() for t in s})
    idx = {t: i for i, t in enumerate(tags)}
    n = len(tags)
    w = np.zeros((n, n))
    for s in by_video.values():
        s = sorted(s)
        for i, a in enumerate(s):
            for b in s[i + 1:]:
                w[idx[a], idx[b]] += 1
                w[idx[b], idx[a]] += 1
    out = w.sum(axis=1)
    dangling = out == 0
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = 0.15 / n + 0.85 * (s @ p + s[dangling].sum() / n)
        if np.abs(nxt - s).sum() < 1e-15:
            s = nxt
            break
        s = nxt
    order = sorted(range(n), key=lambda i: (-s[i], tags[i]))[:100]
    got = jobs.tag_cooccurrence_rank(spark, odd).collect()
    assert [r.tag for r in got] == [tags[i] for i in order]
    for r in got:
        exact = s[idx[r.tag]]
        assert abs(r.score - exact) <= 1e-6 * exact
