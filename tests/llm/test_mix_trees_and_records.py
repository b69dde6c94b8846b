from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents, sentences
from trendlens.llm.merkle import first_edit, likeness, with_tree
from trendlens.llm.revisits import canonical_url, resolve_revisits
from trendlens.llm.source_mix import mix_sources, mixed_documents
from trendlens.llm.tool_calls import link_tool_calls


def sources(spark):
    docs = None
    for k, (source, rows) in enumerate([("a", 400), ("b", 60), ("c", 80), (None, 5)]):
        part = documents(spark, sentences(["word"], rows, 3 + 40 * k, k), source=source).withColumn("doc_id", F.col("doc_id") + 1000 * k)
        docs = part if docs is None else docs.unionByName(part)
    return docs


def water_filling(sizes, weights, most=3):
    """Targets by raising one rate until the budget is spent."""
    low, high = 0.0, float(10**9)
    for _ in range(200):
        rate = (low + high) / 2
        spent = sum(min(most * s, rate * w) for s, w in zip(sizes, weights, strict=True))
        low, high = (rate, high) if spent < sum(sizes) else (low, rate)
    return [min(most * s, low * w) for s, w in zip(sizes, weights, strict=True)]


def test_sources_come_near_their_targets(spark):
    docs = sources(spark)
    mixed = mix_sources(docs).cache()
    found = mixed.groupBy("source").agg(
        F.first("source_size").alias("size"), F.first("target").alias("target"),
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most"), F.max("size").alias("longest"),
    ).orderBy(F.asc_nulls_last("source")).collect()
    for r, target in zip(found, water_filling([r["size"] for r in found], [5, 2, 1, 5]), strict=True):
        assert abs(r.target - target) < 1e-3 * target and abs(r.taken - r.target) <= r.longest and r.most <= 3
    assert mixed.exceptAll(mix_sources(docs.repartition(7))).count() == 0
    assert mixed_documents(docs).count() == mixed.agg(F.sum("copies")).first()[0]


def test_weights_within_a_source_and_odd_rows(spark):
    docs = sources(spark).where("source = 'a'").withColumn("quality", F.when(F.col("doc_id") < 200, 3.0).otherwise(0.5))
    mixed = mix_sources(docs, weight_col="quality")
    by = {r.good: r.copies for r in mixed.groupBy((F.col("id") < 200).alias("good")).agg(F.avg("copies").alias("copies")).collect()}
    assert by[True] > 3 * by[False]
    odd = documents(spark, ODD_TEXTS)
    repeated = odd.unionByName(odd.limit(2)).unionByName(odd.withColumn("doc_id", F.lit(None).cast("long")))
    assert mix_sources(repeated).count() == 2 * len(ODD_TEXTS) + 2 and mixed_documents(repeated).columns == odd.columns
    assert mixed_documents(odd.limit(0)).count() == 0


def test_trees_tell_equal_and_edited_texts(spark):
    text = "".join(f"Sentence number {k} stands here. " for k in range(200))
    edited = text.replace("number 150 ", "number one ")
    rows = [(text, text), (text, edited), (text, "Nothing. Shared! "), (None, ""), ("", "x")]
    docs = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "k int, a string, b string")
    trees = with_tree(with_tree(docs, "a", "tree_a"), "b", "tree_b")
    found = trees.select("k", (F.col("tree_a.root") == F.col("tree_b.root")).alias("same"),
                         likeness("tree_a", "tree_b").alias("near"), first_edit("tree_a", "tree_b").alias("edit")).orderBy("k").collect()
    assert [r.same for r in found] == [True, False, False, True, False]
    assert found[0].near == found[3].near == 1 and 0.95 < found[1].near < 1 and found[2].near == found[4].near == 0
    assert found[0].edit.paragraph == 0 and found[1].edit.paragraph == 151 and found[1].edit.section > 1


def test_texts_without_marks_keep_what_is_unchanged(spark):
    # Made-up texts: words, letters and Chinese characters without any mark, one character over and over, short Chinese phrases.
    rng = random.Random(4)
    texts = [
        sentences(["plain", "words", "without", "any", "mark", "between", "them"], 1, 400, 1)[0],
        "".join(rng.choice("abcdefghijklmnop") for _ in range(3000)),
        "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(2000)),
        "x" * 8000,
        "".join(f"{chr(0x4E00 + k)}天气很好。" for k in range(30)),
    ]
    docs = spark.createDataFrame([(k, t, t[: len(t) * 3 // 4] + "y" * (len(t) // 4)) for k, t in enumerate(texts)], "k int, a string, b string")
    docs = docs.unionByName(docs.selectExpr("k + 10 AS k", "a", "concat('An edit ', a) AS b").where("k < 13 or k = 14"))
    trees = with_tree(with_tree(docs, "a", "tree_a"), "b", "tree_b")
    found = trees.select("k", likeness("tree_a", "tree_b").alias("near"), first_edit("tree_a", "tree_b").alias("edit")).orderBy("k").collect()
    near = {r.k: round(r.near, 2) for r in found}
    # Likeness counts equal paragraphs once, and one character over and over has only two different ones.
    assert near.pop(3) > 0 and min(near.values()) > 0.4, near
    assert all(r.edit.paragraph > 1 for r in found if r.k < 10), found


def test_canonical_urls(spark):
    same = ["http://www.Example.org:80/a/", "https://example.org/a#top", "example.org/a?utm_source=x"]
    rows = spark.createDataFrame([(x,) for x in [*same, "example.org/a?b=2&a=1", None, ""]], "url string")
    assert [r[0] for r in rows.select(canonical_url("url")).collect()] == ["example.org/a"] * 3 + ["example.org/a?a=1&b=2", None, ""]


def test_revisits_equal_a_search_backwards(spark):
    rng = random.Random(8)
    start, rows = datetime(2025, 1, 1), []
    for k in range(400):
        url = rng.choice(["example.org/hot", f"example.org/{rng.randrange(20)}", None if k % 50 == 0 else "example.org/hot"])
        kind = rng.choice(["response", "revisit"])
        headers = {"ETag": f'W/"{rng.randrange(2)}"', "Content-Type": kind, "X-Seen": str(k)}
        at = start + timedelta(hours=rng.randrange(24 * 9))
        rows.append((k, url, at, kind, rng.choice([200, 200, 500]) if kind == "response" else 304, headers))
    schema = "record_id long, url string, captured_at timestamp, kind string, status int, headers map<string,string>"
    resolved = resolve_revisits(spark.createDataFrame(rows + rows[::3], schema)).collect()  # repeated records change nothing
    found = {r.record_id: r for r in resolved}
    assert len(resolved) == len(found) == sum(r[3] == "revisit" for r in rows)
    for k, url, at, _kind, _status, headers in (r for r in rows if r[3] == "revisit"):
        before = [r for r in rows if url and r[1] == url and r[3] == "response" and r[4] == 200 and r[2] < at]
        best = max(before, key=lambda r: (r[2], r[0]), default=None)
        own = {name.lower(): value for name, value in headers.items()}
        if best is None:
            expected = ("missing", None, own)
        elif best[5]["ETag"] != headers["ETag"]:
            expected = ("changed", best[0], own)
        else:
            expected = ("resolved", best[0], own | {"content-type": "response"})
        assert (found[k].outcome, found[k].refers_to, found[k].headers) == expected
    assert resolve_revisits(spark.createDataFrame([], schema)).count() == 0


def test_tool_calls_link_order_and_validate(spark):
    # Made-up conversations: calls, answers and one tool.
    calls = [
        (1, 0, "a", "find", '{"q": "x", "n": 2}'), (1, 0, "a", "find", '{"q": "x", "n": 2}'), (1, 2, "b", "find", '{"n": 1.5, "q": 3}'),
        (1, 4, "c", "find", '{"q": "y", "n": 1, "z": [1]}'), (1, 6, "d", "lost", "{}"), (1, 8, "e", "find", "not json"),
        (2, 0, "a", "find", '{"q": "p", "n": 1}'), (2, 0, "b", "find", '{"q": "p", "n": 1}'), (2, 5, "c", "find", '{"q": "", "n": 0}'),
        (3, 0, "a", "find", '{"q": "1", "n": 1}'), (3, 0, "b", "find", '{"q": "2", "n": 1}'), (None, 0, "a", "find", "{}"),
    ]
    results = [(1, 1, "a", "found"), (2, 1, "a", "r"), (2, 1, "c", "too soon"), (3, 1, "a", None), (3, 1, "b", "s"), (9, 1, "a", "alone")]
    tools = [("find", [("n", "integer", True), ("q", "string", True)])]
    needs = [(2, "b", "a"), (2, "c", "b"), (3, "a", "b"), (3, "b", "a"), (1, "a", "unknown")]
    linked = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        spark.createDataFrame(tools, "name string, parameters array<struct<name string, type string, required boolean>>"),
        spark.createDataFrame(needs, "conv_id long, call_id string, needed_id string"),
    )
    found = {(r.conv_id, r.call_id): r for r in linked.collect()}
    assert {k: r.status for k, r in found.items()} == {
        (1, "a"): "linked", (1, "b"): "invalid", (1, "c"): "invalid", (1, "d"): "invalid", (1, "e"): "invalid",
        (2, "a"): "linked", (2, "b"): "unanswered", (2, "c"): "early", (3, "a"): "cyclic", (3, "b"): "cyclic", (9, "a"): "uncalled",
    }
    assert found[1, "a"].calls == 2 and [found[2, x].step for x in "abc"] == [0, 1, 2]
    assert found[1, "b"].problems == ["not integer: n", "not string: q"] and found[1, "c"].problems == ["unknown z"]
    assert found[1, "a"].message == '{"arguments":{"n":2,"q":"x"},"id":"a","name":"find","result":"found"}'
    for r in found.values():
        assert json.dumps(json.loads(r.message), sort_keys=True, separators=(",", ":"), ensure_ascii=False) == r.message
