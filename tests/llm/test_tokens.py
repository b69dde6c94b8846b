from __future__ import annotations

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from trendlens.llm.byte_bpe import Codec, decode_ids, encode_texts, read_ranks
from trendlens.llm.token_counts import EDIT_TYPE, SPLIT_PATTERN, TokenTree, recount, token_tree


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_random_words_and_long_runs_encode_like_the_library(ranks, library):
    rng = random.Random(4)
    letters = ("ab", "aeth ", "=-", "thein", "éèa", "!. \n'")
    texts = ["".join(rng.choice(x) for _ in range(rng.randrange(40))) for x in letters for _ in range(1500)]
    texts += ["a" * 3001, "=" * 999 + "-=" * 500, " " * 50 + "x", "it's 'stuff' I'LL\r\n"]
    assert [x.tolist() for x in Codec(ranks).encode(texts)] == [library.encode_ordinary(x) for x in texts]


def test_round_trip_through_tables(spark, ranks, library):
    docs = documents(spark, ODD_TEXTS).withColumn("ids", F.lit("replaced"))
    tokens = encode_texts(docs, ranks, decoded=True)
    for r in decode_ids(tokens.withColumnRenamed("decoded", "first"), ranks).collect():
        text = ODD_TEXTS[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text)
        assert bytes(r.first) == bytes(r.decoded) == text.encode()
        assert r.text == ODD_TEXTS[r.doc_id] and r._found == "extra"
    assert encode_texts(docs.limit(0), ranks).count() == 0


def test_decoding_null_lists_and_unknown_ids(spark, ranks):
    rows = spark.createDataFrame([(0, None), (1, []), (2, [None, 64, 99_999_999])], "k int, ids array<int>")
    expected = {0: b"", 1: b"", 2: next(x for x, rank in ranks.items() if rank == 64)}
    assert {r.k: bytes(r.decoded) for r in decode_ids(rows, ranks).collect()} == expected


def test_edits_count_like_a_fresh_encoding(library):
    def count(text):
        return len(library.encode_ordinary(text))

    rng = random.Random(5)
    for _ in range(60):
        text = "".join(rng.choice("ab '  \n.,1é") for _ in range(rng.randrange(3000)))
        tree = TokenTree.of(text, count)
        for _ in range(5):
            start = rng.randrange(len(text) + 2)
            new = "".join(rng.choice("ab '\n1") for _ in range(rng.choice([0, 1, 3, 900])))
            text, _ = tree.edit(text, start, start + rng.randrange(700), new, count)
            assert tree.total == count(text)


def test_only_the_touched_region_is_encoded(library):
    text = "some words here " * 4000
    tree = TokenTree.of(text, lambda x: len(library.encode_ordinary(x)))
    assert tree.edit(text, 30_000, 30_004, "new", lambda x: len(library.encode_ordinary(x)))[1] < 2500


def test_recount_of_odd_texts(spark, ranks, library):
    docs = documents(spark, ODD_TEXTS).withColumn("tree", token_tree(spark, "text", ranks))
    edits = F.from_json(F.lit('[{"start":1,"stop":3,"replacement":"new text"},null,{"stop":1}]'), EDIT_TYPE)
    for r in recount(docs.withColumn("edits", edits), ranks).collect():
        text = ODD_TEXTS[r.doc_id] or ""
        edited = (text[:1] + "new text" + text[3:])[1:]
        assert r.recounted.text == edited
        assert r.tree.tokens[1] == len(library.encode_ordinary(text))
        assert r.recounted.tree.tokens[1] == len(library.encode_ordinary(edited))
