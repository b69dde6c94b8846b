from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, documents
from trendlens.llm import jobs
from trendlens.llm.token_alignment import Vocabularies, align_tokens, count_links, read_byte_level


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def known():
    return Vocabularies.read(_path(jobs.BYTE_LEVEL_FILE), _path(jobs.PIECE_FILE))


@pytest.fixture(scope="module")
def plain(known):
    """text -> [(A id, first byte, end)], [(B id, first byte, end)], by the public tokenizer libraries alone."""
    a_model = Tokenizer.from_file(_path(jobs.BYTE_LEVEL_FILE))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=_path(jobs.PIECE_FILE))
    a_bytes = {k: x for x, k in read_byte_level(_path(jobs.BYTE_LEVEL_FILE)).items()}

    def b_bytes(k):
        piece = b_model.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(k) else piece.replace("▁", " ").encode()

    def spans(ids, of):
        found, start = [], 0
        for k in ids:
            found.append((k, start, start + len(of(k))))
            start = found[-1][2]
        return found

    def tokens(text):
        if not text:
            return [], []
        a = a_model.encode(f" {text}", add_special_tokens=False).ids
        b = b_model.encode(text)
        if b"".join(map(b_bytes, b)) != f" {text}".encode() or b"".join(map(a_bytes.get, a)) != f" {text}".encode():
            return [], []
        return spans(a, a_bytes.get), spans(b, b_bytes)

    return tokens


def expected_rows(texts, plain):
    """Every number of the result, from all pairs of tokens."""
    tokens = [plain(x) for x in texts]
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in tokens]
    count = Counter(pair for row in links for pair in row)
    most = {}
    for (_, j), n in count.items():
        most[j] = max(n, most.get(j, 0))
    rows = []
    for (a, b), row in zip(tokens, links, strict=True):
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [
            ",".join(str(k) for k, _, e in a if start < e <= end) + "|" + ",".join(str(k) for k, _, e in b if start < e <= end)
            for start, end in zip([0, *ends], ends, strict=False)
        ]
        best = sum(count[x] == most[x[1]] for x in row)
        rows.append((len(a), len(b), len(ends), len(row), ";".join(groups), best, sum(count[x] for x in row)))
    return rows


def test_alignment_equals_all_pairs_of_tokens(spark, known, plain):
    rng = random.Random(3)
    letters = ("the ing", "éß日本 ", "a  \n\t", "=-.'s1", "<|endoftext|> ", "▁ a")
    texts = ["".join(rng.choice(x) for _ in range(rng.randrange(60))) for x in letters for _ in range(40)]
    texts += [x if x is None else x[:300] for x in ODD_TEXTS] + ["repeated text"] * 5 + ["<s> </s> <unk> <0x41> <|endoftext|>", "\x00 nul", " lead"]
    aligned = align_tokens(documents(spark, texts).repartition(5), known)
    assert "text" not in aligned.columns and aligned.where("_found <> 'extra'").count() == 0
    found = {r.doc_id: r for r in count_links(aligned, known).collect()}
    assert len(found) == len(texts)
    for k, row in enumerate(expected_rows(texts, plain)):
        r = found[k]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) == row, repr(texts[k])


def test_alignment_of_long_runs_and_empty_tables(spark, known):
    docs = documents(spark, ["x" * 200_000, " " * 50_000, None])
    rows = {r.doc_id: r for r in count_links(align_tokens(docs, known), known).collect()}
    assert rows[0].n_links == rows[0].n_a + rows[0].n_b - rows[0].n_groups > 0
    assert (rows[2].n_a, rows[2].n_links, rows[2].groups, rows[2].count_sum) == (0, 0, "", 0)
    assert count_links(align_tokens(docs.limit(0), known), known).count() == 0


def test_document_query_hashes_its_groups(spark, odd):
    rows = jobs.aligned_documents(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert all((r.groups_sha256 == "") == (r.n_a == 0) for r in rows)
