"""Aligning the tokens of two tokenizers over the same bytes.

Tokenizer A is a byte-level BPE, B a sentencepiece model that puts a space
before the text, so A encodes the text with a space before it as well.
Both cut the same bytes; where a token of A and one of B end at the same
byte, a group ends. Two tokens are linked if their bytes overlap.

How often an A id is linked with a B id over all texts tells which ids
stand for each other. Most groups are one A token and one B token of the
same bytes. An array made in advance holds for each A id the B id of the
same bytes, so these links are counted in one vector as long as A's
vocabulary. Only other pairs of ids are shuffled, once for each document
that holds them.

Vocabulary files are read where the job is started and sent to the tasks;
their size does not grow with the texts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.arrow_blocks import text_blocks, with_mapped
from trendlens.llm.columns import free_name
from trendlens.llm.byte_bpe import SPLIT_PATTERN
from trendlens.session import written

SAME_TYPE = "array<struct<id int, times int>>"
PAIR_TYPE = "array<struct<a int, b int, times int>>"


def read_byte_level(path: str) -> dict[bytes, int]:
    """Bytes and id of each token of a byte-level BPE in a JSON tokenizer file, special tokens left out."""
    known = json.loads(Path(path).read_text(encoding="utf-8"))
    special = {x["content"] for x in known["added_tokens"]}
    # In the file, printable characters stand for the byte of their number, and those from U+0100 on for the others.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}
    return {bytes(byte[c] for c in token): k for token, k in known["model"]["vocab"].items() if token not in special}


@dataclass
class Vocabularies:
    """What the tasks need of both tokenizers: A's token bytes and ids, and B's model file."""

    a: dict[bytes, int]
    b: bytes

    @classmethod
    def read(cls, a_path: str, b_path: str) -> Vocabularies:
        return cls(read_byte_level(a_path), Path(b_path).read_bytes())


def _piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    def of(k: int) -> bytes:
        piece = model.id_to_piece(k)
        if model.is_byte(k):  # <0xHH>
            return bytes([int(piece[3:5], 16)])
        return b"" if model.is_control(k) or model.is_unknown(k) else piece.replace("▁", " ").encode()

    return [of(k) for k in range(model.get_piece_size())]


class Aligner:
    """Both tokenizers, loaded, with the length of each token and the B id of the same bytes for each A id (or -1)."""

    def __init__(self, known: Vocabularies):
        self.encoding = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=known.a, special_tokens={})
        self.model = sentencepiece.SentencePieceProcessor(model_proto=known.b)
        self.pieces = _piece_bytes(self.model)
        self.a_length = np.zeros(max(known.a.values()) + 1, np.int64)
        for token, k in known.a.items():
            self.a_length[k] = len(token)
        self.b_length = np.array([len(x) for x in self.pieces], np.int64)
        # A byte can be a piece of its own as well; the piece is the usual one and wins.
        of_bytes = {x: k for k, x in enumerate(self.pieces) if self.model.is_byte(k)}
        of_bytes |= {x: k for k, x in enumerate(self.pieces) if x and not self.model.is_byte(k)}
        self.same = np.full(len(self.a_length), -1, np.int64)
        for token, k in known.a.items():
            self.same[k] = of_bytes.get(token, -1)
        # Each token as it is written in a list of groups: followed by another of its side, or as the last one.
        self.as_text = np.array(
            [f"{k}{end}" for k in range(len(self.a_length)) for end in ",|"] + [f"{k}{end}" for k in range(len(self.pieces)) for end in ",;"],
            object,
        )

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of A and of B for each text; none where it is null or empty or where B's tokens don't give its bytes."""
        a = [self.encoding.encode_ordinary(f" {x}") if x else [] for x in texts]
        b = self.model.encode([x or "" for x in texts], num_threads=1)
        for k, text in enumerate(texts):
            # A's tokens always give the bytes of the text.
            if not text or b"".join(map(self.pieces.__getitem__, b[k])) != f" {text}".encode():
                a[k], b[k] = [], []
        return a, b

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """For each text: numbers of A tokens, B tokens, groups and links, the groups as text, and both kinds of links."""
        a_ids, b_ids = self.encode(texts)
        a_count, b_count = (np.array([len(x) for x in ids], np.int64) for ids in (a_ids, b_ids))
        a, b = (np.fromiter((k for x in ids for k in x), np.int64, n.sum()) for ids, n in ((a_ids, a_count), (b_ids, b_count)))
        # The texts lie one behind the other, so a token's last byte has the same number on both sides.
        a_end, b_end = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        a_closes, b_closes = b_end[np.searchsorted(b_end, a_end)] == a_end, a_end[np.searchsorted(a_end, b_end)] == b_end
        row = np.arange(len(texts))
        a_row = np.repeat(row, a_count)
        groups = np.bincount(a_row[a_closes], minlength=len(texts))

        # Every byte where some token ends is the last one that a linked pair shares.
        ends = np.union1d(a_end, b_end)
        at = np.searchsorted(a_end, ends)
        left, right, link_row = a[at], b[np.searchsorted(b_end, ends)], a_row[at]
        same = self.same[left] == right
        sizes = len(self.a_length), len(self.pieces)
        ids, times = np.unique(link_row[same] * sizes[0] + left[same], return_counts=True)
        same_links = self._structs(ids // sizes[0], len(texts), id=ids % sizes[0], times=times)
        pairs, times = np.unique((link_row[~same] * sizes[0] + left[~same]) * sizes[1] + right[~same], return_counts=True)
        of, b_id = np.divmod(pairs, sizes[1])
        pair_links = self._structs(of // sizes[0], len(texts), a=of % sizes[0], b=b_id, times=times)

        numbers = [a_count, b_count, groups, np.bincount(link_row, minlength=len(texts))]
        written_groups = self._written(a, b, a_closes, b_closes, np.cumsum(a_count + b_count))
        return [*(pa.array(x, pa.int64()) for x in numbers), pa.array(written_groups, pa.string()), same_links, pair_links]

    @staticmethod
    def _structs(row: np.ndarray, rows: int, **fields: np.ndarray) -> pa.Array:
        offsets = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
        values = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in fields.values()], [*fields])
        return pa.ListArray.from_arrays(offsets, values)

    def _written(self, a, b, a_closes, b_closes, stops: np.ndarray) -> list[str]:
        """The groups of each text, as `a1,a2|b1;a3|b2,b3`."""
        first_b = np.concatenate([[0], b_closes.nonzero()[0] + 1])
        after_a = a_closes.nonzero()[0] + 1
        order = np.zeros(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + first_b[np.cumsum(a_closes) - a_closes]] = 2 * a + a_closes
        order[np.arange(len(b)) + after_a[np.cumsum(b_closes) - b_closes]] = 2 * (len(self.a_length) + b) + b_closes
        parts = self.as_text[order].tolist()
        return ["".join(parts[start:stop])[:-1] for start, stop in zip([0, *stops[:-1]], stops, strict=True)]


@lru_cache(maxsize=1)
def _aligner(known: Broadcast) -> Aligner:
    return Aligner(known.value)


ADDED = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "n_links": "long",
    "groups": "string",
    "same_links": SAME_TYPE,
    "pair_links": PAIR_TYPE,
}


def align_tokens(docs: DataFrame, known: Vocabularies, text_col: str = "text") -> DataFrame:
    """docs without its texts, with the alignment of each text added; columns of the added names are replaced.

    n_a, n_b, n_groups, n_links: numbers of tokens, groups and links.
    groups: A's and B's ids group by group, as `a1,a2|b1;a3|b2,b3`.
    same_links: A ids linked with the B id of the same bytes, and how often.
    pair_links: all other linked pairs of ids, and how often.

    Texts that are null or empty, or that B's tokens don't give back byte by
    byte, have no tokens: zeros and empty lists.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def step(texts: pa.Array):
        for rows in text_blocks(texts):
            yield rows, _aligner(shared).align(texts[rows].to_pylist())

    return with_mapped(docs, text_col, ADDED, step, dropped=(text_col,))


def count_links(aligned: DataFrame, known: Vocabularies) -> DataFrame:
    """aligned without its links, with n_best and count_sum added.

    The count of a pair of ids is the number of links that hold it in all
    rows. count_sum adds up the counts of a row's links; n_best is the number
    of those whose count no other pair with the same B id exceeds. Rows
    count as often as they occur; a row without links has zeros.
    """
    spark = aligned.sparkSession
    row = free_name(aligned, "row")
    rows = written(aligned.withColumn(row, F.monotonically_increasing_id()), "aligned")
    same_b = Aligner(known).same

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(same_b), np.int64)
        for batch in batches:
            links = batch.column(0).flatten()
            np.add.at(vector, links.field("id").to_numpy(), links.field("times").to_numpy())
        used = vector.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(x[used]) for x in (np.arange(len(vector)), same_b, vector)], ["a", "b", "links"])

    same = rows.select("same_links").mapInArrow(add_up, "a long, b long, links long").groupBy("a", "b").agg(F.sum("links").alias("links"))
    pairs = written(
        rows.select(F.explode("pair_links").alias("pair")).groupBy("pair.a", "pair.b").agg(F.sum("pair.times").alias("links")), "pairs"
    )
    same = written(same, "same-pairs")
    most = pairs.unionByName(same).groupBy("b").agg(F.max("links").alias("most"))

    # One row an id of A: what a link with the B id of the same bytes adds to the count, and whether it is the best.
    vectors = np.zeros((2, len(same_b)), np.int64)
    for a, links, best in same.join(most, "b").select("a", "links", F.col("links") == F.col("most")).collect():
        vectors[:, a] = links, best
    shared = spark.sparkContext.broadcast(vectors)

    def look_up(links: pa.Array):
        offsets, flat = np.asarray(links.offsets) - links.offsets[0].as_py(), links.flatten()
        per_link = shared.value[:, flat.field("id").to_numpy()] * flat.field("times").to_numpy()
        until = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(per_link, axis=1)], axis=1)
        yield slice(0, len(links)), [pa.array(x) for x in until[:, offsets[1:]] - until[:, offsets[:-1]]]

    kept = [c for c in aligned.columns if c not in ("same_links", "pair_links", "n_best", "count_sum")]
    by_vector = with_mapped(
        rows.select(*kept, row, "same_links"), "same_links", {"same_sum": "long", "same_best": "long"}, look_up, dropped=("same_links",)
    )
    counted = pairs.join(most, "b").select("a", "b", "links", (F.col("links") == F.col("most")).cast("long").alias("best"))
    by_pair = (
        rows.select(row, F.explode("pair_links").alias("pair"))
        .select(row, "pair.*")
        .join(counted.hint("merge"), ["a", "b"])
        .groupBy(row)
        .agg(F.sum(F.col("times") * F.col("links")).alias("pair_sum"), F.sum(F.col("times") * F.col("best")).alias("pair_best"))
    )
    return by_vector.join(by_pair, row, "left").select(
        *kept,
        (F.col("same_best") + F.coalesce("pair_best", F.lit(0))).alias("n_best"),
        (F.col("same_sum") + F.coalesce("pair_sum", F.lit(0))).alias("count_sum"),
    )
