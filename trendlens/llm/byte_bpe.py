"""Byte-level BPE encoding and decoding with DuckDB queries inside each task.

A text is cut into pre-tokens by the split pattern, and each pre-token is
encoded on its own. A recursive query holds one row for each token of a
pre-token and its position. In every step the rows are joined with the
merge table, and each pre-token contracts its leftmost pair of the lowest
rank, until no pair is left that merges. Long pre-tokens contract in the
same step all pairs that this can't affect, so that their steps stay few.
Decoding joins ids with the vocabulary and puts the pieces together by an
ordered aggregation.

Spark splits the texts over tasks. A task encodes each pre-token it has
not met before once, all new ones of a block of texts in one query.

Vocabularies are rank files: a line holds a token's bytes in base64 and
its rank, which is its id. The file is read where the job is started, and
sent to the tasks; its size does not grow with the texts.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from trendlens.llm.arrow_blocks import blocks, lists, text_blocks, with_mapped

#: The split pattern: each match is a pre-token, and together they are the whole text.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PRETOKEN = regex.compile(SPLIT_PATTERN)
SPACE_CHARACTERS = frozenset(x for x in map(chr, range(0x3001)) if regex.match(r"\s", x))
#: Bytes of text whose new pre-tokens are encoded in one query.
BLOCK = 1 << 20
#: Distinct pre-tokens whose ids a task remembers, about 80 MB; then it starts afresh.
REMEMBERED = 400_000
#: Megabytes that a query may take, and bytes more for each byte to be encoded. Nothing spills to the worker's own disk.
MEMORY = 100
MEMORY_PER_BYTE = 400

#: Bits of a row's key that hold its position inside its pre-token; the bits above number the pre-token. A text has
#: less than 2^31 bytes, so both fit.
POSITION = 32

#: Bytes up to which a pre-token contracts one pair in each step.
SHORT = 64
#: Bits of a pair's number that hold its right token.
RIGHT = 31

#: One row for each token, its key in text order without gaps. Each step finds every pre-token's leftmost pair of the
#: lowest rank, gives its left row the merged token, drops its right row and moves the rows after it up by one.
MERGE_SHORT = f"""
WITH RECURSIVE tokens(key, id, open) AS (
    SELECT key, id, true FROM symbols
    UNION ALL
    (WITH neighbours AS (
         SELECT key, (id::BIGINT << {RIGHT}) | lead(id) OVER by_key AS pair, lead(key) OVER by_key AS next_key
         FROM tokens WHERE open
         WINDOW by_key AS (ORDER BY key)
     ),
     first AS (
         SELECT key >> {POSITION} AS word, min((merged::BIGINT << {POSITION}) | (key & {(1 << POSITION) - 1})) AS turn
         FROM neighbours JOIN merges USING (pair)
         WHERE next_key = key + 1
         GROUP BY word
     ),
     placed AS (
         SELECT key, id, turn >> {POSITION} AS merged, (word << {POSITION}) | (turn & {(1 << POSITION) - 1}) AS place
         FROM tokens LEFT JOIN first ON word = key >> {POSITION}
         WHERE open
     )
     SELECT CASE WHEN key > place THEN key - 1 ELSE key END,
            CASE WHEN key = place THEN merged::INT ELSE id END,
            place IS NOT NULL
     FROM placed WHERE place IS NULL OR key <> place + 1)
)
SELECT (key >> {POSITION})::INT AS word, id FROM tokens WHERE NOT open ORDER BY key
"""

#: One row for each token, its key in text order. In each step a pair contracts if it is its pre-token's leftmost of
#: the lowest rank, or if no pair that can ever form on its left or right has a lower rank, so that the order of the
#: two contractions makes no difference. A run of equal tokens contracts every second pair from its left end on.
MERGE_LONG = f"""
WITH RECURSIVE tokens(key, id, open) AS (
    SELECT key, id, true FROM symbols
    UNION ALL
    (WITH neighbours AS (
         SELECT key, id, lead(id) OVER by_key AS next_id, lead(key) OVER by_key AS next_key, row_number() OVER by_key AS row
         FROM tokens WHERE open
         WINDOW by_key AS (ORDER BY key)
     ),
     ranked AS (
         SELECT key, id, row, merged, on_left, on_right, merged IS NOT NULL AND id = next_id AS twin,
                (merged::BIGINT << {POSITION}) | (key & {(1 << POSITION) - 1}) AS turn
         FROM neighbours
         LEFT JOIN pairs ON left_id = id AND right_id = next_id AND next_key >> {POSITION} = key >> {POSITION}
     ),
     seen AS (
         SELECT key, id, row, merged, turn, twin,
                min(turn) OVER (PARTITION BY key >> {POSITION}) AS first_turn,
                lag(on_left) OVER by_key AS before, lead(on_right) OVER by_key AS after, lag(twin) OVER by_key AS inside
         FROM ranked
         WINDOW by_key AS (ORDER BY key)
     ),
     free AS (
         SELECT *, coalesce(
             turn = first_turn
             OR merged < coalesce(before, merged + 1) + (twin AND inside)::INT AND merged < coalesce(after, merged + 1) + twin::INT,
             false) AS contracts
         FROM seen
     ),
     runs AS (
         SELECT *, max(CASE WHEN twin THEN 0 ELSE row END) OVER so_far AS before_run,
                max(CASE WHEN contracts THEN 0 ELSE row END) OVER so_far AS kept
         FROM free
         WINDOW so_far AS (ORDER BY key)
     ),
     chosen AS (
         SELECT *, contracts AND (NOT twin OR (kept <= before_run AND (row - before_run) % 2 = 1)) AS taken FROM runs
     ),
     moved AS (SELECT *, lag(taken, 1, false) OVER (ORDER BY key) AS gone FROM chosen)
     SELECT key, CASE WHEN taken THEN merged ELSE id END, first_turn IS NOT NULL FROM moved WHERE NOT gone)
)
SELECT (key >> {POSITION})::INT AS word, id FROM tokens WHERE NOT open ORDER BY key
"""

JOIN_PIECES = """
SELECT doc, array_to_string(list(piece ORDER BY pos), '') AS bytes
FROM ids JOIN vocabulary USING (id)
GROUP BY doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and rank of each line of a rank file."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x)}


Pairs = dict[tuple[int, int], int]


def _merges(ranks: dict[bytes, int]) -> Pairs:
    """Rank of each pair of tokens that merges."""
    cuts = ((token[:cut], token[cut:], rank) for token, rank in ranks.items() for cut in range(1, len(token)))
    return {(ranks[left], ranks[right]): rank for left, right, rank in cuts if left in ranks and right in ranks}


def _outer_ranks(ranks: dict[bytes, int], merges: Pairs) -> tuple[Pairs, Pairs]:
    """For neighbours (a, b) the lowest rank with which b can merge with a token that ends in a, and a with one that begins with b."""
    tokens = {rank: token for token, rank in ranks.items()}
    on_left, on_right = {}, {}
    for (left, right), rank in merges.items():
        for start in range(len(tokens[left])):
            if (end := ranks.get(tokens[left][start:])) is not None:
                on_left[end, right] = min(rank, on_left.get((end, right), rank))
        for stop in range(1, len(tokens[right]) + 1):
            if (begin := ranks.get(tokens[right][:stop])) is not None:
                on_right[left, begin] = min(rank, on_right.get((left, begin), rank))
    return on_left, on_right


class Codec:
    """Encoder and decoder of one rank file, with its tables in an in-memory DuckDB of one thread."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.words: dict[str, bytes] = {}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        merges = _merges(ranks)
        left, right = np.array(list(merges), np.int64).reshape(-1, 2).T
        self._table("merges", pair=(left << RIGHT) | right, merged=np.array([*merges.values()], np.int32))
        self.knows_outer_ranks = False
        # Each byte as the character of the same number, so that pieces join as text whatever bytes they hold.
        self._table("vocabulary", id=np.array([*ranks.values()], np.int32), piece=[x.decode("latin-1") for x in ranks])

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _add_outer_ranks(self) -> None:
        """Create the table that long pre-tokens need besides the merges."""
        merges = _merges(self.ranks)
        on_left, on_right = _outer_ranks(self.ranks, merges)
        pairs = list(merges.keys() | on_left.keys() | on_right.keys())
        left, right = np.array(pairs, np.int32).reshape(-1, 2).T
        known = {"merged": merges, "on_left": on_left, "on_right": on_right}
        columns = {name: pa.array([d.get(x) for x in pairs], pa.int32()) for name, d in known.items()}
        self._table("pairs", left_id=left, right_id=right, **columns)
        self.knows_outer_ranks = True

    def _contract(self, words: list[bytes], query: str) -> Iterator[bytes]:
        """Ids of each pre-token by a recursive query, as the bytes of 32-bit numbers."""
        if not words:
            return iter(())
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
        number = np.repeat(np.arange(len(words)), lengths)
        key = (number << POSITION) | (np.arange(lengths.sum()) - starts)
        self.db.execute(f"SET memory_limit = '{MEMORY + MEMORY_PER_BYTE * len(key) // 1_000_000}MB'")
        self.db.register("symbols", pa.table({"key": key, "id": self.single[np.frombuffer(b"".join(words), np.uint8)]}))
        tokens = self.db.sql(query).fetchnumpy()
        self.db.unregister("symbols")
        flat = np.asarray(tokens["id"], np.int32).tobytes()
        ends = (4 * np.searchsorted(tokens["word"], np.arange(len(words) + 1, dtype=np.int32))).tolist()
        return (flat[a:b] for a, b in pairwise(ends))

    def merge(self, words: list[str]) -> list[bytes]:
        """Ids of each pre-token, as the bytes of 32-bit numbers."""
        raw = [w.encode() for w in words]
        unknown = [w for w in raw if w not in self.ranks]
        long = [w for w in unknown if len(w) > SHORT]
        if long and not self.knows_outer_ranks:
            self._add_outer_ranks()
        short_ids = self._contract([w for w in unknown if len(w) <= SHORT], MERGE_SHORT)
        long_ids = self._contract(long, MERGE_LONG)
        return [
            self.ranks[w].to_bytes(4, sys.byteorder) if w in self.ranks else next(short_ids if len(w) <= SHORT else long_ids)
            for w in raw
        ]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        cut = [PRETOKEN.findall(x) for x in texts]
        if len(self.words) > REMEMBERED:
            self.words.clear()
        new = list(set().union(*cut) - self.words.keys())
        self.words.update(zip(new, self.merge(new), strict=True))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, parts)), np.int32) for parts in cut]

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """Bytes of each list of ids."""
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        texts = [b""] * len(ids)
        if lengths.sum():
            rows = {
                "doc": np.repeat(np.arange(len(ids), dtype=np.int32), lengths),
                "pos": np.arange(lengths.sum(), dtype=np.int32),
                "id": np.concatenate(ids),
            }
            self.db.register("ids", pa.table(rows))
            for doc, piece in self.db.execute(JOIN_PIECES).fetchall():
                texts[doc] = piece.encode("latin-1")
            self.db.unregister("ids")
        return texts


_codecs: dict[int, Codec] = {}


def _codec(ranks: Broadcast) -> Codec:
    """This process's codec of a broadcast vocabulary, kept for later tasks."""
    key = hash(frozenset(ranks.value.items()))
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(ranks.value)
    return _codecs[key]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", decoded: bool = False) -> DataFrame:
    """docs with ids, the token ids of each text, added; a null text gives no ids.

    With decoded, the bytes that the ids stand for are added as well, in
    the same pass. Columns of these names are replaced. Repeated rows get the
    same ids. A task's memory grows with its longest pre-token, by a few
    hundred bytes for each byte over about a million.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def step(texts: pa.Array):
        for rows in text_blocks(texts, BLOCK):
            codec = _codec(shared)
            ids = codec.encode([x or "" for x in texts[rows].to_pylist()])
            yield rows, [lists(ids), *([pa.array(codec.decode(ids), pa.binary())] if decoded else [])]

    return with_mapped(docs, text_col, {"ids": "array<int>"} | ({"decoded": "binary"} if decoded else {}), step)


def decode_ids(tokens: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """tokens with decoded, the bytes that each list of ids stands for, added; null gives no bytes.

    Null ids and ids outside the vocabulary stand for nothing.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def step(lists: pa.Array):
        ids = [np.array([i for i in x or () if i is not None], np.int32) for x in lists.to_pylist()]
        for rows in blocks([len(x) for x in ids], BLOCK):
            yield rows, [pa.array(_codec(shared).decode(ids[rows]), pa.binary())]

    return with_mapped(tokens, ids_col, {"decoded": "binary"}, step)
