"""Token counts that follow edits without encoding a text anew.

A text is cut into leaves of some hundred characters, each a run of whole
pre-tokens. A segment tree over the leaves holds the sums of characters
and of tokens. An edit finds the leaves it touches by descending the tree,
encodes only these and updates the sums above them.

White space after anything else always begins a pre-token, so leaves are
cut there. A cut stays valid as long as the two characters around it stay:
the leaf before an edit's first character and the one that holds the first
character after it are therefore the context that is encoded again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.byte_bpe import SPACE_CHARACTERS, SPLIT_PATTERN

LEAF = 512
TREE_TYPE = "struct<chars:array<int>,tokens:array<int>>"
EDIT_TYPE = "array<struct<start int, stop int, replacement string>>"


def cut(text: str, size: int = LEAF) -> list[str]:
    """The text in leaves of at least `size` characters (the last may be shorter), each ending before white space."""
    leaves, start, at = [], 0, size
    while at < len(text):
        if text[at] in SPACE_CHARACTERS and text[at - 1] not in SPACE_CHARACTERS:
            leaves.append(text[start:at])
            start, at = at, at + size
        else:
            at += 1
    return [*leaves, text[start:]]


class TokenTree:
    """Sums of characters and tokens over the leaves of one text; node k has the children 2k and 2k + 1."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens
        self.width = len(chars) // 2

    @classmethod
    def of(cls, text: str, count) -> TokenTree:
        leaves = cut(text)
        width = 1 << (len(leaves) - 1).bit_length()
        tree = cls(np.zeros(2 * width, np.int32), np.zeros(2 * width, np.int32))
        for k, leaf in enumerate(leaves):
            tree.chars[width + k], tree.tokens[width + k] = len(leaf), count(leaf)
        for k in range(width - 1, 0, -1):
            tree._sum(k)
        return tree

    def _sum(self, k: int) -> None:
        self.chars[k] = self.chars[2 * k] + self.chars[2 * k + 1]
        self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]

    @property
    def total(self) -> int:
        return int(self.tokens[1])

    def leaf_at(self, offset: int) -> tuple[int, int]:
        """The leaf that holds the character at an offset (the last one with text beyond the end), and where it starts."""
        offset, node, start = min(offset, int(self.chars[1]) - 1), 1, 0
        while node < self.width:
            node *= 2
            if offset >= start + self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def edit(self, text: str, start: int, stop: int, replacement: str, count) -> tuple[str, int]:
        """Replace text[start:stop]; returns the new text and how many characters were encoded."""
        start = min(max(start, 0), len(text))
        stop = min(max(stop, start), len(text))
        edited = text[:start] + replacement + text[stop:]
        if not text:
            fresh = TokenTree.of(edited, count)
            self.chars, self.tokens, self.width = fresh.chars, fresh.tokens, fresh.width
            return edited, len(edited)
        first, begin = self.leaf_at(max(start - 1, 0))
        last, last_begin = self.leaf_at(stop)
        end = last_begin + int(self.chars[last]) + len(edited) - len(text)
        pieces = cut(edited[begin:end])
        room = last - first + 1
        pieces = [*pieces[: room - 1], "".join(pieces[room - 1 :])]
        touched = set()
        for k in range(room):
            piece = pieces[k] if k < len(pieces) else ""
            self.chars[first + k], self.tokens[first + k] = len(piece), count(piece)
            touched.add((first + k) // 2)
        while touched:
            for node in touched:
                if node:
                    self._sum(node)
            touched = {node // 2 for node in touched if node > 1}
        return edited, end - begin


def _offset(value: float | None) -> int:
    """A whole number; 0 for null, which arrives as None or, among other numbers, as NaN."""
    return 0 if value is None or value != value else int(value)


@lru_cache(maxsize=1)
def _counter(ranks: Broadcast):
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def token_tree(spark, text: Column | str, ranks: dict[bytes, int]) -> Column:
    """struct<chars, tokens>: the segment tree of each text; the number of tokens is tokens[1]. Null counts as empty."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf(TREE_TYPE)
    def build(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            trees = [TokenTree.of(x or "", _counter(shared)) for x in texts]
            yield pd.DataFrame({"chars": [t.chars for t in trees], "tokens": [t.tokens for t in trees]})

    return build(text)


def recount(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", tree_col: str = "tree", edits_col: str = "edits") -> DataFrame:
    """docs with recounted added: struct<text, tree, encoded_chars> after a row's edits, applied in order.

    An edit replaces the characters from start to stop (cut to the text) by
    its replacement; null edits and null replacements change or add nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf(f"text string, tree {TREE_TYPE}, encoded_chars long")
    def follow(batches: Iterator[tuple[pd.Series, pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, trees, edits in batches:
            rows = []
            for text, chars, tokens, changes in zip(texts, trees["chars"], trees["tokens"], edits, strict=True):
                text, tree, encoded = text or "", TokenTree(np.array(chars), np.array(tokens)), 0
                for change in changes if changes is not None else ():
                    if change is not None:
                        start, stop = _offset(change["start"]), _offset(change["stop"])
                        text, more = tree.edit(text, start, stop, change["replacement"] or "", _counter(shared))
                        encoded += more
                rows.append((text, {"chars": tree.chars, "tokens": tree.tokens}, encoded))
            yield pd.DataFrame(rows, columns=["text", "tree", "encoded_chars"])

    return docs.withColumn("recounted", follow(F.col(text_col), F.col(tree_col), F.col(edits_col).cast(EDIT_TYPE)))
