"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint is a 64-bit majority vote over the hashes of its
word shingles, so texts that share most shingles get fingerprints a few
bits apart. Close pairs are found by the pigeonhole rule: cut the
fingerprint into `blocks` blocks; two fingerprints that differ in at most
`max_bits` bits agree on at least `blocks - max_bits` whole blocks. Each
fingerprint is therefore listed under every choice of that many blocks,
lists are joined on the blocks' value, and the bit distance of each pair
found is verified.

Only distinct fingerprints are joined, so a group of copies costs one row
however large it is. A fingerprint has a fixed number of others within
`max_bits` bits, which bounds the links of any group of near copies.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.components import linked_components
from trendlens.session import written

SEED = 42
BITS = 64
#: Adds up bytes without overflow: 255 ones fit into one byte.
RUN = 255


def shingles(text: str | None, width: int) -> list[bytes]:
    """Word shingles, repeats included; a text with fewer words gives one shingle of all, without words none.

    Words are runs of characters other than space and \\t to \\r, with A-Z lower-cased.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(words) <= width:
        return [b" ".join(words)] if words else []
    return list(map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False)))


def fingerprint(text: str | None, width: int = 3) -> int:
    """Unsigned fingerprint: a bit is set if more than half of the shingles' XXH64 hashes have it set."""
    parts = shingles(text, width)
    if not parts:
        return 0
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(x, SEED) for x in parts), np.uint64, len(parts))
    rows = -(-len(hashes) // RUN)
    hashes = np.concatenate([hashes, np.zeros(rows * RUN - len(hashes), np.uint64)]).reshape(rows, RUN)
    ones = np.uint64(0x0101010101010101)
    value = 0
    for bit in range(8):
        # One byte lane for each eighth bit: eight counts are summed in one number.
        lanes = ((hashes >> np.uint64(bit)) & ones).sum(axis=1, dtype=np.uint64)
        counts = lanes.astype("<u8").view(np.uint8).reshape(rows, 8).sum(axis=0, dtype=np.int64)
        for byte, count in enumerate(counts):
            if 2 * int(count) > len(parts):
                value |= 1 << (8 * byte + bit)
    return value


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """(id, fingerprint) for every row; fingerprint is a long with the 64 bits. Null and empty texts get 0."""

    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(x.as_py(), width) for x in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return docs.select(F.col(id_col).alias("id"), of_texts(F.col(text_col)).alias("fingerprint"))


def _block_masks(blocks: int, kept: int) -> list[int]:
    """Bit masks, as signed longs, of every choice of `kept` of the blocks."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    single = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    masks = [sum(choice) for choice in combinations(single, kept)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def close_fingerprints(distinct: DataFrame, max_bits: int = 2, blocks: int = 4) -> DataFrame:
    """(src, dst) pairs of a one-column table of distinct fingerprints that differ in max_bits bits or fewer."""
    if not 0 <= max_bits < blocks:
        raise ValueError("max_bits must be below the number of blocks")
    masks = F.array(*(F.lit(m).cast("long") for m in _block_masks(blocks, blocks - max_bits)))
    listed = distinct.select("fingerprint", F.posexplode(masks).alias("choice", "mask")).select(
        "fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value")
    )
    a, b = listed.alias("a"), listed.alias("b")
    return a.join(
        b,
        (F.col("a.choice") == F.col("b.choice"))
        & (F.col("a.value") == F.col("b.value"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits),
    ).select(F.col("a.fingerprint").alias("src"), F.col("b.fingerprint").alias("dst"))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, max_bits: int = 2, blocks: int = 4
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of docs.

    component_id is the smallest id reachable over links between
    fingerprints max_bits or fewer bits apart, the row's own id included.
    Rows without words share the fingerprint 0, which links like any
    other. Rows with a null id count as members but never as the smallest
    id; a group of only such rows has component_id null. Repeated rows are
    returned as often as they come.
    """
    rows = written(fingerprints(docs, id_col, text_col, width), "fingerprints")
    distinct = written(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    placed = linked_components(close_fingerprints(distinct.select("fingerprint"), max_bits, blocks))
    grouped = distinct.join(placed.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    group_of = written(grouped.join(smallest, "component").select("fingerprint", "component_id"), "groups")
    return rows.join(group_of, "fingerprint").select("id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """docs without near duplicates: of each group the row with the smallest id stays, once if its id repeats.

    Rows with a null id stay as they are, since nothing names them.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, **how)
    first = groups.where(F.col("id") == F.col("component_id")).select(F.col("id").alias(id_col)).distinct()
    named = docs.join(first, id_col, "left_semi").dropDuplicates([id_col])
    return named.unionByName(docs.where(F.col(id_col).isNull()))
