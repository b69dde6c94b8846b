"""Document fingerprints as Merkle trees over paragraphs and sections.

A text is cut into paragraphs at line ends and, inside long ones, after
marks that end a phrase. What is still long then is cut by its content:
after characters whose hash, taken with the three before them, is a
multiple of `CUT_EVERY`, so that an edit moves no cut far from it. A
paragraph's hash is a leaf. A section is a run
of paragraphs that ends where a leaf's hash ends in 0, so an insertion
shifts no section after it; its hash is taken over its leaves, and the
root's over the sections. Equal roots mean equal texts. Where roots
differ, the branches that differ show what was edited.

Everything is a column expression, so trees are built in the same pass
that reads the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.columns import free_name

#: After a line end, after a symbol other than a comma or an apostrophe and the space that follows, or after a
#: full stop of a script that sets no space there.
PARAGRAPH_END = r"(?<=\n)|(?<=[^\p{L}\p{N}\s,'] )|(?<=[。．｡！？])(?!\s)"
#: So many characters at the start of a paragraph stay together.
WHOLE = 192
#: Beyond them, a paragraph is cut after about every so many characters.
CUT_EVERY = 64
#: Text that repeats itself may have no such place; it is cut after so many characters.
LONGEST = 384
#: Stands after each cut that the content makes.
CUT = "\x1e"
#: After a leaf whose last digit is 0, about every sixteenth.
SECTION_END = "(?<=0 )"


def _cut_by_content(paragraph: Column) -> Column:
    """Pieces of a paragraph longer than WHOLE. A cut depends only on where the paragraph begins and on the text before the cut."""

    def with_cuts(chars: Column) -> Column:
        def with_cut(char: Column, k: Column) -> Column:
            value = F.xxhash64(F.get(chars, k - 3), F.get(chars, k - 2), F.get(chars, k - 1), char)
            return F.when(F.pmod(value, F.lit(CUT_EVERY)) == 0, F.concat(char, F.lit(CUT))).otherwise(char)

        return F.array_join(F.transform(chars, with_cut), "")

    # An array of one element, so that the characters are split once and not again for each of them.
    rest = F.transform(F.array(F.split(F.substring(paragraph, WHOLE + 1, 2**31 - 1), "")), with_cuts)[0]
    pieces = F.split(F.concat(F.substring(paragraph, 1, WHOLE), rest), f"(?<={CUT})")
    return F.flatten(F.transform(pieces, lambda x: F.regexp_extract_all(x, F.lit(f"(?s).{{1,{LONGEST}}}"), F.lit(0))))


def with_tree(docs: DataFrame, text_col: str, tree_col: str) -> DataFrame:
    """docs with a tree added: struct<root string, sections array<bigint>, leaves array<bigint>>.

    A null text has the tree of an empty one. leaves and sections hold 64
    bits of each hash, in text order; the root is a whole SHA-256.
    """
    leaves_col, sections_col = free_name(docs, "leaves"), free_name(docs, "sections")
    paragraphs = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), PARAGRAPH_END), lambda x: x != "")
    pieces = F.flatten(F.transform(paragraphs, lambda x: F.when(F.length(x) > WHOLE, _cut_by_content(x)).otherwise(F.array(x))))
    hashes = F.transform(pieces, lambda x: F.md5(x.cast("binary")))
    sections = F.split(F.concat(F.array_join(leaves_col, " "), F.lit(" ")), SECTION_END)
    return (
        docs.withColumn(leaves_col, hashes)
        .withColumn(sections_col, F.transform(sections, lambda x: F.sha2(x, 256)))
        .withColumn(
            tree_col,
            F.struct(
                F.sha2(F.array_join(sections_col, " "), 256).alias("root"),
                F.transform(sections_col, lambda x: F.xxhash64(x)).alias("sections"),
                F.transform(leaves_col, lambda x: F.xxhash64(x)).alias("leaves"),
            ),
        )
        .drop(leaves_col, sections_col)
    )


def likeness(a: str, b: str) -> Column:
    """Share of different paragraphs that two trees have in common, 0 to 1; 1 for equal texts."""
    left, right = F.col(f"{a}.leaves"), F.col(f"{b}.leaves")
    held = F.size(F.array_distinct(left)) + F.size(F.array_distinct(right))
    shared = 2.0 * F.size(F.array_intersect(left, right)) / held
    return F.when(F.col(f"{a}.root") == F.col(f"{b}.root"), 1.0).otherwise(shared)


def _first_difference(a: Column, b: Column) -> Column:
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    return F.array_position(same, False).cast("int")


def first_edit(a: str, b: str) -> Column:
    """struct<section int, paragraph int>: the first of each, counted from 1, in which two trees differ; 0 if none does."""
    return F.struct(
        _first_difference(F.col(f"{a}.sections"), F.col(f"{b}.sections")).alias("section"),
        _first_difference(F.col(f"{a}.leaves"), F.col(f"{b}.leaves")).alias("paragraph"),
    )
