"""Corpus jobs over one folder of tables: name(spark, tables_dir) -> DataFrame.

Tables: documents (doc_id, text, lang, source, n_chars), labels (doc_id,
toxic) and embeddings (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.byte_bpe import encode_texts, read_ranks
from trendlens.llm.cover_tree import link_vectors
from trendlens.llm.language_id import fit_languages, identify_languages
from trendlens.llm.secret_scan import find_secrets
from trendlens.llm.simhash import near_duplicate_groups
from trendlens.llm.source_mix import mix_sources
from trendlens.llm.token_alignment import Vocabularies, align_tokens, count_links
from trendlens.llm.toxicity import SeverityModel, fit_severity, grade_severity

RANK_FILE = "byte_bpe_50k.tiktoken"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def token_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The byte-level vocabulary in a folder, by default the one that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def severity_model(spark: SparkSession, tables: str, docs: DataFrame) -> SeverityModel:
    """A toxicity model fitted on those of docs that the labels table covers."""
    return fit_severity(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from the four fifths of the documents that are not held out."""
    docs = _documents(spark, tables).withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected")
    )


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Expected toxicity grade of every document, and whether it counts as toxic."""
    docs = _documents(spark, tables)
    return grade_severity(docs, severity_model(spark, tables, docs)).select("doc_id", "severity", "toxic_chance", "toxic")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, two bits apart at most."""
    groups = near_duplicate_groups(_documents(spark, tables), width=3, max_bits=2)
    return groups.select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def linked_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Links of every embedding with those at a cosine of 0.95 or more, and its group of near duplicates."""
    linked = link_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), least=0.95)
    kept = F.coalesce(F.col("id") == F.col("component_id"), F.lit(False))
    return linked.select(F.col("id").alias("vec_id"), "n_links", "component_id", kept.alias("kept"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Number of tokens of every document, and digests of its token ids and of the text they decode to."""
    tokens = encode_texts(_documents(spark, tables).select("doc_id", "text"), token_ranks(), decoded=True)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of all sources takes of every document, with sources weighing 5, 2 and 1 in turn."""
    mixed = mix_sources(_documents(spark, tables), weights=(5, 2, 1), max_copies=3)
    return mixed.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken")
    )


def aligned_documents(spark: SparkSession, tables: str, vocabularies: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how usual the pairs of ids are that meet."""
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    known = Vocabularies.read(os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, PIECE_FILE))
    aligned = align_tokens(_documents(spark, tables).select("doc_id", "text"), known)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    counted = count_links(aligned.withColumn("groups_sha256", digest).drop("groups"), known)
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Spans of the secrets in every document, with counts and a digest of those of the kinds without a checksum."""
    found = find_secrets(_documents(spark, tables).select("doc_id", "text"))

    def of(*kinds: str) -> F.Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def joined(spans: F.Column | str) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(joined(of("assign", "access", "hex")), 256).alias("base_sha256"),
        joined("secrets").alias("spans"),
    )
