"""Training-text pipeline: from raw documents to token ids.

Documents are kept if their language is known and they are not toxic, near
duplicates are reduced to one, sources are mixed to their weights, and the
mix is encoded. Each stage is written as Parquet before the next one
reads it, so a failed run loses one stage at most.

    python corpus_pipeline.py TABLES_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import jobs
from trendlens.llm.byte_bpe import encode_texts
from trendlens.llm.language_id import fit_languages, identify_languages
from trendlens.llm.simhash import keep_one_per_group
from trendlens.llm.source_mix import mixed_documents
from trendlens.llm.toxicity import grade_severity
from trendlens.session import written


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that no language's centroid is near. A null lang gets the predicted one."""
    found = identify_languages(docs, fit_languages(docs)).where(~F.col("lang_rejected"))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the toxic ones."""
    return grade_severity(docs, jobs.severity_model(spark, sf_dir, docs)).where(~F.col("toxic")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: three-word shingles, two bits apart at most."""
    return keep_one_per_group(docs, width=3, max_bits=2).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixed_documents(docs, weights=(5, 2, 1), max_copies=3)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, lang, source and token ids of each document of the mix."""
    return encode_texts(docs.select("doc_id", "lang", "source", "text"), jobs.token_ranks()).drop("text")


STAGES = [
    ("language identification", known_language),
    ("toxicity", not_toxic),
    ("near-duplicate removal", without_near_duplicates),
    ("source mix", mixed),
    ("token encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).groupBy("source").agg(F.sum(F.size("ids")).alias("tokens")).show()
