"""Prepare a corpus for training: from raw documents to packed token sequences.

Bad texts go first, then near-duplicates; secrets are blanked out, the sources are mixed to their target
weights, and the mix is packed into sequences.  ``run`` stores every stage in the shared work folder, so a
lost executor costs part of one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import mixing, packing, quality, secret_scan, simhash
from ledgerline.sources.tables import Workspace


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as bad text, by a model fitted on the labelled ones."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality.keep_good(docs, quality.fit_quality_model(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return simhash.keep_one_per_group(docs)


def blank_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    redacted = secret_scan.redact_secrets(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else redacted


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share; one row per copy, shuffled."""
    return mixing.deal_mix(docs, mixing.word_count(F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every piece of the mixed documents its place in a training sequence."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", blank_secrets),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        docs = work.store(stage(spark, docs, data_dir), f"stage{number}")
        if number:
            work.drop(f"stage{number - 1}")
    return docs
