"""The corpus pipeline: from raw documents to token sequences for training.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage before
it kept. Its result is written to shared storage before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import bpe, mixing, personal_data, quality, secrets, simhash
from cohortlens.llm.corpus import materialize, read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the line field takes for bad ones; null and empty texts are scored as one empty line."""
    field = quality.fit_documents(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_column(F.col("text"), field) >= 0.5)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; repeated rows and all empty texts are such groups."""
    return simhash.drop_near_duplicates(docs)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by asterisks; null and empty texts stay as they are."""
    return secrets.mask_secrets(personal_data.mask_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its share of the words, better documents first; a document taken twice has two rows.

    Quality is weighed by plain signs, in DataFrame functions: the first stage has dropped the bad documents
    already. Null and empty texts have no words and are never taken; repeated rows are taken one by one.
    """
    return mixing.sample_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: ``doc_id, lang, source, tokens``."""
    encoded = bpe.encode_column(docs, F.col("text"), "tokens", bpe.load_vocabulary())
    return encoded.select("doc_id", "lang", "source", "tokens")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("personal data", mask_private),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
