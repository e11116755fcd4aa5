"""From raw documents to token ids: identify languages, drop copies, decontaminate, mask, encode.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with their own columns; the last returns token ids.  Ids may be null or
repeated, and columns of any other name are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecraft.llm import bpe, decontamination, language_id, near_duplicates, secrets
from ratecraft.session import materialize, read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are written in.

    Missing and wrong labels are set right, and token tables carry them.
    Texts that are null or have no letter go; without any ``lang`` no language is known, and all go.
    """
    return language_id.drop_unidentified(docs, language_id.fit_languages(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies (80% of five-word shingles shared); those without words stay."""
    return near_duplicates.drop_near_duplicates(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a 10-word passage of the benchmark; null texts stay."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, their secrets masked; null texts stay null."""
    return secrets.mask_secrets(docs, secrets.learn_secrets(docs))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers; a null text has none."""
    return bpe.encode_texts(docs, bpe.vocabulary(), keep=["doc_id", "lang", "source"])


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each),
    ("decontamination", uncontaminated),
    ("secrets", without_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
