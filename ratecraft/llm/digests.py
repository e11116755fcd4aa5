"""Reports of the corpus operators over the tables of a data folder.

Each function applies one operator with production settings to every row of
its table and returns one row per document or conversation: counts, verdicts
and SHA-256 digests, so that two runs can be compared without moving texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import (bpe, decontamination, language_id, quality, secrets, sharding,
                           toxicity)
from ratecraft.llm.near_duplicates import near_duplicate_groups
from ratecraft.llm.passages import remove_repeated_passages
from ratecraft.session import read_table


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document inside any 10-word benchmark passage, and the items they belong to."""
    hits = decontamination.benchmark_hits(read_table(spark, data_dir, "documents"),
                                          read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place documents in 24 shards (3 regions of 2 racks of 4), and again after one is added."""
    tree = sharding.even_tree(3, 2, 4)
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.shard_of(docs, tree)
    grown = sharding.shard_of(placed, sharding.with_new_shard(tree), into="grown_shard")
    return sharding.number_slots(grown, 24).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics, base rules and the perplexity verdict of each document."""
    return quality.judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "lang", "log_perplexity", "band_low", "band_high")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of each document's ids and of the text decoded from them."""
    vocab = bpe.vocabulary()
    encoded = bpe.encode_texts(read_table(spark, data_dir, "documents"), vocab, keep=["doc_id"])
    decoded = bpe.decode_texts(encoded.withColumn("ids_sha256", F.sha2("ids", 256)), vocab)
    return decoded.select("doc_id", "n_tokens", "ids_sha256",
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def _fold(parts: int) -> Column:
    """A repeatable fold of the document: CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the two folds that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    trees = language_id.fit_languages(docs.where(_fold(3) != 1))
    found = language_id.identify_language(docs.select("doc_id", "text"), trees, keep=["doc_id"])
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles; the first of each stays."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), 3, 0.85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat 50-word passages of earlier documents."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256)
        .alias("kept_sha256"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts per pattern, a digest of those, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = secrets.scan_secrets(docs, secrets.learn_secrets(docs), keep=["doc_id"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    by_pattern = F.filter("secrets", lambda s: s["kind"] != "model")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in secrets.KINDS),
                        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of three folds out of four."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(_fold(4) != 2)
    model = toxicity.train_toxicity(docs.join(labels, "doc_id"))
    scored = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
