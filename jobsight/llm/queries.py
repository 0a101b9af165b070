"""Each operator applied to the whole tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns a DataFrame with one row
per document or vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.llm import (
    decontamination,
    jaccard_join,
    license_scan,
    line_runs,
    mixing,
    near_vectors,
    sentence_spans,
    sharding,
    token_counts,
    toxicity,
)
from jobsight.llm.tables import stage


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents").select("doc_id", "text")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards of near-equal bytes, equal texts together."""
    placed = sharding.shard_documents(_texts(spark, data_dir), shards=16)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def token_counts_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-tokens and unigram tokens of every document."""
    return token_counts.count_tokens(_texts(spark, data_dir)).select("doc_id", "n_pretokens", "n_tokens")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category probabilities of every document, and whether it is rejected as toxic."""
    scored = toxicity.score_toxicity(_texts(spark, data_dir), _table(spark, data_dir, "labels"))
    return scored.select("doc_id", "p_low_quality", "p_toxic", "rejected")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document under links of Jaccard similarity 0.8 or more."""
    return jaccard_join.jaccard_components(_texts(spark, data_dir))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices found in every document."""
    found = license_scan.scan_licenses(_texts(spark, data_dir))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of one and a half times all words takes of every document, and when.

    Sources weigh 3, 1, 2, repeating, in code-point order; none gives more than
    twice its words.
    """
    documents = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(documents, stage(mixing.cyclic_schedules(documents), "mix-schedules"))
    mixed = mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "position", "positions")
    return mixing.in_training_order(mixed)


def unrepeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return sentence_spans.drop_repeated_passages(_texts(spark, data_dir))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings of equal label with a cosine of 0.98 or more."""
    return near_vectors.link_vectors(_table(spark, data_dir, "embeddings"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, in which items, and whether that taints it."""
    found = decontamination.find_passages(_texts(spark, data_dir), _table(spark, data_dir, "benchmark"))
    n_hit = decontamination.covered_words(F.col("spans")).cast("long")
    found = found.select("doc_id", "n_words", n_hit.alias("n_hit"), "items")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has."""
    return line_runs.drop_repeated_lines(_texts(spark, data_dir))
