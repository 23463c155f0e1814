"""The operators of this subpackage, applied to the tables of a folder.

Each function takes a session and the folder that holds the tables and returns
one row per document or vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.decontamination import find_contaminated
from eddy.llm.fill_middle import fill_in_middle, restore
from eddy.llm.labelled import fold
from eddy.llm.mixing import mix_sources
from eddy.llm.near_dedup import near_duplicates
from eddy.llm.personal_data import KINDS, find_personal_data, train_personal_data
from eddy.llm.quality import score_quality, train_quality
from eddy.llm.repeats import remove_repeats
from eddy.llm.secret_scan import find_secrets
from eddy.llm.sharding import assign_shards
from eddy.llm.texts import prepare
from eddy.llm.toxicity import score_toxicity, train_toxicity
from eddy.llm.vector_dedup import near_duplicate_vectors

SHARDS = 40


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{base_dir}/{name}.parquet")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))


def _digest(found: DataFrame, kinds: tuple[str, ...], base: Column) -> DataFrame:
    """Counts of the base spans by kind, a hash of them, and all spans."""
    count = lambda kind: F.size(F.filter(base, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, kinds), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document."""
    kinds = ("assign", "access", "hex")
    base = F.filter("spans", lambda x: x["kind"].isin(*kinds))
    return _digest(find_secrets(_table(spark, base_dir, "documents")), kinds, base)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 1, 2, 3 in turn."""
    mixed = mix_sources(_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their four-word shingles."""
    found = near_duplicates(_table(spark, base_dir, "documents"), width=4, threshold=80)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document, its place there, and its shard if one more were appended."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = _table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    grown = assign_shards(sized, SHARDS, content=F.col("text_crc32"), grown=True)
    return grown.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from two of three parts of the labels."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    return _predicted(score_quality(docs, train_quality(docs, labels.filter(~held_out))), held_out)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from four of five parts of the labels."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    return _predicted(score_toxicity(docs, train_toxicity(docs, labels.filter(~held_out))), held_out)


def _predicted(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of embeddings with equal labels and a cosine of at least 0.98."""
    return near_duplicate_vectors(_table(spark, base_dir, "embeddings"), 0.98)


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = _table(spark, base_dir, "documents")
    return _digest(find_personal_data(docs, train_personal_data(docs)), KINDS, F.col("strict"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers, names and units."""
    found = find_contaminated(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "item_id", "n_windows")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    kept = remove_repeats(_table(spark, base_dir, "documents"), 200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filled_middles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as an example for filling in its middle, and the text restored from it."""
    made = fill_in_middle(_table(spark, base_dir, "documents"))
    return made.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        F.char_length("prefix").cast("long").alias("prefix_chars"),
        F.char_length("middle").cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
