"""From raw documents to numbered shards of training text, in five stages.

Each stage takes a session, the documents that the stage before kept and the
folder of tables, and returns documents. Between stages they are written, so
that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.decontamination import drop_contaminated
from eddy.llm.mixing import take_mix
from eddy.llm.near_dedup import drop_near_duplicates
from eddy.llm.quality import drop_poor, train_quality
from eddy.llm.scratch import Scratch
from eddy.llm.sharding import assign_shards
from eddy.llm.texts import prepare

SHARDS = 40


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    labels = prepare(spark).read.parquet(f"{sf_dir}/labels.parquet")
    return drop_poor(docs, train_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    prepare(spark)
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold benchmark items."""
    return drop_contaminated(docs, prepare(spark).read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes from each source what its weight asks for; some documents are there more than once."""
    prepare(spark)
    return take_mix(docs)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the shard of each document and its place there."""
    prepare(spark)
    return assign_shards(docs, SHARDS, content=F.xxhash64("text"))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    scratch, docs = Scratch(spark, "pipeline"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
