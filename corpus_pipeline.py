"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written and
read again as the next stage's documents.  All stages but the last keep the columns of
the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.llm import bpe, decontaminate, line_dedup, near_duplicates, quality_rules
from roadsense.llm.columns import free_name
from roadsense.session import fresh_dir


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the fixed limits or the learned rules reject."""
    rules = quality_rules.learn_from_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    judged = free_name(docs, "judged")
    return quality_rules.judge(docs, rules, out_col=judged).where(F.col(judged)["kept"]).drop(judged)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the lines that three or more documents share, but for the last holder's."""
    return line_dedup.dedup_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = near_duplicates.near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a ten-word passage of a benchmark item."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of each text, and whether they decode to it again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = spark.sparkContext.broadcast(bpe.load_vocabulary(path))
    encoded = docs.withColumn("token_ids", bpe.encode("text", known))
    return encoded.withColumn("exact", bpe.decode("token_ids", known) == F.coalesce("text", F.lit("")))


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), fresh_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs


def token_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens that each source and language has left after all stages, to plan a training mix."""
    tokens = F.size("token_ids").cast("long")
    return run(spark, data_dir).groupBy("source", "lang").agg(
        F.count("*").alias("documents"), F.sum(tokens).alias("tokens"), F.avg(tokens).alias("tokens_per_document"))
