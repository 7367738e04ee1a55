"""Jobs over the text tables of a data folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.llm import bpe, lexical_search, quality_neighbours, quality_rules, rank_bpe, token_counts, url_filter
from roadsense.llm.decontaminate import find_contamination
from roadsense.llm.line_dedup import LineIndex
from roadsense.llm.near_duplicates import near_duplicate_groups
from roadsense.llm.personal_data import BASE, find_personal_data


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain ten-word passages of benchmark items, and how many of their words do."""
    found = find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "contamination.*").select(
        "doc_id", "n_words", "n_hit", F.size("matches").cast("long").alias("n_items"),
        _sha256(F.array_join(F.array_sort(F.transform("matches", lambda m: m["item_id"])), ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["n_words"])), F.lit(0)).alias("longest_match"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles agree by 85 % or more; the first of each is kept."""
    groups = near_duplicate_groups(_table(spark, data_dir, "documents"), shingle=3, threshold=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def token_ids(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document with a byte-level BPE vocabulary, decode it again, and give digests of both."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = spark.sparkContext.broadcast(bpe.load_vocabulary(path))
    encoded = _table(spark, data_dir, "documents").select("doc_id", bpe.encode("text", known).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          _sha256(F.concat_ws(",", F.col("ids").cast("array<string>"))).alias("ids_sha256"),
                          _sha256(bpe.decode("ids", known)).alias("decoded_sha256"))


def rank_token_ids(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document with a vocabulary of ranked byte strings, decode it again, and give digests of both."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    known = spark.sparkContext.broadcast(rank_bpe.load_ranks(path))
    encoded = _table(spark, data_dir, "documents").select("doc_id", rank_bpe.encode("text", known).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          _sha256(F.concat_ws(",", F.col("ids").cast("array<string>"))).alias("ids_sha256"),
                          F.sha2(rank_bpe.decode("ids", known), 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, by weighted terms."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), keep=50)


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the lines of 20 or more characters that three or more documents share, but for the last holder's."""
    docs = _table(spark, data_dir, "documents")
    index = LineIndex(spark)
    index.add(docs)
    return index.clean(docs).select("doc_id", "lines.n_lines", "lines.n_dropped",
                                    _sha256(F.coalesce("lines.text", F.lit(""))).alias("kept_sha256"))


def _for_learning(labels: DataFrame) -> DataFrame:
    """Labelled rows but for the fifth that is held out, by a checksum of the id."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether the quality rules keep it."""
    docs = _table(spark, data_dir, "documents")
    rules = quality_rules.learn_from_labels(docs, _for_learning(_table(spark, data_dir, "labels")))
    return quality_rules.judge(docs, rules).select(
        "doc_id", *(f"judged.{c}" for c in quality_rules.COUNTS[:5]), "judged.base_failed", "judged.kept", "judged.rule")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by its nearest labelled neighbours; every fifth id is held out from these."""
    docs = _table(spark, data_dir, "documents")
    model = quality_neighbours.fit_neighbours(docs, _for_learning(_table(spark, data_dir, "labels")))
    return quality_neighbours.score_quality(docs, model).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


#: What the URL job lets through and keeps out.
URL_RULES = [
    url_filter.Rule("allow", "org"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES).select("page_id", "url_filter.*")


def piece_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document, to size a training run."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counter = spark.sparkContext.broadcast(token_counts.PieceCounter(token_counts.load_scores(path)))
    return _table(spark, data_dir, "documents").select(
        "doc_id", token_counts.count_tokens("text", counter).alias("c")).select("doc_id", "c.*")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(_table(spark, data_dir, "documents")).select("doc_id", "spans")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, BASE), _sha256(listed(base)).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
