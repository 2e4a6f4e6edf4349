"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, works on all that the stage before
it kept, and returns a table that is stored before the next one reads it.  All
but the last return the columns of ``documents``; ``sf_dir`` holds the tables
``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.contamination import mark_leaks
from skyledger.llm.near_duplicates import near_duplicate_groups
from skyledger.llm.quality import THRESHOLD, fit_quality, score_quality
from skyledger.llm.repeated_lines import drop_repeated_lines
from skyledger.llm.row_keys import with_row_keys
from skyledger.llm.tokens import default_rank_file, encode_texts
from skyledger.session import cut_lineage
from skyledger.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on ``labels``, rejects."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    scored = score_quality(docs, model, output="_score")
    return scored.filter(F.col("_score") >= THRESHOLD).select(docs.columns)


def drop_seen_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier line, exactly or but for one word.

    Documents that consist of such lines stay with an empty text."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    One row is kept even if rows are repeated; rows without an id come last."""
    keyed, key = with_row_keys(docs)
    firsts = near_duplicate_groups(keyed, key).filter("doc_id = component_id").select(F.col("doc_id").alias(key))
    return keyed.join(firsts, key, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a window of words with the benchmark."""
    marked = mark_leaks(docs, read_table(spark, sf_dir, "benchmark"), output="_leaks")
    return marked.filter(F.size("_leaks.spans") == 0).select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document left, packed, and their number."""
    tokens = encode_texts(docs, default_rank_file())
    return tokens.select(
        "doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", drop_seen_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
