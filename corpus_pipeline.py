"""From raw documents to training tokens.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  ``docs`` has the columns of the
table ``documents``; further columns are passed on as they are.  The stages, in order:

1. drop documents that fail the quality rules;
2. keep one document of each group of near-duplicates;
3. cut long strings that occur more than once out of the texts;
4. drop documents that hold most of a benchmark item;
5. turn the texts into token ids, with the text that they decode to.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import bpe, quality, queries, simhash, substrings, tiling
from ratewise.llm.shared import expect_long_texts, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep; a null or empty text is dropped."""
    expect_long_texts(spark)
    ratios = queries.trusted_log_ratios(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    judged = docs.select(F.struct("*").alias("row"), quality.quality_verdict(F.col("text"), ratios).alias("verdict"))
    return judged.where("verdict.kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by SimHashes that differ in at most three bits."""
    expect_long_texts(spark)
    return simhash.one_of_each_group(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages of over 50 words, and 200 bytes or more, that are found more than once."""
    expect_long_texts(spark)
    cut = substrings.without_repeats(docs, width=200, more_words=50)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't hold most of a benchmark item."""
    expect_long_texts(spark)
    return tiling.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, the text's token ids and the text decoded from them."""
    expect_long_texts(spark)
    vocabulary = bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = docs.select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    return ids.withColumn("text", bpe.decode(F.col("ids"), vocabulary))


STAGES = [
    ("quality rules", keep_good_texts),
    ("SimHash near-duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder; each stage's result is stored for the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
