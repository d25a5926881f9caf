"""Jobs over the text tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import (
    bpe, language, licenses, ngrams, quality, sharding, simhash, substrings, tiling, toxicity, vector_codes,
)
from ratewise.llm.shared import expect_long_texts, stored

#: How many labelled documents a model may learn from at most; they are picked by a hash of their id.
LABELLED_SAMPLE = 20_000


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    expect_long_texts(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _sample(rows: DataFrame, n: int = LABELLED_SAMPLE) -> DataFrame:
    """At most ``n`` rows, the same ones on every run; small enough to broadcast."""
    return F.broadcast(rows.orderBy(F.xxhash64(*rows.columns), *rows.columns).limit(n))


def trusted_log_ratios(docs: DataFrame, labels: DataFrame):
    """Quality ratios of ``docs``, with documents labelled as good for the trusted target."""
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    marks = _sample(good).withColumn("trusted", F.lit(True))
    return quality.learn_log_ratios(docs.select("doc_id", "text").join(marks, "doc_id", "left"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and repeat counts of every document and whether the quality rules keep it."""
    docs = _table(spark, data_dir, "documents")
    ratios = trusted_log_ratios(docs, _table(spark, data_dir, "labels"))
    return docs.select("doc_id", quality.quality_verdict(F.col("text"), ratios).alias("q")).select("doc_id", "q.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash in hexadecimal and the first document of its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-pair tokens of every document, and digests of the ids and of the text decoded from them."""
    vocabulary = bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = _table(spark, data_dir, "documents").select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    texts = ids.withColumn("decoded", bpe.decode(F.col("ids"), vocabulary))
    return texts.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds most of a benchmark item, with the item and the share found."""
    docs = _table(spark, data_dir, "documents")
    found = [
        docs.select("doc_id", F.explode(tiling.leaked_items(F.col("text"), items)).alias("leak"))
        for items in tiling.item_groups(_table(spark, data_dir, "benchmark"))
    ]
    none = docs.select("doc_id", F.explode(F.array().cast(tiling.LEAKS.format("bigint"))).alias("leak")).where("false")
    return reduce(DataFrame.union, found, none).select("doc_id", "leak.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document long repeated strings take up, and a digest of what is left."""
    found = substrings.with_spans(_table(spark, data_dir, "documents").select("doc_id", "text"))
    cut = found.select("doc_id", substrings.cut_spans(F.col("text"), F.col("spans")).alias("cut"))
    return cut.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def _fold(n: int) -> Column:
    """A document's fold out of ``n``, by the CRC-32 of its id as text; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n, F.lit(0))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from labelled documents outside the held-out fold 0 of 5."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where("toxic is not null and doc_id is not null")
    known = labels.where(_fold(5) != 0).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxicity.learn_toxicity(docs.join(_sample(known), "doc_id"))
    scores = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from documents outside the held-out fold 1 of 3."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    dictionaries = language.learn_dictionaries(docs.where(_fold(3) != 1))
    found = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), language.language(F.col("text"), dictionaries).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.accepted")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences under which documents say they stand."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


#: Shards in which the documents lie so far, and those they are moved to.
OLD_SHARDS, NEW_SHARDS = 32, 40
#: Bytes that each document takes besides its text.
ROW_BYTES = 16


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the documents from 32 shards, dealt by id, to 40 of near equal size, and say where each now lies."""
    old_shard = F.pmod(F.xxhash64("doc_id"), F.lit(OLD_SHARDS)).cast("int").alias("old_shard")
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", old_shard)
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + ROW_BYTES).cast("long")
    spread = F.xxhash64(F.lit("block"), "doc_id", "text")
    columns = ["doc_id", size.alias("size"), F.crc32(text).alias("text_crc32")]
    found = sharding.reshard(docs, size, "old_shard", OLD_SHARDS, NEW_SHARDS, spread, columns)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard", "rewritten",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under n-grams of the documents outside the held-out fold 2 of 7."""
    docs = _table(spark, data_dir, "documents").select("doc_id", (_fold(7) == 2).alias("held_out"), "text")
    model = ngrams.learn_ngrams(docs.where("not held_out"))
    found = ngrams.score_texts(docs, model)
    return found.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of 16 entries for every embedding, with its error and that of all embeddings with the same label."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    vectors = vectors.where(vector_codes.usable(F.col("embedding")))
    books = vector_codes.learn_codebooks(vectors, "embedding", "vec_id")
    if books is None:
        coded = vectors.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        digest = ""
    else:
        coded = vectors.select("vec_id", "label", vector_codes.encode(F.col("embedding"), books).alias("c"))
        coded = stored(coded.select("vec_id", "label", "c.code", "c.error"))
        digest = books.digest()
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
