"""Token counts from a cache that is kept by content.

Counts are stored under a digest of the normalised text and one of the tokenizer file. A run
joins its texts to the stored counts, encodes each missing text once, however many documents
share it, and appends the new counts.

A null text counts as empty; repeated rows each get their count; an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tokens import token_ids
from orderlake.sources.tables import Workspace

CACHE = "digest binary, tokenizer string, n_tokens long"


def digest(text: Column, any_space: bool) -> Column:
    """128 bits of the text; with any_space, runs of white space count as one space."""
    text = F.coalesce(text, F.lit(""))
    return F.unhex(F.md5(F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")) if any_space else text))


def _count(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = token_ids(path)
        for b in batches:
            n = [len(ids(x or b"")) // 4 for x in b.column("text").cast(pa.binary()).to_pylist()]
            yield pa.record_batch([b.column("digest"), pa.array(n, pa.int64())], names=["digest", "n_tokens"])

    return count


def _cached(spark: SparkSession, cache: str, version: str) -> DataFrame:
    try:
        table = spark.read.schema(CACHE).parquet(cache)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        table = spark.createDataFrame([], CACHE)
    return table.where(F.col("tokenizer") == version).groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """Add n_tokens (replacing a column of that name) to the documents.

    tokenizer: a tokenizer file that every executor can read at this path. cache: folder of
    the stored counts, made when missing.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as f:
        version = hashlib.file_digest(f, "sha256").hexdigest()
    keyed = docs.drop("n_tokens").withColumn("_digest", digest(F.col("text"), token_ids(tokenizer).by_word))
    known = _cached(spark, cache, version)
    missing = keyed.select(F.col("_digest").alias("digest"), "text").join(known, "digest", "left_anti").groupBy("digest").agg(F.first("text").alias("text"))
    new = missing.mapInArrow(_count(tokenizer), "digest binary, n_tokens long")
    new.select("digest", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    counts = _cached(spark, cache, version).withColumnRenamed("digest", "_digest")
    return keyed.drop("text").join(counts, "_digest").drop("_digest")


def token_counts(spark: SparkSession, source_dir: str, limit: int = 2048) -> DataFrame:
    """Per document: bytes, tokens, and whether it has more tokens than a model's context."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_tokens(sized, path, Workspace.fresh(spark, "token-counts").path("cache"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
