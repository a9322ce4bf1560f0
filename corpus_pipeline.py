"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns what the next one works on; ``run`` stores
the result of every stage in the cluster's shared folder before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import best_fit_packing, quality_classifier, repeated_passages, simhash_duplicates, source_mixing
from orderlake.llm.stored import stored

#: The least score of a text that stays.
LEAST_QUALITY = 0.3


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_classifier.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_classifier.score(docs, model).where(F.col("score") >= LEAST_QUALITY).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Rows are told apart by a number of their own, so null and repeated ids lose no text. A null id comes last.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    found = simhash_duplicates.simhash_components(rows.select(F.col("_row").alias("doc_id"), "text"))
    groups = rows.select("_row", "doc_id").join(found.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = groups.groupBy("component_id").agg(first).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that occur earlier; documents of which nothing is left go."""
    cut = repeated_passages.remove_repeated_passages(docs).where("n_removed = 0 OR n_removed < n_words")
    return cut.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Stretches of documents, so many from each source as its weight asks for."""
    return source_mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the mixed texts with their training sequence and offset."""
    return best_fit_packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("SimHash near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"stage-{k}")
    return docs
