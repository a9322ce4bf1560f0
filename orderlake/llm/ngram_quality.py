"""Quality rules for texts, and a likelihood ratio between trusted texts and the whole corpus.

Words and word pairs are hashed into a fixed number of buckets. Two multinomial distributions
over the buckets are counted: one over trusted texts, one over all texts. A text's ratio is
the mean, over its words and pairs, of the log of their probability among trusted texts less
that in the corpus. A text stays when its ratio reaches a fixed threshold and it passes the
structural rules. All of it is built from Spark's own functions.

A null or empty text has no words and fails the rule on length. Repeated rows get the same
result; an empty table gives an empty result; without trusted texts every ratio is 0.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = "[#*$%&|<>]"
#: Buckets of hashed words and pairs; the least mean log ratio.
BUCKETS, LEAST_RATIO = 1 << 14, -0.5
#: Ids of trusted texts that are sent to every task, at most about 100 MB.
BROADCAST = 1_000_000
#: Words of a window whose repeats count.
WINDOW = 8


def words(text: Column) -> Column:
    """The text's words as an array; runs of white space part them."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def chained(hashes: Column, distance: int) -> Column:
    """Each hash joined with the one so many places on; the last ones join with nothing."""
    later = F.slice(hashes, 1 + distance, F.greatest(F.size(hashes), F.lit(1)))
    return F.zip_with(hashes, later, lambda a, b: F.xxhash64(a, b))


def with_hashes(split: DataFrame) -> DataFrame:
    """Add word_hashes and pair_hashes, of all words and all pairs of neighbours, to rows with words."""
    hashed = split.withColumn("word_hashes", F.transform("words", lambda w: F.xxhash64(w)))
    return hashed.withColumn("pair_hashes", chained(F.col("word_hashes"), 1))


def bucket(hash_: Column) -> Column:
    return F.pmod(hash_, F.lit(BUCKETS)).cast("int")


def window_hashes(pairs: Column) -> Column:
    """Hashes of all windows of WINDOW = 8 words, from those of pairs: two pairs make four words, two fours eight."""
    n = F.size(pairs)
    return F.when(n > WINDOW, F.slice(chained(chained(pairs, 2), 4), 1, F.greatest(n - WINDOW + 1, F.lit(0))))


def covered(hashes: Column, window: int = WINDOW) -> Column:
    """Words under windows whose hash occurs more than once; hashes are in the order of the text."""
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # sorted by hash, a repeated window has an equal neighbour before or behind it
    twice = F.filter(
        F.zip_with(placed, F.concat(F.slice(placed, 2, F.size(placed)), F.array(F.element_at(placed, 1))), lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
        lambda p: (p["a"]["h"] == p["b"]["h"]) & (p["a"]["i"] != p["b"]["i"]),
    )
    places = F.array_sort(F.array_distinct(F.concat(F.transform(twice, lambda p: p["a"]["i"]), F.transform(twice, lambda p: p["b"]["i"]))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("sum"))
    step = lambda s, i: F.struct((i + window).alias("end"), (s["sum"] + i + window - F.greatest(i, s["end"])).alias("sum"))
    return F.aggregate(places, start, step)["sum"]


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))
    return F.size(lines) - F.size(F.array_distinct(lines))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """For each bucket, its log probability in trusted texts less that in all texts.

    trusted: doc_id of trusted texts, all of which are counted. Up to BROADCAST ids go to every
    task, so that texts stay where they are; more are joined as Spark sees fit.
    """
    ids = trusted.select("doc_id").distinct().withColumn("good", F.lit(1))
    ids = F.broadcast(ids) if ids.count() <= BROADCAST else ids
    known = docs.select("doc_id", "text").join(ids, "doc_id", "left")
    hashed = with_hashes(known.select("good", words(F.col("text")).alias("words")))
    seen = hashed.select("good", F.explode(F.concat("word_hashes", "pair_hashes")).alias("hash")).select("good", bucket(F.col("hash")).alias("bucket"))
    counts = seen.groupBy("bucket").agg(F.count("*").alias("all"), F.count("good").alias("good")).collect()  # at most BUCKETS rows
    everywhere, good = [0] * BUCKETS, [0] * BUCKETS
    for row in counts:
        everywhere[row["bucket"]], good[row["bucket"]] = row["all"], row["good"]
    if not any(good):
        return [0.0] * BUCKETS
    rest = log(sum(everywhere) + BUCKETS) - log(sum(good) + BUCKETS)
    return [log(g + 1) - log(n + 1) + rest for g, n in zip(good, everywhere, strict=True)]


def quality_rules(docs: DataFrame, trusted: DataFrame, least: float = LEAST_RATIO) -> DataFrame:
    """doc_id with its counts, its ratio, base_failed and kept.

    docs: doc_id and text; trusted: doc_id of texts that stand for good ones.
    """
    ratios = F.split(F.lit(",".join(map(repr, log_ratios(docs, trusted)))), ",").cast("array<double>")  # folded to a constant
    split = with_hashes(docs.select("doc_id", "text", words(F.col("text")).alias("words")))
    split = split.withColumn("hashes", window_hashes(F.col("pair_hashes")))
    summed = lambda hashes: F.aggregate(hashes, F.lit(0.0), lambda total, h: total + F.get(ratios, bucket(h)))
    plain = F.coalesce(F.size("hashes") == F.size(F.array_distinct("hashes")), F.lit(True))
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size(F.split(F.coalesce("text", F.lit("")), SYMBOLS)) - 1).cast("long").alias("n_symbols"),
        duplicate_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        F.when(plain, F.lit(0)).otherwise(covered(F.col("hashes"))).cast("long").alias("n_repeat_words"),
        ((summed("word_hashes") + summed("pair_hashes")) / F.greatest(2 * F.size("words"), F.lit(1))).alias("ratio"),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least))
    # A caller's filter stops at a generated row; else Spark copies it down into functions that run for each word.
    return judged.select(F.inline(F.array(F.struct(*judged.columns))))


def rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document under the rules, with documents labelled good as the trusted ones."""
    good = spark.read.parquet(f"{source_dir}/labels.parquet").where("quality = 1")
    return quality_rules(spark.read.parquet(f"{source_dir}/documents.parquet"), good)
