"""The corpus operators over a folder of Parquet tables: functions (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from rulegate.llm import centroids, decontamination, importance, languages, packing, quality
from rulegate.llm.language_model import score_documents
from rulegate.llm.lines import deduplicate_lines
from rulegate.llm.near_duplicates import near_duplicate_groups
from rulegate.llm.suffixes import remove_repeats
from rulegate.llm.tables import stored


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics of every document and whether the learned rules keep it."""
    statistics = stored(quality.text_statistics(read_table(spark, root, "documents")), "statistics")
    judged = quality.judge(statistics, read_table(spark, root, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("rule").isNull()).alias("kept"),
        "rule",
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the packed training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(read_table(spark, root, "documents"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with how much of the item it holds."""
    return decontamination.find_contamination(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest id of its group of near copies, over shingles of two words."""
    return near_duplicate_groups(read_table(spark, root, "documents"), width=2)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line of the corpus."""
    docs = deduplicate_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "text", F.coalesce(F.size("removed_lines"), F.lit(0)).alias("n_removed"), "removed_lines")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log probability under a model that a tenth of the documents is held out from."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_documents(docs, held_out)


def removed_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without strings of 200 bytes that occur elsewhere too."""
    docs = remove_repeats(read_table(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    return docs.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the twentieth that is drawn."""
    return importance.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, told from its text by machines that a third of the documents is held out from."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = languages.learn_languages(docs.where(~held_out), "doc_id")
    found = languages.identify_languages(docs, model, ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every usable vector's cluster, with the cluster's inertia and centroid."""
    found = centroids.cluster_vectors(read_table(spark, root, "embeddings"))
    assigned = stored(found.assigned, "assigned")
    inertia = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    clusters = [(i, n, sum(inertia.values()), centroids.centroid_digest(found.centroids[i])) for i, n in inertia.items()]
    summary = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
