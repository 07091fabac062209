"""The operators applied to the stored tables, each with its production parameters.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telegate.llm import (
    hard_negatives,
    license_scan,
    line_dedup,
    merkle_manifest,
    mixture,
    order_minhash,
    packing,
    pivot_index,
    quality_classifier,
    repeated_spans,
    rule_cascade,
    toxicity,
)
from telegate.session import prepare
from telegate.sources.tables import read_table


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good text, learnt from the labelled ones."""
    prepare(spark)
    docs = read_table(spark, tables_dir, "documents")
    model = quality_classifier.train(docs, read_table(spark, tables_dir, "labels"))
    return quality_classifier.score_documents(docs, model)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass all quality rules, with the figures the basic rules rest on.

    ``base_failed`` marks texts that are too short or mostly repeat themselves.
    """
    prepare(spark)
    docs = read_table(spark, tables_dir, "documents")
    rules = rule_cascade.plan_cascade(docs)
    judged = rule_cascade.apply_cascade(docs, rules, measures=rule_cascade.MEASURES)
    failed = (F.col("n_words") < rule_cascade.MIN_WORDS) | (
        100 * F.col("n_repeat_words") > rule_cascade.MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return judged.select("doc_id", *rule_cascade.MEASURES, failed.alias("base_failed"), "kept", "rejected_by")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    prepare(spark)
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), keep_ids=False)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labelled ones."""
    prepare(spark)
    docs = read_table(spark, tables_dir, "documents")
    return toxicity.verdicts(docs, toxicity.train(docs, read_table(spark, tables_dir, "labels")))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    prepare(spark)
    return pivot_index.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mixture that holds sources in tempered proportions."""
    prepare(spark)
    docs = read_table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "source", F.octet_length("text").cast("long").alias("n_bytes"))
    return mixture.mix(sized, F.col("n_bytes"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of copies and near copies that each document belongs to."""
    prepare(spark)
    return order_minhash.duplicate_classes(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a digest of what is left."""
    prepare(spark)
    cleaned = repeated_spans.remove_repeats(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with the wording it follows and how it differs."""
    prepare(spark)
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def tamper_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a manifest of the documents proves about each, line feeds having been lost from some.

    Documents whose id has an even CRC-32 are shown without the line feeds of their text.
    """
    prepare(spark)
    docs = read_table(spark, tables_dir, "documents")
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    shown = F.when(damaged, F.translate("text", "\n", "")).otherwise(F.col("text"))
    columns = ["doc_id", "source", "lang", "n_chars"]
    leaf = merkle_manifest.digest(*columns, "text")
    manifest = merkle_manifest.build_manifest(docs, leaf, merkle_manifest.digest(*columns, shown))
    return merkle_manifest.check_rows(manifest)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each document an earlier one holds, and a digest of the others."""
    prepare(spark)
    cleaned = line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def hard_negative_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that each hundredth vector is easily taken for, though their label differs.

    Every seventh vector is given the next label first, as if it had been labelled wrongly.
    """
    prepare(spark)
    wrong = F.col("vec_id") % 7 == 0
    label = F.when(wrong, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, tables_dir, "embeddings").withColumn("label", label)
    return hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 100 == 0)
