"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near copies stays, passages that an
earlier document holds are cut, sources are interleaved in tempered proportions, and what is
left is packed into sequences of token ids. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telegate.llm import mixture, order_minhash, packing, repeated_spans, toxicity
from telegate.session import prepare, scratch_location
from telegate.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without those that score as toxic."""
    prepare(spark)
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_documents(docs, model).where(F.col("toxicity") < toxicity.THRESHOLD).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with the first document of each group of copies and near copies."""
    prepare(spark)
    return order_minhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with texts that lack the passages of earlier documents; no row goes.

    Characters that a cut leaves incomplete are dropped. A null text becomes empty. Rows that
    repeat a document are treated alike.
    """
    prepare(spark)
    cleaned = repeated_spans.remove_repeats(docs, carried=[c for c in docs.columns if c != "text"], whole_characters=True)
    text = F.col("kept").cast("string")
    return cleaned.select("carried.*", text.alias("text")).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with ``mix_position``, their place in a mixture in which no source lags its share by a block."""
    prepare(spark)
    return mixture.mix(docs, F.octet_length("text")).select(*docs.columns, "mix_position")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of ``docs`` in pieces, each with its place in a training sequence.

    Sequences are numbered in the order of the mixture.
    """
    prepare(spark)
    return packing.pack_documents(docs, position="mix_position")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        location = scratch_location(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(location)
        docs = spark.read.parquet(location)
    return docs
