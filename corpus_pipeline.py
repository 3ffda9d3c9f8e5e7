"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before it kept: toxic documents go, one
document of each near-copy group stays, documents that hold a benchmark item
go, credentials are replaced, and the rest is packed.  ``run`` writes each
stage's result as Parquet below the shared checkpoint folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.llm.common import read, staged
from postpulse.llm.decontaminate import drop_leaks
from postpulse.llm.near_copies import drop_near_copies
from postpulse.llm.packing import packed_sequences
from postpulse.llm.secrets import redact_secrets
from postpulse.llm.tokens import vocabulary_path
from postpulse.llm.toxicity import drop_toxic, held_out


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that resemble the toxic examples; a fifth of the labels stays unused, to measure by."""
    return drop_toxic(docs, read(spark, data_dir, "labels").where(~held_out()))


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-copy group, linked from a similarity of 0.8 on."""
    return drop_near_copies(docs, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaks(docs, read(spark, data_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace live-looking credentials in the texts."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 4,096."""
    return packed_sequences(docs, vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", toxicity),
    ("near copies", near_copies),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns each piece of a document, with its token ids and its place in the packed sequences."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
