"""Prepares a document table for training: filter, de-duplicate, redact, mix and pack.

Each stage takes the documents that the one before it kept. The first four return the columns of documents,
the last one the packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crashlens.llm.mixing import repeated_documents
from crashlens.llm.near_duplicates import distinct_documents
from crashlens.llm.packing import pack_documents
from crashlens.llm.secret_scan import redact_secrets
from crashlens.llm.tables import read_table, written
from crashlens.llm.tokens import default_tokenizer
from crashlens.llm.toxicity import civil_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted to the labelled ones doesn't take for toxic."""
    return civil_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, which share at least 0.8 of their shingles."""
    return distinct_documents(docs, similarity=0.8)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, some repeated, so that sources near their target weights."""
    return repeated_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, placed in sequences of 4096."""
    return pack_documents(docs, default_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return STAGES[-1][1](spark, docs, sf_dir)
