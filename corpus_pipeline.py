"""From raw documents to a deduplicated, mixed and tokenized training corpus.

``STAGES`` names the steps in order. Each takes the session, the documents the
step before kept, and the folder of tables; all but the last return documents
again. ``run`` writes every stage to the shared folder and continues from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.llm import bpe, mixing, near_duplicates, passages, quality
from starmill.llm.tables import stored
from starmill.llm.tokenizers_files import tokenizer_path
from starmill.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return passages.remove_repeats(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their weights."""
    return mixing.mix_documents(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_texts(docs.select("doc_id", "source", "text"), tokenizer_path()).drop("text")


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_documents),
    ("tokens", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus-" + name.replace(" ", "-"))
    return docs
