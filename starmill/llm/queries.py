"""The corpus operators applied to whole tables.

Every function takes the session and a folder of tables and returns the full
result of one operator with production parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm import archives, bpe, chats, language_model, mixing, near_duplicates, neighbours, passages, personal_data, quality, token_counts
from starmill.llm.tokenizers_files import tokenizer_path
from starmill.session import run_folder
from starmill.sources.tables import read_table


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    rows = quality.quality_verdicts(read_table(spark, folder, "documents"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                       "lang", "source")


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip_digests(read_table(spark, folder, "documents"), tokenizer_path())


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    return token_counts.with_token_counts(read_table(spark, folder, "documents"), tokenizer_path())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=20)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as deduplicated web archives and read back from them."""
    pages = read_table(spark, folder, "pages").select(
        F.col("page_id").alias("record_key"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    path = run_folder(spark, "page-archives")
    archives.write_archives(archives.resolve_revisits(pages), path)
    return archives.archived_pages(spark, path)


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal logged conversation as one training text."""
    return chats.chat_texts(read_table(spark, folder, "conversations"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that shares a passage of 50 words or more with another."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the target mix takes from every document."""
    return mixing.mixed_sizes(read_table(spark, folder, "documents")).select(
        "doc_id", "source", "size", "source_size", "target", "taken")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score by a model of four fifths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.text_scores(read_table(spark, folder, "documents"), held_out)


def personal_data_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.personal_data(read_table(spark, folder, "documents"))
    usual = F.filter("spans", lambda s: s["usual"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("usual", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", "spans", usual.alias("usual")).select(
        "doc_id", *counts, F.sha2(listed("usual"), 256).alias("base_sha256"), listed("spans").alias("spans"))
