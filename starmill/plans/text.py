"""Text analysis: word counts, part-of-speech annotation and proper-noun
counts over document texts, and normalized search terms for films.

Tokenizing and tagging run as built-in array expressions (``split``,
``regexp_extract_all``, ``transform``); a user's own tagger can be plugged
in through :func:`annotate_with`, which runs in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from starmill.functions.text import SEARCH_STOP_WORDS, WHITESPACE, WHITESPACE_CLASS, search_terms
from starmill.sources.tables import read_table


def word_count(df: DataFrame, col: str = "text") -> DataFrame:
    """Occurrences of every white-space-separated token (case and
    punctuation kept) over all rows; NULL text adds nothing. White space is
    turned into plain spaces first, since splitting on one character needs no
    pattern matching."""
    spaced = F.translate(F.col(col), WHITESPACE, " " * len(WHITESPACE))
    tokens = df.select(F.explode(F.split(spaced, " ")).alias("word")).where(F.col("word") != "")
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


# Tokens for tagging: words (letters, digits, inner apostrophes and
# hyphens), numbers, and sentence-ending punctuation.
TAG_TOKEN = r"[\p{L}][\p{L}\p{N}'’-]*|\p{N}+(?:[.,]\p{N}+)*|[.!?]"
PROPER_NOUN_TAGS = ("NNP", "NNPS")


def _tag(token: Column, previous: Column) -> Column:
    first = F.substring(token, 1, 1)
    capitalized = (F.upper(first) == first) & (F.lower(first) != first)
    sentence_start = previous.isNull() | previous.isin(".", "!", "?")
    all_caps = (F.upper(token) == token) & (F.length(token) > 1)
    plural = token.endswith("s") & ~all_caps
    return (F.when(token.isin(".", "!", "?"), F.lit("."))
             .when(F.substring(token, 1, 1).rlike(r"\p{N}"), F.lit("CD"))
             .when(capitalized & ~sentence_start & plural & (F.length(token) > 3), F.lit("NNPS"))
             .when(capitalized & ~sentence_start, F.lit("NNP"))
             .otherwise(F.lit("NN")))


def _tokens_with_previous(col: str) -> Column:
    """Array of (word, previous) structs: each token next to the one before
    it (NULL for the first), built by zipping the token array with itself
    shifted by one -- linear in the text length."""
    tokens = F.regexp_extract_all(F.col(col), F.lit(TAG_TOKEN), 0)
    return F.arrays_zip(tokens.alias("word"), F.concat(
        F.array(F.lit(None).cast("string")),
        F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0)))).alias("previous"))


def annotate_tokens(df: DataFrame, col: str = "text", out: str = "pos") -> DataFrame:
    """Add an array of (tag, word, position) per text using capitalization
    rules: a capitalized word that does not start a sentence is a proper
    noun (``NNP``, or ``NNPS`` when plural), digits are ``CD``,
    sentence-ending marks ``.``, everything else ``NN``. Whole texts are
    tagged."""
    paired = df.withColumn("_pairs", _tokens_with_previous(col))
    tagged = F.transform("_pairs", lambda z, i: F.struct(
        _tag(z["word"], z["previous"]).alias("tag"), z["word"].alias("word"), i.alias("position")))
    return paired.withColumn(out, tagged).drop("_pairs")


def proper_noun_counts_in_text(df: DataFrame, col: str = "text") -> DataFrame:
    """Frequency of proper nouns in whole texts, one row per word.

    A capitalized word inside a sentence is a proper noun. At the start of a
    sentence every word is capitalized, so there the rest of the texts decides:
    the word counts if it stands capitalized inside sentences more often than it
    stands in lower case anywhere. Tokens are counted per word first; the
    comparison works on those counts.
    """
    tokens = df.select(F.explode(_tokens_with_previous(col)).alias("z")).select("z.word", "z.previous")
    starts = F.col("previous").isNull() | F.col("previous").isin(".", "!", "?")
    counts = tokens.groupBy("word").agg(F.count_if(~starts).alias("inside"), F.count_if(starts).alias("first"))
    lower = counts.where(F.col("word") == F.lower("word")).select(
        F.col("word").alias("_lower"), (F.col("inside") + F.col("first")).alias("common"))
    capitalized = counts.where(_tag(F.col("word"), F.lit(",")).isin(*PROPER_NOUN_TAGS))
    judged = capitalized.join(lower, F.lower("word") == F.col("_lower"), "left")
    at_start = F.when(F.col("inside") > F.coalesce("common", F.lit(0)), F.col("first")).otherwise(0)
    return judged.select("word", (F.col("inside") + at_start).alias("count")).where(F.col("count") > 0)


def annotate_with(df: DataFrame, col: str, tagger: Callable[[str], Iterable[tuple[str, str]]],
                  out: str = "pos") -> DataFrame:
    """Annotate with a user's tagger (text -> [(tag, word), ...]), applied
    in Arrow batches with ``mapInPandas``; keeps every input column."""
    import pandas as pd

    def run(batches):
        for pdf in batches:
            pdf = pdf.copy()
            pdf[out] = [None if t is None else [
                {"tag": tag, "word": word, "position": i} for i, (tag, word) in enumerate(tagger(t))]
                for t in pdf[col]]
            yield pdf

    entry = StructType([StructField("tag", StringType()), StructField("word", StringType()),
                        StructField("position", IntegerType())])
    schema = StructType(df.schema.fields + [StructField(out, ArrayType(entry))])
    return df.mapInPandas(run, schema)


def proper_noun_counts(annotated: DataFrame, pos: str = "pos",
                       tags: Sequence[str] = PROPER_NOUN_TAGS) -> DataFrame:
    """Frequency of words tagged as proper nouns."""
    entries = annotated.select(F.explode(pos).alias("e"))
    return (entries.where(F.col("e.tag").isin(list(tags)))
                   .groupBy(F.col("e.word").alias("word")).agg(F.count(F.lit(1)).alias("count")))


def film_search_terms(film: DataFrame) -> DataFrame:
    """Normalized search terms of each film's title and description."""
    return film.select("film_id", search_terms("title", "description").alias("terms"))


def film_search_all_terms(film: DataFrame, terms: Sequence[str] = ("astronaut", "greenhouse")) -> DataFrame:
    """Films whose terms contain every query term (normalized the same
    way); an empty list matches every film."""
    indexed = film.select("film_id", "title", search_terms("title", "description").alias("terms"))
    query = F.lit(" ".join(terms))
    wanted = F.transform(F.regexp_extract_all(query, F.lit(r"[\p{L}\p{N}]+"), 0), lambda w: F.lower(w))
    wanted = F.array_except(wanted, F.array(*[F.lit(s) for s in SEARCH_STOP_WORDS]))
    return (indexed.where(F.forall(wanted, lambda w: F.array_contains(F.col("terms"), w)))
                   .select("film_id", "title"))


# ---------------------------------------------------------------------- jobs

def run_word_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return word_count(read_table(spark, source_dir, "documents"))


def run_proper_noun_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return proper_noun_counts_in_text(read_table(spark, source_dir, "documents"))


def run_film_search_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    return film_search_terms(read_table(spark, source_dir, "film"))


def run_film_search_all_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    return film_search_all_terms(read_table(spark, source_dir, "film"))


# ------------------------------------------------------------ reference SQL

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(text, '{WHITESPACE_CLASS}+')) AS word FROM documents
  WHERE text IS NOT NULL) WHERE word <> '' GROUP BY word
"""

_STOP = ", ".join(f"'{w}'" for w in SEARCH_STOP_WORDS)

FILM_SEARCH_TERMS_SQL = f"""
SELECT film_id, coalesce(list_sort(list_distinct(list_filter(
         list_transform(regexp_extract_all(concat_ws(' ', title, description), '[\\p{{L}}\\p{{N}}]+'),
                        lambda w: lower(w)), lambda w: w NOT IN ({_STOP})))), []) AS terms
FROM film
"""

FILM_SEARCH_ALL_TERMS_SQL = f"""
SELECT film_id, title FROM ({FILM_SEARCH_TERMS_SQL.replace('SELECT film_id,', 'SELECT film_id, title,', 1)})
WHERE list_contains(terms, 'astronaut') AND list_contains(terms, 'greenhouse')
"""
