"""Grouping spelling variants: words one typing error apart.

A word's letters are a multiset, written as a binary vector with one place for
each letter and time it occurs. One inserted, deleted or replaced letter changes
at most two places. The places are dealt to six parts, so at least four parts stay
equal: each word has one signature for every choice of four parts, and words that
are near share one of them. Words are joined on equal signatures and then compared
exactly. All of it runs as built-in expressions.
"""

from __future__ import annotations

import itertools
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.tables import stored

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
PARTS = 6
#: Places in which two near words can differ.
DISTANCE = 2


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``run`` for every run of Latin letters in the whole texts,
    with A to Z in lower case. Null and empty texts have none."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTER_RUN), 0)).alias("run"))


def with_signatures(vocabulary: DataFrame, min_length: int) -> DataFrame:
    """``word``, ``n`` and ``key``: a row for each choice of parts that stay equal.

    Each key also holds the word's first or last letters. One change cannot touch
    both ends, so near words still share a key, while words that are made of the
    same few letters don't all meet in one place.
    """
    letters = vocabulary.select("word", "n", F.array_sort(F.split("word", "")).alias("letters"))
    places = letters.select("word", "n", F.transform("letters", lambda letter, i: F.concat(
        letter, (i + 1 - F.array_position("letters", letter)).cast("string"))).alias("places"))
    part = lambda number: F.array_join(F.filter("places", lambda place: F.pmod(F.crc32(place), F.lit(PARTS)) == number), "")
    parts = places.select("word", "n", F.array(*[part(n) for n in range(PARTS)]).alias("parts"))
    equal = [F.concat_ws("|", F.lit(str(i)), *[F.get("parts", n) for n in chosen])
             for i, chosen in enumerate(itertools.combinations(range(PARTS), PARTS - DISTANCE))]
    signed = parts.select("word", "n", F.explode(F.array(*equal)).alias("signature"))
    end = F.lit(min_length // 2)
    ends = F.array(F.concat(F.lit("<"), F.left("word", end)), F.concat(F.lit(">"), F.right("word", end)))
    return signed.select("word", "n", "signature", F.explode(ends).alias("end")).select(
        "word", "n", F.xxhash64("signature", "end").alias("key"))


def near_words(vocabulary: DataFrame, min_length: int) -> DataFrame:
    """Pairs of words, each way round, that differ by one inserted, deleted or
    replaced code point: ``word``, ``near`` and the count ``near_n`` of the latter.

    A word has many keys, which the planner takes for one row: both sides are
    shuffled, or all keys would be sent through the driver."""
    keyed = with_signatures(vocabulary, min_length)
    other = keyed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "key")
    met = keyed.join(other.hint("merge"), "key").where((F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    pairs = met.select("word", "n", "near", "near_n").distinct()
    return pairs.select(F.inline(F.array(F.struct("word", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))))


def spelling_forms(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The usual form of every word in ``words.word`` (one row per occurrence).

    Words with at least ``min_length`` code points and ``min_count`` occurrences
    ``n`` are compared. A word's ``form`` is the most frequent word that differs by
    one code point (ties: the smallest), if it is at least ``ratio`` times as
    frequent, else null; ``form_n`` is that word's count. ``root`` is where
    following the forms ends, the word itself if it has none. ``n_near`` counts the
    near words. Null words are ignored, repeated rows count again, other columns
    play no part, and an empty table gives no rows.
    """
    vocabulary = stored(words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                        .where(F.col("n") >= min_count), "vocabulary")
    best = near_words(vocabulary, min_length).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= F.col("n") * ratio
    forms = stored(vocabulary.join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    return forms.join(roots(forms, ratio).hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots(forms: DataFrame, ratio: int) -> DataFrame:
    """``word`` and ``root`` for every word with a form. Each step up multiplies the
    count by ``ratio`` at least, so chains are short, and every pass doubles how far
    a word sees."""
    reached = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    most, steps, seen = forms.agg(F.max("n")).first()[0] or 0, 0, 1
    while ratio ** (steps + 1) <= most:
        steps += 1
    while seen < steps:
        reached = stored(reached, "roots")
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = reached.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        seen *= 2
    return reached
