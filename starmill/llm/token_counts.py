"""Token counts of texts, without keeping any token.

Each Arrow batch is cut into groups of about equal size in bytes and every text
at blanks, where tokens never cross, so a long text is never handed to the
tokenizer whole. The tokenizer sees the distinct parts that it has not met
lately in one batch call, and only the number of their tokens is kept.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.tables import limit_batches
from starmill.llm.tokenizers_files import REMEMBERED_PARTS, load_tokenizer, part_tables, shared_tokenizer, text_parts

CONTEXT_TOKENS = 1024


class TokenCounter:
    """Counts tokens of texts. Lengths of recently used parts are remembered."""

    def __init__(self, tokenizer_text: str):
        self.tokenizer = load_tokenizer(tokenizer_text)
        self.lengths: dict[str, int] = {}
        self.older: dict[str, int] = {}

    def _learn(self, parts: set[str]) -> None:
        if len(self.lengths) >= REMEMBERED_PARTS:
            self.older, self.lengths = self.lengths, {}
        new = []
        for part in parts.difference(self.lengths):
            if part in self.older:
                self.lengths[part] = self.older[part]
            else:
                new.append(part)
        self.lengths.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null texts have none."""
        counts = [np.zeros(0, np.int64)]
        for table in part_tables(texts):
            pieces = list(map(text_parts, table.parts))
            self._learn(set().union(*pieces))
            lengths = np.array([sum(map(self.lengths.__getitem__, p)) for p in pieces], np.int64)
            through = np.concatenate([[0], np.cumsum(lengths[table.index])])
            counts.append(np.diff(through[table.bounds]))
        return np.concatenate(counts)


@lru_cache(maxsize=1)
def token_counter(tokenizer_text: str) -> TokenCounter:
    return TokenCounter(tokenizer_text)


def with_token_counts(docs: DataFrame, path: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every
    document, as the tokenizer in ``path`` counts whole texts without added
    special tokens. A null text counts as empty; an empty table stays empty."""
    limit_batches(docs)
    shared = shared_tokenizer(docs.sparkSession, path)

    @F.arrow_udf("bigint")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array(token_counter(shared.value).count(texts), pa.int64())

    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       tokens("text").alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)
