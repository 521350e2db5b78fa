"""Loading a tokenizer file and cutting texts where tokens never cross."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Unicode white space, as byte-level pre-splitting understands it.
_BLANK = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_LATIN = "A-Za-z\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\u024f"
_MARK_OR_DIGIT = "!-@\\[-`{-~"
#: Blanks with the word after them, without the marks that follow the word.
#: Byte-level pre-splitting never joins a character with a blank behind it, nor
#: a letter with a mark or digit behind it, so tokens do not cross these cuts.
_PARTS = re.compile(f"[{_BLANK}]*[{_LATIN}]+(?=[{_BLANK}{_MARK_OR_DIGIT}]|$)|[{_BLANK}]*[^{_BLANK}]+|[{_BLANK}]+")
_CUT = "\0"
_BEFORE_BLANK = "([^\\t-\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]) "
#: A part that pre-splitting leaves whole.
ONE_WORD = re.compile(f" ?[{_LATIN}]+")
REMEMBERED_PARTS = 80_000


class Remembered(dict):
    """Computed values by key. Holds the recently used ones: when it is full,
    those not asked for since it last was are forgotten."""

    def __init__(self, compute: Callable, most: int = REMEMBERED_PARTS):
        super().__init__()
        self.compute, self.most, self.older = compute, most, {}

    def __missing__(self, key):
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        self[key] = value = self.compute(key) if value is None else value
        return value


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the folder in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's text for all tasks. Its size does not depend on the data."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    spec = json.loads(text)
    split = spec["pre_tokenizer"] or {}
    if spec["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
        raise ValueError("only byte-level tokenizers without a normalizer or prefix space can be cut at blanks")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(f"[{_BLANK}]", t["content"]) for t in spec["added_tokens"]):
        raise ValueError("added tokens that hold or strip blanks can't be cut at blanks")
    return spark.sparkContext.broadcast(text)


@lru_cache(maxsize=2)
def load_tokenizer(text: str) -> Tokenizer:
    """The library's tokenizer, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@dataclass
class PartTable:
    """Texts as sequences of parts: text ``i`` consists of
    ``parts[index[bounds[i]:bounds[i + 1]]]``, joined."""

    parts: list[str]
    index: np.ndarray
    bounds: np.ndarray


def part_tables(texts: pa.Array, most_bytes: int = 2 << 20) -> Iterator[PartTable]:
    """Cut texts (null: empty) at blanks that follow another character, in
    groups of rows of about equal size, and list each group's distinct parts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + most_bytes, "right")))
        rows = texts.slice(first, last - first)
        if pc.any(pc.match_substring(rows, _CUT)).as_py():
            lists = pa.array(list(map(text_parts, rows.to_pylist())), pa.large_list(pa.large_string()))
        else:
            lists = pc.split_pattern(pc.replace_substring_regex(rows, _BEFORE_BLANK, f"\\1{_CUT} "), _CUT)
        coded = lists.flatten().dictionary_encode()
        yield PartTable(coded.dictionary.to_pylist(), coded.indices.to_numpy(),
                        np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())]))
        first = last


def text_parts(text: str) -> list[str]:
    """``text`` cut into words, each with the blanks before it, and marks."""
    return _PARTS.findall(text)
