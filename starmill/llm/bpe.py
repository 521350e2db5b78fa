"""Byte-pair encoding and decoding with a compiled automaton.

Reading the merges in order builds an automaton over tokens: a state is "the
last token read", an arc carries the next token. It starts with the single
bytes, any of which may follow any other. Merge number *k*, ``u v -> w``, adds
one gadget:

* the arc ``v`` out of state ``u`` closes, since the pair is merged now;
* an arc ``w`` opens wherever ``u`` can be read, into a new state ``w`` that
  copies state ``v`` as it is at this moment.

A token sequence is what the merges produce exactly if all its arcs are open,
so every word has one path. With V tokens the written-out table has V * V
arcs; the copies are therefore kept as references (whose copy, made at which
merge), and arcs are settled when a word first needs them and then remembered.
"""

from __future__ import annotations

import hashlib
import json
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.tables import limit_batches
from starmill.llm.tokenizers_files import ONE_WORD, Remembered, load_tokenizer, part_tables, shared_tokenizer, text_parts

_NEVER = 1 << 60
_REMEMBERED_ARCS = 200_000


def byte_letters() -> dict[str, int]:
    """The printable letters that stand for bytes in byte-level vocabularies:
    printable Latin-1 characters for themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeAutomaton:
    """The automaton of a byte-level BPE tokenizer file."""

    def __init__(self, spec: dict):
        letters = byte_letters()
        vocabulary = spec["model"]["vocab"]
        to_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: to_bytes(t) for t, i in vocabulary.items() if t not in self.special}
        self.labels |= {i: t.encode() for t, i in self.special.items()}
        self.arcs = {to_bytes(t): i for t, i in vocabulary.items() if t not in self.special}
        self.reach: dict[bytes, int] = {}  # longest token by its first three bytes
        for token in self.arcs:
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 2))
        size = max(self.labels) + 1
        self.made, self.left, self.right = [0] * size, [-1] * size, [-1] * size
        self.closed: dict[tuple[int, int], int] = {}
        for moment, merge in enumerate(spec["model"]["merges"], 1):
            u, v = merge if isinstance(merge, list) else merge.split(" ")
            self._add_gadget(moment, vocabulary[u], vocabulary[v], vocabulary[u + v])
        self._known: dict[tuple[int, int], bool] = {}

    def _add_gadget(self, moment: int, u: int, v: int, w: int) -> None:
        self.closed[u, v] = moment
        self.made[w], self.left[w], self.right[w] = moment, u, v

    def is_open(self, state: int, arc: int) -> bool:
        """Whether token ``arc`` can follow token ``state``."""
        known = self._known.get((state, arc))
        if known is None:
            if len(self._known) >= _REMEMBERED_ARCS:
                self._known.clear()
            known = self._known[state, arc] = self._settle(state, arc)
        return known

    def _settle(self, state: int, arc: int) -> bool:
        moment, made = _NEVER, self.made
        while self.closed.get((state, arc), _NEVER) >= moment or (state, arc) not in self.closed:
            if not made[state] and not made[arc]:
                return True
            if made[state] >= made[arc]:  # the state is a copy, from before its merge closed an arc
                moment, state = min(moment, made[state]), self.right[state]
            else:  # the arc opened where its left part could be read once its merge had closed one
                moment, arc = min(moment, made[arc] + 1), self.left[arc]
        return False

    def encode_word(self, word: bytes) -> list[int]:
        """The tokens of one pre-split word: the open path that spells it,
        longest arcs first; a dead end is left for good."""
        arcs, known, reach = self.arcs.get, self._known.get, self.reach.get
        tokens, starts, dead, start, size = [], [], set(), 0, len(word)
        end = size + 1
        while start < size:
            end = min(end - 1, start + reach(word[start:start + 3], 2))
            while end > start:
                arc = arcs(word[start:end])
                if arc is not None and (not dead or (end, arc) not in dead):
                    if not tokens:
                        break
                    is_open = known((tokens[-1], arc))
                    if is_open or is_open is None and self.is_open(tokens[-1], arc):
                        break
                end -= 1
            if end > start:
                tokens.append(arc)
                starts.append(start)
                start, end = end, size + 1
            else:
                dead.add((start, tokens.pop()))
                start, end = starts.pop(), start
        return tokens

    def label_array(self) -> pa.Array:
        """The bytes of each token, by id."""
        return pa.array([self.labels.get(i, b"") for i in range(max(self.labels) + 1)], pa.large_binary())


class TextEncoder:
    """Texts to token ids, packed as little-endian 32-bit integers. Parts of
    texts are remembered, since most words of a corpus return."""

    def __init__(self, tokenizer_text: str):
        self.automaton = MergeAutomaton(json.loads(tokenizer_text))
        self.split_words = load_tokenizer(tokenizer_text).pre_tokenizer.pre_tokenize_str
        self.labels = self.automaton.label_array()
        self.letters = byte_letters()
        self.parts = Remembered(self._encode_part)

    def _encode_part(self, part: str) -> bytes:
        if ONE_WORD.fullmatch(part):
            ids = self.automaton.encode_word(part.encode())
        else:
            ids = self._encode_any(part, list(self.automaton.special))
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_any(self, text: str, special: list[str]) -> list[int]:
        if special:
            between = [self._encode_any(t, special[1:]) for t in text.split(special[0])]
            return [i for k, ids in enumerate(between) for i in ([self.automaton.special[special[0]]] if k else []) + ids]
        words = self.split_words(text) if text else []
        return [i for word, _ in words for i in self.automaton.encode_word(bytes(map(self.letters.__getitem__, word)))]

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Groups of texts: all their token ids, and where each text's begin."""
        for table in part_tables(texts):
            ids = pa.array([b"".join(map(self.parts.__getitem__, text_parts(p))) for p in table.parts], pa.large_binary())
            ids = ids.take(pa.array(table.index))
            begins = np.frombuffer(ids.buffers()[1], np.int64)[:len(ids) + 1]
            yield np.frombuffer(ids.buffers()[2] or b"", "<u4"), begins[table.bounds] // 4


def joined_labels(labels: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """The bytes that the tokens of each text spell, by emitting arc labels."""
    spelled = labels.take(pa.array(ids))
    begins = np.frombuffer(spelled.buffers()[1], np.int64)[:len(spelled) + 1][bounds]
    data = memoryview(spelled.buffers()[2] or b"")
    return [data[a:b] for a, b in zip(begins[:-1], begins[1:])]


@lru_cache(maxsize=1)
def text_encoder(tokenizer_text: str) -> TextEncoder:
    return TextEncoder(tokenizer_text)


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``tokens``: the token ids of ``text`` as little-endian
    unsigned 32-bit integers, equal to the tokenizers library's without added
    special tokens. A null or empty text has none."""
    limit_batches(docs)
    shared = shared_tokenizer(docs.sparkSession, path)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        groups = text_encoder(shared.value).encode(texts)
        return pa.array([ids[a:b].tobytes() for ids, bounds in groups for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())

    return docs.withColumn("tokens", encode("text"))


def decode_texts(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with ``decoded``: the text of their ``tokens``. Bytes that form
    no character become replacement characters; null tokens give an empty text."""
    shared = shared_tokenizer(rows.sparkSession, path)

    @F.arrow_udf("string")
    def decode(tokens: pa.Array) -> pa.Array:
        lists = [np.frombuffer(t.as_py() or b"", "<u4") for t in tokens]
        bounds = np.concatenate([[0], np.cumsum(list(map(len, lists)))]).astype(np.int64)
        spelled = joined_labels(text_encoder(shared.value).labels, np.concatenate([np.zeros(0, "<u4"), *lists]), bounds)
        return pa.array([str(t, "utf-8", "replace") for t in spelled], pa.string())

    return rows.withColumn("decoded", decode("tokens"))


def round_trip_digests(docs: DataFrame, path: str) -> DataFrame:
    """``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every document,
    for comparing corpora across systems: digests of the token ids (as little-endian
    unsigned 32-bit integers) and of the text decoded from them. Both
    directions run on each batch in one pass, so no tokens leave the task."""
    limit_batches(docs)
    shared = shared_tokenizer(docs.sparkSession, path)
    sha256 = lambda data: hashlib.sha256(data).hexdigest()

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digests(texts: pa.Array) -> pa.Array:
        encoder, counts, encoded, decoded = text_encoder(shared.value), [], [], []
        for ids, bounds in encoder.encode(texts):
            counts += np.diff(bounds).tolist()
            encoded += [sha256(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            decoded += [sha256(str(t, "utf-8", "replace").encode()) for t in joined_labels(encoder.labels, ids, bounds)]
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")
