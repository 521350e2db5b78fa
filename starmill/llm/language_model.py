"""Score texts with a byte-context model (prediction by partial matching).

Counts of byte contexts are gathered from every training text. A text is read as
its words with a blank before each, byte by byte, each predicted from up to five
bytes before it, across blanks: preceding words count. A byte not seen after the
longest context escapes to the next shorter one, where the bytes seen after the
longer context are excluded.

No task ever holds the whole model. Texts are packed into blocks. Each block asks
once for each word and context that occurs in it; the questions are grouped by
key, which adds up the counts of all blocks on the way; and the answers return to
the block, where its texts are scored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.tables import limit_batches, stored
from starmill.llm.words import text_slices

CONTEXT_BYTES = 5
#: Large blocks repeat few contexts between them; they are worked through in pieces.
BLOCK_BYTES = 4 << 20
PIECE_BYTES = 1 << 20
BYTES_PER_BUCKET = 8 << 20
_BYTE = np.uint64(8)


def running_texts(texts: pa.Array) -> pa.Array:
    """Texts in lower case (A-Z), with one blank before, between and after their
    words, and a line feed at the end, which is the only one."""
    text = lambda value: pa.scalar(value, pa.large_string())
    spaced = pc.binary_join_element_wise(text(" "), pc.ascii_lower(texts), text(" "), text(""))
    return pc.binary_join_element_wise(pc.replace_substring_regex(spaced, r"[ \t-\r]+", " "), text("\n"), text(""))


def pack_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Blocks of running texts."""

    def packed(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        texts = b"".join(t.as_buffer() for t in running_texts(table["text"].combine_chunks()))
        return pa.RecordBatch.from_pylist([{"block": uuid.uuid4().int >> 65, "doc_ids": table["doc_id"].to_pylist(),
                                            "held_out": table["held_out"].to_pylist(), "texts": texts, "n_bytes": len(texts)}], schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            batch = batch.set_column(1, "text", pc.fill_null(batch["text"].cast(pa.large_string()), ""))
            ends, first = np.concatenate([[0], np.cumsum(pc.binary_length(batch["text"]).to_numpy())]), 0
            while first < len(batch):
                last = int(np.searchsorted(ends, ends[first] + BLOCK_BYTES - size, "right")) - 1
                last = max(last, first if rows else first + 1)
                if last > first:
                    rows.append(batch.slice(first, last - first))
                    size += ends[last] - ends[first]
                first = last
                if first < len(batch):
                    yield packed(rows)
                    rows, size = [], 0
        if rows:
            yield packed(rows)

    schema = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
                        ("texts", pa.binary()), ("n_bytes", pa.int64())])
    return docs.select("doc_id", "text", held_out.alias("held_out")).mapInArrow(
        pack, "block bigint, doc_ids array<bigint>, held_out array<boolean>, texts binary, n_bytes bigint")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time: each is large."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _to_planes(numbers: np.ndarray) -> bytes:
    """Integers as all their first bytes, all their second bytes and so on:
    sorted keys and small counts are then mostly runs, which Spark compresses."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T).tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


class Block:
    """One block's texts, words and contexts."""

    def __init__(self, row: dict):
        self.doc_ids, self.held_out = row["doc_ids"], np.array(row["held_out"], bool)
        self.texts, self.data = row["texts"], np.frombuffer(row["texts"], np.uint8)
        self.bounds = np.concatenate([[0], np.flatnonzero(self.data == ord("\n")) + 1])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct words, and for every word which it is and its text."""
        texts = pa.LargeStringArray.from_buffers(len(self.doc_ids), pa.py_buffer(self.bounds), pa.py_buffer(self.texts))
        slices = [(s.words, np.diff(s.word_bounds)) for s in text_slices(texts)]
        distinct, which = np.unique(np.concatenate([w for w, _ in slices]), return_inverse=True)
        return distinct, which, np.repeat(np.arange(len(self.doc_ids)), np.concatenate([n for _, n in slices]))

    def contexts(self, longest: int = CONTEXT_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Piece by piece, every byte after a text's first blank with the bytes before
        it, in one integer (the predicted byte lowest, zeros before the text), and its text."""
        for start in range(0, len(self.data), PIECE_BYTES):
            stop = min(start + PIECE_BYTES, len(self.data))
            text = np.repeat(np.arange(len(self.doc_ids)), np.diff(np.clip(self.bounds, start, stop)))
            at = np.arange(start, stop)
            reach, keys = at - self.bounds[text], self.data[start:stop].astype(np.uint64)
            for back in range(1, longest + 1):
                keys |= np.where(reach >= back, self.data[np.maximum(at - back, 0)], 0).astype(np.uint64) << np.uint64(8 * back)
            yield keys[reach > 0], text[reach > 0]

    def context_counts(self, longest: int = CONTEXT_BYTES) -> tuple[np.ndarray, np.ndarray]:
        """Distinct contexts, and how often the training texts have them."""
        keys, counts = [], []
        for all_keys, text in self.contexts(longest):
            held_out = self.held_out[text]
            for own, times in ((all_keys[~held_out], 1), (all_keys[held_out], 0)):
                distinct, n = np.unique(own, return_counts=True)
                keys.append(distinct)
                counts.append(n * times)
        distinct, n = _summed(np.concatenate(keys), np.concatenate(counts))
        return distinct, n.astype(np.int64)


def _questions(n_buckets: int) -> Callable:
    """Each block's words and contexts with their training counts, by bucket.
    Contexts with the same last two bytes share a bucket, so that all their
    shorter forms but the shortest are there too."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row)
            words, which, text = block.words()
            word_counts = np.bincount(which, ~block.held_out[text], len(words)).astype(np.int64)
            for kind, keys, n in (("word", words, word_counts), ("context", *block.context_counts())):
                bucket = _bucket(kind, keys, n_buckets)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
                for a, b in zip(cuts, cuts[1:]):
                    own = order[a:b]
                    yield pa.RecordBatch.from_pydict({"kind": [kind], "bucket": [int(bucket[own[0]])], "block": [row["block"]],
                                                      "keys": [_to_planes(keys[own])], "counts": [_to_planes(n[own])]})

    return ask


def _bucket(kind: str, keys: np.ndarray, n_buckets: int) -> np.ndarray:
    ends = keys if kind == "word" else ((keys >> _BYTE) & np.uint64(0xFFFF)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)
    return (ends % np.uint64(n_buckets)).astype(np.int64)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, which = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(which, counts, len(distinct))


class ContextLevel:
    """Predictions after contexts of one length."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, shorter: np.ndarray):
        """``keys`` sorted, with counts and the shorter context's probability of the same byte."""
        self.keys = keys
        self.contexts, starts = np.unique(keys >> _BYTE, return_index=True)
        add = lambda x: np.add.reduceat(x, starts) if len(keys) else np.zeros(0)
        kinds, total = add(np.ones(len(keys))), add(counts)
        # Every byte seen gives half an occurrence to those not seen.
        self.seen = (counts - 0.5) / np.repeat(total, kinds.astype(np.int64))
        self.escape = 0.5 * kinds / total / np.maximum(1 - add(shorter), 1e-9)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each key is, and where its context is; -1 if nowhere."""
        return _places(self.keys, keys), _places(self.contexts, keys >> _BYTE)


def _places(among: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(among, keys), max(len(among) - 1, 0))
    return np.where(among[at] == keys, at, -1) if len(among) else np.full(len(keys), -1)


def context_log10(keys: np.ndarray, counts: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """log10 probability of the predicted byte of each distinct key. ``counts``
    are totals of the training texts; ``pairs`` are the totals of all one-byte contexts."""
    mask = lambda order: np.uint64((1 << 8 * (order + 1)) - 1)
    long_enough = lambda k, order: (k >> np.uint64(8 * order)) & np.uint64(255) != 0 if order else np.ones(len(k), bool)
    levels: list[ContextLevel] = []
    for order in range(CONTEXT_BYTES + 1):
        source, n = pairs if order < 2 else (keys, counts)
        use = (n > 0) & long_enough(source, order)
        own, n = _summed(source[use] & mask(order), n[use])
        shorter = levels[-1].seen[levels[-1].find(own & mask(order - 1))[0]] if order else np.full(len(own), 1 / 256)
        levels.append(ContextLevel(own, n, shorter))
    result, open_ = np.zeros(len(keys)), np.arange(len(keys))
    for order in range(CONTEXT_BYTES, -1, -1):
        level = levels[order]
        key, context = level.find(keys[open_] & mask(order))
        use = long_enough(keys[open_], order)
        found, escaped = use & (key >= 0), use & (key < 0) & (context >= 0)
        result[open_[found]] += np.log10(level.seen[key[found]])
        result[open_[escaped]] += np.log10(level.escape[context[escaped]])
        open_ = open_[~found]
    result[open_] -= np.log10(256)
    return result


def _answers(pairs: tuple[np.ndarray, np.ndarray]) -> Callable:
    """Adds up one bucket's counts over all blocks and answers every block:
    words with their training count, contexts with their log10 probability."""

    def answer(key: tuple, table: pa.Table) -> pa.Table:
        kind, bucket = key[0].as_py(), key[1].as_py()
        asked = [_from_planes(k, np.uint64) for k in table["keys"].to_pylist()]
        distinct, which = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.bincount(which, np.concatenate([_from_planes(n, np.int64) for n in table["counts"].to_pylist()]), len(distinct))
        values = (counts.astype(np.int64) if kind == "word" else context_log10(distinct, counts, pairs).astype(np.float32))[which]
        cuts = np.concatenate([[0], np.cumsum(list(map(len, asked)))])
        known = np.count_nonzero(counts) if kind == "word" else 0
        n = len(asked)
        return pa.table({"block": table["block"], "kind": [kind] * n, "bucket": [bucket] * n,
                         "answers": [_to_planes(values[a:b]) for a, b in zip(cuts, cuts[1:])],
                         "n_known": [known] + [0] * (n - 1)})

    return answer


def text_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every document of ``docs`` (``doc_id``, ``text``) with a model of
    those where ``held_out`` is not true.

    Texts are sequences of words, A-Z in lower case, and one end; a null text
    has only the end. ``base_score`` is the smoothed log10 probability by word
    frequency, ``score`` that of the byte-context model. Repeated rows count
    and are scored each. An empty table gives an empty result.
    """
    limit_batches(docs)
    blocks = stored(pack_texts(docs, F.coalesce(held_out, F.lit(False))), "text-blocks")
    trained_docs = F.size(F.filter("held_out", lambda h: ~h))
    totals = blocks.agg(F.sum("n_bytes").alias("bytes"), F.sum(trained_docs).alias("docs")).first()
    n_buckets = max(8, -(-(totals["bytes"] or 0) // BYTES_PER_BUCKET))
    pairs = _one_byte_contexts(blocks)
    questions = blocks.mapInArrow(_questions(n_buckets), "kind string, bucket bigint, block bigint, keys binary, counts binary")
    answers = stored(questions.groupBy("kind", "bucket").applyInArrow(
        _answers(pairs), "block bigint, kind string, bucket bigint, answers binary, n_known bigint"), "text-answers")
    trained_docs = totals["docs"] or 0
    distinct = (answers.agg(F.sum("n_known")).first()[0] or 0) + (trained_docs > 0)
    # Every word is followed by one blank, so the predicted blanks are the words.
    tokens = int(pairs[1][(pairs[0] & np.uint64(255)) == ord(" ")].sum()) + trained_docs
    base = lambda count: np.log10((count + 0.5) / (tokens + 0.5 * (distinct + 1)))

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(texts.to_pylist()[0])
        n_texts, kinds = len(block.doc_ids), {"word": np.int64, "context": np.float32}
        replies = {(a["kind"], a["bucket"]): _from_planes(a["answers"], kinds[a["kind"]]) for a in answers.to_pylist()}

        def values(kind: str, keys: np.ndarray) -> np.ndarray:
            bucket, out = _bucket(kind, keys, n_buckets), np.zeros(len(keys))
            order = np.argsort(bucket, kind="stable")
            out[order] = np.concatenate([np.zeros(0), *(replies[kind, b] for b in np.unique(bucket).tolist())])
            return out

        words, which, text = block.words()
        counts, n_words = values("word", words), np.bincount(text, minlength=n_texts)
        known, base_scores = (np.bincount(text, x[which], n_texts) for x in (counts > 0, base(counts)))
        contexts = np.unique(np.concatenate([np.unique(keys) for keys, _ in block.contexts()]))
        byte_scores, scores = values("context", contexts), np.zeros(n_texts)
        for keys, text in block.contexts():
            distinct, which = np.unique(keys, return_inverse=True)
            scores += np.bincount(text, byte_scores[np.searchsorted(contexts, distinct)][which], n_texts)
        return pa.Table.from_arrays([
            pa.array(block.doc_ids, pa.int64()), pa.array(block.held_out), pa.array(n_words + 1),
            pa.array(known.astype(np.int64) + (trained_docs > 0)), pa.array(np.full(n_texts, tokens)),
            pa.array(base_scores + base(trained_docs)), pa.array(scores)],
            ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return blocks.groupBy("block").cogroup(answers.drop("n_known").groupBy("block")).applyInArrow(
        score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def _one_byte_contexts(blocks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Training counts of each (byte, next byte): at most 65,536 numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            distinct, n = Block(row).context_counts(longest=1)
            yield pa.RecordBatch.from_pydict({"pair": distinct.astype(np.int64), "n": n})

    rows = blocks.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    return rows["pair"].to_numpy(np.uint64), rows["n"].to_numpy(np.int64)
