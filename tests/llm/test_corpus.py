"""Corpus operators against brute force, the tokenizers library and round trips.
All texts, vectors, pages and chat turns here are made up for the tests."""

import hashlib
import itertools
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starmill.llm import (archives, bpe, chats, components, language_model, mixing, near_duplicates, neighbours, passages,
                          quality, tables, token_counts)
from starmill.llm.tokenizers_files import load_tokenizer, tokenizer_path
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string"


def sentence(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(["alpha", "Beta", "gamma", "délta", "x1", "the", "of"]) + str(pick.randrange(900)) for _ in range(n))


def odd_texts() -> list[str | None]:
    base = sentence(1, 120)
    changed = base.split(" ")
    changed[60] = "other"
    passage = sentence(2, 70)
    return [base, base, " ".join(changed), None, "", " \n\t ", "one", "ONE", "two words\n\ntwo words\n", sentence(3, 9000), "a\0b  c \x1c d e",
            sentence(4, 40) + " " + passage, passage + " " + sentence(5, 55), "y " * 300, "<|endoftext|> it's 日本 été 12%%% ", base]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 4 else "en", None if i % 5 == 0 else f"s{i % 3}", len(t or ""), "extra") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[2]], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def shingle_set(text):
    words = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = WORD.findall(words)
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_quality_counts_match_brute_force(docs):
    got = {r["doc_id"]: r for r in quality.quality_verdicts(docs).collect()}
    for doc_id, text in enumerate(odd_texts()):
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 10 or 5 * len(repeated) > len(words))
        assert not (r["kept"] and r["base_failed"])


def test_quality_limits_follow_the_source(spark):
    rows = [(i, " ".join(f"word{(i * 31 + k) % 997}" for k in range(30 + i % 7)), "en", "a", 0, "") for i in range(300)]
    rows.append((300, " ".join("w%d###$$$" % k for k in range(40)), "en", "a", 0, ""))
    kept = {r["doc_id"] for r in quality.keep_good_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept == set(range(300))


@pytest.mark.parametrize("n_code", [3, 100, 250])
def test_a_clean_source_stays_whatever_its_size(spark, n_code):
    prose = [(i, " ".join(f"word{(i * 31 + k) % 997}" for k in range(30 + i % 7)), "en", "prose", 0, "") for i in range(400)]
    code = [(1000 + i, " ".join(f"name{(i * 31 + k) % 997}" + "&" * (k % 2) for k in range(40 + i % 7)), "en", "code", 0, "") for i in range(n_code)]
    junk = [(2000, " ".join("w%d###$$$" % k for k in range(40)), "en", "prose", 0, "")]
    kept = {r["doc_id"] for r in quality.keep_good_documents(spark.createDataFrame(prose + code + junk, DOCS)).collect()}
    assert kept == {r[0] for r in prose + code}


def test_near_duplicates_match_brute_force(docs):
    texts = odd_texts()
    sets = list(map(shingle_set, texts))
    label = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                label[i] = label[j] = min(label[i], label[j])
    got = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {(i, len(sets[i]), label[i]) for i in range(len(texts))}


def test_chains_of_near_duplicates_form_one_group(spark):
    words, rows = sentence(9, 200).split(" "), []
    for i in range(40):  # neighbours in the chain are similar, its ends are not
        words[(i * 37) % 200] = f"new{i}"
        rows.append((i, " ".join(words), "en", "a", 0, ""))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["component_id"] for r in got} == {0} and len(got) == 40


def test_stored_tables_leave_no_shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in str(files.getAllFiles().mkString(" ")).split(" ") if "shuffle_" in f}
    before = shuffled()
    rows = tables.stored(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count(), "counts")
    deadline = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before and rows.count() == 100


def test_only_possible_partners_keep_their_place_in_a_group():
    pick = np.random.default_rng(5)
    sets = [np.unique(pick.integers(0, 1 << 63, 300, np.uint64)) for _ in range(20)]
    sets.append(np.sort(np.concatenate([sets[0][:-5], pick.integers(0, 1 << 63, 5, np.uint64)])))
    bounds = np.concatenate([[0], np.cumsum(list(map(len, sets)))])
    sketches = near_duplicates._sketches(np.concatenate(sets), bounds, near_duplicates.BITS_PER_SHINGLE).to_pylist()
    for label, expected in ((20, [0, 20]), (0, [])):  # not yet connected, and connected
        members = [{"set_id": i, "n": len(s), "label": label if i == 20 else i, "sketch": sketches[i]} for i, s in enumerate(sets)]
        batch = pa.RecordBatch.from_pylist([{"group": 7, "members": members}])
        kept = pa.Table.from_batches(near_duplicates._possible_sets(iter([batch]))).to_pydict()
        assert kept["set_id"] == expected and set(kept["group"]) <= {7}


@pytest.mark.parametrize("n_texts", [100, 10**10])
def test_similar_sets_share_an_index_entry(n_texts):
    bands, pick = near_duplicates.size_bands(n_texts), np.random.default_rng(3)
    for size in [5, 6, 9, 10, 14, 40, 150, 700, 3000]:
        for _ in range(20):
            values = np.unique(pick.integers(0, 1 << 63, 2 * size, np.uint64))
            lost = pick.integers(0, size // 9 + 1)
            a, b = np.sort(pick.permutation(values)[:size]), None
            rest = np.setdiff1d(values, a)
            b = np.sort(np.concatenate([pick.permutation(a)[lost:], rest[:lost]]))
            if 100 * len(np.intersect1d(a, b)) < 80 * len(np.union1d(a, b)):
                continue
            keys, row = near_duplicates.segment_keys(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), bands)
            assert lost == 0 or np.intersect1d(keys[row == 0], keys[row == 1]).size


def test_component_labels(spark):
    links = [(i + 1, i) for i in range(20)] + [(101, 100), (7, 7), (103, 101)]
    got = {(r["node"], r["label"]) for r in components.component_labels(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {(i, 0) for i in range(21)} | {(i, 100) for i in (100, 101, 103)}


def test_tokens_equal_the_library_and_decode_to_the_text(docs):
    library = load_tokenizer(open(tokenizer_path(), encoding="utf-8").read())
    encoded = bpe.encode_texts(docs, tokenizer_path())
    got = {r["doc_id"]: r for r in bpe.decode_texts(encoded, tokenizer_path()).collect()}
    counts = {r["doc_id"]: r for r in token_counts.with_token_counts(docs, tokenizer_path()).collect()}
    digests = {r["doc_id"]: r for r in bpe.round_trip_digests(docs, tokenizer_path()).collect()}
    for doc_id, text in enumerate(odd_texts()):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids, "<u4")
        assert bytes(got[doc_id]["tokens"]) == ids.tobytes() and got[doc_id]["decoded"] == (text or "")
        assert (counts[doc_id]["n_tokens"], counts[doc_id]["n_bytes"]) == (len(ids), len((text or "").encode()))
        assert digests[doc_id]["ids_sha256"] == hashlib.sha256(ids.tobytes()).hexdigest()
        assert digests[doc_id]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_automaton_on_random_strings():
    text = open(tokenizer_path(), encoding="utf-8").read()
    library, encoder, pick = load_tokenizer(text), bpe.TextEncoder(text), random.Random(5)
    import pyarrow as pa
    bits = ["a", "aa", " ", "  ", "\n", "\xa0", "é", "日本", "😀", "<|endoftext|>", "<|end", "1", "'s", "'ll", "!", "...", "\x1c", " the", "ing", "_"]
    strings = ["".join(pick.choice(bits) for _ in range(pick.randrange(12))) for _ in range(3000)]
    got = [ids[a:b].tolist() for ids, bounds in encoder.encode(pa.array(strings)) for a, b in zip(bounds[:-1], bounds[1:])]
    assert got == [library.encode(s, add_special_tokens=False).ids for s in strings]


def test_neighbours_reach_the_recall(spark):
    pick = np.random.default_rng(0)
    vectors = pick.normal(size=(3000, 16)) + pick.normal(size=(12, 16))[pick.integers(0, 12, 3000)] * 2
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(3000, None), (3020, [0.0] * 16), (3040, [math.nan] * 16), (3060, [1.0] * 3), (None, [1.0] * 16), (3080, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).toPandas()
    exact = np.asarray(vectors, np.float32).astype(float)
    found = 0
    for query in range(0, 3000, 20):
        scores = exact @ exact[query]
        own = got[got.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and query not in set(own.vec_id)
        assert np.allclose(own.score, scores[own.vec_id]) and (np.diff(own.score) <= 0).all()
        scores[query] = -np.inf
        found += len(set(np.argsort(-scores)[:10]) & set(own.vec_id))
    assert len(got) == 1500 and found >= 0.9 * 1500
    assert neighbours.nearest_neighbours(table.where("vec_id > 2999"), F.lit(True)).count() == 0


def test_queries_do_not_pass_through_the_driver(spark):
    table = spark.createDataFrame([(i, [i + 1.0, 1.0]) for i in range(50)], "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_archives_round_trip(spark, scratch):
    payloads = ["<p>a</p>", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", None, "", "é\r\n\r\nWARC/1.1\r\n", "<p>a</p>", "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\ny: z", p) for i, p in enumerate(payloads)], "record_key bigint, uri string, payload string")
    archives.write_archives(archives.resolve_revisits(pages), f"{scratch}/warc")
    got = {r["page_id"]: r for r in archives.archived_pages(spark, f"{scratch}/warc").collect()}
    assert [got[i]["refers_to"] for i in range(7)] == [6, None, 3, None, None, 6, None]
    assert [got[i]["payload_bytes"] for i in range(7)] == [len((p or "").encode()) for p in payloads]
    stored = {bytes(r["payload"]).decode() for r in archives.read_archives(spark, f"{scratch}/warc").where("type = 'response'").collect()}
    assert stored == {p or "" for p in payloads}


def test_only_maximal_conversations_stay(spark):
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, 0, "user", "hi"), (3, 1, "assistant", "hello"),
             (4, 0, "user", "other"), (4, 0, "user", "other"), (5, 0, None, None), (None, 0, "user", "lost")]
    got = {r["conv_id"]: r["text"] for r in chats.chat_texts(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert set(got) == {2, 4, 5}
    assert got[2] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>"


def test_shared_passages_are_found_and_cut_once(docs):
    got = {r["doc_id"]: r for r in passages.repeated_passages(docs).collect()}
    assert set(got) == {0, 1, 2, 11, 12, 15}
    (cut,) = got[11]["passages"]
    assert (cut["begin"], cut["end"]) == (40, 110)
    left = {r["doc_id"]: r["text"] for r in passages.remove_repeats(docs).collect()}
    assert 1 not in left and 15 not in left and left[11] == odd_texts()[11]
    assert left[12].split() == sentence(5, 55).split() and left[9] == odd_texts()[9] and left[3] is None


def test_passages_with_added_or_dropped_words_are_found(spark):
    rows, expected = [], {}
    changes = [(80, 40, 0, ["extra"]), (80, 40, 1, []), (52, 26, 1, ["other"]), (70, 35, 0, ["six", "more", "words", "in", "the", "middle"]), (50, 25, 0, [])]
    for k, (n, at, dropped, added) in enumerate(changes * 8):
        passage = sentence(100 + k, n).split()
        changed = passage[:at] + added + passage[at + dropped:]
        rows += [(2 * k, sentence(200 + k, 150) + " " + " ".join(passage) + " " + sentence(300 + k, 150)),
                 (2 * k + 1, sentence(400 + k, 90) + " " + " ".join(changed) + " " + sentence(500 + k, 90))]
        expected |= {2 * k: (150, 150 + n), 2 * k + 1: (90, 90 + len(changed))}
    table = spark.createDataFrame([(i, t, "en", "a", len(t), "") for i, t in rows], DOCS)
    got = {r["doc_id"]: [(p["begin"], p["end"]) for p in r["passages"]] for r in passages.repeated_passages(table).collect()}
    assert got == {i: [span] for i, span in expected.items()}


def test_every_exact_repeat_is_found_whatever_the_smallest_document_has(spark):
    pick, texts = random.Random(5), []
    stock = sentence(600, 30)
    shared = [f"{sentence(610 + k, 12)} {stock} {sentence(620 + k, 9 + k % 3)}" for k in range(12)]  # 51 to 53 words
    for k in range(60):  # the smallest documents have the stock line only; others a passage around it, or one word repeated
        middle = stock if k < 12 else pick.choice(shared) if k < 50 else " ".join(["again"] * pick.randrange(40, 90))
        texts.append(f"{sentence(700 + k, pick.randrange(0, 80))} {middle} {sentence(800 + k, pick.randrange(0, 80))}")
    seen = {}
    for i, text in enumerate(texts):
        words = text.lower().split()
        for at in range(len(words) - 49):
            seen.setdefault(tuple(words[at:at + 50]), set()).add(i)
    expected = set().union(*(ids for ids in seen.values() if len(ids) > 1))
    table = spark.createDataFrame([(i, t, "en", "a", len(t), "") for i, t in enumerate(texts)], DOCS)
    assert expected and {r["doc_id"] for r in passages.repeated_passages(table).collect()} >= expected
    left = [r["text"].lower().split() for r in passages.remove_repeats(table).collect()]
    kept = Counter(s for words in left for s in {tuple(words[at:at + 50]) for at in range(len(words) - 49)})
    assert max(kept.values()) == 1


def test_similar_passages_are_found_whatever_the_smallest_document_has(spark):
    texts, expected = [], set()
    for k in range(30):  # the smallest document has most of a passage, two others all of it but one word in the middle
        before, line, after = (sentence(900 + 10 * k + j, n).split() for j, n in enumerate((5, 40, 5)))
        changed = line[:20] + ["other"] + line[21:]
        expected |= {len(texts) + 1, len(texts) + 2}
        texts += [" ".join([sentence(2000 + 10 * k + j, 40), *m, sentence(3000 + 10 * k + j, 40)])
                  for j, m in enumerate([line, before + line + after, before + changed + after])]
    table = spark.createDataFrame([(i, t, "en", "a", len(t), "") for i, t in enumerate(texts)], DOCS)
    got = {r["doc_id"]: [(p["begin"], p["end"]) for p in r["passages"]] for r in passages.repeated_passages(table).collect()}
    assert got == {i: [(40, 90)] for i in expected}


def test_texts_under_one_id_or_none_are_documents_of_their_own(spark):
    passage = sentence(20, 70)
    texts = [(None, sentence(21, 60)), (None, sentence(22, 60)), (None, sentence(22, 60)), (7, sentence(23, 90)), (7, sentence(24, 80) + " " + passage),
             (7, "short"), (3, passage + " " + sentence(25, 90)), (7, sentence(23, 90)), (8, sentence(23, 90))]
    table = spark.createDataFrame([(i, t, "en", "a", len(t), "") for i, t in texts], DOCS)
    once = near_duplicates.keep_one_of_each(table)
    assert sorted(r["text"] for r in once.collect()) == sorted({t for _, t in texts})
    left = {r["text"].strip() for r in passages.remove_repeats(once).collect()}
    assert left == {t for _, t in texts} - {texts[4][1]} | {sentence(24, 80)}


def test_mix_reaches_its_targets(spark):
    pick = random.Random(1)
    rows = [(i, "w " * pick.randrange(1, 60), "en", pick.choice(["a", "a", "a", "b", "c", None]), 0, "") for i in range(6000)]
    table = spark.createDataFrame(rows, DOCS)
    got = mixing.mixed_sizes(table).toPandas()
    by = got.fillna({"source": "~"}).groupby("source").agg({"taken": "sum", "target": "first", "source_size": "first"})
    total, weights = got["size"].sum() * 1.5, dict(zip("abc~", [5, 2, 1, 5]))
    level, free = 0.0, set(weights)
    while True:  # share by weight, stop at twice the source, share the excess again
        capped = {s for s in set(weights) - free}
        level = (total - sum(2 * by.source_size[s] for s in capped)) / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * level > 2 * by.source_size[s]}
        if not over:
            break
        free -= over
    for s in weights:
        assert by.target[s] == pytest.approx(weights[s] * level if s in free else 2 * by.source_size[s])
        assert by.taken[s] == pytest.approx(by.target[s], abs=60)
    assert (got.taken <= 2 * got["size"]).all()
    assert sum(len(r["text"].split()) for r in mixing.mix_documents(table).collect()) == got.taken.sum()


def test_a_source_without_words_leaves_the_mix_whole(spark):
    rows = [(i, "some words here", "en", "a", 0, "") for i in range(20)] + [(20, None, "en", "b", 0, ""), (21, " \n", "en", "b", 0, "")]
    table = spark.createDataFrame(rows, DOCS)
    got = {r["doc_id"]: r for r in mixing.mixed_sizes(table).collect()}
    assert len(got) == 22 and got[20]["taken"] == got[21]["taken"] == got[20]["target"] == 0
    assert sum(r["taken"] for r in got.values()) == 90
    assert mixing.mix_documents(table).count() == 30


def test_text_scores(docs):
    held_out = F.col("doc_id") % 4 == 1
    got = {r["doc_id"]: r for r in language_model.text_scores(docs, held_out).collect()}
    texts = [WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"] for t in odd_texts()]
    counts = Counter(w for i, t in [*enumerate(texts), (2, texts[2])] if i % 4 != 1 for w in t)
    total = sum(counts.values())
    for i, text in enumerate(texts):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in text)
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["train_tokens"] == total
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(text), sum(counts[w] > 0 for w in text))
        assert got[i]["score"] < 0


def test_blocks_of_texts_stay_small(spark):
    docs = spark.range(12, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a word "), 100_000).alias("text"))
    sizes = [r["n_bytes"] for r in language_model.pack_texts(docs, F.lit(False)).collect()]
    assert max(sizes) <= 4 << 20 and sum(sizes) > 12 * 700_000


def test_scores_follow_the_running_text(spark):
    texts = [sentence(40 + i % 3, 30 + i) for i in range(12)] + ["x"]
    texts.append(" ".join(sorted(texts[0].split(), key=lambda w: w[::-1])))  # the same words in another order
    texts[5] = ""
    held_out = {3, 13}
    following = {}
    running = [" " + "".join(w + " " for w in t.lower().split()) + "\n" for t in texts]
    for i, text in enumerate(t.encode() for t in running):
        for at in range(1, len(text)) if i not in held_out else ():
            for order in range(min(at, language_model.CONTEXT_BYTES) + 1):
                following.setdefault(text[at - order:at], Counter())[text[at]] += 1

    def chance(context: bytes, byte: int) -> float:
        seen = following.get(context, Counter())
        shorter = lambda b: chance(context[1:], b) if context else 1 / 256
        if not seen:
            return shorter(byte)
        if byte in seen:
            return (seen[byte] - 0.5) / seen.total()
        return 0.5 * len(seen) / seen.total() / (1 - sum(map(shorter, seen))) * shorter(byte)

    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: r["score"] for r in language_model.text_scores(table, F.col("doc_id").isin(held_out)).collect()}
    for i, text in enumerate(t.encode() for t in running):
        expected = sum(math.log10(chance(text[max(at - language_model.CONTEXT_BYTES, 0):at], text[at])) for at in range(1, len(text)))
        assert got[i] == pytest.approx(expected)
    assert got[13] < got[0]


def test_context_model_sums_to_one():
    seen = {b"th": 5, b"ta": 2, b"he": 7, b"to": 1}
    key = lambda s: np.uint64(int.from_bytes(s, "big"))
    pairs = np.array(sorted(map(key, seen))), np.array([seen[k.item().to_bytes(2, "big")] for k in sorted(map(key, seen))])
    every = np.array([key(bytes([ord("t"), b])) for b in range(256)])
    known = np.array([seen.get(bytes([ord("t"), b]), 0) for b in range(256)])
    assert (10 ** language_model.context_log10(every, known, pairs)).sum() == pytest.approx(1, abs=1e-6)


def test_empty_tables(no_docs, spark):
    path = tokenizer_path()
    for rows in (quality.quality_verdicts(no_docs), near_duplicates.near_duplicate_groups(no_docs), bpe.round_trip_digests(no_docs, path),
                 token_counts.with_token_counts(no_docs, path), passages.repeated_passages(no_docs), passages.remove_repeats(no_docs),
                 mixing.mixed_sizes(no_docs), language_model.text_scores(no_docs, F.lit(False))):
        assert rows.count() == 0
