"""Hard negatives, spelling variants and personal data against brute force. All
vectors, words, addresses and numbers are made up for the tests."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmill.llm import hard_negatives, personal_data, spelling

VECTORS = "vec_id bigint, embedding array<double>, label int, vector string, is_anchor string"


def expected_negatives(rows, every):
    rows = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, v, label in rows}
    score = lambda a, b: sum(x * y for x, y in zip(rows[a][1], rows[b][1]))
    out = set()
    for a in (i for i in rows if i % every == 0):
        others = sorted((i for i in rows if i != a), key=lambda i: (-score(a, i), i))
        for p in [i for i in others if rows[i][0] == rows[a][0]][:5]:
            best = score(a, p)
            fit = [n for n in others if rows[n][0] != rows[a][0] and 50 * best <= 100 * score(a, n) <= 95 * best]
            out |= {(a, p, rank, n, best, score(a, n)) for rank, n in enumerate(fit[:3], 1)}
    return out


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_hard_negatives_match_brute_force(spark, monkeypatch, scale):
    # Small stripes, so that every anchor meets several; the larger scale needs whole-number sums.
    monkeypatch.setattr(hard_negatives, "GROUP_COMPONENTS", 60)
    monkeypatch.setattr(hard_negatives, "LEAST_STRIPES", 2)
    rng = random.Random(5)
    good = [(i, [round(rng.gauss(0.3, 1), 1) * scale for _ in range(3)], i % 3) for i in range(90)]
    good += [(i, good[4][1], i % 3) for i in range(90, 110)] + [(110, [0.0] * 3, 1), (111, [0.0] * 3, 2)]  # equal and zero vectors
    odd = [(200, None, 1), (210, [1.0, None, 1.0], 1), (220, [1.0, float("nan"), 1.0], 1), (230, [float("inf"), 1.0, 1.0], 1),
           (240, [1.0, 1.0, 1.0], None), (250, [1.0], 1), (None, [1.0, 1.0, 1.0], 1), good[0]]
    vectors = spark.createDataFrame([(*r, "x", "y") for r in good + odd], VECTORS)
    got = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in got.collect()} == expected_negatives(good, 10)


def test_hard_negatives_of_few_rows(spark):
    mine = lambda rows: hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0).collect()
    assert mine([]) == [] and mine([(1, [1.0], 1, "", "")]) == [] and mine([(10, [1.0], 1, "", "")]) == []
    assert [tuple(r) for r in mine([(10, [1.0], 1, "", ""), (11, [1.0], 1, "", ""), (12, [0.7], 2, "", "")])] == [(10, 11, 1, 12, 65536, 45824)]


def test_walks_stop_early_and_lose_nothing():
    rng = np.random.default_rng(1)
    towards = lambda n, centre: (rng.normal(centre, 5, (n, 8))).round().astype(np.int64)
    side = np.eye(8, dtype=int)[0] * 200
    table = np.concatenate([towards(200, side), towards(4000, -side)])
    members = {"ids": np.arange(10 ** 6, 10 ** 6 + 20), "labels": np.zeros(20, int), "vectors": towards(20, side),
               "low": np.full(20, -2 ** 62), "high": np.full(20, 2 ** 62)}
    seen = []

    class Watched(np.ndarray):
        def __getitem__(self, part):
            seen.append(np.size(part))
            return super().__getitem__(part)

    listed = {"ids": np.arange(len(table)), "labels": np.zeros(len(table), int).view(Watched), "vectors": table}
    previous, hard_negatives.SCORES_AT_ONCE = hard_negatives.SCORES_AT_ONCE, 1
    try:
        found = hard_negatives.walk(members, listed, hard_negatives.direction_centres(members["vectors"][:1]), True, 3)
    finally:
        hard_negatives.SCORES_AT_ONCE = previous
    scores = members["vectors"] @ table.T
    want = {(m, i) for m in range(20) for i in np.lexsort((np.arange(len(table)), -scores[m]))[:3]}
    assert set(zip(found[0].tolist(), found[1].tolist())) == want and sum(seen) < 1000


def one_change(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_forms_match_brute_force(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abé") for _ in range(rng.randrange(5, 9))) for _ in range(60)]
    counts = Counter({w: rng.choice([3, 5, 6, 30, 160, 900]) for w in words})
    counts.update({"colour": 25, "color": 99, "colours": 5, "coloured": 5, "colouur": 125})
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 9, "x")], "word string, times int, n string")
    got = spelling.spelling_forms(table.select(F.explode(F.array_repeat("word", F.col("times"))).alias("word"), "n"))
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in known if one_change(v, w)] for w in known}
    best = {w: min(vs, key=lambda v: (-known[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if known[v] >= 5 * known[w]}

    def root(w):
        return root(form[w]) if w in form else w

    want = {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    assert {tuple(r) for r in got.collect()} == want
    assert ("colours", "colour", "colouur", 5, 1, 25) in want
    assert spelling.spelling_forms(table.where("false")).count() == 0


def test_keys_of_words_do_not_pass_through_the_driver(spark, scratch):
    spark.createDataFrame([("colour", 25), ("colours", 5)], "word string, n bigint").write.parquet(f"{scratch}/words")
    near = spelling.near_words(spark.read.parquet(f"{scratch}/words"), 6)
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()


def test_letter_runs_keep_accents_and_lower_only_ascii(spark):
    docs = spark.createDataFrame([(1, "Él CAFÉ's x9Y", "r"), (2, None, "r"), (3, "", "r"), (None, "Éa Éa", "r")], "doc_id int, text string, run string")
    assert sorted(r["run"] for r in spelling.letter_runs(docs).collect()) == sorted(["Él", "cafÉ", "s", "x", "y", "Éa", "Éa"])


PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text):
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and total % 10 == 0 or kind == 3 and 10 <= len(digits) <= 15):
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_usual_spans_match_plain_patterns():
    rng = random.Random(1)
    for i in range(6000):
        letters = "a@@..-_ +11122334()5%é0  9" if i % 3 else "0123456789012345 -. "
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(60)))
        assert personal_data.usual_spans(text) == plain_spans(text), text


@pytest.mark.parametrize("text", ["a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1 " * 100_000, "+1" + " " * 300_000, "4 " * 20_000])
def test_very_long_texts_take_linear_time(text):
    assert all(end <= len(text) for _, _, end in personal_data.usual_spans(text)) and sum(1 for _ in personal_data.proposals(text)) < 10 * len(text)


def contact_texts():
    """Prose with made-up contact data of the usual form."""
    rng = random.Random(8)
    card = next(n for n in map(str, itertools.count(4111111111111100)) if personal_data.passes_luhn(n))
    for i in range(300):
        words = [rng.choice(["ship", "ring", "said", "the", "note"]) for _ in range(30)]
        name, host = rng.choice(["ann", f"bo.lee{i}", "mia.roe"]), rng.choice(["example.org", "mail.example.com"])
        words[rng.randrange(30)] = rng.choice([f"{name}@{host}", f"10.{i % 250}.7.9", card, f"+1 (415) 555-{1000 + i}"])
        yield " ".join(words)


def test_hidden_personal_data_is_found_and_clean_texts_are_left_alone(spark):
    hidden = [("ask jane.doe (at) example (dot) org for it", "jane.doe (at) example (dot) org"), ("call (415) 555-2671 now", "(415) 555-2671")]
    clean = ["on 12.05.2019 we paid 1,234,567.00 for 3.0.1", "from 2021-03-04 10:20:30 to 2022", "look at this", "", None]
    texts = [*contact_texts(), *(t for t, _ in hidden), *clean]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, spans string")
    found = {r["doc_id"]: r["spans"] for r in personal_data.personal_data(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        usual = [(s["start"], personal_data.KINDS.index(s["kind"]), s["end"]) for s in found[i] if s["usual"]]
        assert usual == plain_spans(text or "")
    assert [[t[s["start"]:s["end"]] for s in found[300 + i]] for i, (t, _) in enumerate(hidden)] == [[span] for _, span in hidden]
    assert all(found[302 + i] == [] for i in range(len(clean)))
    redacted = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert redacted[300] == "ask <email> for it" and redacted[301] == "call <phone> now" and [redacted[302 + i] for i in range(5)] == clean


def test_personal_data_without_any_example(spark):
    docs = spark.createDataFrame([(1, "nothing here"), (1, None)], "doc_id bigint, text string")
    assert [r["spans"] for r in personal_data.personal_data(docs).collect()] == [[], []]
    assert personal_data.personal_data(docs.where("false")).collect() == []
