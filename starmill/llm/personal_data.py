"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns find data in its usual form, and those spans always count.
Generators then propose every other span that could be personal data, generously
and overlapping: numbers with any separators, and names joined to a host by some
form of "at". Boosted trees judge the proposals by their format and what stands
around them, and a threshold for each kind, set on texts held out from fitting,
keeps those that are almost certain.

No text is labelled. The trees learn from a bounded sample of the texts: data found
by the strict patterns is rewritten in place as people do to hide it or by habit,
and proposals that are not exactly such data, dates and prices among them, are the
counterexamples.
"""

from __future__ import annotations

import bisect
import random
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.boosting import BoostedTrees
from starmill.llm.tables import bounded_sample, limit_batches

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
Span = tuple[int, int, int]  # start, kind, end

#: The trees are fitted on this many texts at most, each up to this many characters.
SAMPLE_TEXTS = 5000
SAMPLE_CHARS = 20_000
#: Share of the added spans that must be right on held-out texts.
PRECISION = 0.99

NUMBERS = re.compile(r"[0-9][0-9 .,:/()\[\]-]*")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP_ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD_NUMBER = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

AT = re.compile(r"@|[ \[({](?:at|AT)[ \])}]")
NAME_BEFORE = re.compile(r"[\w.%+-]{1,64} ?\Z")
HOST_AFTER = re.compile(r" ?[A-Za-z0-9-]{1,63}(?:(?:\.|\[\.\]| ?[ \[({](?:dot|DOT)[ \])}] ?)[A-Za-z0-9-]{1,63}){1,8}")
DIGITS = re.compile(r"[0-9]+")
WORD_BEFORE = re.compile(r"([^\W\d_]+)\W*\Z")


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def n_digits(text: str) -> int:
    return sum(map(len, DIGITS.findall(text)))


def _byte(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255


def usual_spans(text: str) -> list[Span]:
    """Personal data in its usual form, in order: for each kind the leftmost
    matches that don't overlap. Time grows with the text, whatever it holds."""
    spans, end = [], 0
    at = text.find("@")
    while at >= 0:
        host, start = DOMAIN.match(text, at + 1), at
        while host and start > end and text[start - 1] in LOCAL:
            start -= 1
        if host and start < at:
            end = host.end()
            spans.append((start, EMAIL, end))
        at = text.find("@", at + 1)
    for run in NUMBERS.finditer(text):
        first, last = run.span()
        if last - first < 7:
            continue
        spans += [(m.start(), IP, m.end()) for m in IP_ADDRESS.finditer(text, first, last) if all(map(_byte, m.groups()))]
        for m in CARD_NUMBER.finditer(text, first, last):
            digits = re.sub("[ -]", "", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((m.start(), CARD, m.end()))
        phone = PHONE_NUMBER.match(text, first - 1) if first and text[first - 1] == "+" else None
        if phone and 10 <= n_digits(phone[0]) <= 15:
            spans.append((phone.start(), PHONE, phone.end()))
    return sorted(spans)


def proposals(text: str) -> Iterator[Span]:
    """Every span that could be personal data in some form; they overlap."""
    for at in AT.finditer(text):
        name = NAME_BEFORE.search(text, max(at.start() - 65, 0), at.start())
        host = HOST_AFTER.match(text, at.end())
        if name and host:
            yield name.start(), EMAIL, host.end()
    for run in NUMBERS.finditer(text):
        if run.end() - run.start() < 7:
            continue
        pieces = [(m.start(), m.end()) for m in re.finditer(r"[^ ]*[0-9](?:[^ ]*[0-9])?", text[run.start():run.end()])]
        for i in range(len(pieces)):
            for j in range(i, min(i + 5, len(pieces))):
                start, end = run.start() + pieces[i][0], run.start() + pieces[j][1]
                groups = DIGITS.findall(text, start, end)
                digits = sum(map(len, groups))
                if digits > 19:
                    break
                if start and text[start - 1] in "+(":
                    start -= 1
                if len(groups) == 4 and max(map(len, groups)) <= 3:
                    yield start, IP, end
                if digits >= 14:
                    yield start, CARD, end
                if 7 <= digits <= 15:
                    yield start, PHONE, end


def _beside(char: str) -> int:
    return 0 if not char or char.isspace() else 1 if char.isalpha() else 2 if char.isdigit() else 3 if char in ".,;:!?" else 4


def features(text: str, span: Span) -> list[int]:
    """What a proposal looks like and what stands around it, as small numbers."""
    start, kind, end = span
    inside, before, after = text[start:end], text[max(start - 24, 0):start], text[end:end + 24]
    groups = DIGITS.findall(inside)
    sizes, digits = list(map(len, groups)) or [0], "".join(groups)
    host = re.split(r"\W+", inside)[-1]
    word = WORD_BEFORE.search(before)
    return [kind, len(digits), max(len(digits) - 15, 0), len(groups), max(sizes), min(sizes), sizes[0], sizes[-1],
            *[inside.count(c) for c in " .-,:/()[]"], inside[:1] == "+", bool(digits) and passes_luhn(digits),
            len(groups) == 4 and all(map(_byte, groups)), digits[:2] == "00", len(set(re.findall(r"[^0-9]+", inside))),
            "@" in inside, len(re.findall(r"\b(?:at|dot)\b", inside, re.I)), len(host) if host.isalpha() else 0,
            _beside(before[-1:]), _beside(after[:1]), len(DIGITS.findall(before)), len(DIGITS.findall(after)),
            len(word[1]) if word else 0]


def rewritten(data: str, kind: int, rng: random.Random) -> str:
    """Personal data of the usual form as people also write it."""
    if kind == EMAIL:
        at, dot = rng.choice([" at ", " (at) ", "(at)", "[at]", " [at] ", " @ "]), rng.choice([" dot ", " (dot) ", "[dot]", " [dot] ", "."])
        at = " (at) " if at == " @ " and dot != "." else at
        name, host = data.split("@")
        return name + at + host.replace(".", dot)
    if kind == IP:
        return data.replace(".", rng.choice(["[.]", "(.)", " . "]))
    digits = "".join(DIGITS.findall(data))
    if kind == CARD:
        return rng.choice([".", "/", "  "]).join(re.findall(".{1,4}", digits))
    country, area, first, last = digits[:-10], digits[-10:-7], digits[-7:-4], digits[-4:]
    return rng.choice([f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}", f"00{country} {area} {first} {last}",
                       f"{area} {first} {last}", f"({area}){first}-{last}"])


def decoy(rng: random.Random) -> str:
    """Numbers that are no personal data: dates, times, prices, versions, counts."""
    n = lambda low, high: rng.randint(low, high)
    year = n(1900, 2035)
    return rng.choice([
        f"{n(1, 28):02}.{n(1, 12):02}.{year}", f"{year}-{n(1, 12):02}-{n(1, 28):02}", f"{n(1, 12)}/{n(1, 28)}/{year}", f"{year}-{year + n(1, 9)}",
        f"{year}-{n(1, 12):02}-{n(1, 28):02} {n(0, 23):02}:{n(0, 59):02}:{n(0, 59):02}", f"{n(1, 999)},{n(0, 999):03},{n(0, 999):03}.{n(0, 99):02}",
        f"{n(0, 9)}.{n(0, 20)}.{n(0, 20)}", str(n(10 ** 6, 10 ** rng.choice([8, 12, 16, 18]))), f"{n(100, 999)} {n(100, 999)} {n(100, 999)}",
        f"978-{n(0, 9)}-{n(100, 999)}-{n(10000, 99999)}-{n(0, 9)}", " ".join(str(n(0, 9999)) for _ in range(n(3, 8)))])


def examples(text: str, rng: random.Random) -> Iterator[tuple[list[int], bool]]:
    """Features of proposals made from one text, and whether each is exactly a
    piece of personal data."""
    usual = usual_spans(text)
    for span in _apart(proposals(text), usual):
        yield features(text, span), False
    blanks = [m.start() for m in re.finditer(r"\s", text[:2000])]
    changes = [(start, end, kind, rewritten(text[start:end], kind, rng)) for start, kind, end in usual for _ in range(3)]
    changes += [(place, place, None, " " + decoy(rng)) for place in rng.sample(blanks, min(len(blanks), 2))]
    for start, end, kind, new in changes:
        low, high = max(start - 100, 0), end + 100
        near = text[low:start] + new + text[end:high]
        place = (start - low, start - low + len(new))
        for span in proposals(near):
            if span[0] < place[1] and span[2] > place[0]:
                yield features(near, span), span[1] == kind and (span[0], span[2]) == place


def _apart(found: Iterator[Span], usual: list[Span]) -> Iterator[Span]:
    """The spans that don't touch any of the usual ones."""
    ends = sorted(end for _, _, end in usual)
    starts = sorted(start for start, _, _ in usual)
    return (span for span in found if bisect.bisect_left(starts, span[2]) == bisect.bisect_right(ends, span[0]))


class Judge:
    """The fitted trees with the threshold of each kind."""

    def __init__(self, texts: list[str]):
        rng = random.Random(0)
        made = [(i % 3 == 0, *example) for i, text in enumerate(texts) for example in examples(text, rng)]
        held_out, rows, wanted = (np.array(column) for column in zip(*made)) if made else (np.zeros(0, bool), np.zeros((0, 1), int), np.zeros(0))
        self.trees = BoostedTrees(rows[~held_out], wanted[~held_out].astype(float)) if wanted[~held_out].any() else None
        self.least = [self._threshold(rows[held_out], wanted[held_out], kind) if self.trees else np.inf for kind in range(len(KINDS))]

    def _threshold(self, rows: np.ndarray, wanted: np.ndarray, kind: int) -> float:
        """The score from which on enough of the kind's proposals are right: half way
        from the lowest that is kept to the next below, or to even odds."""
        mine = rows[:, 0] == kind
        if not wanted[mine].any():
            return np.inf
        scores, wanted = self.trees.scores(rows[mine]), wanted[mine]
        order = np.argsort(-scores, kind="stable")
        right = np.cumsum(wanted[order]) / np.arange(1, len(order) + 1)
        last = np.append(np.diff(scores[order]) != 0, True)  # equal scores are kept or left together
        enough = np.flatnonzero(last & (right >= PRECISION))
        if not len(enough):
            return np.inf
        kept, below = np.append(scores[order], 0.0)[enough[-1]:][:2]
        return max((kept + max(below, 0.0)) / 2, 0.0)

    def added_spans(self, text: str, usual: list[Span]) -> list[Span]:
        """Proposals that are almost certain, the surest first where they overlap."""
        found = list(dict.fromkeys(_apart(proposals(text), usual))) if self.trees else []
        if not found:
            return []
        scores = self.trees.scores(np.array([features(text, span) for span in found]))
        taken: list[tuple[int, int]] = []
        added = []
        for score, span in sorted(zip(-scores, found)):
            place = bisect.bisect(taken, (span[0], span[2]))
            free = (not place or taken[place - 1][1] <= span[0]) and (place == len(taken) or taken[place][0] >= span[2])
            if -score >= self.least[span[1]] and free:
                taken.insert(place, (span[0], span[2]))
                added.append(span)
        return added


def fitted_judge(docs: DataFrame) -> Judge:
    """A judge fitted on a bounded sample of the texts."""
    sample = bounded_sample(docs.where(F.length("text") > 0), SAMPLE_TEXTS, docs.count(), "doc_id", "text")
    return Judge([row["text"] for row in sample.select(F.left("text", F.lit(SAMPLE_CHARS)).alias("text")).collect()])


SPANS = "array<struct<start: int, kind: string, end: int, usual: boolean>>"
SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("usual", pa.bool_())]))


def all_spans(text: str | None, judge: Judge) -> list[dict]:
    usual = usual_spans(text or "")
    spans = [(s, True) for s in usual] + [(s, False) for s in judge.added_spans(text or "", usual)]
    return [{"start": start, "kind": KINDS[kind], "end": end, "usual": known} for (start, kind, end), known in sorted(spans)]


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``: the places of personal
    data in its whole text, in code points, by start and then kind (in the order of
    ``KINDS``). ``usual`` tells spans found by the strict patterns.

    Null and empty texts have no spans, repeated rows stay, other columns play no
    part, and an empty table gives no rows.
    """
    return _with_judge(docs.select("doc_id", "text"), lambda text, spans: spans, f"doc_id {_type(docs, 'doc_id')}, spans {SPANS}", "spans", SPAN_TYPE)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every piece of personal data replaced by its kind, as in
    ``<email>``. A null text stays null; all other columns stay as they are."""
    def replaced(text: str | None, spans: list[dict]) -> str | None:
        parts, end = [], 0
        for span in spans:
            if span["start"] >= end:
                parts += [text[end:span["start"]], f"<{span['kind']}>"]
            end = max(end, span["end"])
        return "".join(parts) + text[end:] if text else text
    return _with_judge(docs, replaced, docs.schema, "text", pa.string())


def _type(docs: DataFrame, column: str) -> str:
    return docs.schema[column].dataType.simpleString()


def _with_judge(docs: DataFrame, make: Callable, schema, column: str, kind: pa.DataType) -> DataFrame:
    """``docs`` with ``text`` replaced by what ``make`` gives for it and its spans."""
    limit_batches(docs)
    judge = fitted_judge(docs)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            made = pa.array([make(text, all_spans(text, judge)) for text in (value.as_py() for value in batch.column(place))], kind)
            columns = [made if i == place else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, [column if i == place else n for i, n in enumerate(batch.schema.names)])

    return docs.mapInArrow(work, schema)
