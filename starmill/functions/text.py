"""Text expressions: names, case changes, tokens and search terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: the ASCII controls and space, NEL, no-break space,
# ogham space, the en quad .. hair space block, line and paragraph
# separators, narrow no-break space, medium mathematical space and the
# ideographic space.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
WHITESPACE_RUN = WHITESPACE_CLASS + "+"

# The same characters, as text.
WHITESPACE = "".join(map(chr, (*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                               0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))

# A search word: a maximal run of Unicode letters or digits.
WORD_PATTERN = "[\\p{L}\\p{N}]+"

# Stop words left out of film search terms.
SEARCH_STOP_WORDS = ("a", "an", "and", "at", "in", "of", "on", "the", "to", "who", "must")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str, last: Column | str, sep: str = " ") -> Column:
    """``first`` + sep + ``last``; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(sep), _col(last))


def capitalize(c: Column | str) -> Column:
    """First character upper case, the rest lower case (the whole text is
    one word, unlike ``initcap``)."""
    col = _col(c)
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 1 << 30)))


def whitespace_tokens(c: Column | str) -> Column:
    """Array of maximal non-white-space runs; empty array for blank text."""
    col = _col(c)
    return F.filter(F.split(col, WHITESPACE_RUN), lambda t: F.length(t) > 0)


def words(c: Column | str) -> Column:
    """Array of letter-or-digit words, in text order."""
    return F.regexp_extract_all(_col(c), F.lit(WORD_PATTERN), 0)


def search_terms(*cols: Column | str, stop_words=SEARCH_STOP_WORDS) -> Column:
    """Distinct lower-cased words of the given columns minus stop words,
    sorted ascending. NULL columns contribute nothing."""
    text = F.concat_ws(" ", *[_col(c) for c in cols])
    lowered = F.transform(words(text), lambda w: F.lower(w))
    stops = F.array(*[F.lit(s) for s in stop_words]) if stop_words else F.array().cast("array<string>")
    return F.array_sort(F.array_except(F.array_distinct(lowered), stops))
