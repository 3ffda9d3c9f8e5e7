"""Column expressions for post text.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space as Python's ``\s`` defines it for text: tab, LF, VT, FF, CR,
#: U+001C-U+001F, space, U+0085 and the Unicode space separators.  Java's and
#: other engines' ``\s`` differ, so the class is spelled out.
WS = r"[\t-\r\x1c-\x20\x85\p{Z}]"
NON_WS = r"[^\t-\r\x1c-\x20\x85\p{Z}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for a row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def text_or_empty(c: Column | str) -> Column:
    """The value as a string, null replaced by ''."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def full_text(title: Column | str = "title", body: Column | str = "selftext") -> Column:
    """Title, one space, body; nulls read as ''.  The space is always there."""
    return F.concat(text_or_empty(title), F.lit(" "), text_or_empty(body))


def strip_urls(c: Column | str) -> Column:
    """Delete 'http' or 'www' (case-sensitive) and the run of non-space characters after it."""
    return F.regexp_replace(_col(c), f"(?:http|www){NON_WS}+", "")


def strip_non_ascii(c: Column | str) -> Column:
    """Delete every character outside ASCII, accented letters included."""
    return F.regexp_replace(_col(c), r"[^\x00-\x7F]", "")


def strip_punctuation(c: Column | str) -> Column:
    """Delete everything but ASCII word characters and white space, inserting nothing."""
    return F.regexp_replace(_col(c), r"[^A-Za-z0-9_\t-\r\x1c-\x20]", "")


def strip_digits(c: Column | str) -> Column:
    """Delete ASCII digits."""
    return F.regexp_replace(_col(c), "[0-9]", "")


def collapse_whitespace(c: Column | str) -> Column:
    """Each white-space run becomes one space; the ends are trimmed."""
    return F.trim(F.regexp_replace(_col(c), f"{WS}+", " "))


def clean_text(c: Column | str) -> Column:
    """Links, non-ASCII characters, punctuation and digits removed, white space collapsed.

    The steps run in this order, so a URL is removed before its punctuation
    could split it and accented letters vanish rather than becoming spaces.
    Case is kept.
    """
    return collapse_whitespace(strip_digits(strip_punctuation(strip_non_ascii(strip_urls(c)))))


def drop_stop_words(cleaned: Column | str, stop_words: Sequence[str]) -> Column:
    """Split cleaned text on single spaces, drop tokens whose lower case is a stop word, rejoin.

    Order, case and repeats of the kept tokens are preserved.  The stop list
    becomes a hash-set membership test (``isin`` over a literal list).
    """
    tokens = F.split(_col(cleaned), " ")
    stops = sorted(set(stop_words))
    if not stops:
        kept = tokens
    else:
        kept = F.filter(tokens, lambda t: ~F.lower(t).isin(*stops))
    return F.array_join(F.filter(kept, lambda t: t != F.lit("")), " ")


#: Characters folded by the optional normalisation: apostrophe variants become
#: an ASCII apostrophe, hyphen and dash variants become a space.
APOSTROPHES = "\u2019\u2018\u02bc\u0060\u00b4"
HYPHENS = "-\u2010\u2011\u2012\u2013\u2014\u2212"
_FOLD = str.maketrans(APOSTROPHES + HYPHENS, "'" * len(APOSTROPHES) + " " * len(HYPHENS))


def fold_punctuation(c: Column | str) -> Column:
    """Apostrophe variants to "'" and hyphens or dashes to spaces, so spelling variants of a phrase match."""
    return F.translate(_col(c), APOSTROPHES + HYPHENS, "'" * len(APOSTROPHES) + " " * len(HYPHENS))


def fold_term(term: str) -> str:
    """The same folding for a Python string (a listed term)."""
    return term.translate(_FOLD)


#: Longer term lists are searched by an index instead of one by one.
INDEXED_FROM = 200

#: Characters by which the index finds a term.
GRAM = 3


def _indexed_terms(text: Column, terms: list[str]) -> Column:
    """:func:`matched_terms` for long lists, in a time that hardly depends on their length.

    Each term is filed under the three neighbouring characters of it that the
    fewest terms share.  A text looks up its own triples, and only the terms
    found there are searched in it.  The index is a literal of the query.
    """
    triples = {t: [t[i:i + GRAM] for i in range(len(t) - GRAM + 1)] for t in terms}
    shared = Counter(g for held in triples.values() for g in set(held))
    buckets: list[list[dict]] = [[] for _ in range(2 * len(terms))]
    short = []
    for i, (term, held) in enumerate(triples.items()):
        entry = {"i": i, "g": min(held, key=lambda g: (shared[g], g)) if held else "", "t": term}
        (buckets[zlib.crc32(entry["g"].encode()) % len(buckets)] if held else short).append(entry)
    kind = "array<struct<i:int,g:string,t:string>>"
    index = F.from_json(F.lit(json.dumps(buckets)), f"array<{kind}>")
    always = F.from_json(F.lit(json.dumps(short)), kind)

    def found(x: Column) -> Column:
        own = F.array_distinct(F.regexp_extract_all(x, F.lit(f"(?s)(?=(.{{{GRAM}}}))"), 1))
        bucket = lambda g: F.element_at(index, (F.crc32(g) % len(buckets) + 1).cast("int"))
        filed = F.flatten(F.transform(own, lambda g: F.filter(bucket(g), lambda e: (e["g"] == g) & x.contains(e["t"]))))
        return F.transform(F.array_sort(F.concat(filed, F.filter(always, lambda e: x.contains(e["t"])))), lambda e: e["t"])

    return F.transform(F.array(text), found)[0]


def matched_terms(lower_text: Column | str, terms: Sequence[str]) -> Column:
    """The terms found as literal substrings of ``lower_text``, once each, in list order.

    Matching is plain substring search: no word boundaries, so 'therapy' is
    found in 'physiotherapy', and punctuation must match exactly.
    """
    text = _col(lower_text)
    if not terms:
        return F.array().cast("array<string>")
    if len(terms) > INDEXED_FROM:
        return _indexed_terms(text, list(dict.fromkeys(terms)))
    # One literal list, whatever its length; the text is bound once, not computed again for each term.
    listed = F.array(*[F.lit(t) for t in dict.fromkeys(terms)])
    return F.transform(F.array(text), lambda x: F.filter(listed, lambda t: x.contains(t)))[0]


def has_term(lower_text: Column | str, terms: Sequence[str]) -> Column:
    """Whether :func:`matched_terms` finds any term; the search of a text stops at the first."""
    if not terms or len(terms) > INDEXED_FROM:
        return F.size(matched_terms(lower_text, terms)) > 0
    listed = F.array(*[F.lit(t) for t in dict.fromkeys(terms)])
    found = F.transform(F.array(_col(lower_text)), lambda x: F.exists(listed, lambda t: x.contains(t)))[0]
    return F.coalesce(found, F.lit(False))


def community_key(c: Column | str = "subreddit") -> Column:
    """Community name as a grouping key: trimmed and lower-cased."""
    return F.lower(F.trim(_col(c)))
