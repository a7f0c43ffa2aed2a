"""Text column expressions: Java-style splitting, lexicon segmentation, term hashing.

Segmentation is a single ``regexp_extract_all`` whose pattern is a trie of
the lexicon's Han terms, tried before a single Han character and before a
run of ASCII letters and digits. Java's regex engine tries alternatives in
order and a greedy optional group tries the longer continuation first, so at
every position the longest lexicon term wins, the scan resumes right after
it, and characters matching no alternative (punctuation, spaces, emoji)
separate tokens. It is a narrow, per-row expression: no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Iterable

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_FEATURES = 1 << 20

_HAN_TERM = regex.compile(r"^\p{Han}+$")


def java_split(col: Column | str, sep: str) -> Column:
    """Split like Java's ``String.split(sep)``: trailing empty pieces are dropped.

    Leading and inner empty pieces stay; an empty string gives one empty
    piece and a string of separators only gives none. ``sep`` is a literal.
    """
    c = F.col(col) if isinstance(col, str) else col
    esc = regex.escape(sep)
    stripped = F.regexp_replace(c, rf"(?:{esc})+\z", "")
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, esc, -1))
    )


def _char(ch: str) -> str:
    return ch if ch.isalnum() else "\\x{%x}" % ord(ch)


def _trie(terms: Iterable[str]) -> dict:
    root: dict = {}
    for t in terms:
        node = root
        for ch in t:
            node = node.setdefault(ch, {})
        node[""] = {}
    return root


def _alternatives(node: dict) -> str:
    parts = []
    for ch in sorted(k for k in node if k):
        child = node[ch]
        has_children = any(k for k in child)
        if not has_children:
            parts.append(_char(ch))
        elif "" in child:
            parts.append(f"{_char(ch)}(?:{_alternatives(child)})?")
        else:
            parts.append(f"{_char(ch)}{_alternatives(child)}")
    return "(?:" + "|".join(parts) + ")" if len(parts) > 1 else parts[0]


def segmentation_pattern(terms: Iterable[str]) -> str:
    """Regex for forward longest-match segmentation with the given lexicon terms.

    Only terms made purely of Han characters take part: ASCII runs are
    always whole tokens.
    """
    han = sorted({t for t in terms if t and _HAN_TERM.match(t)})
    tail = r"\p{IsHan}|[A-Za-z0-9]+"
    if not han:
        return tail
    return _alternatives(_trie(han)) + "|" + tail


def lexicon_terms(lexicon: DataFrame, term: str = "term", where: Column | None = None) -> list[str]:
    """The terms of a lexicon, a dictionary that does not grow with the texts."""
    df = lexicon if where is None else lexicon.where(where)
    return [r[0] for r in df.select(term).where(F.col(term).isNotNull()).collect()]


def segment(text: Column | str, pattern: str) -> Column:
    """Tokens of ``text`` in order, repeats kept; null text gives an empty array."""
    c = F.col(text) if isinstance(text, str) else text
    toks = F.regexp_extract_all(c, F.lit(pattern), F.lit(0))
    return F.coalesce(toks, F.array().cast("array<string>"))


def keep_terms(tokens: Column | str, terms: Iterable[str]) -> Column:
    """Tokens that belong to ``terms``, order and repeats kept (a hash-set test)."""
    c = F.col(tokens) if isinstance(tokens, str) else tokens
    allowed = sorted(set(terms))
    if not allowed:
        return F.array().cast("array<string>")
    return F.filter(c, lambda t: t.isin(allowed))


def term_index(term: Column | str, num_features: int = HASH_FEATURES) -> Column:
    """Hashed feature index of a term: the first 32 bits of its MD5, modulo ``num_features``.

    Depends only on the term's text; DuckDB reproduces it as
    ``('0x' || substr(md5(term), 1, 8))::BIGINT % n``.
    """
    c = F.col(term) if isinstance(term, str) else term
    h = F.conv(F.substring(F.md5(c), 1, 8), 16, 10).cast("long")
    return F.pmod(h, F.lit(num_features)).cast("int")
