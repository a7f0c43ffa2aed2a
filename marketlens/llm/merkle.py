"""Document fingerprints: a Merkle tree over sections, paragraphs and sentences.

Sections are separated by blank lines, paragraphs by line ends, sentences end
with their closing sign; sentences without an end are cut every ``SLICE``
characters, and the first sentence of a text also after 1, 2, 4, 8 and so on, so
that short texts with the same beginning have leaves in common. A fingerprint is the root digest followed by the leaves, nested by
separators: ``/`` between sections, ``;`` between paragraphs, ``,`` between
sentences and ``-`` between slices. Equal roots mean equal texts, and equal
parts between separators are equal branches, so a comparison walks down only
where two documents differ.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

SLICE = 256
_BEGINNING = [1 << i for i in range(SLICE.bit_length() - 1)]
_END = re.compile("[.!?…؟।](?= )|[。！？]")


def _leaf(part: str, full: list[bytes]) -> str:
    digest = blake2b(part.encode("utf-8", "surrogatepass"), digest_size=16)
    full.append(digest.digest())
    return f"{digest.hexdigest()[:8]}{len(part):x}"


def _sentences(paragraph: str) -> list[str]:
    ends = [m.end() for m in _END.finditer(paragraph)]
    if not ends or ends[-1] < len(paragraph):
        ends.append(len(paragraph))
    return [paragraph[i:j] for i, j in zip([0, *ends], ends)]


def _sentence(part: str, full: list[bytes], first: bool) -> str:
    first = first and not full
    if not first and len(part) <= SLICE:
        return _leaf(part, full)
    cuts = [0, *(_BEGINNING if first else []), *range(SLICE, len(part), SLICE)]
    cuts = [i for i in cuts if i < len(part)] or [0]
    return "-".join(_leaf(part[i:j], full) for i, j in zip(cuts, [*cuts[1:], len(part)]))


def fingerprint(text: str | None) -> str:
    """The fingerprint of one text; a null text counts as empty."""
    branches = []
    roots = []
    for section in (text or "").split("\n\n"):
        full: list[bytes] = []
        branch = ";".join(
            ",".join(_sentence(s, full, not roots) for s in _sentences(paragraph)) for paragraph in section.split("\n")
        )
        roots.append(blake2b(b"".join(full) + branch.encode(), digest_size=16).digest())
        branches.append(branch)
    return blake2b(b"".join(roots), digest_size=16).hexdigest() + "/" + "/".join(branches)


def _leaves(branch: str) -> Counter:
    return Counter(branch.replace("/", ",").replace(";", ",").replace("-", ",").split(","))


def _size(leaves: Counter) -> int:
    return sum(int(leaf[8:], 16) * n for leaf, n in leaves.items())


def likeness(a: str, b: str) -> float:
    """Share of characters in leaves that two fingerprints have in common: 1 for equal texts."""
    if a[:32] == b[:32]:
        return 1.0
    x, y = _leaves(a[33:]), _leaves(b[33:])
    total = _size(x) + _size(y)
    return min(1.0, 2 * _size(x & y) / total) if total else 1.0


def changed_paragraphs(a: str, b: str) -> list[tuple[int, int]]:
    """(section, paragraph) numbers of ``a`` whose branches do not stand at the same place in ``b``."""
    if a[:32] == b[:32]:
        return []
    out = []
    others = b[33:].split("/")
    for i, section in enumerate(a[33:].split("/")):
        other = others[i] if i < len(others) else None
        if section != other:
            there = other.split(";") if other is not None else []
            out += [(i, j) for j, p in enumerate(section.split(";")) if j >= len(there) or p != there[j]]
    return out


@F.pandas_udf(StringType())
def fingerprint_of(texts: pd.Series) -> pd.Series:
    return texts.map(fingerprint).astype(object)


@F.pandas_udf(StructType().add("fingerprint", StringType()).add("near_next", DoubleType()))
def fingerprint_pair(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """A text's fingerprint and its likeness to that of a second text."""
    for texts, others in batches:
        # Rows come in order, so the second text is mostly the first of the next row.
        last_text, last_print, rows = None, "", []
        for text, other in zip(reversed(texts.tolist()), reversed(others.tolist())):
            following = last_print if other == last_text else fingerprint(other)
            last_text, last_print = text, fingerprint(text)
            rows.append((last_print, likeness(last_print, following)))
        yield pd.DataFrame(rows[::-1], columns=["fingerprint", "near_next"])


@F.pandas_udf(StructType().add("edited_fingerprint", StringType()).add("near_edited", DoubleType()))
def compared(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Fingerprint an edited text; likeness of the original's fingerprint to it."""
    for edited, own in batches:
        prints = [fingerprint(x) for x in edited]
        near = [likeness(a, b) for a, b in zip(own, prints)]
        yield pd.DataFrame({"edited_fingerprint": prints, "near_edited": near})


def document_fingerprints(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One fingerprint per document row; null texts count as empty, other columns are ignored."""
    return docs.select(F.col(id_col), fingerprint_of(F.col(text)).alias("fingerprint"))
