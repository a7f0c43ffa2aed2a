"""Quality rules on repetition: how much of a text lies inside repeated word runs and lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructType

from marketlens.llm.words import byte_set, slices, text_bytes, windows, word_hashes, word_spans

# Largest share of a text's word characters that may lie in one most frequent
# run of 2 to 4 words (found four times or more), or in repeats of any runs of 5 to 10 words.
TOP_RUN_LIMITS = {2: 0.20, 3: 0.18, 4: 0.16}
TOP_RUN_COUNT = 4
REPEAT_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_CHAR_LIMIT = 0.20
SYMBOLS_PER_WORD_LIMIT = 0.3
BASE_WINDOW = 8
MIN_WORDS = 20
BASE_REPEAT_PERCENT = 30

_SYMBOLS = byte_set(b"#*$%&|<>")
_BLANKS = " \t\n\x0b\x0c\r"

MEASURES = StructType()
for _name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"):
    MEASURES.add(_name, LongType())
MEASURES.add("base_failed", BooleanType())
for _name in ("top_run_share", "repeat_share", "dup_line_share"):
    MEASURES.add(_name, DoubleType())
MEASURES.add("kept", BooleanType())


def _covered(hit: np.ndarray, n: int, words: int) -> np.ndarray:
    """Words inside any of the marked ``n``-word runs."""
    out = np.zeros(words, dtype=bool)
    for i in range(n):
        out[i : i + len(hit)] |= hit
    return out


def _runs(hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the ``n``-word runs ordered by hash, and which of them repeat the one before."""
    keys = windows(hashes, n)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    again = np.zeros(len(keys), dtype=bool)
    again[1:] = keys[1:] == keys[:-1]
    return order, again


def measure(text: str | None) -> tuple:
    """The values of ``MEASURES`` for one text."""
    raw = text_bytes(text)
    starts, ends = word_spans(raw)
    words = len(starts)
    if not words:
        return 0, 0, 0, 0, 0, True, 0.0, 0.0, 0.0, False
    before = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    size = before[ends] - before[starts]
    chars = int(size.sum())
    symbols = int(np.count_nonzero(_SYMBOLS[raw]))

    seen: set[str] = set()
    dup_lines = dup_chars = 0
    for line in text.split("\n"):
        if line.strip(_BLANKS):
            if line in seen:
                dup_lines += 1
                dup_chars += len(line)
            seen.add(line)

    hashes = word_hashes(raw, starts, ends)
    top_share = top_excess = repeat_share = repeat_excess = 0.0
    repeat_words = 0
    for n, limit in TOP_RUN_LIMITS.items():
        order, again = _runs(hashes, n)
        if not again.any():
            break
        heads = np.flatnonzero(~again)
        counts = np.diff(np.concatenate((heads, [len(again)])))
        best = int(counts.argmax())
        if counts[best] < TOP_RUN_COUNT:
            continue
        first = order[heads[best]]
        share = int(counts[best]) * int(size[first : first + n].sum()) / chars
        top_share, top_excess = max(top_share, share), max(top_excess, share / limit)
    else:
        for n, limit in REPEAT_LIMITS.items():
            order, again = _runs(hashes, n)
            if not again.any():
                break
            hit = np.zeros(len(order), dtype=bool)
            hit[order] = again
            share = int(size[_covered(hit, n, words)].sum()) / chars
            repeat_share, repeat_excess = max(repeat_share, share), max(repeat_excess, share / limit)
            if n == BASE_WINDOW:
                again[:-1] |= again[1:]
                hit[order] = again
                repeat_words = int(np.count_nonzero(_covered(hit, n, words)))

    base_failed = words < MIN_WORDS or 100 * repeat_words > BASE_REPEAT_PERCENT * words
    kept = not (
        base_failed
        or max(top_excess, repeat_excess) > 1
        or dup_chars > LINE_CHAR_LIMIT * len(text)
        or symbols > SYMBOLS_PER_WORD_LIMIT * words
    )
    return (
        words, chars, symbols, dup_lines, repeat_words, base_failed,
        top_share, repeat_share, dup_chars / len(text), kept,
    )


@F.arrow_udf(MEASURES)
def repetition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in slices(batches):
        columns = zip(*map(measure, texts))
        yield pa.StructArray.from_arrays([pa.array(c) for c in columns], MEASURES.names)


def repetition_measures(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Repetition measures and the keep verdict of every document.

    Words are runs of characters other than space and tab to carriage
    return. A text is rejected when it is short, when word runs or lines
    repeat over too much of it, or when symbols outweigh words. Null and
    empty texts have no words and are rejected. Repeated ids and texts are
    measured row by row; other columns of ``docs`` are ignored.
    """
    return docs.select(F.col(id_col), repetition(F.col(text)).alias("_m")).select(id_col, "_m.*")


def is_kept(text: Column) -> Column:
    """True for texts that pass the repetition rules; for use in a filter."""
    return repetition(text)["kept"]
