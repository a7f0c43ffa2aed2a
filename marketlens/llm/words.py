"""Words of a text as numpy arrays: byte spans, 64-bit hashes and hashes of word windows.

Everything works on the UTF-8 bytes of one text at a time, without a Python
object per word, so that documents of any length cost a few array passes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_STEP = np.uint64(0x94D049BB133111EB)
# Texts that a task holds as Python objects at a time.
AT_ONCE = 128


def parts(batches: Iterable[pa.Array | pa.RecordBatch]) -> Iterator[pa.Array | pa.RecordBatch]:
    """Arrow batches cut into parts of ``AT_ONCE`` rows, without a copy."""
    for batch in batches:
        for at in range(0, len(batch), AT_ONCE):
            yield batch.slice(at, AT_ONCE)


def slices(batches: Iterable[pa.Array]) -> Iterator[list]:
    """The values of Arrow batches, ``AT_ONCE`` at a time, so that few are held as Python objects."""
    for part in parts(batches):
        yield part.to_pylist()


def byte_set(chars: bytes) -> np.ndarray:
    """A 256-entry mask of the given bytes."""
    mask = np.zeros(256, dtype=bool)
    mask[list(chars)] = True
    return mask


SPACES = byte_set(b" \t\n\x0b\x0c\r")


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _BASE, dtype=np.uint64))


_POWERS = _powers(256)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each hash over all 64."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def text_bytes(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text; a null text has none."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def word_spans(raw: np.ndarray, breaks: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last byte of every run of bytes outside ``breaks``."""
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~breaks[raw]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def prefix_sums(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums over the words' bytes, and where each word starts in them.

    The polynomial restarts with every word, so the difference of two sums is
    the hash of a word or of its first bytes, wherever the word stands.
    """
    lengths = ends - starts
    at = np.concatenate(([0], np.cumsum(lengths)))
    place = np.arange(at[-1]) - np.repeat(at[:-1], lengths)
    longest = int(lengths.max()) if len(lengths) else 0
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    values = (raw[place + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)) * powers[place]
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64))), at


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word, equal for equal words of any text."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums, at = prefix_sums(raw, starts, ends)
    return mix(sums[at[1:]] - sums[at[:-1]])


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Rolling hash of every run of ``n`` consecutive words (none if there are fewer)."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:size].copy()
    for i in range(1, n):
        out *= _STEP
        out += hashes[i : i + size]
    return mix(out)


def shingles(text: str | None, n: int = 5) -> np.ndarray:
    """Hashes of the text's ``n``-word runs, repeats kept.

    A text of fewer words is one shingle; a text without words has none.
    """
    raw = text_bytes(text)
    hashes = word_hashes(raw, *word_spans(raw))
    return windows(hashes, min(n, len(hashes))) if len(hashes) else hashes


def numbered(values: np.ndarray) -> np.ndarray:
    """Turn a multiset into a set: the k-th copy of a value becomes a value of its own.

    The result is sorted, so overlaps of two such sets are multiset overlaps.
    """
    ordered = np.sort(values)
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(ordered) else ordered
    if len(first) == len(ordered):
        return ordered
    copy = np.arange(len(ordered)) - np.repeat(first, np.diff(np.concatenate((first, [len(ordered)]))))
    again = copy > 0
    ordered[again] = mix(ordered[again] + copy[again].astype(np.uint64) * _STEP)
    return np.sort(ordered)
