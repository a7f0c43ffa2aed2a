"""Byte-level BPE encoding and decoding with finite-state machines.

Encoding rests on two facts. A token sequence is the BPE encoding of its bytes
exactly if every two neighbours are the encoding of their own bytes; and each
prefix of a text has one encoding. So after every byte, what later bytes can
change is settled by the places where a later token may still begin: there, the
last token before the place and the vocabulary path read since. These are the
states of a transducer. They are found while texts are read and remembered, and
tokens leave as soon as all open places agree on them.
"""

from __future__ import annotations

import base64
import codecs
import gc
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import slices

# Splits a text into the parts that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

KNOWN_STATES = 300_000
KNOWN_PARTS = 400_000
KNOWN_LENGTH = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a rank file: lines of a base64 token and its rank."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def merge_by_rank(part: bytes, ranks: dict[bytes, int], stop: int = 1) -> list[bytes]:
    """BPE by its definition: join the neighbours of lowest joint rank, leftmost first.

    Ends when none join or ``stop`` pieces are left.
    """
    pieces = [part[i : i + 1] for i in range(len(part))]
    while len(pieces) > stop:
        joint = [ranks.get(a + b) for a, b in zip(pieces, pieces[1:])]
        best = min((r for r in joint if r is not None), default=None)
        if best is None:
            break
        i = joint.index(best)
        pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
    return pieces


class BpeTransducer:
    """Encodes byte strings by walking remembered states, one step per byte.

    A state holds, for each open place, its vocabulary node, the token that
    ends there and the tokens not yet given out; the last place is the current
    end of input.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.children: list[dict[int, int]] = [{}]
        self.token_at: list[int] = [-1]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                step = self.children[node].get(byte)
                if step is None:
                    step = self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token_at.append(-1)
                node = step
            self.token_at[node] = rank
        self.fits: dict[tuple[int, int], bool] = {}
        self.built: dict[int, bool] = {}
        self.edges: tuple[dict[int, list[int]], dict[int, list[int]]] = ({}, {})
        self._restart()

    def _restart(self) -> None:
        start = ((0, -1, ()),)
        self.numbers = {start: 0}
        self.states = [start]
        self.steps: list[dict[int, tuple[int, tuple[int, ...]]]] = [{}]

    def _growth(self, token: int, side: int) -> list[int]:
        """What stands at the token's left (0) or right (1) edge while BPE builds it, from one byte to all."""
        known = self.edges[side].get(token)
        if known is None:
            text = self.tokens[token]
            known = []
            if len(text) > 1:
                halves = merge_by_rank(text, self.ranks, stop=2)
                known = self._growth(self.ranks[halves[side]], side) if b"".join(halves) == text else []
            known = self.edges[side][token] = [*known, token]
        return known

    def _fit(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two tokens side by side.

        It does unless, while both are being built, their touching edges could
        join before either edge grows on. A token that BPE never builds from
        its own bytes fits nowhere; any other fits the start of a text.
        """
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) > 4 * KNOWN_STATES:
                self.fits.clear()
            known = self.fits[left, right] = self._built(right) and (left < 0 or self._part(left, right))
        return known

    def _built(self, token: int) -> bool:
        known = self.built.get(token)
        if known is None:
            known = self.built[token] = len(merge_by_rank(self.tokens[token], self.ranks)) == 1
        return known

    def _part(self, left: int, right: int) -> bool:
        a, b, i, j = self._growth(left, 1), self._growth(right, 0), 0, 0
        never = len(self.ranks)
        while True:
            joint = self.ranks.get(self.tokens[a[i]] + self.tokens[b[j]], never)
            next_a = a[i + 1] if i + 1 < len(a) else never
            next_b = b[j + 1] if j + 1 < len(b) else never
            # Of equal ranks the leftmost joins first.
            if joint < next_a and joint <= next_b and joint < never:
                return False
            if next_a == next_b == never:
                return True
            if next_a <= next_b:
                i += 1
            else:
                j += 1

    def _step(self, number: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Find the state after one more byte, and the tokens that are settled by it."""
        places, ended, children, token_at = [], None, self.children, self.token_at
        for node, last, pending in self.states[number]:
            node = children[node].get(byte)
            if node is None:
                continue
            # A place that no longer token can follow from is closed.
            if children[node]:
                places.append((node, last, pending))
            token = token_at[node]
            if token >= 0 and ended is None and self._fit(last, token):
                ended = (0, token, (*pending, token))
        places.append(ended)
        # What the lowest and the highest sequence share, all of them share.
        waiting = [pending for _, _, pending in places]
        shared = 0
        for a, b in zip(min(waiting), max(waiting)):
            if a != b:
                break
            shared += 1
        out = ended[2][:shared]
        state = tuple([(node, last, pending[shared:]) for node, last, pending in places] if shared else places)
        to = self.numbers.get(state)
        if to is None:
            to = self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
        found = self.steps[number][byte] = (to, out)
        return found

    def encode(self, part: bytes) -> list[int]:
        """The token ids of one part of a text."""
        if len(self.states) > KNOWN_STATES:
            self._restart()
        steps, at, ids = self.steps, 0, []
        for byte in part:
            found = steps[at].get(byte)
            if found is None:
                found = self._step(at, byte)
            at, out = found
            if out:
                ids += out
        ids += self.states[at][-1][2]
        return ids


class KnownParts(dict):
    """Ids of recent parts, as bytes of 32-bit numbers; a part not seen before is encoded when asked for."""

    def __init__(self, machine: BpeTransducer):
        self.machine = machine

    def __missing__(self, part: str) -> bytes:
        ids = array("i", self.machine.encode(part.encode("utf-8", "surrogatepass"))).tobytes()
        if len(part) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_PARTS:
                self.clear()
            self[part] = ids
        return ids


class TextEncoder:
    """Encodes whole texts part by part and remembers the ids of recent parts."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.split = regex.compile(pattern).findall
        self.parts = KnownParts(BpeTransducer(ranks))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text; a null text counts as empty."""
        return np.frombuffer(b"".join(map(self.parts.__getitem__, self.split(text or ""))), np.int32)


def decode(ids: Sequence[int], tokens: dict[int, bytes], step: int = 1024) -> Iterator[str]:
    """Decode ids to text, ``step`` tokens at a time.

    Bytes of a character that one step leaves open wait in the UTF-8 decoder's
    state for the next; bytes that are no UTF-8 become U+FFFD.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for at in range(0, len(ids), step):
        yield machine.decode(b"".join(map(tokens.__getitem__, ids[at : at + step])))
    yield machine.decode(b"", final=True)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))


def encode_documents(
    docs: DataFrame,
    ranks: str,
    pattern: str = SPLIT_PATTERN,
    text: str = "text",
    id_col: str = "doc_id",
    decoded: str | None = None,
) -> DataFrame:
    """Token ids of every document as ``ids`` (array of int), by the rank file at ``ranks``.

    If ``decoded`` names a column, it gets the text that the ids stand for.
    Null and empty texts give no ids; repeated rows are encoded one by one;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks))

    @F.arrow_udf("struct<ids:array<int>,text:string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(shared.value, pattern)
        tokens = encoder.parts.machine.tokens
        # The remembered states are millions of tuples without cycles; scanning them for garbage takes long.
        gc.disable()
        for texts in slices(batches):
            ids = [encoder.encode(x) for x in texts]
            back = ["".join(decode(x.tolist(), tokens)) if decoded else None for x in ids]
            yield pa.StructArray.from_arrays([_lists(ids), pa.array(back, pa.string())], ["ids", "text"])

    found = docs.select(F.col(id_col), encode(F.col(text)).alias("_found"))
    return found.select(id_col, "_found.ids", *([F.col("_found.text").alias(decoded)] if decoded else []))


def decode_documents(encoded: DataFrame, ranks: str, ids: str = "ids", out: str = "text") -> DataFrame:
    """Add the text that each row's ids stand for; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks))

    @F.arrow_udf("string")
    def back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in shared.value.items()}
        for rows in slices(batches):
            yield pa.array(["".join(decode(x or [], tokens)) for x in rows], pa.string())

    return encoded.withColumn(out, back(F.col(ids)))
