"""Pack tokenised documents into fixed windows with as little padding as possible.

Minimum bin slack: each window is filled with the set of waiting lengths whose
sum comes closest to the capacity. The reachable sums of a multiset of lengths
are the bits of one integer, so adding a length is a shift and an or; walking
the steps back gives how many pieces of each length to take.

Every task packs its own partition as a stream, so nothing is shuffled and a
lost task repeats only its own windows.
"""

from __future__ import annotations

import json
from array import array
from bisect import bisect_right, insort
from collections import Counter, deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from marketlens.llm.words import parts

CAPACITY = 4096
# Documents that wait for a good window in each task.
WAITING = 1024
STRIDE = 16
CACHED_WORDS = 400_000


def closest_fill(counts: dict[int, int], lengths: list[int], room: int) -> Counter:
    """The multiset of waiting lengths with the largest sum up to ``room``, as length: copies.

    ``lengths`` are the keys of ``counts`` in rising order. They are tried in
    strides, as a few lengths of mixed size already reach most sums; the search
    ends when the room can be filled exactly.
    """
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    top = bisect_right(lengths, room)
    for offset in range(min(STRIDE, top)):
        for at in range(top - 1 - offset, -1, -STRIDE):
            length = lengths[at]
            left, take = min(counts[length], room // length), 1
            while left and not reach >> room:
                take = min(take, left)
                steps.append((length, take, reach))
                reach |= (reach << length * take) & mask
                left -= take
                take *= 2
            if reach >> room:
                break
        if reach >> room:
            break
    total = reach.bit_length() - 1
    picked: Counter = Counter()
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            picked[length] += take
            total -= length * take
    return picked


class WindowPacker:
    """Takes pieces of token ids and gives back filled windows as rows.

    A piece is (document, start, tokens of the document, ids as 4-byte
    little-endian integers). Rows add the window's number and the offset in it.
    """

    def __init__(self, capacity: int, first_window: int = 0):
        self.capacity = capacity
        self.window = first_window
        self.waiting: dict[int, deque] = {}
        self.counts: dict[int, int] = {}
        self.lengths: list[int] = []
        self.size = 0

    def _put(self, piece: tuple) -> None:
        length = len(piece[3]) // 4
        if length not in self.counts:
            insort(self.lengths, length)
            self.counts[length] = 0
            self.waiting[length] = deque()
        self.counts[length] += 1
        self.waiting[length].append(piece)
        self.size += 1

    def _take(self, length: int) -> tuple:
        self.counts[length] -= 1
        self.size -= 1
        piece = self.waiting[length].popleft()
        if not self.counts[length]:
            del self.counts[length], self.waiting[length]
            self.lengths.remove(length)
        return piece

    def _rows(self, pieces: Iterable[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc, start, of, ids in pieces:
            yield doc, start, len(ids) // 4, of, self.window, offset, ids
            offset += len(ids) // 4
        self.window += 1

    def add(self, doc, ids: bytes) -> Iterator[tuple]:
        """Queue a document; parts that fill a window alone leave at once."""
        step, of = 4 * self.capacity, len(ids) // 4
        for at in range(0, len(ids), step):
            piece = (doc, at // 4, of, ids[at : at + step])
            if len(piece[3]) == step:
                yield from self._rows([piece])
            else:
                self._put(piece)

    def _next(self) -> list[tuple]:
        """The longest waiting piece with the pieces that best fill the room beside it."""
        pieces = [self._take(self.lengths[-1])]
        room = self.capacity - len(pieces[0][3]) // 4
        for length, copies in closest_fill(self.counts, self.lengths, room).items():
            pieces += [self._take(length) for _ in range(copies)]
        return pieces

    def fill(self, keep: int) -> Iterator[tuple]:
        """Fill windows until at most ``keep`` pieces wait."""
        while self.size > keep:
            yield from self._rows(self._next())

    def finish(self) -> Iterator[tuple]:
        """Place what is left: cut a piece where whole ones leave room, then end in power-of-two windows."""
        while self.size:
            pieces = self._next()
            room = self.capacity - sum(len(p[3]) for p in pieces) // 4
            while room and self.size:
                doc, start, of, ids = self._take(self.lengths[-1])
                pieces.append((doc, start, of, ids[: 4 * room]))
                if len(ids) > 4 * room:
                    self._put((doc, start + room, of, ids[4 * room :]))
                room = self.capacity - sum(len(p[3]) for p in pieces) // 4
            yield from self._rows(pieces) if not room else self._powers(pieces)

    def _powers(self, pieces: list[tuple]) -> Iterator[tuple]:
        """Windows of power-of-two lengths, which need no padding, for the last pieces of a task."""
        left = deque(pieces)
        total = sum(len(p[3]) for p in pieces) // 4
        while total:
            size = 1 << (total.bit_length() - 1)
            total -= size
            window = []
            while size:
                doc, start, of, ids = left.popleft()
                window.append((doc, start, of, ids[: 4 * size]))
                if len(ids) > 4 * size:
                    left.appendleft((doc, start + size, of, ids[4 * size :]))
                size -= len(window[-1][3]) // 4
            yield from self._rows(window)


class WordTokenizer:
    """Token ids of whole texts from a BPE tokenizer that drops white space.

    Such a tokenizer never joins characters across white space, so each
    different word runs once through its normalizer, its split pattern and its
    BPE model; words and their parts are remembered within a bound.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        split = json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]
        if split["behavior"] != "Removed" or not split["invert"]:
            raise ValueError("the tokenizer keeps white space")
        self.split = regex.compile(split["pattern"]["Regex"]).findall
        self.bytewise = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        mapped = part if part.isascii() and part.isprintable() else self.bytewise(part)[0][0]
        ids = self.parts[part] = array("I", [t.id for t in self.tokenizer.model.tokenize(mapped)]).tobytes()
        return ids

    def _learn(self, words: list[str]) -> None:
        get = self.parts.get
        normal = self.tokenizer.normalizer.normalize_str
        for word in words:
            plain = word.lower() if word.isascii() else normal(word)
            self.words[word] = b"".join([get(p) or self._part(p) for p in self.split(plain)])

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Little-endian 4-byte ids of each text; null texts count as empty."""
        for text in texts:
            text = text or ""
            # These control characters part words for str.split but are no white space to tokenizers.
            odd = any(c in text for c in "\x1c\x1d\x1e\x1f")
            words = text.split(" ") if odd else text.split()
            if len(self.words) > CACHED_WORDS:
                self.words.clear()
            if len(self.parts) > CACHED_WORDS:
                self.parts.clear()
            self._learn(list(set(words).difference(self.words)))
            yield b"".join(map(self.words.__getitem__, words))


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = CAPACITY,
    text: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Tokenise whole documents, end each with ``end_id`` and pack them into windows of ``capacity`` tokens.

    Returns one row per piece: its document, ``start`` there, ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and the
    ``ids`` as 4-byte little-endian integers. Documents above the capacity are
    cut into full windows and a rest; others stay whole unless they end a
    task's stream. Null texts count as empty and give the end id alone; rows
    with equal ids are packed one by one; other columns are ignored.
    ``tokenizer`` is the path of a tokenizer definition that drops white space.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = end_id.to_bytes(4, "little")
    names = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    columns = [id_col, *names, "ids"]
    schema = StructType(
        [
            StructField(id_col, docs.schema[id_col].dataType),
            *[StructField(n, LongType()) for n in names],
            StructField("ids", BinaryType()),
        ]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(definition.value)
        packer = WindowPacker(capacity, TaskContext.get().partitionId() << 33)
        rows: list[tuple] = []
        types = [pa.null(), *[pa.int64()] * len(names), pa.binary()]

        def filled() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)

        for part in parts(batches):
            types[0] = part.column(0).type
            for doc, ids in zip(part.column(0).to_pylist(), words.encode(part.column(1).to_pylist())):
                rows += packer.add(doc, ids + end)
                if packer.size >= 2 * WAITING:
                    rows += packer.fill(WAITING)
                if len(rows) >= 2 * WAITING:
                    yield filled()
                    rows = []
        rows += packer.finish()
        if rows:
            yield filled()

    return docs.select(F.col(id_col), F.col(text).alias("_text")).mapInArrow(pack, schema)

