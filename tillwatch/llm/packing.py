"""Documents packed into training sequences of one length, with next to no padding.

Documents longer than a sequence fill whole ones first. For the rest, the remaining
lengths are a multiset of small numbers, and a bit set tells which totals some of them
add up to. The longest document opens a sequence, and the choice that fills the
remaining room best is traced back through the bit sets. Only where no choice fills a
sequence is a document cut once more.

Each task packs its own rows as they come in, with a bounded number of them waiting, so
nothing is shuffled and a lost task is simply run again.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress
from operator import not_

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from tillwatch.llm.byte_bpe import lists
from tillwatch.llm.rows import id_and_text, parts, type_of

#: Pieces that wait in a task for others to share a sequence with.
WAITING = 512
#: Tokens that a task gathers before it hands them on.
TOKENS_AT_ONCE = 1 << 20
#: Marks that are split off the word before.
MARKS = (".", ",", ";", ":", "!", "?")
#: Words whose ids a worker keeps before it starts afresh.
KEPT_WORDS = 500_000


class WordIds(dict):
    """Token ids of texts by a tokenizer that treats white space as a border; as a dict, of single words.

    ``definition`` is the content of a tokenizer file. Special tokens in a text are ordinary text.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task for each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed int32."""
        if len(self) > KEPT_WORDS:
            self.clear()
        split = [plain_case(text).replace("\n", " ").split(" ") for text in texts]
        fresh: set[str] = set()
        for words in split:
            fresh.update(compress(words, map(not_, map(self.get, words))))
        # A mark after a word is a token of its own.
        marked = [word for word in fresh if word[-1:] in MARKS and as_split(word)[-2:-1].isalnum()]
        fresh.difference_update(marked)
        fresh.update(word[:-1] for word in marked)
        fresh.update(MARKS)
        self.add([word for word in fresh if word not in self])
        self.update((word, self[word[:-1]] + self[word[-1]]) for word in marked)
        return [b"".join(map(self.__getitem__, words)) for words in split]

    def add(self, words: list[str]) -> None:
        """Encodes words, those of letters alone many at a time: each of them ends with its only token that can end one."""
        letters, others = [], []
        for word in words:
            (letters if as_split(word).isalpha() else others).append(word)
        groups = [letters[i : i + 100] for i in range(0, len(letters), 100)]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast([" ".join(group) for group in groups], add_special_tokens=False)):
            ids = np.array(found.ids, np.int32)
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(ends) == len(group):
                packed = ids.tobytes()
                self.update(zip(group, (packed[a:b] for a, b in zip([0, *ends], ends))))
            else:
                others += group
        self.update((word, array("i", found.ids).tobytes()) for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)))


def as_split(word: str) -> str:
    """The form in which a tokenizer looks for letters; some letters turn into one and an accent."""
    return unicodedata.normalize("NFC", word).lower()


def plain_case(text: str) -> str:
    """A text in lower case where that can't depend on the letters around, as the tokenizer would write it."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text.lower()


_WORDS: dict[int, WordIds] = {}


def word_ids(definition) -> WordIds:
    """This worker's encoder for a broadcast tokenizer file; kept between tasks."""
    if (key := hash(definition.value)) not in _WORDS:
        _WORDS.clear()
        _WORDS[key] = WordIds(definition.value)
    return _WORDS[key]


def best_fill(counts: dict[int, int], room: int) -> Counter[int]:
    """How many of each length to take so that their total is as large as ``room`` allows.

    Bit t of ``reached`` is set if some choice adds up to t. Several of a length are offered in
    powers of two. The search ends once the room can be filled.
    """
    reached, steps = 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left and not reached >> room:
            take = min(take, left)
            steps.append((length, take, reached))
            reached |= reached << length * take & (2 << room) - 1
            left, take = left - take, 2 * take
    total, chosen = reached.bit_length() - 1, Counter()
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return chosen


@dataclass
class Piece:
    """Some neighbouring ids of a document: where they start in it, and how many it has in all."""

    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return Piece(self.doc, self.start, self.ids[:at], self.doc_tokens), Piece(self.doc, self.start + at, self.ids[at:], self.doc_tokens)


class Packer:
    """Deals pieces out to sequences of ``capacity`` ids."""

    def __init__(self, capacity: int, most_waiting: int):
        self.capacity, self.most_waiting = capacity, most_waiting
        self.waiting: defaultdict[int, list[Piece]] = defaultdict(list)
        self.pieces = self.tokens = 0

    def put(self, piece: Piece) -> None:
        self.waiting[len(piece.ids)].append(piece)
        self.pieces += 1
        self.tokens += len(piece.ids)

    def take(self, length: int) -> Piece:
        piece = self.waiting[length].pop()
        if not self.waiting[length]:
            del self.waiting[length]
        self.pieces -= 1
        self.tokens -= length
        return piece

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Takes a document in, and gives the sequences that are due."""
        while len(piece.ids) >= self.capacity:
            full, piece = piece.cut(self.capacity)
            yield [full]
        if len(piece.ids):
            self.put(piece)
        if self.pieces > self.most_waiting:
            while self.pieces > self.most_waiting // 2 and self.tokens >= self.capacity:
                yield self.sequence()

    def sequence(self) -> list[Piece]:
        """The next full sequence; there must be enough ids left."""
        out = [self.take(max(self.waiting))]
        room = self.capacity - len(out[0].ids)
        for length, n in best_fill({length: len(same) for length, same in self.waiting.items()}, room).items():
            out += [self.take(length) for _ in range(n)]
            room -= length * n
        if room:  # every piece left is longer than that
            first, rest = self.take(max(self.waiting)).cut(room)
            out.append(first)
            self.put(rest)
        return out

    def rest(self) -> Iterator[list[Piece]]:
        """All that is left, the last ids in sequences of 2^k, which need no padding."""
        while self.tokens >= self.capacity:
            yield self.sequence()
        while self.tokens:
            out, room = [], 1 << self.tokens.bit_length() - 1
            while room:
                piece = self.take(max(self.waiting))
                if len(piece.ids) > room:
                    piece, later = piece.cut(room)
                    self.put(later)
                out.append(piece)
                room -= len(piece.ids)
            yield out


def packed(batches: Iterable[pa.RecordBatch], encoder: WordIds, id_type: pa.DataType, capacity: int, end_id: int, first_sequence: int, waiting: int) -> Iterator[pa.RecordBatch]:
    """The pieces of a task's documents (id, text), with the sequences that they are in."""
    packer = Packer(capacity, waiting)
    end = array("i", [end_id]).tobytes()

    def sequences() -> Iterator[list[Piece]]:
        for part in parts(batches):
            for doc, packed_ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                ids = np.frombuffer(packed_ids + end, np.int32)
                yield from packer.add(Piece(doc, 0, ids, len(ids)))
        yield from packer.rest()

    def result(rows: list[tuple[Piece, int, int]]) -> pa.RecordBatch:
        pieces = [piece for piece, _, _ in rows]
        numbers = [[p.start for p in pieces], [len(p.ids) for p in pieces], [p.doc_tokens for p in pieces], [sequence for _, sequence, _ in rows], [offset for _, _, offset in rows]]
        start, length, doc_tokens, sequence, offset = (pa.array(n, pa.int64()) for n in numbers)
        return pa.RecordBatch.from_arrays([pa.array([p.doc for p in pieces], id_type), start, length, lists([p.ids for p in pieces]), doc_tokens, sequence, offset],
                                          ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    rows, tokens = [], 0
    for sequence, pieces in enumerate(sequences(), first_sequence):
        offset = 0
        for piece in pieces:
            rows.append((piece, sequence, offset))
            offset += len(piece.ids)
        tokens += offset
        if tokens >= TOKENS_AT_ONCE:
            yield result(rows)
            rows, tokens = [], 0
    if rows:
        yield result(rows)


def pack(spark: SparkSession, docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1, waiting: int = WAITING, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents as pieces of sequences: id, start, length, ``ids``, doc_tokens, sequence_id, offset.

    A document is its token ids and then ``end_id``; a null or empty text is that id alone. Every id
    is in one piece. ``start`` counts the document's ids before the piece, ``offset`` those before it
    in its sequence. Sequences hold ``capacity`` ids (a power of two); only the last few of each task are
    shorter, and hold a smaller power of two. Rows that repeat an id are documents of their own.
    At most ``waiting`` documents wait in a task for others that fill a sequence with them.
    Sequence ids are unique but not without gaps: a task counts up from a number of its own.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    texts = id_and_text(docs, id_col, text_col)
    id_type = to_arrow_type(texts.schema["id"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed(batches, word_ids(definition), id_type, capacity, end_id, TaskContext.get().partitionId() << 33, waiting)

    schema = f"id {type_of(texts, 'id')}, start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long"
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)
