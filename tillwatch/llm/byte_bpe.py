"""Byte-level BPE in linear time: encode texts to token ids and decode them again.

A text is split by the vocabulary's pattern, and each match is encoded by itself. For
that its bytes are read as Latin-1 characters, so that an Aho-Corasick automaton over
the vocabulary finds the longest token at every position in one pass. The encoder
takes the longest token and goes back to shorter ones only where two neighbours could
not have come out of the merges next to each other. A token sequence is the one that
merging gives if and only if each pair of neighbours is what merging their joint bytes
gives, so the result is exact; the answers for pairs are kept.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tillwatch.llm.rows import parts

#: The split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Entries that a worker keeps of chunks (some 200 bytes each) before it drops half, and of token pairs before it starts afresh.
KEPT_CHUNKS = 400_000
KEPT_PAIRS = 300_000


class ByteBpe(dict):
    """The encoder of one vocabulary; as a dict, it maps chunks of text to packed int32 ids.

    A chunk reaches from a space before a word to the next such space. The pattern never
    matches across these places, so chunks can be encoded one by one, and frequent ones
    are looked up.
    """

    def __init__(self, rank_file: bytes, pattern: str = PATTERN):
        import ahocorasick
        import regex

        self.rank = ranks_of(rank_file)
        self.token = {rank: token for token, rank in self.rank.items()}
        self.find = regex.compile(pattern).findall
        self.parts = re.compile(r" (?=\S)").split
        self.doubled = re.compile(r" \s").search
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.rank.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self.automaton.make_automaton()
        self.length = {rank: len(token) for token, rank in self.rank.items()}
        #: The longest token that is a shorter prefix of each token, or None for single bytes.
        self.shorter = {rank: next((self.rank[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.rank), None) for token, rank in self.rank.items()}
        self.followers: dict[int, int | None] = {}
        self.split: dict[bytes, tuple[bytes, bytes]] = {}

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text."""
        if len(self) > KEPT_CHUNKS:
            for chunk in list(islice(self, KEPT_CHUNKS // 2, None)):  # frequent chunks turn up early, so the oldest half stays
                del self[chunk]
        first, *rest = self.parts(text) if self.doubled(text) else text.split(" ")
        return np.frombuffer(self[first] + b"".join(map(self.__getitem__, map(" ".__add__, rest))), np.int32)

    def __missing__(self, chunk: str) -> bytes:
        matches = self.find(chunk)
        if matches == [chunk]:
            piece = chunk.encode()
            packed = array("i", [self.rank[piece]] if piece in self.rank else self.backtrack(piece)).tobytes()
        else:
            packed = b"".join(map(self.__getitem__, matches))
        self[chunk] = packed
        return packed

    def backtrack(self, piece: bytes) -> list[int]:
        """The ids of one match, from the longest tokens and shorter ones where neighbours don't fit."""
        length, shorter, followers = self.length, self.shorter, self.followers
        longest = [0] * len(piece)
        for end, (before, token) in self.automaton.iter(piece.decode("latin-1")):
            longest[end - before] = token  # ends only grow, and so do the tokens at a start
        dead: set[int] = set()  # places from which nothing led on
        out: list[int] = []
        at, token = 0, longest[0]
        while True:
            if out and token is not None:
                pair = out[-1] << 32 | token
                if (token := followers.get(pair, -1)) == -1:
                    token = self.follower(pair)
            if token is None:  # no token fits here: go back, and try a shorter one there
                dead.add(at)
                token = out.pop()
                at -= length[token]
                token = shorter[token]
            elif (end := at + length[token]) in dead:
                token = shorter[token]
            else:
                out.append(token)
                if end == len(piece):
                    return out
                at, token = end, longest[end]

    def follower(self, pair: int) -> int | None:
        """The longest token that may follow the first of a pair: the second, or one that it starts with."""
        if len(self.followers) > KEPT_PAIRS:
            self.followers.clear()
        left, token = self.token[pair >> 32], pair & 0xFFFFFFFF
        while token is not None and not self.stay_apart(left, self.token[token]):
            token = self.shorter[token]
        self.followers[pair] = token
        return token

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Undo the merges next to the border, the last one first, and look for one across it.

        ``before`` is the rank at which a part beside the border was merged into a larger one; a
        merge across the border of a lower rank would have come first. Of equal ranks the
        leftmost merge comes first.
        """
        rank, before = self.rank, len(self.rank) + 1
        while rank.get(left + right, before) >= before:
            if len(left) == 1 == len(right):
                return True
            if len(right) == 1 or len(left) > 1 and rank[left] > rank[right]:
                before, left = rank[left], self.halves(left)[1]
            else:
                before, right = rank[right] + 1, self.halves(right)[0]
        return False

    def halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts that were merged last into a token of several bytes."""
        if token not in self.split:
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                _, i = min((self.rank.get(parts[i] + parts[i + 1], len(self.rank)), i) for i in range(len(parts) - 1))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.split[token] = parts[0], parts[1]
        return self.split[token]


def read_ranks(path: str) -> bytes:
    """The rank file of a vocabulary (a token in base64 and its rank a line), for ``encoder``."""
    with open(path, "rb") as file:
        return file.read()


def ranks_of(rank_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


_ENCODERS: dict[int, ByteBpe] = {}


def encoder(ranks) -> ByteBpe:
    """This worker's encoder for a broadcast rank file; kept between tasks."""
    if (key := hash(ranks.value)) not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = ByteBpe(ranks.value)
    return _ENCODERS[key]


def lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*values, np.empty(0, np.int32)])))


def encode(spark: SparkSession, docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", carried: tuple[str, ...] = ()) -> DataFrame:
    """Token ids of every text: the id column, the ``carried`` ones and ``token_ids`` array<int>.

    ``rank_file`` is read here and sent to the workers. Special tokens are ordinary text.
    A null or empty text has no tokens. Rows keep their partitions; nothing is shuffled.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file))

    names = [id_col, *carried]
    texts = docs.select(*names, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(ranks)
        for part in parts(batches):
            ids = lists([bpe.encode(text) for text in part.columns[-1].to_pylist()])
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], [*names, "token_ids"])

    return texts.mapInArrow(run, StructType([*texts.schema.fields[:-1], StructField("token_ids", ArrayType(IntegerType()))]))


def decode(spark: SparkSession, encoded: DataFrame, rank_file: str, ids_col: str = "token_ids") -> DataFrame:
    """Adds ``decoded`` (binary), the bytes of the token ids; a null array has none.

    Bytes, as a sequence of tokens may end within a character.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file))

    @F.arrow_udf("binary")
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = {rank: token for token, rank in ranks_of(ranks.value).items()}.__getitem__
        for ids in batches:
            yield pa.array([b"".join(map(token, x.values.to_numpy().tolist())) if x.is_valid else b"" for x in ids], pa.binary())

    return encoded.withColumn("decoded", joined(ids_col))
