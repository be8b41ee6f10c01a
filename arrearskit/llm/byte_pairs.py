"""Byte-level BPE: texts to token ids and back.

A text is split by the vocabulary's pattern.  Within a piece, a segment tree over
the byte positions holds the rank of the pair of tokens that begins at each of
them; its root is the leftmost pair of the lowest rank.  A merge changes three
positions (the pair itself, the one before and the token that is gone), each in
logarithmic time, so a piece of a million letters costs no more per byte than a
hundred words.

Ids are stored as little-endian unsigned 32-bit integers, as in token files.

Defined results: a null or empty text has no tokens.  A document is encoded whole;
repeated rows get the same ids.  Letters and numbers are those that the ``regex``
library knows, which for characters younger than Unicode 16 can be more than in
other tokenizer libraries.
"""

from __future__ import annotations

import base64
import struct

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField

from arrearskit.llm.arrow_map import append_columns

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 300_000  # pieces whose ids are kept in a task
SHORT = 40            # characters of the longest piece kept


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a vocabulary file with a base64 token and its rank in each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: the leftmost pair of the lowest rank is merged until no pair is a token."""
    length, rank_of = len(piece), ranks.get
    leaves = 1 << (length - 1).bit_length()
    none = (len(ranks) + 1) * leaves
    # A pair's rank and its position as one number: the smallest has the lowest rank and, of these, lies leftmost.
    tree = [none] * (2 * leaves)
    for at in range(length - 1):
        rank = rank_of(piece[at:at + 2])
        if rank is not None:
            tree[leaves + at] = rank * leaves + at
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    after, before = list(range(1, length + 2)), list(range(-1, length + 1))  # where the neighbouring tokens begin
    while tree[1] != none:
        at = tree[1] % leaves
        gone = after[at]
        end = after[at] = after[gone]
        before[end] = at
        changed = [(gone, none)]
        for left, right in ((at, end), (before[at], at)):
            if left >= 0 and right < length:
                rank = rank_of(piece[left:after[right]])
                changed.append((left, none if rank is None else rank * leaves + left))
            elif left >= 0:
                changed.append((left, none))
        for position, value in changed:
            node = leaves + position
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                node >>= 1
                value = min(value, other)
                if tree[node] == value:
                    break
                tree[node] = value
    ids, at = [], 0
    while at < length:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


class PieceIds(dict):
    """The packed ids of a piece, worked out when it is first asked for."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.ranks.get(data)
        ids = merge_pairs(data, self.ranks) if whole is None else [whole]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = packed
        return packed


def encode_texts(docs: DataFrame, vocabulary: str, pattern: str = SPLIT) -> DataFrame:
    """``docs`` (text) with ``ids`` and ``n_tokens``; the vocabulary file is read here and sent along with the job."""
    pieces = PieceIds(read_ranks(vocabulary))

    def compute(texts: pa.Array) -> list:
        split = regex.compile(pattern).findall
        ids = [b"".join(map(pieces.__getitem__, split(text.as_py() or ""))) for text in texts]
        return [ids, [len(i) // 4 for i in ids]]

    return append_columns(docs, ["text"], [StructField("ids", BinaryType()), StructField("n_tokens", LongType())], compute)


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` (ids) with ``decoded``, the bytes of all tokens; an unknown id is an error."""
    tokens = {rank: token for token, rank in read_ranks(vocabulary).items()}

    def compute(ids: pa.Array) -> list:
        return [[b"".join(map(tokens.__getitem__, np.frombuffer(i.as_py() or b"", "<u4").tolist())) for i in ids]]

    return append_columns(encoded, ["ids"], [StructField("decoded", BinaryType())], compute)
