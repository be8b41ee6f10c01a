"""Pack documents into training sequences next to what they resemble.

Related documents first come together.  Each document is tokenised once and gives
a few terms, the runs of four tokens with the lowest hashes.  Terms that several
documents have, but not very many, are counted over the whole corpus.  A document
goes to the place of its first such term, so documents that share passages meet,
wherever they were stored.  The order is cut by range, so a large group of copies
spreads over as many tasks as it needs.

What lies together is gathered into shards of bounded size.  Each shard has a BM25
inverted index over pairs of neighbouring tokens.  A seed document opens a window,
the index returns unused neighbours, best first, and they fill the window greedily.
A document that does not fit is cut, and its rest opens the next window, so windows
are full.  What is left at a shard's end is cut into sequences whose lengths are
powers of two, which need no padding.

The index holds every pair of every document of its shard, so its neighbours are
those of a full comparison.  A document that no seed retrieves is packed as a seed
or filler in its turn: each token lies in exactly one piece.

Defined results: a null or empty text is the single end token; documents that
repeat are packed one by one; a row with a null id is packed like any other.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearskit.session import materialize

LENGTH = 2048
END_TOKEN = 1
SHARD_TOKENS = 1_000_000  # a shard is closed when it holds so many tokens
K1, B = 1.2, 0.75
RUN, TERMS = 4, 16  # tokens in a term (four ids fill 64 bits), and terms a document is placed by
RARE = 100  # a term of more documents says little; in large corpora, one that has over a COMMON-th of all places
COMMON = 10_000

_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = "<|endoftext|>"


def load_tokenizer(folder: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary ``byte_bpe_50k`` of a folder; it gives the same ids as the file for tokenizers."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={_SPECIAL: len(ranks)})


def tokenize(tokenizer: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Token ids of a text and the end token."""
    if not text:
        return np.array([END_TOKEN], np.uint32)
    ids = tokenizer.encode_to_numpy(text, allowed_special={_SPECIAL} if _SPECIAL in text else set(), disallowed_special=())
    return np.append(ids, np.uint32(END_TOKEN)).astype(np.uint32)


class Bm25Index:
    """Inverted index of one shard over all pairs of neighbouring tokens; ``documents`` are arrays of token ids."""

    def __init__(self, documents: list[np.ndarray]) -> None:
        sizes = np.array([len(d) for d in documents])
        ids = np.concatenate(documents).astype(np.uint64)
        owner = np.repeat(np.arange(len(documents), dtype=np.uint64), sizes)
        inner = owner[:-1] == owner[1:]
        # Token ids have 16 bits: sorting pair and document as one number gives the postings of each pair in turn.
        keys = np.sort((ids[:-1] << np.uint64(48) | ids[1:] << np.uint64(32) | owner[:-1])[inner])
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
        count = np.diff(np.r_[first, len(keys)])
        pair, doc = keys[first] >> np.uint64(32), (keys[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        among = np.diff(np.r_[np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]][:len(pair)]), len(pair)])
        shared = np.repeat(among, among) > 1  # a pair of one document finds no neighbour
        among, count, self.doc = among[among > 1], count[shared], doc[shared]
        rarity = np.repeat(np.log1p((len(documents) - among + 0.5) / (among + 0.5)), among)
        self.weight = rarity * count * (K1 + 1) / (count + K1 * (1 - B + B * sizes[self.doc] / sizes.mean()))
        self.begin = np.r_[0, np.cumsum(among)]
        self.steps = np.arange(len(self.doc))
        self.terms = np.repeat(np.arange(len(among)), among)[np.argsort(self.doc.astype(np.min_scalar_type(len(documents))), kind="stable")]
        self.first = np.r_[0, np.cumsum(np.bincount(self.doc, minlength=len(documents)))]

    def neighbours(self, seed: int, used: np.ndarray) -> np.ndarray:
        """Unused documents that share pairs with the seed, by falling score, then by position."""
        terms = self.terms[self.first[seed]:self.first[seed + 1]]
        size = self.begin[terms + 1] - self.begin[terms]
        at = np.repeat(self.begin[terms] - (np.cumsum(size) - size), size)
        at += self.steps[:len(at)]
        score = np.bincount(self.doc.take(at), self.weight.take(at), minlength=len(used))
        found = np.flatnonzero((score > 0) & ~used)
        return found[np.argsort(-score[found], kind="stable")]


def pack(documents: list[np.ndarray], index: Bm25Index, length: int = LENGTH) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, tokens, sequence, offset) that fill sequences of ``length`` tokens one after another."""
    used = np.zeros(len(documents), bool)
    pieces, sequence, offset, turn = [], 0, 0, 0
    queue: list[int] = []
    while True:
        while queue and used[queue[-1]]:
            queue.pop()
        if queue:
            doc = queue.pop()
        else:
            while turn < len(documents) and used[turn]:
                turn += 1
            if turn == len(documents):
                return pieces
            doc = turn
        used[doc] = True
        start, total = 0, len(documents[doc])
        opened = offset == 0
        while start < total:
            size = min(total - start, length - offset)
            pieces.append((doc, start, size, sequence, offset))
            start, offset = start + size, offset + size
            if offset == length:
                sequence, offset, opened = sequence + 1, 0, True
        if offset and (opened or not queue):  # this document opened the window: its neighbours come next
            queue = index.neighbours(doc, used)[::-1].tolist()


def cut_rest(pieces: list[tuple], length: int = LENGTH) -> list[tuple]:
    """Cut the last, unfilled sequence into sequences whose lengths are powers of two."""
    if not pieces or pieces[-1][4] + pieces[-1][2] == length:
        return pieces
    last = pieces[-1][3]
    rest = pieces[-1][4] + pieces[-1][2]
    done, sequence, offset = [p for p in pieces if p[3] < last], last, 0
    room = 1 << (rest.bit_length() - 1)
    for doc, start, size, _, _ in pieces[len(done):]:
        while size:
            taken = min(size, room - offset)
            done.append((doc, start, taken, sequence, offset))
            start, size, offset, rest = start + taken, size - taken, offset + taken, rest - taken
            if offset == room and rest:
                sequence, offset, room = sequence + 1, 0, 1 << (rest.bit_length() - 1)
    return done


PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def place_terms(ids: np.ndarray) -> np.ndarray:
    """The lowest hashes of a document's runs of tokens, in order; none if it is shorter than a run."""
    runs = np.zeros(max(len(ids) - RUN + 1, 0), np.uint64)
    for i in range(RUN):
        runs = runs << np.uint64(16) | ids[i:i + len(runs)].astype(np.uint64)
    runs *= np.uint64(0x9E3779B97F4A7C15)
    runs ^= runs >> np.uint64(29)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    runs = (runs ^ runs >> np.uint64(32)).view(np.int64)
    few = np.unique(np.partition(runs, 4 * TERMS)[:4 * TERMS]) if len(runs) > 4 * TERMS else np.unique(runs)
    return (few if len(few) >= TERMS or len(runs) <= 4 * TERMS else np.unique(runs))[:TERMS]


def _tokenized(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """(row, doc_id, ids, terms) of every document; ``row`` is a number of its own, ids are compressed 16-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, compressor = load_tokenizer(tokenizer_dir), zstandard.ZstdCompressor(level=1)
        row = TaskContext.get().partitionId() << 32
        for batch in batches:
            copies, made = {}, []
            for text in batch.column(1):
                text = text.as_py()
                if text not in copies:
                    ids = tokenize(tokenizer, text).astype("<u2")
                    copies[text] = compressor.compress(ids.tobytes()), place_terms(ids)
                made.append(copies[text])
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + len(made)), pa.int64()), batch.column(0).cast(pa.int64()),
                 pa.array([ids for ids, _ in made], pa.binary()), pa.array([terms for _, terms in made], pa.list_(pa.int64()))],
                names=["row", "doc_id", "ids", "terms"])
            row += len(made)

    return docs.select("doc_id", "text").mapInArrow(run, "row long, doc_id long, ids binary, terms array<long>")


def bring_together(tokenized: DataFrame) -> DataFrame:
    """(doc_id, ids), ordered so that documents with a rare term in common lie next to each other."""
    terms = tokenized.select("row", F.explode("terms").alias("term"))
    counts = terms.groupBy("term").count()
    places = tokenized.agg(F.sum(F.size("terms"))).first()[0] or 0
    limit = max(RARE, places // COMMON)
    common = counts.where(F.col("count") > limit)  # at most COMMON terms can have so many places each
    shared = counts.where(F.col("count").between(2, limit))
    homes = (terms.join(F.broadcast(common), "term", "left_anti").join(shared, "term", "left_semi")
             .groupBy("row").agg(F.min("term").alias("home")))
    # Copies whose terms are all common still agree on the first one.
    first = F.coalesce(F.try_element_at("terms", F.lit(1)), F.lit(0)).alias("first")
    return (tokenized.select("row", "doc_id", "ids", first).join(homes, "row", "left")
            .select("doc_id", "ids", "row", F.coalesce("home", "first").alias("home"))
            .repartitionByRange("home", "row").sortWithinPartitions("home", "row").select("doc_id", "ids"))


def pack_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """The pieces of all documents (doc_id, text): where each lies, and the CRC-32 of its ids as little-endian integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, decompressor = TaskContext.get().partitionId() << 32, zstandard.ZstdDecompressor()
        ids, documents, held = [], [], 0
        for batch in batches:
            for doc_id, tokens in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(doc_id)
                documents.append(np.frombuffer(decompressor.decompress(tokens.as_py()), "<u2"))
                held += len(documents[-1])
                if held >= SHARD_TOKENS:
                    made, sequence = _shard(ids, documents, sequence)
                    yield made
                    ids, documents, held = [], [], 0
        if ids:
            yield _shard(ids, documents, sequence)[0]

    return bring_together(materialize(_tokenized(docs, tokenizer_dir), "token_ids")).mapInArrow(run, PIECES)


def _shard(ids: list, documents: list[np.ndarray], sequence: int) -> tuple[pa.RecordBatch, int]:
    pieces = cut_rest(pack(documents, Bm25Index(documents)))
    doc, start, size, number, offset = (np.array(c, np.int64) for c in zip(*pieces, strict=True))
    sums = [zlib.crc32(documents[d][s:s + n].astype("<u4", copy=False)) for d, s, n, _, _ in pieces]
    total = np.array([len(d) for d in documents])[doc]
    columns = [pa.array(ids, pa.int64()).take(pa.array(doc)), start, size, np.array(sums, np.int64), total, number + sequence, offset]
    names = [c.split()[0] for c in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names), sequence + int(number.max()) + 1
