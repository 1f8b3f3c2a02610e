"""Align the tokens of two tokenizers, and count which ids stand for each other.

Each text is encoded by a byte-level BPE vocabulary (A) and by a SentencePiece
model (B).  Where tokens of both end at the same byte, the text is cut; the
tokens between two cuts form a group, and every A token of a group is linked to
every B token of it.  The count of an id pair is the number of documents that
hold it linked.

There are at most as many id pairs as the product of both vocabularies,
however large the corpus.  The pairs that occur get a minimal perfect hash: a
function that numbers them 0..n-1 without storing them.  Each task counts its
documents in a dense vector with that numbering, and the vectors are summed as
a tree.  A second pass aligns the documents again and looks up the counts.  The
hash gives a number to any pair, so the numbered pairs are kept for comparison.

Pairs are numbered in shares of ``SHARE_PAIRS``, so that a share's tables always
fit a task.  The number of shares has a bound too, since the pairs have one.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from roadstar.llm import textblocks as tb
from roadstar.llm.tables import read_table, store, store_at
from roadstar.session import remove_folder

SHARE_PAIRS = 4_000_000
"""Id pairs that are numbered together: 32 MB of pairs and as much for their counts."""
BLOCK_BYTES = 1 << 18
"""Texts are encoded, and their tokens aligned, in blocks of about this size."""
CHUNK = 1 << 17
"""Counters of a dense vector that travel as one row."""
BRANCHES = 16
"""Sums of the tree's lower level."""

# How byte-level vocabularies write bytes as characters: printable Latin-1 as it is, the others from U+0100 on.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {chr(b): b for b in _PRINTED} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(_PRINTED)))}

_ID = np.dtype("<u2")
"""Ids are stored in two bytes; larger vocabularies are refused."""

# Contractions, words, numbers, other signs and white space, split before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass
class TokenizerPair:
    """Both vocabularies, with the bytes of every token; read on the driver, used on executors."""

    ranks: dict[bytes, int]
    model: bytes
    a_bytes: list[bytes]
    b_bytes: list[bytes]
    _loaded: list = field(default_factory=list)

    @classmethod
    def load(cls, byte_file: str, piece_file: str) -> TokenizerPair:
        """``byte_file``: byte-level BPE in JSON whose ids follow the order of merges; ``piece_file``: a SentencePiece model."""
        import sentencepiece

        with open(byte_file, encoding="utf-8") as f:
            vocabulary = json.load(f)
        special = {t["content"] for t in vocabulary["added_tokens"]}
        ranks = {bytes(map(_BYTE_OF.__getitem__, t)): i for t, i in vocabulary["model"]["vocab"].items() if t not in special}
        a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            a_bytes[i] = token
        with open(piece_file, "rb") as f:
            model = f.read()
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        of = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
        if max(len(a_bytes), pieces.get_piece_size()) > np.iinfo(_ID).max + 1:
            raise ValueError("vocabularies can have 65,536 tokens at most")
        return cls(ranks, model, a_bytes, [of(i) for i in range(pieces.get_piece_size())])

    @classmethod
    def default(cls) -> TokenizerPair:
        folder = os.environ["TOKENIZER_DIR"]
        return cls.load(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))

    def __getstate__(self):
        return {**self.__dict__, "_loaded": []}

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each text in both vocabularies; none where a tokenizer changes the text."""
        if not self._loaded:
            import sentencepiece
            import tiktoken

            self._loaded += [tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=self.ranks, special_tokens={}), sentencepiece.SentencePieceProcessor(model_proto=self.model)]
        bpe, pieces = self._loaded
        a, b = [], pieces.encode([t or "" for t in texts], num_threads=1)
        for i, text in enumerate(texts):
            whole = f" {text}"
            same = bool(text) and b"".join(map(self.b_bytes.__getitem__, b[i])) == whole.encode()
            a.append(bpe.encode_ordinary(whole) if same else [])
            b[i] = b[i] if same else []
        return a, b


def pack_ids(texts: list[list[int]]) -> pa.BinaryArray:
    """Each text's ids packed into one value, which takes half the room of a list and far less work in Spark."""
    return pa.array([np.array(ids, _ID).tobytes() for ids in texts], pa.binary())


def unpack_ids(column: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Number of ids of each text, and all ids in order."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(len(column), np.int64), np.empty(0, np.int64)
    return np.diff(offsets) // _ID.itemsize, np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(_ID).astype(np.int64)


@dataclass
class Alignment:
    """Tokens of several texts, one text after another, with the number of the group that each is in."""

    a: np.ndarray
    b: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    text: np.ndarray
    """Text of each group."""

    @classmethod
    def of(cls, a: pa.BinaryArray, b: pa.BinaryArray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> Alignment:
        """``a`` and ``b``: packed ids of texts that have equal lengths in both; sizes: bytes of each id."""
        counts, a = unpack_ids(a)
        b = unpack_ids(b)[1]
        a_end, b_end = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])
        ends = np.zeros((2, int(a_end[-1]) + 1 if len(a) else 1), bool)
        ends[0, a_end], ends[1, b_end] = True, True
        a_cut, b_cut = ends[1, a_end], ends[0, b_end]
        return cls(a, b, np.cumsum(a_cut) - a_cut, np.cumsum(b_cut) - b_cut, np.repeat(np.arange(len(counts)), counts)[a_cut])

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Group, A id, B id and number of linked occurrences.

        A group's equal ids are taken together where both sides have several tokens, so long
        repetitive groups give few rows.
        """
        n = len(self.text)
        several = (np.bincount(self.a_group, minlength=n) > 1) & (np.bincount(self.b_group, minlength=n) > 1)

        def side(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            many = several[group]
            keys, times = np.unique((group[many] << 32) | ids[many], return_counts=True)
            group, ids = np.append(group[~many], keys >> 32), np.append(ids[~many], keys & 0xFFFFFFFF)
            times = np.append(np.ones(len(group) - len(keys), np.int64), times)
            order = np.argsort(group, kind="stable") if len(keys) else slice(None)
            return group[order], ids[order], times[order]

        group, a, a_times = side(self.a_group, self.a)
        b_group, b, b_times = side(self.b_group, self.b)
        partners = np.bincount(b_group, minlength=n)
        first = np.cumsum(partners) - partners
        n_links = partners[group]
        other = np.arange(n_links.sum()) - np.repeat(np.cumsum(n_links) - n_links - first[group], n_links)
        return np.repeat(group, n_links), np.repeat(a, n_links), b[other], np.repeat(a_times, n_links) * b_times[other]


class PerfectHash:
    """Numbers 0..n-1 for ``keys`` (different unsigned 64-bit values).

    Keys that no other key shares a bit with are settled; the rest try again in
    the next, smaller level.  A key's number is how many bits are set before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        settled = 0
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            places = self._places(keys, len(self.levels), size)
            alone = np.bincount(places, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view("<u8")
            before = settled + np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.levels.append((size, words, before))
            settled += int(alone.sum())
            keys = keys[~alone[places]]
        self.size = settled

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (tb.mix(keys + np.uint64((level + 1) << 50)) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; a key that wasn't given before gets any number or -1."""
        out = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, (size, words, before) in enumerate(self.levels):
            places = self._places(keys[left], level, size)
            word, bit = words[places >> 6], (places & 63).astype(np.uint64)
            found = (word >> bit) & np.uint64(1) == 1
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[found]] = (before[places >> 6] + np.bitwise_count(lower))[found]
            left = left[~found]
        return out


class NumberedPairs:
    """A share of the id pairs with their numbers; finds pairs and tells others apart."""

    def __init__(self, pairs: np.ndarray):
        self.hash = PerfectHash(pairs)
        self.pairs = np.empty(len(pairs), np.uint64)
        self.pairs[self.hash(pairs)] = pairs

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``pairs`` belong to the share, and their numbers."""
        numbers = self.hash(pairs)
        known = np.flatnonzero((numbers >= 0) & (self.pairs[numbers] == pairs)) if len(self.pairs) else np.empty(0, np.int64)
        return known, numbers[known]


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a.astype(np.uint64) << np.uint64(32)) | b.astype(np.uint64)


def _sizes(tokens: list[bytes]) -> np.ndarray:
    return np.array([len(t) for t in tokens])


def encode_both(documents: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """(doc_id, a, b, pairs): both encodings; ``pairs`` are id pairs that the text's task met for the first time."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizers)
    schema = documents.select("doc_id").schema.add("a", "binary").add("b", "binary").add("pairs", ArrayType(LongType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_sizes, b_sizes = _sizes(shared.value.a_bytes), _sizes(shared.value.b_bytes)
        met = np.empty(0, np.uint64)
        for batch in batches:
            for block in tb.blocks(batch.column(1), BLOCK_BYTES):
                a, b = map(pack_ids, shared.value.encode(batch.column(1).slice(block.first_row, block.n_texts).to_pylist()))
                _, of_a, of_b, _ = Alignment.of(a, b, a_sizes, b_sizes).links()
                new = np.setdiff1d(_pair(of_a, of_b), met)
                met = np.union1d(met, new) if len(met) < SHARE_PAIRS else new
                lists = pa.ListArray.from_arrays(pa.array([0] + [len(new)] * block.n_texts, pa.int32()), pa.array(new.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, block.n_texts), a, b, lists], names=["doc_id", "a", "b", "pairs"])

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _aligned(encoded: DataFrame, tokenizers: TokenizerPair, work: Callable[[Iterator[tuple[pa.RecordBatch, Alignment]]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """Align encoded texts again and hand them to ``work``; a and b are the last two columns."""
    a_sizes, b_sizes = _sizes(tokenizers.a_bytes), _sizes(tokenizers.b_bytes)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
        for batch in batches:
            tokens = np.append(0, np.cumsum(unpack_ids(batch.column(batch.num_columns - 2))[0]))
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(tokens, tokens[first] + BLOCK_BYTES)) - 1)
                part = batch.slice(first, last - first)
                yield part, Alignment.of(*part.columns[-2:], a_sizes, b_sizes)
                first = last

    return encoded.mapInArrow(lambda batches: work(parts(batches)), schema)


def _sum_vectors(vectors: DataFrame, keys: list[str]) -> DataFrame:
    """Add up the dense vectors of equal ``keys``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for key, group in groupby(rows, key=lambda r: r[:-1]):
            total = np.frombuffer(next(group)[-1], np.int64).copy()
            for row in group:
                total += np.frombuffer(row[-1], np.int64)
            yield pa.RecordBatch.from_arrays([*(pa.array([k], pa.int32()) for k in key), pa.array([total.tobytes()])], names=[*keys, "counts"])

    return vectors.repartition(*keys).sortWithinPartitions(*keys).select(*keys, "counts").mapInArrow(run, ", ".join(f"{k} int" for k in keys) + ", counts binary")


def count_documents(encoded: DataFrame, tokenizers: TokenizerPair, pairs: NumberedPairs) -> np.ndarray:
    """For each numbered pair, how many documents hold it linked."""
    shared = encoded.sparkSession.sparkContext.broadcast(pairs)
    n = len(pairs.pairs)

    def count(parts: Iterator[tuple[pa.RecordBatch, Alignment]]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n, np.int64)
        for _, found in parts:
            group, a, b, _ = found.links()
            known, numbers = shared.value.find(_pair(a, b))
            np.add.at(total, np.unique(found.text[group[known]] * n + numbers) % n, 1)
        branch = TaskContext.get().partitionId() % BRANCHES
        for i in range(0, n, CHUNK):
            yield pa.RecordBatch.from_arrays([pa.array([i // CHUNK], pa.int32()), pa.array([branch], pa.int32()), pa.array([total[i : i + CHUNK].tobytes()])], names=["chunk", "branch", "counts"])

    vectors = _aligned(encoded.select("a", "b"), tokenizers, count, "chunk int, branch int, counts binary")
    summed = _sum_vectors(_sum_vectors(vectors, ["chunk", "branch"]), ["chunk"]).toArrow().sort_by("chunk")
    return np.frombuffer(b"".join(summed.column("counts").to_pylist()), np.int64)


def write_groups(found: Alignment, n_texts: int, written: list[str]) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``; ``written`` has every id with each of the signs ``,|;``."""
    n = len(found.text)
    a_last, b_last = np.append(found.a_group[1:], n) != found.a_group, np.append(found.b_group[1:], n) != found.b_group
    a_before = np.append(0, np.cumsum(np.bincount(found.a_group, minlength=n)))
    b_before = np.append(0, np.cumsum(np.bincount(found.b_group, minlength=n)))
    ids = np.empty(len(found.a) + len(found.b), np.int64)
    # A group's A tokens come first, then its B tokens; each id is followed by the sign after it.
    ids[np.arange(len(found.a)) + b_before[found.a_group]] = found.a * 3 + a_last
    ids[np.arange(len(found.b)) + a_before[found.b_group + 1]] = found.b * 3 + 2 * b_last
    ends = np.searchsorted(found.text, np.arange(n_texts + 1))
    ends = a_before[ends] + b_before[ends]
    return ["".join(map(written.__getitem__, ids[a:b].tolist()))[:-1] for a, b in zip(ends, ends[1:])]


def compare_tokenizers(documents: DataFrame, tokenizers: TokenizerPair, share_pairs: int = SHARE_PAIRS) -> DataFrame:
    """Per document, how its tokens align and how common its links are in all documents.

    (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256):
    ``n_links`` counts linked occurrences, ``count_sum`` adds up the counts of
    their id pairs, and ``n_best`` is how many are of a pair that no other pair
    of the same A id exceeds.  ``groups_sha256`` is a digest of the groups.

    Texts that are null or empty, or that a tokenizer changes, have no tokens:
    zeros and an empty digest.  Every row is a document of its own, whatever
    its doc_id.
    """
    spark = documents.sparkSession
    path, encoded = store_at(encode_both(documents, tokenizers), "encoded")
    pairs = store(encoded.select(F.explode("pairs").alias("pair")).distinct(), "id-pairs")
    n_shares = max(1, -(-pairs.count() // share_pairs))
    share = F.pmod(F.xxhash64("pair"), F.lit(n_shares))
    best = np.zeros(len(tokenizers.a_bytes), np.int64)
    tables = []
    for i in range(n_shares):
        own = NumberedPairs(_unsigned(pairs.where(share == i).toArrow(), "pair"))
        counts = count_documents(encoded, tokenizers, own)
        np.maximum.at(best, (own.pairs >> np.uint64(32)).astype(np.int64), counts)
        tables.append(store(spark.createDataFrame(pa.table({"pair": own.pairs.view(np.int64), "n": counts})), "pair-counts"))
    zero = F.lit(0).cast("long")
    rows = encoded.select("doc_id", zero.alias("n_best"), zero.alias("count_sum"), "a", "b")
    for table in tables[:-1]:
        before, (path, rows) = path, store_at(_add_counts(rows, tokenizers, table, best, last=False), "encoded")
        remove_folder(spark, before)
    return _add_counts(rows, tokenizers, tables[-1], best, last=True)


def _unsigned(table: pa.Table, column: str) -> np.ndarray:
    return table.column(column).to_numpy().astype(np.int64).view(np.uint64)


def _add_counts(rows: DataFrame, tokenizers: TokenizerPair, pair_counts: DataFrame, best: np.ndarray, last: bool) -> DataFrame:
    """Add what a share of the pairs gives to ``n_best`` and ``count_sum``; with the last one, describe the groups."""
    table = pair_counts.toArrow()
    pairs = NumberedPairs(_unsigned(table, "pair"))
    counts = np.zeros(len(pairs.pairs), np.int64)
    counts[pairs.hash(_unsigned(table, "pair"))] = table.column("n").to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast((pairs, counts, best))
    schema, n_ids = rows.schema, max(len(tokenizers.a_bytes), len(tokenizers.b_bytes))
    if last:
        schema = rows.select("doc_id").schema
        for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"):
            schema = schema.add(name, "long")
        schema = schema.add("groups_sha256", "string")

    def look_up(parts: Iterator[tuple[pa.RecordBatch, Alignment]]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        written = [f"{i}{sign}" for i in range(n_ids) for sign in ",|;"] if last else []
        for part, found in parts:
            group, a, b, times = found.links()
            known, numbers = pairs.find(_pair(a, b))
            count, text = counts[numbers], found.text[group]
            total = np.zeros((3, part.num_rows), np.int64)
            np.add.at(total[0], text[known], times[known] * (count == best[a[known]]))
            np.add.at(total[1], text[known], times[known] * count)
            sums = [pa.array(part.column(k + 1).to_numpy() + total[k]) for k in (0, 1)]
            if not last:
                yield pa.RecordBatch.from_arrays([part.column(0), *sums, *part.columns[3:]], names=part.schema.names)
                continue
            np.add.at(total[2], text, times)
            n_a, n_b = (pa.array(unpack_ids(part.column(k))[0].astype(np.int64)) for k in (3, 4))
            digests = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in write_groups(found, part.num_rows, written)]
            yield pa.RecordBatch.from_arrays([part.column(0), n_a, n_b, pa.array(np.bincount(found.text, minlength=part.num_rows)), pa.array(total[2]), *sums, pa.array(digests, pa.string())], names=schema.names)

    return _aligned(rows, tokenizers, look_up, schema)


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies align in every text of ``documents``."""
    return compare_tokenizers(read_table(spark, folder, "documents"), TokenizerPair.default())
