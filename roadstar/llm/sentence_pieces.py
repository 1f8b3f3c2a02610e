"""Encode texts into the pieces of a SentencePiece BPE model, and decode them.

All pieces are found in a block of texts at once.  The segments of the block (a
run of spaces with the word after it) that the task has not met before are laid end to end and
indexed by a suffix array, in which a binary search for each piece gives the
range of all its occurrences.  Every occurrence is an edge from its first to
its last character.  The edges are sorted by where they end and relaxed in
that order: an edge extends the encoding that reaches its start if byte-pair
merging would leave the two neighbouring pieces as they are.  That condition
admits one encoding, the one that merging pair by pair gives.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from roadstar.llm import textblocks as tb
from roadstar.llm.repeated_passages import RollingHash
from roadstar.llm.tables import read_table

SPACE = "▁".encode()
_CUT, _HIGH = 0xFE, b"\xff"  # bytes that UTF-8 never uses
_START, _NONE = -2, -1
KNOWN_PAIRS = 1_000_000
"""Neighbours whose verdict a task keeps; beyond that it starts anew."""
KNOWN_SEGMENTS = 1_000_000
"""Segments whose encoding a task keeps; beyond that it starts anew."""
BLOCK_BYTES = 1 << 18


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass
class Pieces:
    """A model's text pieces with their ids, best first, and the id of byte 0 for characters without a piece."""

    texts: list[str]
    ids: np.ndarray
    first_byte: int
    _ranks: dict[str, int] = field(default_factory=dict)
    _apart: dict[int, bool] = field(default_factory=dict)
    _known: list[tuple[np.ndarray, pa.ListArray]] = field(default_factory=list)
    _merges: dict[str, tuple | None] = field(default_factory=dict)
    _sorted: list[tuple] = field(default_factory=list)

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        """Read the model on the driver; executors get the pieces, not the file."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        plain.sort(key=lambda i: (-model.get_score(i), i))
        texts = [model.id_to_piece(i) for i in plain]
        if any("▁" in t.lstrip("▁") for t in texts) or not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError("pieces must not span words, and characters without a piece need byte pieces")
        return cls(texts, np.array(plain, np.int32), model.piece_to_id("<0x00>"))

    def __getstate__(self):
        return {"texts": self.texts, "ids": self.ids, "first_byte": self.first_byte, "_ranks": {}, "_apart": {}, "_known": [], "_merges": {}, "_sorted": []}

    def sorted_bytes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
        """Pieces in the order of their bytes, the smallest and largest text that begins with each, and the characters of every piece."""
        if not self._sorted:
            raw = [t.encode() for t in self.texts]
            width = max(map(len, raw))
            least = np.array(raw)
            order = np.argsort(least)
            self._sorted.append((order, least[order], np.array([r + _HIGH * (width - len(r)) for r in raw])[order], np.array([len(t) for t in self.texts]), width))
        return self._sorted[0]

    def merges(self, text: str) -> tuple[list[int], list[str], list[str]] | None:
        """Byte-pair merging of a piece: the ranks of its merges, and the first and last part before each and after the last.

        The best neighbours are joined first, the leftmost of equal ones.  None if the piece never comes about.
        """
        if text not in self._merges:
            ranks = self._ranks or self._ranks.update((t, i) for i, t in enumerate(self.texts)) or self._ranks
            parts, order, first, last = list(text), [], [text[0]], [text[-1]]
            while len(parts) > 1:
                rank, i = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == len(ranks):
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
                order.append(rank)
                first.append(parts[0])
                last.append(parts[-1])
            self._merges[text] = (order + [len(ranks)], first, last) if len(parts) == 1 else None
        return self._merges[text]

    def stays_apart(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` ends with these two.

        Both sides merge as they do alone until their neighbouring parts are the best to join.
        """
        a, b = self.merges(left), self.merges(right)
        if a is None or b is None:
            return False
        i, j, end = 0, 0, len(self.texts)
        while True:
            own, other, across = a[0][i], b[0][j], self._ranks.get(a[2][i] + b[1][j], end)
            if across < own and across <= other and across < end:
                return False
            if own == other == end:
                return True
            i, j = (i + 1, j) if own <= other else (i, j + 1)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of neighbouring pieces as it is."""
        pairs, which = np.unique(left * len(self.texts) + right, return_inverse=True)
        if len(self._apart) > KNOWN_PAIRS:
            self._apart.clear()
        out = np.empty(len(pairs), bool)
        for n, pair in enumerate(pairs.tolist()):
            if (known := self._apart.get(pair)) is None:
                a, b = (self.texts[i] for i in divmod(pair, len(self.texts)))
                known = self._apart[pair] = self.stays_apart(a, b)
            out[n] = known
        return out[which]


def _segments(block: tb.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The block's bytes with marked spaces, where segments start, and how many each text has."""
    texts = [block.data[a:b].tobytes() for a, b in zip(block.offsets, block.offsets[1:])]
    marked = [SPACE + t.replace(b" ", SPACE) if t else b"" for t in texts]
    data = np.frombuffer(b"".join(marked) + b"\0\0\0", np.uint8)
    offsets = np.append(0, np.cumsum([len(t) for t in marked]))
    space = (data[:-2] == SPACE[0]) & (data[1:-1] == SPACE[1]) & (data[2:] == SPACE[2])
    starts = np.flatnonzero(space)
    after_space = np.zeros(len(starts), bool)
    after_space[1:] = starts[1:] - starts[:-1] == len(SPACE)
    starts = np.union1d(starts[~after_space], offsets[:-1][np.diff(offsets) > 0])
    return data[:-3], starts, np.diff(np.searchsorted(starts, offsets))


def _suffix_array(data: np.ndarray, places: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of the ``width`` bytes that follow them, and those bytes."""
    padded = np.append(data, np.full(width, _CUT, np.uint8))
    keys = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, width)[places]).view(f"S{width}").ravel()
    order = np.argsort(keys, kind="stable")
    return order, keys[order]


def encode_segments(segments: list[bytes], pieces: Pieces) -> pa.ListArray:
    """Piece ids of each segment."""
    data = np.frombuffer(b"".join(s + bytes([_CUT]) for s in segments), np.uint8)
    characters = np.flatnonzero((data & 0xC0) != 0x80)
    cuts = np.flatnonzero(data[characters] == _CUT)
    first = np.append(0, cuts[:-1] + 1)
    in_order, least, most, sizes, width = pieces.sorted_bytes()
    order, keys = _suffix_array(data, characters, width)
    low = np.searchsorted(keys, least)
    n = np.searchsorted(keys, most, side="right") - low
    piece = np.repeat(in_order, n)
    start = order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]
    covered = np.zeros(len(characters), bool)
    covered[start[sizes[piece] == 1]] = True
    covered[cuts] = True
    bare = np.flatnonzero(~covered)
    unknown = len(pieces.texts)
    piece, start = np.append(piece, np.full(len(bare), unknown)), np.append(start, bare)
    end = start + np.append(sizes, 1)[piece]
    depth = end - first[np.searchsorted(cuts, start)]
    by_end = np.argsort(depth, kind="stable")
    piece, start, end = piece[by_end], start[by_end], end[by_end]
    edges = np.append(0, np.cumsum(np.bincount(depth)))
    last, back = np.full(len(characters) + 1, _NONE), np.zeros(len(characters) + 1, np.int64)
    last[first] = _START
    for a, b in zip(edges, edges[1:]):
        before = last[start[a:b]]
        good = before != _NONE
        check = np.flatnonzero((before >= 0) & (before != unknown) & (piece[a:b] != unknown))
        good[check] = pieces.stay_apart(before[check], piece[a:b][check])
        last[end[a:b][good]] = piece[a:b][good]
        back[end[a:b][good]] = start[a:b][good]
    # Walk back from the end of every segment at once; a place is on the path or not.
    used = np.zeros(len(characters) + 1, bool)
    at = cuts[cuts > first]
    while len(at):
        used[at] = True
        at = back[at]
        at = at[last[at] != _START]
    ends = np.flatnonzero(used)
    bytes_of = np.diff(np.append(characters, len(data)))
    spread = np.where(last[ends] == unknown, bytes_of[back[ends]], 1)
    ids = np.repeat(np.append(pieces.ids, 0)[last[ends]], spread)
    owner = np.repeat(np.searchsorted(cuts, ends), spread)
    loose = np.repeat(last[ends] == unknown, spread)
    inner = np.arange(len(ids)) - np.repeat(np.cumsum(spread) - spread, spread)
    ids[loose] = pieces.first_byte + data[(np.repeat(characters[back[ends]], spread) + inner)[loose]]
    offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=len(segments))))
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))


def encode_different(hashes: np.ndarray, segment: Callable[[int], bytes], pieces: Pieces) -> pa.ListArray:
    """Piece ids of segments with different, sorted hashes; only those that are new to the task are encoded.

    Encodings are kept in sorted runs, each at least twice as long as the next.
    """
    place, found, n = np.full(len(hashes), -1), [], 0
    for known, lists in pieces._known:
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        hit = np.flatnonzero(known[at] == hashes)
        found.append(lists.take(pa.array(at[hit])))
        place[hit] = np.arange(n, n + len(hit))
        n += len(hit)
    if len(new := np.flatnonzero(place < 0)):
        run = hashes[new], encode_segments([segment(i) for i in new.tolist()], pieces)
        found.append(run[1])
        place[new] = np.arange(n, n + len(new))
        if sum(len(known) for known, _ in pieces._known) > KNOWN_SEGMENTS:
            pieces._known.clear()
        while pieces._known and len(pieces._known[-1][0]) < 2 * len(run[0]):
            known, lists = pieces._known.pop()
            both = np.append(known, run[0])
            order = np.argsort(both)
            run = both[order], pa.concat_arrays([lists, run[1]]).take(pa.array(order))
        pieces._known.append(run)
    return pa.concat_arrays(found).take(pa.array(place))


def encode_block(block: tb.Block, pieces: Pieces) -> pa.ListArray:
    """Piece ids of each text of a block."""
    data, starts, counts = _segments(block)
    if not len(starts):
        return pa.array([[]] * block.n_texts, pa.list_(pa.int32()))
    ends = np.append(starts[1:], len(data))
    hashes, one, which = np.unique(RollingHash(data)(starts, ends), return_index=True, return_inverse=True)
    different = encode_different(hashes, lambda i: data[starts[one[i]] : ends[one[i]]].tobytes(), pieces)
    every = different.take(pa.array(which))
    bounds = every.offsets.to_numpy()[np.append(0, np.cumsum(counts))]
    return pa.ListArray.from_arrays(pa.array(bounds - bounds[0]), every.flatten())


def encode(texts: DataFrame, pieces: Pieces, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``pieces``, the ids of each text's pieces; null and empty texts have none."""
    shared = texts.sparkSession.sparkContext.broadcast(pieces)
    schema = texts.select(*keep).schema.add("pieces", ArrayType(IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column(len(keep)), BLOCK_BYTES):
                own = [batch.column(i).slice(block.first_row, block.n_texts) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*own, encode_block(block, shared.value)], names=[*keep, "pieces"])

    return texts.select(*keep, F.col("text").alias("_text")).mapInArrow(run, schema)


def decode(encoded: DataFrame, pieces: Pieces, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``decoded``, the text of each row's ``pieces``.

    The model writes a space and the character U+2581 alike, so the latter
    comes back as a space.  Bytes that form no character become U+FFFD.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)
    schema = encoded.select(*keep).schema.add("decoded", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        table = {own.first_byte + b: bytes([b]) for b in range(256)} | {int(i): t.encode().replace(SPACE, b" ") for i, t in zip(own.ids, own.texts)}
        for batch in batches:
            ids = batch.column(len(keep))
            texts = [b"".join(map(table.__getitem__, row.values.to_numpy().tolist()))[1:].decode(errors="replace") if row.is_valid else "" for row in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(texts, pa.string())], names=[*keep, "decoded"])

    return encoded.select(*keep, "pieces").mapInArrow(run, schema)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every text of ``documents`` encoded and decoded: number and digest of its pieces, and whether it came back."""
    pieces = Pieces.load(default_model_file())
    documents = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = encode(documents.withColumn("digest", F.sha2(F.replace("text", F.lit("▁"), F.lit(" ")), 256)), pieces, ["doc_id", "digest"])
    ids = encoded.select("doc_id", "pieces", F.struct("digest", F.size("pieces").cast("long").alias("n"), F.sha2(F.array_join("pieces", ","), 256).alias("ids")).alias("of"))
    back = decode(ids, pieces, ["doc_id", "of"])
    return back.select("doc_id", F.col("of.n").alias("n_pieces"), F.col("of.ids").alias("pieces_sha256"), (F.sha2("decoded", 256) == F.col("of.digest")).alias("round_trip"))
