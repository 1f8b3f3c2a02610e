"""Find and cut passages of at least ``min_bytes`` bytes that occur more than once.

A suffix array of a whole corpus fits no single task, so the corpus is cut
into many small ones.  Every ``min_bytes`` long string contains an anchor: the
run of bytes, a quarter as long, with the smallest hash.  Equal strings have equal
anchors at equal places, so all copies of a repeated string meet under their
anchor.  Where a string holds its anchor several times, the first one is enough;
so the bytes before an anchor count only back to the last equal anchor, and a
passage that repeats a few bytes over and over has few different surroundings.
For each anchor the bytes around its occurrences are compared:

* occurrences whose whole surroundings are equal are known to be repeated from
  their hashes alone, however many there are;
* the different surroundings of an anchor are sorted by what follows it, which
  makes a sparse suffix array with its common-prefix lengths.  A stack scan
  lists the array's common-prefix intervals, and inside an interval the bytes
  before the anchor are examined: occurrences that agree far enough to the
  left form a maximal repeat, with all of its occurrences;
* an anchor with very many different surroundings is not given to one task.
  The hashes of its strings are counted by a distributed aggregation instead,
  with the same result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from roadstar.llm import textblocks as tb
from roadstar.llm.tables import read_table, store

ANCHOR_SHARE = 4
"""An anchor is this part of the shortest passage: shorter anchors are fewer, but less particular."""

GROUP_CONTEXTS = 20_000
"""An anchor with more different surroundings than this is counted, not sorted, for bounded memory."""

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = tb.mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class RollingHash:
    """Hashes of any byte ranges of one array, from running sums."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(20, int(len(data)).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _powers(_BASE, size)[: len(data)], out=self.sums[1:])
        self.back = _powers(_BASE_INVERSE, size)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return tb.mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over ``width`` values from each place; the last ones see fewer."""
    out, have = values.copy(), 1
    while have < width:
        step = min(have, width - have)
        if step < len(out):
            out[:-step] = pick(out[:-step], out[step:])
        have += step
    return out


def find_anchors(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> dict[str, np.ndarray]:
    """The anchors in a block of texts.

    ``left`` is how many bytes before the anchor count, ``around`` the hash of
    the anchor with its surroundings.  Equal neighbours whose surroundings
    overlap are one entry: the first is at ``place``, the last ``stretch``
    bytes further on.
    """
    run = min_bytes // ANCHOR_SHARE
    reach = min_bytes - run
    n = len(data)
    rolling = RollingHash(data)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    room = ends - np.arange(n)
    hashes = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    fits = np.flatnonzero(room >= run)
    hashes[fits] = rolling(fits, fits + run)
    least = sliding(hashes, reach + 1, np.minimum)
    least[room < min_bytes] = 0
    chosen = sliding(least[::-1], reach + 1, np.maximum)[::-1]
    places = np.flatnonzero((chosen == hashes) & (room >= run))
    text = np.searchsorted(offsets, places, side="right") - 1
    left = np.minimum(places - offsets[text], reach)
    right = np.minimum(ends[places] - places - run, reach)
    order = np.lexsort((places, hashes[places], text))
    one, other = order[:-1], order[1:]
    again = (text[one] == text[other]) & (hashes[places[one]] == hashes[places[other]])
    left[other[again]] = np.minimum(left[other], places[other] - places[one] - 1)[again]
    enough = left + run + right >= min_bytes
    text, places, left, right = text[enough], places[enough], left[enough], right[enough]
    around = rolling(places - left, places + run + right)
    around = tb.mix(around + (left * (reach + 1) + right).astype(np.uint64))
    new = np.ones(len(places), bool)
    new[1:] = (text[1:] != text[:-1]) | (around[1:] != around[:-1]) | (hashes[places[1:]] != hashes[places[:-1]]) | (places[1:] - left[1:] > places[:-1] + run + right[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(places))[: len(first)] - 1
    return {"text": text[first], "place": places[first] - offsets[text[first]], "stretch": places[last] - places[first], "left": left[first], "anchor": hashes[places[first]], "around": around[first]}


def anchors(documents: DataFrame, min_bytes: int) -> DataFrame:
    """(doc_id, place, stretch, left, anchor, around) for each anchor of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for block in tb.blocks(batch.column(1), 1 << 20):
                found = find_anchors(block.data, block.offsets, min_bytes)
                rows = ids.take(pa.array(found.pop("text") + block.first_row))
                yield pa.RecordBatch.from_arrays([rows, *(pa.array(c.view(np.int64)) for c in found.values())], names=["doc_id", *found])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, place long, stretch long, left long, anchor long, around long")


def common_length(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low + 1 < high:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def prefix_intervals(lengths: list[int]) -> Iterator[tuple[int, int, int]]:
    """Intervals (length, first, last) of a sorted list whose neighbours share ``lengths`` bytes."""
    stack = [(0, 0)]
    for i, length in enumerate([*lengths, -1], 1):
        first = i - 1
        while stack and stack[-1][0] > length:
            shared, first = stack.pop()
            if i - 1 > first:
                yield shared, first, i - 1
        if length >= 0 and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def repeat_extents(after: list[bytes], before: list[bytes], reach: int) -> tuple[list[int], list[int]]:
    """How far left and right of the anchor each occurrence is repeated; -1 if it isn't.

    ``after`` is sorted; ``before`` holds the bytes before the anchor, backwards.
    An occurrence counts where it shares at least ``reach`` bytes in all with another.
    """
    left, right = [-1] * len(after), [-1] * len(after)
    shared = [common_length(a, b) for a, b in zip(after, after[1:])]
    for length, first, last in prefix_intervals(shared):
        need = reach - length
        alike = defaultdict(list)
        for i in range(first, last + 1):
            if len(before[i]) >= need:
                alike[before[i][:need]].append(i)
        for same in alike.values():
            if len(same) < 2:
                continue
            same.sort(key=before.__getitem__)
            for a, b in zip(same, same[1:]):
                common = common_length(before[a], before[b])
                for i in (a, b):
                    left[i], right[i] = max(left[i], common), max(right[i], length)
    return left, right


def _surroundings(documents: DataFrame, wanted: DataFrame, min_bytes: int) -> DataFrame:
    """The bytes around one occurrence of each wanted (anchor, around).

    ``documents`` has the texts as its last column.
    """
    run = min_bytes // ANCHOR_SHARE
    reach = min_bytes - run
    by_document = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("place", "left", "anchor", "around")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(*batch.columns[-2:]):
                if not places.is_valid:
                    continue
                data = text.as_py().encode()
                for w in places.as_py():
                    p = w["place"]
                    rows.append((w["anchor"], w["around"], data[p - w["left"] : p][::-1], data[p + run : p + run + reach]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))], names=["anchor", "around", "before", "after"])

    # Repeats grow with the documents, so both sides are shuffled at every size; the same
    # columns and join as at the end let Spark shuffle the texts once for both.
    return documents.join(by_document.hint("merge"), "doc_id", "left").select(*documents.columns, "wanted").mapInArrow(cut, "anchor long, around long, before binary, after binary")


def _sorted_extents(contexts: DataFrame, reach: int) -> DataFrame:
    """Extents from a sparse suffix array of each anchor's surroundings."""

    def solve(rows: list[tuple]) -> Iterator[tuple]:
        left, right = repeat_extents([r[3] for r in rows], [r[2] for r in rows], reach)
        return ((r[0], r[1], a, b) for r, a, b in zip(rows, left, right) if a >= 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple] = []
        pack = lambda out: pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["anchor", "around", "left", "right"])
        for batch in batches:
            out = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if group and row[0] != group[0][0]:
                    out.extend(solve(group))
                    group = []
                group.append(row)
            if out:
                yield pack(out)
        if group and (out := list(solve(group))):
            yield pack(out)

    ordered = contexts.select("anchor", "around", "before", "after").repartition("anchor").sortWithinPartitions("anchor", "after")
    return ordered.mapInArrow(run, "anchor long, around long, left long, right long")


def _counted_extents(contexts: DataFrame, reach: int) -> DataFrame:
    """The same extents by counting every string around an anchor, for anchors that no one task should hold."""
    # A string that takes k bytes before the anchor takes reach - k after it.
    strings = contexts.select("anchor", "around", "before", "after", F.explode(F.sequence(F.lit(0), F.lit(reach))).alias("k"))
    strings = strings.where((F.length("before") >= F.col("k")) & (F.length("after") >= reach - F.col("k")))
    piece = F.sha2(F.concat(F.expr("substring(before, 1, k)"), F.expr(f"substring(after, 1, {reach} - k)")), 256)
    strings = strings.select("anchor", "around", "k", piece.alias("piece"))
    counts = strings.groupBy("anchor", "k", "piece").agg(F.count("*").alias("n")).where("n > 1")
    return strings.join(counts, ["anchor", "k", "piece"]).groupBy("anchor", "around").agg(F.max("k").alias("left"), (reach - F.min("k")).alias("right"))


def _texts(documents: DataFrame, keep: list[str]) -> DataFrame:
    return documents.select(*keep, F.coalesce("text", F.lit("")).alias("_text"))


def repeated_spans(documents: DataFrame, min_bytes: int = 400, group_contexts: int = GROUP_CONTEXTS, keep: list[str] | None = None) -> DataFrame:
    """(doc_id, spans): byte ranges of each document that lie in repeated strings.

    Spans are in no order and can overlap.  Only documents with a repeat have a
    row.  ``keep`` has no effect on the result; see :func:`cut_repeated_passages`.
    """
    run = min_bytes // ANCHOR_SHARE
    reach = min_bytes - run
    every = anchors(documents, min_bytes)
    # Most anchors occur once.  Finding them twice costs less than storing them all.
    copies = F.sum(F.when(F.col("stretch") > 0, 2).otherwise(1))
    repeated = every.groupBy("anchor").agg(copies.alias("n")).where("n > 1").select("anchor")
    found = store(every.join(repeated.hint("merge"), "anchor", "left_semi"), "anchors")
    kinds = found.groupBy("anchor", "around").agg(copies.alias("copies"), F.min(F.struct("doc_id", "place", "left")).alias("one"))
    kinds = store(kinds.select("anchor", "around", "copies", "one.*"), "anchor-kinds")
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    contexts = _surroundings(_texts(documents, keep or ["doc_id"]), kinds.join(mixed, "anchor"), min_bytes)
    extents = _sorted_extents(contexts, reach)
    if not (large := mixed.where(F.col("kinds") > group_contexts).select("anchor")).isEmpty():
        contexts = store(contexts, "surroundings")
        extents = _sorted_extents(contexts.join(large, "anchor", "left_anti"), reach).unionByName(_counted_extents(contexts.join(large, "anchor"), reach))
    copied = kinds.where("copies > 1").select("anchor", "around", "left", F.lit(reach).cast("long").alias("right"))
    extents = extents.unionByName(copied).groupBy("anchor", "around").agg(F.max("left").alias("left"), F.max("right").alias("right"))
    start, end = F.col("place") - F.col("left"), F.col("place") + F.col("stretch") + run + F.col("right")
    spans = found.drop("left").join(extents, ["anchor", "around"]).select("doc_id", F.struct(start.alias("start"), end.alias("end")).alias("span"))
    return spans.groupBy("doc_id").agg(F.collect_set("span").alias("spans"))


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans that neither touch nor overlap."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def keep_characters_whole(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The span without the parts of characters that it would cut in two."""
    inside = lambda i: i < len(data) and data[i] & 0xC0 == 0x80
    while start < end and inside(start):
        start += 1
    while start < end and inside(end):
        end -= 1
    return start, end


def cut_repeated_passages(documents: DataFrame, min_bytes: int = 400, group_contexts: int = GROUP_CONTEXTS, whole_characters: bool = False, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (doc_id), n_bytes, spans and kept for every document.

    Every byte that lies in a ``min_bytes`` long string which also starts
    anywhere else, in the same or another document, is cut.  All copies are
    cut, the first too.  ``kept`` holds the remaining UTF-8 bytes; a cut can
    fall inside a character, which then stays if ``whole_characters``.  Null and shorter texts are kept as they are, null
    as empty.  ``doc_id`` must be unique.
    """
    keep = keep or ["doc_id"]
    texts = _texts(documents, keep)
    spans = repeated_spans(documents, min_bytes, group_contexts, keep)
    span = StructType().add("start", "long").add("end", "long")
    schema = documents.select(*keep).schema.add("n_bytes", "long").add("spans", ArrayType(span)).add("kept", "binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, cuts, kept = [], [], []
            for text, ranges in zip(batch.column(len(keep)), batch.column(len(keep) + 1).to_pylist()):
                data = text.as_py().encode()
                ranges = merge_spans([(r["start"], min(r["end"], len(data))) for r in ranges or ()])
                if whole_characters:
                    ranges = [(a, b) for a, b in (keep_characters_whole(data, *r) for r in ranges) if a < b]
                edges = [0, *(x for r in ranges for x in r), len(data)]
                sizes.append(len(data))
                cuts.append([{"start": a, "end": b} for a, b in ranges])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(sizes, pa.int64()), pa.array(cuts, span), pa.array(kept, pa.binary())], names=[*keep, "n_bytes", "spans", "kept"])

    joined = texts.join(spans.hint("merge").withColumnRenamed("spans", "_spans"), "doc_id", "left")
    return joined.select(*texts.columns, "_spans").mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of ``documents`` once strings of 400 bytes that occur twice are cut, with its digest.

    In ``text``, bytes of characters that a cut went through are replaced.
    """
    done = cut_repeated_passages(read_table(spark, folder, "documents"), min_bytes=400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return done.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
