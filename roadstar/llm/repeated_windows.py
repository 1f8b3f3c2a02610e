"""Cut word windows that an earlier document already has, after a count-min prefilter.

Nearly all windows of a corpus occur once, so they are not worth an exact
grouping.  A count-min sketch finds those that may occur more often: each
window adds to one counter in every row of the sketch, and the smallest of its
counters is never below its true count.

Copies of whole texts are set aside first: all their windows stand in the copy
with the smallest doc_id, which is enough.

A sketch that is sharp enough grows with the corpus and fits no single machine,
so it is cut into slices of one size.  The slice of a window follows from the
smallest hash of four words in it, which neighbouring windows mostly share.
Every task sends its share of each slice, and the shares are merged slice by slice.
Within a task, a window counts for the smallest document that has it; the
task's other documents with the window are known to repeat it.  So a window
that stands in a third of all documents reaches its slice once per task.

The second pass reads the documents again and takes only windows estimated to
be repeated.  These are grouped exactly, by 96-bit hashes, in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm import textblocks as tb
from roadstar.llm.repeated_passages import sliding
from roadstar.llm.tables import read_table, store
from roadstar.operators.joins import lookup_join

SLICE_WINDOWS = 1 << 20
"""Windows for which a slice of the sketch is made."""
ROWS, WIDTH = 2, 1 << 23
"""Counters of a slice: with these, one in seventy single windows is taken for a repeated one."""
TASK_WINDOWS = 1 << 22
"""Windows that a task gathers before it sends them on."""
BYTES_PER_WORD = 6
ROUTE_WORDS = 4
EVERYTHING = -1
"""Stands for all windows of a text."""

_ARRAYS = {"doc": pa.int64(), "text": pa.int64(), "place": pa.int32(), "mark": pa.int32(), "one": pa.int64(), "other": pa.int32()}


def _starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before."""
    out = np.ones(len(sorted_columns[0]), bool)
    if len(out):
        out[1:] = np.any([c[1:] != c[:-1] for c in sorted_columns], axis=0)
    return out


def _window_hashes(block: tb.Block, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first word, two hashes and route of each window of ``size`` words."""
    found = tb.words(block, keep_case=True)
    text = found.text_of
    first = np.flatnonzero(text[: len(text) - size + 1] == text[size - 1 :]) if len(text) >= size else np.empty(0, np.int64)
    text = text[first]
    routes = sliding(tb.runs(found.hashes, min(size, ROUTE_WORDS)), size - min(size, ROUTE_WORDS) + 1, np.minimum)
    return text, first - found.text_starts[text], tb.runs(found.hashes, size)[first], tb.runs(tb.mix(found.hashes + np.uint64(1)), size)[first], tb.mix(routes[first])


def _parcels(columns: dict[str, np.ndarray], slices: np.ndarray, known: bool) -> pa.RecordBatch:
    """One row for each slice, with the slice's values as lists."""
    order = np.lexsort((*([columns["place"]] if "place" in columns else []), columns["doc"], slices))
    slices = slices[order]
    first = np.flatnonzero(_starts(slices))
    offsets = pa.array(np.append(first, len(slices)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(v[order].astype(_ARRAYS[k].to_pandas_dtype()))) for k, v in columns.items()]
    return pa.RecordBatch.from_arrays([pa.array(slices[first].astype(np.int32)), pa.array(np.full(len(first), known)), *lists], names=["slice", "known", *columns])


def _split_known(columns: dict[str, np.ndarray], hashes: list[np.ndarray], slices: np.ndarray, n_slices: int, with_first: bool) -> Iterator[pa.RecordBatch]:
    """Send each window's smallest document to the window's slice, and its other documents anywhere as known repeats.

    ``with_first``: if there are others, the smallest document is sent with them too,
    and its own repeats of the window are left out.  Otherwise all places of the
    window in the smallest document are sent, as another task may have a smaller one.
    """
    order = np.lexsort((columns["doc"], *hashes))
    columns = {k: v[order] for k, v in columns.items()}
    hashes = [h[order] for h in hashes]
    first = _starts(*hashes)
    least = columns["doc"][np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))]
    later = columns["doc"] != least
    sent = first if with_first else ~later
    yield _parcels({k: v[sent] for k, v in columns.items()}, slices[order][sent], False)
    if with_first:
        shared = np.zeros(first.sum(), bool)
        shared[(np.cumsum(first) - 1)[later]] = True
        later[np.flatnonzero(first)[shared]] = True
    if later.any():
        # Hashes of known repeats are not looked at again; zeros take no room.
        known = {k: np.zeros(later.sum(), v.dtype) if k in ("one", "other") else v[later] for k, v in columns.items()}
        yield _parcels(known, known["doc"] % n_slices, True)


def _per_slice(parcels: DataFrame, solve: Callable[[dict[str, np.ndarray]], np.ndarray], result: list[str]) -> DataFrame:
    """Gather each slice, keep the rows that ``solve`` picks and those known before: lists of ``result`` by document."""
    names = parcels.columns[2:]
    kinds = {pa.int64(): "array<long>", pa.int32(): "array<int>"}
    schema = "doc_id long, " + ", ".join(f"{c} {kinds[_ARRAYS[c]]}" for c in result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((batch.column(0)[i].as_py(), batch.column(1)[i].as_py(), [c[i].values.to_numpy() for c in batch.columns[2:]]) for batch in batches for i in range(batch.num_rows))
        for _, group in groupby(rows, key=itemgetter(0)):
            parts = [r[1:] for r in group]
            found = []
            for known in (False, True):
                if own := [p for k, p in parts if k == known]:
                    columns = dict(zip(names, map(np.concatenate, zip(*own))))
                    picked = slice(None) if known else solve(columns)
                    found.append({k: columns[k][picked] for k in ("doc", *result)})
            columns = {k: np.concatenate([f[k] for f in found]) for k in ("doc", *result)}
            order = np.argsort(columns["doc"], kind="stable")
            doc = columns["doc"][order]
            first = np.flatnonzero(_starts(doc))
            offsets = pa.array(np.append(first, len(doc)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(doc[first]), *(pa.ListArray.from_arrays(offsets, pa.array(columns[k][order])) for k in result)], names=["doc_id", *result])

    return parcels.repartition("slice").sortWithinPartitions("slice").mapInArrow(run, schema)


def _estimated_repeated(columns: dict[str, np.ndarray]) -> np.ndarray:
    """Windows whose smallest counter in the slice's sketch is over one."""
    marks = columns["mark"].astype(np.uint64)
    out = np.ones(len(marks), bool)
    for row in range(ROWS):
        cells = (tb.mix(marks + np.uint64(row << 40)) % np.uint64(WIDTH)).astype(np.int64)
        out &= np.bincount(cells, minlength=WIDTH)[cells] > 1
    return out


def _later_ones(columns: dict[str, np.ndarray]) -> np.ndarray:
    """Rows whose window has a smaller document too."""
    order = np.lexsort((columns["doc"], columns["other"], columns["one"]))
    first = _starts(columns["one"][order], columns["other"][order])
    doc = columns["doc"][order]
    return order[doc != doc[np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))]]


def later_copies(keys: DataFrame) -> DataFrame:
    """(doc_id, text): documents whose whole text stands in a document with a smaller doc_id; ``text`` is the text's hash.

    ``keys`` has doc_id, text and digest of every document.
    """
    first = keys.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return lookup_join(keys, first.select("digest", "first"), ["digest"], "inner").where("doc_id > first").select("doc_id", "text").distinct()


def _ids(column: pa.Array) -> np.ndarray:
    return column.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def possible_repeats(texts: DataFrame, size: int, n_slices: int) -> DataFrame:
    """(doc_id, mark): 32-bit marks of each document's windows that may stand in another document too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, ...]] = []

        def sent() -> Iterator[pa.RecordBatch]:
            doc, hashes, slices = (np.concatenate(x) for x in zip(*kept))
            kept.clear()
            return _split_known({"doc": doc, "mark": (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)}, [hashes], slices, n_slices, True)

        for batch in batches:
            # Left out here and not before: Spark would filter the texts first, and shuffle them once more for it.
            batch = batch.filter(batch.column(0).is_valid())
            ids = _ids(batch.column(0))
            for block in tb.blocks(batch.column(1)):
                text, _, hashes, _, routes = _window_hashes(block, size)
                kept.append((ids[text + block.first_row], hashes, (routes % np.uint64(n_slices)).astype(np.int32)))
                if sum(len(k[0]) for k in kept) >= TASK_WINDOWS:
                    yield from sent()
        if kept:
            yield from sent()

    parcels = texts.select("doc_id", "_text").mapInArrow(run, "slice int, known boolean, doc array<long>, mark array<int>")
    return _per_slice(parcels, _estimated_repeated, ["mark"])


def repeated_windows(texts: DataFrame, marks: DataFrame, size: int, n_slices: int) -> DataFrame:
    """(doc_id, text, place): first words of the windows that a smaller document has too; ``text`` is the text's hash."""
    marked = marks.groupBy("doc_id").agg(F.flatten(F.collect_list("mark")).alias("_marks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(3).is_valid())
            ids, of_text = _ids(batch.column(0)), _ids(batch.column(1))
            for block in tb.blocks(batch.column(2)):
                text, place, one, other, routes = _window_hashes(block, size)
                wanted = batch.column(3).slice(block.first_row, block.n_texts)
                owner = np.repeat(np.arange(block.n_texts, dtype=np.int64), wanted.value_lengths().to_numpy())
                wanted = (owner << 32) | wanted.flatten().to_numpy().view(np.uint32)
                found = np.isin((text << 32) | (one >> np.uint64(32)).astype(np.int64), wanted)
                row = text[found] + block.first_row
                columns = {"doc": ids[row], "text": of_text[row], "place": place[found], "one": one[found].view(np.int64), "other": other[found].astype(np.uint32).view(np.int32)}
                if len(row):
                    yield from _split_known(columns, [columns["other"], one[found]], (routes[found] % np.uint64(n_slices)).astype(np.int32), n_slices, False)

    joined = texts.join(marked.hint("merge"), "doc_id", "left").select("doc_id", "_hash", "_text", "_marks")
    parcels = joined.mapInArrow(run, "slice int, known boolean, doc array<long>, text array<long>, place array<int>, one array<long>, other array<int>")
    return _per_slice(parcels, _later_ones, ["text", "place"])


def cut_repeated_windows(documents: DataFrame, size: int = 13, slice_windows: int = SLICE_WINDOWS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): every document without the words of repeated windows.

    A word goes if it lies in ``size`` consecutive words that also start in a
    document with a smaller doc_id, so the first copy stays.  Words lie between
    white space, case and punctuation count, and windows are judged on the
    texts as given.  ``kept`` joins the remaining words by single spaces.

    ``doc_id`` is an integer.  A null text has no words.  A row without a
    doc_id keeps all its words and takes none from others.  Rows that share a
    doc_id are judged each by its own text, and take nothing from each other.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("_hash"), F.coalesce("text", F.lit("")).alias("_text"))
    keys = store(texts.select("doc_id", F.col("_hash").alias("text"), F.unhex(F.md5("_text")).alias("digest"), F.octet_length("_text").cast("long").alias("size")), "text-keys")
    n_slices = max(1, -(-(keys.agg(F.sum("size")).first()[0] or 0) // (BYTES_PER_WORD * slice_windows)))
    copies = store(later_copies(keys), "copies")
    copied = copies.groupBy("doc_id").agg(F.collect_list("text").alias("_copied"))
    # Merge joins at every size: Spark then shuffles the texts once for this, the second pass and the cut.
    others = texts.join(copied.hint("merge"), "doc_id", "left").where("_copied is null or not array_contains(_copied, _hash)")
    found = repeated_windows(texts, possible_repeats(others, size, n_slices), size, n_slices)
    found = found.unionByName(copies.select("doc_id", F.array("text").alias("text"), F.array(F.lit(EVERYTHING)).alias("place")))
    found = found.groupBy("doc_id").agg(F.flatten(F.collect_list("text")).alias("_of"), F.flatten(F.collect_list("place")).alias("_places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for own, text, of, places in zip(*batch.columns[1:]):
                words = text.as_py().encode().split()
                n_words.append(len(words))
                if places.is_valid:
                    starts = places.values.to_numpy()[of.values.to_numpy() == own.as_py()]
                    if EVERYTHING in starts:
                        starts = np.arange(len(words) - size + 1)
                    change = np.bincount(starts, minlength=len(words) + size) - np.bincount(starts + size, minlength=len(words) + size)
                    words = list(compress(words, (np.cumsum(change)[: len(words)] == 0).tolist()))
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    joined = texts.join(found.hint("merge"), "doc_id", "left").select("doc_id", "_hash", "_text", "_of", "_places")
    return joined.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of ``documents`` once 13-word windows of earlier documents are cut, with its digest."""
    done = cut_repeated_windows(read_table(spark, folder, "documents"))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), F.col("kept").alias("text"))
