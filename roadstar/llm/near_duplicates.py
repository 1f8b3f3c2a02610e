"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets.

A document's set holds the hashes of its distinct runs of ``shingle_words``
words.  Two permutations of the 32-bit numbers make its whole signature: the
first scrambles the set, the second is applied after a circular shift, one
shift for each coordinate, and the smallest value is kept.  Bands of equal
coordinates bring candidates together.

Nothing is compared before it has to be:

* exact copies are folded into their smallest id first, so a group of any
  number of copies is one row afterwards;
* documents that share a band are tied to the smallest one there, and the
  connected components of these ties are the clusters inside which every
  link must lie;
* a cluster is worked on in blocks of bounded size.  Each block compares its
  documents with the cluster's most typical member.  Two documents that both
  link to it are already connected; only the others are compared with the
  rest, and for clusters of many blocks that happens block by block.

Links are confirmed on the full sets, so bands decide only what is looked at.
The number of bands is chosen so that a pair at the threshold is missed once
in a million.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm import textblocks as tb
from roadstar.llm.components import connected_components
from roadstar.llm.tables import read_table, store

BAND_ROWS = 5
MISSED = 1e-6
BLOCK_DOCUMENTS = 1000
BLOCK_SHINGLES = 2_000_000
SIGNED_BITS = 44
"""Signatures read these upper bits of a shingle's hash, which blocks of any size keep."""

_SIGNATURE = "doc_id long, copy_a long, copy_b long, n_shingles long, bands array<long>"


def band_count(percent: int) -> int:
    """Bands needed to miss a pair at the threshold no more often than ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))


def shingle_sets(block: tb.Block, size: int) -> tuple[np.ndarray, np.ndarray, tb.Words]:
    """Distinct shingles of each text: values in order, and where each text's begin.

    A text of fewer words than ``size`` has one shingle, its whole sequence.
    The more texts a block has, the more low bits of a value are 0, so values
    of different blocks compare by their upper bits alone.
    """
    found = tb.words(block)
    counts, n = found.per_text, block.n_texts
    values = tb.runs(found.hashes, size)
    text_of = found.text_of[: len(values)]
    inside = np.arange(len(values)) + size <= found.text_starts[1:][text_of]
    values, text_of = values[inside], text_of[inside]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = [tb.runs(found.hashes[found.text_starts[i] : found.text_starts[i + 1]], int(counts[i]))[0] + np.uint64(counts[i]) for i in short]
        values, text_of = np.concatenate([values, np.array(whole, np.uint64)]), np.concatenate([text_of, short])
    bits = np.uint64(max(1, (n - 1).bit_length()))
    keys = np.sort((text_of.astype(np.uint64) << (np.uint64(64) - bits)) | (values >> bits))
    if len(keys):
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
    starts = np.append(np.searchsorted(keys, np.arange(n, dtype=np.uint64) << (np.uint64(64) - bits)), len(keys))
    return keys << bits, starts, found


def circulant_signature(values: np.ndarray, starts: np.ndarray, coordinates: int) -> np.ndarray:
    """Smallest shifted and permuted value of each set, one row per coordinate."""
    first = (tb.mix(values >> np.uint64(64 - SIGNED_BITS)) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((coordinates, len(starts)), np.uint32)
    work, high = np.empty_like(first), np.empty_like(first)
    for k in range(coordinates):
        np.add(first, np.uint32(k * 0x9E3779B9 & 0xFFFFFFFF), out=work)
        np.multiply(work, np.uint32(0x85EBCA6B), out=work)
        np.right_shift(work, 15, out=high)
        np.bitwise_xor(work, high, out=work)
        np.multiply(work, np.uint32(0xC2B2AE35), out=work)
        out[k] = np.minimum.reduceat(work, starts)
    return out


def _sequence_digest(found: tb.Words, seed: int) -> np.ndarray:
    """A hash of each text's words in order; texts without words get 0."""
    counts = found.per_text
    places = np.arange(len(found.hashes)) - np.repeat(found.text_starts[:-1], counts)
    terms = tb.mix(found.hashes ^ np.uint64(seed)) * tb.place_weights(int(counts.max(initial=0)))[places]
    out, full = np.zeros(len(counts), np.uint64), counts > 0
    if full.any():
        out[full] = np.add.reduceat(terms, found.text_starts[:-1][full])
    return tb.mix(out + counts.astype(np.uint64))


def signatures(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """One row per document: digest of its words, size of its set, band keys."""
    bands = band_count(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("copy_a", pa.int64()), ("copy_b", pa.int64()), ("n_shingles", pa.int64()), ("bands", pa.list_(pa.int64()))])
        weights = tb.place_weights(BAND_ROWS)[:, None]
        for batch in batches:
            for block in tb.blocks(batch.column(1)):
                values, starts, found = shingle_sets(block, shingle_words)
                sizes = np.diff(starts)
                full = np.flatnonzero(sizes)
                keys = np.empty((len(full), bands), np.uint64)
                if len(full):
                    signature = circulant_signature(values, starts[:-1][full], bands * BAND_ROWS)
                    for b in range(bands):
                        rows = signature[b * BAND_ROWS : (b + 1) * BAND_ROWS].astype(np.uint64)
                        keys[:, b] = tb.mix((rows * weights).sum(axis=0, dtype=np.uint64) + np.uint64(b))
                offsets = np.append(0, np.cumsum((sizes > 0) * bands)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first_row, block.n_texts),
                        pa.array(_sequence_digest(found, 1).view(np.int64)),
                        pa.array(_sequence_digest(found, 2).view(np.int64)),
                        pa.array(sizes),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.reshape(-1).view(np.int64))),
                    ],
                    schema=schema,
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _SIGNATURE)


def _links_between(values: np.ndarray, starts: np.ndarray, seeds: np.ndarray, percent: int, first_only: bool) -> list[tuple[int, int]]:
    """Confirmed links from the texts ``seeds`` to all texts, as few as connect them.

    With ``first_only``, texts that link to the first seed need no comparison of their own.
    """
    sizes = np.diff(starts)
    _, codes = np.unique(values, return_inverse=True)
    marked = np.zeros(codes.max(initial=0) + 1, np.int64)
    owner = np.arange(len(sizes))
    out = []
    done = np.zeros(len(sizes), bool)
    for n, seed in enumerate(seeds):
        if done[seed]:
            continue
        own = codes[starts[seed] : starts[seed + 1]]
        marked[own] = 1
        shared = np.add.reduceat(marked[codes], starts[:-1])
        marked[own] = 0
        linked = np.flatnonzero(100 * shared >= percent * (sizes + sizes[seed] - shared))
        groups = np.unique(owner[linked])
        out += [(int(seed), int(g)) for g in groups if g != owner[seed]]
        owner[np.isin(owner, groups)] = owner[seed]
        if first_only and n == 0:
            done[linked] = True
    return out


def _compare_block(shingle_words: int, percent: int):
    """A function that links the documents of one block; ``role`` 2 is the typical member, 1 one still to compare."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("role", "descending"), ("weight", "descending"), ("doc_id", "ascending")])
        ids = table.column("doc_id").to_numpy()
        roles = table.column("role").to_numpy()
        block = next(tb.blocks(table.column("text"), 1 << 62))
        values, starts, _ = shingle_sets(block, shingle_words)
        seeds = np.flatnonzero(roles > 0)
        links = _links_between(values, starts, seeds, percent, first_only=bool(len(roles)) and roles[0] == 2)
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[ends[:, 0]], "b": ids[ends[:, 1]]})

    return run


def confirmed_links(documents: DataFrame, clusters: DataFrame, shingle_words: int, percent: int, block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Links (a, b) that connect what is similar enough inside each cluster.

    ``clusters`` has (doc_id, cluster, weight, n_shingles).
    """
    sizes = clusters.groupBy("cluster").agg(
        F.greatest(F.ceil(F.count("*") / block_documents), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"),
        F.max(F.struct("weight", -F.col("doc_id"))).alias("typical"),
    ).select("cluster", "blocks", (-F.col("typical")["col2"]).alias("typical_id"))
    members = clusters.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    # Clusters grow with the documents, so the join shuffles both sides at every size.
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(members.hint("merge"), "doc_id")
    texts = store(texts.select("doc_id", "text", "cluster", "weight", "blocks", "block", (F.col("doc_id") == F.col("typical_id")).alias("typical")), "cluster-texts")
    compare = _compare_block(shingle_words, percent)
    # The typical member goes to every block; the others to their own.
    everywhere = F.when(F.col("typical"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    spread = texts.withColumn("role", F.when(F.col("typical"), 2).otherwise(1)).withColumn("block", F.explode(everywhere))
    links = store(spread.groupBy("cluster", "block").applyInArrow(compare, "a long, b long"), "links")
    large = texts.where("blocks > 1")
    if large.isEmpty():
        return links
    typical = large.where("typical").select(F.col("doc_id").alias("a"))
    near = links.join(typical, "a").select(F.col("b").alias("doc_id")).distinct()
    rest = large.where("not typical").join(near, "doc_id", "left_anti")
    parts = rest.groupBy("cluster").agg(F.ceil(F.count("*") / block_documents).cast("int").alias("parts"))
    rest = rest.join(parts, "cluster").withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("parts")).cast("int"))
    rest = rest.withColumn("role", F.lit(1)).withColumn("own", F.col("block")).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    every = large.join(parts, "cluster").withColumn("role", F.lit(0)).withColumn("own", F.lit(-1)).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pairs = rest.unionByName(every, allowMissingColumns=True).select("cluster", "block", "part", "doc_id", "text", "weight", "role")
    return links.unionByName(pairs.groupBy("cluster", "block", "part").applyInArrow(compare, "a long, b long"))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80, block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Documents are linked if 100 * shared shingles >= ``percent`` * shingles in
    either; ``component_id`` is the smallest id that links lead to, and one
    document of each component is kept.  A text that is null, empty or has no
    words has no shingles and links to nothing, so it is kept.
    """
    found = store(signatures(documents, shingle_words, percent), "signatures")
    full = found.where("n_shingles > 0")
    copies = full.groupBy("copy_a", "copy_b").agg(F.min("doc_id").alias("first_id"))
    firsts = full.join(copies.select(F.col("first_id").alias("doc_id")), "doc_id")
    rows = firsts.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "key"))
    shared = rows.groupBy("band", "key").agg(F.min("doc_id").alias("least"), F.count("*").alias("size")).where("size > 1")
    ties = rows.join(shared, ["band", "key"]).groupBy("doc_id", "n_shingles", "least").agg(F.sum("size").alias("weight"))
    ties = store(ties, "ties")
    clusters = connected_components(ties.select("doc_id", "least"))
    weights = ties.groupBy("doc_id", "n_shingles").agg(F.sum("weight").alias("weight"))
    clusters = store(weights.join(clusters.toDF("doc_id", "cluster"), "doc_id"), "clusters")
    links = confirmed_links(documents, clusters, shingle_words, percent, block_documents)
    components = connected_components(links).toDF("first_id", "component")
    of_copies = copies.join(components, "first_id", "left").select("copy_a", "copy_b", F.coalesce("component", "first_id").alias("component"))
    joined = found.select("doc_id", "n_shingles", "copy_a", "copy_b").join(of_copies, ["copy_a", "copy_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: three-word shingles, similarity 0.85."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=85)
