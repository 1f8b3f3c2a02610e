"""Score texts by a hierarchical Pitman-Yor language model.

Every word has a restaurant whose customers are the words that follow it, so
restaurants grow with the corpus.  All of them share one parent, which serves
the words themselves and falls back on an even choice among the vocabulary and
one unseen word.

Seating is sampled in sweeps.  All customers of a word leave a restaurant and
sit down again one after another, given the tables of the other words there and
the parent's probabilities; then the parent's own customers do the same.  (Of
long queues, up to an eighth of those already seated sit down in one draw.)  A
word that follows another only once always has one table, so only repeated
pairs are sampled.  The tables of several sweeps are averaged.

Words are numbered: a dictionary of bounded size gives common words small numbers,
all others keep their 64-bit hash.  Pairs, restaurants and words are tables
of their own.  What belongs to common words is looked up in broadcast tables; the rest
is joined by shuffling, to the same result.  In scoring, the most frequent pairs are
broadcast too.  All others travel as arrays, one row for each slice of the pairs, since
a row for every pair of every text would take several times the room of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm import textblocks as tb
from roadstar.llm.tables import read_table, shuffle_files_removed, store, store_at
from roadstar.session import remove_folder

DISCOUNT, STRENGTH = 0.75, 1.0
SWEEPS, BURNED = 5, 1
FREQUENT_PAIRS = 200_000
"""Size of the broadcast table: about 8 MB."""
COMMON_WORDS = 1 << 19
"""Slots of the dictionary; each holds the most frequent word that falls into it."""
COUNTED_TOKENS = 4_000_000
"""Tokens that a task counts in memory before it passes the counts on."""
SLICE_TOKENS = 2_000_000
"""Tokens for which a slice is made when pairs are looked up."""
BYTES_PER_TOKEN = 6

_EDGE = np.uint64(0x5E17E4CE)
"""Stands for the end of a text, and as a context for its start."""


def _numbered(words: np.ndarray, dictionary: np.ndarray) -> np.ndarray:
    """Common words by their place in the dictionary, all others unchanged."""
    slots = words % np.uint64(len(dictionary))
    return np.where(dictionary[slots.astype(np.int64)] == words, slots, words)


def tokens(block: tb.Block, dictionary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, word before, and text number of each token, in order; the last of a text is its end."""
    found = tb.words(block)
    words = _numbered(np.insert(found.hashes, found.text_starts[1:], _EDGE), dictionary)
    return words, np.append(_numbered(np.array([_EDGE]), dictionary), words[:-1])[: len(words)], np.repeat(np.arange(block.n_texts), found.per_text + 1)


def _by_pair(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """An order that puts equal pairs side by side, except for a few with uncommon words."""
    return np.argsort((contexts << np.uint64(32)) + words)


def common_words(documents: DataFrame, slots: int = COMMON_WORDS) -> np.ndarray:
    """The dictionary: in each slot the most frequent of its words, or one that belongs elsewhere if it has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column(0)):
                words, n = np.unique(np.append(tb.words(block).hashes, _EDGE), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array((words % np.uint64(slots)).astype(np.int64)), pa.array(n)], names=["word", "slot", "n"])

    counts = documents.select("text").mapInArrow(run, "word long, slot long, n long").groupBy("slot", "word").agg(F.sum("n").alias("n"))
    best = counts.groupBy("slot").agg(F.max(F.struct("n", "word")).alias("best")).select("slot", "best.word").toArrow()
    # Slot 0 can't hold 1, nor any other slot 0.
    dictionary = np.zeros(slots, np.uint64)
    dictionary[0] = 1
    dictionary[best.column("slot").to_numpy()] = best.column("word").to_numpy().astype(np.int64).view(np.uint64)
    return dictionary


def _pair_key(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    return tb.mix(contexts) + words


def _first_of_runs(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins."""
    if not len(columns[0]):
        return np.empty(0, np.int64)
    return np.flatnonzero(np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0)))


def count_pairs(documents: DataFrame, dictionary: Broadcast[np.ndarray]) -> DataFrame:
    """(word, context, n): how often each word follows each other word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, np.ndarray]] = []

        def counted() -> pa.RecordBatch:
            words, contexts = (np.concatenate(x) for x in zip(*kept))
            order = _by_pair(words, contexts)
            words, contexts = words[order], contexts[order]
            first = _first_of_runs(words, contexts)
            n = np.diff(np.append(first, len(words)))
            return pa.RecordBatch.from_arrays([pa.array(words[first].view(np.int64)), pa.array(contexts[first].view(np.int64)), pa.array(n)], names=["word", "context", "n"])

        for batch in batches:
            for block in tb.blocks(batch.column(0)):
                kept.append(tokens(block, dictionary.value)[:2])
                if sum(len(w) for w, _ in kept) >= COUNTED_TOKENS:
                    yield counted()
                    kept.clear()
        if kept:
            yield counted()

    return documents.select("text").mapInArrow(run, "word long, context long, n long").groupBy("word", "context").agg(F.sum("n").alias("n"))


def seat(customers: np.ndarray, others: np.ndarray, parent: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables taken by each group of customers, given the other tables and the parent's probability of the dish."""
    seated, tables = np.minimum(customers, 1), np.minimum(customers, 1)
    todo = np.flatnonzero(seated < customers)
    while len(todo):
        now, t = seated[todo], tables[todo]
        step = np.minimum(np.maximum(1, now // 8), customers[todo] - now)
        new = (STRENGTH + DISCOUNT * (others[todo] + t)) * parent[todo]
        tables[todo] = t + rng.binomial(step, new / (new + now - DISCOUNT * t))
        seated[todo] = now + step
        todo = todo[seated[todo] < customers[todo]]
    return tables


def _seated(groups: DataFrame, seed: int) -> DataFrame:
    """Replace ``tables`` by a new draw; ``groups`` has word, customers, tables, all_tables and parent."""
    names = groups.columns
    place = {name: i for i, name in enumerate(names)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            customers, tables, all_tables, parent = (batch.column(place[c]).to_numpy() for c in ("customers", "tables", "all_tables", "parent"))
            rng = np.random.default_rng([seed, abs(int(batch.column(place["word"])[0].as_py()))])
            drawn = pa.array(seat(customers, all_tables - tables, parent, rng))
            yield pa.RecordBatch.from_arrays([drawn if c == "tables" else batch.column(place[c]) for c in names], names=names)

    return groups.mapInArrow(run, groups.schema)


@dataclass
class LanguageModel:
    """Seating averaged over sweeps.

    ``pairs`` has word, context, n and tables; ``contexts`` has context,
    customers and back_off, the share left to the parent; ``words`` has word, n
    and parent, the parent's probability.
    """

    pairs: DataFrame
    contexts: DataFrame
    words: DataFrame
    unseen: float
    n_words: int
    n_tokens: int
    dictionary: Broadcast[np.ndarray]

    def is_common(self, key: str) -> Column:
        return _is_common(key, len(self.dictionary.value))

    def seen(self, pairs: DataFrame) -> DataFrame:
        """(word, context, count, log_p) of ``pairs``; count is that of the word."""
        rows = pairs.join(self.contexts, "context").join(self.words.select("word", F.col("n").alias("count"), "parent"), "word")
        own = (F.col("n") - DISCOUNT * F.col("tables")) / (STRENGTH + F.col("customers"))
        return rows.select("word", "context", "count", F.log10(own + F.col("back_off") * F.col("parent")).alias("log_p"))


def _is_common(key: str, slots: int) -> Column:
    return F.col(key).between(0, slots - 1)


def _with_context_and_word(pairs: DataFrame, contexts: DataFrame, words: DataFrame, slots: int) -> DataFrame:
    """Join stored ``pairs`` to both tables; those of common words without a shuffle."""
    common = _is_common("context", slots) & _is_common("word", slots)
    near = pairs.where(common).join(F.broadcast(contexts.where(_is_common("context", slots))), "context").join(F.broadcast(words.where(_is_common("word", slots))), "word")
    far = pairs.where(~common).join(contexts.hint("shuffle_hash"), "context").join(words.hint("shuffle_hash"), "word")
    return near.unionByName(far)


def _tables_by(key: str, fixed: DataFrame, repeated: DataFrame) -> DataFrame:
    """Add ``all_tables``, those of single and repeated pairs together, to the rows of ``fixed``."""
    rest = [c for c in fixed.columns if c != key]
    both = fixed.withColumn("t", F.col("singles")).unionByName(repeated.select(key, F.col("tables").alias("t")), allowMissingColumns=True)
    return both.groupBy(key).agg(*[F.max(c).alias(c) for c in rest], F.sum("t").alias("all_tables"))


def fit(documents: DataFrame, slots: int = COMMON_WORDS) -> LanguageModel:
    """Count all pairs of ``documents`` and sample the seating; ``slots`` is the size of the dictionary."""
    spark = documents.sparkSession
    dictionary = spark.sparkContext.broadcast(common_words(documents, slots))
    pairs = store(count_pairs(documents, dictionary), "word-pairs")
    single = F.sum(F.when(F.col("n") == 1, 1).otherwise(0)).alias("singles")
    counted_path, counted = store_at(pairs.groupBy("context").agg(F.sum("n").alias("customers"), single), "restaurants")
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    parent_path, parent = store_at(pairs.groupBy("word").agg(F.sum("n").alias("n"), single).select("*", one.alias("tables"), zero.alias("kept_customers"), zero.alias("kept_tables")), "parent")
    path, repeated = store_at(pairs.where("n > 1").select("word", "context", F.col("n").alias("customers"), one.alias("tables"), zero.alias("kept")), "seating")
    n_words, n_tokens = parent.agg(F.count("*"), F.coalesce(F.sum("n"), zero)).first()
    parent_tables = n_words
    for sweep in range(SWEEPS):
        keep = F.lit(int(sweep >= BURNED)).cast("long")
        served = _tables_by("word", parent, repeated).withColumnRenamed("all_tables", "customers")
        moved = _seated(served.select("*", F.lit(parent_tables).cast("long").alias("all_tables"), F.lit(1 / (n_words + 1)).alias("parent")), 2 * sweep)
        moved = moved.select("word", "n", "singles", "tables", (F.col("kept_customers") + keep * F.col("customers")).alias("kept_customers"), (F.col("kept_tables") + keep * F.col("tables")).alias("kept_tables"), "customers")
        before, (parent_path, dishes) = parent_path, store_at(moved, "parent")
        remove_folder(spark, before)
        customers, parent_tables = dishes.agg(F.coalesce(F.sum("customers"), zero), F.coalesce(F.sum("tables"), zero)).first()
        unseen = (STRENGTH + DISCOUNT * parent_tables) / (STRENGTH + customers) / (n_words + 1)
        chance = dishes.select("word", ((F.col("customers") - DISCOUNT * F.col("tables")) / (STRENGTH + customers) + unseen).alias("parent"))
        parent = dishes.drop("customers")
        room_path, rooms = store_at(_tables_by("context", counted, repeated).select("context", "all_tables"), "rooms")
        moved = _seated(_with_context_and_word(repeated, rooms, chance, slots).select(*repeated.columns, "all_tables", "parent"), 2 * sweep + 1)
        before, (path, repeated) = path, store_at(moved.select("word", "context", "customers", "tables", (F.col("kept") + keep * F.col("tables")).alias("kept")), "seating")
        remove_folder(spark, before)
        remove_folder(spark, room_path)
    kept = SWEEPS - BURNED
    repeated = repeated.select("word", "context", F.col("customers").alias("n"), (F.col("kept") / kept).alias("tables"))
    contexts = _tables_by("context", counted, repeated)
    contexts = store(contexts.select("context", "customers", ((STRENGTH + DISCOUNT * F.col("all_tables")) / (STRENGTH + F.col("customers"))).alias("back_off")), "restaurants")
    customers, tables = (x / kept for x in parent.agg(F.coalesce(F.sum("kept_customers"), zero), F.coalesce(F.sum("kept_tables"), zero)).first())
    unseen = (STRENGTH + DISCOUNT * tables) / (STRENGTH + customers) / (n_words + 1)
    words = parent.select("word", "n", ((F.col("kept_customers") - DISCOUNT * F.col("kept_tables")) / kept / (STRENGTH + customers) + unseen).alias("parent"))
    words = store(words, "words")
    remove_folder(spark, counted_path)
    remove_folder(spark, parent_path)
    singles = pairs.where("n = 1").select("word", "context", "n", F.lit(1.0).alias("tables"))
    return LanguageModel(singles.unionByName(repeated), contexts, words, unseen, n_words, n_tokens, dictionary)


def _halves(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Low and high 32 bits; the high ones of common words are all zero and take no room once compressed."""
    return values.astype(np.uint32).view(np.int32), (values >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _whole(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return (high.view(np.uint32).astype(np.uint64) << np.uint64(32)) | low.view(np.uint32)


def _slice_of(keys: np.ndarray, n_slices: int) -> np.ndarray:
    return (tb.mix(keys) % np.uint64(n_slices)).astype(np.uint16 if n_slices < 1 << 16 else np.int64)


def _parcels(slices: np.ndarray, kind: int, lists: dict[str, tuple[np.ndarray, pa.Array]], missing: dict[str, pa.DataType] | None = None) -> pa.RecordBatch:
    """One row for each of ``slices``; a list column is given by its offsets and values."""
    columns = {name: pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values) for name, (offsets, values) in lists.items()}
    columns |= {name: pa.nulls(len(slices), pa.list_(values)) for name, values in (missing or {}).items()}
    names = [c for c in (*_PAIR_COLUMNS, "own", "doc", "each", *_SUM_COLUMNS) if c in columns]
    return pa.RecordBatch.from_arrays([pa.array(slices.astype(np.int32)), pa.array(np.full(len(slices), kind, np.int32)), *(columns[c] for c in names)], names=["slice", "kind", *names])


_PAIRS, _TOKENS, _SUMS = range(3)
"""Kinds of parcels, in the order in which a slice takes them."""


_PAIR_COLUMNS = ("word", "word_high", "context", "context_high")
_SUM_COLUMNS = {"n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}
_PAIR_SCHEMA = "slice int, kind int, " + ", ".join(f"{c} array<int>" for c in _PAIR_COLUMNS)


def _pair_lists(offsets: np.ndarray, words: np.ndarray, contexts: np.ndarray) -> dict[str, tuple[np.ndarray, pa.Array]]:
    return {name: (offsets, pa.array(half)) for name, half in zip(_PAIR_COLUMNS, (*_halves(words), *_halves(contexts)))}


def _learned_parcels(model: LanguageModel, n_slices: int) -> DataFrame:
    """All pairs of the model, each with its share of the restaurant's customers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[list[np.ndarray]] = []

        def packed() -> pa.RecordBatch:
            words, contexts, own = (np.concatenate(c) for c in zip(*kept))
            words, contexts = words.view(np.uint64), contexts.view(np.uint64)
            slices = _slice_of(_pair_key(words, contexts), n_slices)
            order = np.argsort(contexts)
            order = order[np.argsort(slices[order], kind="stable")]
            first = _first_of_runs(slices[order])
            offsets = np.append(first, len(order))
            return _parcels(slices[order][first], _PAIRS, _pair_lists(offsets, words[order], contexts[order]) | {"own": (offsets, pa.array(own[order]))})

        for batch in batches:
            if batch.num_rows:
                kept.append([c.to_numpy() for c in batch.columns])
            if sum(len(k[0]) for k in kept) >= COUNTED_TOKENS // 2:
                yield packed()
                kept.clear()
        if kept:
            yield packed()

    return model.pairs.select("word", "context", (F.col("n") - DISCOUNT * F.col("tables")).alias("own")).mapInArrow(run, f"{_PAIR_SCHEMA}, own array<double>")


def score_texts(documents: DataFrame, model: LanguageModel, frequent_pairs: int = FREQUENT_PAIRS, slice_tokens: int = SLICE_TOKENS) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for every document.

    ``score`` is the log10 probability of the text and its end under the
    model; ``base_score`` that of single words with one added to each count.
    A null or empty text is its end alone.  ``doc_id`` must be unique.

    The pairs of the model and of the texts are cut into slices, so that a task
    looks up the pairs of one slice at a time in sorted arrays.
    """
    spark, dictionary, unseen = documents.sparkSession, model.dictionary, model.unseen
    slots = len(dictionary.value)
    mass = model.n_tokens + model.n_words + 1
    n_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_slices = 1 + max(n_bytes // BYTES_PER_TOKEN, model.n_tokens) // slice_tokens
    top = model.seen(model.pairs.where(model.is_common("word") & (F.col("n") > 1)).orderBy(F.desc("n"), "word", "context").limit(frequent_pairs)).toArrow()
    words, contexts = (top.column(c).to_numpy().astype(np.int64).view(np.uint64) for c in ("word", "context"))
    keys = _pair_key(words, contexts)
    order = np.argsort(keys)
    frequent = spark.sparkContext.broadcast((keys[order], top.column("log_p").to_numpy()[order]))

    def by_slot(table: DataFrame, key: str, **missing: float) -> list[np.ndarray]:
        rows = table.where(model.is_common(key)).select(key, *missing).toArrow()
        out = [np.full(slots, value, np.float64) for value in missing.values()]
        for values, name in zip(out, missing):
            values[rows.column(key).to_numpy().astype(np.int64)] = rows.column(name).to_numpy()
        return out

    common = spark.sparkContext.broadcast((*by_slot(model.words, "word", n=0, parent=unseen), *by_slot(model.contexts, "context", customers=0, back_off=1)))

    def tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, log_p = frequent.value
        counts = common.value[0]
        base = np.log10((counts + 1) / mass)
        kept: list[tuple] = []

        def packed() -> Iterator[pa.RecordBatch]:
            ids = pa.concat_arrays([k[0] for k in kept])
            firsts = np.cumsum([0] + [len(k[0]) for k in kept])
            text = np.concatenate([k[1] + first for k, first in zip(kept, firsts)])
            words, contexts, keys, *sums = (np.concatenate(c) for c in list(zip(*kept))[2:])
            whole = np.array([0, len(ids)])
            anywhere = _slice_of(np.append(keys, np.uint64(0))[:1], n_slices)
            totals = {name: (whole, pa.array(values)) for name, values in zip(_SUM_COLUMNS, sums)}
            yield _parcels(anywhere, _SUMS, {"doc": (whole, ids)} | totals, {"each": pa.int32()} | dict.fromkeys(_PAIR_COLUMNS, pa.int32()))
            slices = _slice_of(keys, n_slices)
            order = np.argsort(slices, kind="stable")
            slices, text = slices[order], text[order]
            first, runs = _first_of_runs(slices), _first_of_runs(slices, text)
            offsets, of_docs = np.append(first, len(order)), np.append(np.searchsorted(runs, first), len(runs))
            docs = {"doc": (of_docs, ids.take(pa.array(text[runs]))), "each": (of_docs, pa.array(np.diff(np.append(runs, len(order))).astype(np.int32)))}
            yield _parcels(slices[first], _TOKENS, docs | _pair_lists(offsets, words[order], contexts[order]), _SUM_COLUMNS)

        for batch in batches:
            for block in tb.blocks(batch.column(1)):
                words, contexts, text = tokens(block, dictionary.value)
                keys = _pair_key(words, contexts)
                place = np.minimum(np.searchsorted(known, keys), max(0, len(known) - 1))
                found = known[place] == keys if len(known) else np.zeros(len(keys), bool)
                near = words < slots
                slot = words[near].astype(np.int64)
                count = lambda texts: np.bincount(texts, minlength=block.n_texts)
                total = lambda texts, values: np.bincount(texts, weights=values, minlength=block.n_texts).astype(np.float64)
                sums = count(text), count(text[near][counts[slot] > 0]), total(text[near], base[slot]), total(text[found], log_p[place[found]])
                rare = ~found
                kept.append((batch.column(0).slice(block.first_row, block.n_texts), text[rare], words[rare], contexts[rare], keys[rare], *sums))
                if sum(len(k[1]) for k in kept) >= COUNTED_TOKENS // 2:
                    yield from packed()
                    kept.clear()
        if kept:
            yield from packed()

    names = ["doc_id", "n_tokens", "n_known", "base_score", "score", "word", "context", "own"]

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, parent, customers, back_off = common.value
        now, parts = None, []
        known, shares = np.empty(0, np.uint64), np.empty(0)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: column[i].values for name, column in zip(batch.schema.names[2:], batch.columns[2:]) if column[i].is_valid}
                if (number := batch.column(0)[i].as_py()) != now:
                    now, parts, known, shares = number, [], known[:0], shares[:0]
                if (kind := batch.column(1)[i].as_py()) == _SUMS:
                    n = len(row["doc"])
                    yield pa.RecordBatch.from_arrays([row["doc"], *(row[c] for c in names[1:5]), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.float64())], names=names)
                    continue
                words, contexts = (_whole(row[c].to_numpy(), row[f"{c}_high"].to_numpy()) for c in ("word", "context"))
                keys = _pair_key(words, contexts)
                if kind == _PAIRS:
                    parts.append((keys, row["own"].to_numpy()))
                    continue
                if parts:
                    known, shares = (np.concatenate(c) for c in zip(*parts))
                    order = np.argsort(known)
                    known, shares, parts = known[order], shares[order], []
                own = np.zeros(len(keys))
                if len(known):
                    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                    own = np.where(known[place] == keys, shares[place], 0.0)
                doc = np.repeat(np.arange(len(row["doc"])), row["each"].to_numpy())
                near = (words < slots) & (contexts < slots)
                w, c = words[near].astype(np.int64), contexts[near].astype(np.int64)
                score = np.bincount(doc[near], weights=np.log10(own[near] / (STRENGTH + customers[c]) + back_off[c] * parent[w]), minlength=len(row["doc"])).astype(np.float64)
                far = np.flatnonzero(~near)
                some = np.flatnonzero(score)
                none = lambda kind: pa.array(np.zeros(len(some) + len(far), kind))
                value = lambda values: pa.concat_arrays([pa.nulls(len(some), pa.from_numpy_dtype(values.dtype)), pa.array(values[far])])
                columns = [row["doc"].take(pa.array(np.append(some, doc[far]))), none(np.int64), none(np.int64), none(np.float64), pa.array(np.append(score[some], np.zeros(len(far))))]
                yield pa.RecordBatch.from_arrays([*columns, value(words.view(np.int64)), value(contexts.view(np.int64)), value(own)], names=names)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    parcel = f"{_PAIR_SCHEMA}, doc array<{id_type}>, each array<int>, n_tokens array<long>, n_known array<long>, base_score array<double>, score array<double>"
    parcels = documents.select("doc_id", "text").mapInArrow(tokens_of, parcel).unionByName(_learned_parcels(model, n_slices), allowMissingColumns=True)
    sums = parcels.repartition("slice").sortWithinPartitions("slice", "kind").mapInArrow(looked_up, f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double, word long, context long, own double")
    sums = store(sums, "scores")
    # Pairs with an uncommon word have a row of their own until restaurant and word are joined too.
    # Where the model never saw the word or the context, what is missing falls back on the parent.
    others = sums.where("word is not null").select("doc_id", "word", "context", "own")
    others = others.join(model.contexts.hint("shuffle_hash"), "context", "left").join(model.words.hint("shuffle_hash"), "word", "left")
    uncommon = lambda value: F.when(model.is_common("word"), 0).otherwise(value)
    own = F.col("own") / (STRENGTH + F.coalesce("customers", F.lit(0)))
    log_p = F.log10(own + F.coalesce("back_off", F.lit(1.0)) * F.coalesce("parent", F.lit(float(unseen))))
    base = F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(mass)))
    others = others.select("doc_id", F.lit(0).cast("long").alias("n_tokens"), uncommon(F.col("n").isNotNull().cast("long")).alias("n_known"), uncommon(base).alias("base_score"), log_p.alias("score"))
    columns = ["n_tokens", "n_known", "base_score", "score"]
    return sums.where("word is null").select("doc_id", *columns).unionByName(others).groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in columns])


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed seventh of the documents that the model never counts."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every text of ``documents`` under a model of six sevenths of them."""
    documents = read_table(spark, folder, "documents")
    with shuffle_files_removed(spark):
        model = fit(documents.where(~held_out()))
        scores = score_texts(documents, model)
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
