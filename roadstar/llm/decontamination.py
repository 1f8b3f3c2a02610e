"""Find benchmark passages in training documents by winnowing.

Ten consecutive words of a benchmark item (an item's own length, if shorter)
make a window.  Each window of a text is represented by the smallest hash of
the 5-word runs inside it.  The same ten words have the same smallest hash in
a document and in an item, so joining these fingerprints finds every shared
window; fingerprints that neighbouring windows share are kept once.  A hit is
then extended: every window around it is compared with the benchmark's by two
64-bit hashes that cover all of its words.

Everything runs as DataFrame expressions.  The benchmark's windows are
broadcast if their number is small; otherwise Spark joins by shuffling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.native_words import letter_words
from roadstar.llm.tables import read_table, store

RUN = 5
WINDOW = 2 * RUN
BROADCAST_ROWS = 1_000_000
"""At most this many benchmark windows (about 40 bytes each) are broadcast."""


def _at(array: str, place: Column) -> Column:
    return F.get(F.col(array), place)


def _hashed(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """Word hashes, hashes of 5-word runs, and the smallest run hash of each window."""
    df = df.select(*keep, F.transform(letter_words(F.coalesce(text, F.lit(""))), lambda w: F.xxhash64(w)).alias("words"))
    df = df.select("*", F.size("words").alias("n_words"), F.transform("words", lambda w, i: F.xxhash64(w, *[_at("words", i + k) for k in range(1, RUN)])).alias("runs"))
    return df.select("*", F.transform("runs", lambda r, i: F.least(r, *[_at("runs", i + k) for k in range(1, WINDOW - RUN + 1)])).alias("least"))


def _short_run(size: int, place: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[_at("words", place + k) for k in range(size)])


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(size, key, first, second, text_id) for every window of every different item text."""
    texts = _hashed(benchmark.where("item_id is not null and text is not null"), "text", ["item_id"])
    texts = texts.groupBy("words").agg(F.min("item_id").alias("text_id"), *[F.first(c).alias(c) for c in ("n_words", "runs", "least")])
    place = F.explode(F.sequence(F.lit(0), F.col("n_words") - WINDOW)).alias("i")
    long = texts.where(F.col("n_words") >= WINDOW).select("*", place).select(
        F.lit(WINDOW).alias("size"), _at("least", F.col("i")).alias("key"), _at("runs", F.col("i")).alias("first"), _at("runs", F.col("i") + RUN).alias("second"), "text_id"
    )
    short = [
        texts.where(F.col("n_words") == size).select(
            F.lit(size).alias("size"), _short_run(size, F.lit(0), 1).alias("key"), _short_run(size, F.lit(0), 1).alias("first"), _short_run(size, F.lit(0), 2).alias("second"), "text_id"
        )
        for size in range(1, WINDOW)
    ]
    return reduce(DataFrame.unionByName, short, long).distinct()


def _fingerprints(short_sizes: list[int]) -> Column:
    """A document's fingerprints: (size, key, place, hashes to compare), and one entry to keep its row."""
    entry = lambda size, key, place, near: F.struct(F.lit(size).alias("size"), key.alias("key"), place.alias("place"), near.alias("near"))
    last = F.col("n_words") - WINDOW
    changes = lambda key, i: F.when((i <= last) & ((i % (WINDOW - RUN + 1) == 0) | (key != _at("least", i - 1))), entry(WINDOW, key, i, F.slice("runs", i + 1, WINDOW + 1)))
    parts = [F.filter(F.transform("least", changes), lambda x: x.isNotNull())]

    def whole(size: int) -> Column:
        hashes = lambda i: F.array(_short_run(size, i, 1), _short_run(size, i, 2))
        return F.transform("words", lambda w, i: F.when(i <= F.col("n_words") - size, entry(size, _short_run(size, i, 1), i, hashes(i))))

    parts += [F.filter(whole(size), lambda x: x.isNotNull()) for size in short_sizes]
    # Its own key keeps the entry from crowding into one task when the join shuffles.
    parts.append(F.array(entry(0, F.xxhash64("doc_id"), F.lit(0), F.array().cast("array<bigint>"))))
    return F.concat(*parts)


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, items, contaminated) for every document.

    ``n_hit`` counts the words inside any occurrence of a benchmark window and
    ``items`` lists the ids of the items that windows belong to, as sorted
    strings.  Null and empty texts have no words and no hits; so has every
    document if the benchmark is empty.  Items with equal words are all listed.
    """
    windows = store(benchmark_windows(benchmark), "benchmark-windows")
    small = F.broadcast if windows.count() <= BROADCAST_ROWS else (lambda df: df)
    short_sizes = sorted(r[0] for r in windows.where(F.col("size") < WINDOW).select("size").distinct().collect())
    keys = windows.select("size", "key", F.lit(True).alias("shared")).distinct()

    found = _hashed(documents, "text", ["doc_id"]).select("doc_id", "n_words", F.explode(_fingerprints(short_sizes)).alias("f"))
    found = found.select("doc_id", "n_words", "f.*").join(small(keys), ["size", "key"], "left").where("shared or size = 0")
    around = F.when(F.col("size") == WINDOW, F.transform(F.sequence(F.lit(0), F.lit(WINDOW - RUN)), lambda k: F.struct((F.col("place") + k).alias("start"), F.get("near", k).alias("first"), F.get("near", k + RUN).alias("second"))))
    around = around.when(F.col("size") > 0, F.array(F.struct(F.col("place").alias("start"), F.get("near", F.lit(0)).alias("first"), F.get("near", F.lit(1)).alias("second"))))
    extended = found.select("doc_id", "n_words", "size", F.explode_outer(around).alias("w")).select("doc_id", "n_words", "size", "w.*")
    extended = extended.join(small(windows.drop("key")), ["size", "first", "second"], "left")
    hit = F.when(F.col("text_id").isNotNull() & (F.col("start") + F.col("size") <= F.col("n_words")), F.struct("start", "size"))
    per_document = extended.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"), F.sort_array(F.collect_set(hit)).alias("hits"), F.collect_set("text_id").alias("texts")
    )
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, h: F.struct(
            F.greatest(a["end"], h["start"] + h["size"]).alias("end"),
            (a["n"] + F.greatest(F.lit(0), h["start"] + h["size"] - F.greatest(a["end"], h["start"]))).alias("n"),
        ),
        lambda a: a["n"].cast("long"),
    )
    counted = per_document.select("doc_id", "n_words", covered.alias("n_hit"), F.explode_outer("texts").alias("text_id"))
    words = F.transform(letter_words(F.col("text")), lambda w: F.xxhash64(w))
    same = benchmark.where("item_id is not null and text is not null").select("item_id", words.alias("words"))
    ids = same.join(same.groupBy("words").agg(F.min("item_id").alias("text_id")), "words").select("text_id", F.col("item_id").cast("string").alias("item"))
    items = counted.join(small(ids), "text_id", "left").groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.max("n_hit").alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items")
    )
    return items.withColumn("contaminated", F.col("n_hit") > 0)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in ``documents``, with the items found as one digest."""
    found = find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )
