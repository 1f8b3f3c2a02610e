"""Prepare documents for training a language model, stage by stage.

Each stage takes (spark, docs, folder) and returns what it keeps; ``run``
writes every result to shared storage and hands the stored rows to the next.
All stages but the last return the columns of ``documents``.  They use doc_id,
text, lang and n_chars; other columns can have any name and come through as they are.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.decontamination import find_benchmark_passages
from roadstar.llm.language_id import UNKNOWN, fit_language_model, identify_languages
from roadstar.llm.near_duplicates import near_duplicates
from roadstar.llm.repeated_passages import cut_repeated_passages
from roadstar.llm.sentence_pieces import Pieces, default_model_file, encode
from roadstar.llm.tables import read_table, store

MIN_LANGUAGE_SCORE = 0.3
"""Below this, the pooled probability speaks for no language."""

PASSAGE_BYTES = 240
"""Repeated passages from this length, about 45 words of prose, are cut."""


USED_COLUMNS = ("doc_id", "text", "lang", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _keeps_columns(stage: Stage) -> Stage:
    """Number the columns that a stage doesn't use while it runs, so that none shares a name with its own."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        names = [c if c in USED_COLUMNS else f"column_{i}" for i, c in enumerate(docs.columns)]
        kept = stage(spark, docs.toDF(*names), folder)
        return kept.select(*names).toDF(*docs.columns)

    return run


def _marked(docs: DataFrame) -> DataFrame:
    """Add ``unclear``: whether the row's doc_id is null or that of another row too."""
    reused = store(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("reused")), "reused-ids")
    if reused.isEmpty():
        return docs.withColumn("unclear", F.col("doc_id").isNull())
    return docs.join(reused, "doc_id", "left").select(*docs.columns, F.coalesce("reused", F.col("doc_id").isNull()).alias("unclear"))


def _each_once(docs: DataFrame) -> DataFrame:
    """One row for each doc_id and text, however often it was delivered."""
    marked = _marked(docs)
    return marked.where("not unclear").unionByName(marked.where("unclear").dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def _with_own_ids(docs: DataFrame) -> DataFrame:
    """Move doc_id to ``given_id``; null and reused ones are replaced by a hash of id and text."""
    own = F.when(F.col("unclear"), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))
    return _marked(docs).withColumn("given_id", F.col("doc_id")).withColumn("doc_id", own).drop("unclear")


def _with_given_ids(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.withColumn("doc_id", F.col("given_id")).select(*columns)


@_keeps_columns
def with_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop repeated deliveries, texts without letters and texts that look like no known language.

    If no document names its language, no language is known, and all texts
    with letters stay.
    """
    docs = _each_once(docs)
    model = fit_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    labelled = identify_languages(docs, model, keep=docs.columns)
    return labelled.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(*docs.columns)


@_keeps_columns
def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    own = _with_own_ids(docs)
    kept = near_duplicates(own).where("kept").select("doc_id")
    return _with_given_ids(own.join(kept, "doc_id", "left_semi"), docs.columns)


@_keeps_columns
def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur in several places; documents with nothing left go."""
    own = _with_own_ids(docs)
    others = [c for c in own.columns if c not in ("text", "n_chars")]
    cut = cut_repeated_passages(own, PASSAGE_BYTES, whole_characters=True, keep=others)
    rest = cut.withColumn("text", F.col("kept").cast("string")).where(F.trim("text") != "")
    return _with_given_ids(rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)), docs.columns)


@_keeps_columns
def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    own = _with_own_ids(docs)
    found = find_benchmark_passages(own, read_table(spark, folder, "benchmark"))
    return _with_given_ids(own.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti"), docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the remaining texts for training."""
    return encode(docs, Pieces.load(default_model_file()), ["doc_id", "lang", "source"])


STAGES = [
    ("language", with_known_language),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark passages", without_benchmark_passages),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
