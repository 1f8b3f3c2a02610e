"""Cleaning the raw feed into the typed clean accident table.

Each step is a narrow projection over the raw feed (``arquivo``,
``linha`` and the 23 text cells), so the whole clean table is one scan
stage with no shuffle: Catalyst prunes unused cells and fuses the
expressions into generated code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstar import functions as fn
from roadstar import schema
from roadstar.functions.measures import severity, truncated_sum
from roadstar.sources.feed import require_columns

ROW_ID = ["arquivo", "linha"]
_INT_MAX = 2**31 - 1


def _cell(name: str) -> Column:
    """A raw cell as text (a no-op for text columns; typed feeds are read as their text)."""
    return F.col(name).cast("string")


def spread_thin_input(df: DataFrame) -> DataFrame:
    """Spread an input stored in fewer splits than the cluster has cores.

    Cleaning costs CPU per cell.  A feed delivered as one large row group
    scans as a single task; a round-robin shuffle of its cells then lets
    every core clean.  A large, well-split feed already has more splits
    than cores and is left as it is, so no shuffle is added at scale.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect): keep the input as it is.
        return df
    if splits >= cores:
        return df
    return df.select(*ROW_ID, *schema.RAW_COLUMNS).repartition(cores)


def clean_dates(raw: DataFrame) -> DataFrame:
    return raw.select(*ROW_ID, fn.clean_date(_cell("data")).alias("data"))


def clean_times(raw: DataFrame) -> DataFrame:
    return raw.select(*ROW_ID, fn.clean_time(_cell("horario")).alias("horario"))


def normalize_labels(raw: DataFrame) -> DataFrame:
    """The three free-text labels, normalised only."""
    return raw.select(
        *ROW_ID, *[fn.normalize_text(_cell(c)).alias(c) for c in ("tipo_de_ocorrencia", "sentido", "tipo_de_acidente")]
    )


def classify_occurrence_types(raw: DataFrame) -> DataFrame:
    t = raw.select(*ROW_ID, fn.normalize_text(_cell("tipo_de_ocorrencia")).alias("_t"))
    return t.select(*ROW_ID, fn.occurrence_class(F.col("_t")).alias("tipo_de_ocorrencia"))


def canonicalize_accident_types(raw: DataFrame) -> DataFrame:
    t = raw.select(*ROW_ID, fn.normalize_text(_cell("tipo_de_acidente")).alias("_t"))
    return t.select(*ROW_ID, fn.accident_type(F.col("_t")).alias("tipo_de_acidente"))


def normalize_directions(raw: DataFrame) -> DataFrame:
    return raw.select(*ROW_ID, fn.normalize_direction(_cell("sentido")).alias("sentido"))


def extract_road_numbers(raw: DataFrame) -> DataFrame:
    return raw.select(*ROW_ID, fn.extract_road_number(_cell("trecho")).alias("trecho"))


def clean_kms(raw: DataFrame) -> DataFrame:
    t = raw.select(*ROW_ID, F.translate(fn.number_text(_cell("km")), ",", ".").alias("_t"))
    x = t.select(*ROW_ID, fn.parse_number(F.col("_t")).alias("_x"))
    return x.select(*ROW_ID, fn.round_km(F.col("_x")).alias("km"))


def _numbers(raw: DataFrame, cols: list[str]) -> DataFrame:
    t = raw.select(*ROW_ID, *[fn.number_text(_cell(c)).alias(c) for c in cols])
    return t.select(*ROW_ID, *[fn.parse_number(F.col(c)).alias(c) for c in cols])


def coerce_numeric(raw: DataFrame) -> DataFrame:
    """Occurrence number and the 15 counters as doubles; junk -> NULL."""
    return _numbers(raw, ["n_da_ocorrencia"] + schema.METRICS)


def fill_missing_metrics(raw: DataFrame) -> DataFrame:
    """The 15 counters as doubles with NULL -> 0; fractions and negatives kept."""
    n = _numbers(raw, schema.METRICS)
    return n.select(*ROW_ID, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in schema.METRICS])


def default_occurrence_numbers(raw: DataFrame) -> DataFrame:
    t = raw.select(*ROW_ID, fn.number_text(_cell("n_da_ocorrencia")).alias("_t"))
    return t.select(*ROW_ID, fn.parse_occurrence_number(F.col("_t")).alias("n_da_ocorrencia"))


def clean_accidents(raw: DataFrame, narrow: bool = True, name_misfits: bool = False) -> DataFrame:
    """Raw feed -> clean accident table, one row per record with a valid date.

    Columns follow :data:`roadstar.schema.CLEAN_SCHEMA`.  Counters stay
    untruncated doubles (NULL -> 0); totals and severity are computed from
    them.  With ``narrow=False`` ``km`` keeps a wide decimal(38,2), so that
    out-of-range markers can be counted before they are narrowed to the
    warehouse's decimal(10,2).  With ``name_misfits`` a last column
    ``fora_do_intervalo`` lists the columns whose value was read but is too
    large for the warehouse (see :func:`roadstar.operators.quality.require_fitting`).

    The work is staged in three projections -- prepare each cell once,
    parse and classify, then derive -- so no costly expression (a regular
    expression over a cell) is evaluated twice and the generated code of
    each projection stays small.  Catalyst keeps the stages apart because
    merging them would repeat those expressions.  The counters are parsed as
    one array: written out for each of them, the generated code gets too long
    for the JVM to compile.
    """
    require_columns(raw)
    prepared = raw.select(
        *ROW_ID,
        fn.clean_date(_cell("data")).alias("data"),
        fn.clean_time(_cell("horario")).alias("horario"),
        fn.number_text(_cell("n_da_ocorrencia")).alias("_n"),
        fn.collapse_space(_cell("tipo_de_ocorrencia")).alias("_ocorrencia"),
        F.translate(fn.number_text(_cell("km")), ",", ".").alias("_km"),
        fn.extract_road_number(_cell("trecho")).alias("trecho"),
        *([_cell("trecho").alias("_trecho")] if name_misfits else []),
        fn.collapse_space(_cell("sentido")).alias("_sentido"),
        fn.collapse_space(_cell("tipo_de_acidente")).alias("_acidente"),
        F.transform(F.array(*[_cell(c) for c in schema.METRICS]), lambda c: F.coalesce(fn.to_number(c), F.lit(0.0))).alias("_contadores"),
    ).where(F.col("data").isNotNull())
    # Comparing the texts and returning them are two uses, so they are made one projection earlier.
    labels = ["_ocorrencia", "_sentido", "_acidente"]
    prepared = prepared.select(*[fn.null_if_null_word(F.col(c)).alias(c) if c in labels else c for c in prepared.columns])
    parsed = prepared.select(
        *ROW_ID,
        "data",
        "horario",
        fn.parse_occurrence_number(F.col("_n")).alias("n_da_ocorrencia"),
        fn.occurrence_class(F.col("_ocorrencia")).alias("tipo_de_ocorrencia"),
        fn.parse_number(F.col("_km")).alias("_km"),
        "trecho",
        *(["_trecho", "_n"] if name_misfits else []),
        fn.direction(F.col("_sentido")).alias("sentido"),
        fn.accident_type(F.col("_acidente")).alias("tipo_de_acidente"),
        *[F.col("_contadores")[i].alias(c) for i, c in enumerate(schema.METRICS)],
    )
    d = F.col("data")
    m = {c: F.col(c) for c in schema.METRICS}
    # What is returned and also tested for its size is worked out once, one projection earlier.
    sized = parsed.select(
        "*",
        fn.round_km(F.col("_km"), narrow=False).alias("km"),
        truncated_sum([m[c] for c in schema.VEHICLES]).alias("total_veiculos_envolvidos"),
        truncated_sum([m[c] for c in schema.PEOPLE]).alias("total_vitimas"),
    )
    km = F.col("km").try_cast("decimal(10,2)")
    own = {
        # A number that doesn't fit has become 0.
        "n_da_ocorrencia": (F.col("n_da_ocorrencia") == 0) & fn.parse_number(F.col("_n")).isNotNull() & fn.parse_number(F.col("_n")).try_cast("bigint").isNull(),
        "km": F.col("_km").isNotNull() & km.isNull(),
        "trecho": F.col("trecho").isNull() & fn.null_if_missing(F.col("_trecho")).rlike("[0-9]"),
    }
    totals = {c: F.col(c).isNull() for c in ("total_veiculos_envolvidos", "total_vitimas")}
    misfits = own | {c: m[c].try_cast("int").isNull() for c in schema.METRICS} | totals
    named = F.array_compact(F.array(*[F.when(unfit, F.lit(c)) for c, unfit in misfits.items()]))
    # Hardly any record has a misfit, so the columns are only gone through where there can be one.
    wide_counter = (F.greatest(*m.values()) > _INT_MAX) | (F.least(*m.values()) < -_INT_MAX)
    possible = reduce(lambda a, b: a | b, [wide_counter, *totals.values(), *own.values()])
    named = F.when(possible, named).otherwise(F.array().cast("array<string>")).alias("fora_do_intervalo")
    return sized.select(
        *ROW_ID,
        "data",
        "horario",
        "n_da_ocorrencia",
        "tipo_de_ocorrencia",
        (km if narrow else F.col("km")).alias("km"),
        "trecho",
        "sentido",
        "tipo_de_acidente",
        *schema.METRICS,
        F.dayofmonth(d).alias("dia"),
        F.month(d).alias("mes"),
        F.year(d).alias("ano"),
        F.quarter(d).alias("trimestre"),
        fn.weekday_name(d).alias("dia_semana"),
        "total_veiculos_envolvidos",
        "total_vitimas",
        severity(m["mortos"], m["gravemente_feridos"], m["moderadamente_feridos"], m["levemente_feridos"]).alias(
            "gravidade_acidente"
        ),
        *([named] if name_misfits else []),
    )


def drop_invalid_dates(raw: DataFrame) -> DataFrame:
    return clean_dates(raw).where(F.col("data").isNotNull())


def calendar_parts(raw: DataFrame) -> DataFrame:
    d = F.col("data")
    return drop_invalid_dates(raw).select(
        *ROW_ID, "data", F.dayofmonth(d).alias("dia"), F.month(d).alias("mes"), F.year(d).alias("ano"),
        F.quarter(d).alias("trimestre"),
    )


def weekday_names(raw: DataFrame) -> DataFrame:
    return drop_invalid_dates(raw).select(*ROW_ID, "data", fn.weekday_name(F.col("data")).alias("dia_semana"))


def fact_measures(clean: DataFrame) -> list[Column]:
    """The fact's measure columns from a clean table: counters truncated to int."""
    return (
        [F.col("horario")]
        + [F.col(c).try_cast("int").alias(c) for c in schema.METRICS]
        + [F.col("total_veiculos_envolvidos"), F.col("total_vitimas"), F.col("gravidade_acidente")]
    )


def project_fact_columns(clean: DataFrame) -> DataFrame:
    return clean.select(*ROW_ID, *fact_measures(clean))
