"""Diagnostics of a clean accident table and of the star built from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_SIZE = 20


def profile_categories(clean: DataFrame) -> DataFrame:
    """Distinct non-NULL occurrence types, ascending code-point order."""
    c = F.col("tipo_de_ocorrencia")
    return clean.select(c).where(c.isNotNull()).distinct().orderBy(c)


def profile_nulls(clean: DataFrame) -> DataFrame:
    """(preenchidos, nulos): rows with and without a road number."""
    return clean.agg(
        F.count("trecho").alias("preenchidos"),
        F.count_if(F.col("trecho").isNull()).cast("bigint").alias("nulos"),
    )


def profile_sample(clean: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """First ``size`` non-NULL road numbers in input order, repeats kept.

    ``orderBy(...).limit`` plans as a distributed top-k: each task keeps
    only its first ``size`` rows.
    """
    first = (
        clean.where(F.col("trecho").isNotNull())
        .select("arquivo", "linha", "trecho")
        .orderBy(F.col("arquivo").asc_nulls_last(), F.col("linha").asc_nulls_last())
        .limit(size)
    )
    # At most `size` rows: a single-partition window is bounded here.
    order = Window.orderBy(F.col("arquivo").asc_nulls_last(), F.col("linha").asc_nulls_last())
    pos = F.row_number().over(order).cast("int")
    return first.select(pos.alias("posicao"), "arquivo", "linha", "trecho").orderBy("posicao")


def profile_row_counts(counts: dict[str, DataFrame]) -> DataFrame:
    """(etapa, linhas) for each named table, in the given order."""
    rows = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("linhas")).select(F.lit(name).alias("etapa"), "linhas")
        for name, df in counts.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), rows)


LATE_DAYS = 30


def landing_delay_by_month(raw: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Feed lateness per landing month (UTC), copies counted each time.

    (ano_recebimento, mes_recebimento, registros, com_data_valida,
    atrasados, atraso_max_dias): records landed in the month, those with a
    valid accident date, those landed more than ``late_days`` days after
    the accident, and the longest delay in days.  Landing days come from
    epoch seconds, so the result does not depend on the session time zone.
    """
    from roadstar.functions import clean_date

    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("recebido_em")) / 86400).cast("int"))
    rows = raw.select(day.alias("_dia"), clean_date(F.col("data").cast("string")).alias("_data"))
    delay = F.datediff(F.col("_dia"), F.col("_data"))
    return (
        rows.groupBy(F.year("_dia").alias("ano_recebimento"), F.month("_dia").alias("mes_recebimento"))
        .agg(
            F.count(F.lit(1)).alias("registros"),
            F.count("_data").alias("com_data_valida"),
            F.count_if(delay > late_days).cast("bigint").alias("atrasados"),
            F.max(delay).alias("atraso_max_dias"),
        )
        .orderBy("ano_recebimento", "mes_recebimento")
    )
