"""The checks must find planted violations, not only report zeros."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roadstar import schema
from roadstar.operators import quality


@pytest.fixture
def star(spark):
    dd = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), 1, 1, 2024, 1, "segunda-feira"), (2, dt.date(2024, 1, 2), 2, 1, 2024, 1, "terça-feira")],
        schema.DIM_DATE_SCHEMA,
    )
    dl = spark.createDataFrame(
        [(1, Decimal("1.00"), 101, "sul"), (2, None, None, "não informado"), (3, Decimal("2.00"), 116, "norte")],
        schema.DIM_LOCATION_SCHEMA,
    )
    do = spark.createDataFrame([(1, 0, "não informado", "não informado"), (2, 10, "sem vítima", "x")],
                               schema.DIM_OCCURRENCE_SCHEMA)
    facts = [(i, 1 + i % 2, 1 + i % 3, 1 + i % 2, "10:00:00") + (0,) * 15 + (0, 0, "sem vítimas") for i in range(1, 7)]
    fa = spark.createDataFrame(facts, schema.FACT_SCHEMA)
    return {schema.DIM_DATE: dd, schema.DIM_LOCATION: dl, schema.DIM_OCCURRENCE: do, schema.FACT: fa}


def _d(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_clean_star_passes(star):
    report = quality.enforce(star)
    assert report.count() == 30
    assert report.where("violacoes > 0").count() == 0


def test_missing_dimension_rows_are_orphans(star):
    star[schema.DIM_DATE] = star[schema.DIM_DATE].where("id_data != 1")
    star[schema.DIM_LOCATION] = star[schema.DIM_LOCATION].where("id_localizacao != 3")
    fk = _d(quality.check_foreign_keys(star), "dimensao", "orfaos")
    assert fk == {"dim_data": 3, "dim_localizacao": 2, "dim_ocorrencia": 0}
    with pytest.raises(quality.ValidationError, match="chave estrangeira") as failure:
        quality.enforce(star)
    assert len(failure.value.args[1]) == 30 and failure.value.args[0].count(";") == 29


def test_null_fact_key_is_an_orphan_and_a_null(star):
    star[schema.FACT] = star[schema.FACT].withColumn(
        "id_data", F.when(F.col("id_fato") == 1, F.lit(None)).otherwise(F.col("id_data"))
    )
    assert _d(quality.check_foreign_keys(star), "dimensao", "orfaos")["dim_data"] == 1
    dom = {(r.tabela, r.coluna, r.regra): r.violacoes for r in quality.check_column_domains(star).collect()}
    assert dom[(schema.FACT, "id_data", "nulo")] == 1


def test_a_member_without_a_key_and_repeated_members_change_no_orphans(star):
    star[schema.FACT] = star[schema.FACT].withColumn("id_ocorrencia", F.when(F.col("id_fato") > 2, F.col("id_ocorrencia")))
    dates, occurrences = star[schema.DIM_DATE], star[schema.DIM_OCCURRENCE]
    star[schema.DIM_DATE] = dates.unionByName(dates)
    star[schema.DIM_OCCURRENCE] = occurrences.unionByName(occurrences.withColumn("id_ocorrencia", F.lit(None).cast("bigint")))
    fk = _d(quality.check_foreign_keys(star), "dimensao", "orfaos")
    assert fk == {"dim_data": 0, "dim_localizacao": 0, "dim_ocorrencia": 2}
    star[schema.FACT] = star[schema.FACT].limit(0)
    assert set(_d(quality.check_foreign_keys(star), "dimensao", "orfaos").values()) == {0}


def test_foreign_keys_are_checked_in_one_pass_over_the_facts(star, scratch, spark):
    star[schema.FACT].write.parquet(f"{scratch}/facts")
    star[schema.FACT] = spark.read.parquet(f"{scratch}/facts")
    plan = quality.check_foreign_keys(star)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan


def test_duplicates_count_once_per_value_nulls_equal(star):
    dl = star[schema.DIM_LOCATION]
    star[schema.DIM_LOCATION] = dl.unionByName(dl.where("id_localizacao = 2").withColumn("id_localizacao", F.lit(9).cast("bigint")))
    do = star[schema.DIM_OCCURRENCE]
    twice = do.where("id_ocorrencia = 2")
    star[schema.DIM_OCCURRENCE] = do.unionByName(twice.withColumn("id_ocorrencia", F.lit(7).cast("bigint"))).unionByName(
        twice.withColumn("id_ocorrencia", F.lit(8).cast("bigint"))
    )
    uk = {(r.tabela, r.chave): r.duplicados for r in quality.check_unique_keys(star).collect()}
    assert uk[(schema.DIM_LOCATION, "km,trecho,sentido")] == 1
    assert uk[(schema.DIM_OCCURRENCE, "n_da_ocorrencia")] == 1
    assert sum(uk.values()) == 2


def test_domains(star):
    star[schema.DIM_LOCATION] = star[schema.DIM_LOCATION].select(
        "id_localizacao",
        F.when(F.col("id_localizacao") == 1, F.lit(Decimal("100000000.00")).cast("decimal(38,2)"))
        .otherwise(F.col("km").cast("decimal(38,2)")).alias("km"),
        "trecho",
        F.when(F.col("id_localizacao") == 3, F.lit("x" * 51)).otherwise(F.col("sentido")).alias("sentido"),
    )
    dom = {(r.tabela, r.coluna, r.regra): r.violacoes for r in quality.check_column_domains(star).collect()}
    assert len(dom) == 20
    assert dom[(schema.DIM_LOCATION, "km", "intervalo")] == 1
    assert dom[(schema.DIM_LOCATION, "sentido", "tamanho")] == 1
    assert sum(dom.values()) == 2
