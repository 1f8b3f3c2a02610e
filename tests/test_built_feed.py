"""Feed-based jobs on a small feed built here, odd rows included, against their SQL.

The records are made up for the test: NULL file names and line numbers,
exact copies, exotic white space, junk numbers, impossible dates and
labels that differ only by case or accents.
"""

import collections
import datetime as dt
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from roadstar import jobs, schema
from roadstar.operators import cleaning_sql, star_sql

LANDED = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def _row(arquivo, linha, **cells):
    base = {c: None for c in schema.RAW_COLUMNS}
    base.update(cells)
    return {"arquivo": arquivo, "linha": linha, "recebido_em": LANDED, **base, "observacao": None}


ROWS = [
    _row("b.csv", 2, data="1/2/2024", n_da_ocorrencia="7", tipo_de_ocorrencia="Sem Vítima", km="1,005",
         trecho="BR-101/SC", sentido="Norte", tipo_de_acidente="Saida de Pista", mortos="0.5", ilesos="2"),
    _row("b.csv", 2, data="1/2/2024", n_da_ocorrencia="7", tipo_de_ocorrencia="Sem Vítima", km="1,005",
         trecho="BR-101/SC", sentido="Norte", tipo_de_acidente="Saida de Pista", mortos="0.5", ilesos="2"),
    _row("a.csv", 9, data="29/02/2024", n_da_ocorrencia="7", tipo_de_ocorrencia="com vitima", km=" 2.675 ",
         trecho="br 101", sentido=" NORTE ", tipo_de_acidente='""colis�o traseira""', automovel="1.5"),
    _row(None, 3, data="01/01/2024", n_da_ocorrencia="s/n", tipo_de_ocorrencia="NaN", km="1e2", trecho="Contorno",
         sentido="null", tipo_de_acidente="Choque - defensa, barreira ou submarino\"\"", moto="-1"),
    _row("a.csv", None, data="31/12/2023", n_da_ocorrencia="12.9", tipo_de_ocorrencia="2 - Aciden", km="x",
         trecho="007", sentido="Sul", tipo_de_acidente="capotamento", gravemente_feridos=" 1 "),
    _row("a.csv", 4, data="31/02/2024", n_da_ocorrencia="8"),
    _row("a.csv", 5, data="2024-01-05", n_da_ocorrencia="9"),
    _row("c.csv", 2, data="7/7/2024", horario="7:5:0", n_da_ocorrencia="0", km="-0,125", trecho="-5",
         sentido="Sul", tipo_de_acidente="N/A", levemente_feridos="1,5", ilesos="#N/A"),
]


@pytest.fixture(scope="module")
def built():
    folder = tempfile.mkdtemp(prefix="roadstar-built-feed-")
    frame = pd.DataFrame(ROWS).astype({"linha": "Int64", **{c: "string" for c in schema.RAW_COLUMNS}})
    frame.to_parquet(os.path.join(folder, "acidentes_brutos.parquet"), index=False, coerce_timestamps="us")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW acidentes_brutos AS SELECT * FROM read_parquet('{folder}/acidentes_brutos.parquet')")
    return folder, con


NAMES = [
    "clean_accidents", "clean_km", "normalize_text", "coerce_numeric", "default_occurrence_number",
    "canonicalize_accident_type", "surrogate_keys", "dim_date", "dim_location", "dim_occurrence",
    "fact_accidents", "profile_sample", "profile_row_counts", "landing_delay_by_month",
]


@pytest.mark.parametrize("name", NAMES)
def test_built_feed(spark, built, name):
    folder, con = built
    sql = getattr(cleaning_sql, f"{name.upper()}_SQL", None) or getattr(star_sql, f"{name.upper()}_SQL")
    got = collections.Counter(tuple(r) for r in getattr(jobs, name)(spark, folder).collect())
    assert got == collections.Counter(con.execute(sql).fetchall())


def test_copies_and_null_positions(spark, built):
    folder, _ = built
    keys = {(r["arquivo"], r["linha"]): r["id"] for r in jobs.surrogate_keys(spark, folder).collect()}
    assert keys[("a.csv", 9)] == 1 and keys[("a.csv", None)] == 2
    assert keys[(None, 3)] == 6
    occ = {r["n_da_ocorrencia"]: r["tipo_de_acidente"] for r in jobs.dim_occurrence(spark, folder).collect()}
    # Number 7 first appears in a.csv line 9 (before b.csv), so its labels come from
    # there; the quoted label is looked up before its quotes are repaired, so the
    # broken character stays.
    assert occ[7] == "colis\ufffdo traseira"


def test_typed_cells_are_read_as_text(spark, built):
    """A feed whose all-NULL cells were stored with a non-text type still cleans."""
    folder = tempfile.mkdtemp(prefix="roadstar-typed-feed-")
    frame = pd.DataFrame(ROWS).astype({"linha": "Int64"})
    frame["bicicleta"] = pd.array([None] * len(frame), dtype="Int32")
    frame.to_parquet(os.path.join(folder, "acidentes_brutos.parquet"), index=False, coerce_timestamps="us")
    assert jobs.clean_accidents(spark, folder).count() == jobs.clean_accidents(spark, built[0]).count()
