"""Raw record decoding against a brute-force decoder built on Python's csv reader."""

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from roadstar import schema
from roadstar.sources.delimited import decode_records, file_headers
from roadstar.sources.feed import MissingColumnError


def _python_decode(rows):
    """Brute-force decoder: one record at a time with the standard library."""
    headers = {}
    for arquivo, linha, data in rows:
        if linha == 1:
            headers[arquivo] = [n.strip().lower() for n in bytes(data).decode("latin-1").split(";")]
    out = {}
    for arquivo, linha, data in rows:
        if linha == 1:
            continue
        text = bytes(data).decode("latin-1")
        fields = next(csv.reader(io.StringIO(text, newline=""), delimiter=";", quotechar='"'), [])
        names = headers[arquivo]
        values = []
        for col in schema.RAW_COLUMNS:
            i = names.index(col)
            v = fields[i] if i < len(fields) else None
            values.append(None if v in schema.MISSING_TOKENS else v)
        out[(arquivo, linha)] = tuple(values)
    return out


def _spark_decode(df):
    return {(r["arquivo"], r["linha"]): tuple(r[c] for c in schema.RAW_COLUMNS) for r in decode_records(df).collect()}


HEADER = ";".join(c.upper() if i % 2 else f"  {c} " for i, c in enumerate(reversed(schema.RAW_COLUMNS))) + ";Observacao"


def _record(values):
    return ";".join(values)


def test_odd_records(spark):
    # Records made up for the test: quoting, separators and line breaks in quotes,
    # short and long records, missing-value tokens and Latin-1 accents.
    n = len(schema.RAW_COLUMNS) + 1
    base = ["x"] * n
    odd = [
        _record(['"a;b"', '"say ""hi"""', '"line\nbreak"'] + base[3:]),
        _record(["NA", "", "#N/A", "None", "null", "nan"] + base[6:]),
        _record(base[:5]),
        _record(base + ["extra", "more"]),
        _record(['"ab"c', "Colisão", '"unterminated'] + base[3:]),
        _record(['""', '"N/A"', " padded "] + base[3:]),
        "",
    ]
    rows = [("f1.csv", 1, bytearray(HEADER.encode("latin-1")))]
    rows += [("f1.csv", i + 2, bytearray(t.encode("latin-1"))) for i, t in enumerate(odd)]
    df = spark.createDataFrame(rows, "arquivo string, linha bigint, conteudo binary")
    assert _spark_decode(df) == _python_decode(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table_matches_python_decoding(spark, data_dir, folder):
    df = spark.read.parquet(os.path.join(data_dir, folder, "linhas_csv.parquet"))
    rows = [(r["arquivo"], r["linha"], r["conteudo"]) for r in df.collect()]
    assert _spark_decode(df) == _python_decode(rows)


def test_headers(spark):
    rows = [("b.csv", 1, bytearray(" Data ;\tHORÁRIO ;km;km".encode("latin-1")))]
    df = spark.createDataFrame(rows, "arquivo string, linha bigint, conteudo binary")
    assert [tuple(r) for r in file_headers(df).collect()] == [("b.csv", ["data", "horário", "km", "km"])]


def test_missing_column_is_named(spark):
    header = ";".join(c for c in schema.RAW_COLUMNS if c != "mortos")
    rows = [("c.csv", 1, bytearray(header.encode())), ("c.csv", 2, bytearray(b"1;2"))]
    df = spark.createDataFrame(rows, "arquivo string, linha bigint, conteudo binary")
    with pytest.raises(MissingColumnError, match="mortos"):
        decode_records(df)


def test_hot_file_is_split_off(spark, monkeypatch):
    """A file holding most records is joined to its header by broadcast, not in one task."""
    from roadstar.operators import joins

    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    header = ";".join(schema.RAW_COLUMNS)
    rows = [(f, 1, bytearray(header.encode())) for f in ("hot.csv", "cold.csv")]
    rows += [("hot.csv", i, bytearray(f"{i}/1/2024".encode())) for i in range(2, 400)]
    rows += [("cold.csv", 2, bytearray(b"1/1/2024"))]
    df = spark.createDataFrame(rows, "arquivo string, linha bigint, conteudo binary")
    out = decode_records(df, check=False)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert out.count() == 399
    assert out.where(F.col("data").isNull()).count() == 0


def test_refresh_from_files_matches_sql_over_python_decoding(spark, data_dir):
    import collections

    import duckdb
    import pandas as pd

    from roadstar import jobs
    from roadstar.operators import star_sql

    folder = os.path.join(data_dir, "sf0.01")
    df = spark.read.parquet(os.path.join(folder, "linhas_csv.parquet"))
    decoded = _python_decode([(r["arquivo"], r["linha"], r["conteudo"]) for r in df.collect()])
    feed = pd.DataFrame(
        [(a, l, None, *v) for (a, l), v in decoded.items()],
        columns=["arquivo", "linha", "recebido_em", *schema.RAW_COLUMNS],
    ).astype({"recebido_em": "datetime64[ns, UTC]"})
    con = duckdb.connect()
    con.register("acidentes_brutos", feed)
    expected = collections.Counter(con.execute(star_sql.FACT_ACCIDENTS_SQL).fetchall())
    got = collections.Counter(tuple(r) for r in jobs.warehouse_refresh_from_csv(spark, folder).collect())
    assert got == expected


def test_file_without_header_is_named(spark):
    records = spark.createDataFrame([("a.csv", 1, bytearray(b"data")), ("b.csv", 2, bytearray(b"x"))], "arquivo string, linha long, conteudo binary")
    with pytest.raises(MissingColumnError, match="b.csv"):
        decode_records(records, columns=["data"])
