"""Reading whole delimited files, against plain Python over the same bytes."""

import os
import random

import pytest

from roadstar import schema
from roadstar.sources.delimited_files import cut_records, file_lines, read_csv_files
from roadstar.sources.feed import MissingColumnError


def python_records(data: bytes) -> dict[int, str]:
    """One character at a time; the state is that of the field being read."""
    text, out, record, number, quoted, start, i = data.decode("latin-1"), {}, "", 1, False, True, 0
    while i < len(text):
        c = text[i]
        if quoted:
            record += c
            if c == '"':
                if text[i + 1 : i + 2] == '"':
                    record += '"'
                    i += 1
                else:
                    quoted = False
        elif c in "\r\n":
            i += text[i : i + 2] == "\r\n"
            out[number], record, number, start = record, "", number + 1, True
        else:
            quoted = start and c == '"'
            start = c == ";"
            record += c
        i += 1
    if record:
        out[number] = record
    return {n: r for n, r in out.items() if r.strip(" \t")}


def cut(spark, path):
    found = {}
    for r in cut_records(file_lines(spark, path)).collect():
        assert found.setdefault(r.arquivo, {}).setdefault(r.linha, bytes(r.conteudo).decode("latin-1")) is not None
    return found


@pytest.fixture
def small_blocks(spark):
    """Blocks of 2 kB, so that a small file is read by many tasks."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_made_up_files_in_many_blocks(spark, scratch, small_blocks):
    rng = random.Random(8)
    signs = ['"', '"', '""', ";", ";", ';"', '";', "\n", "\r\n", "\r", "a", "é b", " \t", "N/A", "x" * 50]
    files = {f"f{k}.csv": "".join(rng.choice(signs) for _ in range(rng.choice([0, 3, 40, 3000]))) for k in range(12)}
    files |= {"open.csv": 'a;b\nc;"d\ne', "open-break.csv": 'a;b\nc;"d\ne\n', "long.csv": 'a\n"' + "y;\n" * 4000 + '";b\nend', "no-break.csv": "a\nb", "blank.csv": "a\n\n \t\r\nb\n\n"}
    for name, text in files.items():
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(text.encode("latin-1"))
    lines = file_lines(spark, scratch)
    assert lines.where("arquivo = 'long.csv'").select("bloco").distinct().count() > 4
    assert cut(spark, scratch) == {name: r for name, text in files.items() if (r := python_records(text.encode("latin-1")))}


def test_columns_by_header_name(spark, scratch, small_blocks):
    names = list(reversed(schema.RAW_COLUMNS))
    rows = [[f"{i};\n{c}" if i % 3 == 0 else f"{i}{c}" for c in names] for i in range(300)]
    with open(os.path.join(scratch, "a.csv"), "w", encoding="latin-1", newline="") as f:
        f.write(";".join(f" {c.upper()} " for c in names) + "\r\n")
        f.writelines(";".join(f'"{v}"' if "\n" in v else v for v in row) + "\r\n" for row in rows)
    found = read_csv_files(spark, scratch)
    assert found.columns == ["arquivo", "linha", *schema.RAW_COLUMNS]
    assert {r.linha: [r[c] for c in names] for r in found.collect()} == {i + 2: row for i, row in enumerate(rows)}


def test_missing_column_is_named(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w") as f:
        f.write(";".join(schema.RAW_COLUMNS[1:]) + "\n1;2\n")
    with pytest.raises(MissingColumnError, match="data"):
        read_csv_files(spark, scratch)
