"""Cutting delimited files of any size into records, in parallel.

A line break ends a record unless it stands inside a quoted field, so where a
record ends depends on everything before it.  Spark's text source still reads
a large file as many blocks of whole lines: for each line it is worked out how
it would end if it began outside a quoted field, and how if it began inside
one.  Those pairs of answers are chained, first within each block and then over
the few blocks of a file, which tells for every line how it really begins.

The lines are shuffled once by block.  Only records of several lines are
grouped; all others are cut where they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from roadstar.operators.joins import lookup_join
from roadstar.operators.keys import materialise
from roadstar.sources.delimited import ENCODING, decode_records

# States while reading a line: at the start of a field, inside a plain field (or behind a closing quote),
# inside a quoted field, and just behind a quote in it.
_START, _PLAIN, _QUOTED, _QUOTE = range(4)
_NEXT = {
    '"': [_QUOTED, _PLAIN, _QUOTE, _QUOTED],
    ";": [_START, _START, _QUOTED, _START],
    "x": [_PLAIN, _PLAIN, _QUOTED, _PLAIN],
}

_BLOCK = ["caminho", "bloco"]


def ends_inside(line: Column, inside: bool) -> Column:
    """Whether a line ends inside a quoted field, given whether it begins in one."""
    signs = F.split(F.regexp_replace(line, '[^";]+', "x"), "")

    def step(state: Column, sign: Column) -> Column:
        after = state
        for known, states in _NEXT.items():
            after = F.when(sign == known, F.get(F.array(*map(F.lit, states)), state)).otherwise(after)
        return after

    state = F.aggregate(signs, F.lit(_QUOTED if inside else _START), step)
    return F.when(F.contains(line, F.lit('"')), state == _QUOTED).otherwise(F.lit(inside))


def _begins_inside(rows: DataFrame, order: WindowSpec) -> DataFrame:
    """Add ``dentro_0`` and ``dentro_1``: whether each row begins inside a quoted field if the first row begins outside or inside.

    ``fim_0`` and ``fim_1`` say how a row ends if it begins outside or inside.
    If both are equal, they settle the state; if a row turns the state round,
    it is the number of such rows since the last settled one that counts.
    """
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    turns = F.col("fim_0") & ~F.col("fim_1")
    rows = rows.withColumn("_voltas", F.coalesce(F.sum(turns.cast("long")).over(before), F.lit(0)))
    settled = F.when(F.col("fim_0") == F.col("fim_1"), F.struct("fim_0", "_voltas"))
    rows = rows.withColumn("_certo", F.last(settled, ignorenulls=True).over(before))
    odd = (F.col("_voltas") - F.coalesce("_certo._voltas", F.lit(0))) % 2 == 1
    known = [F.coalesce("_certo.fim_0", F.lit(first)) for first in (False, True)]
    return rows.select("*", *[(k != odd).alias(f"dentro_{i}") for i, k in enumerate(known)]).drop("_voltas", "_certo")


def file_lines(spark: SparkSession, path: str, named_folders: bool = False) -> DataFrame:
    """Lines of the files under ``path``, ended by LF, CR LF or CR, with their place.

    ``named_folders``: each file lies in a folder ``arquivo=<name>`` that gives
    its name; otherwise its own name counts.
    """
    reader = spark.read.option("lineSep", "\n")
    lines = reader.schema("value string, arquivo string").text(path) if named_folders else reader.text(path)
    meta = F.col("_metadata")
    name = F.col("arquivo") if named_folders else meta["file_name"]
    text = F.decode(F.col("value").cast("binary"), ENCODING)
    lines = lines.select(name.alias("arquivo"), meta["file_path"].alias("caminho"), meta["file_block_start"].alias("bloco"), meta["file_size"].alias("tamanho"),
                         F.monotonically_increasing_id().alias("ordem"), text.alias("texto"))
    with_return = F.endswith("texto", F.lit("\r"))
    parts = F.split(F.when(with_return, F.expr("left(texto, length(texto) - 1)")).otherwise(F.col("texto")), "\r", -1)
    last = F.when(with_return, F.lit("\r\n")).otherwise(F.lit("\n"))
    lines = lines.select("arquivo", *_BLOCK, "tamanho", "ordem", (F.length("texto") + 1).alias("_bytes"), parts.alias("_partes"), last.alias("_ultima"))
    return lines.select(
        "arquivo", *_BLOCK, "tamanho", "ordem", F.posexplode("_partes").alias("parte", "texto"), "_partes", "_bytes", "_ultima"
    ).select(
        "arquivo", *_BLOCK, "tamanho", "ordem", "parte", "texto",
        F.when(F.col("parte") == F.size("_partes") - 1, F.col("_ultima")).otherwise(F.lit("\r")).alias("quebra"),
        F.when(F.col("parte") == 0, F.col("_bytes")).otherwise(0).cast("long").alias("bytes"),
    )


def cut_records(lines: DataFrame) -> DataFrame:
    """(arquivo, linha, conteudo): the records of :func:`file_lines`, without their line breaks.

    Records are numbered from 1 in each file.  Lines that are empty or hold
    only spaces and tabs are counted, but give no row.  A quoted field that is
    never closed runs to the end of its file.
    """
    order = Window.partitionBy(*_BLOCK).orderBy("ordem", "parte")
    ends = lines.select("*", ends_inside(F.col("texto"), False).alias("fim_0"), ends_inside(F.col("texto"), True).alias("fim_1"))
    placed = _begins_inside(ends, order)
    placed = materialise(placed.select("*", *[F.sum((~F.col(f"dentro_{i}")).cast("long")).over(order).alias(f"registro_{i}") for i in (0, 1)]), "lines")

    final = F.max_by(F.struct(*[F.when(F.col(f"dentro_{i}"), F.col("fim_1")).otherwise(F.col("fim_0")).alias(f"fim_{i}") for i in (0, 1)]), F.struct("ordem", "parte"))
    blocks = placed.groupBy(*_BLOCK).agg(final.alias("_fim"), F.max("registro_0").alias("n_0"), F.max("registro_1").alias("n_1"), F.sum("bytes").alias("bytes"), F.max("tamanho").alias("tamanho"))
    of_file = Window.partitionBy("caminho").orderBy("bloco")  # a row for each block, not for each line
    blocks = _begins_inside(blocks.select(*_BLOCK, "_fim.*", "n_0", "n_1", "bytes", "tamanho"), of_file)
    records = F.sum(F.when(F.col("dentro_0"), F.col("n_1")).otherwise(F.col("n_0"))).over(of_file.rowsBetween(Window.unboundedPreceding, -1))
    broken = F.sum("bytes").over(Window.partitionBy("caminho")) == F.col("tamanho")
    blocks = materialise(blocks.select(*_BLOCK, F.col("dentro_0").alias("dentro"), F.coalesce(records, F.lit(0)).alias("antes"), broken.alias("quebra_final")), "blocks")

    found = lookup_join(placed, blocks, _BLOCK, how="inner")
    real = lambda name: F.when(F.col("dentro"), F.col(f"{name}_1")).otherwise(F.col(f"{name}_0"))
    found = found.select("arquivo", "caminho", "bloco", "ordem", "parte", "texto", "quebra", "quebra_final", (F.col("antes") + real("registro")).alias("linha"),
                         real("dentro").alias("continua"), "fim_0", "fim_1")
    found = found.withColumn("aberta", F.when(F.col("continua"), F.col("fim_1")).otherwise(F.col("fim_0")))
    whole = found.where("not continua and not aberta").where(~F.col("texto").rlike(r"^[ \t]*$")).select("arquivo", "linha", "texto")

    pieces = found.where("continua or aberta").groupBy("arquivo", "caminho", "linha").agg(F.array_sort(F.collect_list(F.struct("bloco", "ordem", "parte", "texto", "quebra", "aberta", "quebra_final"))).alias("p"))
    # Every piece but the last is followed by its line break; the last one too if the file ends with one inside the field.
    joined = F.array_join(F.transform("p", lambda x, i: F.concat(x["texto"], F.when((i < F.size("p") - 1) | (x["aberta"] & x["quebra_final"]), x["quebra"]).otherwise(F.lit("")))), "")
    return whole.unionByName(pieces.select("arquivo", "linha", joined.alias("texto"))).select("arquivo", "linha", F.encode("texto", ENCODING).alias("conteudo"))


def read_csv_files(spark: SparkSession, path: str, named_folders: bool = False) -> DataFrame:
    """The records of all delimited files under ``path`` as ``arquivo``, ``linha`` and the 23 text columns.

    The first record of a file is its header; a file whose header lacks a
    column, or whose first line is blank, stops the job with its name.
    """
    return decode_records(materialise(cut_records(file_lines(spark, path, named_folders)), "records"))
