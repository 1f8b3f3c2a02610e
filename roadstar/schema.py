"""Column groups, labels and table schemas of the accident warehouse.

Table and column names stay in Portuguese because they are the names the
warehouse publishes: ``data`` (date), ``horario`` (time of day),
``trecho`` (road), ``sentido`` (direction), ``ilesos`` (uninjured),
``mortos`` (dead), ``gravidade`` (severity), ``não informado`` (not
reported).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Vehicle counters of a raw record, in feed order.
VEHICLES = [
    "automovel",
    "bicicleta",
    "caminhao",
    "moto",
    "onibus",
    "outros",
    "tracao_animal",
    "transporte_de_cargas_especiais",
    "trator_maquinas",
    "utilitarios",
]

# People counters of a raw record, in feed order (uninjured first).
PEOPLE = [
    "ilesos",
    "levemente_feridos",
    "moderadamente_feridos",
    "gravemente_feridos",
    "mortos",
]

METRICS = VEHICLES + PEOPLE

# The 23 data columns every raw feed must carry.
RAW_COLUMNS = [
    "data",
    "horario",
    "n_da_ocorrencia",
    "tipo_de_ocorrencia",
    "km",
    "trecho",
    "sentido",
    "tipo_de_acidente",
] + METRICS

# Cell texts that a delimited-file reader treats as missing values
# (exact, case-sensitive), as pandas' default NA list.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Words that, after trimming and lower-casing, mean "no value" in a label.
NULL_WORDS = ["", "nan", "none", "null"]

NOT_REPORTED = "não informado"

# Portuguese weekday names, Monday first.
WEEKDAYS = [
    "segunda-feira",
    "terça-feira",
    "quarta-feira",
    "quinta-feira",
    "sexta-feira",
    "sábado",
    "domingo",
]

# Severity labels, worst first.
SEVERITY_FATAL = "fatal"
SEVERITY_SERIOUS = "grave"
SEVERITY_INJURED = "com feridos"
SEVERITY_NONE = "sem vítimas"

# Occurrence-type classes.
OCCURRENCE_WITHOUT_VICTIM = "sem vítima"
OCCURRENCE_WITH_VICTIM = "com vítima"

# Whole-value corrections of normalised accident-type labels.  Keys carry
# the U+FFFD replacement character left by a broken encoding.
ACCIDENT_TYPE_FIXES = {
    "colis�o traseira": "colisão traseira",
    "colis�o lateral": "colisão lateral",
    "colis�o transversal": "colisão transversal",
    "saida de pista": "saída de pista",
    'choque - defensa, barreira ou submarino""': "choque - defensa, barreira ou submarino",
}

# Warehouse tables, dimensions before the fact (load order).
DIM_DATE = "dim_data"
DIM_LOCATION = "dim_localizacao"
DIM_OCCURRENCE = "dim_ocorrencia"
FACT = "fato_acidentes"
DIMENSIONS = [DIM_DATE, DIM_LOCATION, DIM_OCCURRENCE]
TABLES = DIMENSIONS + [FACT]

# Length limits of text columns (characters).
TEXT_LIMITS = {
    (DIM_DATE, "dia_semana"): 20,
    (DIM_LOCATION, "sentido"): 50,
    (DIM_OCCURRENCE, "tipo_de_ocorrencia"): 150,
    (DIM_OCCURRENCE, "tipo_de_acidente"): 150,
    (FACT, "gravidade_acidente"): 50,
}

# km is stored as decimal(10,2): absolute values must stay below 10^8.
KM_LIMIT = 10**8

DIM_DATE_SCHEMA = T.StructType(
    [
        T.StructField("id_data", T.LongType()),
        T.StructField("data_completa", T.DateType()),
        T.StructField("dia", T.IntegerType()),
        T.StructField("mes", T.IntegerType()),
        T.StructField("ano", T.IntegerType()),
        T.StructField("trimestre", T.IntegerType()),
        T.StructField("dia_semana", T.StringType()),
    ]
)

DIM_LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("id_localizacao", T.LongType()),
        T.StructField("km", T.DecimalType(10, 2)),
        T.StructField("trecho", T.IntegerType()),
        T.StructField("sentido", T.StringType()),
    ]
)

DIM_OCCURRENCE_SCHEMA = T.StructType(
    [
        T.StructField("id_ocorrencia", T.LongType()),
        T.StructField("n_da_ocorrencia", T.LongType()),
        T.StructField("tipo_de_ocorrencia", T.StringType()),
        T.StructField("tipo_de_acidente", T.StringType()),
    ]
)

FACT_MEASURES = ["horario"] + METRICS + [
    "total_veiculos_envolvidos",
    "total_vitimas",
    "gravidade_acidente",
]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("id_fato", T.LongType()),
        T.StructField("id_data", T.LongType()),
        T.StructField("id_localizacao", T.LongType()),
        T.StructField("id_ocorrencia", T.LongType()),
        T.StructField("horario", T.StringType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in METRICS]
    + [
        T.StructField("total_veiculos_envolvidos", T.IntegerType()),
        T.StructField("total_vitimas", T.IntegerType()),
        T.StructField("gravidade_acidente", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    DIM_DATE: DIM_DATE_SCHEMA,
    DIM_LOCATION: DIM_LOCATION_SCHEMA,
    DIM_OCCURRENCE: DIM_OCCURRENCE_SCHEMA,
    FACT: FACT_SCHEMA,
}

# Primary key of each table.
PRIMARY_KEYS = {
    DIM_DATE: "id_data",
    DIM_LOCATION: "id_localizacao",
    DIM_OCCURRENCE: "id_ocorrencia",
    FACT: "id_fato",
}

# Clean accident table: typed cells plus derived calendar parts, totals
# and severity, one row per accident with a valid date.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("arquivo", T.StringType()),
        T.StructField("linha", T.LongType()),
        T.StructField("data", T.DateType()),
        T.StructField("horario", T.StringType()),
        T.StructField("n_da_ocorrencia", T.LongType()),
        T.StructField("tipo_de_ocorrencia", T.StringType()),
        T.StructField("km", T.DecimalType(10, 2)),
        T.StructField("trecho", T.IntegerType()),
        T.StructField("sentido", T.StringType()),
        T.StructField("tipo_de_acidente", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in METRICS]
    + [
        T.StructField("dia", T.IntegerType()),
        T.StructField("mes", T.IntegerType()),
        T.StructField("ano", T.IntegerType()),
        T.StructField("trimestre", T.IntegerType()),
        T.StructField("dia_semana", T.StringType()),
        T.StructField("total_veiculos_envolvidos", T.IntegerType()),
        T.StructField("total_vitimas", T.IntegerType()),
        T.StructField("gravidade_acidente", T.StringType()),
    ]
)
