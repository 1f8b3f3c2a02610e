"""Runnable jobs: one function per job, each taking ``(spark, folder)``.

``folder`` holds the input tables as ``<folder>/<table>.parquet``: the
decoded feed ``acidentes_brutos``, the raw delimited records
``linhas_csv`` and a stored star (``dim_data``, ``dim_localizacao``,
``dim_ocorrencia``, ``fato_acidentes``).  Each function returns a lazy
DataFrame; jobs that write (refreshes) put their warehouse in a fresh
folder under the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstar import schema
from roadstar.operators import cleaning, dimensions, fact, profiles, quality, quarantine
from roadstar.plans import analyses, deliveries, feed_reports, publish, refresh, reports
from roadstar.operators.keys import materialise
from roadstar.session import remove_at_session_end, remove_folder, work_folder
from roadstar.sources.delimited import decode_records, file_headers
from roadstar.sources.feed import read_feed
from roadstar.sources.warehouse import read_star_table

FEED = "acidentes_brutos"
RECORDS = "linhas_csv"


def feed(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded accident feed of ``folder``, columns checked."""
    return read_feed(spark, f"{folder.rstrip('/')}/{FEED}.parquet")


def records(spark: SparkSession, folder: str) -> DataFrame:
    """The raw delimited records of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{RECORDS}.parquet")


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """The clean accident table of ``folder``'s feed."""
    return cleaning.clean_accidents(cleaning.spread_thin_input(feed(spark, folder)))


def star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The stored star of ``folder``, by table name."""
    return {name: read_star_table(spark, folder, name) for name in schema.TABLES}


def _fact(spark, folder):
    return read_star_table(spark, folder, schema.FACT)


def _dim(spark, folder, name):
    return read_star_table(spark, folder, name)


# --- ingest -----------------------------------------------------------------

def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Raw Latin-1 records -> arquivo, linha and the 23 feed cells as text."""
    return decode_records(records(spark, folder))


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw file: its header names, trimmed and lower-cased, in file order."""
    return file_headers(records(spark, folder))


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Feed cells that cleaning loses, with the reason; records without a valid date go to a table of their own."""
    raw = feed(spark, folder)
    path = work_folder(spark, "quarantine")
    quarantine.set_aside_undated(raw, path)
    remove_at_session_end(spark, path)
    return quarantine.lost_cells(raw)


# --- cell cleaning ------------------------------------------------------------

def clean_dates(spark, folder):
    """Accident dates parsed from d/m/yyyy text; anything else or an impossible date is NULL."""
    return cleaning.clean_dates(feed(spark, folder))


def clean_times(spark, folder):
    """Times of day as HH:mm:ss; malformed or out-of-range times are NULL, rows stay."""
    return cleaning.clean_times(feed(spark, folder))


def normalize_text(spark, folder):
    """The three free-text labels trimmed, lower-cased and collapsed; null-like words are NULL."""
    return cleaning.normalize_labels(feed(spark, folder))


def classify_occurrence_type(spark, folder):
    """Occurrence type reduced to with/without victim by ordered substring rules."""
    return cleaning.classify_occurrence_types(feed(spark, folder))


def canonicalize_accident_type(spark, folder):
    """Accident type with known misspellings fixed and stray quotes repaired."""
    return cleaning.canonicalize_accident_types(feed(spark, folder))


def normalize_direction(spark, folder):
    """Direction label normalised, 'não informado' when missing."""
    return cleaning.normalize_directions(feed(spark, folder))


def extract_road_number(spark, folder):
    """Road number: the first run of digits of the road-section text."""
    return cleaning.extract_road_numbers(feed(spark, folder))


def clean_km(spark, folder):
    """Kilometre marker with a decimal comma accepted, rounded to 2 places as Python rounds."""
    return cleaning.clean_kms(feed(spark, folder))


def coerce_numeric(spark, folder):
    """Occurrence number and the 15 counters as doubles; junk is NULL."""
    return cleaning.coerce_numeric(feed(spark, folder))


def fill_missing_metrics(spark, folder):
    """The 15 counters with missing values as 0, fractions and negatives kept."""
    return cleaning.fill_missing_metrics(feed(spark, folder))


def default_occurrence_number(spark, folder):
    """Occurrence number as an integer, 0 where missing or junk."""
    return cleaning.default_occurrence_numbers(feed(spark, folder))


def drop_invalid_dates(spark, folder):
    """Only the feed rows with a valid date, the one step that drops accidents."""
    return cleaning.drop_invalid_dates(feed(spark, folder))


def calendar_parts(spark, folder):
    """Day, month, year and quarter of each accident's date."""
    return cleaning.calendar_parts(feed(spark, folder))


def weekday_name(spark, folder):
    """Portuguese weekday name of each accident's date."""
    return cleaning.weekday_names(feed(spark, folder))


def total_vehicles(spark, folder):
    """Vehicles per accident: truncated sum of the ten vehicle counters."""
    return clean(spark, folder).select("arquivo", "linha", "total_veiculos_envolvidos")


def total_victims(spark, folder):
    """People per accident, uninjured included: truncated sum of the five people counters."""
    return clean(spark, folder).select("arquivo", "linha", "total_vitimas")


def classify_severity(spark, folder):
    """Severity by worst outcome: fatal, grave, com feridos or sem vítimas."""
    return clean(spark, folder).select("arquivo", "linha", "gravidade_acidente")


def project_fact_columns(spark, folder):
    """The fact's measure columns of each clean accident: time, integer counters, totals, severity."""
    return cleaning.project_fact_columns(clean(spark, folder))


def clean_accidents(spark, folder):
    """The typed clean accident table."""
    return clean(spark, folder)


# --- star building ------------------------------------------------------------

def dim_date(spark, folder):
    """Date dimension: distinct accident dates keyed 1..N in date order."""
    return dimensions.dim_date(clean(spark, folder))


def dim_location(spark, folder):
    """Location dimension: distinct (km, road, direction), NULLs equal, keyed in direction, road, km order."""
    return dimensions.dim_location(clean(spark, folder))


def dim_occurrence(spark, folder):
    """Occurrence dimension: one row per number, labels from its first row in input order."""
    return dimensions.dim_occurrence(clean(spark, folder))


def surrogate_keys(spark, folder):
    """Clean accidents numbered 1..N in input order."""
    return fact.number_accidents(feed(spark, folder), "id").select("id", "arquivo", "linha")


def fact_accidents(spark, folder):
    """The fact built from the feed, with dimensions built from the same feed."""
    built = refresh.build_star(feed(spark, folder))
    return refresh.narrow(schema.FACT, built.tables[schema.FACT])


def lookup_date_key(spark, folder):
    """Date key of each clean accident in the stored date dimension (NULL if absent)."""
    keyed = fact.lookup_date_key(clean(spark, folder).select("arquivo", "linha", "data"),
                                 _dim(spark, folder, schema.DIM_DATE))
    return keyed.select("arquivo", "linha", "data", "id_data")


def lookup_location_key(spark, folder):
    """Location key of each clean accident in the stored location dimension, NULL parts matching."""
    keyed = fact.lookup_location_key(clean(spark, folder).select("arquivo", "linha", *fact.LOCATION_KEYS),
                                     _dim(spark, folder, schema.DIM_LOCATION))
    return keyed.select("arquivo", "linha", "km", "trecho", "sentido", "id_localizacao")


def lookup_occurrence_key(spark, folder):
    """Occurrence key of each clean accident in the stored occurrence dimension, by number."""
    keyed = fact.lookup_occurrence_key(clean(spark, folder).select("arquivo", "linha", "n_da_ocorrencia"),
                                       _dim(spark, folder, schema.DIM_OCCURRENCE))
    return keyed.select("arquivo", "linha", "n_da_ocorrencia", "id_ocorrencia")


# --- full refresh -------------------------------------------------------------

def warehouse_refresh(spark, folder):
    """Rebuild a warehouse from the feed; returns the fact as written."""
    return refresh.refresh_warehouse(feed(spark, folder), work_folder(spark, "warehouse")).fact


def warehouse_refresh_from_csv(spark, folder):
    """Rebuild a warehouse from the raw delimited files; returns the fact as written."""
    return refresh.refresh_from_records(records(spark, folder), work_folder(spark, "warehouse")).fact


# --- checks and profiles --------------------------------------------------------

def check_foreign_keys(spark, folder):
    """Fact rows whose date, location or occurrence key has no dimension row."""
    return quality.check_foreign_keys(star(spark, folder))


def check_unique_keys(spark, folder):
    """Duplicated values of the warehouse's primary and natural keys."""
    return quality.check_unique_keys(star(spark, folder))


def check_column_domains(spark, folder):
    """Required-column NULLs, over-long texts and out-of-range km values."""
    return quality.check_column_domains(star(spark, folder))


def warehouse_validate(spark, folder):
    """All 30 checks of the stored warehouse; raises if any count is above 0."""
    return quality.enforce(star(spark, folder))


def profile_categories(spark, folder):
    """Distinct cleaned occurrence types, sorted."""
    return profiles.profile_categories(clean(spark, folder))


def profile_nulls(spark, folder):
    """How many clean accidents have a road number and how many lack one."""
    return profiles.profile_nulls(clean(spark, folder))


def profile_sample(spark, folder):
    """First twenty non-NULL road numbers in input order, repeats kept."""
    return profiles.profile_sample(clean(spark, folder))


def profile_row_counts(spark, folder):
    """Rows of the feed, of the three dimensions it yields and of its fact.

    The feed is cleaned once into a scratch table of the five needed
    columns; the counts (five numbers) are computed from it and the scratch
    table is removed.
    """
    raw = feed(spark, folder)
    scope = work_folder(spark, "row-counts")
    c = materialise(
        cleaning.clean_accidents(cleaning.spread_thin_input(raw)).select("data", "n_da_ocorrencia", *fact.LOCATION_KEYS),
        "clean",
        scope,
    )
    counts = profiles.profile_row_counts(
        {
            "entrada": raw,
            schema.DIM_DATE: c.select("data").distinct(),
            schema.DIM_LOCATION: c.select(*fact.LOCATION_KEYS).distinct(),
            schema.DIM_OCCURRENCE: c.select("n_da_ocorrencia").distinct(),
            schema.FACT: c,
        }
    )
    result = spark.createDataFrame(counts.collect(), counts.schema)
    remove_folder(spark, scope)
    return result


def landing_delay_by_month(spark, folder):
    """Feed lateness per landing month: how many records arrive long after the accident."""
    return profiles.landing_delay_by_month(feed(spark, folder))


def redelivered_accidents(spark, folder):
    """Per landing month, records that repeat another record and the surplus facts they make."""
    return feed_reports.redelivered_accidents(feed(spark, folder))


def deduplicate_feed(spark, folder):
    """Each accident of the feed once, at its first delivery; the others go to a table of their own."""
    return deliveries.deduplicate_feed(feed(spark, folder), work_folder(spark, "removed-deliveries"))


def misreported_accident_types(spark, folder):
    """Per accident type, how many accidents are reported under another type that shares their number."""
    return feed_reports.misreported_accident_types(clean(spark, folder))


def refresh_preview(spark, folder):
    """How a full refresh would change each month's accidents, people and deaths; fails where the refresh would."""
    built = cleaning.clean_accidents(cleaning.spread_thin_input(feed(spark, folder)), name_misfits=True)
    quality.require_fitting(built)
    return feed_reports.refresh_preview(built, _fact(spark, folder), _dim(spark, folder, schema.DIM_DATE))


def misspelled_accident_types(spark, folder):
    """Accident types that are probably another spelling of a more common one."""
    return analyses.misspelled_accident_types(clean(spark, folder))


# --- reports over the stored star ------------------------------------------------

def accidents_by_month(spark, folder):
    """Accidents per month (MM/YYYY), in date order."""
    return reports.accidents_by_month(_fact(spark, folder), _dim(spark, folder, schema.DIM_DATE))


def top_accident_types(spark, folder):
    """The ten commonest accident types."""
    return reports.top_accident_types(_fact(spark, folder), _dim(spark, folder, schema.DIM_OCCURRENCE))


def accidents_by_severity(spark, folder):
    """Accidents per severity, largest first."""
    return reports.accidents_by_severity(_fact(spark, folder))


def top_km_by_accidents(spark, folder):
    """The ten km markers with most accidents, pooled across roads, km as text."""
    return reports.top_km_by_accidents(_fact(spark, folder), _dim(spark, folder, schema.DIM_LOCATION))


def accidents_by_hour(spark, folder):
    """Accidents per hour of day ('7h'), in hour order."""
    return reports.accidents_by_hour(_fact(spark, folder))


def accidents_by_weekday(spark, folder):
    """Accidents per weekday, Monday to Sunday."""
    return reports.accidents_by_weekday(_fact(spark, folder), _dim(spark, folder, schema.DIM_DATE))


def accidents_by_weekday_hour(spark, folder):
    """Accidents per weekday and hour together, Monday 0h to Sunday 23h."""
    return reports.accidents_by_weekday_hour(_fact(spark, folder), _dim(spark, folder, schema.DIM_DATE))


def victims_by_year(spark, folder):
    """People involved (uninjured included) per year."""
    return reports.victims_by_year(_fact(spark, folder), _dim(spark, folder, schema.DIM_DATE))


def vehicles_by_type(spark, folder):
    """Total vehicles of each of the ten types, largest first."""
    return reports.vehicles_by_type(_fact(spark, folder))


def avg_vehicles_by_severity(spark, folder):
    """Mean vehicles per accident for each severity, two decimals."""
    return reports.avg_vehicles_by_severity(_fact(spark, folder))


def accidents_by_road_severity(spark, folder):
    """Accidents per road and severity, every pair, most frequent first."""
    return reports.accidents_by_road_severity(_fact(spark, folder), _dim(spark, folder, schema.DIM_LOCATION))


def deaths_by_year(spark, folder):
    """Deaths per year."""
    return reports.deaths_by_year(_fact(spark, folder), _dim(spark, folder, schema.DIM_DATE))


def serious_injuries_by_year(spark, folder):
    """Seriously injured people per year."""
    return reports.serious_injuries_by_year(_fact(spark, folder), _dim(spark, folder, schema.DIM_DATE))


def avg_victims_per_accident(spark, folder):
    """Mean people involved per accident, two decimals."""
    return reports.avg_victims_per_accident(_fact(spark, folder))


def avg_vehicles_per_accident(spark, folder):
    """Mean vehicles per accident, two decimals."""
    return reports.avg_vehicles_per_accident(_fact(spark, folder))


def accidents_by_occurrence_type(spark, folder):
    """Accidents per occurrence type, largest first."""
    return reports.accidents_by_occurrence_type(_fact(spark, folder), _dim(spark, folder, schema.DIM_OCCURRENCE))


def accidents_by_quarter(spark, folder):
    """Accidents per quarter ('2024 T1'), in date order."""
    return reports.accidents_by_quarter(_fact(spark, folder), _dim(spark, folder, schema.DIM_DATE))


def accidents_by_road(spark, folder):
    """Accidents per road number, largest first."""
    return reports.accidents_by_road(_fact(spark, folder), _dim(spark, folder, schema.DIM_LOCATION))


def accidents_by_direction(spark, folder):
    """Accidents per direction of travel, largest first."""
    return reports.accidents_by_direction(_fact(spark, folder), _dim(spark, folder, schema.DIM_LOCATION))


def top_km_by_deaths(spark, folder):
    """The ten km markers with most deaths."""
    return reports.top_km_by_deaths(_fact(spark, folder), _dim(spark, folder, schema.DIM_LOCATION))


def top_km_by_victims(spark, folder):
    """The ten km markers with most people involved."""
    return reports.top_km_by_victims(_fact(spark, folder), _dim(spark, folder, schema.DIM_LOCATION))


def fatality_rate_by_road(spark, folder):
    """Per road: accidents, fatal accidents, deaths and the fatal share in percent."""
    return reports.fatality_rate_by_road(_fact(spark, folder), _dim(spark, folder, schema.DIM_LOCATION))


def dangerous_stretches(spark, folder):
    """The kilometre of road around each marker, most accidents first."""
    return feed_reports.dangerous_stretches(_fact(spark, folder), _dim(spark, folder, schema.DIM_LOCATION))


def star_join(spark, folder):
    """Stored facts with the attributes of all three dimensions, as the reports join them."""
    s = star(spark, folder)
    return reports.star_join(s[schema.FACT], s[schema.DIM_DATE], s[schema.DIM_LOCATION], s[schema.DIM_OCCURRENCE])


def publish_reports(spark, folder):
    """All twenty reports as rows of one published table, from one scan of the fact."""
    root = work_folder(spark, "published")
    published = publish.publish_reports(spark, star(spark, folder), root)
    remove_at_session_end(spark, root)
    return published


def accident_cube(spark, folder):
    """Accidents, people and deaths by year, road, direction, type and severity, subtotals included, as one published table."""
    root = work_folder(spark, "cube")
    published = analyses.publish_cube(spark, star(spark, folder), root)
    remove_at_session_end(spark, root)
    return published


def road_accident_trends(spark, folder):
    """Each road's accidents of the last twelve months against the twelve before, month by month."""
    return analyses.road_accident_trends(_fact(spark, folder), _dim(spark, folder, schema.DIM_DATE), _dim(spark, folder, schema.DIM_LOCATION))


def secondary_accidents(spark, folder):
    """Accidents shortly after and close to an earlier one on the same road."""
    return analyses.secondary_accidents(_fact(spark, folder), _dim(spark, folder, schema.DIM_DATE), _dim(spark, folder, schema.DIM_LOCATION))
