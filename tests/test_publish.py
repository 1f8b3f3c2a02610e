from roadstar import schema
from roadstar.plans.publish import aggregate_once, publish_reports, read_reports
from roadstar.sources.versions import current_folder, new_folder, switch_to


def made_up_star(spark, facts):
    """A star made up for the test: one day, one place and one occurrence; facts are (severity, deaths, time)."""
    rows = [(i, 1, 1, 1, time, severity, deaths) for i, (severity, deaths, time) in enumerate(facts)]
    fact = spark.createDataFrame(rows, "id_fato long, id_data long, id_localizacao long, id_ocorrencia long, horario string, gravidade_acidente string, mortos int")
    fact = fact.selectExpr("*", *[f"cast(null as int) {f.name}" for f in schema.FACT_SCHEMA if f.name not in fact.columns])
    dims = [spark.createDataFrame([(1, None, 3, 2, 2024, 1, "sábado")], schema.DIM_DATE_SCHEMA), spark.createDataFrame([(1, None, 101, "norte")], schema.DIM_LOCATION_SCHEMA),
            spark.createDataFrame([(1, 7, None, "tombamento")], schema.DIM_OCCURRENCE_SCHEMA)]
    return {schema.FACT: fact, **dict(zip(schema.DIMENSIONS, dims))}


def test_published_rows_are_replaced_as_a_whole(spark, scratch):
    publish_reports(spark, made_up_star(spark, [("fatal", 2, "10:00:00"), (None, None, None), (None, 1, "10:59:59")]), scratch)
    before = read_reports(spark, scratch)
    found = {(r.relatorio, r.posicao): (r.rotulo, r.valor) for r in before.collect()}
    assert found["accidents_by_road_severity", 1] == ("101 | não informado", 2.0) and found["accidents_by_hour", 1] == ("10h", 2.0)
    assert found["deaths_by_year", 1] == ("2024", 3.0) and found["avg_victims_per_accident", 1] == (None, 0.0)
    assert not [k for k in found if k[0].startswith("top_km")]  # the place has no kilometre
    publish_reports(spark, made_up_star(spark, []), scratch)
    assert {r.relatorio for r in read_reports(spark, scratch).collect()} == {"vehicles_by_type", "avg_victims_per_accident", "avg_vehicles_per_accident"}
    assert before.count() == len(found)  # who began to read the old version goes on reading it


def test_one_scan_of_the_fact(spark):
    plan = aggregate_once(made_up_star(spark, [("fatal", 1, None)])[schema.FACT])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Expand") == 1 and plan.count("Scan") == 1


def test_unfinished_version_stays_unseen(spark, scratch):
    assert current_folder(spark, scratch) == scratch
    first, second = new_folder(scratch), new_folder(scratch)
    switch_to(spark, scratch, first)
    assert current_folder(spark, scratch) == first
    switch_to(spark, scratch, second)
    assert current_folder(spark, scratch + "/") == second
