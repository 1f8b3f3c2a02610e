"""Physical plans: native expressions only, pruned scans, aggregation before joins."""

import os

from roadstar import jobs, schema


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_native_and_pruned(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    plan = _plan(jobs.clean_accidents(spark, folder))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # At most a round-robin spread of a thinly split input; never a keyed shuffle.
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
    # The free-text note is never read.
    narrow = _plan(jobs.clean_km(spark, folder))
    assert "observacao" not in narrow and "horario" not in narrow


def test_cleaning_replaces_white_space_once_for_each_label(spark, data_dir):
    plan = jobs.clean_accidents(spark, os.path.join(data_dir, "sf0.01"))._jdf.queryExecution()
    assert plan.optimizedPlan().toString().count("regexp_replace") == 3


def test_vehicles_by_type_scans_the_fact_once(spark, data_dir):
    plan = _plan(jobs.vehicles_by_type(spark, os.path.join(data_dir, "sf0.01")))
    assert plan.count("FileScan parquet") == 1


def test_reports_aggregate_before_the_dimension_join(spark, data_dir):
    plan = jobs.accidents_by_occurrence_type(spark, os.path.join(data_dir, "sf0.01"))._jdf.queryExecution()
    optimized = plan.optimizedPlan().toString()
    join_at = optimized.find("Join")
    assert join_at > 0
    # An Aggregate over the fact sits below the join.
    assert "Aggregate [id_ocorrencia" in optimized[join_at:]


def test_filters_reach_the_scan(spark, data_dir):
    plan = _plan(jobs.accidents_by_hour(spark, os.path.join(data_dir, "sf0.01")))
    assert "PushedFilters: [IsNotNull(horario)]" in plan


def test_well_split_input_is_not_spread(spark, data_dir):
    from roadstar.jobs import feed
    from roadstar.operators.cleaning import spread_thin_input

    raw = feed(spark, os.path.join(data_dir, "sf0.01"))
    split = raw.repartition(spark.sparkContext.defaultParallelism * 2)
    assert spread_thin_input(split) is split
    assert spread_thin_input(raw).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_frequent_keys_of_facts_are_found_without_joins(spark, data_dir, monkeypatch):
    from roadstar.operators import joins
    from roadstar.plans.append import with_attributes

    star = jobs.star(spark, os.path.join(data_dir, "sf0.001"))
    sources = []
    hot_keys = joins.hot_keys
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "hot_keys", lambda source, keys: sources.append(_plan(source)) or hot_keys(source, keys))
    assert with_attributes(star[schema.FACT], star).count() == star[schema.FACT].count()
    assert len(sources) == 3 and not any("Join" in plan for plan in sources)


def test_no_python_evaluation_in_any_job(spark, data_dir):
    import inspect

    folder = os.path.join(data_dir, "sf0.001")
    skip = {"feed", "records", "clean", "star", "warehouse_refresh", "warehouse_refresh_from_csv"}
    names = [
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in skip
    ]
    assert len(names) >= 55
    for name in names:
        plan = _plan(getattr(jobs, name)(spark, folder))
        for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert node not in plan, (name, node)
