"""Plan shape: no Python in the hot path, narrow fact building, pruned scans."""

from skyledger.plans import positions, reference, schedule


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_building_has_no_keyed_shuffle(spark, data_root):
    plan = _plan(schedule.flight_facts(spark, f"{data_root}/sf0.001"))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_feed_scan_reads_only_needed_leaves(spark, data_root):
    plan = _plan(schedule.delayed_flight_totals(spark, f"{data_root}/sf0.001"))
    assert "elapsedTime" not in plan and "serviceType" not in plan and "equipment" not in plan


def test_no_python_udfs_anywhere(spark, data_root):
    base = f"{data_root}/sf0.001"
    for df in (reference.flight_listing(spark, base), reference.facet_values(spark, base),
               positions.json_feed_scan(spark, base), positions.latest_position_per_aircraft(spark, base)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_aggregations_are_partial(spark, data_root):
    plan = _plan(schedule.delay_totals_by_airline(spark, f"{data_root}/sf0.001"))
    assert "partial_count" in plan
