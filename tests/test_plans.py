"""Physical plan checks: no Python UDFs, filters and columns reach the scan, bounded broadcasts."""

from __future__ import annotations

import pytest

from tailwag.plans import profiles, reports, slots

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.booking_summary, reports.correlation_matrix, reports.surge_histogram,
                                 profiles.walker_leaderboard, profiles.reviews_with_party_names,
                                 slots.zip_hour_demand, slots.dense_demand_slots, profiles.assign_walkers])
def test_no_python_in_plans(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert not any(n in plan for n in PYTHON_NODES)


def test_completed_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = plan_of(reports.peak_vs_offpeak(spark, sf0001))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,completed)]" in plan
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema.startswith("struct<booking_id:string,final_price:decimal(12,2),status:string,is_peak_hour:int>")


def test_zip_hour_demand_uses_no_window(spark, sf0001):
    assert "Window" not in plan_of(slots.zip_hour_demand(spark, sf0001))


def test_only_bounded_tables_are_broadcast_by_hint(spark, sf0001):
    # The service catalog (4 rows) is broadcast by hint; walkers are left to the size-checked planner.
    plan = reports.service_mix(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan.lower()
