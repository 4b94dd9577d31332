"""Results do not depend on how many partitions the shuffles use."""

import pytest

from skyledger.plans import positions, reference, schedule

JOBS = [
    schedule.delay_totals_by_airline, schedule.latest_status_per_flight, schedule.status_transition_counts,
    positions.latest_position_per_aircraft, positions.distinct_positions, positions.position_gaps,
    reference.listing_page, reference.facet_values,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_for_any_partition_count(spark, data_root, job):
    base = f"{data_root}/sf0.01"
    results = []
    for partitions in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(sorted(map(tuple, job(spark, base).collect()), key=repr))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
