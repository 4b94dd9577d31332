"""The JSON delay report and the per-basis comparison."""

import datetime as dt
import json

from skyledger.plans import schedule

WHEN = dt.datetime(2026, 3, 31, 12, 0, tzinfo=dt.timezone.utc)


def test_report_document_carries_the_totals(spark, data_root):
    base = f"{data_root}/sf0.001"
    doc = json.loads(schedule.delay_report_json(spark, base, WHEN).first()["report"])
    totals = schedule.delayed_flight_totals(spark, base).first()
    assert doc["status"] == "success"
    assert doc["message"] == "Delayed flights data retrieved successfully."
    assert doc["data"] == {"total_delayed_departures": totals[0], "total_delayed_arrivals": totals[1]}
    assert dt.datetime.fromisoformat(doc["timestamp"]) == WHEN


def test_report_on_failure_is_the_error_document(spark, scratch):
    doc = json.loads(schedule.delay_report_json(spark, f"{scratch}/no-such-feed", WHEN).first()["report"])
    assert doc["status"] == "error"
    assert doc["message"].startswith("Failed to retrieve delayed flights data: ")
    assert doc["data"] == {}


def test_all_bases_count_the_same_rows(spark, data_root):
    rows = {r["basis"]: r for r in schedule.delay_totals_by_basis(spark, f"{data_root}/sf0.01").collect()}
    assert set(rows) == {"label", "estimate", "schedule"}
    assert len({r["flights"] for r in rows.values()}) == 1
    label = schedule.delayed_flight_totals(spark, f"{data_root}/sf0.01").first()
    assert (rows["label"]["delayed_departures"], rows["label"]["delayed_arrivals"]) == tuple(label)
