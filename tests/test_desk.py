"""Delay forecasts, the history of names and empty or unusable feeds, on made-up rows."""

import datetime as dt

import numpy as np

from skyledger.operators import history
from skyledger.plans import loads


def test_periods_end_with_deletes_and_changes(spark):
    def edit(number, action, name, day, code="XX", entity="airline"):
        return number, entity, action, code, None, None, name, dt.datetime(2026, 3, day)

    edits = spark.createDataFrame([
        edit(1, "delete", None, 1), edit(2, "upsert", "One", 2), edit(3, "upsert", "One", 3), edit(5, "upsert", "Two", 4),
        edit(4, "upsert", "lost", 4), edit(6, "delete", None, 6), edit(7, "delete", None, 7), edit(8, "upsert", None, 9),
        edit(9, "rename", "x", 10), edit(10, "upsert", "Hub", 2, "HUB", "airport"), edit(11, "upsert", "x", 2, "YY", "train"),
    ], "edit_id bigint, entity string, action string, iata_code string, icao_code string, faa_code string, name string, edited_at timestamp")
    flights = spark.createDataFrame(
        [("XX", "HUB", "HUB", dt.datetime(2026, 3, 4)), ("XX", None, "HUB", dt.datetime(2026, 3, 6)), (None, "HUB", "A", dt.datetime(2026, 3, 1))],
        "carrier_iata string, departure_iata string, arrival_iata string, estimated_departure_time timestamp")
    found = history.with_flights(history.reference_periods(edits.repartition(4)), flights).collect()
    assert sorted((r["iata_code"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["name"], r["flights"]) for r in found) == [
        ("HUB", 2, None, "Hub", 2), ("XX", 2, 4, "One", 0), ("XX", 4, 6, "Two", 1), ("XX", 9, None, None, 0)]
