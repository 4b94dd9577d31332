"""Hand edits on stored tables; all rows are made up for the test."""

import uuid

from skyledger.plans import loads as LD
from skyledger.plans.edits import apply_reference_edits, reference_usage
from skyledger.plans.schedule import read_feed
from skyledger.sources.store import read_stored

EDITS = "edit_id bigint, edited_at timestamp, entity string, action string, iata_code string, icao_code string, " \
        "faa_code string, name string"


def _keys(spark, root, table):
    return {r["iata_code"]: (r["id"], r["name"]) for r in read_stored(spark, root, table).collect()}


def test_edits_keep_keys_and_survive_a_later_load(spark, data_root, scratch):
    root = f"{scratch}/edits-{uuid.uuid4().hex[:8]}"
    feed = read_feed(spark, f"{data_root}/sf0.001")
    LD.load_schedule(spark, feed, f"{root}/v1", "a")
    before = _keys(spark, f"{root}/v1", LD.AIRLINES)
    named, removed = sorted(c for c in before if c)[:2]
    edits = spark.sql(f"""
        SELECT * FROM VALUES
          (1L, timestamp'2026-01-01', 'airline', 'delete', '{named}', null, null, null),
          (2L, timestamp'2026-01-02', 'airline', 'upsert', '{named}', 'ICA', null, 'Example Air'),
          (3L, timestamp'2026-01-02', 'airline', 'delete', '{removed}', null, null, null),
          (4L, timestamp'2026-01-02', 'airline', 'upsert', 'new!', null, null, 'New Air'),
          (5L, timestamp'2026-01-03', 'airship', 'delete', '{named}', null, null, null),
          (6L, timestamp'2026-01-03', 'airline', 'rename', '{named}', null, null, 'Wrong')
        AS t(edit_id, edited_at, entity, action, iata_code, icao_code, faa_code, name)""").to(
        spark.createDataFrame([], EDITS).schema)
    apply_reference_edits(spark, edits, f"{root}/v1", f"{root}/v2")
    after = _keys(spark, f"{root}/v2", LD.AIRLINES)
    assert after[named] == (before[named][0], "Example Air")
    assert removed not in after
    assert after["new!"][0] not in {key for key, _ in before.values()}
    flights = read_stored(spark, f"{root}/v2", LD.FLIGHTS)
    assert flights.where(f"carrier_iata = '{removed}'").count() == 0
    untouched = read_stored(spark, f"{root}/v1", LD.FLIGHTS)
    assert flights.count() == untouched.count() - untouched.where(f"carrier_iata = '{removed}'").count()

    apply_reference_edits(spark, edits, f"{root}/v2", f"{root}/v3")
    assert _keys(spark, f"{root}/v3", LD.AIRLINES) == after
    usage = [tuple(r) for r in reference_usage(spark, f"{root}/v3").collect()]
    assert sorted(usage, key=str) == sorted((tuple(r) for r in reference_usage(spark, f"{root}/v2").collect()), key=str)

    LD.load_schedule(spark, feed, f"{root}/v2", "b")
    later = _keys(spark, f"{root}/v2", LD.AIRLINES)
    assert {code: later[code] for code in after} == after and removed in later
