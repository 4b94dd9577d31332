"""Schedule document checks, with the expected failures written out by hand; the documents are made up."""

import pytest
from pyspark.sql import functions as F

from skyledger.operators.quality import validate_schedules
from skyledger.sources.tables import SCHEDULE_DOCUMENTS, read_table

CASES = [
    ("status_key", None, ["status_key:required"]),
    ("status_key", " \t", ["status_key:blank"]),
    ("status_key", "k" * 100, []),
    ("status_key", "k" * 101, ["status_key:max_length"]),
    ("schedule_instance_key", "k" * 101, ["schedule_instance_key:max_length"]),
    ("elapsed_time", None, ["elapsed_time:required"]),
    ("carrier.carrier_iata", "A" * 11, ["carrier.carrier_iata:max_length"]),
    ("carrier.aircraft_type_iata", "320X", ["carrier.aircraft_type_iata:max_length"]),
    ("carrier.service_type_iata", "JJ", ["carrier.service_type_iata:max_length"]),
    ("carrier.departure_terminal", "T" * 500, []),
]


@pytest.fixture(scope="module")
def valid(spark, data_root):
    documents = read_table(spark, f"{data_root}/sf0.001", SCHEDULE_DOCUMENTS)
    good = validate_schedules(documents).where("valid").agg(F.min("document_id")).first()[0]
    return documents.where(F.col("document_id") == good).limit(1)


@pytest.mark.parametrize("path,value,errors", CASES)
def test_one_changed_field(valid, path, value, errors):
    column, _, inner = path.partition(".")
    changed = F.col(column).withField(inner, F.lit(value)) if inner else F.lit(value)
    row = validate_schedules(valid.withColumn(column, changed)).first()
    assert (row["errors"], row["valid"]) == (errors, not errors)
