"""Validation jobs: schedule documents, stored-table rules and the reject summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import positions as P
from skyledger.operators import quality as Q
from skyledger.plans import positions as position_jobs
from skyledger.plans import schedule as schedule_jobs
from skyledger.sources.tables import SCHEDULE_DOCUMENTS, read_table


def validate_schedules(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.validate_schedules(read_table(spark, base_dir, SCHEDULE_DOCUMENTS))


def flight_constraint_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.flight_constraint_check(schedule_jobs.built_flights(spark, base_dir), schedule_jobs.statuses(spark, base_dir))


def flight_constraint_check_routed(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """flight_constraint_check, with failing rows routed to ``ok=false`` of the written output."""
    return routed(spark, flight_constraint_check(spark, base_dir), "ok", "flight-constraints", root)


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    reports = position_jobs.reports(spark, base_dir)
    return Q.reject_summary({
        "validate_positions": P.validate_positions(reports),
        "position_constraint_check": P.position_constraint_check(reports),
        "validate_schedules": validate_schedules(spark, base_dir),
    })


def split_schedule_documents(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid documents, invalid documents with their errors)."""
    checked = documents.select("*", Q.schedule_document_errors().alias("errors"))
    return checked.where(F.size("errors") == 0).drop("errors"), checked.where(F.size("errors") > 0)


def routed(spark: SparkSession, checked: DataFrame, flag: str, purpose: str, root: str | None) -> DataFrame:
    """Write checked rows split by their flag; the false side is the reject output."""
    from skyledger.session import new_run_dir

    path = (root or new_run_dir(spark, purpose)) + "/checked"
    checked.write.mode("overwrite").partitionBy(flag).parquet(path)
    return spark.read.schema(checked.schema).parquet(path).select(*checked.columns)


def validate_schedules_routed(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """validate_schedules, with invalid documents routed to ``valid=false`` of the written output."""
    return routed(spark, validate_schedules(spark, base_dir), "valid", "validate-schedules", root)


def validate_positions_routed(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """validate_positions, with invalid reports routed to ``valid=false`` of the written output."""
    return routed(spark, P.validate_positions(position_jobs.reports(spark, base_dir)), "valid", "validate-positions", root)
