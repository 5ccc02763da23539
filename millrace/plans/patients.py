"""Patient record jobs over ``patient_lines``: layout checks and pseudonymization.

The encryption key is always supplied by the caller; it is never stored in
code or configuration files of this package.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import patients as ops
from millrace.operators.anonymity import anonymous_groups
from millrace.plans.outputs import write_validated
from millrace.sources.sinks import write_text
from millrace.sources.tables import read_line_table

PATIENTS = "patient_lines"

# Reference SQL: the nine fields of every well-formed patient line.
PATIENT_PARSE_VALIDATE_SQL = r"""
SELECT path, byte_offset, f[1] AS patient_id, f[2] AS name, f[3] AS dob, f[4] AS phone, f[5] AS email,
       f[6] AS ssn, f[7] AS gender, f[8] AS disease, f[9] AS weight
FROM (SELECT path, byte_offset, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM patient_lines)
WHERE len(f) = 9 AND f[1] <> ''
"""

# Reference SQL: filled, empty and missing counts per patient field.
PATIENT_FIELD_COMPLETENESS_SQL = r"""
WITH split AS (SELECT string_split(line, ',') AS f FROM patient_lines),
fields AS (SELECT unnest(['patient_id', 'name', 'dob', 'phone', 'email', 'ssn', 'gender', 'disease', 'weight']) AS field,
                  unnest(range(1, 10)) AS position)
SELECT field, count(*) AS lines,
       count(*) FILTER (WHERE f[position] IS NOT NULL AND f[position] <> '') AS filled,
       count(*) FILTER (WHERE f[position] = '') AS empty,
       count(*) FILTER (WHERE f[position] IS NULL) AS missing
FROM split CROSS JOIN fields GROUP BY field
"""


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_line_table(spark, folder, PATIENTS)


def patient_parse_validate(spark: SparkSession, folder: str) -> DataFrame:
    """The nine text fields of every well-formed patient line."""
    checked = ops.check_patient_layout(_lines(spark, folder))
    return checked.where(F.col("reason").isNull()).drop("line", "reason")


def patient_field_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Filled, empty and missing counts per patient field, without reading out any value."""
    return ops.field_completeness(ops.split_patients(_lines(spark, folder)))


def deidentify_patients(spark: SparkSession, folder: str, key: str | bytes) -> DataFrame:
    """Every patient line with its six sensitive fields encrypted under ``key``."""
    return ops.deidentify(ops.split_patients(_lines(spark, folder)), key)


def pseudonymized_disease_counts(spark: SparkSession, folder: str, key: str | bytes) -> DataFrame:
    """Lines and distinct patients per encrypted disease."""
    return ops.disease_counts(ops.split_patients(_lines(spark, folder)), key)


def patient_research_release(spark: SparkSession, folder: str) -> DataFrame:
    """Patients per disease in groups that age, gender and weight never narrow down to fewer than five."""
    return anonymous_groups(ops.research_patients(_lines(spark, folder)))


def write_research_release(
    spark: SparkSession, folder: str, out: str, quarantine: str, mode: str = "errorifexists"
) -> None:
    """Write the research release as Parquet, and where and why lines were left out to ``quarantine``."""
    patient_research_release(spark, folder).write.mode(mode).parquet(out)
    rejected = ops.check_research_fields(_lines(spark, folder)).where(F.col("reason").isNotNull())
    rejected.select("path", "byte_offset", "reason").write.mode(mode).parquet(quarantine)


def write_deidentified(spark: SparkSession, folder: str, key: str | bytes, out: str, mode: str = "errorifexists") -> None:
    """Write the comma-joined pseudonymized rows as text, with no key column.

    A missing field is written as an empty field, so every output line has
    nine fields.
    """
    rows = deidentify_patients(spark, folder, key)
    write_text(rows, out, list(ops.PATIENT_FIELDS), sep=",", mode=mode)


def write_patient_validation(spark: SparkSession, folder: str, table: str, quarantine: str) -> dict[str, int]:
    """Write well-formed rows and quarantine the rest by position and reason only.

    Rejected lines are identified by ``path`` and ``byte_offset``; their
    content is neither written to the quarantine nor printed.
    """
    checked = ops.check_patient_layout(_lines(spark, folder))
    typed = ["path", "byte_offset", *ops.PATIENT_FIELDS]
    return write_validated(checked, typed, table, quarantine, quarantine_columns=("path", "byte_offset", "reason"))
