"""Patient records: layout checks, pseudonymization and its reversal.

Six sensitive fields are replaced by deterministic AES encryption (see
:mod:`millrace.functions.crypto`); the rest pass through. Fields are chosen by
name, so an empty field never shifts the others, and rows are never logged.
Every step is a projection: no shuffle moves the payload.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import decrypt_field, encrypt_field, field, parse_date, parse_int64, split_fields, strip_cr
from millrace.operators.latest import latest_per_key
from millrace.operators.staging import parsed_once

# The nine comma-separated fields of a patient line, in order.
PATIENT_FIELDS = ("patient_id", "name", "dob", "phone", "email", "ssn", "gender", "disease", "weight")
# The fields replaced by their encryption; the others pass through.
SENSITIVE_FIELDS = ("name", "dob", "phone", "email", "ssn", "disease")


def split_patients(lines: DataFrame) -> DataFrame:
    """``path, byte_offset`` and the nine fields; missing fields are NULL, extra ones ignored."""
    split = lines.select("path", "byte_offset", split_fields(F.col("line"), ",").alias("_f"))
    parts = F.col("_f")
    return split.select("path", "byte_offset", *[field(parts, i + 1).alias(n) for i, n in enumerate(PATIENT_FIELDS)])


def check_patient_layout(lines: DataFrame) -> DataFrame:
    """Nine fields and ``line``/``reason`` columns; ``reason`` is NULL for a well-formed line.

    A well-formed line (after removing a trailing CR) has exactly nine comma
    fields and a non-empty ``patient_id``.
    """
    split = lines.select("path", "byte_offset", "line", split_fields(strip_cr(F.col("line")), ",").alias("_f"))
    parts = F.col("_f")
    reason = (
        F.when(F.col("line").isNull(), F.lit("missing line"))
        .when(F.size(parts) != 9, F.lit("expected 9 fields"))
        .when(field(parts, 1) == F.lit(""), F.lit("empty patient_id"))
    )
    return parsed_once(
        split.select(
            "path",
            "byte_offset",
            *[field(parts, i + 1).alias(n) for i, n in enumerate(PATIENT_FIELDS)],
            "line",
            reason.alias("reason"),
        )
    )


def check_research_fields(lines: DataFrame) -> DataFrame:
    """``path, byte_offset, patient_id, gender, born, weight, disease`` and ``reason``, NULL for a usable line.

    Beyond the layout, a line needs a valid date of birth (``yyyy-MM-dd`` or
    ``dd/MM/yyyy``), of which only the year is kept, and a whole weight.
    """
    born = F.year(F.coalesce(parse_date(F.col("dob"), "yyyy-MM-dd"), parse_date(F.col("dob"), "dd/MM/yyyy")))
    weight = parse_int64(F.col("weight"))
    reason = F.coalesce(
        F.col("reason"),
        F.when(born.isNull(), F.lit("invalid date of birth")).when(weight.isNull(), F.lit("invalid weight")),
    )
    fields = ["path", "byte_offset", "patient_id", "gender", born.alias("born"), weight.alias("weight"), "disease"]
    return parsed_once(check_patient_layout(lines).select(*fields, reason.alias("reason")))


def research_patients(lines: DataFrame) -> DataFrame:
    """``gender, born, weight, disease`` of every patient's last usable line by path and byte offset."""
    usable = check_research_fields(lines).where(F.col("reason").isNull()).drop("reason")
    current = latest_per_key(usable, ["patient_id"], ["path", "byte_offset"])
    return current.select("gender", "born", "weight", "disease")


def deidentify(patients: DataFrame, key: str | bytes, columns: Sequence[str] = SENSITIVE_FIELDS) -> DataFrame:
    """Replace ``columns`` by their encryption under ``key``; other columns pass through."""
    wanted = set(columns)
    return patients.select(*[encrypt_field(F.col(c), key).alias(c) if c in wanted else F.col(c) for c in patients.columns])


def reidentify(patients: DataFrame, key: str | bytes, columns: Sequence[str] = SENSITIVE_FIELDS) -> DataFrame:
    """Decrypt ``columns`` with ``key``, restoring the fields :func:`deidentify` replaced."""
    wanted = set(columns)
    return patients.select(*[decrypt_field(F.col(c), key).alias(c) if c in wanted else F.col(c) for c in patients.columns])


def disease_counts(patients: DataFrame, key: str | bytes) -> DataFrame:
    """``disease_token, lines, patients`` computed on encrypted diseases only.

    Encryption is deterministic, so grouping by the token groups exactly as
    grouping by the plaintext would.
    """
    tokens = patients.select(encrypt_field(F.col("disease"), key).alias("disease_token"), "patient_id").where(
        F.col("disease_token").isNotNull()
    )
    return tokens.groupBy("disease_token").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("patient_id").alias("patients")
    )


def field_completeness(patients: DataFrame) -> DataFrame:
    """``field, lines, filled, empty, missing`` for each of the nine patient fields.

    ``empty`` counts lines where the field is present but empty, ``missing``
    lines too short to have it. Only counts leave the job, never values: one
    pass of 27 conditional counts, then ``stack`` turns the row into one row
    per field.
    """
    counts = []
    for name in PATIENT_FIELDS:
        value = F.col(name)
        counts += [
            F.count(F.when(value.isNotNull() & (value != F.lit("")), F.lit(1))).alias(f"{name}__filled"),
            F.count(F.when(value == F.lit(""), F.lit(1))).alias(f"{name}__empty"),
            F.count(F.when(value.isNull(), F.lit(1))).alias(f"{name}__missing"),
        ]
    totals = patients.agg(F.count(F.lit(1)).alias("lines"), *counts)
    rows = ", ".join(f"'{n}', `{n}__filled`, `{n}__empty`, `{n}__missing`" for n in PATIENT_FIELDS)
    return totals.selectExpr("lines", f"stack({len(PATIENT_FIELDS)}, {rows}) as (field, filled, empty, missing)").select(
        "field", "lines", "filled", "empty", "missing"
    )
