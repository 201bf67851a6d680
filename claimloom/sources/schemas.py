"""Declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

RECORD_DIAGNOSIS_SLOTS = (
    "admit_diagnosis",
    "primary_diagnosis",
    *(f"diagnosis_code_{n}" for n in range(2, 9)),
)
RECORD_PROCEDURE_SLOTS = (
    "principal_procedure",
    *(f"other_proc_code_{n}" for n in range(2, 11)),
)
HEADER_DIAGNOSIS_SLOTS = tuple(f"diagnosiscode_{n}" for n in range(1, 9))
DETAIL_PROCEDURE_SLOTS = (
    "stdchglinehcpcsprocedurecode",
    "dmechglinehcpcsprocedurecode",
)


def _make_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _make_string_fields(*names: str) -> list[StructField]:
    return _make_fields(StringType(), *names)


def _make_claims_schema(*field_groups: list[StructField]) -> StructType:
    fields = [field for group in field_groups for field in group]
    return StructType(fields + _make_fields(TimestampNTZType(), "received_at"))


CLAIM_SCHEMAS = {
    "claim_record": _make_claims_schema(
        _make_string_fields("claim_number", "patient_suffix", "member_adr_zip"),
        _make_fields(DateType(), "statement_from", "admission_date", "statement_to"),
        _make_string_fields(
            "attending_pr_npi", "billing_pr_npi", "referring_pr_npi", "claim_type_code"
        ),
        _make_string_fields(*RECORD_DIAGNOSIS_SLOTS, *RECORD_PROCEDURE_SLOTS),
    ),
    "claims_header": _make_claims_schema(
        _make_fields(LongType(), "entityid"),
        _make_string_fields("patientsuffix", "patientzipcode"),
        _make_fields(TimestampNTZType(), "createdate"),
        _make_string_fields(
            "renderingprovidernpi", "billingprovnpi", "referringprovnpi"
        ),
        _make_string_fields(*HEADER_DIAGNOSIS_SLOTS),
    ),
    "claims_detail": _make_claims_schema(
        _make_fields(LongType(), "entityid"),
        _make_fields(TimestampNTZType(), "servicefromdate"),
        _make_string_fields(*DETAIL_PROCEDURE_SLOTS),
    ),
    "vw_patient": _make_claims_schema(
        _make_fields(LongType(), "claimid"),
        _make_string_fields("key1", "key2", "key3", "zip3", "processdate"),
    ),
    "vw_diagnosis": _make_claims_schema(
        _make_fields(LongType(), "claimid"), _make_string_fields("diagnosiscode")
    ),
    "vw_serviceline": _make_claims_schema(
        _make_fields(LongType(), "claimid"),
        _make_string_fields("servicestart", "processdate", "drugcode", "procedurecode"),
    ),
}

SCHEMAS = {
    **CLAIM_SCHEMAS,
    "diag_code_list": StructType(
        _make_string_fields("diag_code", "aml_group", "code_type")
    ),
    "code_sets": StructType(
        _make_string_fields("set_name", "set_role", "code_type", "code")
    ),
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def check_schema(
    table: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise ``SchemaMismatchError`` listing all missing or mistyped columns. Extra columns are allowed.

    Both timestamp types are treated as equivalent, because the inferred type depends on session config.
    """
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in expected_schema:
        actual = actual_types.get(field.name.lower())
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif _normalise_timestamp_type(actual) != _normalise_timestamp_type(
            field.dataType
        ):
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual.simpleString()}, not {expected}")
    if errors:
        raise SchemaMismatchError(f"{table}: {'; '.join(errors)}")


def _normalise_timestamp_type(data_type: DataType) -> DataType:
    return TimestampNTZType() if isinstance(data_type, TimestampType) else data_type
