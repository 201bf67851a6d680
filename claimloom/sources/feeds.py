"""Definitions of the three standard claims feeds. To add a feed, declare it in the same way."""

from __future__ import annotations

from claimloom.functions.codes import CodeMatch
from claimloom.functions.identifiers import PatientKey
from claimloom.sources import schemas
from claimloom.sources.layouts import HeaderLineSource, NormalisedSource, WideSource

SOURCE_A = WideSource(
    name="source_a",
    label="CONDOR",
    table="claim_record",
    claim_id="claim_number",
    patient=PatientKey(
        ("patient_suffix",), "member_adr_zip", trim_token=True, trim_zip=True
    ),
    match=CodeMatch.IGNORE_CASE,
    date_columns=("statement_from", "admission_date", "statement_to"),
    treating_npi="attending_pr_npi",
    billing_npi="billing_pr_npi",
    referring_npi="referring_pr_npi",
    diagnosis_slots=schemas.RECORD_DIAGNOSIS_SLOTS,
    procedure_slots=schemas.RECORD_PROCEDURE_SLOTS,
    other_columns=("claim_type_code",),
)

SOURCE_B = HeaderLineSource(
    name="source_b",
    label="ALBATROSS",
    table="claims_header",
    line_table="claims_detail",
    claim_id="entityid",
    patient=PatientKey(("patientsuffix",), "patientzipcode"),
    match=CodeMatch.IGNORE_CASE,
    created_at="createdate",
    served_at="servicefromdate",
    treating_npi="renderingprovidernpi",
    billing_npi="billingprovnpi",
    referring_npi="referringprovnpi",
    diagnosis_slots=schemas.HEADER_DIAGNOSIS_SLOTS,
    procedure_slots=schemas.DETAIL_PROCEDURE_SLOTS,
)

SOURCE_C = NormalisedSource(
    name="source_c",
    label="VULTURE",
    table="vw_patient",
    diagnosis_table="vw_diagnosis",
    line_table="vw_serviceline",
    claim_id="claimid",
    patient=PatientKey(("key1", "key2", "key3"), "zip3", trim_zip=True),
    match=CodeMatch.UNDOTTED,
    processed_on="processdate",
    line_dates=("servicestart", "processdate"),
    diagnosis_column="diagnosiscode",
    procedure_column="procedurecode",
    drug_column="drugcode",
)

ALL_SOURCES = (SOURCE_A, SOURCE_B, SOURCE_C)
SOURCES_WITH_PROVIDERS = (SOURCE_A, SOURCE_B)
