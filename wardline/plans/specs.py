"""Cleansing specs of the nine hospital extracts.

Column lists are in extract order; typed columns, fills and declared keys are
the shipped silver configuration (fill values are text, so ``No`` stays the
word No).
"""

from __future__ import annotations

from wardline.operators.cleanse import TableSpec

PATIENTS = TableSpec(
    name="patients",
    columns=(
        "patient_id", "first_name", "last_name", "dob", "age", "gender", "ethnicity", "insurance_type",
        "marital_status", "address", "city", "state", "zip", "phone", "email", "registration_date",
    ),
    keys=("patient_id",),
    dates=("dob", "registration_date"),
    integers=("age",),
    fills={"phone": "NOT_PROVIDED", "email": "NOT_PROVIDED", "address": "UNKNOWN", "marital_status": "UNKNOWN"},
)

ENCOUNTERS = TableSpec(
    name="encounters",
    columns=(
        "encounter_id", "patient_id", "provider_id", "visit_date", "visit_type", "department",
        "reason_for_visit", "diagnosis_code", "admission_type", "discharge_date", "length_of_stay",
        "status", "readmitted_flag",
    ),
    keys=("encounter_id",),
    dates=("visit_date", "discharge_date"),
    integers=("length_of_stay",),
    fills={"admission_type": "UNKNOWN", "reason_for_visit": "UNKNOWN"},
)

DIAGNOSES = TableSpec(
    name="diagnoses",
    columns=("diagnosis_id", "encounter_id", "diagnosis_code", "diagnosis_description", "primary_flag", "chronic_flag"),
    keys=("diagnosis_id",),
    fills={"diagnosis_description": "UNKNOWN", "primary_flag": "No", "chronic_flag": "No"},
)

PROCEDURES = TableSpec(
    name="procedures",
    columns=(
        "procedure_id", "encounter_id", "procedure_code", "procedure_description", "procedure_date",
        "provider_id", "procedure_cost",
    ),
    keys=("procedure_id",),
    dates=("procedure_date",),
    decimals=("procedure_cost",),
    fills={"procedure_description": "UNKNOWN"},
)

MEDICATIONS = TableSpec(
    name="medications",
    columns=(
        "medication_id", "encounter_id", "drug_name", "dosage", "route", "frequency", "duration",
        "prescribed_date", "prescriber_id", "cost",
    ),
    keys=("medication_id",),
    dates=("prescribed_date",),
    decimals=("cost",),
    fills={"dosage": "UNKNOWN", "route": "UNKNOWN", "frequency": "UNKNOWN", "duration": "UNKNOWN"},
)

LAB_TESTS = TableSpec(
    name="lab_tests",
    columns=(
        "lab_id", "encounter_id", "test_name", "test_code", "specimen_type", "test_result", "units",
        "normal_range", "test_date", "status",
    ),
    keys=("lab_id",),
    dates=("test_date",),
    fills={"test_result": "PENDING", "units": "UNKNOWN", "normal_range": "UNKNOWN", "status": "UNKNOWN"},
)

CLAIMS = TableSpec(
    name="claims_and_billing",
    columns=(
        "billing_id", "patient_id", "encounter_id", "insurance_provider", "payment_method", "claim_id",
        "claim_billing_date", "billed_amount", "paid_amount", "claim_status", "denial_reason",
    ),
    keys=("billing_id",),
    dates=("claim_billing_date",),
    decimals=("billed_amount", "paid_amount"),
    fills={"payment_method": "UNKNOWN", "denial_reason": "NONE"},
)

PROVIDERS = TableSpec(
    name="providers",
    columns=(
        "provider_id", "name", "department", "specialty", "npi", "inhouse", "location", "years_experience",
        "contact_info", "email",
    ),
    keys=("provider_id",),
    integers=("years_experience",),
    fills={"contact_info": "NOT_PROVIDED", "email": "NOT_PROVIDED", "npi": "UNKNOWN", "location": "UNKNOWN"},
)

DENIALS = TableSpec(
    name="denials",
    columns=(
        "claim_id", "denial_id", "denial_reason_code", "denial_reason_description", "denied_amount",
        "denial_date", "appeal_filed", "appeal_status", "appeal_resolution_date", "final_outcome",
    ),
    keys=("denial_id",),
    dates=("denial_date", "appeal_resolution_date"),
    decimals=("denied_amount",),
    fills={
        "denial_reason_description": "UNKNOWN",
        "appeal_filed": "No",
        "appeal_status": "NONE",
        "final_outcome": "PENDING",
    },
)

SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (PATIENTS, ENCOUNTERS, DIAGNOSES, PROCEDURES, MEDICATIONS, LAB_TESTS, CLAIMS, PROVIDERS, DENIALS)
}

EXTRACT_TABLES = tuple(SPECS)

# Event keys for tables whose declared id repeats across encounters.
EVENT_KEYS = {
    "procedures": ("procedure_id", "encounter_id"),
    "medications": ("medication_id", "encounter_id", "drug_name"),
    "lab_tests": ("lab_id", "encounter_id", "test_code"),
}

# Staging views: the extract columns each one leaves out.
STAGING_DROPS = {
    "patients": ("address", "registration_date"),
    "encounters": ("reason_for_visit",),
    "lab_tests": ("units", "normal_range"),
    "providers": ("contact_info", "email"),
}

STAGING_NAMES = {name: ("stg_claims_billing" if name == "claims_and_billing" else f"stg_{name}") for name in SPECS}

ACCEPTED_CLAIM_STATUS = ("Paid", "Denied", "Pending", "Partially Paid")
