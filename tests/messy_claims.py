"""Generate a small synthetic warehouse with a high rate of every known data quality issue in the feeds.

All tokens, provider numbers and codes are fictional, and the malformed values are
intentional. A placeholder patient accounts for about a third of the rows.
"""

from __future__ import annotations

import datetime as dt
import random

from claimloom.sources import schemas
from tests.support import listed

FIRST_DAY = dt.date(2015, 6, 1)
PLACEHOLDER_PATIENT_KEY = ("0000", "000")
CODE_LIST = [
    listed("0871", system="ICD9"),
    listed("U581"),
    listed("U581"),
    listed("U5813"),
    listed("u58k7"),
    listed("U587", "aml"),
    listed("U586", "AML_ABN"),
    listed("U586"),
    listed("U58D", "AML_DYSP"),
    listed("4467", "OTHER_ML", "ICD9"),
    listed("U59.9", "UNSPEC_ML"),
    listed("U5_%", "UNSPEC_ML"),
    listed("NEVER", "OTHER_ML"),
    listed(".", "ELSEWHERE"),
]
LISTED_CODES = [
    "0871",
    "U581",
    "U5813",
    "U58K7",
    "U587",
    "U586",
    "U58D",
    "4467",
    "U59.9",
    "U5818",
]
OTHER_DIAGNOSES = [f"K{number:03d}" for number in range(14)]
PROCEDURES = ["99213", "99214", "N001", "N002", "N003", "N004"]
DRUGS = ["00011122233", "00011-1222-33", "00044455566", "NULL", "", "-", None, None]
JUNK_CODES = [
    "",
    " ",
    "NULL",
    "null",
    "N/A",
    ".",
    ' sée "x", y\r\nz\\ ',
    "\U0001f600",
    "Ａ",
]
PROVIDERS = [f"900000000{digit}" for digit in range(8)] + [None, None, "", "0000000000"]
CODE_SET_MEMBERS = {
    ("heart", "condition", "diag"): ["K000", "k0.01", "K001", "K002"],
    ("lung", "condition", "diag"): ["K002", "K003", "K003"],
    ("Skin", "condition", "diag"): ["K004", "K005", "NULL"],
    ("unbilled", "condition", "diag"): ["Z999"],
    ("alphamab", "therapy", "proc"): ["N001", "n002"],
    ("alphamab", "therapy", "drug"): ["00011-122233"],
    ("betanib", "therapy", "proc"): ["N002", "N003"],
    ("gammacin", "condition", "diag"): ["K006"],
    ("gammacin", "therapy", "drug"): ["00044455566"],
}


def generate_messy_tables(
    seed: int = 7, num_claims: int = 1500
) -> dict[str, list[dict]]:
    """Generate rows for all eight input tables, keyed by table name."""
    generator = _ClaimGenerator(seed)
    for claim_index in range(num_claims):
        generator.choice(
            [
                generator.add_record,
                generator.add_record,
                generator.add_header,
                generator.add_filing,
            ]
        )(claim_index)
    code_sets = [
        {"set_name": name, "set_role": role, "code_type": code_type, "code": code}
        for (name, role, code_type), codes in CODE_SET_MEMBERS.items()
        for code in codes
    ]
    return {**generator.tables, "diag_code_list": CODE_LIST, "code_sets": code_sets}


class _ClaimGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.tables = {name: [] for name in schemas.CLAIM_SCHEMAS}
        self.people = [
            (f"p{n:02d}", self.choice(["101", "202", "30345", "7"])) for n in range(70)
        ]
        self.people += [
            ("ab", "123"),
            ("ab1", "23"),
            ("", ""),
            ("NULL", "101"),
            ("é:1", "202"),
        ]

    def visit(self) -> tuple[str | None, str | None, dt.date, bool]:
        """Return a random token, ZIP code and service date, and whether the patient has the disease by then."""
        patient_index = int(len(self.people) * self.random() ** 1.5)
        token, zip_code = (
            PLACEHOLDER_PATIENT_KEY
            if self.random() < 0.3
            else self.people[-patient_index]
        )
        day_offset = 7 * self.randrange(130) + self.choice([0, 0, 0, 1, 2])
        has_disease = patient_index % 2 == 0 and day_offset > 9 * patient_index
        return (
            self.smudge(token),
            self.smudge(zip_code),
            FIRST_DAY + dt.timedelta(day_offset),
            has_disease,
        )

    def smudge(self, text: str) -> str | None:
        return self.choices(
            [text, f" {text}", f"{text}  ", f"{text}\t", None], [50, 2, 2, 1, 1]
        )[0]

    def maybe(self, value, null_rate: float = 0.1):
        return None if self.random() < null_rate else value

    def spell(self, code: str) -> str:
        variants = [
            code.lower(),
            f"{code[:3]}.{code[3:]}",
            f" {code} ",
            f"{code}\xa0",
            f". {code}-",
        ]
        return self.choices(
            [code, self.choice(variants), self.choice(JUNK_CODES)], [16, 4, 1]
        )[0]

    def diagnosis(self, has_disease: bool) -> str:
        return self.spell(
            self.choice(
                LISTED_CODES if has_disease and self.random() < 0.3 else OTHER_DIAGNOSES
            )
        )

    def procedure(self) -> str:
        return self.spell(
            self.choice(["0871", "4467"] if self.random() < 0.03 else PROCEDURES)
        )

    def date_text(self, date: dt.date) -> str | None:
        dirty_values = [
            f"{date:%Y%m%d}",
            f"{date:%m/%d/%Y}",
            f" {date}",
            f"{date}\n",
            f"{date}T10",
            "2016-1-5",
        ]
        dirty_values += [
            "NULL",
            "NULL",
            "null",
            "",
            "2016-02-30",
            "1900-01-01",
            "0000-01-01",
            None,
            None,
        ]
        return date.isoformat() if self.random() < 0.75 else self.choice(dirty_values)

    def instant(self, date: dt.date) -> dt.datetime:
        return dt.datetime.combine(
            date, self.choice([dt.time(), dt.time(2, 30), dt.time(23, 59)])
        )

    def deliver(
        self, table: str, date: dt.date, row: dict, corrections: dict | None = None
    ) -> None:
        """Append the row, sometimes followed by duplicates or corrected resubmissions."""
        for _ in range(self.choices([1, 2, 3], [12, 2, 1])[0]):
            lag = dt.timedelta(self.choice([-1, 0, 0, 0, 3, 30, 31, 90, 91, 400]))
            self.tables[table].append({**row, "received_at": self.instant(date + lag)})
            row = {**row, **(corrections or {})} if self.random() < 0.6 else row

    def add_record(self, claim_index: int) -> None:
        token, zip_code, date, has_disease = self.visit()
        end_dates = [date + dt.timedelta(days) for days in (-2, 0, 5, 6, 20)] + [
            dt.date(2099, 12, 31)
        ]
        row = {
            "claim_number": self.maybe(
                str(claim_index // self.choice([1, 1, 40])), 0.08
            ),
            "patient_suffix": token,
            "member_adr_zip": zip_code,
            "statement_from": self.maybe(
                date if self.random() < 0.99 else dt.date(1900, 1, 1)
            ),
            "admission_date": self.maybe(date, 0.7),
            "statement_to": self.maybe(self.choice(end_dates), 0.3),
            "claim_type_code": self.choice(["P", "i", None]),
        }
        for column in ("attending_pr_npi", "billing_pr_npi", "referring_pr_npi"):
            row[column] = self.choice(PROVIDERS)
        row |= {
            slot: self.maybe(self.diagnosis(has_disease), 0.8)
            for slot in schemas.RECORD_DIAGNOSIS_SLOTS
        }
        row |= {
            slot: self.maybe(self.procedure(), 0.88)
            for slot in schemas.RECORD_PROCEDURE_SLOTS
        }
        self.deliver(
            "claim_record",
            date,
            row,
            {"primary_diagnosis": self.diagnosis(has_disease)},
        )

    def add_header(self, claim_index: int) -> None:
        token, zip_code, date, has_disease = self.visit()
        entityid = claim_index // self.choice([1, 1, 1, 1, 40])
        row = {
            "entityid": entityid,
            "patientsuffix": token,
            "patientzipcode": zip_code,
            "createdate": self.maybe(self.instant(date + dt.timedelta(2))),
        }
        for column in ("renderingprovidernpi", "billingprovnpi", "referringprovnpi"):
            row[column] = self.choice(PROVIDERS)
        row |= {
            slot: self.maybe(self.diagnosis(has_disease), 0.8)
            for slot in schemas.HEADER_DIAGNOSIS_SLOTS
        }
        if self.random() < 0.95:
            self.deliver(
                "claims_header",
                date,
                row,
                {"diagnosiscode_1": self.diagnosis(has_disease)},
            )
        for offset in range(self.randrange(4)):
            service_time = self.maybe(self.instant(date + dt.timedelta(offset)), 0.2)
            line = {
                slot: self.maybe(self.procedure(), 0.5)
                for slot in schemas.DETAIL_PROCEDURE_SLOTS
            }
            self.deliver(
                "claims_detail",
                date,
                {"entityid": entityid, "servicefromdate": service_time, **line},
            )

    def add_filing(self, claim_index: int) -> None:
        token, zip_code, date, has_disease = self.visit()
        claimid = self.maybe(claim_index // self.choice([1, 1, 1, 1, 40]), 0.04)
        row = {
            "claimid": claimid,
            "key1": self.maybe(token),
            "key2": self.choice(
                [token, token, None, "Null", f"shared{self.randrange(90)}"]
            ),
            "key3": self.choice([token and token[::-1], None, " 00 "]),
            "zip3": zip_code,
            "processdate": self.date_text(date),
        }
        if self.random() < 0.95:
            self.deliver("vw_patient", date, row, {"processdate": self.date_text(date)})
        for _ in range(self.randrange(4)):
            diagnosis = {
                "claimid": claimid,
                "diagnosiscode": self.maybe(self.diagnosis(has_disease)),
            }
            self.deliver("vw_diagnosis", date, diagnosis)
        for _ in range(self.randrange(4)):
            line = {
                "claimid": claimid,
                "servicestart": self.date_text(date),
                "processdate": self.date_text(date + dt.timedelta(1)),
                "drugcode": self.choice(DRUGS),
                "procedurecode": self.maybe(self.procedure()),
            }
            self.deliver("vw_serviceline", date, line)
