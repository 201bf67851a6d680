"""Synthetic patients whose IDs change mid-history, for evaluating record linkage against ground truth."""

from __future__ import annotations

import datetime as dt
import random

from tests.support import make_source_a_claim


def generate_patients_with_changed_ids(
    num_patients: int = 600,
) -> tuple[dict, list[tuple[str, str, str]]]:
    """Return the input tables and a (change type, old ID, new ID) tuple for each patient.

    The change type is 'nothing', 'zip' or 'token'. Each patient keeps the same providers and
    chronic diagnoses throughout. Patients in the same town share a pool of providers.
    """
    rng = random.Random(5)
    claims = [
        make_source_a_claim("0000", "2016-01-01", "K0", member_adr_zip=zip3)
        for zip3 in ("101", "102")
    ]
    ground_truth = []
    for patient_index in range(num_patients):
        town = patient_index % 6
        providers = [f"90{town}{provider:07d}" for provider in rng.sample(range(12), 2)]
        chronic_codes = [f"C{code}" for code in rng.sample(range(150), 3)]
        change_type = rng.choice(["nothing", "zip", "zip", "token"])
        old_key = (f"t{patient_index:04d}", f"10{town}")
        new_key = {
            "nothing": old_key,
            "zip": (old_key[0], rng.choice([f"20{town}", f"10{town}55"])),
            "token": (f"n{patient_index:04d}", old_key[1]),
        }[change_type]
        ground_truth.append((change_type, "".join(old_key), "".join(new_key)))
        for year, (token, zip_code) in ((2015, old_key), (2016, new_key)):
            for _ in range(rng.randint(5, 12)):
                date = dt.date(year, 1, 1) + dt.timedelta(rng.randrange(365))
                columns = {
                    "member_adr_zip": zip_code,
                    "diagnosis_code_2": f"K{int(200 * rng.random() ** 3)}",
                    "principal_procedure": f"P{rng.randrange(20)}",
                    "attending_pr_npi": rng.choice(providers),
                }
                claims.append(
                    make_source_a_claim(
                        token, date.isoformat(), rng.choice(chronic_codes), **columns
                    )
                )
    return {"claim_record": claims}, ground_truth
