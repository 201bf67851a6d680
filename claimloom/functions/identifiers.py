"""Column expressions for patient, provider and claim identifiers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    lit,
    substring,
    trim,
    when,
)

PLACEHOLDER_NPI = "0000000000"
AREA_DIGITS = 3


@dataclass(frozen=True)
class PatientKey:
    """Defines a feed's patient id as the first non-null token concatenated with the zip code.

    The id is null if either part is null. Without a ``separator``, different token and zip pairs
    can collide, but the ids stay compatible with earlier studies.
    """

    token_columns: tuple[str, ...]
    zip_column: str
    trim_token: bool = False
    trim_zip: bool = False
    separator: str = ""

    def token(self) -> Column:
        token = coalesce(*self.token_columns)
        return trim(token) if self.trim_token else token

    def zip_code(self) -> Column:
        return trim(self.zip_column) if self.trim_zip else col(self.zip_column)

    def area(self) -> Column:
        """Return the zip code prefix, which is available in all feeds."""
        return substring(trim(self.zip_column), 1, AREA_DIGITS)

    def patient_id(self) -> Column:
        return concat(self.token(), lit(self.separator), self.zip_code()).alias(
            "patient_id"
        )


def clean_token(raw_token: Column | str) -> Column:
    """Trim the token, returning null if it is empty, all zeros or the string "NULL" (case-insensitive)."""
    token = trim(raw_token)
    return when(~token.rlike(r"\A(0*|(?i:null))\z"), token)


def is_usable_npi(column: str) -> Column:
    """Return whether the NPI is neither empty nor the placeholder. Null input returns null."""
    return ~col(column).isin("", PLACEHOLDER_NPI)


def count_claims() -> Column:
    """Count distinct non-null (source, claim_number) pairs, since claim numbers are only unique within a feed."""
    return count_distinct("source", "claim_number")
