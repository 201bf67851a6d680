"""Medical code normalization and rules for matching billed codes against code lists."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, trim, upper

DIAGNOSIS = "diag"
PROCEDURE = "proc"
DRUG = "drug"
ALL_CODE_TYPES = (DIAGNOSIS, PROCEDURE, DRUG)
# The same string can be both a diagnosis and a procedure code, so the key includes the code type.
CODE_KEY = ["code_type", "code"]


def remove_char(text: Column | str, character: str) -> Column:
    """Remove every occurrence of ``character`` from ``text``."""
    return replace(text, lit(character))


def trim_and_upper_code(code: Column | str) -> Column:
    """Trim and uppercase the code, preserving dots."""
    return upper(trim(code))


def normalize_code(code: Column | str) -> Column:
    """Normalize a code across feeds: remove dots and hyphens, then trim and uppercase."""
    return trim_and_upper_code(remove_char(remove_char(code, "."), "-"))


def is_valid_code(normalized_code: Column) -> Column:
    """Return whether a normalized code is neither empty nor the string "NULL". Null input returns null."""
    return ~normalized_code.isin("", "NULL")


def to_alphanumeric_code(code: Column | str) -> Column:
    """Keep only the code's ASCII letters and digits, and uppercase the result."""
    return upper(regexp_replace(code, "[^A-Za-z0-9]", ""))


class CodeMatch(Enum):
    """Rules for matching a billed code against a code list."""

    EXACT = "equal as written"
    IGNORE_CASE = "equal once both are in upper case"
    UNDOTTED = "the tidied billed code, without dots, equals the listed code as written"
    CLEANED = "equal once both are cleaned"

    def billed_key(self, code: Column) -> Column:
        """Return the join key for a code on a claim."""
        if self is CodeMatch.UNDOTTED:
            return remove_char(trim_and_upper_code(code), ".")
        return self.listed_key(code)

    def listed_key(self, code: Column) -> Column:
        """Return the join key for a code list entry."""
        if self is CodeMatch.IGNORE_CASE:
            return upper(code)
        if self is CodeMatch.CLEANED:
            return normalize_code(code)
        return code
