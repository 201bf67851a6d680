"""Cohort study configuration, excluding the code list."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from claimloom.functions.codes import CodeMatch
from claimloom.operators.flags import Flag, Lookback
from claimloom.sources.feeds import SOURCE_A, SOURCE_B, SOURCE_C
from claimloom.sources.layouts import ClaimSource

ML_ANY = Flag("ml_any", "ml_any_init_date")
AML_ANY = Flag("aml_any", "aml_any_init_date", "AML", ignore_case=True)

# Myeloid leukaemia columns of the flagged patient table and their diagnosis groups.
LEUKAEMIA_FLAGS = (
    ML_ANY,
    AML_ANY,
    Flag("aml", "aml_init_date", "AML"),
    Flag("aml_abn", "aml_abn_init_date", "AML_ABN"),
    Flag("aml_dysp", "aml_init_dysp_date", "AML_DYSP"),
    Flag("other_ml", "other_ml_init_date", "OTHER_ML"),
    Flag("unspec_ml", "unspec_ml_init_date", "UNSPEC_ML"),
)


@dataclass(frozen=True)
class PatientList:
    """Sources that share a cohort: a patient who qualifies in any source is extracted from all of them."""

    name: str
    sources: tuple[ClaimSource, ...]


COMBINED_LIST = PatientList("cohort_combined", (SOURCE_A, SOURCE_B))
SOURCE_C_LIST = PatientList("cohort_source_c", (SOURCE_C,))


@dataclass(frozen=True)
class StudyDesign:
    """Configuration for a study's patient lists, code tagging and reporting.

    The defaults match the established study to keep counts comparable. Each source selects patients
    with its own ``match`` rule while tagging uses exact matching, so a code can qualify a patient
    yet remain untagged. A procedure code that equals a listed diagnosis code is also tagged.
    """

    patient_lists: tuple[PatientList, ...] = (COMBINED_LIST, SOURCE_C_LIST)
    tagging: CodeMatch = CodeMatch.EXACT
    tag_procedures: bool = True
    flags: tuple[Flag, ...] = LEUKAEMIA_FLAGS
    reported_flag: Flag = AML_ANY
    lookback: Lookback = Lookback()

    @property
    def sources(self) -> tuple[ClaimSource, ...]:
        return tuple(
            source
            for patient_list in self.patient_lists
            for source in patient_list.sources
        )

    @property
    def tables(self) -> tuple[str, ...]:
        return tuple(table for source in self.sources for table in source.tables)

    def pooled(self) -> StudyDesign:
        """Return a copy with a single patient list for all sources."""
        return replace(
            self, patient_lists=(PatientList("cohort_pooled", self.sources),)
        )

    def with_sources(
        self, transform: Callable[[ClaimSource], ClaimSource]
    ) -> StudyDesign:
        """Return a copy with ``transform`` applied to every source."""
        patient_lists = tuple(
            replace(patient_list, sources=tuple(map(transform, patient_list.sources)))
            for patient_list in self.patient_lists
        )
        return replace(self, patient_lists=patient_lists)

    def with_matching(self, match: CodeMatch) -> StudyDesign:
        """Return a copy that uses ``match`` for tagging and for patient selection in every source."""
        updated_design = self.with_sources(lambda source: replace(source, match=match))
        return replace(updated_design, tagging=match)


STANDARD_DESIGN = StudyDesign()
# For new studies that do not need comparable counts: one patient list, one matching rule, diagnoses only.
STRICT_DESIGN = (
    StudyDesign(tag_procedures=False).pooled().with_matching(CodeMatch.CLEANED)
)
