"""Registry of jobs by name. Each job takes a SparkSession and directories, and returns a DataFrame."""

from __future__ import annotations

from claimloom.cohorts import code_sets, controls, index, linked, pooled
from claimloom.estimates import completion, monitoring, sizing
from claimloom.exports import mart, panel, release, timelines
from claimloom.identity import keys, linkage
from claimloom.ingest import claim_versions, code_lists, service_lines, validation
from claimloom.journeys import history, stays, treatment
from claimloom.models import (
    crosswalk,
    early_detection,
    embeddings,
    lookalikes,
    propensity,
    segments,
)
from claimloom.patterns import associations, itemsets, safety
from claimloom.plans import chain, population, refresh, run, steps
from claimloom.providers import attribution, networks
from claimloom.quality import feeds, tagging
from claimloom.reports import designs, groups, incidence, prevalence, selection
from claimloom.streaming import followers

JOBS = {
    job.__name__: job
    for job in (
        run.cohort_study_run,
        run.cohort_study_other_groups,
        run.cohort_study_revise,
        run.publish_study,
        steps.cohort_source_a,
        steps.cohort_source_b,
        steps.cohort_source_c,
        steps.cohort_combined,
        steps.claims_source_a,
        steps.claims_source_b,
        steps.claims_source_c,
        steps.stacked_claim_codes,
        steps.flagged_patients,
        refresh.study_incremental_refresh,
        population.population_claim_codes,
        chain.run_saved_step,
        chain.saved_table_job_chain,
        code_lists.load_code_list,
        service_lines.load_service_lines,
        validation.claim_validation,
        claim_versions.claim_version_upsert,
        index.clean_cohort_index,
        index.confirmed_cohort,
        linked.linked_cohort_index,
        code_sets.code_set_cohorts,
        code_sets.prefix_code_cohort,
        pooled.pooled_cohort_claim_counts,
        controls.matched_controls,
        incidence.monthly_new_patients_by_flag,
        incidence.lookback_sensitivity,
        incidence.monthly_count_restatement,
        incidence.incidence_by_area,
        designs.study_design_sensitivity,
        prevalence.monthly_prevalence,
        prevalence.utilization_around_index,
        selection.cohort_attrition,
        selection.cohort_source_overlap,
        groups.cohort_summary_cube,
        groups.group_transitions,
        feeds.code_slot_profile,
        feeds.claim_link_audit,
        feeds.cross_source_duplicate_services,
        tagging.untagged_code_near_misses,
        tagging.procedure_driven_flags,
        tagging.code_list_impact,
        history.observation_periods,
        history.baseline_conditions,
        history.top_codes_after_index,
        stays.inpatient_stays,
        stays.services_during_stays,
        treatment.time_to_treatment,
        treatment.untreated_share_curve,
        treatment.lines_of_therapy,
        treatment.treatment_pathways,
        associations.code_enrichment,
        associations.diagnosis_cooccurrence,
        itemsets.frequent_diagnosis_sets,
        safety.treatment_safety_signals,
        attribution.provider_ranking,
        attribution.index_provider,
        networks.referral_edges,
        networks.shared_patient_network,
        networks.provider_influence,
        networks.provider_communities,
        keys.patient_key_collisions,
        keys.patient_identity_clusters,
        linkage.probabilistic_patient_linkage,
        sizing.approx_patients_per_code,
        sizing.approx_code_set_overlap,
        monitoring.approx_claim_lag_quantiles,
        monitoring.approx_heavy_keys,
        completion.claim_completion_forecast,
        lookalikes.similar_patients,
        early_detection.early_detection_model,
        segments.patient_segments,
        propensity.treatment_propensity,
        propensity.propensity_balance,
        embeddings.code_embeddings,
        crosswalk.code_system_crosswalk,
        timelines.patient_timeline_export,
        panel.patient_panel_sample,
        release.cohort_masked_release,
        mart.claims_data_mart,
        followers.follow_cohort_entries,
        followers.follow_patient_status,
        followers.follow_stacked_codes,
        followers.follow_weekly_counts,
        followers.follow_paired_lines,
    )
}
