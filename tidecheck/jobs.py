"""Registry of all jobs that run on a data directory."""

from tidecheck.plans.authorities.fetching import fetch_authority_answers
from tidecheck.plans.authorities.history import (
    authority_name_history,
    explain_taxon_mismatches,
)
from tidecheck.plans.authorities.identities import (
    follow_registry_redirects,
    person_identity_groups,
    suggest_missing_orcids,
)
from tidecheck.plans.authorities.keys import (
    distinct_lookup_keys,
    unresolved_lookup_keys,
)
from tidecheck.plans.authorities.names import (
    person_names_from_responses,
    taxon_names_from_pages,
)
from tidecheck.plans.authorities.refreshing import refresh_names_and_revalidate
from tidecheck.plans.control.backfill import backfill_push_runs
from tidecheck.plans.control.delivery import deliver_site_folders, deliver_site_reports
from tidecheck.plans.control.files import quality_control_files, transformed_sheet_files
from tidecheck.plans.control.tables import quality_control_run
from tidecheck.plans.intake.conforming import conform_sheet_columns
from tidecheck.plans.intake.export import export_sampling_files
from tidecheck.plans.intake.files import (
    check_sheet_headers,
    list_rejected_sites,
    load_site_datasets,
    scan_sheet_files,
    triage_sheet_files,
)
from tidecheck.plans.intake.pushes import diff_sheet_pushes, merge_pushed_sheets
from tidecheck.plans.learning.forms import match_retyped_forms
from tidecheck.plans.learning.linkage import link_reentered_samples
from tidecheck.plans.learning.ph import learn_ph_estimates
from tidecheck.plans.learning.rewrites import learn_repair_rewrites
from tidecheck.plans.learning.sheet_patterns import (
    discover_column_rules,
    learn_cell_formats,
)
from tidecheck.plans.learning.triage import learn_finding_triage
from tidecheck.plans.preparation.catalog import (
    load_schema_catalog,
    resolve_sheet_schemas,
)
from tidecheck.plans.preparation.cleaning import first_observatory_row, normalize_cells
from tidecheck.plans.preparation.filtering import (
    filter_logsheets,
    mask_from_date,
    mask_orphans,
    threshold_backlog,
)
from tidecheck.plans.preparation.settings import plan_site_runs
from tidecheck.plans.profiling.columns import (
    approx_column_cardinality,
    approx_frequent_bad_values,
    column_completeness,
    infer_column_types,
)
from tidecheck.plans.profiling.measurements import (
    approx_measurement_quantiles,
    flag_measurement_outliers,
)
from tidecheck.plans.profiling.samples import (
    custody_lead_times,
    draw_audit_sample,
    find_pasted_rows,
    reconcile_sample_ids,
    suggest_orphan_parents,
)
from tidecheck.plans.repairing.publishing import (
    publish_typed_samples,
    quarantine_flagged_samples,
    standardize_observatories,
)
from tidecheck.plans.repairing.sample_ids import correct_sample_ids
from tidecheck.plans.repairing.stored import (
    audit_repairs,
    repair_chain_closure,
    resolve_repairs,
    revalidate_after_repairs,
    transform_logsheets,
)
from tidecheck.plans.reporting.report import (
    annotate_findings,
    archive_findings,
    assignee_notices,
    split_repairable,
    violation_report,
)
from tidecheck.plans.reporting.runs import diff_last_runs, finding_lifetimes
from tidecheck.plans.reporting.summaries import findings_rollup, site_quality_scorecard
from tidecheck.plans.validation.extensions import (
    check_custom_type,
    custom_rule_unique_ids,
)
from tidecheck.plans.validation.incremental import rerun_changed_sites
from tidecheck.plans.validation.named_rules import (
    rule_community,
    rule_date_order,
    rule_depth,
    rule_depth_as_text,
    rule_environment_terms,
    rule_measured_patterns,
    rule_organization_ids,
    rule_person_name,
    rule_sample_id,
    rule_taxon_name,
)
from tidecheck.plans.validation.schema import (
    check_booleans,
    check_dates,
    check_datetimes,
    check_integers,
    check_lists,
    check_numbers,
    check_ranges,
    check_required,
    check_schema,
    check_uris,
)
from tidecheck.plans.validation.stage import validate_logsheets
from tidecheck.streaming.checks import stream_file_pushes, stream_sampling_checks
from tidecheck.streaming.measurements import (
    stream_repair_upserts,
    stream_waiting_measurements,
)
from tidecheck.streaming.monitors import stream_daily_findings, stream_person_snapshot

JOBS = {
    job.__name__: job
    for job in (
        quality_control_files,
        quality_control_run,
        plan_site_runs,
        filter_logsheets,
        validate_logsheets,
        violation_report,
        transform_logsheets,
        rerun_changed_sites,
        assignee_notices,
        scan_sheet_files,
        triage_sheet_files,
        load_site_datasets,
        check_sheet_headers,
        load_schema_catalog,
        resolve_sheet_schemas,
        export_sampling_files,
        archive_findings,
        merge_pushed_sheets,
        diff_sheet_pushes,
        normalize_cells,
        mask_from_date,
        mask_orphans,
        first_observatory_row,
        taxon_names_from_pages,
        person_names_from_responses,
        distinct_lookup_keys,
        unresolved_lookup_keys,
        authority_name_history,
        explain_taxon_mismatches,
        fetch_authority_answers,
        check_schema,
        check_required,
        check_numbers,
        check_integers,
        check_booleans,
        check_dates,
        check_datetimes,
        check_uris,
        check_ranges,
        check_lists,
        check_custom_type,
        rule_measured_patterns,
        rule_date_order,
        rule_community,
        rule_depth,
        rule_sample_id,
        rule_taxon_name,
        rule_person_name,
        rule_organization_ids,
        rule_environment_terms,
        custom_rule_unique_ids,
        annotate_findings,
        split_repairable,
        resolve_repairs,
        audit_repairs,
        standardize_observatories,
        revalidate_after_repairs,
        diff_last_runs,
        finding_lifetimes,
        findings_rollup,
        site_quality_scorecard,
        quarantine_flagged_samples,
        publish_typed_samples,
        reconcile_sample_ids,
        find_pasted_rows,
        column_completeness,
        infer_column_types,
        suggest_orphan_parents,
        suggest_missing_orcids,
        custody_lead_times,
        threshold_backlog,
        stream_sampling_checks,
        stream_file_pushes,
        stream_repair_upserts,
        stream_person_snapshot,
        stream_waiting_measurements,
        stream_daily_findings,
        person_identity_groups,
        follow_registry_redirects,
        repair_chain_closure,
        approx_column_cardinality,
        approx_measurement_quantiles,
        approx_frequent_bad_values,
        draw_audit_sample,
        flag_measurement_outliers,
        learn_finding_triage,
        learn_ph_estimates,
        learn_cell_formats,
        discover_column_rules,
        learn_repair_rewrites,
        link_reentered_samples,
        list_rejected_sites,
        rule_depth_as_text,
        backfill_push_runs,
        conform_sheet_columns,
        deliver_site_reports,
        refresh_names_and_revalidate,
        transformed_sheet_files,
        match_retyped_forms,
        deliver_site_folders,
        correct_sample_ids,
    )
}
