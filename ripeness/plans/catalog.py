"""Catalog of all reports that can be built from a `Registry`, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ripeness.plans import (
    activity,
    age,
    barrier,
    cadence,
    candidates,
    edges,
    forecasts,
    history,
    initial_versions,
    letter_values,
    network,
    overview,
    permissiveness,
    prevalence,
    repositories,
    resolution,
    reuse,
    segments,
    sketches,
    updates,
)
from ripeness.plans.registry import Registry

REPORTS: dict[str, Callable[[Registry], DataFrame]] = {
    report.__name__: report
    for report in (
        history.release_steps,
        history.package_summary,
        history.phase_spans,
        overview.registry_overview,
        overview.unparsed_share,
        overview.monthly_growth,
        overview.release_count_distribution,
        overview.required_by_release_count,
        overview.phase_mix_by_releases,
        prevalence.package_snapshots,
        prevalence.activity_snapshots,
        prevalence.prevalence_summary,
        initial_versions.monthly_initial_versions,
        initial_versions.recent_month_headlines,
        initial_versions.initial_version_mix,
        initial_versions.initial_version_shares,
        activity.activity_by_phase,
        activity.activity_association,
        activity.inactivity_survival,
        activity.staleness_summary,
        age.phase_age_summary,
        age.phase_age_test,
        age.dependents_per_age_summary,
        age.dependents_per_age_test,
        barrier.barrier_classes,
        barrier.time_to_stable_curves,
        barrier.time_to_stable_readings,
        barrier.time_to_stable_regression,
        barrier.crossing_ecdf,
        barrier.crossing_summary,
        cadence.cadence_summary,
        cadence.cadence_phase_tests,
        cadence.delay_between_ecosystems,
        cadence.frequency_ratio,
        permissiveness.monthly_permissiveness,
        permissiveness.permissiveness_summary,
        permissiveness.permissiveness_snapshot,
        permissiveness.stable_adoption,
        edges.current_edges,
        reuse.dependents_by_phase,
        reuse.dependents_phase_test,
        reuse.edge_phase_matrix,
        reuse.package_phase_matrix,
        reuse.required_activity,
        reuse.dependents_across_barrier,
        repositories.repository_coverage,
        repositories.repository_profile,
        repositories.repository_phase_tests,
        repositories.repository_ecosystem_tests,
        repositories.unused_packages,
        repositories.releases_by_usage,
        letter_values.phase_letter_values,
        candidates.candidate_profile,
        candidates.candidate_shortlist,
        candidates.candidate_rates,
        resolution.target_range_consensus,
        resolution.resolve_dependencies,
        resolution.dependency_lag,
        updates.dependency_changes,
        updates.release_reach,
        network.pre_exposure_depth,
        network.transitive_dependents,
        network.package_influence,
        network.dependency_components,
        network.dependency_cycles,
        sketches.approx_dependents,
        sketches.approx_release_gap_quantiles,
        sketches.approx_active_packages,
        forecasts.predict_crossing,
        forecasts.predict_inactivity,
        forecasts.forecast_scores,
        segments.repository_segments,
    )
}
