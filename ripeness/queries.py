"""Single-call entry points that build each table and report from a Parquet dump directory.

Each function takes the session and that directory, uses the default `Study`, and returns a DataFrame. Jobs and
streams write to a new scratch directory. For custom parameters, persistent output or curated input, call the
underlying function in `plans`, `jobs` or `streaming` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ripeness.config import Study
from ripeness.jobs import convert, extract, feed_merge, ingest, release_history, study
from ripeness.operators.scratch import create_scratch_folder
from ripeness.plans import (
    activity,
    age,
    barrier,
    batches,
    cadence,
    candidates,
    edges,
    extraction,
    forecasts,
    history,
    initial_versions,
    letter_values,
    network,
    overview,
    permissiveness,
    prevalence,
    ranges,
    repositories,
    resolution,
    segments,
    sketches,
    spam,
    versions,
)
from ripeness.plans.registry import Registry
from ripeness.sources import schemas
from ripeness.sources.csv_records import LAYOUTS, parse_records
from ripeness.sources.dump import Dump, read_delivered_records, read_version_feed
from ripeness.streaming import releases as release_streams
from ripeness.streaming.dependencies import RequirementMix
from ripeness.streaming.live_table import run_streams
from ripeness.streaming.sources import replay_as_stream


def _dump(spark: SparkSession, dump_dir: str) -> Dump:
    return Dump.from_parquet(spark, dump_dir)


def _registry(spark: SparkSession, dump_dir: str) -> Registry:
    return Registry.from_dump(_dump(spark, dump_dir))


def _feed_stream(spark: SparkSession, dump_dir: str) -> DataFrame:
    return replay_as_stream(
        spark, f"{dump_dir}/version_feed.parquet", schemas.VERSION_FEED
    )


def _ingest_delivery(spark: SparkSession, dump_dir: str, kind: str) -> DataFrame:
    parsed = parse_records(read_delivered_records(spark, dump_dir, kind), LAYOUTS[kind])
    return ingest.store_records(
        parsed, kind, create_scratch_folder(spark, "ingested")
    ).drop("csv_text")


def read_version_records(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Parse the raw records of the versions file into typed rows with a parse status."""
    return _ingest_delivery(spark, dump_dir, "versions")


def read_dependency_records(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Parse the raw records of the dependencies file into typed rows with a parse status."""
    return _ingest_delivery(spark, dump_dir, "dependencies")


def read_project_records(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Parse the raw records of the projects file into typed rows with a parse status."""
    return _ingest_delivery(spark, dump_dir, "projects")


def extract_dump(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Write the raw tables as gzip CSV and return their row counts per ecosystem."""
    return extract.extract(
        Dump.from_parquet(spark, dump_dir), create_scratch_folder(spark, "raw")
    )


def extract_dependencies(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Extract runtime dependencies between known packages in the same ecosystem."""
    return extraction.raw_dependencies(_dump(spark, dump_dir), Study())


def convert_registry(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Extract the raw files, convert them to curated tables, and report the outcome of every raw row."""
    raw_dir = create_scratch_folder(spark, "raw")
    extract.extract(Dump.from_parquet(spark, dump_dir), raw_dir)
    return convert.convert(spark, raw_dir, create_scratch_folder(spark, "curated"))


def curate_releases(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return deduplicated releases, excluding spam and prereleases, ranked by version and by date."""
    return _registry(spark, dump_dir).curated_releases


def curate_dependencies(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return the runtime dependencies of curated releases, labelled with the versions they allow."""
    return _registry(spark, dump_dir).curated_dependencies


def curate_repositories(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return the complete repository records of packages with a curated release."""
    return _registry(spark, dump_dir).curated_repositories


def reload_release_history(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Export the curated releases as sorted gzip CSV, then reload those with a valid date."""
    curated_dir = create_scratch_folder(spark, "history")
    release_history.export_releases(
        _registry(spark, dump_dir).curated_releases, curated_dir
    )
    return release_history.load_releases(spark, curated_dir)


def merge_release_feed(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Store the curated releases, merge the feed into them, and return each release with its change status."""
    store = feed_merge.ReleaseStore(
        spark, create_scratch_folder(spark, "release-store")
    )
    store.create(_registry(spark, dump_dir).curated_releases)
    store.merge(read_version_feed(spark, dump_dir))
    return store.read_with_changes()


def maturity_study(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Run the study end to end, from dump to report tables, and return each ecosystem's key metrics."""
    return study.run_study(
        Dump.from_parquet(spark, dump_dir), create_scratch_folder(spark, "study")
    )


def split_versions(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Parse each distinct version string into numeric parts and suffix, with its usage count and curation status."""
    return versions.split_versions(_dump(spark, dump_dir).versions)


def order_versions(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Dense-rank each package's versions as `place`, including prereleases. Equivalent version strings tie."""
    return versions.order_versions(_dump(spark, dump_dir).versions)


def cargo_ranges(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return the version intervals allowed by each distinct Cargo requirement."""
    return ranges.ecosystem_ranges(_dump(spark, dump_dir).dependencies, "Cargo")


def npm_ranges(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return the version intervals allowed by each distinct npm requirement."""
    return ranges.ecosystem_ranges(_dump(spark, dump_dir).dependencies, "NPM")


def packagist_ranges(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return the version intervals allowed by each distinct Packagist requirement."""
    return ranges.ecosystem_ranges(_dump(spark, dump_dir).dependencies, "Packagist")


def rubygems_ranges(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return the version intervals allowed by each distinct RubyGems requirement."""
    return ranges.ecosystem_ranges(_dump(spark, dump_dir).dependencies, "Rubygems")


def classify_requirements(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return each distinct requirement with its usage count, version intervals and allowed update types."""
    return ranges.classify_requirements(_dump(spark, dump_dir).dependencies)


def release_steps(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return each release's delta from the next lower version, its release type and a backport flag."""
    return history.release_steps(_registry(spark, dump_dir))


def package_summary(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return each package's release counts, lowest and highest version, and earliest release per phase."""
    return history.package_summary(_registry(spark, dump_dir))


def phase_spans(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return the duration and release count of each package's 0.y.z and stable phases."""
    return history.phase_spans(_registry(spark, dump_dir))


def registry_overview(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Count packages, releases, dependencies and repositories, per ecosystem and overall."""
    return overview.registry_overview(_registry(spark, dump_dir))


def unparsed_share(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return the share of unparsable or unsatisfiable requirements in `last_edges_per_source`."""
    return overview.unparsed_share(_registry(spark, dump_dir))


def monthly_growth(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Count new packages and releases per month, with phase shares. A package is dated by its lowest version."""
    return overview.monthly_growth(_registry(spark, dump_dir))


def release_count_distribution(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Count packages with one, two, three, four or more releases, per ecosystem and overall."""
    return overview.release_count_distribution(_registry(spark, dump_dir))


def required_by_release_count(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Group packages by maximum rank; return each group's fraction required and share of all required packages."""
    return overview.required_by_release_count(_registry(spark, dump_dir))


def phase_mix_by_releases(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return the phase distribution of single-release and multi-release packages."""
    return overview.phase_mix_by_releases(_registry(spark, dump_dir))


def package_snapshots(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return each package's highest version as of each study snapshot. A backport never becomes current."""
    return prevalence.package_snapshots(_registry(spark, dump_dir))


def activity_snapshots(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Count total and active packages per phase at each study snapshot."""
    return prevalence.activity_snapshots(_registry(spark, dump_dir))


def prevalence_summary(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Summarize the share of 0.y.z packages across the study's few snapshots, with the latest snapshot's metrics."""
    return prevalence.prevalence_summary(_registry(spark, dump_dir))


def monthly_initial_versions(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return the monthly shares of new packages that start below 1.0.0, at 1.0.0 and at 0.1.0."""
    return initial_versions.monthly_initial_versions(_registry(spark, dump_dir))


def recent_month_headlines(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return the latest monthly shares of new packages and releases below 1.0.0."""
    return initial_versions.recent_month_headlines(_registry(spark, dump_dir))


def initial_version_mix(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return yearly shares of new packages by initial version, with unlisted versions bucketed by phase."""
    return initial_versions.initial_version_mix(_registry(spark, dump_dir))


def initial_version_shares(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return yearly shares of new packages by initial version, with all unlisted versions in one bucket."""
    return initial_versions.initial_version_shares(_registry(spark, dump_dir))


def activity_by_phase(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Count active and inactive packages per phase, with each phase's share of active packages."""
    return activity.activity_by_phase(_registry(spark, dump_dir))


def activity_association(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Run Fisher's exact test of phase vs. activity. An odds ratio above 1 means 0.y.z packages are more active."""
    return activity.activity_association(_registry(spark, dump_dir))


def inactivity_survival(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return a survival curve of time to inactivity for each current phase."""
    return activity.inactivity_survival(_registry(spark, dump_dir))


def staleness_summary(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Summarize the days from each package's highest version to the censor date, per ecosystem."""
    return activity.staleness_summary(_registry(spark, dump_dir))


def phase_age_summary(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Summarize the time packages spend in a phase, per ecosystem and phase."""
    return age.phase_age_summary(_registry(spark, dump_dir))


def phase_age_test(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Run a rank test of time spent in the 0.y.z phase (sample A) vs. the stable phase."""
    return age.phase_age_test(_registry(spark, dump_dir))


def dependents_per_age_summary(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return box plot statistics of the dependents that required packages gain per month in a phase."""
    return age.dependents_per_age_summary(_registry(spark, dump_dir))


def dependents_per_age_test(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Run a rank test of dependents gained per month in the 0.y.z phase (sample A) vs. the stable phase."""
    return age.dependents_per_age_test(_registry(spark, dump_dir))


def barrier_classes(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return counts and shares of packages with only stable releases, only 0.y.z releases, or both."""
    return barrier.barrier_classes(_registry(spark, dump_dir))


def time_to_stable_curves(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return time-to-1.0.0 survival curves for all packages, those with a 0.y.z release, and those that crossed."""
    return barrier.time_to_stable_curves(_registry(spark, dump_dir))


def time_to_stable_readings(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return the probability of still being below 1.0.0 at selected months. Only cohort `all` includes month 0."""
    return barrier.time_to_stable_readings(_registry(spark, dump_dir))


def time_to_stable_regression(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Fit a Weibull model of months to 1.0.0 and return the time ratios for ecosystem and start date."""
    return barrier.time_to_stable_regression(_registry(spark, dump_dir))


def crossing_ecdf(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return the empirical CDFs of the time and number of updates packages needed to reach 1.0.0."""
    return barrier.crossing_ecdf(_registry(spark, dump_dir))


def crossing_summary(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Summarize the months and updates needed to reach 1.0.0, with the share at the first count >= `updates`."""
    return barrier.crossing_summary(_registry(spark, dump_dir))


def cadence_summary(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Summarize mean release interval and release count, per phase and overall."""
    return cadence.cadence_summary(_registry(spark, dump_dir))


def cadence_phase_tests(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Run rank tests of release interval and count in the 0.y.z phase (sample A) vs. the stable phase."""
    return cadence.cadence_phase_tests(_registry(spark, dump_dir))


def delay_between_ecosystems(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Run pairwise rank tests of release intervals between ecosystems, pooling both phases."""
    return cadence.delay_between_ecosystems(_registry(spark, dump_dir))


def frequency_ratio(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return each package's ratio of stable to 0.y.z release frequency. A ratio of 1 or more counts as faster."""
    return cadence.frequency_ratio(_registry(spark, dump_dir))


def monthly_permissiveness(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return the monthly shares of requirements on 0.y.z versions that allow patch and that allow minor updates."""
    return permissiveness.monthly_permissiveness(_registry(spark, dump_dir))


def permissiveness_summary(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Summarize both `monthly_permissiveness` shares over the months of the reporting range."""
    return permissiveness.permissiveness_summary(_registry(spark, dump_dir))


def permissiveness_snapshot(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Report the largest update type allowed by each source's latest requirement on a target, per target phase."""
    return permissiveness.permissiveness_snapshot(_registry(spark, dump_dir))


def stable_adoption(spark: SparkSession, dump_dir: str) -> DataFrame:
    """For sources constrained to 0.y.z when their target reached 1.0.0, find when they first allowed a stable version."""
    return permissiveness.stable_adoption(_registry(spark, dump_dir))


def current_edges(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return the dependencies of each package's highest version, with source and target phases."""
    return edges.current_edges(_registry(spark, dump_dir))


def repository_coverage(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Count packages with a complete repository record, per phase and overall."""
    return repositories.repository_coverage(_registry(spark, dump_dir))


def repository_profile(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return the per-phase mean and median of the six repository metrics, maximum release rank and repository age."""
    return repositories.repository_profile(_registry(spark, dump_dir))


def repository_phase_tests(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Run rank tests of each repository metric for 0.y.z packages (sample A) vs. stable packages."""
    return repositories.repository_phase_tests(_registry(spark, dump_dir))


def repository_ecosystem_tests(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Run pairwise rank tests of each metric between ecosystems, over all curated repositories."""
    return repositories.repository_ecosystem_tests(_registry(spark, dump_dir))


def unused_packages(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return the shares of used and unused packages per phase."""
    return repositories.unused_packages(_registry(spark, dump_dir))


def releases_by_usage(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return the median release counts of used and unused packages."""
    return repositories.releases_by_usage(_registry(spark, dump_dir))


def phase_letter_values(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return letter values (nested quantile pairs) of age, cadence, dependents and repository metrics, per phase."""
    return letter_values.phase_letter_values(_registry(spark, dump_dir))


def candidate_profile(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return each package's key dates and release, dependent and dependency counts. Counts with no edges are null."""
    return candidates.candidate_profile(_registry(spark, dump_dir))


def candidate_shortlist(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Shortlist the most depended-on established packages that recently reached 1.0.0, and those that never did."""
    return candidates.candidate_shortlist(_registry(spark, dump_dir))


def candidate_rates(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Report how many packages qualify for each shortlist, per ecosystem."""
    return candidates.candidate_rates(_registry(spark, dump_dir))


def target_range_consensus(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return the intersection and union of the version ranges allowed by each target's current dependents."""
    return resolution.target_range_consensus(_registry(spark, dump_dir))


def resolve_dependencies(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Resolve each dependency to the target release it would have installed as of its source's publish time."""
    return resolution.resolve_dependencies(_registry(spark, dump_dir))


def dependency_lag(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Measure each current dependency's lag behind its target's highest version, and flag those stuck on 0.y.z."""
    return resolution.dependency_lag(_registry(spark, dump_dir))


def pre_exposure_depth(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return each package's nearest 0.y.z package and the shortest-path distance to it; null if none is reachable."""
    return network.pre_exposure_depth(_registry(spark, dump_dir))


def transitive_dependents(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Count each package's direct, transitive and stable transitive dependents."""
    return network.transitive_dependents(_registry(spark, dump_dir))


def package_influence(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Compute each package's PageRank within its ecosystem, with edges directed from dependent to dependency."""
    return network.package_influence(_registry(spark, dump_dir))


def dependency_components(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Find the connected components of the dependency graph, each labelled with its minimum package name."""
    return network.dependency_components(_registry(spark, dump_dir))


def dependency_cycles(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Find packages in dependency cycles, with each strongly connected component's minimum package name and size."""
    return network.dependency_cycles(_registry(spark, dump_dir))


def approx_dependents(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return each target's all-time exact edge count and approximate distinct dependents, per phase and overall."""
    return sketches.approx_dependents(_registry(spark, dump_dir))


def approx_release_gap_quantiles(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Estimate percentiles of the days between consecutive releases, grouped by the later release's phase."""
    return sketches.approx_release_gap_quantiles(_registry(spark, dump_dir))


def approx_active_packages(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Estimate monthly counts of packages with any release, and with a 0.y.z release, in a trailing window."""
    return sketches.approx_active_packages(_registry(spark, dump_dir))


def predict_crossing(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Predict which 0.y.z packages will reach 1.0.0 within the year."""
    return forecasts.predict_crossing(_registry(spark, dump_dir))


def predict_inactivity(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Predict which packages with a release in the previous year will have none in the forecast year."""
    return forecasts.predict_inactivity(_registry(spark, dump_dir))


def forecast_scores(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Evaluate both forecasts on the test year."""
    return forecasts.forecast_scores(_registry(spark, dump_dir))


def repository_segments(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Assign each package a k-means `segment` from six repository metrics, with its distance to the centroid."""
    return segments.repository_segments(_registry(spark, dump_dir))


def spam_family_discovery(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Score families of similarly named packages on signals of automated publishing."""
    return spam.spam_families(_dump(spark, dump_dir))


def backfill_spam_batches(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Find batches of new packages that share a name token in the dump and its backfill, and flag templated ones."""
    return batches.find_publishing_batches(
        _dump(spark, dump_dir).with_backfill(dump_dir)
    )


def stream_curate_releases(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Stream the feed into a table of clean releases, routing rejected events to a separate table."""
    feed = _feed_stream(spark, dump_dir)
    releases = release_streams.clean_releases(
        feed, create_scratch_folder(spark, "releases")
    )
    run_streams(
        releases,
        release_streams.rejected_events(feed, create_scratch_folder(spark, "rejected")),
    )
    return releases.read()


def stream_daily_release_mix(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Stream the feed into daily counts of on-time, late and 0.y.z releases."""
    daily_mix = release_streams.daily_release_mix(
        _feed_stream(spark, dump_dir), create_scratch_folder(spark, "days")
    )
    run_streams(daily_mix)
    return daily_mix.read()


def stream_barrier_crossings(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Stream the feed and emit an alert when one of the dump's 0.y.z packages reaches 1.0.0."""
    feed = _feed_stream(spark, dump_dir)
    registry = _registry(spark, dump_dir)
    alerts = release_streams.BarrierCrossings(
        feed, create_scratch_folder(spark, "alerts"), registry
    )
    run_streams(alerts)
    return alerts.read()


def stream_release_bursts(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Stream the feed and sessionize each package's releases."""
    bursts = release_streams.ReleaseBursts(
        _feed_stream(spark, dump_dir), create_scratch_folder(spark, "bursts")
    )
    run_streams(bursts)
    return bursts.read()


def stream_requirement_mix(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Stream and curate the dump's dependencies, counting them by allowed update type."""
    dependencies = replay_as_stream(
        spark, f"{dump_dir}/dump_dependencies.parquet", schemas.DUMP_DEPENDENCIES
    )
    mix = RequirementMix(
        dependencies,
        create_scratch_folder(spark, "requirements"),
        _dump(spark, dump_dir),
    )
    run_streams(mix)
    return mix.read()
