"""Run the library's jobs, reports and streams from the command line."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ripeness.config import ECOSYSTEMS, KNOWN_SPAM, ShortlistRules, SpamRule, Study
from ripeness.jobs.convert import convert
from ripeness.jobs.extract import extract
from ripeness.jobs.feed_merge import ReleaseStore
from ripeness.jobs.ingest import import_releases, ingest, ingest_dump
from ripeness.jobs.study import run_study
from ripeness.plans.batches import find_publishing_batches
from ripeness.plans.candidates import candidate_shortlist
from ripeness.plans.catalog import REPORTS
from ripeness.plans.registry import Registry
from ripeness.plans.spam import spam_families
from ripeness.session import build_session
from ripeness.sources import schemas
from ripeness.sources.csv_records import LAYOUTS
from ripeness.sources.dump import Dump
from ripeness.sources.stage_tables import FILE_FORMATS
from ripeness.streaming import releases as release_streams
from ripeness.streaming.dependencies import RequirementMix
from ripeness.streaming.live_table import StreamJob, run_streams
from ripeness.streaming.sources import file_stream

Command = Callable[[SparkSession, Namespace], DataFrame]

_STREAM_NAMES = ("releases", "daily-mix", "crossings", "bursts", "requirements")
_SPAM_FIELDS = {
    "prefix": "prefixes",
    "suffix": "suffixes",
    "fragment": "fragments",
    "whole_name_pattern": "whole_name_patterns",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then write its result table or print the first rows."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ripeness").setLevel(logging.INFO)
    try:
        result_df = args.run(build_session(args.master, dict(args.conf)), args)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Parse one of a dump's CSV files into a typed table, quarantining malformed records."""
    return (
        ingest(spark, args.kind, args.csv_path, args.dump_dir).groupBy("status").count()
    )


def _ingest_dump(spark: SparkSession, args: Namespace) -> DataFrame:
    """Parse all three CSV files of a dump into typed tables, quarantining malformed records."""
    records_df = ingest_dump(
        spark, {kind: getattr(args, kind) for kind in LAYOUTS}, args.dump_dir
    )
    return records_df.groupBy("file_kind", "status").count()


def _import_releases(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store flat files such as NPM-releases.csv.gz as a typed table, keeping unreadable dates aside."""
    return (
        import_releases(spark, args.files_dir, args.output_dir)
        .groupBy("ecosystem", "status")
        .count()
    )


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract each ecosystem's raw releases, runtime dependencies and repositories."""
    return extract(_dump(spark, args), args.raw_dir, _study(args), args.format)


def _convert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert raw tables to curated tables and report dropped row counts."""
    return convert(spark, args.raw_dir, args.curated_dir, _study(args), args.format)


def _run_study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the full study on a dump, producing report tables and summary metrics."""
    extra_reports = list(REPORTS) if args.all_reports else []
    return run_study(_dump(spark, args), args.study_dir, _study(args), extra_reports)


def _run_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Generate a single report."""
    return REPORTS[args.name](_load_registry(spark, args))


def _shortlist(spark: SparkSession, args: Namespace) -> DataFrame:
    """Shortlist candidate packages for maintainer interviews."""
    rules = ShortlistRules(
        **{field.name: getattr(args, field.name) for field in fields(ShortlistRules)}
    )
    return candidate_shortlist(_load_registry(spark, args), rules).orderBy(
        "ecosystem", "shortlist", "place"
    )


def _find_spam(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank families of similarly named packages by evidence of automated publishing."""
    return spam_families(_dump(spark, args), _study(args)).orderBy(
        "score", ascending=False
    )


def _find_batches(spark: SparkSession, args: Namespace) -> DataFrame:
    """List batches of new packages that share a name token, with their dependency similarity."""
    dump = _dump(spark, args)
    input_dump = dump.with_backfill(args.backfill) if args.backfill else dump
    return find_publishing_batches(input_dump, _study(args)).orderBy(
        "packages", ascending=False
    )


def _merge_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a release feed into a release store, creating the store from the input if it does not exist."""
    store = ReleaseStore(spark, args.store_dir, _study(args))
    if not store.exists():
        store.create(_load_registry(spark, args).curated_releases)
    store.merge(spark.read.schema(schemas.VERSION_FEED).parquet(args.feed_path))
    return store.read_with_changes().groupBy("ecosystem", "change").count()


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update a table from Parquet files arriving in a directory."""
    jobs = _build_stream_jobs(spark, args)
    run_streams(*jobs, interval=args.interval)
    return jobs[0].read()


def _build_stream_jobs(spark: SparkSession, args: Namespace) -> list[StreamJob]:
    schema = (
        schemas.DUMP_DEPENDENCIES
        if args.name == "requirements"
        else schemas.VERSION_FEED
    )
    events_df = file_stream(spark, args.inbox, schema, args.files_per_batch)
    job_dir = f"{args.state_dir}/{args.name}"
    study = _study(args)
    match args.name:
        case "releases":
            rejected_job = release_streams.rejected_events(
                events_df, f"{args.state_dir}/rejected", study
            )
            return [
                release_streams.clean_releases(events_df, job_dir, study),
                rejected_job,
            ]
        case "daily-mix":
            return [release_streams.daily_release_mix(events_df, job_dir, study)]
        case "crossings":
            return [
                release_streams.BarrierCrossings(
                    events_df, job_dir, _load_registry(spark, args)
                )
            ]
        case "bursts":
            return [release_streams.ReleaseBursts(events_df, job_dir, study)]
        case _:
            return [RequirementMix(events_df, job_dir, _dump(spark, args), study)]


def _study(args: Namespace) -> Study:
    ecosystems = tuple(name for name in ECOSYSTEMS if name in args.ecosystems)
    return Study(
        ecosystems, args.start, args.end, args.censor, spam=(*KNOWN_SPAM, *args.spam)
    )


def _dump(spark: SparkSession, args: Namespace) -> Dump:
    if args.csv:
        return Dump.from_csv(spark, *args.csv)
    if args.files:
        return Dump.from_ecosystem_files(spark, args.files)
    if args.dump:
        return Dump.from_parquet(spark, args.dump)
    raise ValueError("this command needs an input such as --dump")


def _load_registry(spark: SparkSession, args: Namespace) -> Registry:
    if args.curated:
        return Registry.from_curated(spark, args.curated, _study(args))
    return Registry.from_dump(_dump(spark, args), _study(args))


def _parse_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_spam_rule(text: str) -> SpamRule:
    ecosystem, kind, pattern = text.split(":", 2)
    if ecosystem not in ECOSYSTEMS or kind not in _SPAM_FIELDS:
        raise ValueError(text)
    return SpamRule(ecosystem, **{_SPAM_FIELDS[kind]: (pattern,)})


def _build_common_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    defaults = Study()
    parser.add_argument(
        "--master", help="Spark master URL, if not given to spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the result is printed",
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="how many rows to print"
    )
    parser.add_argument(
        "--ecosystems", nargs="+", choices=ECOSYSTEMS, default=ECOSYSTEMS
    )
    parser.add_argument(
        "--start",
        type=_parse_datetime,
        default=defaults.start,
        help="start of the reporting range",
    )
    parser.add_argument(
        "--end",
        type=_parse_datetime,
        default=defaults.end,
        help="end of the reporting range",
    )
    parser.add_argument(
        "--censor",
        type=_parse_datetime,
        default=defaults.censor,
        help="when the dump was cut",
    )
    spam_kwargs = {
        "metavar": "ECOSYSTEM:KIND:FAMILY",
        "help": "a further name family to drop, as find-spam lists it",
    }
    parser.add_argument(
        "--spam", type=_parse_spam_rule, action="append", default=[], **spam_kwargs
    )
    return parser


def _add_input_arguments(
    subparser: ArgumentParser, or_curated: bool = False, required: bool = True
) -> None:
    input_group = subparser.add_mutually_exclusive_group(required=required)
    input_group.add_argument(
        "--dump", metavar="DIR", help="folder with the dump's Parquet tables"
    )
    input_group.add_argument(
        "--csv",
        nargs=3,
        metavar=("VERSIONS", "DEPENDENCIES", "PROJECTS"),
        help="the dump as CSV",
    )
    input_group.add_argument(
        "--files",
        metavar="DIR",
        help="folder with flat files such as NPM-releases.csv.gz",
    )
    if or_curated:
        input_group.add_argument(
            "--curated", metavar="DIR", help="folder with the curated tables"
        )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ripeness", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, func: Command) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[_build_common_parser()],
            help=func.__doc__,
            description=func.__doc__,
        )
        subparser.set_defaults(run=func)
        return subparser

    command = add_command("ingest", _ingest)
    command.add_argument("kind", choices=list(LAYOUTS))
    command.add_argument("csv_path")
    command.add_argument("dump_dir")

    command = add_command("ingest-delivery", _ingest_dump)
    for kind in LAYOUTS:
        command.add_argument(kind)
    command.add_argument("dump_dir")

    command = add_command("import-releases", _import_releases)
    command.add_argument("files_dir")
    command.add_argument("output_dir")

    command = add_command("extract", _extract)
    command.add_argument("raw_dir")
    command.add_argument("--format", choices=FILE_FORMATS, default="csv")
    _add_input_arguments(command)

    command = add_command("convert", _convert)
    command.add_argument("raw_dir")
    command.add_argument("curated_dir")
    command.add_argument("--format", choices=FILE_FORMATS, default="parquet")

    command = add_command("study", _run_study)
    command.add_argument("study_dir")
    command.add_argument(
        "--all-reports",
        action="store_true",
        help="write every report, not only the core ones",
    )
    _add_input_arguments(command)

    command = add_command("report", _run_report)
    command.add_argument(
        "name", choices=list(REPORTS), metavar="name", help="one of: %(choices)s"
    )
    _add_input_arguments(command, or_curated=True)

    command = add_command("shortlist", _shortlist)
    for field in fields(ShortlistRules):
        command.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=int,
            default=field.default,
            metavar="N",
        )
    _add_input_arguments(command, or_curated=True)

    _add_input_arguments(add_command("find-spam", _find_spam))

    command = add_command("find-batches", _find_batches)
    command.add_argument(
        "--backfill",
        metavar="DIR",
        help="folder with the Parquet tables of a later crawl",
    )
    _add_input_arguments(command)

    command = add_command("merge-feed", _merge_feed)
    command.add_argument("feed_path")
    command.add_argument("store_dir")
    _add_input_arguments(command, or_curated=True, required=False)

    command = add_command("stream", _stream)
    command.add_argument("name", choices=_STREAM_NAMES)
    command.add_argument("inbox")
    command.add_argument("state_dir")
    command.add_argument("--files-per-batch", type=int, default=1000, metavar="N")
    command.add_argument(
        "--interval", help="keep running with a batch this often, such as '1 minute'"
    )
    _add_input_arguments(command, or_curated=True, required=False)
    return parser
