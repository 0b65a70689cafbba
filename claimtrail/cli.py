"""Command-line interface: `python -m claimtrail <command>` or `spark-submit claimtrail/__main__.py <command>`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from claimtrail.catalogue import get_all_queries
from claimtrail.operators.journey import summary
from claimtrail.operators.steps import INTERMEDIATE_STEPS, JOURNEY_STEP
from claimtrail.plans.build import CHECK_TABLES, JourneyBuild, clean_up
from claimtrail.plans.loading import (
    StoredFact,
    read_claim_deliveries,
    consolidate,
    with_mixed_layouts,
)
from claimtrail.plans.refresh import IncrementalJourney
from claimtrail.plans.signoff import StoredBuild
from claimtrail.quality.anomalies import HIGH, LOW
from claimtrail.quality.drift import DriftDetector
from claimtrail.quality.profiles import reconcile_row_counts
from claimtrail.reports.overlap import exclusive_reach, product_overlap
from claimtrail.session import checkpointed
from claimtrail.sources import schemas
from claimtrail.sources.inputs import TABLE_NAMES, Inputs, read_source
from claimtrail.sources.warehouse import TableExistsError, Warehouse
from claimtrail.streaming.corrections import FirstFillCorrections
from claimtrail.streaming.feeds import read_parquet_stream
from claimtrail.streaming.landing import ClaimsLanding
from claimtrail.streaming.monitors import (
    LiveJourneys,
    OpenRejections,
    WeeklyClaimStatus,
)
from claimtrail.study import DEFAULT_STUDY, MILESTONES, Study

_STREAMING_JOBS = {
    "journeys": LiveJourneys,
    "weekly": WeeklyClaimStatus,
    "rejections": OpenRejections,
    "corrections": FirstFillCorrections,
}


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("claimtrail")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def _study_from_args(args: argparse.Namespace) -> Study:
    return Study(
        **{
            setting: getattr(args, setting)
            for setting in inspect.signature(Study).parameters
        }
    )


def _inputs(args: argparse.Namespace) -> Inputs:
    sources = {
        table: getattr(args, table) for table in TABLE_NAMES if getattr(args, table)
    }
    inputs = Inputs(_get_spark_session(), args.data, **sources)
    return (
        inputs
        if args.mixed_layouts is None
        else with_mixed_layouts(inputs, _parse_key_value_args(args.mixed_layouts))
    )


def _warn_on_findings(findings_df: DataFrame, heading: str) -> bool:
    """Print any findings under `heading` and return whether there were any."""
    if findings_df.isEmpty():
        return False
    print(heading)
    findings_df.show(truncate=False)
    return True


def _show_or_write(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _parse_key_value_args(pairs: Sequence[str]) -> dict[str, str]:
    """Parse `name=value` arguments into a dict."""
    parsed = dict(pair.split("=", 1) for pair in pairs if "=" in pair)
    if len(parsed) < len(pairs):
        raise ValueError(f"expected name=value, with each name once: {' '.join(pairs)}")
    return parsed


def _run_build(args: argparse.Namespace) -> None:
    """Write the milestone, class and journey tables, record them in the tracker, and show the quality checks."""
    study = _study_from_args(args)
    inputs = _inputs(args)
    warehouse = Warehouse(inputs.spark, args.target, args.database)
    build = JourneyBuild(inputs, study, warehouse, intermediates=not args.journey_only)
    if args.clean_up and not all(
        warehouse.can_drop(step.table) for step in INTERMEDIATE_STEPS
    ):
        raise ValueError(
            f"--clean-up could not drop the tables in {warehouse.location}: the catalog does not own them"
        )
    if args.resume:
        build.resume()
    else:
        build.run(args.overwrite)
    build.publish_checks()
    for table in CHECK_TABLES:
        warehouse.read(table).show(200, truncate=False)
    _warn_on_findings(
        reconcile_row_counts(build.tracker.profiles()).filter("surplus_rows <> 0"),
        "Steps whose rows do not add up:",
    )
    _warn_on_findings(
        StoredBuild(warehouse).anomalies().filter(col("verdict").isin(HIGH, LOW)),
        "Unusual row counts:",
    )
    if args.clean_up:
        _fail_on_leftover_folders(clean_up(warehouse))


def _run_sign_off(args: argparse.Namespace) -> None:
    """Preview and validate a stored build without its inputs, and exit with an error if any check fails."""
    build = StoredBuild(Warehouse(_get_spark_session(), args.target, args.database))
    if build.warehouse.has_data(JOURNEY_STEP.table):
        summary(build.preview(), build.study).show(truncate=40)
        if args.preview:
            build.preview().write.parquet(args.preview)
    if args.verify and _warn_on_findings(
        checkpointed(build.verify(), "verified").filter("NOT is_intact"),
        "Changed tables:",
    ):
        raise SystemExit("claimtrail: the stored build is not as it was written")
    report_df = build.sign_off(args.clean_up)
    report_df.orderBy(*report_df.columns).show(1000, truncate=False)
    if not report_df.filter("NOT passed").isEmpty():
        raise SystemExit("claimtrail: the stored build failed a check")
    if args.clean_up:
        _fail_on_leftover_folders(clean_up(build.warehouse))


def _run_cleanup(args: argparse.Namespace) -> None:
    """Drop the intermediate tables of a build."""
    _fail_on_leftover_folders(
        clean_up(
            Warehouse(_get_spark_session(), args.target, args.database),
            args.journey,
            args.tracker,
        )
    )


def _fail_on_leftover_folders(folders: Sequence[str]) -> None:
    if folders:
        raise SystemExit(
            "\n".join(
                [
                    "These folders are not catalog tables of a build, so they were left:",
                    *folders,
                ]
            )
        )


def _run_deliver(args: argparse.Namespace) -> None:
    """Merge claim updates into the fact table and refresh the journey, creating either table first if missing."""
    inputs = _inputs(args)
    spark = inputs.spark
    fact = StoredFact(spark, args.target)
    journey = IncrementalJourney(spark, args.target, _study_from_args(args))
    updates_df = inputs.claim_updates
    if fact.table.version() is None:
        fact.store(inputs.loaded_claims)
    stored_inputs = Inputs(spark, inputs, rx_claims=fact.read())
    if journey.table.version() is None:
        journey.build(stored_inputs)
    journey.refresh(stored_inputs, updates_df)
    fact.merge(updates_df)


def _run_consolidate(args: argparse.Namespace) -> None:
    """Consolidate deliveries with different schemas into one fact table, or fail if data would be lost."""
    deliveries = read_claim_deliveries(
        _get_spark_session(),
        _parse_key_value_args(args.deliveries),
        _parse_key_value_args(args.rename),
    )
    for change in deliveries.changes():
        origin = f" from {change.delivered_as}" if change.delivered_as else ""
        print(f"{change.delivery}: {change.column} is {change.change}{origin}")
    if not args.dry_run:
        consolidate(
            deliveries,
            Warehouse(deliveries.spark, args.target, args.database),
            args.overwrite,
        )


def _run_drift(args: argparse.Namespace) -> None:
    """Compare the new milestones in a later journey table against an earlier one, and fail if drift is detected."""
    detector = DriftDetector(
        read_source(_get_spark_session(), args.earlier),
        read_source(_get_spark_session(), args.later),
        args.group_col,
    )
    tests_df = detector.tests(args.significance)
    tests_df.orderBy("milestone", "attribute_nm").show(100, truncate=False)
    failed_df = tests_df.filter(col("drifted") & (col("distance") >= args.min_distance))
    contributions_df = (
        detector.values()
        .join(failed_df, ["milestone", "attribute_nm"], "left_semi")
        .orderBy(desc("contribution"))
    )
    if _warn_on_findings(contributions_df, "The values that moved most:"):
        raise SystemExit("claimtrail: the later journey has drifted")


def _run_overlap(args: argparse.Namespace) -> None:
    """Estimate product overlap within each basket from stored patient summaries, without scanning the claims."""
    inputs = Inputs(_get_spark_session(), market_baskets=args.baskets)
    build_report = exclusive_reach if args.exclusive else product_overlap
    _show_or_write(
        build_report(read_source(inputs.spark, args.summaries), inputs.market_baskets),
        args.output,
    )


def _run_stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a directory."""
    inputs = _inputs(args)
    schema = schemas.LOADED_CLAIMS
    if args.job == "landing":
        job = ClaimsLanding(inputs.spark, args.target)
    else:
        job = _STREAMING_JOBS[args.job](
            inputs.spark, args.target, inputs.products, _study_from_args(args)
        )
    if isinstance(job, FirstFillCorrections):
        job.seed(inputs.claims)
        schema = schemas.CLAIM_UPDATES
    job.start(
        read_parquet_stream(inputs.spark, args.inbox, schema, args.files_per_batch),
        args.every,
    ).awaitTermination()


def _run_query(args: argparse.Namespace) -> None:
    """Run a built-in query, and show its first rows or write the result."""
    query = get_all_queries()[args.name]
    study = _study_from_args(args)
    options = {
        "study": study if study != DEFAULT_STUDY else None,
        "target": args.target,
    }
    options = {name: value for name, value in options.items() if value}
    unsupported = options.keys() - inspect.signature(query).parameters.keys()
    if unsupported:
        raise ValueError(f"{args.name} takes no {' or '.join(sorted(unsupported))}")
    _show_or_write(query(_get_spark_session(), _inputs(args), **options), args.output)


def _list_queries(args: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in get_all_queries().items():
        print(f"{name:45} {inspect.getdoc(query).splitlines()[0]}")


def _build_study_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument_group("study").add_argument
    tags = [milestone.tag for milestone in MILESTONES]
    add(
        "--basket",
        nargs="+",
        default=DEFAULT_STUDY.basket,
        metavar="PRODUCT",
        help="the products under study",
    )
    add(
        "--group-col",
        default=DEFAULT_STUDY.group_col,
        help="the products column that names a product",
    )
    add(
        "--class-basket",
        nargs="+",
        metavar="PRODUCT",
        help="judge new-to-class among these, not the basket",
    )
    for tag in tags:
        add(
            f"--{tag}-class",
            nargs="*",
            metavar="PRODUCT",
            help=f"a class for the {tag} milestone alone",
        )
    add(
        "--final-only",
        nargs="+",
        default=(),
        choices=tags,
        help="milestones that only final claims may become",
    )
    add(
        "--exclude-reject-codes",
        nargs="+",
        default=(),
        metavar="CODE",
        help="codes that cannot be the attempt",
    )
    add(
        "--drop-null-reject",
        dest="keep_null_reject",
        action="store_false",
        help="exclude claims without a code too",
    )
    add(
        "--keep-repeats",
        action="store_true",
        help="let repeated input rows multiply output rows",
    )
    add(
        "--loose-matching",
        action="store_true",
        help="ignore case and trailing spaces in codes and product names",
    )
    return parser


def _build_input_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument_group(
        "inputs", "Any table may instead be given as a path or catalog table."
    ).add_argument
    add("--data", metavar="FOLDER", help="holds each input table as <name>.parquet")
    for table in TABLE_NAMES:
        add(
            "--" + table.removeprefix("rx_").replace("_", "-"),
            dest=table,
            metavar="SOURCE",
        )
    add(
        "--mixed-layouts",
        nargs="*",
        metavar="OLD=NEW",
        help="the claims' files differ in layout; list any renames",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    data_parser = argparse.ArgumentParser(
        add_help=False, parents=[_build_input_parser(), _build_study_parser()]
    )
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument("--target", help="folder of the project's tables")
    warehouse_parser.add_argument(
        "--database", help="catalog database of the project's tables"
    )

    parser = argparse.ArgumentParser(
        "claimtrail", description="New-to-brand patient journeys from pharmacy claims."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name, action, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    build_cmd = add_command("build", _run_build, data_parser, warehouse_parser)
    mode_group = build_cmd.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--overwrite",
        action="store_true",
        help="replace the tables of an earlier build",
    )
    mode_group.add_argument(
        "--resume", action="store_true", help="complete a build that stopped"
    )
    build_cmd.add_argument(
        "--journey-only",
        action="store_true",
        help="do not store the intermediate tables",
    )
    build_cmd.add_argument(
        "--clean-up",
        action="store_true",
        help="drop the intermediate tables afterwards",
    )

    sign_off_cmd = add_command("sign-off", _run_sign_off, warehouse_parser)
    sign_off_cmd.add_argument(
        "--preview",
        help="write the first 1,000 journeys, with all columns, to this new folder",
    )
    sign_off_cmd.add_argument(
        "--verify",
        action="store_true",
        help="first read every table and compare its checksum",
    )
    sign_off_cmd.add_argument(
        "--clean-up",
        action="store_true",
        help="drop the intermediate tables afterwards",
    )

    cleanup_cmd = add_command("clean-up", _run_cleanup, warehouse_parser)
    cleanup_cmd.add_argument(
        "--journey", action="store_true", help="drop the journey too"
    )
    cleanup_cmd.add_argument(
        "--tracker", action="store_true", help="drop the tracker too"
    )

    deliver_cmd = add_command("deliver", _run_deliver, data_parser)
    deliver_cmd.add_argument(
        "--target", required=True, help="folder of the maintained fact and journey"
    )

    consolidate_cmd = add_command("consolidate", _run_consolidate, warehouse_parser)
    consolidate_cmd.add_argument(
        "deliveries",
        nargs="+",
        metavar="NAME=SOURCE",
        help="a delivery's path or catalog table",
    )
    consolidate_cmd.add_argument(
        "--rename",
        nargs="+",
        default=(),
        metavar="OLD=NEW",
        help="columns that were renamed",
    )
    consolidate_cmd.add_argument(
        "--dry-run", action="store_true", help="only list how the layouts differ"
    )
    consolidate_cmd.add_argument(
        "--overwrite", action="store_true", help="replace the fact of an earlier run"
    )

    drift_cmd = add_command("drift", _run_drift)
    drift_cmd.add_argument(
        "--earlier",
        required=True,
        metavar="SOURCE",
        help="the journey table before a refresh",
    )
    drift_cmd.add_argument(
        "--later", required=True, metavar="SOURCE", help="the journey table after it"
    )
    drift_cmd.add_argument(
        "--group-col",
        default=DEFAULT_STUDY.group_col,
        help="the column that names a product",
    )
    drift_cmd.add_argument(
        "--significance",
        type=float,
        default=0.001,
        help="the p-value below which a test has drifted",
    )
    drift_cmd.add_argument(
        "--min-distance",
        type=float,
        default=0.0,
        help="let a drift pass that moves a smaller share",
    )

    overlap_cmd = add_command("overlap", _run_overlap)
    overlap_cmd.add_argument(
        "--summaries",
        required=True,
        metavar="SOURCE",
        help="the stored table patient_summaries",
    )
    overlap_cmd.add_argument(
        "--baskets", required=True, metavar="SOURCE", help="a table like market_baskets"
    )
    overlap_cmd.add_argument(
        "--exclusive",
        action="store_true",
        help="report each product against the rest of its basket",
    )
    overlap_cmd.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )

    stream_cmd = add_command("stream", _run_stream, data_parser)
    stream_cmd.add_argument("job", choices=["landing", *_STREAMING_JOBS])
    stream_cmd.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    stream_cmd.add_argument(
        "--target", required=True, help="folder of the job's tables and checkpoint"
    )
    stream_cmd.add_argument(
        "--every",
        help='keep running, with a batch every interval, such as "10 minutes"',
    )
    stream_cmd.add_argument(
        "--files-per-batch", type=int, help="take at most this many files in a batch"
    )

    query_cmd = add_command("query", _run_query, data_parser)
    query_cmd.add_argument(
        "name",
        choices=get_all_queries(),
        metavar="name",
        help="one of those that `list` shows",
    )
    query_cmd.add_argument(
        "--target", help="folder for the tables or the model that the query stores"
    )
    query_cmd.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )

    add_command("list", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. An invalid request exits with an error message and a non-zero status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("claimtrail").setLevel(logging.INFO)
    try:
        args.action(args)
    except (TableExistsError, ValueError) as error:
        raise SystemExit(f"claimtrail: {error}") from error
