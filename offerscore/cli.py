"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from offerscore.catalog import Query, discover_queries
from offerscore.functions.scores import ScoreScale
from offerscore.model import PRODUCTION_VERSION
from offerscore.operators.columns import normalize_column_names
from offerscore.plans.backfill import backfill, store_metrics
from offerscore.plans.batch_score import ScoringConfig, batch_score
from offerscore.plans.daily_run import run_all_stages
from offerscore.plans.extract import extract
from offerscore.plans.layout import StorageLayout
from offerscore.plans.preprocess import preprocess
from offerscore.plans.release import MAX_MISSING_RATE, validate_and_publish
from offerscore.schema import TARGET
from offerscore.session import build_session
from offerscore.sources.dated_store import DEFAULT_FILES, KEEP_PARTITIONS
from offerscore.sources.model_store import load_model
from offerscore.sources.run_log import RunLog
from offerscore.sources.tables import write_table
from offerscore.sources.warehouse import Source, WarehouseQuery, read_source
from offerscore.upkeep.customer_feed import (
    customer_keyed_table,
    load_customers,
    merge_changes,
)
from offerscore.upkeep.erasure import get_deleted_customers, erase_customers
from offerscore.upkeep.late_labels import merge_late_labels

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, configure logging and run the selected job."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("offerscore").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    options.start(build_session(f"offerscore {options.job}"), options)


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    extract(
        spark, _build_source(options), options.root, options.run_date, options.files
    )


def _preprocess(spark: SparkSession, options: argparse.Namespace) -> None:
    preprocess(spark, options.root, options.run_date, options.files)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    paths = options.input, options.output, options.metrics
    batch_score(
        spark, _build_scoring(spark, options), options.run_date, *paths, options.files
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    scoring_config = _build_scoring(spark, options)
    resume = not options.from_start
    run_all_stages(
        spark,
        _build_source(options),
        options.root,
        options.run_date,
        scoring_config,
        options.files,
        resume,
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    backfill(
        spark, options.root, _build_scoring(spark, options), options.first, options.last
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    layout = StorageLayout(spark, options.root)
    run_date = options.run_date
    result = validate_and_publish(
        layout,
        layout.raw.read(run_date),
        run_date,
        _build_scoring(spark, options),
        options.max_missing_share,
    )
    if result.failed_inputs:
        log.warning(
            "Withheld the run of %s; too often missing: %s",
            run_date,
            ", ".join(result.failed_inputs),
        )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    customers = customer_keyed_table(spark, options.table)
    if not customers.exists():
        load_customers(customers, _read(spark, options.records))
    merge_changes(customers, _read(spark, options.feed))


def _label(spark: SparkSession, options: argparse.Namespace) -> None:
    layout = StorageLayout(spark, options.root)
    version = options.model_version
    score_store = layout.scores(version)
    updated_dates = merge_late_labels(
        score_store, _read(spark, options.responses), options.as_of
    )
    log.info(
        "Updated the labels of %d run dates in %s", len(updated_dates), score_store.root
    )
    # Evaluate all dates, since a previous attempt may have failed after writing labels but before writing metrics.
    store_metrics(layout, version, score_store.read_all())


def _erase(spark: SparkSession, options: argparse.Namespace) -> None:
    stores = StorageLayout(spark, options.root).stores()
    if not stores:
        raise FileNotFoundError(f"There is no stored run below {options.root}")
    deleted_customers = get_deleted_customers(_read(spark, options.feed))
    for store in stores:
        for stats in erase_customers(store, deleted_customers).collect():
            log.info(
                "Erased %d of %d rows in %s",
                stats.rows_erased,
                stats.rows_before,
                store.path(stats.run_date),
            )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    result = options.name(spark, options.data)
    if options.output:
        write_table(result, options.output)
    else:
        result.show(truncate=False)


def _read(spark: SparkSession, table: str) -> DataFrame:
    return normalize_column_names(read_source(spark, table))


def _build_source(options: argparse.Namespace) -> Source:
    if options.source:
        return options.source
    jdbc_options = (
        json.loads(options.jdbc_options.read_text()) if options.jdbc_options else {}
    )
    partition_args = (
        options.partition_column,
        options.connections,
        options.predicate or (),
        options.serial,
    )
    return WarehouseQuery(
        options.query, options.jdbc_url, jdbc_options, *partition_args
    )


def _build_scoring(spark: SparkSession, options: argparse.Namespace) -> ScoringConfig:
    run_log = (
        RunLog(spark, options.run_log, options.experiment) if options.run_log else None
    )
    scale = ScoreScale(options.lowest_score, options.highest_score, options.threshold)
    return ScoringConfig(
        load_model(spark, options.models, options.model_version),
        options.target_column,
        scale,
        run_log,
    )


def _resolve_query(name: str) -> Query:
    query = discover_queries().get(name)
    if query is None:
        raise argparse.ArgumentTypeError(f"there is no query {name}; --help lists them")
    return query


def _format_query_list() -> str:
    summaries = {
        name: inspect.getdoc(query).splitlines()[0]
        for name, query in discover_queries().items()
    }
    return "queries:\n" + "\n".join(
        f"  {name:38} {summary}" for name, summary in summaries.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "offerscore", description="Score how likely customers are to take up an offer."
    )
    parser.add_argument(
        "--quiet",
        action="store_true",
        help="do not log counts, schemas and sample rows",
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(
        name: str, handler: Callable, description: str, *option_adders: Callable
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=description, description=description)
        command.set_defaults(start=handler)
        for add_options in option_adders:
            add_options(command)
        return command

    add_job(
        "extract",
        _extract,
        "copy the customer table into a raw snapshot",
        _add_run_date_option,
        _add_root_option,
        _add_file_options,
        _add_source_options,
    )
    add_job(
        "preprocess",
        _preprocess,
        "turn a raw snapshot into the feature table",
        _add_run_date_option,
        _add_root_option,
        _add_file_options,
    )

    score_cmd = add_job(
        "score",
        _score,
        "score and evaluate a folder of features",
        _add_run_date_option,
        _add_model_options,
    )
    score_cmd.add_argument(
        "--input", required=True, help="folder with Parquet files at any depth"
    )
    score_cmd.add_argument(
        "--output", required=True, help="folder for scored_data.parquet"
    )
    score_cmd.add_argument(
        "--metrics", required=True, help="path of the metrics JSON file"
    )
    score_cmd.add_argument(
        "--files", type=int, help="files of the scored table (default: one per task)"
    )

    run_cmd = add_job(
        "run",
        _run,
        "extract, preprocess and score",
        _add_run_date_option,
        _add_root_option,
        _add_file_options,
        _add_source_options,
        _add_model_options,
    )
    run_cmd.add_argument(
        "--from-start",
        action="store_true",
        help="redo the finished stages of a stopped run",
    )

    backfill_cmd = add_job(
        "backfill",
        _backfill,
        "rebuild features, scores and metrics of past snapshots",
        _add_root_option,
        _add_model_options,
    )
    backfill_cmd.add_argument(
        "--first", type=date.fromisoformat, help="earliest run date (default: all)"
    )
    backfill_cmd.add_argument(
        "--last", type=date.fromisoformat, help="latest run date (default: all)"
    )

    publish_cmd = add_job(
        "publish",
        _publish,
        "release a snapshot's scores if they pass checks",
        _add_run_date_option,
        _add_root_option,
        _add_model_options,
    )
    publish_cmd.add_argument(
        "--max-missing-share",
        type=float,
        default=MAX_MISSING_RATE,
        help="default: %(default)s",
    )

    merge_cmd = add_job(
        "merge",
        _merge,
        "merge a change feed into the table of current customers",
        _add_feed_option,
    )
    merge_cmd.add_argument(
        "--table", required=True, help="folder of the table to maintain"
    )
    merge_cmd.add_argument(
        "--records",
        required=True,
        help="Parquet path or catalog table that a new table starts from",
    )

    label_cmd = add_job(
        "label",
        _label,
        "fill in labels from later responses, and evaluate the runs again",
        _add_root_option,
    )
    label_cmd.add_argument(
        "--responses",
        required=True,
        help="Parquet path or catalog table of all response events",
    )
    label_cmd.add_argument(
        "--as-of",
        required=True,
        type=date.fromisoformat,
        help="first day that the events do not cover",
    )
    label_cmd.add_argument(
        "--model-version", default=PRODUCTION_VERSION, help="default: %(default)s"
    )

    add_job(
        "erase",
        _erase,
        "remove deleted customers from all snapshots, features and scores",
        _add_root_option,
        _add_feed_option,
    )

    report_cmd = add_job("report", _report, "run a ready-made query on a data folder")
    report_cmd.formatter_class, report_cmd.epilog = (
        argparse.RawDescriptionHelpFormatter,
        _format_query_list(),
    )
    report_cmd.add_argument(
        "name",
        type=_resolve_query,
        help="package.query, such as evaluation.decile_lift",
    )
    report_cmd.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    report_cmd.add_argument(
        "--output",
        help="Parquet folder to replace with the result (default: show its first rows)",
    )
    return parser


def _add_run_date_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--run-date",
        required=True,
        type=date.fromisoformat,
        help="names the run and its folders",
    )


def _add_root_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--root",
        required=True,
        help="folder that holds the snapshots, features and output",
    )


def _add_feed_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--feed",
        required=True,
        help="Parquet path or catalog table of the customer changes",
    )


def _add_file_options(command: argparse.ArgumentParser) -> None:
    group = command.add_mutually_exclusive_group()
    group.add_argument(
        "--files",
        type=int,
        default=DEFAULT_FILES,
        help="files per table (default: %(default)s)",
    )
    flag_kwargs = {"dest": "files", "action": "store_const", "const": KEEP_PARTITIONS}
    group.add_argument(
        "--keep-partitions",
        **flag_kwargs,
        help="write one file per task, which suits large tables",
    )


def _add_source_options(command: argparse.ArgumentParser) -> None:
    group = command.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--source", help="Parquet path or catalog table of the customers"
    )
    group.add_argument(
        "--query",
        help="SQL that selects the customers, run at --jdbc-url or on the catalog",
    )
    command.add_argument("--jdbc-url", help="address of the warehouse")
    command.add_argument(
        "--jdbc-options",
        type=Path,
        help="local JSON file of JDBC options, such as the login",
    )
    command.add_argument(
        "--partition-column", help="evenly spread column by which to read in parallel"
    )
    command.add_argument(
        "--connections",
        type=int,
        default=WarehouseQuery.connections,
        help="parallel reads",
    )
    command.add_argument(
        "--predicate",
        action="append",
        help="or: the condition of one parallel read; repeat it",
    )
    command.add_argument(
        "--serial", action="store_true", help="or: read everything over one connection"
    )


def _add_model_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--models", required=True, help="folder with the three model tables"
    )
    command.add_argument(
        "--model-version", default=PRODUCTION_VERSION, help="default: %(default)s"
    )
    command.add_argument(
        "--target-column",
        default=TARGET,
        help="label to evaluate on (default: %(default)s)",
    )
    command.add_argument(
        "--lowest-score", type=int, default=ScoreScale.low, help="default: %(default)s"
    )
    command.add_argument(
        "--highest-score",
        type=int,
        default=ScoreScale.high,
        help="default: %(default)s",
    )
    command.add_argument(
        "--threshold",
        type=float,
        default=ScoreScale.threshold,
        help="lowest probability of a 1",
    )
    command.add_argument(
        "--run-log", help="folder of the run log (default: runs are not tracked)"
    )
    command.add_argument(
        "--experiment", default=RunLog.experiment_name, help="default: %(default)s"
    )
