"""Command-line interface for running plans and for loading and analysing a corpus store."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from apklake.ingest import loading
from apklake.ingest.packages import convert_packages
from apklake.ingest.trees import DecodedTrees
from apklake.plans.catalog import discover_plans
from apklake.service.tasks import ACCEPTED_ARGUMENTS, Task
from apklake.session import build_session
from apklake.sources.corpus_store import DEFAULT_PARTITION_COLUMNS, CorpusStore
from apklake.sources.envelopes import write_envelope
from apklake.sources.filesystem import Folder
from apklake.sources.folders import list_decoded_trees, read_landed_files
from apklake.sources.lookups import read_permission_levels, read_tracker_lists
from apklake.sources.tables import write_json_value

_INGEST_MODES = {
    "append": loading.append_trees,
    "overwrite": loading.overwrite_apps,
    "resume": loading.resume_ingest,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:30} {plan.__doc__}" for name, plan in discover_plans().items()
            )
        )
    else:
        options.run(build_session(options.master), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="apklake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the plans.")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--out", help="a new folder for the result, which is otherwise printed"
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_write_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--shard-digits",
            type=int,
            default=1,
            help="write 16 to this power of shards",
        )
        subparser.add_argument(
            "--partition-by",
            nargs="*",
            default=DEFAULT_PARTITION_COLUMNS,
            help="for a new store",
        )
        return subparser

    run_parser = add_command("run", _run_plan)
    run_parser.add_argument("plan", choices=discover_plans(), metavar="plan")
    run_parser.add_argument("data_dir")

    ingest_parser = add_write_command("ingest", _ingest)
    ingest_parser.add_argument("store")
    ingest_parser.add_argument(
        "trees", nargs="+", help="decoded trees, each named by the hash of its package"
    )
    ingest_parser.add_argument("--mode", choices=_INGEST_MODES, default="append")

    convert_parser = add_write_command("convert", _convert)
    convert_parser.add_argument("store")
    convert_parser.add_argument("buffer", help="the folder of downloaded packages")
    convert_parser.add_argument(
        "archive", help="the folder to which stored packages are copied"
    )
    convert_parser.add_argument("trees", nargs="+")

    analyse_parser = add_command("analyse", _analyse)
    analyse_parser.add_argument("store")
    analyse_parser.add_argument("task", choices=ACCEPTED_ARGUMENTS)
    analyse_parser.add_argument(
        "arguments", nargs="?", type=json.loads, default={}, help="a JSON object"
    )
    analyse_parser.add_argument("--trackers", help="the JSON file of tracker lists")
    analyse_parser.add_argument("--levels", help="the JSON file of protection levels")

    migrate_parser = add_write_command("migrate", _migrate)
    migrate_parser.add_argument("store")
    migrate_parser.add_argument("app_folders")

    compact_parser = add_write_command("compact", _compact)
    compact_parser.add_argument("store")
    compact_parser.add_argument("new_store")
    return parser


def _run_plan(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a plan on a directory of tables."""
    plan = discover_plans()[options.plan]
    plan_kwargs = (
        {"out_dir": options.out}
        if "out_dir" in inspect.signature(plan).parameters
        else {}
    )
    _write_or_show(plan(spark, options.data_dir, **plan_kwargs), options.out)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest decoded trees into a corpus store."""
    _write_or_show(
        _INGEST_MODES[options.mode](
            _load_decoded_trees(spark, options),
            _open_target_store(spark, options.store, options),
        ),
        options.out,
    )


def _convert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest and archive downloaded packages, and report the status of each."""
    packages = read_landed_files(spark, Folder(spark, options.buffer).uri)
    store = _open_target_store(spark, options.store, options)
    _write_or_show(
        convert_packages(
            packages, _load_decoded_trees(spark, options), store, options.archive
        ),
        options.out,
    )


def _analyse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run an analysis on a corpus store and output its JSON envelope."""
    task = Task(options.task, options.arguments)
    inputs = (
        CorpusStore(spark, options.store).read(task.apps),
        options.trackers and read_tracker_lists(spark, options.trackers),
        options.levels and read_permission_levels(spark, options.levels),
    )
    if not options.out:
        print(json.dumps(task.envelope(*inputs)))
    elif task.has_input:
        write_envelope(task.results(*inputs), options.out, task.limit)
    else:
        write_json_value(spark, task.envelope(*inputs), options.out)


def _migrate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Migrate a corpus from a directory-per-app layout into a store."""
    _write_or_show(
        loading.migrate_app_folders(
            options.app_folders, _open_target_store(spark, options.store, options)
        ),
        options.out,
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact a store's live rows into a new single-batch store and report the disk space reclaimed."""
    source_store = CorpusStore(spark, options.store)
    target_store = _open_target_store(spark, options.new_store, options)
    _write_or_show(
        loading.compact(
            source_store,
            target_store,
            f"{options.out or target_store.path}/_disk_usage",
        ),
        options.out,
    )


def _open_target_store(
    spark: SparkSession, path: str, options: argparse.Namespace
) -> CorpusStore:
    return CorpusStore(spark, path, options.shard_digits, options.partition_by)


def _load_decoded_trees(
    spark: SparkSession, options: argparse.Namespace
) -> DecodedTrees:
    return DecodedTrees(
        list_decoded_trees(spark, [Folder(spark, root).uri for root in options.trees])
    )


def _write_or_show(result: DataFrame, out_dir: str | None) -> None:
    if out_dir:
        result.write.parquet(f"{out_dir}/result")
    else:
        result.show(truncate=60)
