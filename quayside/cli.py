"""Run the berth schedule and container volume jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.bronze import load_bronze
from quayside.plans.catalog import register_tables
from quayside.plans.export import export_gold
from quayside.plans.gold import summarize_gold
from quayside.plans.hourly_run import Warehouse, hourly_run
from quayside.plans.incremental import apply_batch, refresh_gold
from quayside.plans.retraining import ModelRegistry
from quayside.plans.screens import publish_screens
from quayside.plans.silver import import_silver, load_silver
from quayside.plans.staging import stage_files
from quayside.plans.volume import VolumeTables, rebuild_volume, retrain_volume
from quayside.queries.catalogue import QUERIES
from quayside.reports.dashboard import change_summary
from quayside.reports.trace import find_changed_cells
from quayside.session import build_session
from quayside.sources.database import SETTINGS_PREFIX, Database
from quayside.sources.inputs import SCHEMAS, conform_to_schema, read_input, read_inputs
from quayside.sources.staged_folder import read_staged_folder
from quayside.streaming import ingest, monitors

# Maps each streaming job name to its class and required static input tables.
STREAMS = {
    "landing": (ingest.LandingFolderIngest, ("terminals",)),
    "live": (ingest.FolderToAlerts, ("terminals", "column_maps")),
    "validation": (
        ingest.StagedValidation,
        ("staged_files", "terminals", "column_maps"),
    ),
    "alerts": (monitors.ChangeAlerts, ()),
    "schedule": (monitors.LiveSchedule, ()),
    "workload": (monitors.LiveWorkload, ()),
    "quality": (monitors.SnapshotQuality, ()),
}

# A command's options come from its function signature; parameters without a default are required.
OPTIONS = {
    "landing": {"help": "folder of landed schedule files"},
    "inputs": {"help": "folder of input tables, such as terminals.parquet"},
    "warehouse": {"help": "folder under which all layers are stored"},
    "rows": {"help": "Parquet table of typed schedule rows"},
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "time of the load, by default now",
    },
    "day": {
        "type": date.fromisoformat,
        "help": "work day to publish, by default today",
    },
    "now": {"type": datetime.fromisoformat, "help": "time to report on"},
    "time_forms": {
        "nargs": "+",
        "default": (),
        "help": "further ones, such as yyyy-MM-ddTHH:mm",
    },
    "full": {
        "action": "store_true",
        "help": "offer all files again and rebuild gold whole",
    },
    "staged": {
        "help": "folder of Parquet files and their manifest.json, staged by another tool"
    },
    "statement": {"help": "text of the query"},
    "job": {"choices": STREAMS},
    "inbox": {"help": "folder in which new files arrive"},
    "interval": {"help": "such as '1 minute'; without it, take what is there and stop"},
    "name": {"choices": QUERIES, "metavar": "NAME", "help": ", ".join(QUERIES)},
    "output": {
        "help": "new folder for the whole result; without it, the first rows are shown"
    },
}


def run(
    spark: SparkSession,
    landing: str,
    inputs: str,
    warehouse: str,
    run_time: datetime | None = None,
    day: date | None = None,
    full: bool = False,
    time_forms: Sequence[str] = (),
) -> DataFrame:
    """Run the hourly pipeline from landing to gold and summarise the detected changes."""
    config_dfs = read_inputs(spark, inputs, "terminals", "column_maps")
    layers = Warehouse(spark, warehouse)
    run_time = run_time or datetime.now()
    return change_summary(
        hourly_run(landing, *config_dfs, layers, run_time, day, full, time_forms)
    )


def stage(spark: SparkSession, landing: str, inputs: str, warehouse: str) -> DataFrame:
    """Stage landed files as text rows and show the rejected files."""
    staging = Warehouse(spark, warehouse).staging
    stage_files(landing, read_input(spark, inputs, "terminals"), staging)
    return staging.rejected.read()


def load(
    spark: SparkSession,
    inputs: str,
    warehouse: str,
    run_time: datetime | None = None,
    staged: str | None = None,
    time_forms: Sequence[str] = (),
) -> None:
    """Load the staged files through bronze into silver and its error log."""
    layers = Warehouse(spark, warehouse)
    run_time = run_time or datetime.now()
    config_dfs = read_inputs(spark, inputs, "terminals", "column_maps")
    staged_dfs = (
        read_staged_folder(spark, staged) if staged else layers.staging.files_and_rows()
    )
    load_bronze(*staged_dfs, layers.bronze, run_time)
    load_silver(layers.bronze, *config_dfs, layers.silver, run_time, time_forms)


def reprocess(
    spark: SparkSession,
    inputs: str,
    warehouse: str,
    run_time: datetime | None = None,
    time_forms: Sequence[str] = (),
) -> None:
    """Rebuild silver and its error log from bronze; gold is updated on the next run."""
    layers = Warehouse(spark, warehouse)
    run_time = run_time or datetime.now()
    config_dfs = read_inputs(spark, inputs, "terminals", "column_maps")
    load_silver(
        layers.bronze, *config_dfs, layers.silver, run_time, time_forms, again=True
    )


def gold(spark: SparkSession, warehouse: str, day: date | None = None) -> DataFrame:
    """Rebuild the gold tables from silver and show a summary."""
    layers = Warehouse(spark, warehouse)
    refresh_gold(layers.silver, layers.gold, day, full=True)
    return summarize_gold(layers.gold)


def seed(spark: SparkSession, rows: str, warehouse: str) -> None:
    """Seed a new warehouse's silver table from an external table of typed rows."""
    silver = Warehouse(spark, warehouse).silver
    if silver.rows.exists():
        raise SystemExit(
            f"{silver.rows.path} already exists; use 'correct' to merge rows into it."
        )
    import_silver(_read_silver_rows(spark, rows), silver)


def correct(
    spark: SparkSession, rows: str, warehouse: str, day: date | None = None
) -> None:
    """Apply late or corrected snapshots, replacing their rows in silver and gold."""
    layers = Warehouse(spark, warehouse)
    apply_batch(_read_silver_rows(spark, rows), layers.silver, layers.gold, day)


def publish(spark: SparkSession, warehouse: str) -> DataFrame:
    """Export the gold tables to the database configured by spark.quayside.jdbc.url."""
    if spark.conf.get(f"{SETTINGS_PREFIX}url", None) is None:
        raise SystemExit(
            f"Set {SETTINGS_PREFIX}url to the database that the dashboards read."
        )
    return export_gold(Warehouse(spark, warehouse).gold, Database.from_session(spark))


def dashboard(
    spark: SparkSession,
    inputs: str,
    warehouse: str,
    day: date | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Write all dashboard reports from the gold tables, as of the current time by default."""
    tables = Warehouse(spark, warehouse).gold
    terminals = read_input(spark, inputs, "terminals")
    return publish_screens(tables, terminals, f"{warehouse}/screens", day, now)


def trace(spark: SparkSession, warehouse: str) -> DataFrame:
    """Trace recorded changes back to their raw source cells."""
    layers = Warehouse(spark, warehouse)
    return find_changed_cells(layers.gold.history.read(), layers.bronze.rows.read())


def catalog(spark: SparkSession, warehouse: str) -> None:
    """Register the warehouse tables in the catalog under the bronze, silver and gold schemas."""
    register_tables(Warehouse(spark, warehouse))


def sql(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run Spark SQL on the stored tables, such as gold.gold_schedule_change_history."""
    catalog(spark, warehouse)
    Warehouse(spark, warehouse).create_views()
    return spark.sql(statement)


def volume(spark: SparkSession, inputs: str, warehouse: str) -> DataFrame:
    """Rebuild volume history, features and forecasts, and show the errors on held-out months."""
    tables = VolumeTables(spark, f"{warehouse}/volume")
    input_names = ("volume_reports", "port_calls", "freight_index", "terminals")
    rebuild_volume(*read_inputs(spark, inputs, *input_names), tables)
    return tables.errors.read()


def retrain(spark: SparkSession, warehouse: str) -> DataFrame:
    """Train a new model version on stored features and forecast with each terminal's best model."""
    tables = VolumeTables(spark, f"{warehouse}/volume")
    return retrain_volume(ModelRegistry(spark, f"{warehouse}/registry"), tables)


def stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    warehouse: str,
    inputs: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Start or resume a streaming job."""
    job_cls, input_names = STREAMS[job]
    if input_names and inputs is None:
        raise SystemExit(
            f"The {job} stream needs --inputs, for {', '.join(input_names)}."
        )
    runner = job_cls(
        spark, f"{warehouse}/streams/{job}", *read_inputs(spark, inputs, *input_names)
    )
    runner.start(inbox, interval).awaitTermination()
    return runner.result()


def query(
    spark: SparkSession,
    name: str,
    inputs: str,
    output: str | None = None,
    day: date | None = None,
    now: datetime | None = None,
) -> DataFrame | None:
    """Run a predefined query on a directory of input tables."""
    time_kwargs = {
        option: value for option, value in (("day", day), ("now", now)) if value
    }
    for option in (
        time_kwargs.keys() - inspect.signature(QUERIES[name]).parameters.keys()
    ):
        raise SystemExit(f"{name} takes no --{option}.")
    result_df = QUERIES[name](spark, inputs, **time_kwargs)
    if output is None:
        return result_df
    result_df.write.parquet(output)
    return None


COMMANDS = (
    *(run, stage, load, reprocess, gold, seed, correct),
    *(dashboard, trace, catalog, publish, sql),
    *(volume, retrain, stream, query),
)


def _read_silver_rows(spark: SparkSession, path: str) -> DataFrame:
    return conform_to_schema(spark.read.parquet(path), SCHEMAS["silver_schedule"])


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        required = parameter.default is parameter.empty
        parser.add_argument(flag, required=required, **OPTIONS[parameter.name])
    parser.set_defaults(command=command)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv`` and show the first rows of its result, if any."""
    parser = argparse.ArgumentParser(prog="quayside", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        doc = command.__doc__
        _add_options(
            subparsers.add_parser(command.__name__, help=doc, description=doc), command
        )

    arguments = vars(parser.parse_args(argv))
    report_df = arguments.pop("command")(build_session(), **arguments)
    if report_df is not None:
        report_df.show(truncate=False)
