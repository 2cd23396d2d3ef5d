"""Run the jobs of a deployment from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import pkgutil
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge import schemas
from cellgauge.deployment import KEYED_TABLES, SERVICES, Deployment
from cellgauge.detectors.forest import ForestSettings
from cellgauge.detectors.supplied import clipping_autoencoder
from cellgauge.functions.geo import WORLD, Bounds
from cellgauge.functions.time import epoch_ms
from cellgauge.jobs import kpi_table, stores, training
from cellgauge.jobs.dimensions import load_inventory, upsert_inventory, write_dimension
from cellgauge.jobs.history import import_history
from cellgauge.operators import dashboard
from cellgauge.operators.profile import profile_series
from cellgauge.operators.series import to_series
from cellgauge.plans import (
    dashboards,
    detection,
    dimensions,
    kpis,
    reports,
    series,
    streams,
)
from cellgauge.session import build_session
from cellgauge.sources.tables import FolderTable, create_scratch_table
from cellgauge.streaming.runner import Run, start_foreach_batch

_ROWS_SHOWN = 40


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A table that it returns is written to ``--output``, or else shown."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if not (args.root or args.settings or args.command is _query):
        parser.error("this command needs --root or --settings")
    spark = build_session(master=args.master)
    site = (
        Deployment.from_toml(spark, args.settings)
        if args.settings
        else Deployment(spark, args.root)
    )
    site.folders = {**site.folders, **dict(args.folder)}
    result = args.command(site, args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(_ROWS_SHOWN, truncate=False)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions of ``cellgauge.plans`` by name."""
    return {
        name: function
        for module in (
            dimensions,
            kpis,
            series,
            detection,
            dashboards,
            reports,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load_catalog(site: Deployment, args: argparse.Namespace) -> None:
    """Check a Parquet table of formulas and make it the KPI catalog."""
    write_dimension(
        _read_table(site, args.source, schemas.CATALOG_SCHEMA), site.catalog, "kpi_id"
    )


def _load_inventory(site: Deployment, args: argparse.Namespace) -> None:
    """Fill the inventory from a Parquet table of submissions, or merge them into it."""
    load = upsert_inventory if args.merge else load_inventory
    load(
        _read_table(site, args.source, schemas.SUBMISSION_SCHEMA),
        site.inventory,
        site.table("refused_submissions"),
    )


def _build_kpis(site: Deployment, args: argparse.Namespace) -> None:
    """Compute the KPI table from a Parquet table of readings, replacing an earlier run's."""
    readings = _read_table(site, args.source, schemas.COUNTER_SCHEMA)
    target = site.keyed_table("kpi_table")
    kpi_table.build_kpi_table(
        readings, site.catalog.read(), site.inventory.read(), target
    )


def _merge_counters(site: Deployment, args: argparse.Namespace) -> None:
    """Add a delivery of new or late readings to the running KPI table, once."""
    readings = _read_table(site, args.source, schemas.COUNTER_SCHEMA)
    kpi_table.merge_counters(
        readings, site.catalog.read(), site.running_kpis, args.label
    )


def _backfill(site: Deployment, args: argparse.Namespace) -> None:
    """Compute the past of newly enabled formulas into the running KPI table."""
    readings = _read_table(site, args.source, schemas.COUNTER_SCHEMA)
    formulas = F.col("kpi_id").isin(args.kpi_id)
    kpi_table.backfill_formulas(
        readings, site.catalog.read(), formulas, site.running_kpis, args.label
    )


def _import_history(site: Deployment, args: argparse.Namespace) -> DataFrame:
    """Make CSV files the stored history, each read by its own header, and list those that lack a column."""
    history = training.history_table(
        site.spark, site.folder("history"), schemas.IMPORTED_HISTORY_SCHEMA
    )
    return import_history(site.spark, args.source, history)


def _export_history(site: Deployment, args: argparse.Namespace) -> None:
    """Write the final value of every window in the KPI store as history CSV."""
    stores.export_history(_read_reports(site, "kpi", args), args.target)


def _profile(site: Deployment, args: argparse.Namespace) -> DataFrame:
    """Describe every series of the stored history: size, statistics and missing values."""
    return profile_series(to_series(site.history.read()))


def _compare_detectors(site: Deployment, args: argparse.Namespace) -> DataFrame:
    """Run four detectors on the validation part of the stored history, and count what they flag."""
    return training.compare_on_validation(
        site.history.read(), clipping_autoencoder(), site.table("compared_points")
    )


def _train(site: Deployment, args: argparse.Namespace) -> DataFrame:
    """Fit, save and validate an Isolation Forest for every series of the stored history."""
    settings = ForestSettings(contamination=args.contamination)
    return training.train_forests(
        site.history.read(), site.models, site.table("flagged_points"), settings
    )


def _train_from_counters(site: Deployment, args: argparse.Namespace) -> DataFrame:
    """Make the KPIs of a Parquet table of readings the stored history, export it as CSV, and train on it."""
    readings = _read_table(site, args.source, schemas.COUNTER_SCHEMA)
    settings = ForestSettings(contamination=args.contamination)
    export = site.folder("history_csv")
    return training.train_from_counters(
        readings, site.catalog.read(), export, site.history, site.models, settings
    )


def _refresh_models(site: Deployment, args: argparse.Namespace) -> DataFrame | None:
    """Merge the KPI messages since the last refresh into the history, and refit the series that they touch."""
    settings = ForestSettings(contamination=args.contamination)
    listing = create_scratch_table(site.spark)

    def refresh(messages: DataFrame, label: str) -> None:
        listing.replace(
            training.refresh_forests(messages, site.history, site.models, settings)
        )

    run = Run(site.folder("checkpoints"), drain=True).stage("refresh_models")
    start_foreach_batch(site.topic("kpis").subscribe(), refresh, run).awaitTermination()
    return listing.read() if listing.exists() else None


def _republish(site: Deployment, args: argparse.Namespace) -> None:
    """Publish stored reports as messages again."""
    fields = (
        schemas.ENRICHED_KPI_SCHEMA if args.kind == "kpi" else schemas.ANOMALY_SCHEMA
    )
    stores.republish(
        _read_reports(site, args.kind, args), fields, site.topic(args.topic), args.label
    )


def _restate(site: Deployment, args: argparse.Namespace) -> None:
    """Write the KPI reports again with the inventory's current attributes."""
    stores.restate_reports(
        _read_reports(site, "kpi", args),
        site.inventory.read(),
        site.table("restated_reports"),
    )


def _compact(site: Deployment, args: argparse.Namespace) -> None:
    """Write an upserted table anew, and list the folders that are no longer needed."""
    table = site.keyed_table(args.table)
    table.compact()
    print(*table.superseded(), sep="\n")


def _dashboard(site: Deployment, args: argparse.Namespace) -> DataFrame:
    """Compute all panels of a dashboard for a selection and a time range."""
    view = _build_view(args)
    stored = _read_reports(site, args.kind, args, view.start, view.end)
    if args.kind == "kpi":
        return dashboard.kpi_dashboard(stored, view, args.zoom, Bounds(*args.viewport))
    return dashboard.build_anomaly_dashboard(stored, view)


def _map(site: Deployment, args: argparse.Namespace) -> DataFrame:
    """Compute the cells and sites of the KPI map for a selection, a time range, a zoom and a viewport."""
    stored = _read_reports(site, "kpi", args, args.start, args.end)
    return dashboard.map_layers(
        stored, _build_view(args), args.zoom, Bounds(*args.viewport)
    )


def _service(site: Deployment, args: argparse.Namespace) -> None:
    """Start a streaming service and wait for it, ask it to stop, or print its status."""
    if args.model:
        site.supplied_model = pkgutil.resolve_name(args.model)
    service = site.service(args.name, args.interval, args.drain)
    if args.action == "start":
        service.start()
    elif args.action == "stop":
        print("asked to stop" if service.stop() else "not running")
    else:
        print(json.dumps(service.status()))


def _query(site: Deployment, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a folder of datasets."""
    return get_builtin_queries()[args.name](site.spark, args.source)


def _read_table(site: Deployment, path: str, schema: schemas.Schema) -> DataFrame:
    return FolderTable(site.spark, path, schema).read()


def _read_reports(
    site: Deployment, kind: str, args: argparse.Namespace, *time_range: int
) -> DataFrame:
    if args.reports:
        return _read_table(
            site,
            args.reports,
            (
                schemas.KPI_REPORT_SCHEMA
                if kind == "kpi"
                else schemas.ANOMALY_REPORT_SCHEMA
            ),
        )
    return site.reports(f"{kind}_store", *time_range)


def _build_view(args: argparse.Namespace) -> dashboard.View:
    choices = defaultdict(list)
    for control, value in args.choose:
        choices[control].append(value)
    return dashboard.View(choices, args.start, args.end)


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    assignments = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser = argparse.ArgumentParser(prog="cellgauge", description=__doc__)
    place = parser.add_mutually_exclusive_group()
    place.add_argument("--root", help="folder that holds all tables, topics and stores")
    place.add_argument("--settings", help="TOML file that describes the deployment")
    parser.add_argument(
        "--folder", **assignments, help="another place for one table, topic or store"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--output", help="new folder for the command's result, as Parquet"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *arguments: tuple[str, dict]) -> None:
        name = command.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for flag, options in arguments:
            sub.add_argument(flag, **options)

    source = ("source", {"help": "path of the input"})
    kind = ("kind", {"choices": ["kpi", "anomaly"]})
    label = (
        "--label",
        {"required": True, "help": "name of this run; a name is applied once"},
    )
    stored = (
        "--reports",
        {"help": "Parquet table to read instead of the collector's store"},
    )
    contamination = (
        "--contamination",
        {"type": float, "default": ForestSettings().contamination},
    )
    instant = {"type": epoch_ms, "required": True, "help": "ISO time, UTC by default"}
    view = (
        ("--start", instant),
        ("--end", instant),
        ("--choose", assignments),
        (
            "--zoom",
            {"type": int, "default": 8, "help": "zoom level of the map's tiles"},
        ),
        (
            "--viewport",
            {"type": float, "nargs": 4, "default": WORLD, "metavar": Bounds._fields},
        ),
    )

    add(_load_catalog, source)
    add(_load_inventory, source, ("--merge", {"action": "store_true"}))
    add(_build_kpis, source)
    add(_merge_counters, source, label)
    add(
        _backfill,
        source,
        label,
        ("--kpi-id", {"type": int, "nargs": "+", "required": True}),
    )
    add(_import_history, source)
    add(_export_history, ("target", {}), stored)
    add(_profile)
    add(_compare_detectors)
    add(_train, contamination)
    add(_train_from_counters, source, contamination)
    add(_refresh_models, contamination)
    add(_republish, kind, ("topic", {}), label, stored)
    add(_restate, stored)
    add(_compact, ("table", {"choices": list(KEYED_TABLES)}))
    add(_dashboard, kind, *view, stored)
    add(_map, *view, stored)
    add(
        _service,
        ("name", {"choices": list(SERVICES)}),
        ("action", {"choices": ["start", "stop", "status"]}),
        ("--interval", {"help": "time between batches, like '30 seconds'"}),
        (
            "--drain",
            {"action": "store_true", "help": "handle what has arrived, then end"},
        ),
        (
            "--model",
            {
                "metavar": "MODULE:NAME",
                "help": "the classifier that supplied-scoring applies",
            },
        ),
    )
    add(
        _query,
        ("name", {"choices": sorted(get_builtin_queries()), "metavar": "NAME"}),
        source,
    )
    return parser
