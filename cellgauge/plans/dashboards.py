"""Build the KPI and anomaly dashboards and their panels from stored reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.functions.geo import Bounds
from cellgauge.functions.time import epoch_ms
from cellgauge.operators import dashboard
from cellgauge.operators.dashboard import View
from cellgauge.operators.messages import with_event_time
from cellgauge.sources.datasets import read_dataset, stream_dataset
from cellgauge.sources.workspace import create_scratch_folder
from cellgauge.streaming import collectors
from cellgauge.streaming.runner import Run

_KPI_GROUP_COLUMNS = ("category", "kpi_name")
_TRAFFIC_FILTER = {"category": ["Traffic"], "kpi_name": ["DL_DATA_VOLUME"]}
_CAPITAL_TRAFFIC_FILTER = {**_TRAFFIC_FILTER, "city_name": ["Velmorra"]}


def kpi_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all KPI dashboard panels for six hours of downlink traffic."""
    view = View(
        _TRAFFIC_FILTER, epoch_ms("2025-03-18 09:05"), epoch_ms("2025-03-18 15:05")
    )
    return dashboard.kpi_dashboard(read_dataset(spark, data_dir, "kpi_reports"), view)


def anomaly_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all anomaly dashboard panels for one day of a single city's downlink traffic."""
    view = View(_CAPITAL_TRAFFIC_FILTER, epoch_ms("2025-03-20"), epoch_ms("2025-03-21"))
    return dashboard.build_anomaly_dashboard(
        read_dataset(spark, data_dir, "anomaly_reports"), view
    )


def dashboard_filtered_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports that match a view of four cities' downlink traffic."""
    filters = {
        **_TRAFFIC_FILTER,
        "city_name": ["Velmorra", "Quindarel", "Ostrevín", "Brañolde"],
    }
    view = View(filters, epoch_ms("2025-03-18 09:00"), epoch_ms("2025-03-18 15:00"))
    filtered = dashboard.filter_by_view(
        read_dataset(spark, data_dir, "kpi_reports"), view
    )
    return with_event_time(filtered).select(
        "report_id", "start_time_ts", *dashboard.KPI_CONTROLS, "kpi_value"
    )


def dashboard_control_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for both dashboards' filter controls with a KPI and a city selected."""

    def get_options(dashboard_name: str, controls: tuple[str, ...]) -> DataFrame:
        reports = read_dataset(spark, data_dir, f"{dashboard_name}_reports")
        options = dashboard.control_options(
            reports, controls, View(_CAPITAL_TRAFFIC_FILTER)
        )
        return options.select(F.lit(dashboard_name).alias("dashboard"), "*")

    return get_options("kpi", dashboard.KPI_CONTROLS).unionByName(
        get_options("anomaly", dashboard.ANOMALY_CONTROLS)
    )


def top_cities_by_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by mean value for each KPI, with the rest in an "other" bucket."""
    return dashboard.top_groups(
        read_dataset(spark, data_dir, "kpi_reports"), within=_KPI_GROUP_COLUMNS
    )


def element_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an eight-hour trend of each KPI's top ten elements, with the rest in an "other" bucket."""
    view = View(start=epoch_ms("2025-03-18 08:00"), end=epoch_ms("2025-03-18 16:00"))
    reports = read_dataset(spark, data_dir, "kpi_reports")
    return dashboard.kpi_trend(reports, view, within=_KPI_GROUP_COLUMNS).drop(
        "is_other"
    )


def kpi_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each KPI per map tile at four zoom levels."""
    return dashboard.geo_grid_average(
        read_dataset(spark, data_dir, "kpi_reports"), (6, 8, 10, 12), _KPI_GROUP_COLUMNS
    )


def kpi_map_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reports into an hourly store, then query it for a map of two hours of downlink traffic."""
    store_path = create_scratch_folder(spark)
    run_config = Run(create_scratch_folder(spark), drain=True)
    report_stream = stream_dataset(spark, data_dir, "kpi_reports")
    collectors.start_collector(
        report_stream, collectors.archived_kpi_documents, store_path, run_config
    ).awaitTermination()
    view = View(
        _TRAFFIC_FILTER, epoch_ms("2025-03-18 10:00"), epoch_ms("2025-03-18 12:00")
    )
    stored_reports = collectors.read_store(
        spark, collectors.kpi_documents, store_path, view.start, view.end
    )
    return dashboard.map_layers(
        stored_reports,
        view,
        zoom=10,
        viewport=Bounds(south=38, west=-18, north=45, east=-9),
    )


def sites_in_viewport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting sites inside the map's initial viewport."""
    viewport = Bounds(south=31.95216, west=-16.875, north=45.08904, east=11.25)
    return dashboard.sites_in_bounds(
        read_dataset(spark, data_dir, "kpi_reports"), viewport
    )


def anomaly_tiles_by_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the anomaly dashboard's summary tiles and severity per element and KPI."""
    return dashboard.anomaly_summary(
        read_dataset(spark, data_dir, "anomaly_reports"), (*_KPI_GROUP_COLUMNS, "ne_id")
    )


def anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 36-hour trend of the mean value and anomaly count for each scored KPI."""
    view = View(start=epoch_ms("2025-03-19 12:00"), end=epoch_ms("2025-03-21"))
    return dashboard.anomaly_trend(
        read_dataset(spark, data_dir, "anomaly_reports"), view, _KPI_GROUP_COLUMNS
    )
