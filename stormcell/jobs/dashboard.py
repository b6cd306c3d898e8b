"""Dashboard data preparation and the end-to-end pipeline that feeds it."""

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, struct, when

from stormcell.functions.times import Period
from stormcell.jobs.publishing import publish_csv_folder
from stormcell.jobs.reporting import preview, report
from stormcell.operators import dashboard
from stormcell.schemas import DOUBLE, INT, LONG, ROLLUP_SPEC, TEXT, TIME, build_schema
from stormcell.sources.outage_csv import write_outage_csv
from stormcell.sources.parquet_table import ParquetTable
from stormcell.sources.topics import FolderTopic
from stormcell.storage import materialize, materialize_and_count
from stormcell.streaming.consumer import ConsumerTables, run_consumer
from stormcell.streaming.runner import Schedule

log = logging.getLogger(__name__)

_PANEL_ROW_SCHEMA = build_schema(
    panel=TEXT,
    place=INT,
    label=TEXT,
    moment=TIME,
    total_alarmes=LONG,
    erbs_distintas=LONG,
    duracao_media_min=DOUBLE,
    pico_erbs_approx=LONG,
    pico_erbs_exact=LONG,
    erbs_afetadas=LONG,
    chuva_maxima_mm=DOUBLE,
)


def build_panels(
    events: DataFrame, period: Period | None = None
) -> dict[str, DataFrame]:
    """Build the dashboard panels, keyed by name, for all municipalities in ``events``. Scans the events twice.

    If ``period`` is given, the hourly series covers every hour in it; otherwise only the hours with alarms.
    """
    aggregated, row_count = materialize_and_count(
        dashboard.pre_aggregate_events(events)
    )
    if not row_count:
        log.warning("there are no alarms to show: publish and consume some first")
    return {
        "headline_figures": dashboard.headline_figures(aggregated),
        "hourly_series": dashboard.hourly_series(aggregated, period),
        "operators": dashboard.summarize_operators(aggregated),
        "latest_alarms": dashboard.latest_alarms(events),
    }


def build_live_panels(
    events: DataFrame, rollup: DataFrame, municipio: str
) -> dict[str, DataFrame]:
    """Build the list of municipalities and the selected municipality's panels, each in display order.

    Each serving table is read once. The list, series and approximate peak come from the rollup table. The rest
    comes from the event table, with the filter pushed down to the scan or the database.
    """
    is_selected = col("municipio") == municipio
    event_panels = build_panels(materialize(events.where(is_selected)))
    selected_struct = when(is_selected, struct(*ROLLUP_SPEC.content.names)).alias("own")
    rollup_snapshot = materialize(
        rollup.select("municipio", selected_struct).distinct()
    )
    series = rollup_snapshot.where(is_selected).select("own.*")
    approx_peak = series.agg(F.max("erbs_afetadas")).first()[0] or 0
    headline = event_panels["headline_figures"].withColumn(
        "pico_erbs_approx", lit(approx_peak).cast("long")
    )
    display_order = row_number().over(
        Window.partitionBy("municipio").orderBy("janela_inicio", "uf")
    )
    return {
        "choices": dashboard.list_municipalities(rollup_snapshot).orderBy("place"),
        "headline": headline.withColumnRenamed("pico_erbs", "pico_erbs_exact"),
        "series": series.withColumn("place", display_order).orderBy("place"),
        "operators": event_panels["operators"].orderBy("place"),
        "latest": event_panels["latest_alarms"].orderBy("place"),
    }


def serve_dashboard(
    events: DataFrame, rollup: DataFrame, municipio: str, preview_rows: int = 200
) -> DataFrame:
    """Print the output of ``build_live_panels`` and return the union of the municipality's four panels."""
    live_panels = build_live_panels(events, rollup, municipio)
    for name, df in live_panels.items():
        preview(name, df, preview_rows)
    normalized_panels = {
        "headline": live_panels["headline"].withColumn("place", lit(1)),
        "series": live_panels["series"]
        .drop("total_alarmes")
        .withColumnsRenamed({"uf": "label", "janela_inicio": "moment"}),
        "operators": live_panels["operators"].withColumnRenamed("prestadora", "label"),
        "latest": live_panels["latest"].withColumnsRenamed(
            {"id_alarme": "label", "timestamp_evento": "moment"}
        ),
    }
    tagged_panels = (
        df.withColumn("panel", lit(name)).to(_PANEL_ROW_SCHEMA)
        for name, df in normalized_panels.items()
    )
    return reduce(DataFrame.union, tagged_panels)


def refresh_dashboard(
    events: DataFrame, folder: str, period: Period | None = None
) -> dict[str, DataFrame]:
    """Overwrite the panel tables in ``folder`` concurrently and return them keyed by name."""
    spark = events.sparkSession
    panels = build_panels(events, period)

    def refresh_panel(name: str) -> DataFrame:
        table = ParquetTable(spark, f"{folder}/{name}", panels[name].schema)
        report(f"{name}: {table.replace(panels[name])} rows")
        return table.read()

    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(refresh_panel), name)
            for name in panels
        }
    return {name: future.result() for name, future in futures.items()}


def run_dashboard_pipeline(outages: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Export outages, publish them, consume the alarms into fresh tables, and refresh the dashboard.

    Each run uses its own topic and checkpoints, so rerunning the pipeline produces the same tables.
    """
    spark = outages.sparkSession
    run_folder = f"{folder}/runs/{uuid.uuid4().hex}"
    write_outage_csv(outages, f"{folder}/outages")

    topic = FolderTopic(spark, f"{run_folder}/alarms")
    publish_csv_folder(
        spark, f"{folder}/outages", topic, f"{folder}/incomplete_outages"
    )

    tables = ConsumerTables.at(spark, f"{folder}/tables")
    tables.create()
    run_consumer(topic.stream(), tables, Schedule(f"{run_folder}/checkpoints"))
    return refresh_dashboard(tables.events.read(), f"{folder}/dashboard")
