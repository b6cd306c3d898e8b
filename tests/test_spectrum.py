"""Tests for licensed spectrum with edge-case register rows and skewed stations. Stations and ranges are synthetic."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, when

from stormcell.operators import spectrum
from stormcell.scaling.sizes import is_crowded
from stormcell.schemas import EVENTS_SPEC, REGISTER_SCHEMA
from tests.building import event, feb, make_df, register_row, collect_rows
from tests.comparing import counted_work


def create_licence_row(
    station: str | None,
    start_mhz: str | None,
    end_mhz: str | None,
    azimuth: str | None = "0",
) -> dict:
    return register_row(
        station, freq_inicial_mhz=start_mhz, freq_final_mhz=end_mhz, azimute=azimuth
    )


def create_overlapping_register_df(spark, station_col):
    """Create a register of 5,000 ranges, each 150 MHz wide, starting every 100 MHz and alternating between two sectors."""
    row_id = F.col("id")
    columns = {
        "numero_estacao": station_col,
        "freq_inicial_mhz": row_id * 100,
        "freq_final_mhz": row_id * 100 + 150,
        "azimute": row_id % 2,
    }
    return spark.range(5_000, numPartitions=2).select(
        *(col.cast("string").alias(name) for name, col in columns.items())
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_edge_case_results_match_for_skewed_and_non_skewed_stations(
    spark, monkeypatch, crowded
):
    monkeypatch.setattr(spectrum, "is_crowded", lambda *_: lit(crowded), raising=False)
    licences = [
        *(
            create_licence_row("nested", *bounds)
            for bounds in [("0", "1000"), ("0", "5"), ("500", "510"), ("990", "1010,5")]
        ),
        *(
            create_licence_row("repeated", "10", "20", azimuth)
            for azimuth in ("0", "0", "-0", "0,0", None, "north", "120")
        ),
        *(
            create_licence_row("touching", *bounds)
            for bounds in [("-10", "0"), ("0", "64"), ("64", "70"), ("80", "90")]
        ),
        *(
            create_licence_row("unused", *bounds)
            for bounds in [
                (None, "5"),
                ("5", None),
                ("5", "5"),
                ("9", "5"),
                ("", "NaN"),
            ]
        ),
        *(
            create_licence_row("without end", *bounds)
            for bounds in [("1", "9" * 400), ("100", "9" * 400), ("200", "300")]
        ),
        *(
            create_licence_row("without start", *bounds)
            for bounds in [("-" + "9" * 400, "1"), ("200", "300")]
        ),
        create_licence_row(None, "10", "20"),
    ]
    alarms = [event("repeated", feb(1), 60, id_alarme="twice")] * 2 + [
        event("repeated", feb(1, 0, 30), 60)
    ]
    alarms += [
        event(None),
        event("unused"),
        event("nested", minutes=None),
        event("touching", minutes=0),
    ]
    result = spectrum.compute_spectrum_loss(
        make_df(spark, REGISTER_SCHEMA, licences),
        make_df(spark, EVENTS_SPEC.schema, alarms),
    )
    assert collect_rows(result) == [
        ("nested", 1, 1010.5, 1010.5, 0),
        ("repeated", 3, 30, 10, 45),
        ("touching", 1, 90, 90, 0),
        ("without end", 1, math.inf, math.inf, pytest.approx(math.nan, nan_ok=True)),
        ("without start", 1, math.inf, math.inf, pytest.approx(math.nan, nan_ok=True)),
    ]


def test_non_skewed_station_ranges_are_shuffled_once(spark):
    register = create_overlapping_register_df(spark, floor(F.col("id") / 10))
    with counted_work(spark) as job_metrics:
        stations = collect_rows(
            spectrum.compute_spectrum_loss(
                register, make_df(spark, EVENTS_SPEC.schema, [])
            )
        )
    assert [metrics for _, *metrics in stations] == [[2, 1500, 1050, 0]] * 500
    assert 5_000 <= job_metrics["shuffled"] < 6_000


def test_skewed_station_is_detected_and_included_in_results(spark):
    register = create_overlapping_register_df(
        spark, when(F.col("id") < 1_000, -1).otherwise(F.col("id"))
    )
    skewed_df = register.where(is_crowded(register, ["numero_estacao"]))
    assert (
        skewed_df.where("numero_estacao = '-1'").count() == 1_000
        and skewed_df.count() < 1_100
    )

    stations = collect_rows(
        spectrum.compute_spectrum_loss(register, make_df(spark, EVENTS_SPEC.schema, []))
    )
    assert [metrics for _, *metrics in stations] == [
        [2, 150_000, 100_050, 0],
        *[[1, 150, 150, 0]] * 4_000,
    ]
