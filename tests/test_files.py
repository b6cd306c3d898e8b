"""Tests for raw register and gauge file parsing and outage CSV I/O. The malformed files are synthetic test data."""

import gzip
import math
from datetime import datetime

import pytest

from stormcell.operators.rain import parse_readings
from stormcell.schemas import OUTAGES_SCHEMA, RAW_FILES_SCHEMA
from stormcell.session import session_settings
from stormcell.sources.outage_csv import read_outage_csv, write_outage_csv
from stormcell.sources.rain_files import parse_rain_files
from stormcell.sources.raw_files import FileFolder, FileTable
from stormcell.sources.register_files import (
    get_rejected_register_files,
    parse_register_files,
)
from tests.building import (
    REGISTER_HEADER,
    feb,
    make_df,
    gauge_text,
    outage,
    make_raw_file,
    reading,
    register_row,
    register_text,
    collect_rows,
)


@pytest.fixture(params=["table", "folder"])
def delivery(request, spark, tmp_path):
    """Yield a factory that builds a FileTable or FileFolder from a mapping of file names to text."""

    def make_delivery(texts_by_name: dict[str, str], encoding: str = "windows-1252"):
        files = [
            make_raw_file(name, "") | {"content": text.encode(encoding)}
            for name, text in texts_by_name.items()
        ]
        if request.param == "table":
            return FileTable(
                make_df(spark, RAW_FILES_SCHEMA, files), encoding, chunk_bytes=50
            )
        for file in files:
            (tmp_path / file["file_name"]).write_bytes(file["content"])
        return FileFolder(spark, str(tmp_path), encoding)

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        yield make_delivery


def test_parses_register_fields_by_position(delivery):
    lines = [
        '"Empresa; nome"' + ";x" * 14,
        'São – “Um”;;007;; MG ;;;;"Rua A; lote 4"',
        "",
        "#Dois\\;" + ";".join(map(str, range(2, 18))) + "\r",
        "\r",
        "Três;;9",
    ]
    records_df = parse_register_files(delivery({"a b+ç%.csv": "\n".join(lines)}))
    assert collect_rows(
        records_df,
        "prestadora",
        "cnpj",
        "numero_estacao",
        "uf",
        "logradouro",
        "emissao",
    ) == [
        ("#Dois\\", "2", "3", "5", "9", "15"),
        ("São – “Um”", None, "007", " MG ", "Rua A; lote 4", None),
        ("Três", None, "9", None, None, None),
    ]
    assert set(collect_rows(records_df, "file_name")) == {("a b+ç%.csv",)}


def test_parses_utf8_files(delivery):
    text = gauge_text(reading(feb(1), "—"), municipio="SÃO – ⚡").replace("\n", "\r\n")
    readings_df = parse_rain_files(delivery({"a.csv": f"\ufeff{text}"}, "utf-8"))
    assert collect_rows(readings_df, "municipio", "chuva_mm_raw") == [("SÃO – ⚡", "—")]


def test_skips_only_leading_header_in_large_file(delivery):
    rows = [register_row(str(i)) for i in range(300)]
    files = delivery(
        {
            "large.csv": f"{register_text(*rows)}\r\n{REGISTER_HEADER}",
            "small.csv": ";" * 14 + "\n;;x",
        }
    )
    expected = [row["numero_estacao"] for row in rows] + ["Campo 3", "x"]
    assert collect_rows(parse_register_files(files), "numero_estacao") == sorted(
        (station_id,) for station_id in expected
    )


@pytest.mark.parametrize("records", [3, 30_000])
def test_gzip_and_uncompressed_record_counts_match_at_any_size(
    spark, tmp_path, records
):
    content = register_text(*(register_row(str(i)) for i in range(records))).encode()
    (tmp_path / "a.csv").write_bytes(content)
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(content))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        counts_df = (
            parse_register_files(FileFolder(spark, str(tmp_path)))
            .distinct()
            .groupBy("file_name")
            .count()
        )
        assert collect_rows(counts_df) == [("a.csv", records), ("a.csv.gz", records)]


def test_line_longer_than_chunk_is_not_split(delivery):
    rows = [register_row("x" * length) for length in (1, 3_000, 49, 50, 51, 2)]
    records_df = parse_register_files(delivery({"a.csv": register_text(*rows)}))
    assert collect_rows(records_df, "numero_estacao") == sorted(
        (row["numero_estacao"],) for row in rows
    )


def test_rejects_files_with_invalid_header_and_reports_reason(delivery):
    old_header = REGISTER_HEADER.removesuffix(";Campo 15")
    texts = {
        "old.csv": old_header + "\nAlfa;1" * 500,
        "bare.csv": old_header,
        "blank.csv": "\r\n",
        "ok.csv": REGISTER_HEADER,
    }
    files = delivery(texts | {"empty +ç%.csv": "", "ok +ç%.csv": REGISTER_HEADER})
    assert parse_register_files(files).isEmpty()
    assert collect_rows(get_rejected_register_files(files)) == [
        ("bare.csv", "header has 14 fields, not 15"),
        ("blank.csv", "no header"),
        ("empty +ç%.csv", "no header"),
        ("old.csv", "header has 14 fields, not 15"),
    ]


def test_gauge_readings_include_file_preamble_metadata(delivery):
    hours = [feb(day, hour) for day in (1, 2, 3) for hour in range(24)]
    files = delivery(
        {
            "whole.csv": gauge_text(
                *(reading(hour, ",8") for hour in hours), municipio="SÃO – X"
            ).replace("\n", "\r\n"),
            "nameless.csv": gauge_text(reading(feb(4), "---"), gauge="")
            + "2026/02/04;01",
            "cut.csv": gauge_text()[:20],
        }
    )
    readings = collect_rows(
        parse_readings(parse_rain_files(files)),
        "codigo_posto",
        "uf",
        "municipio",
        "hora",
        "chuva_mm",
    )
    assert readings == [
        *((None, "MG", "JUIZ DE FORA", feb(4, hour), None) for hour in (0, 1)),
        *(("G1", "MG", "SÃO – X", hour, 0.8) for hour in hours),
    ]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        " x ",
        " ",
        "#1",
        "007",
        "null",
        "São ⚡",
    ]
    records = [
        outage(text, feb(8, 2, 30, 0, 1), uf=text, duracao_minutos=-30)
        for text in texts
    ]
    assert write_outage_csv(
        make_df(spark, OUTAGES_SCHEMA, records).repartition(4), str(tmp_path)
    ) == len(texts)
    assert len(list(tmp_path.glob("part-*.csv"))) > 1
    assert collect_rows(read_outage_csv(spark, str(tmp_path))) == sorted(
        (*record.values(), feb(8, 2, 0, 0, 1)) for record in records
    )


def test_csv_round_trip_handles_nulls_nan_and_empty_strings(spark, tmp_path):
    write_outage_csv(make_df(spark, OUTAGES_SCHEMA, [outage("earlier")]), str(tmp_path))
    write_outage_csv(
        make_df(
            spark, OUTAGES_SCHEMA, [{}, outage(uf="", chuva_mm_no_momento=math.nan)]
        ),
        str(tmp_path),
    )
    null_row, edge_case_row = (
        read_outage_csv(spark, str(tmp_path)).orderBy("numero_estacao").collect()
    )
    assert set(null_row) == {None}
    assert edge_case_row.uf is None and math.isnan(edge_case_row.chuva_mm_no_momento)


def test_csv_round_trip_preserves_end_timestamp_for_extreme_durations(spark, tmp_path):
    durations = [-(2**31), 2**31 - 1]
    records = [
        outage(start=datetime(year, 1, 1), duracao_minutos=duration)
        for year, duration in zip((2026, 9000), durations)
    ]
    write_outage_csv(make_df(spark, OUTAGES_SCHEMA, records), str(tmp_path))
    duration_expr = "cast(cast(timestamp_fim_estimado - timestamp_queda AS interval minute) AS long)"
    assert collect_rows(
        read_outage_csv(spark, str(tmp_path)).selectExpr(duration_expr)
    ) == [(duration,) for duration in durations]


def test_csv_timestamps_are_written_as_utc_and_parsed_with_any_offset(spark, tmp_path):
    write_outage_csv(
        make_df(spark, OUTAGES_SCHEMA, [outage(start=feb(23, 17))]).coalesce(1),
        str(tmp_path),
    )
    text = next(tmp_path.glob("part-*.csv")).read_text()
    (tmp_path / "other.csv").write_text(
        text.replace("2026-02-23T17:00:00.000000Z", "2026-02-23T15:00:00.000-03:00")
    )
    assert collect_rows(read_outage_csv(spark, str(tmp_path)), "timestamp_queda") == [
        (feb(23, 17),),
        (feb(23, 18),),
    ]
