"""A small edge-case dataset with many ties, boundary values, nulls, duplicates and malformed records.

All data is synthetic, and the malformed messages and files are intentional. Values are sampled from short
lists to force collisions, and the data is skewed so that one station has a third of all rows.
"""

import random
from datetime import datetime, timedelta

from tests.building import (
    make_alarm_body,
    event,
    feb,
    gauge_text,
    message,
    outage,
    make_raw_file,
    reading,
    register_row,
    register_text,
)

STATIONS = ["7"] * 10 + ["007", "", *map(str, range(10, 28))]
OPERATORS = ["Alfa", "Alfa", "Beta", "ALFA", "Ômega – Sul", "", None]
PLACES = [
    *[("MG", "Juiz de Fora")] * 8,
    *[("RJ", "São João")] * 5,
    ("MG", "JUIZ DE FORA"),
    ("MG", "Juiz de Fora "),
    ("mg", "Juiz de Fora"),
    ("SP", "Juiz de Fora"),
    ("RJ", ""),
    (None, "Sem Estado"),
    ("RJ", None),
]
RAIN_TEXTS = [
    *["0"] * 12,
    *"19,99 20 29.99 30 49,99 50 ,8 12, -1 NaN 1,2,4 1e2 +3".split(),
    " 3,5 ",
    "",
    None,
]
RAIN_VALUES = [0.0, 0.0, 19.99, 20.0, 30.0, 49.99, 50.0, float("nan"), None]
# Overlapping, nested, adjacent, inverted and unparseable frequency ranges, and azimuths in several formats.
FREQUENCY_RANGES = [
    ("700", "710,5"),
    ("705", "900"),
    ("706", "707"),
    ("900", "905.25"),
    ("20", "10"),
    ("*", "9"),
    ("-3", ",5"),
]
AZIMUTHS = ["120", "120,0", "0", "x", None]
DURATIONS = [1, 10, 15, 30, 30, 45, 60, 80, 170, 240, 3000, 0, -15, None]
# The last day is the DST transition in the test session's time zone, when 02:00 skips to 03:00.
DAYS = [
    datetime(2026, 1, 31, 20),
    feb(14, 20),
    feb(19, 20),
    feb(20, 20),
    feb(24, 20),
    datetime(2026, 3, 8),
]
MALFORMED_BODIES = [
    None,
    b"",
    b"null",
    b"42",
    b"[{}]",
    b"{}",
    b'{"id_alarme": "cut',
    b"\x81\xf7",
    b"{'uf': 'MG'}",
]
EDGE_CASE_FIELDS = [
    {"id_alarme": None},
    {"id_alarme": "x" * 37},
    {"numero_estacao": 17},
    {"numero_estacao": None},
    {"uf": "MGX"},
    {"municipio": "ç" * 200},
    {"municipio": "ç" * 201},
    {"tipo_alarme": "TESTE"},
    {"timestamp_evento": "23/02/2026 14h05"},
    {"timestamp_evento": "2026-02-21T21:30:00.000-03:00"},
    {"timestamp_evento": "2026-02-22T06:00:00+05:30"},
    {"timestamp_evento": "2000-01-01T00:10:00Z"},
    {"timestamp_evento": "1969-12-31T21:00:00"},
    {"timestamp_evento": "1900-01-01T00:00:00Z"},
    {"duracao_estimada_minutos": 10.7},
    {"duracao_estimada_minutos": "9"},
    {"duracao_estimada_minutos": 2**31},
    {"chuva_mm_no_momento": "NaN"},
    {"chuva_mm_no_momento": 25},
    {"origem": {"uf": "ZZ"}, "setores": [1], "confirmado": True},
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows for each table, keyed by table name."""
    generator = _RandomRowGenerator(seed)
    return {
        "station_register": [
            generator.register_row() | _make_antenna_fields(index)
            for index in range(70)
        ],
        "register_files": generator.register_files(),
        "rain_gauges": [generator.gauge(index) for index in range(2, 9)],
        "rain_readings": [generator.reading() for _ in range(260)],
        "rain_files": generator.rain_files(),
        "alarm_history": [generator.event(f"id-{index}") for index in range(500)],
        "alarm_messages": [
            generator.message(offset)
            for offset in generator.sample(range(2**32, 2**32 + 700), 600)
        ],
        "outage_records": [generator.outage() for _ in range(150)] + [outage()] * 50,
    }


def _make_antenna_fields(index: int) -> dict:
    start_mhz, end_mhz = FREQUENCY_RANGES[index % len(FREQUENCY_RANGES)]
    return {
        "freq_inicial_mhz": start_mhz,
        "freq_final_mhz": end_mhz,
        "azimute": AZIMUTHS[index % len(AZIMUTHS)],
    }


class _RandomRowGenerator(random.Random):
    def details(self) -> dict:
        uf, municipio = self.choice(PLACES)
        return {"prestadora": self.choice(OPERATORS), "uf": uf, "municipio": municipio}

    def coordinates(self) -> dict:
        latitude = f"{self.choice([-21.75, -21.5, -20]) + self.randrange(4) * 0.0004:.4f}".replace(
            ".", ","
        )
        return {
            "latitude": self.choice([latitude] * 5 + ["*", "91", None]),
            "longitude": self.choice(["-43,25", "-43.25", " -43,5 ", "x"]),
        }

    def time(self) -> datetime:
        quarter_hour = self.choice(DAYS) + timedelta(minutes=15 * self.randrange(32))
        return quarter_hour + timedelta(
            microseconds=self.choice([0, 0, 0, 1, -1, 20_500_000])
        )

    def register_row(self) -> dict:
        municipality_code = self.choice(["31", "31", "33", None])
        return register_row(
            self.choice([*STATIONS, None]),
            codigo_municipio=municipality_code,
            **self.details(),
            **self.coordinates(),
        )

    def register_files(self) -> list[dict]:
        contents = [
            register_text(*(self.register_row() for _ in range(row_count)))
            for row_count in (0, 3, 20)
        ]
        contents.append(
            register_text(register_row("99", logradouro='"Rua “A”; lote 4"'))
            + "\n\nBeta;;98\n"
        )
        contents += ["", ";" * 13 + "\nAlfa;97"]
        return [
            make_raw_file(f"register-{index}.csv", text)
            for index, text in enumerate(contents)
        ]

    def gauge(self, index: int) -> dict:
        municipio = [None, "Juiz de Fora", "JUIZ DE FORA"][index % 3]
        return {
            "codigo_posto": f"G{index}",
            "uf": "MG",
            "municipio": municipio,
            **self.coordinates(),
        }

    def reading(self) -> dict:
        uf, municipio = self.choice(PLACES)
        invalid_fields = self.choice(
            [{}] * 20
            + [{"data_utc": "2026/02/30"}, {"hora_utc": "2400"}, {"hora_utc": None}]
        )
        gauge = f"G{self.randrange(1, 5)}"
        return reading(
            self.time(),
            self.choice(RAIN_TEXTS),
            gauge,
            uf=uf,
            municipio=municipio,
            **invalid_fields,
        )

    def rain_files(self) -> list[dict]:
        contents = [
            gauge_text(*(self.reading() for _ in range(40)), gauge=gauge)
            for gauge in ("G1", "G1", "G1", "N", "")
        ]
        contents += ["", contents[0][:30], contents[1][:-35]]
        return [
            make_raw_file(f"rain-{index}.csv", text, feb(1 + index % 2))
            for index, text in enumerate(contents)
        ]

    def event(self, alarm_id: str) -> dict:
        event_time = self.time()
        publish_time = self.choice(
            [
                None,
                *(
                    event_time + timedelta(seconds=delay)
                    for delay in (-5, 0, 30, 7200, 7201)
                ),
            ]
        )
        return event(
            self.choice(STATIONS),
            event_time,
            self.choice(DURATIONS),
            id_alarme=alarm_id,
            tipo_alarme=self.choice(["FALTA_ENERGIA", "FALTA_ENERGIA", None]),
            chuva_mm_no_momento=self.choice(RAIN_VALUES),
            timestamp_publicacao=publish_time,
            timestamp_fim_estimado=publish_time and publish_time + timedelta(hours=1),
            **self.details(),
        )

    def message(self, offset: int) -> dict:
        arrival_time = feb(self.randrange(22, 25)) + timedelta(
            minutes=30 * self.randrange(-6, 6)
        )
        event_time = arrival_time - timedelta(
            minutes=self.choice([0, 0, 0, 30, 60, 120, 180, 1500])
        )
        fields = self.event(f"id-{self.randrange(400, 900)}") | {
            "timestamp_evento": event_time
        }
        del fields["timestamp_fim_estimado"]
        fields |= self.choice([{}] * 40 + EDGE_CASE_FIELDS)
        return message(
            self.choice([make_alarm_body(**fields)] * 90 + MALFORMED_BODIES),
            msg_offset=offset,
            msg_partition=self.choice([0] * 8 + [1, 2]),
            msg_key=self.choice([str(fields["numero_estacao"]).encode()] * 9 + [None]),
            msg_timestamp=arrival_time,
        )

    def outage(self) -> dict:
        text_overrides = self.choice(
            [{}] * 9
            + [{"municipio": ' "A",\\\r\nB '}, {"prestadora": "x" * 201}, {"uf": ""}]
        )
        return outage(
            self.choice([*STATIONS, None]),
            self.choice([self.time()] * 20 + [None]),
            chuva_mm_no_momento=self.choice(RAIN_VALUES),
            duracao_minutos=self.choice(DURATIONS),
            **self.details() | text_overrides,
        )
