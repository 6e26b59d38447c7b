"""Small synthetic source tables with a high density of edge cases.

Timestamps lie on a coarse grid, with microsecond jitter, around window and batch boundaries, a
cutoff and a DST transition, so ties and exact boundary values are frequent. One flight ID is reused
for a third of the flights, any value may be null, codes are dirty, and rows are duplicated.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from glidepath.sources.schemas import FACT_TABLES, SOURCE_SCHEMAS, parse_column_types

START = datetime(2024, 3, 8)
END = datetime(2024, 3, 13)
TEST_CUTOFF = datetime(2024, 3, 11, 8)
BOUNDARY_TIMES = (
    START,
    END,
    TEST_CUTOFF,
    datetime(2024, 3, 10),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 9),
)
REUSED_ID = "ZZ0"

RUNWAYS = ["02", "5", "20"] * 4 + ["2", "02 ", "", "  "]
FIXES = ["ALPHA", "BRAVO"] * 3 + ["alpha", "ÉCHO", "\U0001f6ec", "～", " ", ""]
CARRIERS = ["ZQA", "ZQB"] * 3 + ["zqa", " ZQA", "", "UNKN"]
TYPES = ["0640", "640", "2E3", "B7", "b7", "NEW", " "]
EDGE_CASE_STRINGS = [
    'A, "B"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "",
    "006",
    "迂回",
    "x" * 12_000,
]


def make_edge_case_tables(
    seed: int = 1, num_flights: int = 180
) -> dict[str, list[dict]]:
    generator = _TrafficGenerator(random.Random(seed))
    for i in range(num_flights):
        generator.add_flight(REUSED_ID if i % 3 == 0 else f"ZZ{i}")
    return {**generator.delivered(), **_make_settings_tables()}


def _make_settings_tables() -> dict[str, list[dict]]:
    def make_airport(
        code,
        timezone,
        batch_days,
        overlap_days,
        cutoff,
        model_uri,
        monitored,
        start=START,
    ):
        runways = ["20", "02", "5"]
        values = (
            f"X{code}",
            code,
            timezone,
            start,
            END,
            batch_days,
            overlap_days,
            cutoff,
            runways,
            model_uri,
            monitored,
        )
        return dict(
            zip(parse_column_types(SOURCE_SCHEMAS["airports"]), values, strict=True)
        )

    return {
        "airports": [
            make_airport(
                "AAA", "America/Chicago", 2, 1, TEST_CUTOFF, "models:/a/2", True
            ),
            make_airport("BBB", "Asia/Kolkata", 3, 0, None, None, False),
            make_airport(
                "CCC",
                "America/Phoenix",
                9,
                1,
                TEST_CUTOFF,
                "models:/a/1",
                True,
                START + timedelta(days=1),
            ),
        ],
        "aircraft_classes": [
            {
                "record_id": record_id,
                "aircraft_type": aircraft_type,
                "category": category,
            }
            for record_id, aircraft_type, category in (
                (0, "0640", "OLD"),
                (1, "640", "LIGHT"),
                (2, "0640", "HEAVY"),
                (3, "2E3", "LIGHT"),
                (4, "B7", "HEAVY"),
                (5, "B7", None),
                (6, None, "NONE"),
            )
        ],
        "runway_model": [
            {
                "model_uri": uri,
                "airport_configuration": "north",
                "arrival_meter_fix": fix,
                "runway": runway,
            }
            for uri, fix, runway in (
                ("models:/a/2", "ALPHA", "02"),
                ("models:/a/2", "BRAVO", "20"),
                ("models:/a/2", "alpha", "99"),
                ("models:/a/1", "ALPHA", "5"),
            )
        ],
    }


class _TrafficGenerator:
    def __init__(self, rng: random.Random):
        self.rng = rng
        self.rows: dict[str, list[dict]] = {
            name: [] for name in (*FACT_TABLES, "airport_bulletins")
        }

    def add_flight(self, gufi: str) -> None:
        choice, jitter = self.rng.choice, self.near
        airport_code = choice(["AAA"] * 6 + ["BBB"] * 3 + ["DDD"])
        destinations = [f"X{airport_code}"] * 12 + ["XAAA", "XBBB", "xaaa"]
        random_time = START + timedelta(minutes=10 * self.rng.randrange(-100, 900))
        landing_time = jitter(
            choice([*BOUNDARY_TIMES, *[random_time] * 8]), 0, 0, 10, -10, 600, -600
        )
        message_offsets = [-600 * n for n in range(1, 5)] + [
            -30,
            -120,
            -150,
            -270,
            0,
            30,
            -43_200,
            -50_000,
        ]

        for _ in range(choice([1, 1, 2, 3])):
            self.add(
                "flight_summaries",
                landing_time,
                gufi=gufi,
                arrival_aerodrome_icao_name=choice(destinations),
                major_carrier=choice(CARRIERS),
                aircraft_type=choice(TYPES),
                cancelled=choice([None] * 20 + ["", "false"]),
                sensitive_data=choice([False] * 15 + [True]),
                arrival_runway_actual_time=jitter(
                    landing_time, 0, 0, 0, 600, -600, 610
                ),
                departure_runway_actual_time=jitter(
                    landing_time, -1800, -1800, -2400, -2410, -600, 20, 40, -37_000
                ),
            )
        for _ in range(choice([0, 1, 1, 1, 2, 3])):
            self.add(
                "runway_landings",
                landing_time,
                gufi=gufi,
                arrival_aerodrome_iata_name=airport_code,
                arrival_runway_actual_time=jitter(landing_time, 0, 0, 0, 0, 600, -600),
                points_on_runway=(airport_code == "AAA") != (self.rng.random() < 0.1),
            )
        for _ in range(3):
            self.add(
                "flight_messages",
                landing_time,
                gufi=gufi,
                ts=jitter(landing_time, 0, 30),
                arrival_aerodrome_icao_name=choice(destinations),
                last_update_source="SMES",
                arrival_runway_actual_time=jitter(landing_time, 0, 0, 5),
            )
        for _ in range(5):
            self.add(
                "position_reports",
                landing_time,
                gufi=gufi,
                ts=jitter(landing_time, 0, 10),
                last_update_source=choice(["ADSB", "SMES", "TFM", "", " "]),
                position_timestamp=jitter(landing_time, 5, -5, 5, -5, 10, -10, 15),
            )
        for _ in range(10):
            self.add(
                "flight_messages",
                landing_time,
                gufi=gufi,
                ts=jitter(landing_time, *message_offsets),
                arrival_aerodrome_icao_name=choice(destinations),
                last_update_source=choice(
                    ["TFM", "TFM", "TFM", "TMA", "AIRLINE", "tfm"]
                ),
                arrival_runway_estimated_time=jitter(
                    landing_time, 0, -10, -30, -60, -120, -120, -240, 86_400
                ),
                route_text=choice(EDGE_CASE_STRINGS + [None] * 30),
            )
        for _ in range(choice([0, 6, 6, 6])):
            self.add(
                "metering_messages",
                landing_time,
                gufi=gufi,
                ts=jitter(landing_time, *message_offsets),
                arrival_meter_fix=choice(FIXES),
                arrival_stream_class=choice(FIXES),
                sync_message=self.rng.random() < 0.15,
            )
        for _ in range(6):
            self.add(
                "track_messages",
                landing_time,
                gufi=gufi,
                ts=jitter(landing_time, *message_offsets),
            )
        for _ in range(12):
            self.add(
                "runway_features",
                landing_time,
                airport_icao=f"X{airport_code}",
                gufi=gufi,
                lookahead=choice(
                    [120.0 * n for n in range(-1, 14)]
                    + [500.0, 620.0, 0.5, float("nan"), float("inf")]
                ),
                airport_configuration=choice(["north"] * 5 + ["south"]),
                arrival_meter_fix=choice(FIXES),
            )
        self.add(
            "airport_bulletins",
            landing_time,
            airport_id=f"X{airport_code}",
            start_time=jitter(landing_time, 0, 0, -3600),
            datis_time=jitter(landing_time, 0, 0, 86_400, -86_400, 900_000),
            weather_report=choice(EDGE_CASE_STRINGS),
        )

    def near(self, base_time: datetime, *offsets: int) -> datetime:
        return base_time + timedelta(
            seconds=self.rng.choice(offsets),
            microseconds=self.rng.choice([0] * 6 + [1, -1]),
        )

    def add(self, table_name: str, landing_time: datetime, **values) -> None:
        """Add a row, filling unspecified columns with random values and setting a few values to null."""
        value_generators = {
            "bigint": lambda: 0,
            "string": lambda: self.rng.choice(RUNWAYS + [None] * 3),
            "boolean": lambda: self.rng.random() < 0.5,
            "double": lambda: self.rng.choice(
                [0.0, 37.5, 37.25, 41.0, 90.0, 360.0, -180.0, -0.5, 1e5, float("nan")]
            ),
            "timestamp_ntz": lambda: self.rng.choice(
                [self.near(landing_time, 0, -30, -120, -600, 300)] * 3 + [None]
            ),
        }
        row = {}
        for column, data_type in parse_column_types(SOURCE_SCHEMAS[table_name]).items():
            is_null = column != "airport_icao" and self.rng.random() < 0.03
            row[column] = (
                None
                if is_null
                else (
                    values[column]
                    if column in values
                    else value_generators[data_type]()
                )
            )
        self.rows[table_name].append(row)

    def delivered(self) -> dict[str, list[dict]]:
        """Return each table's rows in random load order, with some duplicated under a new record ID and some exactly."""
        tables = {}
        for name, rows in self.rows.items():
            rows_with_duplicates = rows + self.rng.sample(rows, len(rows) // 12)
            self.rng.shuffle(rows_with_duplicates)
            rows_with_ids = [
                {**row, "record_id": 7 * n}
                for n, row in enumerate(rows_with_duplicates)
            ]
            tables[name] = rows_with_ids + self.rng.sample(
                rows_with_ids, len(rows_with_ids) // 12
            )
            self.rng.shuffle(tables[name])
        return tables
