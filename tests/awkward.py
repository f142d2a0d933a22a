"""Small raw tables that cover edge cases: ties, duplicates, boundary values and malformed data.

All names, addresses and numbers are synthetic, and the malformed text is intentional.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

# Events cluster around these timestamps: year end, both Paris DST transitions, a leap day and month ends.
EDGE_CASE_TIMESTAMPS = [
    datetime(2023, 3, 26, 1, 30),
    datetime(2023, 10, 29, 1, 45),
    datetime(2023, 12, 31, 23, 20),
    datetime(2024, 2, 28, 23, 30),
    datetime(2024, 3, 31, 1, 50),
    datetime(2024, 6, 30, 7, 30),
    datetime(2024, 9, 30, 23, 30),
    datetime(2024, 11, 30, 23, 35),
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "inconnu",
    "31/12/2023 10:00",
    "2023-02-30 10:00:00",
    "2023-05-01 24:00:00",
    "2023-05-01 10:00:60",
    "2023-05-01 10:00",
    "2023-5-1 10:00:00",
    "2023-05-01 10:00:00.1234567",
    "2023-05-01 10:00:00Z",
    "\t2023-05-01 10:00:00",
    "2023-05-01 10:00:00\n",
    "２０２３-05-01",
    "0000-01-01",
    'a,"b"\nc',
]
TRIP_DURATIONS_SECONDS = [
    -300,
    0,
    119.2,
    119.999999,
    120,
    120,
    126,
    300,
    600,
    900,
    900,
    1200,
    1800.5,
    3600,
    40 * 86400,
]
DATES = [
    "1990-04-03",
    "03/04/1990",
    "2004-02-29",
    "1984-03-01",
    "1993-03-26",
    "01/01/1921",
    "2023-03-15",
    "2031-01-01",
    "1985/03/04",
    "31/02/1990",
    "1920-12-31",
    "31/12/1920",
    " 1990-04-03",
    "1990-04-03\n",
    "3/4/1990",
    "",
    None,
]
BIKE_TYPES = [
    "E-Bike Pro",
    "ELECTRIQUE",
    "électrique",
    "tout-TERRAIN",
    "vélo d'artisan",
    " cargo_27X",
    "",
    None,
]
INVALID_COORDINATES = [
    "45,75",
    "+4.8",
    "1e2",
    "1.2.3",
    "-",
    ".",
    " 45.1",
    "45.1\n",
    "12345678901.5",
    "",
    None,
]
EDGE_CASE_COORDINATES = ["45.", ".5", "-0.000000005", "45.123456785", "200"]
TEXTS = [
    "Zoé",
    "zoé",
    "NA",
    " padded ",
    "",
    " ",
    None,
    'say "hi", twice',
    "two\nlines",
    "back\\slash",
    "Łễ😀",
    "#x",
]

HIGHEST, LOWEST = 2**63 - 1, -(2**63)
BOUNDARY_ROWS = {
    "bike_rentals": [
        (HIGHEST, 1, 1, 1, 1, "0001-01-02", "1969-12-31 23:59:59.999999"),
        (
            LOWEST,
            HIGHEST,
            LOWEST,
            HIGHEST,
            LOWEST,
            "9999-12-31 20:00:00",
            "9999-12-31 22:00:00",
        ),
        (0, LOWEST, 1, 1, 2, "1582-10-10 00:00:00", "1582-10-20"),
        (7, 1, 1, 1, 2, "1969-12-31 23:59:59.5", "1970-01-01 00:10:00"),
    ],
    "customer_records": [
        ("1", "\0", "a\rb", "x@y\r\n", "1" * 5000, "\ufeff1", "ß", 1e300),
        ("\ufeff2", '"', ",", "@", "", "", "ǆ", -1e-300),
    ],
    "weather_forecast_hourly": [(datetime(2024, 11, 30, 23), 1, 1e300, -5.0)],
    "user_session_logs": [
        (1, 1, "x", datetime(100, 1, 2), 2**31 - 1),
        (1, 1, "x", datetime(9999, 12, 30), -(2**31)),
    ],
    "marketing_campaigns": [
        (
            10,
            "Open-ended",
            date(2024, 12, 1),
            date(9999, 12, 31),
            Decimal("9999999999.99"),
        )
    ],
    "bike_stations": [
        (HIGHEST, "Pôle", "90", "180", 2**31 - 1, 1),
        (LOWEST, "Pôle bis", "90", "-180", 2**31 - 1, 1),
    ],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate edge-case rows for each raw table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_id(count: int) -> int | None:
        return choice([None, 999, 1, 1, 1, *range(1, count + 1)])

    def random_timestamp() -> datetime:
        return choice(EDGE_CASE_TIMESTAMPS) + timedelta(
            minutes=5 * rng.randrange(14), microseconds=choice([0] * 8 + [1, 250_000])
        )

    def to_raw_timestamp(time: datetime) -> str | None:
        if rng.random() < 0.06:
            return choice(INVALID_TIMESTAMPS)
        return choice(
            [str(time)] * 8 + [time.isoformat(), f"  {time} ", str(time.date())]
        )

    def random_trip_times() -> tuple[str | None, str | None]:
        start = random_timestamp()
        return to_raw_timestamp(start), to_raw_timestamp(
            start + timedelta(seconds=choice(TRIP_DURATIONS_SECONDS))
        )

    def random_coordinate(centre: float) -> str | None:
        jittered = f"{centre + rng.uniform(0, 0.003):.6f}"
        return choice(
            [jittered] * 10
            + [choice(INVALID_COORDINATES), choice(EDGE_CASE_COORDINATES)]
        )

    def random_email() -> str | None:
        address = f"user{rng.randrange(45)}@mail.example"
        return choice([address, address, f" {address.upper()} ", "inconnu", "", None])

    def random_phone() -> str | None:
        suffix = f"{rng.randrange(90):02d}"
        return choice(
            [
                f"00 11 22 33 {suffix}",
                f"+33 (0)0.11-22-33-{suffix}",
                "00 00 00 00 00",
                "００１２３",
                "7",
                "",
                None,
                None,
            ]
        )

    def random_date() -> date | None:
        return choice(
            [
                None,
                *(
                    time.date() + timedelta(days=rng.randrange(-2, 3))
                    for time in EDGE_CASE_TIMESTAMPS
                ),
            ]
        )

    def random_amount() -> Decimal | None:
        return choice(
            [
                None,
                Decimal("0.00"),
                Decimal("-12.50"),
                Decimal("7.25"),
                Decimal("1999.99"),
            ]
        )

    def random_float(*typical_values: float) -> float | None:
        return choice([*typical_values * 4, None, math.nan, math.inf, -math.inf])

    def random_city() -> str | None:
        return choice(
            [
                "Lyon",
                " paris ",
                "écluzay",
                "\t\u00a0Nantes",
                "\u00a0",
                "Lille\nCedex 2",
                "",
                None,
            ]
        )

    row_factories = {
        "bike_rentals": (
            900,
            lambda: (
                random_id(500),
                random_id(12),
                random_id(20),
                random_id(14),
                random_id(14),
                *random_trip_times(),
            ),
        ),
        "rentals_archive_2022": (
            150,
            lambda: (
                random_id(100),
                random_id(12),
                random_id(20),
                *random_trip_times(),
            ),
        ),
        "user_session_logs": (
            400,
            lambda: (
                random_id(6),
                random_id(20),
                choice(["mobile", "Mobile", "web", "", None]),
                choice([random_timestamp()] * 9 + [None]),
                choice([None, -60, 0, 90, 2_592_000]),
            ),
        ),
        "user_accounts": (
            45,
            lambda: (
                random_id(22),
                choice(TEXTS),
                choice(TEXTS),
                random_email(),
                choice(DATES),
                choice(DATES),
                random_id(4),
            ),
        ),
        "bikes": (
            25,
            lambda: (
                random_id(15),
                choice(BIKE_TYPES),
                choice(TEXTS),
                choice(["available", "", None]),
                random_date(),
            ),
        ),
        "bike_maintenance_logs": (
            120,
            lambda: (
                random_id(90),
                random_id(12),
                choice(
                    ["Pneu crevé", " PNEU CREVÉ : avant", "Freins: usés", ": x", *TEXTS]
                ),
                to_raw_timestamp(random_timestamp()),
                random_amount(),
            ),
        ),
        "customer_records": (
            160,
            lambda: (
                choice([f"{rng.randrange(110):05d}"] * 9 + [None, "", "é"]),
                choice(TEXTS),
                choice(TEXTS),
                random_email(),
                random_phone(),
                choice(
                    [
                        "69001",
                        "01000",
                        "7500",
                        "69001 ",
                        "69001\n",
                        "６９００１",
                        "",
                        None,
                    ]
                ),
                random_city(),
                random_float(-3.0, -0.0, 9.99, 10.0, 49.5, 1234.5),
            ),
        ),
        "bike_stations": (
            60,
            lambda: (
                random_id(24),
                choice(
                    [
                        "Gare",
                        "gare",
                        "Gare ",
                        "Port",
                        "Parc",
                        "Mairie",
                        "École",
                        "",
                        None,
                    ]
                ),
                random_coordinate(45.75),
                random_coordinate(4.85),
                choice([None, -1, 0, 10, 25]),
                random_id(5),
            ),
        ),
        "weather_forecast_hourly": (
            200,
            lambda: (
                choice([random_timestamp()] * 9 + [None]),
                random_id(4),
                random_float(-1.0, 4.9, 5.0, 22.5),
                random_float(0.0, 0.0, 1.5),
            ),
        ),
        "marketing_campaigns": (
            14,
            lambda: (
                random_id(9),
                choice(TEXTS),
                random_date(),
                random_date(),
                random_amount(),
            ),
        ),
    }
    tables = {
        name: [make_row() for _ in range(count)]
        for name, (count, make_row) in row_factories.items()
    }
    for rows in tables.values():
        rows.extend(rng.sample(rows, len(rows) // 8))
    for name, rows in BOUNDARY_ROWS.items():
        tables[name].extend(rows)
    tables["cities"] = [
        (1, "Lyon", "Est"),
        (1, "Lyon", "Est"),
        (2, "Lyon", None),
        (3, None, ""),
        (4, "lyon", "Est"),
        (4, "Évry", "Nord"),
        (6, "Vide", "Nord"),
        (None, "Sans id", "Sud"),
    ]
    tables["subscriptions"] = [
        (1, "Mensuel", Decimal("12.00")),
        (2, None, None),
        (3, "Standard", Decimal("8.00")),
        (3, "Standard", Decimal("9.00")),
        (4, "", Decimal("1.00")),
        (5, "Invendu", None),
        (None, "Essai", None),
    ]
    return tables
