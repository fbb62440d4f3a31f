"""Generate a small synthetic station network with far more dirty data and edge cases than a real one."""

import csv
import math
import random
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

from skyledger.schema import CONDITIONS, MEASURES, MISSING_TOKENS, RECORD_SCHEMA
from tests.building import csv_text, make_station, write_network, make_zip

NAN = float("nan")
BUSY_STATION = 7

STATIONS = [
    # On both sides of the date line, including two stations with identical coordinates.
    make_station(-3, -54.8, 179.95, area="Isles", interval_minutes=60),
    make_station(0, -54.8, -179.95, area="Isles", interval_minutes=180),
    make_station(1, -54.7, 180.0, area="isles", interval_minutes=None),
    make_station(2, -54.7, 180.0, area="Isles", interval_minutes=0),
    make_station(BUSY_STATION, -54.5, -179.6, area="Isles", interval_minutes=5),
    # At or near the North Pole.
    make_station(10, 90.0, 0.0, area="unknown", interval_minutes=-5),
    make_station(11, 89.9, 120.0, area=None, interval_minutes=2**31 - 1),
    make_station(2**62, 89.85, -100.0, area="Pôle", interval_minutes=60),
    # Missing or invalid coordinates, or no readings.
    make_station(20, None, 10.0, area="Pôle", interval_minutes=60),
    make_station(21, NAN, NAN, area="", interval_minutes=720),
    make_station(22, 91.0, 181.0),
    make_station(23, 0.0, 0.0),
]
REPORTING_STATION_IDS = [-3, 0, 1, 2, BUSY_STATION, 10, 11, 2**62, 20, 21, 999, None]

# Covers year boundaries, DST transitions, a leap day and summer periods.
DAYS_BY_PERIOD_START = {
    datetime(2022, 12, 29): 5,
    datetime(2023, 3, 11): 2,
    datetime(2023, 6, 28): 6,
    datetime(2023, 11, 4): 2,
    datetime(2023, 12, 29): 6,
    datetime(2024, 2, 28): 3,
    datetime(2024, 6, 20): 14,
}

INVALID_TIMESTAMPS = [
    None,
    "",
    "null",
    "2023-02-30 10:00:00.000 +0100",
    "2023-05-01 24:00:00",
    "2023-05-01 10:00:60Z",
    "2023-05-01 10:00:00.000 +1801",
    "2023-05-01 10:00",
    "2023-05-01 10:00:00\n",
    "clock unset",
]
REMARKS = [
    "",
    " ",
    "NA",
    'said "ok", left',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\\",
    '\\"',
    " 点検 ",
    "#1",
]
NONSTANDARD_PRECIP_TYPES = [
    "Rain",
    "rain ",
    "grésil",
    "SNOW",
    "\U0001f327",
    "ｒ",
    None,
    *MISSING_TOKENS,
]
ERROR_CODES = {
    "temperature_c": [-9999.0, 85.0, 80.0, -80.0, -0.0, 0.0],
    "humidity": [-0.25, 55.0, 0.0, 1.0],
    "wind_speed_kmh": [-1.0, 0.0, 5.4, 61.6, 117.4, 200.0],
    "pressure_millibars": [0.0, -0.0],
    "wind_bearing_deg": [-1.0, 360.0, 360.5, NAN, None],
}


def write_empty_network(folder: Path) -> None:
    write_network(folder)


def write_edge_case_network(folder: Path, seed: int = 5) -> None:
    rng = random.Random(seed)
    observations = [
        row
        for station_id in REPORTING_STATION_IDS
        for row in _generate_series(rng, station_id)
    ]
    readings = _simulate_arrivals(rng, observations)
    archives, csv_files = _generate_deliveries(rng, readings)
    write_network(
        folder,
        readings=readings,
        stations=STATIONS,
        revisions=_generate_revisions(rng, observations),
        archives=archives,
        csv_files=csv_files,
    )


def format_timestamp_randomly(rng: random.Random, instant: datetime) -> str:
    """Format a UTC timestamp using a random offset and a random supported format."""
    offset_minutes = rng.choice([0, 0, 60, 120, -210, 345, 18 * 60, -18 * 60])
    local_time = instant + timedelta(minutes=offset_minutes)
    include_millis = local_time.microsecond or rng.random() < 0.5
    text = local_time.isoformat(
        rng.choice("  T"), "milliseconds" if include_millis else "seconds"
    )
    hours, minutes = divmod(abs(offset_minutes), 60)
    zone = f"{'-' if offset_minutes < 0 else '+'}{hours:02}{rng.choice(['', '', ':'])}{minutes:02}"
    zone = rng.choice([zone, "Z", ""]) if offset_minutes == 0 else zone
    return rng.choice(["", "", "", "  "]) + text + rng.choice(["", " ", " "]) + zone


def _generate_series(rng: random.Random, station_id: int | None) -> list[dict]:
    rows = []
    for start, days in DAYS_BY_PERIOD_START.items():
        instant = start
        while instant < start + timedelta(days=days):
            rows.append(
                {
                    "station_id": station_id,
                    "instant": instant,
                    **_generate_weather(rng, instant),
                }
            )
            if station_id == BUSY_STATION:
                instant += timedelta(milliseconds=rng.randrange(1, 45 * 60_000))
            else:
                instant += timedelta(hours=rng.choice([1, 1, 1, 2, 3, 3, 4, 6, 7, 30]))
    rows.append({**rows[0], "instant": datetime(2020, 1, 1 + len(rows) % 9, 0, 30)})

    for name in ("temperature_c", "pressure_millibars"):
        for run_length in (5, 6, 9, 150 if station_id == BUSY_STATION else 14):
            run_start = rng.randrange(len(rows) // 2)
            for row in rows[run_start : run_start + run_length]:
                row[name] = rows[run_start][name]
    if station_id == 21:
        rows = [{**row, "visibility_km": None, "humidity": 0.75} for row in rows]
    return rows


def _generate_weather(rng: random.Random, instant: datetime) -> dict:
    is_heat_wave = datetime(2024, 6, 29) <= instant < datetime(2024, 7, 2)
    seasonal_mean = (
        8 - 11 * math.cos(instant.timetuple().tm_yday / 58) + 25 * is_heat_wave
    )
    temperature = round((seasonal_mean + rng.gauss(0, 2)) * 16) / 16
    wind_speed = round(
        rng.uniform(50, 90) if instant.day == 30 else rng.uniform(0, 40), 1
    )
    values = {
        "precip_type": "snow" if temperature + rng.gauss(0, 2) < 0 else "rain",
        "temperature_c": temperature + rng.choices([0, 14, -14], [60, 1, 1])[0],
        "apparent_temperature_c": round(
            temperature - wind_speed / 10 + rng.gauss(0, 0.2), 2
        ),
        "humidity": round(rng.uniform(0.3, 1), 2),
        "wind_speed_kmh": wind_speed,
        "visibility_km": round(rng.uniform(0, 6), 1),
        "pressure_millibars": round(rng.gauss(1012, 5), 1),
        "wind_bearing_deg": rng.randrange(32) * 11.25,
        "remarks": rng.choice(REMARKS) if rng.random() < 0.1 else None,
    }
    for name, codes in ERROR_CODES.items():
        if rng.random() < 0.012:
            values[name] = rng.choice(codes)
    for name in MEASURES:
        if rng.random() < 0.06:
            values[name] = rng.choice([None, NAN])
    if rng.random() < 0.25:
        values["precip_type"] = rng.choice(NONSTANDARD_PRECIP_TYPES)
    return values


def _simulate_arrivals(rng: random.Random, observations: list[dict]) -> list[dict]:
    """Simulate late and early arrivals, with duplicates, corrections and invalid timestamps."""
    corrections = [
        {"temperature_c": None},
        {"temperature_c": 3.5},
        {"remarks": "checked"},
        {},
        {},
    ]
    arrivals = observations + [
        row | rng.choice(corrections) for row in rng.sample(observations, 400)
    ]
    rng.shuffle(arrivals)
    delays = [
        -7200,
        0,
        0.000001,
        90.5,
        600,
        3600,
        3600.000001,
        48 * 3600,
        48 * 3600 + 1,
        2e7,
    ]
    readings = [
        {
            **row,
            "obs_id": obs_id,
            "formatted_date": (
                rng.choice(INVALID_TIMESTAMPS)
                if rng.random() < 0.02
                else format_timestamp_randomly(rng, row["instant"])
            ),
            "received_at": row["instant"] + timedelta(seconds=rng.choice(delays)),
        }
        for obs_id, row in enumerate(arrivals, start=-5)
    ]
    return readings + rng.sample(readings, 150) + [readings[0]] * 300


def _generate_revisions(rng: random.Random, observations: list[dict]) -> list[dict]:
    targets = rng.sample(observations, 60)
    targets += [
        {**row, "instant": row["instant"] + timedelta(days=45)} for row in targets[:8]
    ]
    change_kinds = ["replace"] * 5 + ["withdraw"] * 3 + ["REPLACE", None]
    issue_times = [
        datetime(2024, 1, 5),
        datetime(2024, 6, 30, 23, 59),
        datetime(2024, 7, 1),
    ]
    revisions = [
        {
            **{name: rng.choice(observations)[name] for name in CONDITIONS},
            "revision_id": revision_id,
            "station_id": row["station_id"],
            "formatted_date": (
                format_timestamp_randomly(rng, row["instant"])
                if revision_id % 15
                else "soon"
            ),
            "change_kind": rng.choice(change_kinds),
            "issued_at": rng.choices(issue_times, [10, 10, 1])[0],
        }
        for revision_id, row in enumerate(rng.choices(targets, k=160))
    ]
    # Late revisions withdraw all the isolated 2020 readings, leaving their month empty.
    revisions += [
        {
            "revision_id": 1000 + index,
            "station_id": row["station_id"],
            "formatted_date": format_timestamp_randomly(rng, row["instant"]),
            "change_kind": "withdraw",
            "issued_at": datetime(2024, 9, 1),
        }
        for index, row in enumerate(
            row for row in observations if row["instant"].year == 2020
        )
    ]
    return revisions + revisions[:10]


def _generate_deliveries(
    rng: random.Random, readings: list[dict]
) -> tuple[list[dict], list[dict]]:
    """Generate ZIP and CSV files whose records pass daily validation; some files are deliberately corrupt."""
    in_range = [
        row
        for row in readings
        if not abs(row["temperature_c"] or 0) > 80
        and not abs((row["humidity"] or 0) - 0.5) > 0.5
    ]

    def make_csv() -> str:
        columns = rng.sample(
            [*RECORD_SCHEMA.names, "Battery (V)", "humidity"], rng.choice([12, 14, 14])
        )
        newline = rng.choice(["\n", "\r\n"])
        rows = rng.sample(in_range, rng.randrange(5, 60))
        dirty_value = rng.choice(
            ["ERR", "12,5", " 7", "1e1", "+.5", "inf", "1d", "0x1p3", "٣"]
        )
        rows[0] = {
            **rows[0],
            "visibility_km": dirty_value,
            "station_id": rng.choice([2**63, "7.0", "+7"]),
        }
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        body = csv_text(rows, columns, lineterminator=newline, quoting=quoting)
        return (
            rng.choice(["", "\ufeff", newline])
            + body
            + rng.choice(["", newline, "x", f"{newline},"])
        )

    duplicate_zip = make_zip({"a.csv": make_csv()})
    uncompressed_zip = make_zip(
        {"a.csv": make_csv(), "notes.txt": "intact"}, zipfile.ZIP_STORED
    )
    zip_payloads = [
        duplicate_zip,
        make_zip(
            {
                "logs/": "",
                "logs/b.CSV": make_csv(),
                "c.csv": make_csv(),
                "notes.txt": make_csv(),
            }
        ),
        None,
        duplicate_zip,
        b"",
        duplicate_zip[:-30],
        uncompressed_zip.replace(b"intact", b"broken"),
        make_zip({"notes.txt": "no data"}),
        make_zip({"empty.csv": "", "header.csv": csv_text([])}),
        make_zip({"latin.csv": "remarks,obs_id\nd\xe9gel,77777\n".encode("latin-1")}),
        make_zip({f"{n}.csv": make_csv() for n in range(6)}, zipfile.ZIP_BZIP2),
        duplicate_zip,
        duplicate_zip[:-30],
    ]
    csv_payloads = [
        *(make_csv() for _ in range(12)),
        None,
        "",
        "\ufeff\r\n",
        csv_text([]),
        make_csv(),
    ]

    def make_delivery(delivery_id: int) -> dict:
        received_at = datetime(2023, 1, 1) + timedelta(days=rng.randrange(700))
        return {
            "delivery_id": delivery_id,
            "file_name": "../dump",
            "received_at": received_at,
        }

    return (
        [
            {**make_delivery(n), "zip_bytes": payload}
            for n, payload in enumerate(zip_payloads, start=-1)
        ],
        [
            {**make_delivery(n), "csv_text": payload}
            for n, payload in enumerate(csv_payloads)
        ],
    )
