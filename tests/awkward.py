"""Small synthetic input tables covering edge cases. Malformed values are intentional."""

import json
import random
from datetime import timedelta

from tests.support import HALF_HOUR, HEADER, at, make_raw_rows, envelope

METER_IDS = [
    "00000000a1",
    "00000000A1",
    " 00000000a1",
    "0000012345",
    "12345e6789",
    "",
    "mètre",
    "unlisted",
]
# The first is a near match for one registered meter; the second is ambiguous between several.
MALFORMED_METER_IDS = ["12345E6789 ", " 00000000A1"]

INVALID_TIMESTAMPS = [
    None,
    "",
    "N/A",
    "2021-02-30 00:00:00",
    "2021-01-01 24:00:00",
    "2021-01-01 00:00:60",
    "2021-1-1 0:00:00",
    "2021-01-01",
    "2021-01-01 00:00",
    "2021-01-01 00:00:00Z",
    "2021-01-01 00:00:00.5",
    "2021-01-01t00:00:00",
    "\t2021-01-01 00:00:00",
    "2021-01-01 00:00:00\n",
    "0000-00-00 00:00:00",
]
OUTLIER_TIMESTAMPS = [
    "1969-12-31 23:30:00",
    "1970-01-01 00:00:00",
    "1500-03-01 12:10:00",
    "2036-02-07 06:30:00",
]
BOUNDARY_TIMESTAMPS = ["0001-01-01 00:00:00", "9999-12-31 23:30:00"]
EDGE_CASE_VALUES = [
    None,
    None,
    0.0,
    -0.0,
    -1.5,
    50.0,
    50.001,
    999.999,
    1e15,
    0.00012345,
    2.0,
    4.5,
]
INVALID_DATES = [
    "",
    "TBC",
    "2021-02-29",
    "2021-1-1",
    " 2021-01-01",
    "2021-01-01 00:00:00",
    "0000-00-00",
]
DATES = [
    *[
        "2019-12-31",
        "2020-01-01",
        "2020-06-15",
        "2020-12-07",
        "2020-12-21",
        "2020-12-27",
        "2020-12-28",
    ],
    *[
        "2020-12-31",
        "2021-01-01",
        "2021-01-02",
        "2021-01-10",
        "2021-01-31",
        "2021-02-01",
        "9999-12-31",
    ],
]
# Arrival delays at, just before and just after the jobs' deadlines.
DELAYS = [
    timedelta(hours=hours, microseconds=offset)
    for hours in (0, 25, 36, 48, 168, 336)
    for offset in (-1, 0, 1)
]
CUTOFFS = [
    at("2021-01-01"),
    at("2021-01-10 12:00"),
    at("2021-01-15"),
    at("2021-01-16 12:00"),
    at("2021-01-17 12:00"),
]

PRODUCTS = [
    (1, "P1", "Fixed", 0),
    (2, "P2", "Flex", 1),
    (3, "P3", "Fixed", 0),
    (4, "P2", "Flex", 1),
    (5, "P3", "fixed ", 1),
    (6, "P4", None, None),
    (7, "P5", "", 1),
    (8, None, "Draft", 0),
    (9, "p1", 'Éco "50%/50%" ☀', 1),
]
METERPOINTS = [
    ("00000000a1", "North"),
    ("00000000a1", "North"),
    ("00000000A1", "NORTH"),
    (" 00000000a1", "North "),
    ("0000012345", None),
    ("0000012345", "Llŷn/x=%"),
    ("12345e6789", None),
    ("", ""),
    ("", "South"),
    ("mètre", "North"),
    ("mute", "South"),
]


def generate_edge_case_tables(seed):
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    raw_rows = _generate_raw_readings(rng)
    files = _generate_reading_files(rng)
    return {
        "raw_readings": raw_rows,
        "reading_files": files,
        "agreement": _generate_agreements(rng),
        "product": PRODUCTS,
        "meterpoint": METERPOINTS,
        "raw_ingestion_log": _generate_ledger(
            rng, {row[3:6:2] for row in raw_rows} | {file[:2] for file in files}
        ),
        "tariff_rate": _generate_tariff_rates(rng),
        "region_weather": _generate_weather(rng),
    }


def _entries(rng, start):
    meter = rng.choice(METER_IDS)
    scale = rng.choice([0.3, 3.5])
    stuck_value = rng.choice([None, None, 0.0, 2.0])
    readings = []
    for step in range(rng.choice([5, 30, 60, 110])):
        time = start + step * HALF_HOUR
        time_str = rng.choices(
            [
                str(time),
                time.isoformat(),
                f"  {time} ",
                str(time + timedelta(seconds=61)),
                *INVALID_TIMESTAMPS,
                *OUTLIER_TIMESTAMPS,
            ],
            [600, 100, 50, 10]
            + [1] * (len(INVALID_TIMESTAMPS) + len(OUTLIER_TIMESTAMPS)),
        )[0]
        value = round(rng.random() * scale, 3) if stuck_value is None else stuck_value
        value = rng.choice(EDGE_CASE_VALUES) if rng.random() < 0.04 else value
        readings.append(
            (
                time_str,
                value,
                rng.choice([None, *METER_IDS]) if rng.random() < 0.02 else meter,
            )
        )
    corrections = [
        (time, rng.choice([value, *EDGE_CASE_VALUES]), meter)
        for time, value, meter in readings[:2]
    ]
    del readings[20 : 20 + rng.randrange(7)]
    return readings + corrections


def _random_start_time(rng):
    return (
        at("2020-12-06")
        + timedelta(days=rng.randrange(37))
        + rng.choice([0, 0, 40, 47]) * HALF_HOUR
    )


def _generate_raw_readings(rng):
    rows = []
    for i in range(130):
        start = _random_start_time(rng)
        received_at = (
            rng.choice(CUTOFFS[:2]) if i % 15 == 0 else start + rng.choice(DELAYS)
        )
        file_name = f"{rng.choice('aZé')}{rng.randrange(100)}_{i}.json"
        rows += [
            (*reading, file_name, position, received_at)
            for position, reading in enumerate(_entries(rng, start))
        ]
    rows += rng.choices(rows, k=300) + rows[:1] * 200
    rng.shuffle(rows)
    clock_reset_readings = [(time, 1.0, "mètre") for time in BOUNDARY_TIMESTAMPS]
    return [
        *rows,
        *_generate_redeliveries(rows),
        *make_raw_rows(clock_reset_readings, "reset 1.json", "2021-01-02"),
        *make_raw_rows(clock_reset_readings, "reset 2.json", "2021-01-11"),
    ]


def _generate_redeliveries(rows):
    """Return redelivered rows: renamed files (identical or with one value changed) and rows with malformed IDs."""
    file_names = sorted({row[3] for row in rows})
    redelivered = []
    for time, value, meter, file_name, position, received_at in rows:
        if file_name in file_names[:4]:
            redelivered.append(
                (time, value, meter, f"0 copy {file_name}", position, received_at)
            )
        if file_name in file_names[3:5]:
            redelivered.append(
                (
                    time,
                    value if position else 7.5,
                    meter,
                    f"0 edited {file_name}",
                    position,
                    received_at,
                )
            )
        if meter in ("12345e6789", "mètre") and position % 9 == 0:
            redelivered += [
                (time, value, bad_id, f"0 {bad_id} {file_name}", position, received_at)
                for bad_id in MALFORMED_METER_IDS
            ]
    return redelivered


def _generate_reading_files(rng):
    def serialize_reordered_columns(readings):
        header = ["meterpoint_id", "note", "consumption_delta", "interval_start"]
        return envelope(
            [[meter, "x", value, time] for time, value, meter in readings], header
        )

    def serialize_mixed_types(readings):
        other_values = ["ERR", "NaN", True, 2]
        return envelope(
            [
                [time, rng.choice([str(value), *other_values]), meter]
                for time, value, meter in readings
            ]
        )

    valid_serializers = [
        envelope,
        serialize_reordered_columns,
        serialize_mixed_types,
        lambda readings: envelope(readings, indent=2),
        lambda readings: json.dumps(
            {"via": {"data": [1]}, "data": readings, "columns": HEADER}
        ),
    ]
    edge_case_serializers = [
        lambda readings: None,
        lambda readings: "",
        lambda readings: "null",
        lambda readings: envelope([]),
        lambda readings: envelope([], []),
        lambda readings: envelope(readings)[:-9],
        lambda readings: envelope(readings) * 2,
        lambda readings: f"[{envelope(readings)}]",
        lambda readings: envelope([*readings, None]),
        lambda readings: envelope([*readings, readings[0][:2]]),
        lambda readings: envelope({"rows": readings}),
        lambda readings: envelope(readings, ["interval_start", "kwh", "METERPOINT_ID"]),
        lambda readings: envelope(
            [[*reading, reading[2]] for reading in readings], [*HEADER, HEADER[2]]
        ),
        lambda readings: envelope(
            [[*reading, 0] for reading in readings], [*HEADER, 7]
        ),
        lambda readings: envelope(
            [[*reading, 0] for reading in readings], [*HEADER, None]
        ),
    ]
    files = []
    for i, serialize in enumerate(valid_serializers * 10 + edge_case_serializers):
        suffix = {3: ".JSON", 4: ".json.tmp"}.get(i, ".json")
        modified_at = rng.choice(CUTOFFS[2:]) + timedelta(
            microseconds=rng.choice([-1, 0, 1])
        )
        content = serialize(
            _entries(
                rng,
                _random_start_time(rng).replace(
                    year=2020, month=12, day=rng.randrange(28, 32)
                ),
            )
        )
        files.append(
            (
                f"{rng.choice('aZé')}{rng.randrange(100)}_f{i}{suffix}",
                modified_at,
                content,
            )
        )
    return files


def _generate_agreements(rng):
    def sample_date():
        return rng.choices(
            [rng.choice(DATES), None, rng.choice(INVALID_DATES)], [16, 2, 1]
        )[0]

    meters = [
        *METER_IDS[1:],
        METER_IDS[1],
        "mute",
        "gone",
        None,
        *[f"spare{i}" for i in range(6)],
    ]
    accounts = [None, "", "mute", "a1", *[f"A{i}" for i in range(70)]]
    products = ["P1", "P2", "P3", "P4", "P5", "p1", "P9", None]
    agreements = [
        (sample_date(), sample_date(), *map(rng.choice, (meters, products, accounts)))
        for _ in range(110)
    ]
    agreements += [
        *rng.choices(agreements, k=8),
        ("2020-01-01", "TBC", METER_IDS[0], "P1", "A1"),
    ]
    ids = rng.sample([*range(-5, 100), *range(2**40, 2**40 + 50)], len(agreements))
    return [
        (agreement_id, *agreement) for agreement_id, agreement in zip(ids, agreements)
    ]


def _generate_ledger(rng, files):
    def sample_timestamp(written_at):
        return rng.choice(
            [
                str(written_at + timedelta(microseconds=offset))
                for offset in (-1, 0, 10**7)
            ]
            + ["soon"]
        )

    entries = [
        (name, sample_timestamp(written_at))
        for name, written_at in sorted(files)
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]
    return [
        *entries,
        *entries[:3],
        (entries[0][0].upper(), "2021-01-01 00:00:00"),
        ("", "2021-01-01 00:00:00.5"),
    ]


def _generate_tariff_rates(rng):
    def sample_date():
        return rng.choices(
            [rng.choice([*DATES, "2021-01-11"]), None, rng.choice(INVALID_DATES)],
            [12, 3, 1],
        )[0]

    def sample_prices():
        return rng.choices(
            [None, 0.0, -2.5, 9.75, 21.0, 33.33], [1, 3, 3, 9, 9, 9], k=4
        )

    products = ["P1", "P2", "P3", "P4", "p1", "P9", None]
    return [
        (rate_id, rng.choice(products), sample_date(), sample_date(), *sample_prices())
        for rate_id in rng.sample(range(99), 60)
    ]


def _generate_weather(rng):
    days = [
        str((at(f"{year}-12-06") + timedelta(day)).date())
        for year in (2019, 2020)
        for day in range(38)
    ]
    regions = [None, "North", "NORTH", "North ", "Llŷn/x=%", ""]

    def sample_temperature():
        return rng.choices(
            [round(rng.uniform(-5, 18), 1), None, -999.0, -50.0, 50.0, 50.1],
            [30, *[1] * 5],
        )[0]

    return [
        (i, rng.choice(regions), rng.choice(days + INVALID_DATES), sample_temperature())
        for i in range(900)
    ]
