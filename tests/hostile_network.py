"""Synthetic station network with far more data quality problems than a real one.

Values, timestamps and coordinates come from short lists, so ties and exact boundaries are common.
The data is skewed: one station holds about a third of the observation pool and of the fetch log.
"""

import json
import random
from datetime import datetime, timedelta

from gaugeflow.vocabulary import (
    DAILY_METHOD,
    STATION_TYPES,
    TELEMETRY_METHOD,
    VARIABLES,
)
from tests.helpers import (
    INF,
    NAN,
    NOW,
    at,
    day,
    fetch,
    make_month_record,
    make_reading,
    make_reply,
    station,
    make_station_record,
    make_xml_tags,
    make_telemetry_payload,
    write_table,
)

STATION_CODES = [
    "007",
    "7",
    "Ä",
    "a/b",
    "𝟘",
    "￮",
    *(f"{number:04d}" for number in range(30)),
]
SKEWED_STATION_CODE = STATION_CODES[0]
NUMBER_TEXTS = ["0", "1,5", "2.5", " 3 ", "nan", "-inf", "-999", "1_0", "1d", "", "x"]
AGES = [
    timedelta(hours=h) for h in (-1, 0, 0.5, 1, 23.9, 24, 72, 168, 719, 720, 1500, 3000)
]


def write_tables(output_dir, seed=0):
    """Generate all input tables and write them to a directory."""
    draw = random.Random(seed)
    builders = {
        "stations": _stations,
        "station_snapshots": _snapshots,
        "inventory_replies": _generate_inventory_pages,
        "observation_pool": _pool,
        "fetch_log": _generate_fetch_log,
        "series_replies": _generate_replies,
        "state_files": _generate_state_files,
        "collect_requests": _generate_requests,
        "region_outlines": _generate_outlines,
        "layer_files": _generate_layers,
        "cached_readings": _generate_cached_readings,
        "survey_layers": lambda _: [],
    }
    for name, build in builders.items():
        rows = list(build(draw))
        if name in (
            "inventory_replies",
            "observation_pool",
            "fetch_log",
            "series_replies",
        ):
            rows += draw.choices(rows, k=len(rows) // 5)
        draw.shuffle(rows)
        write_table(output_dir, name, rows)


def _generate_position(draw):
    edge_cases = [
        (0.0, 0.0),
        (90.0, 0.0),
        (-90.0, 180.0),
        (10.0, 180.0),
        (10.0, -180.0),
    ]
    grid_point = draw.randrange(-24, -19), draw.randrange(-46, -41) + draw.choice(
        [0, 0, 0.002, 0.5]
    )
    return draw.choice(edge_cases) if draw.random() < 0.15 else grid_point


def _stations(draw):
    yield station(SKEWED_STATION_CODE, -23.5, -45.5, "telemetric", basin="1")
    for code in STATION_CODES[1:-2]:
        basin = draw.choice([None, "1", "unknown"])
        yield station(
            code, *_generate_position(draw), draw.choice(STATION_TYPES), basin=basin
        )


def _snapshots(draw):
    base_positions = {code: _generate_position(draw) for code in STATION_CODES}
    for record_id in range(400):
        code = draw.choice(STATION_CODES)
        position = draw.choice(
            [base_positions[code]] * 9
            + [(NAN, 0.0), (None, 1.0), (91.0, 0.0), (1.0, 1.0)]
        )
        yield station(
            draw.choice([code] * 6 + [f" {code}\n", " ", None]),
            *position,
            draw.choice(["telemetric"] * 8 + [None, "pluviometrica"]),
            name=draw.choice([None] * 9 + ["x"]),
            record_id=record_id,
            inventory_kind=(kind := draw.choice(["full", "active"])),
            fetched_at=NOW
            - timedelta(draw.choice([7, 9, 11, 13]), seconds=kind == "full"),
        )


def _generate_inventory_pages(draw):
    def generate_record():
        latitude, longitude = _generate_position(draw)
        fields = {
            **dict.fromkeys(
                ["Codigo", "CodEstacao"], draw.choice([*STATION_CODES, " ", " 7 "])
            ),
            **dict.fromkeys(
                ["Nome", "NomeEstacao"], draw.choice([" a &amp; b", "two\nlines", ""])
            ),
            "Latitude": draw.choice([latitude] * 8 + ["", "nan", "-1,5"]),
            "Longitude": longitude,
            "TipoEstacao": draw.choice("1212 3"),
            "TipoEstacaoTelemetrica": draw.choice("001"),
            "Municipio-UF": "x-RJ",
        }
        sampled_fields = {
            name: text for name, text in fields.items() if draw.random() < 0.93
        }
        return make_station_record(
            draw.choice(["", "", "<Nome/>", "<Nome>again</Nome>"]), **sampled_fields
        )

    for reply_id in range(16):
        payload = "".join(generate_record() for _ in range(12))
        yield {
            "reply_id": reply_id,
            "inventory_kind": ("full", "active")[reply_id % 2],
            "fetched_at": NOW - timedelta(draw.choice([0, 0, 30])),
            "payload": draw.choice([payload] * 5 + [payload[:-40], None]),
        }


def _pool(draw):
    def generate_series(code, variable, count, intervals):
        observed_at, value = NOW + timedelta(hours=2), 1.0
        for _ in range(count):
            observed_at -= draw.choice(intervals)
            if draw.random() < (0.3 if variable == "chuva" else 0.12):
                value = draw.choice(
                    [0.0, 0.0, 0.0, 0.5, 1.0, 25.0, draw.randrange(400) / 4]
                )
            versions = [value] + draw.choice(
                [[]] * 60 + [[None], [NAN], [INF], [-999.0], [9.0, value]]
            )
            for seq, version in zip(
                sorted(draw.sample(range(900), len(versions))), versions
            ):
                timestamp = None if draw.random() < 0.002 else observed_at
                yield make_reading(
                    timestamp, version, seq, code, variable, NOW - draw.choice(AGES)
                )

    daily_intervals = [timedelta(1)] * 200 + [timedelta(2)]
    telemetry_intervals = [timedelta(minutes=30)] * 30 + [
        timedelta(hours=h) for h in (1, 6, 6.5, 24, 24.5, 72)
    ]
    for variable in VARIABLES:
        yield from generate_series(
            SKEWED_STATION_CODE, variable, 2500, telemetry_intervals
        )
    yield from generate_series(
        STATION_CODES[1],
        "nivel",
        200,
        [timedelta(seconds=s) for s in (0.25, 1.5, 1.75, 9)],
    )
    for code in STATION_CODES[2:]:
        for variable in draw.sample(VARIABLES, 3):
            count = draw.choice([0, 1, 2, 40, 40, 120, 120, 450, 2300])
            yield from generate_series(
                code,
                variable,
                count,
                (
                    daily_intervals
                    if count > 200
                    else draw.choice([daily_intervals, telemetry_intervals])
                ),
            )


def _generate_fetch_log(draw):
    for seq in draw.sample(range(900), 600):
        start = draw.choice([draw.randrange(-1500, 50), draw.randrange(1, 50)])
        row = fetch(
            seq,
            draw.choice(["has_data", "empty", "error"]),
            start,
            start + draw.choice([0, 0, 1, 5, 40, 1600]),
            SKEWED_STATION_CODE if draw.random() < 0.33 else draw.choice(STATION_CODES),
            draw.choice(VARIABLES),
            NOW - draw.choice(AGES),
        )
        yield row | draw.choice([{}, {}, {"data_start": None}, {"data_end": day(21)}])


def _generate_replies(draw):
    def generate_month_record(prefix):
        start = draw.choice(
            ["2024-01-01", "2024-02-01 00:00:00", "2024-02-01T14:00", "2024-02-30"]
        )
        tag_names = [f"{prefix}{draw.randrange(33):02d}" for _ in range(25)]
        tag_names += draw.choice(
            [[], [], [f"{prefix}01Status"]] * 3 + [[f"{prefix}Total"]]
        )
        day_tags = "".join(
            make_xml_tags(**{name: draw.choice(NUMBER_TEXTS)}) for name in tag_names
        )
        return make_month_record(
            day_tags, **({} if draw.random() < 0.05 else {"DataHora": start})
        )

    def generate_telemetry_row(tag):
        timestamp = draw.choice(
            [at(draw.randrange(48, 53), draw.randrange(24))] * 9 + ["2024"]
        )
        duplicate_tag = draw.choice(
            [""] * 8 + [f"<{tag}/>", make_xml_tags(**{tag: "1&#44;25"})]
        )
        return (
            make_xml_tags(DataHora=timestamp, **{tag: draw.choice(NUMBER_TEXTS)})
            + duplicate_tag
        )

    for seq in draw.sample(range(1000), 150):
        variable, method = draw.choice(VARIABLES), draw.choice(
            [DAILY_METHOD, TELEMETRY_METHOD]
        )
        if method == DAILY_METHOD:
            prefix = "Cota" if variable == "nivel" else variable.title()
            payload = "".join(
                generate_month_record(prefix) for _ in range(draw.randrange(4))
            )
        else:
            payload = make_telemetry_payload(
                *[
                    generate_telemetry_row(variable.title())
                    for _ in range(draw.randrange(40))
                ]
            )
        yield make_reply(
            seq,
            draw.choice([payload] * 12 + [None, "", payload[:-9], payload + "junk"]),
            method,
            draw.choice(STATION_CODES),
            variable,
            start_date=day(draw.choice([1, 20, 40])),
            end_date=day(draw.choice([40, 51])),
            error=draw.choice([None] * 15 + ["timeout", ""]),
        )


def _generate_state_files(draw):
    ranges = [
        ["2023-12-30", "2024-01-03T09:00", "has_data"],
        ["2024-01-09", "2024-01-02", "empty"],
    ]
    ranges += [
        ["2020-01-01", "2020-02-30", "empty"],
        ["2021-01-01", "2021-01-01", "other"],
    ]
    for file_index in range(80):
        fields = {
            "code": draw.choice([*STATION_CODES, 7]),
            "variable": draw.choice(VARIABLES),
            "status": draw.choice(["active", "error", "", 3, None]),
            "known_data_start": draw.choice(
                ["2019-05-06 junk", "soon", 20190506, None]
            ),
            "known_data_end": draw.choice(["2025-01-01", None]),
            "checked_ranges": draw.choice(
                [draw.choices([*ranges, [1, 2, 3], "abc", []], k=3), {}]
            ),
            "last_checked": draw.choice(
                [datetime(2022, 1, 1, 1, 1, 1, 500).isoformat(), "2022", 1]
            ),
            "consecutive_errors": draw.choice([0, 1, 2, 5, -1, "2", 2.0, True]),
        }
        body = json.dumps(
            {name: value for name, value in fields.items() if draw.random() < 0.95}
        )
        malformed_bodies = [
            body[:-1],
            body + "}",
            f"[{body}]",
            body.replace('"', "'"),
            "",
            "null",
        ]
        yield {
            "file_path": f"meta/{file_index}.json",
            "body": draw.choice([body] * 24 + malformed_bodies),
        }


def _generate_cached_readings(draw):
    for code in [*draw.sample(STATION_CODES, 20), "uncatalogued"]:
        file_name = draw.choice([f"{code}.parquet"] * 4 + [f".{code}.parquet.part"])
        file_metadata = {
            "file_path": f"observations/{draw.choice(VARIABLES)}/{file_name}",
            "station_code": code,
        }
        for timestamp in [
            None,
            *(datetime(2022, 6, 1) + timedelta(n) for n in range(0, 200, 9)),
        ]:
            value = draw.choice([None, NAN, -999.0, 0.5, 77.0])
            yield from [
                file_metadata | {"datetime": timestamp, "value": value}
            ] * draw.randint(1, 2)


def _generate_requests(draw):
    selections = [
        None,
        {"kind": "codes", "codes": [" 007\t", "7", "nobody", STATION_CODES[-1]]},
        {"kind": "codes", "codes": ["7", "7 "]},
        {
            "kind": "area",
            "south": -24.0,
            "north": -22.0,
            "west": -45.5,
            "east": -43.0,
            "layer": "?",
        },
        {"kind": "area", "south": -90.0, "north": 90.0, "west": -180.0, "east": 180.0},
        {"kind": "area", "south": NAN, "north": 1.0, "west": 0.0, "east": 1.0},
        *[{"kind": "region", "region": region} for region in ("BR", "RJ", "SP", "rj")],
        *[
            {"kind": "geometry", "layer": layer}
            for layer in ("catchments", "web", "torn", "lost")
        ],
        {"kind": None},
    ]
    for request_id in range(-3, 45):
        yield {
            "request_id": request_id,
            "experiment": draw.choice(
                ["007", "7", "2024-01-01", "1e3", "a", "A"] * 3 + ["a\n", "_a"]
            ),
            "request_name": "same",
            "start_date": day(draw.choice([-1400, -20, 1, 10, 31, 50, 51])),
            "end_date": draw.choice([day(30), day(49), day(51), day(51), None]),
            "is_live": draw.random() < 0.5,
            "variable": draw.choice([None, "chuva", *VARIABLES]),
            "station_type": draw.choice([None, None, None, *STATION_TYPES]),
            "selection": draw.choice(selections),
        }


def _make_box_ring(west, south, east, north):
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def _generate_outlines(draw):
    polygons = [
        ("RJ", [_make_box_ring(-46, -24, -44, -20)]),
        (
            "SP",
            [
                _make_box_ring(-44, -24, -41, -21)[::-1],
                _make_box_ring(-43.5, -23.5, -42, -22),
            ],
        ),
        ("DF", [_make_box_ring(-43.5, -23.5, -42, -22)]),
        ("RJ", [_make_box_ring(-44, -21, -42, -20)]),
    ]
    for outline_id, (acronym, rings) in enumerate(polygons):
        points = [[{"x": x, "y": y} for x, y in ring] for ring in rings]
        yield {"outline_id": outline_id, "acronym": acronym, "rings": points}


def _generate_layers(draw):
    def make_feature_collection(*geometries, **extra_fields):
        features = [
            {"properties": None, "geometry": geometry} for geometry in geometries
        ]
        return json.dumps(
            {"features": features, "type": "FeatureCollection", **extra_fields}
        )

    def make_polygon(*rings):
        return {"coordinates": rings, "type": "Polygon"}

    diamond = [[-44, -25], [-41, -22], [-44, -19], [-47, -22], [-44, -25]]
    adjacent_boxes = {
        "type": "MultiPolygon",
        "coordinates": [
            [_make_box_ring(-46, -24, -45, -21)],
            [_make_box_ring(-45, -24, -44, -21)],
        ],
    }
    mercator_crs = {"properties": {"name": "EPSG:3857"}}
    bodies = {
        "catchments": make_feature_collection(
            None,
            make_polygon(diamond),
            {"type": "Point", "coordinates": [1, 2]},
            adjacent_boxes,
        ),
        "web": make_feature_collection(
            make_polygon(_make_box_ring(-5.1e6, -3e7, 1e5, -2.4e6)), crs=mercator_crs
        ),
        "plain": make_feature_collection(
            make_polygon(diamond), crs={"properties": {"name": "OGC:1.3:crs84"}}
        ),
        "world": make_feature_collection(
            make_polygon(_make_box_ring(-180, -90, 180, 90))
        ),
        "torn": make_feature_collection(make_polygon(diamond))[:-1],
        "trailing": make_feature_collection(make_polygon(diamond)) + "]",
        "unplaced": make_feature_collection(
            make_polygon(diamond), crs={"properties": {"name": "local"}}
        ),
    }
    return [{"layer": layer, "body": body} for layer, body in bodies.items()]
