"""In-memory sample tables and the derived data shared by the reference jobs."""

import re
from collections import defaultdict, namedtuple
from datetime import datetime
from functools import cache, cached_property

import pyarrow.parquet as pq

from tests.brute import parsing
from tests.brute.collector import SeriesModel
from tests.brute.geometry import MultiPolygon, read_layer, web_mercator
from tests.helpers import NOW, TODAY

VARIABLES = ("chuva", "nivel", "vazao", "cota")
Fetch = namedtuple("Fetch", "start end result readings")


class Network:
    def __init__(self, folder):
        self.folder = folder
        self.table = cache(self._read)
        self.holds = cache(self._holds)

    def _read(self, name):
        """Read a table's rows, sorted by the first column."""
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        row_type = namedtuple("row", table.column_names)
        columns = [column.to_pylist() for column in table.columns]
        return sorted(map(row_type, *columns), key=lambda row: row[0])

    def once(self, name):
        """Return a table's rows, deduplicated on the first column."""
        return list({row[0]: row for row in self.table(name)}.values())

    @cached_property
    def layers(self):
        return {
            f.layer: parsed
            for f in self.table("layer_files")
            if (parsed := read_layer(f.body))
        }

    @cached_property
    def zones(self):
        polygons = defaultdict(list)
        for outline in self.table("region_outlines"):
            rings = [
                [(point["x"], point["y"]) for point in ring] for ring in outline.rings
            ]
            polygons["region", outline.acronym].append(rings)
            polygons["region", "BR"].append(rings)
        for name, (epsg, features) in self.layers.items():
            if epsg in (4326, 4674, 3857):
                polygons["layer", name] = [
                    shape for _, shapes in features for shape in shapes
                ]
        return {key: MultiPolygon(shapes) for key, shapes in polygons.items()}

    def _holds(self, kind, name, longitude, latitude):
        if (kind, name) not in self.zones:
            return False
        if kind == "layer" and self.layers[name][0] == 3857:
            longitude, latitude = web_mercator(longitude, latitude)
        return self.zones[kind, name].holds(longitude, latitude)

    @cached_property
    def requests(self):
        """Valid requests, with the default variable applied and live requests ending today."""
        resolved = [
            r._replace(
                variable=r.variable or "chuva",
                end_date=TODAY if r.is_live else r.end_date,
            )
            for r in self.table("collect_requests")
        ]
        return [
            r
            for r in resolved
            if re.fullmatch(r"[^\W_][\w.-]*", r.experiment, re.ASCII)
            and r.variable in VARIABLES
            and r.station_type in (None, "fluviometrica", "pluviometrica", "telemetric")
            and r.start_date
            and r.end_date
            and r.start_date <= r.end_date <= TODAY
            and self._is_sound(r.selection)
        ]

    def _is_sound(self, selection):
        match selection:
            case {"kind": "codes", "codes": list(codes)} if codes:
                return len(
                    {(c or "").strip(parsing.WHITESPACE) for c in codes} - {""}
                ) == len(codes)
            case {"kind": "area", "south": s, "north": n, "west": w, "east": e}:
                return (
                    None not in (s, n, w, e)
                    and -90 <= s < n <= 90
                    and -180 <= w < e <= 180
                )
            case {"kind": "region", "region": region}:
                return ("region", region) in self.zones
            case {"kind": "geometry", "layer": layer}:
                return any(file.layer == layer for file in self.table("layer_files"))
        return selection is None

    def selected(self, request, stations):
        stations = [
            s for s in stations if request.station_type in (None, s.station_type)
        ]
        match request.selection:
            case {"kind": "codes", "codes": codes}:
                requested_codes = {code.strip(parsing.WHITESPACE) for code in codes}
                return [s for s in stations if s.station_code in requested_codes]
            case {
                "kind": "area",
                "south": south,
                "north": north,
                "west": west,
                "east": east,
            }:
                stations = [s for s in stations if south <= s.latitude <= north]
                return [s for s in stations if west <= s.longitude <= east]
            case {"kind": "region", "region": name}:
                return [
                    s
                    for s in stations
                    if self.holds("region", name, s.longitude, s.latitude)
                ]
            case {"kind": "geometry", "layer": name}:
                return [
                    s
                    for s in stations
                    if self.holds("layer", name, s.longitude, s.latitude)
                ]
        return stations

    @cached_property
    def demand(self):
        """(request, station) pairs in execution order."""
        return [
            (r, s)
            for r in self.requests
            for s in self.selected(r, self.table("stations"))
        ]

    def pool(self, as_of=datetime.max):
        """Return a fresh copy of the latest (seq, value) per series and timestamp."""
        series = defaultdict(dict)
        for row in self.table("observation_pool"):
            if row.datetime and row.value is not None and row.fetched_at <= as_of:
                series[row.station_code, row.variable][row.datetime] = (
                    row.seq,
                    row.value,
                )
        return series

    def merge_replies(self, pool, replies=None):
        for reply in self.once("series_replies") if replies is None else replies:
            readings = pool[reply.station_code, reply.variable]
            for ts, value in parsing.classify_reply(
                reply, reply.start_date, reply.end_date
            )[1].items():
                if ts not in readings or readings[ts][0] <= reply.seq:
                    readings[ts] = reply.seq, value
        return pool

    def states(self, fetch_log=None, initial=()):
        """Rebuild the state of every series by replaying the fetch log."""
        states = defaultdict(SeriesModel, initial)
        for _, code, variable, *outcome in (
            self.once("fetch_log") if fetch_log is None else fetch_log
        ):
            states[code, variable].note(*outcome)
        return states

    @cached_property
    def newest_replies(self):
        return {(r.station_code, r.variable): r for r in self.table("series_replies")}

    def answer(self, key, start, end):
        reply = self.newest_replies.get(key)
        return Fetch(
            start,
            end,
            *(parsing.classify_reply(reply, start, end) if reply else ("empty", {})),
        )

    def serve(self, states, key, start, end, is_live, refresh=False):
        """Plan, simulate and record a request's fetch for one series, or return None if not due."""
        task = states[key].task(start, end, is_live, NOW, refresh)
        if task is None:
            return None
        fetch = self.answer(key, *task[:2])
        states[key].note(*fetch[:3], *get_date_range(fetch.readings), NOW)
        return fetch

    def inventory_records(self, kind):
        """Return (page, position, station columns and reject reason) tuples in inventory order."""
        return [
            (page, position, parsing.parse_station_row(fields, kind))
            for page in self.once("inventory_replies")
            if page.inventory_kind == kind
            for position, fields in enumerate(
                parsing.parse_flat_records(page.payload, "Table"), 1
            )
        ]

    def latest_snapshot(self, kind, as_of=datetime.max):
        """Return the valid records in the latest snapshot of the given kind, in inventory order."""
        rows = [
            row for row in self.table("station_snapshots") if row.inventory_kind == kind
        ]
        latest = max(row.fetched_at for row in rows if row.fetched_at <= as_of)
        return [
            row._replace(station_code=code)
            for row in rows
            if row.fetched_at == latest
            and (code := (row.station_code or "").strip(parsing.WHITESPACE))
            and parsing.is_valid_coordinate(row.latitude, row.longitude)
        ]


def get_date_range(timestamps):
    dates = [ts.date() for ts in timestamps]
    return min(dates, default=None), max(dates, default=None)
