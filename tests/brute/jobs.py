"""Brute-force reference implementations that give the expected rows for the same-named jobs."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean

from tests.brute import geometry, parsing
from tests.brute.collector import SeriesModel, to_day_ordinals, to_date_ranges
from tests.brute.network import VARIABLES, get_date_range
from tests.helpers import NOW, TODAY


def inventory_from_xml(network, kind="full"):
    return [
        (page.reply_id, position, *row)
        for page, position, row in network.inventory_records(kind)
    ]


def active_inventory_from_xml(network):
    return inventory_from_xml(network, "active")


def daily_series_from_xml(network, method="HidroSerieHistorica"):
    return [
        (reply.seq, ts, reply.station_code, reply.variable, value)
        for reply in network.once("series_replies")
        if reply.method == method
        for ts, value in (parsing.parse_readings(reply) or {}).items()
    ]


def telemetry_from_xml(network):
    return daily_series_from_xml(network, "DadosHidrometeorologicos")


def classify_responses(network):
    for reply in network.once("series_replies"):
        requested_range = reply.start_date, reply.end_date
        result, readings = parsing.classify_reply(reply, *requested_range)
        yield *reply[:3], *requested_range, result, len(readings), *get_date_range(
            readings
        ), reply.fetched_at


def _convert_tag_texts(network, tag_pattern, convert):
    text_counts = Counter()
    for reply in network.once("series_replies"):
        tokens = (reply.payload or "").split("<")[1:]
        for token, next_token in zip(tokens, tokens[1:]):
            name, separator, text = token.partition(">")
            if (
                separator
                and next_token.startswith(f"/{name}>")
                and re.fullmatch(tag_pattern, name)
            ):
                text_counts[text] += 1
    return [(text, count, convert(text)) for text, count in text_counts.items()]


def parse_number(network):
    return _convert_tag_texts(network, "(Chuva|Nivel|Vazao|Cota)[0-9]*", parsing.number)


def parse_timestamp(network):
    return _convert_tag_texts(network, "DataHora", parsing.timestamp)


def state_from_json(network):
    for path, body in network.table("state_files"):
        if document := parsing.parse_state_document(body):
            state, ranges = document
            for position, bounds in list(enumerate(ranges, 1)) or [
                (0, (None, None, None))
            ]:
                yield path, position, *state, *bounds


def _load_imported_states(network):
    imported = {}
    for _, body in network.table("state_files"):
        if document := parsing.parse_state_document(body):
            state, ranges = document
            series = imported[state[:2]] = SeriesModel(*state[2:])
            for start, end, kind in ranges:
                days = series.empty_days if kind == "empty" else series.data_days
                days |= to_day_ordinals(start, end) if start and end else set()
    return imported


def continue_from_state_files(network):
    imported = _load_imported_states(network)
    return [
        (
            *key,
            *series.state,
            len(series.data_days | series.empty_days),
            key in imported,
        )
        for key, series in network.states(initial=imported).items()
    ]


def polygons_from_geojson(network):
    for layer, (epsg, features) in network.layers.items():
        for feature_pos, (name, polygons) in enumerate(features, 1):
            for polygon_pos, rings in enumerate(polygons, 1):
                for ring_pos, ring in enumerate(rings, 1):
                    xs, ys = zip(*ring)
                    bounds = min(xs), max(xs), min(ys), max(ys)
                    yield layer, feature_pos, polygon_pos, ring_pos, name, epsg, len(
                        ring
                    ), *bounds


def refresh_inventory(network):
    for kind in ("full", "active"):
        cached = network.latest_snapshot(kind)
        if cached and NOW - cached[0].fetched_at <= timedelta(hours=168):
            rows = [(*record[3:], record.fetched_at, False) for record in cached]
        else:
            pages = [
                page
                for page in network.table("inventory_replies")
                if page.inventory_kind == kind
            ]
            latest = max(page.fetched_at for page in pages)
            rows = [
                (*row[:-1], latest, True)
                for page, _, row in network.inventory_records(kind)
                if page.fetched_at == latest and row[-1] is None
            ]
        yield from {row[0]: (kind, *row) for row in rows}.values()


def stream_station_catalog(network):
    for kind in ("full", "active"):
        versions_by_code = defaultdict(list)
        for page, position, row in network.inventory_records(kind):
            if row[-1] is None:
                versions_by_code[row[0]].append(
                    (page.fetched_at, page.reply_id, position, row)
                )
        latest = max(
            (max(versions)[0] for versions in versions_by_code.values()), default=None
        )
        for versions in versions_by_code.values():
            last_seen, _, _, row = max(versions)
            yield kind, *row[:5], row[10], min(versions)[
                0
            ], last_seen, last_seen == latest


def select_by_region(network, zone_kind="region"):
    return [
        (name, s.station_code, s.station_type)
        for kind, name in network.zones
        for s in network.table("stations")
        if kind == zone_kind and network.holds(kind, name, s.longitude, s.latitude)
    ]


def select_by_polygon(network):
    return select_by_region(network, "layer")


def select_for_requests(network):
    for r, s in network.demand:
        dates = r.start_date, r.end_date
        yield r.request_id, s.station_code, r.experiment, r.variable, s.station_type, *dates


def coverage_summary(network):
    def get_selector_labels(selection):
        match selection:
            case {"kind": "codes", "codes": codes}:
                return [code.strip(parsing.WHITESPACE) for code in codes]
            case {"kind": "area"}:
                return ["area:{south},{north},{west},{east}".format(**selection)]
            case {"kind": "region", "region": region}:
                return [f"region:{region}"]
            case {"kind": "geometry", "layer": layer}:
                body = dict(network.table("layer_files"))[layer]
                return [f"geometry:{hashlib.sha256(body.encode()).hexdigest()}"]
        return ["all"]

    for experiment in {r.experiment for r in network.requests}:
        requests = [r for r in network.requests if r.experiment == experiment]
        date_range = min(r.start_date for r in requests), max(
            r.end_date for r in requests
        )
        selectors = sorted(
            {label for r in requests for label in get_selector_labels(r.selection)}
        )
        yield experiment, *date_range, sorted(
            {r.variable for r in requests}
        ), selectors, "point:stations"


def _filter_by_date_range(readings, start, end):
    return {
        ts: value for ts, (_, value) in readings.items() if start <= ts.date() <= end
    }


def scan_pool_by_codes(network):
    pool = network.pool()
    selected_keys = {(r.request_id, s.station_code) for r, s in network.demand}
    for r in network.requests:
        for raw_code in (
            r.selection["codes"] if (r.selection or {}).get("kind") == "codes" else ()
        ):
            key = r.request_id, raw_code.strip(parsing.WHITESPACE)
            readings = _filter_by_date_range(
                pool[key[1], r.variable], r.start_date, r.end_date
            )
            first = min(readings, default=None)
            last = max(readings, default=None)
            yield *key, key in selected_keys, len(readings), first, last, readings.get(
                last
            )


def union_stations(network):
    selected = {}
    for r in network.requests:
        kind = "active" if r.is_live and r.station_type == "telemetric" else "full"
        for s in network.selected(r, network.latest_snapshot(kind)):
            selected[r.experiment, s.station_code] = (
                r.request_id,
                s.record_id,
                kind,
                *s[4:],
            )
    return [(*key, *record) for key, record in selected.items()]


def _get_store_observations(network, pool, demand=None):
    return {
        (r.experiment, s.station_code, r.variable, ts): value
        for r, s in (network.demand if demand is None else demand)
        for ts, value in _filter_by_date_range(
            pool[s.station_code, r.variable], *r[3:5]
        ).items()
    }


def union_observations(network):
    return [
        (*key, value)
        for key, value in _get_store_observations(network, network.pool()).items()
    ]


def _sum_finite_positive(values):
    return math.fsum(value for value in values if 0 < value < math.inf)


def _values_differ(left, right):
    return left != right and not (math.isnan(left) and math.isnan(right))


def materialize_stores(network):
    observations = defaultdict(list)
    for (experiment, code, variable, ts), value in _get_store_observations(
        network, network.pool()
    ).items():
        observations[experiment, code].append((variable, ts, value))
    for experiment, s in {(r.experiment, s) for r, s in network.demand}:
        variables, timestamps, values = list(
            zip(*observations[experiment, s.station_code])
        ) or ((), (), ())
        time_range = min(timestamps, default=None), max(timestamps, default=None)
        counts = len(set(variables)), len(timestamps)
        yield experiment, s.station_code, s.name, s.station_type, *counts, *time_range, _sum_finite_positive(
            values
        )


def update_stale_stores(network):
    before = _get_store_observations(network, network.pool())
    after = _get_store_observations(network, network.merge_replies(network.pool()))
    for experiment in {r.experiment for r in network.requests}:
        old_keys, new_keys = (
            [key for key in rows if key[0] == experiment] for rows in (before, after)
        )
        added = sum(key not in before for key in new_keys)
        revised = sum(_values_differ(before[key], after[key]) for key in old_keys)
        yield experiment, len(old_keys), len(
            new_keys
        ), added, revised, added + revised > 0


def _choose_partition_months(demand):
    rows_per_day = Counter()
    for experiment, s in {(r.experiment, s) for r, s in demand}:
        rows_per_day[experiment] += 48 if s.station_type == "telemetric" else 1
    return {
        experiment: next((n for n in (12, 6, 3) if row_count * 31 * n <= 8_000_000), 1)
        for experiment, row_count in rows_per_day.items()
    }


def _group_by_period(observations, partition_months):
    periods = defaultdict(set)
    for key in observations:
        experiment, _, variable, ts = key
        period_start = date(
            ts.year, ts.month - (ts.month - 1) % partition_months[experiment], 1
        )
        periods[experiment, period_start, variable].add(key)
    return periods


def follow_catalog_changes(network):
    catalog = {s.station_code: s for s in network.latest_snapshot("full")}.values()
    demand = [(r, s) for r in network.requests for s in network.selected(r, catalog)]
    pool = network.pool()
    old_months = _choose_partition_months(network.demand)
    new_months = _choose_partition_months(demand)
    before = _group_by_period(_get_store_observations(network, pool), old_months)
    after = _group_by_period(_get_store_observations(network, pool, demand), new_months)
    for period in {*before, *after}:
        old_keys, new_keys = before[period], after[period]
        retained = (
            len(old_keys & new_keys)
            if old_months.get(period[0]) == new_months.get(period[0])
            else 0
        )
        added = len(new_keys) - retained
        removed = len(old_keys) - retained
        yield *period, len(new_keys), added + removed > 0, added, 0, removed


def changed_store_periods(network):
    partition_months = _choose_partition_months(network.demand)
    before = _get_store_observations(network, network.pool())
    after = _get_store_observations(network, network.merge_replies(network.pool()))
    affected_periods = _group_by_period(
        _get_store_observations(network, network.merge_replies(defaultdict(dict))),
        partition_months,
    )
    for period, keys in _group_by_period(after, partition_months).items():
        added = sum(key not in before for key in keys)
        revised = sum(
            key in before and _values_differ(before[key], after[key]) for key in keys
        )
        yield *period, len(keys), period in affected_periods, added, revised


def open_store(network):
    pool = network.pool()
    station_names = {s.station_code: s.name for s in network.table("stations")}
    row_counts = Counter(code for (code, _), readings in pool.items() for _ in readings)
    top_station = min(row_counts, key=lambda code: (-row_counts[code], code))
    for (code, variable), readings in pool.items():
        query_matches = {
            "by_variable": variable == "vazao",
            "by_station": code == top_station,
            "by_both": code == top_station and variable == "chuva",
        }
        for query in filter(query_matches.get, query_matches):
            for row_number, ts in enumerate(sorted(readings), 1):
                yield query, code, variable, ts, readings[ts][
                    1
                ], row_number, station_names.get(code)


def shared_request_demand(network):
    requests_by_series = defaultdict(list)
    for r, s in network.demand:
        requests_by_series[s.station_code, r.variable].append(r)
    for key, requests in requests_by_series.items():
        for start, end in to_date_ranges(
            set().union(*[to_day_ordinals(*r[3:5]) for r in requests])
        ):
            requests_in_range = [r for r in requests if start <= r.start_date <= end]
            requested_days = sum(
                len(to_day_ordinals(r.start_date, r.end_date))
                for r in requests_in_range
            )
            counts = len(requests_in_range), len(
                {r.experiment for r in requests_in_range}
            )
            yield *key, start, end, *counts, requested_days, requested_days - len(
                to_day_ordinals(start, end)
            )


def backfill_worklist(network):
    states = network.states()
    for r, s in network.demand:
        key = s.station_code, r.variable
        if task := states[key].task(r.start_date, r.end_date, r.is_live, NOW):
            yield r.request_id, *key, *task


def route_tasks(network):
    station_types = {s.station_code: s.station_type for s in network.table("stations")}
    for request_id, code, variable, start, end, *_ in backfill_worklist(network):
        if station_types[code] == "telemetric":
            api_call = "DadosHidrometeorologicos", None, variable.title(), start, end
        else:
            next_month = (end.replace(day=1) + timedelta(31)).replace(day=1)
            variable_params = {
                "chuva": ("2", "Chuva"),
                "vazao": ("3", "Vazao"),
            }.get(variable, ("1", "Cota"))
            api_call = (
                "HidroSerieHistorica",
                *variable_params,
                start.replace(day=1),
                next_month - timedelta(1),
            )
        yield request_id, code, variable, *api_call


def collection_report(network):
    fetches_by_request = defaultdict(list)
    for request_id, code, variable, start, end, *_ in backfill_worklist(network):
        fetches_by_request[request_id].append(
            network.answer((code, variable), start, end)
        )
    station_counts = Counter(r.request_id for r, _ in network.demand)
    for r in network.requests:
        fetches = fetches_by_request[r.request_id]
        result_counts = [
            sum(f.result == result for f in fetches)
            for result in ("has_data", "empty", "error")
        ]
        yield *r[:3], station_counts[r.request_id], len(fetches), *result_counts, sum(
            len(f.readings) for f in fetches
        )


def _list_series_keys(network):
    return [
        (s.station_code, variable)
        for s in network.table("stations")
        for variable in VARIABLES
    ]


def incremental_collect(network):
    states, pool = network.states(), network.pool()
    for key in _list_series_keys(network):
        if fetch := network.serve(states, key, date(2020, 1, 1), TODAY, is_live=True):
            merged = (
                _filter_by_date_range(pool[key], date.min, date.max) | fetch.readings
            )
            totals = (
                len(fetch.readings),
                len(merged),
                _sum_finite_positive(merged.values()),
            )
            series = states[key]
            yield *key, *fetch[
                :3
            ], *totals, series.status, series.errors, series.last_data


def forced_refresh_collect(network):
    states, pool = network.states(), network.pool()
    for key in _list_series_keys(network):
        fetch = network.serve(
            states, key, date(2024, 1, 1), TODAY, is_live=False, refresh=True
        )
        change_counts = Counter(
            _values_differ(pool[key][ts][1], value) if ts in pool[key] else None
            for ts, value in (fetch.readings.items() if fetch else ())
        )
        yield *key, fetch.result if fetch else "cooldown", change_counts[
            None
        ], change_counts[True], change_counts[False]


def collect_requests_in_turn(network):
    states = network.states()
    for r, s in network.demand:
        key = s.station_code, r.variable
        if fetch := network.serve(states, key, r.start_date, r.end_date, r.is_live):
            yield r.request_id, *key, *fetch[:3], len(fetch.readings)


def availability_probe(network):
    states = network.states()
    for s in network.table("stations"):
        key = s.station_code, "chuva"
        fetch = network.serve(states, key, date(2024, 1, 21), TODAY, is_live=False)
        yield s.station_code, *(fetch or [None] * 3)[:3], *states[key].state


def regional_rain_run(network):
    states = network.states()
    pool = network.pool()
    start = date(2024, 2, 19)
    for kind, code, name, latitude, longitude, station_type, *_ in refresh_inventory(
        network
    ):
        if (kind, station_type) == ("active", "telemetric"):
            if network.holds("region", "RJ", longitude, latitude):
                fetch = network.serve(
                    states, (code, "chuva"), start, TODAY, is_live=True
                )
                merged = _filter_by_date_range(pool[code, "chuva"], start, TODAY) | (
                    fetch.readings if fetch else {}
                )
                for ts, value in merged.items():
                    if start <= ts.date() <= TODAY:
                        yield code, ts, "chuva", value, name, latitude, longitude


def _simulate_fetch(series, stored_readings, upstream, start, end, is_live, now):
    """Plan one series' task, run it against upstream readings, and return (start, end, result)."""
    task = series.task(start, end, is_live, now)
    if task is None:
        return None, None, None
    readings = _filter_by_date_range(upstream, *task[:2])
    outcome = (*task[:2], "has_data" if readings else "empty")
    series.note(*outcome, *get_date_range(readings), now)
    stored_readings |= readings
    return outcome


def adopt_file_cache(network):
    imported = _load_imported_states(network)
    upstream = network.pool()
    stored = defaultdict(dict)
    for path, code, ts, value in network.table("cached_readings"):
        if path.endswith(".parquet") and ts and value is not None:
            stored[code, path.split("/")[1]][ts] = value
    requested_keys = set(_list_series_keys(network))
    request = date(2022, 7, 1), date(2022, 10, 31), False, datetime(2023, 1, 1)
    for key in requested_keys | imported.keys() | stored.keys():
        series = imported.get(key, SeriesModel())
        cached_count = len(stored[key])
        outcome = (None,) * 3
        if key in requested_keys:
            outcome = _simulate_fetch(series, stored[key], upstream[key], *request)
        totals = len(stored[key]), _sum_finite_positive(stored[key].values())
        checked_days = len(series.data_days | series.empty_days)
        yield *key, key in imported, cached_count, *outcome, *totals, series.status, checked_days


def scheduled_live_runs(network):
    states = defaultdict(SeriesModel)
    stored = defaultdict(dict)
    refreshed_at = datetime.min
    for now in (datetime(2024, 2, day, 12) for day in (12, 17, 20)):
        if now - refreshed_at > timedelta(hours=168):
            inventory = {
                s.station_code: s for s in network.latest_snapshot("active", now)
            }
            refreshed_at = now
        upstream = network.pool(now)
        for code, station in inventory.items():
            if station.station_type == "telemetric":
                request = date(2024, 1, 1), now.date(), True, now
                outcome = _simulate_fetch(
                    states[code], stored[code], upstream[code, "chuva"], *request
                )
                totals = len(stored[code]), _sum_finite_positive(stored[code].values())
                yield now, code, station.name, *outcome, *totals


def upsert_observations(network):
    before = network.pool()
    for key, readings in network.merge_replies(network.pool()).items():
        for ts, (seq, value) in readings.items():
            existing = before[key].get(ts)
            change_type = (
                "inserted"
                if not existing
                else "revised" if _values_differ(existing[1], value) else "unchanged"
            )
            yield *key, ts, value, seq, change_type


def stream_upsert(network):
    pool = network.merge_replies(defaultdict(dict))
    return [
        (*key, ts, value, seq) for key in pool for ts, (seq, value) in pool[key].items()
    ]


def resume_ingest_after_stop(network):
    fetch_log = {row.seq: tuple(row) for row in network.table("fetch_log")}
    pool = network.merge_replies(
        network.pool(),
        [r for r in network.once("series_replies") if r.seq not in fetch_log],
    )
    fetch_log = {
        row[0]: row[:6] + row[7:] for row in classify_responses(network)
    } | fetch_log
    fetch_counts = Counter(row[1:3] for row in fetch_log.values())
    states = network.states(sorted(fetch_log.values()))
    return [
        (*key, *series.state, fetch_counts[key], len(pool[key]))
        for key, series in states.items()
    ]


def _get_valid_values_by_day(network, target_variable, get_day=lambda ts: ts.date()):
    """Group one variable's finite, non-negative values by station and day."""
    daily_values = defaultdict(lambda: defaultdict(list))
    for (code, variable), readings in network.pool().items():
        for ts, (_, value) in readings.items():
            if variable == target_variable and 0 <= value < math.inf and get_day(ts):
                daily_values[code][get_day(ts)].append(value)
    return daily_values


def regional_rain_report(network):
    def get_operational_day(ts):
        cutoff = ts.replace(hour=11, minute=0, second=0, microsecond=0)
        return ts.date() if ts <= cutoff else ts.hour > 11 and ts.date() + timedelta(1)

    rain = _get_valid_values_by_day(network, "chuva", get_operational_day)
    totals = defaultdict(dict)
    for region, code, station_type in select_by_region(network):
        for day, values in rain[code].items() if station_type == "telemetric" else ():
            totals[region, day][code] = round(math.fsum(values), 3)
    for key, totals_by_code in totals.items():
        rain_mm = list(totals_by_code.values())
        wettest_station = min(
            code for code, total in totals_by_code.items() if total == max(rain_mm)
        )
        yield *key, len(rain_mm), sum(total > 0 for total in rain_mm), fmean(
            rain_mm
        ), max(rain_mm), wettest_station


def catchment_daily_rain(network):
    rain = _get_valid_values_by_day(network, "chuva")
    totals = defaultdict(list)
    for position, (_, polygons) in enumerate(network.layers["catchments"][1], 1):
        catchment = geometry.MultiPolygon(polygons)
        for s in network.table("stations"):
            if catchment.holds(s.longitude, s.latitude):
                for day, values in rain[s.station_code].items():
                    totals[position, day].append(math.fsum(values))
    return [
        (*key, len(rain_mm), fmean(rain_mm), max(rain_mm))
        for key, rain_mm in totals.items()
    ]


def baseflow_separation(network):
    for code, daily_values in _get_valid_values_by_day(network, "vazao").items():
        flow = {day: fmean(values) for day, values in daily_values.items()}
        quickflow = {}
        for day in sorted(flow):
            prev_day, quickflow[day] = day - timedelta(1), 0.0
            if prev_day in flow:
                filtered = 0.925 * quickflow[prev_day] + 0.9625 * (
                    flow[day] - flow[prev_day]
                )
                quickflow[day] = sorted([0.0, filtered, flow[day]])[1]
            yield code, day, flow[day], flow[day] - quickflow[day]


def colocated_station_groups(network):
    return geometry.group_colocated_stations(
        [s._asdict() for s in network.table("stations")]
    )
