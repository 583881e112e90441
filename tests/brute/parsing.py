"""Reference parsers that process replies, inventories and state documents one at a time."""

import json
import re
from datetime import date, datetime, timedelta
from functools import cache
from xml.dom import minidom
from xml.parsers.expat import ExpatError

WHITESPACE = " \t\r\n"
TIME_FORMATS = (
    "%Y-%m-%d",
    "%Y-%m-%d %H:%M",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%d %H:%M:%S.%f",
)


def number(text):
    try:
        return (
            float(text.strip(WHITESPACE).replace(",", "."))
            if text and text.isascii()
            else None
        )
    except ValueError:
        return None


@cache
def timestamp(text):
    text = (text or "").strip(WHITESPACE).replace("T", " ")
    if not "0000-00-00 00:00:00.000000".startswith(re.sub("[0-9]", "0", text)):
        return None
    for time_format in TIME_FORMATS:
        try:
            return datetime.strptime(text, time_format)
        except ValueError:
            continue
    return None


def parse_flat_records(payload, element):
    """Parse each complete record into a dict of its single-line fields.

    A repeated field takes the value and position of its last occurrence.
    """
    records = []
    for fragment in (payload or "").split(f"</{element}>")[:-1]:
        _, start_tag, content = fragment.partition(f"<{element} diffgr:id=")
        if not start_tag:
            continue
        tokens, fields = content.split("<")[1:], {}
        for token, next_token in zip(tokens, tokens[1:]):
            name, _, text = token.partition(">")
            if next_token.startswith(f"/{name}>") and "\n" not in text:
                fields.pop(name, None)
                fields[name] = text
        records.append(fields)
    return records


@cache
def daily_readings(payload, variable):
    """Return daily values keyed by timestamp, or None if the payload is malformed."""
    prefix = {"chuva": "Chuva", "vazao": "Vazao"}.get(variable, "Cota")
    records = parse_flat_records(payload, "SerieHistorica")
    if not records or "DataHora" not in records[0]:
        return {}
    suffixes = [name[len(prefix) :] for name in records[0] if name.startswith(prefix)]
    if not all(suffix.isdigit() or suffix.endswith("Status") for suffix in suffixes):
        return None
    readings = {}
    for fields in records:
        if "DataHora" not in fields:
            return None
        month = timestamp(fields["DataHora"])
        for name, text in fields.items():
            suffix = name[len(prefix) :]
            if (
                month
                and name.startswith(prefix)
                and suffix.isdigit()
                and number(text) is not None
            ):
                readings[month + timedelta(int(suffix) - 1)] = number(text)
    return readings


@cache
def telemetry_readings(payload, variable):
    """Return telemetry values keyed by timestamp, or None if the payload is malformed."""

    def get_child_elements(node):
        return [
            child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE
        ]

    try:
        document = minidom.parseString(payload)
    except ExpatError:
        return None
    readings = {}
    for table in document.getElementsByTagName("DocumentElement"):
        for row in get_child_elements(table):
            fields = {
                f.tagName: f.firstChild and f.firstChild.nodeValue
                for f in get_child_elements(row)
            }
            ts = timestamp(fields.get("DataHora"))
            value = number(fields.get(variable.title()))
            if ts and value is not None:
                readings[ts] = value
    return readings


def parse_readings(reply):
    """Return all values keyed by timestamp, ignoring the requested dates, or None on error."""
    if reply.error is not None or reply.payload is None:
        return None
    parse = (
        daily_readings if reply.method == "HidroSerieHistorica" else telemetry_readings
    )
    return parse(reply.payload, reply.variable)


def classify_reply(reply, start, end):
    """Return a reply's (result, readings). Only daily readings are filtered to the date range."""
    readings = parse_readings(reply)
    if readings is None:
        return "error", {}
    if reply.method == "HidroSerieHistorica":
        readings = {
            ts: value for ts, value in readings.items() if start <= ts.date() <= end
        }
    return "has_data" if readings else "empty", readings


def is_valid_coordinate(latitude, longitude):
    return (
        None not in (latitude, longitude)
        and abs(latitude) <= 90
        and abs(longitude) <= 180
    )


def parse_station_row(fields, kind):
    """Parse an inventory record into the eleven station columns and a reject reason."""
    code = fields.get("Codigo" if kind == "full" else "CodEstacao")
    code = code and code.strip(WHITESPACE)
    if kind == "full":
        name, raw_coordinates = fields.get("Nome", ""), [
            fields.get(tag, "0") for tag in ("Latitude", "Longitude")
        ]
        station_types = {
            "1": "fluviometrica",
            "2": "pluviometrica",
            None: "pluviometrica",
        }
        is_telemetric = fields.get("TipoEstacaoTelemetrica") == "1"
        station_type = (
            "telemetric"
            if is_telemetric
            else station_types.get(fields.get("TipoEstacao"))
        )
        metadata_tags = "nmEstado nmMunicipio BaciaCodigo SubBaciaCodigo RioNome ResponsavelSigla".split()
    else:
        name, station_type = (
            fields.get("NomeEstacao", "").strip(WHITESPACE),
            "telemetric",
        )
        raw_coordinates = [fields.get("Latitude"), fields.get("Longitude")]
        metadata_tags = [
            None,
            "Municipio-UF",
            "Bacia",
            "SubBacia",
            "NomeRio",
            "Responsavel",
        ]
    coordinates = [number(text) for text in raw_coordinates]
    failures = {
        "blank_code": not code,
        "unknown_type": station_type is None,
        "no_coordinates": kind == "active" and not all(raw_coordinates),
        "bad_coordinates": not is_valid_coordinate(*coordinates),
    }
    reject_reason = next((name for name, failed in failures.items() if failed), None)
    return (
        code,
        name,
        *coordinates,
        station_type,
        *map(fields.get, metadata_tags),
        reject_reason,
    )


def parse_strict_json(body):
    """Parse a JSON string, returning None if it is invalid or uses NaN or Infinity literals."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return None


def parse_state_document(body):
    """Return a document's seven state columns and checked ranges, or None if it is corrupt."""

    def get_string(key):
        return document[key] if isinstance(document.get(key), str) else None

    def parse_date_prefix(value) -> date | None:
        ts = timestamp(value[:10]) if value else None
        return ts and ts.date()

    document = parse_strict_json(body)
    if not isinstance(document, dict) or None in (
        get_string("code"),
        get_string("variable"),
    ):
        return None
    error_count = document.get("consecutive_errors")
    raw_ranges = document.get("checked_ranges")
    state = (
        get_string("code"),
        get_string("variable"),
        "unknown" if get_string("status") is None else get_string("status"),
        error_count if type(error_count) is int else 0,
        parse_date_prefix(get_string("known_data_start")),
        parse_date_prefix(get_string("known_data_end")),
        timestamp(get_string("last_checked")),
    )
    candidates = (
        [item for item in raw_ranges if type(item) is list]
        if type(raw_ranges) is list
        else []
    )
    ranges = [item for item in candidates if list(map(type, item)) == [str] * 3]
    return state, [
        (parse_date_prefix(start), parse_date_prefix(end), kind)
        for start, end, kind in ranges
    ]
