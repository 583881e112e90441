"""Define requests in Python and validate request tables for a job."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators.geography import Geography
from gaugeflow.operators.rejects import filter_accepted, fail_on_rejects
from gaugeflow.operators.requests import AREA, CODES, GEOMETRY, REGION, check_requests
from gaugeflow.schemas import REQUESTS_SCHEMA
from gaugeflow.sources.quarantine import quarantine_rejected
from gaugeflow.sources.scratch import materialize
from gaugeflow.sources.tables import create_literal_table
from gaugeflow.vocabulary import RAIN


@dataclass(frozen=True)
class Codes:
    """Selects stations by code."""

    codes: Sequence[str]
    kind: ClassVar[str] = CODES


@dataclass(frozen=True, kw_only=True)
class Area:
    """Selects stations within an inclusive bounding box, given in degrees."""

    south: float
    north: float
    west: float
    east: float
    kind: ClassVar[str] = AREA


@dataclass(frozen=True)
class Region:
    """Selects stations strictly inside a region, given by acronym (``BR`` is the whole country)."""

    region: str
    kind: ClassVar[str] = REGION


@dataclass(frozen=True)
class Layer:
    """Selects stations strictly inside the polygons of a GeoJSON layer."""

    layer: str
    kind: ClassVar[str] = GEOMETRY


@dataclass(frozen=True, kw_only=True)
class Request:
    """A request for one variable at selected stations over a date range; live if ``end`` is None."""

    start: date
    end: date | None = None
    variable: str = RAIN
    station_type: str | None = None
    selection: Codes | Area | Region | Layer | None = None

    def as_row(self) -> dict:
        """Return the request's fields as a dict keyed by request table column."""
        return {
            "start_date": self.start,
            "end_date": self.end,
            "is_live": self.end is None,
            "variable": self.variable,
            "station_type": self.station_type,
            "selection": self.selection
            and {"kind": self.selection.kind, **asdict(self.selection)},
        }


def build_request_table(
    spark: SparkSession, experiment: str, requests: Mapping[str, Request]
) -> DataFrame:
    """Build a DataFrame of an experiment's named requests, assigning IDs in the order given."""
    rows = [
        {
            "request_id": request_id,
            "experiment": experiment,
            "request_name": name,
            **request.as_row(),
        }
        for request_id, (name, request) in enumerate(requests.items(), 1)
    ]
    return create_literal_table(spark, REQUESTS_SCHEMA, rows)


def validate_and_resolve_requests(
    requests: DataFrame,
    geography: Geography,
    today: date,
    folder: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Validate and resolve requests, returning the valid ones.

    Invalid requests fail the job in ``strict`` mode. Otherwise they are quarantined under
    ``folder``, if given.
    """
    checked_requests = materialize(check_requests(requests, geography, today))
    if strict:
        fail_on_rejects(checked_requests)
    elif folder is not None:
        quarantine_rejected(checked_requests, folder, "requests")
    return filter_accepted(checked_requests)
