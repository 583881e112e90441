"""Collect, merge, publish and analyse rain and river gauge series with Spark."""

from gaugeflow.errors import GaugeflowError, InventoryError, ValidationError
from gaugeflow.operators.backfill import FetchPolicy
from gaugeflow.operators.geography import Geography
from gaugeflow.plans.collect import Collector
from gaugeflow.plans.experiment import Experiment, Workspace, collect_regional_rain
from gaugeflow.plans.intake import Area, Codes, Layer, Region, Request
from gaugeflow.session import build_session
from gaugeflow.sources.archive import Archive
from gaugeflow.sources.file_cache import FileCache
from gaugeflow.sources.providers import (
    FunctionProvider,
    LiveProvider,
    Provider,
    RecordedProvider,
    TableProvider,
)
from gaugeflow.sources.soap import SoapClient
from gaugeflow.sources.stores import Stores

__all__ = [
    "Archive",
    "Area",
    "Codes",
    "Collector",
    "Experiment",
    "FetchPolicy",
    "FileCache",
    "FunctionProvider",
    "GaugeflowError",
    "Geography",
    "InventoryError",
    "Layer",
    "LiveProvider",
    "Provider",
    "RecordedProvider",
    "Region",
    "Request",
    "SoapClient",
    "Stores",
    "TableProvider",
    "ValidationError",
    "Workspace",
    "build_session",
    "collect_regional_rain",
]
