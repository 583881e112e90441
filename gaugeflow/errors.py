"""Exceptions raised by the jobs."""


class GaugeflowError(Exception):
    """Base class for all gaugeflow exceptions."""


class ValidationError(GaugeflowError, ValueError):
    """Raised when a request, record or argument is invalid."""


class InventoryError(GaugeflowError):
    """Raised when no usable station inventory is available."""
