"""Run the ready-made jobs from the command line. Each job's keyword arguments are its options."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_origin
from urllib.parse import urldefrag

from gaugeflow.errors import GaugeflowError
from gaugeflow.plans.intake import Area
from gaugeflow.queries.catalog import jobs
from gaugeflow.session import build_session
from gaugeflow.sources.folders import publish
from gaugeflow.sources.providers import FunctionProvider, LiveProvider, Provider
from gaugeflow.sources.soap import SoapClient


def area(text: str) -> Area:
    """Parse a bounding box in the format ``south,north,west,east``."""
    south, north, west, east = map(float, text.split(","))
    return Area(south=south, north=north, west=west, east=east)


def clock_time(text: str) -> datetime:
    """Parse an ISO timestamp, or ``now`` for the current system time."""
    return datetime.now() if text == "now" else datetime.fromisoformat(text)


def provider(text: str) -> Provider:
    """Resolve a provider from ``URL#NAMESPACE`` (a SOAP service) or ``module:name``.

    The name may refer to a provider instance, a zero-argument provider class or factory, or a
    function that has a ``station_code`` parameter and returns readings.
    """
    url, namespace = urldefrag(text)
    if namespace:
        return LiveProvider(SoapClient(url, namespace))
    try:
        resolved = pkgutil.resolve_name(text)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    if not callable(resolved):
        return resolved
    is_fetch_function = "station_code" in inspect.signature(resolved).parameters
    return FunctionProvider(resolved) if is_fetch_function else resolved()


_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: clock_time,
    Area: area,
    Provider: provider,
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="gaugeflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--save", help="write the result to this new folder, not the screen"
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show or save its result.

    A job's default ``now`` is meant for recorded data, so the current system time is used instead
    when a provider is given.
    """
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("save")
    if "now" in options and options["now"] is None:
        default_now = inspect.signature(job).parameters["now"].default
        options["now"] = datetime.now() if options.get("provider") else default_now
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gaugeflow").setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
        if output_dir:
            publish(result, output_dir)
        else:
            result.show()
    except (GaugeflowError, FileExistsError) as error:
        raise SystemExit(f"gaugeflow: {error}") from error


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = f"--{name.replace('_', '-')}"
        arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        if arg_type is bool:
            subparser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            subparser.add_argument(
                flag, type=_ARGUMENT_PARSERS[arg_type], required=True
            )
        elif arg_type in _ARGUMENT_PARSERS:
            subparser.add_argument(
                flag,
                type=_ARGUMENT_PARSERS[arg_type],
                nargs="+" if get_origin(parameter.annotation) is Sequence else None,
                default=None if name == "now" else parameter.default,
                help=f"default: {parameter.default}",
            )
