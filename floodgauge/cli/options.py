"""Subcommand registration and shared CLI options."""

import argparse
import json
import math
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession

from floodgauge.analysis.commands import Targets
from floodgauge.policy import DEFAULT_POLICY, MAX_WINDOW, THRESHOLDS, Policy

Handler = Callable[[SparkSession, argparse.Namespace], None]


class Option(NamedTuple):
    """The arguments for one ``add_argument`` call."""

    flag: str
    settings: dict


class Command(NamedTuple):
    """A subcommand whose name and help text come from its handler's name and docstring."""

    run: Handler
    options: tuple[Option, ...]

    def add_to(self, subparsers) -> None:
        """Register the command with an ``argparse`` subparser collection."""
        name = self.run.__name__.replace("_", "-")
        doc = self.run.__doc__
        parser = subparsers.add_parser(
            name, help=doc, description=doc, allow_abbrev=False
        )
        parser.set_defaults(run=self.run)
        for flag, settings in self.options:
            parser.add_argument(flag, **settings)


class CommandRegistry(list):
    """A list of subcommands registered with the ``add`` decorator."""

    def add(self, *options: Option) -> Callable[[Handler], Handler]:
        """Register the decorated function as a subcommand with the given options."""

        def register(handler: Handler) -> Handler:
            self.append(Command(handler, options))
            return handler

        return register


def required(flag: str, text: str, **settings) -> Option:
    """Create a required option."""
    return Option(flag, {"required": True, "help": text, **settings})


def optional(flag: str, text: str, default=None, **settings) -> Option:
    """Create an option with a default value."""
    help_text = text if default is None else f"{text} (default: %(default)s)"
    return Option(flag, {"default": default, "help": help_text, **settings})


def finite_number(text: str) -> float:
    """Parse a numeric argument, rejecting NaN and infinity."""
    if not math.isfinite(number := float(text)):
        raise ValueError(text)
    return number


def positive_number(text: str) -> float:
    """Parse an argument as a finite number greater than zero."""
    if (number := finite_number(text)) <= 0:
        raise ValueError(text)
    return number


def window_length(text: str) -> int:
    """Parse a window length of 1 to ``MAX_WINDOW`` samples."""
    if not 1 <= (length := int(text)) <= MAX_WINDOW:
        raise ValueError(text)
    return length


def descriptor_file(path: str) -> dict:
    """Load and validate a task descriptor from a local JSON file."""
    try:
        return Targets(json.loads(Path(path).read_text(encoding="utf-8"))).replica
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def policy_from_args(args: argparse.Namespace) -> Policy:
    """Build a policy from the parsed ``POLICY_OPTIONS``."""
    return Policy(**{name: getattr(args, name) for name in (*THRESHOLDS, "window")})


def _threshold_option(name: str, text: str, arg_type: Callable = int) -> Option:
    return optional(f"--{name}", text, getattr(DEFAULT_POLICY, name), type=arg_type)


POLICY_OPTIONS = (
    _threshold_option(
        "low_in", "inbound bytes per second below which a replica is released"
    ),
    _threshold_option(
        "high_in", "inbound bytes per second above which a replica is started"
    ),
    _threshold_option(
        "baseline", "inbound bytes per second below which a host is idle"
    ),
    _threshold_option(
        "ratio_inout", "in/out ratio above which high load is an attack", finite_number
    ),
    _threshold_option(
        "tolerate", "samples in a window that may meet a test without effect"
    ),
    _threshold_option(
        "window", "latest samples over which votes are taken", window_length
    ),
)

NETWORK = required("--network", "Parquet table of network samples")
STATS = required("--stats", "Parquet table of container stats")
LABELS = required("--labels", "Parquet table of the label log")
EVENTS = required("--events", "Parquet table of the scheduler's task events")
NODES = required("--nodes", "Parquet table of the host inventory")
TASKS = required("--tasks", "Parquet table of the task catalog")
PAYLOADS = required("--payloads", "Parquet table of saved store responses")
OUTPUT = required("--output", "folder for the results")
