"""A one-bit state machine evaluated with window functions instead of a loop."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from floodgauge.operators.timeline import Timeline


class Switch(NamedTuple):
    """The set (``on``) and reset (``off``) conditions of a latch. Neither may be null.

    Pass ``may_toggle=False`` to skip a step when no row can satisfy both. ``initially`` is the
    state before a key's first row; if it is a column, it must be constant within each key.
    """

    on: Column
    off: Column
    may_toggle: bool = True
    initially: Column | bool = False


def latch(timeline: Timeline, switches: Mapping[str, Switch]) -> Timeline:
    """Add a column per switch with its state before each row.

    A row with exactly one of ``on`` and ``off`` sets or resets the state, and a row with both
    toggles it. The state is therefore the last set or reset value, inverted once per later toggle.
    """
    toggles, set_values, state = {}, {}, {}
    for name, (on, off, may_toggle, initially) in switches.items():
        set_values[name], state[name] = F.when(on != off, on), F.coalesce(
            name, F.lit(initially)
        )
        if may_toggle:
            toggles[f"_{name}_toggles"] = (on & off).cast("int")
            is_inverted = F.col(f"_{name}_toggles") % 2 == 1
            set_values[name] = set_values[name] != is_inverted
            state[name] = state[name] != (is_inverted != (on & off))
    with_toggle_counts = timeline.running_sum(**toggles) if toggles else timeline
    return (
        with_toggle_counts.latest_before(**set_values)
        .with_columns(**state)
        .drop(*toggles)
    )
