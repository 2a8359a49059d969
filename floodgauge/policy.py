"""Configuration for the controller's voting rules."""

from collections.abc import Callable
from dataclasses import dataclass
from numbers import Real

from pyspark.sql import Column

from floodgauge.schemas import INBOUND, OUTBOUND

THRESHOLDS = ("low_in", "high_in", "baseline", "ratio_inout", "tolerate")
MAX_WINDOW = 2**12 - 1

CustomVote = Callable[[Column], Column]


@dataclass(frozen=True)
class Policy:
    """Metric thresholds and optional custom vote functions.

    A vote passes when more than ``tolerate`` of the latest ``window`` samples meet its condition.
    A threshold is a number, or a Column for per-row values. ``baseline=None`` disables
    the idle vote and ``ratio_inout=None`` disables the attack vote.

    ``scale_up``, ``scale_down`` and ``attack`` override the matching built-in votes. Each receives
    the window as an array of sample structs, oldest first, and returns a Boolean column; null is
    treated as false. The built-in attack vote also requires the active scale-up vote to pass.
    """

    # Defaults: traffic thresholds in bytes per second, the inbound-to-outbound ratio that indicates
    # a flood, and the number of outliers tolerated in a five-sample window.
    low_in: int | Column = 17000
    high_in: int | Column = 30000
    baseline: int | Column | None = 10000
    ratio_inout: float | Column | None = 0.6
    tolerate: int | Column = 2
    window: int = 5

    metric: str = INBOUND
    ratio_to: str = OUTBOUND

    scale_up: CustomVote | None = None
    scale_down: CustomVote | None = None
    attack: CustomVote | None = None

    def __post_init__(self) -> None:
        for name in THRESHOLDS:
            value = getattr(self, name)
            is_disabled = value is None and name in ("baseline", "ratio_inout")
            if not is_disabled and not isinstance(value, (Real, Column)):
                raise ValueError(f"{name} must be a number, not {value!r}")
        if not 1 <= self.window <= MAX_WINDOW:
            raise ValueError(f"window must hold 1 to {MAX_WINDOW} samples")

    @property
    def has_custom_votes(self) -> bool:
        """Whether any custom vote is set, which requires access to the window's samples."""
        return any((self.scale_up, self.scale_down, self.attack))

    @property
    def may_flap(self) -> bool:
        """Whether the scale-up and scale-down votes could both pass for the same window."""
        thresholds = (self.low_in, self.high_in, self.tolerate)
        if self.has_custom_votes or any(
            isinstance(threshold, Column) for threshold in thresholds
        ):
            return True
        return self.low_in > self.high_in or 2 * (int(self.tolerate) + 1) <= self.window


DEFAULT_POLICY = Policy()
