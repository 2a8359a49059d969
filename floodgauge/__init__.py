"""Telemetry analytics for fleets of DNS servers, on Spark.

The package detects floods, decides when to add or remove a replica, turns experiment logs into
labelled training data, exports metric series and audits the servers' DNS zones.
"""

from floodgauge.policy import Policy
from floodgauge.session import create_session

__all__ = ["Policy", "create_session"]
__version__ = "0.1.0"
