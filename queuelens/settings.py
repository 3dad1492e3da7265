"""Shared defaults, which jobs accept as keyword arguments."""

from datetime import datetime, timezone

# Reference timestamp that jobs treat as "now". It is fixed so that reruns are reproducible;
# scheduled runs pass their own value.
AS_OF = datetime(2026, 4, 1, tzinfo=timezone.utc)

# Minimum interval between two stored polls of the same park.
POLL_INTERVAL_SECONDS = 900

# Grace period after park closing for late-arriving measurements.
GRACE_MINUTES = 30

# Minimum measurements per ride required to report on a park-day.
MIN_ROWS_PER_RIDE = 6

# Ride tiers: headliner, popular, family.
TIERS = (1, 2, 3)

# Status of a ride that is open to guests.
OPERATING = "OPERATING"
