"""The default as-of timestamp for the predefined queries."""

from datetime import UTC, datetime

# Snapshot timestamp of the sample tables. Every query that uses it accepts an override.
SNAPSHOT_TIME = datetime(2025, 7, 1, tzinfo=UTC)
