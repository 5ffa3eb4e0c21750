"""Default values for parameters shared across jobs."""

from datetime import UTC, datetime, timedelta

TIMEZONE = "America/New_York"

# Jobs never read the system clock, so runs are reproducible. Scheduled runs pass their own time.
AS_OF = datetime(2024, 11, 12, tzinfo=UTC)
POLL_CUTOFFS = (AS_OF - timedelta(weeks=4), AS_OF - timedelta(weeks=2))
POLL_INTERVAL = timedelta(seconds=5)

# Maximum difference between ingestion time and capture time for a sighting to count as on time.
ALLOWED_LATENESS = timedelta(seconds=30)

# Sightings with the same sequence number belong to different pings if their gap exceeds this.
REUSE_GAP = timedelta(seconds=10)

PROBE_RETENTION = timedelta(days=30)
HISTORY_RETENTION = timedelta(days=365)
