"""Default reporting period for the named queries. Override values with keyword arguments."""

from datetime import date, datetime

# Reference timestamp (UTC) used to evaluate freshness and determine "today".
AS_OF = datetime(2025, 10, 28, 6, 30)

# Earlier timestamp used to reconstruct a point-in-time snapshot.
SNAPSHOT_AS_OF = datetime(2025, 10, 22, 6, 0)

# Number of mornings, up to AS_OF, in the quality gate backtest.
BACKTEST_MORNINGS = 14

# Date range to backfill.
BACKFILL_START_DATE = date(2025, 10, 25)
BACKFILL_END_DATE = date(2025, 10, 26)

# Ingest-time cutoffs between incremental batches.
FORECAST_BATCH_CUTOFFS = (datetime(2025, 10, 27),)
AIR_BATCH_CUTOFFS = (datetime(2025, 10, 24),)

# Last build time of the mart in the audited warehouse.
MART_BUILT_AT = datetime(2025, 10, 28)

# Date range for calendar expansion.
CALENDAR_START_DATE = date(2025, 10, 14)
CALENDAR_END_DATE = date(2025, 10, 31)

# Minimum number of micro-batches when replaying a table as a stream, and the bucket count of the
# temporary warehouse it is written to.
STREAM_BATCHES = 3
STREAM_BUCKETS = 4

# Models are trained on the days before this date and evaluated on the rest.
HOLDOUT_START_DATE = date(2025, 10, 23)
