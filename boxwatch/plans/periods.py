"""Default job dates, used when the caller does not specify any. A scheduler passes its own."""

from datetime import date

RUN_DATE = date(2025, 3, 21)

# Start date for reports that cover the whole period up to the run date.
PERIOD_START = date(2025, 3, 1)

# The first date in the period with a complete lookback window.
FIRST_FULL_LOOKBACK = date(2025, 3, 7)
