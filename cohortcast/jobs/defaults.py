"""Default parameters of the named jobs, in one place.

The daily job's clock is always an argument; these are the values a job uses when the caller
gives none.
"""

import datetime as dt

# Run date of single-date jobs.
RUN_DATE = dt.date(2024, 2, 6)
# Inclusive run-date range of multi-date jobs (backfill, journeys, volume monitoring).
FIRST_RUN_DATE = dt.date(2024, 1, 1)
LAST_RUN_DATE = dt.date(2024, 4, 19)
# Local time of day the daily job starts.
RUN_TIME = dt.time(5, 16)
# Start time of the daily job when a job runs it once.
DAILY_AS_OF = dt.datetime(2024, 3, 31, 5, 16)
# Days replayed by the long-running loop.
LOOP_FIRST_DAY = dt.date(2024, 3, 30)
LOOP_LAST_DAY = dt.date(2024, 4, 5)
# Day offset of the single-offset eligible-lines job.
DAY_OFFSET = 1
# Day offsets of the activation-cohort job.
COHORT_OFFSETS = (1, 2, 3, 4, 5, 12, 19)
ZONE = "America/Santiago"


def as_of_for(run_date: dt.date) -> dt.datetime:
    """The daily job's start time on a run date."""
    return dt.datetime.combine(run_date, RUN_TIME)
