"""Reporting clock.

Jobs never read the machine clock: `as_of` (a date) and `now` (a UTC wall
clock timestamp) are arguments.  The shipped snapshot is taken at the
values below, which are the defaults of the runnable jobs in `upkeep.plans`.
"""

import datetime as dt

AS_OF = dt.date(2025, 6, 30)
NOW = dt.datetime(2025, 6, 30, 12, 0, 0)
