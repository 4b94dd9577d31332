"""Delay arithmetic and the three definitions of "delayed".

* ``label``    -- the provider's actual timeliness text is exactly ``Delayed``;
                  this is the flag stored on flights rows.
* ``estimate`` -- actual gate time is later than the estimated gate time.
* ``schedule`` -- actual gate time minus the scheduled time, in whole minutes
                  truncated toward zero and floored at zero, is positive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELAYED_LABEL = "Delayed"  # the one timeliness text that marks a delay
BASES = ("label", "estimate", "schedule")


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed fractional minutes from ``earlier`` to ``later``; null if either is null."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(60_000_000.0)


def truncated_minutes(minutes: Column | str) -> Column:
    """Whole minutes, truncated toward zero, as a 32-bit integer; null when they do not fit one."""
    return _c(minutes).try_cast("int")


def delayed_by_label(label: Column | str) -> Column:
    """True when the timeliness text equals 'Delayed' exactly; null is false."""
    return _c(label).eqNullSafe(F.lit(DELAYED_LABEL))


def delayed_by_estimate(minutes: Column | str) -> Column:
    """True when the signed delay minutes are positive; null is false."""
    return F.coalesce(_c(minutes) > 0, F.lit(False))


def early_by_estimate(minutes: Column | str) -> Column:
    """True when the signed delay minutes are negative; null is false."""
    return F.coalesce(_c(minutes) < 0, F.lit(False))


def schedule_delay_minutes(actual: Column | str, scheduled: Column | str) -> Column:
    """Whole minutes late against the schedule, floored at 0; 0 when a time is missing or the delay does not fit an integer.

    ``greatest`` skips nulls, so a missing time yields the floor value.
    """
    return F.greatest(F.lit(0), truncated_minutes(minutes_between(actual, scheduled)))
