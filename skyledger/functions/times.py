"""Parsing the text times of the feeds into UTC instants.

Each parser first checks the exact text shape with a regular expression and
only then casts, so that lenient parsing (extra digits, stray spaces) never
lets a malformed value through, and a bad value gives null instead of an
error under ANSI mode.  Zone-less text is read as UTC by appending ``Z``, so
the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheduled date and time: year-month-day and hour:minute, one or two digits
# for everything but the four-digit year.
_DATE_RE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
_HOUR_MINUTE_RE = r"^([0-9]{1,2}):([0-9]{1,2})\z"
# Gate time: two-digit fields with a UTC offset +HH:MM, -HH:MM, +HHMM, -HHMM or Z.
_GATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:?[0-9]{2})\z"
# Status update time: zone-less, with a required fraction of 1 to 6 digits.
_UPDATED_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}\z"


def _pad2(text: Column) -> Column:
    return F.lpad(text, 2, "0")


def scheduled_instant(date_text: Column | str, time_text: Column | str) -> Column:
    """UTC instant of a 'yyyy-M-d' date and an 'H:m' time, null when unreadable.

    Hour must be 0-23, minute 0-59 and the date must exist; '24:00',
    '09:05:00', '99:99', empty text, spaces or a null part give null.
    """
    d = F.col(date_text) if isinstance(date_text, str) else date_text
    t = F.col(time_text) if isinstance(time_text, str) else time_text
    iso = F.concat(
        F.regexp_extract(d, _DATE_RE, 1), F.lit("-"),
        _pad2(F.regexp_extract(d, _DATE_RE, 2)), F.lit("-"),
        _pad2(F.regexp_extract(d, _DATE_RE, 3)), F.lit("T"),
        _pad2(F.regexp_extract(t, _HOUR_MINUTE_RE, 1)), F.lit(":"),
        _pad2(F.regexp_extract(t, _HOUR_MINUTE_RE, 2)), F.lit(":00Z"),
    )
    ok = d.rlike(_DATE_RE) & t.rlike(_HOUR_MINUTE_RE)
    return F.when(ok, iso.try_cast("timestamp"))


def gate_instant(text: Column | str) -> Column:
    """UTC instant of a gate time carrying a UTC offset; null for anything else.

    '2026-03-01T10:00:00+07:00' and '2026-03-01T10:00:00+0700' are both
    03:00 UTC.
    """
    c = F.col(text) if isinstance(text, str) else text
    with_colon = F.regexp_replace(c, r"([+-][0-9]{2})([0-9]{2})\z", "$1:$2")
    return F.when(c.rlike(_GATE_RE), with_colon.try_cast("timestamp"))


def status_update_instant(text: Column | str) -> Column:
    """UTC instant of a zone-less update time with a 1-6 digit fraction.

    '.5' is 500 milliseconds; text without a fraction gives null.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(_UPDATED_RE), F.concat(c, F.lit("Z")).try_cast("timestamp"))


# Epoch seconds of 9999-12-31T23:59:59Z, the last instant a timestamp holds.
MAX_EPOCH_SECONDS = 253402300799


def epoch_instant(seconds: Column | str) -> Column:
    """Epoch seconds to a UTC instant; null beyond the range of a timestamp."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.when(c.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(c))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_text(ts: Column | str) -> Column:
    """The instant as 'yyyy-MM-dd HH:mm:ss' in UTC; null stays null.

    Built from epoch seconds with integer arithmetic, so neither the session
    time zone nor its daylight-saving changes can shift the text.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    secs = F.unix_seconds(c)
    of_day = F.pmod(secs, F.lit(86400))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(utc_date(c), "yyyy-MM-dd"), F.lit(" "),
        two(F.floor(of_day / 3600)), F.lit(":"), two(F.floor(F.pmod(of_day, F.lit(3600)) / 60)), F.lit(":"),
        two(F.pmod(of_day, F.lit(60))),
    )
