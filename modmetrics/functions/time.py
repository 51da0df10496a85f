"""Time handling: UTC instants from the logs' text and site-local wall clocks.

All instants are ``timestamp_ntz`` holding a UTC wall clock, and local times
are ``timestamp_ntz`` holding the site's wall clock.  Nothing here depends on
``spark.sql.session.timeZone``: zones are named explicitly, and elapsed time
is always measured between UTC values so clock changes cannot distort it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from modmetrics.config import SITE_ZONES

# yyyy-MM-ddTHH:mm:ss at the start of the text (the part the jobs keep).
ISO_SECOND_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_second(received: Column | str) -> Column:
    """True when the text starts with a valid ``yyyy-MM-ddTHH:mm:ss`` time."""
    r = _col(received)
    return r.rlike(ISO_SECOND_PATTERN) & received_utc(r).isNotNull()


def received_utc(received: Column | str) -> Column:
    """UTC instant of an ISO-8601 ``received`` text, cut to whole seconds.

    The first 19 characters are kept and read as UTC: any fraction and any
    offset (even ``+03:00``) are ignored, as the daily jobs have always done.
    NULL or unreadable text gives NULL.
    """
    head = F.replace(F.substring(_col(received), 1, 19), F.lit("T"), F.lit(" "))
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), head.try_cast("timestamp_ntz"))


def zone_of(site: Column | str, zones: Mapping[str, str] = SITE_ZONES) -> Column:
    """IANA zone name of a site code; NULL for any code not in ``zones``."""
    s = _col(site)
    expr = None
    for code, zone in zones.items():
        expr = (F.when(s == code, F.lit(zone)) if expr is None else expr.when(s == code, F.lit(zone)))
    return expr


def site_local_time(utc: Column | str, site: Column | str, zones: Mapping[str, str] = SITE_ZONES) -> Column:
    """Wall clock of a UTC instant on the site's time zone (NULL for unknown sites)."""
    return F.convert_timezone(F.lit("UTC"), zone_of(site, zones), _col(utc))


def wall_micros(ts: Column | str) -> Column:
    """Microseconds of a ``timestamp_ntz`` wall clock since 1970-01-01 00:00:00.

    Built from the clock's fields, so no session time zone takes part (Spark's
    ``timestampdiff`` and casts to ``timestamp`` would apply one).
    """
    t = _col(ts)
    return (
        F.unix_date(F.to_date(t)).cast("bigint") * F.lit(86_400_000_000)
        + (F.hour(t) * 3600 + F.minute(t) * 60).cast("bigint") * F.lit(1_000_000)
        + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("bigint")
    )


def minutes_between(start_utc: Column | str, end_utc: Column | str) -> Column:
    """Whole minutes elapsed between two UTC instants, rounded toward zero."""
    return ((wall_micros(end_utc) - wall_micros(start_utc)) / F.lit(60_000_000)).cast("bigint")


def local_date(local: Column | str) -> Column:
    return F.to_date(_col(local))


def hour_text(ts: Column | str) -> Column:
    """Hour of a wall clock as unpadded text, ``'0'`` to ``'23'``."""
    return F.hour(_col(ts)).cast("string")


def year_text(ts: Column | str) -> Column:
    return F.year(_col(ts)).cast("string")


def month_text(ts: Column | str) -> Column:
    """Month as two-digit text."""
    return F.lpad(F.month(_col(ts)).cast("string"), 2, "0")


def day_text(ts: Column | str) -> Column:
    """Day of month as two-digit text."""
    return F.lpad(F.dayofmonth(_col(ts)).cast("string"), 2, "0")


def utc_instant(utc_wall: Column | str) -> Column:
    """A ``timestamp`` (instant) from a UTC wall clock, whatever the session zone.

    Streaming watermarks need the ``timestamp`` type; the explicit ``Z`` keeps
    the session time zone out of the conversion.
    """
    return F.concat(_col(utc_wall).cast("string"), F.lit("Z")).cast("timestamp")


def utc_wall_clock(instant: Column | str) -> Column:
    """The UTC wall clock (``timestamp_ntz``) of an instant, whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = (F.unix_micros(_col(instant)) / F.lit(1_000_000)).cast("decimal(18,6)")
    return epoch + F.make_dt_interval(secs=seconds)
