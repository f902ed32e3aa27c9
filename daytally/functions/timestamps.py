"""Parsing of the timestamp texts written by health exports.

An export writes ``2024-03-01 08:00:00 +0800``: the wall clock of the
reading, then its own UTC offset.  The local day of a reading is the date as
written, so the wall clock is never converted to another zone; instants are
only used to measure durations.  Landed exports may carry a fraction of a
second after the seconds (``08:00:00.000000``); it is accepted and kept for
ordering.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daytally.functions.text import col_

# wall clock (hours 00-23, minutes and seconds 00-59), optional fraction,
# then a +HHMM / -HHMM offset of at most 23 hours 59 minutes
HEALTH_TS_RE = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(\.[0-9]{1,9})? "
    r"([+-])([01][0-9]|2[0-3])([0-5][0-9])\z"
)

# ISO form ending in Z, or the export form with a +HHMM or +HH:MM offset
ISO_Z_RE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,9})?Z\z"
OFFSET_TS_RE = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(\.[0-9]{1,9})? "
    r"([+-])([01][0-9]|2[0-3]):?([0-5][0-9])\z"
)


def health_ts_valid(c: Column | str, pattern: str = HEALTH_TS_RE) -> Column:
    """True when the text is a well-formed export timestamp with a real
    calendar date, time and offset; never NULL.

    One regular expression checks the layout and the clock and offset ranges,
    and a date cast rejects impossible days, so validity costs one match.
    """
    c = col_(c)
    return F.coalesce(c.rlike(pattern) & F.substring(c, 1, 10).try_cast("date").isNotNull(), F.lit(False))


def health_ts_fields(c: Column | str) -> Column:
    """The fields of an export timestamp, read at their fixed positions with
    substrings: ``day``, ``tod_ns``, ``wall_s`` and ``instant_s`` (see
    :func:`parse_health_ts`).

    The fields are not guarded by validity; they are meant for rows already
    known to be valid (garbage text gives NULL or meaningless numbers, never
    an error), which keeps the per-row code small where it is filtered first.
    """
    c = col_(c)
    date = F.substring(c, 1, 10).try_cast("date")
    hh = F.substring(c, 12, 2).try_cast("int")
    mi = F.substring(c, 15, 2).try_cast("int")
    ss = F.substring(c, 18, 2).try_cast("int")
    # the offset token is "+HHMM" (or "+HH:MM"): sign, hours after it, minutes last
    tok = F.substring_index(c, " ", -1)
    frac_txt = F.substring(c, 21, F.length(c) - 21 - F.length(tok))
    frac = F.substring(F.concat(frac_txt, F.lit("000000000")), 1, 9).try_cast("long")
    sign = F.when(F.substring(tok, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    oh = F.substring(tok, 2, 2).try_cast("int")
    om = F.substring(tok, -2, 2).try_cast("int")
    sec_of_day = (hh * 3600 + mi * 60 + ss).cast("long")
    wall_s = F.unix_date(date).cast("long") * 86400 + sec_of_day
    return F.struct(
        date.alias("day"),
        (sec_of_day * 1000000000 + frac).alias("tod_ns"),
        wall_s.alias("wall_s"),
        (wall_s - sign * (oh * 3600 + om * 60)).alias("instant_s"),
    )


def parse_health_ts(c: Column | str, pattern: str = HEALTH_TS_RE) -> Column:
    """Parse an export timestamp into a struct.

    Fields: ``valid`` (well formed with a real calendar date, time and offset),
    ``day`` (date as written), ``tod_ns`` (nanoseconds since local midnight),
    ``wall_s`` (wall clock as seconds since 1970-01-01 00:00 of the same
    clock) and ``instant_s`` (seconds since the epoch, offset applied).
    Invalid input gives ``valid = false`` and NULL elsewhere.
    """
    valid = health_ts_valid(c, pattern)
    f = health_ts_fields(c)
    return F.struct(
        valid.alias("valid"),
        *[F.when(valid, f[name]).alias(name) for name in ("day", "tod_ns", "wall_s", "instant_s")],
    )


def written_date(c: Column | str) -> Column:
    """Date as written for ``YYYY-MM-DDTHH:MM:SSZ`` or ``YYYY-MM-DD HH:MM:SS ±HHMM``
    (also ``±HH:MM``) texts with a valid date and time; NULL otherwise."""
    c = col_(c)
    iso = parse_health_ts(F.regexp_replace(c, ISO_Z_RE, "$1 $2:$3:$4$5 +0000"))
    off = parse_health_ts(c, OFFSET_TS_RE)
    return F.when(c.rlike(ISO_Z_RE), iso["day"]).otherwise(off["day"])


def local_day_of_instant(ts: Column | str, offset_minutes: Column | int) -> Column:
    """Calendar date of an instant seen at a fixed UTC offset, independent of
    the session time zone."""
    off = offset_minutes if isinstance(offset_minutes, Column) else F.lit(offset_minutes)
    micros = F.unix_micros(col_(ts)) + off.cast("long") * 60000000
    return F.date_from_unix_date(F.floor(micros / F.lit(86400000000)).cast("int"))
