"""Parsing of the feed's free-text time stamps and time-zone-free date arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted form: an ISO-8601 date, optionally `T` or a space and a time (HH:MM, HH:MM:SS or
# HH:MM:SS.fraction), optionally `Z` or an offset +HH:MM / -HH:MM.  No offset means UTC.
ISO_INSTANT = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?\z"
)

_MICROS_PER_DAY = 86_400_000_000


def parse_instant(text: Column | str) -> Column:
    """The instant written in ``text``, or NULL when it is not an accepted ISO-8601 form.

    The text is first checked against ``ISO_INSTANT`` and rewritten into one canonical
    form with an explicit offset, so the result never depends on the session time zone.
    ``try_cast`` then rejects impossible dates (February 30, hour 25) as NULL instead of
    failing the job.
    """
    s = F.col(text) if isinstance(text, str) else text
    ok = s.rlike(ISO_INSTANT)
    date = F.regexp_extract(s, ISO_INSTANT, 1)
    hm = F.regexp_extract(s, ISO_INSTANT, 2)
    sec = F.regexp_extract(s, ISO_INSTANT, 3)
    frac = F.regexp_extract(s, ISO_INSTANT, 4)
    zone = F.regexp_extract(s, ISO_INSTANT, 5)
    canonical = F.concat(
        date,
        F.lit("T"),
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.lit(":"),
        F.when(sec == "", F.lit("00")).otherwise(sec),
        frac,
        F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone),
    )
    return F.when(ok, canonical.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    micros, day = F.unix_micros(t), F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(F.call_function("div", micros - F.pmod(micros, day), day).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    t = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(t)
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, hour))
