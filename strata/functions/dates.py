"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed UTC offsets of the zone abbreviations the tweet dates carry.
ZONE_OFFSETS = {
    "UTC": "+00:00",
    "GMT": "+00:00",
    "EST": "-05:00",
    "EDT": "-04:00",
    "CST": "-06:00",
    "CDT": "-05:00",
    "MST": "-07:00",
    "MDT": "-06:00",
    "PST": "-08:00",
    "PDT": "-07:00",
}

_TWEET_DATE = r"^\s*[A-Za-z]{3} ([A-Za-z]{3}) (\d{1,2}) (\d{2}:\d{2}:\d{2}) ([A-Za-z]{3,4}) (\d{4})\s*$"


def parse_tweet_date(text: Column) -> Column:
    """Parse ``EEE MMM dd HH:mm:ss zzz yyyy`` into a UTC instant.

    The weekday is not checked; the zone abbreviation maps to a fixed offset
    (``PDT`` is UTC-7 even outside summer).  Unknown zones and any other form
    give null.  One regex rewrite reorders the fields, a map lookup turns the
    zone into its offset, and a single pattern parse reads the result.
    """
    offsets = F.create_map(*[F.lit(x) for kv in ZONE_OFFSETS.items() for x in kv])
    zone = F.upper(F.regexp_extract(text, _TWEET_DATE, 4))
    offset = F.try_element_at(offsets, zone)
    fields = F.regexp_replace(text, _TWEET_DATE, "$5 $1 $2 $3")
    stamp = F.concat_ws(" ", fields, offset)
    parsed = F.try_to_timestamp(stamp, F.lit("yyyy MMM d HH:mm:ss XXX"))
    return F.when(offset.isNotNull(), parsed)


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
