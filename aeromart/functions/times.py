"""Calendar and duration arithmetic on TIMESTAMP_NTZ columns.

Spark's `date_trunc` and `timestamp_diff` convert these timestamps through the session time zone,
where daylight saving can shift them by an hour. These helpers avoid that conversion.
"""

import re
from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.columns import ColumnOrName, as_column

# Date format used in printed reports.
REPORT_DATE_FORMAT = "dd-MM-yyyy"


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def day_text(date_col: ColumnOrName) -> Column:
    """Format a date for reports."""
    return F.date_format(date_col, REPORT_DATE_FORMAT)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` in fractional seconds as an exact decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` in fractional minutes as a double."""
    return seconds_between(start, end).cast("double") / 60


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` in seconds, after truncating each timestamp to the second."""
    epoch = F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return (as_column(end) - epoch).cast("long") - (as_column(start) - epoch).cast(
        "long"
    )


def known_zone_or_utc(zone: ColumnOrName) -> Column:
    """Return `zone` if it is an IANA name, else `UTC`. A linear scan, so for dimension tables."""
    zone = as_column(zone)
    return F.when(F.find_in_set(zone, F.lit(_iana_zones())) > 0, zone).otherwise("UTC")


@cache
def _iana_zones() -> str:
    """Return the JVM's IANA zone names, comma-separated, excluding offsets and JVM-only aliases."""
    zone_id_class = getattr(SparkSession.active()._jvm, "java.time.ZoneId")
    jvm_zones = (
        zone_id_class.getAvailableZoneIds().toString()
        + zone_id_class.SHORT_IDS.keySet().toString()
    )
    supported_zones = available_timezones().intersection(
        re.findall(r"[\w/+-]+", jvm_zones)
    )
    if not supported_zones:
        raise RuntimeError(
            "no IANA time zone database was found; install the tzdata package"
        )
    return ",".join(sorted(supported_zones))
