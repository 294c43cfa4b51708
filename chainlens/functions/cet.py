"""Central European time (CET with its summer time, CEST).

Every expression here is independent of the session time zone: epoch seconds
become a zone-less UTC wall time, which ``convert_timezone`` moves to CET.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZONE = "CET"


def utc_wall_time(epoch_seconds: Column) -> Column:
    """Epoch seconds as a zone-less UTC timestamp."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), epoch_seconds)


def cet_wall_time(epoch_seconds: Column) -> Column:
    """Epoch seconds as zone-less CET/CEST wall-clock time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(ZONE), utc_wall_time(epoch_seconds))


def cet_text(epoch_seconds: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss CET' or '... CEST' by the offset at that instant."""
    utc = utc_wall_time(epoch_seconds)
    local = F.convert_timezone(F.lit("UTC"), F.lit(ZONE), utc)
    summer = F.pmod(F.hour(local) - F.hour(utc), F.lit(24)) == 2
    suffix = F.when(summer, F.lit(" CEST")).otherwise(F.lit(" CET"))
    return F.concat(local.cast("string"), suffix)


def cet_day(epoch_seconds: Column) -> Column:
    """CET calendar day of an instant."""
    return cet_wall_time(epoch_seconds).cast("date")


def cet_day_start(day: Column) -> Column:
    """Epoch seconds of local midnight at the start of a CET day."""
    return F.unix_seconds(
        F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0),
                         F.lit(0), F.lit(ZONE))
    )


def cet_day_end(day: Column) -> Column:
    """Last epoch second of a CET day (next local midnight minus one second);
    days at the clock changes last 23 or 25 hours."""
    return cet_day_start(F.date_add(day, 1)) - F.lit(1)
