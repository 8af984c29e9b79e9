"""Run timing: formatted instants, elapsed seconds, the Russian duration label and rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

def epoch_second(ts: Column) -> Column:
    """Whole epoch seconds of an instant, rounded down (exact integer arithmetic)."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def _two_digits(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def format_instant(ts: Column) -> Column:
    """The instant as ``dd.MM.yyyy, HH:mm:ss`` in UTC, whatever the session time zone.

    Built from epoch arithmetic (a DATE plus the second of the day), so no time-zone
    conversion, and hence no daylight-saving ambiguity, is involved.
    """
    secs = epoch_second(ts)
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    second_of_day = F.pmod(secs, F.lit(86400))
    return F.concat(
        F.date_format(day, "dd.MM.yyyy"),
        F.lit(", "),
        _two_digits(F.floor(second_of_day / 3600)),
        F.lit(":"),
        _two_digits(F.floor(F.pmod(second_of_day, F.lit(3600)) / 60)),
        F.lit(":"),
        _two_digits(F.pmod(second_of_day, F.lit(60))),
    )


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, rounded down, days included; null if either is null."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def duration_label(seconds: Column) -> Column:
    """'S секунд' below a minute, else 'M минут S секунд' with uncapped minutes."""
    short = F.concat(seconds.cast("string"), F.lit(" секунд"))
    long = F.concat(
        F.floor(seconds / 60).cast("bigint").cast("string"),
        F.lit(" минут "),
        F.pmod(seconds, F.lit(60)).cast("string"),
        F.lit(" секунд"),
    )
    return F.when(seconds < 60, short).otherwise(long)


def rate_per_second(rows: Column, seconds: Column) -> Column:
    """rows / seconds rounded half away from zero to two decimals; null for 0 or null seconds."""
    return F.round(F.try_divide(rows.cast("double"), F.when(seconds != 0, seconds)), 2)
