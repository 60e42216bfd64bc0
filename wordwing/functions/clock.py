"""Convert scheduled hhmm times to timestamps. Assumes one time zone and 1,440 minutes per day."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440
# Four-digit hhmm from 0000 to 2400, where 2400 is midnight at the end of the day.
CLOCK_PATTERN = r"\A(?:(?:[01][0-9]|2[0-3])[0-5][0-9]|2400)\z"


def minute_of_day(time_col: str) -> Column:
    """Parse the hhmm string in ``time_col`` to minutes since midnight, or null if invalid."""
    hours = F.substring(time_col, 1, 2).try_cast("bigint")
    minutes = F.substring(time_col, 3, 2).try_cast("bigint")
    return F.when(F.col(time_col).rlike(CLOCK_PATTERN), hours * 60 + minutes)


def epoch_minute(date_col: str, time_col: str) -> Column:
    """Combine a date column and an hhmm column into minutes since the Unix epoch."""
    return F.unix_date(date_col).cast("bigint") * MINUTES_PER_DAY + minute_of_day(
        time_col
    )


def moment(date_col: str, time_col: str) -> Column:
    """Combine a date column and an hhmm column into a timestamp without time zone."""
    return F.timestamp_add(
        "MINUTE", minute_of_day(time_col), F.col(date_col).cast("timestamp_ntz")
    )


def month_start(date_col: Column | str = "flight_date") -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return F.trunc(date_col, "month").alias("month_start")
