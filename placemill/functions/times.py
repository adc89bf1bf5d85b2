"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, unix_micros

from placemill.functions.aggregates import integer_quotient
from placemill.functions.columns import ColumnOrName

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp as a bigint of days since the Unix epoch."""
    micros = unix_micros(timestamp)
    micros_per_day = lit(MICROS_PER_DAY)
    return integer_quotient(micros - pmod(micros, micros_per_day), micros_per_day)
