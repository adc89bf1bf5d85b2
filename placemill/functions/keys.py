"""Key normalization, so that key columns compare like delimited text fields."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, upper

from placemill.functions.columns import ColumnOrName, as_column


def key_part(column: ColumnOrName, fold: bool = True) -> Column:
    """Normalize a key column: replace null with ``''`` and upper-case it if ``fold`` is set.

    Whitespace is not trimmed. Unlike nulls, empty strings match each other in joins.
    """
    text = coalesce(as_column(column), lit(""))
    return upper(text) if fold else text
