"""Validation rules for names, numeric values and coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from placemill.functions.columns import ColumnOrName, as_column

# Sentinel that some source files use for an unknown population.
SENTINEL = -1

_VALIDITY_RULES = {
    "present": lambda value: value.isNotNull(),
    "positive": lambda value: value >= 1,
    "not_sentinel": lambda value: value != SENTINEL,
    "above_sentinel": lambda value: value > SENTINEL,
}


def has_name(name: ColumnOrName) -> Column:
    """Return true if the name is neither null nor empty. Whitespace-only names are valid."""
    name = as_column(name)
    return name.isNotNull() & (name != "")


def is_valid(
    value: ColumnOrName, rule: str, name: ColumnOrName | None = None
) -> Column:
    """Return true if ``value`` satisfies ``rule`` and ``name``, if given, is not null or empty.

    The rules are ``present``, ``positive`` (at least 1), ``not_sentinel`` (anything but -1) and
    ``above_sentinel`` (greater than -1). Null satisfies none of them.
    """
    if rule not in _VALIDITY_RULES:
        raise ValueError(
            f"unknown validity rule {rule!r}; choose from {sorted(_VALIDITY_RULES)}"
        )
    condition = _VALIDITY_RULES[rule](as_column(value))
    return condition if name is None else condition & has_name(name)


def is_finite(value: ColumnOrName) -> Column:
    """Return true unless the value is null, NaN or infinite."""
    return F.abs(as_column(value).cast("double")) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast the value to double, replacing NaN and infinite values with null."""
    return when(is_finite(value), as_column(value).cast("double"))


def has_valid_coordinates(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Return true if the latitude is in [-90, 90] and the longitude is in [-180, 180]."""
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def has_known_location() -> Column:
    """Return true for valid coordinates other than (0, 0), the sentinel for an unknown location."""
    return has_valid_coordinates() & ((col("latitude") != 0) | (col("longitude") != 0))
