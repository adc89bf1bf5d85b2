"""Parse text lines into records and format records as text lines.

A lines DataFrame has a string column ``line``. Its other columns, such as ``line_id`` and
``file_name``, are passed through.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    nullif,
    posexplode_outer,
    size,
)

from placemill.functions.columns import ColumnOrName
from placemill.functions.formatting import (
    format_fixed_decimals,
    join_fields,
    sanitize_field,
)
from placemill.functions.parsing import (
    parse_integer,
    parse_number,
    split_fields,
    split_lines,
)

FIELDS_COLUMN = "_fields"


@dataclass(frozen=True)
class RecordLayout:
    """The declared schema of a delimited file, whose fields are read by position.

    ``types`` maps the field names, in order, to ``string``, ``int``, ``bigint`` or ``double``.
    ``titles`` are the header values. Concatenated files can contain headers anywhere, so a header
    is any line whose ``marker`` field equals that field's title.
    """

    types: Mapping[str, str]
    sep: str = ","
    titles: Sequence[str] = ()
    marker: str | None = None

    @property
    def names(self) -> list[str]:
        """The field names in file order."""
        return list(self.types)

    def field(self, name: str) -> Column:
        """Return a field's text from :func:`with_fields` output; null if the line is too short."""
        return get(FIELDS_COLUMN, self.names.index(name))

    def is_header(self) -> Column:
        """Return a predicate matching header lines in :func:`with_fields` output."""
        if self.marker is None:
            return lit(False)
        return self.field(self.marker).eqNullSafe(
            self.titles[self.names.index(self.marker)]
        )

    def is_record(self) -> Column:
        """Return a predicate matching non-header lines that have every field."""
        return (size(FIELDS_COLUMN) >= len(self.types)) & ~self.is_header()


# Schema and header values of a city file.
CITY_LAYOUT = RecordLayout(
    types={
        "country": "string",
        "city": "string",
        "accent_city": "string",
        "region_code": "string",
        "population": "bigint",
        "latitude": "double",
        "longitude": "double",
    },
    titles=(
        "Country",
        "City",
        "AccentCity",
        "Region",
        "Population",
        "Latitude",
        "Longitude",
    ),
    marker="region_code",
)

# Schema of a region file, which has no header.
REGION_LAYOUT = RecordLayout(
    {"country": "string", "region_code": "string", "region_name": "string"}
)


def with_fields(lines_df: DataFrame, sep: str = ",") -> DataFrame:
    """Split each line into an array of fields, added as the column ``FIELDS_COLUMN``.

    The array is produced by a single-row generator. With a plain projection, the optimizer would
    inline the split into every downstream filter and evaluate it several times per line.
    """
    return lines_df.withColumn(FIELDS_COLUMN, explode(array(split_fields("line", sep))))


def drop_malformed(
    lines_df: DataFrame, layout: RecordLayout = CITY_LAYOUT
) -> DataFrame:
    """Drop header lines and lines with too few fields."""
    return (
        with_fields(lines_df, layout.sep).filter(layout.is_record()).drop(FIELDS_COLUMN)
    )


def split_records(lines_df: DataFrame, layout: RecordLayout = CITY_LAYOUT) -> DataFrame:
    """Filter to records and add their fields as raw string columns. Extra fields are ignored."""
    return (
        with_fields(lines_df, layout.sep)
        .filter(layout.is_record())
        .select(
            *lines_df.columns,
            *[layout.field(name).alias(name) for name in layout.names],
        )
    )


def coerce_numeric(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse string columns as ``int``, ``bigint`` or ``double``; invalid values become null."""
    parsed_cols = {}
    for name, sql_type in types.items():
        if sql_type in ("int", "bigint"):
            parsed_cols[name] = parse_integer(name, sql_type)
        elif sql_type == "double":
            parsed_cols[name] = parse_number(name)
        else:
            raise ValueError(f"{name}: cannot read a number of type {sql_type!r}")
    return df.withColumns(parsed_cols)


def parse_records(lines_df: DataFrame, layout: RecordLayout = CITY_LAYOUT) -> DataFrame:
    """Filter to records and add their fields with the declared types. Empty fields become null."""
    numeric_types = {
        name: sql_type
        for name, sql_type in layout.types.items()
        if sql_type != "string"
    }
    string_cols = {
        name: nullif(col(name), lit(""))
        for name in layout.names
        if name not in numeric_types
    }
    return coerce_numeric(split_records(lines_df, layout), numeric_types).withColumns(
        string_cols
    )


def explode_files(files_df: DataFrame, text_col: str = "file_text") -> DataFrame:
    """Explode a column of file contents into one row per line, with a 0-based ``line_index``."""
    other_cols = [name for name in files_df.columns if name != text_col]
    # A non-outer explode would split every file an extra time just to check that it has lines.
    lines = posexplode_outer(split_lines(text_col)).alias("line_index", "line")
    return files_df.select(*other_cols, lines).filter(col("line").isNotNull())


def format_lines(
    df: DataFrame,
    columns: Sequence[ColumnOrName],
    separators: str | Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Format each row as a ``line``, with one separator or one per gap; pass ``keep`` through."""
    return df.select(*keep, join_fields(columns, separators).alias("line"))


def format_records(
    df: DataFrame,
    layout: RecordLayout = CITY_LAYOUT,
    keep: Sequence[str] = (),
    decimals: int = 7,
) -> DataFrame:
    """Format typed rows as lines that :func:`parse_records` can read.

    The format has no quoting, so separators and line breaks inside strings become spaces.
    """
    formatters = {
        "string": lambda name: sanitize_field(name, layout.sep),
        "double": lambda name: format_fixed_decimals(name, decimals),
    }
    fields = [
        formatters.get(sql_type, col)(name) for name, sql_type in layout.types.items()
    ]
    return format_lines(df, fields, layout.sep, keep)
