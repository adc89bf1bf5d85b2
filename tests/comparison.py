"""Helpers for comparing a query's result with that of its reference SQL."""

from collections.abc import Iterable
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from placemill.plans import Query
from placemill.sources.tables import SCHEMAS, table_path


def get_reference_sql(query: Query) -> str | None:
    """Return a query's reference SQL from its sibling ``_sql`` module, or None if it has none."""
    module_name = f"{query.__module__}_sql"
    if find_spec(module_name) is None:
        return None
    return getattr(import_module(module_name), query.__name__.upper(), None)


def run_sql(statement: str, folder: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    """Run a SQL statement in in-process DuckDB, with the folder's tables registered as views."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(table_path(folder, name))
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert [_type_name(t) for t in actual.schema.types] == [
        _type_name(t) for t in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"the nulls of {field.name} differ"
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-11, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            differences = [pair for pair in pairs if pair[0] != pair[1]]
            assert not differences[
                :5
            ], f"{field.name} differs in {len(differences)} rows"


def _type_name(arrow_type: pa.DataType) -> str:
    if pa.types.is_timestamp(arrow_type):
        return "timestamp"
    if pa.types.is_list(arrow_type):
        return f"list of {_type_name(arrow_type.value_type)}"
    return str(arrow_type)
