"""Helpers to build small source tables and to compare results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ladle.operators.components import EDGES_PER_TASK_SETTING
from ladle.operators.joins import BROADCAST_LIMIT_SETTING
from ladle.operators.slicing import MIN_SLICE_ROWS_SETTING
from ladle.sources.schemas import SCHEMAS

# Force the large-scale code paths: slice even small groups and disable broadcast joins.
LARGE_SCALE_SETTINGS = {
    MIN_SLICE_ROWS_SETTING: "1",
    EDGES_PER_TASK_SETTING: "3",
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def write_file(path, table_name, rows):
    """Write tuples to a Parquet file. Values must follow the source table's column order."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, schema)
    if table_name == "lineitem":
        line_numbers = pa.array(
            [n % 7 or None for n in range(len(records))], pa.int32()
        )
        arrow_table = arrow_table.append_column("l_linenumber", line_numbers)
    pq.write_table(arrow_table, path)


def write_tables(data_dir, **tables):
    """Write all source tables to a directory, creating empty tables for any not provided."""
    for table_name in SCHEMAS:
        write_file(
            Path(data_dir, f"{table_name}.parquet"),
            table_name,
            tables.get(table_name, []),
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query against the source tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in SCHEMAS:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result):
    """Return the rows of a DataFrame or Arrow table as tuples, preserving their order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def fetch_sql_rows(data_dir, sql):
    return collect_tuples(run_sql(data_dir, sql))


def _row_sort_key(row):
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(result, expected, ordered=False):
    """Assert that the result has exactly the expected rows, within floating-point tolerance."""
    actual = collect_tuples(result)
    expected = list(expected)
    if not ordered:
        actual = sorted(actual, key=_row_sort_key)
        expected = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, data_dir, sql, ordered=False):
    """Assert that column names, types and rows match the SQL result; return `df` as Arrow."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names, actual.schema.names
    assert actual.schema.types == expected.schema.types, actual.schema.types
    assert_rows(actual, collect_tuples(expected), ordered)
    return actual


def get_executed_plan(df):
    """Return the physical plan as a string. After an action, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def great_circle_miles(a, b):
    """Return unrounded great-circle miles, using a formula independent of the library's."""
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    dlon = lon_b - lon_a
    sin_angle = math.hypot(
        math.cos(lat_b) * math.sin(dlon),
        math.cos(lat_a) * math.sin(lat_b)
        - math.sin(lat_a) * math.cos(lat_b) * math.cos(dlon),
    )
    cos_angle = math.sin(lat_a) * math.sin(lat_b) + math.cos(lat_a) * math.cos(
        lat_b
    ) * math.cos(dlon)
    return math.atan2(sin_angle, cos_angle) * 6_371_000 / 1609


def great_circle_centimiles(a, b):
    return math.floor(100 * great_circle_miles(a, b) + 0.5)


def find_connected_components(edges):
    """Return the connected components of a small graph as a set of frozensets."""
    components = {}
    for a, b in edges:
        small, large = sorted(
            [components.setdefault(a, {a}), components.setdefault(b, {b})], key=len
        )
        if small is not large:
            large |= small
            components.update(dict.fromkeys(small, large))
    return {
        frozenset(nodes)
        for nodes in {id(nodes): nodes for nodes in components.values()}.values()
    }
