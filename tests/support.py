"""Helpers for building small tables and comparing results."""

import io
import json
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabtrace import schemas
from cabtrace.queries import sql

TABLE_SCHEMAS = {
    "trips": schemas.TRIP,
    "trip_history": schemas.TRIP,
    "zones": schemas.ZONE,
    "zone_files": schemas.ZONE_FILE,
    "pings": schemas.PING,
    "export_runs": schemas.EXPORT_RUN,
    "gps_messages": schemas.TOPIC_RECORD,
    "gps_positions": schemas.POSITION,
    "served_positions": schemas.POSITION,
}

FRIDAY_EVENING = datetime(2025, 5, 2, 21)


def make_arrow_table(rows: list[dict], schema: StructType | str) -> pa.Table:
    """Build an Arrow table, filling missing columns with null and treating naive timestamps as UTC."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_table(path: Path, rows: list[dict], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def collect_rows(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect rows as dictionaries, with timezone-aware timestamps in UTC regardless of the session time zone."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_columns]).to_pylist()
        if sort_columns
        else table.to_pylist()
    )


def make_trip(
    trip_id: int,
    seconds: float | None = 4,
    pickup: datetime | None = FRIDAY_EVENING,
    **overrides,
) -> dict:
    dropoff = (
        None
        if seconds is None or pickup is None
        else pickup + timedelta(seconds=seconds)
    )
    return {
        "trip_id": trip_id,
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": dropoff,
        "pulocationid": 1,
        "dolocationid": 2,
        "fare_amount": 10.0,
        "tip_amount": 2.5,
        **overrides,
    }


def box(west: float, south: float, east: float, north: float) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def polygon(*rings: list) -> str:
    return json.dumps({"type": "Polygon", "coordinates": rings})


def multipolygon(*polygons: list) -> str:
    return json.dumps({"type": "MultiPolygon", "coordinates": polygons})


def make_zone(
    feature_id: int,
    locationid: int | None,
    geometry: str | None,
    borough: str | None = "North",
) -> dict:
    return {
        "feature_id": feature_id,
        "locationid": locationid,
        "borough": borough,
        "zone": f"Zone {feature_id}",
        "geometry": geometry,
    }


def shape_contains(geometry: str, lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    """Return a point-in-polygon mask by ray casting against every edge. Points in holes are excluded."""
    shape = json.loads(geometry)
    polygons = (
        [shape["coordinates"]] if shape["type"] == "Polygon" else shape["coordinates"]
    )

    def in_ring(ring: list) -> np.ndarray:
        inside = np.zeros(len(lon), bool)
        for (x0, y0, *_), (x1, y1, *_) in zip(ring, ring[1:] + ring[:1]):
            if y0 != y1:
                inside ^= ((y0 <= lat) != (y1 <= lat)) & (
                    lon < x0 + (lat - y0) / (y1 - y0) * (x1 - x0)
                )
        return inside

    inside = np.zeros(len(lon), bool)
    for exterior, *holes in polygons:
        inside |= in_ring(exterior) & ~np.any(
            [np.zeros(len(lon), bool), *map(in_ring, holes)], axis=0
        )
    return inside


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a self-contained DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def select(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query that may reference the shared CTEs."""
    return run_sql(data_dir, sql.with_shared_ctes(query))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats to about nine digits."""
    left = _normalize_for_comparison(actual)
    right = _normalize_for_comparison(expected)
    assert left.schema == right.schema, f"{left.schema}\n!=\n{right.schema}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    for name in left.column_names:
        left_values = left[name].to_numpy()
        right_values = right[name].to_numpy()
        if pa.types.is_floating(left[name].type):
            matches = np.isclose(
                left_values, right_values, rtol=1e-9, atol=1e-12, equal_nan=True
            )
        else:
            matches = (left_values == right_values) | left[name].is_null().to_numpy()
        matches &= left[name].is_null().to_numpy() == right[name].is_null().to_numpy()
        mismatch_indices = np.flatnonzero(~matches)
        assert not len(mismatch_indices), (
            f"{name} differs in {len(mismatch_indices)} rows, first "
            f"{left.take(mismatch_indices[:1]).to_pylist()} != {right.take(mismatch_indices[:1]).to_pylist()}"
        )


def _normalize_for_comparison(result: DataFrame | pa.Table) -> pa.Table:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_nested(column.type):
            column = pa.array(map(repr, column.to_pylist()), pa.string())
        elif pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us", "UTC" if column.type.tz else None))
        columns[name] = column
    table = pa.table(columns)
    # Sort by non-float columns first so that rounding differences do not misalign rows.
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def get_physical_plan(df: DataFrame) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("extended")
    return buffer.getvalue().partition("== Physical Plan ==")[2]


def list_data_files(directory: Path | str) -> dict[str, int]:
    """Map the relative path of each data file under a directory to its modification time."""
    paths = (path for path in Path(directory).rglob("part-*") if path.is_file())
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in paths}
