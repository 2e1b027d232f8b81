"""Helpers for building test tables and comparing results."""

import uuid
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tidecheck.sources.tables import SCHEMAS
from tidecheck.sql_statements import build_statement

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _to_arrow_table(rows, schema):
    fields = dict(field.split() for field in schema.replace("`", "").split(","))
    rows = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in fields.items()
    )
    return pa.Table.from_pylist(rows, arrow_schema)


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples or dictionaries. Missing keys become nulls."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_tables(data_dir, **tables):
    """Append one Parquet file to each given table, and create any other missing table empty."""
    for name, schema in SCHEMAS.items():
        path = Path(data_dir, f"{name}.parquet")
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            table = _to_arrow_table(tables.get(name, []), schema)
            pq.write_table(table, path / f"{uuid.uuid4()}.parquet")
    return str(data_dir)


def read_tables(data_dir):
    """Read every table in a data directory as a list of dictionaries, keyed by table name."""
    return {
        name: pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
        for name in SCHEMAS
    }


def make_sheet_row(
    row_no, site_id=1, habitat="water", received_at=datetime(2024, 1, 1), **cells
):
    """Build a row for a sheet table such as ``sampling_rows`` or ``measured_rows``."""
    return dict(
        site_id=site_id,
        habitat=habitat,
        row_no=row_no,
        received_at=received_at,
        **cells,
    )


def run_duckdb_sql(sql, data_dir):
    """Run a DuckDB query against the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def to_multiset(result):
    """Convert a DataFrame or Arrow table to a multiset of row tuples.

    Doubles are rounded to ten significant digits.
    """
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = (
        [
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in column
        ]
        for column in table.to_pydict().values()
    )
    return Counter(zip(*columns))


def assert_same_rows(actual, expected):
    """Assert that two multisets of rows are equal, showing a few differences on failure."""
    actual = Counter(actual)
    expected = Counter(expected)
    extra = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert (
        not extra and not missing
    ), f"surplus: {extra!r:.900}\nlacking: {missing!r:.900}"


def assert_matches_reference_sql(df, query_name, data_dir):
    """Assert that a DataFrame has the same schema and rows as the named reference query."""
    actual = df.toArrow()
    expected = run_duckdb_sql(build_statement(query_name), data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(to_multiset(actual), to_multiset(expected))
    return actual


def evaluate_expression(spark, expression, texts):
    """Evaluate a SQL expression over the ``text`` column and return the values in input order."""
    df = create_df(spark, list(enumerate(texts)), "place int, text string").repartition(
        4
    )
    return [value for _, value in sorted(df.selectExpr("place", expression).collect())]


def cleaned(text):
    """Strip whitespace and map missing-value markers to None (Python reference implementation)."""
    text = (text or "").strip()
    return None if text in ("", "nan", "NA", "ΝΑ") else text


def edit_distance(source, target):
    """Compute the Levenshtein distance (Python reference implementation)."""
    costs = range(len(target) + 1)
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def get_physical_plan(df):
    """Return a DataFrame's physical plan as text. Once collected, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def find_plan_nodes(df, node_name):
    """Return the nodes with the given name in a DataFrame's physical plan."""

    def walk_plan(node):
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    nodes = walk_plan(df._jdf.queryExecution().executedPlan())
    return [node for node in nodes if node.nodeName() == node_name]
