"""Helpers for building small tables and comparing results."""

import io
import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from reshelve import Workspace
from reshelve.schemas import TABLES
from reshelve.storage.workspace import Draft


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    rows = [
        tuple(row.values())
        for row in collect_rows(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows and column order match, ignoring row order."""
    actual_counts, expected_counts = (
        Counter(tuple(row.items()) for row in rows) for rows in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"


def get_query_plan(df, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def assert_scalable(df) -> None:
    """Assert that the plan has no cross joins, row-at-a-time Python UDFs or single-partition shuffles.

    Single-partition shuffles are allowed for global aggregates and limits.
    """
    plan = df._jdf.queryExecution().executedPlan().toString()
    violations = re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    single_partition_inputs = re.findall(
        r"Exchange SinglePartition, ENSURE_REQUIREMENTS.*\n(.*)", plan
    )
    violations += [
        node.strip()
        for node in single_partition_inputs
        if not re.search("partial_|Limit", node)
    ]
    assert not violations, f"{violations} in\n{plan}"


def count_table_reads(table: str, dfs: list) -> int:
    """Count the DataFrames that read the given table."""
    return sum(
        any(f"/{table}.parquet" in path for path in df.inputFiles()) for df in dfs
    )


def evaluate(spark, expression, values: list, data_type: str = "string") -> list:
    """Evaluate a column expression for each value and return the results."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [
        row["result"]
        for row in collect_rows(df.select(expression(F.col("value")).alias("result")))
    ]


def text_batch_strategy(*fragments: str) -> st.SearchStrategy[list[str]]:
    """Return a strategy that generates batches of strings by concatenating random fragments.

    Batches are large because each one triggers a Spark job.
    """
    return st.randoms(use_true_random=True).map(
        lambda rng: [
            "".join(rng.choices(fragments, k=rng.randint(0, 7))) for _ in range(1500)
        ]
    )


def build_nested_record(
    rec_no: int, *subfields: tuple[str, str, str], control_number: str | None = None
) -> dict:
    """Build an incoming record with one data field for each (tag, code, value)."""
    fields = [
        {"tag": tag, "subfields": [{"code": code, "value": value}]}
        for tag, code, value in subfields
    ]
    return {
        "rec_no": rec_no,
        "controlfields": [{"tag": "001", "value": control_number}],
        "datafields": fields,
    }


def build_binary_record(*fields: tuple[bytes, bytes]) -> bytes:
    """Build a binary MARC record from the given (tag, data) fields."""
    directory = data = b""
    for tag, content in fields:
        directory += b"%s%04d%05d" % (tag, len(content) + 1, len(data))
        data += content + b"\x1e"
    base_address = 24 + len(directory) + 1
    return b"%05dnam  22%05d a 4500%s\x1e%s\x1d" % (
        base_address + len(data) + 1,
        base_address,
        directory,
        data,
    )


@cache
def read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def add_parquet_file(folder: Path, name: str, rows: list[dict]) -> None:
    """Append one Parquet file to a table, filling missing columns with nulls."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name])), path)


def write_delivery(folder: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        add_parquet_file(folder, name, rows)
    return str(folder)


def write_export(folder: Path, kind: str, contents: dict[str, str | bytes]) -> str:
    """Write raw export files to a delivery folder."""
    for name, content in contents.items():
        path = folder / "exports" / kind / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)


def read_published_stage(spark, out_dir, stage: str):
    """Return the latest published version of a stage, read through a new Workspace."""
    return Workspace(spark, str(out_dir)).latest(stage)


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def list_data_files(folder: str) -> list[Path]:
    """List the Spark part files in a folder, sorted by name."""
    return sorted(Path(folder).glob("part-*"))


def read_output_text(folder: str) -> str:
    return "".join(path.read_bytes().decode() for path in list_data_files(folder))


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_at_commit(*stages: str, after: bool = False):
    """Patch Draft.commit to crash just before one of the stages is committed, or just after if `after` is set."""
    original_commit = Draft.commit

    def crashing_commit(draft: Draft) -> None:
        is_target_stage = Path(draft.folder).parent.name in stages
        if after or not is_target_stage:
            original_commit(draft)
        if is_target_stage:
            raise SimulatedCrash(draft.folder)

    return patch.object(Draft, "commit", crashing_commit)
