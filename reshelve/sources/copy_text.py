r"""PostgreSQL COPY text format: tab-delimited and backslash-escaped, where ``\N`` is null and an empty cell is ''.

Spark's CSV source cannot distinguish null from '' in this format, so lines are split with column expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from reshelve.functions.text import null_to_empty, replace_literals
from reshelve.operators.screening import reject
from reshelve.operators.tuning import compute_once
from reshelve.schemas import BOOLEAN, TIMESTAMP
from reshelve.sources.cells import cast_cells_by_position

NULL = r"\N"
# (escape sequence, control character) pairs. Only the first three would corrupt a row if written unescaped.
CONTROL_ESCAPES = (
    (r"\t", "\t"),
    (r"\n", "\n"),
    (r"\r", "\r"),
    (r"\b", "\b"),
    (r"\f", "\f"),
    (r"\v", "\v"),
)


def _unescape(cell: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        return F.regexp_replace(
            replace_literals(segment, CONTROL_ESCAPES), r"(?s)\\(.)", "$1"
        )

    segments = F.split(cell, r"\\\\")
    return F.when(
        cell != NULL, F.array_join(F.transform(segments, unescape_segment), "\\")
    )


def read_copy_text(
    lines: DataFrame, schema: StructType, skip_lines: int = 0
) -> DataFrame:
    """Parse the lines after each file's header into typed columns. Reject column count mismatches as ``cell_count``."""
    line = null_to_empty("line")
    raw_cells = F.split(line, "\t")
    cells = F.when(line.contains("\\"), F.transform(raw_cells, _unescape)).otherwise(
        raw_cells
    )
    records = compute_once(lines.filter(F.col("rec_no") > skip_lines), "cells", cells)
    records = reject(records, F.size("cells") != len(schema), "cell_count")
    return cast_cells_by_position(records, schema, padded_numbers=False)


def to_postgres_text(field: StructField) -> Column:
    """Format a column as PostgreSQL text: booleans as t and f, timestamps in UTC with an offset."""
    value = F.col(field.name)
    if field.dataType == BOOLEAN:
        return F.when(value, "t").when(~value, "f")
    if field.dataType == TIMESTAMP:
        utc_timestamp = F.timestamp_add(
            "MICROSECOND",
            F.unix_micros(value),
            F.lit("1970-01-01").cast("timestamp_ntz"),
        )
        return F.concat(utc_timestamp.cast("string"), F.lit("+00"))
    return value.cast("string")


def write_copy_text(
    df: DataFrame, path: str, columns: Sequence[str] | None = None
) -> None:
    """Write columns losslessly in COPY text format, without a header."""
    escapes = [
        ("\\", "\\\\"),
        *((character, escape) for escape, character in CONTROL_ESCAPES[:3]),
    ]

    def format_cell(field: StructField) -> Column:
        text = to_postgres_text(field)
        escaped = (
            text
            if isinstance(field.dataType, NumericType)
            else replace_literals(text, escapes)
        )
        return F.coalesce(escaped, F.lit(NULL))

    df.select(
        F.concat_ws(
            "\t", *(format_cell(df.schema[name]) for name in columns or df.columns)
        )
    ).write.text(path)
