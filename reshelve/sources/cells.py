"""Shared helpers for delimited formats: splitting on commas, unquoting, and mapping cells to a schema by position."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from reshelve.functions.text import replace_literals, trim_spaces
from reshelve.functions.values import parse_integer
from reshelve.operators.screening import REASON, nullify_if_rejected, reject
from reshelve.schemas import TEXT

RECORD_KEY = ["file_name", "rec_no"]


def split_csv_line(line: Column, cell_pattern: str) -> Column:
    """Split a line into cells, preserving quotes. Return null if it has quotes and any cell fails the pattern."""
    terminated = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:(?:{cell_pattern}),)++\z"),
        F.regexp_extract_all(terminated, F.lit(rf"\G({cell_pattern}),")),
    )


def unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape doubled quotes. Unquoted cells are returned unchanged."""
    unquoted = replace_literals(F.substring(cell, 2, F.length(cell) - 2), [('""', '"')])
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)


def cast_cells_by_position(
    records: DataFrame, schema: StructType, padded_numbers: bool
) -> DataFrame:
    """Cast the ``cells`` array to the schema's typed columns by position.

    Records are rejected as ``bad_id`` for an unparseable integer, or ``bad_value`` for any other failed cast.
    Rejected records keep their raw ``line`` and have nulls in all schema columns.
    """
    parsed = records.withColumns(
        {name: F.get("cells", index) for index, name in enumerate(schema.names)}
    )
    for field in (field for field in schema if field.dataType != TEXT):
        text = trim_spaces(field.name) if padded_numbers else F.col(field.name)
        is_integral = isinstance(field.dataType, IntegralType)
        value = (parse_integer(text) if is_integral else text).try_cast(field.dataType)
        parsed = reject(
            parsed,
            text.isNotNull() & value.isNull(),
            "bad_id" if is_integral else "bad_value",
        )
        parsed = parsed.withColumn(field.name, value)
    rejected_line = F.when(F.col(REASON).isNotNull(), F.col("line")).alias("line")
    return parsed.select(
        *RECORD_KEY, REASON, rejected_line, *nullify_if_rejected(*schema.names)
    )
