"""Read and write strict CSV with a header. An unquoted empty cell is null; a quoted one is an empty string."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reshelve.functions.text import null_to_empty
from reshelve.operators.screening import reject
from reshelve.operators.tuning import compute_once
from reshelve.sources.cells import cast_cells_by_position, split_csv_line, unquote
from reshelve.sources.copy_text import to_postgres_text

# A cell is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
_CELL_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
# Staff open these files in a spreadsheet, so large outputs are split across multiple files.
ROWS_PER_FILE = 50_000


def split_csv_record(record: Column) -> Column:
    """Split a record into cells, preserving quotes. Return null if the quoting is malformed."""
    return split_csv_line(record, _CELL_PATTERN)


def read_header_csv(records: DataFrame, schema: StructType) -> DataFrame:
    """Skip each file's header and cast cells to ``schema`` by position. Reject mismatched records as ``malformed``."""
    cells = F.transform(
        split_csv_record(null_to_empty("line")),
        lambda cell: F.when(cell != "", unquote(cell)),
    )
    parsed = compute_once(records.filter(F.col("rec_no") > 1), "cells", cells)
    parsed = reject(parsed, ~F.array_size("cells").eqNullSafe(len(schema)), "malformed")
    return cast_cells_by_position(parsed, schema, padded_numbers=True)


def write_reject_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV for staff review, with PostgreSQL text formatting and a header in every file."""
    df.select(
        *(to_postgres_text(field).alias(field.name) for field in df.schema)
    ).write.options(
        header=True,
        escape='"',
        nullValue="",
        emptyValue='""',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(
        path
    )


def read_reject_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_reject_csv`` output as one ``line`` per record. The files are small enough to read whole."""
    records = F.regexp_extract_all("value", F.lit(r'\G((?:[^"\n]++|"[^"]*+")*+)\n'))
    numbered = spark.read.text(path, wholetext=True).select(
        F.posexplode(records).alias("at", "line")
    )
    return numbered.filter(F.col("at") > 0).select("line")
