"""DataFrame helpers for building row keys, running Arrow UDFs on text and joining results back to the input rows."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.llm.bloom import flag_bloom_matches
from reshelve.llm.texts import SLICE_BYTES, text_slices
from reshelve.operators.joins import lookup_join
from reshelve.operators.tuning import repartition_small_input
from reshelve.storage.scratch import temporary_tables

# Rows are keyed by id and text hash, so different texts stay distinct even when ids are null or duplicated.
ROW_KEY = ["id_key", "text_key"]
NULL_ID = (1 << 63) - 1
# Spark config overrides applied while operators run. They limit disk and memory usage without affecting results.
_WORKING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def row_key_columns() -> list[Column]:
    """Build the ``ROW_KEY`` columns. They are never null and sort rows by ``doc_id``, nulls last."""
    id_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID))
    return [id_key.alias("id_key"), F.xxhash64(text_bytes()).alias("text_key")]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the row key and ``text`` as bytes."""
    return repartition_small_input(docs).select(
        *row_key_columns(), text_bytes().alias("text")
    )


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the row key and pack all input columns into a ``row`` struct to avoid name collisions."""
    return docs.select(*row_key_columns(), F.struct("*").alias("row"))


def join_by_row_key(df: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
    """Join keyed rows to a materialized table with one row per key. The join keys are only as skewed as the ids."""
    return lookup_join(df, lookup, ROW_KEY, how, spread_by="text_key", stored=True)


def bloom_filtered_join(
    df: DataFrame, lookup: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Run a selective inner or semi join to a materialized table, pruning rows with a Bloom filter before the shuffle.

    Both sides are read directly from their shuffles, so adaptive query execution can split a skewed key across tasks.
    """
    return (
        flag_bloom_matches(df, lookup, F.xxhash64(*join_keys))
        .filter("possible")
        .drop("possible")
        .join(lookup, join_keys, how)
    )


def text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the bytes of ``text`` as an Arrow UDF, one size-limited slice of rows at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts, slice_bytes)]
        )

    return F.arrow_udf(apply_in_slices, return_type)(text_bytes())


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, overwriting existing columns with the same names."""
    packed = df.select(F.struct("*").alias("row"), struct.alias("added"))
    return unpack_rows(
        packed,
        **{
            name: packed["added"][name]
            for name in packed.schema["added"].dataType.names
        },
    )


def unpack_rows(packed: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``new_columns``, overwriting existing columns with the same names."""
    names = packed.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    return packed.select(
        *(
            columns | {name: value.alias(name) for name, value in new_columns.items()}
        ).values()
    )


@contextmanager
def working_steps(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Wrap ``temporary_tables``, using small Arrow batches and cleaning up shuffle files after each step."""
    original_conf = {name: spark.conf.get(name) for name in _WORKING_SETTINGS}
    try:
        for name, value in _WORKING_SETTINGS.items():
            spark.conf.set(name, value)
        with temporary_tables(spark) as materialize_step:
            yield materialize_step
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
