"""Conform staged rows to the target schema and compute updated target tables."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reshelve.operators.joins import flag_matches
from reshelve.operators.numbering import assign_ids


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows(**dfs: DataFrame | None) -> DataFrame:
    """Return a single row with each DataFrame's row count in a column named after its keyword. None counts as 0."""
    names = union_all(
        df.select(F.lit(name).alias("frame"))
        for name, df in dfs.items()
        if df is not None
    )
    return names.agg(*(F.count_if(F.col("frame") == name).alias(name) for name in dfs))


def assign_columns(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Set columns to constants or expressions in one projection."""
    return df.withColumns({name: F.lit(value) for name, value in values.items()})


def flag_recent(
    df: DataFrame,
    date_column: str,
    out_column: str,
    value: object,
    as_of: date,
    months: int,
) -> DataFrame:
    """Set ``out_column`` to ``value`` where the date is after ``as_of`` minus ``months``. Other rows are unchanged."""
    recent = F.when(
        F.col(date_column) > F.add_months(F.lit(as_of), -months), F.lit(value)
    )
    return df.withColumn(
        out_column,
        recent.otherwise(F.col(out_column)) if out_column in df.columns else recent,
    )


def conform_schema(
    df: DataFrame,
    schema: StructType,
    defaults: Mapping[str, object] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select and cast columns to match ``schema``, followed by the columns in ``keep``.

    As in a SQL INSERT, defaults apply only to missing columns; explicit nulls are preserved.
    """
    input_columns = set(df.columns)

    def resolve_column(name: str) -> Column:
        return (
            F.col(name) if name in input_columns else F.lit((defaults or {}).get(name))
        )

    return df.select(
        *(
            resolve_column(field.name).cast(field.dataType).alias(field.name)
            for field in schema
        ),
        *keep
    )


def append_aligned(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Conform staged rows to the target schema and append them. Staging-only columns are dropped."""
    return target.unionByName(conform_schema(staged, target.schema))


def exclude_scope(target: DataFrame, column: str, value: object) -> DataFrame:
    """Filter out one library's rows. Rows with a null library are kept."""
    return target.filter(~F.col(column).eqNullSafe(value))


def replace_scope(
    target: DataFrame, staged: DataFrame, column: str, value: object
) -> DataFrame:
    """Replace one library's rows in the target with the staged rows."""
    return append_aligned(exclude_scope(target, column, value), staged)


def build_dimension(
    df: DataFrame,
    keys: Sequence[str],
    constants: Mapping[str, object],
    start: int,
    id_column: str = "id",
) -> DataFrame:
    """Return one row per distinct key, including null, with ids assigned from ``start`` in key order, nulls last."""
    with_ids = assign_ids(
        df.select(*keys).distinct(),
        [F.asc_nulls_last(key) for key in keys],
        start,
        id_column,
    )
    return assign_columns(with_ids, constants)


def insert_missing(
    target: DataFrame,
    staged: DataFrame,
    keys: Sequence[str],
    start: int,
    id_column: str,
) -> DataFrame:
    """Append a row with a new id for each staged key missing from the target. Keys containing a null are skipped."""
    staged_keys = staged.select(*keys).dropna().distinct()
    missing_keys = staged_keys.join(
        target.select(*keys).distinct(), list(keys), "left_anti"
    )
    return append_aligned(target, assign_ids(missing_keys, keys, start, id_column))


def soft_delete(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Set ``deleted`` on rows whose ``id`` is in the single-column DataFrame ``ids``. No rows are removed."""
    flagged = flag_matches(table, "id", ids.distinct(), "_retired", spread_by="id")
    return flagged.withColumn("deleted", F.col("deleted") | F.col("_retired")).drop(
        "_retired"
    )
