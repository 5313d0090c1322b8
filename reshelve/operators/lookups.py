"""Map legacy codes using lookup tables.

A lookup table is a DataFrame with a ``name`` key and an ``entry_no`` that gives the row order. The tables come from
hand-edited worksheets with duplicate names, so only the first entry per name is used and a lookup never multiplies rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshelve.functions.text import ColumnOrName, as_column, fold_case
from reshelve.operators.joins import lookup_join

_KEY = "_lookup_key"


def get_lookup_table(lookups_df: DataFrame, kind: str) -> DataFrame:
    """Return the entries of the given ``kind`` from the ``lookups`` table."""
    return lookups_df.filter(F.col("kind") == kind)


def lookup_enrich(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    columns: Mapping[str, ColumnOrName],
    ignore_case: bool = False,
) -> DataFrame:
    """Add ``columns``, computed from the lookup entry whose name equals ``key``. Unmatched rows get nulls."""
    normalize_key = fold_case if ignore_case else F.col
    values = F.struct(
        *(as_column(value).alias(name) for name, value in columns.items())
    )
    nulls_last_order = F.struct(F.col("entry_no").isNull(), "entry_no")
    first_entries_df = lookup_df.groupBy(normalize_key("name").alias(_KEY)).agg(
        F.min_by(values, nulls_last_order).alias("line")
    )
    return lookup_join(
        df.withColumn(_KEY, normalize_key(key)),
        first_entries_df.select(_KEY, "line.*"),
        _KEY,
    ).drop(_KEY)


def recode_values(df: DataFrame, column: str, lookup_df: DataFrame) -> DataFrame:
    """Replace each code with its mapped value, non-recursively. Unmatched codes are unchanged."""
    enriched_df = lookup_enrich(
        df, lookup_df, column, {"_listed": F.lit(True), "_recoded": "mapped_to"}
    )
    recoded = F.when(F.col("_listed"), F.col("_recoded")).otherwise(F.col(column))
    return enriched_df.withColumn(column, recoded).drop("_listed", "_recoded")


def canonicalize_code(df: DataFrame, column: str, lookup_df: DataFrame) -> DataFrame:
    """Normalize each code's case to match the lookup table. Unmatched codes are unchanged."""
    enriched_df = lookup_enrich(
        df, lookup_df, column, {"_spelling": "name"}, ignore_case=True
    )
    return enriched_df.withColumn(column, F.coalesce("_spelling", column)).drop(
        "_spelling"
    )


def resolve_id(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    id_column: str,
    output_column: str,
    default: int,
) -> DataFrame:
    """Set ``output_column`` to the lookup table's id for each name, falling back to ``default``."""
    return lookup_enrich(df, lookup_df, key, {output_column: id_column}).withColumn(
        output_column, F.coalesce(output_column, F.lit(default))
    )


def find_duplicate_keys(
    lookup_df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return duplicate non-null keys, flagging those whose entries conflict in ``value_columns``."""
    summary_df = (
        lookup_df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_entries"),
            F.min("entry_no").alias("first_entry"),
            (F.min(F.struct(*value_columns)) != F.max(F.struct(*value_columns))).alias(
                "conflicting"
            ),
        )
    )
    return summary_df.filter(F.col("n_entries") > 1)
