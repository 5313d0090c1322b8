"""Row-level validation that flags rejected rows instead of dropping them.

Each check sets the ``reason`` column on the rows it rejects, and the first reason takes precedence. Any number of
checks can therefore run in one pass, and the accepted and rejected rows always add up to the input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshelve.operators.joins import flag_matches, lookup_join

REASON = "reason"


def reject(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Mark rows as rejected where the condition is true. A null condition is treated as false."""
    new_reason = F.when(condition, reason)
    return df.withColumn(
        REASON, F.coalesce(REASON, new_reason) if REASON in df.columns else new_reason
    )


def is_accepted() -> Column:
    return F.col(REASON).isNull()


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows that passed every check."""
    return df.filter(is_accepted()).drop(REASON) if REASON in df.columns else df


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rejected rows with their rejection reason."""
    return df.filter(~is_accepted())


def status(accepted_label: str = "ok") -> Column:
    """Return a ``status`` column holding the rejection reason, or ``accepted_label`` for accepted rows."""
    return F.coalesce(REASON, F.lit(accepted_label)).alias("status")


def nullify_if_rejected(*names: str) -> list[Column]:
    """Return the named columns, set to null in rejected rows."""
    return [F.when(is_accepted(), F.col(name)).alias(name) for name in names]


def reject_blank_key(df: DataFrame, key: str, reason: str) -> DataFrame:
    """Reject rows whose key is an empty string. Null keys pass, as they are unknown rather than blank."""
    return reject(df, F.col(key) == "", reason)


def exclude_values(
    df: DataFrame, column: str, values: Sequence[str], reason: str
) -> DataFrame:
    """Reject rows where ``column`` exactly matches one of ``values``. Nulls pass."""
    return reject(df, F.col(column).isin(list(values)), reason)


def count_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute ``n_rows`` and any additional aggregates for each non-null key."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("n_rows"), *aggregates)
    )


def count_duplicate_keys(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute ``n_rows`` and any additional aggregates for each non-null key that occurs more than once."""
    return count_by_key(df, key, *aggregates).filter(F.col("n_rows") > 1)


def quarantine_duplicates(
    df: DataFrame, key: str, reason: str, spread_by: str | None = None
) -> DataFrame:
    """Reject *every* row whose non-null key is duplicated among accepted rows, since the correct one is unknown."""
    duplicate_keys = count_duplicate_keys(filter_accepted(df), key).select(key)
    flagged = flag_matches(df, key, duplicate_keys, "_repeated", spread_by=spread_by)
    return reject(flagged, F.col("_repeated"), reason).drop("_repeated")


def filter_unique_keys(df: DataFrame, key: str) -> DataFrame:
    """Return rows with a unique non-null key, using one shuffle and no join. Use when the other rows are not needed."""
    values = [F.any_value(name).alias(name) for name in df.columns if name != key]
    return (
        count_by_key(df, key, *values).filter(F.col("n_rows") == 1).select(*df.columns)
    )


def filter_active(table: DataFrame) -> DataFrame:
    """Return the rows of a target table that are not soft-deleted."""
    return table.filter(~F.col("deleted"))


def get_active_keys(table: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys of active rows, with leading ASCII whitespace stripped."""
    return (
        filter_active(table)
        .select(F.regexp_replace(key, r"\A\s+", "").alias(key))
        .dropna()
        .distinct()
    )


def find_collisions(staged: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Join each active target row to the staged row with the same key. Staged keys must be unique."""
    return lookup_join(filter_active(target), staged, key, "inner", spread_by="id")
