"""Generate sequential ids without a database sequence or a single-partition shuffle."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshelve.functions.text import ColumnOrName
from reshelve.operators.tuning import array_literal
from reshelve.storage.scratch import materialize

# monotonically_increasing_id stores the row position in this many low bits and the partition id in the bits above.
POSITION_BITS = 33


def next_id(table: DataFrame, column: ColumnOrName = "id") -> int:
    """Return the table's maximum id plus one, or 1 if the table is empty."""
    max_id = table.agg(F.max(column)).first()[0]
    return 1 if max_id is None else max_id + 1


def sort_rows(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort rows globally, so the output files are in order when read by file name."""
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def assign_ids(
    df: DataFrame, order_by: Sequence[ColumnOrName], start: int = 1, name: str = "id"
) -> DataFrame:
    """Assign consecutive ids from ``start``. The ids are deterministic if ``order_by`` is unique.

    Rows are range-partitioned, sorted and materialized with their position in the partition. Each id is that position
    offset by the sizes of the preceding partitions, so only one count per partition is collected.
    """
    indexed = materialize(
        sort_rows(df, order_by).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, POSITION_BITS).cast("int")
    position = F.col(name).bitwiseAND((1 << POSITION_BITS) - 1)
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    return indexed.withColumn(
        name, array_literal(list(offsets), "bigint")[partition_id] + position
    )
