"""Helpers for merging byte ranges and removing them from texts, shared by the deduplication operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reshelve.llm.bloom import flag_bloom_matches
from reshelve.llm.frames import ROW_KEY, join_by_row_key, keyed_rows, text_bytes

_SPANS_SCHEMA = "array<struct<start:long,end:long>>"


def merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent byte ranges [``start``, ``end``) into a sorted ``spans`` array per row key."""
    window = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_span_start = F.when(prev_max_end >= F.col("start"), None).otherwise(
        F.col("start")
    )
    marked_ranges = ranges.select(
        *ROW_KEY, "start", "end", new_span_start.alias("opening")
    )
    span_start = F.max("opening").over(window.rowsBetween(Window.unboundedPreceding, 0))
    assigned_ranges = marked_ranges.select(*ROW_KEY, span_start.alias("first"), "end")
    spans = assigned_ranges.groupBy(*ROW_KEY, "first").agg(F.max("end").alias("end"))
    sorted_spans = F.sort_array(F.collect_list(F.struct("first", "end"))).cast(
        _SPANS_SCHEMA
    )
    return spans.groupBy(*ROW_KEY).agg(sorted_spans.alias("spans"))


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Join each document's ``row`` and text ``bytes`` to a materialized spans table, defaulting to empty arrays.

    Most documents have no spans. A Bloom filter lets them bypass the join, which avoids shuffling their text.
    """
    flagged = flag_bloom_matches(keyed_rows(docs), spans, F.xxhash64(*ROW_KEY))
    joined = join_by_row_key(flagged.filter("possible"), spans)
    joined = joined.unionByName(
        flagged.filter("not possible"), allowMissingColumns=True
    )
    span_columns = [
        F.coalesce(name, F.array().cast(_SPANS_SCHEMA)).alias(name)
        for name in spans.columns
        if name not in ROW_KEY
    ]
    return joined.select("row", text_bytes("row.text").alias("bytes"), *span_columns)


def total_length(spans: str) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _remove_ranges(data: Column, starts: Column, ends: Column) -> Column:
    """Return the bytes outside the given ranges. Spark concatenates strings bytewise without validating UTF-8."""
    gaps = F.zip_with(
        F.array_prepend(ends, F.lit(0).cast("long")),
        F.array_append(starts, F.length(data).cast("long")),
        lambda start, end: F.substring(
            data, (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string"),
    )
    return F.array_join(gaps, "")


def bytes_outside_spans(data: str, spans: str) -> Column:
    """Concatenate the bytes not covered by any span."""
    return _remove_ranges(F.col(data), F.col(spans)["start"], F.col(spans)["end"]).cast(
        "binary"
    )


def text_outside_spans(data: str, spans: str) -> Column:
    """Return the text not covered by any span. Partially covered multi-byte characters are removed entirely."""

    def snap_to_char_boundary(position: Column, direction: int) -> Column:
        offsets = [position + direction * step for step in range(4)]
        continuation_flags = [
            F.substring(data, (offset + 1).cast("int"), 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )
            for offset in offsets
        ]
        return F.coalesce(
            *(
                F.when(~flag, offset)
                for offset, flag in zip(offsets, continuation_flags)
            ),
            position
        )

    starts = F.transform(spans, lambda span: snap_to_char_boundary(span["start"], -1))
    ends = F.transform(spans, lambda span: snap_to_char_boundary(span["end"], 1))
    return _remove_ranges(F.col(data), starts, ends)
