"""Split folders of export files into numbered physical records.

Every reader returns ``file_name`` (relative to the folder), ``rec_no`` (1-based) and the record as ``line`` or
``payload``. Files are read in parallel blocks, and per-file windows process only one summary row per block, so the
readers scale to files of any size.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reshelve.operators.joins import lookup_join
from reshelve.sources.header_csv import split_csv_record
from reshelve.sources.marc_binary import RECORD_TERMINATOR
from reshelve.storage import files
from reshelve.storage.scratch import materialize

# A quoted cell, XML comment or CDATA section spanning more fragments than this is treated as unterminated.
MAX_SPAN = 10_000

_BLOCK_KEY = ["file_name", "block"]
_RECORD_KEY = ["file_name", "rec_no"]
# Split XML in a single-byte encoding so that invalid UTF-8 is preserved and can be reported later.
_BYTE_PRESERVING_ENCODING = "ISO-8859-1"
_COMMENT_OR_CDATA = r"<!--.*?-->|<!\[CDATA\[.*?]]>"
_NAMESPACE_PREFIX = r"[\w.-]++:"


def list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """List the non-empty files that Spark skips because a path component starts with '_' or '.'."""
    non_empty = (name for name, size, _ in files.walk(spark, folder) if size)
    return sorted(
        name
        for name in non_empty
        if any(part.startswith(("_", ".")) for part in name.split("/"))
    )


def _over_preceding_blocks(aggregate: Column) -> Column:
    return aggregate.over(
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _read_fragments(
    spark: SparkSession,
    folder: str,
    separator: str,
    content: Column,
    predicate: Column | str = "true",
) -> DataFrame:
    """Split files on a separator into numbered fragments. A task reads a block in order, so its IDs are consecutive."""
    encoded_path = F.regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    scanned = spark.read.text(
        folder, lineSep=separator, recursiveFileLookup=True
    ).filter(predicate)
    fragments = materialize(
        scanned.select(
            F.regexp_replace(
                path, f"^(/[^/]*){{0,{files.depth(spark, folder)}}}/", ""
            ).alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("rec_no"),
            content,
        )
    )
    blocks = fragments.groupBy(*_BLOCK_KEY).agg(
        F.min("rec_no").alias("first"), F.count("*").alias("size")
    )
    offset = (
        F.coalesce(_over_preceding_blocks(F.sum("size")), F.lit(0)) - F.col("first") + 1
    )
    with_offsets = lookup_join(
        fragments,
        blocks.select(*_BLOCK_KEY, offset.alias("shift")),
        _BLOCK_KEY,
        spread_by="rec_no",
    )
    return with_offsets.withColumn("rec_no", F.col("rec_no") + F.col("shift")).drop(
        "shift"
    )


def _with_preceding_aggregates(
    fragments: DataFrame, aggregate: Callable, combine: Callable, **values: Column
) -> DataFrame:
    """Add running aggregates of non-negative values over a file's preceding fragments, within and across blocks."""
    block_totals = fragments.groupBy(*_BLOCK_KEY).agg(
        *(aggregate(value).alias(name) for name, value in values.items())
    )
    running_totals = F.struct(
        *(_over_preceding_blocks(aggregate(name)).alias(name) for name in values)
    )
    prior_totals = block_totals.select(*_BLOCK_KEY, running_totals.alias("carried"))
    block_window = (
        Window.partitionBy(*_BLOCK_KEY)
        .orderBy("rec_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    combined = {
        name: combine(
            F.zeroifnull(F.col("carried")[name]),
            F.zeroifnull(aggregate(value).over(block_window)),
        )
        for name, value in values.items()
    }
    return materialize(
        lookup_join(fragments, prior_totals, _BLOCK_KEY, spread_by="rec_no")
        .withColumns(combined)
        .drop("carried")
    )


def _with_last_preceding_match(fragments: DataFrame, **conditions: Column) -> DataFrame:
    """For each condition, add the ``rec_no`` of the last preceding match in the file, or 0 if there is none."""
    positions = {
        name: F.when(condition, F.col("rec_no"))
        for name, condition in conditions.items()
    }
    return _with_preceding_aggregates(fragments, F.max, F.greatest, **positions)


def _assemble_records(
    fragments: DataFrame, is_record_start: Column, separator: str
) -> DataFrame:
    """Concatenate each record's fragments into ``text``. Fragments before the first record start become record 0."""
    start_flag = is_record_start.cast("int")
    numbered = _with_preceding_aggregates(
        fragments, F.sum, F.try_add, earlier=start_flag
    ).withColumn("record", F.col("earlier") + start_flag)
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("rec_no", "value")))["value"], separator
    )
    return (
        numbered.groupBy("file_name", "record")
        .agg(text.alias("text"))
        .withColumnRenamed("record", "rec_no")
    )


def _strip_carriage_return(line: Column | str) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines from UTF-8 text files with LF or CRLF line endings."""
    return _read_fragments(
        spark, folder, "\n", _strip_carriage_return("value").alias("line")
    ).drop("block")


def read_csv_records(spark: SparkSession, folder: str, width: int) -> DataFrame:
    """Read records from CSV files whose quoted cells may contain line breaks.

    Lines are merged only if the first opens a quoted cell, the last closes one, none is a complete record by itself,
    and together they form ``width`` correctly quoted cells. Every other line becomes its own record, so an unbalanced
    quote does not corrupt other records.
    """

    def count_cells(prefix: str, suffix: str) -> Column:
        """Count a line's cells after wrapping it in the given quotes. Return null if the result is invalid CSV."""
        return F.array_size(
            split_csv_record(
                F.concat(F.lit(prefix), _strip_carriage_return("value"), F.lit(suffix))
            )
        )

    cell_counts = {"as_first": count_cells("", '"'), "as_last": count_cells('"', "")}
    cell_counts["as_middle"] = F.when(
        ~count_cells("", "").eqNullSafe(width), count_cells('"', '"')
    )
    lines = _with_last_preceding_match(
        _read_fragments(spark, folder, "\n", F.col("value")).withColumns(cell_counts),
        first=F.isnull("as_middle"),
    )

    # Adjacent lines share the cell containing the line break, so subtract 1 to avoid counting it twice.
    continuations = lines.groupBy("file_name", "first").agg(
        F.sum(F.coalesce("as_middle", "as_last") - 1).alias("more_cells"),
        F.max(F.when(F.col("as_last").isNotNull(), F.col("rec_no"))).alias("last"),
    )
    start_lines = lines.dropna(subset="as_first").select(
        "file_name", F.col("rec_no").alias("first"), "as_first"
    )
    spans = continuations.filter(F.col("last") - F.col("first") < MAX_SPAN).join(
        start_lines, ["file_name", "first"]
    )
    spans = materialize(
        spans.filter(f"as_first + more_cells = {width}").select(
            "file_name", "first", "last"
        )
    )
    # If a quote could either close one record or open the next, treat it as a closing quote.
    spans = spans.join(
        spans.selectExpr("file_name", "last as first"),
        ["file_name", "first"],
        "left_anti",
    )
    lines = lookup_join(
        lines.drop(*cell_counts), spans, ["file_name", "first"], spread_by="rec_no"
    )
    return _assemble_records(lines, F.isnull("last"), "\n").select(
        *_RECORD_KEY, _strip_carriage_return("text").alias("line")
    )


def read_binary_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read binary MARC records, splitting on the terminator so an incorrect length affects only its own record."""
    payload = F.concat(
        F.col("value").cast("binary"), F.lit(RECORD_TERMINATOR.encode())
    ).alias("payload")
    return _read_fragments(
        spark, folder, RECORD_TERMINATOR, payload, ~F.col("value").isin("\n", "\r\n")
    ).drop("block")


def read_xml_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``record`` elements of XML collection files as unparsed bytes, stripping namespace prefixes.

    A record extends from its start tag to the next one, so a malformed record does not affect those after it. Tags in
    comments and CDATA sections are ignored. Any content before a file's first record is preserved as record 0.
    """
    fragment = F.col("value")
    without_closed_sections = F.regexp_replace(fragment, f"(?s){_COMMENT_OR_CDATA}", "")
    fragments = _with_last_preceding_match(
        _read_fragments(
            spark,
            folder,
            "record",
            F.decode(fragment.cast("binary"), _BYTE_PRESERVING_ENCODING).alias("value"),
        ),
        tag_opened=fragment.rlike(rf"<({_NAMESPACE_PREFIX})?\z"),
        section_opened=without_closed_sections.rlike(r"<!--|<!\[CDATA\["),
    )
    section_key = ["file_name", "section_opened"]
    closing_fragments = fragments.filter(
        (F.col("section_opened") > 0) & without_closed_sections.rlike("-->|]]>")
    )
    section_ends = closing_fragments.groupBy(*section_key).agg(
        F.min("rec_no").alias("closed")
    )
    section_ends = section_ends.filter(
        F.col("closed") - F.col("section_opened") < MAX_SPAN
    )
    in_section = (F.col("rec_no") <= F.col("closed")).eqNullSafe(True)
    is_start_tag = (
        (F.col("rec_no") > 1)
        & (F.col("tag_opened") == F.col("rec_no") - 1)
        & fragment.rlike(r"\A[\s/>]")
    )
    records = _assemble_records(
        lookup_join(fragments, section_ends, section_key, spread_by="rec_no"),
        is_start_tag & ~in_section,
        "record",
    )

    text = F.concat(F.when(F.col("rec_no") > 0, "<record").otherwise(""), "text")
    text = F.regexp_replace(
        text, rf"(?s)({_COMMENT_OR_CDATA})|(</?){_NAMESPACE_PREFIX}", "$1$2"
    )
    envelope_pattern = r"\A\xEF\xBB\xBF|<\?xml.*?\?>|<!DOCTYPE[^<>]*+>|</?collection(\s[^<>]*+|/)?>|<\z"
    records = records.withColumn(
        "text",
        F.regexp_replace(text, f"(?s)({_COMMENT_OR_CDATA})|{envelope_pattern}", "$1"),
    )
    has_content = (F.col("rec_no") > 0) | F.regexp_replace(
        "text", "(?s)<!--.*?-->", ""
    ).rlike(r"\S")
    payload = F.encode(
        F.rtrim(F.col("text"), F.lit(" \t\r\n")), _BYTE_PRESERVING_ENCODING
    )
    return records.filter(has_content).select(*_RECORD_KEY, payload.alias("payload"))
