"""Read and write MARCXML, both single records as stored in the target system and collection files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.functions.marc import entries
from reshelve.functions.text import null_to_empty
from reshelve.functions.xml_parser import parse_marcxml
from reshelve.operators.screening import REASON, reject
from reshelve.operators.tuning import compute_once, repartition_small_input
from reshelve.sources.raw_files import read_xml_records
from reshelve.storage.files import fill_empty_output

_RECORD_START = "<record"
_XML_OPTIONS = {"rowTag": "record", "indent": ""}


def parse_records(df: DataFrame, xml_column: str) -> DataFrame:
    """Parse an XML column into nested record columns, setting ``xml_error`` if it is null or not well-formed."""
    parsed = compute_once(
        repartition_small_input(df),
        "_parsed",
        parse_marcxml(F.col(xml_column).cast("binary")),
    )
    return parsed.select(*df.columns, "_parsed.*")


def snapshot_catalog(record_entries: DataFrame) -> DataFrame:
    """Parse the stored XML of the target's records, rejecting unparseable records as ``bad_xml``."""
    parsed = parse_records(record_entries, "marc")
    return reject(parsed, F.col("xml_error").isNotNull(), "bad_xml").drop(
        "marc", "xml_id"
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Parse each ``payload``, rejecting failures as ``missing``, ``bad_utf8`` or ``malformed`` with a ``message``."""
    validated = parse_records(records, "payload").withColumn(
        "n_bytes", F.coalesce(F.length("payload"), F.lit(0))
    )
    validated = reject(validated, F.col("n_bytes") == 0, "missing")
    validated = reject(
        validated, ~F.is_valid_utf8(F.col("payload").cast("string")), "bad_utf8"
    )
    validated = reject(validated, F.col("xml_error").isNotNull(), "malformed")
    message = (
        F.when(F.col(REASON) == "missing", "the record is empty")
        .when(F.col(REASON) == "bad_utf8", "the record holds bytes that are not UTF-8")
        .otherwise(F.col("xml_error"))
    )
    return validated.withColumn("message", message).drop("xml_error")


def read_marcxml(spark: SparkSession, folder: str) -> DataFrame:
    """Read arbitrary collection files into validated, nested records. ``xml_id`` is the record's ``id`` attribute."""
    return validate_records(read_xml_records(spark, folder))


def read_written_marcxml(spark: SparkSession, folder: str) -> DataFrame:
    """Read and validate ``write_marcxml`` output in a single pass.

    This relies on the files having no comments, CDATA sections or namespace prefixes. If the output is partitioned,
    the result includes the partition column.
    """
    fragments = spark.read.text(folder, lineSep=_RECORD_START).filter(
        ~F.col("value").startswith("<")
    )
    record = F.concat(
        F.lit(_RECORD_START), F.substring_index("value", "</collection>", 1)
    )
    return validate_records(
        fragments.withColumn("payload", record.cast("binary")).drop("value")
    )


def _to_xml_columns() -> list[Column]:
    """Build the record columns for Spark's XML writer, which treats fields prefixed with '_' as attributes."""

    def to_attributes(item: Column, *names: str) -> list[Column]:
        return [null_to_empty(item[name]).alias(f"_{name}") for name in names]

    def to_leaf_elements(items: Column | str, attribute: str) -> Column:
        return F.transform(
            entries(items),
            lambda item: F.struct(
                *to_attributes(item, attribute),
                null_to_empty(item["value"]).alias("_VALUE"),
            ),
        )

    def to_datafield_element(field: Column) -> Column:
        return F.struct(
            *to_attributes(field, "tag", "ind1", "ind2"),
            to_leaf_elements(field["subfields"], "code").alias("subfield"),
        )

    return [
        null_to_empty("leader").alias("leader"),
        to_leaf_elements("controlfields", "tag").alias("controlfield"),
        F.transform(entries("datafields"), to_datafield_element).alias("datafield"),
    ]


def record_xml() -> Column:
    """Serialize the record as a single XML element."""
    return F.to_xml(F.struct(*_to_xml_columns()), _XML_OPTIONS)


def write_marcxml(
    records: DataFrame, path: str, id_column: str = "id", apart_by: str | None = None
) -> None:
    """Write records as UTF-8 collection files, optionally partitioned by the ``apart_by`` column.

    Records must not contain characters that are illegal in XML.
    """
    elements = records.select(
        F.col(id_column).alias("_id"), *_to_xml_columns(), *filter(None, [apart_by])
    )
    elements.write.format("xml").options(rootTag="collection", **_XML_OPTIONS).save(
        path, partitionBy=apart_by
    )
    fill_empty_output(records.sparkSession, path, "<collection/>")
