"""Transformations for nested MARC catalogue records. Other columns, such as the row key, pass through."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshelve.functions import marc
from reshelve.functions.text import has_text, null_to_empty
from reshelve.operators.numbering import assign_ids
from reshelve.operators.screening import reject
from reshelve.operators.tuning import compute_once


def _clean_field(field: Column) -> Column:
    subfields = F.filter(
        field["subfields"],
        lambda subfield: subfield["code"].isNotNull() & has_text(subfield["value"]),
    )
    blank = F.lit(" ")
    return marc.data_field(
        field["tag"],
        F.coalesce(field["ind1"], blank),
        F.coalesce(field["ind2"], blank),
        subfields,
    )


def clean_records(records: DataFrame) -> DataFrame:
    """Drop empty fields and subfields, then reject invalid records as ``bad_tag``, ``bad_text`` or ``empty``."""
    controlfields = F.filter(
        marc.entries("controlfields"), lambda field: has_text(field["value"])
    )
    cleaned_fields = F.transform(marc.entries("datafields"), _clean_field)
    datafields = F.filter(cleaned_fields, lambda field: F.size(field["subfields"]) > 0)
    cleaned = compute_once(
        records.withColumn("controlfields", controlfields), "datafields", datafields
    )

    tags = F.concat("controlfields.tag", "datafields.tag")
    cleaned = reject(
        cleaned,
        F.exists(tags, lambda tag: ~null_to_empty(tag).rlike(r"\A\d{3}\z")),
        "bad_tag",
    )
    cleaned = reject(cleaned, marc.has_invalid_xml_chars(), "bad_text")
    return reject(cleaned, F.size("datafields") == 0, "empty")


def drop_fields(records: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Remove data fields with any of the given tags."""
    return records.withColumn("datafields", marc.fields_without_tags(*tags))


def set_id_field(
    records: DataFrame, tag: str, code: str, id_column: str = "id"
) -> DataFrame:
    """Append a data field containing the row's id, replacing any existing fields with that tag."""
    subfield = F.struct(
        F.lit(code).alias("code"), F.col(id_column).cast("string").alias("value")
    )
    id_field = marc.data_field(F.lit(tag), F.lit(" "), F.lit(" "), F.array(subfield))
    return records.withColumn(
        "datafields", F.concat(marc.fields_without_tags(tag), F.array(id_field))
    )


def rewrite_subfield(
    records: DataFrame, tag: str, code: str, rewrite: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``rewrite`` to every value of a subfield. All positions are preserved, including those of null entries."""

    def transform_subfield(subfield: Column) -> Column:
        rewritten = subfield.withField("value", rewrite(subfield["value"]))
        return F.when(subfield["code"] == code, rewritten).otherwise(subfield)

    def transform_field(field: Column) -> Column:
        rewritten = field.withField(
            "subfields", F.transform(field["subfields"], transform_subfield)
        )
        return F.when(field["tag"] == tag, rewritten).otherwise(field)

    return records.withColumn("datafields", F.transform("datafields", transform_field))


def fingerprint_records(
    records: DataFrame, extra_tags: Sequence[str] = (marc.AUTHOR_TAG, marc.ISBN_TAG)
) -> DataFrame:
    """Add a ``quality`` score and a match ``fingerprint`` built from the title and ``extra_tags``.

    Records without a title are rejected and get null in both columns.
    """
    fingerprinted = compute_once(
        records, "fingerprint", marc.match_fingerprint([marc.TITLE_TAG, *extra_tags])
    )
    untitled = F.col("fingerprint").startswith("|")
    return reject(fingerprinted, untitled, "no_title").withColumns(
        {
            "fingerprint": F.when(~untitled, F.col("fingerprint")),
            "quality": F.when(~untitled, marc.record_quality()),
        }
    )


def extract_first_subfields(
    field: str, mapping: Iterable[tuple[str, str]]
) -> list[Column]:
    """Return one column per (name, subfield code) pair with the first matching value, or '' if there is none."""

    def get_first_value(code: str) -> Column:
        matches = F.filter(
            F.col(field)["subfields"], lambda subfield: subfield["code"] == code
        )
        return null_to_empty(F.get(matches, 0)["value"])

    return [get_first_value(code).alias(column) for column, code in mapping]


def explode_holdings(
    records: DataFrame, id_column: str, tag: str, mapping: Iterable[tuple[str, str]]
) -> DataFrame:
    """Explode holding fields into rows of mapped subfields. ``hseq`` is ordered by record (``egid``), then position."""
    fields = records.select(
        F.col(id_column).alias("egid"),
        F.posexplode(marc.fields_with_tag(tag)).alias("at", "field"),
    )
    holdings = fields.select("egid", "at", *extract_first_subfields("field", mapping))
    return assign_ids(holdings, ["egid", "at"], name="hseq").drop("at")


def explode_values(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per control field or subfield, with its position. Control fields have ``subfield_no`` 0."""
    null_string = F.lit(None).cast("string")

    def to_data_field(field: Column) -> Column:
        subfield = F.struct(null_string.alias("code"), field["value"].alias("value"))
        return marc.data_field(
            field["tag"], null_string, null_string, F.array(subfield)
        )

    all_fields = F.concat(
        F.transform(marc.entries("controlfields"), to_data_field),
        marc.entries("datafields"),
    )
    n_control = F.size(marc.entries("controlfields")).alias("n_control")
    fields = records.select(*keys, n_control, all_fields.alias("fields"))
    fields = fields.select(
        *keys, "n_control", F.posexplode("fields").alias("field_at", "field")
    )
    values = fields.select(
        "*", F.posexplode("field.subfields").alias("subfield_at", "subfield")
    )
    return values.select(
        *keys,
        (F.col("field_at") + 1).alias("field_no"),
        F.when(F.col("field_at") < F.col("n_control"), 0)
        .otherwise(F.col("subfield_at") + 1)
        .alias("subfield_no"),
        "field.tag",
        "field.ind1",
        "field.ind2",
        "subfield.code",
        "subfield.value",
    )
