"""Column expressions over nested MARC records: ``leader``, ``controlfields`` and ``datafields``.

Any array, array element or string in a record may be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reshelve.functions.text import (
    ColumnOrName,
    has_text,
    letters_and_digits,
    null_to_empty,
    trim_spaces,
)

# MARC tags, and the (tag, subfield code) pairs where the target system and the migration store their record ids.
CONTROL_NUMBER_TAG = "001"
ISBN_TAG = "020"
NETWORK_NUMBER_TAG = "035"
AUTHOR_TAG = "100"
TITLE_TAG = "245"
IMPRINT_TAG = "260"
EXTENT_TAG = "300"
TARGET_ID_FIELD = ("901", "c")
NEW_ID_FIELD = ("903", "a")

INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"


def entries(items: ColumnOrName) -> Column:
    """Remove null elements from an array. A null array becomes an empty one."""
    return F.coalesce(F.filter(items, lambda item: item.isNotNull()), F.array())


def data_field(tag: Column, ind1: Column, ind2: Column, subfields: Column) -> Column:
    return F.struct(
        tag.alias("tag"),
        ind1.alias("ind1"),
        ind2.alias("ind2"),
        subfields.alias("subfields"),
    )


def _subfield_text(subfield: Column) -> Column:
    return F.concat_ws("", F.lit("$"), subfield["code"], subfield["value"])


def data_field_lines() -> Column:
    """Format each data field as a line, such as ``245 10$aTitle$bSubtitle``."""

    def format_field(field: Column) -> Column:
        subfields = F.transform(entries(field["subfields"]), _subfield_text)
        return F.concat_ws(
            "", field["tag"], F.lit(" "), field["ind1"], field["ind2"], subfields
        )

    return F.transform(entries("datafields"), format_field)


def record_body() -> Column:
    """Format the record as human-readable text: one line per field, control fields first."""
    control_lines = F.transform(
        entries("controlfields"),
        lambda field: F.concat_ws("", field["tag"], F.lit(" "), field["value"]),
    )
    return F.concat_ws("\n", control_lines, data_field_lines())


def has_invalid_xml_chars() -> Column:
    """Check whether any string in the record contains a character that is invalid in XML 1.0."""
    subfields = F.flatten(entries("datafields.subfields"))
    labels = [
        "controlfields.tag",
        "datafields.tag",
        "datafields.ind1",
        "datafields.ind2",
        subfields["code"],
    ]
    return F.concat_ws(
        "", "leader", *labels, "controlfields.value", subfields["value"]
    ).rlike(INVALID_XML_CHARS)


def fields_with_tag(tag: str) -> Column:
    """Return the data fields with the given tag."""
    return F.filter("datafields", lambda field: field["tag"] == tag)


def fields_without_tags(*tags: str) -> Column:
    """Return the data fields whose tag is null or not in ``tags``."""
    return F.filter(
        entries("datafields"),
        lambda field: field["tag"].isNull() | ~field["tag"].isin(*tags),
    )


def subfield_values(tag: str, code: str = "a") -> Column:
    """Return the non-blank values for a tag and subfield code, in record order."""
    subfields = F.flatten(entries(fields_with_tag(tag)["subfields"]))
    return F.filter(
        subfields,
        lambda subfield: (subfield["code"] == code) & has_text(subfield["value"]),
    )["value"]


def first_value(tag: str, code: str = "a") -> Column:
    """Return the first non-blank value for a tag and subfield code, or null if there is none."""
    return F.get(subfield_values(tag, code), 0)


def control_number() -> Column:
    """Return the record id assigned by the legacy system."""
    matching_fields = F.filter(
        "controlfields", lambda field: field["tag"] == CONTROL_NUMBER_TAG
    )
    return trim_spaces(F.get(matching_fields, 0)["value"])


def isbns() -> Column:
    """Return the record's ISBNs, stripped of hyphens and qualifiers such as '(pbk.)'."""

    def normalize_isbn(value: Column) -> Column:
        return F.regexp_extract(
            trim_spaces(F.replace(value, F.lit("-"))), r"\A[0-9X]*", 0
        )

    return F.array_remove(F.transform(subfield_values(ISBN_TAG), normalize_isbn), "")


def network_numbers() -> Column:
    """Return the record identifiers assigned by cataloguing networks."""
    return F.transform(subfield_values(NETWORK_NUMBER_TAG), trim_spaces)


def match_fingerprint(tags: Sequence[str]) -> Column:
    """Build a match key such as ``title|author|isbn`` from each tag's first value, keeping only letters and digits."""
    return F.concat_ws(
        "|", *(letters_and_digits(null_to_empty(first_value(tag))) for tag in tags)
    )


def record_quality() -> Column:
    """Score a record's completeness as its number of data fields, excluding record id fields."""
    return F.size(fields_without_tags(TARGET_ID_FIELD[0], NEW_ID_FIELD[0]))
