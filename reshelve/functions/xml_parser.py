"""Parse MARCXML records in Arrow batches.

Spark's ``from_xml`` is no faster and is not accurate enough for catalogue data: it converts space-only values to null,
drops the text before a comment, and accepts any content after the closing tag.
"""

from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

from reshelve.functions.arrow import decoder_udf
from reshelve.schemas import CONTROL_FIELDS, DATA_FIELDS, INT, TEXT, columns

_PARSED = columns(
    xml_error=TEXT,
    xml_id=TEXT,
    leader=TEXT,
    controlfields=CONTROL_FIELDS,
    datafields=DATA_FIELDS,
)


def _text(element: Element) -> str:
    return "".join(element.itertext()) if len(element) else element.text or ""


def _parse(document: bytes) -> tuple:
    """Parse UTF-8 bytes into a nested record, or set ``xml_error`` if the document is not well-formed."""
    if b"\0" in document:
        # NUL is invalid in XML, but it would make the parser detect the encoding as UTF-16.
        return "not well-formed (NUL character)", None, None, None, None
    builder = TreeBuilder()
    parser = expat.ParserCreate("utf-8")
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(document, True)
    except expat.ExpatError as error:
        return str(error), None, None, None, None
    record = builder.close()
    controlfields = [
        (field.get("tag"), _text(field)) for field in record.findall("controlfield")
    ]
    datafields = [
        (
            field.get("tag"),
            field.get("ind1"),
            field.get("ind2"),
            [
                (subfield.get("code"), _text(subfield))
                for subfield in field.findall("subfield")
            ],
        )
        for field in record.findall("datafield")
    ]
    return None, record.get("id"), record.findtext("leader"), controlfields, datafields


def _count_fields(document: bytes) -> tuple:
    error, *_, datafields = _parse(document)
    return (None if error else len(datafields),)


parse_marcxml = decoder_udf(_parse, _PARSED)
count_marcxml_fields = decoder_udf(_count_fields, columns(n_fields=INT))
