"""Character-by-character reference parsers for the file and value formats."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError

MARC8_LETTERS = dict(zip(b"\xa1\xa2\xa5\xb1\xb2\xb5", "ŁØÆłøæ"))
MARC8_MARKS = dict(
    zip(
        b"\xe1\xe2\xe3\xe4\xe8\xe9\xea\xf0",
        map(chr, [0x300, 0x301, 0x302, 0x303, 0x308, 0x30C, 0x30A, 0x327]),
    )
)


def price(text):
    cleaned = (text or "").replace(",", "").replace("p$", "").strip(" ")
    digits = cleaned[cleaned.startswith(("+", "-")) :].replace(".", "", 1)
    if not (digits.isascii() and digits.isdigit()) or abs(Decimal(cleaned)) >= Decimal(
        "999999.995"
    ):
        return None
    return Decimal(cleaned).quantize(Decimal("0.01"), ROUND_HALF_UP)


def day(text):
    date_patterns = {
        r"(\d{4})-(\d\d)-(\d\d)": (1, 2, 3),
        r"(\d{4})(\d\d)(\d\d)": (1, 2, 3),
        r"(\d\d?)/(\d\d?)/(\d{4})": (3, 1, 2),
    }
    for pattern, group_order in date_patterns.items():
        if match := re.fullmatch(pattern, (text or "").strip(" "), re.ASCII):
            try:
                return date(*map(int, match.group(*group_order)))
            except ValueError:
                return None
    return None


def long_barcode(text):
    if (text or "").startswith("33577"):
        return text
    match = re.match(r"\s*([+-]?\d+)", text or "", re.ASCII)
    return f"33577{int(match[1]) if match else 0:09d}"


def is_int64(text):
    return bool(re.fullmatch(r"[+-]?[0-9]+", text)) and -(2**63) <= int(text) < 2**63


def parse_copy_text_line(line):
    def unescape(cell):
        characters, text = iter(cell), ""
        for character in characters:
            if character == "\\":
                escaped = next(characters, "\\")
                character = dict(zip("tnrbfv", "\t\n\r\b\f\v")).get(escaped, escaped)
            text += character
        return text

    return [None if cell == r"\N" else unescape(cell) for cell in line.split("\t")]


def parse_csv_line(line, loose):
    """Split a strict CSV record, or a report line if ``loose``, into cells. Return None if it is malformed."""
    cells, pos = [], 0
    while pos <= len(line):
        if line[pos : pos + 1] != '"':
            cell = line[pos:].partition(",")[0]
            if '"' in cell and not loose:
                return None
            cells.append(cell if loose else cell or None)
            pos += len(cell) + 1
            continue
        cell, pos = "", pos + 1
        while line[pos : pos + 2] not in ('",', '"'):
            is_escaped_quote = line[pos : pos + 2] == '""'
            if pos >= len(line) or (
                line[pos] == '"' and not is_escaped_quote and not loose
            ):
                return None
            cell = cell + line[pos]
            pos = pos + 1 + is_escaped_quote
        cells.append(cell)
        pos += 2
    return cells


def parse_xml_record(document):
    """Parse MARCXML into a nested record. Return None if the document is missing or not well-formed."""
    try:
        root = minidom.parseString(document or "").documentElement
    except ExpatError:
        return None

    def read_attributes(element, *attributes, **extra):
        return {
            name: element.getAttribute(name) if element.hasAttribute(name) else None
            for name in attributes
        } | extra

    def read_text(element):
        return "".join(
            node.data for node in element.childNodes if isinstance(node, minidom.Text)
        )

    def read_subfields(field):
        return [
            read_attributes(subfield, "code", value=read_text(subfield))
            for subfield in field.getElementsByTagName("subfield")
        ]

    return {
        "leader": next(map(read_text, root.getElementsByTagName("leader")), None),
        "controlfields": [
            read_attributes(field, "tag", value=read_text(field))
            for field in root.getElementsByTagName("controlfield")
        ],
        "datafields": [
            read_attributes(
                field, "tag", "ind1", "ind2", subfields=read_subfields(field)
            )
            for field in root.getElementsByTagName("datafield")
        ],
    }


def _decode_marc8(data, reorder=True):
    text = marks = ""
    for byte in data:
        if byte in MARC8_MARKS and reorder:
            marks += MARC8_MARKS[byte]
        else:
            text = text + (MARC8_LETTERS | MARC8_MARKS).get(byte, chr(byte)) + marks
            marks = ""
    return text + marks


def _parse_binary_fields(payload):
    """Return the tag and bytes of each field, or None if the record structure is invalid."""
    if not (
        payload[:5].isdigit()
        and int(payload[:5]) == len(payload) > 25
        and payload[12:17].isdigit()
    ):
        return None
    base_address = int(payload[12:17])
    if (
        payload[-1] != 0x1D
        or base_address < 25
        or base_address % 12 != 1
        or payload[base_address - 1 : base_address] != b"\x1e"
    ):
        return None
    fields = []
    for pos in range(24, base_address - 1, 12):
        tag = payload[pos : pos + 3]
        length = payload[pos + 3 : pos + 7]
        offset = payload[pos + 7 : pos + 12]
        if not (length + offset).isdigit():
            return None
        data, terminator, _ = payload[base_address + int(offset) :].partition(b"\x1e")
        if not terminator or len(data) + 1 != int(length) or b"\x1d" in data:
            return None
        indicators, *subfields = data.split(b"\x1f")
        if not tag.startswith(b"00") and (len(indicators) != 2 or b"" in subfields):
            return None
        fields.append((tag, data))
    return fields


def parse_binary_record(payload):
    """Parse a binary MARC record into ``(status, record)``. The record is None unless the status is 'ok'."""
    fields = _parse_binary_fields(payload or b"")
    if fields is None:
        return "structure", None
    if any(
        byte == 0x1B or (byte > 0x7F and byte not in MARC8_LETTERS | MARC8_MARKS)
        for byte in payload
    ):
        return "encoding", None
    record = {
        "leader": _decode_marc8(payload[:24], reorder=False),
        "controlfields": [],
        "datafields": [],
    }
    for tag, data in fields:
        field = {"tag": _decode_marc8(tag, reorder=False)}
        if tag.startswith(b"00"):
            record["controlfields"].append(field | {"value": _decode_marc8(data)})
        else:
            subfields = [
                {"code": _decode_marc8(part[:1]), "value": _decode_marc8(part[1:])}
                for part in data.split(b"\x1f")[1:]
            ]
            record["datafields"].append(
                field
                | {
                    "ind1": _decode_marc8(data[:1]),
                    "ind2": _decode_marc8(data[1:2]),
                    "subfields": subfields,
                }
            )
    return "ok", record
