"""Parse binary MARC (ISO 2709) encoded in MARC-8 or UTF-8.

Each record is split into fields using its directory. Parsing runs in Arrow batches, which is more than twice as fast as
the equivalent logic written with Spark's higher-order functions.
"""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame

from reshelve.functions.arrow import decoder_udf
from reshelve.operators.tuning import compute_once, repartition_small_input
from reshelve.schemas import CONTROL_FIELDS, DATA_FIELDS, TEXT, columns

RECORD_TERMINATOR = "\x1d"
SUBFIELD_DELIMITER = "\x1f"

# Supported non-ASCII MARC-8 bytes: special Latin letters, and combining marks that precede their base letter.
LETTERS = {0xA1: "Ł", 0xA2: "Ø", 0xA5: "Æ", 0xB1: "ł", 0xB2: "ø", 0xB5: "æ"}
COMBINING_MARKS = {
    0xE1: "\N{COMBINING GRAVE ACCENT}",
    0xE2: "\N{COMBINING ACUTE ACCENT}",
    0xE3: "\N{COMBINING CIRCUMFLEX ACCENT}",
    0xE4: "\N{COMBINING TILDE}",
    0xE8: "\N{COMBINING DIAERESIS}",
    0xE9: "\N{COMBINING CARON}",
    0xEA: "\N{COMBINING RING ABOVE}",
    0xF0: "\N{COMBINING CEDILLA}",
}

_CHARACTERS = LETTERS | COMBINING_MARKS
_UNDECODABLE = re.compile(rf"[^\x00-\x1a\x1c-\x7f{''.join(map(chr, _CHARACTERS))}]")
_MARKS_THEN_BASE = re.compile(
    f"([{''.join(map(chr, COMBINING_MARKS))}]++)(.?)", re.DOTALL
)

# Record structure patterns, matched against one character per byte. 0x1E terminates the directory and each field.
_FRAME = re.compile(
    r"(?P<leader>(?P<length>[0-9]{5}).{7}(?P<start>[0-9]{5}).{7}).*\x1d", re.DOTALL
)
_DIRECTORY = re.compile(r"(?:.{3}[0-9]{9})*\x1e", re.DOTALL)
_ENTRY = re.compile("(.{3})(.{4})(.{5})", re.DOTALL)
_CONTROL_FIELD = re.compile(r"[^\x1d\x1e]*\x1e")
_DATA_FIELD = re.compile(r"[^\x1d-\x1f]{2}(?:\x1f[^\x1d-\x1f]++)*\x1e")

_DECODED = columns(
    reason=TEXT, leader=TEXT, controlfields=CONTROL_FIELDS, datafields=DATA_FIELDS
)
_STRUCTURE_ERROR = ("structure", None, None, None)
_ENCODING_ERROR = ("encoding", None, None, None)


def _from_marc8(raw: str) -> str:
    """Decode MARC-8, moving combining marks after their base letter as Unicode requires."""
    return _MARKS_THEN_BASE.sub(r"\2\1", raw).translate(_CHARACTERS)


def _from_utf8(raw: str) -> str:
    return raw.encode("latin-1").decode("utf-8")


def _split_record(record: str) -> tuple | None:
    """Return a record's undecoded leader, control fields and data fields, or None if its structure is invalid."""
    frame = _FRAME.fullmatch(record)
    if not frame or int(frame["length"]) != len(record):
        return None
    directory = record[frame.end("leader") : int(frame["start"])]
    data = record[int(frame["start"]) :]
    if not _DIRECTORY.fullmatch(directory):
        return None

    controlfields, datafields = [], []
    for tag, length, offset in _ENTRY.findall(directory):
        start = int(offset)
        field = data[start : start + int(length)]
        is_control = tag.startswith("00")
        if not (_CONTROL_FIELD if is_control else _DATA_FIELD).fullmatch(field):
            return None
        if is_control:
            controlfields.append((tag, field[:-1]))
        else:
            indicators, *subfields = field[:-1].split(SUBFIELD_DELIMITER)
            datafields.append(
                (
                    tag,
                    *indicators,
                    [(subfield[0], subfield[1:]) for subfield in subfields],
                )
            )
    return frame["leader"], controlfields, datafields


def _decode_fields(
    leader: str, controlfields: list, datafields: list, decoder: Callable[[str], str]
) -> tuple:
    def decode(raw: str) -> str:
        return raw if raw.isascii() else decoder(raw)

    def decode_bytewise(raw: str) -> str:
        return raw if raw.isascii() else "".join(map(decoder, raw))

    return (
        decode_bytewise(leader),
        [(decode_bytewise(tag), decode(value)) for tag, value in controlfields],
        [
            (
                decode_bytewise(tag),
                decode(ind1),
                decode(ind2),
                [(decode(code), decode(value)) for code, value in subfields],
            )
            for tag, ind1, ind2, subfields in datafields
        ],
    )


def _decode_marc8(payload: bytes) -> tuple:
    record = payload.decode("latin-1")
    if not (parts := _split_record(record)):
        return _STRUCTURE_ERROR
    if _UNDECODABLE.search(record):
        return _ENCODING_ERROR
    return None, *(parts if record.isascii() else _decode_fields(*parts, _from_marc8))


def _decode_utf8(payload: bytes) -> tuple:
    if not (parts := _split_record(payload.decode("latin-1"))):
        return _STRUCTURE_ERROR
    try:
        return None, *(
            parts if payload.isascii() else _decode_fields(*parts, _from_utf8)
        )
    except UnicodeDecodeError:
        return _ENCODING_ERROR


_DECODERS = {
    "marc-8": decoder_udf(_decode_marc8, _DECODED),
    "utf-8": decoder_udf(_decode_utf8, _DECODED),
}


def read_marc_binary(records: DataFrame, encoding: str = "marc-8") -> DataFrame:
    """Decode each ``payload`` as ``marc-8`` or ``utf-8`` into a nested record, ignoring the leader's declared encoding.

    Records are rejected as ``structure`` if malformed, or as ``encoding`` if they contain a character set escape
    sequence or an unsupported byte. Best-effort decoding would write incorrect text to a shared catalogue.
    """
    decoded = compute_once(
        repartition_small_input(records), "_decoded", _DECODERS[encoding]("payload")
    )
    return decoded.select(*records.columns, "_decoded.*")
