"""Reference implementations of the per-record rules, operating on plain nested dicts."""


def drop_nulls(items):
    return [item for item in items or [] if item is not None]


def filled(text):
    return bool((text or "").strip(" "))


def text(*parts):
    return "".join(part or "" for part in parts)


def body(record):
    lines = [
        text(field["tag"], " ", field["value"])
        for field in drop_nulls(record.get("controlfields"))
    ]
    for field in drop_nulls(record["datafields"]):
        subfields = (
            text("$", subfield["code"], subfield["value"])
            for subfield in drop_nulls(field["subfields"])
        )
        lines.append(text(field["tag"], " ", field["ind1"], field["ind2"], *subfields))
    return "\n".join(lines)


def fits_xml(record):
    code_points = map(ord, text(record["leader"], body(record)))
    return all(
        code in (9, 10, 13) or (code >= 32 and code not in (0xFFFE, 0xFFFF))
        for code in code_points
    )


def clean(record):
    """Clean a record and return its validation status and the cleaned record."""
    control_fields = [
        field for field in drop_nulls(record["controlfields"]) if filled(field["value"])
    ]
    data_fields = []
    for field in drop_nulls(record["datafields"]):
        if valid_subfields := [
            item
            for item in drop_nulls(field["subfields"])
            if item["code"] is not None and filled(item["value"])
        ]:
            data_fields.append(
                field
                | {name: " " for name in ("ind1", "ind2") if field[name] is None}
                | {"subfields": valid_subfields}
            )
    cleaned = record | {"controlfields": control_fields, "datafields": data_fields}
    if not all(
        len(tag := text(field["tag"])) == 3 and tag.isascii() and tag.isdigit()
        for field in control_fields + data_fields
    ):
        return "bad_tag", cleaned
    return (
        "bad_text" if not fits_xml(cleaned) else "ok" if data_fields else "empty"
    ), cleaned


def drop_fields(record, *tags):
    return record | {
        "datafields": [
            field
            for field in drop_nulls(record["datafields"])
            if field["tag"] not in tags
        ]
    }


def stamp(record, tag, code, value):
    field = {
        "tag": tag,
        "ind1": " ",
        "ind2": " ",
        "subfields": [{"code": code, "value": str(value)}],
    }
    return record | {"datafields": [*drop_fields(record, tag)["datafields"], field]}


def subfield_a_values(record, tag):
    subfields = (
        item
        for field in drop_nulls(record["datafields"])
        if field["tag"] == tag
        for item in drop_nulls(field["subfields"])
    )
    return [
        item["value"]
        for item in subfields
        if item["code"] == "a" and filled(item["value"])
    ]


def key_of(value):
    return "".join(
        character
        for character in value.lower()
        if character.isalpha() or character.isdecimal()
    )


def fingerprint(record):
    """Return a record's status, match fingerprint and quality. ``record`` is None if its XML could not be parsed."""
    keys = record and [
        key_of(text(*subfield_a_values(record, tag)[:1]))
        for tag in ("245", "100", "020")
    ]
    if not keys or not keys[0]:
        return {
            "status": "no_title" if record else "bad_xml",
            "fingerprint": None,
            "quality": None,
        }
    return {
        "status": "ok",
        "fingerprint": "|".join(keys),
        "quality": len(drop_fields(record, "901", "903")["datafields"]),
    }


def title_words(record):
    return frozenset(
        map(key_of, text(*subfield_a_values(record, "245")[:1]).split(" "))
    ) - {""}
