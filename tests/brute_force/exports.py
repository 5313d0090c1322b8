"""Reference implementations of the jobs that read and write a delivery's export files."""

from collections import Counter

from reshelve.schemas import HOLDINGS, PATRON_FILE
from tests.brute_force import formats, records
from tests.support import read_table


def exported(folder, kind, skip=0):
    """Yield the key and the line or payload of each physical record, in file order."""
    rows = [
        row
        for row in read_table(folder, "export_records")
        if row["kind"] == kind and row["rec_no"] > skip
    ]
    for row in sorted(rows, key=lambda row: (row["file_name"], row["rec_no"])):
        content = row["payload"] if kind.startswith("marc") else row["line"] or ""
        yield {"file_name": row["file_name"], "rec_no": row["rec_no"]}, content


def bulk_text_read(folder):
    for key, line in exported(folder, "holdings", skip=3):
        cells = formats.parse_copy_text_line(line)
        has_valid_ids = all(
            cell is None or formats.is_int64(cell) for cell in cells[:2]
        )
        status = (
            "cell_count" if len(cells) != 7 else "ok" if has_valid_ids else "bad_id"
        )
        values = (
            [*(cell and int(cell) for cell in cells[:2]), *cells[2:]]
            if status == "ok"
            else [None] * 7
        )
        yield key | {"status": status} | dict(zip(HOLDINGS.names, values))


def patron_csv_read(folder):
    for key, line in exported(folder, "patrons", skip=1):
        cells = formats.parse_csv_line(line, loose=False) or []
        if len(cells) != 14:
            status = "malformed"
        else:
            status = (
                "ok"
                if cells[0] is None or formats.is_int64(cells[0].strip(" "))
                else "bad_id"
            )
        values = (
            [cells[0] and int(cells[0]), *cells[1:]] if status == "ok" else [None] * 14
        )
        yield key | {"status": status} | dict(zip(PATRON_FILE.names, values))


def marc_binary_read(folder):
    for key, payload in exported(folder, "marc"):
        status, record = formats.parse_binary_record(payload)
        yield key | {
            "status": status,
            "leader": record and record["leader"],
            "body": record and records.body(record),
        }


def marcxml_validate(folder):
    for key, payload in exported(folder, "marcxml"):
        if not payload:
            status = "missing"
        elif payload.decode(errors="ignore").encode() != payload:
            status = "bad_utf8"
        else:
            status = "ok" if formats.parse_xml_record(payload) else "malformed"
        yield key | {"status": status, "n_bytes": len(payload or b"")}


def marcxml_read(folder):
    for key, payload in exported(folder, "marcxml"):
        record = formats.parse_xml_record(payload) or {
            "controlfields": [],
            "datafields": [],
        }
        for field_no, field in enumerate(
            record["controlfields"] + record["datafields"], 1
        ):
            for subfield_no, leaf in (
                enumerate(field["subfields"], 1)
                if "subfields" in field
                else [(0, field)]
            ):
                values = {
                    name: (field | leaf).get(name)
                    for name in ("tag", "ind1", "ind2", "code", "value")
                }
                yield key | {"field_no": field_no, "subfield_no": subfield_no} | values


def marcxml_write(folder):
    for record in filter(records.fits_xml, read_table(folder, "incoming_records")):
        yield {
            "rec_no": record["rec_no"],
            "leader": record["leader"] or "",
            "body": records.body(record),
        }


def delivery_import(folder):
    tables = {
        "holdings": bulk_text_read(folder),
        "patrons": patron_csv_read(folder),
        "incoming_records": [*marc_binary_read(folder), *marcxml_validate(folder)],
    }
    counts = Counter(
        (table, row["file_name"], row["status"])
        for table, rows in tables.items()
        for row in rows
    )
    for key, count in counts.items():
        yield dict(
            zip(["table_name", "file_name", "status", "n_records"], [*key, count])
        )
