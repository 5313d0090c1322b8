"""Reference implementations that compute the expected output of the catalogue jobs for a delivery."""

from collections import defaultdict
from functools import cache
from itertools import count

from tests.brute_force import formats, records
from tests.brute_force.exports import exported
from tests.brute_force.records import drop_nulls
from tests.support import read_table

LOCAL_TAGS = ("852", "029", "049", "590", "949", "989", "999")


def select_columns(row, *names):
    return {name: row[name] for name in names}


@cache
def target(folder):
    """Return each record entry with its parsed ``record``, which is None if the XML cannot be parsed."""
    return [
        entry | {"record": formats.parse_xml_record(entry["marc"])}
        for entry in read_table(folder, "record_entries")
    ]


def active_target_entries(folder):
    return [
        entry for entry in target(folder) if entry["record"] and not entry["deleted"]
    ]


def incoming(folder):
    return sorted(
        read_table(folder, "incoming_records"), key=lambda record: record["rec_no"]
    )


def target_ranks(folder):
    ranks = defaultdict(list)
    for entry in active_target_entries(folder):
        if (result := records.fingerprint(entry["record"]))["status"] == "ok":
            ranks[result["fingerprint"]].append(
                (False, -result["quality"], entry["id"])
            )
    return ranks


def convert(folder, input_records):
    """Return the valid cleaned records in order, each with its 903 id field, fingerprint, TCN outcome and lead id."""
    entries = read_table(folder, "record_entries")
    existing_tcns = {
        entry["tcn_value"].lstrip(" \t\n\r\f\v")
        for entry in entries
        if entry["tcn_value"] and not entry["deleted"]
    }
    ids = count(max([150_000, *(entry["id"] + 1 for entry in entries)]))
    converted = []
    claimed_tcns = set()
    ranks = target_ranks(folder)
    for record in (
        record for status, record in map(records.clean, input_records) if status == "ok"
    ):
        old_id = next(
            (
                field["value"].strip(" ")
                for field in record["controlfields"]
                if field["tag"] == "001"
            ),
            None,
        )
        conditions = {
            "missing": not old_id,
            "in_use": old_id in existing_tcns,
            "claimed": old_id in claimed_tcns,
        }
        outcome = next(
            (name for name, applies in conditions.items() if applies), "kept"
        )
        claimed_tcns.add(old_id)
        record = (
            record
            | records.fingerprint(record)
            | {"id": next(ids), "old_id": old_id, "outcome": outcome}
        )
        converted.append(
            records.stamp(record, "903", "a", record["id"])
            | {"kept_tcn": old_id if outcome == "kept" else None}
        )
        if record["fingerprint"]:
            ranks[record["fingerprint"]].append(
                (True, -record["quality"], record["id"])
            )
    for record in converted:
        is_new, _, lead_id = min(
            ranks[record["fingerprint"]], default=(True, 0, record["id"])
        )
        record |= {
            "lead_id": None if lead_id == record["id"] else lead_id,
            "lead_is_new": is_new,
        }
    return converted


def convert_export(folder):
    decoded = [
        (key, formats.parse_binary_record(payload)[1])
        for key, payload in exported(folder, "marc")
    ]
    return convert(folder, [key | record for key, record in decoded if record])


def holding_barcode(value):
    return formats.long_barcode(value) if records.filled(value) else value


def extract_holdings(input_records, id_column):
    sequence = count(1)
    codes = {
        "l_price": "9",
        "l_call_num": "h",
        "l_barcode": "p",
        "l_location": "c",
        "l_create_date": "x",
    }
    for record in input_records:
        for field in (
            field for field in drop_nulls(record["datafields"]) if field["tag"] == "852"
        ):
            first_values = {
                subfield["code"]: subfield["value"]
                for subfield in reversed(drop_nulls(field["subfields"]))
            }
            row = {"hseq": next(sequence), "egid": record[id_column]} | {
                name: first_values.get(code) or "" for name, code in codes.items()
            }
            yield row | {"l_barcode": holding_barcode(row["l_barcode"])}


def holdings_extract(folder):
    return extract_holdings(incoming(folder), "rec_no")


def holding_barcodes_rewrite(folder):
    for record in incoming(folder):
        for field_no, field in enumerate(record["datafields"] or [], 1):
            for subfield_no, subfield in enumerate(
                (field or {}).get("subfields") or [], 1
            ):
                if field["tag"] == "852" and subfield and subfield["code"] == "p":
                    position = {
                        "rec_no": record["rec_no"],
                        "field_no": field_no,
                        "subfield_no": subfield_no,
                    }
                    yield position | {
                        "old_value": subfield["value"],
                        "new_value": holding_barcode(subfield["value"]),
                    }


def local_fields_strip(folder):
    for record in incoming(folder):
        stripped = records.drop_fields(
            select_columns(record, "datafields"), *LOCAL_TAGS
        )
        n_removed = len(drop_nulls(record["datafields"])) - len(stripped["datafields"])
        yield {
            "rec_no": record["rec_no"],
            "n_removed": n_removed,
            "body": records.body(stripped),
        }


def records_renumber(folder):
    for record in convert(folder, incoming(folder)):
        yield select_columns(record, "rec_no", "id", "old_id") | {
            "tags": ",".join(field["tag"] for field in record["datafields"])
        }


def records_fingerprint(folder):
    return [
        select_columns(record, "rec_no", "status", "fingerprint", "quality")
        for record in convert(folder, incoming(folder))
    ]


def tcn_assign(folder):
    for record in convert(folder, incoming(folder)):
        yield select_columns(record, "rec_no", "id", "outcome", "kept_tcn") | {
            "tcn_value": record["kept_tcn"] or f"AUTO-{record['id']}"
        }


def fingerprint_match(folder):
    for record in convert(folder, incoming(folder)):
        if record["lead_id"] is not None:
            yield {"sub_id": record["id"]} | select_columns(
                record, "rec_no", "lead_id", "lead_is_new"
            )


def catalog_fingerprint_export(folder):
    return [
        select_columns(entry, "id", "deleted") | records.fingerprint(entry["record"])
        for entry in target(folder)
    ]


def fingerprint_pool_sort(folder):
    rows_by_origin = {
        "target": catalog_fingerprint_export(folder),
        "incoming": convert(folder, incoming(folder)),
    }
    pool = [
        row | {"origin": origin}
        for origin, rows in rows_by_origin.items()
        for row in rows
        if row["fingerprint"]
    ]
    for position, row in enumerate(
        sorted(pool, key=lambda row: (row["fingerprint"], row["id"]), reverse=True), 1
    ):
        yield {"position": position} | select_columns(
            row, "origin", "id", "fingerprint", "quality"
        )


def catalog_snapshot(folder):
    for entry in target(folder):
        body = entry["record"] and records.body(
            records.stamp(entry["record"], "901", "c", entry["id"])
        )
        yield select_columns(entry, "id", "deleted", "tcn_source", "tcn_value") | {
            "parsed": body is not None,
            "body": body,
        }


def _count_loaded_fields(record):
    return len(records.drop_fields(record, *LOCAL_TAGS)["datafields"])


def catalog_convert(folder):
    for key, payload in exported(folder, "marc"):
        status, record = formats.parse_binary_record(payload)
        if (status := records.clean(record)[0] if record else status) != "ok":
            yield key | {"status": status} | dict.fromkeys(
                ["id", "lead_id", "kept_tcn", "n_fields"]
            )
    for record in convert_export(folder):
        row = record | {"status": "ok", "n_fields": _count_loaded_fields(record)}
        yield select_columns(
            row,
            "file_name",
            "rec_no",
            "status",
            "id",
            "lead_id",
            "kept_tcn",
            "n_fields",
        )


def catalog_load(folder):
    columns = ("id", "is_new", "deleted", "kept_tcn", "n_fields")
    for entry in target(folder):
        n_fields = entry["record"] and len(entry["record"]["datafields"])
        yield select_columns(
            entry
            | {"is_new": False, "kept_tcn": entry["tcn_value"], "n_fields": n_fields},
            *columns,
        )
    for record in convert(folder, incoming(folder)):
        yield select_columns(
            record
            | {
                "is_new": True,
                "deleted": False,
                "n_fields": _count_loaded_fields(record),
            },
            *columns,
        )


def marc_field_census(folder):
    occurrences_by_key = defaultdict(list)
    records_by_origin = {
        "incoming": incoming(folder),
        "target": [entry["record"] for entry in active_target_entries(folder)],
    }
    for origin, origin_records in records_by_origin.items():
        for record_index, record in enumerate(origin_records):
            for field in drop_nulls(record["datafields"]):
                for subfield in drop_nulls(field["subfields"]):
                    occurrences_by_key[
                        origin, field["tag"] or "", subfield["code"] or ""
                    ].append((record_index, subfield["value"] or ""))
    for key, occurrences in occurrences_by_key.items():
        yield dict(zip(["origin", "tag", "code"], key)) | {
            "n_values": len(occurrences),
            "n_records": len(dict(occurrences)),
            "n_blank": sum(not records.filled(value) for _, value in occurrences),
            "max_length": max(len(value) for _, value in occurrences),
        }


def stream_record_matching(folder):
    leads = {
        fingerprint: min(ranks)[2]
        for fingerprint, ranks in target_ranks(folder).items()
    }
    for record in incoming(folder):
        fingerprint = records.fingerprint(record)["fingerprint"]
        status = (
            "no_title"
            if not fingerprint
            else "matched" if fingerprint in leads else "new"
        )
        yield {
            "rec_no": record["rec_no"],
            "status": status,
            "lead_id": leads.get(fingerprint),
        }
