"""Tests for binary MARC and MARCXML records. All records, including the corrupt ones, are synthetic."""

from hypothesis import given
from hypothesis import strategies as st

from reshelve import SITE, Delivery
from reshelve.functions.marc import record_body
from reshelve.operators.records import clean_records, drop_fields, set_id_field
from reshelve.operators.screening import filter_accepted, status
from reshelve.plans.records import expand_barcodes
from reshelve.schemas import INCOMING_RECORDS, RECORD_COLUMNS
from reshelve.sources.marc_binary import read_marc_binary
from reshelve.sources.marcxml import (
    parse_records,
    read_marcxml,
    record_xml,
    validate_records,
    write_marcxml,
)
from tests.brute_force import formats
from tests.support import (
    build_binary_record,
    collect_rows,
    text_batch_strategy,
    collect_sorted_tuples,
    write_export,
)

RECORD = build_binary_record(
    (b"001", b" x1 "),
    (b"245", b"10\x1fa\xa1\xe2od\xe2z \xe3\xe2e\xe8\x1fb"),
    (b"500", b"  "),
)


def test_combining_marks_follow_base_character_within_subfield(spark):
    decoded_df = read_marc_binary(spark.createDataFrame([(RECORD,)], "payload binary"))
    acute, circumflex, diaeresis = map(chr, (0x301, 0x302, 0x308))
    title = f"Ło{acute}dz{acute} e{circumflex}{acute}{diaeresis}"
    assert collect_sorted_tuples(decoded_df, record_body()) == [
        (f"001  x1 \n245 10$a{title}$b\n500   ",)
    ]


def test_binary_reader_supports_utf8(spark):
    payloads = [
        (build_binary_record((b"245", "10\x1faŁódź 😀".encode())),),
        (RECORD,),
        (RECORD[:-1],),
    ]
    decoded_df = read_marc_binary(
        spark.createDataFrame(payloads, "payload binary"), "utf-8"
    )
    assert collect_sorted_tuples(decoded_df, status(), record_body()) == [
        ("encoding", ""),
        ("ok", "245 10$aŁódź 😀"),
        ("structure", ""),
    ]


def test_binary_reader_matches_reference_parser_on_corrupt_records(spark):
    replacements = [
        b"",
        b"0",
        b"9",
        b" ",
        b"\x1b",
        b"\x1d",
        b"\x1e",
        b"\x1f",
        b"\xb2",
        b"\xe2",
        b"\xff",
    ]
    payloads = [
        RECORD[:i] + replacement + RECORD[i + 1 :]
        for i in range(len(RECORD))
        for replacement in replacements
    ]
    payloads += [
        None,
        b"",
        build_binary_record(),
        *(RECORD[:size] for size in range(len(RECORD))),
    ]
    decoded_df = read_marc_binary(
        spark.createDataFrame([(payload,) for payload in payloads], "payload binary")
    )
    for row in collect_rows(decoded_df):
        record = None if row["reason"] else {name: row[name] for name in RECORD_COLUMNS}
        assert (row["reason"] or "ok", record) == formats.parse_binary_record(
            row["payload"]
        )


def test_xml_validation_is_strict(spark):
    expected = {
        None: "missing",
        b"": "missing",
        b"<record>\xff</record>": "bad_utf8",
        b"<record>\xed\xa0\x80</record>": "bad_utf8",
        b"<record>": "malformed",
        b"<record/>junk": "malformed",
        b"<record/><record/>": "malformed",
        b"<record>a & b</record>": "malformed",
        b"<record>\x1b</record>": "malformed",
        b"<record>&#27;</record>": "malformed",
        b"<record>\xef\xbf\xbf</record>": "malformed",
        "<record/>".encode("utf-16-le"): "malformed",
        b"<?xml version='1.0'?><record><x:y/><!-- note --></record>\n": "ok",
    }
    validated_df = validate_records(
        spark.createDataFrame([(payload,) for payload in expected], "payload binary")
    )
    assert dict(collect_sorted_tuples(validated_df, "payload", status())) == expected


def test_record_splitting_handles_comments_cdata_and_namespace_prefixes(
    spark, tmp_path
):
    def build_xml(leader, prefix=""):
        return f"<{prefix}record><{prefix}leader>{leader}</{prefix}leader></{prefix}record>"

    files = {
        "comments.xml": f"<!-- <record> --><collection>{build_xml('a<!--<record>-->')}<!--{build_xml('no')}--></collection>",
        "cdata.xml": "<collection>"
        + build_xml("<![CDATA[<record> <m:x></collection>]]>")
        + build_xml("a record"),
        "prefixed.xml": f"\ufeff<m:collection xmlns:m='urn:x'>{build_xml('c', 'm:')}\n{build_xml('d', 'm:')}</m:collection>",
        "unclosed.xml": f"<collection><record><!-- cut{build_xml('e')}{build_xml('f<!-- record -->')}</collection>",
        "other.xml": "This is no collection.",
        "empty.xml": "<?xml version='1.0'?><collection/>",
    }
    write_export(tmp_path, "marcxml", files)
    assert collect_sorted_tuples(
        read_marcxml(spark, f"{tmp_path}/exports/marcxml"),
        "file_name",
        "rec_no",
        "reason",
        "leader",
    ) == [
        ("cdata.xml", 1, None, "<record> <m:x></collection>"),
        ("cdata.xml", 2, None, "a record"),
        ("comments.xml", 1, None, "a"),
        ("other.xml", 0, "malformed", None),
        ("prefixed.xml", 1, None, "c"),
        ("prefixed.xml", 2, None, "d"),
        ("unclosed.xml", 1, "malformed", None),
        ("unclosed.xml", 2, None, "e"),
        ("unclosed.xml", 3, None, "f"),
    ]


@given(
    texts=text_batch_strategy(
        " ",
        "\t",
        "\r",
        "\n",
        "<record>",
        "</collection>",
        "&amp;",
        "]]>",
        '"',
        "'",
        "\x85",
        "😀",
    ),
    tasks=st.integers(1, 3),
)
def test_xml_round_trip_preserves_text(spark, tmp_path_factory, texts, tasks):
    originals = [
        {
            "rec_no": rec_no,
            "leader": text,
            "controlfields": [{"tag": text, "value": text}],
            "datafields": [
                {
                    "tag": text,
                    "ind1": text,
                    "ind2": "",
                    "subfields": [{"code": text, "value": text}],
                }
            ],
        }
        for rec_no, text in enumerate(texts)
    ]
    records_df = spark.createDataFrame(originals, INCOMING_RECORDS).repartition(tasks)
    output_dir = str(tmp_path_factory.mktemp("xml") / "collections")
    write_marcxml(records_df, output_dir, "rec_no")
    from_files_df = read_marcxml(spark, output_dir).selectExpr(
        "bigint(xml_id) AS rec_no", *RECORD_COLUMNS
    )
    from_column_df = parse_records(
        records_df.select("rec_no", record_xml().alias("marc")), "marc"
    )
    for parsed_df in (from_files_df, from_column_df.select("rec_no", *RECORD_COLUMNS)):
        assert (
            sorted(collect_rows(parsed_df), key=lambda record: record["rec_no"])
            == originals
        )


def test_record_operators_are_idempotent(spark, delivery):
    operators = [
        lambda df: filter_accepted(clean_records(df)),
        lambda df: drop_fields(df, SITE.local_tags),
        lambda df: set_id_field(df, "903", "a", "rec_no"),
        lambda df: expand_barcodes(df, SITE),
    ]
    for operator in operators:
        first_pass_df = operator(Delivery(spark, delivery).table("incoming_records"))
        assert collect_rows(operator(first_pass_df).orderBy("rec_no")) == collect_rows(
            first_pass_df.orderBy("rec_no")
        )
