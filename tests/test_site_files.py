from datetime import date

import pytest

from reshelve.config import SITE, Site, load_site_config
from reshelve.plans.site_rules import EXAMPLE_SITES_DIR, site_rules_impact
from tests.support import collect_sorted_tuples, write_delivery


def test_example_config_matches_defaults_and_custom_config_overrides_them(tmp_path):
    assert load_site_config(EXAMPLE_SITES_DIR / "current.toml") == SITE
    settings = [
        "run_date = 2030-01-02",
        "card_as_password = false",
        'location_replacements = [["A", "B"]]',
    ]
    (tmp_path / "site.toml").write_text("\n".join(settings))
    expected = Site(
        run_date=date(2030, 1, 2),
        card_as_password=False,
        location_replacements=(("A", "B"),),
    )
    assert load_site_config(tmp_path / "site.toml") == expected


@pytest.mark.parametrize(
    "line",
    [
        "libary = 1",
        "library = true",
        "first_record_id = -1",
        "barcode_prefix = 33577",
        'run_date = "tomorrow"',
        'marc_encoding = "latin-1"',
        'local_tags = ["59"]',
        'refused_locations = "Attic"',
        'location_replacements = [["A"]]',
        'holding_subfields = {l_colour = "z"}',
        'holding_subfields = {l_price = "99"}',
    ],
)
def test_rejects_unknown_and_invalid_settings(tmp_path, line):
    (tmp_path / "site.toml").write_text(line)
    with pytest.raises(ValueError, match=line.split()[0]):
        load_site_config(tmp_path / "site.toml")


def test_impact_report_lists_status_label_and_field_changes(spark, tmp_path):
    def build_holding(barcode, location, label):
        subfields = [
            {"code": code, "value": value}
            for code, value in zip("pch", (barcode, location, label))
        ]
        return {"tag": "852", "subfields": subfields}

    first_fields = [
        None,
        build_holding("1", "Mending", "Mending"),
        {"tag": "590"},
        {"tag": "959"},
        {"tag": None},
    ]
    second_fields = [
        build_holding("33577000000001", "Attic", " Q 1"),
        build_holding("2", "Staff only", "Staff only "),
    ]
    records = [
        {"rec_no": 1, "datafields": first_fields},
        {"rec_no": 2, "datafields": second_fields},
        {"rec_no": 3},
    ]
    input_dir = write_delivery(tmp_path, incoming_records=records)
    assert collect_sorted_tuples(site_rules_impact(spark, input_dir)) == [
        (1, 2, "status", "duplicate", "refused_location"),
        (1, 3, "field", "stripped", "kept"),
        (1, 4, "field", "kept", "stripped"),
        (2, 1, "label", "Q 1", "Attic"),
        (2, 1, "status", "duplicate", "kept"),
        (2, 2, "status", "refused_location", "kept"),
    ]
    assert (
        collect_sorted_tuples(
            site_rules_impact(
                spark, input_dir, SITE, EXAMPLE_SITES_DIR / "current.toml"
            )
        )
        == []
    )
