"""Tests that jobs with no SQL equivalent match their row-by-row Python reference implementations."""

import pytest
from reshelve.plans.duplicates import near_title_matches
from reshelve.plans.migration import full_migration
from tests.brute_force import catalog, duplicates, exports, records
from tests.support import read_table, collect_rows

pytestmark = pytest.mark.usefixtures("checked_writes")

EXACT_JOBS = [
    catalog.catalog_convert,
    catalog.catalog_fingerprint_export,
    catalog.catalog_load,
    catalog.catalog_snapshot,
    catalog.fingerprint_match,
    catalog.fingerprint_pool_sort,
    catalog.holding_barcodes_rewrite,
    catalog.holdings_extract,
    catalog.local_fields_strip,
    catalog.marc_field_census,
    catalog.records_fingerprint,
    catalog.records_renumber,
    catalog.stream_record_matching,
    catalog.tcn_assign,
    duplicates.location_spelling_suggest,
    duplicates.patron_account_matches,
    duplicates.patron_contact_clusters,
    duplicates.record_clusters,
    exports.bulk_text_read,
    exports.delivery_import,
    exports.marc_binary_read,
    exports.marcxml_read,
    exports.marcxml_write,
    exports.patron_csv_read,
]


def test_near_title_matches_returns_a_best_match_per_incoming_title(spark, delivery):
    incoming = {
        record["rec_no"]: records.title_words(record)
        for record in catalog.incoming(delivery)
    }
    target = {
        entry["id"]: records.title_words(entry["record"])
        for entry in catalog.active_target_entries(delivery)
    }
    expected = duplicates.find_best_matches(incoming, target, 0.7)
    matches = collect_rows(near_title_matches(spark, delivery))
    assert sorted(match["rec_no"] for match in matches) == sorted(expected)
    for match in matches:
        similarity, best_match_ids = expected[match["rec_no"]]
        assert (
            match["similarity"] == similarity and match["record_id"] in best_match_ids
        )
