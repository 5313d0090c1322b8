"""Cleansing of legacy holdings, and the reports that staff review before items are loaded."""

from datetime import UTC, datetime, time
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.config import SITE, Site
from reshelve.functions.text import trim_spaces
from reshelve.functions.values import (
    strip_price_formatting,
    sum_amounts,
    parse_date,
    parse_money,
)
from reshelve.operators.joins import lookup_join
from reshelve.operators.screening import (
    REASON,
    filter_accepted,
    count_duplicate_keys,
    exclude_values,
    find_collisions,
    is_accepted,
    filter_unique_keys,
    quarantine_duplicates,
    reject_blank_key,
    status,
)
from reshelve.operators.shaping import conform_schema, flag_recent
from reshelve.operators.tuning import repartition_small_input
from reshelve.plans.locations import apply_location_map
from reshelve.schemas import COPIES, HOLDINGS
from reshelve.sources.delivery import Delivery, Folders
from reshelve.sources.header_csv import read_reject_csv, write_reject_csv
from reshelve.storage.scratch import materialize
from reshelve.storage.workspace import Draft, Workspace

BLANK_BARCODE = "blank_barcode"
REJECTED_LOCATION = "refused_location"
DUPLICATE = "duplicate"


def copy_defaults(site: Site) -> dict[str, object]:
    """Return the target's default column values for a new copy."""
    load_time = datetime.combine(site.run_date, time(), UTC)
    return {
        "create_date": load_time,
        "edit_date": load_time,
        "status": 0,
        "location": site.default_location,
        "circulate": True,
        "deposit": False,
        "ref": False,
        "holdable": True,
        "deposit_amount": Decimal("0.00"),
        "opac_visible": True,
        "deleted": False,
        "floating": False,
        "mint_condition": True,
    }


def validate_holding_rows(holdings: DataFrame, site: Site) -> DataFrame:
    """Add the trimmed ``barcode``, ``label`` and ``legacy_location``, and apply the row-level validation rules."""
    trimmed = holdings.withColumns(
        {
            "barcode": trim_spaces("l_barcode"),
            "label": trim_spaces("l_call_num"),
            "legacy_location": trim_spaces("l_location"),
        }
    )
    validated = reject_blank_key(trimmed, "barcode", BLANK_BARCODE)
    return exclude_values(
        validated, "legacy_location", site.refused_locations, REJECTED_LOCATION
    )


def validate_holdings(holdings: DataFrame, site: Site) -> DataFrame:
    """Apply all validation rules. The duplicate barcode check ignores rows rejected by an earlier rule."""
    return quarantine_duplicates(
        validate_holding_rows(holdings, site), "barcode", DUPLICATE, spread_by="hseq"
    )


def get_accepted_barcodes(holdings: DataFrame, site: Site) -> DataFrame:
    """Return the ``barcode`` and ``hseq`` of the holdings that have a barcode and pass all validation rules."""
    return filter_unique_keys(
        filter_accepted(validate_holding_rows(holdings, site)).select(
            "barcode", "hseq"
        ),
        "barcode",
    )


def parse_holdings(holdings: DataFrame, site: Site) -> DataFrame:
    """Add ``price``, ``create_date`` and ``age_protect``, which keeps new items from being sent to other libraries."""
    parsed = holdings.withColumns(
        {"price": parse_money("l_price"), "create_date": parse_date("l_create_date")}
    )
    parsed = parsed.withColumns(
        {
            "bad_price": F.col("price").isNull()
            & (strip_price_formatting("l_price") != "").eqNullSafe(True),
            "bad_date": F.col("create_date").isNull()
            & (trim_spaces("l_create_date") != "").eqNullSafe(True),
        }
    )
    return flag_recent(
        parsed,
        "create_date",
        "age_protect",
        site.protection_rule,
        site.run_date,
        site.protection_months,
    )


def write_validated_holdings(out: Draft, holdings: DataFrame) -> None:
    """Write validated holdings to the ``screened`` table, split into ``kept``, ``duplicates`` and ``quarantine``."""
    out.split(
        "screened", holdings, kept=is_accepted(), duplicates=F.col(REASON) == DUPLICATE
    )


def holdings_cleanse(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Parse and validate all legacy holdings, reporting the reason for each rejected row."""
    holdings = repartition_small_input(Delivery(spark, data_dir).table("holdings"))
    with Workspace(spark, out_dir).publish("holdings_cleanse") as out:
        write_validated_holdings(
            out, parse_holdings(validate_holdings(holdings, site), site)
        )
    location = F.col("legacy_location").alias("location")
    return out.read("screened").select(
        "hseq",
        status("kept"),
        "barcode",
        "label",
        location,
        "price",
        "bad_price",
        "create_date",
        "age_protect",
    )


def shelf_valuation(
    spark: SparkSession, data_dir: Folders, site: Site = SITE
) -> DataFrame:
    """Report the item count, total price and age-protected count of the cleansed holdings mapped to each shelf."""
    data = Delivery(spark, data_dir)
    accepted = parse_holdings(
        filter_accepted(
            validate_holdings(repartition_small_input(data.table("holdings")), site)
        ),
        site,
    )
    return (
        apply_location_map(accepted, data.table("lookups"))
        .groupBy("shelf", "circ_modifier")
        .agg(
            F.count("*").alias("n_items"),
            F.count("price").alias("n_priced"),
            sum_amounts("price").alias("total_price"),
            F.count("age_protect").alias("n_protected"),
        )
    )


def duplicate_barcode_counts(
    spark: SparkSession, data_dir: Folders, site: Site = SITE
) -> DataFrame:
    """Report the barcodes shared by multiple otherwise valid holdings."""
    accepted = filter_accepted(
        validate_holding_rows(Delivery(spark, data_dir).table("holdings"), site)
    )
    return count_duplicate_keys(
        accepted,
        "barcode",
        F.count_distinct("egid").alias("n_records"),
        F.min("hseq").alias("first_hseq"),
    )


def duplicate_barcode_triage(
    spark: SparkSession, data_dir: Folders, site: Site = SITE
) -> DataFrame:
    """Recommend a staff action for each holding quarantined for a duplicate barcode.

    Rows with the same barcode, record, label, location, price and date are duplicate exports of one item: ``drop``
    all but the first. If one item remains for the barcode, ``keep`` it; if several remain, ``relabel`` each.
    """
    accepted = filter_accepted(
        validate_holding_rows(Delivery(spark, data_dir).table("holdings"), site)
    )
    duplicates = lookup_join(
        accepted,
        count_duplicate_keys(accepted, "barcode"),
        "barcode",
        "inner",
        spread_by="hseq",
    )
    item_key = F.struct(
        "egid", "label", "legacy_location", "price", "create_date"
    ).alias("item")
    parsed = materialize(
        parse_holdings(duplicates, site).select("hseq", "barcode", "n_rows", item_key)
    )
    unique_items = materialize(
        parsed.groupBy("barcode", "item").agg(F.min("hseq").alias("hseq")).drop("item")
    )
    item_counts = lookup_join(
        unique_items,
        unique_items.groupBy("barcode").count(),
        "barcode",
        spread_by="hseq",
    )
    with_counts = parsed.join(item_counts.select("hseq", "count"), "hseq", "left")
    action = (
        F.when(F.col("count") == 1, "keep")
        .when(F.col("count") > 1, "relabel")
        .otherwise("drop")
    )
    return with_counts.select("hseq", "barcode", "n_rows", action.alias("action"))


def barcode_collisions(
    spark: SparkSession, data_dir: Folders, site: Site = SITE
) -> DataFrame:
    """List each pair of an accepted holding and an active copy, in any library, that share a barcode."""
    data = Delivery(spark, data_dir)
    collisions = find_collisions(
        get_accepted_barcodes(data.table("holdings"), site),
        data.table("copies"),
        "barcode",
    )
    return collisions.select(
        "hseq", F.col("id").alias("copy_id"), "barcode", "circ_lib"
    )


def blank_barcode_export(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Export the items with a blank barcode as CSV in the full staging schema, and return the records as written."""
    blank_rows = validate_holding_rows(
        Delivery(spark, data_dir).table("holdings"), site
    ).filter(F.col(REASON) == BLANK_BARCODE)
    trimmed_columns = {
        name: trim_spaces(name)
        for name in ("l_price", "l_call_num", "l_barcode", "l_location")
    }
    staged = blank_rows.select(*HOLDINGS.names, F.col("hseq").alias("id")).withColumns(
        trimmed_columns
    )
    with Workspace(spark, out_dir).publish("blank_barcode_export") as out:
        conformed = conform_schema(
            staged, COPIES, copy_defaults(site), keep=HOLDINGS.names
        )
        out.export("blank_barcodes_csv", partial(write_reject_csv, conformed))
    written = read_reject_csv(spark, out.path("blank_barcodes_csv"))
    return written.select(
        F.substring_index("line", ",", 1).cast("long").alias("hseq"), "line"
    )
