"""Transform legacy holdings into the library's copies and load them into the target."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.config import NO_ID, SITE, Site
from reshelve.functions.text import fold_case
from reshelve.functions.values import utc_day, utc_midnight
from reshelve.operators.joins import lookup_join
from reshelve.operators.links import (
    cascade_delete,
    filter_by_parent_ids,
    link_call_numbers,
    remap_merged_ids,
)
from reshelve.operators.lookups import find_duplicate_keys, get_lookup_table
from reshelve.operators.numbering import assign_ids, next_id
from reshelve.operators.screening import (
    filter_accepted,
    is_accepted,
    filter_unique_keys,
    filter_active,
)
from reshelve.operators.shaping import (
    append_aligned,
    assign_columns,
    build_dimension,
    conform_schema,
    count_rows,
    exclude_scope,
    replace_scope,
    soft_delete,
    union_all,
)
from reshelve.operators.tuning import repartition_small_input
from reshelve.plans.call_numbers import build_call_numbers, resolve_label_records
from reshelve.plans.holdings import (
    copy_defaults,
    parse_holdings,
    validate_holding_rows,
    validate_holdings,
    write_validated_holdings,
)
from reshelve.plans.locations import next_shelf_id, map_locations, resolve_shelves
from reshelve.plans.stages import run_stage, run_stages
from reshelve.schemas import COPIES, TABLES
from reshelve.sources.delivery import Delivery, Folders
from reshelve.storage.scratch import materialize
from reshelve.storage.workspace import Draft, Workspace

# Lineage columns stored alongside the target schema, so each staged copy can be traced back to its holding.
STAGING_COLUMNS = ("hseq", "shelf", "record", "label")


def as_copies(items: DataFrame, site: Site, keep: tuple[str, ...] = ()) -> DataFrame:
    """Conform parsed, linked holdings to the target copies schema, applying site codes and target defaults."""
    with_site_codes = assign_columns(
        items,
        {
            "circ_lib": site.library,
            "creator": site.staff_id,
            "editor": site.staff_id,
            "loan_duration": site.loan_duration,
            "fine_level": site.fine_level,
            "create_date": utc_midnight("create_date"),
        },
    )
    return conform_schema(with_site_codes, COPIES, copy_defaults(site), keep)


def _next_copy_id(data: Delivery) -> int:
    """Return the next free copy id, skipping ids in circulations so orphaned loans never reference a new copy."""
    used_ids = data.table("copies").select("id")
    return next_id(
        used_ids.union(data.table("circulations").select("target_copy"))
        if data.has("circulations")
        else used_ids
    )


def _validate_items(out: Draft, data: Delivery, site: Site) -> DataFrame:
    """Write the validated, mapped and parsed holdings with their data quality reports, and return the accepted rows."""
    lookups = data.table("lookups")
    holdings = validate_holdings(repartition_small_input(data.table("holdings")), site)
    holdings = parse_holdings(map_locations(holdings, lookups), site)
    write_validated_holdings(
        out,
        holdings.drop(
            "l_barcode", "l_call_num", "l_location", "location_key", "mapped"
        ),
    )
    map_keys = get_lookup_table(lookups, "location_map").withColumn(
        "location_key", fold_case("name")
    )
    out.write(
        "repeated_map_keys",
        find_duplicate_keys(map_keys, ["location_key"], ["mapped_to", "shelf"]),
    )

    accepted = out.read("screened", "kept")
    raw_values = accepted.select(
        "hseq", "barcode", "bad_price", "l_price", "bad_date", "l_create_date"
    )
    out.write(
        "invalid_values", raw_values.filter(F.col("bad_price") | F.col("bad_date"))
    )
    return accepted.drop(
        "bad_price", "l_price", "bad_date", "l_create_date", "legacy_location"
    )


def _aggregate_shelves_and_labels(holdings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute each distinct shelf ``name`` and the accepted row count (``n_kept``) per egid and label in one pass."""
    grouped = holdings.groupingSets(
        [["shelf"], ["egid", "label"]], "shelf", "egid", "label"
    )
    is_pair = F.grouping("shelf") == 1
    counts = materialize(
        grouped.agg(is_pair.alias("is_pair"), F.count_if(is_accepted()).alias("n_kept"))
    )
    shelf_names = counts.filter(F.col("shelf").isNotNull()).select(
        F.col("shelf").alias("name")
    )
    return shelf_names, counts.filter(F.col("is_pair") & (F.col("n_kept") > 0)).select(
        "egid", "label", "n_kept"
    )


def _link_items(
    items: DataFrame, shelves: DataFrame, labels: DataFrame, site: Site
) -> DataFrame:
    """Look up each item's ``location`` by shelf, and its ``record`` and ``call_number`` by egid and label."""
    locations = shelves.select(
        F.col("name").alias("shelf"), F.col("location_id").alias("location")
    )
    # An item without a label still has a record. Wrapping the label in an array makes the join key null-safe.
    null_safe_key = {"boxed_label": F.array("label")}
    label_lookup = labels.withColumns(null_safe_key).select(
        "egid", *null_safe_key, "record", "call_number", "n_kept"
    )
    linked = lookup_join(
        items.withColumns(null_safe_key),
        label_lookup,
        ["egid", *null_safe_key],
        spread_by="hseq",
        counted_by="n_kept",
    )
    with_locations = lookup_join(
        linked, locations, "shelf", spread_by="hseq", stored=True, typical_rows=items
    )
    return with_locations.fillna(
        {"location": site.default_location, "call_number": NO_ID}
    )


def migrate_items(out: Draft, data: Delivery, site: Site) -> None:
    """Stage: cleanse the holdings and build ``staged_copies``, ``staged_shelves`` and ``staged_call_numbers``."""
    first_copy_id = out.start(lambda: _next_copy_id(data))
    first_call_number_id = out.start(lambda: next_id(data.table("call_numbers")))
    first_shelf_id = out.start(lambda: next_shelf_id(data.shelves(), site))
    accepted = _validate_items(out, data, site)
    items_with_ids = out.start(
        lambda: assign_ids(accepted, ["hseq"], first_copy_id.result())
    )

    # Also create shelves used only by duplicates: staff will put those items there once they are relabelled.
    shelf_names, label_counts = _aggregate_shelves_and_labels(
        out.read("screened", "kept", "duplicates")
    )
    owner = {"owning_lib": site.library}
    shelves = out.start(
        lambda: build_dimension(
            shelf_names, ["name"], owner, first_shelf_id.result(), "location_id"
        )
    )
    labels = materialize(
        resolve_label_records(label_counts, data.table("record_merges"))
    )
    call_numbers = build_call_numbers(
        labels, data.table("record_entries"), first_call_number_id.result(), site
    )

    out.write("staged_call_numbers", call_numbers)
    out.write("staged_shelves", shelves.result())
    linked = _link_items(
        items_with_ids.result(),
        shelves.result(),
        link_call_numbers(labels, call_numbers),
        site,
    )
    out.write("staged_copies", as_copies(linked, site, keep=STAGING_COLUMNS))


def replace_items(out: Draft, data: Delivery, site: Site) -> None:
    """Stage: replace the library's copies and shelves, delete loans of ``removed_copies``, and append call numbers."""
    copies = data.table("copies")
    out.write(
        "removed_copies", copies.filter(F.col("circ_lib") == site.library).select("id")
    )
    out.write(
        "copies",
        replace_scope(copies, data.table("staged_copies"), "circ_lib", site.library),
    )
    out.write(
        "call_numbers",
        append_aligned(data.table("call_numbers"), data.table("staged_call_numbers")),
    )
    out.write(
        "copy_locations",
        replace_scope(
            data.shelves(), data.table("staged_shelves"), "owning_lib", site.library
        ),
    )
    removed_copies = out.read("removed_copies")
    out.write(
        "circulations",
        cascade_delete(
            data.table("circulations"), "target_copy", removed_copies, stored=True
        ),
    )


def retire_merged_records(out: Draft, data: Delivery, site: Site = SITE) -> None:
    """Stage: write the updated record table, soft-deleting every sub record in the merge map."""
    out.write(
        "record_entries",
        soft_delete(
            data.table("record_entries"), data.table("record_merges").select("sub_id")
        ),
    )


ITEM_STAGES = {
    "item_migration": migrate_items,
    "item_publish": replace_items,
    "merged_records_retire": retire_merged_records,
}


def item_migration(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Stage the holdings as copies: cleanse, map, deduplicate, apply merges, and link new shelves and call numbers.

    Returns one row per accepted holding. The target is not modified, and a rerun replaces the previous staging output.
    """
    with Workspace(spark, out_dir).publish("item_migration") as out:
        migrate_items(out, Delivery(spark, data_dir), site)
    return out.read("staged_copies").select(
        "hseq",
        "id",
        "barcode",
        "price",
        utc_day("create_date").alias("create_date"),
        "age_protect",
        "shelf",
        "circ_modifier",
        "record",
        "label",
        "call_number",
        "location",
        "circ_lib",
        "creator",
        "editor",
        "loan_duration",
        "fine_level",
    )


def _find_trial_load_rows(data: Delivery, site: Site) -> dict[str, DataFrame]:
    """Return, per table, the ``row_id`` and ``copy_id`` of the rows to delete when removing the library's items."""
    copies = data.table("copies").filter(F.col("circ_lib") == site.library)
    shelves = data.shelves().filter(F.col("owning_lib") == site.library)
    ids_by_table = {
        "copies": copies.select("id", "id"),
        "circulations": filter_by_parent_ids(
            data.table("circulations").select("id", "target_copy"),
            "target_copy",
            copies,
        ),
        "copy_locations": shelves.select(
            F.coalesce("entry_no", "location_id"), F.lit(None)
        ),
    }
    return {table: df.toDF("row_id", "copy_id") for table, df in ids_by_table.items()}


def item_publish(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Replace the library's target items with the staged ones, soft-delete merged records, and return row counts.

    Copies, call numbers, shelves and circulations are published atomically. Records are soft-deleted afterwards, once
    none of the library's copies reference them. A restart resumes after the last completed stage. Each count is
    computed independently, so reconciling them validates the written tables.
    """
    data = Delivery(spark, data_dir)
    staged, replaced, retired = run_stages(
        ITEM_STAGES, data, Workspace(spark, out_dir), site
    ).values()
    removed = _find_trial_load_rows(data, site)
    staging_tables = {
        "copies": "staged_copies",
        "call_numbers": "staged_call_numbers",
        "copy_locations": "staged_shelves",
    }

    def count_changes(table: str, after: DataFrame) -> DataFrame:
        before = data.shelves() if table == "copy_locations" else data.table(table)
        counts = count_rows(
            n_before=before,
            n_removed=removed.get(table),
            n_added=(
                staged.read(staging_tables[table]) if table in staging_tables else None
            ),
            n_flagged=(
                filter_by_parent_ids(
                    filter_active(before), "id", after.filter("deleted")
                )
                if table == "record_entries"
                else None
            ),
            n_after=after,
        )
        return counts.select(F.lit(table).alias("table_name"), "*")

    written = {
        table: version.read(table)
        for version in (replaced, retired)
        for table in version.tables
    }
    return union_all(
        count_changes(table, after)
        for table, after in written.items()
        if table in TABLES
    )


def library_purge(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Delete the library's trial load and its dependent circulations from the target, and return the deleted ids."""
    data = Delivery(spark, data_dir)
    copies = data.table("copies")
    trial_copies = copies.filter(F.col("circ_lib") == site.library)
    with Workspace(spark, out_dir).publish("library_purge") as out:
        out.write("copies", exclude_scope(copies, "circ_lib", site.library))
        out.write(
            "copy_locations", exclude_scope(data.shelves(), "owning_lib", site.library)
        )
        out.write(
            "circulations",
            cascade_delete(data.table("circulations"), "target_copy", trial_copies),
        )
    removed = _find_trial_load_rows(data, site)
    return union_all(
        df.select(F.lit(table).alias("table_name"), "*")
        for table, df in removed.items()
    )


def _in_trial_load(site: Site) -> Column:
    return (
        F.col("circ_lib").eqNullSafe(site.library)
        & ~F.col("deleted")
        & F.col("barcode").isNotNull()
    )


def _diff_copies(data: Delivery, site: Site) -> DataFrame:
    """Diff accepted holdings against the trial load: one row per barcode on either side, with its ``action``."""
    accepted = filter_unique_keys(
        filter_accepted(validate_holding_rows(data.table("holdings"), site)), "barcode"
    )
    with_locations = resolve_shelves(
        map_locations(accepted, data.table("lookups")), data.shelves(), site
    )
    tracked_values = F.struct("price", "circ_modifier")
    incoming = parse_holdings(with_locations, site).select(
        "barcode",
        "hseq",
        "egid",
        "label",
        "create_date",
        "age_protect",
        "location",
        tracked_values.alias("new"),
    )
    trial_copies = data.table("copies").filter(_in_trial_load(site))
    existing = trial_copies.groupBy("barcode").agg(
        F.min("id").alias("copy_id"), F.min_by(tracked_values, "id").alias("old")
    )
    action = (
        F.when(F.col("copy_id").isNull(), "insert")
        .when(F.col("hseq").isNull(), "retire")
        .when(F.col("new") == F.col("old"), "same")
        .otherwise("update")
    )
    diff = incoming.join(existing, "barcode", "full").withColumn("action", action)
    return (
        diff.withColumn("new", F.coalesce("new", "old"))
        .select("*", "new.*")
        .drop("new", "old")
    )


def _with_call_numbers(
    out: Draft, items: DataFrame, data: Delivery, site: Site
) -> DataFrame:
    """Look up the library's oldest ``call_number`` for each item's label and record, creating any that are missing."""
    if not all(map(data.has, ("call_numbers", "record_entries", "record_merges"))):
        return items.withColumn("call_number", F.lit(NO_ID))
    join_keys = ["label", "record"]
    call_numbers = data.table("call_numbers")
    items = materialize(
        remap_merged_ids(
            items, "egid", data.table("record_merges"), "record", spread_by="hseq"
        )
    )
    existing = call_numbers.filter(F.col("owning_lib") == site.library)
    missing = materialize(
        items.select(*join_keys)
        .dropna()
        .distinct()
        .join(existing.select(*join_keys).distinct(), join_keys, "left_anti")
    )
    new_call_numbers = build_call_numbers(
        missing, data.table("record_entries"), next_id(call_numbers), site
    )
    out.write("call_numbers", append_aligned(call_numbers, new_call_numbers))
    call_number_lookup = (
        existing.unionByName(new_call_numbers)
        .groupBy(*join_keys)
        .agg(F.min("id").alias("call_number"))
    )
    return lookup_join(items, call_number_lookup, join_keys, spread_by="hseq").fillna(
        {"call_number": NO_ID}
    )


def _upsert_copies(out: Draft, data: Delivery, site: Site) -> None:
    copies = data.table("copies")
    out.split(
        "changes",
        _diff_copies(data, site),
        inserts=F.col("action") == "insert",
        otherwise="existing",
    )
    first_id = _next_copy_id(data)

    change = F.struct("action", "copy_id", "price", "circ_modifier").alias("change")
    changes = out.read("changes", "existing").select("barcode", change)
    trial_copies = lookup_join(
        copies.filter(_in_trial_load(site)), changes, "barcode", spread_by="id"
    )
    is_retained = (F.col("id") == F.col("change.copy_id")) & (
        F.col("change.action") != "retire"
    )
    updates = {
        name: F.when(is_retained, F.col("change")[name]).otherwise(F.col(name))
        for name in ("price", "circ_modifier")
    }
    updated = trial_copies.withColumns({"deleted": ~is_retained, **updates}).drop(
        "change"
    )

    inserts = _with_call_numbers(
        out, assign_ids(out.read("changes", "inserts"), ["hseq"], first_id), data, site
    )
    out.write(
        "copies",
        union_all(
            [copies.filter(~_in_trial_load(site)), updated, as_copies(inserts, site)]
        ),
    )


def copies_upsert(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Upsert a newer holdings export into the trial load by barcode, preserving copy ids and circulations.

    Returns the action taken for each barcode. When copies share a barcode, the oldest is matched and the others are
    soft-deleted. Inserted copies get a call number as in ``item_migration``, reusing an existing one where possible,
    provided the delivery includes the call number, record and merge tables.
    """
    merged = run_stage(
        "copies_upsert",
        _upsert_copies,
        Delivery(spark, data_dir),
        Workspace(spark, out_dir),
        site,
    )
    return merged.read("changes").select(
        "barcode", "action", "copy_id", "price", "circ_modifier"
    )
