"""Export a migration's changes as bulk-load text files for a target database."""

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.config import SITE, Site
from reshelve.operators.links import filter_by_parent_ids, explode_children
from reshelve.operators.numbering import next_id
from reshelve.operators.screening import filter_active
from reshelve.operators.shaping import union_all
from reshelve.plans.cutover import LOAD_CHAINS
from reshelve.plans.metarecords import group_records
from reshelve.plans.stages import overlay, run_chains, run_stage
from reshelve.schemas import COPIES
from reshelve.sources.copy_text import write_copy_text
from reshelve.sources.delivery import Delivery, Folders
from reshelve.storage import files
from reshelve.storage.workspace import Draft, Version, Workspace

LOAD_ORDER_FILE = "load_order.json"
_SHELF_COLUMNS = ["location_id", "name", "owning_lib"]
# Columns of inserted rows that hold generated ids, which depend on the ids available in the target.
_NEW_ID_COLUMNS = {
    "copy_locations": ["location_id"],
    "copies": ["id", "location"],
    "accounts": ["id", "card", "mailing_address", "billing_address"],
    "cards": ["id", "usr"],
    "addresses": ["id", "usr"],
}


def _compute_changes(
    before: Delivery, versions: Mapping[str, Version], site: Site
) -> dict[tuple[str, str], DataFrame]:
    """Return the rows for each (table, action), ordered so that no step orphans an item or a group."""
    staged = versions["item_migration"]
    replaced = versions["item_publish"]
    groups = versions["metarecord_grouping"]
    # Stage output from earlier releases lacks the removed copies and the first new group id, so recompute if missing.
    if "removed_copies" in replaced.tables:
        removed_copies = replaced.read("removed_copies")
    else:
        removed_copies = before.table("copies").filter(
            F.col("circ_lib") == site.library
        )
    first_new_group_id = groups.notes.get("first_new_id") or next_id(before.groups())

    loans = before.table("circulations").select("id", "target_copy")
    removed_loans = filter_by_parent_ids(
        loans, "target_copy", removed_copies, stored=True
    )
    deleted_records = (
        versions["merged_records_retire"].read("record_entries").filter("deleted")
    )
    newly_deleted = filter_by_parent_ids(
        filter_active(before.table("record_entries")).select("id"),
        "id",
        deleted_records,
        spread_by="id",
    )
    accounts = versions["patron_migration"].read("accounts", "new")

    def extract_child_table(name: str) -> DataFrame:
        children = explode_children(accounts, name, "usr")
        return children.select(*children.drop("usr").columns, "usr")

    return {
        ("circulations", "delete"): removed_loans.select("id"),
        ("copies", "delete"): removed_copies.select("id"),
        ("copy_locations", "delete"): before.shelves()
        .filter(F.col("owning_lib") == site.library)
        .select(*_SHELF_COLUMNS),
        ("copy_locations", "insert"): staged.read("staged_shelves").select(
            *_SHELF_COLUMNS
        ),
        ("call_numbers", "insert"): staged.read("staged_call_numbers"),
        ("copies", "insert"): staged.read("staged_copies").select(*COPIES.names),
        ("record_entries", "flag"): newly_deleted,
        ("accounts", "insert"): accounts.drop("cards", "addresses"),
        ("cards", "insert"): extract_child_table("cards"),
        ("addresses", "insert"): extract_child_table("addresses"),
        ("metarecords", "insert"): groups.read("metarecords").filter(
            F.col("id") >= first_new_group_id
        ),
        ("memberships", "insert"): groups.read("added").select("metarecord", "source"),
    }


def _write_load_files(out: Draft, changes: Mapping[tuple[str, str], DataFrame]) -> None:
    steps = []
    for step_number, ((table, action), df) in enumerate(changes.items(), 1):
        folder = f"{step_number:02d}_{action}_{table}"
        out.export(folder, partial(write_copy_text, df))
        steps.append(
            {"folder": folder, "table": table, "action": action, "columns": df.columns}
        )
    files.write_text_atomically(
        out.spark, out.path(LOAD_ORDER_FILE), json.dumps(steps, indent=2)
    )


def _read_load_file_lines(
    version: Version,
    site: Site,
    folder: str,
    table: str,
    action: str,
    columns: list[str],
) -> DataFrame:
    def mask_new_id(value: Column, index: Column) -> Column:
        is_new_id = index.isin(*map(columns.index, _NEW_ID_COLUMNS[table]))
        if table == "copies":
            is_new_id &= (index != columns.index("location")) | (
                value != str(site.default_location)
            )
        return F.when(is_new_id, "#").otherwise(value)

    line = F.col("value")
    has_new_ids = action == "insert" and table in _NEW_ID_COLUMNS
    return version.spark.read.text(version.path(folder), lineSep="\n").select(
        F.lit(table).alias("table_name"),
        F.lit(action).alias("action"),
        line.alias("line"),
        (
            F.array_join(F.transform(F.split(line, "\t"), mask_new_id), "\t")
            if has_new_ids
            else line
        ).alias("masked"),
    )


def target_load_files(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Write the item, patron and group migrations as bulk-load files of rows to delete, insert and soft-delete.

    Unchanged rows are omitted. ``load_order.json`` lists each folder's table, action and columns in load order. Apply
    them in one transaction, because users and cards reference each other. Returns the lines read back from the files,
    with a ``masked`` column that hides generated copy, shelf and user ids so that two trial runs can be compared.
    """
    data = Delivery(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    versions = run_chains(LOAD_CHAINS, data, workspace, site)
    grouped = run_stage(
        "metarecord_grouping",
        group_records,
        overlay(data, versions.values()),
        workspace,
        site,
    )
    versions["metarecord_grouping"] = grouped
    input_folders = [version.folder for version in versions.values()]
    written = workspace.once(
        "target_load_files",
        input_folders,
        lambda out: _write_load_files(out, _compute_changes(data, versions, site)),
    )
    steps = json.loads(files.read_text(spark, written.path(LOAD_ORDER_FILE)))
    return union_all(_read_load_file_lines(written, site, **step) for step in steps)
