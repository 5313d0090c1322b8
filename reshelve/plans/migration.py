"""End-to-end migration pipeline, from raw exports to published target tables."""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.config import SITE, Site, load_site_config
from reshelve.operators.dispatch import HandlerFactory
from reshelve.operators.joins import lookup_join
from reshelve.operators.shaping import union_all
from reshelve.plans.catalog import add_entries, dedupe_catalog, extract_items
from reshelve.plans.fines import report_fines
from reshelve.plans.items import ITEM_STAGES
from reshelve.plans.loans import migrate_loans, send_checkouts
from reshelve.plans.patrons import migrate_patrons
from reshelve.plans.stages import require_finished_stages, run_chains, run_stages
from reshelve.sources.cells import RECORD_KEY
from reshelve.sources.delivery import Delivery, Folders
from reshelve.storage.workspace import Version, Workspace

# Within a chain, each stage reads the previous stage's published output. Chains run concurrently.
LOADING_CHAINS = (
    {
        "catalog_convert": dedupe_catalog,
        "catalog_load": add_entries,
        "holdings_extract": extract_items,
        **ITEM_STAGES,
    },
    {"patron_migration": migrate_patrons},
)
CHAINS = (
    *LOADING_CHAINS,
    {"loan_migration": migrate_loans},
    {"fines_report": report_fines},
)
STAGE_NAMES = tuple(name for chain in CHAINS for name in chain)


def run_migration(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site | str | PathLike = SITE,
    stage: str | None = None,
    handler_factory: HandlerFactory | None = None,
) -> dict[str, Version]:
    """Run all unfinished stages, or only the given ``stage``, and return each stage's version.

    ``site`` is a site config, or a path to one, with the library, barcode prefix, first record id and run date. Each
    stage writes its outputs and rejected rows to its own directory under ``out_dir``. Without ``handler_factory``,
    checkouts are a dry run. Live checkouts require the items and patrons they reference to be published first.
    """
    if stage is not None and stage not in STAGE_NAMES:
        raise ValueError(f"Unknown stage {stage}; choose from {', '.join(STAGE_NAMES)}")
    data = Delivery(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    site = load_site_config(site)
    if handler_factory and stage == "loan_migration":
        for chain in LOADING_CHAINS:
            require_finished_stages(chain, data, workspace, site, needed_by=stage)
    if stage:
        [chain] = (chain for chain in CHAINS if stage in chain)
        versions = run_stages(chain, data, workspace, site, only=stage)
    else:
        versions = run_chains(CHAINS, data, workspace, site)
    if "loan_migration" in versions:
        send_checkouts(versions["loan_migration"], workspace, handler_factory)
    return versions


def full_migration(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site | str | PathLike = SITE,
    handler_factory: HandlerFactory | None = None,
) -> DataFrame:
    """Run or resume the full migration and return each migrated copy with its loan and fine counts.

    A loan is counted only if its patron is an existing or newly migrated user in the target system.
    """
    versions = run_migration(
        spark, data_dir, out_dir, site, handler_factory=handler_factory
    )
    users = (
        versions["patron_migration"]
        .read("users")
        .select(F.col("usrname").alias("patron_barcode"))
    )
    requests = (
        versions["loan_migration"]
        .read("requests")
        .select(*RECORD_KEY, "patron_barcode", "barcode")
    )
    loans = lookup_join(requests, users, "patron_barcode", "left_semi")
    count_sources = {
        "n_loans": loans,
        "n_fines": versions["fines_report"].read("fines"),
    }
    counts = union_all(
        df.select("barcode", F.lit(1).alias(name)) for name, df in count_sources.items()
    )
    counts = counts.groupBy("barcode").agg(
        *(F.count(name).alias(name) for name in count_sources)
    )
    copies = (
        versions["item_migration"]
        .read("staged_copies")
        .select("hseq", "barcode", "record", "shelf", "price")
    )
    return lookup_join(copies, counts, "barcode", spread_by="hseq").fillna(
        0, list(count_sources)
    )
