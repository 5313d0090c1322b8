"""Map legacy locations to the target's shelves and circulation modifiers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reshelve.config import SITE, Site
from reshelve.functions.text import fold_case, location_key, replace_literals
from reshelve.operators.lookups import (
    canonicalize_code,
    lookup_enrich,
    resolve_id,
    get_lookup_table,
)
from reshelve.operators.numbering import next_id
from reshelve.operators.shaping import insert_missing
from reshelve.operators.spelling import find_closest_entry
from reshelve.sources.delivery import Delivery, Folders
from reshelve.storage.workspace import Workspace

MAX_EDIT_DISTANCE = 2
SAMPLE_PER_SHELF = 25


def apply_location_map(df: DataFrame, lookups: DataFrame) -> DataFrame:
    """Look up ``l_location``, adding ``location_key``, ``mapped``, ``shelf`` and ``circ_modifier``."""
    keyed = df.withColumn("location_key", location_key("l_location"))
    columns = {"mapped": F.lit(True), "shelf": "shelf", "circ_modifier": "mapped_to"}
    enriched = lookup_enrich(
        keyed,
        get_lookup_table(lookups, "location_map"),
        "location_key",
        columns,
        ignore_case=True,
    )
    return enriched.withColumn("mapped", F.col("mapped").isNotNull())


def map_locations(df: DataFrame, lookups: DataFrame) -> DataFrame:
    """Apply the location map and normalize each modifier to the target's canonical code."""
    return canonicalize_code(
        apply_location_map(df, lookups),
        "circ_modifier",
        get_lookup_table(lookups, "circ_modifier"),
    )


def resolve_shelves(df: DataFrame, shelves: DataFrame, site: Site) -> DataFrame:
    """Add ``location``: the id of the library's existing shelf with that name, falling back to the default shelf."""
    library_shelves = shelves.filter(F.col("owning_lib") == site.library)
    return resolve_id(
        df, library_shelves, "shelf", "location_id", "location", site.default_location
    )


def next_shelf_id(shelves: DataFrame, site: Site) -> int:
    return max(next_id(shelves, "location_id"), site.default_location + 1)


def count_by_location(holdings: DataFrame) -> DataFrame:
    """Count holdings (``n_rows``) per normalized ``l_location``."""
    return holdings.groupBy(location_key("l_location").alias("l_location")).agg(
        F.count("*").alias("n_rows")
    )


def location_mapping(
    spark: SparkSession, data_dir: Folders, site: Site = SITE
) -> DataFrame:
    """Map each holding's location to a shelf and modifier, and resolve the shelf against the target's shelves."""
    data = Delivery(spark, data_dir)
    mapped = map_locations(
        data.table("holdings").select("hseq", "l_location"), data.table("lookups")
    )
    return resolve_shelves(mapped, data.shelves(), site).drop("l_location")


def location_consolidate(
    spark: SparkSession, data_dir: Folders, site: Site = SITE
) -> DataFrame:
    """Merge legacy locations using the site's ordered text replacements, and count the holdings each merge affects."""
    locations = (
        count_by_location(Delivery(spark, data_dir).table("holdings"))
        .dropna()
        .select(
            F.col("l_location").alias("old_location"),
            replace_literals("l_location", site.location_replacements).alias(
                "new_location"
            ),
            "n_rows",
        )
    )
    return locations.withColumn(
        "n_merged", F.sum("n_rows").over(Window.partitionBy("new_location"))
    )


def location_spelling_suggest(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Suggest the closest map key by edit distance for each unmapped legacy location."""
    data = Delivery(spark, data_dir)
    lookups = data.table("lookups")
    location_counts = apply_location_map(
        count_by_location(data.table("holdings")), lookups
    )
    unmapped = location_counts.filter(~F.col("mapped") & (F.col("location_key") != ""))
    map_keys = get_lookup_table(lookups, "location_map").select(fold_case("name"))
    return find_closest_entry(
        unmapped.select(F.col("location_key").alias("location"), "n_rows"),
        "location",
        map_keys,
        MAX_EDIT_DISTANCE,
    )


def shelves_insert_missing(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Insert the shelves that the library's holdings need and the target lacks, and return the updated shelf table."""
    data = Delivery(spark, data_dir)
    shelves = data.shelves()
    used_locations = apply_location_map(
        count_by_location(data.table("holdings")), data.table("lookups")
    )
    required_shelves = used_locations.select(
        F.col("shelf").alias("name"), F.lit(site.library).alias("owning_lib")
    )
    first_id = next_shelf_id(shelves, site)
    with Workspace(spark, out_dir).publish("shelves_insert_missing") as out:
        out.write(
            "copy_locations",
            insert_missing(
                shelves,
                required_shelves,
                ["owning_lib", "name"],
                first_id,
                "location_id",
            ),
        )
    is_new = (F.col("location_id") >= first_id).eqNullSafe(True)
    return out.read("copy_locations").select(
        "owning_lib", "name", is_new.alias("is_new"), "location_id"
    )


def review_sample(
    spark: SparkSession, data_dir: Folders, size: int = SAMPLE_PER_SHELF
) -> DataFrame:
    """Return a deterministic sample of holdings, stratified by shelf, for manual review.

    Rows are ranked by a hash of ``hseq``. Spark keeps only each task's top ``size`` rows per shelf before the shuffle,
    so a large shelf is never shuffled in full to a single task.
    """
    data = Delivery(spark, data_dir)
    mapped = apply_location_map(data.table("holdings"), data.table("lookups"))
    sample_window = Window.partitionBy("shelf").orderBy(
        F.sha2(F.col("hseq").cast("string"), 256)
    )
    sampled = mapped.withColumn("draw_no", F.row_number().over(sample_window)).filter(
        F.col("draw_no") <= size
    )
    strata = mapped.groupBy(F.col("shelf").alias("stratum")).agg(
        F.count("*").alias("n_stratum")
    )
    return sampled.join(strata, F.col("shelf").eqNullSafe(F.col("stratum"))).select(
        "hseq", "shelf", "draw_no", "n_stratum", "l_barcode", "l_call_num"
    )
