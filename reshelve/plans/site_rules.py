"""Impact analysis for site config changes."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.config import Site, load_site_config
from reshelve.functions.barcodes import normalize_holding_barcode
from reshelve.operators.records import extract_first_subfields
from reshelve.operators.screening import status
from reshelve.plans.holdings import validate_holdings
from reshelve.sources.delivery import Delivery, Folders
from reshelve.storage.scratch import materialize

EXAMPLE_SITES_DIR = Path(__file__).parents[1] / "sites"
_FIELD_KEY = ["rec_no", "field_no"]


def _cleanse_holdings(fields: DataFrame, site: Site, output_col: str) -> DataFrame:
    """Return each holding field's ``status`` and ``label`` under the site's rules, as the struct ``output_col``."""
    extracted = fields.filter(F.col("field.tag") == site.holding_tag).select(
        *_FIELD_KEY,
        F.xxhash64(*_FIELD_KEY).alias("hseq"),
        *extract_first_subfields("field", site.holding_subfields)
    )
    holdings = materialize(
        extracted.withColumn("l_barcode", normalize_holding_barcode("l_barcode", site))
    )
    return validate_holdings(holdings, site).select(
        *_FIELD_KEY, F.struct(status("kept"), "label").alias(output_col)
    )


def _field_outcome(site: Site) -> Column:
    return F.when(F.col("field.tag").isin(*site.local_tags), "stripped").otherwise(
        "kept"
    )


def _unpivot_aspects(df: DataFrame, **aspects: tuple[Column, Column]) -> DataFrame:
    structs = (F.struct(F.lit(aspect), *pair) for aspect, pair in aspects.items())
    typed_structs = (
        struct.cast("struct<aspect:string,old_value:string,new_value:string>")
        for struct in structs
    )
    return df.select(*_FIELD_KEY, F.inline(F.array(*typed_structs)))


def site_rules_impact(
    spark: SparkSession,
    data_dir: Folders,
    old_site: Site | str | Path = EXAMPLE_SITES_DIR / "current.toml",
    new_site: Site | str | Path = EXAMPLE_SITES_DIR / "proposed.toml",
) -> DataFrame:
    """Preview how a site config change would affect the incoming records, before reloading any data.

    Returns one row per data field and changed ``aspect``: a holding's ``status`` or ``label``, or whether the ``field``
    is stripped. Duplicates are detected per config, so rejecting one holding can cause another to be accepted.
    """
    old = load_site_config(old_site)
    new = load_site_config(new_site)
    records = Delivery(spark, data_dir).table("incoming_records")
    fields = records.select("rec_no", F.posexplode("datafields").alias("at", "field"))
    fields = fields.withColumn("field_no", F.col("at") + 1)
    holdings = _cleanse_holdings(fields, old, "old").join(
        _cleanse_holdings(fields, new, "new"), _FIELD_KEY, "full"
    )
    aspects = {
        aspect: (F.col("old")[aspect], F.col("new")[aspect])
        for aspect in ("status", "label")
    }
    comparison = _unpivot_aspects(holdings, **aspects).union(
        _unpivot_aspects(fields, field=(_field_outcome(old), _field_outcome(new)))
    )
    return comparison.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
