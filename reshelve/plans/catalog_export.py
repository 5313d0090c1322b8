"""Export each library's records with its copies embedded, in the migration input format."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.config import NO_ID, SITE, Site
from reshelve.functions import marc
from reshelve.functions.values import utc_day
from reshelve.operators.joins import lookup_join
from reshelve.operators.records import set_id_field
from reshelve.operators.screening import (
    REASON,
    filter_accepted,
    is_accepted,
    filter_active,
    reject,
    status,
)
from reshelve.sources.delivery import Delivery, Folders
from reshelve.sources.marcxml import (
    read_written_marcxml,
    snapshot_catalog,
    write_marcxml,
)
from reshelve.storage.scratch import materialize
from reshelve.storage.workspace import Workspace


def _build_holding_field(site: Site) -> Column:
    """Build a copy's MARC holding field in the format ``holdings_extract`` reads, omitting null subfields."""
    values = {
        "l_location": F.col("shelf"),
        "l_call_num": F.col("label"),
        "l_barcode": F.col("barcode"),
        "l_price": F.col("price").cast("string"),
        "l_create_date": utc_day("create_date").cast("string"),
    }
    codes = dict(site.holding_subfields)
    structs = (
        F.struct(F.lit(codes[name]).alias("code"), value.alias("value"))
        for name, value in values.items()
    )
    subfields = F.array(*structs)
    non_null_subfields = F.filter(
        subfields, lambda subfield: subfield["value"].isNotNull()
    )
    return marc.data_field(
        F.lit(site.holding_tag), F.lit(" "), F.lit(" "), non_null_subfields
    )


def _validate_copies(data: Delivery, records: DataFrame, site: Site) -> DataFrame:
    """Return each active copy with its ``record``, holding ``field`` and, if not exportable, a rejection reason."""
    exported_columns = [
        "id",
        "circ_lib",
        "call_number",
        "location",
        "barcode",
        "price",
        "create_date",
    ]
    copies = filter_active(data.table("copies")).select(*exported_columns)
    first_shelf_name = F.min_by(
        "name", F.struct(F.col("entry_no").isNull(), "entry_no")
    ).alias("shelf")
    shelves = (
        data.shelves()
        .groupBy(F.col("location_id").alias("location"))
        .agg(first_shelf_name)
    )
    record_statuses = records.select(F.col("id").alias("record"), status())
    call_numbers = data.table("call_numbers").selectExpr(
        "id as call_number", "label", "record", "true as is_labelled"
    )
    enriched = lookup_join(
        copies,
        lookup_join(call_numbers, record_statuses, "record"),
        "call_number",
        spread_by="id",
    )
    enriched = lookup_join(
        enriched, shelves, "location", spread_by="id", typical_rows=copies
    )

    validated = reject(enriched, F.col("circ_lib").isNull(), "no_library")
    validated = reject(validated, F.col("is_labelled").isNull(), "no_call_number")
    validated = reject(validated, F.col("status").isNull(), "no_live_record")
    validated = reject(validated, F.col("status") != "ok", "bad_xml")
    validated = reject(
        validated,
        F.concat_ws("", "shelf", "label", "barcode").rlike(marc.INVALID_XML_CHARS),
        "bad_text",
    )
    return validated.select(
        "id", "circ_lib", "record", _build_holding_field(site).alias("field"), REASON
    )


def library_catalog_export(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Export each library's records as XML collections, with that library's copies embedded as holdings.

    Files are written to ``collections/circ_lib=<library>``. Active copies that cannot be exported are quarantined in
    ``judged_copies``. Returns the records as read back from the export. The format stores all of a library's copies
    of a title in a single record, so each such group, but nothing larger, must fit in one task.
    """
    data = Delivery(spark, data_dir)
    entries = (
        filter_active(data.table("record_entries"))
        .filter(F.col("id") != NO_ID)
        .select("id", "marc")
    )
    with Workspace(spark, out_dir).publish("library_catalog_export") as out:
        records = materialize(
            set_id_field(snapshot_catalog(entries), *marc.TARGET_ID_FIELD)
        )
        out.split(
            "judged_copies",
            _validate_copies(data, records, site),
            exported=is_accepted(),
        )
        sorted_fields = F.sort_array(F.collect_list(F.struct("id", "field")))[
            "field"
        ].alias("holdings")
        holdings = (
            out.read("judged_copies", "exported")
            .groupBy("circ_lib", "record")
            .agg(sorted_fields)
        )
        embedded = holdings.join(
            filter_accepted(records).withColumnRenamed("id", "record"), "record"
        )
        embedded = embedded.withColumn(
            "datafields",
            F.concat(marc.fields_without_tags(site.holding_tag), "holdings"),
        )
        out.export(
            "collections",
            partial(write_marcxml, embedded, id_column="record", apart_by="circ_lib"),
        )

    written = filter_accepted(read_written_marcxml(spark, out.path("collections")))
    library = F.col("circ_lib") if "circ_lib" in written.columns else F.lit(None)
    return written.select(
        library.cast("int").alias("circ_lib"),
        F.col("xml_id").cast("long").alias("record"),
        F.size(marc.fields_with_tag(site.holding_tag)).cast("long").alias("n_copies"),
        marc.record_body().alias("body"),
    )
