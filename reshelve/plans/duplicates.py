"""Entity resolution for duplicate records and patrons that exact key matching misses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.functions import marc
from reshelve.functions.text import has_text, trim_spaces, word_set
from reshelve.operators.graph import cluster_by_shared_keys
from reshelve.operators.joins import lookup_join
from reshelve.operators.set_similarity import find_most_similar_sets
from reshelve.operators.spelling import join_within_one_edit
from reshelve.plans.records import parse_active_catalog
from reshelve.sources.delivery import Delivery, Folders
from reshelve.storage.scratch import materialize

TITLE_SIMILARITY = 0.7
# An email or phone number shared by more patrons than this is treated as a placeholder, such as the library's own.
MAX_HOUSEHOLD_SIZE = 20


def _prefix_with_kind(kind: str, values: Column) -> Column:
    """Prefix values with their kind, so that keys of different kinds never collide."""
    return F.transform(values, lambda value: F.concat(F.lit(f"{kind}:"), value))


def _with_cluster_summary(members: DataFrame, sort_key: Column) -> DataFrame:
    summary = members.groupBy("component").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("size")
    )
    joined = lookup_join(
        members, summary.filter(F.col("size") > 1), "component", spread_by="node"
    )
    return joined.withColumn("first", F.coalesce("first", sort_key)).fillna({"size": 1})


def record_clusters(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Cluster active target records and incoming records linked transitively by shared ISBNs or network numbers.

    Each record gets its cluster's size and root record. The root is chosen by origin (target first), then lowest id.
    """
    data = Delivery(spark, data_dir)
    keys = F.concat(
        _prefix_with_kind("isbn", marc.isbns()),
        _prefix_with_kind("network", marc.network_numbers()),
    )
    target = parse_active_catalog(data.table("record_entries")).select(
        F.lit(0), "id", keys
    )
    incoming = data.table("incoming_records").select(F.lit(1), "rec_no", keys)
    records = target.union(incoming).toDF("side", "id", "keys")
    records = materialize(records.withColumn("node", F.monotonically_increasing_id()))

    members = cluster_by_shared_keys(
        records.drop("keys"), records.select("node", F.explode("keys").alias("key"))
    )
    origins = F.lit(["target", "incoming"])
    return _with_cluster_summary(members, F.struct("side", "id")).select(
        origins[F.col("side")].alias("origin"),
        "id",
        origins[F.col("first.side")].alias("root_origin"),
        F.col("first.id").alias("root_id"),
        F.col("size").alias("n_records"),
    )


def patron_contact_clusters(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find households and duplicate registrations: patrons linked transitively by shared emails or phone numbers."""
    patrons = (
        Delivery(spark, data_dir)
        .table("patrons")
        .withColumnRenamed("patron_id", "node")
        .dropna(subset="node")
    )
    email = F.when(has_text("email"), F.lower(trim_spaces("email")))
    digits = F.regexp_replace("phone", "[^0-9]+", "")
    phone_without_extension = F.when(F.length(digits) >= 10, F.substring(digits, 1, 10))
    contacts = F.concat(
        _prefix_with_kind("email", F.array(email)),
        _prefix_with_kind("phone", F.array(phone_without_extension)),
    )

    node_keys = patrons.select("node", F.explode(contacts).alias("key")).dropna()
    members = cluster_by_shared_keys(
        patrons.select("node").distinct(), node_keys, MAX_HOUSEHOLD_SIZE
    )
    return _with_cluster_summary(members, F.col("node")).select(
        F.col("node").alias("patron_id"),
        F.col("first").alias("cluster_id"),
        F.col("size").alias("n_patrons"),
    )


def _full_name(family_col: str, given_col: str) -> Column:
    name = F.concat_ws(
        ",", F.lower(trim_spaces(family_col)), F.lower(trim_spaces(given_col))
    )
    return F.when(has_text(family_col) & has_text(given_col), name)


def patron_account_matches(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Match patrons to existing accounts with the same postal code and a name within edit distance 1.

    Names are deduplicated before comparison, so a placeholder name repeated on both sides yields only one pair.
    """
    data = Delivery(spark, data_dir)
    patrons = data.table("patrons").filter(F.col("postal_code") != "")
    patrons = patrons.select(
        "row_no", "postal_code", _full_name("last_name", "first_name").alias("name")
    ).dropna()
    accounts = data.table("accounts").select(
        "id",
        _full_name("family_name", "first_given_name").alias("account_name"),
        F.explode(F.array_distinct("addresses.post_code")).alias("postal_code"),
    )
    by_name = accounts.dropna().groupBy("postal_code", "account_name")
    unique_names = by_name.agg(F.min("id").alias("id"), F.count("*").alias("n"))

    keys = ["postal_code", "name"]
    matches = join_within_one_edit(
        patrons.select(*keys).distinct(),
        unique_names,
        "postal_code",
        "name",
        "account_name",
    )
    best_matches = matches.groupBy(*keys).agg(
        F.min_by("id", F.struct("distance", "id")).alias("account_id"),
        F.min("distance").alias("distance"),
        F.sum("n").alias("n_candidates"),
    )
    return (
        lookup_join(patrons, best_matches, keys, "inner", spread_by="row_no")
        .distinct()
        .drop(*keys)
    )


def near_title_matches(
    spark: SparkSession, data_dir: Folders, threshold: float = TITLE_SIMILARITY
) -> DataFrame:
    """Find the most similar active target title for each incoming record, catching matches that fingerprints miss.

    Uses the Jaccard similarity of the titles' word sets. The search is exact, not approximate.
    """
    data = Delivery(spark, data_dir)
    words = word_set(marc.first_value(marc.TITLE_TAG)).alias("words")
    incoming = data.table("incoming_records").select(F.col("rec_no").alias("id"), words)
    matches = find_most_similar_sets(
        incoming,
        parse_active_catalog(data.table("record_entries")).select("id", words),
        threshold,
    )
    return matches.select(
        F.col("id").alias("rec_no"), F.col("match_id").alias("record_id"), "similarity"
    )
