"""Allow or block URLs using a small set of host and path rules and a block list of any size."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshelve.llm.bloom import flag_bloom_matches
from reshelve.llm.frames import unpack_rows
from reshelve.operators.joins import lookup_join
from reshelve.storage.scratch import materialize

# Query parameters used only for visitor tracking.
TRACKING_PARAMETER = r"^(utm_[a-z]+|fbclid|gclid)(=|\z)"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def _url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return F.translate(_url_part(url, 1), _UPPER_CASE, _UPPER_CASE.lower())


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    The scheme, user info, leading ``www.``, default port, duplicate and trailing slashes, tracking parameters and
    fragment are removed, and the remaining query parameters are sorted.
    """
    host = F.regexp_replace(url_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = F.regexp_replace(url_path(url), r"/(?=/|\z)", "")
    params = F.filter(
        F.split(_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER),
    )
    query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    return F.when(
        _url_part(url, 1) != "", F.concat_ws("?", F.concat(host, path), query)
    )


def _longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict != "block",
                rule,
            ),
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name:string,verdict:string>")
    )


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[Rule],
    block_list_df: DataFrame,
    bits_per_url: float = 16,
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule``, a ``listed`` flag and a ``verdict`` for each ``url``.

    The matching rule determines the verdict, and block rules win length ties. If no rule matches, a URL is blocked when
    its canonical form equals that of a ``url`` in ``block_list_df``. A blocked Bloom filter rules out most pages
    without a shuffle. Only candidate matches are joined to the list, on hash and text, to remove false positives.

    A URL that is null or lacks ``://`` has an empty host and path, is never listed, and is allowed. Such URLs and
    duplicates are ignored in the block list. Each row of ``pages_df`` produces one output row, and either input may be
    empty. Existing columns with the same names as the added columns are overwritten.
    """
    url = F.col("url").cast("string")
    listed_df = (
        block_list_df.select(canonical_url(url).alias("canonical")).dropna().distinct()
    )
    listed_df = materialize(
        listed_df.withColumns(
            {"url_hash": F.xxhash64("canonical"), "listed": F.lit(True)}
        )
    )
    parsed_df = pages_df.select(
        F.struct("*").alias("row"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        F.explode(F.array(canonical_url(url))).alias("canonical"),
    )
    flagged_df = flag_bloom_matches(
        parsed_df.withColumn("url_hash", F.xxhash64("canonical")),
        listed_df,
        F.col("url_hash"),
        bits_per_url,
    )
    candidates_df = flagged_df.filter("possible").withColumn(
        "spread", F.xxhash64(F.col("row").cast("string"))
    )
    joined_df = lookup_join(
        candidates_df,
        listed_df,
        ["url_hash", "canonical"],
        spread_by="spread",
        stored=True,
    )
    classified_df = joined_df.unionByName(
        flagged_df.filter("not possible"), allowMissingColumns=True
    )
    classified_df = classified_df.withColumn(
        "rule", _longest_matching_rule(F.col("host"), F.col("path"), rules)
    )
    return unpack_rows(
        classified_df,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule.name"),
        verdict=F.coalesce(
            "rule.verdict", F.when(F.col("listed"), "block").otherwise("allow")
        ),
        listed=F.col("listed").isNotNull(),
    )
