"""Allow or block pages by URL, using a small set of host and path rules followed by a block list of any size."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwarden.functions import ColumnLike, first_match
from shopwarden.llm.bloom import BlockedBloomFilter
from shopwarden.llm.frames import string_or_empty, pack_row, staged, unpack_row
from shopwarden.operators.joins import skew_join

ALLOW = "allow"
BLOCK = "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w+|gclid|fbclid)(=|\z)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and all its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _extract_url_part(url: ColumnLike, group_idx: int) -> Column:
    return F.regexp_extract(string_or_empty(url), _URL_PARTS_PATTERN, group_idx)


def url_host(url: ColumnLike) -> Column:
    """Extract the text between the first `://` and the next `/`, `?` or `#`, lowercasing ASCII letters only."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: ColumnLike) -> Column:
    return _extract_url_part(url, 2)


def canonical_url(url: ColumnLike) -> Column:
    """Normalize a URL to its canonical form, or null if it has no host.

    Removes the scheme, credentials, `www.`, default ports, repeated and trailing slashes, tracking parameters
    and the fragment. The remaining query parameters are sorted.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = F.regexp_replace(url_path(url), r"/(?=/|\z)", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat(F.nullif(host, F.lit("")), F.concat_ws("?", path, query))


def filter_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    bits_per_url: int = 16,
    max_filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Allow or block each page by `url`. The longest matching rule wins; if none matches, listed URLs are blocked.

    The canonical forms of `block_list.url` are loaded into a Bloom filter of at most `max_filter_bytes`, which
    is the only data broadcast. Only pages that hit the filter are shuffled for an exact join with the block
    list, so a list that saturates the filter slows the job down but never changes a verdict.

    Adds `host`, `path`, `rule` (null if none matches), `verdict`, `canonical_url` and `listed`. Other columns
    pass through; any that share a name with an output column are overwritten. A null URL, or one without `://`,
    has an empty host and path and is allowed; such URLs are ignored in the block list. Duplicate pages are
    preserved, the block list is deduplicated, and ties between rules of equal length go to the first.
    Empty input returns no rows.
    """
    blocked_urls = staged(
        block_list.select(canonical_url("url").alias("canonical")).dropna().distinct()
    )
    bloom = BlockedBloomFilter.of(
        blocked_urls, "canonical", bits_per_url, max_filter_bytes
    )
    parsed = pack_row(
        pages,
        host=url_host("url"),
        path=url_path("url"),
        canonical=canonical_url("url"),
    )
    probed = bloom.probe(parsed, "canonical", into="suspect")

    lookup = blocked_urls.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    joined = skew_join(probed.filter("suspect"), lookup, ["canonical"])
    flagged = joined.unionByName(
        probed.filter(~F.col("suspect")).withColumn("listed", F.lit(False))
    )

    is_listed = F.coalesce("listed", F.lit(False))
    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    rule_conditions = [
        (rule.fits(F.col("host"), F.col("path")), rule) for rule in longest_first
    ]
    return unpack_row(
        flagged,
        host="host",
        path="path",
        rule=F.coalesce(
            *[F.when(condition, rule.name) for condition, rule in rule_conditions],
            F.lit(None).cast("string"),
        ),
        verdict=first_match(
            [
                *[(condition, rule.verdict) for condition, rule in rule_conditions],
                (is_listed, BLOCK),
            ],
            ALLOW,
        ),
        canonical_url="canonical",
        listed=is_listed,
    )
