"""Classify URLs using a small set of host and path rules and a blocklist of any size.

The blocklist's canonical URLs populate a blocked Bloom filter (Putze, Sanders and Singler, 2007):
each URL hashes to one 512-bit block and sets one bit in each of its eight words. The filter is capped
in size and broadcast. Definite misses need no shuffle. Only possible hits go through an exact hash
join with the blocklist, so a saturated filter costs time but never changes a verdict.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthspark.errors import InvalidArgumentError
from healthspark.llm.expressions import ascii_lower
from healthspark.llm.joins import target_rows_per_shard, staged
from healthspark.operators.rows import prevent_filter_pushdown
from healthspark.operators.skew import KeySalter

ALLOW, BLOCK = "allow", "block"
BITS_PER_URL = 16
# Caps the filter at 32 MB, enough for 16 million URLs at the default bits per URL.
MAX_BLOCKS = 1 << 19
# Query parameters that track the traffic source and do not affect which page is served.
TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)"

_WORDS_PER_BLOCK = 8
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: int = BITS_PER_URL,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``listed``, ``rule`` and ``verdict`` for each row's ``url``.

    The longest matching rule applies, with ties going to the first. If no rule matches, a URL is
    blocked when its canonical form equals that of a ``url`` in ``blocklist``. A null URL, or one
    without ``://``, has an empty host and path, matches no rule or blocklist entry, and is allowed.
    Duplicate rows and URLs of any length are all classified, and either input may be empty. Other
    columns pass through unless overwritten by an output column of the same name.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise InvalidArgumentError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    url = F.col("url")
    flagged = flag_listed_urls(pages, blocklist, bits_per_url, max_blocks)
    matched_rule = _longest_matching_rule(rules)
    blocklist_verdict = F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    return flagged.withColumns(
        {"host": url_host(url), "path": url_path(url)}
    ).withColumns(
        {
            "rule": matched_rule["rule"],
            "verdict": F.coalesce(matched_rule["verdict"], blocklist_verdict),
        }
    )


def flag_listed_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    bits_per_url: int = BITS_PER_URL,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add a ``listed`` column that is true if the canonical form of ``url`` is in the blocklist."""
    canonical = canonicalize_url(F.col("url")).alias("canonical")
    blocked_urls = staged(
        prevent_filter_pushdown(blocklist.select(canonical), "canonical")
        .dropna()
        .distinct()
    )
    required_blocks = math.ceil(
        blocked_urls.count() * bits_per_url / (64 * _WORDS_PER_BLOCK)
    )
    bloom_filter = BlockedBloomFilter(
        blocked_urls, "canonical", max(1, min(required_blocks, max_blocks))
    )
    keyed_pages = pages.select(
        F.struct("*").alias("row"), canonical, _salt_hash(pages).alias("salt")
    )
    probed = bloom_filter.probe(prevent_filter_pushdown(keyed_pages, "canonical"))

    candidates = probed.filter("possible")
    salter = KeySalter(candidates, ["canonical"], target_rows_per_shard(candidates))
    salted_blocklist = salter.replicate(
        blocked_urls.withColumn("listed", F.lit(True))
    ).hint("shuffle_hash")
    joined = salter.split(candidates, "salt").join(
        salted_blocklist, ["canonical", "shard"], "left"
    )
    combined = joined.unionByName(
        probed.filter(~F.col("possible")), allowMissingColumns=True
    )
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() != "listed"
    ]
    return combined.select(
        *passthrough_columns, F.col("listed").isNotNull().alias("listed")
    )


class BlockedBloomFilter:
    """A Bloom filter over one column, stored as at most ``n_blocks`` rows of nine longs."""

    def __init__(self, df: DataFrame, column: str, n_blocks: int):
        self._block = F.pmod(F.xxhash64(column), F.lit(n_blocks))
        bit_hash = F.xxhash64(F.lit(1), column)
        self._masks = {
            f"word_{i}": F.call_function(
                "shiftleft",
                F.lit(1).cast("long"),
                F.shiftright(bit_hash, 6 * i).bitwiseAND(63),
            )
            for i in range(_WORDS_PER_BLOCK)
        }
        word_aggs = (F.bit_or(mask).alias(word) for word, mask in self._masks.items())
        self._blocks = staged(df.groupBy(self._block.alias("block_no")).agg(*word_aggs))

    def probe(self, df: DataFrame) -> DataFrame:
        """Add a ``possible`` column, true for every value in the filter and for false positives."""
        bit_checks = (
            F.col(word).bitwiseAND(mask) != 0 for word, mask in self._masks.items()
        )
        return (
            df.join(F.broadcast(self._blocks), self._block == F.col("block_no"), "left")
            .withColumn("possible", F.coalesce(reduce(and_, bit_checks), F.lit(False)))
            .drop("block_no", *self._masks)
        )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Drops the scheme, user info, ``www.``, default ports, the host's trailing dot, repeated and
    trailing slashes, tracking parameters and the fragment, and sorts the remaining parameters.
    """
    host = F.regexp_replace(
        url_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    path = F.regexp_replace(url_path(url), r"/(?=/|\z)", "")
    query_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
    return F.when(
        _extract_url_part(url, 1) != "", F.concat_ws("?", F.concat(host, path), query)
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _salt_hash(pages: DataFrame) -> Column:
    """Hash the id columns and raw URL into a salt that spreads a hot URL's rows across shards."""
    return F.xxhash64(
        *(name for name in ("page_id", "doc_id", "url") if name in pages.columns)
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        in_domain = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        return F.when(in_domain & F.col("path").startswith(rule.path), rule_struct)

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    no_match = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(*map(match_rule, sorted_rules), no_match)
