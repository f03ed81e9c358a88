"""Filter pages by URL, applying allow/block rules first and falling back to host reputation.

Uses only column expressions, aggregations and joins. No Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    when,
)

from nichemap.functions.columns import unique_column_name
from nichemap.llm import shrinkage
from nichemap.llm.scratch import Scratch, store
from nichemap.operators.partitioning import lookup_join

# Common two-label public suffixes. All other hosts are assumed to have a single-label suffix.
COMPOUND_SUFFIXES = (
    "ac.jp",
    "ac.kr",
    "ac.uk",
    "co.id",
    "co.il",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.hk",
    "com.mx",
    "com.sg",
    "com.tr",
    "com.tw",
    "edu.au",
    "go.kr",
    "gov.uk",
    "ne.jp",
    "net.au",
    "or.jp",
    "or.kr",
    "org.au",
    "org.uk",
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to paths with the prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule allows or blocks; it cannot {self.verdict!r}")

    @property
    def name(self) -> str:
        """The host followed by the path."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column that is true where the rule matches the host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class ReputationPolicy:
    """A host is blocked if its bad-page rate minus `z` standard deviations exceeds `max_bad_rate`."""

    max_bad_rate: float = 0.5
    z: float = 1.645
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is none."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if there is none."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def estimate_host_reputation(
    page_labels: DataFrame, policy: ReputationPolicy = ReputationPolicy()
) -> DataFrame:
    """Estimate each host's bad-page rate from the columns `host` and `bad` (null for unlabelled pages).

    Uses hierarchical shrinkage: suffix rates shrink towards the global rate, registered domains towards their
    suffix, and hosts towards their domain. The shrinkage strength is fitted per level. A host without labelled
    pages inherits the rate of the nearest level that has labels.

    Returns `host`, `domain`, `suffix`, `trials`, `failures`, `bad_rate` and `bad_rate_bound`.
    """
    with Scratch(page_labels.sparkSession, "reputation") as scratch:
        hosts = page_labels.where(col("host") != "").groupBy("host")
        hosts = hosts.agg(
            F.count("bad").alias("trials"), count_if("bad").alias("failures")
        )
        hosts = scratch.store(
            hosts.withColumns(_domain_and_suffix(col("host"), policy.compound_suffixes))
        )
        totals = F.sum("trials").alias("trials"), F.sum("failures").alias("failures")
        domains = scratch.store(hosts.groupBy("domain", "suffix").agg(*totals))
        suffixes = scratch.store(domains.groupBy("suffix").agg(*totals))

        posteriors = shrinkage.with_posterior(
            suffixes.withColumn(
                "prior_mean", lit(shrinkage.estimate_pooled_rate(suffixes))
            )
        )
        for children, parent_key in ((domains, "suffix"), (hosts, "domain")):
            priors = posteriors.select(parent_key, col("rate").alias("prior_mean"))
            posteriors = shrinkage.with_posterior(
                scratch.store(lookup_join(children, priors, [parent_key]))
            )
        rates = col("rate").alias("bad_rate"), shrinkage.lower_bound(policy.z).alias(
            "bad_rate_bound"
        )
        return store(
            posteriors.select("host", "domain", "suffix", "trials", "failures", *rates),
            "reputation",
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    policy: ReputationPolicy = ReputationPolicy(),
    url_column: str = "url",
    label_column: str = "bad",
) -> DataFrame:
    """Allow or block each page using the longest matching rule, falling back to host reputation.

    `label_column` is a boolean column that is true for bad pages and null for unlabelled ones.
    Ties between rules of equal length go to the block rule, then to the longer host. Reputation is keyed
    on the host with its user info, port and trailing dot stripped.

    Adds these columns, replacing any with the same names:
    `host`, `path`, `rule` (the matching rule's name, or null), `verdict`, `bad_rate` and `bad_rate_bound`.

    All rows are returned, and duplicates count separately. A null URL, or one without `://`, has an empty
    host and path and no reputation, and is allowed. If no page is labelled, none is blocked by reputation.
    URLs may be of any length. Empty input returns no rows.
    """
    join_key = unique_column_name(pages, "site")
    host, path = col("host"), col("path")
    parsed = pages.withColumns(
        {"host": url_host(col(url_column)), "path": url_path(col(url_column))}
    )
    parsed = parsed.withColumn(
        join_key, regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
    )
    reputation = estimate_host_reputation(
        parsed.select(col(join_key).alias("host"), col(label_column).alias("bad")),
        policy,
    )
    reputation = reputation.select(host.alias(join_key), "bad_rate", "bad_rate_bound")
    joined = lookup_join(
        parsed.drop("bad_rate", "bad_rate_bound"), reputation, [join_key], "left"
    ).drop(join_key)

    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.name), rule.verdict == "block", len(rule.host)),
        reverse=True,
    )
    names = (when(rule.fits(host, path), rule.name) for rule in ranked_rules)
    verdicts = (when(rule.fits(host, path), rule.verdict) for rule in ranked_rules)
    reputation_verdict = when(
        col("bad_rate_bound") > policy.max_bad_rate, "block"
    ).otherwise("allow")
    no_rule = lit(None).cast("string")
    return joined.withColumns(
        {
            "rule": coalesce(*names, no_rule),
            "verdict": coalesce(*verdicts, reputation_verdict),
        }
    )


def _domain_and_suffix(
    host: Column, compound_suffixes: Sequence[str]
) -> dict[str, Column]:
    """Extract the longest known suffix and the domain (suffix plus one label). An IP address is its own domain."""
    num_suffix_labels = lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in compound_suffixes}):
        num_suffix_labels = when(
            substring_index(host, ".", -count).isin(*compound_suffixes), count
        ).otherwise(num_suffix_labels)
    is_ip_address = host.rlike(r"^(\[.*\]|[\d.]+)\z")

    def get_last_labels(count: Column) -> Column:
        return call_function("substring_index", host, lit("."), -count)

    return {
        "domain": when(is_ip_address, host).otherwise(
            get_last_labels(num_suffix_labels + 1)
        ),
        "suffix": when(is_ip_address, "").otherwise(get_last_labels(num_suffix_labels)),
    }
