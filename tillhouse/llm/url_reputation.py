"""Filter URLs by allow/block rules and host reputation, using only built-in functions.

A host's bad-page rate is estimated with hierarchical empirical Bayes. Each public suffix's rate has
a beta prior centred on the overall rate, each registered domain's on its suffix's rate, and each
host's on its domain's rate. The dispersion at each level is fitted from the labelled pages. Hosts
with few labels therefore shrink toward their parent's rate, while hosts with many labels are scored
mostly on their own data.
"""

from collections.abc import Sequence
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.tables import create_literal_df, store
from tillhouse.operators.hot_keys import HotKeys
from tillhouse.operators.joins import lookup_join

# Common multi-label public suffixes. In production, pass those from the Public Suffix List.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

_LEVELS = ("suffix", "domain", "site")
_MIN_PRIOR_PAGES = 0.1


def create_rules_df(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Create a small DataFrame of ``verdict`` and ``rule`` from pairs like ``("block", "example.com/ads/")``."""
    return create_literal_df(spark, rules, "verdict string, rule string")


def parse_url_parts(url_col: str = "url") -> list[Column]:
    """Extract ``host`` (ASCII-lowercased) and ``path``. Both are empty if the URL has no ``://``."""
    host_and_path = F.regexp_extract(F.coalesce(url_col, F.lit("")), r"://([^?#]*)", 1)
    return _split_host_and_path(host_and_path)


def compute_host_reputation(
    pages: DataFrame,
    confidence: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Return one reputation row per host, given pages with ``host`` and a boolean ``bad`` (null if unlabelled).

    The metrics are ``n_labelled``, ``n_bad``, ``bad_rate`` (the posterior mean) and ``bad_rate_low``
    (a one-sided lower bound at the given confidence). Hosts that differ only in userinfo, port or a
    trailing dot are one site and share these metrics. An IP address is treated as its own domain.
    If no pages are labelled, every rate is 0.5, with a lower bound well below that.
    """
    count_exprs = F.count("bad").alias("n"), F.count_if("bad").alias("k")
    hosts = store(
        _with_domain_hierarchy(
            pages.groupBy("host").agg(*count_exprs), multi_label_suffixes
        ),
        "hosts",
    )
    n, k = F.col("n"), F.col("k")
    n_labelled, n_bad = (total or 0 for total in hosts.agg(F.sum(n), F.sum(k)).first())
    posteriors = None
    for depth, level in enumerate(_LEVELS):
        level_counts = hosts.groupBy(*_LEVELS[: depth + 1]).agg(
            F.sum(n).alias("n"), F.sum(k).alias("k")
        )
        if posteriors is None:
            global_posterior = {
                "family": n_labelled,
                "alpha": n_bad + 1.0,
                "beta": n_labelled - n_bad + 1.0,
            }
            level_counts = level_counts.withColumns(
                {name: F.lit(value) for name, value in global_posterior.items()}
            )
        else:
            parent = _LEVELS[depth - 1]
            level_counts = lookup_join(
                level_counts,
                posteriors.select(parent, n.alias("family"), "alpha", "beta"),
                parent,
            )
        posteriors = _shrink_toward_parent(store(level_counts, level))
    sites = posteriors.select(
        "site",
        n.alias("n_labelled"),
        k.alias("n_bad"),
        F.expr("alpha / (alpha + beta) AS bad_rate"),
        _beta_lower_bound(F.col("alpha"), F.col("beta"), confidence).alias(
            "bad_rate_low"
        ),
    )
    return lookup_join(hosts.select("host", "site"), sites, "site").drop("site")


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: DataFrame,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Classify each page as allowed or blocked by URL rules, falling back to host reputation.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the ``compute_host_reputation`` metrics.

    A rule matches its host and all subdomains if the ``url``'s path starts with the rule's path. The
    longest match applies; ties prefer block over allow, then the lexicographically greatest rule. If
    no rule matches, a page is blocked when its host's ``bad_rate_low`` exceeds ``max_bad_rate``.

    ``outcomes`` has ``page_id`` and ``bad``; a page is bad if any of its outcomes is bad. Null outcomes
    are ignored, as are rules that are null or neither allow nor block. Pages without a parseable URL
    share the empty host. Rows with a null id are still classified, and pages are not deduplicated.
    URLs are never truncated, other columns are ignored, and empty input produces empty output.
    """
    pages = store(pages.select("page_id", *parse_url_parts()), "urls")
    labelled = pages.join(
        outcomes.groupBy("page_id").agg(F.bool_or("bad").alias("bad")),
        "page_id",
        "left",
    )
    hosts = compute_host_reputation(labelled, confidence, multi_label_suffixes)
    metric_columns = hosts.columns[1:]
    hosts = hosts.join(
        _collect_rules_per_host(pages.select("host").distinct(), rules), "host", "left"
    )
    best_match = F.array_max(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["path"]))
    )
    reputation_verdict = F.when(
        F.col("bad_rate_low") > max_bad_rate, "block"
    ).otherwise("allow")
    enriched = lookup_join(
        pages, store(hosts, "reputation"), "host", hot=HotKeys.find(pages, "host")
    )
    return enriched.withColumn("fit", best_match).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        F.coalesce("fit.verdict", reputation_verdict).alias("verdict"),
        *metric_columns
    )


def _split_host_and_path(host_and_path: Column) -> list[Column]:
    host = F.translate(
        F.substring_index(host_and_path, "/", 1), ascii_uppercase, ascii_lowercase
    )
    return [
        host.alias("host"),
        F.regexp_extract(host_and_path, r"(?s)/.*", 0).alias("path"),
    ]


def _last_labels(host_col: str, count: Column) -> Column:
    return F.call_function("substring_index", F.col(host_col), F.lit("."), -count)


def _collect_rules_per_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    rules = rules.where(
        F.col("verdict").isin("allow", "block") & F.col("rule").isNotNull()
    )
    rules = rules.select(
        F.length("rule").alias("length"),
        "verdict",
        "rule",
        *_split_host_and_path(F.col("rule"))
    )
    max_labels = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    rule_set = F.collect_set(F.struct("length", "verdict", "rule", "path")).alias(
        "rules"
    )
    host_suffixes = F.transform(
        F.sequence(F.lit(1), F.lit(max_labels)),
        lambda count: _last_labels("host", count),
    )
    host_suffixes = hosts.select(
        "host", F.explode(F.array_distinct(host_suffixes)).alias("tail")
    )
    matches = lookup_join(
        host_suffixes,
        rules.groupBy(F.col("host").alias("tail")).agg(rule_set),
        "tail",
        "inner",
    )
    return matches.groupBy("host").agg(
        F.flatten(F.collect_list("rules")).alias("rules")
    )


def _with_domain_hierarchy(
    hosts: DataFrame, multi_label_suffixes: Sequence[str]
) -> DataFrame:
    site = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    is_ip_address = F.col("site").rlike(r"\]\z|(\A|\.)[0-9]*\z")
    num_suffix_labels = F.lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in multi_label_suffixes}):
        num_suffix_labels = F.when(
            _last_labels("site", F.lit(count)).isin(*multi_label_suffixes), count
        ).otherwise(num_suffix_labels)
    return hosts.withColumn("site", site).withColumns(
        {
            "domain": F.when(is_ip_address, F.col("site")).otherwise(
                _last_labels("site", num_suffix_labels + 1)
            ),
            "suffix": F.when(is_ip_address, "").otherwise(
                _last_labels("site", num_suffix_labels)
            ),
        }
    )


def _shrink_toward_parent(level_counts: DataFrame) -> DataFrame:
    """Replace the parent's posterior ``alpha`` and ``beta`` with the child's, given ``k`` bad pages of ``n``.

    The child's own pages are first subtracted from the parent to avoid double counting. Dispersion
    among children is the intraclass correlation between pages of one child, beyond what uncertainty
    about the parent explains. It is fitted by the method of moments on children with labelled siblings
    in their ``family``. Each child's weight is at most 1, regardless of its page count.
    """
    n, k = F.col("n"), F.col("k")
    parent_pages = F.col("alpha") + F.col("beta") - n
    mean = F.least(
        F.greatest((F.col("alpha") - k) / parent_pages, F.lit(1e-9)), F.lit(1 - 1e-9)
    )
    uncertainty = 1 / (parent_pages + 1)
    variance = mean * (1 - mean)
    covariance = (
        ((k - n * mean) ** 2 - k * (1 - mean) ** 2 - (n - k) * mean**2) / n / (n - 1)
    )
    weight = (1 - uncertainty) * (1 - 1 / n) ** 2
    moment_estimate = F.sum(weight * (covariance - uncertainty * variance)) / F.sum(
        weight * (1 - uncertainty) * variance
    )
    dispersion = min(
        max(
            level_counts.where((n > 1) & (F.col("family") > n))
            .agg(moment_estimate)
            .first()[0]
            or 0.0,
            0.0,
        ),
        1.0,
    )
    prior_pages = F.greatest(
        1 / (dispersion + (1 - dispersion) * uncertainty) - 1, F.lit(_MIN_PRIOR_PAGES)
    )
    return level_counts.withColumns(
        {"alpha": prior_pages * mean + k, "beta": prior_pages * (1 - mean) + (n - k)}
    )


def _beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate a lower quantile of a beta distribution using the Wilson score interval."""
    mean = alpha / (alpha + beta)
    adjustment = NormalDist().inv_cdf(confidence) ** 2 / (alpha + beta + 1)
    return (
        mean
        + adjustment / 2
        - F.sqrt(adjustment * mean * (1 - mean) + adjustment**2 / 4)
    ) / (1 + adjustment)
