"""Allow or block URLs by rule, falling back to host reputation when no rule matches.

A host's bad-page rate has a beta prior whose mean is the estimate for the rest of its registered domain. That estimate
is shrunk towards the rest of the public suffix, and the suffix towards the whole crawl. The shrinkage strength at each
level is estimated from the variance between its members (empirical Bayes, method of moments). The estimate for a host
with few labels is therefore driven by related hosts, while a host with many labels is scored mostly on its own data.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    struct,
    transform,
    translate,
    when,
)

from tomekin.llm.beta import quantile_column
from tomekin.llm.frames import columns_except
from tomekin.llm.skew import SaltedGroups
from tomekin.operators.joins import lookup_join
from tomekin.sources.scratch import materialize, measure

# Common multi-label public suffixes, used as a fallback when no suffix table is provided.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)
# Prior strength as a pseudo-count of labelled pages. The default applies when it cannot be estimated from the labels.
MIN_STRENGTH = 1.0
MAX_STRENGTH = 200.0
DEFAULT_STRENGTH = 10.0

# Maps each hierarchy level to its parent.
_PARENT_LEVELS = {"site": "domain", "domain": "suffix", "suffix": "crawl"}
_VERDICT_COLUMNS = ["host", "path", "rule", "verdict", "bad_rate", "bad_rate_low"]


@dataclass(frozen=True)
class UrlRule:
    """Allow or block URLs on a host and all its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is 'allow' or 'block', not {self.verdict!r}.")


def extract_host(url: Column) -> Column:
    """Extract the host with ASCII letters lowercased, or an empty string if there is no ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end of the URL.
    """
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path without the query string or fragment, or an empty string if there is no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def read_suffix_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a file in Public Suffix List format into a DataFrame with one ``suffix`` per entry."""
    entries = spark.read.text(path).select(
        lower(regexp_extract("value", r"\S+", 0)).alias("suffix")
    )
    return entries.where((col("suffix") != "") & ~col("suffix").startswith("//"))


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Iterable[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: DataFrame | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_low`` to rows with a ``url``.

    The longest matching rule takes precedence; ties go to the longer host, then to a block rule. If no rule matches, a
    page is blocked when its host's ``bad_rate_low`` (see ``compute_host_reputation``) exceeds ``max_bad_rate``.

    Every row is classified, including duplicates. Null URLs and URLs without ``://`` get an empty host and path, and
    are treated as a single host. URLs are never truncated. With no labels, only rules can block a page. Empty input
    returns an empty DataFrame. Rules are joined to the distinct hosts, and pages are not shuffled as long as the host
    table is small.
    """
    parsed_pages = pages.select(
        struct(*columns_except(pages, _VERDICT_COLUMNS)).alias("page"),
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    reputation = compute_host_reputation(
        parsed_pages.select("host"), outcomes, confidence, suffixes
    )
    hosts = reputation.join(
        _rules_by_host(reputation.select("host"), list(rules)), "host", "left"
    )
    best_match = array_max(
        F.filter("rules", lambda rule: col("path").startswith(rule["path"]))
    )
    classified = lookup_join(parsed_pages, hosts, "host", "left").withColumn(
        "fitting", best_match
    )
    reputation_verdict = when(col("bad_rate_low") > max_bad_rate, "block").otherwise(
        "allow"
    )
    classified = classified.withColumns(
        {
            "rule": concat("fitting.host", "fitting.path"),
            "verdict": coalesce("fitting.verdict", reputation_verdict),
        }
    )
    return classified.select("page.*", *_VERDICT_COLUMNS)


def compute_host_reputation(
    hosts: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: DataFrame | None = None,
) -> DataFrame:
    """Compute ``host, bad_rate, bad_rate_low`` for every host in ``hosts`` or ``outcomes`` (``url, bad``).

    ``bad_rate`` is the mean of the beta posterior of the host's bad-page rate, and ``bad_rate_low`` is its one-sided
    lower credible bound at the given ``confidence``. Every outcome row counts unless ``bad`` is null. Hosts that differ
    only by user name, port or trailing dot are treated as one site. IP addresses are not pooled by domain or suffix.

    ``suffixes`` has one ``suffix`` per row, as returned by ``read_suffix_list``. A site's public suffix is the longest
    matching entry. ``*.`` matches any single label, and an entry starting with ``!`` is an exception to a wildcard.
    """
    if not 0 < confidence < 1:
        raise ValueError(
            f"The confidence must lie between 0 and 1, not at {confidence}."
        )
    labelled = outcomes.select(extract_host(col("url")).alias("host"), "bad")
    host_stats = labelled.union(hosts.select("host", lit(None)))
    host_stats = host_stats.groupBy("host").agg(
        F.count("bad").alias("n"), count_if("bad").alias("bad")
    )
    host_stats = measure(
        _with_hierarchy(host_stats, suffixes),
        crawl_n=F.sum("n"),
        crawl_bad=F.sum("bad"),
    )
    counts = host_stats.frame.withColumns(
        {name: lit(total or 0) for name, total in host_stats.figures.items()}
    )
    for level in _PARENT_LEVELS:
        agg_exprs = (F.sum(name).alias(f"{level}_{name}") for name in ("n", "bad"))
        counts = materialize(
            SaltedGroups(counts, [level], ["host"]).with_totals(*agg_exprs)
        )
    strengths = _estimate_prior_strengths(counts)

    # Track alpha (bad) and beta (good) separately, because 1 - mean could round to zero when the mean is close to 1.
    alpha, beta = col("alpha"), col("beta")

    def compute_posterior(
        prior: DataFrame, level: str, n_bad: Column, n: Column
    ) -> DataFrame:
        scale = strengths[level] / (alpha + beta)
        return prior.withColumns(
            {"alpha": scale * alpha + n_bad, "beta": scale * beta + (n - n_bad)}
        )

    posterior = counts.withColumns(
        {"alpha": col("crawl_bad") + 1, "beta": col("crawl_n") - col("crawl_bad") + 1}
    )
    for level, child in (("suffix", "domain"), ("domain", "site")):
        # Exclude the child's own pages to avoid counting them again at each level.
        posterior = compute_posterior(
            posterior,
            level,
            *(col(f"{level}_{name}") - col(f"{child}_{name}") for name in ("bad", "n")),
        )
    posterior = compute_posterior(posterior, "site", col("site_bad"), col("site_n"))
    lower_bound = quantile_column(hosts.sparkSession, 1 - confidence, alpha, beta)
    return posterior.select(
        "host",
        (alpha / (alpha + beta)).alias("bad_rate"),
        lower_bound.alias("bad_rate_low"),
    )


def _estimate_prior_strengths(counts: DataFrame) -> dict[str, float]:
    """Estimate each level's prior strength (alpha + beta) from the overdispersion of its members.

    With intraclass correlation ``r = 1 / (strength + 1)``, a member with ``n`` of its parent's ``N`` pages contributes
    about ``p(1 - p)(1 - n/N)(1 + (n - 1)r)`` to the weighted sum of squared deviations from the parent's rate ``p``.
    """
    agg_exprs = []
    for level, parent in _PARENT_LEVELS.items():
        n = col(f"{level}_n")
        parent_rate = col(f"{parent}_bad") / col(f"{parent}_n")
        observed_sq_dev = n * (col(f"{level}_bad") / n - parent_rate) ** 2
        expected_sq_dev = parent_rate * (1 - parent_rate) * (1 - n / col(f"{parent}_n"))
        # A member's totals repeat on every row of its hosts, so weight each row by that host's share of the pages.
        weight = col("n") / n
        agg_exprs.append(
            array(
                F.sum(weight * (observed_sq_dev - expected_sq_dev)),
                F.sum(weight * expected_sq_dev * (n - 1)),
            ).alias(level)
        )
    moments = counts.where("n > 0").agg(*agg_exprs).first()
    return {level: _clamped_prior_strength(*moments[level]) for level in _PARENT_LEVELS}


def _clamped_prior_strength(
    excess_variance: float | None, max_excess_variance: float | None
) -> float:
    if not max_excess_variance:
        return DEFAULT_STRENGTH
    return (
        MAX_STRENGTH
        if excess_variance <= 0
        else min(
            max(max_excess_variance / excess_variance - 1, MIN_STRENGTH), MAX_STRENGTH
        )
    )


def _with_hierarchy(hosts: DataFrame, suffixes: DataFrame | None) -> DataFrame:
    """Add ``site``, ``domain`` and ``suffix`` to a DataFrame of distinct hosts."""
    if suffixes is None:
        suffixes = hosts.sparkSession.createDataFrame(
            pa.table({"suffix": list(MULTI_LABEL_SUFFIXES)})
        )
    entry, site = col("entry"), col("site")
    entries = measure(
        suffixes.select(col("suffix").alias("entry")).distinct(),
        longest=F.max(_n_labels(entry)),
    )
    sites = hosts.withColumn(
        "site", regexp_replace("host", r"(?s)\A.*@|\.?(:[0-9]*)?\z", "")
    )
    site_suffixes = _explode_suffixes(sites, "site", entries.figures["longest"] or 1)
    lookup_keys = array(
        "tail", regexp_replace("tail", r"\A[^.]*", "*"), concat(lit("!"), "tail")
    )
    matches = lookup_join(
        site_suffixes.select("host", explode(lookup_keys).alias("entry")),
        entries,
        "entry",
    )
    exception_length = F.max(when(entry.startswith("!"), _n_labels(entry) - 1))
    suffix_lengths = matches.groupBy("host").agg(
        coalesce(exception_length, F.max(_n_labels(entry))).alias("length")
    )

    def extract_level(extra_labels: int) -> Column:
        trailing_labels = _last_labels(site, coalesce("length", lit(1)) + extra_labels)
        return when(site.rlike(r"\A([0-9.]+|\[.*\])\z"), site).otherwise(
            trailing_labels
        )

    return (
        sites.join(suffix_lengths, "host", "left")
        .withColumns({"domain": extract_level(1), "suffix": extract_level(0)})
        .drop("length")
    )


def _rules_by_host(hosts: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """Return ``host, rules`` with the rules that apply to each host or its parent domains.

    Each rule is a struct whose fields are ordered so that the maximum has the highest precedence.
    """
    schema = pa.schema(dict.fromkeys(("verdict", "host", "path"), pa.string()))
    precedence = (
        length(concat("host", "path")).alias("length"),
        length("host").alias("host_length"),
        "verdict",
    )
    rule_lookup = hosts.sparkSession.createDataFrame(
        pa.Table.from_pylist(list(map(vars, rules)), schema)
    )
    rule_lookup = rule_lookup.select(
        col("host").alias("tail"), struct(*precedence, "host", "path").alias("rule")
    )
    host_suffixes = _explode_suffixes(
        hosts, "host", max((rule.host.count(".") + 1 for rule in rules), default=1)
    )
    return (
        lookup_join(host_suffixes, rule_lookup, "tail")
        .groupBy("host")
        .agg(collect_list("rule").alias("rules"))
    )


def _explode_suffixes(df: DataFrame, host_col: str, max_labels: int) -> DataFrame:
    """Explode each hostname into one row per suffix (``tail``), from one label up to ``max_labels`` labels."""
    label_counts = sequence(lit(1), least(_n_labels(col(host_col)), lit(max_labels)))
    return df.withColumn(
        "tail",
        explode(
            transform(label_counts, lambda count: _last_labels(col(host_col), count))
        ),
    )


def _n_labels(hostname: Column) -> Column:
    return regexp_count(hostname, lit(r"\.")) + 1


def _last_labels(hostname: Column, count: Column) -> Column:
    return call_function("substring_index", hostname, lit("."), -count)
