"""URL filtering using explicit rules and host reputation learned from labelled pages.

Reputation is a hierarchical beta-binomial model. A host's bad-page rate is drawn from a beta
distribution centred on its registered domain's rate, the domain's on its public suffix's, and the
suffix's on the crawl-wide rate. The prior strength at each level is estimated from the labels
(empirical Bayes). Counts are first aggregated bottom-up, with each child's weight capped by the
prior strength so that one very large host cannot get its siblings blocked. Priors are then
propagated top-down. Hosts with few or no labels therefore shrink towards their parent's rate, while
hosts with many labels are scored on their own data.
"""

from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from ebbline.llm.beta import beta_quantile
from ebbline.llm.joins import look_up
from ebbline.llm.tasks import distribute_package
from ebbline.llm.urls import (
    ALLOW,
    BLOCK,
    PUBLIC_SUFFIXES,
    UrlRule,
    longest_matching_rule,
    host_name,
    suffix_and_domain,
    url_host,
    url_path,
)
from ebbline.sources.workspace import checkpoint

_LEVELS = ("name", "domain", "suffix", "crawl")

# Prior strength is a page pseudo-count. The default applies if no parent has two labelled children.
_MIN_STRENGTH = 1.0
_DEFAULT_STRENGTH = 10.0
_MAX_STRENGTH = 200.0


def host_reputation(
    labels: DataFrame,
    credibility: float = 0.95,
    suffixes: Collection[str] = PUBLIC_SUFFIXES,
    url_col: str = "url",
    bad_col: str = "is_bad",
) -> DataFrame:
    """Return ``n_labelled``, ``n_bad``, ``bad_rate`` and ``bad_rate_low`` for each host ``name``.

    ``bad_rate`` is the posterior mean. ``bad_rate_low`` is the lower credible bound: the true rate
    is at least this high with probability ``credibility``. Duplicate rows are counted. A row with
    a null label adds its host to the output without affecting the counts.
    """
    name = host_name(url_host(url_col)).alias("name")
    suffix, domain = suffix_and_domain(col("name"), suffixes)
    host_counts = labels.groupBy(name).agg(
        count(bad_col).cast("double").alias("n"),
        count_if(bad_col).cast("double").alias("bad"),
    )
    ancestor_cols = {"domain": domain, "suffix": suffix, "crawl": lit("")}
    levels = [checkpoint(host_counts.withColumns(ancestor_cols))]
    strengths = []
    for depth in range(1, len(_LEVELS)):
        strengths.append(_prior_strength(levels[-1], _LEVELS[depth]))
        n, n_bad = _effective_counts(strengths[-1])
        by_parent = levels[-1].groupBy(*_LEVELS[depth:])
        levels.append(
            checkpoint(by_parent.agg(F.sum(n).alias("n"), F.sum(n_bad).alias("bad")))
        )

    # The crawl-wide rate has a uniform prior.
    posteriors = levels.pop().withColumns(
        {"alpha": col("bad") + 1, "total": col("n") + 2}
    )
    for depth in reversed(range(len(levels))):
        posteriors = _add_posteriors(levels[depth], posteriors, depth, strengths[depth])

    def compute_lower_bound(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(beta_quantile(1 - credibility, a.to_numpy(), b.to_numpy()))

    distribute_package(labels.sparkSession)
    alpha, total = col("alpha"), col("total")
    return posteriors.select(
        "name",
        col("n").cast("long").alias("n_labelled"),
        col("bad").cast("long").alias("n_bad"),
        (alpha / total).alias("bad_rate"),
        arrow_udf(compute_lower_bound, "double")(alpha, total - alpha).alias(
            "bad_rate_low"
        ),
    )


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.4,
    credibility: float = 0.95,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return the id, ``host``, ``path``, ``rule``, ``verdict`` and reputation for each page row.

    ``labels`` holds the ``url`` and ``is_bad`` of labelled pages. The longest matching rule sets
    the verdict. If no rule matches, a page is blocked when the lower credible bound on its host's
    bad-page rate exceeds ``max_bad_rate``, so it is allowed when there are no labels at all. URLs
    that are null or lack ``://`` all map to the empty host. Null and duplicate ids pass through;
    other columns are ignored.
    """
    urls = pages.select(col(id_col).alias("id"), col(url_col).alias("url"))
    all_urls = labels.select("url", "is_bad").unionByName(
        urls.drop("id"), allowMissingColumns=True
    )
    reputation = checkpoint(host_reputation(all_urls, credibility))
    parsed_urls = urls.withColumns({"host": url_host("url"), "path": url_path("url")})
    parsed_urls = parsed_urls.withColumn("name", host_name("host"))
    matched_rule = longest_matching_rule(col("host"), col("path"), rules)
    reputation_verdict = when(col("bad_rate_low") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    return look_up(parsed_urls, reputation, "name", struct("id", "url")).select(
        col("id").alias(id_col),
        "host",
        "path",
        matched_rule["rule"].alias("rule"),
        coalesce(matched_rule["verdict"], reputation_verdict).alias("verdict"),
        *reputation.drop("name").columns,
    )


def _prior_strength(children: DataFrame, parent_col: str) -> float:
    """Estimate prior strength from the overdispersion of sibling rates (method of moments)."""
    n, n_bad = col("n"), col("bad")
    rate = F.sum(n_bad) / F.sum(n)
    dof = count("*") - 1
    variance = rate * (1 - rate)
    dispersion_by_parent = (
        children.filter(n > 0)
        .groupBy(parent_col)
        .agg(
            (F.sum(n_bad * n_bad / n) - F.sum(n_bad) * rate - dof * variance).alias(
                "excess"
            ),
            (variance * (F.sum(n) - F.sum(n * n) / F.sum(n) - dof)).alias("most"),
        )
    )
    excess, max_excess = dispersion_by_parent.agg(
        F.sum("excess"), F.sum("most")
    ).first()
    if max_excess is None or max_excess < 1e-6:
        return _DEFAULT_STRENGTH
    correlation = max(excess / max_excess, 1 / (_MAX_STRENGTH + 1))
    return max(1 / correlation - 1, _MIN_STRENGTH)


def _effective_counts(strength: float) -> tuple[Column, Column]:
    """Scale a child's page and bad-page counts to its effective sample size for the parent."""
    weight = (strength + 1) / (strength + greatest("n", lit(1.0)))
    return weight * col("n"), weight * col("bad")


def _add_posteriors(
    children: DataFrame, parents: DataFrame, depth: int, strength: float
) -> DataFrame:
    """Add each child's beta posterior as ``alpha`` (bad pages) and ``total`` (alpha + beta)."""
    child_col, parent_col = _LEVELS[depth : depth + 2]
    n, n_bad = _effective_counts(strength)
    # Subtract the child's own contribution from the parent's posterior to avoid double counting.
    remaining_total = col("total") - n
    prior_mean = (col("alpha") - n_bad) / remaining_total
    # Uncertainty in the parent's rate widens the prior.
    prior_total = strength * remaining_total / (strength + remaining_total + 1)
    joined = look_up(
        children, parents.select(parent_col, "alpha", "total"), parent_col, child_col
    )
    return joined.withColumns(
        {
            "alpha": prior_total * prior_mean + col("bad"),
            "total": prior_total + col("n"),
        }
    )
