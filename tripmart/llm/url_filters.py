"""Filter URLs with allow/block rules, falling back to link-based host reputation.

Trust propagates forward along links from trusted hosts, since good sites rarely link to bad ones.
Distrust propagates backward from blocked hosts, since a site controls its outbound links but not
its inbound ones. Both are personalised PageRank over the host graph, computed together with joins.

See Gyöngyi et al., "Combating Web Spam with TrustRank" (VLDB 2004), and Krishnan and Raj, "Web Spam
Detection with Anti-Trust Rank" (AIRWeb 2006).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import quoted
from tripmart.llm.expressions import extract_host, or_empty, extract_path
from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.scratch import Scratch, materialize

ALLOW, BLOCK = "allow", "block"

# A host whose name contains one of these words becomes a distrust seed.
SPAM_WORDS = tuple("bets betting casino pills poker porn spam viagra warez xxx".split())

# Captures the authority of an anchor's absolute or protocol-relative (`//`) href.
_LINK_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?(//[^/?#"'\s<>]+)"""
)
_STEPS_PER_PASS = 4


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    links: DataFrame | None = None,
    spam_words: Sequence[str] = SPAM_WORDS,
    keep: Sequence[str] = ("page_id",),
    damping: float = 0.85,
    min_distrust: float = 0.01,
) -> DataFrame:
    """Classify each page's `url` as allowed or blocked.

    `rules` has the columns `verdict` (allow or block), `host` and `path`. A rule matches URLs on
    its host and all subdomains by path prefix. The longest match applies, and ties go to block.

    A host is a distrust seed if rules block most of its pages or its name contains one of
    `spam_words`. Otherwise it is a trust seed if rules allow most of its pages. A page with no
    matching rule is blocked if its host's distrust exceeds its trust and is at least
    `min_distrust`. Each seed has a base score of `1 - damping`, so thresholds are independent of
    graph size. `links` (`source` and `target` hosts) defaults to the anchors in the pages' `html`.

    Returns the `keep` columns, `host`, `path`, `rule` (the matched rule's host and path, or null),
    `verdict`, and the host's `trust` and `distrust`.

    A URL that is null or lacks `://` gets an empty host and path and is allowed, as is any unknown
    host. Duplicate rules and links count once. A rule without a host or a valid verdict is
    ignored, and one without a path matches every path.
    """
    urls = materialize(
        pages.select(
            F.struct(*map(quoted, keep)).alias("kept"),
            extract_host("url").alias("host"),
            extract_path("url").alias("path"),
        )
    )
    urls_with_rules = apply_rules(urls, rules)
    links = extract_host_links(pages) if links is None else links
    host_scores = propagate_trust(
        links, _build_trust_seeds(urls_with_rules, spam_words), damping
    )

    trust, distrust = (F.coalesce(name, F.lit(0.0)) for name in ("trust", "distrust"))
    graph_verdict = F.when(
        (distrust > trust) & (distrust >= min_distrust), BLOCK
    ).otherwise(ALLOW)
    output_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("rule"),
        "verdict": F.coalesce("verdict", graph_verdict),
        "trust": F.round(trust, 6),
        "distrust": F.round(distrust, 6),
    }
    passthrough = (
        F.col("kept")[name].alias(name)
        for name in keep
        if name.lower() not in output_columns
    )
    scored_urls = urls_with_rules.join(broadcast_if_small(host_scores), "host", "left")
    return scored_urls.select(
        *passthrough, *(value.alias(name) for name, value in output_columns.items())
    )


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching `rule` and its `verdict` for each `host` and `path`, or nulls.

    Rules are equi-joined to the suffixes of the distinct hosts, so this scales to millions of
    rules. Suffixes are only generated up to the maximum number of domain labels in any rule.
    """
    valid_rules = (
        rules.filter(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != ""))
        .select(
            extract_host(F.concat(F.lit("://"), "host")).alias("suffix"),
            or_empty("path").alias("prefix"),
            "verdict",
        )
        .withColumn("rule", F.concat("suffix", "prefix"))
    )
    sortable_rule = F.struct(
        F.length("rule").alias("length"), "verdict", "rule", "prefix"
    )
    max_labels = (
        valid_rules.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1
    )
    suffix_lengths = F.sequence(
        F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(max_labels))
    )
    rules_by_host = materialize(
        urls.select("host")
        .distinct()
        .withColumn("labels", F.explode(suffix_lengths))
        .withColumn("suffix", F.expr("substring_index(host, '.', -labels)"))
        .join(valid_rules, "suffix")
        .groupBy("host")
        .agg(F.collect_set(sortable_rule).alias("rule"))
    )
    best_match = F.array_max(
        F.filter("rule", lambda rule: F.col("path").startswith(rule["prefix"]))
    )
    return (
        urls.drop("rule", "verdict")
        .join(broadcast_if_small(rules_by_host), "host", "left")
        .withColumn("rule", best_match)
        .withColumns({"rule": F.col("rule.rule"), "verdict": F.col("rule.verdict")})
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract `source` and `target` hosts from the anchors in `html` whose href includes a host."""
    authorities = F.array_distinct(
        F.regexp_extract_all(or_empty("html"), F.lit(_LINK_PATTERN), 1)
    )
    return pages.select(
        extract_host("url").alias("source"), F.explode(authorities).alias("to")
    ).select("source", extract_host(F.concat(F.lit(":"), "to")).alias("target"))


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Propagate `trust` and `distrust` from `seeds` (one row per `host`) to all reachable hosts.

    Each host retains `1 - damping` of its incoming score and splits the rest evenly among its
    neighbours; dangling nodes discard the rest. Iteration stops once every host's residual (the
    score not yet propagated) is below `tolerance`. Self-loops and links with a null or empty
    endpoint are ignored.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance positive"
        )
    with Scratch() as scratch:
        edges = scratch.store(
            links.filter("source <> target AND source <> '' AND target <> ''")
            .select("source", "target")
            .distinct()
            .selectExpr("stack(2, true, source, target, false, target, source)")
            .toDF("good", "host", "next")
        )
        out_degrees = scratch.store(edges.groupBy("good", "host").count())
        weighted_edges = scratch.store(
            edges.join(broadcast_if_small(out_degrees), ["good", "host"]).select(
                "good", "host", "next", (damping / F.col("count")).alias("share")
            )
        )
        state = scratch.store(
            seeds.selectExpr(
                "host",
                "stack(2, true, double(trust), false, double(distrust)) AS (good, moving)",
            )
            .filter("moving > 0 AND host <> ''")
            .selectExpr("good", "host", "moving", "moving AS arrived")
        )
        while not state.filter(F.col("moving") >= tolerance).isEmpty():
            state = scratch.replace(
                state, _run_propagation_steps(state, weighted_edges)
            )

        def sum_scores(condition: str) -> Column:
            return (1 - damping) * F.sum(
                F.when(F.expr(condition), F.col("arrived")).otherwise(0)
            )

        scores = sum_scores("good").alias("trust"), sum_scores("NOT good").alias(
            "distrust"
        )
        return materialize(state.groupBy("host").agg(*scores))


def _run_propagation_steps(state: DataFrame, weighted_edges: DataFrame) -> DataFrame:
    """Run several propagation steps in one job.

    Spark reuses each step's shuffle output for both the next step and the final sum.
    """
    contributions = state.withColumn("moving", F.lit(0.0))
    frontier = state.filter("moving > 0")
    for step in range(1, _STEPS_PER_PASS + 1):
        frontier = (
            frontier.join(broadcast_if_small(weighted_edges), ["good", "host"])
            .groupBy("good", F.col("next").alias("host"))
            .agg(F.sum(F.col("moving") * F.col("share")).alias("moving"))
        )
        residual_sql = "moving" if step == _STEPS_PER_PASS else "0D AS moving"
        contributions = contributions.unionByName(
            frontier.selectExpr("good", "host", "moving AS arrived", residual_sql)
        )
    sums = (F.sum(name).alias(name) for name in ("moving", "arrived"))
    return contributions.groupBy("good", "host").agg(*sums)


def _build_trust_seeds(
    urls_with_rules: DataFrame, spam_words: Sequence[str]
) -> DataFrame:
    spam_pattern = "|".join(re.escape(word.lower()) for word in spam_words) or "(?!)"
    has_spam_word = F.col("host").rlike(f"(?<![a-z])(?:{spam_pattern})(?![a-z])")

    def is_majority(verdict: str) -> Column:
        return 2 * F.count_if(F.col("verdict") == verdict) > F.count("*")

    is_blocked = has_spam_word | is_majority(BLOCK)
    return urls_with_rules.groupBy("host").agg(
        (is_majority(ALLOW) & ~is_blocked).cast("double").alias("trust"),
        is_blocked.cast("double").alias("distrust"),
    )
