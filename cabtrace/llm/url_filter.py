"""URL filtering using allow/block rules and trust and distrust propagation over the host link graph.

Trust is personalised PageRank: it propagates from trusted seeds along outgoing links, since good hosts
link to good hosts. Distrust propagates from blocked seeds along reversed links, since a host is
responsible for its outgoing links but not its incoming ones.

A seed's distrust is divided by its in-degree, so no fixed threshold works for all seeds. A host's *exposure*
is the probability that a random walk from it ends at a blocked seed, regardless of that seed's in-degree.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    startswith,
    struct,
    translate,
    when,
)

from cabtrace.llm.batches import quoted
from cabtrace.operators.joins import join_lookup
from cabtrace.sources.scratch import (
    materialize_iteration,
    materialize,
    materialize_keys,
    release,
)

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)"""
)
_SCORE_COLUMNS = ("trust", "distrust", "exposure")
_RESULT_COLUMNS = ("host", "path", "rule", "verdict", *_SCORE_COLUMNS)


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation settings.

    Seed scores are at most 1, and each link propagates an equal share of ``damping`` times a score.
    Propagation converges when the total residual trust, the total residual distrust and the maximum
    residual exposure are each at most ``tolerance``. A host is blocked if its distrust exceeds its
    trust and either its distrust or its exposure reaches ``threshold``.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    threshold: float = 0.5


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: Sequence[str] = (),
    config: PropagationConfig = PropagationConfig(),
    carry: Sequence[str] = ("page_id",),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Return each page's ``carry`` columns, ``host``, ``path``, ``rule`` and ``verdict``, with the host's
    ``trust``, ``distrust`` and ``exposure``. Result columns replace ``carry`` columns of the same name.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches pages on its host and all
    subdomains by path prefix. The longest match takes precedence, and block rules win ties. A page with
    no matching rule falls back to its host's verdict.

    A host's seed trust and distrust are the fractions of its pages that the rules allow and block. A host
    whose name contains any of ``blocked_words`` is a fully blocked seed, even if it only appears as a link
    target. The optional ``seeds`` table, with ``trust`` and ``distrust`` in [0, 1] per ``host``, overrides
    both; duplicate hosts take the maximum values. Links are the anchors in ``html`` that point to another
    host, with no length limit, and are deduplicated.

    A URL that is null or lacks ``://`` gets an empty host and path, is excluded from the graph and is
    allowed. Null ``html`` has no links. Every row gets a verdict regardless of its id, and empty input
    returns no rows.
    """
    carry_cols = [name for name in carry if name.lower() not in _RESULT_COLUMNS]
    carry_aliases = [f"carried_{i}" for i in range(len(carry_cols))]
    host, path = (
        coalesce(regexp_extract("url", _URL_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    urls = pages.select(*map(quoted, carry_cols), _ascii_lower(host), path).toDF(
        *carry_aliases, "host", "path"
    )
    rule_results = materialize(_apply_rules(urls, rules), "ruled")

    links = extract_host_links(pages.select(_ascii_lower(host).alias("host"), "html"))
    derived_seeds = _derive_seeds(rule_results, links, blocked_words)
    scores = propagate_scores(
        links,
        derived_seeds if seeds is None else _override_seeds(derived_seeds, seeds),
        config,
    )
    release(links)
    scored = join_lookup(
        rule_results, scores, ["host"], "left", [*carry_aliases, "path"]
    ).fillna(0.0, _SCORE_COLUMNS)
    risk_score = greatest("distrust", "exposure")
    is_distrusted = (risk_score >= config.threshold) & (col("distrust") > col("trust"))
    verdict = coalesce("verdict", when(is_distrusted, BLOCK).otherwise(ALLOW))
    return (
        scored.withColumn("verdict", verdict)
        .select(*carry_aliases, *_RESULT_COLUMNS)
        .toDF(*carry_cols, *_RESULT_COLUMNS)
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return a materialized table of distinct ``source`` to ``target`` host links, excluding self-links."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN)))
    links = pages.select(col("host").alias("source"), explode(targets).alias("target"))
    links = links.withColumn("target", _ascii_lower(col("target"))).filter(
        "source != '' AND source != target"
    )
    return materialize_keys(links.distinct(), "links")


def propagate_scores(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Propagate the seeds' ``trust`` and ``distrust`` over the link graph, and return ``trust``,
    ``distrust`` and ``exposure`` for each ``host`` reached.
    """
    if not 0 <= config.damping < 1 or config.tolerance <= 0:
        raise ValueError(
            "damping must be from 0 to below 1, and the tolerance positive"
        )
    keys = ["kind", "host"]
    edges = links.selectExpr(
        "stack(3, 'trust', source, target, 'distrust', target, source, 'exposure', target, source)"
        " AS (kind, host, next)"
    )
    # Trust and distrust are normalised by the sender's degree, exposure by the receiver's.
    send_weight = config.damping / when(col("kind") == "exposure", 1).otherwise(
        count("*")
    )
    send_weights = materialize_keys(
        edges.groupBy(*keys).agg(send_weight.alias("share")), "shares"
    )
    out_degrees = (
        links.groupBy(col("source").alias("host")).count().join(seeds, "host", "left")
    )
    receive_weights = out_degrees.selectExpr(
        "'exposure' AS kind", "host", "(1 - coalesce(distrust, 0)) / count AS intake"
    )
    initial_scores = seeds.selectExpr(
        "host",
        "stack(3, 'trust', trust, 'distrust', distrust, 'exposure', distrust) AS (kind, moving)",
    )
    initial_scores = initial_scores.filter("moving > 0").withColumn(
        "score", col("moving")
    )
    defaults = {"moving": 0.0, "score": 0.0, "intake": 1.0}
    state = materialize_keys(
        initial_scores.join(receive_weights, keys, "full").fillna(defaults), "scores"
    )
    while (
        _max_residual(residuals := state.filter("moving > 0").join(send_weights, keys))
        > config.tolerance
    ):
        messages = materialize_keys(
            residuals.select(*keys, (col("moving") * col("share")).alias("moving")),
            "parts",
        )
        received = join_lookup(edges, messages, keys, "inner", ["next"]).selectExpr(
            "kind", "next AS host", "moving"
        )
        combined = received.unionByName(state.drop("moving"), allowMissingColumns=True)
        aggregated = (
            combined.groupBy(*keys)
            .agg(*(F.sum(name).alias(name) for name in defaults))
            .fillna(defaults)
        )
        delta = col("moving") * col("intake")
        state = materialize_iteration(
            state,
            aggregated.withColumns({"moving": delta, "score": col("score") + delta}),
            "scores",
        )
        release(messages)
    release(send_weights)
    totals = (
        F.sum(when(col("kind") == kind, col("score"))).alias(kind)
        for kind in _SCORE_COLUMNS
    )
    return materialize_iteration(
        state,
        state.filter("score > 0").groupBy("host").agg(*totals).fillna(0.0),
        "scores",
    )


def _max_residual(residuals: DataFrame) -> float:
    """Return an upper bound on any host's next update: the total residual trust or distrust, or the
    maximum residual exposure, whichever is largest.
    """
    bound = when(col("kind") == "exposure", F.max("moving")).otherwise(F.sum("moving"))
    return (
        residuals.groupBy("kind")
        .agg(bound.alias("most"))
        .select(F.max("most"))
        .first()[0]
        or 0.0
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, _UPPER, _LOWER)


def _apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best-matching ``rule`` and its ``verdict``. Rules are looked up once per host, not per page."""
    labels = split("host", r"\.")
    domain = array_join(F.slice(labels, col("first"), size(labels)), ".")
    hosts = (
        urls.select("host")
        .distinct()
        .withColumn("first", explode(sequence(lit(1), size(labels))))
    )
    rule_name = concat("host", "path")
    candidates = rules.select(
        col("host").alias("domain"),
        struct(
            length(rule_name).alias("size"), "verdict", rule_name.alias("rule"), "path"
        ).alias("option"),
    )
    matches = join_lookup(
        hosts.withColumn("domain", domain), candidates, ["domain"], "inner", ["host"]
    )
    rules_by_host = materialize_keys(
        matches.groupBy("host").agg(collect_set("option").alias("options")), "rules"
    )
    best_match = array_max(
        F.filter("options", lambda rule: startswith("path", rule["path"]))
    )
    joined = join_lookup(
        urls, rules_by_host, ["host"], "left", urls.columns
    ).withColumn("best", best_match)
    return joined.select(*urls.columns, "best.rule", "best.verdict")


def _derive_seeds(
    rule_results: DataFrame, links: DataFrame, blocked_words: Sequence[str]
) -> DataFrame:
    verdicts = rule_results.filter("host != ''").select(
        "host", coalesce("verdict", lit("")).alias("verdict")
    )
    link_targets = links.select(col("target").alias("host"), lit(None).alias("verdict"))
    allow_rate, block_rate = (
        avg((col("verdict") == verdict).cast("double")) for verdict in (ALLOW, BLOCK)
    )
    pattern = "|".join(map(re.escape, blocked_words))
    has_blocked_word = (
        col("host").rlike(f"(?<![a-z])({pattern})(?![a-z])") if pattern else lit(False)
    )
    return (
        verdicts.union(link_targets)
        .groupBy("host")
        .agg(
            when(has_blocked_word, 0.0).otherwise(allow_rate).alias("trust"),
            when(has_blocked_word, 1.0).otherwise(block_rate).alias("distrust"),
        )
    )


def _override_seeds(derived_seeds: DataFrame, seeds: DataFrame) -> DataFrame:
    max_scores = (
        F.max(name).cast("double").alias(name) for name in ("trust", "distrust")
    )
    overrides = (
        seeds.filter("host != ''")
        .groupBy(_ascii_lower(col("host")).alias("host"))
        .agg(*max_scores)
    )
    return derived_seeds.join(overrides, "host", "anti").unionByName(overrides)
