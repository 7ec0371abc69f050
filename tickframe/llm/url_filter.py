"""URL filtering with explicit rules and a learned per-host tree of path templates, using only built-in functions.

The tree is built one level at a time. Numbers and identifiers in a segment become placeholders, and rare segments
become the wildcard ``*``. A branch whose bad-page rate does not differ significantly from its siblings' is also merged
into the wildcard, and those that do differ are merged with siblings that have a similar rate. Merged branches pool
their subtrees, so a bad section is detected even if it is spread over many language or user directories. A template's
purity is its bad-page rate, smoothed towards its parent's.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tickframe.frames import aggregate, derive, project
from tickframe.llm.urls import HOST_EXPR, PATH
from tickframe.session import materialize, scratch_scope

_NODE_KEYS = ["host", "template"]
_COUNT_AGGREGATES = {"labelled": "sum(labelled)", "bad": "sum(bad)"}

# Number of bad-page rate bands. Branches that differ significantly are merged if they fall into the same band.
_NUM_BANDS = 5


class Rule(NamedTuple):
    """Matches URLs on ``host`` (lowercase) or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Parameters for learning and classifying path templates.

    A segment with fewer than ``least_pages`` pages is treated as a wildcard. ``significance`` is the threshold, in
    standard errors, for a branch to differ from its siblings. The parent's purity is a prior worth ``smoothing``
    labels, and a template is blocked if its purity is at least ``rejection``. The tree has ``depth`` levels; the last
    treats the remainder of the path as one segment.
    """

    least_pages: int = 5
    significance: float = 3.0
    smoothing: float = 4.0
    rejection: float = 0.7
    depth: int = 8


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Allow or block each row of ``pages`` (``page_id``, ``url``, and ``label``: 1 for bad, 0 for good, or null).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest match, or null), ``verdict`` (from the rule, falling
    back to the template), ``template`` and ``purity``. Block rules win ties between rules of equal length.

    URLs that are null or lack ``://`` have an empty host and path, and are grouped as one ordinary host. Without labels,
    only rules can block a URL. Duplicate rows are all counted and returned, extra columns are ignored, and empty input
    produces empty output.
    """
    parsed = project(pages, "page_id", "label", host=HOST_EXPR, path=PATH)
    with scratch_scope() as keep:
        urls = materialize(
            derive(parsed, segments=_generalised_segments_expr(settings.depth))
        )
        matched = urls.join(
            learn_path_templates(urls, settings), ["host", "segments"]
        ).withColumn("fit", _match_longest_rule(rules))
        template_verdict = f"if(purity >= {settings.rejection}, 'block', 'allow')"
        classified = derive(
            matched,
            rule="fit.rule",
            verdict=f"coalesce(fit.verdict, {template_verdict})",
        )
        return keep(
            classified.select(
                "page_id", "host", "path", "rule", "verdict", "template", "purity"
            )
        )


def learn_path_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the ``template`` and ``purity`` for each distinct ``host`` and array of generalised ``segments``."""
    counts = {
        "pages": "count(*)",
        "labelled": "count_if(label IN (0, 1))",
        "bad": "count_if(label = 1)",
    }
    paths = materialize(aggregate(urls, ["host", "segments"], **counts))
    depth, global_bad_rate = paths.selectExpr(
        "nvl(max(size(segments)), 0)", "nvl(sum(bad) / (sum(labelled) + 1), 0)"
    ).first()
    hosts = aggregate(paths, ["host"], **_COUNT_AGGREGATES)
    roots = project(
        hosts,
        "host",
        template="'/'",
        purity=_smoothed_bad_rate_expr(f"{global_bad_rate}D", settings),
    )
    paths = paths.join(materialize(roots), "host")
    for level in range(depth):
        paths = derive(paths, segment=f"get(segments, {level})")
        joined = paths.join(
            _merge_branches(paths.where("segment IS NOT NULL"), settings),
            [*_NODE_KEYS, "segment"],
            "left",
        )
        next_level_exprs = {
            "template": "nvl(branch_template, template)",
            "purity": "nvl(branch_purity, purity)",
        }
        paths = materialize(
            project(joined, "host", "segments", *counts, **next_level_exprs)
        )
    return paths.select("host", "segments", "template", "purity")


def label_junk_pages(pages: DataFrame, max_symbols_per_word: float = 0.3) -> DataFrame:
    """Derive a weak ``label`` from ``html``: 1 if its visible text has too many symbols per word, null if it has no words.

    Templates learned from crawled pages can then be used to skip junk pages that have not been fetched yet.
    """
    markup_pattern = (
        r"(?is)<(script|style)\b.*?(?:</\1|\z)|<[^<>]*>|&(?!amp;)#?\w{1,32};"
    )
    ratio_expr = r"try_divide(regexp_count(visible, '[!#$%&*|]+'), regexp_count(visible, r'\p{L}+'))"
    symbol_ratio = f"transform(array(regexp_replace(html, r'{markup_pattern}', ' ')), visible -> {ratio_expr})[0]"
    return derive(pages, label=f"int({symbol_ratio} > {max_symbols_per_word})")


def _generalised_segments_expr(depth: int) -> str:
    """Build SQL for the non-empty segments of ``path``, replacing long hex IDs with ``{id}`` and numbers with ``{n}``."""
    ids_replaced = "regexp_replace(lower(path), '[0-9a-f]{8}[0-9a-f-]{8,}', '{id}')"
    generalised_path = f"regexp_replace({ids_replaced}, '[0-9]+', '{{n}}')"
    return f"array_remove(split(trim(BOTH '/' FROM {generalised_path}), '/+', {depth}), '')"


def _merge_branches(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each child ``segment`` of a node to the template and purity of its merged branch.

    Totals are materialized and joined back, rather than computed over a window, so that Spark can split a skewed key.
    """
    children = materialize(
        aggregate(
            paths,
            [*_NODE_KEYS, "segment"],
            pages="sum(pages)",
            prior="max(purity)",
            **_COUNT_AGGREGATES,
        )
    )
    sibling_totals = aggregate(
        children,
        _NODE_KEYS,
        all_labelled="sum(labelled)",
        share="try_divide(sum(bad), sum(labelled))",
    )
    with_totals = children.join(materialize(sibling_totals), _NODE_KEYS)
    variance = (
        "labelled * share * (1 - share) * (1 - try_divide(labelled, all_labelled))"
    )
    is_significant = f"abs(bad - labelled * share) - 0.5 > {settings.significance} * sqrt({variance})"
    band = f"least(floor({_NUM_BANDS} * try_divide(bad, labelled)), {_NUM_BANDS - 1})"
    banded = derive(
        with_totals,
        band=f"if(pages >= {settings.least_pages} AND {is_significant}, {band}, -1)",
    )
    merged = aggregate(
        banded,
        [*_NODE_KEYS, "band"],
        first="min(segment)",
        others="count(*) - 1",
        pages="sum(pages)",
        prior="max(prior)",
        **_COUNT_AGGREGATES,
    )
    branch_name = f"""CASE WHEN others = 0 AND pages >= {settings.least_pages} THEN first WHEN band < 0 THEN '*'
        ELSE concat('{{', first, ' +', others, '}}') END"""
    branches = project(
        merged,
        *_NODE_KEYS,
        "band",
        branch_template=f"concat(trim(TRAILING '/' FROM template), '/', {branch_name})",
        branch_purity=_smoothed_bad_rate_expr("prior", settings),
    )
    return (
        banded.select(*_NODE_KEYS, "band", "segment")
        .join(materialize(branches), [*_NODE_KEYS, "band"])
        .drop("band")
    )


def _smoothed_bad_rate_expr(prior: str, settings: TreeSettings) -> str:
    return f"nvl(try_divide(bad + {settings.smoothing}D * {prior}, labelled + {settings.smoothing}D), {prior})"


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    matches = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    ):
        is_match = ((col("host") == host) | col("host").endswith(f".{host}")) & col(
            "path"
        ).startswith(path)
        matches.append(
            when(
                is_match,
                struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
            )
        )
    return coalesce(*matches, lit(None).cast("STRUCT<rule STRING, verdict STRING>"))
