"""Main-text extraction using per-host voting on content paths.

In isolation, a page with a short article and long comments is easily extracted incorrectly. Pages on a site share
templates, so each page votes for the generalised tag-and-class path of its top-scoring container. Votes are
aggregated per host, and a second pass extracts each page's text using the selected paths.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickframe.frames import aggregate, project
from tickframe.llm.batches import slice_batches
from tickframe.llm.html_page import PageParser
from tickframe.llm.joins import broadcast_if_small
from tickframe.llm.urls import HOST_EXPR
from tickframe.session import materialize, scratch_scope

_PATH_LIST_TYPE = pa.list_(pa.string())
_PAGE_KEYS = ["host", "digest"]
_MIN_VOTE_SHARE = 0.25


def extract_main_text(
    pages: DataFrame, content_paths: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, article ``text`` and the ``content_path`` it was extracted from.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. ``content_paths`` is the output of ``learn_content_paths`` and is learned from ``pages`` by default.
    A page with no host, or none of its host's paths, falls back to its top-scoring container (the first on a tie).

    Null, empty and textless pages produce empty text. Pages are parsed in full regardless of length or depth.
    Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            texts, paths = [], []
            for page, preferred in zip(
                map(PageParser, batch["html"].to_pylist()), batch["path"].to_pylist()
            ):
                paths.append(page.choose_path([preferred] if preferred else []))
                texts.append(page.text_at(paths[-1]))
            yield batch.select(["page_id", "url"]).append_column(
                "text", texts
            ).append_column("content_path", paths)

    with scratch_scope() as keep:
        candidates = materialize(_extract_candidate_paths(pages))
        content_paths = (
            materialize(_select_paths_by_vote(candidates, _MIN_VOTE_SHARE))
            if content_paths is None
            else content_paths
        )
        overrides = keep(_find_path_overrides(candidates, content_paths))
    joined = _add_page_keys(pages, "page_id", "url").join(
        broadcast_if_small(overrides), _PAGE_KEYS, "left"
    )
    output_fields = StructType.fromDDL("url STRING, text STRING, content_path STRING")
    return joined.mapInArrow(
        extract, StructType([joined.schema["page_id"], *output_fields])
    )


def learn_content_paths(
    pages: DataFrame, min_vote_share: float = _MIN_VOTE_SHARE
) -> DataFrame:
    """Return one row per ``host`` and selected content ``path``. A lower ``doubt`` means a more reliable path.

    A path is selected if at least ``min_vote_share`` of the pages containing it vote for it, so each of a host's
    templates gets its own path, however many there are. Votes are aggregated map-side, so hot hosts do not skew
    the shuffle.
    """
    return _select_paths_by_vote(_extract_candidate_paths(pages), min_vote_share)


def _add_page_keys(pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Key pages by host and content hash, since ids may be null or duplicated."""
    return project(pages, *extra_cols, "html", host=HOST_EXPR, digest="xxhash64(html)")


def _extract_candidate_paths(pages: DataFrame) -> DataFrame:
    """Return each ``path`` and its score rank (``place``) for pages with a host. ``may_vote`` flags pages with text."""

    def rank_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            rankings, has_text = [], []
            for html in batch["html"].to_pylist():
                scores = PageParser(html).scores()
                rankings.append(sorted(scores, key=scores.get, reverse=True))
                has_text.append(any(scores.values()))
            ranked = batch.select(_PAGE_KEYS).append_column(
                "ballot", pa.array(rankings, _PATH_LIST_TYPE)
            )
            yield ranked.append_column("may_vote", pa.array(has_text, pa.bool_()))

    keyed_pages = _add_page_keys(pages).where("host != ''")
    ranked_df = keyed_pages.mapInArrow(
        rank_paths, "host STRING, digest BIGINT, ballot ARRAY<STRING>, may_vote BOOLEAN"
    )
    return ranked_df.selectExpr(
        *_PAGE_KEYS, "may_vote", "posexplode(ballot) AS (place, path)"
    )


def _select_paths_by_vote(candidates: DataFrame, min_vote_share: float) -> DataFrame:
    counts = aggregate(
        candidates.where("may_vote"),
        ["host", "path"],
        votes="count_if(place = 0)",
        pages="count(*)",
    )
    # Smooth the denominator so a path with one vote from one page ranks below a frequent path that nearly always wins.
    return project(
        counts.where(f"votes >= {min_vote_share} * pages"),
        "host",
        "path",
        doubt="1 - votes / (pages + 1)",
    )


def _find_path_overrides(candidates: DataFrame, content_paths: DataFrame) -> DataFrame:
    """Return the most reliable learned ``path`` for the few pages where it differs from their top-scoring path."""
    matched = candidates.join(broadcast_if_small(content_paths), ["host", "path"])
    best_paths = aggregate(matched, _PAGE_KEYS, best="min(struct(doubt, path, place))")
    return best_paths.where("best.place > 0").select(*_PAGE_KEYS, "best.path")
