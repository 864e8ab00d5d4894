"""Extract the main text of web pages by majority vote among the pages of each host.

Scoring a page in isolation is unreliable, since its article may be shorter than the text next to it. However, a site
puts its articles in the same place on every page. Each page therefore scores its containers and votes for the best
tag-and-class path. Votes are aggregated per host, and each page is parsed again to extract the winning path. Votes are
pre-aggregated map-side, and the winning paths of large hosts are broadcast to avoid shuffling their pages.
"""

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.llm.html_page import Page
from stopclock.llm.tasks import arrow_row_udf
from stopclock.llm.texts import url_host, sanitize_text
from stopclock.operators.skew import skew_join
from stopclock.sources.storage import Scratch

# Fraction of child scores propagated to the parent, so the innermost container around the prose scores highest.
_PARENT_SCORE_FACTOR = 0.5
# Score multiplier for prose in the same container as the page's headline.
_HEADLINE_BOOST = 4.0
# Score multipliers for semantic content tags, applied to all prose in the element, including nested prose.
_SEMANTIC_TAG_BOOSTS = {"article": 5.0, "main": 1.5}


def score_paths(page: Page) -> dict[int, float]:
    """Score each path by the amount of prose in its containers, excluding boilerplate and its descendants."""
    nearest_container = {-1: -1}
    children_by_parent = defaultdict(list)
    for index, element in enumerate(page.elements):
        if not element.furniture and element.parent in nearest_container:
            nearest_container[index] = (
                index if element.is_container else nearest_container[element.parent]
            )

    path_scores = defaultdict(float)
    for index in reversed(
        [
            index
            for index, container in nearest_container.items()
            if index == container >= 0
        ]
    ):
        element, children = page.elements[index], children_by_parent[index]
        own_headline = element.headline - sum(child.headline for child, _ in children)
        own_prose = max(
            0, element.prose - own_headline - sum(child.prose for child, _ in children)
        )
        child_scores = [score for _, score in children if score]
        # A container that only adds the headline to a single child outscores that child by the headline's length.
        child_weight = (
            1
            if own_headline and not own_prose and len(child_scores) == 1
            else _PARENT_SCORE_FACTOR
        )
        score = (
            own_headline
            + own_prose * (_HEADLINE_BOOST if own_headline else 1)
            + child_weight * sum(child_scores)
        )
        children_by_parent[nearest_container[element.parent]].append((element, score))
        path_scores[element.path] += max(
            score, _SEMANTIC_TAG_BOOSTS.get(element.tag, 0) * (element.prose + 1)
        )
    return path_scores


def _get_page_vote(html: str) -> tuple[int, list[int]]:
    scores = score_paths(Page(html))
    best_path = max(scores, key=scores.get)
    return best_path, list(scores) if scores[best_path] else []


def _get_candidate_paths(html: str) -> list[int]:
    return list(score_paths(Page(html)))


def _extract(html: str, winners: np.ndarray | None) -> tuple[str, str, bool]:
    page = Page(html)
    scores = score_paths(page)
    consensus_paths = (
        [] if winners is None else [path for path in winners.tolist() if path in scores]
    )
    path = consensus_paths[0] if consensus_paths else max(scores, key=scores.get)
    return page.text_at(path), page.spell(path), bool(consensus_paths)


def _host_key() -> Column:
    """Hash the host into a join key. A page without a host gets its own key."""
    host = url_host(F.col("url"))
    return F.xxhash64(host, F.when(host.isNull(), F.struct("page_id", "html"))).alias(
        "host"
    )


def _is_page_count_row() -> Column:
    """Match a host's root-path and null-path (no vote) rows. Each page counts in exactly one, so they sum to its total."""
    return F.coalesce(F.col("path"), F.lit(0)) == 0


def count_votes(pages: DataFrame, min_votes: int = 2) -> DataFrame:
    """Return each ``host``'s winning ``path`` values, with a ``pages`` count and a ``standing`` (lower ranks first).

    A path wins if it scores highest on at least ``min_votes`` pages and on a majority of the pages that contain it. A
    site with several layouts has one winner per layout. Rows with a null standing only carry the host's page count.
    """
    page_vote = arrow_row_udf(
        lambda: _get_page_vote,
        "struct<best: bigint, paths: array<bigint>>",
        sanitize_text("html"),
    )
    votes, page_count = F.col("votes"), F.col("pages")
    is_winner = (votes >= min_votes) & (2 * votes > page_count)
    rank_key = F.struct(
        (-votes / page_count).alias("by_share"), (-votes).alias("by_votes"), "path"
    )
    return (
        pages.select(_host_key(), page_vote.alias("ballot"))
        .select("host", "ballot.best", F.explode_outer("ballot.paths").alias("path"))
        .groupBy("host", "path")
        .agg(
            F.count("*").alias("pages"),
            F.count_if(F.col("path") == F.col("best")).alias("votes"),
        )
        .filter(is_winner | _is_page_count_row())
        .select("host", "path", "pages", F.when(is_winner, rank_key).alias("standing"))
    )


def _with_best_winning_path(
    pages: DataFrame, winners: DataFrame, scratch: Scratch
) -> DataFrame:
    """Join each page's candidate paths to any number of ``winners`` and add the best match as a one-element array."""
    pages = pages.withColumn("page", F.xxhash64("page_id", "html"))
    paths = arrow_row_udf(
        lambda: _get_candidate_paths, "array<bigint>", sanitize_text("html")
    )
    page_paths = scratch.keep(pages.select("host", "page", paths.alias("paths")))
    candidates = page_paths.select("host", "page", F.explode("paths").alias("path"))
    best_paths = scratch.keep(
        skew_join(candidates, winners, ["host", "path"], "pages")
        .groupBy("host", "page")
        .agg(
            F.count("*").alias("rows"),
            F.array(F.min("standing")["path"]).alias("winners"),
        )
    )
    scratch.release(page_paths)
    return skew_join(pages, best_paths, ["host", "page"], "rows", "left")


def _with_winning_paths(
    pages: DataFrame, min_votes: int, winners_per_row: int
) -> DataFrame:
    """Add a ``winners`` column with the paths to try for each page in priority order, or null if its host has none."""
    scratch = Scratch(pages.sparkSession)
    output_columns = [*pages.columns, "winners"]
    vote_counts = scratch.keep(count_votes(pages, min_votes))
    hosts = scratch.keep(
        vote_counts.groupBy("host")
        .agg(
            F.sum(F.when(_is_page_count_row(), F.col("pages"))).alias("pages"),
            F.count("standing").alias("layouts"),
        )
        .filter(F.col("pages") >= min_votes)
    )
    winners = vote_counts.filter(F.col("standing").isNotNull())
    has_many_layouts = F.zeroifnull("layouts") > winners_per_row
    winners_by_host = (
        skew_join(winners, hosts.drop("pages"), ["host"], "layouts")
        .filter(~has_many_layouts)
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("standing"))["path"].alias("winners"))
    )
    pages = pages.withColumn("host", _host_key())
    joined_pages = skew_join(
        pages,
        scratch.keep(hosts.join(winners_by_host, "host", "left")),
        ["host"],
        "pages",
        "left",
    )
    if hosts.filter(has_many_layouts).isEmpty():
        return joined_pages.select(output_columns)
    overflow_pages = _with_best_winning_path(
        skew_join(pages, hosts.filter(has_many_layouts), ["host"], "pages"),
        winners,
        scratch,
    )
    return (
        joined_pages.filter(~has_many_layouts)
        .select(output_columns)
        .union(overflow_pages.select(output_columns))
    )


def extract_main_text(
    pages: DataFrame, min_votes: int = 2, winners_per_row: int = 64
) -> DataFrame:
    """Extract the main text from rows of ``page_id``, ``url`` and ``html``.

    The output columns are ``page_id``, ``url``, ``text``, ``path`` and ``by_consensus``. The text excludes menus,
    headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments. Character references are
    decoded, and words and blocks are separated by single spaces. Up to ``winners_per_row`` winning paths per host are
    attached to its pages as an array; hosts with more use a join on the path, which gives the same result.

    Null or empty HTML yields empty text, and malformed markup is parsed on a best-effort basis. A page with no host,
    or with none of its host's winning paths, falls back to its own highest-scoring path. Every row, including
    duplicates, gets a vote and is returned. Other columns are ignored.
    """
    pages_with_paths = _with_winning_paths(
        pages.select("page_id", "url", "html"), min_votes, winners_per_row
    )
    return_type = "struct<text: string, path: string, by_consensus: boolean>"
    extracted = arrow_row_udf(
        lambda: _extract, return_type, sanitize_text("html"), F.col("winners")
    )
    return pages_with_paths.select("page_id", "url", extracted.alias("main")).select(
        "page_id", "url", "main.*"
    )
