"""Main content extraction from web pages using per-host template detection.

Scoring a page in isolation is unreliable: the teasers below a short post may contain more text than the post itself.
Pages on the same host share a template, so each page votes for the generalised tag and class path of its top-scoring
container. Votes are aggregated per host, and a second pass extracts text using the top-ranked paths.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.llm.html_blocks import CONTAINER_TAGS, Element, Page
from clickmill.llm.runtime import make_batch_udf, sanitize_utf8, with_struct_fields
from clickmill.llm.urls import extract_host
from clickmill.operators.ranks import top_k_per_group
from clickmill.operators.skew import salted_lookup_join
from clickmill.sources.scratch import materialize

TEMPLATES_PER_HOST = 4
MIN_SHARE_OF_WINNER = 0.25

# Fraction of a container's score that propagates to its parent container.
_DECAY = 0.7


def _format_path(container: Element) -> str:
    return "/".join(container.path)


def _find_containers(page: Page) -> list[Element]:
    return [
        element
        for element in page.elements
        if not element.dropped and element.tag in CONTAINER_TAGS
    ]


def find_content_path(page: Page) -> str | None:
    """Return the path of the top-scoring container, or ``None`` if there is no text to score.

    Containers are scored by text length, discounted by nesting depth and excluding links and boilerplate.
    """
    root, *descendants = page.elements
    scores = {element: element.own_chars for element in page.elements}
    for element in reversed(descendants):
        if not element.dropped:
            scores[element.parent] += scores[element] * (
                _DECAY if element.tag in CONTAINER_TAGS else 1
            )
    best = max(
        [root, *_find_containers(page)],
        key=lambda container: scores[container] * container.bonus,
    )
    return _format_path(best) if scores[best] else None


def extract_main_text(
    page: Page, ranked_paths: Sequence[str]
) -> tuple[str, str | None]:
    """Return the main text and its path, using the first match in ``ranked_paths`` or else the page's best path."""
    container_paths = {
        container: _format_path(container) for container in _find_containers(page)
    }
    content_path = next(
        (path for path in ranked_paths if path in container_paths.values()), None
    ) or find_content_path(page)
    matches = [
        container for container, path in container_paths.items() if path == content_path
    ]
    # Filter by link density, since a generic path such as "td" also matches navigation cells.
    content_matches = [
        container for container in matches if 2 * container.link_chars < container.chars
    ]
    content_elements = (
        {page.elements[0]} if content_path == "" else set(content_matches or matches)
    )
    for element in page.elements[1:]:
        if not element.dropped and element.parent in content_elements:
            content_elements.add(element)
    return (
        "\n".join(text for element, text in page.blocks if element in content_elements),
        content_path,
    )


def _parse_pages(markup: pa.Array) -> Iterator[Page]:
    return (Page(value.as_py() or "") for value in markup)


def rank_paths_by_host(
    pages_df: DataFrame,
    max_paths: int = TEMPLATES_PER_HOST,
    min_vote_ratio: float = MIN_SHARE_OF_WINNER,
) -> DataFrame:
    """Return up to ``max_paths`` content paths per ``host`` as ``winners``, in descending order of votes.

    Each row with a host and some text casts one vote. A path needs at least ``min_vote_ratio`` of the top path's
    votes. Ties are broken by path in ascending order.
    """
    content_path_udf = make_batch_udf(
        pages_df.sparkSession,
        "path string",
        lambda markup: [list(map(find_content_path, _parse_pages(markup)))],
    )
    host_pages_df = pages_df.select(extract_host("url").alias("host"), "html").where(
        "host != ''"
    )
    votes_df = (
        with_struct_fields(host_pages_df, content_path_udf(sanitize_utf8("html")))
        .where(F.isnotnull("path"))
        .groupBy("host", "path")
        .count()
    )
    ranked_df = top_k_per_group(
        votes_df, ["host"], [F.desc("count"), "path"], max_paths, "place"
    )
    top_paths_df = ranked_df.groupBy("host").agg(
        F.sort_array(F.collect_list(F.struct("place", "count", "path"))).alias("top")
    )
    frequent_paths = F.filter(
        "top", lambda entry: entry["count"] >= min_vote_ratio * F.col("top")[0]["count"]
    )
    return top_paths_df.select("host", frequent_paths["path"].alias("winners"))


def extract_text(pages_df: DataFrame, paths_df: DataFrame | None = None) -> DataFrame:
    """Extract the main text from each row's full ``html``, returning ``page_id``, ``url``, ``text``, ``content_path``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are removed. Character
    references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.

    ``paths_df`` is a persisted result of ``rank_paths_by_host``; by default it is computed from ``pages_df``. A page
    with no host, or with none of its host's paths, falls back to its own best path. Null or empty HTML produces empty
    text and a null path. Duplicate rows are preserved, and other columns are ignored. The HTML is shuffled only if
    the paths are too large for Spark to broadcast, in which case salting spreads skewed hosts across tasks.
    """

    def extract(batch: pa.Array) -> Iterator[list]:
        paths_per_page = batch.field("winners").to_pylist()
        results = [
            extract_main_text(page, ranked_paths or ())
            for page, ranked_paths in zip(
                _parse_pages(batch.field("html")), paths_per_page, strict=True
            )
        ]
        yield [text for text, _ in results]
        yield [path for _, path in results]

    paths_df = (
        materialize(rank_paths_by_host(pages_df))
        if paths_df is None
        else paths_df.select("host", "winners")
    )
    joined_df = salted_lookup_join(
        pages_df.select("page_id", "url", "html", extract_host("url").alias("host")),
        paths_df,
        ["host"],
    )
    extract_udf = make_batch_udf(
        pages_df.sparkSession, "text string, content_path string", extract
    )
    extracted_df = with_struct_fields(
        joined_df, extract_udf(F.struct(sanitize_utf8("html"), "winners"))
    )
    return extracted_df.select("page_id", "url", "text", "content_path")
