"""Extract the main text of web pages using per-host voting on DOM paths.

Scoring a page in isolation is unreliable: its comments may be longer than its article. Since pages on the same host
share a template, each page scores its containers and votes for the best path. Spark aggregates the votes by host,
and a second pass extracts each page's text using a winning path.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    length,
    lower,
    regexp_extract,
    when,
    xxhash64,
)

from joblake.llm.corpus import (
    ship_package_to_workers,
    materialize,
    unwrap_columns,
    sanitize_text,
    wrap_columns,
)
from joblake.llm.markup import CONTENT, Container, Page
from joblake.operators.dedup import first_by_key
from joblake.operators.joins import broadcast_if_small, join_dimension

# Minimum vote count and vote share for a path to win. A host may have many templates, so the share is computed only
# over the host's pages that contain the path. This keeps rare templates from competing with common ones.
MIN_VOTES = 2
MIN_VOTE_SHARE = 0.2

# Fraction of a container's score propagated to its parent, and the score multiplier inside suspected boilerplate.
_PARENT_SHARE = 0.5
_SUSPECT_SHARE = 0.02
_MIN_SUSPECT_SCORE = 200
_MENU_LINKS = 3
_MENU_LINK_SHARE = 0.75


@dataclass(slots=True)
class _ContainerStats:
    """Text and link statistics for a container and its non-excluded descendants."""

    score: float = 0.0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    has_headline: bool = False
    blocks: int = 0


class ScoredPage:
    """A parsed page with each container scored by its amount of non-link text."""

    def __init__(self, html: str):
        page = Page(html)
        self._containers = page.containers
        self._blocks = page.blocks
        self._tallies: dict[Container, _ContainerStats] = defaultdict(_ContainerStats)
        self._set_aside: set[Container] = set()
        for block in self._blocks:
            chars = len(block.text)
            non_link_chars = max(chars - block.link_chars, 0)
            self._add(
                block.container,
                _ContainerStats(
                    non_link_chars,
                    chars,
                    block.link_chars,
                    block.links,
                    block.is_headline,
                    1,
                ),
                1,
            )
        for container in reversed(self._containers[1:]):
            stats = self._tallies[container]
            is_menu = (
                stats.links >= _MENU_LINKS
                and stats.link_chars > _MENU_LINK_SHARE * stats.chars
            )
            if is_menu or container.role != CONTENT:
                self._set_aside.add(container)
            else:
                self._add(container.parent, stats, _PARENT_SHARE)

    def best_path(self) -> int | None:
        """Return the top-scoring path, expanded to its enclosing article or headline container, or None if none scores."""
        scores: Counter[int] = Counter()
        weights = {None: 1.0}
        for container in self._containers:
            weights[container] = weights[container.parent] * (
                _SUSPECT_SHARE if container in self._set_aside else 1
            )
            stats = self._tallies[container]
            # Some pages are wrapped entirely in a form or "sidebar-layout", so suspected boilerplate may hold the article.
            is_strong_candidate = (
                stats.has_headline
                or container not in self._set_aside
                and stats.score >= _MIN_SUSPECT_SCORE
            )
            if stats.score and (weights[container] == 1 or is_strong_candidate):
                scores[container.path] += stats.score * weights[container]
        if not scores:
            return None
        path = max(scores, key=scores.get)
        best_container = max(
            self._at(path), key=lambda container: self._tallies[container].score
        )
        for ancestor in _self_and_ancestors(best_container):
            if (
                ancestor.tag == "article"
                or ancestor.parent
                and self._tallies[ancestor].has_headline
            ):
                return ancestor.path
            if ancestor in self._set_aside:
                break
        return path

    def ballot(self) -> dict[str, int | list[int] | None]:
        """Return the page's best path (`own`), all its `paths`, and the paths containing its headline (`headed`)."""
        return {
            "own": self.best_path(),
            "paths": sorted({container.path for container in self._containers}),
            "headed": sorted(
                {
                    container.path
                    for container, stats in self._tallies.items()
                    if stats.has_headline
                }
            ),
        }

    def extract(self, winning_paths: Sequence[int]) -> dict[str, str | None]:
        """Return the `text` and `path` for the first winning path on the page, falling back to the page's best path."""
        roots = self._article_parts(
            next(filter(None, map(self._at, winning_paths)), None)
            or self._at(self.best_path())
        )
        included = set(roots)
        for container in self._containers:
            if container.parent in included and container not in self._set_aside:
                included.add(container)
        return {
            "text": "\n\n".join(
                block.text for block in self._blocks if block.container in included
            ),
            "path": (
                "/".join(
                    reversed(
                        [ancestor.label for ancestor in _self_and_ancestors(roots[0])]
                    )
                )
                if roots
                else None
            ),
        }

    def _article_parts(self, candidates: list[Container]) -> list[Container]:
        """Select the article's containers from candidates that share a path.

        Sections and elements with the same class are kept together. Elements without a class or id may be layout
        columns, so only the best is kept if they are at the top level or it has the headline and most of the text.
        """
        candidates = [
            container for container in candidates if container not in self._set_aside
        ] or candidates
        if len(candidates) < 2:
            return candidates
        best = max(candidates, key=lambda container: self._tallies[container].score)
        stats = self._tallies[best]
        total_score = sum(self._tallies[container].score for container in candidates)
        is_standalone = (
            best.parent.tag in ("body", "tr")
            or stats.has_headline
            and 2 * stats.score > total_score
        )
        return (
            [best]
            if best.label == best.tag != "section"
            and stats.blocks > 1
            and is_standalone
            else candidates
        )

    def _at(self, path: int | None) -> list[Container]:
        return [container for container in self._containers if container.path == path]

    def _add(
        self, container: Container, child_stats: _ContainerStats, weight: float
    ) -> None:
        stats = self._tallies[container]
        stats.score += weight * child_stats.score
        stats.chars += child_stats.chars
        stats.link_chars += child_stats.link_chars
        stats.links += child_stats.links
        stats.has_headline |= child_stats.has_headline
        stats.blocks += child_stats.blocks


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Add the article's `text`, `n_chars` and DOM `path` to a DataFrame with `url` and `html` columns.

    Menus, page headers, footers, sidebars, notices, ads, forms, comments, scripts and markup are removed. Character
    references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.

    Null or empty HTML and pages without prose produce empty text; long or malformed pages are parsed in full. Pages
    with a null URL, no host or no winning path fall back to their own scores. Score ties are broken by document
    order, and vote ties by the smaller path hash. Duplicate rows each vote and are each extracted. Empty input
    produces empty output. Other columns are preserved unless an output column has the same name.
    """
    ship_package_to_workers(pages_df.sparkSession)
    overrides_df = materialize(_find_path_overrides(_collect_path_votes(pages_df)))

    @arrow_udf("text string, path string")
    def extract_article(html: pa.Array, override_paths: pa.Array) -> pa.Array:
        winning_paths = (
            [] if path is None else [path] for path in override_paths.to_pylist()
        )
        articles = [
            ScoredPage(page.as_py()).extract(paths)
            for page, paths in zip(html, winning_paths, strict=True)
        ]
        return pa.array(
            articles, pa.struct([("text", pa.string()), ("path", pa.string())])
        )

    joined_df = wrap_columns(pages_df, _page_hash()).join(
        broadcast_if_small(overrides_df, overrides_df.count()), "page", "left"
    )
    extracted_df = joined_df.withColumn(
        "article", extract_article(sanitize_text("row_html"), "winner")
    )
    text = col("article.text")
    return unwrap_columns(
        extracted_df,
        {
            "text": text,
            "n_chars": length(text).cast("long"),
            "path": col("article.path"),
        },
    )


def _collect_path_votes(pages_df: DataFrame) -> DataFrame:
    """Return the path vote and candidate paths of each `page` that has a `host` and a best path."""

    @arrow_udf("own long, paths array<long>, headed array<long>")
    def compute_vote(html: pa.Array) -> pa.Array:
        fields = [
            ("own", pa.int64()),
            ("paths", pa.list_(pa.int64())),
            ("headed", pa.list_(pa.int64())),
        ]
        return pa.array(
            [ScoredPage(page.as_py()).ballot() for page in html], pa.struct(fields)
        )

    votes_df = pages_df.select(
        _host_hash(), _page_hash(), compute_vote(sanitize_text("html")).alias("ballot")
    )
    return materialize(votes_df.select("host", "page", "ballot.*")).dropna()


def _find_path_overrides(votes_df: DataFrame) -> DataFrame:
    """Return one row per `page` whose best path is overridden, with the replacement path as `winner`.

    A page keeps its path if that path contains its headline and has at least `MIN_VOTES`, even if the page includes
    a teaser using a more common template. Otherwise it uses the winning path on the page with the most votes. If
    its own path did not win, paths containing its headline take priority.
    """
    grouped_paths = votes_df.selectExpr(
        "host", "own", "explode(paths) AS path"
    ).groupBy("host", "path")
    vote_counts_df = grouped_paths.agg(
        expr("count_if(path = own) AS votes"), expr("count(*) AS turnout")
    )
    has_won = col("votes") >= MIN_VOTE_SHARE * col("turnout")
    eligible_paths_df = materialize(
        vote_counts_df.filter(col("votes") >= MIN_VOTES).select(
            "host", "path", "votes", has_won.alias("has_won")
        )
    )

    own_results_df = eligible_paths_df.selectExpr(
        "host", "path AS own", "has_won AS own_has_won"
    )
    unresolved_df = join_dimension(votes_df, own_results_df, ["host", "own"], "left")
    unresolved_df = unresolved_df.filter(
        "own_has_won IS NULL OR NOT array_contains(headed, own)"
    )
    paths_expr = "concat(transform(headed, path -> (path, true AS is_headed)), "
    paths_expr += (
        "transform(array_except(paths, headed), path -> (path, false AS is_headed)))"
    )
    page_paths_df = unresolved_df.selectExpr(
        "host",
        "page",
        "own",
        "own_has_won",
        f"inline({paths_expr}) AS (path, is_headed)",
    )
    candidates_df = join_dimension(
        page_paths_df, eligible_paths_df.filter("has_won"), ["host", "path"]
    )
    selected_df = first_by_key(
        candidates_df,
        ["page"],
        ["(is_headed AND own_has_won IS NOT TRUE) DESC", "votes DESC", "path"],
    )
    return selected_df.filter("path <> own").selectExpr("page", "path AS winner")


def _page_hash() -> Column:
    """Hash the host and HTML, which together determine a page's extraction result."""
    return xxhash64(_host_hash(), col("html").cast("string")).alias("page")


def _host_hash() -> Column:
    """Hash the hostname, ignoring user info, port and a leading "www."; return null if the URL has no host."""
    hostname = regexp_extract(
        lower("url"),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)",
        1,
    )
    return when(hostname != "", xxhash64(hostname)).alias("host")


def _self_and_ancestors(container: Container | None) -> Iterator[Container]:
    while container:
        yield container
        container = container.parent
