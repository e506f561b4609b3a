"""Extract the main text of web pages using per-host template consensus.

Scoring a page in isolation is unreliable, because comments or teasers can outweigh a short article. Since pages on the
same host share templates, each page votes for the normalised path of its highest-scoring container. Spark aggregates
the votes per host, and a second pass extracts the text using the winning paths. The same aggregation finds lines
repeated on most of a host's pages, which determines whether an ambiguous block belongs to the article. Pages are never
grouped by host, so a very large host does not cause skew.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from hashlib import blake2b
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfield.functions.expressions import literal, aliased_exprs
from tallyfield.llm.batches import slice_batches, to_python_list
from tallyfield.llm.html_blocks import HEADING_TAGS, TextBlock, Container, ParsedPage
from tallyfield.operators.joins import lookup_join
from tallyfield.session import materialize

ROOT, LINE = "/", "#"

# Fraction of a container's score propagated to its parent, so the parent wins when no single child dominates.
PARENT_WEIGHT = 0.6
ROOT_WEIGHT = 0.01
BOILERPLATE_WEIGHT = 0.3
TAG_WEIGHTS = {"article": 3.0, "main": 1.5}

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
)
_LEGAL_NOTICE = re.compile(
    r"©|^(?:copyright|\(c\)) *(?:\(c\)|[0-9])|all rights reserved", re.IGNORECASE
)
_LEAD_IN = re.compile(
    r"(?<![a-z])(?:abstract|intro|introduction|lead|lede|standfirst|summary)(?![a-z])[^/]*$"
)
_SENTENCE_ENDS = tuple(".!?:…。")
_CLOSING_MARKS = "\"')”’»"


def line_key(block: TextBlock) -> str:
    """Return the aggregation key for a block's text: its hash, prefixed to distinguish it from path keys."""
    return LINE + blake2b(block.text.encode(), digest_size=12).hexdigest()


def score_containers(page: ParsedPage) -> dict[Container, float]:
    """Score containers by non-link character count, discounted by nesting depth, and return them in document order.

    Containers without non-link text are omitted. Boilerplate marks only lower a score, so host consensus can still
    select a container inside one. The root inherits almost nothing, so it only wins if the text is outside all containers.
    """
    scores = {}
    for block in page.blocks:
        if non_link_chars := len(block.text) - block.link_chars:
            weight = (
                0
                if block.mark.hidden_at or block.is_banner
                else BOILERPLATE_WEIGHT if block.mark.suspect_at else 1
            )
            scores[block.container] = (
                scores.get(block.container, 0) + weight * non_link_chars
            )
    for container in reversed(page.containers):
        if container in scores and (parent := container.parent):
            weight = PARENT_WEIGHT if parent.parent else ROOT_WEIGHT
            scores[parent] = scores.get(parent, 0) + weight * scores[container]
    return {
        c: scores[c] * TAG_WEIGHTS.get(c.tag, 1.0)
        for c in page.containers
        if c in scores
    }


def _find_enclosing_containers(
    page: ParsedPage, path: str
) -> dict[Container, Container]:
    """Map each container to its ancestor (or itself) with the given path, omitting containers that have none."""
    enclosing = {}
    for container in page.containers:
        if ancestor := (
            container if container.path == path else enclosing.get(container.parent)
        ):
            enclosing[container] = ancestor
    return enclosing


def _is_confident_content(
    block: TextBlock, ancestor: Container | None, best: Container
) -> bool:
    """Return whether a block is in the best container (unless that is the root), with no suspect mark in between."""
    return (
        ancestor is best
        and best.path != ROOT
        and block.mark.suspect_at <= best.mark.depth
    )


def _iter_lead_in_blocks(
    page: ParsedPage, preceding_blocks: Sequence[TextBlock], best: Container
) -> Iterator[TextBlock]:
    """Yield the headings and sentences just before an article that lacks a headline, in reverse, up to the headline."""
    enclosing = _find_enclosing_containers(page, best.parent.path)
    for block in reversed(preceding_blocks):
        is_sentence = block.text.rstrip(_CLOSING_MARKS).endswith(_SENTENCE_ENDS)
        is_lead_in = (
            block.tag in HEADING_TAGS
            or is_sentence
            or _LEAD_IN.search(block.container.path)
        )
        is_near = block.tag == "h1" or enclosing.get(block.container) is best.parent
        if (
            block.is_banner
            or block.mark.suspect_at > best.mark.depth
            or not (is_lead_in and is_near)
        ):
            return
        yield block
        if block.tag == "h1":
            return


def main_text(
    html: str, winners: Sequence[str] = (), repeated: Collection[str] = ()
) -> tuple[str, str | None]:
    """Return a page's main text and its path: the first of ``winners`` with text, or else the page's best path.

    The path's highest-scoring container is kept in full. Ambiguous blocks (other containers with that path, suspect
    elements and an adjacent lead-in) are kept unless they are mostly links, a legal notice, or one of the host's
    ``repeated`` lines.
    """
    page = ParsedPage(html)
    scores = score_containers(page)
    consensus_containers = next(
        (
            matches
            for path in winners
            if (matches := [c for c in scores if c.path == path])
        ),
        None,
    )
    best = max(consensus_containers or scores, key=scores.get, default=None)
    if not consensus_containers and not scores.get(best):
        return "", None

    enclosing = _find_enclosing_containers(page, best.path)
    candidates = [
        (block, enclosing[block.container])
        for block in page.blocks
        if block.container in enclosing
    ]
    visible = [
        (block, _is_confident_content(block, ancestor, best))
        for block, ancestor in candidates
        if block.mark.hidden_at <= ancestor.mark.depth
    ]
    # If even the longest line is repeated, the host's pages duplicate this one, so repetition does not imply boilerplate.
    longest = max((block for block, _ in candidates), key=lambda block: len(block.text))
    repeated = frozenset(
        () if not repeated or line_key(longest) in repeated else repeated
    )

    def is_content(block: TextBlock) -> bool:
        is_boilerplate = (
            block.is_banner
            or 2 * block.link_chars > len(block.text)
            or _LEGAL_NOTICE.search(block.text)
        )
        return not is_boilerplate and line_key(block) not in repeated

    content_blocks = [
        block for block, is_confident in visible if is_confident or is_content(block)
    ]
    if best.parent and all(block.tag != "h1" for block in content_blocks):
        preceding_blocks = list(
            takewhile(lambda block: block.container not in enclosing, page.blocks)
        )
        content_blocks[:0] = reversed(
            list(
                takewhile(
                    is_content, _iter_lead_in_blocks(page, preceding_blocks, best)
                )
            )
        )
    return "\n".join(block.text for block in content_blocks), best.path


def ballot(html: str) -> tuple[str | None, set[str]]:
    """Return the path a page votes for and the keys it contains: paths with text, ambiguous lines and its longest line."""
    page = ParsedPage(html)
    scores = score_containers(page)
    if not scores.get(best := max(scores, key=scores.get, default=None)):
        return None, set()
    enclosing = _find_enclosing_containers(page, best.path)
    ambiguous_blocks = [
        block
        for block in page.blocks
        if not _is_confident_content(block, enclosing.get(block.container), best)
    ]
    longest = max(
        (block for block in page.blocks if block.container in enclosing),
        key=lambda block: len(block.text),
    )
    paths = {container.path for container, score in scores.items() if score}
    return best.path, {ROOT, *paths, *map(line_key, [*ambiguous_blocks, longest])}


def _with_host(pages_df: DataFrame) -> DataFrame:
    host_expr = f"regexp_extract(lower(coalesce(url, '')), {literal(_HOST_PATTERN)}, 1)"
    return pages_df.select(
        *aliased_exprs(
            page_id="bigint(page_id)",
            url="url",
            host=host_expr,
            html="coalesce(html, '')",
        )
    )


def _count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch slice, count the pages that contain and that vote for each (host, path or line key)."""
    for batch in slice_batches(batches, "html"):
        page_counts, votes = Counter(), Counter()
        for host, (best_path, keys) in zip(
            to_python_list(batch["host"]), map(ballot, to_python_list(batch["html"]))
        ):
            page_counts.update((host, key) for key in keys)
            votes[host, best_path] += 1
        if page_counts:
            columns = [
                *zip(*page_counts),
                list(page_counts.values()),
                [votes[key] for key in page_counts],
            ]
            yield pa.record_batch(
                [pa.array(column) for column in columns],
                ["host", "key", "n_pages", "votes"],
            )


def select_content_paths(
    pages_df: DataFrame,
    min_votes: int = 2,
    min_share: float = 0.02,
    min_repeats: int = 3,
) -> DataFrame:
    """Return the consensus content paths (``winners``) and ``repeated`` line keys for each ``host``.

    A path wins if it scores highest on most of the pages that contain it, and has at least ``min_votes`` votes and the
    votes of ``min_share`` of the host's pages. Winners are sorted by descending vote ratio. A line is repeated if it
    appears on most of the host's pages and on at least ``min_repeats``. Both rules bound the array sizes regardless of
    how many pages a host has. Pages without a host do not vote.
    """
    host_pages_df = _with_host(pages_df).where("host != ''").select("host", "html")
    partial_counts_df = host_pages_df.mapInArrow(
        _count_votes, "host string, key string, n_pages long, votes long"
    )
    counts_df = partial_counts_df.groupBy("host", "key").agg(
        *aliased_exprs(n_pages="sum(n_pages)", votes="sum(votes)")
    )
    key, votes, n_pages, n_host_pages = map(
        F.col, ("key", "votes", "n_pages", "turnout")
    )
    has_majority = (votes >= min_votes) & (2 * votes > n_pages)
    is_repeated = key.startswith(LINE) & (n_pages >= min_repeats)
    counts_df = materialize(counts_df.where(has_majority | is_repeated | (key == ROOT)))
    with_totals_df = lookup_join(
        counts_df,
        counts_df.where(key == ROOT).selectExpr("host", "n_pages AS turnout"),
        ["host"],
    )
    selected_df = with_totals_df.where(
        has_majority & (votes >= min_share * n_host_pages)
        | is_repeated & (2 * n_pages > n_host_pages)
    )
    return selected_df.groupBy("host").agg(
        *aliased_exprs(
            winners="sort_array(collect_list(struct(-votes / n_pages, -votes, key)) FILTER (WHERE votes > 0)).key"
        ),
        *aliased_exprs(
            repeated="sort_array(collect_list(key) FILTER (WHERE votes = 0))"
        ),
    )


def extract_main_text(
    pages_df: DataFrame, winners: DataFrame | None = None
) -> DataFrame:
    """Extract the article ``text`` (one block per line) and its ``path`` from (``page_id``, ``url``, ``html``) rows.

    ``winners`` defaults to :func:`select_content_paths` on these pages; pass the result from an earlier crawl to reuse
    it. ``by_consensus`` indicates whether a winning path was used. A page with no matching winner, host or URL falls
    back to its own highest-scoring container, taking the first on a tie. Null HTML, or HTML with no text outside links,
    yields empty text and a null path. Pages are parsed in full regardless of length or nesting depth.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            consensus_paths, repeated = (
                [keys or [] for keys in batch[name].to_pylist()]
                for name in ("winners", "repeated")
            )
            texts, paths = zip(
                *map(
                    main_text, to_python_list(batch["html"]), consensus_paths, repeated
                )
            )
            content_cols = {
                "text": pa.array(texts),
                "path": pa.array(paths, pa.string()),
            }
            consensus_col = {
                "by_consensus": [
                    path in host_paths
                    for path, host_paths in zip(paths, consensus_paths)
                ]
            }
            yield pa.record_batch(
                {"page_id": batch["page_id"], "url": batch["url"]}
                | content_cols
                | consensus_col
            )

    joined_df = lookup_join(
        _with_host(pages_df),
        select_content_paths(pages_df) if winners is None else winners,
        ["host"],
        "left",
    )
    return joined_df.mapInArrow(
        extract_batches,
        "page_id long, url string, text string, path string, by_consensus boolean",
    )
