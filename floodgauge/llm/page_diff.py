"""Extract the main text of web pages by diffing each against the nearest URL on the same host.

Adjacent URLs are rendered from the same template, so lines that appear in both pages in the same
order are template lines. Markup handles the two cases a diff cannot detect: boilerplate that varies
between pages, such as adverts and reader comments, is removed even though it is not shared, and
prose inside article markup is kept even if another article repeats it.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodgauge.llm.alignment import longest_common_subsequence
from floodgauge.llm.batches import map_rows
from floodgauge.llm.frames import text_or_empty
from floodgauge.llm.html_lines import FURNITURE, PROSE, UNMARKED, Page, parse_page
from floodgauge.llm.ranges import SortedRanges
from floodgauge.workspace import store_pass

_HOST_AND_PATH = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)([^?#]*)"
_ORDER = ("host", "path", "page_id", "content")
_PARSED_SCHEMA = """
    host string, path string, page_id bigint, content bigint, url string, lines string,
    kinds string, spans array<array<int>>"""
EXTRACTED_SCHEMA = """
    page_id bigint, url string, text string, n_chars bigint, partner_id bigint, shared_lines int,
    marked_lines int"""


class _Address(NamedTuple):
    """A page's location. ``borrowed`` marks an overlap row that another range extracts."""

    path: str
    page_id: int | None
    url: str | None
    borrowed: bool


class _DuplicateGroup(NamedTuple):
    """Consecutive addresses within one range that have the same host and HTML."""

    host: str
    page: Page
    addresses: list[_Address]


class _PageDiff(NamedTuple):
    """The result of diffing a page. ``partner`` is the index of the neighbour used as reference."""

    text: str
    partner: int | None
    shared_lines: int
    marked_lines: int


def extract_main_text(
    pages: DataFrame,
    use_markup: bool = True,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and text length ``n_chars``.

    Retained lines are joined with a single space. ``partner_id`` identifies the reference page,
    ``shared_lines`` counts the lines removed by the diff, and ``marked_lines`` counts those removed
    by markup alone. If ``use_markup`` is false, only the diff is used.

    Pages are range-partitioned and sorted by host, path and id, so a large host can span several
    ranges. A page's two neighbours are the nearest pages with different HTML, skipping any number
    of duplicates. The reference page is the neighbour with the longer common path prefix (the
    earlier one on a tie), unless it is empty or a near-duplicate.

    Null or empty HTML produces empty text, and long pages are not truncated. A page with no host,
    or with no distinct page on its host, has no reference page and only loses the boilerplate
    identified by markup. Null ids sort first. Duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    url = text_or_empty(F.col(url_column))
    html = text_or_empty(F.col(html_column))
    host = F.lower(F.regexp_extract(url, _HOST_AND_PATH, 1))
    keyed_pages = pages.select(
        host.alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        F.col(id_column).cast("bigint").alias("page_id"),
        F.xxhash64(host, html).alias("content"),
        F.make_valid_utf8(url_column).alias("url"),
        html.alias("html"),
    )
    keys = store_pass(keyed_pages.select(*_ORDER))

    def parse_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *metadata, markup in rows:
            lines, kinds, spans = parse_page(markup)
            annotations = (kinds, spans) if use_markup else (UNMARKED * len(kinds), [])
            yield *metadata, "\n".join(lines), *annotations

    parsed = map_rows(keyed_pages, parse_rows, _PARSED_SCHEMA)
    partitioned = SortedRanges.of(keys, *_ORDER).deal_with_neighbours(parsed, keys)
    sorted_pages = partitioned.select(
        "content", "host", "lines", "kinds", "spans", *_Address._fields
    )
    return map_rows(sorted_pages, _extract_range, EXTRACTED_SCHEMA)


def _extract_range(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Extract text from a sorted range, keeping a sliding window of three pages in memory."""
    previous = current = None
    for following in chain(_group_consecutive_duplicates(rows), [None]):
        if current:
            yield from _extract_duplicate_group(current, previous, following)
        previous, current = current, following


def _group_consecutive_duplicates(rows: Iterator[tuple]) -> Iterator[_DuplicateGroup]:
    for (_, host, joined_lines, kinds, spans), group in groupby(
        rows, itemgetter(slice(5))
    ):
        page = Page(joined_lines.split("\n") if kinds else [], kinds, spans)
        yield _DuplicateGroup(host, page, [_Address(*row[5:]) for row in group])


def _extract_duplicate_group(
    current: _DuplicateGroup,
    previous: _DuplicateGroup | None,
    following: _DuplicateGroup | None,
) -> Iterator[tuple]:
    """Yield a row per non-overlap address, caching the diff for each neighbour ranking."""
    neighbours = [
        (group.addresses[nearest_index], group.page)
        for group, nearest_index in ((previous, -1), (following, 0))
        if group and group.page.lines and group.host == current.host != ""
    ]
    diff_cache: dict[tuple[_Address, ...], _PageDiff] = {}
    for path, page_id, url, is_overlap in current.addresses:
        if is_overlap:
            continue
        ranked = sorted(
            neighbours, key=lambda other: -len(commonprefix([path, other[0].path]))
        )
        addresses = tuple(address for address, _ in ranked)
        if addresses not in diff_cache:
            diff_cache[addresses] = _diff_page(
                current.page, [page for _, page in ranked]
            )
        text, reference_index, *counts = diff_cache[addresses]
        partner_id = (
            None if reference_index is None else addresses[reference_index].page_id
        )
        yield page_id, url, text, len(text), partner_id, *counts


def _diff_page(page: Page, neighbours: Sequence[Page]) -> _PageDiff:
    if not page.lines:
        return _PageDiff("", None, 0, 0)
    kinds = np.array(list(page.kinds))
    lengths = np.array(list(map(len, page.lines))) * (kinds != FURNITURE)
    reference_index, shared = _find_template_lines(page.lines, lengths, neighbours)
    removed = shared & (kinds != PROSE)
    content_indices = _around_headline(lengths * ~removed, page.headline_spans)
    text = " ".join(page.lines[index] for index in content_indices)
    return _PageDiff(
        text,
        reference_index,
        removed.sum(),
        len(lengths) - removed.sum() - len(content_indices),
    )


def _around_headline(lengths: np.ndarray, spans: list[list[int]]) -> np.ndarray:
    """Return retained line indices in the innermost element with the headline and most of the text.

    Falls back to all retained lines if no element qualifies.
    """
    for start, end in spans:
        if (
            np.count_nonzero(lengths[start:end]) > 1
            and 2 * lengths[start:end].sum() > lengths.sum()
        ):
            return start + np.flatnonzero(lengths[start:end])
    return np.flatnonzero(lengths)


def _find_template_lines(
    lines: list[str], lengths: np.ndarray, neighbours: Sequence[Page]
) -> tuple[int | None, np.ndarray]:
    """Return the reference page's index in ``neighbours`` and a mask of the lines it shares.

    A neighbour containing the page's longest line and most of its text is treated as a
    near-duplicate. A short article in a text-heavy template looks the same, so if both neighbours
    qualify, the lines shared with both are still removed as long as some text remains.
    """
    duplicate_masks = []
    for index, neighbour in enumerate(neighbours):
        shared = np.zeros(len(lines), bool)
        shared[longest_common_subsequence(lines, neighbour.lines)] = True
        if not shared[lengths.argmax()] or 2 * lengths[shared].sum() <= lengths.sum():
            return index, shared
        duplicate_masks.append(shared)
    if (
        len(duplicate_masks) == 2
        and lengths[~(shared := duplicate_masks[0] & duplicate_masks[1])].any()
    ):
        return 0, shared
    return None, np.zeros(len(lines), bool)
