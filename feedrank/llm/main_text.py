"""Main text extraction for web pages, based on line-block text density.

Once markup is stripped, an article is a dense run of long lines, while the surrounding boilerplate is short
lines, links and blanks. Density is the sum of text lengths over a sliding window of lines, and the page is split
into regions wherever it is zero. The article is expanded from the highest-weighted region into its neighbours,
regardless of container names: back to where density rises, and forward to where it drops and stays low for a
full window of lines.
"""

from collections.abc import Iterator
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from feedrank.llm.batches import sanitize_text, sliced_udf
from feedrank.llm.markup import LayoutContainer, Line, strip_markup

WINDOW = 3
DENSITY_THRESHOLD = 100

# Length multipliers for a region inside an article element and for a region with a headline.
_ARTICLE_WEIGHT = 100
_HEADLINE_WEIGHT = 4


def extract_main_text(
    html: Column | str, window: int = WINDOW, surge: int = DENSITY_THRESHOLD
) -> Column:
    """Extract the article from a full HTML page as newline-separated text blocks in document order.

    Character references are decoded, and whitespace within a block is collapsed to one space. Scripts, styles,
    hidden elements and anything marked as a menu, header, footer, sidebar, notice, advert, form or comment
    are stripped as markup. Density is the total text length over `window` lines. The article extends into
    adjacent regions while their density reaches `surge`. Outside article elements, it must also reach either
    half the article's peak density or `window * surge`. Extending out of an article element requires both the
    full peak and `window * surge`. More distant regions are included if their container matches the article's.

    Returns an empty string for a null or empty page, or one with only markup and links. Unclosed tags
    end with their parent.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article(page, window, surge) for page in pages.to_pylist()],
            pa.string(),
        )

    return sliced_udf(extract, "string")(sanitize_text(html))


def extract_article(
    html: str, window: int = WINDOW, surge: int = DENSITY_THRESHOLD
) -> str:
    """Extract the main text of a single page. See `extract_main_text`."""
    regions = list(_find_regions(strip_markup(html), window))
    if not regions:
        return ""
    headlines = [
        [],
        *(_find_headline_above(above, region) for above, region in pairwise(regions)),
    ]
    candidates = [
        i for i, region in enumerate(regions) if region.surges(surge) or headlines[i]
    ]
    main_index = max(
        candidates or range(len(regions)),
        key=lambda i: _weight(headlines[i] + regions[i].lines),
    )
    if headlines[main_index] and _resumes_after(regions, main_index, surge):
        main_index -= 1
    container = regions[main_index].box
    matching = [
        main_index,
        *(
            i
            for i, region in enumerate(regions)
            if region.box == container and region.surges(surge)
        ),
    ]
    peak = max(region.peak for region in regions[min(matching) : max(matching) + 1])
    threshold = (
        max(window * surge, peak)
        if regions[main_index].in_article
        else max(surge, min(window * surge, peak // 2))
    )
    is_dense = [
        region.peak >= (surge if region.in_article else threshold) for region in regions
    ]
    title_index = max(
        (i for i in range(min(matching) + 1) if regions[i].has_title), default=0
    )
    first = _find_boundary(
        regions, is_dense, range(min(matching), title_index - 1, -1), window
    )
    last = _find_boundary(regions, is_dense, range(max(matching), len(regions)), window)
    containers = {
        container,
        *(regions[i].box for i in range(first, last + 1) if is_dense[i]),
    }
    containers |= {line.box for line in regions[title_index].lines if line.is_title}
    article_lines = [
        line
        for region in regions[first : last + 1]
        if region.box in containers
        or region.box.depth > container.depth
        or region.in_article
        for line in region.lines
    ]
    return "\n".join(line.text for line in headlines[first] + article_lines)


class _Region(NamedTuple):
    """The lines between two zero-density windows, and their peak density."""

    lines: list[Line]
    peak: int

    @property
    def box(self) -> LayoutContainer:
        return self.lines[0].box

    @property
    def in_article(self) -> bool:
        return self.lines[0].in_article

    @property
    def has_title(self) -> bool:
        return any(line.is_title for line in self.lines)

    def surges(self, min_density: int) -> bool:
        return self.peak >= min_density or self.lines[0].is_title or self.in_article


def _find_regions(lines: list[Line], window: int) -> Iterator[_Region]:
    # Pad container boundaries with blank lines, like those that stripped tags leave in the page source.
    padding: list[Line | None] = [None] * window
    page = [
        row
        for _, group in groupby(lines, lambda line: line.box)
        for row in [*padding, *group]
    ]
    prefix_sums = [
        *accumulate((line.length if line else 0 for line in page + padding), initial=0)
    ]
    densities = [
        prefix_sums[start + window] - prefix_sums[start] for start in range(len(page))
    ]
    for has_text, run in groupby(range(len(page)), lambda start: densities[start] > 0):
        if has_text:
            starts = list(run)
            # The first window has text only in its last line, and the last window only in its first.
            yield _Region(
                page[starts[0] + window - 1 : starts[-1] + 1],
                max(densities[start] for start in starts),
            )


def _find_boundary(
    regions: list[_Region], is_dense: list[bool], scan_range: range, window: int
) -> int:
    """Return the index of the last dense region reached before density stays low for `window` lines.

    To continue past sparse lines, a region's peak must exceed the density of a full window of any of those lines.
    """
    boundary, sparse_lines = scan_range[0], []
    for i in scan_range[1:]:
        if is_dense[i] and all(
            regions[i].peak > window * line.length for line in sparse_lines
        ):
            boundary, sparse_lines = i, []
        elif len(sparse_lines := sparse_lines + regions[i].lines) >= window:
            break
    return boundary


def _find_headline_above(above: _Region, region: _Region) -> list[Line]:
    """Return the headline from a separate container directly above `region`, unless the region has its own."""
    if region.has_title:
        return []
    return [
        line
        for line in above.lines
        if line.is_title and line.in_article == region.lines[0].in_article
    ]


def _resumes_after(regions: list[_Region], index: int, surge: int) -> bool:
    """Check whether the preceding container resumes with dense text after a region, making the region part of it."""
    return any(
        below.box == regions[index - 1].box and below.peak >= surge
        for below in regions[index + 1 :][:1]
    )


def _weight(lines: list[Line]) -> int:
    weighted_length = sum(
        line.length * (_ARTICLE_WEIGHT if line.in_article else 1) for line in lines
    )
    return weighted_length * (
        _HEADLINE_WEIGHT if any(line.is_title for line in lines) else 1
    )
