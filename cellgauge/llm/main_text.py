"""Extract the main content of a web page using line-block text density.

Once markup is stripped, an article appears as many long lines close together, while the tags between
layout sections leave blank lines. Text density is the sum of line lengths over a sliding window.
It rises sharply where the article begins and drops to zero where it ends.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.llm.frames import annotate
from cellgauge.llm.markup import Element, Line, strip_markup

WINDOW_LINES = 3
DENSITY_THRESHOLD_CHARS = 80

# Score multiplier for a region, applied once for containing the headline and once for being marked up as an article.
_BONUS = 4


def extract_main_text(
    pages: DataFrame,
    window_lines: int = WINDOW_LINES,
    density_threshold: int = DENSITY_THRESHOLD_CHARS,
) -> DataFrame:
    """Extract the article from each row's ``html``, adding ``text`` (one block per line) and ``n_chars``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are excluded.
    Malformed HTML is parsed on a best-effort basis. A null page, or one without an article, produces
    empty text. Rows are processed independently, without a shuffle, so duplicate rows are preserved.
    """

    def extract(column: pa.Array) -> dict:
        raw_pages = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return {
            "text": [
                extract_article_text(
                    raw.decode("utf-8-sig", "replace"), window_lines, density_threshold
                )
                for raw in raw_pages
            ]
        }

    return annotate(pages, "text string", extract, "html").withColumn(
        "n_chars", F.length("text").cast("long")
    )


def extract_article_text(
    html: str,
    window_lines: int = WINDOW_LINES,
    density_threshold: int = DENSITY_THRESHOLD_CHARS,
) -> str:
    """Extract the article text from a single HTML page."""
    regions = _find_dense_regions(
        _insert_layout_gaps(_drop_link_dense_lines(strip_markup(html)), window_lines),
        window_lines,
    )
    if not regions:
        return ""
    # Cap the threshold at the peak density so that pages with little text still have a candidate.
    threshold = min(density_threshold, max(region.peak for region in regions))
    candidates = [
        region
        for region in regions
        if region.peak * region.bonus >= threshold or region.is_declared
    ]
    main_region = max(
        candidates,
        key=lambda region: (region.is_declared, region.bonus * region.n_chars),
    )

    # An interrupted article continues in similar containers, and its headline may be in a separate region.
    main_container = main_region.home
    selected = {
        main_region,
        *(
            region
            for region in candidates
            if _is_continuation(main_container, region.home)
        ),
    }
    selected.update(
        [
            region
            for region in regions[: regions.index(main_region) + 1]
            if region.has_headline
        ][-1:]
    )
    return "\n".join(
        line.text for region in regions if region in selected for line in region.lines
    )


@dataclass(eq=False)
class _DenseRegion:
    """A contiguous run of lines with nonzero text density, and its peak density."""

    lines: list[Line] = field(default_factory=list)
    peak: int = 0

    @property
    def n_chars(self) -> int:
        return sum(map(_line_weight, self.lines))

    @property
    def home(self) -> Element:
        return max(self.lines, key=_line_weight).block.container

    @property
    def has_headline(self) -> bool:
        return any(line.block.tag == "h1" for line in self.lines)

    @property
    def bonus(self) -> int:
        return _BONUS ** (
            (self.has_headline and len(self.lines) > 1)
            + (self.lines[0].block.article is not None)
        )

    @property
    def is_declared(self) -> bool:
        return self.has_headline and self.lines[0].block.article is not None


def _line_weight(line: Line | None) -> int:
    return max(line.n_plain, 1) if line else 0


def _find_dense_regions(
    lines: list[Line | None], window_lines: int
) -> list[_DenseRegion]:
    regions = []
    weights = [_line_weight(line) for line in lines]
    window_sum = 0
    for i, line in enumerate(lines):
        if line and not window_sum:
            regions.append(_DenseRegion())
        window_sum += weights[i] - (
            weights[i - window_lines] if i >= window_lines else 0
        )
        if line:
            regions[-1].lines.append(line)
            regions[-1].peak = max(regions[-1].peak, window_sum)
    return regions


def _drop_link_dense_lines(lines: list[Line]) -> list[Line]:
    """Drop lines with high link density, except headlines and isolated links within body text."""
    is_link_dense = [
        False,
        *(
            5 * line.n_plain < len(line.text) + 15 * (line.n_links - 1)
            for line in lines
        ),
        False,
    ]

    def is_menu(line: Line, i: int) -> bool:
        if not is_link_dense[i] or line.block.tag == "h1":
            return False
        return (
            line.n_links > 2
            or is_link_dense[i - 1]
            or is_link_dense[i + 1]
            or line.block.container.n_lines == 1
        )

    return [line for i, line in enumerate(lines, 1) if not is_menu(line, i)]


def _insert_layout_gaps(lines: list[Line], window_lines: int) -> list[Line | None]:
    """Insert blank lines (``None``) at the boundaries between layout sections."""
    padded_lines: list[Line | None] = lines[:1]
    for previous, line in zip(lines, lines[1:]):
        padded_lines += [None] * _count_gap_lines(
            previous.block.container, line.block.container, window_lines
        )
        padded_lines.append(line)
    return padded_lines


def _count_gap_lines(left: Element, right: Element, window_lines: int) -> int:
    if left.article or right.article:
        return 0 if left.article is right.article else window_lines
    if left is right or (
        _are_similar_siblings(left, right) and left.n_lines == right.n_lines == 1
    ):
        return 0
    outer, inner = sorted((left, right), key=lambda container: container.depth)
    # A container nested in body text only lowers the density; moving to another layout section ends the region.
    return (
        window_lines - 1
        if outer.parent and inner.parent.container is outer
        else window_lines
    )


def _are_similar_siblings(left: Element, right: Element) -> bool:
    same_tag_and_class = left.tag == right.tag and left.style_class == right.style_class
    return (
        same_tag_and_class
        and left.parent is not None
        and left.parent.container is right.parent.container
    )


def _is_continuation(main_container: Element, candidate: Element) -> bool:
    return main_container is candidate or (
        bool(main_container.style_class)
        and not main_container.article
        and _are_similar_siblings(main_container, candidate)
    )
