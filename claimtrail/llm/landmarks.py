"""Refine a site style tree's boilerplate detection using each page's own markup.

The style tree removes the site template. However, reader comments and rotating ads vary between pages just as
articles do, and a box that appears on only one page has no measurable entropy. Markup resolves these cases, subject
to two constraints:

- A box that contains the article is never boilerplate, regardless of its name.
- Within the main content, a class or id overrides the tree's informative label only if it indicates a comment or
  an ad.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence, Set
from typing import NamedTuple

from claimtrail.llm.dom import (
    ARTICLE,
    DECLARED,
    FORM,
    HINTED,
    LANDMARK,
    NAMED,
    SINGLE,
    TITLE,
    VARYING,
)

ROOT = 0


class PageOutline(NamedTuple):
    """Each box's parent, markup flags and own non-link character count. Parents are indexed before their children."""

    parents: Sequence[int]
    marks: Sequence[int]
    sizes: Sequence[int]

    def marked(self, flag_mask: int) -> set[int]:
        """Return the boxes that have any flag in `flag_mask`."""
        return {box for box, flags in enumerate(self.marks) if flags & flag_mask}

    def around(self, boxes: Iterable[int]) -> set[int]:
        """Return the given boxes and their ancestors."""
        ancestors = set()
        for box in boxes:
            while box >= ROOT and box not in ancestors:
                ancestors.add(box)
                box = self.parents[box]
        return ancestors

    def within(self, boxes: Iterable[int]) -> set[int]:
        """Return the given boxes and their descendants."""
        descendants = set(boxes)
        for box in range(
            min(descendants, default=len(self.parents)), len(self.parents)
        ):
            if self.parents[box] in descendants:
                descendants.add(box)
        return descendants

    def totals(self, values: Iterable[int]) -> list[int]:
        """Sum the per-box `values` over each box's subtree."""
        totals = list(values)
        for box in range(len(totals) - 1, ROOT, -1):
            totals[self.parents[box]] += totals[box]
        return totals


class StyleTreeLabels(NamedTuple):
    """The style tree's labels for a page's boxes. The `trunk` boxes contain most of the site's content."""

    judged: Set[int] = frozenset()
    noise: Set[int] = frozenset()
    trunk: Set[int] = frozenset()


def _find_article_wrappers(page: PageOutline, labels: StyleTreeLabels) -> set[int]:
    """Return the declared article and its ancestors, or else the trunk and the boxes in it with most of the text."""
    varying = page.within(page.marked(VARYING))
    sizes = page.totals(
        0 if box in labels.noise or box in varying else size
        for box, size in enumerate(page.sizes)
    )
    majority_boxes = {box for box, size in enumerate(sizes) if 2 * size > sizes[ROOT]}
    title_ancestors = page.around(page.marked(TITLE) - labels.noise)
    # Teasers and comments are often marked up as articles too, so require the title or most of the text.
    if declared := page.marked(LANDMARK) & (title_ancestors | majority_boxes):
        return page.around(declared)
    trunk = (labels.trunk - (varying - title_ancestors)) | {ROOT}
    definite_boilerplate = page.within(page.marked(DECLARED | NAMED)) - title_ancestors
    return trunk | (majority_boxes & page.within([max(trunk)])) - definite_boilerplate


def _find_boilerplate(page: PageOutline, labels: StyleTreeLabels) -> set[int]:
    """Return the boxes marked up as menus, ads, comments or similar, and their descendants."""
    wrappers = _find_article_wrappers(page, labels)
    innermost = max(wrappers & labels.trunk, default=ROOT) or max(wrappers)
    main_content = page.within((page.marked(ARTICLE) | {innermost}) - {ROOT})
    informative = (main_content & labels.judged) - page.marked(VARYING)
    flagged = (
        page.marked(DECLARED | FORM)
        | (page.marked(NAMED) - informative)
        | (page.marked(HINTED) - main_content)
    )
    return page.within(flagged - wrappers)


def _has_titled_article(page: PageOutline) -> bool:
    return bool(page.around(page.marked(TITLE)) & page.marked(LANDMARK))


def find_definite_boilerplate(page: PageOutline) -> set[int]:
    """Return the boxes that cannot be main content, however much their text varies.

    Few boxes qualify on a page without a titled article.
    """
    if _has_titled_article(page):
        return _find_boilerplate(page, StyleTreeLabels())
    return page.within(
        page.marked(DECLARED | VARYING)
        - _find_article_wrappers(page, StyleTreeLabels())
    )


def _find_title_container(page: PageOutline, titles: set[int], trunk: Set[int]) -> int:
    """Return the innermost `trunk` box that contains every title and is not one of several similar sections."""
    title_counts = page.totals(box in titles for box in range(len(page.marks)))
    return max(
        (
            box
            for box in trunk
            if title_counts[box] == len(titles) > 0 and page.marks[box] & SINGLE
        ),
        default=ROOT,
    )


def find_article_boxes(page: PageOutline, labels: StyleTreeLabels) -> set[int]:
    """Return the boxes whose own text belongs to the page's article."""
    boilerplate = _find_boilerplate(page, labels)
    content = set(range(len(page.marks))) - labels.noise - boilerplate
    # Fall back to markup alone, or a site section with near-duplicate articles would lose them as noise.
    if (
        labels.noise
        and not any(page.sizes[box] for box in content)
        and _has_titled_article(page)
    ):
        return find_article_boxes(page, StyleTreeLabels())
    # Keep an article's title even if all articles have the same one.
    text_ancestors = page.around(box for box in content if page.sizes[box])
    content |= (
        page.marked(TITLE)
        & page.within(text_ancestors & page.marked(ARTICLE)) - boilerplate
    )
    titles = content & page.marked(TITLE)
    title_ancestors = page.around(titles)
    if declared := title_ancestors & page.marked(ARTICLE):
        return content & page.within(declared)
    landmark_content = content & page.within(page.marked(LANDMARK))
    has_most_text = 2 * sum(page.sizes[box] for box in landmark_content) > sum(
        page.sizes[box] for box in content
    )
    if has_most_text or title_ancestors & page.marked(LANDMARK):
        content = landmark_content | titles
    return content & page.within([_find_title_container(page, titles, labels.trunk)])
