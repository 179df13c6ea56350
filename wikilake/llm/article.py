"""Extract a page's article text, using lines shared with a reference page to detect boilerplate."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

from wikilake.llm.html_lines import PROSE_TAGS, Block, Page


class _BlockWeights:
    """Weights blocks by the character count of their selected lines, excluding link-only lines."""

    def __init__(self, page: Page, line_mask: Sequence[bool]):
        text_mask = (
            selected and not line.is_link
            for line, selected in zip(page.lines, line_mask)
        )
        self.of_lines = [
            len(line.text) * included for line, included in zip(page.lines, text_mask)
        ]
        self._sums = [0, *accumulate(self.of_lines)]
        self.total = self._sums[-1]

    def __call__(self, block: Block) -> int:
        return self._sums[block.end] - self._sums[block.first]


def get_non_boilerplate_mask(page: Page) -> list[bool]:
    """Return a mask of the lines outside all blocks that the markup identifies as boilerplate."""
    blocks, lines = page.blocks, page.lines
    weight = _BlockWeights(page, [True] * len(lines))
    has_main_or_h1 = [block.tag in ("main", "h1") for block in blocks]
    for i in reversed(range(len(blocks))):
        has_main_or_h1[blocks[i].parent] |= has_main_or_h1[i]

    dropped = [False] * len(blocks)
    in_main = [False] * len(blocks)
    for i, block in enumerate(blocks):
        # A form wrapping the whole page, or an article "open for comments", is not boilerplate.
        has_most_text = block.tag != "header" and 2 * weight(block) > weight.total
        wraps_page = (
            block.tag == "body"
            or has_main_or_h1[i]
            and (block.is_main or has_most_text)
        )
        # Also keep the headline inside an article's own header.
        is_headline = block.tag == "h1" and in_main[block.parent]
        is_boilerplate = dropped[block.parent] or block.is_furniture and not wraps_page
        dropped[i] = is_boilerplate and not is_headline
        in_main[i] = in_main[block.parent] or block.is_main and not dropped[i]
    return [not dropped[line.block] for line in lines]


class Article:
    """Extracts the main content of a page by removing the site template.

    ``content`` is the mask from :func:`get_non_boilerplate_mask`, ``shared`` holds the indices of
    the lines aligned with the reference page, and ``slots`` holds the reference page's block paths.
    """

    def __init__(
        self, page: Page, content: Sequence[bool], shared: set[int], slots: set[int]
    ):
        self._title = page.title
        self._blocks = page.blocks
        self._lines = page.lines
        self._content = content
        self._shared = shared
        self._slots = slots
        unique_mask = [
            is_content and i not in shared for i, is_content in enumerate(content)
        ]
        self._weight = _BlockWeights(page, unique_mask)

    def lines(self) -> list[str]:
        blocks = self._blocks
        lines = self._lines
        line_weights = self._weight.of_lines
        container_idx = self._container()
        container = blocks[container_idx]
        candidate_lines = [
            i for i in range(container.first, container.end) if self._content[i]
        ]
        unique_lines = [i for i in candidate_lines if line_weights[i]]
        weight_by_path = Counter()
        for i in unique_lines:
            weight_by_path[blocks[lines[i].block].path] += line_weights[i]
        is_delimited = container.is_main or container.end - container.first < len(lines)

        is_plain = [i == container_idx for i in range(len(blocks))]
        for i, block in enumerate(blocks[container_idx + 1 :], container_idx + 1):
            is_prose = block.tag in PROSE_TAGS and not block.has_class
            is_plain[i] = is_prose and is_plain[block.parent] or block.tag == "h1"

        def should_keep(line_idx: int) -> bool:
            block_idx = lines[line_idx].block
            is_body_text = (
                is_plain[block_idx] or blocks[block_idx].path in weight_by_path
            )
            is_enclosed = (
                bool(unique_lines) and unique_lines[0] < line_idx < unique_lines[-1]
            )
            return (
                line_weights[line_idx] > 0
                or is_body_text
                and (is_delimited or is_enclosed)
            )

        selected_lines = set(filter(should_keep, candidate_lines))
        in_widget = self._template_boxes(container_idx, unique_lines, selected_lines)
        return [
            lines[i].text
            for i in sorted(selected_lines)
            if not in_widget[lines[i].block]
        ]

    def _template_boxes(
        self, container_idx: int, unique_lines: Sequence[int], selected_lines: set[int]
    ) -> list[bool]:
        """Return a mask of the blocks that belong to template widgets embedded in a prose article.

        A widget, such as an ad or a comment section, also appears on the reference page. It has a
        class and starts with either a removed line or text that is not wrapped in a prose tag.
        """
        blocks, lines = self._blocks, self._lines
        in_widget = [False] * len(blocks)
        paragraphs = (
            lines[i].block for i in unique_lines if blocks[lines[i].block].tag == "p"
        )
        if not (first_paragraph := next(paragraphs, None)):
            return in_widget
        body_paths = {
            blocks[block_idx].path for block_idx in self._enclosing(first_paragraph)
        }
        non_prose_weight = sum(
            self._weight.of_lines[i]
            for i in unique_lines
            if blocks[lines[i].block].tag not in PROSE_TAGS
        )
        is_mostly_prose = 2 * non_prose_weight < self._weight(blocks[container_idx])
        for block_idx, block in enumerate(
            blocks[container_idx + 1 :], container_idx + 1
        ):
            if (
                block.first < block.end
                and block.path in self._slots
                and block.path not in body_paths
            ):
                has_label = (
                    block.first in self._shared and block.first not in selected_lines
                )
                has_direct_text = (
                    block.tag not in PROSE_TAGS
                    and lines[block.first].block == block_idx
                )
                in_widget[block_idx] = block.has_class and (
                    has_label or has_direct_text and is_mostly_prose
                )
            in_widget[block_idx] |= in_widget[block.parent]
        return in_widget

    def _enclosing(self, block: int) -> Iterator[int]:
        """Yield the indices of a block and its ancestors, ending with the root."""
        while block:
            yield block
            block = self._blocks[block].parent
        yield 0

    def _headline(self) -> int | None:
        """Return the index of the most likely headline, or None if no line qualifies.

        A line needs at least two signals: it is an ``h1``, matches the title, or is page-specific.
        """
        title, scores = " ".join(self._title.split()), {}
        for i, line in enumerate(self._lines):
            is_unique = i not in self._shared
            is_heading = self._blocks[line.block].tag == "h1"
            score = (
                is_unique
                + is_heading
                + (3 * len(line.text) > len(title) and line.text in title)
            )
            if score > 1 and self._content[i] and not line.is_link:
                scores[i] = score, is_unique
        return max(scores, key=scores.get, default=None)

    def _container(self) -> int:
        """Return the index of the article's container block, based on page-specific lines."""
        blocks = self._blocks
        lines = self._lines
        weight = self._weight
        wrappers = []
        for i, block in enumerate(blocks):
            can_wrap = block.tag not in PROSE_TAGS or block.tag == "td"
            wrappers.append(i if can_wrap else wrappers[block.parent])
        wrapper_weights = Counter({0: 0})
        for line, line_weight in zip(lines, weight.of_lines):
            wrapper_weights[wrappers[line.block]] += line_weight
        ((largest_wrapper, max_weight),) = wrapper_weights.most_common(1)

        headline = self._headline()
        ancestors = (
            [] if headline is None else list(self._enclosing(lines[headline].block))
        )
        ancestors = [
            i
            for i in ancestors
            if wrappers[i] == i and blocks[i].end - blocks[i].first > 1
        ]
        main_blocks = [i for i in ancestors if blocks[i].is_main]
        main_blocks += reversed(
            [
                i
                for i, b in enumerate(blocks)
                if b.is_main and 2 * weight(b) >= weight.total
            ]
        )
        if main_blocks:
            return main_blocks[0]
        for i in ancestors:
            # Skip blocks where the headline is followed by only a byline or a summary.
            body_weights = weight.of_lines[headline + 1 : blocks[i].end]
            if (
                3 * sum(body_weights) >= max_weight
                or len(body_weights) - body_weights.count(0) > 2
            ):
                return i

        # Fall back to the common ancestor of the largest wrapper and those with matching text paths.
        text_blocks = [
            line.block
            for line, line_weight in zip(lines, weight.of_lines)
            if line_weight
        ]
        paths = {blocks[i].path for i in text_blocks if wrappers[i] == largest_wrapper}
        matches = {wrappers[i] for i in text_blocks if blocks[i].path in paths}
        if 2 * sum(wrapper_weights[i] for i in matches) <= weight.total:
            return 0
        first = min(blocks[i].first for i in matches)
        end = max(blocks[i].end for i in matches)
        candidates = (
            i for i in self._enclosing(largest_wrapper) if blocks[i].first <= first
        )
        return next(i for i in candidates if blocks[i].end >= end)
