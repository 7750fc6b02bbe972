"""Extract the main text of web pages with a two-pass block classifier (based on Pomikálek, 2011).

The first pass classifies each block independently by link density, length and stop-word density. The
second resolves ambiguous blocks from their nearest good or bad neighbours. Both passes use markup hints:
blocks marked as boilerplate are bad, and the boundaries of a marked article count as good neighbours.
Inside such an article, a block without stop words stays ambiguous, since lists and code have none.
"""

from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.html_blocks import TextBlock, parse_text_blocks
from quotemill.llm.stop_words import STOP_WORDS
from quotemill.llm.words import make_text_udf

GOOD = "good"
NEAR_GOOD = "near good"
SHORT = "short"
BAD = "bad"


@dataclass(frozen=True)
class BlockRules:
    """Block classification rules. Lengths are in characters; densities are fractions of characters (links) or words (stop words)."""

    max_link_density: float = 0.33
    max_article_link_density: float = 0.7
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.18
    stop_words: frozenset[str] = frozenset(STOP_WORDS)

    def classify(self, block: TextBlock, in_article: bool) -> str:
        """Classify a block independently of its neighbours (first pass)."""
        link_density_limit = (
            self.max_article_link_density if in_article else self.max_link_density
        )
        if block.link_chars > link_density_limit * len(block.text) and not (
            in_article and block.context.heading == "h1"
        ):
            return BAD
        if len(block.text) < self.long_length and "©" in block.text and not in_article:
            return BAD
        if len(block.text) < self.short_length:
            return (
                NEAR_GOOD if block.text[-1] in ".!?" and not block.link_chars else SHORT
            )
        words = block.text.lower().split()
        stop_density = sum(
            word.strip(".,;:!?\"'()") in self.stop_words for word in words
        ) / len(words)
        if (
            stop_density >= self.high_stop_density
            and len(block.text) >= self.long_length
        ):
            return GOOD
        if stop_density >= self.low_stop_density or in_article:
            return NEAR_GOOD
        return BAD if block.link_chars else SHORT

    def main_text(self, html: str) -> str:
        blocks, in_article = self._content(*parse_text_blocks(html))
        labels = [self.classify(block, in_article) for block in blocks]
        keep_mask = classify_by_neighbours(
            _assign_seed_labels(blocks, labels, in_article),
            edge=GOOD if in_article else BAD,
        )
        return "\n\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)

    def _content(
        self, blocks: list[TextBlock], containers: list[range]
    ) -> tuple[list[TextBlock], bool]:
        """Return the candidate content blocks and whether the markup identifies exactly these as the article."""
        blocks = self._without_furniture(blocks)
        if titled_article_ids := {
            block.context.article for block in blocks if block.context.heading == "h1"
        } - {0}:
            return [
                block for block in blocks if block.context.article in titled_article_ids
            ], True
        for region in ("article", "main"):
            inside = [block for block in blocks if getattr(block.context, region)]
            outside = [block for block in blocks if not getattr(block.context, region)]
            if inside and 2 * _count_non_link_chars(inside) >= _count_non_link_chars(
                [b for b in outside if self.classify(b, False) == GOOD]
            ):
                if any(block.context.heading == "h1" for block in inside):
                    return _infer_article_blocks(inside, containers) or inside, True
                titles = [
                    block
                    for block in blocks[: blocks.index(inside[0])]
                    if block.context.heading == "h1"
                ]
                return [
                    block for block in titles[-1:] if not block.link_chars
                ] + inside, True
        # A container that also includes bad blocks may just be a wrapper around the whole page.
        inferred_blocks = _infer_article_blocks(blocks, containers)
        return inferred_blocks or blocks, bool(inferred_blocks) and all(
            self.classify(block, False) != BAD for block in inferred_blocks
        )

    def _without_furniture(self, blocks: list[TextBlock]) -> list[TextBlock]:
        """Drop boilerplate elements unless they wrap the main content, as some forms and sidebar-named wrappers do."""
        non_link_chars = Counter()
        for block in blocks:
            non_link_chars[block.context.furniture] += (
                len(block.text) - block.link_chars
            )
        ids_with_title = {
            block.context.furniture for block in blocks if block.context.heading == "h1"
        }
        ids_with_content = {
            b.context.furniture
            for b in blocks
            if len(b.text) >= self.long_length or b.context.article
        }
        retained_ids = {
            0,
            *(
                element_id
                for element_id in ids_with_title & ids_with_content
                if non_link_chars[element_id] > non_link_chars[0]
            ),
        }
        return [block for block in blocks if block.context.furniture in retained_ids]


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace the ``html`` column with ``text``: the article's blocks in document order, separated by blank lines.

    Null, empty or content-free HTML yields an empty string, and malformed HTML is parsed on a best-effort basis.
    Rows are processed independently without a shuffle, so duplicates are preserved and empty input gives empty output.
    """

    def extract(pages: pa.Array) -> dict:
        decoded_pages = (
            page.decode(errors="replace")
            for page in pages.cast(pa.binary()).fill_null(b"").to_pylist()
        )
        return {"text": [rules.main_text(page) for page in decoded_pages]}

    extracted = make_text_udf(extract, "text string")(F.col("html").cast("string"))
    return pages.withColumn("text", extracted["text"]).drop("html")


def classify_by_neighbours(labels: list[str], edge: str) -> list[bool]:
    """Return a mask of the good blocks (second pass), padding both ends of ``labels`` with the label ``edge``.

    A run of ambiguous blocks is good between two good blocks and bad between two bad blocks. Between a
    good and a bad block, the good region extends to the furthest near-good block.
    """
    padded, keep_mask = [edge, *labels, edge], []
    for is_resolved, group in groupby(labels, lambda label: label in (GOOD, BAD)):
        run = list(group)
        if is_resolved:
            keep_mask += [label == GOOD for label in run]
            continue
        prev_good, next_good = (
            padded[len(keep_mask)] == GOOD,
            padded[len(keep_mask) + len(run) + 1] == GOOD,
        )
        near_good_indices = [
            i
            for i, label in enumerate(run)
            if label == NEAR_GOOD and (prev_good or next_good or edge == GOOD)
        ]
        first, last = 0 if prev_good else min(near_good_indices, default=len(run)), (
            len(run) if next_good else max(near_good_indices, default=-1)
        )
        keep_mask += [first <= i <= last for i in range(len(run))]
    return keep_mask


def _infer_article_blocks(
    blocks: list[TextBlock], containers: list[range]
) -> list[TextBlock]:
    """Return the blocks of the innermost container with the title and enough of the text, or an empty list.

    On a page without ``h1``, the container must include every ``h2`` or, if there are none, nearly all the text.
    """
    block_numbers = [block.number for block in blocks]
    cum_chars = [0, *accumulate(len(block.text) - block.link_chars for block in blocks)]
    cum_h1, cum_h2 = (
        [0, *accumulate(block.context.heading == tag for block in blocks)]
        for tag in ("h1", "h2")
    )
    for container in containers:
        start = bisect_left(block_numbers, container.start)
        end = bisect_left(block_numbers, container.stop)
        has_required_headings = (
            cum_h1[end] > cum_h1[start]
            if cum_h1[-1]
            else cum_h2[end] - cum_h2[start] == cum_h2[-1]
        )
        min_text_fraction = 0.25 if cum_h1[-1] else 0.5 if cum_h2[-1] else 0.9
        if (
            has_required_headings
            and end - start > 1
            and cum_chars[end] - cum_chars[start] >= min_text_fraction * cum_chars[-1]
        ):
            return blocks[start:end]
    return []


def _assign_seed_labels(
    blocks: list[TextBlock], labels: list[str], in_article: bool
) -> list[str]:
    """Label blocks that neighbours can't resolve: headings and, if no block is good, the longest near-good block."""
    labels, next_resolved_label = list(labels), GOOD if in_article else BAD
    if GOOD not in labels and NEAR_GOOD in labels:
        near_good_indices = (i for i, label in enumerate(labels) if label == NEAR_GOOD)
        labels[max(near_good_indices, key=lambda i: len(blocks[i].text))] = GOOD
    for i in reversed(range(len(blocks))):
        heading = blocks[i].context.heading
        if heading and labels[i] != BAD:
            if heading != "h1" and labels[i + 1 : i + 2] == [BAD]:
                labels[i] = BAD
            elif next_resolved_label == GOOD or heading == "h1" and in_article:
                labels[i] = GOOD if heading == "h1" else NEAR_GOOD
        next_resolved_label = (
            labels[i] if labels[i] in (GOOD, BAD) else next_resolved_label
        )
    return labels


def _count_non_link_chars(blocks: list[TextBlock]) -> int:
    return sum(len(block.text) - block.link_chars for block in blocks)
