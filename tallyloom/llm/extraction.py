"""Main text extraction from web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011).
Density alone cannot distinguish an article from long comments or notices. Elements marked up as
boilerplate therefore count towards the densities but are never extracted, and the density sums of
elements marked up as article content are doubled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.frames import limit_arrow_batch_size, sanitize_utf8
from tallyloom.llm.page_tree import HEADINGS, Node, parse_page

# Tags, roles and class name words that identify boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog footer form header masthead menu modal nav navbar navigation newsletter
    notice popup promo related replies reply share sidebar signup social sponsor sponsored subscribe""".split()
)
_COMMENTS_HEADING = re.compile(
    r"(\d+ )?(reader )?(comments?|replies|responses)( \(\d+\))?:?", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ARTICLE_TAGS = ("article", "main")
_LINK_DENSITY_THRESHOLD = 2 / 3
_SECOND_PART_SHARE = 1 / 2


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace ``text`` with the main text extracted from each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in
    document order with a blank line. Null, empty or boilerplate-only pages yield an empty string.
    Rows are processed independently, without a shuffle, and other columns are preserved.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array([main_text(html) for html in htmls.to_pylist()], pa.string())

    return limit_arrow_batch_size(pages).withColumn(
        "text", F.arrow_udf(extract, "string")(sanitize_utf8("html"))
    )


def main_text(html: str) -> str:
    """Extract one page's main text. Ties for the highest density sum go to the first innermost subtree."""
    return "\n\n".join(
        text_node.text for text_node in _PageDensities(parse_page(html)).content()
    )


def composite_density(node: Node, body: Node) -> float:
    """Compute a node's characters per tag, penalized by the proportion of its text and tags that are links."""
    if not node.chars:
        return 0.0
    tag_count = max(node.tags, 1)
    link_count = max(node.links, 1)
    link_chars = max(node.link_chars, 1)
    weighted_link_chars = node.chars / max(node.chars - node.link_chars, 1) * link_chars
    expected_link_chars = body.link_chars / body.chars * node.chars
    base = math.log(weighted_link_chars + expected_link_chars + math.e)
    return (
        node.chars
        / tag_count
        * math.log(node.chars / link_chars * tag_count / link_count, base)
    )


class _PageDensities:
    """Text density statistics for one page.

    ``core`` is the node with the highest weighted density sum, and ``threshold`` is the minimum density
    on the path from that node to the body.
    """

    def __init__(self, nodes: list[Node]) -> None:
        self.nodes, self.body = nodes, nodes[0]
        self.density = {node: composite_density(node, self.body) for node in nodes}
        self.density_sum = {self.body: 0.0}
        article_nodes = set()
        for node in self._without_furniture():
            self.density_sum[node] = 0.0
            self.density_sum[node.parent] += self.density[node]
            if (
                node.tag in _ARTICLE_TAGS
                or node.parent in article_nodes
                or self._holds_headline(node)
            ):
                article_nodes.add(node)
        weighted_sums = {
            node: total * (1 + (node in article_nodes))
            for node, total in self.density_sum.items()
        }
        self.core = max(
            weighted_sums, key=lambda node: (weighted_sums[node], -node.end, node.index)
        )
        self.path = [self.core]
        while self.path[-1].parent:
            self.path.append(self.path[-1].parent)
        self.threshold = min(self.density[node] for node in self.path)

    def content(self) -> list[Node]:
        """Return the text nodes of the selected subtrees in document order."""
        text_nodes = {
            node
            for root in self._subtrees()
            for node in self._walk(root, self._is_prose)
            if node.text
        }
        return sorted(text_nodes, key=lambda text_node: text_node.index)

    def _subtrees(self) -> list[Node]:
        """Select the ``<article>`` enclosing the core, or else the core, other article parts and their headings."""
        if article := next((node for node in self.path if node.tag == "article"), None):
            return [article]
        core = (
            self.core.parent
            if self.core.tag in {"p", "blockquote", "pre", "ul", "ol", *HEADINGS}
            else self.core
        )
        path_nodes = set(self.path)
        dense_nodes = self._walk(
            self.body,
            lambda node: node is not core and self.density[node] >= self.threshold,
        )
        min_sum = _SECOND_PART_SHARE * self.density_sum[self.core]
        parts = [
            node
            for node in dense_nodes
            if node not in path_nodes
            and node.tags > 1
            and self.density_sum[node] >= min_sum
        ]
        siblings = (node for node in self.density_sum if node.parent is core.parent)
        return [
            core,
            *parts,
            *(node for node in siblings if self._continues(core, node)),
        ]

    def _continues(self, core: Node, sibling: Node) -> bool:
        """Return whether a sibling is a heading or paragraph of the core's article, or matches the core's markup."""
        if (
            sibling.tag in HEADINGS
            or sibling.tag == "p"
            and sibling.parent is not self.body
        ):
            return True
        return (sibling.tag, sibling.names) == (core.tag, core.names) and bool(
            core.names or core.tag == "section"
        )

    def _is_prose(self, node: Node) -> bool:
        """Return False for link lists. Headlines are exempt because they may link to their own page."""
        if node.link_chars <= _LINK_DENSITY_THRESHOLD * node.chars or "h1" in (
            node.tag,
            node.parent and node.parent.tag,
        ):
            return True
        return self.density[node] > self.threshold and node.link_chars < node.chars

    def _walk(self, root: Node, predicate: Callable[[Node], bool]) -> Iterator[Node]:
        """Traverse ``root`` in document order, skipping boilerplate and subtrees rejected by ``predicate``."""
        index = root.index
        while index < root.end:
            node = self.nodes[index]
            if node in self.density_sum and predicate(node):
                yield node
                index += 1
            else:
                index = node.end

    def _without_furniture(self) -> Iterator[Node]:
        """Yield the descendants of the body that are not boilerplate.

        An article's own header is not boilerplate. Neither is a wrapper, such as ``<div class="has-sidebar">``,
        that contains a headline or ``<main>`` and most of the page's non-link text.
        """
        landmark_counts = list(
            accumulate((node.tag in ("h1", "main") for node in self.nodes), initial=0)
        )
        half_non_link_chars = (self.body.chars - self.body.link_chars) / 2
        in_article = {self.body: False}
        for node in self.nodes[1:]:
            if node.parent in in_article and not self._is_headed_comments(node):
                markers = _BOILERPLATE_NAMES & {
                    node.tag,
                    *map(str.lower, _NAME_WORD.findall(node.names)),
                }
                is_wrapper = (
                    landmark_counts[node.end] > landmark_counts[node.index]
                    and node.chars - node.link_chars > half_non_link_chars
                )
                if not markers or (
                    in_article[node.parent] if markers == {"header"} else is_wrapper
                ):
                    in_article[node] = (
                        in_article[node.parent] or node.tag in _ARTICLE_TAGS
                    )
                    yield node

    def _holds_headline(self, node: Node) -> bool:
        return node.end > node.index + 1 and self.nodes[node.index + 1].tag == "h1"

    def _is_headed_comments(self, node: Node) -> bool:
        """Return whether a node starts with a comment section subheading such as "3 comments"."""
        first_nodes = self.nodes[node.index + 1 : min(node.index + 3, node.end)]
        has_subheading = (
            len(first_nodes) == 2
            and first_nodes[0].tag in HEADINGS
            and first_nodes[0].tag != "h1"
        )
        return has_subheading and bool(_COMMENTS_HEADING.fullmatch(first_nodes[1].text))
