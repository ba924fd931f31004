"""Language-independent DOM node features for the content extraction model."""

from functools import cached_property

import numpy as np

from ebbline.llm.arrays import lengths_to_offsets
from ebbline.llm.dom import HINT_WORDS, PAGE, TEXT, Forest
from ebbline.llm.tree_crf import Trees

# Tags that behave alike share a kind. Unknown tags default to "box".
_TAGS_OF_KIND = {
    "box": "div center",
    "page": PAGE,
    "section": "section",
    "article": "article",
    "main": "main",
    "cell": "td th",
    "text": TEXT,
    "line": "",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 summary",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "inset": "blockquote pre figure figcaption caption details",
    "header": "header",
    "footer": "footer address",
    "menu": "nav menu",
    "aside": "aside dialog",
    "form": "form fieldset",
    "control": "button label select option svg object video audio canvas",
}
_KINDS = list(_TAGS_OF_KIND)
_KIND_OF_TAG = {
    tag: n for n, tags in enumerate(_TAGS_OF_KIND.values()) for tag in tags.split()
}
_BODY_TEXT_KINDS = "text line paragraph headline heading list item table inset".split()
_BOILERPLATE_KINDS = ("header", "footer", "menu", "aside", "form", "control")
# Layout wrappers often carry a sidebar, menu or form hint, but never one of these.
_NON_CONTENT_HINTS = ("hidden", "comments", "advert", "notice", "footer")
_HINT_NUMBERS = {hint: n for n, hint in enumerate(["", *HINT_WORDS])}

# A node's position relative to a reference node on the same page.
_NOWHERE, _HOLDS, _INSIDE, _BEFORE, _AFTER = _PLACES = range(5)

N_EDGE_KINDS = len(_KINDS)


class PageFeatures:
    """Structural features of parsed pages, vectorised over all nodes."""

    def __init__(self, forest: Forest):
        self.parents = np.array(forest.parents)
        self._ends = np.array(forest.ends)
        self.pages = np.cumsum(self.parents < 0) - 1
        self._nodes = np.arange(len(self.parents))
        self._roots = np.flatnonzero(self.parents < 0)
        self._kinds = np.array([_KIND_OF_TAG.get(tag, 0) for tag in forest.tags])
        self._hints = np.array([_HINT_NUMBERS[hint] for hint in forest.hints])
        self._chars = np.array([len(text) for text in forest.texts])
        self._link_chars = np.array(forest.link_chars)
        self.is_text = self._chars > 0
        self._kinds[self._are_lines()] = _KINDS.index("line")
        self._kinds[self._are_subheads()] = _KINDS.index("heading")

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self._ends] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors selected by ``mask``, including the node itself."""
        end_counts = np.bincount(self._ends[mask], minlength=len(mask) + 1)
        return np.cumsum(mask - end_counts[:-1])

    def trees(self) -> tuple[Trees, int]:
        """Return the model input and the size of the feature space."""
        chars = self.below(self._chars)
        core = self._core
        headline = self._headline
        core_pos = self._place(core)
        headline_pos = self._place(headline)
        has_core = core_pos == _HOLDS
        has_headline = headline_pos == _HOLDS
        article_pos = self._place(
            self._innermost(has_core & (has_headline | (headline < 0)))
        )
        landmark_pos = self._place(self._innermost(self._is_landmark & has_core))
        overlaps_headline = has_headline | (headline_pos == _INSIDE)
        in_boilerplate = (
            self.above(self._is_furniture & ~has_core) > 0
        ) & ~overlaps_headline
        role = np.select([has_core, overlaps_headline, in_boilerplate], [1, 2, 3], 0)

        link_density = self.below(self._link_chars) / np.maximum(chars, 1)
        page_fraction = chars / np.maximum(chars[self._roots][self.pages], 1)
        is_body_text = self._is(*_BODY_TEXT_KINDS)
        kind_feature = (self._kinds, len(_KINDS))
        n_positions = len(_PLACES)
        feature_crosses = [
            [kind_feature, (role, 4)],
            [kind_feature, (core_pos, n_positions)],
            [kind_feature, (article_pos, n_positions), (landmark_pos, n_positions)],
            [(self._hints, len(_HINT_NUMBERS)), (role, 4)],
            [(role, 4), (self._is_furniture, 2)],
            [
                (np.digitize(link_density, [0.01, 0.3, 0.6, 0.9]), 5),
                (is_body_text, 2),
                (role, 4),
            ],
            [(np.digitize(chars, [10, 30, 100, 300, 1000]), 6), (is_body_text, 2)],
            [(np.digitize(page_fraction, [0.02, 0.1, 0.3, 0.6]), 5)],
            [(core_pos, n_positions), (headline_pos, n_positions), (in_boilerplate, 2)],
            [
                (core_pos, n_positions),
                (article_pos, n_positions),
                (landmark_pos, n_positions),
            ],
        ]
        columns, n_features = [], 0
        for cross in feature_crosses:
            values, sizes = zip(*cross)
            columns.append(
                n_features + np.ravel_multi_index(np.array(values, int), sizes)
            )
            n_features += int(np.prod(sizes))
        depths = self.above(np.ones(len(chars), bool)) - 1
        return (
            Trees(self.parents, depths, np.column_stack(columns), self._kinds),
            n_features,
        )

    def declared_content(self) -> np.ndarray:
        """Flag the content text of a page's only ``<article>``, if it contains the headline."""
        is_article = self._is("article")
        has_one_article = self.below(is_article)[self._roots][self.pages] == 1
        headline_pos = self._place(self._headline)
        in_article = (
            self.above(is_article & has_one_article & (headline_pos == _HOLDS)) > 0
        )
        in_boilerplate = self.above(self._is_furniture & in_article & ~is_article) > 0
        return self.is_text & in_article & (~in_boilerplate | (headline_pos == _INSIDE))

    def _is(self, *kinds: str) -> np.ndarray:
        return np.isin(_KINDS, kinds)[self._kinds]

    def _are_lines(self) -> np.ndarray:
        """Flag paragraph-like containers: text-only, or among 3 or more single-block siblings."""
        is_text_only = (
            self._is("box") & (self._ends == self._nodes + 2) & self._is_named("")
        )
        is_plain = self._is("box", "section") & self._is_named("", "content")
        is_single = (
            is_plain
            & (self.below(self.is_text) == 1)
            & (self.below(self._link_chars) == 0)
        )
        n_siblings = np.bincount(self.parents[is_single], minlength=len(is_single))[
            self.parents
        ]
        return is_text_only | (is_single & (n_siblings >= 3))

    def _are_subheads(self) -> np.ndarray:
        """Flag headers inside an article that contain only a heading."""
        is_heading_only = (self.below(self.is_text) == 1) & (
            self.below(self._is("heading")) == 1
        )
        return (
            self._is("header") & is_heading_only & (self.above(self._is("article")) > 0)
        )

    def _is_named(self, *hints: str) -> np.ndarray:
        return np.isin(list(_HINT_NUMBERS), hints)[self._hints]

    @cached_property
    def _is_landmark(self) -> np.ndarray:
        return self._is("article", "main") | self._is_named("content")

    @cached_property
    def _is_furniture(self) -> np.ndarray:
        """Mask of elements whose tag or hint marks them as boilerplate."""
        return self._is(*_BOILERPLATE_KINDS) | (
            (self._hints > 0) & ~self._is_named("content")
        )

    @cached_property
    def _may_be_headline(self) -> np.ndarray:
        """Mask of ``<h1>`` nodes, excluding site names (linked or in a page-level header)."""
        is_region = (
            self._is_landmark
            | self._is("menu", "footer")
            | self._is_named("menu", "footer")
        )
        is_page_level = (self.below(is_region)[self.parents] > 0) & (
            self.above(self._is_landmark) == 0
        )
        is_link = (self.below(self._link_chars) > 0) & (
            self.above(self._is_landmark) == 0
        )
        return (
            self._is("headline")
            & ~is_link
            & (self.above(self._is_header & is_page_level) == 0)
        )

    @cached_property
    def _is_header(self) -> np.ndarray:
        return self._is("header") | self._is_named("header")

    @cached_property
    def _core(self) -> np.ndarray:
        """The main content container, scored by body text length with boilerplate down-weighted."""
        containers = self._nodes.copy()
        is_body_text = self._is(*_BODY_TEXT_KINDS)
        containers[is_body_text] = self.parents[is_body_text]
        while is_body_text[containers].any():
            containers = containers[containers]
        is_wrapper = (self.below(self._may_be_headline) > 0) & ~self._is_header
        is_excluded = self._is("footer", "menu", "aside") | self._is_named(
            *_NON_CONTENT_HINTS
        )
        chars = self.below(self._chars)
        fills_page = chars > 0.8 * chars[self._roots][self.pages]
        penalties = self.above(self._is_furniture & ~is_wrapper & ~fills_page).clip(
            max=3
        )
        # Use the last candidate: if there are two, the site name precedes the article headline.
        is_title = self._nodes == self._best_of_page(
            self._nodes + 1, self._may_be_headline
        )
        has_title = np.bincount(containers[is_title], minlength=len(containers)) > 0
        boosts = np.sign(self.above(self._is_landmark)) + 1.5 * self.above(has_title)
        boosts[self.above(is_title) > 0] = 0
        weights = (self._chars - 0.9 * self._link_chars) * 1e-6**penalties * 50**boosts
        weights[self.above(is_excluded & ~is_wrapper) > 0] = 0
        totals = np.bincount(containers, weights, len(containers))
        # Add part of each child's score, since every paragraph may have its own container.
        is_child = self.parents >= 0
        scores = totals + 0.7 * np.bincount(
            self.parents[is_child], totals[is_child], len(totals)
        )
        return self._best_of_page(scores, ~is_body_text)

    @cached_property
    def _headline(self) -> np.ndarray:
        """The ``<h1>`` nearest to the start of the main content container, inside or before it."""
        core = self._core
        proximity = (self._nodes >= core) + 1 / (1 + np.abs(self._nodes - core))
        before_core_end = self._nodes < self._ends[core]
        return self._best_of_page(proximity, self._may_be_headline & before_core_end)

    def _best_of_page(self, scores: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return, per node, its page's first argmax in ``mask``, or -1 if no score is positive."""
        scores = np.where(mask, scores, 0)
        page_max = np.maximum.reduceat(scores, self._roots)
        best_nodes = np.where(scores == page_max[self.pages], self._nodes, len(scores))
        return np.where(page_max > 0, np.minimum.reduceat(best_nodes, self._roots), -1)[
            self.pages
        ]

    def _innermost(self, mask: np.ndarray) -> np.ndarray:
        return self._best_of_page(self._nodes + 1, mask)

    def _place(self, anchor: np.ndarray) -> np.ndarray:
        nodes = self._nodes
        conditions = [
            anchor < 0,
            self._ends <= anchor,
            nodes <= anchor,
            nodes < self._ends[anchor],
        ]
        return np.select(conditions, [_NOWHERE, _BEFORE, _HOLDS, _INSIDE], _AFTER)
