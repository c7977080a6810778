"""Extract features for each block of a page from its text and position relative to the main content."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

from tillbook.llm.html_blocks import Block, Element, Page
from tillbook.llm.page_regions import compute_element_contexts, get_template_key

# Prior weight of each feature: its contribution to the log-odds that a block is content.
# In the feature names, "furniture" means boilerplate and "core" means the main content.
PRIOR_WEIGHTS = {
    "constant": -4.0,
    "log_length": 0.6,
    "squared_link_share": -9.0,
    "ends_sentence": 0.7,
    "stock_phrase": -4.5,
    "in_furniture": -13.0,
    "is_headline": 9.0,
    "before_headline": -4.0,
    "in_core": 8.0,
    "nested_in_core": 6.0,
    "near_core": 5.5,
    "unlike_core": -3.0,
    "core_is_page": -3.0,
    "core_is_slight": -5.0,
}

_BOILERPLATE_PHRASE = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|terms of (?:use|service)|our newsletter"
    r"|^(?:advertisement|sponsored|share this|read more|read also|related|subscribe|sign up|log in"
    r"|follow us|leave a (?:reply|comment)|(?:\d+ )?comments)\b"
)
_MIN_PARAGRAPH_CHARS = 80
_MAX_NOTICE_CHARS = 300
_MAX_LEAD_BLOCKS = 6


def extract_block_features(page: Page, *, trust_markup: bool = True) -> np.ndarray:
    """Return a feature matrix with one row per block and columns in ``PRIOR_WEIGHTS`` order.

    If ``trust_markup`` is false, semantic tags and element names are ignored.
    """
    if not page.blocks:
        return np.zeros((0, len(PRIOR_WEIGHTS)))
    layout = _PageLayout(page, trust_markup)
    blocks = page.blocks
    block_indices = np.arange(len(page.blocks))
    is_headline = block_indices == layout.headline
    in_core = np.array([context.container in layout.core for context in layout.places])
    in_core_subtree = np.zeros(len(blocks), bool)
    for container in layout.core:
        in_core_subtree[container.first : container.end] = True
    in_boilerplate = layout.in_furniture()
    has_boilerplate = (in_boilerplate | (layout.link_shares > 0.5)).any()

    features = {
        "constant": np.ones(len(blocks)),
        "log_length": np.log(layout.lengths / _MIN_PARAGRAPH_CHARS).clip(-2, 2),
        "squared_link_share": layout.link_shares**2 * ~is_headline,
        "ends_sentence": [block.ends_sentence for block in blocks],
        "stock_phrase": list(map(_has_boilerplate_phrase, blocks)),
        "in_furniture": in_boilerplate,
        "is_headline": is_headline & layout.has_lead,
        "before_headline": block_indices < layout.start,
        "in_core": in_core,
        "nested_in_core": in_core_subtree & ~in_core,
        "near_core": layout.near_core() & ~in_core_subtree,
        "unlike_core": in_core_subtree & layout.unlike_core(),
        "core_is_page": in_core_subtree
        & (has_boilerplate and layout.first.tag in ("", "html", "body")),
        "core_is_slight": in_core_subtree & (has_boilerplate and layout.is_slight),
    }
    return np.array([features[name] for name in PRIOR_WEIGHTS], float).T


def labels_from_markup(page: Page) -> np.ndarray:
    """Derive weak labels from markup: 1 for article blocks, 0 for boilerplate and NaN if unknown.

    All labels are NaN unless exactly one article element contains non-boilerplate blocks.
    """
    element_contexts = compute_element_contexts(page, trust_markup=True)
    contexts = [element_contexts[block.element] for block in page.blocks]
    if (
        len(
            {
                context.article
                for context in contexts
                if context.article and not context.furniture
            }
        )
        != 1
    ):
        return np.full(len(contexts), np.nan)
    return np.array(
        [
            0 if context.furniture else 1 if context.article else np.nan
            for context in contexts
        ]
    )


class _PageLayout:
    """Locate a page's ``headline`` block and its main content.

    The main content, ``core``, is the group of same-template containers with the most prose.
    """

    def __init__(self, page: Page, trust_markup: bool) -> None:
        element_contexts = compute_element_contexts(page, trust_markup)
        self.blocks = page.blocks
        self.places = [element_contexts[block.element] for block in page.blocks]
        self.lengths = np.array([len(block.text) for block in page.blocks])
        self.link_shares = np.array([block.link_share for block in page.blocks])
        self._prose = (self.lengths * (1 - 2 * self.link_shares)).tolist()
        self._members = defaultdict(list)
        for i, context in enumerate(self.places):
            self._members[context.container].append(i)

        self.headline = self._find_headline(page.title)
        self.core = self._find_core()
        self.first = min(self.core, key=lambda container: container.first)
        self._own = element_contexts[self.first]
        self._shapes = self._prose_by_shape(self.core)
        self._amount = self._shapes.total()
        if (
            self.headline is not None
            and self.places[self.headline].furniture > self._own.furniture
        ):
            self.headline = None

        core_end = max(container.end for container in self.core)
        self.has_lead = self.headline in range(
            self.first.first - _MAX_LEAD_BLOCKS, core_end
        )
        self.start = self.headline if self.has_lead and not self._own.article else 0
        has_content_hint = self.has_lead or self._own.is_named_content
        self.is_slight = (
            self._amount < 2 * _MIN_PARAGRAPH_CHARS and not has_content_hint
        )

    def in_furniture(self) -> np.ndarray:
        """Return a mask of the blocks in boilerplate regions.

        A boilerplate name is ignored on an element that contains a headline and a substantial article.
        """
        is_full_article = self.has_lead and self._amount >= _MAX_NOTICE_CHARS
        ignored_level = is_full_article and min(
            self._own.furniture, self.places[self.headline].furniture
        )
        return np.array(
            [
                ctx.is_surely_furniture or ctx.furniture > ignored_level
                for ctx in self.places
            ]
        )

    def near_core(self) -> np.ndarray:
        """Return a mask of the headline and lead, the enclosing article and continuation containers."""
        article = self._own.article
        is_near = np.array(
            [bool(article) and context.article is article for context in self.places]
        )
        if self.has_lead:
            is_near[self.headline : self.first.first] = True
        for container, block_indices in self._members.items():
            if get_template_key(container)[:2] == get_template_key(self.first)[
                :2
            ] and self._continues(container):
                is_near[block_indices] = True
        return is_near

    def unlike_core(self) -> np.ndarray:
        """Return a mask of bare ``div`` blocks if the main content mostly uses ``p`` tags."""
        [((dominant_tag, _), _)] = self._shapes.most_common(1)
        return np.array(
            [dominant_tag == "p" and block.tag == "div" for block in self.blocks]
        )

    def _continues(self, sibling: Element) -> bool:
        """Return whether a sibling of the main content has enough prose with the same structure."""
        block_indices = self._members[sibling]
        prose_by_shape = self._prose_by_shape([sibling])
        first_block = self.blocks[block_indices[0]]
        return (
            prose_by_shape.total() >= max(self._amount / 5, 2 * _MIN_PARAGRAPH_CHARS)
            and prose_by_shape.most_common(1)[0][0] == self._shapes.most_common(1)[0][0]
            and (
                first_block.tag in ("h1", "h2")
                or (first_block.ends_sentence and not first_block.is_heading)
            )
            and self.link_shares[block_indices].max() <= 0.5
            and not any(_has_boilerplate_phrase(self.blocks[i]) for i in block_indices)
        )

    def _prose_by_shape(
        self, containers: Iterable[Element]
    ) -> Counter[tuple[str, int]]:
        """Sum the containers' prose scores, grouped by block tag and depth within the container."""
        totals: Counter[tuple[str, int]] = Counter()
        for container in sorted(containers, key=lambda container: container.first):
            for i in self._members[container]:
                block = self.blocks[i]
                totals[block.tag, block.element.depth - container.depth] += max(
                    self._prose[i], 0
                )
        return totals

    def _find_headline(self, title: str) -> int | None:
        def rank_candidate(i: int) -> tuple:
            text = self.blocks[i].text
            context = self.places[i]
            context_rank = (
                not context.is_surely_furniture,
                bool(context.article),
                -context.furniture,
            )
            return context_rank, len(text) * (text in title), -i

        candidates = [
            i
            for i, block in enumerate(self.blocks)
            if block.tag == "h1" or (block.is_heading and title.startswith(block.text))
        ]
        return max(candidates, key=rank_candidate, default=None)

    def _find_core(self) -> set[Element]:
        """Return the group of containers with the highest weighted prose score.

        Prose is down-weighted in boilerplate, and up-weighted in an article or after the headline.
        """

        def get_group_key(container: Element) -> tuple:
            is_repeatable = (
                container.tag == "section" or "class" in container.attributes
            )
            return get_template_key(container) if is_repeatable else (container,)

        group_scores: Counter[tuple] = Counter()
        lead_container = None
        for i, (prose_score, context) in enumerate(zip(self._prose, self.places)):
            weight = (
                1 + context.is_named_content + 4 * bool(context.article)
            ) * 0.02**context.furniture
            is_counted = prose_score > 0 and not context.is_surely_furniture
            group_scores[get_group_key(context.container)] += (
                prose_score * weight * is_counted
            )
            if self.headline is not None and i > self.headline and not lead_container:
                is_eligible = context.furniture <= self.places[self.headline].furniture
                lead_container = (
                    is_eligible
                    and prose_score >= _MIN_PARAGRAPH_CHARS
                    and context.container
                )
        if lead_container:
            group_scores[get_group_key(lead_container)] *= 8
        [(best_key, _)] = group_scores.most_common(1)
        return {
            container
            for container in self._members
            if get_group_key(container) == best_key
        }


def _has_boilerplate_phrase(block: Block) -> bool:
    return len(block.text) < _MAX_NOTICE_CHARS and bool(
        _BOILERPLATE_PHRASE.search(block.text.lower())
    )
