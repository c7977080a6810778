"""Classify page regions as boilerplate or article content using markup and repeated structure."""

import re
from collections import defaultdict
from dataclasses import dataclass

from tillbook.llm.html_blocks import Block, Element, Page

# Tags, class/id/role keywords and headings that indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_NAME = re.compile(
    r"advert|banner|breadcrumb|comment(?!ary)|complementary|consent|contentinfo|cookie|copyright"
    r"|disqus|footer|masthead|navbar|navigation|newsletter|pagination|popup|promo|recommend|related"
    r"|sidebar|signup|sponsor|subscri|toolbar|topbar|trending|widget"
    r"|\b(?:ads?|adbox|adsbygoogle|adslot|alert|aside|byline|dialog|discussion|foot|gdpr|legal"
    r"|login|menu|modal|nav|notice|pager|rail|replies|reply|responses|search|share|side|social"
    r"|tags|teaser)\b"
)
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ |reader |user )?(?:comments?|commentaires?|comentarios?|kommentare?|replies|responses"
    r"|leave a (?:reply|comment)|related(?: articles| posts| stories)?|most (?:read|popular)"
    r"|you may also like|advertisement|sponsored)(?: \(\d+\))?:?",
    re.IGNORECASE,
)
_HEADER_NAME = re.compile(r"\b(?:head|header|hdr)\b")
_ARTICLE_NAME = re.compile(r"article|\b(?:content|entry|post|story)\b")
_STATE_NAME = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_NAME_SEPARATOR = re.compile(r"[\d_-]|(?<=[a-z])(?=[A-Z])")
# Elements treated as part of the surrounding text flow, regardless of their block count.
_FLOW_TAGS = frozenset(
    "blockquote dd dl figure li ol p pre table tbody tfoot thead tr ul".split()
)
_SIGNATURE_TAGS = frozenset("article div footer h4 h5 h6 header li p".split())

_MAX_SIGNATURE_CHARS = 60
_MAX_COMMENT_BLOCKS = 6


@dataclass(frozen=True, slots=True)
class ElementContext:
    """Context accumulated over an element and its ancestors.

    Attributes:
        furniture: The number of these elements that look like boilerplate.
        is_surely_furniture: Whether any has a boilerplate tag. Tags are a more reliable signal
            than class names or ids.
        article: The outermost article element.
        is_named_content: Whether any is marked as content by its tag or name.
        container: The nearest element that contains multiple blocks.
    """

    furniture: int
    is_surely_furniture: bool
    article: Element | None
    is_named_content: bool
    container: Element


def compute_element_contexts(
    page: Page, trust_markup: bool
) -> dict[Element, ElementContext]:
    """Return each element's context. Semantic tags and names count only with ``trust_markup``."""
    root, *elements = page.elements
    comment_elements = _find_comment_elements(page)
    contexts = {root: ElementContext(0, False, None, False, root)}
    for element in elements:
        parent_context = contexts[element.parent]
        num_blocks = element.end - element.first
        tag, name = (
            (element.tag, _get_name_words(element)) if trust_markup else ("", "")
        )
        is_article = tag == "article" or "article body" in name
        is_content = (
            is_article
            or parent_context.is_named_content
            or bool(_ARTICLE_NAME.search(name))
        )
        has_boilerplate_tag = tag in _BOILERPLATE_TAGS and not (
            tag == "header" and is_content
        )
        is_boilerplate = (
            has_boilerplate_tag
            or element in comment_elements
            or bool(
                _BOILERPLATE_NAME.search(name)
                or (_HEADER_NAME.search(name) and not is_content)
            )
            or (
                tag == "form"
                and num_blocks < max(0.8 * len(page.blocks), _MAX_COMMENT_BLOCKS)
            )
            or _starts_with_boilerplate_heading(page, element)
        )
        is_multi_block = num_blocks > 1 and element.tag not in _FLOW_TAGS
        is_container = element.block is element and (
            is_multi_block or tag in ("article", "main")
        )
        contexts[element] = ElementContext(
            parent_context.furniture + is_boilerplate,
            parent_context.is_surely_furniture or has_boilerplate_tag,
            parent_context.article or (element if is_article else None),
            is_content or "main" in (tag, *name.split()),
            element if is_container else parent_context.container,
        )
    return contexts


def get_template_key(element: Element) -> tuple:
    """Return a grouping key shared by siblings rendered from the same part of a template."""
    return element.parent, element.tag, *element.attributes.get("class", "").split()[:1]


def _get_name_words(element: Element) -> str:
    """Return the words in an element's class, id, role and itemprop attributes.

    Attributes on ``html`` and ``body`` are ignored because they describe the whole page.
    """
    if not element.attributes or element.tag in ("html", "body"):
        return ""
    name = " ".join(
        element.attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
    )
    return _NAME_SEPARATOR.sub(" ", _STATE_NAME.sub("", name)).lower()


def _starts_with_boilerplate_heading(page: Page, element: Element) -> bool:
    if element.end - element.first < 2 or element.tag in (
        "html",
        "body",
        "main",
        "article",
    ):
        return False
    first_block = page.blocks[element.first]
    is_child_heading = (
        first_block.is_heading and first_block.element.block.parent is element
    )
    return is_child_heading and bool(_BOILERPLATE_HEADING.fullmatch(first_block.text))


def _find_comment_elements(page: Page) -> set[Element]:
    """Find likely reader comments: small, similar siblings that each have a short signature."""

    def looks_like_comment(element: Element) -> bool:
        boundary_blocks = page.blocks[element.first], page.blocks[element.end - 1]
        is_list = all(block.tag == "li" for block in boundary_blocks)
        is_small = element.end - element.first <= _MAX_COMMENT_BLOCKS
        return is_small and not is_list and any(map(_is_signature, boundary_blocks))

    sibling_groups = defaultdict(set)
    for element in page.elements:
        if element.end - element.first > 1 and element.tag in ("article", "div", "li"):
            sibling_groups[get_template_key(element)].add(element)
            sibling_groups[element.tag, element.parent].add(element)
    comment_groups = (
        group
        for group in sibling_groups.values()
        if len(group) > 1 and all(map(looks_like_comment, group))
    )
    return set().union(*comment_groups)


def _is_signature(block: Block) -> bool:
    is_short = len(block.text) < _MAX_SIGNATURE_CHARS and not block.ends_sentence
    return is_short and block.tag in _SIGNATURE_TAGS
