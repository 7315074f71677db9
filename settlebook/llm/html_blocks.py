"""Shallow text features for each block of a page: its own, its neighbours', and its position.

Position is relative to the article body, the container with the most prose under the most likely
headline. Class names are only a weighting signal, since many sites have no meaningful ones and
others name the wrapper of the whole page ``sidebar-right``. Runtime is linear in the page length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from settlebook.llm.html_reader import Block, Element, Page, parse_page

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_subheading",
    "is_code_or_cell",
    "is_headline",
    "in_furniture",
    "in_body_text",
    "box_depth",
    "is_signed",
)

# Word count at which a block scores as a full paragraph. Shorter blocks are discounted.
_PARAGRAPH_WORDS = 20
# Fraction of a container's prose score that propagates to its parent.
_PARENT_SCORE_DECAY = 0.5
# Score multipliers for the prose under a heading: by heading level, for matching the page title,
# and for being longer than a label such as "Comments".
_HEADING_BONUS = {"h1": 8, "h2": 3, "h3": 1, "h4": 1, "h5": 1, "h6": 1}
_TITLE_BONUS = 4
_PHRASE_BONUS = 3
_LABEL_WORDS = 2
# Score multipliers for a container whose tag or class name marks it as an article or boilerplate.
_ARTICLE_TAG_BONUS = 24
_ARTICLE_NAME_BONUS = 4
_FURNITURE_PENALTY = 1 / 8
# Maximum number of elements that may wrap a headline without containing the article text.
_HEADLINE_WRAPPERS = 3
# Maximum word count of a byline (author name and date).
_BYLINE_MAX_WORDS = 8
_BYLINE_CONTAINER_TAGS = ("article", "dd", "div", "li", "section")
# The article text never continues past the end of these elements.
_SELF_CONTAINED_TAGS = ("article", "main")


def extract_block_features(html: str) -> list[tuple]:
    """Return one tuple per block, in page order: its text followed by its ``FEATURES`` as floats.

    ``in_body_text`` covers the blocks from the headline to the end of its container, plus any
    continuation containers. ``box_depth`` is the block's ``div`` nesting depth beyond that of most
    body paragraphs. ``is_signed`` flags a container that starts with a byline, such as a user comment.
    """
    page = parse_page(html)
    body, headline = _find_article_body(page)
    start = headline.number if headline else body.first
    byline_containers = _find_byline_containers(page, start)
    div_depth, uses_bare_divs = _detect_paragraph_style(
        page.blocks[start : body.end], body, byline_containers
    )
    continuations = _find_continuations(
        page, body, byline_containers, (div_depth, uses_bare_divs)
    )
    continuation_indices = {
        index
        for element in continuations
        for index in range(element.first, element.end)
    }
    padded_stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in page.blocks),
        (0, 0.0),
    ]

    def compute_features(block: Block) -> tuple:
        index = block.number
        has_extra_div = (
            block.element.tag == "div"
            and block.element is not body
            and not uses_bare_divs
        )
        return (
            *padded_stats[index + 1],
            *padded_stats[index],
            *padded_stats[index + 2],
            _is_heading(block) and block is not headline,
            block.element.tag in ("pre", "td", "th"),
            block is headline,
            block.is_fenced_off(body),
            start <= index < body.end or index in continuation_indices,
            max(block.parent.boxes - div_depth, 0) + has_extra_div,
            block.element in byline_containers,
        )

    return [(block.text, *map(float, compute_features(block))) for block in page.blocks]


def _is_heading(block: Block) -> bool:
    return block.element.tag in _HEADING_BONUS


def _prose_score(block: Block) -> float:
    """Return the word count, discounted for short blocks. Headings and link-heavy blocks score zero."""
    if _is_heading(block) or block.link_density >= 0.5:
        return 0.0
    return block.words * min(block.words / _PARAGRAPH_WORDS, 1) ** 2


def _find_article_body(page: Page) -> tuple[Element, Block | None]:
    """Return the article container (an empty element if none is found) and its headline, if any."""
    score, body, headline = max(
        _score_candidates(page),
        key=lambda candidate: candidate[0],
        default=(0, None, None),
    )
    if not score:
        return Element(""), None
    article = body.article
    if article and article.tag == "article" and article.fence is body.fence:
        headings = (
            block
            for block in page.blocks[article.first : article.end]
            if block.element.tag == "h1"
        )
        starts_article = headline and not any(
            map(_prose_score, page.blocks[article.first : body.first])
        )
        return article, next(headings, headline if starts_article else None)
    return _find_preceding_section(page, body) or (body, headline)


def _find_preceding_section(page: Page, body: Element) -> tuple[Element, Block] | None:
    """Return the earlier container and headline that ``body`` is a continuation of, if any."""
    headline = next(
        (
            block
            for block in reversed(page.blocks[: body.first])
            if block.element.tag == "h1"
        ),
        None,
    )
    if not headline or headline.parent.is_suspect:
        return None
    section = headline.parent
    byline_containers = _find_byline_containers(page, headline.number)
    blocks = page.blocks[headline.number : section.end]
    if sum(map(_prose_score, blocks)) <= _PARAGRAPH_WORDS:
        return None
    continuations = _find_continuations(
        page,
        section,
        byline_containers,
        _detect_paragraph_style(blocks, section, byline_containers),
    )
    return (
        (section, headline)
        if any(element.holds(body.first) for element in continuations)
        else None
    )


def _find_continuations(
    page: Page, body: Element, byline_containers: set[Element], style: tuple[int, bool]
) -> Iterator[Element]:
    """Yield the later siblings that continue the body: same tag, and mostly prose in the same style.

    Boilerplate, links and short lines in between are skipped. The search stops at another headline,
    at prose in a different style, or at the end of an ``article`` or ``main`` element.
    """
    while body.parent and (body.parent.first, body.parent.end) == (
        body.first,
        body.end,
    ):
        if body.tag in _SELF_CONTAINED_TAGS:
            return
        body = body.parent
    if body.tag not in ("div", "section"):
        return
    end = body.end
    for element in page.elements:
        if (
            element.parent is not body.parent
            or element.first < body.end
            or element.fence is element
        ):
            continue
        blocks = [
            block
            for block in page.blocks[element.first : element.end]
            if not block.is_fenced_off(body)
        ]
        if any(block.element.tag == "h1" for block in blocks):
            return
        content = [
            block
            for block in blocks
            if block.element not in byline_containers and block.parent.boxes <= style[0]
        ]
        paragraphs = [
            block
            for block in content
            if (block.parent.boxes, block.element.tag == "div") == style
        ]
        score = sum(map(_prose_score, paragraphs))
        total_score = sum(map(_prose_score, blocks))
        has_few_links = 3 * sum(
            block.words * block.link_density for block in content
        ) < sum(block.words for block in content)
        has_teasers = any(
            _is_heading(block) and block.link_density >= 0.5 for block in blocks
        )
        is_titled = bool(content) and _is_heading(content[0]) and not has_teasers
        # Treat a single paragraph in a top-level div as a closing notice, unless the text was interrupted.
        is_notice = (
            element.tag == "div"
            and len(content) == 1
            and element.parent.tag in ("body", "")
            and element.first == end
        )
        has_enough_prose = (
            score > 0
            if is_titled or element.tag == "section"
            else score > _PARAGRAPH_WORDS and not is_notice
        )
        if (
            element.tag == body.tag
            and has_enough_prose
            and has_few_links
            and 2 * score > total_score
        ):
            end = element.end
            yield element
        elif total_score > _PARAGRAPH_WORDS or any(
            block.element in byline_containers for block in blocks
        ):
            return


def _score_candidates(page: Page) -> Iterator[tuple[float, Element, Block | None]]:
    """Yield ``(score, container, heading)`` for each container, alone and with each opening heading."""
    prose_scores = _propagate_prose_scores(page)

    def score_container(container: Element) -> float:
        if not container.article:
            return prose_scores[container]
        bonus = (
            _ARTICLE_TAG_BONUS
            if container.article.tag == "article"
            else _ARTICLE_NAME_BONUS
        )
        return (prose_scores[container] + 1) * bonus

    for container in prose_scores:
        if prose_scores[container] and not container.is_suspect:
            yield score_container(container), container, None
    for heading in _find_opening_headings(page):
        scope = _find_heading_container(page, heading, prose_scores)
        penalty = _FURNITURE_PENALTY if scope.is_suspect else 1
        yield score_container(scope) * _headline_bonus(
            heading, page.title
        ) * penalty, scope, heading


def _propagate_prose_scores(page: Page) -> Counter[Element]:
    """Score each container by its own prose plus a fraction of its children's scores.

    Children that are boilerplate or start with a byline do not contribute.
    """
    scores: Counter[Element] = Counter()
    for block in page.blocks:
        has_multiple_blocks = block.element.end - block.element.first > 1
        is_container = has_multiple_blocks or block.element in (
            block.element.article,
            block.element.fence,
        )
        scores[block.element if is_container else block.parent] += _prose_score(block)
    for element in reversed(page.elements):
        if (
            element.parent
            and element in scores
            and element.fence is not element
            and not _has_byline(page, element)
        ):
            scores[element.parent] += _PARENT_SCORE_DECAY * scores[element]
    return scores


def _find_opening_headings(page: Page) -> Iterator[Block]:
    """Yield the page's headings, skipping those that only subdivide a container's text."""
    parents_with_prose: set[Element] = set()
    parents_with_h1: set[Element] = set()
    for block in page.blocks:
        tag = block.element.tag
        if _is_heading(block) and block.parent not in (
            parents_with_h1 if tag == "h1" else parents_with_prose
        ):
            yield block
        if tag == "h1":
            parents_with_h1.add(block.parent)
        elif tag == "p" and block.words >= _BYLINE_MAX_WORDS:
            parents_with_prose.add(block.parent)


def _headline_bonus(heading: Block, title: str) -> float:
    """Return a score multiplier for how likely the heading is to be the headline.

    The page title is matched by prefix or suffix, as it may truncate the headline or add the site name.
    """
    shorter, longer = sorted((heading.text, title), key=len)
    matches_title = 3 * len(shorter) >= len(longer) and (
        longer.startswith(shorter) or longer.endswith(shorter)
    )
    is_phrase = heading.words > _LABEL_WORDS
    return (
        _HEADING_BONUS[heading.element.tag]
        * _TITLE_BONUS**matches_title
        * _PHRASE_BONUS**is_phrase
    )


def _find_heading_container(
    page: Page, heading: Block, prose_scores: Counter[Element]
) -> Element:
    """Return the container a heading applies to: its parent, or an ancestor if far more prose follows."""
    scope = heading.parent
    for _ in range(_HEADLINE_WRAPPERS):
        parent = scope.parent
        if (
            not parent
            or scope.tag in ("article", "main")
            or scope.end == len(page.blocks)
        ):
            break
        next_block = page.blocks[scope.end]
        scope_score = prose_scores[scope] * (scope.fence is not scope)
        is_wrapper = not prose_scores[scope] and not parent.holds(next_block.number)
        text_continues = (
            parent.holds(next_block.number)
            and next_block.link_density < 0.5
            and not next_block.is_fenced_off(parent)
        )
        is_whole_page = parent.tag in ("body", "") and next_block.parent is not parent
        if is_whole_page or not (
            is_wrapper
            or text_continues
            and prose_scores[parent] > 2 * scope_score
            and _is_lead_in(page, scope, next_block)
        ):
            break
        scope = parent
    return scope


def _is_lead_in(page: Page, container: Element, next_block: Block) -> bool:
    """Check whether a heading's container has only a byline, or at most a summary followed by paragraphs."""
    if container.end - container.first > 1 + _HEADLINE_WRAPPERS:
        return False
    num_paragraphs = sum(
        _prose_score(block) >= _PARAGRAPH_WORDS / 2
        for block in page.blocks[container.first : container.end]
    )
    return num_paragraphs <= (next_block.element.tag == "p")


def _has_byline(page: Page, container: Element) -> bool:
    """Check whether a container starts with a short line (not a heading or paragraph) followed by text."""
    if (
        container.tag not in _BYLINE_CONTAINER_TAGS
        or container.end - container.first < 2
    ):
        return False
    first_block, next_block = page.blocks[container.first : container.first + 2]
    has_byline_tags = (
        first_block.element.tag != "p"
        and not _is_heading(first_block)
        and next_block.element.tag in ("p", "div")
    )
    return (
        has_byline_tags
        and first_block.words <= _BYLINE_MAX_WORDS
        and container in (first_block.element, first_block.parent)
    )


def _find_byline_containers(page: Page, start: int) -> set[Element]:
    """Return the containers after ``start`` that begin with a byline, and their descendants.

    A container directly after ``start`` is excluded, since its byline is the article author's.
    """
    containers: set[Element] = set()
    for element in page.elements:
        if (
            element.parent in containers
            or element.first > start + 1
            and _has_byline(page, element)
        ):
            containers.add(element)
    return containers


def _detect_paragraph_style(
    blocks: list[Block], body: Element, byline_containers: set[Element]
) -> tuple[int, bool]:
    """Return the dominant ``div`` depth of the prose, and whether it uses bare ``div`` instead of ``p``."""
    styles: Counter[tuple[int, bool]] = Counter()
    for block in blocks:
        if block.element not in byline_containers and not block.is_fenced_off(body):
            nesting = max(block.parent.boxes - body.boxes, 0)
            styles[block.parent.boxes, block.element.tag == "div"] += (
                _prose_score(block) * _PARENT_SCORE_DECAY**nesting
            )
    return max(styles, key=styles.get, default=(body.boxes, False))
