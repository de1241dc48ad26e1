"""Extract a page's article text using the slot statistics from its host's wrapper."""

from collections.abc import Iterator

from tallyhouse.llm.html_tokens import BOILERPLATE, PROSE_TAGS, TEXT, tag_of
from tallyhouse.llm.wrappers import GROUP, MIXTURE, Node

# Score multipliers for text inside <article> or <main>, and for an element containing the title.
_DECLARED_WEIGHT = 4
_TITLE_WEIGHT = 3
# Down-weight headings so that a heading alone cannot outscore a short body text.
_HEADING_WEIGHT = 0.1
_BYLINE_CHARS = 40
_HEADINGS = ("h1", "h2", "h3")


def extract_article_text(page: Node) -> str:
    """Return the article's text blocks in document order, joined by newlines."""
    blocks = dict(
        _iter_text_blocks(
            _expand_to_article(
                max(_iter_candidate_paths([page]), key=_score_candidate)
            ),
            in_prose=False,
        )
    )
    return "\n".join(blocks[position] for position in sorted(blocks))


def _contains_tag(node: Node, *tags: str) -> bool:
    return any(tag_of(descendant.label) in tags for descendant in node.walk())


def _flatten_children(node: Node) -> list[Node]:
    """Return the node's children, replacing each mixture node with its own children."""
    groups = (
        child.children if child.label == MIXTURE else [child] for child in node.children
    )
    return [child for group in groups for child in group]


def _content_children(node: Node) -> list[Node]:
    """Return the node's children, excluding boilerplate unless it wraps the article."""
    return [
        child
        for child in _flatten_children(node)
        if child.label[0] != BOILERPLATE or _wraps_article(child)
    ]


def _wraps_article(node: Node) -> bool:
    """Check whether a node marked as boilerplate actually contains the article.

    Some sites wrap the whole page in a form, or in an element named after its sidebar.
    """
    if tag_of(node.label) not in ("article", "div", "form", "main", "section"):
        return False
    has_paragraphs = any(
        descendant.repeated and descendant.label == "p" for descendant in node.walk()
    )
    return _contains_tag(node, "main") or (
        _contains_tag(node, "h1") and (has_paragraphs or _contains_tag(node, "article"))
    )


def _is_running_text(node: Node) -> bool:
    """Check whether a node is part of its parent's running text rather than a separate container.

    Besides prose elements, this includes text-only divs that repeat like paragraphs.
    """
    if node.evidence or node.label == GROUP or tag_of(node.label) in PROSE_TAGS:
        return True
    return node.repeated and all(child.evidence for child in node.children)


def _iter_candidate_paths(path: list[Node]) -> Iterator[list[Node]]:
    """Yield the path from the page root to each candidate article container."""
    if not _is_running_text(path[-1]):
        yield path
    for child in _content_children(path[-1]):
        yield from _iter_candidate_paths([*path, child])


def _count_variable_chars(node: Node, nested: bool = False) -> int:
    """Count non-template characters in a node's running text, plus its containers if `nested`."""
    if node.label == TEXT:
        is_variable = not all(
            node.evidence.is_template(text, False) for text in node.texts.values()
        )
        return node.evidence.chars * is_variable
    return sum(
        _count_variable_chars(child, nested)
        for child in _content_children(node)
        if nested or _is_running_text(child)
    )


def _find_titles(node: Node) -> list[Node]:
    """Find h1 headings that vary across pages, skipping template text such as the site name."""
    if tag_of(node.label) == "h1":
        slots = [slot for slot in node.walk() if slot.texts]
        template_flags = (
            slot.evidence.is_template(t, False)
            for slot in slots
            for t in slot.texts.values()
        )
        return [] if all(template_flags) else [node]
    return [title for child in _content_children(node) for title in _find_titles(child)]


def _score_candidate(path: list[Node]) -> float:
    """Score by weighted text length per occurrence, so many short comments can't outscore the article."""
    container = path[-1]
    has_semantic_tag = any(
        tag_of(node.label) in ("article", "main") and not node.repeated for node in path
    )
    has_title = any(
        _find_titles(child)
        for child in _content_children(container)
        if _is_running_text(child)
    )
    weight = (_DECLARED_WEIGHT if has_semantic_tag else 1) * (
        _TITLE_WEIGHT if has_title else 1
    )
    heading_chars = sum(
        _count_variable_chars(child)
        for child in _content_children(container)
        if tag_of(child.label) in _HEADINGS
    )
    return (
        weight
        * (_count_variable_chars(container) - (1 - _HEADING_WEIGHT) * heading_chars)
        / container.occurrences
    )


def _expand_to_article(path: list[Node]) -> Node:
    """Expand the top-scoring container to the full article, including its sections and title."""
    if article_nodes := [node for node in path if tag_of(node.label) == "article"]:
        return article_nodes[-1]
    *ancestors, article = path
    while (
        ancestors
        and not _find_titles(article)
        and (article.repeated or _is_running_text(ancestors[-1]))
    ):
        article = ancestors.pop()
    if _find_titles(article):
        return article
    for parent, path_child in zip(ancestors[::-1], [article, *ancestors[:0:-1]]):
        siblings = _content_children(parent)
        preceding = siblings[
            : [sibling is path_child for sibling in siblings].index(True)
        ]
        if title_indices := [
            index for index, sibling in enumerate(preceding) if _find_titles(sibling)
        ]:
            if (
                len(ancestors) > 1
                and parent is ancestors[-1]
                and tag_of(parent.label) != "tr"
            ):
                return Node(
                    parent.label,
                    [
                        *preceding[title_indices[-1] :],
                        *_collect_continuations(article, siblings),
                    ],
                )
            return Node(GROUP, [*_find_titles(preceding[title_indices[-1]]), article])
        if (
            parent is ancestors[-1]
            and preceding
            and tag_of(preceding[-1].label) in _HEADINGS
        ):
            return Node(GROUP, [preceding[-1], article])
    return article


def _collect_continuations(article: Node, siblings: list[Node]) -> list[Node]:
    """Return `article` plus later siblings that continue it: running text or matching containers."""
    following = siblings[[sibling is article for sibling in siblings].index(True) + 1 :]
    has_specific_label = article.label != "div"
    return [
        article,
        *(
            node
            for node in following
            if _is_running_text(node)
            or (has_specific_label and node.label == article.label)
        ),
    ]


def _is_comment_section(node: Node) -> bool:
    """Check whether a node is, or mostly contains, repeated records with a byline and a body."""

    def is_comment(candidate: Node) -> bool:
        if not candidate.repeated or tag_of(candidate.label) not in ("div", "article"):
            return False
        slot_stats = (slot.evidence for slot in candidate.walk() if slot.evidence)
        avg_lengths = sorted(stats.chars / stats.blocks for stats in slot_stats)
        return avg_lengths[0] < min(
            _BYLINE_CHARS, avg_lengths[-1] / 2
        ) and not _contains_tag(candidate, *_HEADINGS)

    comment_chars = sum(
        _count_variable_chars(child, nested=True)
        for child in filter(is_comment, _flatten_children(node))
    )
    return is_comment(node) or 2 * comment_chars > _count_variable_chars(
        node, nested=True
    )


def _iter_text_blocks(node: Node, in_prose: bool) -> Iterator[tuple[int, str]]:
    """Yield (position, text) for each article text block under `node`."""
    for child in _content_children(node):
        if stats := child.evidence:
            in_running_text = in_prose or stats.blocks > stats.pages
            for position, text in child.texts.items():
                if not stats.is_template(text, in_running_text):
                    yield position, text
        elif tag_of(child.label) in PROSE_TAGS - {"ul", "ol"} or tag_of(
            child.label
        ) in ("td", "th"):
            yield from _iter_text_blocks(child, in_prose or child.label in PROSE_TAGS)
        elif _contains_tag(child, TEXT, "h1") and not (
            _is_comment_section(child) and _count_variable_chars(node)
        ):
            yield from _iter_text_blocks(child, in_prose)
