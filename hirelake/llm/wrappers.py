"""Wrapper induction: infer a site's template from its pages and extract their articles.

Pages are aligned incrementally to a tree of slots using simple tree matching (Yang, 1991). A slot
whose text is the same on most pages is part of the template. The article is the innermost slot that
contains most of the varying text. Adverts and comments also vary, so elements that the markup
identifies as boilerplate (``furniture``) are excluded.

A text's document frequency is the number of distinct articles across the site that contain it
under the same label path, so duplicate articles count once. A block within an article is treated
as template only if its text occurs in most of the articles that have its parent's path.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby

import numpy as np
from xxhash import xxh3_64_intdigest

from hirelake.llm.dom import HEADING_TAGS, Block

# Consecutive prose blocks share one slot, as do _MIN_LIST_LENGTH or more siblings with one label.
_PROSE_TAGS = (HEADING_TAGS - {"h1"}) | {"", "p", "pre", "blockquote", "li", "dt", "dd"}
_MIN_LIST_LENGTH = 8
_PROSE_LABEL = ("", "")
_ARTICLE_CONTENT_TAGS = _PROSE_TAGS | {"h1", "ul", "ol", "dl", "figure"}
# With at least this many child pairs, it is faster to deduplicate those that must score the same.
_MANY_PAIRS = 400

_CONSTANT_SHARE, _MIN_WITNESSES = 0.6, 3
_CONSTANT_WEIGHT, _NEARLY_ALL = 0.05, 0.9
# Minimum share of the text for a slot to be the article, without and with a headline.
_DOMINANT_SHARE, _STORY_SHARE = 0.6, 0.3


@dataclass(eq=False)
class Node:
    """Sibling blocks of a page that share one slot, with the child nodes of each block.

    ``path`` is a hash of the labels from the root down, so it is stable across a site's pages.
    """

    label: tuple[str, str]
    blocks: list[Block]
    rows: list[list["Node"]]
    path: int = 0
    slot: "Slot | None" = None


@dataclass(eq=False)
class Slot:
    """A position in the template tree, with the content of the pages aligned to it."""

    label: tuple[str, str]
    children: list["Slot"] = field(default_factory=list)
    pages: set[int] = field(default_factory=set)
    pages_with: dict[str, set[int]] = field(default_factory=dict)
    links_on: dict[int, int] = field(default_factory=dict)
    furniture: int = 0
    own_chars: tuple[int, int, int] = (0, 0, 0)

    def weigh(
        self, path: int, article_hashes: list[int], doc_freqs: Mapping[int, int]
    ) -> None:
        """Recompute character counts for this subtree, using one page per distinct article."""
        self.pages = set(
            {article_hashes[page]: page for page in sorted(self.pages)}.values()
        )
        min_pages = max(2, _CONSTANT_SHARE * len(self.pages))
        min_doc_freq = max(2, _CONSTANT_SHARE * doc_freqs.get(path, 0))
        char_counts = [0, 0]
        for text, pages in self.pages_with.items():
            n_pages = len(pages & self.pages)
            doc_freq = doc_freqs.get(_text_key(path, text), 0)
            char_counts[n_pages >= min_pages or doc_freq >= min_doc_freq] += (
                len(text) * n_pages
            )
        self.own_chars = (
            *char_counts,
            sum(self.links_on.get(page, 0) for page in self.pages),
        )
        for cached_name in ("chars", "weight"):
            vars(self).pop(cached_name, None)
        for child in self.children:
            if not child.is_furniture:
                child.weigh(_path_key(path, child.label), article_hashes, doc_freqs)

    @cached_property
    def chars(self) -> tuple[int, ...]:
        """Varying, constant and link character counts of this subtree, excluding boilerplate."""
        child_counts = (
            child.chars for child in self.children if not child.is_furniture
        )
        return tuple(map(sum, zip(self.own_chars, *child_counts, strict=True)))

    @property
    def varies(self) -> bool:
        """Whether most of the text differs from page to page."""
        return self.chars[0] > self.chars[1]

    @cached_property
    def weight(self) -> float:
        """Average text length per page, with link text and constant text down-weighted."""
        varying, constant, linked = self.chars
        non_link_ratio = max(1 - linked / max(varying + constant, 1), _CONSTANT_WEIGHT)
        return (
            (varying + _CONSTANT_WEIGHT * constant) * non_link_ratio / len(self.pages)
        )

    @cached_property
    def tags(self) -> set[str]:
        """All tags in this subtree."""
        return {self.label[0]}.union(*(child.tags for child in self.children))

    @cached_property
    def is_furniture(self) -> bool:
        """Whether the slot is boilerplate.

        A name such as "with-sidebar" is ignored on an element that wraps the main article.
        """
        wraps_article = "main" in self.tags or {"article", "h1"} <= self.tags
        return self.furniture > wraps_article


def compute_page_keys(pages: list[Block]) -> list[tuple[int, set[int]]]:
    """Return the article hash and the path and text keys for each given page of one site."""
    roots, article_hashes = _align_pages(pages)
    return [
        (article_hash, set(_keys(root)))
        for article_hash, root in zip(article_hashes, roots, strict=True)
    ]


def extract_articles(
    pages: list[Block], doc_freqs: Mapping[int, int] | None = None
) -> list[str]:
    """Extract the main text from each given page of one site.

    ``doc_freqs`` maps each key from ``compute_page_keys`` to the number of distinct articles on
    the site that contain it. Keys found in only one may be omitted. If it is not provided,
    ``pages`` is treated as the whole site.
    """
    roots, article_hashes = _align_pages(pages)
    if doc_freqs is None:
        key_article_pairs = {
            (key, article_hashes[page])
            for page, root in enumerate(roots)
            for key in _keys(root)
        }
        doc_freqs = Counter(key for key, _ in key_article_pairs)
    roots[0].slot.weigh(roots[0].path, article_hashes, doc_freqs)
    return [" ".join(_extract_article_texts(root, doc_freqs)) for root in roots]


def _align_pages(pages: list[Block]) -> tuple[list[Node], list[int]]:
    """Align pages to one template and return their root nodes and article hashes.

    Articles are hashed before any template text is removed from them.
    """
    template = Slot(_label(pages[0]))
    roots = [_build_nodes([page])[0] for page in pages]
    for page_index, root in enumerate(roots):
        _merge(template, root, page_index, {})
    template.weigh(roots[0].path, list(range(len(pages))), {})
    return roots, [
        _text_key(0, " ".join(_extract_article_texts(root, {}))) for root in roots
    ]


def _text_key(path: int, text: str) -> int:
    return xxh3_64_intdigest(text.encode(errors="surrogatepass"), path) >> 1


def _path_key(parent_path: int, label: tuple[str, str]) -> int:
    """Hash a label path. Texts never contain newlines, which keeps path and text keys distinct."""
    return _text_key(parent_path, "\n".join(label))


def _content_children(node: Node) -> list[Node]:
    return [child for row in node.rows for child in row if not child.slot.is_furniture]


def _keys(node: Node) -> Iterator[int]:
    yield node.path
    yield from (_text_key(node.path, block.text) for block in node.blocks if block.text)
    for child in _content_children(node):
        yield from _keys(child)


def _label(block: Block) -> tuple[str, str]:
    if block.tag in _PROSE_TAGS and not block.name and not block.furniture:
        return _PROSE_LABEL
    return block.tag, block.name + "!" * block.furniture


def _build_nodes(siblings: list[Block], parent_path: int = 0) -> list[Node]:
    nodes = []
    for label, group in groupby(siblings, _label):
        blocks, path = list(group), _path_key(parent_path, label)
        share_slot = label == _PROSE_LABEL or len(blocks) >= _MIN_LIST_LENGTH
        for run in [blocks] if share_slot else ([block] for block in blocks):
            nodes.append(
                Node(
                    label,
                    run,
                    [_build_nodes(block.children, path) for block in run],
                    path,
                )
            )
    return nodes


def _match_trees(
    slots: list[Slot], nodes: list[Node], cache: dict
) -> tuple[int, dict[int, int]]:
    """Run simple tree matching and return the best score and a node-to-slot index mapping.

    Matching preserves order and never truncates a row. Only one row of the dynamic programming
    table is kept, plus two backtracking bits per cell: whether an optimal matching pairs the slot
    with the node, and whether one skips the slot.
    """
    if not slots or not nodes:
        return 0, {}
    if len(slots) == len(nodes) == 1:
        similarity = _subtree_similarity(slots[0], nodes[0], cache)
        return similarity, {0: 0} if similarity else {}

    best_scores = np.zeros(len(nodes) + 1, np.int64)
    backpointers = []
    for similarities in _similarity_rows(slots[::-1], nodes, cache):
        match_scores = best_scores[1:] + similarities
        skip_scores = best_scores[:-1]
        row_scores = np.maximum.accumulate(np.maximum(match_scores, skip_scores)[::-1])[
            ::-1
        ]
        choices = (similarities > 0) & (
            row_scores == match_scores
        ), row_scores == skip_scores
        backpointers.append(
            [np.packbits(bits, bitorder="little").tobytes() for bits in choices]
        )
        best_scores[:-1] = row_scores
    matches, j = {}, 0
    for i, (match_bits, skip_bits) in enumerate(reversed(backpointers)):
        while (
            j < len(nodes) and not (match_bits[j // 8] | skip_bits[j // 8]) >> j % 8 & 1
        ):
            j += 1
        if j < len(nodes) and match_bits[j // 8] >> j % 8 & 1:
            matches[j] = i
            j += 1
    return int(best_scores[0]), matches


def _similarity_rows(
    slots: list[Slot], nodes: list[Node], cache: dict
) -> Iterator[np.ndarray]:
    """Yield each slot's similarity to every node.

    Similarity depends only on labels and shared texts, so long rows are scored once per distinct
    pair of signatures. Pairs with no text in common are scored once per pair of label structures.
    """
    if len(slots) * len(nodes) < _MANY_PAIRS:
        yield from (
            np.array([_subtree_similarity(slot, node, cache) for node in nodes])
            for slot in slots
        )
        return

    shared_texts = set(_slot_texts(slots)).intersection(_node_texts(nodes))
    signatures, signature_ids = _factorize(
        _node_signature(node, shared_texts) for node in nodes
    )
    representatives = list(
        dict(zip(signature_ids.tolist(), nodes, strict=True)).values()
    )
    structures, structure_ids = _factorize(
        _node_signature(node, set()) for node in representatives
    )
    textless_nodes = list(map(_node_from_signature, structures))
    signature_ids_by_text = defaultdict(set)
    for signature_id in range(len(signatures)):
        for text in shared_texts.intersection(
            _node_texts([representatives[signature_id]])
        ):
            signature_ids_by_text[text].add(signature_id)

    scores_by_structure, scores_by_signature = {}, {}
    for slot in slots:
        structure = _slot_signature(slot, set())
        signature = _slot_signature(slot, shared_texts)
        if structure not in scores_by_structure:
            scores_by_structure[structure] = np.array(
                [_subtree_similarity(slot, textless, {}) for textless in textless_nodes]
            )
        if signature not in scores_by_signature:
            overlap_ids = list(
                set().union(
                    *(
                        signature_ids_by_text.get(text, ())
                        for text in _slot_texts([slot])
                    )
                )
            )
            scores = [
                _subtree_similarity(slot, representatives[signature_id], {})
                for signature_id in overlap_ids
            ]
            scores_by_signature[signature] = np.array([overlap_ids, scores], np.int32)
        similarities, (overlap_ids, scores) = (
            scores_by_structure[structure][structure_ids],
            scores_by_signature[signature],
        )
        similarities[overlap_ids] = scores
        yield similarities[signature_ids]


def _factorize(signatures: Iterable[tuple]) -> tuple[list[tuple], np.ndarray]:
    """Return the distinct signatures and the index of each input among them."""
    id_by_signature = {}
    ids = np.array(
        [
            id_by_signature.setdefault(signature, len(id_by_signature))
            for signature in signatures
        ]
    )
    return list(id_by_signature), ids


def _slot_texts(slots: list[Slot]) -> Iterator[str]:
    for slot in slots:
        yield from slot.pages_with
        yield from _slot_texts(slot.children)


def _node_texts(nodes: list[Node]) -> Iterator[str]:
    for node in nodes:
        yield node.blocks[0].text
        yield from _node_texts(node.rows[0])


def _slot_signature(slot: Slot, texts: set[str]) -> tuple:
    child_signatures = tuple(_slot_signature(child, texts) for child in slot.children)
    return slot.label, frozenset(texts.intersection(slot.pages_with)), child_signatures


def _node_signature(node: Node, texts: set[str]) -> tuple:
    text = node.blocks[0].text
    child_signatures = tuple(_node_signature(child, texts) for child in node.rows[0])
    return node.label, text if text in texts else "", child_signatures


def _node_from_signature(form: tuple) -> Node:
    label, _, child_signatures = form
    return Node(
        label,
        [Block(*label, 0, "", 0, [])],
        [list(map(_node_from_signature, child_signatures))],
    )


def _subtree_similarity(slot: Slot, node: Node, cache: dict) -> int:
    """Return the size of two subtrees' best matching. Nodes with matching text count double."""
    if slot.label != node.label:
        return 0
    if (slot, node) not in cache:
        text_matches = node.blocks[0].text in slot.pages_with
        cache[slot, node] = (
            1 + text_matches + _match_trees(slot.children, node.rows[0], cache)[0]
        )
    return cache[slot, node]


def _merge(slot: Slot, node: Node, page: int, cache: dict) -> None:
    """Merge a node into its slot, adding any slots missing from the template."""
    node.slot, slot.furniture = slot, node.blocks[0].furniture
    slot.pages.add(page)
    for block, row in zip(node.blocks, node.rows, strict=True):
        if block.text:
            slot.pages_with.setdefault(block.text, set()).add(page)
            slot.links_on[page] = slot.links_on.get(page, 0) + block.link_chars
        for child_slot, child in zip(_assign_slots(slot, row, cache), row, strict=True):
            _merge(child_slot, child, page, cache)


def _assign_slots(slot: Slot, row: list[Node], cache: dict) -> list[Slot]:
    """Return the child slot for each node in a row, inserting new slots for unmatched nodes.

    Matching is skipped for a single node and a single slot with the same label.
    """
    if not row or (
        len(row) == len(slot.children) == 1 and row[0].label == slot.children[0].label
    ):
        return slot.children[: len(row)]
    _, matches = _match_trees(slot.children, row, cache)
    assigned_slots = []
    children = []
    next_slot_index = 0
    for node_index, node in enumerate(row):
        if node_index in matches:
            children += slot.children[next_slot_index : matches[node_index] + 1]
            next_slot_index = matches[node_index] + 1
        else:
            children.append(Slot(node.label))
        assigned_slots.append(children[-1])
    slot.children = children + slot.children[next_slot_index:]
    return assigned_slots


def _extract_article_texts(node: Node, doc_freqs: Mapping[int, int]) -> Iterator[str]:
    while node.label[0] != "article" and (dominant := _dominant_child(node)):
        node = dominant
    # If most of the site shares this article's body, the pages are near-duplicates and their
    # document frequencies cannot identify template text.
    body = max(
        _content_children(node), key=lambda child: child.slot.weight, default=node
    )
    if doc_freqs and (
        not node.slot.varies or _common_text_ratio(body, node.path, doc_freqs) > 0.5
    ):
        doc_freqs = {}
    return _iter_content_texts(node, doc_freqs, drop_links=node.label[0] != "article")


def _dominant_child(node: Node) -> Node | None:
    """Return the child that contains the whole article, if any.

    Return None if the article extends into a sibling headline, prose or node with the same label.
    """
    children = _content_children(node)
    semantic_children = [
        child for child in children if child.slot.tags & {"main", "article"}
    ]
    total_weight = sum(child.slot.weight for child in children)
    headline_children = [
        child
        for child in children
        if "h1" in child.slot.tags and child.slot.weight >= _STORY_SHARE * total_weight
    ]
    best = max(
        semantic_children or headline_children or children,
        key=lambda child: child.slot.weight,
        default=None,
    )
    if not best or best.label[0] in _ARTICLE_CONTENT_TAGS or len(best.blocks) > 1:
        return None
    if semantic_children and ("main" in best.slot.tags or "h1" in best.slot.tags):
        return best

    varying_siblings = [
        child.slot for child in children if child is not best and child.slot.varies
    ]
    continuation_labels = (
        {_PROSE_LABEL, best.label} - {("div", "")}
        if len(semantic_children) != 1
        else set()
    )
    has_continuation = any(
        sibling.label in continuation_labels for sibling in varying_siblings
    )
    has_sibling_headline = "h1" not in best.slot.tags and any(
        "h1" in sibling.tags for sibling in varying_siblings
    )
    is_dominant = (
        best in headline_children or best.slot.weight >= _DOMINANT_SHARE * total_weight
    )
    return (
        best if is_dominant and not (has_continuation or has_sibling_headline) else None
    )


def _iter_content_texts(
    node: Node, doc_freqs: Mapping[int, int], drop_links: bool
) -> Iterator[str]:
    for block, row in zip(node.blocks, node.rows, strict=True):
        if block.text:
            yield block.text
        for child in row:
            if child.slot.is_furniture:
                continue
            varying, constant, linked = child.slot.chars
            is_template = (
                doc_freqs
                and _common_text_ratio(child, node.path, doc_freqs) > _NEARLY_ALL
            )
            should_drop = is_template or (
                drop_links and linked > _NEARLY_ALL * (varying + constant)
            )
            if should_drop and child.label[0] != "h1":
                continue
            filter_children = child.label[0] not in {"", "h1", "table"}
            # Keep a block intact if it occurs in only a few articles and is identical in each.
            filter_template = (
                filter_children
                and doc_freqs
                and _common_text_ratio(child, child.path, doc_freqs) < 1
            )
            yield from _iter_content_texts(
                child,
                doc_freqs if filter_template else {},
                drop_links and filter_children,
            )


def _common_text_ratio(
    node: Node, reference_path: int, doc_freqs: Mapping[int, int]
) -> float:
    """Return the fraction of a node's text shared by most articles that have ``reference_path``."""
    min_doc_freq = max(
        _MIN_WITNESSES, _CONSTANT_SHARE * doc_freqs.get(reference_path, 0)
    )
    char_counts, stack = [0, 0], [node]
    while stack:
        node = stack.pop()
        stack += _content_children(node)
        for text in (block.text for block in node.blocks if block.text):
            char_counts[
                doc_freqs.get(_text_key(node.path, text), 0) >= min_doc_freq
            ] += len(text)
    return char_counts[1] / max(sum(char_counts), 1)
