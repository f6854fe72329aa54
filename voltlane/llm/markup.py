"""Web pages as text blocks within containers, tolerant of missing and misplaced tags."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

#: One piece of markup: comment, tag with quoted attributes, tag with a broken quote, or declaration.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>""", re.S)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")

#: Elements whose content is not text of the page.
HIDDEN = frozenset("head iframe noscript object script style svg template textarea title".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
BLOCK = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    tfoot thead tr ul""".split())
#: An element of the first kind ends an open one of the others, up to the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = frozenset("article aside body div dl footer form header html main nav ol section table ul".split())
#: Elements and roles that by their meaning are not part of an article.
ASIDE_TAGS = frozenset("aside button dialog footer menu nav select".split())
ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
#: Names for what readers or the law add to a page. It can be longer than the article.
ADDED_WORDS = frozenset("comment comments consent cookie cookies disqus replies".split())
#: Names for other things beside an article, and words that can go with a name without changing what it says.
ASIDE_WORDS = ADDED_WORDS | frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs footer login
    masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted promotion related search
    share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
NEUTRAL_WORDS = frozenset("area articles bar box button buttons container form icons links list main posts section site stories wrap wrapper".split())
#: Of these, the ones that also decide in compounds, where the last word says what a thing is: a ``google-ad`` is an ad.
PLAIN_WORDS = ADDED_WORDS | frozenset("ad ads advert advertisement adverts banner footer newsletter notice notices popup promo sidebar".split())
#: Words for a place, shape or piece, passed over when the last word of a compound is looked for.
PLACE_WORDS = NEUTRAL_WORDS | frozenset("block body bottom inner item left outer policy right slot thread top unit".split())
#: Words that make a compound say what its element has or lacks, not what it is.
HAVING_WORDS = frozenset("has hide no show with without".split())
#: Why something is set aside: a name or form, which may be wrong, the name of something added, or its meaning.
NAMED, ADDED, MEANT = 1, 2, 3
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SENTENCE_END = re.compile(r"[.!?…。！？।؟۔]\W*$")
#: Elements and roles that hold the article by their meaning.
MAIN = frozenset("article main".split())


@dataclass
class Node:
    """An element: its place in the page, why it is set aside (0 if not), whether it is within an article or link, and how much text it holds."""

    tag: str
    label: str
    parent: int
    aside: int
    main: bool
    within_main: bool = False
    link: bool = False
    chars: int = 0
    linked: int = 0


@dataclass
class Page:
    nodes: list[Node] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def path(self, node: int) -> str:
        """Labels of the block elements that lead to a node."""
        labels = []
        while node > 0:
            labels.append(self.nodes[node].label)
            node = self.nodes[node].parent
        return ">".join(label for label in reversed(labels) if label)


def _label(tag: str, names: str) -> str:
    """Tag and classes without digits, so that numbered variants share a path."""
    return ".".join([tag, *sorted({re.sub(r"\d+", "", name) for name in names.split()} - {""})])


def _named(names: str, within_main: bool) -> int:
    """Why names of class and id set an element aside. Each name counts as a whole: ``no-sidebar`` is no sidebar."""
    listed = ASIDE_WORDS if within_main else ASIDE_WORDS | {"header"}
    reason = 0
    for name in names.lower().split():
        compound = [word for word in re.findall(r"[^\W\d_]+", name) if len(word) > 1]
        words = set(compound)
        last = next((word for word in reversed(compound) if word not in PLACE_WORDS), "")
        if words & listed and words <= listed | NEUTRAL_WORDS:
            reason = max(reason, ADDED if words & ADDED_WORDS else NAMED)
        elif last in PLAIN_WORDS and not words & HAVING_WORDS:
            reason = max(reason, NAMED)
    return reason


def _text(raw: str) -> str:
    return " ".join((html.unescape(raw) if "&" in raw else raw).split())


def read_page(source: str) -> Page:
    """Containers and text blocks of a page. White space inside a block is one space; blocks without text are left out."""
    # No markup ends after the last ">", so each "<" there is text, up to a comment that never ends. Searching for the end of
    # each would take time quadratic in their number.
    last = source.rfind(">") + 1
    comment = source.find("<!--", last)
    source = source[:last] + source[last : comment if comment >= 0 else None].replace("<", "&lt;")
    page = Page([Node("", "", -1, 0, False)])
    nodes, stack, parts, at = page.nodes, [0], [], 0
    linked, worded = 0, False  # characters in links, and whether there are words outside them

    def add_text(text: str) -> None:
        nonlocal linked, worded
        parts.append(text)
        if nodes[stack[-1]].link:
            linked += len(text)
        elif not worded:
            worded = re.search(r"\w", html.unescape(text) if "&" in text else text) is not None

    def end_block() -> None:
        nonlocal linked, worded
        if parts:
            if text := _text("".join(parts)):
                page.blocks.append((stack[-1], text))
                nodes[stack[-1]].chars += len(text)
                nodes[stack[-1]].linked += min(linked, len(text) - 1) if worded else len(text)
            parts.clear()
        linked, worded = 0, False

    def close(tags: set[str] | frozenset[str], within: frozenset[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            tag = nodes[stack[depth]].tag
            if tag in tags:
                if any(nodes[n].tag in BLOCK for n in stack[depth:]):
                    end_block()
                del stack[depth:]
                return
            if tag in within:
                return

    while match := MARKUP.search(source, at):
        if match.start() > at:
            add_text(source[at : match.start()])
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        if not tag:
            continue
        if match[1] or match[4]:
            if tag == "p" or tag in BLOCK:
                end_block()
            if tag in ("td", "th"):
                parts.append(" ")
            close({tag}, frozenset() if tag in CONTAINERS else CONTAINERS)
            continue
        attributes = match[3] or match[6] or ""
        if tag in HIDDEN:
            if not attributes.endswith("/"):
                end = re.compile(f"</{re.escape(tag)}\\b[^>]*>", re.I).search(source, at)
                at = end.end() if end else at if tag == "head" else len(source)
            continue
        if tag in VOID:
            if tag in BLOCK:
                end_block()
            else:
                parts.append(" " if tag == "br" else "")
            continue
        if tag in BLOCK:
            end_block()
            close({"p"}, CONTAINERS)
        if tag in ENDS:
            close(ENDS[tag], CONTAINERS)
        if tag in ("td", "th"):
            parts.append(" ")
        found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)} if "=" in attributes else {}
        above, role = nodes[stack[-1]], found.get("role", "").lower()
        main = tag in MAIN or role in MAIN
        if main or tag in ("html", "body"):
            aside = 0
        elif tag in ASIDE_TAGS or role in ASIDE_ROLES:
            aside = MEANT
        else:
            aside = _named(f"{found.get('class', '')} {found.get('id', '')}", above.within_main) if found else 0
            if tag == "form" or role == "form" or tag == "header" and not above.within_main:
                aside = aside or NAMED
        label = _label(tag, found.get("class", "")) if tag in BLOCK else ""
        nodes.append(Node(tag, label, stack[-1], aside, main, main or above.within_main, tag == "a" or above.link and tag not in BLOCK))
        stack.append(len(nodes) - 1)
    add_text(source[at:])
    end_block()
    _settle(nodes)
    return page


def _unlinked(nodes: list[Node], reason: int) -> list[int]:
    """Characters outside links within each element, without those set aside for the given reason or a stronger one."""
    text = [node.chars - node.linked for node in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        if nodes[i].aside < reason:
            text[nodes[i].parent] += text[i]
    return text


def _restore(nodes: list[Node]) -> None:
    """Bring in again what was set aside although it holds the article, or most text of the page or article around it.

    Added things count only on pages without other text. A page or ``main`` element with an article element in it has its
    article, so long texts beside that stay out.
    """
    reason = ADDED
    text = _unlinked(nodes, reason)
    if not text[0]:
        reason = MEANT
        text = _unlinked(nodes, reason)
    holds = [node.main and text[i] * 4 >= max(text[0], 1) for i, node in enumerate(nodes)]
    for i in range(len(nodes) - 1, 0, -1):
        if holds[i]:
            nodes[i].aside, holds[nodes[i].parent] = 0, True
    # The innermost article or main element around each element's content, or the page.
    around, hidden, known = [0] * len(nodes), [False] * len(nodes), set()
    alike: Counter[tuple[int, str]] = Counter()
    for i, node in enumerate(nodes[1:], 1):
        outer = around[node.parent]
        around[i] = i if node.main else outer
        hidden[i] = hidden[node.parent] or node.aside > 0
        if node.main and not hidden[i] and text[i] * 10 >= max(text[outer], 1):
            known.add(outer)
        if 0 < node.aside < reason:
            alike[node.parent, node.label or node.tag] += text[i]
    for node in nodes[1:]:
        outer = around[node.parent]
        if 0 < node.aside < reason and outer not in known and alike[node.parent, node.label or node.tag] * 2 > text[outer]:
            node.aside = 0


def _settle(nodes: list[Node]) -> None:
    """Decide what stays set aside, pass the mark down, and add up texts."""
    if any(node.aside for node in nodes):
        _restore(nodes)
    for node in nodes[1:]:
        node.aside = node.aside or nodes[node.parent].aside
    for node in reversed(nodes[1:]):
        if not node.aside:
            nodes[node.parent].chars += node.chars
            nodes[node.parent].linked += node.linked


def best_container(page: Page) -> int:
    """The container most likely to hold the article: by meaning if one does, else the smallest with all own text outside links.

    Directly under the page's body, one part with nearly all text is enough if only captions follow it.
    """
    nodes = page.nodes
    score = [0 if node.aside else node.chars - node.linked for node in nodes]
    meant = [i for i, node in enumerate(nodes) if node.main and score[i] * 4 >= score[0] > 0]
    if meant:
        return max(meant, key=lambda i: (score[i], i))
    if not score[0]:
        return 0

    def innermost(top: int) -> int:
        return max(i for i, node in enumerate(nodes) if i == top or i > top and node.tag in BLOCK and score[i] == score[top])

    best = innermost(0)
    if nodes[best].tag in ("", "html", "body"):
        part = next((i for i, node in enumerate(nodes) if node.parent == best and node.tag in CONTAINERS and score[i] * 10 >= score[best] * 9), 0)
        if part and _only_captions_follow(page, part, score):
            best = innermost(part)
    while best and nodes[best].tag not in CONTAINERS:
        best = nodes[best].parent
    return best


def _only_captions_follow(page: Page, part: int, score: list[int]) -> bool:
    """Whether all text outside a part of the page comes after it, in other parts, without headings and sentences."""
    nodes = page.nodes
    end = next((i for i in range(part + 1, len(nodes)) if nodes[i].parent < part), len(nodes))
    return all(node >= end and nodes[node].tag not in HEADINGS and not SENTENCE_END.search(text)
               for node, text in page.blocks if score[node] and not part <= node < end)


def text_within(page: Page, containers: list[int]) -> str:
    """The containers' blocks that are not set aside, in page order, with what stands between the containers."""
    nodes, inside = page.nodes, set(containers)
    for i in range(min(containers) + 1, len(nodes)):
        if nodes[i].parent in inside and not nodes[i].aside:
            inside.add(i)
    places = [at for at, (node, _) in enumerate(page.blocks) if node in inside]
    between = page.blocks[places[0] : places[-1] + 1] if places else []
    return "\n".join(text for node, text in between if not nodes[node].aside)
