"""Split an HTML page into the text blocks it shows, each with the place it stands at."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                    "samp small span strike strong sub sup time tt u var br wbr img".split())
#: Elements whose text is not part of what a page says.
_UNSEEN = frozenset("script style noscript template head title iframe object svg math canvas audio video map".split())
#: Elements around the content rather than in it.
_AROUND = frozenset("nav footer aside button select textarea input dialog menu".split())
_CONTENT = frozenset("article main".split())
_PAGE = frozenset("html body".split())
#: Classes, ids and roles that name such surroundings. Only whole names count: ``has-sidebar``
#: and ``search-page`` name a page.
_NAMED = frozenset("ad ads advert advertisement adverts advertising sponsor sponsored promo banner nav navbar navigation menu "
                   "breadcrumb breadcrumbs sidebar aside complementary footer contentinfo cookie cookies consent notice "
                   "notices alert popup modal newsletter subscribe subscription signup login search comment comments "
                   "disqus replies share sharing social related recommended "
                   "ad-slot ad-container ad-wrapper cookie-banner cookie-notice main-nav main-menu main-navigation "
                   "topnav top-nav subnav site-header masthead commentlist comment-respond "
                   "site-nav site-navigation site-footer page-footer search-form login-form comment-list comments-area "
                   "comments-section share-buttons social-links related-posts related-articles newsletter-signup".split())
#: Elements that end an open one of the same set.
_SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]
_SPACE = re.compile(r"\s+")


class _Element(NamedTuple):
    tag: str = ""
    place: str = ""
    hidden: bool = False
    content: bool = False
    #: Numbers of the forms and of the elements named as surroundings that it stands in.
    within: tuple[int, ...] = ()


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.parts: list[tuple[tuple[int, ...], str]] = []
        self.found: list[tuple[str, bool, list[tuple[tuple[int, ...], str]]]] = []
        self.count = 0
        self.forms: set[int] = set()
        self.holders: set[int] = set()

    def flush(self) -> None:
        if self.parts:
            at = next((e for e in reversed(self.open) if e.tag not in _INLINE), _Element())
            self.found.append((at.place, at.content, self.parts))
            self.parts = []

    def close_from(self, index: int) -> None:
        if any(e.tag not in _INLINE for e in self.open[index:]):
            self.flush()
        del self.open[index:]

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag not in _INLINE:
            self.flush()
            if tag not in _VOID:
                # A block ends an open paragraph; list items, rows and cells end their like.
                for i in range(len(self.open) - 1, -1, -1):
                    other = self.open[i].tag
                    if other == "p" or any(tag in s and other in s for s in _SIBLINGS):
                        self.close_from(i)
                        break
                    if other not in _INLINE:
                        break
                if tag in _CONTENT:
                    # No menu holds an article, so one that is still open was never closed.
                    for i, e in enumerate(self.open):
                        if e.tag in ("nav", "menu"):
                            self.close_from(i)
                            break
        elif tag == "br":
            self.parts.append((self.open[-1].within if self.open else (), " "))
        if tag in _VOID:
            return
        values = dict(attrs)
        named = " ".join(values.get(k) or "" for k in ("class", "id", "role")).lower()
        names = named.split()
        parent = self.open[-1] if self.open else _Element()
        content, within = parent.content or tag in _CONTENT, parent.within
        hidden = (parent.hidden or tag in _UNSEEN or tag in _AROUND or "hidden" in values
                  or not content and tag == "header")
        if content and not parent.content:
            if not hidden:
                self.holders.update(within)
        elif tag == "form" or tag not in _PAGE and (not _NAMED.isdisjoint(names) or not content and "header" in names):
            self.count += 1
            within += (self.count,)
            if tag == "form":
                self.forms.add(self.count)
        place = parent.place
        if tag not in _INLINE:
            place += f"/{tag}" + "".join(f".{w}" for w in re.findall(r"[a-z]+", named))
        self.open.append(_Element(tag, place, hidden, content, within))

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                self.close_from(i)
                return

    def handle_data(self, data: str) -> None:
        at = self.open[-1] if self.open else _Element()
        if not at.hidden:
            self.parts.append((at.within, data))

    def shown(self, plain: set[int]) -> list[tuple[str, bool, str]]:
        """The blocks with text outside all forms and named surroundings but the ``plain`` ones."""
        out = []
        for place, content, parts in self.found:
            text = _SPACE.sub(" ", "".join([t for within, t in parts if not within or plain.issuperset(within)])).strip()
            if text:
                out.append((place, content, text))
        return out

    def wrappers(self) -> set[int]:
        """Forms that hold all of a page: its article or, if it has none, most of the text that no name hides."""
        if any(content for _, content, _ in self.found):
            return self.forms & self.holders
        sizes, total = dict.fromkeys(self.forms, 0), 0
        for _, _, parts in self.found:
            for within, text in parts:
                if self.forms.issuperset(within):
                    size = len(text.strip())
                    total += size
                    for form in within:
                        sizes[form] += size
        return {form for form, size in sizes.items() if 2 * size > total}


def blocks(html: str | None) -> list[tuple[str, bool, str]]:
    """(place, whether in an article or main element, text) of each block that may be content.

    Menus, forms, adverts and the like are left out where their element or its name says so,
    but not what holds the page: its root and body, a form around all of it, and elements
    around its article if no other article is left.
    Cut-off and badly nested pages give what they hold.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    plain = parser.wrappers() if parser.forms else set()
    found = parser.shown(plain)
    if parser.holders - plain and not any(content for _, content, _ in found):
        found = parser.shown(plain | parser.holders)
    return found
