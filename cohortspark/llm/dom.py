"""A forgiving reader of HTML: block elements and text runs as flat, page-ordered node lists."""

from __future__ import annotations

import re
from html import unescape

TEXT = "#text"
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split())
#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template svg head iframe object textarea math".split())
#: An opening tag ends an open element of these kinds; a paragraph ends before any block.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"li": {"ul", "ol", "menu"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select"}}

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*)>""", re.S)


class Page:
    """Nodes in page order: tag, parent, depth, attributes; text runs carry their text and the part inside links."""

    def __init__(self, html: str):
        self.tags, self.parents, self.depths, self.attributes = ["body"], [-1], [0], [""]
        self.texts, self.links = [""], [0]
        self._open, self._run, self._linked, self._in_link = [0], [], 0, False
        self._read(html)

    def _node(self, tag: str, attributes: str, text: str = "", links: int = 0) -> int:
        self.tags.append(tag)
        self.parents.append(self._open[-1])
        self.depths.append(len(self._open))
        self.attributes.append(attributes)
        self.texts.append(text)
        self.links.append(links)
        return len(self.tags) - 1

    def _end_run(self) -> None:
        """Close the current text run: references decoded, white space turned into single spaces."""
        if self._run:
            text = " ".join(unescape("".join(self._run)).split())
            if text:
                self._node(TEXT, "", text, min(self._linked, len(text)))
        self._run, self._linked = [], 0

    def _say(self, text: str) -> None:
        if text:
            self._run.append(text)
            if self._in_link:
                self._linked += len(text.strip())

    def _close(self, tags: set[str], until: frozenset | set = frozenset()) -> None:
        """Close the innermost open element of these tags with all inside it, unless one of ``until`` is nearer."""
        for at in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[at]]
            if tag in tags:
                del self._open[at:]
                return
            if tag in until:
                return

    def _read(self, html: str) -> None:
        at = 0
        while found := MARKUP.search(html, at):
            self._say(html[at : found.start()])
            at = found.end()
            name = found[2] or found[5]
            if not name:
                continue
            tag, closing, attributes = name.lower(), found[1] or found[4], found[3] or found[6] or ""
            if tag in HIDDEN and not closing:
                if not attributes.endswith("/"):
                    end = re.compile(rf"</{tag}\b[^>]*>" + (r"|(?=<body\b)" if tag == "head" else ""), re.I).search(html, at)
                    at = end.end() if end else len(html)
            elif tag in BLOCKS:
                self._end_run()
                if tag == "body":
                    if not closing:
                        self.attributes[0] = attributes
                elif closing:
                    self._close({tag})
                elif tag != "hr":
                    self._close({"p"}, BLOCKS - {"p"})
                    if tag in CLOSES:
                        self._close(CLOSES[tag], SCOPES[tag])
                    self._open.append(self._node(tag, attributes))
            elif tag == "br":
                self._run.append(" ")
            elif tag == "a":
                self._in_link = not closing
        self._say(html[at:])
        self._end_run()
