"""Page layouts with known main text, from which the main-text model learns.

Each layout is assembled from the parts that sites put around an article, under the tags and
class names that sites use for them, with words of no language.  Main parts are marked.
"""

from __future__ import annotations

import random

#: Marks main text in a layout; the reader's features do not look at it.
MARK = "data-main"

#: Words in class and id attributes that tell what a part is for.
ROLES = {
    "main": "article content post entry story body text main page prose".split(),
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs pagination pager tabs toc skip".split(),
    "side": "sidebar side aside widget rail related recommended more trending popular tags".split(),
    "ad": "ad ads advert advertisement banner sponsor sponsored promo promoted affiliate".split(),
    "notice": "cookie consent notice popup modal newsletter subscribe signup alert gdpr overlay".split(),
    "comments": "comment comments reply replies discussion disqus respond feedback review".split(),
    "frame": "header footer masthead top bottom logo copyright legal colophon brand".split(),
    "tools": "share social search login form meta byline toolbar buttons rating print".split(),
}


class Layout:
    def __init__(self, pick: random.Random):
        self.pick = pick

    def words(self, low: int, high: int) -> str:
        pick = self.pick
        said = ["".join(pick.choice("ka to re mi sun der la po ne vi".split()) for _ in range(pick.randint(1, 3))) for _ in range(int(low * (high / low) ** pick.random()))]
        ends = [w + pick.choice(["", "", "", "", "", ",", "."]) for w in said]
        return " ".join(ends).capitalize() + pick.choice([".", ".", ""])

    def part(self, role: str, tag: str, inside: str) -> str:
        """A part under its own tag or a plain one, mostly with a telling class or id."""
        pick = self.pick
        tag = tag if pick.random() < 0.6 else "div"
        name = pick.choice(ROLES[role]) + pick.choice(["", "", "-box", "_1", " wide", "-list"])
        telling = pick.random() < (0.55 if tag != "div" else 0.9)
        return f"<{tag}" + (f' {pick.choice(["class", "class", "id"])}="{name}"' if telling else "") + f">{inside}</{tag}>"

    def links(self, low: int, high: int) -> str:
        items = [f'<a href="/{n}">{self.words(1, 6)}</a>' for n in range(self.pick.randint(low, high))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if self.pick.random() < 0.8 else " | ".join(items)

    def prose(self, low: int = 2, high: int = 80) -> str:
        return self.words(low, high) if self.pick.random() < 0.5 else f"<p>{self.words(low, high)}</p>"

    def clutter(self) -> str:
        """Any part that is not main text."""
        pick = self.pick
        kind = pick.randrange(8)
        if kind == 0:
            return self.part("menu", "nav", self.links(2, 12))
        if kind == 1:
            return self.part("side", "aside", f"<h3>{self.words(1, 4)}</h3>" + self.links(2, 8) if pick.random() < 0.6 else self.prose())
        if kind == 2:
            return f'<div class="{pick.choice(ROLES["ad"])}">{self.prose(2, 50)}</div>'
        if kind == 3:
            return f'<div class="{pick.choice(ROLES["notice"])}">{self.prose(4, 40)}<button>{self.words(1, 2)}</button></div>'
        if kind == 4:
            told = "".join(f'<{t} class="comment"><b>{self.words(1, 2)}</b>{self.prose(3, 90)}</{t}>' for t in [pick.choice(["div", "li", "article"])] for _ in range(pick.randint(1, 6)))
            return f'<{(t := pick.choice(["section", "div", "ol"]))} {pick.choice(["class", "id"])}="{pick.choice(ROLES["comments"])}"><h3>{self.words(1, 3)}</h3>{told}</{t}>'
        if kind == 5:
            return f"<form><label>{self.words(1, 5)}</label><input><select><option>{self.words(1, 2)}<option>{self.words(1, 2)}</select><button>{self.words(1, 2)}</button></form>"
        if kind == 6:
            return self.part("tools", "div", self.links(1, 5))
        return self.part("side", "section", self.links(3, 9))

    def article(self) -> str:
        pick = self.pick
        blocks = [f"<h1 {MARK}>{self.words(1, 14)}</h1>"] if pick.random() < 0.9 else []
        for _ in range(int(30 ** pick.random())):
            kind = pick.random()
            if kind < 0.8:
                blocks.append(f"<p {MARK}>{self.words(1, 150)}</p>")
            elif kind < 0.87:
                blocks.append(f"<h2 {MARK}>{self.words(1, 8)}</h2>")
            elif kind < 0.92:
                blocks.append(f"<ul {MARK}>" + "".join(f"<li>{self.words(2, 25)}</li>" for _ in range(pick.randint(2, 6))) + "</ul>")
            elif kind < 0.95:
                blocks.append(f"<blockquote {MARK}><p>{self.words(5, 60)}</p></blockquote>")
            elif kind < 0.97:
                blocks.append(f"<table {MARK}>" + f"<tr><td>{self.words(1, 4)}</td><td>{self.words(1, 4)}</td></tr>" * pick.randint(2, 5) + "</table>")
            else:
                blocks.append(self.clutter())
        if pick.random() < 0.25:
            blocks.append(self.clutter())
        return self.part("main", "article", "".join(blocks))

    def page(self) -> str:
        pick = self.pick
        some = lambda most: "".join(self.clutter() for _ in range(pick.randint(0, most)))
        middle = some(1) + self.article() + some(2)
        for _ in range(pick.randint(0, 2)):
            middle = self.part("main", "main", middle) if pick.random() < 0.5 else f'<div class="{pick.choice(["wrapper", "container", "row", "site", "layout"])}">{middle}{some(1)}</div>'
        top = self.part("frame", "header", f"<h2>{self.words(1, 4)}</h2>" * pick.randint(0, 1) + self.links(0, 6)) if pick.random() < 0.6 else ""
        menu = self.part("menu", "nav", self.links(3, 12)) if pick.random() < 0.7 else ""
        foot = self.part("frame", "footer", self.prose(3, 40) + self.links(0, 5) * pick.randint(0, 1)) if pick.random() < 0.85 else ""
        return f"<body>{top}{menu}{some(2)}{middle}{foot}</body>"


def labelled_pages(count: int, seed: int) -> list[str]:
    """``count`` pages whose main blocks carry MARK."""
    pick = random.Random(seed)
    return [Layout(pick).page() for _ in range(count)]
