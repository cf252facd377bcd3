"""Pages laid out at random around given texts, to learn layouts from.

Web pages don't say which of their parts are the article. Here the parts are
known, as they are put together: an article, and around and inside it what
sites add. Every part uses one of several layouts and, mostly, names that tell
its purpose; texts are taken from real pages.
"""

from __future__ import annotations

from html import escape
from random import Random

from statevec.llm.html_tree import ROLES

#: Stands before each text of the article, for whoever learns from the page.
MARK = ""
_TAGS = {"main": "article main section div", "menu": "nav div ul", "head": "header div", "foot": "footer div", "side": "aside div section", "form": "form div"}


class Layouts:
    def __init__(self, texts: list[str], seed: object) -> None:
        self.texts, self.pick = texts, Random(str(seed))

    def _words(self, least: int, most: int) -> str:
        """So many words of some text."""
        words = self.pick.choice(self.texts).split()
        size = self.pick.randint(least, most)
        start = self.pick.randrange(max(len(words) - size, 0) + 1)
        return escape(" ".join(words[start : start + size]), quote=False)

    def _wrap(self, role: str, inner: str, named: float = 0.85) -> str:
        """An element for the role; some have neither a telling tag nor name."""
        pick = self.pick
        tags = _TAGS.get(role, "div section").split()
        tag = pick.choice(tags) if pick.random() < named else "div"
        if tag == "ul":
            tag = "div"
        names = [pick.choice(ROLES[role].split())] + pick.choices(["box", "block", "wrap", "inner", "site", "page", "col", "list"], k=pick.randrange(3))
        pick.shuffle(names)
        joined = pick.choice(["-", "_", " "]).join(names)
        attribute = f' {pick.choice(["class", "class", "id"])}="{joined}"' if tag == "div" and pick.random() < named or pick.random() < 0.4 else ""
        return f"<{tag}{attribute}>{inner}</{tag}>"

    def _links(self, least: int, most: int, longest: int = 4) -> str:
        links = [f'<a href="/{k}">{self._words(1, longest)}</a>' for k in range(self.pick.randint(least, most))]
        return "<ul><li>" + "</li><li>".join(links) + "</li></ul>" if self.pick.random() < 0.7 else self.pick.choice([" ", " | ", "<br>"]).join(links)

    def _part(self, role: str) -> str:
        pick, words = self.pick, self._words
        title = f"<h{(k := pick.randint(2, 4))}>{words(1, 4)}</h{k}>" if pick.random() < 0.5 else ""
        if role == "menu":
            inner = self._links(3, 12)
        elif role == "head":
            inner = f'<a href="/">{words(1, 3)}</a>' + pick.choice(["", f"<p>{words(2, 8)}</p>", self._wrap("menu", self._links(3, 8))])
        elif role == "foot":
            inner = pick.choice(["&copy; ", "", "<p>&copy; 2020 "]) + words(1, 10) + pick.choice(["", self._links(2, 6)])
        elif role == "side":
            inner = title + pick.choice([self._links(3, 9, 10), "".join(f"<p>{words(4, 25)}</p>" for _ in range(pick.randint(1, 4)))])
        elif role == "talk":
            reply = pick.choice(["", '<a href="#">Reply</a>'])
            tag = pick.choice(["div", "li", "article", "p"])
            one = lambda: f"<{tag}><b>{words(1, 2)}</b> " + (words(2, 50) if tag == "p" else f"<p>{words(2, 50)}</p>") + f"{reply}</{tag}>"
            inner = title + "".join(one() for _ in range(pick.randint(1, 8)))
        elif role == "form":
            inner = f"{title}<label>{words(1, 3)}</label><input type=text> <label>{words(1, 4)}</label><button>{words(1, 2)}</button>"
        elif role == "share":
            inner = self._links(2, 6, 2)
        else:  # notices and adverts
            text = words(3, 40)
            inner = title + pick.choice([text, f"<p>{text}</p>", f'<p>{text} <a href="/x">{words(1, 3)}</a></p>'])
        return self._wrap(role, inner)

    def _article(self) -> str:
        pick, words = self.pick, self._words
        said = lambda least, most: MARK + words(least, most)
        parts = [f"<h1>{said(2, 12)}</h1>"] if pick.random() < 0.85 else []
        if parts and pick.random() < 0.2:
            parts = [f"<header>{parts[0]}</header>"]
        plain = pick.random() < 0.1  # paragraphs as div
        for _ in range(pick.choice([1, 1, 2, 3, 5, 8, 12])):
            chance = pick.random()
            if chance < 0.78:
                text = said(*pick.choice([(1, 6), (8, 40), (30, 120), (60, 300)]))
                if pick.random() < 0.2:
                    text += f' <a href="/y">{words(1, 4)}</a> {words(1, 20)}'
                parts.append(f"<div>{text}</div>" if plain else pick.choice([f"<p>{text}</p>", f"<p>{text}", f"<p><b>{text}<br>"]))
            elif chance < 0.86:
                parts.append(f"<h2>{said(1, 8)}</h2>")
            elif chance < 0.93:
                parts.append("<ul>" + "".join(f"<li>{said(2, 20)}</li>" for _ in range(pick.randint(2, 6))) + "</ul>")
            else:
                parts.append(f"<blockquote>{said(5, 40)}</blockquote>")
            if pick.random() < 0.08:
                parts.append(self._part(pick.choice(["advert", "advert", "share", "side", "notice", "form"])))
        return "".join(parts)

    def page(self) -> str:
        """A page; texts of the article begin with ``MARK``."""
        pick = self.pick
        some = lambda chance, *roles: "".join(self._part(r) for r in roles if pick.random() < chance)
        article = self._article()
        if pick.random() < 0.25:
            article += self._part("talk")
        for _ in range(pick.choice([0, 1, 1, 1, 2])):
            article = self._wrap("main", article)
        middle = some(0.25, "side", "advert") + article + some(0.3, "share", "talk", "side", "advert", "form")
        if pick.random() < 0.4:
            middle = f"<div>{middle}</div>"
        return f"<html><body>{some(0.55, 'notice', 'head', 'menu', 'advert')}{middle}{some(0.5, 'notice', 'foot')}</body></html>"
