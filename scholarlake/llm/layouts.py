"""Labelled pages for training: texts in layouts where the role of each block is known.

Real pages carry no labels. So blocks of their text are set into varied layouts, made of
the elements and names that web sites use for an article and for what surrounds it. Text
says nothing about its role here; structure, names and amounts do. Some pages have no such
names, only plain elements; there, links and form controls alone tell an article's surroundings.
"""

from __future__ import annotations

import html
import random

# Elements with the class names in use for them.
ARTICLE = "article;main;div content;div post body;section entry content;div article text;div story;div id;div page main"
SURROUNDINGS = {
    "menu": "nav;div menu;ul nav;div navbar;div navigation;div breadcrumb;div toc",
    "header": "header;div header;div site header;div masthead;div topbar",
    "footer": "footer;div footer;div site footer;div copyright;div legal",
    "sidebar": "aside;div sidebar;div widget;div related;div recommended;div tags;div author bio",
    "notice": "div notice;div cookie notice;div alert;div consent;div newsletter;div modal;div message",
    "advert": "div ad;div ads;div advert;div banner;div promo;div sponsored;aside ad;div advertisement",
    "form": "form;form search;div search;div subscribe;div login;form contact",
    "comments": "section comments;div comments;div comment list;ol comments;div disqus;div replies;div reviews",
    "share": "div share;div social;ul share;div buttons",
}
PLAIN_ARTICLE, PLAIN = "div;td;article;main", "div;td"
TOLD_BY_CONTENT = ["menu", "share", "form"]
PLAIN_PAGES = 0.2
KEPT = 'data-kept="1"'  # read as the label, never as a feature


def _element(rng: random.Random, names: str, inner: str, mark: str = "") -> str:
    tag, *tokens = rng.choice(names.split(";")).split()
    key = "id" if rng.random() < 0.2 else "class"
    name = f' {key}="{rng.choice(" -_").join(tokens)}"' if tokens else ""
    return f"<{tag}{name} {mark}>{inner}</{tag}>"


def _surrounding(rng: random.Random, kind: str, texts: list[str], plain: bool) -> str:
    def some() -> str:
        text = rng.choice(texts)
        return html.escape(text if rng.random() < 0.4 else text[: rng.randint(5, 80)])

    if kind in ("menu", "share"):
        links = [f'<a href="/">{some()[: rng.randint(3, 20)]}</a>' for _ in range(rng.randint(2, 9))]
        if rng.random() < 0.4:
            inner = rng.choice([" ", " | ", "<br>"]).join(links)
        else:
            inner = "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
    elif kind == "form":
        invitation = f"<p>{some()[:60]}</p>" if rng.random() < 0.5 else ""
        inner = f"{invitation}<label>{some()[:30]}</label><input><button>{some()[:10]}</button>"
    elif kind == "comments":
        inner = "".join(f'<div class="comment"><p>{some()}</p></div>' for _ in range(rng.randint(1, 6)))
    elif rng.random() < 0.5:
        inner = some()
    else:
        inner = "".join(f"<p>{some()}</p>" for _ in range(rng.randint(1, 3)))
    return _element(rng, PLAIN if plain else SURROUNDINGS[kind], inner)


def labelled_page(rng: random.Random, texts: list[str]) -> str:
    """One page of blocks of `texts`; blocks of the article carry `KEPT`."""

    def block() -> str:
        text = rng.choice(texts)
        text = html.escape(text if rng.random() < 0.7 else text[: rng.randint(1, 80)])
        words = text.split(" ")
        if len(words) > 2 and rng.random() < 0.25:  # articles have links too
            at = rng.randint(1, len(words) - 1)
            end = at + rng.randint(1, 4)
            text = " ".join([*words[:at], f'<a href="/">{" ".join(words[at:end])}</a>', *words[end:]])
        tag = rng.choices(["p", "h2", "blockquote", "pre", "div", "ul"], [20, 2, 1, 1, 1, 1])[0]
        if tag == "ul":
            return f"<ul {KEPT}>" + f"<li {KEPT}>{text}</li>" * rng.randint(1, 4) + "</ul>"
        return f"<{tag} {KEPT}>{html.escape(rng.choice(texts)[:60]) if tag == 'h2' else text}</{tag}>"

    plain = rng.random() < PLAIN_PAGES
    kinds = TOLD_BY_CONTENT if plain else list(SURROUNDINGS)
    parts = [f"<h1 {KEPT}>{html.escape(rng.choice(texts)[:60])}</h1>"] * (rng.random() < 0.8)
    for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 13, 30])):
        parts.append(block())
        if rng.random() < 0.08:
            parts.append(_surrounding(rng, rng.choice(kinds), texts, plain))
    page = [_element(rng, PLAIN_ARTICLE if plain else ARTICLE, "".join(parts), KEPT)]
    if plain and rng.random() < 0.3:
        page = parts  # the article has no element of its own
    for kind in kinds:
        for _ in range(rng.choice([0, 1, 1, 2]) if kind in ("menu", "advert") else rng.random() < 0.5):
            first = kind in ("menu", "header") or kind not in ("footer", "comments") and rng.random() < 0.5
            page.insert(0 if first else len(page), _surrounding(rng, kind, texts, plain))
    body = "".join(page)
    if rng.random() < 0.4:
        body = f'<div class="{rng.choice(["wrapper", "container", "page", "site"])}" {KEPT}>{body}</div>'
    return f"<html><body>{body}</body></html>"
