"""Labelled sample pages from which the main-text model learns.

The pages are made up: parts with known labels, put together in random order of
layouts that are common on the web.  The attribute ``data-label`` names the label of
everything inside an element.
"""

from __future__ import annotations

import random
import re

LABEL = "data-label"

# Containers of the article.  Empty: the paragraphs stand in the body.
ARTICLE = ("<article>", "<main>", "<main><article>", '<div class="content">', '<div id="content">', '<div class="post">',
           '<div class="article-body">', '<div id="main">', '<section class="story">', '<div class="entry-content">', "",
           '<div role="main">', '<div class="text">', '<div class="page"><article class="post">')
# Parts before, beside and after the article; {} is a short text, {s} a sentence, {links} a list of links.
BEFORE = ("<nav>{links}</nav>", '<div class="menu">{links}</div>', '<ul class="nav">{links}</ul>', "<header>{}</header>",
          '<div id="header"><p>{}</p></div>', "<header><h1>{}</h1><p>{s}</p></header>", '<div class="breadcrumb">{links}</div>',
          '<div class="cookie-notice"><p>{s}</p><button>{}</button></div>', '<div id="cookie-banner">{s}</div>',
          '<div class="consent">{s}</div>', '<div class="notice">{s}</div>', '<div class="ad">{s}</div>',
          '<form class="search"><label>{}</label><select><option>{}</option></select></form>',
          '<div class="advert"><p>{s}</p></div>', '<div class="ads">{s}</div>', '<div class="banner">{s}</div>')
WITHIN = ('<div class="ad">{s}</div>', '<div class="advertisement">{s}</div>', '<div class="share">{links}</div>',
          '<aside>{s}</aside>', '<div class="social">{links}</div>', "<form><p>{s}</p><button>{}</button></form>",
          '<div class="sponsored"><p>{s}</p></div>', '<div class="newsletter">{s}</div>', '<div class="promo">{s}</div>',
          '<aside class="related">{links}</aside>')
AFTER = ('<section class="comments"><h2>{}</h2><p>{s}</p><p>{s}</p></section>', "<footer>{s}</footer>",
         '<div id="comments"><div class="comment"><p>{s}</p></div><div class="comment"><p>{s}</p></div></div>',
         '<ol class="comment-list"><li>{s}</li><li>{s}</li></ol>', '<div class="user-comment"><p>{s}</p></div>',
         "<aside><h3>{}</h3><p>{s}</p></aside>", '<div class="sidebar"><h3>{}</h3>{links}<p>{s}</p></div>',
         '<div id="sidebar">{s}</div>', '<div class="related"><h3>{}</h3>{links}</div>', "<footer>© {}. {s}</footer>",
         '<div class="footer"><p>© {s}</p></div>', '<div id="footer">{s}</div>', '<form class="login"><p>{s}</p></form>',
         '<div class="subscribe"><p>{s}</p><button>{}</button></div>', '<div class="popup modal">{s}</div>',
         '<section class="replies"><p>{s}</p></section>', '<div class="discussion"><p>{s}</p></div>',
         '<div class="reviews"><p>{s}</p></div>', "<nav>{links}</nav>")
PARAGRAPHS = ("<p>{s}</p>", "<p>{s} {s} {s}</p>", "<p>{s} {s}</p>", "<h2>{}</h2>", "<ul><li>{s}</li><li>{}</li></ul>",
              "<blockquote>{s}</blockquote>", "<p>{}</p>", "<p>{s} <a href='/x'>{}</a> {s}</p>", "<div>{s} {s}</div>",
              "<pre>{}</pre>", "<table><tr><th>{}</th><td>{}</td></tr></table>", "<p><b>{s}<br><p>{s}</p>",
              "<figure><figcaption>{s}</figcaption></figure>", "<ol><li><a href='/x'>{}</a></li></ol>", "<p>{}.</p>")


def _filled(rng: random.Random, part: str) -> str:
    def words(least: int, most: int) -> str:
        return " ".join("abcdefghij"[:rng.randint(2, 10)] for _ in range(rng.randint(least, most)))

    while "{links}" in part:
        links = "".join(f"<li><a href='/x'>{words(1, 3)}</a></li>" for _ in range(rng.randint(2, 7)))
        part = part.replace("{links}", links, 1)
    while "{s}" in part:
        part = part.replace("{s}", words(3, 40).capitalize() + ".", 1)
    while "{}" in part:
        part = part.replace("{}", words(1, 5), 1)
    return part


def _closing(opening: str) -> str:
    return "".join(f"</{tag}>" for tag in reversed(re.findall(r"<(\w+)", opening)))


def _marked(label: str, part: str) -> str:
    """``part`` with its label, in an element of no meaning and between breaks."""
    return f'<hr><x-part {LABEL}="{label}">{part}<hr></x-part>'


def sample_pages(count: int = 400, seed: int = 5) -> list[str]:
    """``count`` labelled pages, the same for the same seed."""
    rng = random.Random(seed)
    pages = []
    for i in range(count):
        opening = ARTICLE[i % len(ARTICLE)]
        inside = ["<h1>{}</h1>"] * (rng.random() < 0.8)
        for _ in range(rng.choice((1, 2, 4, 8, 16))):
            inside.append(rng.choice(PARAGRAPHS))
            if rng.random() < 0.12:
                inside.append(_marked("other", rng.choice(WITHIN)))
        if rng.random() < 0.15:
            inside.append(_marked("other", rng.choice(AFTER[:5])))
        body = [_marked("other", p) for p in rng.sample(BEFORE, rng.randint(0, 5))]
        body.append(_marked("main", opening + "".join(inside) + _closing(opening)))
        body += [_marked("other", p) for p in rng.sample(AFTER, rng.randint(0, 5))]
        pages.append(_filled(rng, f"<html><body>{''.join(body)}</body></html>"))
    return pages
