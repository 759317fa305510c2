"""Labelled pages from which the main text extractor learns.

The pages are made up. Each joins parts that sites of many kinds share: ways to
mark the article, and ways to mark what surrounds it or interrupts it. Their words
are random letters, as only layout and names of elements are to be learned.
"""

from __future__ import annotations

import random

#: Elements that hold the article.
ARTICLES = """
article | main | div class=article | div class=article-body | div class=post | div class=post-content | div class=entry-content | div id=content
div id=main-content | div class=story | div class=story-body | div class=text | div itemprop=articleBody | section class=content | main id=main
div role=main | td class=content | div class=page-content | div class=blog-post | div class=body-text | article class=post | div | td
article class=hentry | div class=single-post | section class=article-text | div class=news-text | div class=markdown-body | div id=bodyContent
"""

#: Menus, headers, footers, sidebars, notices, adverts, forms, reader comments and the like, with the kind of text they hold.
SURROUNDINGS = {
    "links": """
nav | div class=menu | div class=navigation | div id=nav | ul class=navbar | div class=breadcrumbs | div class=breadcrumb | div role=navigation
div class=related | div class=related-posts | section class=recommended | div class=tags | div class=share | div class=share-buttons
div class=social-links | ul class=pagination | div class=pager | div class=toc | div class=trending | aside class=more-stories | div class=topbar
ul class=menu | div class=sitemap | div class=read-more | div class=categories | div class=widget | aside class=widget | div id=sidebar
""",
    "prose": """
header | footer | aside | div class=header | div id=header | div class=site-header | div class=footer | div id=footer | div class=site-footer
div class=sidebar | div id=sidebar | aside class=sidebar | div class=side-column | div class=ad | div class=ads | div class=advert
div class=advertisement | div class=ad-banner | div class=banner | div class=sponsored | div class=sponsor | div class=promo | div class=promotion
div class=cookie-notice | div id=cookie-banner | div class=cookies | div class=consent | div class=notice | div class=alert | div class=popup
div class=modal | div class=overlay | div class=copyright | div class=disclaimer | div class=legal | div class=paywall | div class=announcement
div class=newsletter | div class=subscribe | form | form class=search | form id=login | form class=signup | div class=search | fieldset
div role=banner | div role=contentinfo | div role=complementary | div role=search | div role=alert | div role=dialog | div class=hidden | dialog
div class=gdpr | div class=privacy | div class=author-bio | div class=byline | div class=teaser | div class=offer | button | label
""",
    "comments": """
div class=comments | section id=comments | div class=comment | ol class=comment-list | div id=disqus_thread | div class=reader-comments
div class=discussion | section class=replies | div class=responses | div class=reply | div class=feedback | div class=user-comments | div class=reviews
""",
}


def elements(listed: str) -> list[tuple[str, str]]:
    """The tag and the attributes of each listed element."""
    parts = [e.strip().partition(" ") for line in listed.strip().splitlines() for e in line.split("|")]
    return [(tag, f' {name}="{value}"' if name else "") for tag, _, attribute in parts for name, _, value in [attribute.partition("=")]]


def labelled_pages(count: int = 450, seed: int = 1) -> list[tuple[str, set[str]]]:
    """``count`` pages, each with the runs of text that belong to its article."""
    rng = random.Random(seed)
    articles = elements(ARTICLES)
    around = [(kind, *e) for kind, listed in SURROUNDINGS.items() for e in elements(listed)]

    def words(n: int) -> str:
        said = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(3, 9))) for _ in range(n)]
        ends = ["." if rng.random() < 0.1 else "," if rng.random() < 0.1 else "" for _ in said]
        return " ".join(w + e for w, e in zip(said, ends)) + rng.choice(("", ".", "."))

    def other() -> str:
        """A part that does not belong to the article."""
        kind, tag, attributes = rng.choice(around)
        if kind == "links":
            inner = "<ul>" + "".join(f'<li><a href="#">{words(rng.randint(1, 4))}</a></li>' for _ in range(rng.randint(2, 8))) + "</ul>"
        elif kind == "comments":
            inner = "".join(f"<div><p>{words(rng.randint(2, 50))}</p></div>" for _ in range(rng.randint(1, 5)))
        elif rng.random() < 0.5:
            inner = words(rng.randint(2, 40))
        else:
            inner = f"<h3>{words(2)}</h3>" + "".join(f"<p>{words(rng.randint(2, 40))}</p>" for _ in range(rng.randint(1, 3)))
        return f"<{tag}{attributes}>{inner}</{tag}>"

    def page() -> tuple[str, set[str]]:
        own: set[str] = set()

        def said(n: int) -> str:
            own.add(words_said := words(n))
            return words_said

        def block() -> str:
            kind = rng.random()
            if kind < 0.06:
                return "<ul>" + "".join(f"<li>{said(rng.randint(2, 15))}</li>" for _ in range(3)) + "</ul>"
            if kind < 0.12:
                return f"<{(tag := rng.choice(('h2', 'h3', 'blockquote', 'pre', 'figcaption')))}>{said(rng.randint(2, 9))}</{tag}>"
            if kind < 0.15:
                return "<table>" + "".join(f"<tr><td>{said(2)}</td><td>{said(1)}</td></tr>" for _ in range(3)) + "</table>"
            return f"<p>{said(rng.choice((1, 2, 5, 20, 60)))}</p>"

        inner = [block() for _ in range(rng.choice((1, 2, 4, 8, 15)))]
        if rng.random() < 0.7:
            heading = f"<h1>{said(rng.randint(2, 9))}</h1>"
            inner.insert(0, f"<header>{heading}</header>" if rng.random() < 0.2 else heading)
        for _ in range(rng.choice((0, 0, 1, 2))):
            inner.insert(rng.randint(1, len(inner)), other())
        tag, attributes = rng.choice(articles)
        body = f"<{tag}{attributes}>{''.join(inner)}</{tag}>"
        before, after = ("".join(other() for _ in range(rng.randint(0, 4))) for _ in "ab")
        for wrapper in rng.sample(['div class="wrapper"', 'div id="page"', 'div class="container"', "div", 'form id="aspnetForm"', 'div class="row"'], rng.randint(0, 2)):
            if rng.random() < 0.5:
                body = f"<{wrapper}>{body}</{wrapper.split()[0]}>"
            else:
                body, before, after = f"<{wrapper}>{before}{body}{after}</{wrapper.split()[0]}>", "", ""
        return f"<html><head><title>{words(3)}</title></head><body>{before}{body}{after}</body></html>", own

    return [page() for _ in range(count)]
