from __future__ import annotations

from ledgerlake.llm import page_wrappers
from ledgerlake.llm.page_wrappers import extract_text, infer_wrapper, main_text


def page(title: str, blocks: list[str], extra: str = "") -> str:
    """A made-up page of a site that marks its content only by class names and template texts."""
    body = "".join(f"<p>{b}</p>" for b in blocks)
    return (
        "<html><head><title>T</title><script>var p = '</p>';</script></head><body><div class='top-menu'><ul>"
        "<li><a href='/'>Home</a></li><li><a href='/x'>News</a></li></ul></div><div id=box>Welcome to our site</div>"
        f"<div class=story><h1>{title}</h1>{body}</div>{extra}<div class='comments'><p>First!</p></div>"
        "<footer>&copy; us</footer></body></html>"
    )


PAGES = [page(f"Title {i}", [f"Text <b>num</b>ber {i} &amp; more", "Second\n  block"][: 1 + i % 2], "<aside>Ad</aside>" * (i % 3)) for i in range(6)]


def test_a_wrapper_has_repeated_and_optional_groups():
    shape = infer_wrapper(PAGES)["shape"]
    assert "( html/body/div.top-menu/ul/li/a )+" in shape
    assert ")?" in shape


def test_template_text_is_dropped_and_inline_tags_join(table):
    wrapper = infer_wrapper(PAGES)
    assert main_text(PAGES[1], wrapper) == "Title 1 Text number 1 & more Second block"
    rows = [(i, "https://A.example/x" if i % 2 else "http://a.example", p, "w") for i, p in enumerate(PAGES)]
    rows += [(10, None, None, None), (11, "no url", "", None), (12, "http://b.example", "just text &lt; 3", "")]
    found = extract_text(table(rows, "page_id long, url string, html string, wrapper string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts[1] == "Title 1 Text number 1 & more Second block" and texts[0] == "Title 0 Text number 0 & more"
    assert (texts[10], texts[11], texts[12]) == ("", "", "just text < 3")
    assert all(r.n_chars == len(r.text) for r in found)


def test_names_of_elements_around_the_article_do_not_hide_it():
    """Made-up pages whose article stands in, or is, an element with a name that usually tells of something else."""
    side = "<div class='sidebar'>Links and more links</div><div id='comments'><article class='comment'>A long answer to it</article></div>"
    for start, end in (
        ("<div class='content-sidebar-wrap'><article>", "</article>" + side + "</div>"),
        ("<div class='layout has-sidebar'><main>", "</main>" + side + "</div>"),
        ("<article class='post category-social'>", "</article>" + side),
        ("<form id='aspnetForm'><article>", "</article>" + side + "</form>"),
        ("<form id='aspnetForm'><div class='story'>", "</div>" + side.replace("article", "p") + "</form>"),
    ):
        pages = [f"<body><nav>Home</nav>{start}<p>Story {i}</p>{end}</body>" for i in range(4)]
        for learned in (pages, pages[:1]):
            assert main_text(pages[0], infer_wrapper(learned)) == "Story 0", start


def test_long_irregular_pages_count_like_others():
    """Made-up pages with too many different parts to align, alone and among short ones."""
    parts = "".join(f"<{'ul><li' if i % 2 else 'div'} class='{chr(97 + i % 26)}{chr(97 + i // 26)}'>Part {i}</{'li></ul' if i % 2 else 'div'}>" for i in range(600))
    long = page("Long", ["Body"], parts)
    assert main_text(PAGES[1], infer_wrapper([*PAGES, long])) == "Title 1 Text number 1 & more Second block"
    marked = [f"<body><div>Notice {i}</div>{parts}<article>Story {i}</article></body>" for i in range(3)]
    assert main_text(marked[0], infer_wrapper(marked)) == "Story 0"


def test_marked_articles_win_over_everything_else():
    html = (
        "<body><header>Site</header><div>Notice</div><article><header><h1>Head</h1></header><p><b>bold<br><p>open"
        "<form>Name <input></form><!-- no --><div class='ad'>Buy</div><ul><li>one<li>two</ul></article><p>after</p>"
    )
    assert main_text(html, infer_wrapper([html])) == "Head bold open one two"
    assert main_text(html, None) == "Head bold open one two" or "Notice" in main_text(html, None)


def test_broken_and_empty_pages(table):
    for html in ("<", "<p", "<script>never ends", "a < b", "</p></div>", "<a href='x>y", "<!-- x", "<div " * 2000):
        main_text(html, infer_wrapper([html]))
    assert main_text("a < b", None) == "a < b"
    assert extract_text(table([], "page_id long, url string, html string")).count() == 0


def test_the_aligned_template_tells_texts_apart_where_names_do_not(monkeypatch):
    """Made-up pages of plain elements: a notice on most of them, and a story that quotes the menu."""
    pages, expected = [], []
    for i in range(8):
        story = [f"Story {i} of <i>many</i>", *["Offers"] * (i == 7)]
        lines = ["Shop", "Offers", *["We like cookies"] * (i > 2), *story, "Call us"]
        pages.append(f"<body>{''.join(f'<div>{line}</div>' for line in lines)}</body>")
        expected.append(" ".join(story).replace("<i>", "").replace("</i>", ""))
    wrapper = infer_wrapper(pages)
    assert [main_text(page, wrapper) for page in pages] == expected
    monkeypatch.setattr(page_wrappers, "align", lambda wrapper, page: wrapper)
    wrapper = infer_wrapper(pages)
    assert [main_text(page, wrapper) for page in pages] != expected
