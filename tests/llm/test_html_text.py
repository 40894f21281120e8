"""Main text of small invented pages."""

from __future__ import annotations

import pytest

from autostar.llm.html_text import extract_main_text, main_text

LONG = "Plain words make up this sentence, and it goes on for a while without any link at all. "
NAV = "<nav><ul><li><a href='/a'>Home</a><li><a href='/b'>News</a></ul></nav>"


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (None, ""),
        ("", ""),
        ("<html><body></body></html>", ""),
        ("no markup &amp; 2 < 3", "no markup & 2 < 3"),
        (f"<body>{NAV}<div class='ad'>Buy</div><article><h1>Ti&shy;tle</h1><p><b>A<br>b<p>c  d\n</article><footer>f</footer>", "Ti\xadtle A b c d"),
        (f"<body><header>Site</header>{NAV}<article><header><h1>T</h1></header><p>x</p><section id=comments><p>{LONG}</p></section></article>", "T x"),
        (f"<div id=page><div class=top-menu><a>m</a></div><div><h2>Head</h2><p>{LONG}<a href=x>link</a>.</p><p>{LONG}</p></div>"
         f"<div>{'<a href=q>More about it</a> ' * 9}</div></div>", f"Head {LONG}link. {LONG}".strip()),
        (f"<script>if (a<b) '</p>'</script><style>p{{}}</style><p>{LONG}</p><!-- <p>no</p> --><form><p>{LONG}</p></form>", LONG.strip()),
        ("<article><p>one<script>x</script>two<span>three</span></p><ul><li>four<li>five</ul><p title='a>b'>six</p></article>", "onetwothree four five six"),
        ("<article><p>cut off <a href='", "cut off"),
        ("<article><table><tr><td>1<td>2<tr><td>3</table><div hidden>no</div><div style='display: none'>no</div></article>", "1 2 3"),
    ],
)
def test_main_text(source, text):
    assert main_text(source) == text


@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "div class=with-comments", "div class='sidebar-right'", "form id=aspnetForm"])
@pytest.mark.parametrize("article", ["article", "main", "div"])
def test_wrappers_of_the_article(wrapper, article):
    side = f"<div class=sidebar><p>Other words</p></div><div id=comments><p>{LONG * 5}</p></div>"
    end = wrapper.split()[0]
    page = f"<body><{wrapper}>{NAV}<{article}><p>{LONG}</p><p>{LONG}</p></{article}>{side}</{end}></body>"
    assert main_text(page) == (LONG * 2).strip()
    for outer in ("article", "main"):
        assert main_text(f"<{outer}><h1>T</h1><{wrapper}><p>{LONG}</p></{end}></{outer}>") == f"T {LONG}".strip()


@pytest.mark.parametrize("other", ["div class=sidebar", "form", "div class='widget menu'", "div role=complementary"])
@pytest.mark.parametrize("article", ["article", "main", "div", "section"])
def test_other_parts_longer_than_the_article(other, article):
    end = other.split()[0]
    page = f"<body>{NAV}<{article}><p>{LONG}</p></{article}><{other}>{f'<p>{LONG}</p>' * 9}</{end}></body>"
    assert main_text(page) == LONG.strip()
    short = f"<body><{other}>{f'<p>{LONG}</p>' * 9}</{end}><main><p>Few words.</p></main></body>"
    assert main_text(short) == "Few words."


def test_very_long_and_deep_pages():
    assert main_text("<div>" * 20000 + "deep") == "deep"
    assert len(main_text("<article>" + f"<p>{LONG}</p>" * 20000)) == len(LONG) * 20000 - 1


def test_table(spark):
    rows = [(1, "u", "<p>é 漢</p>", "x"), (1, "u", "<p>é 漢</p>", "x"), (2, None, None, None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(map(tuple, extract_main_text(table).collect()))
    assert got == [(1, "u", "é 漢", 3), (1, "u", "é 漢", 3), (2, None, "", 0)]
    assert extract_main_text(table.limit(0)).count() == 0
