"""Test main-text extraction on synthetic sites and against the article elements in the pages table."""

import html
import math
import re

import pytest

from coppice.llm import frames, style_tree
from coppice.llm.queries import main_texts
from coppice.llm.style_tree import extract_main_text, site_style_tree
from coppice.runtime import create_local_df
from tests.llm.helpers import (
    LONG_TEXT,
    collect_by_key,
    prose,
    read_table_rows,
    with_conflicting_columns,
)

STANDALONE_PAGES = {
    "<p>a <b>b</b>c\n d</p><p>e<br>f": "a bc d\ne\nf",
    "<P>&lt;b&gt; &amp;amp; &#233;&nbsp;x &bogus; 1 < 2": "<b> &amp; é x &bogus; 1 < 2",
    "<head><title>t</title><style>p{}</style><script>var t='</p><p>x'</script><body>kept<!-- <p>no -->": "kept",
    '<div title="a > b">one</div><ul><li>two<li>three</ul><table><tr><td>4<td>5</table>': "one\ntwo\nthree\n4\n5",
    "<nav>n</nav><header>h</header><p>body</p><form>f</form><div class='cookie-bar'>c</div><footer>f": "body",
    "<div><a href=/a>Home</a> <a href=/b>About</a></div><p>see <a href=/c>this</a> page": "see this page",
    "<p>x<span class=ad>buy <span>it</span> now</span> y<span hidden>z</span>": "x y",
    "<p>out</p><article><header><h1>T</h1></header><p>in</p><aside>a</aside><div id=comments><article>c": "T\nin",
    "<form><div class='with-sidebar'><div><h1>T</h1><p>a long body</p></div><div class=sidebar>s": "T\na long body",
    "<main><h1>T</h1><p>body</p><section class=comments><article>a much longer comment</article>": "T\nbody",
    "<article class='post has-comments tag-social'><p>kept": "kept",
    "<div class=x1>Buy</div><div class=x2><div class=post-header><h1>T</h1></div><p>its body</div>Nice": "T\nits body",
    "<div class=hasSideBar>body<div class=SideBar>s</div><div ID=cookieNotice>c</div><ol id=commentList>c": "body",
    "<div><h1>T</h1><p>body</div><div><h3>2 Comments</h3><p>a remark that is longer than the article": "T\nbody",
    "<article><h1>T</h1><div><h2>Comments</h2>use #</div><div><h2>Leave a reply</h2>x": "T\nComments\nuse #",
    "<div><h4>3 comments</h4><div><h1>T</h1><p>the body of the article": "T\nthe body of the article",
    "<nav>only a menu</nav><article></article>": "",
    "<svg/><p>after</p><script>never closed <p>x": "after",
    "<div>" * 20_000 + "deep" + "</span>" * 20_000 + "<a " * 20_000: "deep",
    f"<p>{LONG_TEXT}": LONG_TEXT,
    "": "",
    None: "",
}


def make_pages_df(spark, rows):
    return create_local_df(spark, rows, "page_id long, url string, html string")


def make_article_lines(page_id):
    return [prose(f"{page_id} {line}", 25) for line in range(2 + page_id % 4)] + [
        "A line that every article repeats."
    ]


def make_unmarked_page(page_id, body=None):
    """Build a page with no semantic tags or class names to distinguish boilerplate from the article."""
    paragraphs = "".join(
        f"<p>{line}</p>" for line in body or make_article_lines(page_id)
    )
    offer = "<div class=q0>Our offer of the week</div>" * (page_id % 2)
    return (
        f"{offer}<div>The Daily Example, {prose('motto', 60)}</div><div><div class=q1>{paragraphs}"
        f"<div class=q2>Tell a friend</div></div><div class=q3><p>About us</p><p>{prose('about', 80)}</p></div></div>"
        f"<div>Visitor {page_id * 31} since 1999</div>"
    )


def test_style_tree_alone_removes_per_host_boilerplate(spark, monkeypatch):
    rows = [
        (n, f"https://Example.org:80/{n}", make_unmarked_page(n)) for n in range(12)
    ]
    rows += [
        (n, f"//other.org/{n}", f"<div>{prose(n, 30)}</div><div>Other's footer</div>")
        for n in range(20, 25)
    ]
    expected = {
        n: "\n".join(make_article_lines(n)) if n < 20 else prose(n, 30)
        for n, _, _ in rows
    }
    for use_markup, broadcast_bytes in ((False, 1 << 20), (True, -1)):
        monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
        texts = collect_by_key(
            extract_main_text(make_pages_df(spark, rows), use_markup=use_markup),
            "page_id",
        )
        assert {key: row.text for key, row in texts.items()} == expected


def test_removes_rare_template_on_large_host(spark):
    rows = [(n, "http://a.org", make_unmarked_page(n)) for n in range(12)]
    rows += [
        (n, "http://a.org", f"<section>{prose(n, 30)}</section><center>Footer</center>")
        for n in range(12, 1212)
    ]
    texts = collect_by_key(extract_main_text(make_pages_df(spark, rows)), "page_id")
    assert (
        sum(texts[n].text == "\n".join(make_article_lines(n)) for n in range(12)) == 12
    )
    assert all(texts[n].text == prose(n, 30) for n in range(12, 1212))


def test_looks_up_nodes_per_page_for_host_with_many_templates(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    page_ids = range(3 * style_tree.LISTED_NODES + 3)
    rows = [
        (
            n,
            "http://a.org",
            f"<p>{prose(n, 30)}</p><div class=q{n // 3:x}>Our motto</div>",
        )
        for n in page_ids
    ]
    rows += [
        rows[0],
        *(
            (-n, "http://b.org", f"<p>{prose(-n, 30)}</p><div>Our motto</div>")
            for n in range(1, 5)
        ),
    ]
    actual = (
        extract_main_text(make_pages_df(spark, rows), use_markup=False)
        .select("page_id", "text")
        .collect()
    )
    assert sorted(actual) == sorted((n, prose(n, 30)) for n, _, _ in rows)


def test_importance_and_peak_propagate_to_root_of_deep_tree(spark):
    nested_divs = "".join(f"<div id=q{depth}>same" for depth in range(10))
    rows = [
        (n, "http://a.org", f"{nested_divs}<p>{letter * 4}")
        for n, letter in enumerate("abc")
    ]
    nodes = collect_by_key(site_style_tree(make_pages_df(spark, rows)), "label")
    expected = 1.0
    for height, depth in enumerate(reversed(range(10)), 1):
        expected *= 0.9 * height / (height + 1)
        assert nodes[f"div q{depth}"].importance == pytest.approx(expected)
    assert {node.peak for node in nodes.values()} == {1}


def test_importance_is_entropy_with_page_count_as_log_base(spark):
    def make_page(n):
        inner = "<p>same</p>" if n < 6 else "<ul>same</ul>"
        letter = "ab"[n % 2]
        return f"<div id=fixed>same</div><div id=own>{prose(n, 9)}</div><div id=two>{letter}</div><div id=x>{inner}"

    nodes = collect_by_key(
        site_style_tree(
            make_pages_df(spark, [(n, "http://a.org", make_page(n)) for n in range(8)])
        ),
        "label",
    )
    assert [
        nodes[f"div {name}"].content for name in ("fixed", "own", "two")
    ] == pytest.approx([0, 1, 1 / 3])
    assert nodes["div x"].presentation == pytest.approx(
        -0.75 * math.log(0.75, 8) - 0.25 * math.log(0.25, 8)
    )
    assert nodes["div x"].importance == pytest.approx(
        0.19 * nodes["div x"].presentation + 0.81 * 0.25
    )


def test_prebuilt_tree_cleans_new_pages_and_duplicate_pages_keep_text(spark):
    tree = site_style_tree(
        make_pages_df(
            spark, [(n, "http://a.org/", make_unmarked_page(n)) for n in range(8)]
        )
    )
    new_pages_df = make_pages_df(
        spark, [(9, "http://a.org", make_unmarked_page(9, ["New"]))]
    )
    assert extract_main_text(new_pages_df, tree).first().text == "New"
    article = "<article><div><p>Same text</div><ul><li>1"
    duplicates = [
        (n, "http://b.org", f"<div>{prose(n, 9)}</div>{article}") for n in range(5)
    ]
    duplicates += [(n, "http://c.org", "<div>Same text</div>1") for n in range(5)]
    assert {
        row.text
        for row in extract_main_text(make_pages_df(spark, duplicates)).collect()
    } == {"Same text\n1"}


def test_handles_edge_case_pages_and_rows(spark):
    rows = [
        (n, [None, "", f"http://host{n}.org"][n % 3], page)
        for n, page in enumerate(STANDALONE_PAGES)
    ]
    rows += [rows[0], (None, "no url", "<p>no id")]
    expected = [(*row[:2], STANDALONE_PAGES.get(row[2], "no id")) for row in rows]
    actual = extract_main_text(
        with_conflicting_columns(make_pages_df(spark, rows))
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


def test_query_returns_article_text_for_each_page(spark, medium_dir):
    rows = collect_by_key(main_texts(spark, medium_dir), "page_id")
    for page in read_table_rows(medium_dir, "pages"):
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert rows.pop(page["page_id"])[1:] == (page["url"], text, len(text))
    assert not rows
