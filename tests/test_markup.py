"""The page tree and selectors on hand-written pages, including broken markup,
and the Spark extraction step that runs them inside tasks."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlight.functions.markup import Field, Select, find_all, parse
from ledgerlight.operators.extract import extract

# Made-up product and listing pages for the test.
PAGE = """<html><head><title> Blue &amp; Green Mug </title>
<style>.x{color:red}</style><script>var t = "<span id='price'>$0</span>";</script></head>
<body><h1>Mugs<br>and cups</h1><h1>Second</h1>
<span id="productTitle">
   Blue Mug, 12 oz
</span>
<div class="price box"><span id="price">$12.50</span></div>
<!-- <span id="price">$1.00</span> -->
<ul><li><a class="tapItem result" href="/a?x=1&amp;y=2"><span title="t1">Job A</span></a>
<li><a class="result tapItem" href="/b"><span title="t2">Job <b>B</b></span>
</ul>
</body></html>"""


def test_text_skips_script_style_and_comments():
    root = parse(PAGE)
    assert Field(Select(id="price")).read(root) == "$12.50"
    assert Field(Select(tag="title")).read(root) == " Blue & Green Mug "
    assert Field(Select(tag="h1")).read(root) == "Mugsand cups"


def test_unclosed_elements_end_with_their_parent():
    root = parse(PAGE)
    cards = find_all(root, Select(tag="a", class_token="tapItem"))
    assert [c.attrs["href"] for c in cards] == ["/a?x=1&y=2", "/b"]
    assert [Field(Select(tag="span", has=("title",))).read(c) for c in cards] == ["Job A", "Job B"]


def test_class_exact_differs_from_class_token():
    root = parse('<div class="a b">1</div><div class="a">2</div>')
    assert Field(Select(tag="div", class_exact="a")).read(root) == "2"
    assert Field(Select(tag="div", class_token="a")).read(root) == "1"


def test_missing_or_broken_pages_never_raise():
    for html in (None, "", "<<<", "<div><span>open", "</p></div>text", "<a href='x'"):
        root = parse(html)
        assert Field(Select(id="price")).read(root) is None


def test_extract_emits_page_row_and_card_rows(spark):
    pages = spark.createDataFrame(
        [(1, PAGE), (2, None), (3, "<p>no cards</p>")], "page_id long, html string")
    out = extract(pages, "html", ["page_id"],
                  {"price": Field(Select(id="price"))},
                  card=Select(tag="a", class_token="tapItem"),
                  card_fields={"href": Field(None, attr="href")})
    rows = sorted((r.page_id, r.item, r.price, r.href) for r in out.collect())
    assert rows == [(1, 0, "$12.50", None), (1, 1, None, "/a?x=1&y=2"), (1, 2, None, "/b"),
                    (2, 0, None, None), (3, 0, None, None)]


def test_extract_keeps_no_more_than_a_block_of_pages(spark):
    class MemoryInUse:
        """Reads the memory of the task's Python process instead of the page."""

        def read(self, root):
            with open("/proc/self/statm") as f:
                return str(int(f.read().split()[1]) * 4096)

    pages = spark.range(0, 4000, 1, 1).select(F.col("id").alias("page_id"), F.concat(
        F.lit("<p id='t'><b>"), F.repeat(F.lit("word "), 1400), F.lit("</b>"), F.col("id")).alias("html"))
    texts = list("abcde")
    out = extract(pages, "html", ["page_id"], {n: Field(Select(id="t")) for n in texts} | {"memory": MemoryInUse()})
    memory = F.col("memory").cast("long")
    found = out.agg((F.max(memory) - F.min_by(memory, "page_id")).alias("used"),
                    *(F.count_if(F.col(n) == F.concat(F.repeat(F.lit("word "), 1400), "page_id")).alias(n) for n in texts)).first()
    assert [found[n] for n in texts] == [4000] * 5
    assert found.used < 70 << 20  # all texts together take twice as much


# --- random documents --------------------------------------------------------

TAGS = ("div", "span", "a", "p")
WORDS = st.text(alphabet="ab &<>x", min_size=0, max_size=4)


@st.composite
def trees(draw, depth=0):
    """(tag, attrs, children) with text children; rendered and parsed below."""
    tag = draw(st.sampled_from(TAGS))
    attrs = {}
    if draw(st.booleans()):
        attrs["class"] = " ".join(draw(st.lists(st.sampled_from(["k", "tapItem", "x"]),
                                                min_size=1, max_size=2)))
    if draw(st.booleans()):
        attrs["id"] = draw(st.sampled_from(["price", "t"]))
    n = 0 if depth >= 3 else draw(st.integers(0, 3))
    children = []
    for _ in range(n):
        if draw(st.booleans()):
            children.append(draw(WORDS))
        else:
            children.append(draw(trees(depth=depth + 1)))
    return (tag, attrs, children)


def _escape(text):
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def _render(node):
    if isinstance(node, str):
        return _escape(node)
    tag, attrs, children = node
    attr = "".join(f' {k}="{_escape(v)}"' for k, v in attrs.items())
    inner = "".join(_render(c) for c in children)
    # Line breaks, void elements and comments add nothing to the text.
    return f"<{tag}{attr}>{inner}<br><!-- note --></{tag}>"


def _model_text(node):
    if isinstance(node, str):
        return node
    return "".join(_model_text(c) for c in node[2])


def _model_nodes(node):
    if isinstance(node, str):
        return []
    out = [node]
    for c in node[2]:
        out += _model_nodes(c)
    return out


def _matches(node, sel):
    tag, attrs, _ = node
    if sel.tag is not None and tag != sel.tag:
        return False
    if sel.id is not None and attrs.get("id") != sel.id:
        return False
    if sel.class_token is not None and sel.class_token not in attrs.get("class", "").split():
        return False
    return True


@settings(max_examples=200, deadline=None)
@given(st.lists(trees(), min_size=1, max_size=3))
def test_first_match_text_agrees_with_the_tree(forest):
    html = "<html><body>" + "".join(_render(t) for t in forest) + "</body></html>"
    root = parse(html)
    nodes = [n for t in forest for n in _model_nodes(t)]
    for sel in (Select(id="price"), Select(tag="a", class_token="tapItem"), Select(tag="span"),
                Select(class_token="k")):
        hits = [n for n in nodes if _matches(n, sel)]
        want = _model_text(hits[0]) if hits else None
        assert Field(sel).read(root) == want
        assert len(find_all(root, sel)) == len(hits)
        if hits:
            assert Field(sel, attr="class").read(root) == hits[0][1].get("class")
