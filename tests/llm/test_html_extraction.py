"""Test block classification rules on synthetic HTML pages with hand-written expected main text."""

import itertools

import pytest
from pyspark.sql import functions as F

from riskloom.llm.html_blocks import parse_blocks
from riskloom.llm.html_extraction import _reclassify_by_context, extract_main_text
from tests.llm.corpora import assert_colliding_columns_preserved, add_colliding_columns
from tests.support import get_physical_plan

GOOD_TEXT = (
    "This is one of the stories that we tell, and it goes on for a while in the usual way. "
    * 2
).strip()
BORDERLINE_TEXT = (
    "It is a line of middling length, and it has a few of the small words in it too."
)
NO_STOPWORDS_TEXT = "Widgets gadgets sprockets flanges gaskets grommets brackets washers bearings couplings"
MENU_HTML = "<div><a href=/>Home</a> | <a href=/more>More stories</a></div>"

PAGE_CASES = {
    "null": (None, ""),
    "empty": ("", ""),
    "no markup": (GOOD_TEXT, GOOD_TEXT),
    "only a menu": (MENU_HTML + "<div>Short</div>", ""),
    "short between good": (
        f"<div>{GOOD_TEXT}</div><div>Yes.</div><div>{GOOD_TEXT}</div>",
        f"{GOOD_TEXT}\nYes.\n{GOOD_TEXT}",
    ),
    "short beside bad": (
        f"{MENU_HTML}<div>Log in</div><div>{GOOD_TEXT}</div><div>Share</div>{MENU_HTML}",
        GOOD_TEXT,
    ),
    "heading before good": (
        f"{MENU_HTML}<div>Log in</div><h2>Title</h2><div>By me</div>{GOOD_TEXT}",
        f"Title\nBy me\n{GOOD_TEXT}",
    ),
    "likely between bad": (
        f"<div>{GOOD_TEXT}</div>{MENU_HTML}<div>{BORDERLINE_TEXT}</div>{MENU_HTML}",
        GOOD_TEXT,
    ),
    "likely beside good": (
        f"<div>{GOOD_TEXT}</div><div>{BORDERLINE_TEXT}</div>{MENU_HTML}",
        f"{GOOD_TEXT}\n{BORDERLINE_TEXT}",
    ),
    "nothing better than likely": (
        f"{MENU_HTML}<div>{BORDERLINE_TEXT}</div>{MENU_HTML}",
        BORDERLINE_TEXT,
    ),
    "no stop words": (
        f"<div>{GOOD_TEXT}</div><div>{NO_STOPWORDS_TEXT}</div><div>{GOOD_TEXT}</div>",
        f"{GOOD_TEXT}\n{GOOD_TEXT}",
    ),
    "a link in prose": (f"<p>{GOOD_TEXT} <a href=x>See</a>.</p>", f"{GOOD_TEXT} See."),
    "furniture": (
        f"""<title>{GOOD_TEXT}</title><script>var p = "</p>{GOOD_TEXT}"</script><header>{GOOD_TEXT}</header>
            <div class="cookieNotice">{GOOD_TEXT}</div><div class="post has-sidebar"><p>{GOOD_TEXT}<!-- {GOOD_TEXT} --></div>
            <aside>{GOOD_TEXT}</aside><form>{GOOD_TEXT}</form><p hidden>{GOOD_TEXT}<div id=comments><article>{GOOD_TEXT}</div>
            <footer>{GOOD_TEXT}""",
        GOOD_TEXT,
    ),
    "declared article": (
        f"""<div>{GOOD_TEXT}</div><article><header><h1>Title</h1></header><p><b>{NO_STOPWORDS_TEXT}<br><p class=ad>Buy
            <p>End.{MENU_HTML}</article><div>Next</div>""",
        f"Title\n{NO_STOPWORDS_TEXT}\nEnd.",
    ),
    "named content": (
        f"<div id=main><header>Site</header><div class=post-body>{NO_STOPWORDS_TEXT}</div><div class=comment-content>{GOOD_TEXT}",
        NO_STOPWORDS_TEXT,
    ),
    "terse paragraph": (
        f"<p>{GOOD_TEXT}<p>{NO_STOPWORDS_TEXT}{MENU_HTML}<p>{NO_STOPWORDS_TEXT}",
        f"{GOOD_TEXT}\n{NO_STOPWORDS_TEXT}",
    ),
    "teasers": (
        f"<p>{GOOD_TEXT}</p>{MENU_HTML}<article>Read on</article>{MENU_HTML}",
        GOOD_TEXT,
    ),
    "page in a form": (f"<form>{MENU_HTML}<main>Hello</main></form>", "Hello"),
    "references and space": (
        "<article><p> a&amp;b &lt;i&gt;\n\t&#233;&nbsp;&#x1F600; un<i>broken</i><br>line<br> <br>next</article>",
        "a&b <i> é 😀 unbroken line\nnext",
    ),
    "lists and tables": (
        "<main><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></main>",
        "a\nb\nc\nd\ne",
    ),
    "broken": (
        f"</b></p><![what]><article>a < b &#{'9' * 5000}; c",
        "a < b \N{REPLACEMENT CHARACTER} c",
    ),
    "deep": ("<div>" * 20_000 + GOOD_TEXT, GOOD_TEXT),
    "long": (
        "<article>" + "<p>A." * 20_000 + "<p>" + "word " * 100_000,
        "A.\n" * 20_000 + "word " * 99_999 + "word",
    ),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(name, html) for name, (html, _) in PAGE_CASES.items()] + [
        (None, GOOD_TEXT)
    ] * 2
    return extract_main_text(
        add_colliding_columns(
            spark.createDataFrame(rows, "url string, html string"), "text"
        )
    ).collect()


@pytest.mark.parametrize("name", PAGE_CASES)
def test_extracts_main_text(extracted, name):
    assert [row.text for row in extracted if row.url == name] == [PAGE_CASES[name][1]]


def test_preserves_all_rows_and_columns(extracted):
    assert [
        (row.text, row.n_blocks, row.n_kept) for row in extracted if row.url is None
    ] == [(GOOD_TEXT, 1, 1)] * 2
    assert_colliding_columns_preserved(extracted)


def test_parsed_blocks_include_link_length_and_region():
    assert parse_blocks(
        "<nav><a href=x>one</a> two</nav><article><p><a name=y>three</a>"
    ) == [
        ("one two", 3, "furniture", False),
        ("three", 0, "content", True),
    ]


def test_context_reclassification_matches_reference_neighbour_search(spark):
    def reference_label(labels, index):
        contexts = [f"B{labels[:index]}"[::-1], f"{labels[index + 1 :]}B"]
        neighbours = [context.lstrip("ls")[0] for context in contexts]
        if labels[index] in "GB" or neighbours[0] == neighbours[1]:
            return labels[index] if labels[index] in "GB" else neighbours[0]
        return (
            "G"
            if (labels[index] + contexts[neighbours.index("B")]).lstrip("s")[0] == "l"
            else "B"
        )

    pages = [
        (list(labels),)
        for labels in itertools.product("GBls", repeat=5)
        if "G" in labels
    ]
    result_df = spark.createDataFrame(pages, "labels array<string>").select(
        "*", _reclassify_by_context(F.col("labels"), F.lit("B"))
    )
    for labels, final_labels in result_df.collect():
        assert final_labels[:5] == [
            reference_label("".join(labels), index) for index in range(5)
        ]


def test_pages_are_parsed_once_without_shuffle(spark):
    result_df = extract_main_text(spark.createDataFrame([], "html string"))
    plan = get_physical_plan(result_df)
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and not result_df.collect()
    )
