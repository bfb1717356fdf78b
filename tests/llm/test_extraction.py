"""Tests for main text extraction. The inline HTML pages are synthetic, and some are deliberately malformed."""

import html
import re

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.made_up import (
    create_dataframe,
    are_columns_preserved,
    prose,
    read_rows,
    with_conflicting_columns,
)
from ticketlake.llm.extraction import (
    PRIOR_PLACE_RATES,
    PRIOR_RATES,
    Extractor,
    find_max_subarray,
    label_by_markup,
)
from ticketlake.llm.queries import page_main_text
from ticketlake.llm.tables import read_table

FIRST, SECOND, OTHER = (" ".join(prose(seed, 60).split()) for seed in range(3))
LINKS_HTML = "<ul>" + '<li><a href="/x?a>b">Some link</a>' * 30 + "</ul>"
LONG_PAGE_PARAGRAPHS = [f"Paragraph {number}." for number in range(20_000)]

CASES = [
    (None, ""),
    ("", ""),
    (f"<title>Name</title><nav>{LINKS_HTML}</nav><footer>{OTHER}</footer>", ""),
    ("bare  text", "bare text"),
    (
        "<p>1 &lt; 2 &amp;amp; caf&eacute;&#33; &#x1F600; a < b",
        "1 < 2 &amp; café! 😀 a < b",
    ),
    ("<p>un<b>bro</b>ken<br>line", "unbroken line"),
    (
        f"<![odd[ x ]]><p>a &#{'9' * 5000}; b</i></div><!-- <p>no</p> --><script>'</p><p>no'",
        "a \ufffd b",
    ),
    (
        f"<body class='has-sidebar'><header><h1>Site</h1></header><div id='cookieNotice'><p>{OTHER}</div>"
        f"<article><header><h1>Title</h1></header><div class='share-bar'>{LINKS_HTML}</div><p>{FIRST}"
        f"<p class='ad'>Buy<p hidden>No<p>See <a href='/'>this</a>.<aside>{OTHER}</aside><ul><li>One<li>Two</ul>"
        f"<form><label>Mail</label><input></form><div>End.</div><section class='comments'><article><p>{OTHER}"
        f"</article></section></article><div><p>{OTHER}</p></div>",
        f"Title\n\n{FIRST}\n\nSee this.\n\nOne\n\nTwo\n\nEnd.",
    ),
    (
        f"<div>{LINKS_HTML}</div><div><h2>Plain title</h2><p>{FIRST}</p>\n<p>{SECOND}</p></div>"
        f"<div>{LINKS_HTML}</div><div>Bye</div>",
        f"Plain title\n\n{FIRST}\n\n{SECOND}",
    ),
    (
        f"<form id='page'><div class='layout sidebar-right'><div>{LINKS_HTML}</div><article class='category-social'>"
        f"<header><h1>Title</h1></header><p>{FIRST}<p class='ad'>Buy<p>{SECOND}</article>"
        f"<div class='related'><article><h1>Teaser</h1><p>{OTHER}</article></div></div></form>",
        f"Title\n\n{FIRST}\n\n{SECOND}",
    ),
    (
        f"<aside><article><h1>Teaser</h1><p>{OTHER}</article></aside><article><p>{FIRST}</article>",
        FIRST,
    ),
    (f"<p>left one</p>{'<div></div>' * 9}<p>right one</p>", "left one"),
    (
        f"<article><p><b>{'<p><b>'.join(LONG_PAGE_PARAGRAPHS)}",
        "\n\n".join(LONG_PAGE_PARAGRAPHS),
    ),
]


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    indices = range(len(scores) + 1)
    assert sum(scores[find_max_subarray(scores)]) == max(
        sum(scores[start:end]) for start in indices for end in indices
    )


def test_query_extracts_exact_article_text(spark, small_dir):
    extracted = {row.page_id: row for row in page_main_text(spark, small_dir).collect()}
    for page in read_rows(small_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", x)).split())
                    for x in blocks
                ),
            )
        )
        assert extracted[page["page_id"]] == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )


def test_learned_and_prior_weights_handle_edge_cases_and_unseen_layouts(
    spark, tiny_dir
):
    pages_df = with_conflicting_columns(
        create_dataframe(spark, CASES + CASES[:5], "html string, expected string"),
        "text",
    )
    for extractor in (
        Extractor.fit(label_by_markup(read_table(spark, tiny_dir, "pages"))),
        Extractor(),
    ):
        rows = extractor.with_text(pages_df).collect()
        assert [row.text for row in rows] == [
            text for _, text in CASES + CASES[:5]
        ] and are_columns_preserved(rows)
        for unit_type in PRIOR_RATES:
            assert all(
                (extractor.unit_score(unit_type, context) < 0)
                == unit_type.startswith("<")
                for context in PRIOR_PLACE_RATES
            )


def test_fit_learns_layout_that_priors_misclassify(spark):
    def make_page(seed):
        content = prose(seed, 40).replace("\n", " ")
        return (
            f"<blockquote>{prose(seed + 100, 50)}</blockquote><table><tr><td>{content}</td></tr></table>",
            content,
        )

    train_df = create_dataframe(
        spark,
        [*map(make_page, range(40)), (None, None), ("<p>a", "absent")],
        "html string, content string",
    )
    test_df = create_dataframe(
        spark, list(map(make_page, range(50, 55))), "html string, content string"
    )
    assert Extractor().with_text(test_df).filter("text = content").count() == 0
    assert (
        Extractor.fit(train_df).with_text(test_df).filter("text = content").count() == 5
    )


def test_fit_samples_from_deduplicated_labelled_pages(spark):
    labelled = [(f"<article><p>word{number}</p></article>",) for number in range(120)]
    unlabelled = [(f"<div>word{number}</div>",) for number in range(4000)]
    train_df = label_by_markup(
        create_dataframe(
            spark, labelled + unlabelled + labelled[:1] * 2000, "html string"
        )
    )
    assert 20 <= Extractor.fit(train_df, sample_size=40).counts["in p"][0] <= 80
    assert Extractor.fit(train_df, sample_size=500).counts["in p"] == (120, 0)
