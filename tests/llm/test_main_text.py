"""Tests for main-text extraction on synthetic HTML pages with common layouts."""

from __future__ import annotations

import random

import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from threadlake.llm.main_text import extract_main_text, main_text

LAYOUTS = {
    "semantic tags": """<header><h1>Site</h1>{note}</header><nav>{menu}</nav><main><article>
        <header>{title}</header>{body}<div class="ad-slot">{note}</div><footer>{note}</footer>
        <section id="comments">{comments}</section><article>{comments}</article></article></main>
        <aside><p>{note}</aside><form><label>{note}<input></label></form><footer>{note}""",
    "named classes": """<div id="cookieNotice">{note}</div><div class="content-sidebar-wrap">
        <div class="menu">{menu}</div><div class="post has-comments">{title}
        <div class="entry">{body}</div></div><div class="sidebar"><p>{note}</div></div>
        <div class="site-footer">{note}</div>""",
    "meaningless classes": """<div class="a1">{menu}</div><div class="b2">{note}</div>
        <div class="c3"><div class="d4">{title}{body}</div><div class="e5"><h3>More</h3>{menu}
        <p>{note}</p></div></div><div class="f6">{comments}</div><div class="g7">{note}</div>""",
    "no names at all": """<div><div><p>{note}</p></div><div>{menu}</div><div>{title}{body}</div>
        <div><h3>More</h3><p>{note}</p><p>{note}</p></div><div>{note}</div></div>""",
    "layout table": """<table><tr><td colspan=2>{note}<tr><td class="l">{menu}<td>{title}{body}
        <tr><td colspan=2>{note}</table>""",
    "page in a form": """<form><div>{menu}</div><div id="x">{title}{body}</div></form>""",
    "bare body": """<div>{note}</div>{menu}{title}{body}<div class="z">{note}</div>""",
    "sections": """<div class="m">{menu}</div><main>{title}<section id="intro">{start}</section>
        <section id="more">{rest}</section></main><div class="c">{comments}</div>""",
    "split by an advert": """<div class="w">{title}<div class="t1">{start}</div>
        <div class="ad">{note}</div><div class="t2">{rest}</div></div><div class=f>{note}</div>""",
    "labels and properties": """<article>{title}{start}<div aria-label="Advertisement">{note}</div>
        <div aria-hidden="true">{note}</div>{rest}<div itemprop="comment">{note}</div></article>""",
    "names written together": """<div class="b"><div class="topnav">{note}</div>{title}{start}
        <div class="adbox">{note}</div><span class="ad">{note}</span>{rest}
        <div class="commentlist"><p>{note}</p></div></div>""",
    "unnamed boxes in the article": """<article>{title}{start}<div class="q"><h3>More</h3>{menu}
        </div>{rest}<div class="c"><h3>Your say</h3>{comments}</div></article>""",
    "rows of links": """<div class="b"><p><a href=1>Home</a> &gt; <a href=2>News</a></p>{title}
        {body}<p><a href=1>Previous story</a> | <a href=2>Next story</a></p></div>""",
    "site name as a title": """<div class="t"><h1>Site</h1><p>{note}</p></div><div class="a">{menu}
        </div><div class="b">{title}{body}</div><div class="c">{comments}</div>""",
}


@pytest.mark.parametrize("seed", range(5))
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout, seed):
    rng = random.Random(seed)

    def generate_line(num_words: int) -> str:
        return " ".join(generate_text(rng, num_words).split()) + "."

    lines = [
        generate_line(num_words)
        for num_words in (5, 70, 1, 3, 90, 2, 2, 8, 1, 1, 50, 2)
    ]
    body = (
        "<p>{}<p>{}<h2>{}</h2><p>{}</p><ul><li>{}<li>{}</ul><blockquote><p>{}</blockquote>"
        "<table><tr><td>{}<td>{}</table><p>{}</p><p><a href=x>{}</a></p>"
    ).format(*lines[1:])
    menu = (
        "<ul>"
        + "".join(f"<li><a href=/{i}>{generate_line(3)}</a>" for i in range(30))
        + "</ul>"
    )
    comments = "".join(
        f"<div class=k><b>Name</b><p>{generate_line(25)}</p></div>" for _ in range(30)
    )
    start = body[: body.index("<h2>")]
    rest = body[body.index("<h2>") :]
    template_fields = {
        "menu": menu,
        "comments": comments,
        "note": generate_line(15),
        "start": start,
        "rest": rest,
    }
    page = LAYOUTS[layout].format(
        title=f"<h1>{lines[0]}</h1>", body=body, **template_fields
    )
    assert main_text(
        f"<html><head><title>Site</title></head><body>{page}"
    ) == "\n".join(lines)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#x1F600; &amp;amp; &am", "a&b <i> é😀 &amp; &am"),
        (
            "<p> one\n\t two&nbsp; th<b>r</b>ee <p><b>four<br>five<p>",
            "one two three\nfour\nfive",
        ),
        (
            "<p>a<script>x='</p>'</script><!-- <p>c --><style>p{}</style>b</p></div>",
            "ab",
        ),
        ("<p>seen<span hidden>no</span></p><p style='display: none'>no</p>", "seen"),
        ("<p>same</p><p>same</p>", "same\nsame"),
        ("<nav>Home</nav><footer>All rights reserved, of course.</footer>", ""),
        (
            "<div>Buy now, it is cheap and new.</div><article><h1>Hi</h1><p>A</article>",
            "Hi\nA",
        ),
        ("no markup at all", "no markup at all"),
        ("<![if x]><p>1 < 2<![unknown[ ]]><a href='", "1 < 2"),
    ],
)
def test_markup_rules(html, text):
    assert main_text(html) == text


def test_prefers_short_article_after_title_over_longer_comments():
    long_text = " ".join(generate_text(random.Random(0), 30).split())
    comments = f"<div class=b><p>{long_text}</div>" * 9
    article = "<div class=a><h1>Title</h1><p>One short sentence, and no more.<p>Or two, or three."
    assert main_text(f"{article}</div>{comments}").startswith("Title\nOne short")


def test_treats_plain_divs_as_paragraphs():
    lines = [
        " ".join(generate_text(random.Random(0), num_words).split())
        for num_words in (80, 1, 40)
    ]
    article = "".join(f"<div>{line}</div>" for line in lines)
    assert main_text(
        f"<div>Enter.</div><div>{article}</div><div>Legal.</div>"
    ) == "\n".join(lines)


def test_keeps_sibling_blocks_with_matching_wrappers():
    long_text = " ".join(generate_text(random.Random(0), 80).split())
    parts = [
        f"<p>{long_text}</p>",
        "<ul><li>An item</ul>",
        "<blockquote>Quoted</blockquote>",
    ]
    page = "".join(f"<div class=block>{part}</div>" for part in parts)
    assert main_text(f"<div>{page}</div>") == f"{long_text}\nAn item\nQuoted"


def test_excludes_tagline_above_menu():
    tagline, long_text = (
        " ".join(generate_text(random.Random(0), num_words).split())
        for num_words in (25, 100)
    )
    header = (
        f"<div class=t><h1>Site</h1><p>{tagline}</div><ul><li><a href=/>Home</a></ul>"
    )
    assert (
        main_text(f"{header}<div class=b><h2>Title</h2><p>{long_text}</div>")
        == f"Title\n{long_text}"
    )


def test_keeps_speaker_turns_when_article_is_a_transcript():
    turns = "<div class=turn><b>Name</b><p>Some words, and more.</p></div>" * 3
    text = main_text(f"<article><h1>Talk</h1>{turns}</article>")
    assert text == "Talk" + "\nName\nSome words, and more." * 3


def test_keeps_labeled_code_blocks_and_code_comments():
    code_blocks = (
        "<div class=code><div>shell</div><pre>ls <i class=comment># all</i></pre></div>"
        * 2
    )
    text = main_text(f"<article><h1>How</h1><p>Like this.</p>{code_blocks}</article>")
    assert text == "How\nLike this." + "\nshell\nls # all" * 2


@pytest.mark.parametrize("tag", ["article", "main", "div"])
@pytest.mark.parametrize(
    ("part", "heading"),
    [
        ('<section id="discussion"><h2>{}</h2><p>{}</p></section>', "4. Discussion"),
        ('<section id="side-effects"><h2>{}</h2><p>{}</p></section>', "Risks"),
        (
            '<section class="related-work"><h2>{}</h2><p>{}</p></section>',
            "Related work",
        ),
        ('<h2 id="market-share">{}</h2><p>{}</p>', "Market share"),
    ],
)
def test_keeps_article_sections_with_boilerplate_keywords_in_id_or_class(
    tag, part, heading
):
    long_text = " ".join(generate_text(random.Random(0), 60).split())
    widgets = "".join(
        f'<div class="{class_name}"><h3>Newsletter</h3><p>Read on, and on.</p></div>'
        for class_name in ("share-buttons", "related-posts", "wide newsletter")
    )
    comments = (
        '<section id="comments"><h2>2 Comments</h2><ul><li>Nice.<li>Yes.</ul></section>'
    )
    page = f"<{tag}><h1>Title</h1><p>{long_text}</p>{part.format(heading, long_text)}{widgets}{comments}</{tag}>"
    sidebar = (
        f'<div class="blog-sidebar"><p>{long_text * 9}</p></div>'
        if tag != "div"
        else ""
    )
    assert main_text(page + sidebar) == f"Title\n{long_text}\n{heading}\n{long_text}"


def test_spark_extraction_handles_edge_case_long_and_deeply_nested_pages(spark):
    long_page = "<p>Some words." * 50_000
    nested_page = "<div><b>" * 30_000 + "Deep." + "</i>" * 30_000
    pages_df = corpus(
        spark, [None, "", "<p>a", "<p>a", long_page, nested_page]
    ).withColumnRenamed("text", "html")
    extracted_df = extract_main_text(
        with_conflicting_columns(pages_df, "text", "n_chars")
    )
    assert_conflicting_columns_preserved(extracted_df)
    expected_texts = ["", "", "a", "a", "\n".join(["Some words."] * 50_000), "Deep."]
    actual = {
        doc_id: (row["text"], row["n_chars"])
        for doc_id, row in collect_by_id(extracted_df).items()
    }
    assert actual == {
        doc_id: (text, len(text)) for doc_id, text in enumerate(expected_texts)
    }
