import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from carveout.llm import cluster
from carveout.llm.extraction import extract_main_text
from carveout.llm.markup import split_into_blocks
from carveout.llm.suffixes import find_shared_substrings, suffix_array
from tests.compare import to_multiset, physical_plan
from tests.llm.corpora import prose, random_sentence

PAGE_SCHEMA = "page_id bigint, url string, html string"

# Synthetic page templates. In the first two, no tag or class separates the article from boilerplate.
FLAT_TEMPLATE = "<body><p>{menu}<p>{advert}<h1>{title}</h1>{body}<p>{notice}</body>"
DIV_TEMPLATE = (
    '<div class="a"><a href="/">{menu}</a></div><div class="b">{advert}</div>'
    '<div class="c"><h1>{title}</h1>{body}<p>{notice}</p></div>'
    '<div class="d"><p>{comment}</p></div>'
)
SEMANTIC_TEMPLATE = (
    '<nav>{menu}</nav><div class="top-ad">{advert}</div><article><header><h1>{title}</h1></header>'
    '{body}<p>{notice}</p><div id="comments">{comment}</div></article><div>{comment}</div>'
)


def make_site(template: str, num_pages: int, adverts: int = 1) -> list[tuple[str, str]]:
    """Return the HTML and expected article text for each page of a synthetic site."""
    rng = random.Random(num_pages)
    site_fields = {"menu": random_sentence(rng, 9), "notice": random_sentence(rng, 14)}
    advert_pool = [random_sentence(rng, 10) for _ in range(adverts)]
    pages = []
    for page_index in range(num_pages):
        title, article = random_sentence(rng, 5), prose(rng, rng.randint(2, 6))
        body = "".join(f"<p>{line}</p>" for line in article.split("\n"))
        page_fields = {
            "advert": advert_pool[page_index % adverts],
            "comment": random_sentence(rng, 8),
        }
        html = template.format(title=title, body=body, **site_fields, **page_fields)
        pages.append((html, f"{title}\n{article}"))
    return pages


def run_extraction(frame, pages_by_host: dict[str, list[tuple[str, str]]], **options):
    pages = [
        (f"https://{host}/", *page)
        for host, host_pages in pages_by_host.items()
        for page in host_pages
    ]
    pages_df = frame(
        [(n, f"{url}{n}", html) for n, (url, html, _) in enumerate(pages)], PAGE_SCHEMA
    )
    results = sorted(extract_main_text(pages_df, **options).collect())
    assert [row.text for row in results] == [article for _, _, article in pages]
    return results


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_is_sorted(tokens):
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert suffix_array(np.array(tokens, np.uint64)).tolist() == expected


@given(
    st.lists(st.lists(st.integers(0, 1), max_size=14), max_size=5), st.integers(1, 4)
)
def test_shared_substrings_match_brute_force(streams, length):
    streams_by_substring = defaultdict(set)
    for stream_id, stream in enumerate(streams):
        for start in range(len(stream) - length + 1):
            streams_by_substring[tuple(stream[start : start + length])].add(stream_id)
    tokens = [token for stream in streams for token in stream]
    stream_ids = np.array(
        [stream_id for stream_id, stream in enumerate(streams) for _ in stream], int
    )
    matches = zip(
        *find_shared_substrings(np.array(tokens, np.uint64), stream_ids, length)
    )
    assert sorted(
        (tuple(tokens[offset : offset + length]), count) for offset, count in matches
    ) == sorted(
        (substring, len(ids))
        for substring, ids in streams_by_substring.items()
        if len(ids) > 1
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p> a\n<b>b</b>c&nbsp;&amp;lt; &#233;<br>d<p>e", ["a bc &lt; é", "d", "e"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul>d<table><tr><td>e<td>f</table>",
            list("abcdef"),
        ),
        (
            '<p>a<span class="ad">x</span><i hidden>y</i><button>z</button> b</p>',
            ["a b"],
        ),
        ("</div></p>1 < 2<![bogus]> &#" + "9" * 5000 + ";", ["1 < 2 \ufffd"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["inline", "unseen", "optional ends", "hidden", "broken", "deep"],
)
def test_splits_html_into_text_blocks(html, texts):
    assert [block.text for block in split_into_blocks(html)] == texts


def test_removes_boilerplate_by_repetition_alone(frame):
    results = run_extraction(frame, {"flat.example": make_site(FLAT_TEMPLATE, 12)})
    assert {(row.repeated_blocks, row.marked_blocks) for row in results} == {(3, 0)}


def test_removes_rotating_adverts_notices_and_comments_but_keeps_republished_articles(
    frame,
):
    div_site = make_site(DIV_TEMPLATE, 30, adverts=6)
    semantic_site = make_site(SEMANTIC_TEMPLATE, 20, adverts=20)
    run_extraction(
        frame,
        {
            "a.example": div_site + div_site[:3],
            "b.example": semantic_site + semantic_site[:3],
        },
    )


@pytest.mark.usefixtures("no_broadcast")
def test_salts_large_host_when_hosts_exceed_broadcast_limit(frame, monkeypatch):
    monkeypatch.setattr(cluster, "MAX_BROADCAST_BYTES", 0)
    pages_by_host = {
        "large.example": make_site(FLAT_TEMPLATE, 240),
        "small.example": make_site(FLAT_TEMPLATE, 12),
    }
    run_extraction(frame, pages_by_host, pages_per_array=100)
    pages_df = frame(
        [(n, "https://large.example/", "") for n in range(240)], PAGE_SCHEMA
    )
    assert "__salt" in physical_plan(extract_main_text(pages_df, pages_per_array=100))


def test_keeps_text_repeated_only_across_hosts_or_within_a_page(frame):
    line = random_sentence(random.Random(1), 20)
    page = (f"<p>{line}</p><div>{line}</div>", f"{line}\n{line}")
    run_extraction(frame, {f"host{n}.example": [page] for n in range(6)})


def test_single_page_host_uses_markup_heuristics(frame):
    article = '<div class="post-header"><h1>{title}</h1></div>{body}'
    templates = [
        f'<form><div class="header">{{menu}}</div>{article}<footer>{{notice}}</footer></form>',
        f'<div class="sidebar-layout">{article}<div class="sidebar">{{advert}}</div></div>',
        "<header><h1>Site</h1></header><main><header><h1>{title}</h1></header>{body}</main>",
        f'<ul><li><a href="/">{{menu}}</a></ul><div>{article}</div><div>{{comment}}</div>',
    ]
    run_extraction(
        frame,
        {f"lone{n}.example": make_site(html, 1) for n, html in enumerate(templates)},
    )


def test_splitting_a_host_does_not_change_results(frame):
    pages_by_host = {"large.example": make_site(DIV_TEMPLATE, 700, adverts=40)}
    split, unsplit = (
        run_extraction(frame, pages_by_host, pages_per_array=limit)
        for limit in (150, 700)
    )
    assert split == unsplit


def test_pages_are_parsed_and_shuffled_once(spark, frame, target):
    rows = [
        (n, "http://a.example", html)
        for n, (html, _) in enumerate(make_site(FLAT_TEMPLATE, 9))
    ]
    frame(rows, PAGE_SCHEMA).write.parquet(target)
    result_df = extract_main_text(spark.read.parquet(target))
    result_df.collect()
    assert (
        physical_plan(result_df).split("== Initial Plan ==")[0].count("ArrowEvalPython")
        == 1
    )


def test_handles_edge_case_pages(frame, cluttered):
    long_text = prose(random.Random(2), 8000)
    duplicate_row = (
        6,
        "http://copies.example",
        f"<nav>menu</nav><article>{'word ' * 30}</article>",
    )
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "not a url", "text"),
        (4, None, "<nav>a</nav>"),
    ]
    rows += [
        (5, "HTTP://me@Long.example:80/", long_text.replace("\n", "<br>")),
        *[duplicate_row] * 5,
    ]
    result_df = extract_main_text(cluttered(frame(rows, PAGE_SCHEMA))).select(
        "page_id", "text"
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (1, ""),
            (2, ""),
            (None, "text"),
            (4, ""),
            (5, long_text),
            *[(6, " ".join(["word"] * 30))] * 5,
        ]
    )
    assert extract_main_text(frame([], PAGE_SCHEMA)).collect() == []
