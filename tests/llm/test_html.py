"""Tests for main-text extraction. All pages and URLs are synthetic."""

import html
import math
import random
import re
from collections import Counter, defaultdict, namedtuple
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import xxhash64

from claimtrail.llm import queries
from claimtrail.llm.dom import Page
from claimtrail.llm.style_tree import extract_main_text
from tests.llm.corpus import (
    create_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
Branch = namedtuple(
    "Branch", "node parts content text_pages importance chars informative main"
)


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>bo</b>ld\n  word<br>on<p>next", ["a bold word on", "next"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>no -->yes",
            ["yes"],
        ),
        (
            "<p title='a>b'>&lt;i&gt; &amp;amp; &#233;&nbsp;x 1 < 2",
            ["<i> &amp; é x 1 < 2"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e</table>",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "<DIV hidden>no</DIV><div style='display: none'><p>no</div><svg><text>no</text></svg>yes",
            ["yes"],
        ),
        ("</b></div>text<script>never closed", ["text"]),
        ("text<a href='never closed", ["text"]),
        pytest.param(
            f"&#{'0' * 5000}65; &#{'1' * 5000}; &#0;",
            ["A \ufffd \ufffd"],
            id="endless_references",
        ),
        pytest.param("<div>" * 30_000 + "deep", ["deep"], id="deep"),
        pytest.param(
            "<li><ul>" + "<b>" * 50_000 + "<li></li>" * 50_000 + "end",
            ["end"],
            id="items_in_deep_markup",
        ),
    ],
)
def test_parses_text_blocks_from_valid_and_malformed_html(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


def extract_marked_article(page: str) -> str:
    blocks = re.split(
        "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n\n".join(
        filter(
            None,
            (" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks),
        )
    )


def test_html_extraction_query_returns_article_text(spark, sample_data):
    expected = []
    for page_id, url, page in read_rows(sample_data, "pages", "page_id", "url", "html"):
        text = extract_marked_article(page)
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.html_extraction(spark, sample_data)) == sorted(
        expected
    )


@pytest.mark.parametrize("use_markup", [False, True])
def test_entropy_detects_boilerplate_without_markup_hints(spark, use_markup):
    rng, rows, expected = random.Random(0), [], []
    for site, num_pages in enumerate([3, 90]):
        notice, footer, sidebar_text, shared_text = (
            generate_text(rng, 25) for _ in range(4)
        )
        articles = [
            [
                generate_text(rng, 6),
                shared_text,
                *(generate_text(rng, 60) for _ in range(rng.randint(1, 5))),
            ]
            for _ in range(num_pages)
        ]
        for page_num, blocks in enumerate(
            [*articles, *articles[:1] * (num_pages // 3), []]
        ):
            menu = "".join(
                f"<a href='/'>{generate_text(rng, 2)}</a> " for _ in range(5)
            )
            sidebar = (
                "".join(f"<div>{sidebar_text} {suffix}</div>" for suffix in "abcd")
                + f"<div>{page_num}</div>"
            )
            body = "".join(f"<p>{block}" for block in blocks)
            page = f"<div>{menu}</div><div>{notice}</div><div><div>{body}</div><div>{sidebar}</div></div>{footer}"
            rows.append(
                (
                    len(rows),
                    f"https://{'Ss'[page_num % 2]}ite{site}.example/{page_num}",
                    page,
                )
            )
            expected.append((len(expected), "\n\n".join(blocks)))
    assert (
        collect_sorted_rows(
            extract_main_text(
                create_df(spark, rows, PAGES_SCHEMA), use_markup=use_markup
            ),
            "page_id",
            "text",
        )
        == expected
    )


@pytest.mark.parametrize(
    "sizes",
    [[990, 10], [998, 2], [3] * 60],
    ids=["one_percent", "two_pages", "sixty_templates"],
)
def test_removes_unmarked_boilerplate_from_rare_templates(spark, sizes):
    rng, rows, expected = random.Random(2), [], []
    for section, num_pages in enumerate(sizes):
        wrapper_class = "x" + "".join(
            chr(ord("a") + digit) for digit in divmod(section, 26)
        )
        menu = generate_text(rng, 8)
        notice = generate_text(rng, 25)
        for _ in range(num_pages):
            article = generate_text(rng, 60)
            page = f"<div class='{wrapper_class}'><div>{menu}</div><div>{article}</div><div>{notice}</div></div>"
            rows.append((len(rows), f"https://hot.example/{len(rows)}", page))
            expected.append((len(expected), article, len(article)))
    assert (
        collect_sorted_rows(
            extract_main_text(create_df(spark, rows, PAGES_SCHEMA)),
            "page_id",
            "text",
            "n_chars",
        )
        == expected
    )


def test_removes_deeply_nested_boilerplate_from_rare_template(spark):
    rng = random.Random(3)
    notice = generate_text(rng, 25)
    articles = [generate_text(rng, 60) for _ in range(300)]
    pages = [
        f"{'<section>' * 3000}<div>{notice}</div><div>{article}</div>"
        for article in articles[:3]
    ]
    pages += [f"<div>{article}</div>" for article in articles[3:]]
    rows = [
        (page_id, f"https://deep.example/{page_id}", page)
        for page_id, page in enumerate(pages)
    ]
    assert collect_sorted_rows(
        extract_main_text(create_df(spark, rows, PAGES_SCHEMA)), "page_id", "text"
    ) == list(enumerate(articles))


def test_falls_back_to_markup_hints_without_site_statistics(spark):
    page = (
        "<header><h1>Site</h1></header><div class='cookieNotice'>Accept</div><div class='layout sidebar-left'>"
        "<article class='post tag-social'><header><h1>Title</h1></header><p>One <a href=x>link</a>.</p>"
        "<div class='ad-slot'>Buy</div><ul><li><a href=y>Two</a></ul><form>Name</form>"
        "<section id=comments><article><p>First!</p></article></section></article>"
        "<aside>More</aside></div><div role=contentinfo>Legal</div>"
    )
    article = "Title\n\nOne link.\n\nTwo"
    long_text = "word " * 400_000
    rows = [
        (1, None, page),
        (None, "http://alone.example", page),
        (2, "", None),
        (3, "http://[", ""),
    ]
    rows += [(4, "//copies.example/a", "<nav>Menu</nav><div>Same</div>")] * 3 + [
        (5, "long.example", long_text)
    ]
    result_df = extract_main_text(
        with_conflicting_columns(create_df(spark, rows, PAGES_SCHEMA))
    )
    expected = [
        (None, article),
        (1, article),
        (2, ""),
        (3, ""),
        *[(4, "Same")] * 3,
        (5, long_text.strip()),
    ]
    assert collect_sorted_rows(result_df, "page_id", "text", "host") == [
        (*row, "host") for row in expected
    ]


def test_title_separates_article_from_unmarked_comments_without_truncating_duplicates(
    spark,
):
    rng, rows, expected = random.Random(1), [], []
    articles = [
        [generate_text(rng, 5), *(generate_text(rng, 50) for _ in range(size))]
        for size in (9, 1, 2, 3, 4, 2, 3)
    ]
    for page_id, (title, *paragraphs) in enumerate([*articles, articles[0]]):
        body = "".join(f"<div class='q'>{paragraph}</div>" for paragraph in paragraphs)
        comments = "".join(
            f"<div class='k'><p>{generate_text(rng, 25)}</p></div>"
            for _ in range(page_id)
        )
        page = f"<div class='a'><h1>Site</h1></div><div class='b'><h1>{title}</h1>{body}</div><div class='c'>{comments}"
        rows.append((page_id, f"http://blog.example/{page_id}", page))
        expected.append((page_id, "\n\n".join([title, *paragraphs])))
    assert (
        collect_sorted_rows(
            extract_main_text(create_df(spark, rows, PAGES_SCHEMA)), "page_id", "text"
        )
        == expected
    )


SITE_TEMPLATES = {
    "sections": (
        "<nav>Home</nav><article><h1>{0}</h1><p>{1}</p><section id='side-effects'><h2>Side effects</h2><p>{2}</p>"
        "</section><h2 id='market-share' class=large>Market share</h2><div class='related-work'>{3}</div>"
        "<div class=comments><p>{4}</div></article>",
        "{0}|{1}|Side effects|{2}|Market share|{3}",
    ),
    "wrapped": (
        "<div class='content-sidebar-wrap'><article><h2>{0}</h2><p>{1}<p>{2}</article><aside>{3}</aside></div>",
        "{0}|{1}|{2}",
    ),
    "form": (
        "<form><nav>Home</nav><div><h2>{0}</h2><p>{1}<p>{2}</div><footer>Legal</footer></form>",
        "{0}|{1}|{2}",
    ),
    "talkative": (
        "<div><h1>{0}</h1></div><div class='comment-thread'><article><p>{1}<p>{2}<p>{3}<p>{4}</article></div>",
        "{0}",
    ),
    "chapters": (
        "<div class='post comments-open'><section>{0}<p>{1}<p>{2}</section><section id='side-effects'>{3}</section>"
        "<div class='ad-leaderboard'>{4}</div></div>",
        "{0}|{1}|{2}|{3}",
    ),
    "unmarked": (
        "<div class='side-by-side'><p>{0}<p>{1}<div id='social-impact'>{2}</div></div>",
        "{0}|{1}|{2}",
    ),
}


def test_misleading_markup_hints_do_not_remove_article_content(spark):
    rng, rows, expected = random.Random(4), [], []
    for (site, (template, article)), num_pages in [
        (site, num_pages) for site in SITE_TEMPLATES.items() for num_pages in (1, 50)
    ]:
        for _ in range(num_pages):
            texts = [generate_text(rng, 12) for _ in range(5)]
            rows.append(
                (
                    len(rows),
                    f"https://{site}{num_pages}.example/",
                    template.format(*texts),
                )
            )
            expected.append(
                (*rows[-1][:2], article.replace("|", "\n\n").format(*texts))
            )
    assert (
        collect_sorted_rows(
            extract_main_text(create_df(spark, rows, PAGES_SCHEMA)),
            "page_id",
            "url",
            "text",
        )
        == expected
    )


def test_style_tree_overrides_markup_and_removes_notices_at_any_frequency(spark):
    rng, rows, expected = random.Random(5), [], []
    notice = generate_text(rng, 25)
    teaser = generate_text(rng, 90)
    for notice_count in (2, 39, 90):
        for page_num in range(100):
            article = generate_text(rng, 60)
            page = f"<article>{teaser}</article><div><div class=widget>{article}</div></div>"
            rows.append(
                (
                    len(rows),
                    f"//{notice_count}.example",
                    page + f"<div>{notice}</div>" * (page_num < notice_count),
                )
            )
            expected.append((len(expected), article))
    assert (
        collect_sorted_rows(
            extract_main_text(create_df(spark, rows, PAGES_SCHEMA)), "page_id", "text"
        )
        == expected
    )
    single_page_df = extract_main_text(
        create_df(spark, [(0, None, rows[0][2])], PAGES_SCHEMA)
    )
    assert collect_sorted_rows(single_page_df, "page_id", "text") != expected[:1]


def test_keeps_article_when_only_boilerplate_varies(spark):
    rng, rows, expected = random.Random(6), [], []
    story = generate_text(rng, 200)
    sites = {
        "copies": [("p", story)] * 3,
        "near": [("p", f"{story} Day {day}.") for day in range(3)],
    }
    sites["section"] = [("div", text) for _, text in sites["near"]] + [
        ("p", generate_text(rng, 200)) for _ in range(9)
    ]
    for site, (tag, text) in [
        (site, article) for site, articles in sites.items() for article in articles
    ]:
        article = f"<article class={tag}><h1>News</h1><div><{tag}>{text}</{tag}></div></article>"
        rows.append(
            (
                len(rows),
                site,
                f"<div class=cookie>{generate_text(rng, 99)}</div>{article}<footer>{generate_text(rng, 99)}",
            )
        )
        expected.append((len(expected), f"News\n\n{text}"))
    assert (
        collect_sorted_rows(
            extract_main_text(create_df(spark, rows, PAGES_SCHEMA)), "page_id", "text"
        )
        == expected
    )


def expected_noise_nodes(site_pages: list[Page]) -> set[int]:
    """Return the noise node IDs of one site, using an in-memory reference style tree."""

    def get_texts(page, box):
        return tuple(block.text for block in page.blocks if block.box is box)

    def count_non_link_chars(page, box):
        return sum(
            len(block.text) - block.linked for block in page.blocks if block.box is box
        )

    def entropy(values):
        return -sum(
            n / len(values) * math.log(n / len(values))
            for n in Counter(values).values()
        )

    distinct_texts = defaultdict(set)
    unique_pages = {}
    nodes = defaultdict(list)
    children = defaultdict(set)
    for page, box in [
        (page, box) for page in site_pages for box in page.boxes if get_texts(page, box)
    ]:
        distinct_texts[box.node].add(get_texts(page, box))
    for page in site_pages:
        boxes = [box for box in page.boxes if get_texts(page, box)]
        main_box = max(
            boxes,
            key=lambda box: count_non_link_chars(page, box)
            * math.log(len(distinct_texts[box.node])),
        )
        unique_pages.setdefault(get_texts(page, main_box), page)
    for page, box in [
        (page, box) for page in unique_pages.values() for box in page.boxes
    ]:
        nodes[box.node].append(
            (box.style, get_texts(page, box), count_non_link_chars(page, box))
        )
        if len(nodes[box.node]) > 1:
            children[box.parent and box.parent.node].add(box.node)

    def score_subtree(node):
        styles, texts, non_link_chars = zip(*nodes[node])
        texts = [blocks for blocks in texts if blocks]
        chars = len("".join(map("".join, texts)))
        novelty = 1
        if len(texts) > 1:
            phrase_counts = Counter(
                p
                for blocks in texts
                for p in {p for b in blocks for p in re.split("[.!?:|·•–—] ", b)}
            )
            effective_counts = math.exp(entropy(texts)), len(texts) * sum(
                1 / n for n in phrase_counts.values()
            ) / len(phrase_counts)
            novelty = math.prod(
                (count - 1) / (len(texts) - 1) for count in effective_counts
            )
        content = novelty * sum(non_link_chars) / max(chars, 1)
        subtrees = [*map(score_subtree, children[node])]
        weighted = [(len(texts), content)] + [
            (len(nodes[s.node]), s.importance) for s in subtrees if s.chars
        ]
        importance = (
            sum(w * value for w, value in weighted) / total
            if (total := sum(w for w, _ in weighted))
            else 1
        )
        if subtrees:
            importance += (
                (1 - 0.9 ** len(set(styles)))
                * entropy(styles)
                / math.log(len(styles))
                * (1 - importance)
            )
        char_totals = chars + sum(s.chars for s in subtrees), chars * content + sum(
            s.informative for s in subtrees
        )
        main = max([(chars * content, content), *(s.main for s in subtrees)])
        return Branch(
            node, subtrees, content, len(texts), importance, *char_totals, main
        )

    def find_noise_nodes(branch, root, in_main_content=False, pruned=False):
        on_main_path = 2 * branch.informative > root.informative
        in_main_content |= on_main_path and all(
            2 * child.informative <= root.informative for child in branch.parts
        )
        is_minor = branch.informative / len(
            nodes[branch.node]
        ) < 0.1 * root.informative / len(unique_pages)
        pruned |= is_minor and branch.importance < root.main[1] * (
            0.5 if in_main_content or on_main_path else 0.75
        )
        noise_nodes = (
            {branch.node}
            if pruned or branch.text_pages > 1 and branch.content < root.main[1] / 2
            else set()
        )
        return noise_nodes.union(
            *(
                find_noise_nodes(child, root, in_main_content, pruned)
                for child in branch.parts
            )
        )

    return find_noise_nodes(root := score_subtree(0), root) if children else set()


def test_style_tree_without_markup_matches_reference_and_extracts_most_articles(
    spark, larger_data
):
    pages_df = spark.read.parquet(f"{larger_data}/pages.parquet")
    pages_by_host, expected = defaultdict(dict), []
    for page_id, url, markup in (
        pages_df.orderBy(xxhash64("html")).select("page_id", "url", "html").collect()
    ):
        pages_by_host[urlsplit(url).hostname][page_id] = Page(markup)
    for site_pages in pages_by_host.values():
        noise_nodes = expected_noise_nodes(list(site_pages.values()))
        for page_id, page in site_pages.items():
            expected.append(
                (
                    page_id,
                    "\n\n".join(
                        block.text
                        for block in page.blocks
                        if block.box.node not in noise_nodes
                    ),
                )
            )
    actual = collect_sorted_rows(
        extract_main_text(pages_df, use_markup=False), "page_id", "text"
    )
    assert actual == sorted(expected)
    articles = {
        (page_id, extract_marked_article(markup))
        for page_id, markup in read_rows(larger_data, "pages", "page_id", "html")
    }
    assert len(articles.intersection(actual)) > 0.9 * len(actual)


def test_empty_input_returns_empty_result(spark):
    assert extract_main_text(create_df(spark, [], PAGES_SCHEMA)).isEmpty()
