from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from placewise.llm import queries
from placewise.llm.crf import ChainModel, SequenceBatch
from placewise.llm.html_blocks import Page
from placewise.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    generate_synthetic_pages,
    predict_main_texts,
)
from placewise.llm.html_features import extract_page_features
from placewise.llm.html_layouts import generate_labelled_page
from tests.llm.building import preserves_conflicting_columns, prose, table

SCHEMA = "page_id bigint, html string"
A, B, C, D = (f"{prose(45, n).capitalize()}." for n in range(4))
MENU = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/a>About us</a></ul>"
)

# Hand-written synthetic pages, independent of the layouts used to train the model.
PAGES = [
    f"""<header><h1>The Daily</h1><nav>{MENU}</nav></header><div id=cookieNotice>We use cookies on this site.</div>
    <main><article><header><h1>Big news</h1></header><p>{A}<div class="ad ad--inline">{C}</div><h2>More</h2><p>{B}</p>
    </article><section id=comments><h3>2 comments</h3><article><p>{C}</article><article><p>{D}</article></section>
    </main><aside><p>{D}</aside><footer>All rights reserved.</footer>""",
    f"""<div id=top><div class=logo>The Daily</div><div class=menu>{MENU}</div></div><div class=with-sidebar>
    <div class=post><h1>Big news</h1><p>{A}</p><h2>More</h2><p>{B}</p></div><div class=sidebar><p>{C}</p></div>
    <div class=comments><div class=comment><p>{D} {C} {D}</p></div></div></div><div id=footer><p>{C}</p></div>""",
    f"""<table><tr><td>{MENU}<td><h1>Big news</h1><p>{A}<h2>More</h2><p>{B}</table>
    <div><a href=/i>Imprint</a> &copy; The Daily</div>""",
    f"<form id=all><div class=x1>{MENU}</div><div class=x2><h1>Big news</h1><p>{A}<h2>More</h2><p>{B}</div></form>",
    f"""<header>The Daily</header><div class=k1><h1>Big news</h1><p>{A}<h2>More</h2><p>{B}</div>
    <div class=k2><h3>Comments (2)</h3><div class=k3><b>ann</b><p>{C}</div><div class=k3><b>bo</b><p>{D}</div></div>""",
    f"<h1>Big news</h1><p>{A}<h2>More</h2><p>{B}",
]

COMMENTS_HTML = "".join(
    f"<div class=comment><b>reader{n}</b><p>{prose(70, 10 + n)}.</p></div>"
    for n in range(5)
)


def make_news_page(
    article_body=f"<p>{A}</p><p>{B}</p>", names="", around="", comments=COMMENTS_HTML
):
    article = f'<article class="{names}"><h1>Big news</h1>{article_body}</article>'
    article = f'<div class="{around}">{article}</div>' if around else article
    main = f"<main>{article}<section id=comments>{comments}</section></main>"
    return f"<body><header>The Daily<nav>{MENU}</nav></header>{main}<footer>All rights reserved.</footer></body>"


# Synthetic pages with misleading class, ID or tag names, each paired with the blocks expected after the headline.
MISLEADING_PAGES = [
    *(
        (make_news_page(names=classes), [A, B])
        for classes in ("post category-legal", "post tag-social-media", "topic-cookies")
    ),
    *(
        (make_news_page(around=classes), [A, B])
        for classes in ("content has-sidebar", "no-ads menu-open", "commentsEnabled")
    ),
    *(
        (
            make_news_page(
                f'<div class="{classes}"><p>{A}</p><p>{B}</p></div>', comments=comments
            ),
            [A, B],
        )
        for classes, comments in product(
            ("article-body paywall", "subscriber-only", "js-share-text"),
            ("", COMMENTS_HTML),
        )
    ),
    *(
        (
            make_news_page(
                f"<p>{A}</p><p>{B}</p><section id={section_id}>{heading}<p>{C}</p></section>"
            ),
            [A, B, *heading_blocks, C],
        )
        for section_id in (
            "side-effects",
            "history",
            "legal-status",
            "search-for-survivors",
            "popular_culture",
        )
        for heading, heading_blocks in (("", []), ("<h2>More</h2>", ["More"]))
    ),
    *(
        (make_news_page(f"<p>{A}</p>{boilerplate}<p>{B}</p>"), [A, B])
        for boilerplate in (
            '<span class="advert">Buy our fine shoes at half price.</span>',
            '<ins class="ad"><ins>Buy</ins> our fine shoes at half price.</ins>',
            '<cookie-notice class="cookie notice">We use cookies to count our readers.</cookie-notice>',
            "<promo-box><p>Buy our fine shoes at half price.</promo-box>",
        )
    ),
    (
        make_news_page(f"<p>{A}</p><div><span class=notice>Mind:</span> {B}</div>"),
        [A, f"Mind: {B}"],
    ),
]


def paragraphs(seed):
    return [
        f"{prose(word_count, seed + word_count)}."
        for word_count in (2, 9, 20, 35, 60, 110)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, "<p>".join(paragraphs(n))) for n in range(40)]
    return fit_extractor(
        generate_synthetic_pages(
            table(spark, [*rows, (None, None), (50, ""), (51, A * 20_000)], SCHEMA)
        )
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<P>a <b>b</b>c<BR>d\n e<p>f</div></p>g", ["a bc d e", "f", "g"]),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x41; &am 1 < 2", ["<b> &amp; éA &am 1 < 2"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        (
            "<div hidden><div>a</div>b</div>c<p style='display: none'>d<p>e<svg><text>f</text></svg>",
            ["c", "e"],
        ),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul><p>e<a href='", ["a", "b", "c", "d", "e"]),
        ("a<script>never closed<p>b", ["a"]),
        pytest.param(
            f"&#{'9' * 5_000};", ["\N{REPLACEMENT CHARACTER}"], id="endless reference"
        ),
    ],
)
def test_parses_malformed_html_like_a_browser(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


def test_crf_decoding_and_loss_match_brute_force():
    rng = np.random.default_rng(0)
    crf = ChainModel(rng.normal(size=9), rng.normal(size=(2, 2, 2)))
    labels, transition_types = rng.integers(2, size=(2, 9))
    batch = SequenceBatch(
        np.array([5, 0, 1, 3]),
        transition_types,
        np.arange(9),
        np.arange(9),
        np.arange(1, 10),
    )
    expected_labels, expected_loss = [], 0
    for start, end in pairwise([0, 5, 6, 9]):
        scores = {
            path: crf.weights[start:end] @ path
            + crf.transitions[
                transition_types[start + 1 : end], path[:-1], path[1:]
            ].sum()
            for path in product((0, 1), repeat=end - start)
        }
        expected_labels += max(scores, key=scores.get)
        expected_loss += (
            np.logaddexp.reduce(list(scores.values()))
            - scores[tuple(labels[start:end])]
        )

    loss, weight_grad, transition_grad = crf.loss(batch, labels)

    assert crf.decode(batch).tolist() == expected_labels and loss == pytest.approx(
        expected_loss
    )
    deltas = rng.normal(size=9) / 1e6, rng.normal(size=(2, 2, 2)) / 1e6
    perturbed_loss, *_ = ChainModel(
        crf.weights + deltas[0], crf.transitions + deltas[1]
    ).loss(batch, labels)
    assert perturbed_loss - loss == pytest.approx(
        weight_grad @ deltas[0] + (transition_grad * deltas[1]).sum(), rel=1e-3
    )


def test_removes_all_boilerplate_from_hand_written_pages(model):
    assert predict_main_texts(PAGES, model) == [
        f"Big news\n\n{A}\n\nMore\n\n{B}"
    ] * len(PAGES)


def test_keeps_article_and_removes_ads_despite_misleading_names(
    spark, sample_data, tmp_path
):
    extra_pages = [
        {"page_id": -1 - i, "html": html}
        for i, (html, _) in enumerate(MISLEADING_PAGES)
    ]
    pages = pq.read_table(f"{sample_data}/pages.parquet")
    pq.write_table(
        pa.concat_tables([pages, pa.Table.from_pylist(extra_pages, pages.schema)]),
        tmp_path / "pages.parquet",
    )
    actual = (
        queries.page_texts(spark, str(tmp_path))
        .filter("page_id < 0")
        .orderBy("page_id", ascending=False)
        .collect()
    )
    assert [row.text for row in actual] == [
        "\n\n".join(["Big news", *blocks]) for _, blocks in MISLEADING_PAGES
    ]


def test_ancestor_features_apply_to_deeply_nested_blocks(model):
    nested_divs = "".join(f'<div class="{prose(6, 100 + n)}">' for n in range(20))
    html = make_news_page(
        f"<p>{A}</p><p>{B}</p><aside class=sidebar>{nested_divs}<p>{C}</p></aside>"
    )
    [ancestor_feature] = set(extract_page_features(Page(html))) - set(
        extract_page_features(Page(html.replace("=sidebar", "=sidebar-x")))
    )
    assert ancestor_feature[1:] == (7, 8) and predict_main_texts([html], model) == [
        f"Big news\n\n{A}\n\n{B}"
    ]


def test_synthetic_pages_sample_all_paragraphs_without_truncation(spark):
    texts = [prose(400, seed) for seed in range(70)]
    labelled_df = generate_synthetic_pages(
        table(spark, [(1, "<p>".join(texts))], SCHEMA), size=200
    )
    assert {
        block for row in labelled_df.collect() for block in row.main_text.split("\n\n")
    } >= set(texts)


def test_exact_match_rate_on_held_out_layouts(model):
    html, expected = zip(
        *(generate_labelled_page(paragraphs(n), n) for n in range(1_000, 1_200))
    )
    assert (
        np.mean(
            [
                predicted == text
                for predicted, text in zip(predict_main_texts(html, model), expected)
            ]
        )
        > 0.88
    )


def test_extract_main_text_handles_edge_cases(spark, model):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav>", ""),
        (A, A),
        (A, A),
        ("<div>" * 5_000 + A, A),
    ]
    cases.append((f"<article>{f'<p>{A}' * 3_000}", "\n\n".join([A] * 3_000)))

    actual = extract_main_text(
        table(spark, [(None, html) for html, _ in cases], SCHEMA), model
    ).collect()

    assert [row.text for row in actual] == [
        text for _, text in cases
    ] and preserves_conflicting_columns(actual)
