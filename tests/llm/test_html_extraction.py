from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chattally.llm import lstm
from chattally.llm.batches import lengths_to_offsets
from chattally.llm.html_blocks import extract_text_blocks
from chattally.llm.html_extraction import train_labeller
from tests.llm.support import collect_by_key, generate_text, with_conflicting_columns
from tests.support import frame

PAGES_SCHEMA = "page_id long, html string"
HTML_FRAGMENTS = "<p> </p> <b> </b> <li> <h1> <a <![ <!-- & &# ; > ' x <svg>".split()

# A synthetic article embedded in hand-written pages that share no code with the training layouts.
TITLE = "River levels rise after a week of rain"
PARAGRAPHS = [
    "The river rose by two metres overnight, and the council closed the lower bridge on Monday "
    "morning while engineers looked at its piers.",
    "Farmers along the valley moved their animals to higher ground. Several said that they had not "
    "seen the water come up so quickly in thirty years.",
    "Nobody was hurt.",
    "More rain is expected on Thursday, although the forecast for the weekend is dry and the level "
    "should then begin to fall.",
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = "".join(
    f'<li><a href="/{w}">{w}</a></li>' for w in ["World", "Sport", "Culture", "Jobs"]
)
READER_COMMENT = "I have lived here all my life and I think the council should have acted much sooner."
LAYOUTS = [
    f"""<header><h2>The Valley Post</h2><nav><ul>{LINKS}</ul></nav></header>
    <div id="cookie-banner"><p>This site stores small files on your device.</p>
    <button>OK</button></div>
    <main><article><header><h1>{TITLE}</h1></header>{BODY}<aside>{READER_COMMENT}</aside></article>
    <section id="comments"><h3>2 comments</h3><article class="comment"><p>{READER_COMMENT}</p></article>
    </section></main><footer><p>Made in the valley since 1902.</p></footer>""",
    f"""<div id="top"><ul class="mainMenu">{LINKS}</ul></div><div class="wrap has-sidebar">
    <div class="entry-content"><h1>{TITLE}</h1>{BODY}</div>
    <div class="sidebar"><h3>About</h3><p>{READER_COMMENT}</p><ul>{LINKS}</ul></div></div>
    <div class="comments"><div class="comment"><b>Sam</b><p>{READER_COMMENT}</p></div></div>
    <div id="footer">Copyright The Valley Post</div>""",
    f"""<article><h1>{TITLE}</h1><p>{PARAGRAPHS[0]}<div class="ad">Boots at half price today.</div>
    {"<p>".join(["", *PARAGRAPHS[1:]])}
    <form><label>Your thoughts</label><textarea>Hm</textarea></form>
    <div class="comments"><p>{READER_COMMENT}</p></div></article>""",
    f"""<div><ul>{LINKS}</ul></div><div class="x9"><h1>{TITLE}</h1>{BODY}</div>
    <div><ul>{LINKS}</ul></div><div>© 2020 The Valley Post. All rights reserved.</div>""",
    f"<table><tr><td><ul>{LINKS}</ul><td><h1>{TITLE}</h1>{BODY}</table>",
    f"<h1>{TITLE}</h1>{BODY}",
]


@pytest.fixture(scope="module")
def labeller(spark, samples):
    return train_labeller(
        spark.read.parquet(str(samples / "sf0.001" / "pages.parquet"))
    )


@pytest.mark.parametrize("layout", range(len(LAYOUTS)))
def test_extracts_article_from_unseen_layouts(labeller, layout):
    (actual,) = labeller.main_texts(pa.array([LAYOUTS[layout]])).to_pylist()
    assert actual["text"] == " ".join([TITLE, *PARAGRAPHS])


def test_handles_edge_case_and_very_long_pages(spark, labeller):
    paragraphs = [generate_text(Random(n), 12) for n in range(25_000)]
    long_page = f"<nav>Home</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>Bye</footer>"
    cases = {
        None: "",
        "": "",
        "<script>var a = '<p>b</p>'</script><!-- c -->": "",
        f"<nav><ul>{LINKS}</ul></nav><footer>Imprint</footer>": "",
        long_page: " ".join(paragraphs),
    }
    pages = with_conflicting_columns(
        frame(spark, PAGES_SCHEMA, enumerate([*cases, *cases])), "text", "fields"
    )
    actual = collect_by_key(labeller.extract(pages), "page_id")
    assert [actual[n]["text"] for n in range(len(actual))] == [*cases.values()] * 2
    assert actual[0]["fields"] == "mine"


def test_empty_input_trains_and_returns_no_rows(spark):
    empty_df = frame(spark, PAGES_SCHEMA, [])
    assert (
        train_labeller(empty_df, layouts=20, steps=3).extract(empty_df).collect() == []
    )


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a<b>b</b> \n c<br>d</p>e<hr>f", ["ab c d", "e", "f"]),
        (
            "<p>&amp;lt; &#233;&#xE9;&eacute;&nbsp;x &am 1 < 2 &amp",
            ["&lt; ééé x &am 1 < 2 &"],
        ),
        (
            "<head><title>t</title><style>p{}</style><p>a<svg><svg/><text>b</text></svg>c",
            ["ac"],
        ),
        ("<p>a<![odd]>b<![CDATA[c]]></p></div></p><p>d<a href='cut", ["ab", "d"]),
        ("<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>after", ["deep", "after"]),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65;", ["\ufffd A"]),
    ],
    ids=["inline", "references", "unshown", "broken", "deep", "long numbers"],
)
def test_extract_text_blocks(html, texts):
    assert [block.text for block in extract_text_blocks(html)] == texts


def test_unclosed_paragraph_or_list_item_is_closed_by_next_sibling():
    blocks = extract_text_blocks("<p class=ad><b>a<p>b<ul><li id=x>c<li>d</ul>")
    paths = [{"p", ".ad", "b"}, {"p"}, {"ul", "li", ".x"}, {"ul", "li"}]
    assert [block.element.path for block in blocks] == paths


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_extraction_handles_malformed_html(labeller, fragments):
    (actual,) = labeller.main_texts(pa.array(["".join(fragments)])).to_pylist()
    assert actual["n_kept"] <= actual["n_blocks"]


def random_sequences(rng, lengths):
    num_items = sum(lengths)
    bag_sizes = rng.integers(3, size=num_items)
    bags = lstm.EmbeddingBags(
        rng.integers(5, size=bag_sizes.sum()),
        lengths_to_offsets(bag_sizes),
        rng.random(num_items),
    )
    return lstm.Sequences(
        lengths_to_offsets(lengths), rng.normal(size=(num_items, 2)), {"table": bags}
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    batch = random_sequences(rng, [3, 0, 5, 1])
    grad_output = rng.normal(size=9)
    initial_weights = lstm.init_weights(2, {"table": (2, 5)}, hidden=3, seed=0)
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    for name, gradient in lstm.forward(weights, batch)[1](grad_output).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        perturbed_weights = (
            weights | {name: weights[name] + step} for step in (delta, -delta)
        )
        logits_plus, logits_minus = (
            lstm.forward(params, batch)[0] for params in perturbed_weights
        )
        assert (gradient * delta).sum() == pytest.approx(
            (logits_plus - logits_minus) @ grad_output / 2, rel=1e-5
        )


def test_lstm_learns_labels_that_depend_on_both_sequence_ends():
    rng = np.random.default_rng(2)

    def generate_batches():
        while True:
            batch = random_sequences(rng, [6] * 64)
            signs = batch.numbers[:, 0].reshape(-1, 6) > 0
            batch.numbers[:, 0] = np.where(signs, 1, -1).ravel()
            yield batch, np.repeat(signs[:, 0] & signs[:, -1], 6)

    weights = lstm.train(
        lstm.init_weights(2, {"table": (2, 5)}, 8, 0), generate_batches(), 400, 0.05
    )
    batch, labels = next(generate_batches())
    assert ((lstm.forward(weights, batch)[0] > 0) == labels).mean() > 0.98
