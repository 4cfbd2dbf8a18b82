import itertools

import numpy as np
import pytest

from loadwright.llm.html_content import ContentModel, PageTree
from loadwright.llm.samples import labelled_features

ARTICLE = "<article><h1>A dry summer</h1><p>" + "The river fell to its lowest level in forty years. " * 4 + "</p></article>"
PAGE = "<html><head><title>News</title><meta charset=utf-8></head><body><nav><button>Menu</button><a href=/>Home</a></nav>" + ARTICLE + "</body></html>"


@pytest.mark.parametrize("missing", ["</head>", "</button>", "</p>", "</nav>", "</html>", "</body></html>", "<head>", "<body>"])
def test_missing_tags_do_not_change_the_text(missing):
    model = ContentModel()
    whole = model.extract(PAGE)
    assert whole.startswith("A dry summer\n\nThe river") and "Menu" not in whole and "News" not in whole
    assert model.extract(PAGE.replace(missing, "")) == whole


def test_hidden_parts_end_with_their_tag_or_alone():
    model = ContentModel()
    for part in ("<svg><title>x</title></svg>", "<svg>", "<noscript><p>Turn scripts on</p></noscript>", "<select><option>One</select>", "<button>Share</button>"):
        assert model.extract(PAGE.replace("The river", part + "The river")) == model.extract(PAGE)


def test_marginals_equal_those_of_all_labellings():
    model = ContentModel()
    tree = PageTree("<div><p>" + "word " * 30 + "</p><ul><li><a href=/>x</a><li>y</ul></div><footer>z</footer>")
    own = [min(max(sum(model.support.get(x, 0.0) for x in row), -12.0), 12.0) for row in tree.features()]
    weights, total = np.zeros(len(own)), 0.0
    for labels in itertools.product((0, 1), repeat=len(own)):
        weight = np.exp(sum(x for x, label in zip(own, labels) if label)) * (0.1 if labels[0] else 1.0)
        for i, parent in enumerate(tree.parents[1:], 1):
            weight *= model.edges[labels[parent]][labels[i]]
        weights += weight * np.array(labels)
        total += weight
    assert np.allclose(model.marginals(tree), weights / total)


def test_samples_hold_rows_of_very_many_classes(spark):
    docs = spark.createDataFrame([(i, "text", f"c{i % 50}") for i in range(5000)], "doc_id long, text string, label string")
    _, labels = labelled_features(docs, docs.select("doc_id", "label"), lambda text: np.ones(2), max_rows=400)
    assert len(set(labels)) > 40 and len(labels) <= 400
