"""Operators that count over the whole corpus, against plain versions that hold everything in memory."""

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwright.llm.lookups import distinct_keys, pack, unpack
from loadwright.llm.perplexity import ORDER, discounts, document_perplexity
from loadwright.llm.suffix_tree import GAIN_PARTS, MIN_GAIN, MIN_OCCURRENCES, SMOOTHING, score_by_suffix_tree
from loadwright.llm.token_alignment import align_tokens, group_ends, load_sides
from loadwright.llm.whitening import eigenvalues_below, leading_components, whiten
from loadwright.session import share_package

#: Made-up texts: plain, empty, with loose white space, unusual characters, and repeated passages.
PASSAGE = "the small grey fox ran over the old stone bridge at night"
TEXTS = [f"{PASSAGE} {i} times" for i in range(12)] + [None, "", "   ", "word", "a  b\n \n c ", "▁ mark", "É́ 漢字 👩‍💻 <|endoftext|> <s>", "The FOX ran", "x" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, one of them twice, with columns whose names the operators use themselves."""
    share_package(spark)
    rows = [(i, text, i % 4 == 1, 7, "en") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[2]], "doc_id long, text string, held_out boolean, chunk long, lang string")


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 2**52 - 1) | st.integers(0, 40), max_size=60), st.integers(0, 8))
def test_distinct_keys_equal_numpys(keys, zeros):
    keys = np.array(keys, dtype=np.int64) >> zeros << zeros
    expected = np.unique(keys, return_inverse=True)
    assert all(np.array_equal(a, b) for a, b in zip(distinct_keys(keys), expected, strict=True))
    assert np.array_equal(unpack(pack(keys - 20)), keys - 20)


def test_suffix_tree_scores_equal_a_plain_tree(spark, docs):
    rows = [(r.doc_id, r.held_out, [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")), None]) for r in docs.collect()]
    grams = Counter(tuple(w[i - k : i + 1]) for _, out, w in rows if not out for k in range(3) for i in range(k, len(w)))
    total, distinct = sum(n for g, n in grams.items() if len(g) == 1), sum(len(g) == 1 for g in grams)

    def steps(words, i, own):
        """Probability of a word after ever longer contexts that are candidates."""
        p = (grams[(words[i],)] - own + 0.5) / (total - own + 0.5 * (distinct + 1))
        yield None, p
        for k in (1, 2):
            context = tuple(words[max(0, i - k) : i])
            if len(context) == k and grams[context] >= MIN_OCCURRENCES:
                p = (grams[(*context, words[i])] - own + SMOOTHING * p) / (grams[context] - own + SMOOTHING)
                yield context, p

    gains = defaultdict(float)
    for _, out, words in rows:
        for i in range(len(words) if not out else 0):
            found = list(steps(words, i, 1))
            for (_, shorter), (context, p) in zip(found, found[1:], strict=False):
                gains[context] += round(math.log(p / shorter) * GAIN_PARTS)
    expected = []
    for doc_id, out, words in rows:
        by_word = [list(steps(words, i, 0)) for i in range(len(words))]
        best = [[p for context, p in found if context is None or gains[context] > MIN_GAIN * GAIN_PARTS][-1] for found in by_word]
        known = sum(grams[(w,)] > 0 for w in words)
        expected.append((doc_id, out, len(words), known, total, sum(math.log10(f[0][1]) for f in by_word), sum(map(math.log10, best))))
    found = [(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in score_by_suffix_tree(docs).collect()]
    assert any(gain > MIN_GAIN * GAIN_PARTS for gain in gains.values())
    for one, other in zip(sorted(found), sorted(expected), strict=True):
        assert one == pytest.approx(other, rel=1e-9)


def test_scoring_does_not_store_texts_a_second_time(spark, docs):
    plan = document_perplexity(docs, docs.select("doc_id"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(chunk") == 1  # that of the answers


def test_perplexity_equals_a_plain_kneser_ney_model(spark, docs):
    found = document_perplexity(docs, docs.where("doc_id < 12").select("doc_id")).collect()
    counts = {ORDER: Counter()}
    padded = {r.doc_id: b"\n" * (ORDER - 1) + (TEXTS[r.doc_id] or "").encode() for r in found}
    for row in found:
        if row.trusted:
            text = padded[row.doc_id]
            counts[ORDER].update(text[i : i + ORDER] for i in range(len(text) - ORDER + 1))
    for order in range(ORDER - 1, 0, -1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])
    off = {order: discounts(Counter(seen.values())) for order, seen in counts.items()}
    after = {order: defaultdict(list) for order in counts}
    for order, seen in counts.items():
        for gram, n in seen.items():
            after[order][gram[:-1]].append(n)

    def probability(gram):
        if not gram:
            return 1 / 256
        order, seen = len(gram), after[len(gram)][gram[:-1]]
        if not seen:
            return probability(gram[1:])
        own, freed = counts[order][gram], sum(off[order][min(n, 3)] for n in seen)
        return (own - off[order][min(own, 3)] + freed * probability(gram[1:])) / sum(seen)

    for row in found:
        text = padded[row.doc_id]
        grams = [text[i : i + ORDER] for i in range(len(text) - ORDER + 1)]
        expected = math.exp(-sum(math.log(probability(g)) for g in grams) / len(grams)) if grams else None
        assert row.perplexity == (pytest.approx(expected, rel=2e-3) if grams else None)


def test_alignment_equals_a_walk_along_both_sides(spark, docs):
    folder = os.environ["TOKENIZER_DIR"]
    paths = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    a, b = load_sides(*paths)
    links, expected = {}, {}
    for doc_id, text in enumerate(TEXTS):
        b_ids = b.encode(f" {text}") if text else None
        if b_ids is None:
            expected[doc_id] = (0, 0, 0)
            continue
        a_ids = a.encode(f" {text}")
        a_ends, b_ends = np.cumsum(a.lengths[a_ids]).tolist(), np.cumsum(b.lengths[b_ids]).tolist()
        i = j = 0
        links[doc_id] = []
        while i < len(a_ends) and j < len(b_ends):
            links[doc_id].append((int(a_ids[i]), int(b_ids[j])))
            i, j = i + (a_ends[i] <= b_ends[j]), j + (b_ends[j] <= a_ends[i])
        expected[doc_id] = len(a_ids), len(b_ids), len(set(a_ends) & set(b_ends))
    rows = align_tokens(docs, *paths).collect()
    counts = Counter(link for row in rows for link in links.get(row.doc_id, []))
    most = {y: max(n for (_, z), n in counts.items() if z == y) for _, y in counts}
    for row in rows:
        own = links.get(row.doc_id, [])
        assert (row.n_a, row.n_b, row.n_groups) == expected[row.doc_id] and row.n_links == len(own)
        assert row.count_sum == sum(counts[x] for x in own) and row.n_best == sum(counts[x] == most[x[1]] for x in own)
        assert bool(row.groups_sha256) == bool(own)
    assert len(rows) == len(TEXTS) + 1 and expected[TEXTS.index("▁ mark")] == (0, 0, 0)


def test_pointers_reach_the_end_of_long_groups():
    ends = np.arange(2, 2001, 2), np.append(np.arange(1, 2000, 2), 2000)
    last_a, last_b = group_ends(*ends)
    assert set(last_a) == set(last_b) == {999}


@pytest.mark.parametrize("values", [[5.0, 5, 5, 3, 3, 1, 0, 0], [1.0, 1e-3, 1e-6, 1e-9, 0], [0.0, 0], [2.5], [1.0] * 20])
def test_components_equal_a_full_decomposition(values):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values), len(values))))[0]
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    assert [eigenvalues_below(matrix, x) for x in (0.5, 4.0)] == [sum(v < x for v in values) for x in (0.5, 4.0)]
    found, vectors = leading_components(matrix, 4)
    assert found == pytest.approx([v for v in values[:4] if v], rel=1e-6)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12) and np.allclose(vectors.T @ vectors, np.eye(len(found)))


def test_whitened_vectors_have_the_identity_as_covariance(spark):
    share_package(spark)
    random = np.random.default_rng(1)
    vectors = [row.tolist() for row in random.normal(size=(60, 5)) * [5, 2, 1, 1, 0]]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [1.0, math.nan, 1.0, 1.0, 1.0], [1.0, math.inf, 1.0, 1.0, 1.0], [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate([*vectors, vectors[0], *odd])], "vec_id long, embedding array<double>, n int")
    rows = whiten(table).collect()
    x = np.floor(np.array([*vectors, vectors[0]]) * 1024) + 100000
    assert len(rows) == 61 * 4 and {row.n for row in rows} == {61} and rows[0].identity_error < 1e-9
    found = np.zeros((61, 4))
    for row in rows:
        found[row.vec_id, row.component - 1] = row.whitened
        assert row.deviation == sum(int(61 * a - b) ** 2 for a, b in zip(x[row.vec_id], x.sum(axis=0), strict=True))
    assert np.allclose(np.cov(found.T, bias=True), np.eye(4))
    assert sum({row.component: row.explained for row in rows}.values()) == pytest.approx(1)
    assert whiten(table.limit(0)).count() == whiten(table.where("vec_id IN (0, 60)")).count() == 0


def test_empty_tables_give_no_rows(spark, docs):
    none, folder = docs.limit(0), os.environ["TOKENIZER_DIR"]
    assert score_by_suffix_tree(none).count() == 0
    assert align_tokens(none, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").count() == 0
