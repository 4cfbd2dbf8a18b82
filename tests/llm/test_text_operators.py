"""The text operators on small rows that the tests make up: nulls, empty and long texts, repeats, empty tables, extra columns."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadwright.llm.fingerprints import fingerprint_texts, likeness
from loadwright.llm.html_content import extract_content
from loadwright.llm.idcoder import Corrupt, compress, decompress
from loadwright.llm.language import fit_language_model, predict_language
from loadwright.llm.near_dedup import near_duplicate_groups
from loadwright.llm.packing import choose_cuts, pack_documents
from loadwright.llm.perplexity import judge_by_perplexity
from loadwright.llm.pieces import CharacterMap, encode_pieces, load_encoder
from loadwright.llm.quality_rules import apply_quality_rules, fit_quality_model
from loadwright.llm.token_store import read_token_store, write_token_store
from loadwright.llm.tokens import load_tokenizer, tokenizer_file
from loadwright.llm.url_filter import filter_urls
from loadwright.session import share_package

BYTES, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
WORDS = "the river runs past old stone mills and under seven bridges before it meets a wide grey sea where boats wait for morning wind".split()


def made_up(words: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "s", "er", "."]) for _ in range(words))


ODD = ["", None, " ", "\n\n", "a", "two  spaces \n here ", "<|endoftext|> mark", "tab\tand \x0b odd", "é" * 300, "x" * 5000, made_up(4000, 1), "word " * 50]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, plain ones, exact copies and near copies; extra columns whose names the operators use themselves."""
    share_package(spark)
    plain = [made_up(60, i) for i in range(40)]
    near = [" ".join([*text.split()[:-1], "changed"]) for text in plain[:5]]
    texts = [*ODD, *plain, *plain[5:10], *near]
    rows = [(i, text, "en" if i % 3 else None, "x", 1.5) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key string, score double").repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {row.doc_id: row.text or "" for row in docs.collect()}


def test_words_encode_like_whole_texts(texts):
    ours = load_tokenizer(tokenizer_file(BYTES))
    for text in texts.values():
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == ours.tokenizer.encode(text, add_special_tokens=False).ids


def test_cuts_cost_no_more_than_any_other_choice():
    pick = random.Random(3)
    for _ in range(60):
        points = np.cumsum([0, *(pick.randint(1, 7) for _ in range(9))])
        penalties = np.array([float(pick.randint(0, 4)) for _ in points])

        def cost(cuts):
            places = {int(p): penalties[i] for i, p in enumerate(points)}
            return sum((0 if b - a in (2, 4, 8) else 8 - (b - a)) + places[b] for a, b in zip(cuts, cuts[1:]))

        best = {0: 0.0}
        for j, here in enumerate(points[1:].tolist(), 1):
            best[here] = min(best[p] + cost([p, here]) for p in points[:j].tolist() if here - p <= 8)
        assert cost(choose_cuts(points, penalties, 8).tolist()) == best[int(points[-1])]


def test_packing_covers_every_id_once(docs, texts):
    encode = load_tokenizer(tokenizer_file(BYTES)).encode
    rows = pack_documents(docs, tokenizer_file(BYTES)).collect()
    pieces, windows = {}, {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        stream = encode(texts[row.doc_id]) + bytes(4)
        assert row.start == pieces.get(row.doc_id, 0) and row.doc_tokens == len(stream) // 4
        assert row.ids_crc32 == zlib.crc32(stream[4 * row.start : 4 * (row.start + row.length)])
        pieces[row.doc_id] = row.start + row.length
        windows.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert pieces == {key: len(encode(text)) // 4 + 1 for key, text in texts.items()}
    for window in windows.values():
        ends = [0, *np.cumsum([length for _, length in sorted(window)]).tolist()]
        assert [offset for offset, _ in sorted(window)] == ends[:-1] and ends[-1] <= 1024


def test_coder_round_trip_and_checksum():
    random_ids = np.random.default_rng(1)
    for ids in (np.zeros(0), np.zeros(3000), random_ids.integers(0, 50_000, 5000), random_ids.zipf(1.3, 20_000) % 50_257):
        assert np.array_equal(decompress(compress(ids.astype("<u4"))), ids)
    segment = compress(np.arange(5000, dtype="<u4") % 700)
    segment.words = segment.words[:40] + bytes(8) + segment.words[48:]
    with pytest.raises(Corrupt):
        decompress(segment)


def test_token_store_returns_documents_in_order(spark, docs, texts, scratch):
    write_token_store(docs, f"{scratch}/store", tokenizer_file(BYTES))
    encode, start = load_tokenizer(tokenizer_file(BYTES)).encode, 0
    for row in sorted(read_token_store(spark, f"{scratch}/store").collect()):
        assert (row.start, bytes(row.ids)) == (start, encode(texts[row.doc_id]) + bytes(4))
        start += len(row.ids) // 4


def test_pieces_match_the_library_and_cover_the_text(docs, texts):
    model = load_encoder(tokenizer_file(PIECES)).model
    for row in encode_pieces(docs, tokenizer_file(PIECES)).collect():
        text = texts[row.doc_id]
        assert row.ids == model.encode(text) and row.decoded == model.decode(row.ids)
        assert row.span_starts[1:] == row.span_ends[:-1] and (row.span_ends or [0])[-1] == len(text.encode())


def test_character_map_takes_the_longest_prefix():
    # A trie made up by hand for "a" -> "x" and "ab" -> "yz": each node's base is where its children start.
    units = [0] * 1024
    units[0] = 256 << 10
    a = 256 ^ ord("a")
    units[a] = (a ^ 512) << 10 | 0x100 | ord("a")
    units[512] = 0x80000000
    b = 512 ^ ord("b")
    units[b] = (b ^ 768) << 10 | 0x100 | ord("b")
    units[768] = 0x80000000 | 2
    trie = np.array(units, dtype="<u4").tobytes()
    found = CharacterMap(len(trie).to_bytes(4, "little") + trie + b"x\0yz\0")
    assert [found.longest(text, 0) for text in (b"ac", b"abc", b"b")] == [(1, b"x"), (2, b"yz"), None]


def test_fingerprints_estimate_weighted_similarity(spark):
    rows = [(i, made_up(200, i), " ".join(made_up(200, i).split()[:150]) + " " + made_up(50, i + 500)) for i in range(60)]
    table = spark.createDataFrame([*rows, (90, None, ""), (91, " ", "\n")], "doc_id long, a string, b string")
    a, b = (fingerprint_texts(table, ["doc_id"], name).withColumnRenamed("fingerprint", name) for name in "ab")
    found = {row[0]: row[1] for row in a.join(b, "doc_id").select("doc_id", likeness(F.col("a"), F.col("b"))).collect()}

    def exact(one, other):
        one, other = Counter(one.split()), Counter(other.split())
        return (one & other).total() / (one | other).total()

    assert found[90] == found[91] == 1 and len(found) == 62
    assert abs(np.mean([found[i] for i in range(60)]) - np.mean([exact(x, y) for _, x, y in rows])) < 0.05
    errors = np.array([found[i] - exact(x, y) for i, x, y in rows])
    assert np.sqrt(np.mean(errors**2)) < 0.08 and np.abs(errors).max() < 0.25


def test_near_copies_are_grouped_and_others_left_alone(spark, docs, texts):
    groups = {row.doc_id: row for row in near_duplicate_groups(docs).collect()}
    plain = len(ODD)
    for i in range(40):
        assert groups[plain + i].kept and groups[plain + i].group_id == plain + i
    assert [groups[plain + 40 + i].group_id for i in range(10)] == [*range(plain + 5, plain + 10), *range(plain, plain + 5)]
    assert groups[0].group_id == groups[1].group_id == 0 and groups.keys() == texts.keys()


def test_near_copies_are_found_among_many_texts_that_share_a_passage(spark):
    share_package(spark)
    passage = " ".join(f"w{i}" for i in range(1000))
    own = [" ".join(f"x{i}y{j}" for j in range(40)) for i in range(150)]
    near = [" ".join([*text.split()[:-1], "changed"]) for text in own]
    rows = [(i, f"{passage} {text}") for i, text in enumerate([*own, *near])]
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 0.95).collect()
    assert {row.doc_id: row.group_id for row in groups} == {i: i % 150 for i in range(300)}


def test_blocks_of_a_bucket_meet_each_other(spark, monkeypatch):
    monkeypatch.setattr("loadwright.llm.near_dedup.BLOCK_SHINGLES", 3000)
    test_near_copies_are_found_among_many_texts_that_share_a_passage(spark)


def test_common_passages_count_little_in_a_large_vocabulary(spark):
    share_package(spark)
    passage = " ".join(f"w{i}" for i in range(300))
    sharing = [f"{passage} " + " ".join(f"x{i}y{j}" for j in range(30)) for i in range(100)]
    others = [" ".join(f"o{i}y{j}" for j in range(20_000)) for i in range(40)]
    groups = near_duplicate_groups(spark.createDataFrame(list(enumerate([*sharing, *others])), "doc_id long, text string"), 0.65)
    assert groups.where("kept").count() == 140


def test_languages_are_learned_and_odd_texts_undetermined(spark, docs):
    spanish = [(1000 + i, text.replace("e", "ñ").replace("s", "ción"), "es", "x", 1.5) for i, text in enumerate(made_up(60, i) for i in range(40))]
    both = docs.union(spark.createDataFrame(spanish, docs.schema))
    found = {row.doc_id: row for row in predict_language(both, fit_language_model(both)).collect()}
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in range(4))
    assert {found[1000 + i].lang_pred for i in range(40)} == {"es"} and {found[len(ODD) + i].lang_pred for i in range(40)} == {"en"}
    assert fit_language_model(docs.where("false")) is None


def test_quality_rules_learn_from_labels(spark, docs):
    junk = [(2000 + i, " | ".join(made_up(60, i).upper().split()), None, "x", 1.5) for i in range(40)]
    both = docs.union(spark.createDataFrame(junk, docs.schema))
    labels = both.select("doc_id", (F.col("doc_id") < 2000).cast("int").alias("quality")).where(f"doc_id >= {len(ODD)}")
    found = {row.doc_id: row for row in apply_quality_rules(both, fit_quality_model(both, labels)).collect()}
    assert all(found[len(ODD) + i].kept for i in range(40)) and not any(found[2000 + i].kept for i in range(40))
    assert found[1].base_failed and found[1].n_words == 0 and found[11].n_repeat_words == 50


def test_perplexity_keeps_plain_text(spark, docs):
    junk = [(2000 + i, "#%&$ " * 40 + str(i), "en", "x", 1.5) for i in range(5)]
    both = docs.union(spark.createDataFrame(junk, docs.schema))
    trusted = both.where(F.col("doc_id").between(len(ODD), 1000)).select("doc_id")
    found = {row.doc_id: row for row in judge_by_perplexity(both, trusted).collect()}
    assert all(found[len(ODD) + i].kept for i in range(40)) and not any(found[2000 + i].kept for i in range(5))
    assert not found[0].kept and found[1].perplexity is None


def test_perplexity_minds_the_order_of_words(spark):
    share_package(spark)
    words, pick = [f"aa{letter}aa" for letter in "bcdefghijklmnopqrstuvwxyz"], random.Random(3)
    plain = [" ".join((words[i % len(words) :] + words * 8)[:180]) for i in range(0, 1000, 25)]
    mixed = [" ".join(pick.choices(words, k=180)) for _ in range(5)]
    repeated = [" ".join([word] * 180) for word in words[:5]]
    table = spark.createDataFrame([(i, text, "en") for i, text in enumerate([*plain, *mixed, *repeated])], "doc_id long, text string, lang string")
    found = {row.doc_id: row.kept for row in judge_by_perplexity(table, table.where("doc_id < 40").select("doc_id")).collect()}
    assert all(found[i] for i in range(40)) and not any(found[i] for i in range(40, 50))


def test_texts_without_content_keep_their_rows(spark):
    share_package(spark)
    table = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "", None)], "doc_id long, text string, lang string")
    found = judge_by_perplexity(table, table.select("doc_id")).collect()
    assert sorted((row.doc_id, row.perplexity, row.kept) for row in found) == [(i, None, False) for i in (1, 2, 3)]


def test_urls_follow_the_longest_rule_then_the_model(spark):
    share_package(spark)
    urls = ["https://A.example.com/en/x?q", "http://other.com", "http://free-casino.org/slots", "http://museum.org/en/1", None, "no scheme", "x://com/y#z"]
    rules = [("com/", "allow"), ("example.com/en/", "block")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in sorted(filter_urls(pages, rules).collect())]
    assert found[0] == ("a.example.com", "/en/x", "example.com/en/", "block") and found[1][:3] == ("other.com", "", None)
    assert [x[3] for x in found[2:6]] == ["block", "allow", "allow", "allow"] and found[6] == ("com", "/y", "com/", "allow")


def test_page_text_without_what_surrounds_it(spark):
    share_package(spark)
    page = "<body><nav><ul><li><a href='/'>Home</a></li></ul></nav><article><h1>A &amp; B</h1><p>One <b>two</b>\n three.<p>Four</article><footer>&copy; us</footer>"
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<" * 3000)], "page_id long, url string, html string")
    found = {row.page_id: row.text for row in extract_content(pages).collect()}
    assert found[1] == "A & B\n\nOne two three.\n\nFour" and found[2] == found[3] == ""


@pytest.mark.parametrize("operator", ["pack", "pieces", "near", "language", "quality", "fingerprints", "store", "perplexity"])
def test_empty_tables_give_no_rows(spark, docs, scratch, operator):
    none, byte_file = docs.where("false"), os.path.join(os.environ["TOKENIZER_DIR"], BYTES)
    if operator == "store":
        write_token_store(none, f"{scratch}/empty", byte_file)
    found = {
        "pack": lambda: pack_documents(none, byte_file),
        "pieces": lambda: encode_pieces(none, tokenizer_file(PIECES)),
        "near": lambda: near_duplicate_groups(none),
        "language": lambda: predict_language(none, None),
        "quality": lambda: apply_quality_rules(none, None),
        "fingerprints": lambda: fingerprint_texts(none, ["doc_id"]),
        "store": lambda: read_token_store(spark, f"{scratch}/empty"),
        "perplexity": lambda: judge_by_perplexity(none, none),
    }[operator]()
    assert found.count() == 0
