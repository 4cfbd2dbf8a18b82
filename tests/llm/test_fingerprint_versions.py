from loadwright.llm.fingerprints import fingerprint_texts, fingerprint_versions


def test_versions_have_the_fingerprints_of_single_texts(spark):
    texts = ["a b c d e f g h", "a a b", "", None, "x\ty\nz  x", "no word in common"]
    rows = [(i, one, other) for i, (one, other) in enumerate((a, b) for a in texts for b in texts)]
    df = spark.createDataFrame(rows, "id long, one string, other string")
    found = {row.id: (row.p, row.q) for row in fingerprint_versions(df, ["id"], {"p": "one", "q": "other"}, 16).collect()}
    single = [{row.id: row.fingerprint for row in fingerprint_texts(df, ["id"], name, 16).collect()} for name in ("one", "other")]
    assert found == {i: (single[0][i], single[1][i]) for i, _, _ in rows}
