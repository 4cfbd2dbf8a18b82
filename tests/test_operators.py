from collections import Counter

import pytest
from pyspark.sql import functions as F
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwright.operators import (
    dedup_keep_first,
    dedup_report,
    distinct_rows,
    duplicate_key_rows,
    duplicate_row_counts,
    preview_rows,
    reconcile_by_key,
    repeated_rows,
    changed_columns,
)


def keys_of(df, col="k"):
    return sorted((r[col] for r in df.collect()), key=lambda v: (v is None, v))


def test_duplicate_key_rows_groups_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k int")
    assert keys_of(duplicate_key_rows(df, ["k"])) == [1, 1, None, None]


def test_dedup_keep_first_in_given_order(spark):
    df = spark.createDataFrame([(1, "b", 0), (1, "a", 1), (None, "c", 2), (None, "d", 3)], "k int, v string, seq int")
    got = sorted(((r.k, r.v) for r in dedup_keep_first(df, ["k"], ["seq"]).collect()), key=str)
    assert got == sorted([(1, "b"), (None, "c")], key=str)


def test_whole_row_duplicates(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "x string")
    counts = {r.is_duplicate: r.n for r in duplicate_row_counts(df).collect()}
    assert counts == {False: 2, True: 2}
    assert sorted(r.x for r in repeated_rows(df).collect()) == ["a", "a"]
    assert sorted(r.x for r in distinct_rows(df).collect()) == ["a", "b"]


def test_duplicate_row_counts_omits_empty_class(spark):
    df = spark.createDataFrame([("a",), ("b",)], "x string")
    assert [(r.is_duplicate, r.n) for r in duplicate_row_counts(df).collect()] == [(False, 2)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["x", "y", None])), max_size=30))
def test_repeats_plus_distinct_give_back_input(spark, rows):
    df = spark.createDataFrame(rows, "a int, b string")
    back = Counter(tuple(r) for r in repeated_rows(df).collect()) + Counter(tuple(r) for r in distinct_rows(df).collect())
    assert back == Counter(rows)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 2, 3, None]), st.integers(0, 1000)), max_size=40, unique_by=lambda t: t[1]))
def test_dedup_is_idempotent_and_partition_independent(spark, rows):
    df = spark.createDataFrame(rows, "k int, seq int")
    once = Counter(tuple(r) for r in dedup_keep_first(df, ["k"], ["seq"]).collect())
    twice = Counter(tuple(r) for r in dedup_keep_first(dedup_keep_first(df, ["k"], ["seq"]), ["k"], ["seq"]).collect())
    spread = Counter(tuple(r) for r in dedup_keep_first(df.repartition(5), ["k"], ["seq"]).collect())
    assert once == twice == spread
    assert len(once) == len({k for k, _ in rows})


def test_preview_in_order(spark):
    df = spark.createDataFrame([(i,) for i in range(50, 0, -1)], "k int").repartition(4)
    assert [r.k for r in preview_rows(df, 5, ["k"]).collect()] == [1, 2, 3, 4, 5]


def test_dedup_report(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e")], "id int, v string")
    r = dedup_report(df, "id").first()
    assert (r.n_rows, r.n_distinct_rows, r.n_ids, r.n_repeated_ids, r.n_rows_repeated_id) == (6, 5, 3, 2, 5)


def test_reconcile_statuses(spark):
    src = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c"), (None, "n")], "id int, v string")
    tgt = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d"), (None, "n")], "id int, v string")
    got = {r.id: (r.n_source, r.n_target, r.status) for r in reconcile_by_key(src, tgt, "id").collect()}
    assert got == {1: (1, 1, "same"), 2: (2, 1, "changed"), 3: (1, 0, "source_only"), 4: (0, 1, "target_only"), None: (1, 1, "same")}


def test_changed_columns(spark):
    src = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "c", "y")], "k int, p string, q string")
    tgt = spark.createDataFrame([(1, "a", None), (2, "B", "x"), (3, "c", None)], "k int, p string, q string")
    got = {r.k: r.changed_columns for r in changed_columns(src, tgt, "k").collect()}
    assert got == {2: ["p"], 3: ["q"]}


def test_hot_key_holding_a_third_of_rows(spark):
    # Key -1 holds a third of the rows; results must be exact and whole.
    rows = [(-1 if i % 3 == 0 else i, i, "v" if i % 5 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, seq int, v string").repartition(6)
    first = {r.k: r.seq for r in dedup_keep_first(df, ["k"], ["seq"]).collect()}
    want = {}
    for k, s, _ in rows:
        want[k] = min(s, want.get(k, s))
    assert first == want
    counts = Counter(k for k, _, _ in rows)
    assert duplicate_key_rows(df, ["k"]).count() == sum(c for c in counts.values() if c > 1)
    rec = {r.k: (r.n_source, r.status) for r in reconcile_by_key(df, df.where("k = -1"), "k").collect()}
    assert rec[-1] == (1000, "same") and rec[1] == (1, "source_only")
    report = dedup_report(df, "k").first()
    assert report.n_rows == 3000 and report.n_ids == len(counts) and report.n_rows_repeated_id == 1000


def test_digest_and_full_row_paths_agree(spark, odd):
    from loadwright.sources.files import parquet_table

    src = parquet_table(spark, odd, "claim_records")
    tgt = parquet_table(spark, odd, "claims_loaded")
    a = sorted(tuple(r) for r in reconcile_by_key(src, tgt, "id", by_digest=True).collect())
    b = sorted(tuple(r) for r in reconcile_by_key(src, tgt, "id", by_digest=False).collect())
    assert a == b
    assert dedup_report(src, "id", True).collect() == dedup_report(src, "id", False).collect()
    assert sorted(duplicate_row_counts(src, True).collect()) == sorted(duplicate_row_counts(src, False).collect())


def test_digest_separates_null_from_text_and_shifted_values(spark):
    from loadwright.functions.digest import row_digest

    df = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "N"), ("N", None), ("", None), (None, "")], "x string, y string")
    digests = [r[0] for r in df.select(row_digest(df)).collect()]
    assert len(set(digests)) == len(digests)


def test_repeated_rows_of_a_very_hot_row_are_exact(spark):
    df = spark.range(25003).select(F.lit("hot").alias("x")).union(spark.createDataFrame([("a",), ("a",), ("b",)], "x string"))
    got = Counter(r.x for r in repeated_rows(df, chunk=1000).collect())
    assert got == Counter({"hot": 25002, "a": 1})


def test_late_arrivals_take_time_in_proportion_to_a_range(spark):
    from loadwright.operators.arrivals import late_arrivals

    n = 100_000
    df = spark.range(n).select(F.col("id").alias("k"), F.timestamp_seconds(F.when(F.col("id") == 7, n).otherwise(F.col("id"))).alias("t"))
    late = late_arrivals(df, "k", "t", ranges=1).collect()
    assert [(r.k, r.late_by_micros) for r in late] == [(7, (n - 8) * 1_000_000)]


@pytest.mark.parametrize("ranges", [1, 3, 64])
def test_late_arrivals_match_brute_force(spark, ranges):
    import datetime as dt

    from loadwright.operators.arrivals import late_arrivals

    base = dt.datetime(2024, 1, 1)
    # Key 5 is hot (a third of the rows); times are scrambled against key order.
    rows = [(5 if i % 3 == 0 else i % 40, base + dt.timedelta(minutes=(i * 37) % 101)) for i in range(300)]
    rows.append((None, base))
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz")
    got = Counter((r.k, r.t, r.late_by_micros) for r in late_arrivals(df, "k", "t", ranges).collect())
    want = Counter()
    for k, t in rows:
        if k is None:
            continue
        later = [t2 for k2, t2 in rows if k2 is not None and k2 > k]
        if later and t > min(later):
            want[(k, t, int((t - min(later)).total_seconds() * 1_000_000))] += 1
    assert got == want


@pytest.mark.parametrize("pieces", [1, 4, 64])
def test_sequence_within_group_matches_brute_force(spark, pieces):
    import datetime as dt

    from loadwright.operators.sequence import sequence_within_group

    base = dt.datetime(2024, 1, 1)
    # Group 1 is hot (half the rows); some times tie, broken by the id.
    rows = [(1 if i % 2 else i % 7, i, base + dt.timedelta(hours=(i * 13) % 50)) for i in range(400)]
    rows.append((None, 999, base))
    df = spark.createDataFrame(rows, "g int, id int, t timestamp_ntz")
    got = {r.id: (r.seq, r.prev_id, r.prev_t) for r in sequence_within_group(df, "g", "t", "id", pieces).collect()}
    want = {}
    for g in {r[0] for r in rows if r[0] is not None}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[1]))
        for n, (_, i, t) in enumerate(ordered):
            prev = ordered[n - 1] if n else None
            want[i] = (n + 1, prev[1] if prev else None, prev[2] if prev else None)
    assert got == want


def test_key_range_counts_the_bounds_below_a_key(spark):
    from loadwright.operators.arrivals import key_range

    keys = spark.range(-2, 60)
    for n in (0, 1, 2, 3, 7, 16, 17):
        bounds = [3 * i for i in range(n)]
        assert all(r[1] == sum(b < r[0] for b in bounds) for r in keys.select("id", key_range("id", bounds)).collect())


@pytest.mark.parametrize("pieces", [1, 7])
def test_totals_before_count_only_smaller_values(spark, pieces):
    from loadwright.operators.sequence import totals_before

    rows = [(g, at, n) for g in ("a", "b", None) for at, n in [(5, 1), (5, 2), (1, 4), (9, 0), (-3, 8), (7, 16)]]
    df = spark.createDataFrame(rows, "g string, at long, n long")
    for r in totals_before(df, "g", "at", ["n"], pieces).collect():
        assert r.before_n == sum(n for g, at, n in rows if g == r.g and at < r["at"]), r
