"""Library jobs against their DuckDB reference SQL, on sf0.01 and on the odd-rows tables."""

import os

import pytest

from loadwright.plans import claims, model
from loadwright.plans.reference import reference_sql
SQL = reference_sql()
FOLDERS = ["sf0.01", "odd"]


def test_preview_and_profile_keep_column_order(spark, sf001):
    prof = claims.claims_column_profile(spark, sf001)
    names = [r.column_name for r in prof.collect()]
    assert names == spark.read.parquet(f"{sf001}/claim_records.parquet").columns
    approx = [r.column_name for r in claims.approx_claims_column_profile(spark, sf001).collect()]
    assert approx == names


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_approximate_counts_are_close(spark, data_root, folder_name):
    sf001 = os.path.join(data_root, folder_name)
    if not os.path.isdir(sf001):
        pytest.skip("table folder missing")
    src = spark.read.parquet(f"{sf001}/claim_records.parquet")
    for r in claims.approx_claims_column_profile(spark, sf001).collect():
        exact = src.select(r.column_name).where(f"`{r.column_name}` IS NOT NULL").distinct().count()
        assert abs(r.approx_distinct - exact) <= 0.05 * max(exact, 1), r
    for r in claims.approx_distinct_claim_ids(spark, sf001).collect():
        t = spark.read.parquet(f"{sf001}/{r.table_name}.parquet")
        exact = t.select("id").where("id IS NOT NULL").distinct().count()
        assert abs(r.approx_ids - exact) <= 0.05 * exact and r.n_rows == t.count()


def test_quantiles_within_rank_error(spark, sf001):
    import duckdb

    amounts = sorted(
        v
        for (v,) in duckdb.sql(
            f"""SELECT TRY_CAST(regexp_replace(trim(claim_amount), '[$,]', '', 'g') AS BIGINT)
                FROM read_parquet('{sf001}/claim_records.parquet')
                WHERE claim_flag = 1 AND regexp_full_match(trim(claim_amount), '\\$([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+)')"""
        ).fetchall()
    )
    n = len(amounts)
    for r in claims.approx_claim_amount_quantiles(spark, sf001).collect():
        lo = next(i for i, v in enumerate(amounts) if v == r.amount)
        hi = max(i for i, v in enumerate(amounts) if v == r.amount)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n
