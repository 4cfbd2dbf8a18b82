import hashlib
import uuid

from pyspark.sql import functions as F
from loadwright.plans.claims import claims_profile_per_load
from loadwright.plans.profiles import add_to_profile


def test_profile_continues_from_stored_loads(spark):
    database = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {database}")
    rows = spark.createDataFrame([(1, "a", 1.5), (1, "", None), (2, None, 1.5), (2, "b", 2.5), (4, "a", None), (None, "z", 9.0)], "n int, v string, d double")
    load = F.col("n")
    add_to_profile(rows.where("n <= 2"), f"{database}.p", load)
    found = add_to_profile(rows, f"{database}.p", load)  # loads 1 and 2 are known already
    assert {(r.load, r.column_name): (r.n_rows, r.non_null, r.approx_distinct) for r in found.collect()} == {
        (1, "n"): (2, 2, 1), (1, "v"): (2, 2, 2), (1, "d"): (2, 1, 1),
        (2, "n"): (4, 4, 2), (2, "v"): (4, 3, 3), (2, "d"): (4, 3, 2),
        (4, "n"): (5, 5, 3), (4, "v"): (5, 4, 3), (4, "d"): (5, 3, 2),
    }
    assert add_to_profile(rows, f"{database}.p", load).count() == 9


def test_monthly_claim_profile_is_exact_but_for_distinct_counts(spark, sf001):
    found = {(r.month, r.column_name): r for r in claims_profile_per_load(spark, sf001).collect()}
    claims = spark.read.parquet(f"{sf001}/claim_records.parquet")
    months = sorted({month for month, _ in found})
    assert len(found) == len(months) * len(claims.columns)
    for month in (months[0], months[-2], months[-1]):
        known = claims.where(F.trunc("received_at", "month") <= F.lit(month))
        for name in ("id", "received_at", "income", "claim_flag"):
            row = found[month, name]
            n, values, distinct = known.agg(F.count("*"), F.count(name), F.countDistinct(name)).first()
            assert (row.n_rows, row.non_null) == (n, values) and abs(row.approx_distinct - distinct) <= 0.05 * distinct
