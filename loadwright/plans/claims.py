"""Jobs over the claim source table (``claim_records``) and its warehouse copy.

Each job takes the session and the folder holding the tables, and returns a
DataFrame.  Jobs that publish a table return it as read back by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.money import money_to_long
from loadwright.operators.dedup import (
    dedup_keep_first,
    dedup_report,
    distinct_rows,
    duplicate_key_rows,
    duplicate_row_counts,
    repeated_rows,
)
from loadwright.operators.joins import anti_join_new_rows
from loadwright.operators.limits import preview_rows
from loadwright.operators.profiling import (
    approx_column_profile,
    approx_distinct_keys,
    approx_quantiles,
    column_profile,
    table_shape,
)
from loadwright.operators.projection import cast_column, filter_keys, project_columns
from loadwright.operators.reconcile import reconcile_by_key
from loadwright.operators.split import keyed_split, stratified_split
from loadwright.plans.common import CLAIMS_SOURCE, CLAIMS_WAREHOUSE, PEOPLE_SOURCE, read, run_database
from loadwright.plans.loads import full_load, split_and_publish
from loadwright.plans.profiles import add_to_profile
from loadwright.sources.jdbc import JdbcConn, embedded_derby

MONEY_COLUMNS = ("income", "home_value", "bluebook", "old_claim", "claim_amount")


def _claims(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, CLAIMS_SOURCE)


def duplicate_claim_id_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every claim row whose id is on more than one row, first occurrence included."""
    return duplicate_key_rows(_claims(spark, folder), ["id"])


def first_claim_row_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Per claim id, its row with the smallest upload position (``file_seq``)."""
    return dedup_keep_first(_claims(spark, folder), ["id"], ["file_seq"])


def claim_duplicate_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct whole claim rows and surplus copies."""
    return duplicate_row_counts(_claims(spark, folder))


def repeated_claim_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The surplus copies of repeated whole claim rows."""
    return repeated_rows(_claims(spark, folder))


def distinct_claim_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The claim source with whole-row repeats dropped."""
    return distinct_rows(_claims(spark, folder))


def preview_claims(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` claim rows in upload order."""
    return preview_rows(_claims(spark, folder), n, order_by=["file_seq", "id"])


def claims_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows, ids and repeated ids of the source and of the warehouse copy."""
    parts = [
        dedup_report(read(spark, folder, name), "id").select(F.lit(name).alias("table_name"), "*")
        for name in (CLAIMS_SOURCE, CLAIMS_WAREHOUSE)
    ]
    return parts[0].unionByName(parts[1])


def full_load_claims(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Replace the warehouse claims table with the whole claim source and read it back."""
    db = run_database(spark, database)
    return full_load(_claims(spark, folder), f"{db}.claims")


def full_load_claims_first_per_id(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Replace the warehouse claims table with the first source row per claim id."""
    db = run_database(spark, database)
    return full_load(first_claim_row_per_id(spark, folder), f"{db}.claims_first_per_id")


def split_claims_train_test(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Every claim row tagged ``train`` or ``test`` (60/40) by a seeded hash of its id."""
    return keyed_split(_claims(spark, folder), "id", seed=seed)


def claim_split_sizes(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Rows and distinct ids in each part of the seeded split."""
    tagged = split_claims_train_test(spark, folder, seed)
    return tagged.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids")
    )


def claims_money_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """The five money text columns of every claim row as whole dollars."""
    claims = _claims(spark, folder)
    return claims.select("id", "file_seq", *[money_to_long(c).alias(c) for c in MONEY_COLUMNS])


def claims_source_target_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per claim id: row counts in source and warehouse, and whether their rows agree."""
    source = _claims(spark, folder)
    target = read(spark, folder, CLAIMS_WAREHOUSE).select(*source.columns)
    return reconcile_by_key(source, target, "id")


def approx_distinct_claim_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct claim ids (HyperLogLog++) and exact row counts per table."""
    parts = [
        approx_distinct_keys(read(spark, folder, name), "id").select(
            F.lit(name).alias("table_name"), "approx_ids", "n_rows"
        )
        for name in (CLAIMS_SOURCE, CLAIMS_WAREHOUSE)
    ]
    return parts[0].unionByName(parts[1])


def approx_claim_amount_quantiles(
    spark: SparkSession, folder: str, qs: Sequence[float] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Approximate quantiles of paid amounts over rows with a claim."""
    paid = _claims(spark, folder).where(F.col("claim_flag") == 1).select(
        money_to_long("claim_amount").alias("amount")
    ).where(F.col("amount").isNotNull())
    return approx_quantiles(paid, "amount", qs)


def approx_claims_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: type, exact non-null count and estimated distinct count."""
    return approx_column_profile(_claims(spark, folder))


def project_claim_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Claim id and claim amount of every claim row."""
    return project_columns(_claims(spark, folder), ["id", "claim_amount"])


def cast_claim_id_to_int(spark: SparkSession, folder: str) -> DataFrame:
    """The claim source with ``id`` as a 32-bit int (NULL when out of range)."""
    return cast_column(_claims(spark, folder), "id", "int")


def filter_claims_by_ids(
    spark: SparkSession, folder: str, ids: Sequence[int | None] = (100000000, 100000101, 9)
) -> DataFrame:
    """Warehouse claim rows whose id is one of ``ids``."""
    return filter_keys(read(spark, folder, CLAIMS_WAREHOUSE), "id", ids)


def new_claim_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Source claim rows whose id is not in the warehouse copy (NULL ids stay)."""
    return anti_join_new_rows(_claims(spark, folder), read(spark, folder, CLAIMS_WAREHOUSE), ["id"])


def claims_table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the claim source."""
    return table_shape(_claims(spark, folder))


def claims_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per claim column: type, non-null count and row count."""
    return column_profile(_claims(spark, folder))


def split_and_publish_claims(
    spark: SparkSession,
    folder: str,
    conn: JdbcConn | None = None,
    database: str | None = None,
    seed: int = 42,
) -> DataFrame:
    """Cast the claim id to int, split 60/40 by key hash, publish train and test to the
    relational store and the warehouse, and return the four tables stacked.

    Without ``conn`` a local session publishes to an embedded Derby database.
    """
    db = run_database(spark, database)
    rel = conn or embedded_derby(spark)
    return split_and_publish(_claims(spark, folder), "id", rel, db, seed=seed)


def claims_per_policyholder(spark: SparkSession, folder: str) -> DataFrame:
    """Per policyholder in the people source: claim rows, distinct claim ids, ids with a
    claim and the total paid amount, from the claim source (zeros when none).

    Claims are aggregated per ``people_id`` before the join, so a policyholder
    owning a large share of the claims (a fleet) is reduced to one row by
    map-side partial aggregation and never skews the join.
    """
    first = dedup_keep_first(_claims(spark, folder), ["id"], ["file_seq"]).select(
        "people_id", "id", "claim_flag", money_to_long("claim_amount").alias("amount")
    )
    per_person = _claims(spark, folder).groupBy("people_id").agg(
        F.count(F.lit(1)).alias("n_claim_rows"), F.count_distinct("id").alias("n_claim_ids")
    )
    flagged = first.where(F.col("claim_flag") == 1).groupBy("people_id").agg(
        F.count(F.lit(1)).alias("n_ids_with_claim"), F.sum("amount").alias("paid_amount")
    )
    people = read(spark, folder, PEOPLE_SOURCE).select("people_id", "full_name")
    out = people.join(per_person, "people_id", "left").join(flagged, "people_id", "left")
    return out.select(
        "people_id",
        "full_name",
        F.coalesce("n_claim_rows", F.lit(0)).cast("bigint").alias("n_claim_rows"),
        F.coalesce("n_claim_ids", F.lit(0)).cast("bigint").alias("n_claim_ids"),
        F.coalesce("n_ids_with_claim", F.lit(0)).cast("bigint").alias("n_ids_with_claim"),
        F.coalesce("paid_amount", F.lit(0)).cast("bigint").alias("paid_amount"),
    )


def late_claim_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Claim rows received after a row with a larger claim id: the rows a high-water-mark
    load on id would skip, with how late each arrived."""
    from loadwright.operators.arrivals import late_arrivals

    late = late_arrivals(_claims(spark, folder), "id", "received_at")
    return late.select("id", "file_seq", "received_at", "earliest_later_key_at", "late_by_micros")


def monthly_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Claim ids, claims, claim rate and paid dollars per month and state, per month, and overall.

    An id counts once, by its first row.  Ids whose policyholder or state is unknown
    form one group with a NULL state.  Claims are summed per policyholder and month
    before the join, so a policyholder with many claims is a few rows there.
    """
    first = dedup_keep_first(read(spark, folder, CLAIMS_SOURCE), ["id"], ["file_seq"])
    month = F.trunc("received_at", "month").alias("month")
    per_person = first.groupBy("people_id", month).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("claim_flag") == 1).alias("n_claims"),
        F.coalesce(F.sum(money_to_long("claim_amount")), F.lit(0)).alias("paid"),
    )
    states = read(spark, folder, PEOPLE_SOURCE).select("people_id", "state")
    totals = [F.sum(c).alias(c) for c in ("n_records", "n_claims", "paid")]
    per_state = per_person.join(states, "people_id", "left").groupBy("month", "state").agg(*totals)
    report = per_state.rollup("month", "state").agg(F.grouping_id().alias("summed"), *totals)
    level = F.when(F.col("summed") == 0, "state").when(F.col("summed") == 1, "month").otherwise("all")
    rate = F.col("n_claims") / F.col("n_records")
    return report.select(level.alias("level"), "month", "state", "n_records", "n_claims", rate.alias("claim_rate"), "paid")


def stratified_claim_split(spark: SparkSession, folder: str) -> DataFrame:
    """Claim ids split 60/40 into train and test, with exactly that share of the ids with and without a claim."""
    first = dedup_keep_first(_claims(spark, folder).select("id", "claim_flag", "file_seq"), ["id"], ["file_seq"])
    return stratified_split(first.select("id", "claim_flag"), "id", "claim_flag")


def claims_profile_per_load(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """The column profile of the claims table after each monthly load.

    Months before the latest are profiled in one pass, as when a profile is first set up; the
    latest month then adds its own rows to the stored profile.
    """
    table = f"{run_database(spark, database)}.claims_profile"
    claims = _claims(spark, folder)
    month = F.trunc("received_at", "month")
    latest = claims.agg(F.max(month)).first()[0]
    add_to_profile(claims.where(month < F.lit(latest)), table, month)
    profile = add_to_profile(claims.where(month == F.lit(latest)), table, month)
    return profile.select(F.col("load").alias("month"), "column_name", "n_rows", "non_null", "approx_distinct")
