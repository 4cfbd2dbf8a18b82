"""Jobs over the policyholder source table and its warehouse copy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.dates import age_in_365_day_periods, parse_mdy_date, wall_clock_micros
from loadwright.operators.dedup import dedup_keep_first
from loadwright.operators.joins import anti_join_new_rows
from loadwright.operators.profiling import column_profile, high_water_mark, high_water_mark_value
from loadwright.operators.projection import filter_above_mark
from loadwright.operators.reconcile import changed_columns
from loadwright.plans.common import PEOPLE_SOURCE, PEOPLE_WAREHOUSE, read, run_database
from loadwright.plans.history import merge_versions
from loadwright.plans.loads import full_load, write_quarantine

AS_OF = dt.date(2025, 1, 1)


def _people(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, PEOPLE_SOURCE)


def full_load_policyholders(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Replace the warehouse people table with the whole people source and read it back."""
    db = run_database(spark, database)
    return full_load(_people(spark, folder), f"{db}.people")


def policyholders_version_history(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Merge the people source into a history table that begins with the versions of the warehouse copy."""
    table = f"{run_database(spark, database)}.people_history"
    if not spark.catalog.tableExists(table):
        merge_versions(read(spark, folder, PEOPLE_WAREHOUSE), table, "people_id", "updated_at")
    return merge_versions(_people(spark, folder), table, "people_id", "updated_at")


def with_parsed_dob(people: DataFrame, as_of: dt.date | str = AS_OF) -> DataFrame:
    """``dob`` parsed to a date and ``age`` in whole 365-day periods at ``as_of`` appended."""
    parsed = people.withColumn("dob", parse_mdy_date("dob"))
    return parsed.withColumn("age", age_in_365_day_periods("dob", as_of))


def full_load_policyholders_with_age(
    spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF, database: str | None = None
) -> DataFrame:
    """Full load of people with ``dob`` as a date and an ``age`` column."""
    db = run_database(spark, database)
    return full_load(with_parsed_dob(_people(spark, folder), as_of), f"{db}.people_with_age")


def parse_policyholder_dob(spark: SparkSession, folder: str) -> DataFrame:
    """Each policyholder's ``dob`` as a date; unparseable text is NULL."""
    return _people(spark, folder).select("people_id", parse_mdy_date("dob").alias("dob"))


def policyholder_age(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Each policyholder's age in whole 365-day periods at ``as_of``."""
    return _people(spark, folder).select(
        "people_id", age_in_365_day_periods(parse_mdy_date("dob"), as_of).alias("age")
    )


def bad_dob_rows(people: DataFrame) -> DataFrame:
    """Rows whose ``dob`` is present but does not parse."""
    return people.where(F.col("dob").isNotNull() & parse_mdy_date("dob").isNull())


def people_bad_dob_rows(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Write policyholders with an unparseable date of birth to a quarantine table."""
    db = run_database(spark, database)
    return write_quarantine(bad_dob_rows(_people(spark, folder)), f"{db}.people_bad_dob")


def people_above_mark(spark: SparkSession, folder: str, mark: int | None = 1050000) -> DataFrame:
    """Policyholders with ``people_id`` strictly above ``mark`` (all of them for no mark)."""
    return filter_above_mark(_people(spark, folder), "people_id", mark)


def people_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The largest ``people_id`` in the warehouse copy, as one row."""
    return high_water_mark(read(spark, folder, PEOPLE_WAREHOUSE), "people_id")


def policyholders_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per people column: type, non-null count and row count."""
    return column_profile(_people(spark, folder))


def late_people_missed_by_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Source policyholders a mark load can never deliver: missing from the warehouse
    copy yet at or below its mark."""
    target = read(spark, folder, PEOPLE_WAREHOUSE)
    mark = high_water_mark_value(target, "people_id")
    source = _people(spark, folder)
    if mark is None:
        return source.where(F.lit(False))
    missing = anti_join_new_rows(source.where(F.col("people_id") <= F.lit(mark)), target, ["people_id"])
    return missing


def policyholders_changed_since_load(spark: SparkSession, folder: str) -> DataFrame:
    """Policyholders whose warehouse copy differs from the source, with the changed columns."""
    source = _people(spark, folder)
    target = read(spark, folder, PEOPLE_WAREHOUSE)
    return changed_columns(source, target, "people_id")


def policyholder_claims_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each linked claim id in its policyholder's history: position in order of first
    arrival, the previous claim id and the gap since it.

    A claim id's arrival is its earliest ``received_at``.  A policyholder with a
    large share of the claims is numbered in time pieces, so no task holds
    all of its claims.
    """
    from loadwright.operators.sequence import sequence_within_group
    from loadwright.plans.common import CLAIMS_SOURCE

    claims = read(spark, folder, CLAIMS_SOURCE).where(F.col("people_id").isNotNull())
    per_id = claims.groupBy("people_id", "id").agg(F.min("received_at").alias("first_received_at"))
    seq = sequence_within_group(per_id, "people_id", "first_received_at", "id")
    return seq.select(
        "people_id",
        "id",
        "first_received_at",
        F.col("seq").alias("claim_seq"),
        F.col("prev_id").alias("previous_id"),
        F.timestamp_diff("MICROSECOND", F.col("prev_first_received_at"), F.col("first_received_at")).alias(
            "gap_micros"
        ),
    )


def claim_frequency_features(spark: SparkSession, folder: str, years: int = 5) -> DataFrame:
    """Per claim id, its policyholder's other ids and claims in the ``years`` before it, next to
    the reported ``claim_freq``.

    An id counts once, by its first row.  The counts are totals before the id's arrival
    less totals before the same moment ``years`` earlier, so a policyholder with many
    claims needs no join of claims with claims.  They are NULL without a policyholder.
    """
    from loadwright.operators.sequence import totals_before
    from loadwright.plans.common import CLAIMS_SOURCE

    kept = ["id", "people_id", "received_at", "claim_freq"]
    first = dedup_keep_first(read(spark, folder, CLAIMS_SOURCE), ["id"], ["file_seq"]).select(*kept, "claim_flag")
    since = F.col("received_at") - F.make_ym_interval(F.lit(years))

    def point(time, sign: int, record, claim):
        columns = {"at": wall_clock_micros(time), "sign": F.lit(sign), "records": record.cast("bigint"), "claims": claim.cast("bigint")}
        return F.struct(*(value.alias(name) for name, value in columns.items()))

    is_claim = F.coalesce(F.col("claim_flag") == 1, F.lit(False))
    ends = F.array(point(F.col("received_at"), 1, F.lit(1), is_claim), point(since, -1, F.lit(0), F.lit(0)))
    points = first.where("people_id IS NOT NULL").select(*kept, F.inline(ends))
    totals = totals_before(points, "people_id", "at", ["records", "claims"])
    counts = [F.sum(F.col("sign") * F.col(f"before_{m}")).alias(f"prior_{m}") for m in ("records", "claims")]
    linked = totals.groupBy(*kept).agg(*counts)
    unlinked = first.where("people_id IS NULL").select(*kept, *(F.lit(None).cast("bigint").alias(f"prior_{m}") for m in ("records", "claims")))
    return linked.unionByName(unlinked).withColumn("difference", F.col("prior_claims") - F.col("claim_freq"))
