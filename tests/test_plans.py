"""Physical-plan properties that matter at scale."""

import uuid

from loadwright.operators import dedup_keep_first
from loadwright.plans import claims
from loadwright.sources import  parquet_table


def plan_text(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_first_row_per_key_limits_groups_before_the_shuffle(spark, sf001, capsys):
    df = dedup_keep_first(parquet_table(spark, sf001, "claim_records"), ["id"], ["file_seq"])
    text = plan_text(df, capsys)
    before, _, after = text.partition("Exchange")
    assert "WindowGroupLimit" in before and "WindowGroupLimit" in after


def test_claims_per_policyholder_aggregates_before_joining(spark, sf001, capsys):
    text = plan_text(claims.claims_per_policyholder(spark, sf001), capsys)
    join_at = min(i for i in (text.find("SortMergeJoin"), text.find("BroadcastHashJoin")) if i >= 0)
    assert "HashAggregate" in text[join_at:]
