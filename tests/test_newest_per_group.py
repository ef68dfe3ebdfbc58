"""The newest rows of each group, without ranking whole groups."""

from __future__ import annotations

from datetime import datetime, timedelta

from cardlens.operators.dedup import near_newest, newest_per_group


def test_a_hot_group_is_cut_before_it_is_ranked(spark):
    start = datetime(2024, 1, 1)
    rows = [(f"t{i:05}", "hot", start + timedelta(seconds=i // 2)) for i in range(6000)]
    rows += [("a", "small", start), ("b", "small", None), ("c", None, start)]
    df = spark.createDataFrame(rows + rows[:500], "txn_id string, grp string, txn_time timestamp")
    order = sorted(rows[:6000], key=lambda r: (-r[2].timestamp(), r[0]))
    got = {r["txn_id"] for r in newest_per_group(df, "grp", 1500).collect()}
    assert got == {r[0] for r in order[:1500]} | {"a", "b", "c"}
    ranked = near_newest(df.distinct(), "grp", 1500).where("grp = 'hot'").count()
    assert 1500 <= ranked < 1500 + 120
    assert [r["txn_id"] for r in newest_per_group(df, "grp", 1).where("grp = 'small'").collect()] == ["a"]
