"""What a task holds does not grow with the table: more rows are dealt to more tasks."""

import re

import pytest

from tideline.operators import partitioning
from tideline.plans import traffic, wall_clock


@pytest.fixture
def base(spark, tmp_path, monkeypatch):
    """Small made-up logs of 600 rows, with copies, and a limit of 10 rows a task."""
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 10)
    views = [(i, i % 7, i % 5, None if i % 11 == 0 else i % 5 % 2, "buy" if i % 4 == 0 else "pv", 1_000_000 + i * 60) for i in range(590)]
    spark.createDataFrame(views + views[:10], "seq long, user_id long, item_id long, category_id int, behavior string, ts long") \
        .write.parquet(f"{tmp_path}/behavior_log.parquet")
    spark.createDataFrame([(i, f"s{i % 3}", i * 1000, i % 9) for i in range(600)], "seq long, id string, ts long, vc int") \
        .write.parquet(f"{tmp_path}/sensor_reading.parquet")
    spark.createDataFrame([(i, i * 1000) for i in range(600)], "seq long, proc_ts long").write.parquet(f"{tmp_path}/reading_clock.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield str(tmp_path)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffles(df, capsys) -> list[str]:
    capsys.readouterr()
    df.explain()
    return re.findall(r"hashpartitioning\((.*?)\)", re.sub(r"#\d+L?", "", capsys.readouterr().out))


def test_hot_items(spark, base, capsys):
    views = spark.read.parquet(f"{base}/behavior_log.parquet").where("behavior = 'pv'").count()
    assert f"item_id, w_end, {-(-2 * views // 10)}" in shuffles(traffic.hot_items(spark, base), capsys)


def test_hot_items_in_sql(spark, base, capsys):
    source = spark.read.parquet(f"{base}/behavior_log.parquet").selectExpr("*", "timestamp_seconds(ts) AS et")
    assert "item_id, w_end, 77" in shuffles(spark.sql(traffic.HOT_ITEMS_BY_SQL, source=source, tasks=77), capsys)
    assert sorted(map(tuple, traffic.hot_items_to_keyed_table(spark, base).select("w_end", "item_id", "item_count", "rk").collect())) \
        == sorted(map(tuple, traffic.hot_items(spark, base).collect()))


def test_category_funnel(spark, base, capsys):
    funnel = traffic.category_daily_funnel(spark, base)
    assert "user_id, category_id, 60" in shuffles(funnel, capsys)
    assert sum(r["pv"] + r["buy"] for r in funnel.collect()) == 590


def test_readings_and_clock_are_shuffled_once_each(spark, base, capsys):
    assert shuffles(wall_clock.handled_readings(spark, base), capsys) == ["seq, 240", "seq, 240"]


def test_pairs_of_items_are_not_shuffled_again_for_their_sizes(spark, base, capsys):
    assert not [keys for keys in shuffles(traffic.related_items(spark, base), capsys) if keys.startswith(("low", "high"))]
