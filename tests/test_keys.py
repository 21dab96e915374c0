"""Dense ids without a single-task sort equal Spark's dense_rank."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from showlake.operators.keys import dense_ids

NAMES = st.one_of(st.none(), st.text(alphabet="aAbé é́ ,z", min_size=0, max_size=4))


def _expected(df):
    return {
        r.name: r.id
        for r in df.select("name").distinct()
        .select("name", F.dense_rank().over(Window.orderBy(F.col("name").asc_nulls_first())).alias("id"))
        .collect()
    }


@settings(max_examples=15, deadline=None)
@given(names=st.lists(NAMES, min_size=0, max_size=60), ranges=st.integers(min_value=1, max_value=9))
def test_matches_dense_rank(spark, names, ranges):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: r.id for r in dense_ids(df, "name", "id", ranges=ranges).collect()}
    assert got == _expected(df)


def test_many_values_use_many_ranges(spark):
    df = spark.range(5000).select(F.format_string("n%05d", (F.col("id") * 7919) % 5000).alias("name"))
    ids = dense_ids(df, "name", "id", ranges=16)
    got = {r.name: r.id for r in ids.collect()}
    assert got == {f"n{i:05d}": i + 1 for i in range(5000)}
    plan = ids._jdf.queryExecution().executedPlan().toString()
    # Only the sizes of the partitions are ordered globally.
    assert plan.count("windowspecdefinition(") == plan.count("sum(_size") > 0
