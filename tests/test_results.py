"""Saved results are found by any address of their storage, and a changed input is noticed."""

from assaylab.plans import results
from assaylab.session import bounded_broadcast
from assaylab.streaming.state import unseen


def test_results_on_a_path_with_a_scheme(spark, tmp_path):
    root = f"file://{tmp_path}/in"
    spark.range(3).write.parquet(f"{root}/measurements.parquet")
    before = results.result_path(spark, root, "x", {})
    assert before == results.result_path(spark, root, "x", {})
    assert not results.is_complete(spark, before)
    assert results.is_complete(spark, f"{root}/measurements.parquet")
    spark.range(9).write.mode("append").parquet(f"{root}/measurements.parquet")
    assert results.result_path(spark, root, "x", {}) != before


def test_late_rows_are_new_and_repeats_are_not(spark):
    seen = spark.sql("select 1L k, timestamp_ntz'2026-01-05' t union all select null, timestamp_ntz'2026-01-01'")
    batch = spark.sql("select * from values (1L, timestamp_ntz'2026-01-05'), (2L, timestamp_ntz'2020-01-01'), "
                      "(2L, timestamp_ntz'2020-01-01'), (null, timestamp_ntz'2026-01-01') as b(k, t)")
    assert [r.k for r in unseen(batch, seen, ["k", "t"], "t").collect()] == [2]
    assert unseen(batch, None, ["k", "t"], "t").count() == 3


def test_only_small_sides_are_broadcast(spark):
    hinted = lambda df: "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()
    wide = spark.sql("select id, repeat('x', 1000) text, array(id, null) a, cast(null as string) t from range(100)")
    assert hinted(bounded_broadcast(wide))
    assert not hinted(bounded_broadcast(wide, max_rows=99))
    assert not hinted(bounded_broadcast(wide, max_bytes=100_000))
