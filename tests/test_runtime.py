"""Session helpers: shared folder, fresh run folders, folder claims."""

import tempfile

from affectlab import runtime


def test_run_folders_are_fresh_and_below_the_shared_folder(spark):
    root = runtime.checkpoint_root(spark)
    a, b = runtime.new_run_dir(spark, "job"), runtime.new_run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_only_folders_made_in_this_run_may_be_replaced(spark):
    existing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fresh = existing + "/new"
    assert not runtime.claim_new_folder(spark, existing)
    assert runtime.claim_new_folder(spark, fresh)
    spark.range(1).write.parquet(fresh)
    assert runtime.claim_new_folder(spark, fresh)


def test_materialize_cuts_lineage(spark):
    df = runtime.materialize(spark.range(5).selectExpr("id * 2 AS x"))
    assert sorted(r.x for r in df.collect()) == [0, 2, 4, 6, 8]
    assert "LogicalRDD" in df._jdf.queryExecution().analyzed().toString()
