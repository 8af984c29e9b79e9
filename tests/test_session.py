"""Session helpers: the shared checkpoint folder, work paths."""

from vitrina.session import checkpoint_dir, materialize, work_path


def test_checkpoint_folder_and_work_paths(spark):
    folder = checkpoint_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir()
    first, second = work_path(spark, "x"), work_path(spark, "x")
    assert first != second and first.startswith(folder.rstrip("/") + "/x-")


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr("id", "id * 2 AS twice")
    copy = materialize(df)
    assert sorted(copy.collect()) == sorted(df.collect())
    assert "Range" not in copy._jdf.queryExecution().optimizedPlan().toString()
