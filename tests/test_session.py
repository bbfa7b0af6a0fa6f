"""Jobs write under the folder the session names, each run in a folder of its own."""

from orderflow.session import new_run_folder, storage_root


def test_storage_root_comes_from_the_session(spark):
    root = storage_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_run_folders_are_new_each_time(spark):
    a, b = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert a != b and a.startswith(storage_root(spark)) and b.startswith(storage_root(spark))
