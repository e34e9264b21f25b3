from pyspark.sql import functions as F

from shopworks import session


def test_shared_dir_prefers_the_configured_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    session.use_default_shared_dir("/elsewhere")
    try:
        assert session.shared_dir(spark) == configured.rstrip("/")
        run = session.new_run_dir(spark, "job")
        assert run.startswith(configured.rstrip("/") + "/job-")
        assert run != session.new_run_dir(spark, "job")
    finally:
        session.use_default_shared_dir(None)


def test_configure_sets_utc_and_adaptive_execution(spark):
    session.configure(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_run_concurrently_returns_every_result(spark):
    results = session.run_concurrently({str(i): (lambda i=i: spark.range(i).count()) for i in range(4)})
    assert results == {"0": 0, "1": 1, "2": 2, "3": 3}


def test_materialize_leaves_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        files = disk.getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle")}

    before = shuffle_files()
    stored = session.materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert stored.count() == 7
    assert not {x for x in shuffle_files() - before if x.endswith(".data")}
