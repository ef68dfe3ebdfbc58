"""What storing an intermediate result leaves behind."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from cardlens.sources.session import cut_lineage


def test_stored_results_leave_no_shuffle_files(spark):
    def files() -> int:
        manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return manager.getAllFiles().mkString(" ").count("shuffle_")

    before = files()
    stored = cut_lineage(spark.range(1000).withColumn("x", F.rand(1)).repartition(3, "id"))
    for _ in range(50):
        if files() <= before:
            break
        time.sleep(0.1)
    assert files() <= before
    assert stored.count() == 1000
