"""Tables stored between steps; all rows are invented."""

import time

from strata.llm.components import checkpointed


def test_stored_tables_leave_no_shuffle_files(spark):
    def kept():
        return set(spark.sparkContext._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses().keySet()))

    before, held = kept(), spark.range(1000).repartition(4).groupBy("id").count()
    stored = checkpointed(held)
    for _ in range(50):
        if kept() <= before:
            break
        time.sleep(0.1)
    assert kept() <= before
    assert stored.count() == held.count() == 1000
