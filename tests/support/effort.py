"""Helpers that count Spark jobs and collect input and shuffle row metrics from a temporary event log."""

import json
from collections import Counter
from contextlib import contextmanager
from uuid import uuid4


def count_spark_jobs(spark, action):
    """Run an action and return the number of Spark jobs it triggers on any thread."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


@contextmanager
def rows_handled(spark, folder):
    """Yield a counter of the rows 'read' and 'shuffled' in the block, populated only after the block exits.

    'busiest' is the maximum number of shuffle records read by a single task.
    """
    folder.mkdir()
    jvm = spark._jvm
    scala_sc = spark.sparkContext._jsc.sc()
    row_counts = Counter()
    conf = (
        scala_sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "effort",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        scala_sc.hadoopConfiguration(),
    )
    listener.start()
    scala_sc.listenerBus().waitUntilEmpty()
    scala_sc.addSparkListener(listener)
    try:
        yield row_counts
    finally:
        scala_sc.listenerBus().waitUntilEmpty(60_000)
        scala_sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "effort").read_text().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            row_counts["read"] += metrics["Input Metrics"]["Records Read"]
            row_counts["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            row_counts["busiest"] = max(
                row_counts["busiest"],
                metrics["Shuffle Read Metrics"]["Total Records Read"],
            )
