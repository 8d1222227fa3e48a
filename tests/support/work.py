"""Helpers for measuring Spark execution, such as rows scanned and jobs triggered."""

import uuid

from tests.support.settings import with_settings


def rows_scanned(rows):
    """Execute the DataFrame and return the total output row count of its Parquet scans."""
    with with_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = rows.select("*")
        replanned_df.collect()
        leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_spark_jobs(spark, action):
    """Run ``action`` and return the number of Spark jobs it triggers."""
    job_group_id = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def sum_plan_metric(rows, operator_name, metric_name):
    """Execute the plan without AQE or auto-broadcast to mimic large tables, and sum a metric over matching operators."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with with_settings(rows.sparkSession, settings):
        plan = rows.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
    nodes = [plan]
    for node in nodes:
        nodes += map(node.children().apply, range(node.children().size()))
    return sum(
        node.metrics().apply(metric_name).value()
        for node in nodes
        if node.nodeName() == operator_name
    )
