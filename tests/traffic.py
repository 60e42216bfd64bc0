"""Collect shuffle and result size metrics for a block of code from Spark's status store."""

import uuid
from collections import Counter
from contextlib import contextmanager


@contextmanager
def traffic(spark):
    """Yield a counter of stage metrics for the Spark jobs run inside the ``with`` block.

    The counter is populated on exit: ``rows`` and ``bytes`` are the shuffle write totals, and
    ``to_driver`` is the size in bytes of the task results sent to the driver.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows=stage.shuffleWriteRecords(),
            bytes=stage.shuffleWriteBytes(),
            to_driver=stage.resultSize(),
        )
