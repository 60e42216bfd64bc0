"""Temporary Spark session config overrides for tests."""

from contextlib import contextmanager

from wordwing.plans import limits

# Force small inputs through the large-scale code paths: tiling, blocking and no broadcast joins.
LARGE_SCALE_CONF = {
    limits.ROWS_PER_TASK_KEY: "3",
    limits.BROADCAST_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


@contextmanager
def session_settings(spark, settings):
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
