"""Count the rows a code block reads, shuffles and writes, using a dedicated Spark event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@contextmanager
def _logging_events(spark: SparkSession, file: Path) -> Iterator[None]:
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        file.name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(file.parent.as_uri()),
        conf,
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()


@contextmanager
def measuring_traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield a Counter of rows `read`, `shuffled` and `written`, populated when the block exits."""
    row_counts = Counter()
    with TemporaryDirectory() as log_dir:
        with _logging_events(spark, Path(log_dir, "events")):
            yield row_counts
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
    for task_metrics in filter(None, (event.get("Task Metrics") for event in events)):
        row_counts.update(
            read=task_metrics["Input Metrics"]["Records Read"],
            shuffled=task_metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
            written=task_metrics["Output Metrics"]["Records Written"],
        )
