"""Topic sources and sinks.

A topic store is either Kafka (``format="kafka"``, with ``kafka.*`` options)
or its file stand-in: a folder of Parquet files with the Kafka record
columns (``topic``, ``partition``, ``offset``, ``timestamp``, ``value``). Both
give a streaming DataFrame of the same shape, so the jobs downstream do not
depend on the transport.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions import encode_json
from shopstream.session import is_folder
from shopstream.schemas import MESSAGE_SCHEMA


@dataclass(frozen=True)
class TopicStore:
    """Where topics live: ``format`` is ``kafka`` or ``files``; ``path`` is the
    folder (or a single file) of the file stand-in; ``options`` go to the reader
    or writer (for Kafka, ``kafka.bootstrap.servers`` and the like)."""

    format: str = "files"
    path: str | None = None
    options: dict = field(default_factory=dict)


def _stream_path(spark: SparkSession, path: str) -> str:
    """A file stream needs a folder or a glob; a single file becomes a one-file glob."""
    if path.endswith(".parquet") and not is_folder(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_topic(spark: SparkSession, source: TopicStore, topic: str, starting: str = "latest",
               fail_on_data_loss: bool = False, max_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to one topic as a stream of raw records.

    ``starting`` applies to a fresh query (a restart resumes from its
    checkpoint). A file stand-in has no latest offset: it reads every file
    present and then new ones.
    """
    if source.format == "kafka":
        reader = (spark.readStream.format("kafka").options(**source.options)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting)
                  .option("failOnDataLoss", str(fail_on_data_loss).lower()))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.load().select(*MESSAGE_SCHEMA.fieldNames())
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**source.options)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    return reader.parquet(_stream_path(spark, source.path)).where(F.col("topic") == topic)


def kafka_options(bootstrap_servers: str, **extra) -> dict:
    """Reader and writer options for a Kafka cluster."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    opts.update({k if k.startswith("kafka.") else f"kafka.{k}": v for k, v in extra.items()})
    return opts


def publish_topic(df: DataFrame, sink: TopicStore, topic: str | None = None,
                  checkpoint: str | None = None, trigger: dict | None = None):
    """Write each row's ``value`` as one unkeyed message.

    ``topic`` names the topic for every row; without it each row goes to the
    topic in its own ``topic`` column. A streaming ``df`` is published continuously:
    it needs a ``checkpoint``, and the started query is returned. In the file stand-in,
    a stream needs a folder of its own.
    """
    out = df if topic is None else df.withColumn("topic", F.lit(topic))
    out = out.select("topic", "value")
    if df.isStreaming:
        if sink.format != "kafka":
            out = out.withColumn("timestamp", F.current_timestamp())
        writer = (out.writeStream.options(**sink.options).option("checkpointLocation", checkpoint)
                  .trigger(**(trigger or {"availableNow": True})))
        if sink.format == "kafka":
            return writer.format("kafka").start()
        return writer.format("parquet").partitionBy("topic").start(sink.path)
    if sink.format == "kafka":
        out.write.format("kafka").options(**sink.options).save()
        return None
    (out.withColumn("timestamp", F.current_timestamp())
     .write.mode("append").options(**sink.options).partitionBy("topic").parquet(sink.path))
    return None


def route_topics(frames: dict) -> DataFrame:
    """Encode each record kind as JSON and tag it with its own topic.

    ``frames`` maps a topic name to a DataFrame of that topic's typed fields.
    The result has columns ``topic`` and ``value`` and can go to
    ``publish_topic`` without a fixed topic.
    """
    routed = None
    for topic, frame in frames.items():
        encoded = frame.select(F.lit(topic).alias("topic"),
                               encode_json(*[F.col(c) for c in frame.columns]).alias("value"))
        routed = encoded if routed is None else routed.unionByName(encoded)
    return routed
