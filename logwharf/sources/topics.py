"""Read topics from captured files or from Kafka as DataFrames with the envelope schema."""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logwharf.operators.offsets import Offsets, filter_by_offsets
from logwharf.operators.records import select_envelope_columns
from logwharf.schemas import DELIVERED_RECORD_SCHEMA, ENVELOPE_SCHEMA
from logwharf.small_tables import create_local_df
from logwharf.sources.files import read_files, infer_parquet_schema, stream_files

# The Kafka connector's sentinel value for a partition's earliest offset.
_EARLIEST_OFFSET = -2


@dataclass(frozen=True)
class Log(ABC):
    """Base class for topic readers. If no topics are given, all topics are read."""

    spark: SparkSession

    @abstractmethod
    def read_topic(self, *topics: str) -> DataFrame:
        """Read all records currently in the topics."""

    @abstractmethod
    def stream_topic(self, *topics: str) -> DataFrame:
        """Stream the topics from their earliest offsets."""

    def read_topic_since(
        self, topic: str, start: Offsets, stop: Offsets | None = None
    ) -> DataFrame:
        """Read records from ``start`` (inclusive) to ``stop`` (exclusive); see ``filter_by_offsets``."""
        return filter_by_offsets(self._seek(topic, start, stop), start, stop)

    def _seek(self, topic: str, start: Offsets, stop: Offsets | None) -> DataFrame:
        """Scan the topic. Subclasses may push down the offset bounds to skip records outside them."""
        return self.read_topic(topic)


@dataclass(frozen=True)
class FileLog(Log):
    """Records captured in a Parquet file, or in a folder of Parquet files that is read recursively."""

    path: str
    batch_bytes: int | None = None

    def read_topic(self, *topics: str) -> DataFrame:
        return _filter_by_topics(
            read_files(self.spark, self.path, self._schema), topics
        )

    def stream_topic(self, *topics: str) -> DataFrame:
        return _filter_by_topics(
            stream_files(
                self.spark, self.path, self._schema, batch_bytes=self.batch_bytes
            ),
            topics,
        )

    @cached_property
    def _schema(self) -> StructType:
        """The schema inferred from the files, if any. Forcing the envelope schema would read missing columns as null."""
        return infer_parquet_schema(self.spark, self.path, ENVELOPE_SCHEMA)


@dataclass(frozen=True)
class DeliveredLog(Log):
    """Captured records tagged with a ``delivery_no``, limited to deliveries up to and including ``until``."""

    path: str
    until: int

    def read_topic(self, *topics: str) -> DataFrame:
        return self._delivered(
            read_files(self.spark, self.path, DELIVERED_RECORD_SCHEMA), topics
        )

    def stream_topic(self, *topics: str) -> DataFrame:
        return self._delivered(
            stream_files(self.spark, self.path, DELIVERED_RECORD_SCHEMA), topics
        )

    def _delivered(self, df: DataFrame, topics: Sequence[str]) -> DataFrame:
        return _filter_by_topics(df.where(F.col("delivery_no") <= self.until), topics)


@dataclass(frozen=True)
class KafkaLog(Log):
    """A Kafka cluster, read through Spark's Kafka connector, which must be on the classpath.

    The connector can only seek if it is given an offset for every partition. So an incremental read fetches
    the partition list from the brokers, unless the topic is in ``partition_counts``.
    """

    servers: str
    partition_counts: Mapping[str, int] = field(default_factory=dict)
    extra_options: Mapping[str, str] = field(default_factory=dict)

    def options(
        self,
        topics: Sequence[str],
        start: Offsets | None = None,
        stop: Offsets | None = None,
    ) -> dict:
        """Build the connector options. Aborted transactions are excluded, and hot partitions are split."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.isolation.level": "read_committed",
            "groupIdPrefix": "-".join(["logwharf", *topics]),
            "maxRecordsPerPartition": "5000000",
            "maxOffsetsPerTrigger": "1000000000",
            "startingOffsets": "earliest",
            **self._selection(topics, start or {}, stop),
            **self.extra_options,
        }

    def read_topic(self, *topics: str) -> DataFrame:
        return select_envelope_columns(
            self.spark.read.load(format="kafka", **self.options(topics))
        )

    def stream_topic(self, *topics: str) -> DataFrame:
        return select_envelope_columns(
            self.spark.readStream.load(format="kafka", **self.options(topics))
        )

    def _seek(self, topic: str, start: Offsets, stop: Offsets | None) -> DataFrame:
        if stop is not None and not stop:
            return create_local_df(self.spark, [], ENVELOPE_SCHEMA)
        return select_envelope_columns(
            self.spark.read.load(format="kafka", **self.options([topic], start, stop))
        )

    def _selection(
        self, topics: Sequence[str], start: Offsets, stop: Offsets | None
    ) -> dict[str, str]:
        """Build the subscription and offset options. Offset bounds are only supported for a single topic."""
        if not topics:
            return {"subscribePattern": "[^_].*"}
        topic = topics[0]

        def format_start_offsets(partitions: Iterable[int]) -> str:
            return json.dumps(
                {
                    topic: {
                        partition: start.get(partition, _EARLIEST_OFFSET)
                        for partition in partitions
                    }
                }
            )

        if stop:
            assignment = json.dumps({topic: list(stop)})
            end_offsets = json.dumps({topic: dict(stop)})
            return {
                "assign": assignment,
                "startingOffsets": format_start_offsets(stop),
                "endingOffsets": end_offsets,
            }
        if start:
            return {
                "subscribe": topic,
                "startingOffsets": format_start_offsets(self._partitions(topic)),
            }
        return {"subscribe": ",".join(topics)}

    def _partitions(self, topic: str) -> Iterable[int]:
        if topic in self.partition_counts:
            return range(self.partition_counts[topic])
        consumer = self._consumer()
        try:
            return sorted(info.partition() for info in consumer.partitionsFor(topic))
        finally:
            consumer.close()

    def _consumer(self):
        """Create a ``KafkaConsumer`` using the connector's bundled Java client and the same Kafka settings."""
        properties = self.spark._jvm.java.util.Properties()
        for prefix in ("key", "value"):
            properties.put(
                f"{prefix}.deserializer",
                "org.apache.kafka.common.serialization.ByteArrayDeserializer",
            )
        for name, value in self.options([]).items():
            if name.startswith("kafka."):
                properties.put(name.removeprefix("kafka."), value)
        try:
            return self.spark._jvm.org.apache.kafka.clients.consumer.KafkaConsumer(
                properties
            )
        except TypeError as error:
            raise RuntimeError(
                "cannot list partitions without Kafka's client; give the partition counts"
            ) from error


def _filter_by_topics(df: DataFrame, topics: Sequence[str]) -> DataFrame:
    records_df = select_envelope_columns(df)
    return records_df.where(F.col("topic").isin(*topics)) if topics else records_df
