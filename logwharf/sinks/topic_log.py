"""Publish records to a topic that is stored as Parquet files, which ``FileLog`` reads and streams."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwharf.operators.offsets import new_block_sizes, with_new_positions
from logwharf.schemas import ENVELOPE_SCHEMA, get_table_path
from logwharf.session import cached
from logwharf.small_tables import collect_metadata
from logwharf.sources.files import read_files, infer_parquet_schema
from logwharf.storage import Folder, unique_name

CREATE_TIME_TYPE = 0


class TopicLog:
    """An append-only topic at ``<base path>/<table name of the topic>``, with one writer at a time.

    Each batch is written to a hidden staging folder together with the new end offsets, then atomically
    renamed to the next segment. So readers need no index and never see a partial batch.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, topic: str, partitions: int
    ):
        self.spark = spark
        self.topic = topic
        self.folder = Folder(spark, get_table_path(base_path, topic))
        self._segments = self.folder.last_in_series(_segment_name)
        self.progress = {"end_offsets": [0] * partitions}
        if self._segments:
            self.progress = self.folder.read_json(
                f"{_segment_name(self._segments)}/_progress.json"
            )
        if len(self.progress["end_offsets"]) != partitions:
            raise ValueError(f"topic {topic} does not have {partitions} partitions")

    def publish(
        self,
        records_df: DataFrame,
        order_by: Sequence[str],
        progress: Mapping | None = None,
        *,
        keep: Sequence[str] = (),
        repeated: bool = False,
    ) -> None:
        """Append rows with ``msg_key``, ``msg_value`` and ``msg_timestamp``, ordered by the ``order_by`` columns.

        ``with_new_positions`` assigns partitions and offsets. The ``keep`` columns are stored after the envelope,
        like record headers, to track lineage. With ``repeated``, the input is read twice, once to compute block
        sizes and once to write, so cache it if it is expensive to compute.
        """
        end_offsets = list(self.progress["end_offsets"])
        staging_dir = unique_name("_drafts/segment")
        if repeated:
            with cached(
                new_block_sizes(records_df, len(end_offsets), order_by)
            ) as sizes_df:
                self._write(
                    with_new_positions(
                        records_df, len(end_offsets), order_by, repeated, sizes_df
                    ),
                    staging_dir,
                    keep,
                )
                record_counts = collect_metadata(
                    sizes_df.groupBy("new_partition").sum("_total"), "partitions"
                )
        else:
            # Count the written files: counting the input would rerun its shuffles, which costs more than reading one column.
            self._write(
                with_new_positions(records_df, len(end_offsets), order_by),
                staging_dir,
                keep,
            )
            written_df = read_files(
                self.spark, self.folder.path_of(staging_dir), ENVELOPE_SCHEMA
            )
            record_counts = collect_metadata(
                written_df.groupBy("msg_partition").count(), "partitions"
            )
        for partition, count in record_counts:
            end_offsets[partition] += count
        new_progress = {**self.progress, **(progress or {}), "end_offsets": end_offsets}
        self.folder.write_json(f"{staging_dir}/_progress.json", new_progress)
        self.folder.publish(staging_dir, _segment_name(self._segments + 1))
        self._segments, self.progress = self._segments + 1, new_progress

    def read(self) -> DataFrame:
        """Read all published records, including any extra columns stored with the envelope."""
        return read_files(
            self.spark,
            self.folder.path,
            infer_parquet_schema(self.spark, self.folder.path, ENVELOPE_SCHEMA),
        )

    def _write(
        self, records_df: DataFrame, staging_dir: str, keep: Sequence[str]
    ) -> None:
        """Write records to the staging folder, shifting their new offsets by each partition's current end offset."""
        base_offset = F.expr(
            f"array({', '.join(f'{end}L' for end in self.progress['end_offsets'])})[new_partition]"
        )
        segment_df = records_df.select(
            F.col("msg_key").cast("binary"),
            F.col("msg_value").cast("binary"),
            F.lit(self.topic),
            "new_partition",
            base_offset + F.col("new_offset"),
            "msg_timestamp",
            F.lit(CREATE_TIME_TYPE),
            *keep,
        ).toDF(*ENVELOPE_SCHEMA.names, *keep)
        segment_df.write.parquet(self.folder.path_of(staging_dir))


def _segment_name(number: int) -> str:
    return f"segment-{number:010d}"
