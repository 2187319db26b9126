"""Streaming word counts: cumulative, over short tumbling windows, and over sliding windows.

Each job maintains its full result in the table at ``path``; read it with ``open_table``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwharf.functions.times import to_micros
from logwharf.operators.counting import (
    count_by,
    sliding_word_counts,
    tumbling_word_counts,
    explode_words,
)
from logwharf.operators.ordered import top_per_group
from logwharf.sinks.console import print_all, write_to_console
from logwharf.sinks.keyed_table import KeyedTable, MergeRule
from logwharf.sinks.micro_batches import StreamJob, StreamSettings, commit_each_batch
from logwharf.sinks.table import by_day
from logwharf.small_tables import create_local_df

# Row limits for the console previews of per-batch counts and running totals.
COUNTS_PREVIEW_LIMIT = 10
TOTALS_PREVIEW_LIMIT = 20


def count_words_cumulatively(
    lines_df: DataFrame, path: str, settings: StreamSettings, preview: bool = True
) -> StreamJob:
    """Maintain a running count of each word since the stream started.

    The state store emits only the counts updated by a micro-batch, so batch cost does not grow with the
    vocabulary, and the table still holds the full result after each batch. Counts only increase, so the
    preview needs to rank just the updated words and the previous top words.
    """
    table = KeyedTable(
        lines_df.sparkSession, path, MergeRule(["value"], totals={"count": "max"})
    )

    def upsert_counts(updates_df: DataFrame, progress: dict) -> None:
        def add_top_words_to_progress(written_df: DataFrame) -> dict:
            top_updates = written_df.orderBy(F.desc("count"), "value").take(
                TOTALS_PREVIEW_LIMIT
            )
            candidates = dict(table.progress.get("leaders", [])) | dict(top_updates)
            ranked = sorted(candidates.items(), key=lambda entry: (-entry[1], entry[0]))
            return {**progress, "leaders": ranked[:TOTALS_PREVIEW_LIMIT]}

        table.upsert(updates_df, add_top_words_to_progress)
        if preview:
            write_to_console(
                create_local_df(
                    table.spark, table.progress["leaders"], updates_df.schema
                ),
                limit=TOTALS_PREVIEW_LIMIT,
            )

    return StreamJob(
        commit_each_batch(
            count_by(explode_words(lines_df), "value"),
            table,
            upsert_counts,
            settings,
            "update",
        )
    )


def count_words_per_batch(
    lines_df: DataFrame,
    path: str,
    settings: StreamSettings,
    interval: timedelta = timedelta(seconds=1),
    preview: bool = True,
) -> StreamJob:
    """Count words in tumbling windows of length ``interval``, previewing the top ten words per window.

    Lines are assigned to windows by arrival time, so a delayed or replayed read produces the same
    counts. Counts are summed in the table, and the streaming query itself is stateless.
    """
    rule = MergeRule(["batch_start", "value"], totals={"count": "sum"})
    table = KeyedTable(lines_df.sparkSession, path, rule, by_day("batch_start"))

    def upsert_counts(batch_df: DataFrame, progress: dict) -> None:
        def preview_and_get_progress(written_df: DataFrame) -> dict:
            top_words_df = top_per_group(
                written_df,
                ["batch_start"],
                [F.desc("count"), "value"],
                COUNTS_PREVIEW_LIMIT,
            )
            print_all(top_words_df.orderBy("batch_start", "place").drop("place"))
            return progress

        table.upsert(
            tumbling_word_counts(batch_df, interval, "batch_start"),
            preview_and_get_progress if preview else progress,
        )

    settings = settings.by_default_every(f"{to_micros(interval)} microseconds")
    return StreamJob(commit_each_batch(lines_df, table, upsert_counts, settings))


def count_words_per_window(
    lines_df: DataFrame,
    path: str,
    settings: StreamSettings,
    window_duration: timedelta = timedelta(minutes=10),
    slide_duration: timedelta = timedelta(minutes=5),
) -> StreamJob:
    """Count words over sliding windows. Counts are summed in the table, so late data is never dropped."""
    rule = MergeRule(["window_start", "value"], totals={"count": "sum"})
    table = KeyedTable(lines_df.sparkSession, path, rule, by_day("window_start"))

    def upsert_counts(batch_df: DataFrame, progress: dict) -> None:
        table.upsert(
            sliding_word_counts(batch_df, window_duration, slide_duration), progress
        )

    return StreamJob(commit_each_batch(lines_df, table, upsert_counts, settings))
