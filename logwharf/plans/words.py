"""Word counts over the recorded stream of text lines."""

from pyspark.sql import DataFrame, SparkSession

from logwharf.operators.counting import explode_words
from logwharf.operators.sketches import estimate_frequent_values
from logwharf.plans.inputs import InputTables, Workspace
from logwharf.sinks.keyed_table import open_table
from logwharf.sources.lines import stream_lines
from logwharf.streaming.word_counts import (
    count_words_cumulatively,
    count_words_per_batch,
    count_words_per_window,
)

_WORDS_CTE = """
WITH words AS (
    SELECT received_at, unnest(string_split(regexp_replace(line_text, ' +$', ''), ' ')) AS value
    FROM text_lines WHERE NOT regexp_full_match(line_text, ' +')
)"""


def _stream_recorded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_lines(
        spark, InputTables(spark, data_dir).path("text_lines"), "parquet"
    )


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's cumulative count after the entire stream has been processed."""
    workspace = Workspace(spark, "running_words")
    count_words_cumulatively(
        _stream_recorded_lines(spark, data_dir),
        workspace.table_path,
        workspace.until_drained,
    ).wait()
    return open_table(spark, workspace.table_path).read()


WORD_TOTALS_SQL = (
    f"{_WORDS_CTE} SELECT value, count(*) AS count FROM words GROUP BY ALL"
)


def per_second_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in each one-second batch of the stream."""
    lines_df = _stream_recorded_lines(spark, data_dir)
    workspace = Workspace(spark, "words_per_second")
    count_words_per_batch(
        lines_df, workspace.table_path, workspace.until_drained
    ).wait()
    return open_table(spark, workspace.table_path).read()


WORDS_PER_SECOND_SQL = f"""{_WORDS_CTE}
SELECT date_trunc('second', received_at) AS batch_start, value, count(*) AS count FROM words GROUP BY ALL
"""


def stream_sliding_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in ten-minute windows that slide every five minutes."""
    workspace = Workspace(spark, "sliding_words")
    count_words_per_window(
        _stream_recorded_lines(spark, data_dir),
        workspace.table_path,
        workspace.until_drained,
    ).wait()
    return open_table(spark, workspace.table_path).read()


WORDS_PER_WINDOW_SQL = f"""{_WORDS_CTE},
windowed AS (
    SELECT to_timestamp(300 * (floor(epoch(received_at) / 300) - unnest([0, 1]))) AS window_start, value FROM words
)
SELECT window_start, value, count(*) AS count FROM windowed GROUP BY ALL
"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words make up at least 0.2% of the input without keeping a count for every word."""
    return estimate_frequent_values(
        explode_words(InputTables(spark, data_dir).table("text_lines")), min_share=0.002
    )
