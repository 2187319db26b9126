"""Console sink for previewing DataFrames on standard output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwharf.sinks.micro_batches import StreamSettings


def write_to_console(
    df: DataFrame,
    settings: StreamSettings | None = None,
    mode: str = "append",
    limit: int = 20,
) -> StreamingQuery | None:
    """Print the first ``limit`` rows of a batch, or start a streaming query that does so for each micro-batch."""
    if not df.isStreaming:
        df.show(limit)
        return None
    writer = settings.writer(df) if settings else df.writeStream
    return writer.format("console").outputMode(mode).option("numRows", limit).start()


def print_all(df: DataFrame) -> None:
    """Print every row of a batch in order, fetching one partition at a time to limit driver memory use."""
    print("", *df.columns, "", sep="|")
    cells = [
        F.coalesce(F.col(name).cast("string"), F.lit("NULL")) for name in df.columns
    ]
    for (line,) in df.select(F.concat_ws("| ", *cells)).toLocalIterator(
        prefetchPartitions=True
    ):
        print(f"|{line}|")
