"""Table types that let a job append rows and save its progress together."""

from pyspark.sql import DataFrame

from logwharf.sinks.catalog import CatalogTable
from logwharf.sinks.hudi import HudiTable
from logwharf.sinks.table import Progress, Table

AppendTarget = CatalogTable | HudiTable | Table


def append_to(
    target: AppendTarget,
    df: DataFrame,
    progress: Progress,
    partition_by: str | None = None,
) -> None:
    """Append a batch, creating the table, evolving its schema or compacting it as needed.

    ``partition_by`` only applies to a new catalog table; the other table types define their own partitioning.
    """
    if isinstance(target, CatalogTable):
        target.create(df.schema, partition_by)
        target.widen(df.schema)
    target.append(df, progress)
    if isinstance(target, Table):
        target.fold()
