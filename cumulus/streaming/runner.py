"""Starting streams over table folders and running them to the end of the available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cumulus.session import work_path
from cumulus.sources.tables import table_path


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` of ``base_dir`` as a file stream with the table's own schema.

    A table stored as a folder is streamed from that folder, so files that
    land in it later are picked up.  A table stored as one file is streamed
    from its parent folder, restricted to that file name.
    """
    path = table_path(base_dir, name)
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    first = batch.select("_metadata.file_path").first()
    file = first[0] if first else next(iter(batch.inputFiles()), "")
    if file.endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the source allows, then stop.

    Progress is recorded in ``checkpoint``; running again with the same
    checkpoint resumes after the last committed micro-batch.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def job_folder(spark: SparkSession, name: str, out_dir: str | None) -> str:
    """``out_dir`` when given (to resume a job), else a new folder below the shared checkpoint folder."""
    return out_dir or work_path(spark, name)
