"""The view log as a streaming source with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlens.sources.schemas import INTERACTIONS
from viewlens.sources.tables import use_utc


# A batch reads this many files, or more where a backlog would otherwise take more than CATCH_UP_BATCHES batches.
FILES_PER_BATCH = 16
CATCH_UP_BATCHES = 3


def view_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` with the declared schema.

    Results are brought up to date after each batch, which takes time in proportion to what was read so far. So unless
    ``max_files_per_trigger`` is given, batches grow with the log, and catching up takes few of them.

    A file stream watches a folder; when ``path`` names a single file, its
    folder is watched with a file-name filter that admits only that file. Files
    are read whatever their age: by default Spark skips those more than a week
    older than the newest one.
    """
    use_utc(spark)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    files = spark.read.schema(INTERACTIONS).parquet(path).inputFiles()
    at_once = max_files_per_trigger or max(FILES_PER_BATCH, -(-len(files) // CATCH_UP_BATCHES))
    reader = spark.readStream.schema(INTERACTIONS).options(maxFilesPerTrigger=at_once, maxFileAge="36500d")
    if len(files) == 1 and files[0].rstrip("/").rsplit("/", 1)[-1] == name:
        folder = path.rstrip("/").rsplit("/", 1)[0]
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def checkpoint_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/_streams/{name}"
