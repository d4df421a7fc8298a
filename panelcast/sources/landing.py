"""Export a table with one file per row to a landing folder."""

from urllib.parse import quote, unquote
from uuid import uuid4

from pyarrow import ArrowException
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.concurrency import spread
from panelcast.sources import files
from panelcast.sources.outputs import new_staging_folder, commit_staging_folder


def _write_with_arrow(files_df: DataFrame, uri: str) -> None:
    """Write the files byte for byte from each task. A retried task overwrites the same paths."""

    def write_files(batches):
        filesystem, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                temp_path = f"{root}/_draft-{uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, f"{root}/{name.as_py()}")
            yield batch.select(["name"])

    files_df.mapInArrow(write_files, "name STRING").write.format("noop").mode(
        "append"
    ).save()


def _write_with_spark(files_df: DataFrame, folder: str) -> None:
    """Write the files with Spark's text writer, which adds a trailing newline.

    Much slower than Arrow, because every file needs its own partition folder and a rename.
    """
    spark = files_df.sparkSession
    staging_folder = new_staging_folder(folder)
    files_df.write.partitionBy("name").text(staging_folder, compression="none")
    for partition in files.list_names(spark, staging_folder):
        (part_file,) = files.list_names(spark, f"{staging_folder}/{partition}")
        name = unquote(partition.removeprefix("name="))
        commit_staging_folder(
            spark, f"{staging_folder}/{partition}/{part_file}", folder, name
        )


def write_landing_files(deliveries_df: DataFrame, folder: str) -> None:
    """Atomically write each ``csv_text`` value to ``<file id>-<kind>.csv``."""
    spark = deliveries_df.sparkSession
    escaped_kind = F.replace(F.url_encode("file_kind"), F.lit("-"), F.lit("%2D"))
    files_df = spread(deliveries_df).select(
        F.format_string("%d-%s.csv", "file_id", escaped_kind).alias("name"),
        F.coalesce("csv_text", F.lit("")).alias("content"),
    )
    files.make_folder(spark, folder)
    uri = quote(files.qualify_path(spark, folder), safe=":/@")
    try:
        FileSystem.from_uri(uri)
    except (ArrowException, OSError):
        _write_with_spark(files_df, folder)
    else:
        _write_with_arrow(files_df, uri)
