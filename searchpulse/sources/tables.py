"""Reading tables: landed tables under a root folder, and layers by name or path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from searchpulse.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_table(
    spark: SparkSession,
    name_or_path: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    merge_schema: bool = False,
) -> DataFrame:
    """Scan a layer by catalog name or by path.

    A value holding ``/`` or ``:`` is a path; anything else is a catalog name.
    ``merge_schema`` reconciles Parquet files written before and after a column
    was added (appends admit new columns).
    """
    if "/" not in name_or_path and ":" not in name_or_path:
        return spark.table(name_or_path)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema and fmt == "parquet":
        reader = reader.option("mergeSchema", "true")
    return reader.load(name_or_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system the session uses."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def stream_landed(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read landed table ``name`` as a file stream with its declared schema.

    The table may be a folder of Parquet files (new files are new data) or a
    single ``name.parquet`` file inside ``root``.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    path = table_path(root, name)
    if is_directory(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(root)
