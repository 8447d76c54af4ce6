"""Tables that grow by whole loads: readers see all of a load or nothing of it.

Every attempt at a load writes a folder of its own, and Spark puts the marker
``_SUCCESS`` there last. Only folders with the marker are read, so an attempt
that stops midway leaves nothing that counts, on any kind of storage. A load
that is repeated under its id is taken once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reconkit.session import unique_suffix

_MARKED = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def committed_folders(spark: SparkSession, path: str, load_id: str = "*") -> list[str]:
    """Folders of finished loads, the first finished attempt of each."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/load={load_id}/attempt=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    first: dict[str, tuple[int, str]] = {}
    for status in found or []:
        folder = status.getPath().getParent()
        load = folder.getParent().getName()
        first[load] = min(first.get(load, (status.getModificationTime(), folder.toString())),
                          (status.getModificationTime(), folder.toString()))
    return sorted(folder for _, folder in first.values())


def append_load(df: DataFrame, path: str, load_id: str) -> None:
    """Add ``df`` to the table at ``path`` as load ``load_id``, unless that load is there already.

    The id becomes part of a folder name: letters, digits, ``-`` and ``_`` only.
    """
    if not load_id or not all(c.isalnum() or c in "-_" for c in load_id):
        raise ValueError(f"not a load id: {load_id!r}")
    if not committed_folders(df.sparkSession, path, load_id):
        df.write.options(**_MARKED).parquet(f"{path}/load={load_id}/attempt={unique_suffix()}")


def read_loads(spark: SparkSession, path: str, schema: T.StructType, load_id: str = "*") -> DataFrame:
    """All rows of finished loads, or of one load; no rows if there is none."""
    folders = committed_folders(spark, path, load_id)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
