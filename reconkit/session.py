"""Session helpers: shared folders for checkpoints and job outputs.

On a cluster the checkpoint folder must be shared storage that every executor
can reach, so it is always read from the session (``spark.checkpoint.dir``);
nothing here ever falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.reconkit.outputDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    ``spark.checkpoint.dir`` when the session names one, else a folder in the
    session's warehouse, which all executors of a cluster reach as well.
    """
    registered = spark.sparkContext.getCheckpointDir()
    path = spark.conf.get("spark.checkpoint.dir", None) or registered
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not registered:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder for tables and extracts written by the jobs.

    ``spark.reconkit.outputDir`` when set, else a folder beside the checkpoints.
    """
    path = spark.conf.get(OUTPUT_DIR_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark) + "/reconkit-output"


def dataset_tag(data_dir: str) -> str:
    """A folder-safe tag naming an input folder, so outputs of different inputs never mix.

    Folders may share their last name, so a checksum of the whole path is added.
    """
    path = data_dir.rstrip("/")
    tail = path.rsplit("/", 1)[-1] or "data"
    return re.sub(r"[^A-Za-z0-9._-]", "_", tail) + "-" + hashlib.sha256(path.encode()).hexdigest()[:12]


def job_output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Stable output folder of one job over one input folder (reruns overwrite it)."""
    return f"{output_root(spark)}/{dataset_tag(data_dir)}/{job}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a short-lineage copy.

    Reliable checkpoints survive executor loss, unlike cached or local
    checkpointed blocks.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def unique_suffix() -> str:
    return uuid.uuid4().hex[:12]


def materialised(df: DataFrame, stage_dir: str | None = None) -> DataFrame:
    """``df`` computed once: written to a new folder under ``stage_dir``, else checkpointed.

    The caller owns ``stage_dir`` and removes it when the results are written.
    """
    if stage_dir is None:
        return cut_lineage(df)
    path = f"{stage_dir}/{unique_suffix()}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder the calling job created in this run (never a path from an argument or the data)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
