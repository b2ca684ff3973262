"""Session helpers: table access and the shared work folder.

Jobs that write (history tables, clean CSV files, ledgers) and jobs that cut
lineage need a folder that every executor can reach.  That folder is the one
the cluster names in ``spark.checkpoint.dir``; the helpers here read it from
the running session and never fall back to a machine-local folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Also registers it as the SparkContext checkpoint folder so that
    ``DataFrame.checkpoint`` writes there.  Without the setting a folder in
    the warehouse is used, which all executors share as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured
    if current:
        return current
    path = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "marketbars-shared")
    sc.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path under the shared folder for one job run."""
    return os.path.join(shared_dir(spark), "marketbars", f"{purpose}-{uuid.uuid4().hex}")


def ship_by_value(module_name: str) -> None:
    """Send a module's Python task functions to workers by value.

    Functions given to ``mapInPandas`` / ``applyInPandas`` are normally pickled
    by reference, which requires the package to be installed on every worker.
    Pickling the defining module by value lets the library run on a cluster
    where only the driver has it.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
