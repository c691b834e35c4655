"""Access to the text tables of a data folder."""

from __future__ import annotations

import functools
import os
import shutil
import tempfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Bytes sent to a Python worker at once, unless the application sets its own
# limit: batches are held several times over, on both sides.
BATCH_LIMIT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"

PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that their
    Python workers can import it without an installation, and keep the batches
    that they get small."""
    sc = spark.sparkContext
    if sc.getConf().get(BATCH_LIMIT) is None:
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)
    name = f"{os.path.basename(PACKAGE)}.zip"
    if name not in sc._python_includes:
        folder = tempfile.mkdtemp(prefix="package-")
        sc.addPyFile(shutil.make_archive(os.path.join(folder, name[:-4]), "zip", os.path.dirname(PACKAGE),
                                         os.path.basename(PACKAGE)))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``data_dir``, for jobs whose work runs in Python
    workers too."""
    ship_package(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def keeps_columns(*needed: str) -> Callable:
    """Decorator of an operator that reads the ``needed`` columns of a table and
    adds others: whatever further columns are called, they come through.

    The operator sees them under names that meet none of its own. The result has
    the columns of the input in their order, then the added ones; an input column
    with the name of an added one gets ``_input`` behind its name."""
    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(operator)
        def run(rows: DataFrame, *args, **options) -> DataFrame:
            inner = [c.lower() if c.lower() in needed else f"_input{i}" for i, c in enumerate(rows.columns)]
            result = operator(rows.toDF(*inner), *args, **options)
            added = [c for c in result.columns if c not in inner]
            taken = {c.lower() for c in added}

            def outer(name: str) -> str:
                if name.lower() in taken:
                    while name.lower() in taken | {c.lower() for c in rows.columns}:
                        name += "_input"
                return name

            return result.select(*inner, *added).toDF(*map(outer, rows.columns), *added)

        return run

    return wrap


def without_added(result: DataFrame, rows: DataFrame) -> DataFrame:
    """What an operator that ``keeps_columns`` made of ``rows``, with their columns only."""
    return result.select(result.columns[:len(rows.columns)]).toDF(*rows.columns)
