"""Shared pieces of the text operators: Arrow functions over a text column, and row selection by id."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualake.operators.skew import MAX_BROADCAST_ROWS, fits_broadcast
from aqualake.session import run_dir

# Texts handed to a function at once; keeps a task's Python memory small whatever Spark's Arrow batch size is.
ROWS_AT_ONCE = 512


def text_function(return_type: str, setup: Callable[[], Callable[[list[str]], pa.Array]]) -> Callable[..., Column]:
    """A column function over texts that prepares its state once per task.

    ``setup()`` returns a function from a list of texts to an Arrow array of as
    many values. A null text counts as empty.
    """

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        values = setup()
        for column in columns:
            parts = [values(column.slice(at, ROWS_AT_ONCE).fill_null("").to_pylist())
                     for at in range(0, max(len(column), 1), ROWS_AT_ONCE)]
            yield pa.concat_arrays(parts)

    return F.arrow_udf(run, return_type)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of the cluster's shared storage and read back.

    Later steps read the files instead of repeating the work, also after an executor is lost.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def without_ids(df: DataFrame, id_col: str, dropped: DataFrame) -> DataFrame:
    """Rows of ``df`` whose id is not in the one-column table ``dropped``; rows with a null id stay.

    The list of ids is broadcast when it is short enough; otherwise both sides are shuffled.
    """
    ids = dropped.select(F.col(dropped.columns[0]).alias(id_col))
    if fits_broadcast(ids, MAX_BROADCAST_ROWS, screen=False):
        ids = F.broadcast(ids)
    return df.join(ids, id_col, "left_anti").select(*df.columns)
