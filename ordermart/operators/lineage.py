"""Cutting lineage with a reliable checkpoint.

Operators that must see exactly the same rows in the same partitions twice
(dense numbering, iterative graph algorithms) materialise their input with
``DataFrame.checkpoint``. The checkpoint goes to the shared folder the
cluster names in ``spark.checkpoint.dir``, so it survives the loss of an
executor, unlike a local checkpoint.
"""

from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by the cluster"
        )
    return df.checkpoint(eager=True)
