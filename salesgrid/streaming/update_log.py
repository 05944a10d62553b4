"""An update log: the sink for update-mode streaming aggregates.

Each micro-batch writes the new values of the groups it changed into its own
``batch_id=<n>`` folder, overwriting that folder, so a batch replayed after a
stop writes the same files again.  Readers take each group's row from the
latest batch, so the log always reads as the current totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_batch(batch: DataFrame, batch_id: int, log_dir: str) -> None:
    """Write one micro-batch's changed groups (idempotent per batch id)."""
    batch.write.mode("overwrite").parquet(f"{log_dir.rstrip('/')}/batch_id={batch_id}")


def read_current(spark: SparkSession, log_dir: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """Each group's row from the latest batch that changed it."""
    try:
        log = spark.read.parquet(log_dir)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
