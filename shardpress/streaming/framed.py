"""Page records kept current while the lines of their files arrive in any order.

A line that arrives late can open, close or split a record, so records cannot be final before
their file is whole. Each micro-batch therefore stores its lines, frames the files it touched
again from all their lines so far, with the operator that batch jobs use, and stores the
result under its batch id. A file's current records are those of the last batch that touched
it. Running a batch again after a failure rewrites the same folders.

All work on lines is distributed by the framing's own chunks, so a file that holds most of a
delivery still spreads over the cluster. A file is framed once per delivery that has lines of it:
few large deliveries cost less than many small ones.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardpress.operators import framing

LINES = "file_name string, line_no long, line string, batch long"
TOUCHED = "file_name string, batch long"
RECORDS = "file_name string, shard_key string, record string, batch long"


def reframe(root: str):
    """A ``foreachBatch`` handler that keeps the tables under ``root`` current."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"batch={int(batch_id)}"
        batch.select("file_name", "line_no", "line").write.mode("overwrite").parquet(f"{root}/lines/{folder}")
        lines = spark.read.schema(LINES).parquet(f"{root}/lines").where(F.col("batch") <= batch_id)
        (lines.where(F.col("batch") == batch_id).select("file_name").distinct()
         .write.mode("overwrite").parquet(f"{root}/touched/{folder}"))
        touched = spark.read.schema("file_name string").parquet(f"{root}/touched/{folder}")
        records = framing.frame_records(lines.drop("batch").join(touched, "file_name", "left_semi"))
        (records.where("complete").select("file_name", "shard_key", "record")
         .write.mode("overwrite").parquet(f"{root}/records/{folder}"))

    return handle


def framed_records(spark: SparkSession, root: str) -> DataFrame:
    """The complete records of every file under ``root``: file_name, shard_key, record."""
    try:
        records = spark.read.schema(RECORDS).parquet(f"{root}/records")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RECORDS).drop("batch")
    last = (spark.read.schema(TOUCHED).parquet(f"{root}/touched")
            .groupBy("file_name").agg(F.max("batch").alias("batch")))
    return records.join(last, ["file_name", "batch"], "left_semi").drop("batch")
