"""Score files of unlabeled rows as they arrive, with a saved classifier.

The predictions go to a Parquet file sink.  Its commit log and the stream's
checkpoint make the output exactly-once: after a stop and restart every input
row is scored and written once, and readers of the output folder see only
committed files.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from runestat.operators import classifier


def scoring_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    model_path: str,
    output_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    model = PipelineModel.load(model_path)
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    preds = classifier.predictions(model, reader.load(source_dir))
    writer = preds.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.outputMode("append").start()


def scored_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """The committed predictions in ``output_dir``."""
    return spark.read.parquet(output_dir)
