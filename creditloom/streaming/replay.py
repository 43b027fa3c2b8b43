"""Replay stored tables through a stream to rebuild its output or test checkpoint recovery."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from creditloom.sources import files
from creditloom.sources.scratch import create_scratch_folder

NUM_DELIVERIES = 3


def replay(start_query: Callable[..., StreamingQuery], **inputs: DataFrame) -> str:
    """Feed the inputs to a stream in several deliveries, and return its output directory.

    ``inputs`` maps each input directory parameter of ``start_query`` to a DataFrame. Rows are split
    round-robin, so each delivery spans the full time range and most rows arrive out of order. The
    stream restarts from its checkpoint for each delivery and stops after processing it.
    """
    spark = next(iter(inputs.values())).sparkSession
    root = create_scratch_folder(spark)
    input_dirs = {name: create_scratch_folder(spark) for name in inputs}
    for name, df in inputs.items():
        deliveries_df = df.withColumn(
            "delivery", monotonically_increasing_id() % NUM_DELIVERIES
        )
        deliveries_df.write.partitionBy("delivery").parquet(f"{root}/waiting/{name}")

    for delivery in range(NUM_DELIVERIES):
        for name, input_dir in input_dirs.items():
            staging_dir = f"{root}/waiting/{name}/delivery={delivery}"
            if files.exists(spark, staging_dir):
                files.move(spark, staging_dir, f"{input_dir}/{delivery}")
            else:
                inputs[name].filter("false").write.parquet(f"{input_dir}/{delivery}")
        query = start_query(
            **input_dirs,
            output_dir=f"{root}/output",
            checkpoint_dir=f"{root}/checkpoint",
        )
        query.awaitTermination()
    return f"{root}/output"
