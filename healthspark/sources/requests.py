"""Read dashboard requests from a file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthspark.errors import InvalidArgumentError
from healthspark.schemas import VIEW_REQUESTS


def read_requests(spark: SparkSession, location: str) -> DataFrame:
    """Read and validate requests from JSON Lines or Parquet.

    Null required fields or duplicate IDs raise an error, as such requests would be silently lost.
    """
    reader = spark.read.schema(VIEW_REQUESTS.schema)
    is_json = location.endswith((".json", ".jsonl"))
    requests_df = (
        reader.json(location, mode="FAILFAST") if is_json else reader.parquet(location)
    )
    is_complete = F.isnotnull("subject_id") & F.isnotnull("preset")
    valid_count = F.count_distinct(F.when(is_complete, F.col("request_id")))
    if invalid_count := requests_df.agg(F.count("*") - valid_count).first()[0]:
        raise InvalidArgumentError(
            f"{invalid_count} of the requests in {location} lack a subject_id, a preset "
            "or a request_id of their own"
        )
    return requests_df
