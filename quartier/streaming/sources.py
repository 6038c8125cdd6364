"""Streaming sources and the run helper shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

LISTINGS_SCHEMA = (
    "id bigint, scrape_id bigint, scraped_at timestamp_ntz, name string, description string, "
    "host_id bigint, host_name string, host_since string, neighbourhood string, "
    "property_type string, room_type string, accommodates int, price string, license string, "
    "latitude double, longitude double, review_scores_rating double, "
    "review_scores_accuracy double, review_scores_cleanliness double, "
    "review_scores_checkin double, review_scores_communication double, "
    "review_scores_location double, review_scores_value double, reviews_per_month double, "
    "calculated_host_listings_count int, calculated_host_listings_count_entire_homes int, "
    "calculated_host_listings_count_private_rooms int, "
    "calculated_host_listings_count_shared_rooms int, availability_30 int, availability_60 int, "
    "availability_90 int, availability_365 int, number_of_reviews int, "
    "number_of_reviews_ltm int, number_of_reviews_l30d int"
)

DELIVERIES_SCHEMA = "file_id bigint, path string, received_at timestamp_ntz, body string"


def parquet_stream(spark: SparkSession, folder: str, schema: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder``, read as a stream in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def listing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Scraped listing rows arriving as Parquet files."""
    return parquet_stream(spark, folder, LISTINGS_SCHEMA, max_files_per_trigger)


def delivery_stream(spark: SparkSession, folder: str, deliveries_per_trigger: int = 200) -> DataFrame:
    """CSV deliveries arriving as Parquet files, one delivery per file."""
    return parquet_stream(spark, folder, DELIVERIES_SCHEMA, deliveries_per_trigger)


def drain(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything that has arrived."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
