"""Zone and calendar features shared by the trip models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farehouse.functions.dates import is_weekend


def with_trip_features(trips: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Add ``is_weekend`` and the pickup and dropoff borough and service zone columns."""
    for prefix, join_key in (("pickup", "pu_zone_id"), ("dropoff", "do_zone_id")):
        zone_attributes = dim_zone.select(
            col("zone_id").alias(join_key),
            col("borough").alias(f"{prefix}_borough"),
            col("service_zone").alias(f"{prefix}_service_zone"),
        )
        trips = trips.join(zone_attributes, join_key, "left")
    return trips.withColumn("is_weekend", is_weekend("pickup_date"))
