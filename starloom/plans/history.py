"""Versions that the warehouse's dimensions overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import city_key, normalise_state, zip_to_text
from starloom.operators import drop_null_keys
from starloom.specs import ORDER_COL

ADDRESS = ["customer_zip_code_prefix", "customer_city", "customer_state"]


def customer_addresses(customers: DataFrame) -> DataFrame:
    """Every address that each customer has had, in file order, as numbered versions.

    Neighbouring rows of a customer with the same cleaned address form one version, valid
    from its first row until the next version's; an address that returns later is a new one.
    Rows without a person id are dropped, and the first remaining one names the person.
    """
    in_order = Window.partitionBy("customer_id").orderBy(ORDER_COL)
    rows = drop_null_keys(customers, ["customer_unique_id"]).select(
        "customer_id", "customer_unique_id", zip_to_text(ADDRESS[0]).alias(ADDRESS[0]),
        city_key(ADDRESS[1]).alias(ADDRESS[1]), normalise_state(ADDRESS[2]).alias(ADDRESS[2]), ORDER_COL)
    address = F.struct(*ADDRESS)
    starts = (rows.withColumn("same", F.lag(address).over(in_order).eqNullSafe(address)).where(~F.col("same"))
              .withColumn("valid_to", F.lead(ORDER_COL).over(in_order)))
    return starts.select(
        "customer_id", F.row_number().over(in_order).cast("int").alias("version"),
        F.first("customer_unique_id").over(in_order).alias("customer_unique_id"), *ADDRESS,
        F.col(ORDER_COL).alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))
