"""A skew join that salts hot keys by row count, for rows that are expensive to process."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.session import get_shuffle_partitions
from barcast.sources.scratch import create_local_df

# Keys with at most this many rows are never worth salting.
SMALL_KEY_ROWS = 1000


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, small_key_rows: int = SMALL_KEY_ROWS
) -> DataFrame:
    """Inner join a staged ``df`` with a ``lookup`` that has few rows per key, salting hot keys.

    A key is hot if it has more rows than an average shuffle partition. Its rows are salted by
    input partition id, which is stable across task retries, and its lookup rows are replicated
    for every salt. There are fewer hot keys than partitions, which bounds the broadcast size.

    Null keys match nothing. Neither side may have a column named ``_salt`` or ``_salts``.
    """
    spark = df.sparkSession
    threshold = max(
        small_key_rows, math.ceil(df.count() / get_shuffle_partitions(spark))
    )
    hot_keys = df.groupBy(key).count().filter(F.col("count") > threshold).collect()
    if not hot_keys:
        return df.join(lookup, key)
    # Salts are hash partitioned, so balancing the load takes several per partition's worth of rows.
    salt_counts = [
        (value, math.ceil(4 * count / threshold)) for value, count in hot_keys
    ]
    key_type = df.schema[key].dataType.simpleString()
    salt_counts_df = F.broadcast(
        create_local_df(spark, salt_counts, f"{key} {key_type}, _salts int")
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(salt_counts_df, key, "left").withColumn(
        "_salt", F.spark_partition_id() % num_salts
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated_lookup = lookup.join(salt_counts_df, key, "left").withColumn(
        "_salt", all_salts
    )
    return salted_df.join(replicated_lookup, [key, "_salt"]).drop("_salt", "_salts")
