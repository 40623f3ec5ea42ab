"""Salted joins for keys with high fan-out.

Adaptive query execution splits a join based on input size. It can't detect that a small input will
produce a large output, so high fan-out keys are salted explicitly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backsight.operators.partitioning import repartition_by_keys
from backsight.sources.scratch import stage

SALT_THRESHOLD_SETTING = "spark.backsight.unsaltedPartners"
DEFAULT_SALT_THRESHOLD = 500
_SALT_BUCKETS = 4096


class SkewedJoinSide:
    """The side of a join that may have very many rows per key. Its rows must be distinct.

    Skewed keys are detected eagerly on construction and reused for every join against this side.
    """

    def __init__(self, df: DataFrame, key: str):
        self.rows, self.key = df, key
        threshold = int(
            df.sparkSession.conf.get(
                SALT_THRESHOLD_SETTING, str(DEFAULT_SALT_THRESHOLD)
            )
        )
        self._salt = F.pmod(F.hash(*df.columns), F.lit(_SALT_BUCKETS))
        skewed_keys = (
            df.where(F.isnotnull(key))
            .groupBy(key)
            .agg(
                F.count("*").alias("_partners"),
                F.collect_set(self._salt).alias("_salts"),
            )
            .where(F.col("_partners") > threshold)
            .drop("_partners")
        )
        self.is_crowded = not skewed_keys.isEmpty()
        self._salts_in_use = (
            stage(skewed_keys, "crowded-keys") if self.is_crowded else skewed_keys
        )

    def join_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Return `df.join(self.rows, key, how)`, salting skewed keys.

        `df` should have few rows per key, such as one per day.
        """
        if not self.is_crowded:
            return df.join(self.rows, self.key, how)
        salted_key = [self.key, "_salt"]

        def add_salt(side: DataFrame, salt: Column) -> DataFrame:
            # Repartition both sides, because Spark may broadcast either one.
            with_salts = side.join(self._salts_in_use, self.key, "left")
            return repartition_by_keys(
                with_salts.withColumn("_salt", salt).drop("_salts"), *salted_key
            )

        exploded_salts = F.explode(F.coalesce("_salts", F.array(F.lit(0))))
        row_salt = F.when(F.isnull("_salts"), 0).otherwise(self._salt)
        return (
            add_salt(df, exploded_salts)
            .join(add_salt(self.rows, row_salt), salted_key, how)
            .drop("_salt")
        )


def salted_join(
    df: DataFrame, skewed_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Return `df.join(skewed_df, key, how)`, salting skewed keys to distribute their rows across tasks."""
    return SkewedJoinSide(skewed_df, key).join_to(df, how)
