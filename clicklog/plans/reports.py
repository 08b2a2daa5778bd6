"""Summary reports over the logs: conversion by day, value and exposure, drift between logs, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklog.functions.timeparts import day_of_month, hour_of_day
from clicklog.operators.ranking import rank_within_groups
from clicklog.plans.impressions import kept_train
from clicklog.schema import KEY, LABEL, LOG_COLUMNS, TS
from clicklog.sources.tables import read_table, read_test_log, read_train_log


def daily_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: impressions, purchases, conversion rate, distinct users, items, shops."""
    df = kept_train(spark, data_dir, ["user_id", "item_id", "shop_id"]).withColumn("day", day_of_month("context_timestamp"))
    return (df.groupBy("day").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count(F.when(F.col(LABEL) == 1, F.lit(1))).alias("purchases"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("item_id").alias("items"),
        F.countDistinct("shop_id").alias("shops"))
        .select("day", "impressions", "purchases",
                (F.col("purchases") / F.col("impressions")).alias("conversion_rate"),
                "users", "items", "shops"))


def approx_distinct_users_by_shop_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct users per (shop, day) over all rows of both logs."""
    cols = ["shop_id", "user_id", "context_timestamp"]
    both = read_table(spark, data_dir, "train_log").select(*cols).unionByName(
        read_table(spark, data_dir, "test_log").select(*cols))
    return (both.withColumn("day", day_of_month("context_timestamp"))
                .groupBy("shop_id", "day")
                .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users_estimate")))


def top_properties(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` property ids in the most rows (each counted once per row), with counts.

    Counts are exact (partial aggregation keeps the shuffle to one row per property
    and partition); the top-k is a distributed take-ordered.
    """
    props = F.array_distinct(F.filter(F.split(F.col("item_property_list"), ";", -1), lambda x: x != ""))
    return (df.select(KEY, F.explode(props).alias("property_id"))
              .groupBy("property_id").agg(F.count(F.lit(1)).alias("rows_estimate"))
              .orderBy(F.desc("rows_estimate"), "property_id").limit(k))


def approx_top_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_properties(kept_train(spark, data_dir, ["item_property_list"]))


# The codes and levels whose purchase rates justify the hand-made flags and buckets.
RATED_COLUMNS = ["context_page_id", "user_gender_id", "user_age_level", "user_occupation_id", "user_star_level", "item_price_level",
                 "item_sales_level", "item_collected_level", "item_pv_level", "shop_review_num_level", "shop_star_level"]


def _conversion(df: DataFrame, group: list[str]) -> DataFrame:
    purchases = F.count(F.when(F.col(LABEL) == 1, F.lit(1)))
    return df.groupBy(*group).agg(F.count(F.lit(1)).alias("impressions"), purchases.alias("purchases"),
                                  (purchases / F.count(F.lit(1))).alias("conversion_rate"))


def conversion_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rate per value of each attribute, exact duplicate rows counted once.

    Every row becomes one (attribute, value) cell per attribute; the cells are counted before
    they are shuffled, so only one small row per value leaves a task.
    """
    rows = read_train_log(spark, data_dir).dropDuplicates().withColumn("hour", hour_of_day(TS))
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("int").alias("value"))
                                for c in ["hour", *RATED_COLUMNS]])).alias("cell")
    return _conversion(rows.select(LABEL, cells).select(LABEL, "cell.*"), ["attribute", "value"])


def conversion_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rate by how often the user had seen the same item, the same shop, or any ad by then.

    All three counts come from one ranking of (seen, user, item or shop) groups over range
    partitions, so a user with very many impressions is spread over several tasks.
    """
    rows = kept_train(spark, data_dir, ["user_id", "item_id", "shop_id"])
    seen = F.explode(F.array(*[F.struct(F.lit(name).alias("seen"), of.alias("what")) for name, of in
                               (("item", F.col("item_id")), ("shop", F.col("shop_id")), ("any", F.lit(0).cast("bigint")))])).alias("s")
    places = rank_within_groups(rows.select(KEY, TS, LABEL, "user_id", seen).select(KEY, TS, LABEL, "user_id", "s.*"),
                                ["seen", "user_id", "what"], [TS, KEY], "exposure")
    return _conversion(places.withColumn("exposure", F.col("exposure") + 1), ["seen", "exposure"])


def value_drift(train: DataFrame, test: DataFrame, columns: list[str]) -> DataFrame:
    """Per column, how the values of ``test`` differ from those of ``train``.

    Null, -1 and '-1' are one missing value.  ``unseen_share`` is the share of test rows whose
    value no train row has; ``distance`` is half the sum of absolute differences between the
    values' shares.  Shares of an empty frame are null.  All columns are counted in one pass.
    """
    def cells(df: DataFrame, test_rows: int) -> DataFrame:
        text = lambda c: F.when(F.col(c) != -1 if dict(df.dtypes)[c] != "string" else F.col(c) != "-1", F.col(c).cast("string"))
        return df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), text(c).alias("value"))
                                             for c in columns])).alias("c")).select("c.*", F.lit(test_rows).alias("test"))

    own = F.sum("test")
    counts = (cells(train, 0).unionByName(cells(test, 1)).groupBy("column_name", "value")
              .agg((F.count(F.lit(1)) - own).alias("n"), own.alias("m")))
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("all_n"), F.sum("m").alias("all_m"))
    share = lambda count, total: F.try_divide(F.sum(count), F.first(total))
    there, missing = F.col("value").isNotNull(), F.col("value").isNull()
    return (counts.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(  # one row per column
        share(F.when(missing, F.col("n")).otherwise(0), "all_n").alias("train_missing_share"),
        share(F.when(missing, F.col("m")).otherwise(0), "all_m").alias("test_missing_share"),
        F.count(F.when(there & (F.col("n") > 0), 1)).alias("train_values"),
        F.count(F.when(there & (F.col("m") > 0), 1)).alias("test_values"),
        share(F.when(there & (F.col("n") == 0), F.col("m")).otherwise(0), "all_m").alias("unseen_share"),
        # Whole numbers are summed, so that the distance doesn't depend on the order of values.
        F.try_divide(F.sum(F.abs(F.col("n").cast("decimal(19,0)") * F.col("all_m") - F.col("m").cast("decimal(19,0)") * F.col("all_n"))).cast("double"),
                     (2 * F.first("all_n").cast("double") * F.first("all_m"))).alias("distance")))


def train_test_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unseen and shifted values of the unlabelled log against the labelled one, column by column."""
    columns = [c for c in LOG_COLUMNS if c not in (KEY, "context_id", TS, LABEL)]
    return value_drift(read_train_log(spark, data_dir).dropDuplicates(), read_test_log(spark, data_dir).dropDuplicates(), columns)
