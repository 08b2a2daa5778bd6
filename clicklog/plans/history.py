"""Jobs for time-ordered features: gaps, per-day gaps, prior-day and history counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklog.operators import history
from clicklog.plans.impressions import kept_impressions, kept_train


def click_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.click_gaps(kept_train(spark, data_dir, ["user_id", "item_id"]))


def day_first_last_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.day_first_last_gaps(
        kept_train(spark, data_dir, ["user_id", "item_id", "item_brand_id", "shop_id"]))


def prior_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = {"user_id": "user_cnt1", "item_id": "item_cnt1", "shop_id": "shop_cnt1"}
    return history.history_counts(kept_impressions(spark, data_dir, keys), keys, "prev")


def history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = {"user_id": "user_cntx", "item_id": "item_cntx", "shop_id": "shop_cntx"}
    return history.history_counts(kept_impressions(spark, data_dir, keys), keys, "before")


def user_query_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.user_query_counts(kept_train(spark, data_dir, ["user_id"]))


def user_hour_habit(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.hour_habit(kept_train(spark, data_dir, ["user_id"]))
