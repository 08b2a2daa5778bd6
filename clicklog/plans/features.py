"""Per-impression feature jobs over the cleaned logs.

Each job returns ``instance_id`` plus its feature columns, one row per kept row.
Row-wise features are plain projections (no shuffle beyond the de-duplication);
count features are aggregates joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklog.functions.bins import missing_score_filter, shop_level_columns
from clicklog.functions.crosses import cross_columns
from clicklog.functions.flags import profile_flag_columns
from clicklog.functions.lists import list_length, list_pieces
from clicklog.functions.timeparts import time_part_columns
from clicklog.operators import counts
from clicklog.operators.counts import count_ratio
from clicklog.plans.impressions import kept_impressions, kept_train
from clicklog.schema import ITEM_LEVELS, KEY, LIST_COLUMNS, SHOP_SCORES, USER_CODES


def list_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element counts of the category, property and predicted-category lists."""
    df = kept_train(spark, data_dir, LIST_COLUMNS)
    return df.select(KEY,
                     list_length("item_category_list").alias("category_len"),
                     list_length("item_property_list").alias("property_len"),
                     list_length("predict_category_property").alias("predict_len"))


def list_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed list positions as columns: cat_1..2, prop_0..9, pred_0..4."""
    return kept_train(spark, data_dir, LIST_COLUMNS).select(KEY, *list_pieces())


def profile_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page, gender, age, occupation, star and delivery-band flags."""
    return kept_train(spark, data_dir, [*USER_CODES, "shop_score_delivery"]).select(KEY, *profile_flag_columns())


def categorical_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digit-concatenation crosses of item levels and of imputed user codes."""
    return kept_train(spark, data_dir, ITEM_LEVELS[:3] + USER_CODES).select(KEY, *cross_columns())


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC date-time text, day, hour and two hour buckets."""
    return kept_train(spark, data_dir, []).select(KEY, *time_part_columns())


def shop_score_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without missing shop scores, with four three-level bands and the normal-shop flag."""
    rows = kept_train(spark, data_dir, [*SHOP_SCORES, "shop_review_positive_rate"])
    return rows.where(missing_score_filter()).select(KEY, *shop_level_columns())


def shop_level_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (band, level) over the rows kept by :func:`shop_score_levels`."""
    levels = shop_score_levels(spark, data_dir)
    stacked = levels.select(F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"), F.col(f"{b}_level").alias("level"))
        for b in ("delivery", "service", "description", "review")])).alias("s")).select("s.*")
    return stacked.groupBy("band", "level").agg(F.count(F.lit(1)).alias("rows"))


def _count_job(families):
    columns = {c for f in families for c in (f.key, f.numerator_key, *f.columns)}

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return count_ratio(kept_impressions(spark, data_dir, columns), families)
    return job


item_count_ratios = _count_job(counts.ITEM_FAMILIES)
item_count_ratios.__doc__ = "Item attributes within item, brand, city, sales and collected groups."
price_count_ratios = _count_job(counts.PRICE_FAMILY_LITERAL)
price_count_ratios.__doc__ = "Levels within price groups, numerator per (level, city) as in the original job."
price_count_ratios_by_price = _count_job(counts.PRICE_FAMILY)
price_count_ratios_by_price.__doc__ = "Levels within price groups, counted per (level, price)."
user_profile_count_ratios = _count_job(counts.USER_PROFILE_FAMILIES)
user_profile_count_ratios.__doc__ = "User codes within user, gender, age and occupation groups."
user_item_count_ratios = _count_job(counts.USER_ITEM_FAMILIES)
user_item_count_ratios.__doc__ = "Item attributes within user, gender, age and occupation groups."
user_shop_count_ratios = _count_job(counts.USER_SHOP_FAMILIES)
user_shop_count_ratios.__doc__ = "Shop attributes within user, gender, age and occupation groups."
shop_item_count_ratios = _count_job(counts.SHOP_ITEM_FAMILIES)
shop_item_count_ratios.__doc__ = "Item attributes within shop and review-count groups."
