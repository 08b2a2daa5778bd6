"""Column names and types of the impression log and its companions."""

from __future__ import annotations

from pyspark.sql import types as T

# The impression log in its delivered field order (train files carry is_trade last).
LOG_FIELDS: list[tuple[str, T.DataType]] = [
    ("instance_id", T.LongType()),
    ("item_id", T.LongType()),
    ("item_category_list", T.StringType()),
    ("item_property_list", T.StringType()),
    ("item_brand_id", T.LongType()),
    ("item_city_id", T.LongType()),
    ("item_price_level", T.IntegerType()),
    ("item_sales_level", T.IntegerType()),
    ("item_collected_level", T.IntegerType()),
    ("item_pv_level", T.IntegerType()),
    ("user_id", T.LongType()),
    ("user_gender_id", T.IntegerType()),
    ("user_age_level", T.IntegerType()),
    ("user_occupation_id", T.IntegerType()),
    ("user_star_level", T.IntegerType()),
    ("context_id", T.LongType()),
    ("context_timestamp", T.LongType()),
    ("context_page_id", T.IntegerType()),
    ("predict_category_property", T.StringType()),
    ("shop_id", T.LongType()),
    ("shop_review_num_level", T.IntegerType()),
    ("shop_review_positive_rate", T.DoubleType()),
    ("shop_star_level", T.IntegerType()),
    ("shop_score_service", T.DoubleType()),
    ("shop_score_delivery", T.DoubleType()),
    ("shop_score_description", T.DoubleType()),
    ("is_trade", T.IntegerType()),
]

LOG_COLUMNS: list[str] = [name for name, _ in LOG_FIELDS]
LOG_TYPES: dict[str, T.DataType] = dict(LOG_FIELDS)
LOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LOG_FIELDS])

KEY = "instance_id"
TS = "context_timestamp"
LABEL = "is_trade"

USER_CODES = ["user_gender_id", "user_age_level", "user_occupation_id", "user_star_level"]
ITEM_LEVELS = ["item_price_level", "item_sales_level", "item_collected_level", "item_pv_level"]
SHOP_SCORES = ["shop_score_delivery", "shop_score_service", "shop_score_description"]
LIST_COLUMNS = ["item_category_list", "item_property_list", "predict_category_property"]
