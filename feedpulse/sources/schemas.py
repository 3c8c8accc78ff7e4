"""Declared schemas of the source logs and parameter tables.

Reading with a declared schema keeps the column types fixed whatever the file
writer inferred, and lets file streams start without schema inference.
"""

from pyspark.sql import types as T

FEED_ACTIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("os", T.StringType()),
        T.StructField("exp_group", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

MESSAGE_ACTIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("time", T.TimestampType()),
    ]
)

EXPERIMENTS = T.StructType(
    [
        T.StructField("experiment_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("control_group", T.IntegerType()),
        T.StructField("treatment_group", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)

CAMPAIGNS = T.StructType(
    [
        T.StructField("campaign_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("pre_start", T.DateType()),
        T.StructField("pre_end", T.DateType()),
        T.StructField("post_start", T.DateType()),
        T.StructField("post_end", T.DateType()),
    ]
)

ALERT_RULES = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("window_n", T.IntegerType()),
        T.StructField("multiplier", T.DoubleType()),
        T.StructField("jump_threshold", T.DoubleType()),
    ]
)

BY_NAME = {
    "feed_actions": FEED_ACTIONS,
    "message_actions": MESSAGE_ACTIONS,
    "experiments": EXPERIMENTS,
    "campaigns": CAMPAIGNS,
    "alert_rules": ALERT_RULES,
}
