"""Declared schemas of the post tables.

Reading JSON with a declared schema keeps every column present with its type,
even when a column is NULL in every row, and lets Spark skip inference.
"""

from pyspark.sql import types as T

HASHTAG = T.StructType([T.StructField("text", T.StringType())])

RAW_POST = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("screen_name", T.StringType()),
                    T.StructField("description", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "place",
            T.StructType(
                [
                    T.StructField("country_code", T.StringType()),
                    T.StructField("full_name", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "entities",
            T.StructType([T.StructField("hashtags", T.ArrayType(HASHTAG))]),
        ),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("reply_count", T.LongType()),
        T.StructField("quoted_status_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CLEAN_POST = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("user_description", T.StringType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("reply_count", T.LongType()),
        T.StructField("quoted_status_id", T.LongType()),
    ]
)

CLEAN_COLUMNS = [f.name for f in CLEAN_POST.fields]

TOPIC_POST = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("user_description", T.StringType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("reply_count", T.LongType()),
        T.StructField("quoted_status_id", T.LongType()),
    ]
)

TOPIC_COLUMNS = [f.name for f in TOPIC_POST.fields]

POST_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

PREDICTION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("user_description", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prediction", T.IntegerType()),
    ]
)

LABELLED_TEXT = T.StructType(PREDICTION.fields[:4])
