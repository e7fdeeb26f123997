"""Fixed schemas of the article feed and the shop tables.

Article jobs always read with ``ARTICLE_SCHEMA`` instead of inferring one, so that a
scan never pays for an inference pass and a dirty record cannot change the types.
"""

from pyspark.sql import types as T

_ENTITY = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType()), T.StructField("sentiment", T.StringType())])
)


def _shares_only() -> T.StructType:
    return T.StructType([T.StructField("shares", T.LongType())])


SOCIAL_SCHEMA = T.StructType(
    [
        T.StructField(
            "facebook",
            T.StructType(
                [
                    T.StructField("comments", T.LongType()),
                    T.StructField("likes", T.LongType()),
                    T.StructField("shares", T.LongType()),
                ]
            ),
        ),
        T.StructField("gplus", _shares_only()),
        T.StructField("linkedin", _shares_only()),
        T.StructField("pinterest", _shares_only()),
        T.StructField("stumbledupon", _shares_only()),
        T.StructField("vk", _shares_only()),
    ]
)

THREAD_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("domain_rank", T.LongType()),
        T.StructField("main_image", T.StringType()),
        T.StructField("participants_count", T.LongType()),
        T.StructField("performance_score", T.LongType()),
        T.StructField("published", T.StringType()),
        T.StructField("replies_count", T.LongType()),
        T.StructField("section_title", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("site_full", T.StringType()),
        T.StructField("site_section", T.StringType()),
        T.StructField("site_type", T.StringType()),
        T.StructField("social", SOCIAL_SCHEMA),
        T.StructField("spam_score", T.DoubleType()),
        T.StructField("title", T.StringType()),
        T.StructField("title_full", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("uuid", T.StringType()),
    ]
)

# The 17 top-level fields of one crawled article, in the feed's (alphabetical) order.
ARTICLE_SCHEMA = T.StructType(
    [
        T.StructField("author", T.StringType()),
        T.StructField("crawled", T.StringType()),
        T.StructField(
            "entities",
            T.StructType(
                [
                    T.StructField("locations", _ENTITY),
                    T.StructField("organizations", _ENTITY),
                    T.StructField("persons", _ENTITY),
                ]
            ),
        ),
        T.StructField("external_links", T.ArrayType(T.StringType())),
        T.StructField("highlightText", T.StringType()),
        T.StructField("highlightTitle", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("locations", T.ArrayType(T.StringType())),
        T.StructField("ord_in_thread", T.LongType()),
        T.StructField("organizations", T.ArrayType(T.StringType())),
        T.StructField("persons", T.ArrayType(T.StringType())),
        T.StructField("published", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("thread", THREAD_SCHEMA),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("uuid", T.StringType()),
    ]
)

ARTICLE_FIELDS = [f.name for f in ARTICLE_SCHEMA.fields]

# The six social networks whose `shares` leaves make up an article's share total.
SHARE_NETWORKS = ["gplus", "pinterest", "vk", "linkedin", "facebook", "stumbledupon"]

USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("value", T.LongType()),
        T.StructField("purchase_date", T.DateType()),
    ]
)

REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("total_revenue", T.LongType()),
        T.StructField("revenue_date", T.DateType()),
    ]
)
