"""Declared schemas of the feeds and of the six warehouse tables.

The warehouse keeps exact decimals for money, ``timestamp_ntz`` for times at
whole seconds and 64-bit keys. Text columns carry declared character limits
that the load checks (a cast to ``varchar(n)`` in Spark checks nothing).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
BUDGET = T.DecimalType(12, 2)
TOTAL = T.DecimalType(20, 2)

# Feed tables as delivered (column name, type).
CAMPAIGN_FEED = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("advertiser_name", T.StringType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("campaign_start_date", T.DateType()),
    T.StructField("campaign_end_date", T.DateType()),
    T.StructField("targeting_criteria", T.StringType()),
    T.StructField("ad_slot_size", T.StringType()),
    T.StructField("budget", BUDGET),
    T.StructField("remaining_budget", BUDGET),
    T.StructField("feed_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

USER_FEED = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("interests", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("feed_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

EVENT_FEED = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("feed_file", T.StringType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("device", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("bid_amount", MONEY),
    T.StructField("ad_cost", MONEY),
    T.StructField("was_clicked", T.IntegerType()),
    T.StructField("click_ts", T.TimestampNTZType()),
    T.StructField("ad_revenue", MONEY),
    T.StructField("received_ts", T.TimestampNTZType()),
])

KNOWN_ADVERTISERS = T.StructType([
    T.StructField("advertiser_id", T.LongType()),
    T.StructField("advertiser_name", T.StringType()),
])

KNOWN_INTERESTS = T.StructType([
    T.StructField("interest_id", T.LongType()),
    T.StructField("interest_name", T.StringType()),
])

# Warehouse tables.
ADVERTISER = KNOWN_ADVERTISERS
INTEREST = KNOWN_INTERESTS

CAMPAIGN = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("advertiser_id", T.LongType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("campaign_start_date", T.DateType()),
    T.StructField("campaign_end_date", T.DateType()),
    T.StructField("targeting_criteria", T.StringType()),
    T.StructField("ad_slot_size", T.StringType()),
    T.StructField("budget", BUDGET),
    T.StructField("remaining_budget", BUDGET),
])

USER_PROFILE = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("interests", T.StringType()),
    T.StructField("signup_date", T.DateType()),
])

USER_INTEREST = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("interest_id", T.LongType()),
])

AD_EVENT = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("device", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("bid_amount", MONEY),
    T.StructField("ad_cost", MONEY),
    T.StructField("was_clicked", T.BooleanType()),
    T.StructField("click_ts", T.TimestampNTZType()),
    T.StructField("ad_revenue", MONEY),
    T.StructField("event_date", T.DateType()),
])

WAREHOUSE = {
    "advertiser": ADVERTISER,
    "campaign": CAMPAIGN,
    "user_profile": USER_PROFILE,
    "interest": INTEREST,
    "user_interest": USER_INTEREST,
    "ad_event": AD_EVENT,
}

# Parents come before children, the order in which tables are written.
TABLE_ORDER = ("advertiser", "campaign", "user_profile", "interest", "user_interest", "ad_event")

# Feed names used in reject reports.
CAMPAIGNS, USERS, AD_EVENTS = "campaigns", "users", "ad_events"

# Required columns per feed, in the order their absence is reported.
REQUIRED = {
    CAMPAIGNS: ("campaign_id", "advertiser_name"),
    USERS: ("user_id",),
    AD_EVENTS: ("campaign_id", "user_id"),
}

# Declared text limits in characters, in the order they are checked.
LENGTH_LIMITS = {
    CAMPAIGNS: (("advertiser_name", 255), ("campaign_name", 255), ("ad_slot_size", 20)),
    USERS: (("gender", 20), ("location", 100)),
    AD_EVENTS: (("device", 50), ("location", 100)),
}

# Primary key of each feed that has one.
FEED_KEYS = {CAMPAIGNS: "campaign_id", USERS: "user_id"}

# Feed order: the file a line came from, then its line number.
FEED_ORDER = ("feed_file", "line_no")

# Collation under which names, devices and locations compare: case and
# accents are ignored, white space counts.
NAME_COLLATION = "UNICODE_CI_AI"
