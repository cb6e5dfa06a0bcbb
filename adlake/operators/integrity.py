"""Integrity rules of the warehouse, applied as table checks before any write.

Parquet tables enforce no keys, so each rule is a DataFrame computation that
labels every feed row with the first rule it breaks (``reason``; NULL when the
row is accepted). The order of the rules is: a required value missing, a text
limit broken, a repeated key (campaign and user lines that are not the first
valid line of their id), an unknown reference (events only).

First-line-per-key is computed as an aggregate (minimum feed position per key,
combined map-side) joined back to the lines, rather than as a window over each
key, so a key carrying a large share of the lines never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake import schema as S
from adlake.functions.timefn import round_to_second
from adlake.session import stored

REASON = "reason"
_FIRST = "_adlake_first"


def _first_hit(checks: list[tuple[Column, str]]) -> Column:
    """The label of the first true condition, else NULL."""
    expr = F.lit(None).cast("string")
    for cond, label in reversed(checks):
        expr = F.when(cond, F.lit(label)).otherwise(expr)
    return expr


def missing_checks(feed: str) -> list[tuple[Column, str]]:
    return [(F.col(c).isNull(), f"missing {c}") for c in S.REQUIRED[feed]]


def length_checks(feed: str) -> list[tuple[Column, str]]:
    # A NULL value breaks no limit: char_length(NULL) > n is NULL, not true.
    return [(F.coalesce(F.char_length(c) > n, F.lit(False)), f"{c} too long")
            for c, n in S.LENGTH_LIMITS[feed]]


def length_reason(feed: str) -> Column:
    """The first broken text limit of a row, else NULL."""
    return _first_hit(length_checks(feed))


def precheck_reason(feed: str) -> Column:
    """Missing required values, then text limits."""
    return _first_hit(missing_checks(feed) + length_checks(feed))


def feed_position() -> Column:
    return F.struct(*[F.col(c) for c in S.FEED_ORDER])


def first_lines(lines: DataFrame, key: str) -> DataFrame:
    """(key, _first): the smallest feed position per non-NULL key."""
    return (lines.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.min(feed_position()).alias(_FIRST)))


def classify_keyed_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Label campaign or user lines with the reason they are rejected, if any.

    A line is kept when it passes the required and length checks and is the
    first such line of its key in feed order; later lines with that key,
    exact repeats and changed re-sends alike, are 'repeated key'.
    """
    key = S.FEED_KEYS[feed]
    pre = lines.withColumn(REASON, precheck_reason(feed))
    firsts = first_lines(pre.where(F.col(REASON).isNull()), key)
    joined = pre.join(firsts, key, "left")
    repeated = F.when(F.col(REASON).isNull() & (feed_position() != F.col(_FIRST)), F.lit("repeated key"))
    return joined.withColumn(REASON, F.coalesce(F.col(REASON), repeated)).drop(_FIRST)


def valid_lines(lines: DataFrame, feed: str) -> DataFrame:
    """The lines that pass the required and length checks (keys may repeat)."""
    return lines.where(precheck_reason(feed).isNull())


def first_valid_lines(lines: DataFrame, feed: str) -> DataFrame:
    """The lines ``classify_keyed_feed`` accepts, from one aggregate that reads the feed once."""
    key = S.FEED_KEYS[feed]
    rest = F.struct(*[c for c in lines.columns if c != key])
    kept = valid_lines(lines, feed).groupBy(key).agg(F.min_by(rest, feed_position()).alias("_line"))
    return kept.select(key, "_line.*").select(*lines.columns)


def valid_key_lines(lines: DataFrame, feed: str) -> DataFrame:
    """The id of every line passing the required and length checks (ids may repeat).

    Enough for a semi-join, which ignores repeated keys on its build side, so
    no shuffle is spent making the ids distinct.
    """
    key = S.FEED_KEYS[feed]
    return valid_lines(lines, feed).select(key)


def valid_keys(lines: DataFrame, feed: str) -> DataFrame:
    """The ids that have at least one line passing the required and length checks.

    The same key set as the dimension built from the feed, without needing
    to find each key's first line.
    """
    return valid_key_lines(lines, feed).distinct()


def unknown_ids(events: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ids that events name and ``keys`` lack.

    They are stored at once, so joins know how few they usually are: these then leave the
    events where they are, where a join with all known ids would move and sort every event.
    """
    return stored(events.select(key).where(F.col(key).isNotNull()).distinct().join(keys, key, "left_anti"), f"unknown-{key}")


def unknown_campaigns_and_users(events: DataFrame, campaign_keys: DataFrame, user_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``unknown_ids`` of both kinds, for jobs that use them more than once."""
    return unknown_ids(events, campaign_keys, "campaign_id"), unknown_ids(events, user_keys, "user_id")


def classify_events(events: DataFrame, campaign_keys: DataFrame, user_keys: DataFrame,
                    unknown: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Label event rows: missing ids, text limits, then unknown campaign or user.

    ``unknown`` campaigns and users are looked up unless given.
    """
    campaigns, users = unknown or unknown_campaigns_and_users(events, campaign_keys, user_keys)
    strange_c = campaigns.withColumn("_no_campaign", F.lit(True))
    strange_u = users.withColumn("_no_user", F.lit(True))
    pre = events.withColumn(REASON, precheck_reason(S.AD_EVENTS))
    joined = pre.join(strange_c, "campaign_id", "left").join(strange_u, "user_id", "left")
    reason = F.coalesce(
        F.col(REASON),
        F.when(F.col("_no_campaign"), F.lit("unknown campaign")),
        F.when(F.col("_no_user"), F.lit("unknown user")))
    return joined.withColumn(REASON, reason).select(*events.columns, REASON)


def accepted_whole_lines(events: DataFrame, campaign_keys: DataFrame, user_keys: DataFrame,
                         unknown: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """``accepted_event_lines`` for jobs that need all columns: events are not moved to meet the known ids."""
    campaigns, users = unknown or unknown_campaigns_and_users(events, campaign_keys, user_keys)
    return (events.where(precheck_reason(S.AD_EVENTS).isNull())
            .join(campaigns, "campaign_id", "left_anti").join(users, "user_id", "left_anti").select(*events.columns))


def accepted_event_lines(events: DataFrame, campaign_keys: DataFrame, user_keys: DataFrame) -> DataFrame:
    """Event rows that pass every rule, as semi-joins against the dimension keys."""
    return (events.where(precheck_reason(S.AD_EVENTS).isNull())
            .join(campaign_keys, "campaign_id", "left_semi")
            .join(user_keys, "user_id", "left_semi"))


# ---------------------------------------------------------------- reports ---

def repeated_keys(campaigns: DataFrame, users: DataFrame) -> DataFrame:
    """Every campaign and user line that is not the first line of its id.

    No other validation applies here. Each rejected line names the line kept
    for its key.
    """
    out = []
    for feed, lines in ((S.CAMPAIGNS, campaigns), (S.USERS, users)):
        key = S.FEED_KEYS[feed]
        firsts = first_lines(lines, key)
        rejected = (lines.where(F.col(key).isNotNull()).join(firsts, key)
                    .where(feed_position() != F.col(_FIRST)))
        out.append(rejected.select(
            F.lit(feed).alias("feed"), F.col(key).cast("long").alias("key_value"),
            "feed_file", "line_no",
            F.col(f"{_FIRST}.feed_file").alias("kept_file"),
            F.col(f"{_FIRST}.line_no").alias("kept_line")))
    return out[0].unionByName(out[1])


def null_counts(campaigns: DataFrame, users: DataFrame, events: DataFrame) -> DataFrame:
    """Rows missing each required value, per feed and column, zero counts included."""
    out = []
    for feed, df in ((S.CAMPAIGNS, campaigns), (S.USERS, users), (S.AD_EVENTS, events)):
        cols = S.REQUIRED[feed]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])).alias("s"))
        out.append(stacked.select(F.lit(feed).alias("feed"), "s.column_name",
                                  F.col("s.null_rows").cast("long").alias("null_rows")))
    return out[0].unionByName(out[1]).unionByName(out[2])


def split_by_length(lines: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """Rows within every text limit, with times at whole seconds, and the others with their first broken limit."""
    times = {c: round_to_second(c) for c in ("event_ts", "click_ts") if c in lines.columns}
    return (lines.where(length_reason(feed).isNull()).withColumns(times),
            lines.withColumn(REASON, length_reason(feed)).where(F.col(REASON).isNotNull()))


def unknown_references(events: DataFrame, campaign_keys: DataFrame, user_keys: DataFrame) -> DataFrame:
    """Ids of events that name a campaign or user the warehouse does not hold.

    Events are first counted per id (combined map-side), so the anti-joins
    only see one row per id.
    """
    both = events.where(F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull())
    out = []
    for kind, key, keys in (("campaign", "campaign_id", campaign_keys), ("user", "user_id", user_keys)):
        per_id = both.groupBy(key).agg(F.count(F.lit(1)).alias("events"))
        out.append(per_id.join(keys, key, "left_anti").select(
            F.lit(kind).alias("reference"), F.col(key).alias("missing_id"), "events"))
    return out[0].unionByName(out[1])
