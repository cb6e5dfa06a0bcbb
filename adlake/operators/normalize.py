"""Normalisation of the feeds into the warehouse's dimensions, bridge and fact.

Names (advertisers, interests) compare ignoring case and accents. First-seen
order follows the feed position (file, then line, then list position). Each
name is first reduced per exact spelling, which is a hash aggregate combined
map-side; only the much smaller per-spelling table is grouped under the
collation. A warehouse that remembers its spellings (``learn_names``) compares
only those it has never seen; all others meet their id in a hash join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlake import schema as S
from adlake.functions.ids import number_rows, with_event_ids
from adlake.functions.text import folded, names_match, split_list, strip_ws
from adlake.functions.timefn import round_to_second
from adlake.operators.integrity import first_valid_lines, valid_lines
from adlake.session import checkpoint_root

FIRST = "first_seen"
SPELLING = "spelling"


def spelling_positions(tokens: DataFrame, name: str, position_cols: list[str]) -> DataFrame:
    """(name, first_seen): one row per exact spelling with the position of its earliest appearance."""
    return (tokens.where(F.col(name).isNotNull())
            .groupBy(name).agg(F.min(F.struct(*position_cols)).alias(FIRST)))


def merge_spellings(per_spelling: DataFrame, name: str) -> DataFrame:
    """(name, first_seen): one row per name ignoring case and accents.

    Each name keeps the spelling of its earliest appearance; ``first_seen`` is
    that appearance's position as a struct, which orders names by appearance.
    """
    per_name = per_spelling.groupBy(folded(name).alias("_k")).agg(
        F.min(F.struct(F.col(FIRST), F.col(name))).alias("_m"))
    return per_name.select(F.col(f"_m.{name}").alias(name), F.col(f"_m.{FIRST}").alias(FIRST))


def _next_id(stored: DataFrame, id_col: str):
    """The largest stored id plus one, as a scalar subquery Spark evaluates once."""
    return stored.agg((F.coalesce(F.max(id_col), F.lit(0)) + 1).cast("long")).scalar()


def fresh_dimension(first_seen: DataFrame, name: str, id_col: str) -> DataFrame:
    """Number names 1, 2, 3 ... in order of first appearance."""
    return number_rows(first_seen, [F.col(FIRST)], id_col).select(id_col, name)


def new_dimension_rows(stored: DataFrame, first_seen: DataFrame, name: str, id_col: str) -> DataFrame:
    """Names absent from ``stored``, numbered after its largest id in order of first appearance."""
    new = first_seen.join(stored, names_match(first_seen[name], stored[name]), "left_anti")
    return number_rows(new, [F.col(FIRST)], id_col, start=_next_id(stored, id_col)).select(id_col, name)


def merge_dimension(stored: DataFrame, first_seen: DataFrame, name: str, id_col: str) -> DataFrame:
    """Insert-if-absent: stored rows win; new names get ids after the largest stored id."""
    return stored.select(id_col, name).unionByName(new_dimension_rows(stored, first_seen, name, id_col))


def learn_names(per_spelling: DataFrame, stored: DataFrame, known: DataFrame, name: str,
                id_col: str) -> tuple[DataFrame, DataFrame]:
    """The rows that a dimension gains, and ``(spelling, id)`` of the spellings not in ``known``.

    Known spellings leave by a hash join before any names are compared under the collation.
    A known spelling's name is stored, so new names are made of unknown spellings alone and
    get the ids that a comparison of all would give them.
    """
    checkpoint_root(stored.sparkSession)
    unknown = (per_spelling.join(known.select(F.col(SPELLING).alias(name)), name, "left_anti")
               .select(name, FIRST).checkpoint())
    new = new_dimension_rows(stored, merge_spellings(unknown, name), name, id_col).checkpoint()
    names = stored.select(id_col, name).unionByName(new)
    learned = (unknown.select(F.col(name).alias(SPELLING)).join(names, names_match(SPELLING, name))
               .groupBy(SPELLING).agg(F.min(id_col).alias(id_col)))
    return new, learned.checkpoint()


# ------------------------------------------------------------ advertisers ---

def advertiser_spellings(campaigns: DataFrame) -> DataFrame:
    return spelling_positions(campaigns, "advertiser_name", list(S.FEED_ORDER))


def advertiser_first_seen(campaigns: DataFrame) -> DataFrame:
    """Every non-NULL advertiser name of the campaign feed, all lines included."""
    return merge_spellings(advertiser_spellings(campaigns), "advertiser_name")


def dim_advertiser(campaigns: DataFrame) -> DataFrame:
    """A fresh advertiser dimension numbered in order of first appearance."""
    return fresh_dimension(advertiser_first_seen(campaigns), "advertiser_name", "advertiser_id")


def merge_advertisers(campaigns: DataFrame, known: DataFrame) -> DataFrame:
    """The stored advertiser table plus advertisers first seen in the feed."""
    return merge_dimension(known, advertiser_first_seen(campaigns), "advertiser_name", "advertiser_id")


# -------------------------------------------------------------- campaigns ---

def kept_campaign_lines(campaigns: DataFrame) -> DataFrame:
    return first_valid_lines(campaigns, S.CAMPAIGNS)


def campaign_attributes(campaigns: DataFrame) -> DataFrame:
    """The campaign dimension without its advertiser id: no advertiser lookup needed."""
    kept = kept_campaign_lines(campaigns)
    return kept.select(*[F.col(f.name) for f in S.CAMPAIGN.fields if f.name != "advertiser_id"])


def spelling_ids(lines: DataFrame, used: str, dimension: DataFrame, name: str, id_col: str) -> DataFrame:
    """``(spelling, id)`` of the names in ``lines[used]``, matched ignoring case and accents."""
    spellings = lines.select(F.col(used).alias(SPELLING)).distinct()
    return (spellings.join(dimension, names_match(spellings[SPELLING], dimension[name]))
            .select(spellings[SPELLING], dimension[id_col]))


def _with_advertiser_ids(lines: DataFrame, advertiser: DataFrame) -> DataFrame:
    """Campaign lines with ``advertiser_id``.

    The advertiser table is reduced to one row per spelling used by the lines before the join.
    """
    lookup = spelling_ids(lines, "advertiser_name", advertiser, "advertiser_name", "advertiser_id")
    return _by_spelling(lines, "advertiser_name", lookup, "left")


def _by_spelling(lines: DataFrame, used: str, spellings: DataFrame, how: str) -> DataFrame:
    return lines.join(spellings, lines[used] == spellings[SPELLING], how).drop(SPELLING)


def dim_campaign(campaigns: DataFrame, advertiser: DataFrame) -> DataFrame:
    """One row per campaign id: its first valid line, with the advertiser's id."""
    return _campaign_rows(_with_advertiser_ids(kept_campaign_lines(campaigns), advertiser))


def campaigns_by_spelling(campaigns: DataFrame, spellings: DataFrame) -> DataFrame:
    """``dim_campaign`` with the advertisers' ids looked up by ``(spelling, advertiser_id)``."""
    return _campaign_rows(_by_spelling(kept_campaign_lines(campaigns), "advertiser_name", spellings, "left"))


def _campaign_rows(joined: DataFrame) -> DataFrame:
    return joined.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.CAMPAIGN.fields])


def campaign_history(campaigns: DataFrame, advertiser: DataFrame) -> DataFrame:
    """Every delivered version of each campaign, numbered in feed order.

    A valid line starts a version when it differs from the campaign's line
    before it; advertisers compare by id, other text exactly.
    """
    columns = [f.name for f in S.CAMPAIGN.fields]
    in_order = Window.partitionBy("campaign_id").orderBy(*S.FEED_ORDER)
    lines = (_with_advertiser_ids(valid_lines(campaigns, S.CAMPAIGNS), advertiser)
             .select(*columns, *S.FEED_ORDER, F.struct(*columns).alias("_content")))
    changed = (lines.withColumn("_before", F.lag("_content").over(in_order))
               .where(~F.col("_content").eqNullSafe(F.col("_before"))))
    return changed.select(*columns, F.row_number().over(in_order).alias("version"), *S.FEED_ORDER,
                          F.lead("_content").over(in_order).isNull().alias("is_current"))


# ------------------------------------------------------------------ users ---

def kept_user_lines(users: DataFrame) -> DataFrame:
    return first_valid_lines(users, S.USERS)


def dim_user_profile(users: DataFrame) -> DataFrame:
    """One row per user id from its first valid line, values as delivered."""
    return kept_user_lines(users).select(*[f.name for f in S.USER_PROFILE.fields])


# -------------------------------------------------------------- interests ---

def interest_tokens(kept_users: DataFrame) -> DataFrame:
    """(user_id, pos, interest, feed_file, line_no) for every listed topic.

    Splits at every comma, keeps empty pieces, strips surrounding Unicode
    white space; ``pos`` is 1-based.
    """
    exploded = kept_users.where(F.col("interests").isNotNull()).select(
        "user_id", *S.FEED_ORDER, F.posexplode(split_list("interests")).alias("_pos", "_piece"))
    return exploded.select(
        "user_id", (F.col("_pos") + 1).cast("int").alias("pos"),
        strip_ws("_piece").alias("interest"), *S.FEED_ORDER)


def explode_interests(users: DataFrame) -> DataFrame:
    return interest_tokens(kept_user_lines(users)).select("user_id", "pos", "interest")


def interest_spellings(tokens: DataFrame) -> DataFrame:
    return spelling_positions(tokens.withColumnRenamed("interest", "interest_name"), "interest_name",
                              [*S.FEED_ORDER, "pos"])


def interest_first_seen(tokens: DataFrame) -> DataFrame:
    return merge_spellings(interest_spellings(tokens), "interest_name")


def dim_interest(users: DataFrame) -> DataFrame:
    """A fresh interest dimension numbered in order of first appearance."""
    tokens = interest_tokens(kept_user_lines(users))
    return fresh_dimension(interest_first_seen(tokens), "interest_name", "interest_id")


def merge_interests(tokens: DataFrame, known: DataFrame) -> DataFrame:
    """The stored interest table plus topics first seen in the user profiles."""
    return merge_dimension(known, interest_first_seen(tokens), "interest_name", "interest_id")


def bridge_user_interest(tokens: DataFrame, interest: DataFrame) -> DataFrame:
    """One row per user and interest, whatever the spelling or repetition."""
    pairs = tokens.select("user_id", "interest").distinct()
    return interests_by_spelling(pairs, spelling_ids(pairs, "interest", interest, "interest_name", "interest_id"))


def interests_by_spelling(tokens: DataFrame, spellings: DataFrame) -> DataFrame:
    """``bridge_user_interest`` with the interests' ids looked up by ``(spelling, interest_id)``."""
    return _by_spelling(tokens, "interest", spellings, "inner").select("user_id", "interest_id").distinct()


# ----------------------------------------------------------------- events ---

EVENT_CONTENT = [f.name for f in S.EVENT_FEED.fields]


def conform_events(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact columns from accepted feed rows: whole-second times and a boolean click.

    An ``event_id`` column, when present, leads the output; ``keep`` names feed
    columns to carry along after the fact's own (such as the arrival time).
    """
    ts = round_to_second("event_ts")
    lead = ["event_id"] if "event_id" in events.columns else []
    return events.select(
        *lead, "batch_id", "campaign_id", "user_id", "device", "location",
        ts.alias("event_ts"), "bid_amount", "ad_cost",
        F.when(F.col("was_clicked").isNull(), F.lit(None).cast("boolean"))
         .otherwise(F.col("was_clicked") == 1).alias("was_clicked"),
        round_to_second("click_ts").alias("click_ts"), "ad_revenue",
        F.to_date(ts).alias("event_date"), *keep)


def date_of_event() -> Column:
    """The ``event_date`` that a feed row gets in the fact."""
    return F.to_date(round_to_second("event_ts"))


def fact_ad_event(accepted: DataFrame, near: tuple[str, ...] | None = None) -> DataFrame:
    """The impression fact with stable event ids (see ``with_event_ids``).

    With ``near``, a choice of feed columns or none, events of one date that agree in these lie together for a write.
    """
    together = None if near is None else {"_date": date_of_event(), **{f"_{c}": F.col(c) for c in near}}
    return conform_events(with_event_ids(accepted, EVENT_CONTENT, near=together))
