"""adlake: an advertising warehouse and its reports, built on Spark DataFrames.

The package loads delivered campaign, user and impression feeds into a six-table
warehouse (advertiser, campaign, user_profile, interest, user_interest, ad_event),
checks types and keys on the way in, and reports delivery, spend and engagement
over it. Every function takes and returns DataFrames, so Catalyst plans each job
as a whole.
"""

__all__ = ["session", "schema"]
