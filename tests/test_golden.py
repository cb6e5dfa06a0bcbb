"""A small hand-checkable landing folder run through the whole path.

The three CSV files below are made up for the test: they cover an event
exactly on the window's cutoff, revenue without a click and a half-cent tie,
a future date, one second before the cutoff, a NULL click flag and location,
a NULL cost, and a zero cost on a zero budget (campaign 3 has spent 79.995%).
"""

import datetime as dt
import os
from decimal import Decimal

import pytest

from adlake import schema as S
from adlake.operators.integrity import REASON
from adlake.plans import analytics as A

CAMPAIGNS = """CampaignID,AdvertiserName,CampaignName,CampaignStartDate,CampaignEndDate,TargetingCriteria,AdSlotSize,Budget,RemainingBudget
1,Acme,Spring,2024-01-01,2024-03-01,"Age 18-35, Sports",300x250,100.00,50.00
2,Acme,Summer,2024-01-01,2024-03-01,Travel,728x90,100.00,50.00
3,Acme,Autumn,2024-01-01,2024-03-01,Travel,728x90,200.00,200.00
4,Café Sol,Free,2024-01-01,2024-03-01,Food,300x250,0.00,0.00
5,Idle,Unused,2024-01-01,2024-03-01,Food,300x250,50.00,50.00
"""
USERS = """UserID,Age,Gender,Location,Interests,SignupDate
1,25,Female,Kyiv,"Sports, Travel",2023-01-01
2,40,Male,Lima,"travel ,Sports,Sports,",2023-02-01
3,31,Other,Oslo,,2023-03-01
"""
EVENTS = """CampaignID,UserID,Device,Location,Timestamp,BidAmount,AdCost,WasClicked,ClickTimestamp,AdRevenue
1,1,Mobile,Rome,2024-01-11 00:00:00,11.00,10.00,True,2024-01-11 00:00:05,25.00
1,2,Mobile,Rome,2024-01-20 12:00:00,1.00,0.01,False,,1.00
2,2,Desktop,Oslo,2024-03-01 00:00:00,31.00,30.00,True,2024-03-01 00:00:09,15.00
3,1,Desktop,Oslo,2024-01-10 23:59:59,151.00,150.00,True,2024-01-11 00:00:01,500.00
3,3,Tablet,,2024-02-01 08:00:00,10.00,9.99,,,0.00
3,3,Tablet,,2024-02-01 09:00:00,1.00,,False,,0.00
4,1,Mobile,Lima,2024-02-02 10:00:00,1.00,0.00,True,2024-02-02 10:00:02,4.00
"""
AS_OF = "2024-02-10"


def d(x):
    return None if x is None else Decimal(x)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_rounding_to_seconds(spark):
    from adlake.functions.timefn import round_to_second
    df = spark.createDataFrame([("2024-01-01 23:59:59.6",), ("2024-01-01 10:00:00.4",), ("2024-01-01 10:00:00.5",)],
                               "s string").selectExpr("cast(s as timestamp_ntz) as t")
    got = [r[0] for r in df.select(round_to_second("t")).collect()]
    assert got == [dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 10, 0, 1)]
