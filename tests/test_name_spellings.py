"""Loads remember which stored name each spelling stands for."""

from dataclasses import replace

from pyspark.sql import functions as F

from adlake.operators import normalize as N


def test_known_spellings_are_not_compared_again(spark):
    # Names made up for the test.
    stored = spark.createDataFrame([(4, "Café Roma"), (7, "Nord")], "advertiser_id long, advertiser_name string")
    known = spark.createDataFrame([("cafe roma", 4)], "spelling string, advertiser_id long")
    lines = [("cafe roma", 1), ("CAFE ROMA", 2), ("Süd", 3), ("sud", 4), ("nord", 5), ("Ost", 0), (None, 6)]
    campaigns = spark.createDataFrame([(n, "a.csv", i) for n, i in lines], "advertiser_name string, feed_file string, line_no long")
    new, learned = N.learn_names(N.advertiser_spellings(campaigns), stored, known, "advertiser_name", "advertiser_id")
    assert {tuple(r) for r in new.collect()} == {(8, "Ost"), (9, "Süd")}
    assert {tuple(r) for r in learned.collect()} == {("CAFE ROMA", 4), ("Süd", 9), ("sud", 9), ("nord", 7), ("Ost", 8)}
