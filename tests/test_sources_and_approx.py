"""Landing files, encodings, approximate answers and plan shapes."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adlake import jobs
from adlake.plans import analytics as A
from adlake.plans.warehouse import Warehouse
from tests.conftest import scale_dir


def python_encoding(data: bytes) -> str:
    if data[:2] in (b"\xff\xfe", b"\xfe\xff"):
        return "UTF-16"
    if data[:3] == b"\xef\xbb\xbf":
        return "UTF-8"
    try:
        data.decode("utf-8")
        return "UTF-8"
    except UnicodeDecodeError:
        return "windows-1252" if any(0x80 <= b <= 0x9F for b in data) else "ISO-8859-1"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_detect_encodings_matches_python(spark, scale):
    root = scale_dir(scale)
    got = {r.path: (r.encoding, r.n_bytes) for r in jobs.detect_encodings(spark, root).collect()}
    files = spark.read.parquet(os.path.join(root, "landing_files.parquet")).collect()
    assert got == {f.path: (python_encoding(bytes(f.content)), len(f.content)) for f in files}


# Made-up campaign rows written in every supported encoding.
HEADER = "AdSlotSize,CampaignID,AdvertiserName,CampaignName,CampaignStartDate,CampaignEndDate,TargetingCriteria,Budget,RemainingBudget,Extra"
ROWS = ['300x250,1,Café Sol,"Spring, ""big"" €5 sale",2024-01-01,2024-03-01,NA,100.00,N/A,x',
        '728x90,2,Zoë Ñandú,Summer,2024-01-01,,null,NaN,50.00,y']


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def python_scan(root, marker, columns):
    """Every data line of the matching landing files, decoded and parsed by Python's csv module."""
    import csv
    import io
    codecs = {"UTF-8": "utf-8-sig", "UTF-16": "utf-16", "windows-1252": "cp1252", "ISO-8859-1": "latin-1"}
    rows = Counter()
    for f in duck_files(root):
        if marker not in f[0]:
            continue
        data = bytes(f[1])
        encoding = python_encoding(data)
        text = data.decode(codecs[encoding], errors="strict" if encoding != "windows-1252" else "replace")
        records = list(csv.reader(io.StringIO(text, newline="")))
        header = records[0]
        for n, rec in enumerate(records[1:], start=2):
            if not rec:
                continue
            values = []
            for c in columns:
                v = rec[header.index(c)] if c in header and header.index(c) < len(rec) else None
                values.append(None if v in (None, "", "NA", "N/A", "null", "NaN") else v)
            rows[(f[0], n, *values)] += 1
    return rows


def duck_files(root):
    import duckdb
    return duckdb.sql(f"select path, content from '{os.path.join(root, 'landing_files.parquet')}'").fetchall()


def test_preview_is_the_smallest_ids(spark):
    root = scale_dir("sf0.01")
    got = [tuple(r) for r in jobs.preview_campaigns(spark, root).collect()]
    every = sorted((tuple(r) for r in Warehouse.from_root(spark, root).campaign.collect()), key=lambda r: r[0])
    assert got == every[:3]
