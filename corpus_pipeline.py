"""Prepare a corpus of documents for training, stage by stage.

``STAGES`` lists (name, function); each function takes the session, the documents that
its predecessor kept, and the folder of the tables. Every result is written as Parquet and
read again as the next stage's documents, so a stage can be run again on its own. All
stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.decontamination import find_contamination
from adlake.llm.jaccard import link_texts
from adlake.llm.jobs import table, vocabulary_path
from adlake.llm.packing import pack_documents
from adlake.llm.personal_data import find_personal_data, fit_spans, redact
from adlake.llm.store import stored
from adlake.llm.toxicity import fit_severity, score_severity


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that are not toxic."""
    model = fit_severity(docs, table(spark, root, "labels"))
    return score_severity(docs, model).where(~F.col("is_toxic")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word shingles.

    Documents without an id are kept.
    """
    copies = link_texts(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents without a passage of ten words from the benchmark.

    Items of five to nine words are such a passage only together: side by side, or two different
    ones in a document. Shorter items, such as the answer "yes", occur in any text; they count next to
    a longer hit.
    """
    found = find_contamination(docs, table(spark, root, "benchmark"), least_alone=5)
    passage = F.exists("word_ranges", lambda r: r["end"] - r["start"] >= 10)
    return found.where(~(passage | (F.size("items") > 1) & (F.col("n_hit") >= 10))).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    redacted = redact(find_personal_data(docs, fit_spans(docs)))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.when(F.size("pii") > 0, F.char_length("text").cast("long"))
                                       .otherwise(F.col("n_chars")))
    return redacted.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of the documents, packed into sequences of 1024."""
    return pack_documents(docs, vocabulary_path(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmarks", drop_benchmarks),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
