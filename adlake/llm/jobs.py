"""Jobs over a folder of corpus tables: one function of (session, folder) for each operator.

The folder holds ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings`` as
Parquet. Each job reads its whole table; digest columns are derived from the operators'
own results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.decontamination import find_contamination
from adlake.llm.exact_copies import find_copies
from adlake.llm.jaccard import link_texts
from adlake.llm.main_text import extract_main_text
from adlake.llm.packing import pack_documents
from adlake.llm.personal_data import find_personal_data, fit_spans
from adlake.llm.repeats import remove_repeats
from adlake.llm.store import stored
from adlake.llm.toxicity import fit_severity, score_severity
from adlake.llm.vector_codes import encode_vectors, learn_codebooks
from adlake.llm.vector_search import quantised, top_k
from adlake.llm.warc import read_archives, write_archives
from adlake.session import fresh_work_dir

VOCABULARY = "byte_bpe_50k.json"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary_path() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Expected toxicity grade of every document, learned from the labelled ones."""
    docs = table(spark, root, "documents")
    model = fit_severity(docs, table(spark, root, "labels"))
    return score_severity(docs.select("doc_id", "text"), model).drop("text")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others, in steps of 1/64."""
    vectors = quantised(table(spark, root, "embeddings"), 64)
    return top_k(vectors.where("vec_id % 20 = 0"), vectors, 20)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, and where the spans lie."""
    docs = table(spark, root, "documents")
    found = find_personal_data(docs, fit_spans(docs)).select("doc_id", "pii")
    base = ("email", "ip", "card", "phone")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, base),
        F.sha2(written(F.filter("pii", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        written("pii").alias("spans"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in sequences of 1024 tokens."""
    return pack_documents(table(spark, root, "documents"), vocabulary_path())


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, and list the records read back from them."""
    path = fresh_work_dir(spark, "archives")
    write_archives(table(spark, root, "pages"), path)
    number = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).cast("long")
    return read_archives(spark, path, with_payload=False).where("problem is null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without passages of 50 words that an earlier one holds."""
    return remove_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by sharing 85 % of their four-word shingles."""
    return link_texts(table(spark, root, "documents"), words=4, percent=85).select(
        "doc_id", "n_shingles", "component_id", "n_links")


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of benchmark items."""
    found = find_contamination(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector as four bytes, with the error this makes for it and for all vectors of its label."""
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding", "label")
    books = learn_codebooks(vectors)
    written = ",".join(str(x) for book in books for entry in book for x in entry)
    codes = stored(encode_vectors(vectors, books).select("vec_id", "label", "code", "error"), "codes")
    totals = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.sha2(F.lit(written), 256).alias("codebooks_sha256"))


def identical_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stays of those with the same text."""
    return find_copies(table(spark, root, "documents"))
