"""The text operators applied to a folder of tables, one function per job."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.llm import (classifier, collocations, decontamination, language, licenses, packing, personal_data,
                        quality, search, simhash, token_totals, urls, warc)
from qalens.llm.common import work_folder
from qalens.session import checkpoint_dir, input_state
from qalens.sources.tables import read_table


#: Host, start of the path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def word_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page into WARC files and report what they hold when read back."""
    pages = read_table(spark, folder, "pages")
    records = pages.select(F.col("page_id").alias("record_id"), "url", F.col("html").cast("binary").alias("payload"))
    archive = work_folder(spark, "archive")
    found = warc.read_archives(warc.write_archives(records, archive), archive)
    return found.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        "refers_to")


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that decides on the URL of every page, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(read_table(spark, folder, "pages"), rules, ["page_id"]) \
        .select("doc.page_id", "host", "path", "rule", "verdict")


def total_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Documents and tokens by source, language and tokenizer.

    The totals of a table are kept: a later call counts what has changed since.
    """
    path = tokenizer or word_tokenizer()
    table = os.path.join(folder, "documents.parquet")
    kept = hashlib.sha256(f"{table}\n{path}".encode()).hexdigest()[:32]
    totals = token_totals.TokenTotals(spark, os.path.join(checkpoint_dir(spark), "token-totals", kept))
    totals.follow(input_state(spark, [table]), read_table(spark, folder, "documents"), path, os.path.basename(path))
    return totals.read()


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by a scorer learnt from the documents themselves."""
    docs = read_table(spark, folder, "documents")
    return classifier.score(docs, classifier.fit_scorer(docs), ["doc_id"]).select("doc.doc_id", "score", "kept")


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Where each licence notice stands in the documents."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    found = quality.judge(read_table(spark, folder, "documents"), ["doc_id"])
    return found.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "base_failed", "kept")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and the smallest document id linked to it."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                        "component_id")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles learnt from two thirds of the labelled ones."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    profiles = language.learn_profiles(docs.where("NOT held_out"))
    return language.identify(docs, profiles, ["doc_id", "held_out"]) \
        .select("doc.doc_id", "doc.held_out", "lang_pred", "score")


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer or word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or with its parts in another order."""
    return decontamination.contaminated(read_table(spark, folder, "documents"),
                                        read_table(spark, folder, "benchmark"))


def list_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where the documents hold personal data, with counts and a digest of the kinds that need no context."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"), ["doc_id"])
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc.doc_id", *(F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in personal_data.PLAIN_KINDS),
        F.sha2(personal_data.listed(of(*personal_data.PLAIN_KINDS)), 256).alias("base_sha256"),
        personal_data.listed(F.col("spans")).alias("spans"))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than by chance."""
    return collocations.collocations(read_table(spark, folder, "documents"))
