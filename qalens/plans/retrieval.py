"""Retrieval and answering jobs over every question logged against a named source.

The chunk index of every source (``chunk_source``) is embedded with the
lexical stand-in embedder; each question is matched against the chunks of
its own source with the exact search by angle of ``operators.vectors``; the
hits then feed the extractive rules, prompts and generators.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.functions.embedding import HASHED, TextEmbedder
from qalens.functions.text import is_blank, strip
from qalens.operators import extract, generate, vectors
from qalens.operators.chunking import chunk_source
from qalens.sources.corpus import load_corpus
from qalens.session import materialize, state_path
from qalens.sources.tables import read_table

SOURCE_KINDS = ("pdf", "csv", "mongo")
# Collection searched for questions against a collection source.
DEFAULT_COLLECTION = "products"
TOP_K = 3
MOST_CELLS = 4096


def source_kind(col="source_type"):
    return F.lower(strip(F.col(col)))


def source_questions(questions: DataFrame, collection: str = DEFAULT_COLLECTION) -> DataFrame:
    """Non-blank questions whose source type names a PDF, CSV or collection source,
    with the key of the source they are asked against."""
    st = source_kind()
    return questions.where(~is_blank(F.col("question")) & st.isin(*SOURCE_KINDS)).select(
        "question_id", "question", st.alias("source_kind"),
        F.when(st == "mongo", F.lit(collection)).otherwise(F.col("source_input")).alias("source_id"))


def embedded_chunks(chunks: DataFrame, embedder: TextEmbedder = HASHED) -> DataFrame:
    return chunks.withColumn("embedding", embedder.search_column(F.col("text")))


def retrieve(questions: DataFrame, chunks: DataFrame, k: int = TOP_K,
             embedder: TextEmbedder = HASHED) -> DataFrame:
    """The ``k`` chunks of its own source nearest to each question.

    ``questions``: ``question_id, question, source_kind, source_id``;
    ``chunks``: ``source_kind, source_id, chunk_no, text`` and, when
    already embedded, ``embedding``. Returns ``question_id, rank,
    source_kind, source_id, chunk_no, distance, text``.
    """
    if "embedding" not in chunks.columns:
        chunks = embedded_chunks(chunks, embedder)
    q = questions.withColumn("qvec", embedder.search_column(F.col("question")))
    hits = vectors.nearest_by_angle(q, chunks, k, ["source_kind", "source_id"], "question_id", "chunk_no",
                                    "qvec", "embedding")
    texts = chunks.select("source_kind", "source_id", "chunk_no", "text")
    return hits.join(texts, ["source_kind", "source_id", "chunk_no"]).select(
        "question_id", "rank", "source_kind", "source_id", "chunk_no", "distance", "text")


SAME_QUESTION = ("question", "source_kind", "source_id")


def asked_once(questions: DataFrame) -> DataFrame:
    """One question, that with the smallest id, of all that ask the same of the same source."""
    return questions.groupBy(*SAME_QUESTION).agg(F.min("question_id").alias("question_id")).select(questions.columns)


def for_all_asked(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """``answers`` to the questions of ``asked_once``, given to every question that asks the same."""
    first = asked_once(questions).withColumnRenamed("question_id", "_first").alias("first")
    same = [F.col(f"q.{c}").eqNullSafe(F.col(f"first.{c}")) for c in SAME_QUESTION]
    ids = questions.alias("q").join(first, same).select("question_id", "_first")
    return ids.join(answers.withColumnRenamed("question_id", "_first"), "_first").select(answers.columns)


#: Changes whenever chunks or vectors are made differently, so that no older index is read.
INDEX_FORMAT = "chunks-2"
SOURCE_TABLES = ("pdf_pages", "csv_lines", "collection_docs")


def _identity(spark: SparkSession, folder: str, embedder: TextEmbedder,
              tables=SOURCE_TABLES) -> str:
    """A key for the input files as they are now: paths, sizes and change times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [INDEX_FORMAT, embedder.embedder_id]
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
        fs = path.getFileSystem(conf)
        for st in fs.listStatus(path):
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("\n".join(parts).encode("utf-8")).hexdigest()[:32]


def source_index(spark: SparkSession, folder: str, embedder: TextEmbedder = HASHED) -> DataFrame:
    """The embedded chunks of every source, stored once per state of the source files.

    The index is written under the checkpoint folder keyed by the source
    files' paths, sizes and change times and by the embedder, so jobs over
    unchanged sources read it instead of chunking and embedding again.
    """
    path = state_path(spark, "source-index", _identity(spark, folder, embedder))
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker):
        chunks = embedded_chunks(chunk_source(load_corpus(spark, folder)), embedder)
        chunks.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _inputs(spark: SparkSession, folder: str, embedder: TextEmbedder = HASHED):
    questions = source_questions(read_table(spark, folder, "questions"))
    return questions, source_index(spark, folder, embedder)


def retrieval_hits(spark: SparkSession, folder: str, k: int = TOP_K,
                   embedder: TextEmbedder = HASHED) -> DataFrame:
    """Hits of the source questions of ``asked_once``, stored once per state of the inputs.

    Keyed like ``source_index`` plus the question log, ``k`` and the
    embedder, so the answer jobs that read the same hits share one search.
    """
    key = hashlib.sha256("|".join([
        _identity(spark, folder, embedder, SOURCE_TABLES + ("questions",)), str(k)])
        .encode("utf-8")).hexdigest()[:32]
    path = state_path(spark, "retrieval-hits", key)
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker):
        questions, chunks = _inputs(spark, folder, embedder)
        retrieve(asked_once(questions), chunks, k, embedder).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _answered(spark: SparkSession, folder: str, rule: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """What ``rule`` makes of questions and their hits, for every source question.

    Questions that ask the same of the same source are answered once.
    """
    questions = source_questions(read_table(spark, folder, "questions"))
    return for_all_asked(rule(asked_once(questions), retrieval_hits(spark, folder)), questions)


def _records(hits: DataFrame) -> DataFrame:
    return extract.split_records(extract.contexts(hits))


def retrieve_chunks_hashed(spark: SparkSession, folder: str) -> DataFrame:
    """Three nearest chunks of its named source for every source question."""
    return _answered(spark, folder, lambda questions, hits: hits)


def split_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every question's retrieved context."""
    return _answered(spark, folder, lambda questions, hits: _records(hits))


def extract_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Content keywords of every logged question, in order, repeats kept."""
    q = read_table(spark, folder, "questions").where(F.col("question").isNotNull())
    return q.select("question_id", F.posexplode(extract.keywords(F.col("question")))
                    .alias("position", "keyword")).withColumn("position", F.col("position").cast("int"))


def lookup_category(spark: SparkSession, folder: str) -> DataFrame:
    """'What category is X' answers from retrieved records."""
    return _answered(spark, folder, lambda questions, hits: extract.lookup_category(questions, _records(hits)))


def lookup_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date questions answered from the first matching retrieved record."""
    return _answered(spark, folder, lambda questions, hits: extract.lookup_by_date(questions, _records(hits)))


def max_trailing_number(spark: SparkSession, folder: str) -> DataFrame:
    """'Highest stock' answers: the listing line with the largest final integer."""
    return _answered(spark, folder, extract.max_trailing_number)


def best_keyword_record(spark: SparkSession, folder: str) -> DataFrame:
    """The retrieved record holding the most question keywords."""
    return _answered(spark, folder, lambda questions, hits: extract.best_keyword_record(questions, _records(hits)))


def leading_context(spark: SparkSession, folder: str) -> DataFrame:
    """The two nearest chunks joined by a blank line."""
    return _answered(spark, folder, lambda questions, hits: extract.leading_context(extract.contexts(hits)))


def extractive_answer(spark: SparkSession, folder: str) -> DataFrame:
    """The first extraction rule that answers each retrieved question."""
    return _answered(spark, folder, extract.extractive_answer)


def build_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """The prompt for every retrieved question."""
    return _answered(spark, folder, generate.build_prompts)


def answer_questions(questions: DataFrame, hits: DataFrame,
                     generators: Sequence[generate.Generator] = ()) -> DataFrame:
    """Generated answers where a generator replied, extractive answers otherwise.

    Returns ``question_id, source, method, answer, chunks, model``; a question
    whose source has no chunks gets method null, no chunks and an error answer.
    """
    ctx = extract.contexts(hits).select("question_id", "texts")
    extracted = extract.extractive_answer(questions, hits)
    if generators:
        prompts = generate.build_prompts(questions, hits)
        generated = generate.generate(prompts, generators).select(
            "question_id", F.col("answer").alias("_gen"), "model")
    else:
        generated = None
    out = questions.select("question_id", F.concat(F.lit("rag:"), F.col("source_kind"))
                           .alias("source")).join(ctx, "question_id", "left").join(
        extracted, "question_id", "left")
    if generated is not None:
        out = out.join(generated, "question_id", "left")
        method = F.when(F.col("_gen").isNotNull(), F.lit("llm")).otherwise(F.col("method"))
        answer = F.coalesce(F.col("_gen"), F.col("answer"))
        model = F.col("model")
    else:
        method, answer, model = F.col("method"), F.col("answer"), F.lit(None).cast("string")
    no_chunks = F.col("texts").isNull()
    return out.select(
        "question_id", "source",
        F.when(no_chunks, F.lit(None).cast("string")).otherwise(method).alias("method"),
        F.when(no_chunks, F.lit("Error: no chunks for source")).otherwise(answer).alias("answer"),
        F.coalesce(F.col("texts"), F.array().cast("array<string>")).alias("chunks"),
        model.alias("model"))


def answer_from_index_hashed(spark: SparkSession, folder: str) -> DataFrame:
    """Extractive answers for every source question, tagged with its source."""
    return _answered(spark, folder, answer_questions).drop("model")


def generate_answers(spark: SparkSession, folder: str,
                     generators: Sequence[generate.Generator] = ()) -> DataFrame:
    """Model answers tried in order of fallbacks, else the extractive answer.

    With no generator configured (no model reachable), every question takes
    the extractive answer and ``error`` says why.
    """
    def answered(questions: DataFrame, hits: DataFrame) -> DataFrame:
        generated = generate.generate(generate.build_prompts(questions, hits), generators)
        extracted = extract.extractive_answer(questions, hits)
        joined = generated.join(extracted.withColumnRenamed("answer", "_extracted"), "question_id", "left")
        return joined.select(
            "question_id",
            F.coalesce(F.col("answer"), F.col("_extracted")).alias("answer"),
            F.when(F.col("answer").isNotNull(), F.lit("llm")).otherwise(F.col("method")).alias("method"),
            "model", "error")

    return _answered(spark, folder, answered)


def answer_source_questions(spark: SparkSession, folder: str,
                            generators: Sequence[generate.Generator] = ()) -> DataFrame:
    """Every question asked against a named source, answered from that source's index."""
    return _answered(spark, folder, lambda questions, hits: answer_questions(questions, hits, generators))


# ---------------------------------------------------------------- embeddings

def embed_texts(spark: SparkSession, folder: str, embedder: TextEmbedder = HASHED) -> DataFrame:
    """Chunk and question texts as vectors of one shared embedder."""
    questions, chunks = _inputs(spark, folder, embedder)
    c = chunks.select(F.lit("chunk").alias("kind"), "source_kind", "source_id", "chunk_no",
                      F.lit(None).cast("long").alias("question_id"), "text", "embedding")
    q = questions.select(F.lit("question").alias("kind"), "source_kind", "source_id",
                         F.lit(None).cast("int").alias("chunk_no"), "question_id",
                         F.col("question").alias("text"),
                         embedder.column(F.col("question")).alias("embedding"))
    return c.unionByName(q).withColumn("embedder_id", F.lit(embedder.embedder_id)).select(
        "kind", "source_kind", "source_id", "chunk_no", "question_id", "text", "embedder_id",
        "embedding")


def _valid(spark, folder):
    return vectors.valid_vectors(read_table(spark, folder, "embeddings"), "embedding")


def nearest_vectors(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Exact ``k`` nearest neighbours of every valid stored embedding."""
    valid = _valid(spark, folder).select("vec_id", "embedding")
    items = valid.select(F.col("vec_id").alias("neighbor_id"), F.col("embedding").alias("nvec"))
    return vectors.nearest(valid, items, k, query_id="vec_id", item_id="neighbor_id",
                           query_vec="embedding", item_vec="nvec", exclude_self=True)


def approx_nearest_vectors(spark: SparkSession, folder: str, k: int = TOP_K, recall: float = 0.95,
                           sample_rows: int = 20_000) -> DataFrame:
    """Approximate ``k`` nearest neighbours: each vector is compared with those in the cells nearest to it.

    Cells, and how many to visit for ``recall``, are fitted on about
    ``sample_rows`` vectors, chosen by a hash of their id; every vector is then
    placed in its cell. Vectors left with fewer than ``k`` candidates are
    searched exactly, so each returns min(k, others) rows.
    """
    valid = materialize(_valid(spark, folder).select("vec_id", "embedding"))
    n = valid.count()
    if n <= k + 1:
        return nearest_vectors(spark, folder, k)
    share = int(min(1.0, sample_rows / n) * (1 << 20))
    chosen = valid.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share).orderBy("vec_id").select("embedding")
    sample = np.array([r["embedding"] for r in chosen.collect()], np.float64)
    if len(sample) <= k + 1:
        return nearest_vectors(spark, folder, k)
    centres, visits = vectors.fit_cells(sample, min(MOST_CELLS, math.isqrt(len(sample))), k, recall)
    area = vectors.join_cells(sample, centres, vectors.area_count(n))
    ranked = materialize(vectors.nearest_in_cells(valid, "vec_id", "embedding", centres, area, visits, k))
    need = min(k, n - 1)
    counts = ranked.groupBy("vec_id").agg(F.count(F.lit(1)).alias("_got"))
    short = valid.join(counts, "vec_id", "left").where(
        F.coalesce(F.col("_got"), F.lit(0)) < need).select("vec_id", "embedding")
    all_items = valid.select(F.col("vec_id").alias("neighbor_id"), F.col("embedding").alias("nvec"))
    exact = vectors.nearest(short, all_items, k, query_id="vec_id", item_id="neighbor_id",
                            query_vec="embedding", item_vec="nvec", exclude_self=True)
    kept = ranked.join(short.select("vec_id"), "vec_id", "left_anti")
    return kept.select("vec_id", "rank", "neighbor_id", "distance").unionByName(
        exact.select("vec_id", "rank", "neighbor_id", "distance"))


EXTRACT_KEYWORDS_SQL = (
    "SELECT question_id, CAST(generate_subscripts(kw, 1) - 1 AS INTEGER) AS position, "
    "unnest(kw) AS keyword FROM (SELECT question_id, list_filter(regexp_extract_all("
    "lower(question), '[a-z0-9]+'), lambda t: length(t) >= 3 AND NOT list_contains(["
    + ", ".join(f"'{w}'" for w in extract.STOP_WORDS)
    + "], t)) AS kw FROM questions WHERE question IS NOT NULL)"
)
