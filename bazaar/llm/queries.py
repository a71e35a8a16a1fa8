"""Corpus jobs over the shared text tables: each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.decontamination import contaminated
from bazaar.llm.exact_search import largest_products
from bazaar.llm.language import fit_languages, identify_languages
from bazaar.llm.line_quality import fit_line_quality, line_quality
from bazaar.llm.neighbours import nearest
from bazaar.llm.packing import pack_documents
from bazaar.llm.page_text import extract_text
from bazaar.llm.shards import shuffled_shards
from bazaar.llm.similar_texts import similar_groups
from bazaar.llm.toxicity import fit_toxicity, toxicity
from bazaar.llm.url_filter import fit_urls, judged, labelled_urls
from bazaar.llm.vector_codes import compress

SHARDS = 24
SEQUENCE_TOKENS = 2048
#: A text is toxic from this score on, and good from that one on.
TOXIC_FROM, GOOD_FROM = 0.3, 0.5
#: Site rules, each for a host with its subdomains and the beginning of a path.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fold(folds: int) -> Column:
    """Which of ``folds`` folds a document belongs to, by its id."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(folds))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    found = extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot after a global shuffle; row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return (shuffled_shards(rows, SHARDS).withColumn("law", F.lit("rows")).withColumn("grown_shard", F.lit(None).cast("int"))
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned on four folds in five."""
    documents = table(spark, folder, "documents")
    model = fit_languages(documents.where(_fold(5) != 0))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces packed into sequences."""
    return pack_documents(table(spark, folder, "documents"), word_tokenizer(), SEQUENCE_TOKENS)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned on three folds in four."""
    documents = table(spark, folder, "documents")
    model = fit_toxicity(documents.where(_fold(4) != 2), table(spark, folder, "labels"))
    return (documents.select("doc_id", (_fold(4) == 2).alias("held_out"), toxicity(F.col("text"), model)["score"].alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item whose passage it holds."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict by site rules and, where none fits, by the URL classifier."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judged(pages, URL_RULES, fit_urls(labelled_urls(spark))).select("page_id", "host", "path", "rule", "verdict", "blocked_score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies and its number of verified links."""
    return similar_groups(table(spark, folder, "documents")).select("doc_id", "group_id", "links")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned on two folds in three."""
    documents = table(spark, folder, "documents")
    model = fit_line_quality(documents.where(_fold(3) != 1), table(spark, folder, "labels"))
    return (documents.select("doc_id", (_fold(3) == 1).alias("held_out"), line_quality(F.col("text"), model)["score"].alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code of four bytes and its error, with the error of all vectors of its label."""
    rows, codebooks = compress(table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    books = ",".join(str(x) for book in codebooks for x in book.ravel())
    codes = rows.select("row.vec_id", "row.label", F.lower(F.array_join(F.transform("nearest", lambda i: F.lpad(F.hex(i), 2, "0")), "")).alias("code"), "error")
    labels = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (codes.join(labels, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(books.encode()).hexdigest()).alias("codebooks_sha256")))


def most_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty vectors with the largest inner products for every twentieth one."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return largest_products(vectors, vectors.where(F.col("vec_id") % 20 == 0))
