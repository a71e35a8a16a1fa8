"""From raw documents to packed training sequences, one stage after another.

Every stage reads what the one before it kept. All but the last return the
columns of ``documents`` and drop what they reject; the last packs the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.decontamination import without_benchmark
from bazaar.llm.language import UNKNOWN, fit_languages, language
from bazaar.llm.packing import pack_documents
from bazaar.llm.queries import SEQUENCE_TOKENS, TOXIC_FROM, table, word_tokenizer
from bazaar.llm.sampling import stored
from bazaar.llm.similar_texts import first_of_groups
from bazaar.llm.toxicity import fit_toxicity, toxicity

#: A text whose likeliest language is less certain than this has none.
CERTAIN = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic clauses; null texts have none. The grammar learns from all labelled documents."""
    model = fit_toxicity(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return docs.where(toxicity(F.col("text"), model)["score"] < TOXIC_FROM)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; null texts and those without letters go."""
    model = fit_languages(table(spark, sf_dir, "documents"))
    found = language(F.col("text"), model)
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["score"] >= CERTAIN))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal and similar texts; null texts all stay."""
    return first_of_groups(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage; null texts hold none."""
    return without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the remaining documents with their places in training sequences; null texts count as empty."""
    return pack_documents(docs, word_tokenizer(), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read back before the next stage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
