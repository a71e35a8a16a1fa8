"""Erasing people on request from landed and stored tables, while every figure stays as it was."""

from __future__ import annotations

import secrets
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.ids import packed, restored
from bazaar.plans.warehouse import STORED
from bazaar.session import join_path, scratch_dir
from bazaar.sources import files
from bazaar.sources.raw import RAW_TABLES, raw_path

#: Columns that name a person or one of the person's buyer rows, and the texts a person wrote.
PERSON, BUYER = "customer_unique_id", "customer_id"
WRITTEN = ("review_comment_title", "review_comment_message")


def _new_id(secret: DataFrame, old: str) -> Column:
    """An id of 32 hex characters that nobody can trace to the old one once the secret is gone.

    The same old id gives the same new one in every table, also where a lost task runs again.
    """
    return F.substring(F.sha2(F.concat(secret.scalar(), F.lit(old), F.col(old)), 256), 1, 32)


def _erased(df: DataFrame, known: dict[str, DataFrame], secret: DataFrame) -> DataFrame:
    """``df`` with new ids and without the texts of erased people; ``_hit`` marks the rows that changed."""
    df, columns, hits = packed(df), {}, []
    for key in (PERSON, BUYER, "order_id"):
        changed = [key] if key != "order_id" else [c for c in WRITTEN if c in df.columns]
        if key not in df.columns or not changed:
            continue
        df = df.join(packed(known[key]).withColumn(f"_{key}", F.lit(True)), key, "left")
        found = F.col(f"_{key}").isNotNull()
        for c in changed:
            columns[c] = F.when(~found, F.col(c)).otherwise(_new_id(secret, c) if c == key else F.lit(None).cast("string"))
            hits.append(found & F.col(c).isNotNull())
    df, hit = restored(df), F.greatest(*hits, F.lit(False))
    return df.select(*[columns.get(c, F.col(c)).alias(c) for c in df.columns if c not in {f"_{k}" for k in known}], hit.alias("_hit"))


def erase_people(spark: SparkSession, landing_dir: str, built_dir: str, people: DataFrame) -> DataFrame:
    """Erase ``people`` (customer_unique_id) from the landed raw tables and the stored warehouse.

    Their ids, and those of their buyer rows, become new random ones, the same in every table; what they wrote in
    reviews goes. All other values stay, so figures and joins do too. No list links old ids to new ones, and asking
    again for the same people changes nothing. Null ids name nobody.

    All changed tables are first written beside the old ones and then take their place. If the job stops in between,
    the folder named in the error holds every changed table whole. Returns (table_name, rows, erased rows).
    """
    paths = {t: raw_path(landing_dir, t) for t in RAW_TABLES} | {t: join_path(built_dir, t) for t in STORED}
    stored = {t: spark.read.parquet(path) for t, path in paths.items()}
    secret = spark.createDataFrame([(secrets.token_hex(32),)], "secret string")
    asked, copies = scratch_dir(spark, "erasure-asked"), scratch_dir(spark, "erasure")

    def keep(name: str, df: DataFrame) -> DataFrame:
        df.where(F.col(name).isNotNull()).distinct().write.parquet(join_path(asked, name))
        return spark.read.schema(df.schema).parquet(join_path(asked, name))

    def copy(name: str) -> tuple[str, int, int]:
        df, seen = stored[name], Observation()
        if not {PERSON, BUYER, *WRITTEN} & set(df.columns):
            return name, df.count(), 0
        found = _erased(df, known, secret).observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if("_hit").alias("erased"))
        files.replacing(found.select(df.columns)).parquet(join_path(copies, name))
        return name, seen.get["rows"], seen.get["erased"]

    try:
        known = {PERSON: keep(PERSON, people.select(PERSON))}
        known[BUYER] = keep(BUYER, stored["customers"].join(known[PERSON], PERSON, "left_semi").select(BUYER))
        known["order_id"] = keep("order_id", stored["market_orders"].join(known[BUYER], BUYER, "left_semi").select("order_id"))
        with ThreadPoolExecutor(4) as pool:
            counts = list(pool.map(copy, stored))
    finally:
        files.delete_own(spark, asked)
    try:
        for name, _, erased in counts:
            if erased:
                files.replacing(spark.read.schema(stored[name].schema).parquet(join_path(copies, name))).parquet(paths[name])
    except Exception as e:
        e.add_note(f"not all tables were replaced; all changed ones are whole in {copies}")
        raise
    files.delete_own(spark, copies)
    return spark.createDataFrame(counts, "table_name string, rows bigint, erased bigint")
