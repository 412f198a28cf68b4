"""The corpus operators over a folder of tables (``documents``, ``labels``, ``benchmark``, ``pages``).

Every job takes a session and the folder and returns one row per document or
page, whole texts included in the work, with digests in place of long values.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm import decontamination, fingerprints, lines, passages, pieces, secrets, sharding, simhash, token_files, toxicity, url_filters, vector_codes, word_tokens
from loadwright.session import fresh_folder


#: Host and path rules that always decide, by the longest that fits.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SHARDS = 40


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Merkle fingerprint of every text and of an edited copy, whose second half comes from the next document."""
    pairs = fingerprints.with_next_text(documents(spark, tables))
    half = F.expr("length(text) div 2").cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    return fingerprints.compare_texts(pairs.withColumn("edited", edited), "text", "edited", "next_text").select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.col("tree.root").alias("fingerprint"), F.col("tree.other_root").alias("edited_fingerprint"),
        F.col("tree.likeness").alias("near_edited"), F.col("tree.next_likeness").alias("near_next"),
    )


def simhash_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash of every document and the smallest document it is linked to by near-equal fingerprints."""
    linked = simhash.near_duplicates(documents(spark, tables), radius=4, shingle_words=4)
    return linked.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds credentials, and how many of them look live or copied."""

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def joined(spans: Column) -> Column:
        names = F.array(*map(F.lit, secrets.KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    return secrets.scan_secrets(documents(spark, tables)).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("secrets", lambda s: ~s["live"])).cast("long").alias("n_copied"),
    )


def piece_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text decoded from them."""
    encoded = documents(spark, tables).select("doc_id", pieces.piece_ids(spark, "text", piece_model()).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(pieces.piece_text(spark, "ids", piece_model()), 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard and slot, in Hilbert order of source, language and length; shards differ by one row at most."""
    docs = documents(spark, tables).select("doc_id", "text", "source", "lang", F.length("text").alias("length"))
    return sharding.assign_shards(docs, SHARDS, ["source", "lang", "length"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by its URL; token rules extend the fixed rules to pages like those they block."""
    return url_filters.judge_urls(spark.read.parquet(f"{tables}/pages.parquet"), None, URL_RULES)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return decontamination.find_leaks(documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))


def held_out() -> Column:
    """Documents whose labels no model learns from: a fifth, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scorer(docs: DataFrame, tables: str) -> Callable[[Column | str], Column]:
    labels = docs.sparkSession.read.parquet(f"{tables}/labels.parquet")
    return toxicity.toxicity_scorer(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document with the terms and the labelled example behind it."""
    docs = documents(spark, tables)
    scored = docs.select("doc_id", toxicity_scorer(docs, tables)("text").alias("s"))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "s.score", (F.col("s.score") >= 0.5).cast("int").alias("predicted"),
        F.array_join("s.evidence", " ").alias("evidence"), F.col("s.nearest").cast("long").alias("nearest"),
    )


def line_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's lines and characters left once repeated and nearly repeated lines are gone."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, tables).select("doc_id", text.alias("text"), F.size(F.split(text, "\n")).cast("long").alias("n_lines"))
    return lines.drop_duplicate_lines(docs).select(
        "doc_id", "n_lines", "removed_lines", F.length("text").cast("long").alias("kept_chars"), F.sha2("text", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document is left without the passages of 200 bytes or more that occur more than once."""
    return passages.remove_repeats(documents(spark, tables)).select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_files_read_back(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place, length and checksum in binary token files, written in order of the ids and read again."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())
    path = fresh_folder(spark, "tokens")
    token_files.write_tokens(documents(spark, tables), path, lambda: word_tokens.load_encoder(model.value).encode, end_id=2)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
    )


def vector_codes_and_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding as 16 bytes, with its squared error and that of all embeddings of its label."""
    coded, books = vector_codes.compress(spark.read.parquet(f"{tables}/embeddings.parquet"), parts=16, entries=64, rounds=2)
    folder = fresh_folder(spark, "vector-codes")
    coded.write.parquet(folder)
    coded = spark.read.parquet(folder)
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    numbers = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(numbers).alias("codebooks_sha256"),
    )
