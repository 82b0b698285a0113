"""The operators of this package applied to the tables of a folder, with production settings.

Each function takes the session and the folder and returns its operator's full result, with
texts and spans reduced to digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from runlake.llm import bpe, chat, exact_dedup, main_text, multi_index, packing, quality, simhash, warc
from runlake.session import scratch_path
from runlake.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def joined_sha256(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return multi_index.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    coded = bpe.decode(bpe.encode(read_table(spark, folder, "documents"), tokenizer), tokenizer)
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        joined_sha256(F.col("ids").cast("array<string>")).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out(doc_id: Column) -> Column:
    """The third of the documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    labels = read_table(spark, folder, "labels")
    return labels.filter(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = quality.train_on_documents(docs, training_labels(spark, folder))
    scored = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each one, with the digest of its text."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"), digest_all=True)


def summarised_chats(turns: DataFrame) -> DataFrame:
    """Every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) formatted and read back."""
    return chat.conversation_digests(chat.format_turns(turns.withColumn("parts", chat.text_part(F.col("text")))))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to a WARC archive, and the records rebuilt from it."""
    archive = scratch_path(spark, "warc")
    warc.write_archive(read_table(spark, folder, "pages"), archive)
    header = F.col("header")
    records = warc.read_archive(spark, archive).select("header", warc.original_record(header, F.col("payload")).alias("record"))
    payload = warc.record_payload(F.col("record"), header)

    def page(field: str) -> Column:
        return F.regexp_extract(warc.header_field(header, field), r"record:(-?\d+)", 1).cast("bigint")

    return records.select(page("WARC-Record-ID").alias("page_id"), F.length(payload).cast("bigint").alias("payload_bytes"),
                          F.sha2(payload, 256).alias("payload_digest"), warc.header_field(header, "WARC-Type").alias("record_type"),
                          page("WARC-Refers-To").alias("refers_to"))
