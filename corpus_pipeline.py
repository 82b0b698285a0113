"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, as a table written to shared
storage.  All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from runlake.llm import exact_dedup, packing, pii, quality, simhash
from runlake.llm.queries import tokenizer_file, training_labels
from runlake.sinks.scratch import stored
from runlake.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    model = quality.train_on_documents(docs, training_labels(spark, sf_dir))
    return docs.filter(model.score(F.col("text")) >= 0.5)


def identified(docs: DataFrame) -> DataFrame:
    """``docs`` with ``document``: id and text digest, since an id may be repeated with other texts."""
    return docs.withColumn("document", F.struct("doc_id", exact_dedup.text_digest(F.col("text")).alias("text_sha256")))


def sifted(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Each ``row`` of ``docs`` with ``affected``: false for nearly all whose ``doc_id`` is not among ``ids``.

    The ids are marks in a bitmap of 2^27 bits: 16 MB, however many there are.
    """
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 27))
    page, place = F.floor(mark / (1 << 15)), F.pmod(mark, F.lit(1 << 15))
    pages = ids.groupBy(page.alias("page")).agg(F.bitmap_construct_agg(place).alias("marks"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), page.alias("page"), place.alias("place"))
    byte = F.conv(F.hex(F.substring("marks", (F.col("place") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = byte.bitwiseAND(F.pow(F.lit(2), F.col("place") % 8).cast("int")) != 0
    return rows.join(F.broadcast(pages), "page", "left").select("row", F.coalesce(marked, F.lit(False)).alias("affected"))


def keep_chosen(docs: DataFrame, answers: DataFrame) -> DataFrame:
    """``docs`` without those whose ``answers`` (``document``, ``kept``) say so, and with repeated rows once.

    ``answers`` has a row for each row of ``docs``; those of lone documents may be missing.  Only
    documents that may be dropped are joined with them; all others stay where they are.
    """
    settled = stored(answers.groupBy("document").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
                     .filter("NOT kept OR n > 1"), "settled-documents")
    # Written apart: its true size, mostly none, lets Spark skip the second reading of the texts.
    repeated = stored(settled.filter("kept").select("document"), "repeated-documents")
    rows = sifted(docs, settled.select("document.doc_id"))
    digest = exact_dedup.text_digest(F.col("row.text")).alias("text_sha256")
    affected = rows.filter("affected").select("row", F.struct("row.doc_id", digest).alias("document"))
    once = affected.join(repeated, "document", "left_semi").dropDuplicates(["document"])
    kept = affected.join(settled, "document", "left_anti").unionByName(once)
    return rows.filter("NOT affected").select("row").union(kept.select("row")).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    copies = exact_dedup.exact_duplicates(docs).filter("group_size > 1")
    return keep_chosen(docs, copies.select(F.struct("doc_id", "text_sha256").alias("document"), "kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    groups = simhash.near_duplicates(identified(docs), "document", shingle_words=3, max_bits=3)
    return keep_chosen(docs, groups.select("document", (F.col("document") == F.col("component_id")).alias("kept")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data within the texts by its kind."""
    model = pii.train_field(pii.labelled_examples(spark))
    return docs.withColumn("text", pii.redact(F.col("text"), model)).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the token sequences into pieces and packs them; a piece holds its token ids."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), with_ids=True)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
