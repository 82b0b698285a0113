"""A content-addressed WARC archive.

Payloads are stored once each under their SHA-256 digest, and the exact header of every
record is stored apart.  Records are rebuilt by joining the two, after the digest of each
payload read has been checked.  A record whose payload another record already holds is
written as a revisit of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from runlake.sinks.scratch import stored

_CRLF = "\r\n"


def _header(fields: list[tuple[str, Column]]) -> Column:
    """A record's header block: the version line, then each field that is not null, then a blank line."""
    lines = [F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_CRLF))).otherwise("")
             for name, value in fields]
    return F.concat(F.lit(f"WARC/1.1{_CRLF}"), *lines, F.lit(_CRLF))


def header_field(header: Column, name: str) -> Column:
    """The value of a field in a header block, or null."""
    value = F.regexp_extract(header, rf"(?:^|\r\n){name}: ([^\r\n]*)\r\n", 1)
    return F.when(value != "", value)


def _record_uri(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), record_id.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                  least_shared: int = 100, date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes one record per row under ``folder``: ``headers`` and, once per digest, ``payloads``.

    Of records with equal payloads of at least ``least_shared`` bytes, the one with the smallest
    id is a response and the others are revisits that refer to it.  Shorter payloads are not
    worth a reference: their records are all responses.

    A null body is the empty payload and a null URL leaves its field out.  Line breaks in URLs
    become spaces.  Rows that repeat an id are written each time.  Other columns are ignored.
    """
    records = pages.select(
        F.col(id_col).alias("id"), F.regexp_replace(F.col(url_col), r"[\r\n]+", " ").alias("url"),
        F.coalesce(F.col(body_col), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))

    # Copies within a partition combine before the shuffle, which each payload passes about once.
    payloads = records.groupBy("digest").agg(F.first("payload").alias("payload"))
    payloads.write.option("compression", "zstd").parquet(f"{folder}/payloads")

    described = stored(records.select("id", "url", "digest", F.length("payload").alias("size")), "records")
    holders = described.groupBy("digest").agg(F.min("id").alias("first_id"))
    placed = described.join(holders, "digest")
    revisit = (F.col("size") >= least_shared) & (F.col("id") != F.col("first_id"))
    uri = _record_uri(F.col("id"))
    headers = placed.select("digest", _header([
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", uri),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Refers-To", F.when(revisit, _record_uri(F.col("first_id")))),
        ("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("size"))),
    ]).alias("header"))
    headers.write.parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record: its exact ``header``, and the full ``payload`` with its ``digest`` and ``size``.

    Revisits get the payload of the record that they refer to.  A payload that does not have the
    digest it is stored under ends the read with an error.  An archive without records gives an
    empty table.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").withColumnRenamed("digest", "named").select(
        "payload", F.length("payload").alias("size"), "named", F.sha2("payload", 256).alias("actual"))
    checked = payloads.select("payload", "size", F.when(F.col("actual") == F.col("named"), F.col("actual")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "named"))).alias("digest"))
    return spark.read.parquet(f"{folder}/headers").join(checked, "digest")


def record_bytes(header: Column, payload: Column) -> Column:
    """The record as it stands in a WARC file; a revisit has an empty block."""
    block = F.when(header_field(header, "WARC-Type") == "revisit", F.lit(b"")).otherwise(payload)
    return F.concat(header.cast("binary"), block, F.lit(_CRLF * 2).cast("binary"))


def original_record(header: Column, payload: Column) -> Column:
    """The record with its whole payload in place, which a revisit gets back from the record it refers to."""
    return F.concat(header.cast("binary"), payload)


def record_payload(record: Column, header: Column) -> Column:
    """What follows the header in an original record."""
    return F.substr(record, F.octet_length(header) + 1)
