"""Write web pages to compressed WARC archives and read them back.

Archives are written by Spark's text writer and read by its binary file reader, so
they can lie in any store that Spark reaches.  The writer puts a separator after
each row; an empty skippable frame serves as separator, which leaves a valid archive.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path, table_path
from . import warc_records as warc

#: Equal payloads are stored once from this many bytes on.
REVISIT_BYTES = 1000
#: Date of the records; pages carry no time of capture.
DATE = "2026-01-01T00:00:00Z"
#: A dictionary is trained for each archive on its first pages, up to so many bytes.
DICTIONARY_BYTES = 16_384
SAMPLE_BYTES = 1_000_000
LEVEL = 3

ROWS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def with_revisits(pages: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """Add ``digest`` and ``refers_to``: of equal payloads the one with the largest ``page_id``.

    Only digests are grouped and joined by digest; the pages themselves are joined by
    their own key, so copies of one page never meet in a task.
    """
    digest = F.sha1(F.encode(F.coalesce("html", F.lit("")), "utf-8"))
    keys = pages.select("page_id", digest.alias("digest"), F.octet_length("html").alias("bytes"))
    large = keys.where(F.col("bytes") >= least)
    latest = (large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    revisits = (large.join(latest, "digest").where("page_id < refers_to")
                .select(F.col("page_id").alias("_id"), F.col("digest").alias("_digest"), "refers_to").distinct())
    return (pages.select("page_id", "url", "html", digest.alias("digest"))
            .join(revisits, (F.col("page_id") == F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
            .drop("_id", "_digest"))


def _frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    coder = None
    for batch in batches:
        html = batch.column("html")
        if coder is None and len(batch):
            samples, size = [], 0
            for text in html:
                samples.append((text.as_py() or "").encode())
                size += len(samples[-1])
                if size > SAMPLE_BYTES:
                    break
            dictionary = warc.train_dictionary(samples, DICTIONARY_BYTES)
            coder = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
            if dictionary:
                yield pa.RecordBatch.from_arrays([pa.array([warc.dictionary_frame(dictionary)])], ["frame"])
        for start in range(0, len(batch), 256):
            part = batch.slice(start, 256)
            yield pa.RecordBatch.from_arrays([pa.array([coder.compress(warc.build_record(
                page, url.as_py(), (text.as_py() or "").encode(), digest, refers, DATE))
                for page, url, text, digest, refers in zip(
                    part.column("page_id").to_pylist(), part.column("url"), part.column("html"),
                    part.column("digest").to_pylist(), part.column("refers_to").to_pylist())], pa.binary())],
                ["frame"])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per page below ``path``, one archive per task.

    A null ``html`` is an empty payload and a null ``url`` becomes a name made of the
    page's id.  Records with the payload of a later page refer to it.
    """
    frames = with_revisits(pages).mapInArrow(_frames, "frame binary")
    (frames.select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", warc.EMPTY_FRAME.decode("latin-1")).text(path))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            rows = []
            for record in warc.read_frames(content.as_py()):
                named, http, payload = warc.parse_record(record)
                page, refers = (int(v.strip("<>").removeprefix(warc.ID_PREFIX)) if v else None
                                for v in (named["warc-record-id"], named.get("warc-refers-to")))
                digest = warc.base64.b32decode(named["warc-payload-digest"].removeprefix("sha1:")).hex()
                size = int(http["content-length"])
                if refers is None and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                    raise ValueError(f"{path}: the payload of page {page} is damaged")
                rows.append((page, size, digest, named["warc-type"], refers))
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives below ``path``; a damaged or cut-off record fails the job."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(_records, ROWS)


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages of a data folder and return what the archives hold."""
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(table_path(data_dir, "pages")), path)
    return read_archives(spark, path)
