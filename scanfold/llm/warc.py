"""Web archives (WARC 1.x): pages written as records, and the records of split files read back.

Writing stores equal payloads once. The page with the least id keeps the payload as a
``response`` record and the others refer to it as ``revisit`` records.

Reading cuts the files at every ``WARC/1.`` in them, wherever the input splits fall, so a page
that quotes an archive yields cuts that are no records. Every cut tells from its ``Content-Length``
where the next record must start. Pointer jumping follows these links from the start of each file,
twice as far in every step; only records that it reaches are real, and the other cuts go back into the payload
that holds them. A file is read up to the first place where no record follows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.llm.common import written
from scanfold.operators.joins import small_side
from scanfold.operators.ordered import neighbours
from scanfold.session import fresh_folder
from scanfold.sources.tables import table

MAGIC, VERSION, BREAK = "WARC/1.", "1", "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = "urn:page:"
# Payloads of fewer bytes are stored again, as a reference takes as much room.
LEAST_SHARED_BYTES = 100
# Bytes of a file that one task looks through for the record around a false cut.
SPAN = 1 << 26

PLACE = "file string, split bigint, begin bigint, size bigint"
RECORD = ("record_type string, page_id bigint, refers_to bigint, url string, payload_bytes bigint, payload_digest string")
CUT = f"{PLACE}, needs bigint, {RECORD}"
TYPES = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, TYPES[k]) for c, k in zip(zip(*rows), kinds)], list(names))


def write_archives(pages: DataFrame, path: str, least_shared: int = LEAST_SHARED_BYTES) -> None:
    """Writes ``page_id``, ``url`` and ``html`` of every row as a WARC file per task below ``path``.

    A null html is an empty payload and a null url leaves its header out. Of rows that repeat the least
    page_id of a payload, each is a response.
    """
    text = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", text.alias("html"), F.sha2(text, 256).alias("digest"), F.octet_length(text).alias("bytes"))
    shared = written(rows.where(F.col("bytes") >= least_shared).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                     .where("n > 1").drop("n"), "shared-payloads")
    rows = rows.join(small_side(shared), "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.col("first").isNotNull())

    def line(name: str, *value) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n")), F.lit(""))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", "bytes"), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    page = F.concat(F.lit(f"<{ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    head = F.concat(
        F.lit(f"{MAGIC}{VERSION}\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), line("WARC-Record-ID", page),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        line("WARC-Payload-Digest", F.lit("sha256:"), "digest"),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(REVISIT_PROFILE)), line("WARC-Refers-To", F.lit(f"<{ID}"), "first", F.lit(">")))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"), line("Content-Length", F.octet_length("block")), F.lit("\r\n"))
    rows.withColumn("block", block).select(F.concat(head, "block")).write.option("lineSep", BREAK).text(path)


def _headers(head: bytes) -> dict[str, str]:
    pairs = (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _number(text: str | None) -> int | None:
    return int(text) if text and text.isascii() and text.isdigit() and len(text) < 19 else None


def _page(urn: str | None) -> int | None:
    return _number((urn or "").strip("<>").removeprefix(ID))


def parse(record: bytes) -> tuple[int | None, tuple | None, bytes | None]:
    """Bytes that the record after its magic needs (null if it gives no length), then its fields and payload if all are there."""
    head, _, block = record.partition(b"\r\n\r\n")
    names = _headers(head)
    length = _number(names.get("content-length"))
    if length is None:
        return None, None, None
    needs = len(head) + length + 2 * len(BREAK)
    if len(block) < length:
        return needs, None, None
    payload, stated = block[:length], {}
    if names.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        stated = _headers(http)
    kind = names.get("warc-type")
    size, digest = len(payload), None
    if kind == "revisit":
        size, digest = _number(stated.get("content-length")), names.get("warc-payload-digest", "").rpartition(":")[2]
    return needs, (kind, _page(names.get("warc-record-id")), _page(names.get("warc-refers-to")), names.get("warc-target-uri"), size,
                   digest or hashlib.sha256(payload).hexdigest()), payload


def _cuts(batches: Iterator[pa.RecordBatch], texts: bool) -> Iterator[pa.RecordBatch]:
    """The place of every cut in its split, with its text or with what its record says."""
    now, begin = None, 0
    for batch in batches:
        rows = []
        for file, split, text in zip(*(c.to_pylist() for c in batch.columns)):
            if (file, split) != now:
                now, begin = (file, split), 0
            place = (file, split, begin, len(text))
            if texts:
                rows.append((*place, text))
            else:
                needs, fields, _ = parse(text)
                rows.append((*place, needs, *(fields or [None] * 6)))
            begin += len(text) + len(MAGIC)
        if rows:
            yield _batch(rows, f"{PLACE}, text binary" if texts else CUT)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records put together again from their cuts; one that its file does not hold whole is left out."""
    for batch in batches:
        rows = []
        for parts in batch.column(0).to_pylist():
            _, fields, payload = parse(MAGIC.encode().join(x["text"] for x in parts))
            if fields:
                rows.append((*fields, payload))
        if rows:
            yield _batch(rows, f"{RECORD}, payload binary")


def reachable(links: DataFrame) -> DataFrame:
    """``file`` and ``at`` of the records that the links (``file``, ``at``, ``next``) reach from the start of each file."""
    nodes = written(links.select("file", "at", F.col("next").alias("jump"), (F.col("at") == 0).alias("reached")), "record-links")
    count = nodes.where("reached").count()
    while True:
        there = nodes.select("file", F.col("at").alias("jump"), F.col("jump").alias("further"), F.lit(True).alias("exists"))
        both = nodes.join(there, ["file", "jump"], "left")
        # every row gives its record a jump twice as long, and a reached one also marks the record that it jumps to
        made = F.array(F.struct(F.col("at"), F.col("further").alias("jump"), F.col("reached")),
                       F.when(F.col("reached") & F.col("exists"), F.struct(F.col("jump").alias("at"), F.lit(None).cast("long").alias("jump"), F.lit(True).alias("reached"))))
        nodes = written(both.select("file", F.inline(F.array_compact(made))).groupBy("file", "at").agg(F.max("jump").alias("jump"), F.max("reached").alias("reached")),
                        "record-links")
        before, count = count, nodes.where("reached").count()
        if count == before:
            return nodes.where("reached").select("file", "at")


def read_archives(spark: SparkSession, path: str, payload: bool = False) -> DataFrame:
    """The records of all WARC files below ``path``: type, page ids, url, and size and SHA-256 of the full payload.

    With ``payload`` its bytes come too (none for a revisit); all texts are then shuffled once.
    """
    source = spark.read.option("lineSep", MAGIC).text(path).select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary"))
    cuts = written(source.mapInArrow(partial(_cuts, texts=False), CUT), "record-cuts")
    # a split's place in its file is known once all cuts before it are measured; this table has a row for each split
    splits = cuts.groupBy("file", "split").agg(F.sum(F.col("size") + len(MAGIC)).alias("bytes"))
    splits = splits.select("file", "split", F.expr("sum(bytes) OVER (PARTITION BY file ORDER BY split) - bytes").alias("before"))
    at = F.col("before") + F.col("begin") - len(MAGIC)
    cuts = cuts.join(small_side(splits), ["file", "split"]).withColumn("at", at).where("at >= 0").withColumn("next", at + len(MAGIC) + F.col("needs"))
    real = reachable(cuts.where("next IS NOT NULL").select("file", "at", "next")).withColumn("real", F.lit(True))
    cuts = written(cuts.join(real, ["file", "at"], "left"), "records")
    whole = cuts.where("real AND payload_bytes IS NOT NULL")
    records = [c.split()[0] for c in RECORD.split(", ")]
    if not payload and cuts.where("real AND payload_bytes IS NULL").isEmpty():
        return whole.select(*records)
    around = neighbours(cuts.select("file", "split", "begin", "at", F.when(F.col("real"), F.struct("at", "next", "payload_bytes")).alias("own")),
                        ["file"], "at", "own", "before", "after", span=SPAN).withColumn("record", F.coalesce("own", "before"))
    parts = around.where(F.col("at") < F.col("record.next"))
    if not payload:
        parts = parts.where("record.payload_bytes IS NULL")
    texts = source.mapInArrow(partial(_cuts, texts=True), f"{PLACE}, text binary")
    parts = texts.join(small_side(parts.select("file", "split", "begin", "at", F.col("record.at").alias("record"))), ["file", "split", "begin"])
    parts = parts.groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("at", "text"))).alias("parts"))
    found = parts.select("parts").mapInArrow(_joined, f"{RECORD}, payload binary")
    return found if payload else whole.select(*records).unionByName(found.drop("payload"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC files and read back from them."""
    path = f"{fresh_folder(spark, 'archives')}/warc"
    write_archives(table(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
