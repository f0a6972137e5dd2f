"""Web archives: writing captures as WARC records and assembling them again.

A capture is several records: the request, the response (or a revisit, when
an equal payload is archived already) and metadata. They name each other
through ``WARC-Concurrent-To``; `assemble` joins them through it into one
nested row per capture.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from .common import ships_with_tasks, sized, text_or_empty, written

ships_with_tasks(__name__)

CRLF = "\r\n"
#: Payloads below this many bytes are always archived in full.
MIN_REVISIT_BYTES = 100
FILE_BYTES = 32 << 20

RECORD_COLUMNS = ("record_id string, type string, concurrent_to string, refers_to string, uri string, date string, "
                  "payload_digest string, payload_bytes long, fields map<string,string>, payload binary")


def _uuid(*parts) -> Column:
    """A record id drawn from the values it stands for, so that a retried task writes the same one."""
    h = F.md5(F.to_json(F.struct(*parts)).cast("binary"))
    cuts = [F.substring(h, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def _record(kind: Column, record_id: Column, headers: list[tuple[str, Column]], content_type: str,
            block: Column) -> Column:
    """One record up to its closing blank lines. A header with a null value is left out."""
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id)]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    lines += [F.lit(f"Content-Type: {content_type}"),
              F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2), block)


def write_captures(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z",
                   min_revisit_bytes: int = MIN_REVISIT_BYTES, file_bytes: int = FILE_BYTES) -> None:
    """Archive ``pages`` (page_id, url, html) as gzipped WARC files in a new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the smallest page_id is archived in full and the others as
    revisits of it. A null html is an empty payload, a null url leaves its
    header out, and rows that are equal in every column share their records'
    ids.
    """
    html = text_or_empty("html")
    url = F.regexp_replace(F.col("url").cast("string"), r"[\x00-\x20]", "%20")
    rows = pages.select("page_id", url.alias("url"), html.alias("html"), F.octet_length(html).alias("n"),
                        F.sha2(html, 256).alias("digest"))
    light = written(rows.select("page_id", "url", "n", "digest"))
    first = written(light.where(F.col("n") >= min_revisit_bytes).groupBy("digest")
                    .agg(F.min(F.struct("page_id", "url")).alias("first"), F.count(F.lit(1)).alias("pages"))
                    .where("pages > 1 and first.page_id is not null").drop("pages"))
    mean = light.agg(F.avg("n")).first()[0] or 0

    rows = rows.join(sized(first), "digest", "left")
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first.page_id"))
    capture = lambda kind, page, address: _uuid(F.lit(kind).alias("kind"), page.alias("page"), address.alias("url"),
                                                F.col("digest"))
    own = capture("response", F.col("page_id"), F.col("url"))
    about = [("WARC-Target-URI", F.col("url")), ("WARC-Date", F.lit(date))]
    head = F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF * 2}")
    host = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-z]+://([^/]*)", 1)
    request = _record(F.lit("request"), capture("request", F.col("page_id"), F.col("url")),
                      [*about, ("WARC-Concurrent-To", own)], "application/http; msgtype=request",
                      F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{CRLF}Host: "), host,
                               F.lit(CRLF * 2)))
    response = _record(
        F.when(again, "revisit").otherwise("response"), own,
        [*about, ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
         ("WARC-Refers-To", F.when(again, capture("response", F.col("first.page_id"), F.col("first.url")))),
         ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))],
        "application/http; msgtype=response", F.concat(head, F.when(again, "").otherwise(F.col("html"))))
    metadata = _record(F.lit("metadata"), capture("metadata", F.col("page_id"), F.col("url")),
                       [*about, ("WARC-Concurrent-To", own)], "application/warc-fields",
                       F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                                F.lit(CRLF)))
    # The text writer puts the closing blank lines after each record.
    (rows.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", CRLF * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", max(3, int(3 * file_bytes / (mean + 1000)))).text(path))


def _headers(stream) -> dict[str, str]:
    """Header lines up to a blank one, names in lower case; folded lines are joined."""
    found: dict[str, str] = {}
    name = ""
    for line in iter(stream.readline, b""):
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name:
            found[name] += " " + text.strip()
        elif ":" in text:
            name, value = text.split(":", 1)
            name = name.strip().lower()
            found[name] = value.strip()
    return found


def parse_archive(content: bytes, with_payload: bool = False, keep_broken: bool = False):
    """The records of one WARC file, gzipped or plain, as dictionaries of `RECORD_COLUMNS`.

    A payload is what follows the HTTP head, or the whole block of other
    content types. A damaged file, or one that breaks off, raises a ValueError.
    With ``keep_broken`` it gives the records before the damage.
    """
    plain = io.BytesIO(content)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=plain)) if content[:2] == b"\x1f\x8b" else plain
    while True:
        try:
            line = stream.readline()
            while line in (b"\r\n", b"\n"):
                line = stream.readline()
            if not line:
                return
            if not line.startswith(b"WARC/"):
                raise ValueError("a record was expected")
            head = _headers(stream)
            size = int(head.get("content-length", "0"))
            block = stream.read(size)
            if len(block) < size:
                raise ValueError("the last record is cut off")
        except (EOFError, OSError, ValueError, zlib.error) as damage:
            if keep_broken:
                return
            raise ValueError(f"damaged web archive: {damage}") from damage
        kind, content_type = head.get("warc-type", ""), head.get("content-type", "")
        payload, fields = block, {}
        if content_type.startswith("application/http"):
            cut = block.find(b"\r\n\r\n")
            payload = block[cut + 4:] if cut >= 0 else b""
        elif content_type.startswith("application/warc-fields"):
            fields = _headers(io.BytesIO(block))
        digest = hashlib.sha256(payload).hexdigest()
        if kind == "revisit":
            digest = head.get("warc-payload-digest", "").removeprefix("sha256:") or None
        yield {"record_id": head.get("warc-record-id"), "type": kind, "concurrent_to": head.get("warc-concurrent-to"),
               "refers_to": head.get("warc-refers-to"), "uri": head.get("warc-target-uri"),
               "date": head.get("warc-date"), "payload_digest": digest,
               "payload_bytes": None if kind == "revisit" else len(payload), "fields": list(fields.items()),
               "payload": payload if with_payload else None}


def read_records(spark: SparkSession, path: str, with_payload: bool = False, keep_broken: bool = False) -> DataFrame:
    """Every record of the WARC files in folder ``path``, one row each.

    A damaged file fails the job, unless ``keep_broken`` asks for what comes before the damage.
    """
    schema = pa.schema([(n, pa.string()) for n in ("record_id", "type", "concurrent_to", "refers_to", "uri", "date",
                                                   "payload_digest")]
                       + [("payload_bytes", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())),
                          ("payload", pa.binary())])

    def parse(batches):
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for record in parse_archive(content.as_py(), with_payload, keep_broken):
                    rows.append(record)
                    held += len(record["payload"] or b"") + 500
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_COLUMNS)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: the response or revisit with its request and metadata nested.

    A record belongs to the response it is concurrent to, directly or through
    one other record of the capture. Columns: those of the response, ``page``
    (the metadata fields of all its metadata records), ``request`` and
    ``metadata`` (arrays, empty if none was archived). For a revisit,
    ``original`` has the id, size and metadata fields of the response that it
    refers to; it is null if that response is not in the archives. Other
    records without a response give no row.
    """
    heads = records.where(F.col("type").isin("response", "revisit"))
    others = records.where(F.col("type").isin("request", "metadata")).select(
        "record_id", "type", "concurrent_to", "uri", "date", "fields")
    via = others.select(F.col("record_id").alias("_via"), F.col("concurrent_to").alias("_head")).where(
        "_via is not null and _head is not null").dropDuplicates(["_via"])
    member = F.struct("record_id", "type", "uri", "date", "fields")
    joined = (others.join(via, others["concurrent_to"] == via["_via"], "left")
              .groupBy(F.coalesce("_head", "concurrent_to").alias("record_id"))
              .agg(F.array_sort(F.collect_list(F.when(F.col("type") == "request", F.struct("record_id", "uri", "date"))))
                   .alias("request"),
                   F.collect_list(F.when(F.col("type") == "metadata", member)).alias("metadata")))
    fields = F.aggregate("metadata", F.expr("cast(map() as map<string,string>)"),
                         lambda seen, x: F.map_concat(seen, F.map_filter(x["fields"], lambda k, _: ~F.map_contains_key(
                             seen, k))))
    captures = heads.drop("fields", "concurrent_to").join(joined, "record_id", "left").withColumns({
        "request": F.coalesce("request", F.expr("array()")), "metadata": F.coalesce("metadata", F.expr("array()"))})
    captures = captures.withColumn("page", fields)
    originals = (captures.where("type = 'response' and record_id is not null")
                 .select(F.col("record_id").alias("_original_id"),
                         F.struct("record_id", "payload_bytes", "page").alias("original"))
                 .join(captures.where("type = 'revisit'").select(F.col("refers_to").alias("_original_id"))
                       .distinct(), "_original_id", "left_semi")
                 .dropDuplicates(["_original_id"]))
    # Only revisits look for an original. The keys of all others match none and spread them over the tasks.
    wanted = F.when(F.col("type") == "revisit", F.col("refers_to")).otherwise(
        F.concat(F.lit("no original: "), F.coalesce("record_id", "uri", F.lit(""))))
    return captures.withColumn("_wanted", wanted).join(
        originals, F.col("_wanted") == F.col("_original_id"), "left").drop("_wanted", "_original_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report what each capture holds."""
    path = new_work_dir(spark, "warc")
    write_captures(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    captures = assemble(written(read_records(spark, path).drop("payload")))
    revisit = F.col("type") == "revisit"
    return captures.select(
        F.col("page")["page-id"].cast("long").alias("page_id"),
        F.when(revisit, F.col("original.payload_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        "payload_digest", F.col("type").alias("record_type"),
        F.when(revisit, F.col("original.page")["page-id"].cast("long")).alias("refers_to"), F.col("uri").alias("url"))
