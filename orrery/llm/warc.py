"""Web archives: pages as WARC records, and a merged index of all captures.

Every task writes its pages as archives sorted by URL key and capture time.
Reading them back gives one sorted index run per archive.  The runs are dealt
out by ranges of key and time, and each range merges its part of all runs with
a tree of losers, so the whole index is in order without sorting it anew.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm.url_filter import url_host

#: Smaller payloads are always stored in full: a reference would save nothing.
SMALLEST_REVISIT = 1000
#: Bounds the size of one archive, which a task reads as a whole.
RECORDS_PER_ARCHIVE = 5000
_END = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = ("url_key string, captured_at timestamp, id string, payload_bytes long, payload_digest string, "
          "record_type string, refers_to string, archive string, place long")


def url_key(url: Column) -> Column:
    """Sort key of an address: host labels from the last to the first, then the rest in lower case."""
    labels = F.array_join(F.reverse(F.split(url_host(url), r"\.")), ",")
    rest = F.lower(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1))
    return F.coalesce(F.concat(labels, F.lit(")"), rest), F.lit(""))


def _revisits(keys: DataFrame) -> DataFrame:
    """Which record each repeated payload refers to: the one with the largest id."""
    repeated = (keys.where(F.col("bytes") >= SMALLEST_REVISIT).groupBy("digest")
                .agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return (keys.join(repeated, "digest").where(~F.col("id").eqNullSafe(F.col("refers_to")) & F.col("refers_to").isNotNull())
            .select(F.col("id").alias("own_id"), F.col("digest").alias("own_digest"), "refers_to").distinct())


def _header(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field that is null is left out."""
    return F.concat_ws("", *(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_END)) for name, value in fields))


def _urn(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(record_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", captured_col: str | None = None) -> None:
    """Write one WARC record per page to gzipped archives in the new folder ``path``.

    The payload is the page in UTF-8, empty for null.  Of equal payloads of at
    least SMALLEST_REVISIT bytes, the one with the largest id is stored as a
    response and the others as revisits of it, without payload; rows that repeat
    its id are stored as responses too.  A null id is written as an empty one, a
    null address is left out, and line breaks in an address are escaped.  Pages
    without a capture time count as captured at the epoch.
    """
    captured = F.coalesce(F.col(captured_col), F.timestamp_seconds(F.lit(0))) if captured_col else F.timestamp_seconds(F.lit(0))
    html = F.coalesce(html_col, F.lit(""))
    captures = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), captured.alias("captured"),
                            html.alias("html"), F.octet_length(html).alias("bytes"), F.sha1(html.cast("binary")).alias("digest"))
    stored = (captures.join(_revisits(captures.select("id", "bytes", "digest")),
                            F.col("id").eqNullSafe(F.col("own_id")) & (F.col("digest") == F.col("own_digest")), "left"))
    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}"), _header(
        ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("bytes"))), F.lit(_END))
    block = F.concat(http, F.when(is_revisit, "").otherwise(F.col("html")))
    address = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(F.lit(f"WARC/1.1{_END}"), _header(
        ("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _urn(F.col("id"))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp("captured", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")),
        ("WARC-Target-URI", address),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Refers-To", F.when(is_revisit, _urn(F.col("refers_to")))),
        ("WARC-Profile", F.when(is_revisit, _REVISIT_PROFILE)),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length("block"))), F.lit(_END), "block")
    # a record ends with two line breaks, which the text writer puts after every row
    (stored.withColumn("block", block).sortWithinPartitions(url_key(F.col("url")), "captured", "id")
     .select(record.alias("value")).write.option("maxRecordsPerFile", RECORDS_PER_ARCHIVE)
     .text(path, compression="gzip", lineSep=_END * 2))


def read_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC header, HTTP header and payload of each record of an unpacked archive."""
    while version := archive.readline():
        if not version.strip():
            continue
        header = _read_header(archive)
        block = io.BytesIO(archive.read(int(header["content-length"])))
        block.readline()
        yield header, _read_header(block), block.read()


def _read_header(lines: io.BufferedIOBase) -> dict[str, str]:
    header = {}
    while (line := lines.readline()).strip():
        name, _, value = line.decode().partition(":")
        header[name.lower()] = value.strip()
    return header


def _index_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(*batch.columns):
            rows = []
            with gzip.open(pa.BufferReader(content.as_buffer())) as archive:
                for place, (header, http, payload) in enumerate(read_records(archive)):
                    revisit = header["warc-type"] == "revisit"
                    rows.append({
                        "url": header.get("warc-target-uri"), "captured_at": header["warc-date"],
                        "id": _page_of(header["warc-record-id"]),
                        "payload_bytes": int(http["content-length"]) if revisit else len(payload),
                        "payload_digest": header["warc-payload-digest"].removeprefix("sha1:") if revisit
                        else hashlib.sha1(payload).hexdigest(),
                        "record_type": header["warc-type"], "refers_to": _page_of(header.get("warc-refers-to")),
                        "archive": path.as_py(), "place": place})
            yield pa.RecordBatch.from_pylist(rows, _RECORDS)


_RECORDS = pa.schema([(name, pa.int64() if name in ("payload_bytes", "place") else pa.string()) for name in (
    "url", "captured_at", "id", "payload_bytes", "payload_digest", "record_type", "refers_to", "archive", "place")])


def _page_of(urn: str | None) -> str | None:
    return (urn or "")[len("<urn:page:"):-1] or None


def merge_runs(runs: list[Iterator], key: Callable) -> Iterator:
    """Merge sorted runs into one sorted sequence; of equal keys, the earlier run comes first.

    Inner nodes of the tree remember the loser of the match played there, so each
    row costs one match on each level.
    """
    heads = [next(run, None) for run in runs]
    losers: list[int | None] = [None] * max(1, len(runs))

    def rank(run: int) -> tuple:
        return (1,) if heads[run] is None else (0, key(heads[run]), run)

    def play(run: int) -> None:
        """Play the run's head up the tree; the overall winner ends up in place 0."""
        winner, node = run, (run + len(runs)) // 2
        while node:
            if losers[node] is None:
                losers[node] = winner
                return
            if rank(losers[node]) < rank(winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[0] = winner

    for run in range(len(runs)):
        play(run)
    while runs and heads[losers[0]] is not None:
        run = losers[0]
        yield heads[run]
        heads[run] = next(runs[run], None)
        play(run)


def _merge_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None:
        return
    keys, times, archives, places = (table[name].to_pylist() for name in ("url_key", "captured_at", "archive", "place"))
    runs = defaultdict(list)
    for row, archive in enumerate(archives):
        runs[archive].append(row)
    ordered = merge_runs([iter(sorted(runs[archive], key=places.__getitem__)) for archive in sorted(runs)],
                         key=lambda row: (keys[row], times[row]))
    yield from table.take(pa.array(ordered, pa.int64())).combine_chunks().to_batches()


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """Index of all records in the archives of a folder, ordered by URL key and capture time.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) are those of the full
    payload: counted from the stored bytes of a response, and taken from the
    header of a revisit, whose payload ``refers_to`` holds.  ``archive`` and
    ``place`` say where the record is.  A folder of empty archives gives no rows.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    runs = (files.mapInArrow(_index_archives, "url string, captured_at string, id string, payload_bytes long, "
                             "payload_digest string, record_type string, refers_to string, archive string, place long")
            .select(url_key(F.col("url")).alias("url_key"), F.to_timestamp("captured_at").alias("captured_at"),
                    "id", "payload_bytes", "payload_digest", "record_type", "refers_to", "archive", "place")
            .checkpoint())
    return runs.repartitionByRange("url_key", "captured_at", "id").mapInArrow(_merge_range, _INDEX)
