"""Write captured pages as WARC archives, read archives back, and merge their indexes.

A payload that was captured before is kept once: later captures are ``revisit`` records that
refer to the first. Reading an archive gives a run of its captures sorted by URL key and time;
runs are cut into key ranges, and each range is merged from all runs by a loser tree, so the
result is in global order without sorting captures anew.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Sequence
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_run_dir, ship_package

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_RECORD = "urn:page:"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURES = (
    "url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, archive string, offset long"
)
_TYPES = [pa.int64() if x.split()[1] == "long" else pa.string() for x in CAPTURES.split(", ")]
_NAMES = [x.split()[0] for x in CAPTURES.split(", ")]


def sha1_base32(text: Column) -> Column:
    """Bare upper-case base32 SHA-1 of a text's UTF-8 bytes: four letters for every five hex digits."""
    digits = F.sha1(text.cast("binary"))

    def letter(i: Column) -> Column:
        group = F.conv(F.substr(digits, (F.floor(i / 4) * 5 + 1).cast("int"), F.lit(5)), 16, 10).cast("int")
        return F.substr(F.lit(_BASE32), (F.floor(group / F.pow(F.lit(32), 3 - i % 4)) % 32 + 1).cast("int"), F.lit(1))

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(31)), letter), "")


def write_archives(pages: DataFrame, folder: str, captured_at: str, min_payload: int = 0, pages_per_archive: int = 2000) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) into gzip archives.

    Of rows with equal payloads of at least ``min_payload`` bytes, the smallest ``page_id`` becomes
    a ``response`` and the others ``revisit`` records without the payload; a null payload counts as
    empty, a null URL leaves its header out, and a page without an id is a ``response``. ``captured_at`` is the capture time of the batch,
    such as ``2025-01-31T00:00:00Z``.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("_body")).withColumns({"_bytes": F.octet_length("_body").cast("long"), "_digest": F.sha1(F.col("_body").cast("binary"))})
    repeated = (
        rows.where(F.col("_bytes") >= min_payload)
        .groupBy("_digest")
        .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
        .select("_digest", "_first")
    )
    revisit = F.col("_first").isNotNull() & (F.col("_first") != F.col("page_id")) & (F.col("_bytes") >= min_payload)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("_bytes"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "_body"))
    url = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        F.concat(F.lit(f"WARC-Record-ID: <{_RECORD}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), sha1_base32(F.col("_body"))),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {_REVISIT}\r\nWARC-Refers-To: <{_RECORD}"), F.col("_first"), F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    records = rows.join(repeated, "_digest", "left").select(F.concat(header, F.lit("\r\n\r\n"), block).alias("value"))
    # a record ends in two line ends, which the writer puts after every value
    records.write.options(lineSep="\r\n\r\n", compression="gzip", maxRecordsPerFile=pages_per_archive).text(folder)


def url_key(url: str | None) -> str:
    """Sort key of a URL: host names from the right, then port, path and query; scheme and fragment dropped.

    ``https://www.example.org/a?b`` gives ``org,example)/a?b``. A URL that cannot be split is its own key.
    """
    try:
        parts = urlsplit(url or "")
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        return url or ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}"


def _headers(data: bytes, start: int) -> tuple[dict[str, str], int]:
    end = data.index(b"\r\n\r\n", start)
    lines = data[start:end].decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}, end + 4


def _page(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(_RECORD)
    return int(number) if number else None


def _place(url_key: str, captured_at: str, page_id: int | None) -> tuple:
    """Order of captures; pages without an id come first."""
    return url_key, captured_at, page_id is not None, page_id or 0


def parse_archive(name: str, content: bytes) -> Iterator[tuple]:
    """The captures of one gzip archive in its own order, as rows of ``CAPTURES``.

    Raises ``ValueError`` if a payload does not have the digest that its record states.
    """
    data = zlib.decompress(content, wbits=47)
    at = 0
    while at < len(data):
        header, body = _headers(data, at)
        end = body + int(header["content-length"])
        http, payload = _headers(data, body)
        digest = header["warc-payload-digest"].removeprefix("sha1:")
        if header["warc-type"] == "response" and base64.b32encode(hashlib.sha1(memoryview(data)[payload:end]).digest()).decode() != digest:
            raise ValueError(f"{name}: the payload of the record at byte {at} does not match its digest")
        url = header.get("warc-target-uri")
        yield (url_key(url), header["warc-date"], _page(header["warc-record-id"]), url, header["warc-type"], _page(header.get("warc-refers-to")), int(http["content-length"]), digest, name, at)
        at = end + 4


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            name = path.as_py().rsplit("/", 1)[-1]
            run = sorted(parse_archive(name, content.as_py()), key=lambda row: _place(*row[:3]))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*run) if run else [[]] * len(_TYPES), _TYPES)], _NAMES)


def merge_runs(runs: Sequence[Sequence[tuple]]) -> Iterator[tuple[int, int]]:
    """Merge sorted ``runs`` of keys by a loser tree: the run and position of each key in order.

    Inner nodes keep the loser of their match, so that after each key only the matches on one path
    from its run to the root are played again. Equal keys come in the order of the runs.
    """
    live = [(0, run[0], i) if run else (1,) for i, run in enumerate(runs)]
    count, positions = len(runs), [0] * len(runs)
    losers: list[int | None] = [None] * count

    def play(run: int) -> int | None:
        node = (run + count) // 2
        while node:
            other = losers[node]
            if other is None:  # wait for the opponent
                losers[node] = run
                return None
            if live[other] < live[run]:
                losers[node], run = run, other
            node //= 2
        return run

    winner = None
    for i in range(count):
        winner = play(i)
    while winner is not None and live[winner][0] == 0:
        yield winner, positions[winner]
        positions[winner] += 1
        at = positions[winner]
        live[winner] = (0, runs[winner][at], winner) if at < len(runs[winner]) else (1,)
        winner = play(winner)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts).combine_chunks()
    _, run = np.unique(table["archive"].to_numpy(), return_inverse=True)
    order = np.argsort(run, kind="stable")
    keys = list(map(_place, *(table[name].to_pylist() for name in _NAMES[:3])))
    rows = [part.tolist() for part in np.split(order, np.flatnonzero(np.diff(run[order])) + 1)]
    for part in rows:  # already in order unless a shuffle has delivered a run in several pieces
        part.sort(key=keys.__getitem__)
    merged = [rows[i][at] for i, at in merge_runs([[keys[r] for r in part] for part in rows])]
    yield from table.take(merged).to_batches()


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """All captures of the archives in ``folder``, in global order of URL key, time and page.

    One row per record with the columns of ``CAPTURES``: sizes and digests are those of the full
    payload, also for revisits; ``offset`` is the record's place in the unpacked archive. An empty
    folder of archives gives no rows.
    """
    ship_package(spark)
    runs = new_run_dir(spark, "capture_runs")
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    files.mapInArrow(_runs, CAPTURES).write.parquet(runs)
    return spark.read.schema(CAPTURES).parquet(runs).repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(_merged, CAPTURES)
