"""Web pages in WARC archives, found again through a two-level index of their addresses.

Archives hold one compressed record per page. A page whose content another page
has too is written once; the others become short records that refer to it. The
index lists all records by address, host names reversed so that pages of a site
stand together, in compressed blocks of some thousand lines. Each index file ends
with a directory of its blocks, and a small table lists the files. A search halves
its way through both and then reads one block, and one range of an archive per
record: neither index nor archives are ever read whole.

Files are opened with ``pyarrow.fs``, by the same paths that Spark uses. A task
that runs again writes new files; only files of finished tasks are listed.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.llm.storage import stored
from fleetpulse.llm.words import text_batches

ARCHIVE_BYTES = 1 << 30
LINES_PER_BLOCK = 3000
LINES_PER_FILE = 1_000_000
#: Archived bytes that one task reads.
BYTES_PER_TASK = 16 << 20
#: Index files at most; beyond, each holds more lines. Every search reads their table.
MOST_FILES = 4096
#: Characters of a key that directories hold.
KEY_CHARACTERS = 500

_ADDRESS = re.compile(r"(?:([a-z][a-z0-9+.-]*):)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(?::(\d*))?([^#]*)", re.IGNORECASE | re.DOTALL)
_PORTS = {"http": "80", "https": "443"}
_PAGE = "urn:page:"
_ABOUT = b"format: WARC File Format 1.1\r\n"
_SAME_CONTENT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RANGE = "file string, offset long, length long"
_READ_BYTES, _GAP_BYTES = 8 << 20, 64 << 10


def clean_address(url: str) -> str:
    """The address with white space and control characters written as percent codes."""
    return re.sub(r"[\s\x00-\x1f\x7f]", lambda m: quote(m[0]), url)


def address_key(url: str | None) -> str:
    """The address as it is sorted: ``com,example,www)/path?query``.

    Scheme, user name, standard port and fragment do not count, nor does the case
    of the host. Text that is no address stands for itself, null for the empty text.
    """
    url = clean_address(url or "")
    parts = _ADDRESS.match(url)
    if not parts:
        return url
    scheme, host, port, rest = parts.groups()
    host = host if host.startswith("[") else ",".join(reversed(host.lower().rstrip(".").split(".")))
    port = f":{port}" if port and port != _PORTS.get((scheme or "").lower()) else ""
    return f"{host}{port}){rest if rest.startswith('/') else '/' + rest}"


@F.arrow_udf(T.StringType())
def address_keys(urls: pa.Array) -> pa.Array:
    return pa.array([address_key(u) for u in urls.to_pylist()], pa.string())


def _with_first_copies(pages: DataFrame) -> DataFrame:
    """Add ``first``: the smallest id among pages of the same payload, or null if there is one page only.

    Very common payloads, of which there are fewer than a thousand, are matched by
    a broadcast, so that no task receives all their pages.
    """
    rows = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    groups = rows.groupBy("content").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).where("n > 1")
    groups = stored(groups, "page-copies")
    common = (groups.agg(F.sum("n")).first()[0] or 0) / 1000
    hot = groups.where(F.col("n") > common).select("content", F.col("first").alias("hot_first"))
    rare = groups.where(F.col("n") <= common).select(F.col("content").alias("match"), "first")
    found = rows.join(F.broadcast(hot), "content", "left")
    alone = F.encode(F.concat(F.lit("page "), F.coalesce(F.col("id").cast("string"), "url", F.lit(""))), "utf-8")
    match = F.when(F.col("hot_first").isNull(), F.col("content")).otherwise(alone)
    joined = found.withColumn("match", match).join(rare, "match", "left")
    return joined.select("id", "url", "payload", F.coalesce("hot_first", "first").alias("first"))


def write_archives(
    pages: DataFrame, path: str, at: datetime | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Write a record per page to archives in the folder ``path``; returns where each one stands.

    Of pages with equal content the one with the smallest id holds it, the others
    refer to it; rows that repeat this id hold it too, and so do pages without an
    id. Null content counts as empty. ``at`` is the time that records are dated with.
    The result, ``key``, ``time``, ``file``, ``offset`` and ``length``, is what
    ``write_index`` takes.
    """
    at = (at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    named = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("payload"))
    refers = F.when(F.col("first") != F.col("id"), F.col("first")).cast("string")
    rows = _with_first_copies(named).select(F.col("id").cast("string"), "url", F.col("payload").cast("binary"), refers.alias("refers_to"))
    schema = T._parse_datatype_string(f"key string, time string, {_RANGE}")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, places = None, []
        for row in _rows(batches):
            if out is None or out.tell() > ARCHIVE_BYTES:
                if out:
                    out.close()
                name = f"{path}/pages-{uuid.uuid4().hex}.warc.gz"
                out = _create(name)
                out.write(gzip.compress(_record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<{uuid.uuid4().urn}>"}, at, _ABOUT, "application/warc-fields")))
            start = out.tell()
            out.write(gzip.compress(_page_record(row, at), 6))
            places.append((address_key(row["url"]), f"{at:%Y%m%d%H%M%S}", name, start, out.tell() - start))
            if len(places) == LINES_PER_BLOCK:
                yield _batch(places, schema)
                places.clear()
        if out:
            out.close()
        yield _batch(places, schema)

    return stored(rows.mapInArrow(write, schema), "captures")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Rows with a ``payload``, of which only some megabytes are held at once."""
    for batch in batches:
        done = 0
        for part in text_batches(batch.column("payload")):
            yield from batch.slice(done, len(part)).to_pylist()
            done += len(part)


def _record(fields: dict[str, str], at: datetime, block: bytes, content_type: str) -> bytes:
    fields |= {"WARC-Date": f"{at:%Y-%m-%dT%H:%M:%SZ}", "Content-Type": content_type, "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _page_record(row: dict, at: datetime) -> bytes:
    """A page as the answer that a web server gave, or as a reference to an equal one."""
    payload, refers_to = row["payload"], row["refers_to"]
    own = uuid.uuid4().urn if row["id"] is None else _PAGE + quote(row["id"])
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{own}>"}
    if row["url"] is not None:
        fields["WARC-Target-URI"] = clean_address(row["url"])
    fields["WARC-Payload-Digest"] = f"sha1:{_digest(payload)}"
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{_PAGE}{quote(refers_to)}>", "WARC-Profile": _SAME_CONTENT}
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return _record(fields, at, answer + payload if refers_to is None else answer, "application/http;msgtype=response")


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_index(captures: DataFrame, path: str) -> None:
    """Sort the records' places by address into index files in ``path``, and list these files."""
    order = ["key", "time", "file", "offset"]
    files = min(MOST_FILES, 1 + captures.count() // LINES_PER_FILE)
    schema = T._parse_datatype_string("first string, file string, directory long")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, directory, lines = f"{path}/captures-{uuid.uuid4().hex}.cdxj.gz", None, [], []

        def finish_block() -> None:
            start = out.tell()
            out.write(gzip.compress("\n".join(lines).encode()))
            directory.append((lines[0].split(" ", 1)[0][:KEY_CHARACTERS], start, out.tell() - start))
            lines.clear()

        for batch in batches:
            for row in batch.to_pylist():
                out = out or _create(name)
                key, time = row.pop("key"), row.pop("time")
                lines.append(f"{key} {time} {json.dumps(row)}")
                if len(lines) == LINES_PER_BLOCK:
                    finish_block()
        if out:
            if lines:
                finish_block()
            start = out.tell()
            out.write(gzip.compress(json.dumps(directory).encode()))
            out.close()
            yield _batch([(directory[0][0], name, start)], schema)

    ordered = captures.repartitionByRange(files, *order).sortWithinPartitions(*order)
    ordered.mapInArrow(write, schema).write.parquet(f"{path}/files")


def find_captures(urls: DataFrame, path: str, url_col: str = "url") -> DataFrame:
    """Where the records of these addresses stand: ``file``, ``offset`` and ``length``, each once.

    ``path`` holds the index. An unknown address gives no row, null finds the
    pages without an address.
    """
    spark = urls.sparkSession
    files = sorted((r["first"], r["file"], r["directory"]) for r in spark.read.parquet(f"{path}/files").collect())
    firsts = [f[0] for f in files]
    wanted = urls.select(address_keys(url_col).alias("key")).distinct()
    blocks = T._parse_datatype_string(f"key string, {_RANGE}")

    def covering(firsts: list[str], key: str) -> range:
        """Numbers of the sorted parts, known by their first keys, that may hold the key."""
        start = key[:KEY_CHARACTERS]
        return range(max(0, bisect_left(firsts, start) - 1), bisect_right(firsts, start))

    def find_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: dict[str, tuple[list[str], list]] = {}
        for batch in batches:
            places = []
            for key in batch.column("key").to_pylist():
                for _, name, start in (files[i] for i in covering(firsts, key)):
                    if name not in opened:
                        if len(opened) > 8:
                            opened.clear()
                        with _open(name) as file:
                            listed = json.loads(gzip.decompress(file.read_at(file.size() - start, start)))
                        opened[name] = [first for first, _, _ in listed], listed
                    first_keys, listed = opened[name]
                    places += [(key, name, *listed[i][1:]) for i in covering(first_keys, key)]
            yield _batch(places, blocks)

    def find_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, lines, keys = None, [], []
        for batch in batches:
            places = []
            for row, data in _ranges(batch):
                if (row["file"], row["offset"]) != last:
                    last, lines = (row["file"], row["offset"]), gzip.decompress(data).decode().split("\n")
                    keys = [line.split(" ", 1)[0] for line in lines]
                for line in lines[bisect_left(keys, row["key"]) : bisect_right(keys, row["key"])]:
                    place = json.loads(line.split(" ", 2)[2])
                    places.append((place["file"], place["offset"], place["length"]))
            yield _batch(places, ranges)

    ranges = T._parse_datatype_string(_RANGE)
    by_key = wanted.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(find_blocks, blocks)
    by_block = by_key.repartition("file", "offset").sortWithinPartitions("file", "offset", "key")
    return by_block.mapInArrow(find_lines, ranges)


def read_captures(captures: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records at these places, by one range read each, or one for several that stand together.

    Returns ``page_id`` and ``refers_to`` as text, ``url``, ``record_type``
    (``response`` or ``revisit``), ``payload_bytes`` and ``payload_digest`` of the
    whole content, and ``payload``, null where the record refers to another one or
    ``with_payload`` is off. Content that does not match its digest fails the job.
    """
    schema = T._parse_datatype_string(
        "page_id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary"
    )

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (_batch(part, schema) for part in _in_parts(_parse(gzip.decompress(data), with_payload) for _, data in _ranges(batch)))

    captures = stored(captures, "captures-found")
    tasks = 1 + (captures.agg(F.sum("length")).first()[0] or 0) // BYTES_PER_TASK  # the rows alone tell nothing of the work
    return captures.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, schema)


def _in_parts(records: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Records in lists of some megabytes of content each."""
    part, size = [], 0
    for record in records:
        part.append(record)
        size += len(record[-1] or b"") + 200
        if size > _READ_BYTES:
            yield part
            part, size = [], 0
    yield part


def _parse(record: bytes, with_payload: bool) -> tuple:
    head, block = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    answer, payload = block[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(re.search(rb"\r\nContent-Length: (\d+)", answer)[1])
    if fields["WARC-Type"] == "response" and (len(payload), _digest(payload)) != (size, digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    own, refers_to = (_page_id(fields.get(name)) for name in ("WARC-Record-ID", "WARC-Refers-To"))
    kept = payload if with_payload and refers_to is None else None
    return own, fields.get("WARC-Target-URI"), fields["WARC-Type"], size, digest, refers_to, kept


def _page_id(urn: str | None) -> str | None:
    return unquote(urn[1 + len(_PAGE) : -1]) if urn and urn.startswith(f"<{_PAGE}") else None


def _batch(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    types = {T.LongType(): pa.int64(), T.StringType(): pa.string(), T.BinaryType(): pa.binary()}
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, types[f.dataType]) for c, f in zip(columns, schema, strict=True)], schema.names)


def _ranges(batch: pa.RecordBatch) -> Iterator[tuple[dict, bytes]]:
    """Each row of ``file``, ``offset`` and ``length`` with its bytes; neighbours are read at once."""
    rows, i, name, file = batch.to_pylist(), 0, None, None
    while i < len(rows):
        first = rows[i]
        if first["file"] != name:
            name, file = first["file"], _open(first["file"])
        j, end = i, first["offset"]
        while j < len(rows) and rows[j]["file"] == name and rows[j]["offset"] <= end + _GAP_BYTES and (j == i or rows[j]["offset"] + rows[j]["length"] - first["offset"] <= _READ_BYTES):
            end = max(end, rows[j]["offset"] + rows[j]["length"])
            j += 1
        data = file.read_at(end - first["offset"], first["offset"])
        for row in rows[i:j]:
            start = row["offset"] - first["offset"]
            yield row, data[start : start + row["length"]]
        i = j


def _open(name: str) -> pa.NativeFile:
    system, path = fs.FileSystem.from_uri(name)
    return system.open_input_file(path)


def _create(name: str) -> pa.NativeFile:
    system, path = fs.FileSystem.from_uri(name)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(path, compression=None)
