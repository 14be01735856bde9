"""Web archives (WARC) packaged in ZIP files: writing them, and reading single records.

``write_archives`` packs pages into archives in a shared folder, one per partition. An
archive is a ZIP file with two stored members: ``archive/data.warc.gz``, whose records
are compressed one by one, and ``indexes/index.cdxj``, one line per record with its
place. ``read_archives`` finds the members through the ZIP's central directory (in the
ZIP64 form where needed) and reads records by byte range; nothing is unpacked to disk,
and a task holds one range at a time.

Files are opened through pyarrow's file systems, so any shared store that these
support works. A list of finished archives is kept as a table, and only those are read:
what a lost or repeated task left behind is ignored.

Defined cases: a missing page body is an empty payload; a missing address becomes
``urn:page:<id>``; pages with repeated ids are separate records; an empty table gives an
empty archive list and no records; other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import new_run_dir, read_table, ship_package, store_table

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Payloads of at least this many bytes are stored once; later copies refer to it.
REVISIT_BYTES = 1000
#: Neighbouring records are read together up to about this many bytes.
RANGE_BYTES = 4 << 20
#: One reading task for about this many bytes of archives.
TASK_BYTES = 16 << 20
DATE = "2023-05-01T00:00:00Z"
_LIMIT32 = 0xFFFFFFFF


def open_store(uri: str):
    """The pyarrow file system and path of a location, local paths included."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri if ":" in uri else os.path.abspath(uri))


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One response or revisit record; a revisit has no payload of its own."""
    name = lambda i: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{i}')}>"
    target = "".join((url or f"urn:page:{page_id}").split())
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (payload if refers_to is None else b"")
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", name(page_id)), ("WARC-Date", DATE),
            ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha1:{digest}"), ("X-Page-ID", page_id),
            ("X-Payload-Length", len(payload)), ("Content-Type", "application/http;msgtype=response")]
    if refers_to is not None:
        head += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                 ("WARC-Refers-To", name(refers_to)), ("X-Refers-To-Page", refers_to)]
    head.append(("Content-Length", len(body)))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of an uncompressed record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def find_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of every stored member's data, from the ZIP's central directory."""
    def read(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive: no end record")
    length, begin = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":  # ZIP64: sizes are in a longer end record
        length, begin = struct.unpack_from("<QQ", read(struct.unpack_from("<Q", tail, end - 12)[0], 56), 40)
    directory, at, members = read(begin, length), 0, {}
    while at < len(directory):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, names, extras, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + names].decode()
        extra = directory[at + 46 + names:at + 46 + names + extras]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: the fields that do not fit in 32 bits, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(wide) if plain == _LIMIT32 else plain
                packed = next(wide) if packed == _LIMIT32 else packed
                header = next(wide) if header == _LIMIT32 else header
            extra = extra[4 + n:]
        if method == 0:
            local_names, local_extras = struct.unpack("<HH", read(header + 26, 4))
            members[name] = (header + 30 + local_names + local_extras, packed)
        at += 46 + names + extras + comment
    return members


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, payload, digest, refers_to) as archives under ``folder``;
    one row (path, size, n_records) per finished archive."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        path, n, at, index = f"{root}/{uuid.uuid4().hex}.wacz", 0, 0, []
        with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as packed:
            with packed.open(zipfile.ZipInfo(DATA), "w", force_zip64=True) as data:
                for batch in batches:
                    for page in batch.itertuples(index=False):
                        refers = None if pd.isna(page.refers_to) else int(page.refers_to)
                        squeeze = zlib.compressobj(3, wbits=31)  # a gzip member of its own
                        record = squeeze.compress(warc_record(page.page_id, page.url, bytes(page.payload), page.digest, refers)) + squeeze.flush()
                        data.write(record)
                        index.append(json.dumps({"page": page.page_id, "offset": at, "length": len(record)}))
                        at, n = at + len(record), n + 1
            packed.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
        yield pd.DataFrame({"path": [path], "size": [store.get_file_info(path).size], "n_records": [n]})

    return store_table(pages.select("page_id", "url", "payload", "digest", "refers_to")
                       .mapInPandas(run, "path string, size long, n_records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the listed archives: page_id, url, record_type, payload_bytes,
    payload_digest, refers_to and payload (empty for revisits)."""
    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = open_store(folder)
        for batch in batches:
            for path, size in zip(batch["path"], batch["size"]):
                with store.open_input_file(path) as file:
                    members = find_members(file, size)
                    begin, length = members[INDEX]
                    file.seek(begin)
                    ranges: list[list[int]] = []
                    for line in file.read(length).splitlines():
                        entry = json.loads(line)
                        if not ranges or ranges[-1][1] >= RANGE_BYTES:
                            ranges.append([members[DATA][0] + entry["offset"], 0])
                        ranges[-1][1] += entry["length"]
                yield pd.DataFrame({"path": path, "begin": [r[0] for r in ranges], "length": [r[1] for r in ranges]})

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = open_store(folder)
        for batch in batches:
            for path, begin, length in zip(batch["path"], batch["begin"], batch["length"]):
                with store.open_input_file(path) as file:
                    file.seek(begin)
                    rest, rows = file.read(length), []
                while rest:
                    unpack = zlib.decompressobj(wbits=31)
                    fields, payload = parse_record(unpack.decompress(rest) + unpack.flush())
                    rest = unpack.unused_data
                    refers = fields.get("X-Refers-To-Page")
                    if refers is None and hashlib.sha1(payload).hexdigest() != fields["WARC-Payload-Digest"][5:]:
                        raise ValueError(f"damaged record of page {fields['X-Page-ID']} in {path}")
                    rows.append((int(fields["X-Page-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], int(fields["X-Payload-Length"]),
                                 fields["WARC-Payload-Digest"][5:], None if refers is None else int(refers), payload))
                columns = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
                yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})

    stored = archives.agg(F.sum("size")).first()[0] or 0
    ranges = archives.mapInPandas(locate, "path string, begin long, length long").repartition(1 + stored // TASK_BYTES)
    return ranges.mapInPandas(fetch, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
                                     "refers_to long, payload binary")


def with_revisits(pages: DataFrame, text: str = "html", ident: str = "page_id") -> DataFrame:
    """Pages as records to write: of equal payloads of ``REVISIT_BYTES`` or more, the one with
    the largest id is stored and the others refer to it."""
    payload = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = pages.select(F.col(ident).alias("page_id"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    long = rows.where(F.octet_length("payload") >= REVISIT_BYTES)
    stored = long.groupBy("digest").agg(F.max("page_id").alias("_stored"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    refers = F.when(F.col("_stored") != F.col("page_id"), F.col("_stored"))
    return rows.join(stored, "digest", "left").withColumn("refers_to", refers).drop("_stored")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to packaged archives and list the records read back from them."""
    ship_package(spark)
    folder = new_run_dir(spark, "web-archives")
    records = read_archives(write_archives(with_revisits(read_table(spark, sf_dir, "pages")), folder), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
