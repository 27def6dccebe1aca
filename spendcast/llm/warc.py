"""Web archives (WARC) as a Spark data source.

`spark.read.format("warc").load(folder)` and `df.write.format("warc").save(folder)`
work after `spark.dataSource.register(WarcDataSource)`.

Every record is a gzip member of its own whose header field `sl` holds the member's
length.  A reader unpacks a record's first bytes, parses its headers, and jumps to
the next member if the record is not wanted or its payload is not read.  Filters on
`record_type`, `page_id` and `payload_digest` are decided on the headers.  Task
attempts write files of their own, and a manifest lists those that were committed.

Archives of other writers can be read too, from a folder or one `.warc.gz` file.
Where members do not state their length, they are unpacked to their end.
"""

from __future__ import annotations

import datetime as dt
import struct
import uuid
import zlib
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, WriterCommitMessage

from spendcast.llm.common import in_small_batches, scratch_path, table

SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
#: Payloads from this size on are stored once; equal ones point to the stored record.
REVISIT_BYTES = 1000
MANIFEST = "manifest.txt"
#: Folder of the files that task attempts write, so that only the manifest leads to them.
ATTEMPTS = "records"
#: gzip: magic, method, flags (extra field), time, level, system; then an extra field `sl` of 8 bytes.
_MEMBER = struct.Struct("<2sBBIBB H2sH II")
_HEADER_BYTES = 4096
_PAYLOAD_BYTES = 1 << 16


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address that all executors can reach."""
    return fs.FileSystem.from_uri(path if "://" in path else f"file://{path.removeprefix('file:')}")


def _record(row) -> bytes:
    """One record: headers, an HTTP head with the payload's length, and the payload of a response."""
    payload = bytes(row.payload or b"") if row.record_type == "response" else b""
    head = f"HTTP/1.1 200 OK\r\nContent-Length: {row.payload_bytes}\r\n\r\n".encode()
    fields = {
        "WARC-Type": row.record_type,
        "WARC-Record-ID": f"<urn:page:{row.page_id}>",
        "WARC-Date": dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": (row.url or "").replace("\r", "").replace("\n", ""),
        "WARC-Payload-Digest": f"sha1:{row.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(head) + len(payload),
    }
    if row.record_type == "revisit":
        fields["WARC-Refers-To"] = f"<urn:page:{row.refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + head + payload + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    packer = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    length = _MEMBER.size + len(body) + 8
    extra = _MEMBER.pack(b"\x1f\x8b", 8, 4, 0, 0, 255, 12, b"sl", 8, length, len(record) & 0xFFFFFFFF)
    return extra + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


class Member:
    """A gzip member at a place in a file, unpacked as far as it is asked for."""

    def __init__(self, file, at: int):
        file.seek(at)
        self.file, self.at, self.packed = file, at, file.read(_HEADER_BYTES)
        self.unpacker = zlib.decompressobj(31)
        stated = len(self.packed) >= _MEMBER.size and self.packed[3] & 4 and self.packed[12:14] == b"sl"
        self.length = _MEMBER.unpack_from(self.packed)[-2] if stated else None

    def read(self, most: int) -> bytes:
        """Up to `most` further bytes; none at the end of the member."""
        while not self.unpacker.eof:
            packed = self.unpacker.unconsumed_tail or self.packed or self.file.read(_PAYLOAD_BYTES)
            self.packed = b""
            if not packed:
                raise EOFError(f"the archive ends within the record at byte {self.at}")
            if found := self.unpacker.decompress(packed, most):
                return found
        return b""

    def end(self) -> int:
        """Where the next member starts."""
        if self.length is None:
            while self.read(_PAYLOAD_BYTES):
                pass
            return self.file.tell() - len(self.unpacker.unused_data)
        if self.at + self.length > self.file.size():
            raise EOFError(f"the archive ends within the record at byte {self.at}")
        return self.at + self.length


def _page(value: str | None) -> int | None:
    number = (value or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.isdecimal() else None


def _named(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line is none."""
    fields = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


class WarcWriter(DataSourceWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, rows: Iterator) -> WriterCommitMessage:
        system, folder = _open(self.path)
        system.create_dir(f"{folder}/{ATTEMPTS}", recursive=True)
        name = f"{ATTEMPTS}/{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for row in rows:
                out.write(_member(_record(row)))
        message = WriterCommitMessage()
        message.name = name
        return message

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, folder = _open(self.path)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/{MANIFEST}") as out:
            out.write("".join(f"{m.name}\n" for m in messages if m).encode())

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Files of a failed write stay unlisted, so no reader sees them."""


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path = path
        self.columns = columns
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over equalities on header fields; Spark applies the rest."""
        for condition in filters:
            name = condition.attribute[0] if isinstance(condition, (EqualTo, In)) else None
            if name in ("record_type", "page_id", "payload_digest"):
                values = set(condition.value if isinstance(condition, In) else [condition.value])
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield condition

    def partitions(self) -> list[InputPartition]:
        """One partition for each committed file, or each archive of a folder without a manifest."""
        system, path = _open(self.path)
        if system.get_file_info(path).type == fs.FileType.File:
            return [InputPartition(path)]
        if system.get_file_info(f"{path}/{MANIFEST}").type == fs.FileType.File:
            with system.open_input_stream(f"{path}/{MANIFEST}") as manifest:
                return [InputPartition(f"{path}/{name}") for name in manifest.read().decode().split()]
        return [InputPartition(info.path) for info in system.get_file_info(fs.FileSelector(path)) if info.path.endswith(".warc.gz")]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        system, _ = _open(self.path)
        with system.open_input_file(partition.value) as file:
            size, at = file.size(), 0
            while at < size:
                member = Member(file, at)
                found = self._record(member)
                if all(found[name] in values for name, values in self.wanted.items()):
                    yield tuple(found[name] for name in self.columns)
                at = member.end()

    def _record(self, member: Member) -> dict:
        """The columns of a record; its payload only if it is asked for and the record wanted."""
        start = member.read(_HEADER_BYTES)
        while b"\r\n\r\n" not in start and (more := member.read(_HEADER_BYTES)):
            start += more
        headers, _, block = start.partition(b"\r\n\r\n")
        named = _named(headers)
        length, head = int(named["content-length"]), b""
        if named.get("content-type", "").startswith("application/http"):
            while b"\r\n\r\n" not in block and (more := member.read(_HEADER_BYTES)):
                block += more
            head, _, block = block.partition(b"\r\n\r\n")
            length -= len(head) + 4
        kind = named["warc-type"]
        found = {
            "page_id": _page(named.get("warc-record-id")),
            "url": named.get("warc-target-uri"),
            "record_type": kind,
            "refers_to": _page(named.get("warc-refers-to")),
            "payload_digest": named["warc-payload-digest"].removeprefix("sha1:") if "warc-payload-digest" in named else None,
            "payload_bytes": int(_named(head).get("content-length", length)) if kind == "revisit" else length,
            "payload": None,
        }
        if "payload" in self.columns and kind != "revisit" and all(found[name] in values for name, values in self.wanted.items()):
            pieces, missing = [block], length - len(block)
            while missing > 0 and (more := member.read(_PAYLOAD_BYTES)):
                pieces.append(more)
                missing -= len(more)
            found["payload"] = b"".join(pieces)[:length]
        return found


class WarcDataSource(DataSource):
    """Reads and writes folders of archives; a schema may name fewer columns.

    Records of other writers have no `page_id`, and keep their digest as written.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def page_records(pages: DataFrame) -> DataFrame:
    """Archive records of `page_id`, `url` and `html` rows; a null html is an empty payload.

    Of equal payloads of `REVISIT_BYTES` or more, the page with the largest id is the
    response and the others revisit it.  Repeats of that page's row are responses too.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.withColumns({"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    narrow = rows.where(F.col("payload_bytes") >= REVISIT_BYTES).select("page_id", "payload_digest", "payload_bytes")
    first = narrow.groupBy("payload_digest", "payload_bytes").agg(F.max("page_id").alias("refers_to"))
    # few narrow rows carry the links, so payloads only move once, by page
    links = narrow.join(first, ["payload_digest", "payload_bytes"]).where("page_id <> refers_to").drop("payload_bytes").distinct()
    linked = rows.join(links, ["page_id", "payload_digest"], "left")
    return linked.withColumn("record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")).select(
        "page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload")
    )


def archive(spark: SparkSession, records: DataFrame, path: str) -> None:
    """Write records as a folder of archives."""
    spark.dataSource.register(WarcDataSource)
    records.write.format("warc").mode("append").save(path)


def read_archive(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The records of a folder of archives; payloads are unpacked only if their column is named."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    kinds = dict(column.split(" ") for column in SCHEMA.split(", "))
    return spark.read.format("warc").schema(", ".join(f"{name} {kinds[name]}" for name in columns or kinds)).load(path)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and return what these hold.

    Size and digest are those of the payload read back; a revisit has none, and gives
    those in its headers.
    """
    path = scratch_path(spark, "warc")
    archive(spark, page_records(table(spark, data_dir, "pages")), path)
    return in_small_batches(read_archive(spark, path)).select(
        "page_id",
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type", "refers_to",
    )
