"""dBASE and Visual FoxPro (DBF) files as a Spark data source, split into record ranges.

The driver reads only the file header (record count, header and record
length, field descriptors). Each input partition covers a range of records at
``header_length + i * record_length`` and is read independently by an
executor, which cuts the records into one fixed-width binary column per field
with NumPy and hands Spark Arrow batches. Decoding (Windows-1252 text, numbers,
dates, logicals) then happens in Spark column expressions, so the per-value work
stays in the JVM. FoxPro's binary numbers and times are read by NumPy. Memo
fields are resolved on the executor from the ``.dbt`` or ``.fpt`` file next to the table.
Only the fields asked for are cut out; a missing memo file or an unknown field type is an
error only when such a field is among them. Records can be chosen by the texts that a field may
hold: the others are dropped by their raw bytes, before anything is cut or decoded.

Deleted records (flag ``*``) are skipped, and so is a record slot holding the
end-of-file mark ``0x1A``: the header's record count is trusted, which keeps the
result the same for every split size. A file shorter than its header claims is
an error.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from erario.functions.text import decode_cp1252

DELETED = ord("*")
END_OF_FILE = 0x1A
DEFAULT_SPLIT_BYTES = 64 * 1024 * 1024
MEMO_BLOCK = 512
MOST_TASKS = 1000                        # beyond as many ranges, a task reads several, one after the other
BATCH_RECORDS = 8192                     # per Arrow batch, so that long memos do not pile up
FOXPRO_VERSIONS = (0x30, 0x31, 0x32)     # first byte of a Visual FoxPro table
FOXPRO_2_MEMO = 0xF5                     # a FoxPro 2 table with a memo file
SYSTEM, NULLABLE = 1, 2                  # field flags of Visual FoxPro
EPOCH_DAY = 2440588                      # Julian day of 1970-01-01


@dataclass(frozen=True)
class DbfField:
    name: str
    kind: str
    length: int
    decimals: int
    offset: int
    null_bit: int | None = None          # its bit in the record's null flags


@dataclass(frozen=True)
class DbfHeader:
    records: int
    header_length: int
    record_length: int
    fields: tuple[DbfField, ...]
    memo_suffix: str = ".dbt"
    null_flags: DbfField | None = None   # FoxPro's hidden field with a bit per nullable field

    def select(self, names: list[str] | None) -> DbfHeader:
        """The header with only the fields ``names``, in that order."""
        if names is None:
            return self
        by_name = {f.name: f for f in self.fields}
        missing = [n for n in names if n not in by_name]
        if missing:
            raise ValueError(f"no such fields: {', '.join(missing)}")
        return replace(self, fields=tuple(by_name[n] for n in names))


def _open(path: str):
    import pyarrow.fs as pafs
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return pafs.FileSystem.from_uri("file://" + path)
    # Hadoop writes local addresses with one slash too, and has names of its own for S3's.
    return pafs.FileSystem.from_uri({"s3a": "s3", "s3n": "s3"}.get(scheme, scheme) + "://" + ("/" if scheme == "file" else "") + rest.lstrip("/"))


def read_header(path: str) -> DbfHeader:
    """Parse the table header; raise if the file is missing or shorter than it claims."""
    fs, inner = _open(path)
    info = fs.get_file_info(inner)
    if info.type.name != "File":
        raise FileNotFoundError(f"no dBASE file at {path}")
    with fs.open_input_file(inner) as f:
        head = f.read_at(32, 0)
        if len(head) < 32:
            raise ValueError(f"{path}: file shorter than a dBASE header")
        records, header_length, record_length = struct.unpack("<IHH", head[4:12])
        descriptors = f.read_at(header_length - 32, 32)
    foxpro = head[0] in FOXPRO_VERSIONS
    fields, null_flags, offset, pos, bits = [], None, 1, 0, 0
    while pos + 32 <= len(descriptors) and descriptors[pos] != 0x0D:
        raw = descriptors[pos:pos + 32]
        name = raw[:11].split(b"\x00", 1)[0].decode("ascii", "replace").strip()
        kind = chr(raw[11]).upper()
        if kind == "B" and not foxpro:
            kind = "binary memo"
        field = DbfField(name, kind, raw[16], raw[17], offset)
        flags = raw[18] if foxpro else 0
        bits += foxpro and kind in "VQ"          # variable-length fields have a bit for "not full" first
        if flags & NULLABLE:
            field = replace(field, null_bit=bits)
            bits += 1
        if flags & SYSTEM:
            null_flags = field
        else:
            fields.append(field)
        offset += field.length
        pos += 32
    if info.size < header_length + records * record_length:
        raise ValueError(f"{path}: file is shorter than its header claims "
                         f"({info.size} < {header_length + records * record_length} bytes)")
    return DbfHeader(records, header_length, record_length, tuple(fields),
                     ".fpt" if foxpro or head[0] == FOXPRO_2_MEMO else ".dbt", null_flags)


# Types of the columns that the reader hands over; Y counts ten-thousandths. All others are bytes.
BINARY_NUMBERS = {"I": T.IntegerType(), "Y": T.LongType(), "B": T.DoubleType(), "T": T.TimestampNTZType()}


def raw_schema(header: DbfHeader) -> T.StructType:
    """One column per field: its bytes (of a memo, the text's), or a number or time that was stored in binary."""
    return T.StructType([T.StructField(f.name, BINARY_NUMBERS.get(f.kind, T.BinaryType()), True)
                         for f in header.fields])


def _times(cut: np.ndarray) -> pa.Array:
    """Pairs of a Julian day and milliseconds; blank ones are null."""
    day, ms = cut.view("<i4").astype(np.int64).T
    blank = (day == 0) | (cut == ord(" ")).all(axis=1)
    return pa.array((day - EPOCH_DAY) * 86_400_000_000 + ms * 1000, mask=blank).cast(pa.timestamp("us"))


def _patterns(field: DbfField, values: Sequence[str]) -> np.ndarray | None:
    """The bytes of a text field that holds one of ``values``; None if they cannot be told from others."""
    if field.kind != "C" or any("\N{REPLACEMENT CHARACTER}" in v for v in values):
        return None
    stored = [v.encode("cp1252", "ignore") for v in values if v == v.encode("cp1252", "ignore").decode("cp1252")]
    padded = [v.ljust(field.length) for v in stored if len(v) <= field.length]
    return np.frombuffer(b"".join(padded), np.uint8).reshape(len(padded), field.length)


class DbfPartition(InputPartition):
    def __init__(self, start: int, end: int):
        super().__init__((start, end))
        self.start = start
        self.end = end


class DbfReader(DataSourceReader):
    def __init__(self, path: str, header: DbfHeader, split_records: int,
                 keep: Sequence[tuple[DbfField, Sequence[str]]] = ()):
        self.path = path
        self.header = header
        self.keep = [(f, p) for f, values in keep if (p := _patterns(f, values)) is not None]
        self.split_records = max(1, split_records)

    def partitions(self):
        n = self.header.records
        per_task = self.split_records * max(1, -(-n // (self.split_records * MOST_TASKS)))
        return [DbfPartition(s, min(s + per_task, n)) for s in range(0, n, per_task)] or [DbfPartition(0, 0)]

    def read(self, partition: DbfPartition):
        h = self.header
        memo = _MemoFile(self.path, h.memo_suffix) if any(f.kind == "M" for f in h.fields) and partition.end > partition.start else None
        fs, inner = _open(self.path)
        with fs.open_input_file(inner) as f:
            for start in range(partition.start, partition.end, self.split_records):
                count = min(self.split_records, partition.end - start)
                yield from self._records(f.read_at(count * h.record_length, h.header_length + start * h.record_length), count, memo)

    def _records(self, data: bytes, count: int, memo: _MemoFile | None):
        """The records of one range that are neither deleted nor left out by their texts."""
        h = self.header
        block = np.frombuffer(data, dtype=np.uint8)[: count * h.record_length]
        block = block.reshape(count, h.record_length)
        flags = block[:, 0]
        block = block[(flags != DELETED) & (flags != END_OF_FILE)]
        for field, patterns in self.keep:
            cut = block[:, field.offset: field.offset + field.length]
            cut = np.where(cut == 0, ord(" "), cut)
            block = block[np.any([(cut == p).all(axis=1) for p in patterns], axis=0)] if len(patterns) else block[:0]
        for start in range(0, len(block), BATCH_RECORDS):
            part = block[start:start + BATCH_RECORDS]
            yield pa.RecordBatch.from_arrays([self._column(part, f, memo) for f in h.fields],
                                             names=[f.name for f in h.fields])

    def _column(self, block: np.ndarray, field: DbfField, memo: _MemoFile | None) -> pa.Array:
        cut = np.ascontiguousarray(block[:, field.offset: field.offset + field.length])
        if field.kind == "M":
            values = pa.array([memo.text(bytes(v)) for v in cut], type=pa.binary())
        elif field.kind == "T":
            values = _times(cut)
        elif field.kind in BINARY_NUMBERS:
            values = pa.array(cut.view({"I": "<i4", "Y": "<i8", "B": "<f8"}[field.kind]).ravel())
        else:
            values = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(field.length), len(block), [None, pa.py_buffer(cut.tobytes())]).cast(pa.binary())
        flags = self.header.null_flags
        if field.null_bit is None or flags is None:
            return values
        null = block[:, flags.offset + field.null_bit // 8] >> (field.null_bit % 8) & 1
        return pc.if_else(pa.array(null == 1), pa.scalar(None, values.type), values)


class _MemoFile:
    """Texts in blocks: ended by 0x1A in a ``.dbt`` file, with their length ahead in an ``.fpt`` file."""

    def __init__(self, table_path: str, suffix: str):
        named = table_path.lower().endswith(".dbf")
        base = table_path[:-4] if named else table_path
        fs, inner = _open(base + (suffix.upper() if named and table_path.endswith("DBF") else suffix))
        self._file = fs.open_input_file(inner)
        self._sized = suffix == ".fpt"
        self._block = max(1, int.from_bytes(self._file.read_at(2, 6), "big")) if self._sized else MEMO_BLOCK

    def text(self, pointer: bytes) -> bytes:
        if len(pointer) == 4:
            block = int.from_bytes(pointer, "little")
        else:
            digits = pointer.strip(b" \x00")
            block = int(digits) if digits.isdigit() else 0
        if block == 0:
            return b""
        start = block * self._block
        if self._sized:
            return self._file.read_at(int.from_bytes(self._file.read_at(4, start + 4), "big"), start + 8)
        out = bytearray()
        while chunk := self._file.read_at(MEMO_BLOCK, start):
            text, end, _ = chunk.partition(bytes([END_OF_FILE]))
            out += text
            if end:
                break
            start += MEMO_BLOCK
        return bytes(out)


class DbfDataSource(DataSource):
    """``spark.read.format("dbf").option("splitRecords", n).option("fields", "A,B").load(path)``.

    The option ``keep`` is a JSON object of text fields and the values that records may have there.
    """

    @classmethod
    def name(cls) -> str:
        return "dbf"

    def _header(self) -> DbfHeader:
        names = self.options.get("fields")
        return read_header(self.options["path"]).select(names.split(",") if names else None)

    def schema(self):
        return raw_schema(self._header())

    def reader(self, schema):
        header = self._header()
        every = {f.name: f for f in read_header(self.options["path"]).fields}
        keep = [(every[name], values) for name, values in json.loads(self.options.get("keep", "{}")).items()]
        split = self.options.get("splitRecords")
        if split is None:
            split = max(1, DEFAULT_SPLIT_BYTES // max(1, header.record_length))
        return DbfReader(self.options["path"], header, int(split), keep)


def _text(raw: Column) -> Column:
    """Windows-1252 text with trailing spaces and NULs removed; blank is ''."""
    return F.regexp_replace(decode_cp1252(raw), "[ \\x00]+\\z", "")


def decode_field(field: DbfField) -> Column:
    """The typed value of a field of :func:`raw_schema`."""
    raw = F.col(f"`{field.name}`")
    ascii_text = F.trim(F.decode(raw, "US-ASCII"))
    if field.kind in ("C", "M"):
        value = _text(raw)
    elif field.kind == "N":
        whole = field.decimals == 0 and field.length <= 18
        kind = T.LongType() if whole else T.DecimalType(max(field.length, field.decimals + 1), field.decimals)
        value = F.when(ascii_text != "", ascii_text).cast(kind)
    elif field.kind == "F":
        value = F.when(ascii_text != "", ascii_text).cast("double")
    elif field.kind == "D":
        value = F.when(~ascii_text.isin("", "00000000"), F.to_date(ascii_text, "yyyyMMdd"))
    elif field.kind == "L":
        value = (F.when(ascii_text.isin("T", "t", "Y", "y"), F.lit(True))
                 .when(ascii_text.isin("F", "f", "N", "n"), F.lit(False)))
    elif field.kind == "Y":
        value = (raw.cast("decimal(19,0)") * F.lit(Decimal("0.0001"))).cast("decimal(19,4)")
    elif field.kind in BINARY_NUMBERS:
        value = raw
    else:
        raise ValueError(f"field type {field.kind!r} of {field.name} is not supported")
    return value.alias(field.name)


def register(spark: SparkSession) -> None:
    """Register the ``dbf`` format with the session (idempotent)."""
    from erario.session import ship_package
    ship_package()
    spark.dataSource.register(DbfDataSource)


def read_dbf(spark: SparkSession, path: str, split_records: int | None = None, fields: list[str] | None = None,
             keep: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """A dBASE or FoxPro file as typed rows; ``fields`` names those to read (default: all).

    ``keep`` gives texts that a field may hold, such as fiscal years; records with others are not decoded. It
    only saves work: a field that is not text, or some unusual bytes, may let further records through, so
    filter the rows as well.
    """
    header = read_header(path).select(fields)
    columns = [decode_field(f) for f in header.fields]
    register(spark)
    reader = spark.read.format("dbf")
    if fields is not None:
        reader = reader.option("fields", ",".join(fields))
    if split_records is not None:
        reader = reader.option("splitRecords", str(split_records))
    if keep:
        reader = reader.option("keep", json.dumps({name: list(values) for name, values in keep.items()}))
    return reader.load(path).select(*columns)
