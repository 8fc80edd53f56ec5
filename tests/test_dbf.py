"""dBASE source on hand-built bytes: types, deleted records, splits and broken files."""

import codecs
import struct
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from erario.functions.text import decode_cp1252
from erario.sources.dbf import DbfPartition, DbfReader, read_dbf, read_header

FIELDS = [("CODE", "C", 6, 0), ("AMOUNT", "N", 12, 2), ("COUNT", "N", 5, 0),
          ("DAY", "D", 8, 0), ("OK", "L", 1, 0)]


def build(records, path, claim=None, eof_at=None):
    header_length = 32 + 32 * len(FIELDS) + 1
    record_length = 1 + sum(f[2] for f in FIELDS)
    head = struct.pack("<B3BIHH20x", 3, 124, 1, 1, len(records) if claim is None else claim,
                       header_length, record_length)
    for name, kind, width, dec in FIELDS:
        head += struct.pack("<11sc4xBB14x", name.encode(), kind.encode(), width, dec)
    body = b""
    for i, (flag, values) in enumerate(records):
        if eof_at is not None and i == eof_at:
            body += b"\x1a" * record_length
            continue
        body += flag + b"".join(v.ljust(w) if k in "CL" else v.rjust(w)
                                for v, (_, k, w, _) in zip(values, FIELDS))
    with open(path, "wb") as f:
        f.write(head + b"\x0d" + body + b"\x1a")
    return path


def _path():
    return tempfile.mkdtemp(prefix="dbf-", dir="/tmp") + "/t.dbf"


ROWS = [
    (b" ", [b"  ab", b"12.50", b"7", b"20240131", b"T"]),
    (b"*", [b"gone", b"1.00", b"1", b"20240101", b"F"]),            # deleted record
    (b" ", [b"\x80\x93x\x81", b"", b"", b"        ", b"?"]),       # blanks read as null
    (b" ", [b"", b"-3.25", b"0", b"00000000", b"n"]),
]


@pytest.mark.parametrize("split", [1, 2, 3, 1000])
def test_read_types_and_deleted(spark, split):
    df = read_dbf(spark, build(ROWS, _path()), split)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "string", "decimal(12,2)", "bigint", "date", "boolean"]
    got = sorted((tuple(r) for r in df.collect()), key=lambda r: r[0])
    assert got == sorted([
        ("  ab", Decimal("12.50"), 7, date(2024, 1, 31), True),
        ("€“x�", None, None, None, None),
        ("", Decimal("-3.25"), 0, None, False),
    ], key=lambda r: r[0])


def test_split_ranges_become_partitions(spark):
    df = read_dbf(spark, build(ROWS * 10, _path()), 7)
    assert df.rdd.getNumPartitions() == 6
    assert df.count() == 30


def test_tasks_share_many_small_ranges(spark):
    df = read_dbf(spark, build(ROWS * 1501, _path()), 1)
    assert df.rdd.getNumPartitions() <= 1000
    assert df.count() == 4503


@pytest.mark.parametrize("split", [1, 2, 1000])
def test_end_of_file_slot_is_skipped_for_any_split(spark, split):
    codes = [r.CODE for r in read_dbf(spark, build(ROWS, _path(), eof_at=2), split).collect()]
    assert sorted(codes) == ["", "  ab"]


def test_missing_short_and_empty_files(spark):
    with pytest.raises(FileNotFoundError):
        read_header("/tmp/no-such-folder/none.dbf")
    with pytest.raises(ValueError):
        read_header(build(ROWS, _path(), claim=50))
    empty = read_dbf(spark, build([], _path()))
    assert empty.count() == 0 and empty.columns == [f[0] for f in FIELDS]


def test_decode_cp1252_matches_codec(spark):
    data = bytes(range(256))
    df = spark.createDataFrame([(bytearray(data),), (None,)], "raw binary")
    got = [r.t for r in df.select(decode_cp1252(F.col("raw")).alias("t")).collect()]
    expected = "".join(codecs.decode(bytes([b]), "cp1252", errors="replace") for b in data)
    assert got[0] == expected and len(got[0]) == 256
    assert got[1] is None


def foxpro(path, memo=True):
    """Two made-up records of a Visual FoxPro table: one full, one blank with ``COUNT`` flagged null."""
    fields = [("COUNT", "I", 4, 2), ("PRICE", "Y", 8, 0), ("RATE", "B", 8, 0), ("AT", "T", 8, 0),
              ("NOTE", "M", 4, 0), ("PICTURE", "G", 4, 0), ("_NullFlags", "0", 1, 5)]
    rows = [struct.pack("<iqdiiII", -7, -12_345, 0.1, 2_440_589, 3_600_500, 1, 0) + b"\x00",
            struct.pack("<iqdiiII", 0, 0, 0, 0, 0, 0, 0) + b"\x01"]
    header_length = 32 + 32 * len(fields) + 1 + 263
    head = struct.pack("<B3BIHH20x", 0x30, 124, 1, 1, len(rows), header_length, 1 + len(rows[0]))
    for name, kind, width, flags in fields:
        head += struct.pack("<11sc4xBBB13x", name.encode(), kind.encode(), width, 0, flags)
    with open(path, "wb") as f:
        f.write((head + b"\x0d").ljust(header_length, b"\x00") + b"".join(b" " + r for r in rows))
    if memo:
        text = b" caf\xe9 " * 200
        with open(path[:-4] + ".fpt", "wb") as f:
            f.write(struct.pack(">IHH", 0, 0, 64).ljust(64, b"\x00") + struct.pack(">II", 1, len(text)) + text)
    return path


READABLE = ["COUNT", "PRICE", "RATE", "AT", "NOTE"]


def test_foxpro_types_memos_and_null_flags(spark):
    full, blank = read_dbf(spark, foxpro(_path()), fields=READABLE).orderBy("PRICE").collect()
    assert tuple(full) == (-7, Decimal("-1.2345"), 0.1, datetime(1970, 1, 2, 1, 0, 0, 500_000), (" café " * 200).rstrip())
    assert tuple(blank) == (None, Decimal(0), 0.0, None, "")


def test_only_fields_asked_for_can_fail(spark):
    path = foxpro(_path(), memo=False)
    assert read_dbf(spark, path, fields=["RATE", "COUNT"]).columns == ["RATE", "COUNT"]
    assert read_dbf(spark, path, fields=["COUNT"]).where("COUNT = -7").count() == 1
    with pytest.raises(ValueError, match="PICTURE"):
        read_dbf(spark, path)
    with pytest.raises(ValueError, match="OTHER"):
        read_dbf(spark, path, fields=["OTHER"])
    with pytest.raises(Exception, match="fpt"):
        read_dbf(spark, path, fields=["NOTE"]).collect()


def test_records_are_dropped_before_decoding():
    """Made-up records whose codes are padded with blanks or NULs, or hold bytes beyond ASCII."""
    codes = [b"2023", b"2024", b"2024\x00", b"2025  ", b"\x80uro", b"", b"20", b" 2024"]
    path = build([(b" ", [c, b"1", b"1", b"", b""]) for c in codes], _path())
    header = read_header(path)

    def cut(*values):
        reader = DbfReader(path, header, 100, [(header.fields[0], values)])
        return [bytes(v.as_py()).rstrip(b" \x00") for b in reader.read(DbfPartition(0, len(codes))) for v in b["CODE"]]

    assert cut("2024") == [b"2024", b"2024"]
    assert cut("€uro", "2025", "too long for it", "日本") == [b"2025", b"\x80uro"]
    assert cut() == []
    assert len(cut("\ufffd")) == len(codes)


def test_ingest_reads_only_the_windows_records(spark):
    """An amount that cannot be decoded stands in a year outside the window."""
    from erario.sources.extracts import read_extract
    path = build([(b" ", [b"2023", b"broken", b"1", b"", b""]), (b" ", [b"2024", b"5.00", b"2", b"", b""])], _path())
    folder = path.rsplit("/", 1)[0]
    assert [tuple(r) for r in read_extract(spark, folder, "t", {"CODE", "AMOUNT"}, {"CODE": ["2024"], "OTHER": ["x"]}).collect()] == [
        ("2024", Decimal("5.00"))]
    with pytest.raises(Exception):
        read_extract(spark, folder, "t").collect()
