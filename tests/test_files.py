"""Compressed dBase files and code-table archives read back exactly."""

from __future__ import annotations

import io
import os

import pytest
import tempfile
import zipfile

from claimkit.sources.archives import read_snapshot_archives, read_unpacked_archives
from claimkit.sources.dbc import (
    DISTANCE_LENGTHS,
    LENGTH_LENGTHS,
    LITERAL_LENGTHS,
    decode_file,
    expand_lengths,
    explode,
    scan_dbc,
)

from .conftest import rows


def test_code_tables_are_complete_prefix_codes():
    for compact, n in ((LITERAL_LENGTHS, 256), (LENGTH_LENGTHS, 16), (DISTANCE_LENGTHS, 64)):
        lengths = expand_lengths(compact)
        assert len(lengths) == n
        assert sum(2.0 ** -k for k in lengths) == 1.0


def test_published_vector():
    assert explode(bytes([0x00, 0x04, 0x82, 0x24, 0x25, 0x8F, 0x80, 0x7F])) == b"AIAIAIAIAIAIA"


def _literal_stream(data: bytes) -> bytes:
    """An implode stream of plain literals and the end code."""
    lengths = expand_lengths(LENGTH_LENGTHS)
    code, end_code = 0, None
    for n in range(1, 14):
        for sym, k in enumerate(lengths):
            if k == n:
                if sym == 15:
                    end_code = (code, n)
                code += 1
        code <<= 1
    bits = []
    for b in data:
        bits += [0] + [(b >> i) & 1 for i in range(8)]
    bits += [1] + [((end_code[0] >> i) & 1) ^ 1 for i in range(end_code[1] - 1, -1, -1)] + [1] * 8
    bits += [0] * (-len(bits) % 8)
    body = bytes(sum(bit << i for i, bit in enumerate(bits[j:j + 8])) for j in range(0, len(bits), 8))
    return bytes([0, 6]) + body


def _dbc(fields, records):
    header_len = 32 + 32 * len(fields) + 1
    record_len = 1 + sum(w for _, _, w in fields)
    head = bytearray(32)
    head[0] = 3
    head[4:8] = len(records).to_bytes(4, "little")
    head[8:10] = header_len.to_bytes(2, "little")
    head[10:12] = record_len.to_bytes(2, "little")
    for name, kind, width in fields:
        f = bytearray(32)
        f[:len(name)] = name.encode()
        f[11], f[16] = ord(kind), width
        head += f
    head.append(0x0D)
    return bytes(head) + b"\0\0\0\0" + _literal_stream(b"".join(records) + b"\x1a")


FIELDS = [("CNES", "C", 7), ("VAL", "N", 6), ("NOME", "C", 5)]


def _record(flag: bytes, cnes: bytes, val: bytes, nome: bytes) -> bytes:
    return flag + cnes.ljust(7) + val.rjust(6) + nome.ljust(5)


RECORDS = [
    _record(b" ", b"0012345", b"12.50", b"S\xe3o"),
    _record(b"*", b"9999999", b"1", b"XXXXX"),
    _record(b" ", b"", b"-3.1", b""),
    _record(b" ", b"0000001", b"0", b" a"),
]


def test_decode_file_keeps_text_and_skips_deleted_records():
    names, recs = decode_file(_dbc(FIELDS, RECORDS))
    assert names == ["CNES", "VAL", "NOME"]
    assert list(recs) == [["0012345", "12.50", "São"], [None, "-3.1", None], ["0000001", "0", " a"]]


def test_scan_dbc_reads_a_folder(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "PACE2201.dbc"), "wb") as f:
        f.write(_dbc(FIELDS, RECORDS))
    with open(os.path.join(folder, "PASP2201a.DBC"), "wb") as f:
        f.write(_dbc([("CNES", "C", 7), ("EXTRA", "C", 2)], [b" 7654321ab"]))
    df = scan_dbc(spark, folder)
    assert df.columns == ["source_file", "CNES", "VAL", "NOME", "EXTRA"]
    assert sorted(rows(df), key=str) == sorted([
        ("PACE2201.dbc", "0012345", "12.50", "São", None), ("PACE2201.dbc", None, "-3.1", None, None),
        ("PACE2201.dbc", "0000001", "0", " a", None), ("PASP2201a.DBC", "7654321", None, None, "ab"),
    ], key=str)


def test_archives_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    members = {"tb_grupo.txt": [b"01A\xc7\xc3O  \r", b"02B"], "tb_grupo_layout.txt": [b"Coluna,Tamanho"], "empty.txt": []}
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, lines in members.items():
            z.writestr(f"sub/{name}", b"\n".join(lines) + (b"\n" if lines else b""))
    name = "TabelaUnificada_202201_v1.zip"
    with open(os.path.join(folder, name), "wb") as f:
        f.write(buf.getvalue())
    got = sorted(rows(read_snapshot_archives(spark, folder)))
    assert got == [(name, "tb_grupo.txt", 1, bytearray(b"01A\xc7\xc3O  \r")), (name, "tb_grupo.txt", 2, bytearray(b"02B")),
                   (name, "tb_grupo_layout.txt", 1, bytearray(b"Coluna,Tamanho"))]


def test_unpacked_archives_keep_latin1_bytes(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    name = "TabelaUnificada_202201_v1.zip"
    os.makedirs(os.path.join(folder, name))
    with open(os.path.join(folder, name, "tb_grupo.txt"), "wb") as f:
        f.write(b"01A\xc7\xc3O  \r\n02B\r\n")
    got = sorted(rows(read_unpacked_archives(spark, folder)))
    assert got == [(name, "tb_grupo.txt", 1, bytearray(b"01A\xc7\xc3O  \r")), (name, "tb_grupo.txt", 2, bytearray(b"02B\r"))]


def test_registry_files_latest_month_before_the_state_filter(spark):
    from claimkit.sources.landing import read_registry_files

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fields = [("CNES", "C", 7), ("COMPETEN", "C", 6)]
    for name, cnes, month in [("STCE2211.dbc", b"1111111", b"202211"), ("STCE2212.dbc", b"2222222", b"202212"),
                              ("STSP2212.dbc", b"3333333", b"202212"), ("STSP2301.dbc", b"4444444", b"202301"),
                              ("LTCE2212.dbc", b"5555555", b"202212")]:
        with open(os.path.join(folder, name), "wb") as f:
            f.write(_dbc(fields, [b" " + cnes + month]))
    latest_ce = rows(read_registry_files(spark, folder, "st", ["ce"]))
    assert latest_ce == []  # the latest month (2023-01) has no file for CE
    latest = rows(read_registry_files(spark, folder, "ST"))
    assert latest == [("STSP2301.dbc", "4444444", "202301")]
    ranged = sorted(rows(read_registry_files(spark, folder, "ST", ["CE", "SP"], newer=False, start="202212", end="202212")))
    assert ranged == [("STCE2212.dbc", "2222222", "202212"), ("STSP2212.dbc", "3333333", "202212")]
    with pytest.raises(ValueError):
        read_registry_files(spark, folder, "XX")


def test_land_claim_files_reads_only_chosen_files(spark):
    from claimkit.sources.landing import land_claim_files
    from claimkit.specs import REQUIRED_COLUMNS

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fields = [(c, "C", 4) for c in REQUIRED_COLUMNS["RD"]]
    for name in ["RDCE2201.dbc", "rdce2202a.DBC", "RDSP2201.dbc", "RJCE2201.dbc"]:
        with open(os.path.join(folder, name), "wb") as f:
            f.write(_dbc(fields, [b" " + name[:4].upper().encode() * len(fields)]))
    # The file below is not a dBase file: choosing by name must skip it unread.
    with open(os.path.join(folder, "RDMG2201.dbc"), "wb") as f:
        f.write(b"not a dbc file")
    target = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/landed"
    landed = land_claim_files(spark, folder, "RD", target, states=["CE"], start="202201", end="202202")
    got = sorted((r.uf, r.ym, r.source_file) for r in landed.collect())
    assert got == [("CE", "202201", "RDCE2201.dbc"), ("CE", "202202", "rdce2202a.DBC")]
