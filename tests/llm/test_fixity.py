"""WARC fixity tests using synthetic pages and deliberately corrupted archives."""

import gzip
import hashlib
import random
import re
from datetime import datetime, timezone
from itertools import accumulate
from pathlib import Path

import pytest
from pyarrow import fs

from reelshelf.llm import fixity, queries, warc
from reelshelf.llm.warc_ranges import scan_extent
from tests.llm.support import create_df, generate_words, with_conflicting_columns
from tests.support.comparison import collect_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2025, 7, 1, 12, tzinfo=timezone.utc)
EMBEDDED_WARC_RECORD = (
    "WARC/1.1\r\nWARC-Record-ID: <urn:quoted>\r\nContent-Length: 6\r\n\r\n漢字\r\n\r\n"
)
EDGE_CASE_PAGES = [
    (1, None, None),
    (None, "http://example.org/a\r\nContent-Length: 1", ""),
    (3, "http://example.org/é", EMBEDDED_WARC_RECORD * 3000 + "and so on"),
    (4, "http://example.org/", "twice"),
    (4, "http://example.org/", "twice"),
    (5, "http://example.org/long", " ".join(generate_words(5, 200_000))),
    (6, "http://example.org/last", "last"),
]


def parse_warc_records(archive: bytes) -> list[tuple[int, str, bytes]]:
    """Return each record's offset, id and block, using Content-Length to find its end."""
    records, offset = [], 0
    while offset < len(archive):
        block_start = archive.index(b"\r\n\r\n", offset) + 4
        headers = dict(
            re.findall(r"(?m)^([\w-]+): (.*)\r$", archive[offset:block_start].decode())
        )
        block_end = block_start + int(headers["Content-Length"])
        assert archive.startswith(b"WARC/1.1\r\n", offset) and archive.startswith(
            b"\r\n\r\n", block_end
        )
        assert headers["WARC-Block-Digest"].endswith(
            hashlib.sha256(archive[block_start:block_end]).hexdigest()
        )
        records.append(
            (
                offset,
                headers["WARC-Record-ID"].strip("<>"),
                archive[block_start:block_end],
            )
        )
        offset = block_end + 4
    return records


def round_trip_archive(
    spark, pages: list[tuple], folder: Path, compress: bool
) -> list[tuple[str, bytes]]:
    """Write `pages` as WARC, then read back each record's id and stored bytes via the index."""
    pages_df = with_conflicting_columns(
        create_df(spark, pages, PAGE_SCHEMA), "record", "digest"
    ).coalesce(1)
    index = warc.write_archives(
        warc.build_page_records(pages_df, NOON), str(folder), compress
    )
    return [
        (record_id, (folder / file).read_bytes()[offset : offset + length])
        for file, offset, length, record_id in collect_sorted_tuples(
            index, *index.columns[1:], "record_id"
        )
    ]


def write_files(folder: Path, contents: dict[str, bytes]) -> str:
    folder.mkdir(parents=True)
    for name, content in contents.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def audit_replica(
    spark, folder: Path, primary: dict[str, bytes], replica: dict[str, bytes]
):
    write_files(folder / "primary", primary)
    write_files(folder / "replica", replica)
    return queries.replica_damage(spark, str(folder))


def flip_bit(content: bytes, bit: int) -> bytes:
    return (
        content[: bit // 8]
        + bytes([content[bit // 8] ^ 1 << bit % 8])
        + content[bit // 8 + 1 :]
    )


@pytest.fixture(scope="module")
def members(spark, tmp_path_factory) -> list[tuple[str, bytes]]:
    pages = [
        (n, f"http://example.org/{n}", " ".join(generate_words(n, 300)))
        for n in range(300)
    ]
    return round_trip_archive(
        spark, pages, tmp_path_factory.mktemp("warc") / "out", compress=True
    )


@pytest.fixture(scope="module")
def packed(members) -> bytes:
    return b"".join(member for _, member in members)


@pytest.fixture(scope="module")
def archive(packed) -> bytes:
    return gzip.decompress(packed)


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip_as_one_byte_range_each(spark, tmp_path, compress):
    stored = round_trip_archive(
        spark, EDGE_CASE_PAGES, tmp_path / "new folder", compress
    )
    records = [
        parse_warc_records(gzip.decompress(data) if compress else data)
        for _, data in stored
    ]
    assert [block for ((*_, block),) in records] == [
        (p[2] or "").encode() for p in EDGE_CASE_PAGES
    ]

    name = "00000-000.warc" + ".gz" * compress
    assert [file.name for file in (tmp_path / "new folder").iterdir()] == [name]
    offsets = accumulate((len(data) for _, data in stored), initial=0)
    assert collect_sorted_tuples(
        warc.read_ranges(spark, str(tmp_path / "new folder"), 100_000)
    ) == [
        (name, offset, len(data), record_id, hashlib.sha256(data).digest(), None)
        for offset, (record_id, data) in zip(offsets, stored)
    ]


def test_write_limits_records_per_file_and_rejects_overwrite(spark, tmp_path):
    records = warc.build_page_records(
        create_df(spark, EDGE_CASE_PAGES, PAGE_SCHEMA).coalesce(1), NOON
    )
    index = warc.write_archives(records, str(tmp_path / "out"), records_per_file=3)
    assert [n for _, n in collect_sorted_tuples(index.groupBy("file").count())] == [
        3,
        3,
        1,
    ]
    with pytest.raises(FileExistsError):
        warc.write_archives(records, str(tmp_path / "out"))


def test_supports_viewfs_mount_table_paths(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.sites.link./a", tmp_path.as_uri()
    )
    records = warc.build_page_records(
        create_df(spark, EDGE_CASE_PAGES[:2], PAGE_SCHEMA), NOON
    )
    index = warc.write_archives(records, "viewfs://sites/a/new/folder")
    ranges = warc.read_ranges(spark, "viewfs://sites/a/new/folder/")
    assert (
        collect_sorted_tuples(ranges, *index.columns)
        == collect_sorted_tuples(index)
        != []
    )


def test_locates_each_corruption_type(spark, archive, tmp_path):
    offsets, ids, _ = zip(*parse_warc_records(archive))
    replica = {
        "sound.warc": archive,
        "sub/flipped.warc": archive[: offsets[101] - 9]
        + b"\xff"
        + archive[offsets[101] - 8 :],
        "lost.warc": archive[: offsets[50]] + archive[offsets[51] :],
        "swapped.warc": archive[offsets[1] : offsets[2]]
        + archive[: offsets[1]]
        + archive[offsets[2] :],
        "cut.warc": archive[: offsets[299] - 100],
        "new.warc": archive[: offsets[1]],
    }
    primary = {name: archive for name in replica if name != "new.warc"}
    findings = audit_replica(
        spark, tmp_path, primary | {"gone.warc": archive[: offsets[1]]}, replica
    )
    assert collect_sorted_tuples(
        findings, "file", "primary_offset", "problem", "record_id"
    ) == [
        ("cut.warc", offsets[298], "unreadable", ids[298]),
        ("cut.warc", offsets[299], "missing", ids[299]),
        ("gone.warc", 0, "missing", ids[0]),
        ("lost.warc", offsets[50], "missing", ids[50]),
        ("lost.warc", offsets[51], "moved", None),
        ("new.warc", None, "extra", ids[0]),
        ("sub/flipped.warc", offsets[100], "changed", ids[100]),
        ("swapped.warc", 0, "moved", None),
        ("swapped.warc", offsets[1], "moved", None),
    ]


def test_reports_corruption_a_text_reader_would_miss(spark, archive, members, tmp_path):
    offsets, (first, second) = [offset for offset, *_ in parse_warc_records(archive)], [
        m for _, m in members[:2]
    ]
    common_files = {
        "halved.warc.gz": first + second[:400],
        "empty.warc.gz": b"",
        "notes.txt": b"equal",
    }
    primary = common_files | {
        "junk.warc.gz": b"one thing",
        "marked.warc": archive,
        "lacking.warc": b"",
    }
    primary |= {"_hidden.warc": archive[: offsets[1]], ".index": b"a"}
    replica = common_files | {
        "junk.warc.gz": b"another",
        "marked.warc": b"\xef\xbb\xbf" + archive,
    }
    replica |= {"_hidden.warc": archive[:999], ".index": b"b"}
    findings = audit_replica(spark, tmp_path, primary, replica).selectExpr(
        "file",
        "problem",
        "replica_offset",
        "isnotnull(primary_fault)",
        "isnotnull(replica_fault)",
    )
    assert collect_sorted_tuples(findings) == [
        (".index", "changed", 0, False, False),
        ("_hidden.warc", "unreadable", 0, False, True),
        ("halved.warc.gz", "unreadable", len(first), True, True),
        ("junk.warc.gz", "unreadable", 0, True, True),
        ("lacking.warc", "missing", None, False, False),
        ("marked.warc", "moved", 3, False, False),
        ("marked.warc", "unreadable", 0, False, True),
    ]


def test_bit_flip_in_compressed_file_reports_one_record(spark, members, tmp_path):
    (_, before), (record_id, member), (_, after) = members[:3]
    bits = [*range(0, 800, 7), *range(800, 8 * len(member), 97), 8 * len(member) - 1]
    replica = {f"{bit}.warc.gz": before + flip_bit(member, bit) + after for bit in bits}
    findings = audit_replica(
        spark, tmp_path, dict.fromkeys(replica, before + member + after), replica
    )
    actual = collect_sorted_tuples(
        findings, "file", "record_id", "replica_offset", "replica_bytes"
    )
    assert actual == [
        (name, record_id, len(before), len(member)) for name in sorted(replica)
    ]


def test_detects_random_corruption_wherever_bytes_differ(
    spark, archive, packed, tmp_path
):
    rng, primary, replica = random.Random(6), {}, {}
    for n in range(60):
        name, content = [
            (f"{n}.warc", archive),
            (f"{n}.warc.gz", packed),
            (f"{n}", packed),
        ][n % 3]
        primary[name] = content
        for _ in range(n % 4):
            offset = rng.randrange(len(content))
            num_deleted = rng.choice([0, 1, 1, 30, 5000])
            inserted = rng.randbytes(rng.choice([num_deleted, num_deleted, 0, 2]))
            content = content[:offset] + inserted + content[offset + num_deleted :]
        replica[name] = content
    findings = audit_replica(spark, tmp_path, primary, replica).collect()
    assert {row.file for row in findings} == {
        n for n in primary if primary[n] != replica[n]
    }

    # Fetching only the reported records from the primary repairs the replica.
    for name, content in primary.items():
        repaired = bytearray(replica[name].ljust(len(content))[: len(content)])
        for row in findings:
            if row.file == name and row.primary_offset is not None:
                byte_range = slice(
                    row.primary_offset, row.primary_offset + row.primary_bytes
                )
                moved = replica[name][row.replica_offset or 0 :][: row.primary_bytes]
                repaired[byte_range] = (
                    moved if row.problem == "moved" else content[byte_range]
                )
                assert content[byte_range] != replica[name][byte_range]
        assert repaired == content, name


def test_scan_reports_missing_file_as_fault(tmp_path):
    (scanned_range,) = scan_extent(
        fs.LocalFileSystem(), str(tmp_path / "vanished.warc"), 100, 250
    )
    assert (
        scanned_range[:4] == (100, 150, None, None)
        and "vanished.warc" in scanned_range.fault
    )


def test_duplicate_rows_and_extra_columns_do_not_affect_findings(
    spark, archive, tmp_path
):
    ranges = warc.read_ranges(
        spark, write_files(tmp_path / "site", {"a.warc": archive})
    )
    conflicting_names = ("level", "branch", "is_primary", "key")
    trees = fixity.merkle_trees(ranges)
    replica_trees = fixity.merkle_trees(
        with_conflicting_columns(
            ranges.union(ranges).filter("offset > 0"), *conflicting_names
        )
    )
    findings = fixity.locate_corruption(
        with_conflicting_columns(trees.union(trees), *conflicting_names[1:]),
        replica_trees,
    )
    first_record_size = parse_warc_records(archive)[1][0]
    assert collect_sorted_tuples(findings, "problem", "primary_bytes") == [
        ("missing", first_record_size)
    ]
    # Trees with matching Merkle roots are skipped, so even dropping every leaf yields no findings.
    assert fixity.locate_corruption(trees, trees.filter("level > 0")).collect() == []


def test_empty_replicas_match_and_missing_replica_raises(spark, tmp_path):
    assert round_trip_archive(spark, [], tmp_path / "primary", compress=True) == []
    with pytest.raises(FileNotFoundError):
        warc.read_ranges(spark, str(tmp_path / "replica"))
    write_files(tmp_path / "replica", {})
    assert queries.replica_damage(spark, str(tmp_path)).collect() == []
