"""Test reading truncated JSON arrays in blocks. All documents and corruption are synthetic."""

import json
from pathlib import Path

import pyarrow as pa
import pytest

from reelshelf.cli import main
from reelshelf.crawl import jobs
from reelshelf.crawl.recovery import recover_crawl_state
from reelshelf.crawl.store import CrawlStore
from reelshelf.sources import array_bytes
from reelshelf.sources.array_file import ArrayFile
from tests.support.comparison import collect_sorted_tuples, collect_tuples
from tests.support.sessions import stopped_at_publish
from tests.support.tables import make_response, read_rows_in_file_order

EDGE_CASE_DOCUMENTS = [
    {"id": 3, "title": '}, {"id": 9}]', "genres": [{"name": "[,"}, None]},
    {"id": 1, "title": "\\", "synopsis": '\\\\"語😀\n', "background": {"id": [[], {}]}},
    {"id": 3, "title": ""},
]
IDS = [7, 7, 1204, -5, 2**63 - 1]


def saved(values: list, indent: int | None = 4) -> bytes:
    separators = None if indent else (",", ":")
    return json.dumps(
        values, ensure_ascii=False, indent=indent, separators=separators
    ).encode()


def expected_elements(payload: bytes, cutoff: int) -> list[tuple]:
    """Use Python's JSON parser to compute the elements of a valid array truncated at `cutoff`."""
    text = payload.decode("latin-1")
    elements = []
    end = 1
    for value in json.loads(payload):
        start = len(text) - len(text[end:].lstrip(", \n"))
        _, end = json.JSONDecoder().raw_decode(text, start)
        if start < cutoff:
            elements.append(
                (
                    start,
                    payload[start : min(end, cutoff)],
                    cutoff >= end + isinstance(value, int),
                )
            )
    return elements


def read_in_blocks(data: bytes, block_bytes: int) -> list[tuple]:
    file = pa.BufferReader(data)
    elements = []
    in_string = False
    depth = 0
    for start in range(0, len(data), block_bytes):
        end = min(start + block_bytes, len(data))
        elements += array_bytes.elements(file, start, end, in_string, depth)
        summary = array_bytes.summarize_block(file, start, end)
        depth += summary["inside" if in_string else "outside"]["rise"]
        in_string ^= summary["quotes"] % 2 == 1
    return elements


def write_files(folder: Path, **contents: bytes) -> str:
    filenames = {
        "main": "db_anime.json",
        "staged": "503_anime.json",
        "dead": "404_anime.json",
    }
    folder.mkdir()
    for collection, data in contents.items():
        (folder / filenames[collection]).write_bytes(data)
    return str(folder)


def read_recovery_report(store: CrawlStore) -> list[tuple]:
    columns = ("collection", "status", "recovered", "quarantined")
    return collect_sorted_tuples(store.snapshot.read("recovered_files"), *columns)


@pytest.mark.parametrize("values", [EDGE_CASE_DOCUMENTS, IDS, []])
@pytest.mark.parametrize("indent", [None, 1])
@pytest.mark.parametrize("block_bytes", [1, 7, 1000])
def test_truncation_at_any_byte_preserves_complete_elements(
    monkeypatch, values, indent, block_bytes
):
    monkeypatch.setattr(array_bytes, "_PEEK_BYTES", 3)
    payload = saved(values, indent)
    for cutoff in range(len(payload) + 1):
        assert read_in_blocks(payload[:cutoff], block_bytes) == expected_elements(
            payload, cutoff
        ), cutoff


@pytest.mark.parametrize(
    "data", [b'{"id": 1}', b"x[1]", b"[1] x", b"[1][2]", b"[1}", b"  <p>[1]"]
)
@pytest.mark.parametrize("block_bytes", [1, 1000])
def test_rejects_text_outside_array(data, block_bytes):
    with pytest.raises(ValueError):
        read_in_blocks(data, block_bytes)


@pytest.mark.parametrize("block_bytes", [1, 1000])
def test_allows_bom_and_whitespace_around_array(block_bytes):
    assert read_in_blocks(b"\xef\xbb\xbf \n[1]\r\n", block_bytes) == [(6, b"1", True)]


@pytest.mark.parametrize("block_bytes", [1, 53, 1 << 20])
def test_element_numbering_is_independent_of_block_size(spark, tmp_path, block_bytes):
    payload = saved(EDGE_CASE_DOCUMENTS * 4, indent=None)
    (tmp_path / "a file.json").write_bytes(payload[:-5])
    file = ArrayFile(spark, str(tmp_path / "a file.json"), block_bytes)
    expected = enumerate(expected_elements(payload, len(payload) - 5), start=1)
    assert collect_tuples(file.elements().drop("block")) == [
        (n, *element) for n, element in expected
    ]
    assert not file.is_closed


def test_crawl_resumes_from_recovered_state(spark, crawl, tmp_path, target):
    payload = saved([*EDGE_CASE_DOCUMENTS, {"id": 4, "title": "語"}])
    mid_char_offset = payload.rindex("語".encode()) + 1
    contents = {
        "main": payload[:mid_char_offset],
        "staged": b"[]",
        "dead": b"[\n 5,\n 5,\n 12",
    }
    folder = write_files(tmp_path / "saved", **contents)
    main(["recover", f"--folder={folder}", "--kind=anime", f"--store={target}"])

    store = CrawlStore(spark, target, "anime")
    stored_rows = read_rows_in_file_order(store.snapshot, "main")
    assert [(row["seq"], json.loads(row["body"])) for row in stored_rows] == [
        *enumerate(EDGE_CASE_DOCUMENTS, 1)
    ]
    assert [row["title"] for row in stored_rows] == [
        document["title"] for document in EDGE_CASE_DOCUMENTS
    ]
    assert collect_tuples(store.tombstones(), "position", "id", "seq") == [
        (1, 5, None),
        (2, 5, None),
    ]
    assert read_recovery_report(store) == [
        ("main", "cut_off", 3, 1),
        ("staged", "whole", 0, 0),
        ("tombstones", "cut_off", 2, 1),
    ]
    start = payload.rindex(b"{")
    assert collect_sorted_tuples(store.snapshot.read("quarantine").drop("file")) == [
        ("main", 4, start, "cut_off", payload[start:mid_char_offset]),
        ("tombstones", 3, 11, "cut_off", b"12"),
    ]
    assert {file.read_bytes() for file in Path(folder).iterdir()} == set(
        contents.values()
    )

    jobs.compact(store)
    assert collect_sorted_tuples(store.main(), "id", "seq") == [(1, 2), (3, 1)]
    assert store.is_merged()
    fetch_log = crawl(
        fetch_log=[make_response(1, 4), make_response(2, 5), make_response(3, 6, 404)]
    ).fetch_log()
    jobs.resume_crawl(store, fetch_log)
    assert collect_sorted_tuples(store.main(), "id") == [(1,), (3,), (4,)]
    assert collect_sorted_tuples(store.tombstones(), "id") == [(5,), (5,), (6,)]


def test_missing_empty_and_blank_files_yield_empty_collections(spark, tmp_path, target):
    folder = write_files(tmp_path / "saved", staged=b"", dead=b" \n")
    store = recover_crawl_state(spark, folder, "anime", target)
    assert read_recovery_report(store) == [
        ("main", "missing", 0, 0),
        ("staged", "empty", 0, 0),
        ("tombstones", "cut_off", 0, 0),
    ]
    assert (
        store.main().isEmpty()
        and store.staged().isEmpty()
        and store.tombstones().isEmpty()
    )


def test_malformed_elements_are_quarantined_in_any_block(spark, tmp_path, target):
    documents = (
        b'[{"id": 1}, {"id": "2"}, {"id": 3,}, {"id": 4, "title": "\xff"}, {"id": 5}'
    )
    tombstones = b"[1, null, 1.5,, 99999999999999999999, 6 "
    folder = write_files(tmp_path / "saved", staged=documents, dead=tombstones)
    store = recover_crawl_state(spark, folder, "anime", target, block_bytes=8)
    assert collect_sorted_tuples(store.staged(), "seq", "id") == [(1, 1), (5, 5)]
    assert collect_sorted_tuples(store.tombstones(), "position", "id") == [
        (1, 1),
        (6, 6),
    ]
    malformed_df = store.snapshot.read("quarantine").filter("reason = 'unreadable'")
    assert collect_sorted_tuples(malformed_df, "collection", "position") == [
        *[("staged", n) for n in (2, 3, 4)],
        *[("tombstones", n) for n in (2, 3, 4, 5)],
    ]


def test_failed_or_interrupted_recovery_publishes_nothing(spark, tmp_path, target):
    with pytest.raises(Exception, match="404_anime.json is no JSON array"):
        recover_crawl_state(
            spark, write_files(tmp_path / "a", dead=b"<html>"), "anime", target
        )
    with stopped_at_publish():
        recover_crawl_state(
            spark, write_files(tmp_path / "b", dead=b"[1]"), "anime", target
        )
    assert CrawlStore(spark, target, "anime").snapshot.tables() == []
