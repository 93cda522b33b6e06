"""Tests for JSON import and export. All malformed files are synthetic."""

import json

import pytest

from reelshelf.crawl.merge import first_copies
from reelshelf.crawl.responses import get_first_hits
from reelshelf.schemas import DOCUMENT_FIELDS
from reelshelf.sources import json_files
from tests.support.comparison import collect_sorted_tuples, collect_tuples
from tests.support.sessions import settings
from tests.support.tables import list_data_files, documents, make_response


def write(folder, name: str, text: str) -> str:
    (folder / name).write_text(text, encoding="utf-8")
    return str(folder / name)


def test_documents_are_numbered_across_files_in_natural_order(
    spark, tmp_path, spread_out
):
    arrays = {
        "db_10.json": [{"id": 1, "title": "last"}],
        "db_2.json": [
            {"id": 9, "title": '語 "x"\n'},
            {"id": 1, "title": "", "unknown": [1, None]},
        ],
        "db_3.json": [],
    }
    for name, entries in arrays.items():
        write(tmp_path, name, json.dumps(entries, indent=4, ensure_ascii=False))
    imported_df = json_files.read_document_arrays(spark, [str(tmp_path)], "anime")
    rows = collect_sorted_tuples(imported_df, "seq", "id", "title", "body")
    assert [row[:3] for row in rows] == [(1, 9, '語 "x"\n'), (2, 1, ""), (3, 1, "last")]
    assert json.loads(rows[1][3]) == arrays["db_2.json"][1]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " ",
        '[{"id": 1}, {"id"',
        '[{"id": 1}',
        '{"id": 1}',
        '[{"id": 1}][]',
        '[],"entries":[{"id": 1}]',
        "null",
        "[1]",
        "[{}]",
    ],
)
def test_malformed_document_file_raises(spark, tmp_path, target, text):
    with pytest.raises(Exception, match="bad.json"):
        json_files.import_document_arrays(
            spark, [write(tmp_path, "bad.json", text)], "manga", target
        )


def test_missing_document_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        json_files.read_document_arrays(spark, [str(tmp_path / "absent.json")], "anime")


def test_read_tombstone_lists(spark, tmp_path):
    paths = {
        "anime": [
            write(tmp_path, "a.json", f"[\n 3,\n 3, {2**63 - 1}\n]"),
            write(tmp_path, "b.json", "[]"),
        ],
        "manga": [str(tmp_path / "absent.json")],
    }
    actual = collect_sorted_tuples(json_files.read_tombstone_lists(spark, paths))
    assert actual == [("anime", 3), ("anime", 3), ("anime", 2**63 - 1)]


@pytest.mark.parametrize(
    "text", ["", "[1, 2", '["1"]', "[1.5]", "[null]", "7", "[1] 2", f"[{2**63}]"]
)
def test_malformed_tombstone_list_raises(spark, tmp_path, text):
    paths = {"anime": [write(tmp_path, "bad.json", text)]}
    with pytest.raises(Exception, match="bad.json"):
        json_files.read_tombstone_lists(spark, paths).collect()


def test_export_is_sorted_unescaped_and_fully_overwritten(crawl, target, spread_out):
    bodies = {
        n: {"id": n, "title": "語😀\n", "unknown": {"a": None}}
        for n in range(40, 0, -1)
    }
    log_rows = [
        make_response(100 - n, n, body=json.dumps(body, indent=1))
        for n, body in bodies.items()
    ]
    json_files.write_json_lines(
        get_first_hits(crawl(fetch_log=[make_response(1, 99)]).fetch_log()), target
    )
    export = json_files.write_json_lines(
        get_first_hits(crawl(fetch_log=log_rows).fetch_log()), target
    )

    files = list_data_files(export, "documents", "kind=anime")
    lines = [
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    ]
    assert len(files) > 1
    assert [json.loads(line) for line in lines] == [bodies[n] for n in sorted(bodies)]
    assert all("語😀" in line for line in lines)


def test_typed_documents_round_trip_through_json_lines(spark, golden_data, target):
    anime_df = first_copies(golden_data.documents("anime"))
    json_files.write_json_lines(json_files.serialize_documents(anime_df), target)
    restored_df = json_files.read_json_lines(spark, target, "anime")
    columns = ("id", *DOCUMENT_FIELDS["anime"])
    assert collect_tuples(restored_df.orderBy("id"), *columns) == collect_tuples(
        anime_df.orderBy("id"), *columns
    )


def test_export_round_trip_preserves_requested_ids(spark, crawl, target):
    bodies = {
        5: '{"id":9,"title":"moved"}',
        6: '{"title":"no id"}',
        7: '{"title":"no id"}',
    }
    log_df = crawl(
        fetch_log=[make_response(n, n, body=body) for n, body in bodies.items()]
    ).fetch_log()
    json_files.write_json_lines(get_first_hits(log_df), target)
    assert (
        dict(
            collect_tuples(
                json_files.read_json_lines(spark, target, "anime"), "id", "body"
            )
        )
        == bodies
    )


def test_import_preserves_line_numbers_and_quarantines_invalid_lines(
    spark, tmp_path_factory, target
):
    folder = tmp_path_factory.mktemp("lines")
    write(folder, "2.jsonl", '{"id":1}\r\n \t\n{ }\n{"id":"2"}\n{"id":3} x\n[]\n')
    write(folder, "3.jsonl", "")
    write(folder, "10.jsonl", '{"id":4,"id":1,"title":"語"}')
    import_args = ([str(folder)], "anime", target, f"{target}-bad")
    with pytest.raises(ValueError, match="line 3"):
        json_files.import_json_lines(spark, *import_args, strict=True)
    imported_df, rejected_df = json_files.import_json_lines(spark, *import_args)
    assert collect_sorted_tuples(imported_df, "seq", "id", "title") == [
        (1, 1, None),
        (7, 1, "語"),
    ]
    assert imported_df.filter("seq = 1").first().body == '{"id":1}'
    assert collect_sorted_tuples(rejected_df) == [
        (3, "{ }", "no_id"),
        (4, '{"id":"2"}', "no_id"),
        (5, '{"id":3} x', "malformed"),
        (6, "[]", "malformed"),
    ]
    with pytest.raises(Exception, match="absent"):
        json_files.import_json_lines(spark, [str(folder / "absent")], *import_args[1:])


def test_large_json_lines_file_is_split_across_tasks(spark, tmp_path, target):
    source_path = write(
        tmp_path, "all.jsonl", "".join(f'{{"id":{n}}}\n' for n in range(1, 5001))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        imported_df, _ = json_files.import_json_lines(
            spark, [source_path], "manga", target, f"{target}-x"
        )
    assert len(imported_df.inputFiles()) > 2
    assert collect_sorted_tuples(imported_df, "seq", "id") == [
        (n, n) for n in range(1, 5001)
    ]


def test_crawl_state_exports_as_json_arrays_and_tombstones_round_trip(
    spark, crawl, target, spread_out
):
    stored_docs = [
        *documents(9, 2, 2, 4, label="語"),
        {"seq": 5, "id": 8, "body": '{"id": 1,\n"x":2}'},
    ]
    tombstone_ids = [2**63 - 1, *[3] * 250, -1]
    state = crawl(
        anime_docs=stored_docs,
        dead_ids=[{"kind": "anime", "id": n} for n in tombstone_ids],
    ).state()
    export = json_files.write_crawl_state(state, "anime", target, documents_per_file=2)
    texts = {
        table: [
            file.read_text(encoding="utf-8") for file in list_data_files(export, table)
        ]
        for table in export.tables()
    }
    main, staged, tombstones = (
        list(map(json.loads, texts[t])) for t in ("main", "staged", "dead")
    )
    assert [[entry["id"] for entry in array] for array in main] == [[9, 2], [2, 4], [8]]
    assert main[0][0] == {"id": 9, "title": "語 1"} and "語" in texts["main"][0]
    assert (staged, sum(tombstones, []), len(tombstones)) == (
        [[]],
        sorted(tombstone_ids),
        2,
    )
    paths = {"anime": list(map(str, list_data_files(export, "dead")))}
    restored_df = json_files.read_tombstone_lists(spark, paths)
    assert collect_sorted_tuples(restored_df) == collect_sorted_tuples(state.tombstones)
