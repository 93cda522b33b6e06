"""End-to-end CLI tests, starting from a single-machine crawler's output files."""

import json

import pytest

from reelshelf.cli import main
from reelshelf.sources.snapshots import Snapshot
from tests.support.comparison import collect_sorted_tuples, collect_tuples, values
from tests.support.tables import (
    append_rows,
    list_data_files,
    documents,
    make_listing_page,
    make_response,
)


def run(command: str, **options) -> None:
    main([command, *[f"--{name}={value}" for name, value in options.items()]])


def test_pipeline_from_json_import_to_sql_query(spark, tmp_path):
    data, store, catalog = (tmp_path / name for name in ("data", "store", "catalog"))
    source = tmp_path / "titles.json"
    source.write_text(
        json.dumps([{"id": 1, "title": "Alpha", "background": "kept"}], indent=4)
    )
    (tmp_path / "dead.json").write_text("[2]")
    append_rows(data, "fetch_log", [make_response(1, 2), make_response(2, 4)])

    for kind in ("anime", "manga"):
        run(
            "import-documents",
            kind=kind,
            files=source,
            target=data / f"{kind}_docs.parquet",
        )
    run(
        "import-tombstones",
        kind="anime",
        files=tmp_path / "dead.json",
        target=data / "dead_ids.parquet",
    )
    run("resume", data=data, store=store, kind="anime", limit=10)
    run("worklist", data=data, store=store, target=tmp_path / "work", size=2)
    run("rebuild", data=data, store=store, catalog=catalog)
    run("check", catalog=catalog)
    run(
        "sql",
        catalog=catalog,
        statement="SELECT id, title.original FROM anime",
        target=tmp_path / "out",
    )
    run("export-documents", data=data, store=store, target=tmp_path / "export")

    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "out"))) == [
        (1, "Alpha"),
        (4, "fetched 2"),
    ]
    worklist_df = Snapshot(spark, str(tmp_path / "work")).read("worklist")
    assert collect_sorted_tuples(worklist_df.filter("kind = 'anime'"), "id") == [
        (3,),
        (5,),
    ]
    (manga_file,) = list_data_files(
        Snapshot(spark, str(tmp_path / "export")), "documents", "kind=manga"
    )
    assert json.loads(manga_file.read_text())["background"] == "kept"


def test_imports_json_lines_and_exports_state(spark, tmp_path, target):
    source = tmp_path / "titles.jsonl"
    data = tmp_path / "data"
    source.write_text('{"id":1,"background":"kept"}\nbroken\n')
    append_rows(data, "dead_ids", [{"kind": "manga", "id": 2}])
    output_paths = {
        "target": data / "manga_docs.parquet",
        "quarantine": tmp_path / "bad",
    }
    run("import-lines", kind="manga", files=source, **output_paths)
    run("export-state", kind="manga", data=data, target=target)
    (main_file,), (tombstone_file,) = (
        list_data_files(Snapshot(spark, target), t) for t in ("main", "dead")
    )
    assert json.loads(main_file.read_text()) == [{"id": 1, "background": "kept"}]
    assert json.loads(tombstone_file.read_text()) == [2]


@pytest.mark.parametrize(
    "command, options, output, rows",
    [
        ("compact", {"kind": "anime"}, "anime/main", 3),
        ("fill-gaps", {"kind": "anime"}, "anime/main", 4),
        ("gather-listings", {}, "items", 2),
        ("screen", {}, "documents", 2),
        ("update-measures", {}, "measures", 3),
        ("refresh", {"stages": "merge"}, "collections/anime/main", 4),
    ],
)
def test_command_writes_output_table(
    spark, crawl, target, command, options, output, rows
):
    data = crawl(
        anime_docs=documents(1, 5),
        anime_staged=documents(2),
        fetch_log=[make_response(1, 3)],
        season_pages=[
            make_listing_page(1, walk_id=1, page_no=0, ids=[1, 9], more=False)
        ],
    )
    output_option = {"store" if "kind" in options else "target": target}
    run(command, data=data.folder, **output_option, **options)
    folder, _, table = f"{target}/{output}".rpartition("/")
    assert Snapshot(spark, folder).read(table).count() == rows


def test_runs_streaming_job_and_shows_output(crawl, target, capsys):
    data = crawl(fetch_log=[make_response(1, 3, 404)])
    run("stream", job="id-status", data=data.folder, target=target)
    run("show-stream", job="id-status", target=target)
    assert "tombstone|2025-07-01 00:00:01" in capsys.readouterr().out


def test_runs_named_query(spark, golden_data, target):
    run("query", name="season_distribution", data=golden_data.folder, target=target)
    assert collect_tuples(spark.read.parquet(target)) == [("winter", 2), ("spring", 1)]


def test_rejects_unknown_kind(capsys):
    with pytest.raises(SystemExit):
        run("compact", data="data", store="store", kind="novel")
    assert "invalid choice" in capsys.readouterr().err
