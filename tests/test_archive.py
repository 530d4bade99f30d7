"""Tests for the archive and its CSV import and export. The malformed files are synthetic."""

import itertools
import random
import re
from pathlib import Path

import pytest

from pictopic import schemas
from pictopic.operators.csv_files import parse_files, to_typed_records
from pictopic.plans import archive as plans
from pictopic.plans.publishing import backfill_posts
from pictopic.queries.dataset import TABLE_SCHEMAS
from pictopic.session import clone_session
from pictopic.sources import csv_blocks
from pictopic.sources.archive import Archive, read_csv, write_csv
from pictopic.sources.files import read_files
from pictopic.sources.tables import Table
from pictopic.sources.topics import FolderTopic
from tests import by_hand
from tests.helpers import (
    assert_records_equal,
    assert_rows_equal,
    make_df,
    collect_sorted_rows,
)

HEADER = ",".join(by_hand.ARCHIVE_COLUMNS) + "\n"


def record(post_id: str, score: str = "1") -> str:
    return f"{post_id},title,goals,{score}" + "," * 10 + "\n"


def make_csv_files_df(spark, **contents):
    return make_df(
        spark,
        TABLE_SCHEMAS["archive_files"],
        *({"file_name": n, "content": c} for n, c in contents.items()),
    )


def test_csv_export_round_trips_special_characters_in_every_reader(spark, tmp_path):
    chars = [
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "a",
        "\0",
        "\ufeff",
        "\uffff",
        " ",
    ]
    texts = [
        "".join(parts)
        for n in (1, 2, 3)
        for parts in itertools.product(chars, repeat=n)
    ] + ["NA", HEADER]
    rows = [
        {
            "id": text,
            "title": text,
            "caption_text": text,
            "created_utc": 1726662896.123456,
        }
        for text in texts
    ]
    posts_df = make_df(spark, schemas.ARCHIVE, *rows, {})
    write_csv(posts_df, export_dir := str(tmp_path / "export"))
    assert_rows_equal(read_csv(spark, export_dir), collect_sorted_rows(posts_df))
    assert_rows_equal(
        to_typed_records(parse_files(read_files(spark, export_dir))).drop("file_name"),
        collect_sorted_rows(posts_df),
    )
    contents = [file.read_bytes().decode() for file in Path(export_dir).glob("*.csv")]
    assert_records_equal(
        posts_df, [post for content in contents for post in by_hand.parse_csv(content)]
    )


def test_parse_files_matches_strict_csv_reader_on_fuzzed_input(spark):
    rng = random.Random(3)
    valid_csv = (
        HEADER + 'a,"x,""y""\nz",goals,1,-2,1.5e9,,.5,f,"",u,s,i,c\r\n' + record("b")
    )
    contents = {}
    for i in range(3000):
        pos = rng.randrange(len(HEADER) - 3, len(valid_csv) + 1)
        fragment = rng.choice(
            ["", '"', '""', ",", "\n", "\r\n", " ", "\\", ".", "e", "-", "9" * 10]
        )
        contents[str(i)] = re.sub(
            "\r(?!\n)",
            "",
            valid_csv[:pos] + fragment + valid_csv[pos + rng.choice([0, 1, 200]) :],
        )
    parsed_df = parse_files(make_csv_files_df(spark, **contents))
    expected = {name: by_hand.parse_csv(content) for name, content in contents.items()}
    accepted = {
        name: posts for name, posts in expected.items() if isinstance(posts, list)
    }
    assert dict(
        collect_sorted_rows(parsed_df, "file_name", "status")
    ) == expected | dict.fromkeys(accepted, "ok")
    assert_records_equal(
        to_typed_records(parsed_df),
        [post | {"file_name": name} for name in accepted for post in accepted[name]],
    )


def test_export_replaces_previous_export_but_never_overwrites_unrelated_files(
    spark, tmp_path
):
    for post_id in ("old", "new"):
        write_csv(
            make_df(spark, schemas.ARCHIVE, {"id": post_id}), f"{tmp_path}/export"
        )
    assert collect_sorted_rows(
        spark.read.csv(f"{tmp_path}/export", header=True, recursiveFileLookup=True),
        "id",
    ) == [("new",)]
    assert collect_sorted_rows(read_csv(spark, f"{tmp_path}/export.v1"), "id") == [
        ("old",)
    ]
    with pytest.raises(ValueError, match="other software"):
        write_csv(make_df(spark, schemas.ARCHIVE), str(tmp_path))


@pytest.mark.parametrize(
    "content",
    [
        HEADER + record("a", "4.0"),
        HEADER + "a,b\n",
        "key" + HEADER[2:] + record("a"),
        HEADER + record("a").rstrip() + '"open\n' + record("b"),
        *(
            HEADER + f"a,title,goals,1,2,{number}" + "," * 8
            for number in ("NaN", "1.5f")
        ),
    ],
    ids=["fraction", "fields", "header", "quote", "nan", "suffix"],
)
def test_read_csv_raises_on_malformed_file(spark, tmp_path, content):
    (tmp_path / "posts.csv").write_text(content)
    with pytest.raises(Exception, match="posts.csv is refused as"):
        read_csv(spark, str(tmp_path / "posts.csv")).count()


def test_merge_reads_large_files_in_blocks_and_quarantines_invalid_or_unread_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_blocks, "LINES_PER_CHUNK", 3)
    titles = random.Random(0).choices(
        ["plain", 'stray"quote', '"a\n\n""b"",\nc\n"', '"\n"', '"\n,"""'], k=400
    )
    large_csv = HEADER + "".join(
        record(f"p{i}").replace("title", title) for i, title in enumerate(titles)
    )
    contents = {
        "large 1%.csv": large_csv.rstrip(),
        "damaged.csv": large_csv + "a,b",
        "empty.csv": "",
        "_x.csv": large_csv,
    }
    (tmp_path / "in").mkdir()
    for name, content in contents.items():
        (tmp_path / "in" / name).write_text(content)
    small_partition_session = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": 4096}
    )
    blocks_df = csv_blocks.read_csv_blocks(
        small_partition_session, str(tmp_path / "in")
    )
    assert (
        max(
            len(content or "")
            for (content,) in collect_sorted_rows(blocks_df, "content")
        )
        < 2000
    )

    quarantine = Table(small_partition_session, tmp_path / "unusable")
    assert_records_equal(
        plans.merge_csv_files(
            blocks_df,
            Archive(small_partition_session, tmp_path / "archive"),
            quarantine,
        ).select(schemas.ARCHIVE.names),
        by_hand.parse_csv(large_csv),
    )
    rejected_blocks = quarantine.read().orderBy("block_no").collect()
    expected_statuses = {
        ("damaged.csv", "malformed"),
        ("empty.csv", "bad_header"),
        ("_x.csv", "unread"),
    }
    assert {
        (block.file_name, block.status) for block in rejected_blocks
    } == expected_statuses
    assert (
        "".join(
            block.content
            for block in rejected_blocks
            if block.file_name == "damaged.csv"
        )
        == contents["damaged.csv"]
    )


def test_import_quarantines_whole_files_or_raises_in_strict_mode(spark, tmp_path):
    malformed_csv = HEADER + record("sound") + record("cut").rstrip() + '"off'
    files_df = make_csv_files_df(spark, good=HEADER + record("a"), bad=malformed_csv)
    target = Table(spark, tmp_path / "target")
    quarantine = Table(spark, tmp_path / "quarantine")
    with pytest.raises(ValueError, match="bad is refused as malformed"):
        plans.import_csv_files(files_df, target, quarantine, strict=True)
    assert not target.current()
    assert collect_sorted_rows(
        plans.import_csv_files(files_df, target, quarantine), "file_name", "id", "score"
    ) == [("good", "a", 1)]
    assert collect_sorted_rows(quarantine.read()) == [
        ("bad", 0, "malformed", malformed_csv)
    ]


def test_merge_creates_archive_and_is_idempotent(spark, tmp_path):
    archive = Archive(spark, tmp_path / "archive")
    quarantine = Table(spark, tmp_path / "unusable")
    plans.merge_csv_files(
        make_csv_files_df(spark, first="score,id\n1,a\n2,a\n3,\n"), archive, quarantine
    )
    second_batch_df = make_csv_files_df(
        spark, second=HEADER + record("a") + record("b", "7"), foreign="id,flair\nc,x\n"
    )
    plans.merge_csv_files(second_batch_df, archive, quarantine)
    assert plans.merge_csv_files(second_batch_df, archive, quarantine).isEmpty()
    rows = archive.read().orderBy("row_no").collect()
    assert sorted((row.id, row.score) for row in rows) == [("a", 1), ("a", 2), ("b", 7)]
    assert rows[-1].id == "b" and len({row.row_no for row in rows}) == 3
    assert collect_sorted_rows(quarantine.read(), "file_name", "status") == [
        ("foreign", "bad_header")
    ]


def test_compact_and_split_write_partitioned_output(spark, tmp_path):
    rows = [
        {"row_no": 1, "id": "7", "created_utc": 86_399.9},
        {"row_no": 2, "id": "7"},
        {"row_no": 3, "id": "p4"},
    ]
    posts_df = make_df(
        spark,
        schemas.NUMBERED_ARCHIVE,
        *rows,
        *({"row_no": n, "id": f"n{n}"} for n in range(4, 30)),
    )
    compacted_df = plans.compact_archive(posts_df, Table(spark, tmp_path / "compact"))
    plans.split_archive(posts_df, Table(spark, tmp_path / "split"))
    assert set(schemas.ARCHIVE.names) < set(compacted_df.columns)
    assert {partition_dir.name for partition_dir in tmp_path.glob("*/*/*=*")} == {
        "created_day=1970-01-01",
        "created_day=__HIVE_DEFAULT_PARTITION__",
        "subset=train",
        "subset=test",
    }


def test_backfill_raises_when_archive_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        backfill_posts(
            Archive(spark, tmp_path / "missing"), FolderTopic(spark, tmp_path / "topic")
        )
