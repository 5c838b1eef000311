"""Tests for reading text files and zip archives. All files, including the corrupt ones, are synthetic."""

import bz2
import gzip
import random
import re
import zipfile
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from reelfit.operators.loading import Members
from reelfit.plans import ingest
from reelfit.sources.archives import MOVIES_MEMBER, RATINGS_MEMBER
from reelfit.sources.delimited import (
    find_invalid_rating_lines,
    parse_movies,
    read_line_files,
)
from reelfit.sources.folders import BLOCK_BYTES
from reelfit.sources.store import StoredTable
from reelfit.sources.tables import create_local_df
from tests.plans import get_query_plan
from tests.samples import (
    RATING_LINES,
    write_files,
    mount_in_new_session,
    write_tables,
    make_zip,
)

pytestmark = pytest.mark.concurrent

COMPLETE_ARCHIVE = make_zip(
    {
        RATINGS_MEMBER: "1::10::4::100\r\n\r\n2::20::NA::200\r\n3::30::5::300",
        MOVIES_MEMBER: b"10::Old title::A\n20::First::B\n20::Caf\xe9::B::more\nx::Bad::C\n",
        "backup/ratings.dat": "9::9::1::9\n",
    }
)
UNCOMPRESSED_ARCHIVE = make_zip(
    {RATINGS_MEMBER: "4::10::3::400\n", MOVIES_MEMBER: "10::New title\n"},
    zipfile.ZIP_STORED,
)
ARCHIVES = {
    "a.zip": COMPLETE_ARCHIVE,
    "b copy.zip": COMPLETE_ARCHIVE,
    "c.zip": UNCOMPRESSED_ARCHIVE,
    "cut off.zip": COMPLETE_ARCHIVE[:-30],
    "empty file.zip": b"",
    "flipped byte.zip": UNCOMPRESSED_ARCHIVE.replace(b"4::10::3", b"4::10::5"),
    "no movies.zip": make_zip({RATINGS_MEMBER: ""}),
    "no ratings.zip": make_zip({MOVIES_MEMBER: "\n"}),
    "web page.zip": b"<html>not found</html>",
}
UNREADABLE_ARCHIVES = {
    "cut off.zip",
    "empty file.zip",
    "flipped byte.zip",
    "web page.zip",
}
EDGE_CASE_FILE_NAMES = (
    "_a.zip",
    ".b.zip",
    "jan/e.zip",
    "feb/e.zip",
    "_in/year=1/.x/f",
    "g[1]*%20:?#é",
    "n" * 200,
)
RATING_LINE = b"1::2::3::4\n"
CORRUPT_FILES = {
    "cut off.gz": gzip.compress(
        random.Random(1).randbytes(300_000).hex("\n", 10).encode()
    )[:-500],
    "no archive.bz2": RATING_LINE,
    "_temporary/0/a": RATING_LINE,
    "d/a._COPYING_": RATING_LINE,
}


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))


def test_rejection_reason_is_first_failed_check(spark):
    reasons = {
        " ": "blank",
        "1::2::3": "field_count",
        "x::y::z::w": "user_id",
        "1:::2::3::4": "movie_id",
        "1::2::3,5::": "rating",
        "1::2::3::4\n": "ts",
    }
    lines_df = create_local_df(spark, zip([*reasons, "1::2::3::4"]), "raw_line string")
    assert dict(find_invalid_rating_lines(lines_df).collect()) == reasons


def test_parse_movies_preserves_quotes_and_extra_delimiters(spark):
    expected = {
        '1::"Quoted" Start, The (1999)::A': (1, '"Quoted" Start, The (1999)', "A"),
        "2::Part: Two (2001)::A::extra": (2, "Part: Two (2001)", "A::extra"),
        " 03 ::Short": (3, "Short", ""),
        "x::Bad::A": (None, "Bad", "A"),
        "": (None, "", ""),
    }
    assert collect_row_counts(
        parse_movies(create_local_df(spark, zip(expected), "raw_line string"))
    ) == Counter(expected.values())


def test_text_files_are_split_only_on_line_feeds(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a b+c%.dat": b"one\r\n\ntwo\rthree\nlast"}
    )
    lines = ["one", "", "two\rthree", "last"]
    assert collect_row_counts(read_line_files(spark, input_dir).lines) == Counter(
        ("a b+c%.dat", line) for line in lines
    )


def test_every_rating_line_is_loaded_or_quarantined(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"drop.dat": "\n".join(RATING_LINES).encode()}
    )
    loaded_df = ingest.read_ratings(spark, input_dir, str(tmp_path / "out"))
    assert collect_row_counts(loaded_df.drop("file_name")) == {
        (1, 10, 4.5, 946684800): 2,
        (2, 3, 5.5, 7): 1,
        (3, 999, None, 1): 1,
        (3, 4, None, 1): 1,
        (999999999999999999, 5, 10.0, 9999999999): 1,
    }
    quarantine_df = StoredTable(spark, str(tmp_path / "out/quarantine")).read()
    assert collect_row_counts(quarantine_df.select("raw_line")) == Counter(
        zip(RATING_LINES[6:])
    )


def test_archive_lines_round_trip_across_block_boundaries(spark, tmp_path):
    lines = [f"{i}::\u00e9\r\u4e16" if i % 7 else "" for i in range(30_000)]
    lines += ["x" * 2 * BLOCK_BYTES, "end"]
    content = make_zip({RATINGS_MEMBER: "\r\n".join(lines), MOVIES_MEMBER: "only\n"})
    actual_df = ingest.read_archive_lines(
        spark, write_files(tmp_path / "in", {"big.zip": content})
    )
    expected = [
        (MOVIES_MEMBER, 1, "only"),
        *((RATINGS_MEMBER, *line) for line in enumerate(lines, start=1)),
    ]
    assert sorted(actual_df.drop("archive_name").collect()) == expected


def test_large_archive_is_split_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    text = random.Random(1).randbytes(12_000_000).hex("\n", 100)
    input_dir = write_files(
        tmp_path / "in",
        {"large.zip": make_zip({RATINGS_MEMBER: text}, zipfile.ZIP_STORED)},
    )
    partition_sizes = (
        ingest.read_archive_lines(session, input_dir)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(size for _, size in partition_sizes) == 120_000
    assert max(size for _, size in partition_sizes) < 40_000


def test_load_archives_joins_deduplicated_catalog_and_quarantines_invalid_input(
    spark, tmp_path
):
    input_dir = write_files(tmp_path / "in", ARCHIVES)
    output_dir = str(tmp_path / "out")
    ratings = [
        (1, 10, 4.0, 100, "New title", ""),
        (2, 20, None, 200, "Caf\ufffd", "B::more"),
        (3, 30, 5.0, 300, None, None),
    ]
    expected = Counter(
        (name, *row) for name in ("a.zip", "b copy.zip") for row in ratings
    )
    expected["c.zip", 4, 10, 3.0, 400, "New title", ""] = 1
    for _ in range(2):
        assert (
            collect_row_counts(ingest.load_archives(spark, input_dir, output_dir))
            == expected
        )

    quarantined = StoredTable(spark, f"{output_dir}/quarantine").read().collect()
    assert {
        row.archive_name for row in quarantined if row.member_name is None
    } == UNREADABLE_ARCHIVES
    assert {
        (row.member_name, row.line_no, row.reason)
        for row in quarantined
        if row.archive_name == "a.zip"
    } == {
        (RATINGS_MEMBER, 2, "blank"),
        (MOVIES_MEMBER, 4, "movie_id"),
    }


def test_reads_archives_with_edge_case_names(spark, tmp_path):
    loaded_df = ingest.load_archives(
        spark,
        write_files(
            tmp_path / "in \u00e9%",
            dict.fromkeys(EDGE_CASE_FILE_NAMES, UNCOMPRESSED_ARCHIVE),
        ),
    )
    assert sorted(row.archive_name for row in loaded_df.collect()) == sorted(
        EDGE_CASE_FILE_NAMES
    )


def test_reads_text_files_with_edge_case_names(spark, tmp_path):
    contents = dict.fromkeys(EDGE_CASE_FILE_NAMES, b"1::2::3::4") | {
        "packed.gz": gzip.compress(b"1::2::3::4\n")
    }
    input_dir = write_files(tmp_path / "in", contents | {"empty": b""})
    assert sorted(
        row.file_name for row in ingest.read_ratings(spark, input_dir).collect()
    ) == sorted(contents)
    assert read_line_files(spark, f"{input_dir}/_a.zip").lines.collect() == [
        ("_a.zip", "1::2::3::4")
    ]


@pytest.mark.parametrize("split_bytes", [1, 7, 64])
def test_input_splits_do_not_drop_or_duplicate_lines(spark, tmp_path, split_bytes):
    lines = ["\u00e9" * (i % 11) for i in range(60)]
    input_dir = write_files(tmp_path / "in", {"a": "\r\n".join(lines).encode()})
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    assert collect_row_counts(read_line_files(session, input_dir).lines) == Counter(
        ("a", line) for line in lines
    )


def test_regular_files_use_only_native_text_scan(spark, tmp_path):
    contents = {
        "a": RATING_LINE,
        "x=1/g[1]*%20 +?#\u00e9": RATING_LINE,
        "b.gz": gzip.compress(RATING_LINE),
        "c.bz2": bz2.compress(RATING_LINE),
    }
    input_dir = write_files(tmp_path / "in [a]%", contents)
    lines_df = read_line_files(spark, input_dir).lines
    assert "FileScan text" in get_query_plan(lines_df) and not re.search(
        "Arrow|Python|Exchange", get_query_plan(lines_df)
    )
    assert sorted(lines_df.collect()) == [
        (name, "1::2::3::4") for name in sorted(contents)
    ]
    assert read_line_files(spark, f"{input_dir}/b.gz").lines.collect() == [
        ("b.gz", "1::2::3::4")
    ]


@pytest.mark.parametrize("most_exceptions", [100, 1])
def test_corrupt_and_temporary_files_are_reported_and_skipped(
    spark, tmp_path, most_exceptions
):
    valid_files = {
        "a": RATING_LINE,
        "_b": RATING_LINE,
        "c.zst": pa.compress(RATING_LINE, "zstd", asbytes=True),
    }
    input_dir = write_files(
        tmp_path / "in",
        valid_files
        | CORRUPT_FILES
        | {"_SUCCESS": b"", "empty.gz": b"", "_empty.gz": b""},
    )
    lines_df, unreadable_df = read_line_files(spark, input_dir, most_exceptions)
    assert sorted(lines_df.collect()) == [
        (name, "1::2::3::4") for name in sorted(valid_files)
    ]
    assert sorted(row.file_name for row in unreadable_df.collect()) == sorted(
        CORRUPT_FILES
    )


def test_archive_in_temporary_directory_is_quarantined(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"a.zip": UNCOMPRESSED_ARCHIVE, "_temporary/0/a.zip": UNCOMPRESSED_ARCHIVE},
    )
    loaded_df = ingest.load_archives(spark, input_dir, str(tmp_path / "out"))
    assert [row.archive_name for row in loaded_df.collect()] == ["a.zip"]
    assert (
        StoredTable(spark, str(tmp_path / "out/quarantine")).read().first().archive_name
        == "_temporary/0/a.zip"
    )


@pytest.mark.parametrize("job", [ingest.read_ratings, ingest.load_archives])
def test_supports_filesystem_configured_only_in_session(spark, tmp_path, job):
    content = RATING_LINE if job is ingest.read_ratings else UNCOMPRESSED_ARCHIVE
    write_files(
        tmp_path / "in",
        {"a": content, "b/\u00e9 %+": content, "_hidden": content} | CORRUPT_FILES,
    )
    session, root = mount_in_new_session(spark, tmp_path)
    assert sorted(
        row[0] for row in job(session, f"{root}/in", f"{root}/out").collect()
    ) == ["a", "b/\u00e9 %+"]
    quarantine_df = StoredTable(session, f"{root}/out/quarantine").read()
    assert sorted(row[0] for row in quarantine_df.collect()) == sorted(
        ["_hidden", *CORRUPT_FILES]
    )


def test_all_readers_reject_line_with_byte_order_mark(spark, tmp_path):
    bom_line = "\ufeff1::2::3::4"
    content = "\ufeff1::2::3::4\n5::6::1::8\n".encode()
    for job, file_bytes in (
        (ingest.read_ratings, content),
        (ingest.load_archives, make_zip({RATINGS_MEMBER: content})),
    ):
        output_dir = str(tmp_path / f"{job.__name__} output")
        loaded_df = job(
            spark, write_files(tmp_path / job.__name__, {"a": file_bytes}), output_dir
        )
        assert [row.user_id for row in loaded_df.collect()] == [5]
        assert [
            row.raw_line
            for row in StoredTable(spark, f"{output_dir}/quarantine").read().collect()
        ] == [bom_line]
    assert (
        find_invalid_rating_lines(
            create_local_df(spark, [(bom_line,)], "raw_line string")
        ).count()
        == 1
    )


def test_loads_archive_larger_than_2gb(spark, tmp_path):
    # The zip format allows arbitrary leading bytes. Seeking creates a sparse file, so the padding uses no disk space.
    with open(tmp_path / "huge.zip", "wb") as file:
        file.seek(2**31 + 1)
        file.write(UNCOMPRESSED_ARCHIVE)
    assert [
        row.user_id for row in ingest.load_archives(spark, str(tmp_path)).collect()
    ] == [4]


def test_corruption_late_in_archive_discards_all_its_lines(spark, tmp_path):
    large_zip = make_zip(
        {RATINGS_MEMBER: "1::2::3::4\n" * 50_000 + "5::6::1::8\n", "notes": "fine"},
        zipfile.ZIP_STORED,
    )
    contents = {
        "late.zip": large_zip.replace(b"5::6::1", b"5::6::2"),
        "other.zip": large_zip.replace(b"fine", b"bent"),
    }
    contents["ok.zip"] = UNCOMPRESSED_ARCHIVE
    lines_df = ingest.read_archive_lines(
        spark, write_files(tmp_path / "in", contents), str(tmp_path / "out")
    )
    assert {row.archive_name for row in lines_df.collect()} == {"ok.zip"}
    quarantine_df = StoredTable(spark, str(tmp_path / "out/quarantine")).read()
    assert sorted(row.archive_name for row in quarantine_df.collect()) == [
        "late.zip",
        "other.zip",
    ]


def test_archive_member_names_are_configurable(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"a.zip": make_zip({"r": "1::2::3::4", "m": "2::Title::Drama"})},
    )
    loaded_df = ingest.load_archives(
        spark, input_dir, members=Members(ratings="r", movies="m")
    )
    assert loaded_df.collect() == [("a.zip", 1, 2, 3.0, 4, "Title", "Drama")]


def test_audit_reports_corrupt_incomplete_and_duplicate_archives(spark, tmp_path):
    archives = [
        *ARCHIVES.items(),
        ("null 1.zip", None),
        ("null 2.zip", None),
        ("x.zip", ARCHIVES["web page.zip"]),
    ]
    audit_df = ingest.audit_archives(
        spark, write_tables(tmp_path, rating_archives=archives)
    )
    assert {name: tuple(findings) for name, *findings in audit_df.collect()} == {
        "a.zip": ("ok", 4, 4, None),
        "b copy.zip": ("ok", 4, 4, "a.zip"),
        "c.zip": ("ok", 1, 1, None),
        "no movies.zip": ("no_movies", 0, None, None),
        "no ratings.zip": ("no_ratings", None, 1, None),
        "x.zip": ("unreadable", None, None, "web page.zip"),
        **dict.fromkeys(
            [*UNREADABLE_ARCHIVES, "null 1.zip", "null 2.zip"],
            ("unreadable", None, None, None),
        ),
    }
