"""Tests for incremental, exactly-once ingestion of zipped exports. All archives, including corrupt ones, are synthetic."""

import hashlib
import os
import shutil
from collections import Counter

import pytest

from reelfit.operators.exports import ExportStore
from reelfit.plans import live
from reelfit.sources.archives import MOVIES_MEMBER, RATINGS_MEMBER
from reelfit.sources.folders import Folder
from reelfit.sources.store import StoredTable
from reelfit.streaming.ingest import ingest_archives
from reelfit.streaming.runtime import Sink
from tests.faults import fail_before_commit
from tests.samples import write_files, mount_in_new_session, make_zip

FIRST_ARCHIVE = make_zip(
    {
        RATINGS_MEMBER: "1::10::4::100\n\n1::10::4::100\r\n2::20::NA::200",
        MOVIES_MEMBER: "10::Old::A\nx",
    }
)
SECOND_ARCHIVE = make_zip(
    {
        RATINGS_MEMBER: "1::10::4::100\n3::30::5::300\n",
        MOVIES_MEMBER: "10::New::B\n20::One\n20::Two::C",
    }
)

# The redelivered first export sorts last by name among the valid archives, so its record for movie 10 takes precedence.
ARCHIVES = {
    "a.zip": FIRST_ARCHIVE,
    "b/é 1%+.zip": SECOND_ARCHIVE,
    "c: again.zip": FIRST_ARCHIVE,
    "cut.zip": SECOND_ARCHIVE[:-30],
    "empty.zip": b"",
}


def digest(content):
    return hashlib.sha256(content).hexdigest()


EXPECTED_ROWS = {
    (digest(FIRST_ARCHIVE), 1, 1, 10, 4.0, 100, "Old", "A"): 1,
    (digest(FIRST_ARCHIVE), 3, 1, 10, 4.0, 100, "Old", "A"): 1,
    (digest(FIRST_ARCHIVE), 4, 2, 20, None, 200, "Two", "C"): 1,
    (digest(SECOND_ARCHIVE), 1, 1, 10, 4.0, 100, "Old", "A"): 1,
    (digest(SECOND_ARCHIVE), 2, 3, 30, 5.0, 300, None, None): 1,
}


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))


def count_rejects(spark, output_dir):
    rows = StoredTable(spark, f"{output_dir}/quarantine").read().collect()
    return Counter(row.reason if row.member_name else row.archive_name for row in rows)


@pytest.mark.parametrize("order", [1, -1])
@pytest.mark.concurrent
def test_result_is_independent_of_arrival_order_batching_and_restarts(
    shuffling_spark, tmp_path, order
):
    names = list(ARCHIVES)[::order]
    output_dir = str(tmp_path / "out")
    for years_back, batch_names in enumerate([names[:1], names[1:3], names[3:], []]):
        input_dir = write_files(
            tmp_path / "in", {name: ARCHIVES[name] for name in batch_names}
        )
        # A file moved into the input directory keeps its modification time, which can be arbitrarily old.
        for name in batch_names:
            os.utime(f"{input_dir}/{name}", (0, 10**9 - years_back * 365 * 86_400))
        loaded_df = live.stream_load_archives(shuffling_spark, input_dir, output_dir)
    assert collect_row_counts(loaded_df) == EXPECTED_ROWS
    assert count_rejects(shuffling_spark, output_dir) == {
        "blank": 1,
        "movie_id": 1,
        "cut.zip": 1,
        "empty.zip": 1,
    }


@pytest.mark.parametrize("table", ["catalogue", "ratings", "exports"])
def test_failure_between_table_commits_causes_no_data_loss_or_duplicates(
    spark, tmp_path, table
):
    input_folder = Folder(
        spark,
        write_files(tmp_path / "in", {"z.zip": FIRST_ARCHIVE, "b.zip": SECOND_ARCHIVE}),
    )
    output_dir = str(tmp_path / "out")

    def run_ingestion():
        return ingest_archives(
            input_folder,
            ExportStore(spark, output_dir),
            Sink(output_dir),
            files_per_batch=1,
        ).finish()

    with fail_before_commit(tmp_path / "out" / table, number=2):
        run_ingestion()
    assert collect_row_counts(run_ingestion()) == EXPECTED_ROWS
    assert count_rejects(spark, output_dir) == {"blank": 1, "movie_id": 1}


@pytest.mark.concurrent
def test_batch_replay_is_idempotent_and_processed_archives_are_skipped(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"z.zip": FIRST_ARCHIVE, "y.zip": FIRST_ARCHIVE}
    )
    output_dir = str(tmp_path / "out")
    live.stream_load_archives(spark, input_dir, output_dir)
    # Deleting the checkpoint's commit log makes Spark replay the completed batch.
    shutil.rmtree(tmp_path / "out/progress/commits")
    live.stream_load_archives(spark, input_dir, output_dir)
    write_files(
        tmp_path / "in", {"z.zip": b"spoilt afterwards", "b.zip": SECOND_ARCHIVE}
    )
    assert (
        collect_row_counts(live.stream_load_archives(spark, input_dir, output_dir))
        == EXPECTED_ROWS
    )
    assert count_rejects(spark, output_dir) == {"blank": 1, "movie_id": 1}


@pytest.mark.concurrent
def test_input_and_output_paths_use_session_hadoop_config(spark, tmp_path):
    temp_files = {
        ".upload.zip": make_zip({RATINGS_MEMBER: "9::9::1::9"}),
        "_temporary/0/b.zip": SECOND_ARCHIVE,
    }
    write_files(
        tmp_path / "in",
        {
            "z.zip": FIRST_ARCHIVE,
            "b/é 1%+.zip": SECOND_ARCHIVE,
            "empty.zip": b"",
            **temp_files,
        },
    )
    session, root = mount_in_new_session(spark, tmp_path)
    assert (
        collect_row_counts(
            live.stream_load_archives(session, f"{root}/in", f"{root}/out")
        )
        == EXPECTED_ROWS
    )
    assert set(count_rejects(session, f"{root}/out")) == {
        "blank",
        "movie_id",
        "empty.zip",
        *temp_files,
    }


@pytest.mark.concurrent
def test_archive_exceeding_binary_file_max_length_is_streamed(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.sources.binaryFile.maxLength",
        str(min(len(FIRST_ARCHIVE), len(SECOND_ARCHIVE))),
    )
    input_dir = write_files(
        tmp_path / "in", {"z.zip": FIRST_ARCHIVE, "b.zip": SECOND_ARCHIVE}
    )
    assert (
        len(FIRST_ARCHIVE) != len(SECOND_ARCHIVE)
        and collect_row_counts(live.stream_load_archives(session, input_dir))
        == EXPECTED_ROWS
    )


@pytest.mark.concurrent
def test_empty_input_directory_returns_empty_table(spark, tmp_path):
    loaded_df = live.stream_load_archives(spark, str(tmp_path))
    assert (
        loaded_df.collect() == []
        and loaded_df.columns[:2] == ["digest", "line_no"]
        and len(loaded_df.columns) == 8
    )
