"""Small input tables for tests. All rows, including the malformed ones, are synthetic."""

import io
import math
import random
import uuid
import zipfile
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

_RATING_SCHEMA = {
    "user_id": pa.int64(),
    "movie_id": pa.int64(),
    "rating": pa.float64(),
    "ts": pa.int64(),
}

ARROW_SCHEMAS = {
    "ratings": _RATING_SCHEMA,
    "probe_ratings": _RATING_SCHEMA,
    "movies": {"movie_id": pa.int64(), "title": pa.string(), "genres": pa.string()},
    "rating_lines": {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "raw_line": pa.string(),
    },
    "movie_lines": {"line_no": pa.int64(), "raw_line": pa.string()},
    "rating_archives": {"archive_name": pa.string(), "zip_bytes": pa.binary()},
    "rating_feed": {
        "event_id": pa.int64(),
        "event_kind": pa.string(),
        **_RATING_SCHEMA,
        "received_at": pa.timestamp("us"),
    },
    "recommendation_requests": {
        "request_id": pa.int64(),
        "user_id": pa.int64(),
        "requested_at": pa.timestamp("us"),
    },
}

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_DAY = 86_400
START_OF_2020 = 1_577_836_800
START_OF_2023 = 1_672_531_200
MAX_ID = 2**63 - 1

GENRES = (
    "Drama",
    "Comedy|Drama",
    "Drama|Comedy",
    "Action|Action|Crime",
    "Crime|",
    "drama",
    " Drama ",
    "Me\u0301lo|M\u00e9lo",
    "\U0001f3ac|\uff21",
    "",
    None,
)

RATING_LINES = (
    "1::10::4.5::946684800",
    "1::10::4.5::946684800",
    " 002 :: 3 :: 05.50 :: 7 ",
    "3::999::NA::1",
    "3::4::::1",
    "999999999999999999::5::10::9999999999",
    "",
    "   ",
    "user::movie::rating::time",
    "1,10,4,946684800",
    "1::10::4",
    "1::10::4::5::web",
    "1:::10::4::5",
    "1::\uff11\uff10::4::5",
    "1000000000000000000::10::4::5",
    "\t1::10::4::5",
    "1::10::-1::5",
    "1::10::4.::5",
    "1::10::1e1::5",
    "1::10::NaN::5",
    '1::10::"4"::5',
    "1::10::4::",
    "1::10::4::1600000000000",
    "1::10::4::5\u2028",
)

MOVIE_LINES = (
    "1::Film 1::Comedy|Drama",
    '2::"Quoted" Start, The (1999)::Drama|Comedy',
    "3::Part: Two (2001)::Action::extra",
    " 004 :: Padded ::Crime|",
    "5::First listing::drama",
    "5::Second listing::drama",
    "10::Film 10::",
    "500::Short",
    "501",
    "",
    "x::Bad::Drama",
    "::No id::Drama",
)


def to_arrow_table(table_name: str, rows: Sequence[Sequence]) -> pa.Table:
    """Convert rows to an Arrow table with the schema of the named input table."""
    schema = pa.schema(ARROW_SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Append one Parquet file to each named table in ``folder`` and return the folder path."""
    for table_name, rows in tables.items():
        table_folder = folder / f"{table_name}.parquet"
        table_folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(table_name, rows),
            table_folder / f"{uuid.uuid4().hex}.parquet",
        )
    return str(folder)


def write_files(folder: Path, contents: dict[str, bytes]) -> str:
    """Write files into ``folder`` and return the folder path."""
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def mount_in_new_session(spark: SparkSession, folder: Path) -> tuple[SparkSession, str]:
    """Return a new session and a ViewFS URI for ``folder`` that resolves only with that session's Hadoop configuration."""
    session = spark.newSession()
    mount_table = f"store{uuid.uuid4().hex}"
    session.conf.set(f"fs.viewfs.mounttable.{mount_table}.link./mount", folder.as_uri())
    return session, f"viewfs://{mount_table}/mount"


def make_zip(
    members: dict[str, bytes | str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a zip archive in memory and return its bytes."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_edge_case_tables() -> dict[str, list]:
    """Build tables with missing ratings, extreme ids, unusual strings, and one row duplicated across a third of the ratings."""
    rng = random.Random(7)
    user_ids = [*range(1, 40), -5, MAX_ID]
    movie_ids = [*range(1, 46), 999, MAX_ID]

    def make_rating_row() -> tuple:
        user_id = rng.choice(user_ids)
        movie_id = rng.choice(movie_ids)
        valid_rating = min(
            5.0, 2 + user_id % 3 / 2 + movie_id % 4 / 2 + rng.randrange(4) / 2
        )
        rating = (
            rng.choice([None, math.nan, math.inf, -1.0, 3.75, 10.0])
            if rng.random() < 0.05
            else valid_rating
        )
        return (
            user_id,
            movie_id,
            rating,
            START_OF_2020 + rng.randrange(1095 * SECONDS_PER_DAY),
        )

    ratings = [make_rating_row() for _ in range(900)]
    ratings += [(100 + i, i % 50, 5.0 - i % 3, START_OF_2020 + i) for i in range(80)]
    ratings += [
        (300, 3, None, -1),
        (301, 46, math.nan, 0),
        (302, 7, -math.inf, START_OF_2020 - 1),
    ]
    ratings += [(2, 7, 4.0, START_OF_2020 + 5)] * 490
    rng.shuffle(ratings)

    probe = [make_rating_row() for _ in range(200)] + [
        (400, 1, 4.0, START_OF_2020),
        (1, 777, 4.5, START_OF_2020),
    ]
    probe += [(400, 777, None, 0), (300, 1, 5.0, START_OF_2020), *probe[:10]]

    feed = []
    for event_id in range(300):
        user_id, movie_id, rating, original_ts = rng.choice(ratings)
        received_ts = START_OF_2023 + rng.randrange(9 * SECONDS_PER_DAY)
        ts = rng.choice(
            [
                original_ts,
                START_OF_2023,
                received_ts - SECONDS_PER_DAY,
                received_ts - SECONDS_PER_DAY - 1,
                received_ts + 60,
            ]
        )
        event_kind = rng.choice(["rate", "rate", "rate", "rate", "retract", "view"])
        user_id, movie_id = rng.choice(
            [(user_id, movie_id)] * 8 + [(600, movie_id), (user_id, 888)]
        )
        feed.append(
            (
                event_id,
                event_kind,
                user_id,
                movie_id,
                rating,
                ts,
                EPOCH + timedelta(seconds=received_ts),
            )
        )
    feed += rng.choices(feed, k=60)
    rng.shuffle(feed)

    movies = [
        (
            movie_id,
            f"Film {movie_id}" if movie_id % 9 else None,
            GENRES[movie_id % len(GENRES)],
        )
        for movie_id in range(1, 61)
    ]
    request_user_ids = [1, 1, 2, 300, 600, None, None, MAX_ID]
    return {
        "ratings": ratings,
        "probe_ratings": probe,
        "movies": movies,
        "rating_lines": [
            (file_name, *line)
            for file_name in ("a.dat", "b.dat")
            for line in enumerate(RATING_LINES, start=1)
        ],
        "movie_lines": list(enumerate(MOVIE_LINES, start=1)),
        "rating_feed": feed,
        "recommendation_requests": [
            (request_id, user_id, EPOCH)
            for request_id, user_id in enumerate(request_user_ids)
        ],
    }
