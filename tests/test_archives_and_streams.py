"""Zip archives, restartable ingest, and streaming jobs resumed across runs.

All archive contents below are made up for the tests.
"""

from __future__ import annotations

import io
import os
import tempfile
import tracemalloc
import zipfile
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from ratecraft.plans import archives as archive_reports
from ratecraft.plans import modelling
from ratecraft.sources import archives as zips
from ratecraft.session import read_table
from support import TABLES, assert_same_rows

RATINGS_A = "1::10::4::978300760\n2::10::3.5::978300761\r\n\nbad line\n3::11::5::978300762\n"
RATINGS_B = "4::12::2::978300763\n4::12::2::978300763\n5::x::1::1\n"
MOVIES = "10::Alpha (1999)::Drama\n11::Beta::\n"


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def _archive_rows():
    good_a = _zip({"exp-a/README.txt": "made-up export", "exp-a/ratings.dat": RATINGS_A,
                   "exp-a/movies.dat": MOVIES})
    good_b = _zip({"exp-b/README.txt": "made-up export", "exp-b/ratings.dat": RATINGS_B})
    # Deliberately cut off in transfer, made up for the test.
    broken = good_a[: len(good_a) // 2]
    when = datetime(2009, 5, 1, tzinfo=timezone.utc)
    return [("/x/a.zip", when, len(good_a), good_a), ("/x/b.zip", when, len(good_b), good_b),
            ("/x/c.zip", when, len(broken), broken)]


def _write_archives(folder, rows, name="rating_archives.parquet"):
    table = pa.table({"path": [r[0] for r in rows], "modified_at": [r[1] for r in rows],
                      "length": [r[2] for r in rows], "content": [r[3] for r in rows]})
    pq.write_table(table, os.path.join(folder, name))


def test_inventory_and_member_lines(spark):
    folder = tempfile.mkdtemp(prefix="archives-")
    _write_archives(folder, _archive_rows())
    inv = {r.path: r for r in archive_reports.archive_inventory(spark, folder).collect()}
    assert (inv["/x/a.zip"].readable, inv["/x/a.zip"].n_members, inv["/x/a.zip"].good_lines,
            inv["/x/a.zip"].bad_lines, inv["/x/a.zip"].has_catalogue) == (True, 3, 3, 1, True)
    assert (inv["/x/b.zip"].good_lines, inv["/x/b.zip"].bad_lines,
            inv["/x/b.zip"].has_catalogue) == (2, 1, False)
    c = inv["/x/c.zip"]
    assert (c.readable, c.n_members, c.good_lines, c.bad_lines, c.has_catalogue) == (
        False, None, None, None, None)
    got = sorted((r.path, r.line_no, r.line) for r in
                 archive_reports.zip_member_lines(spark, folder).collect())
    assert got[:5] == [("/x/a.zip", 1, "1::10::4::978300760"), ("/x/a.zip", 2,
                       "2::10::3.5::978300761\r"), ("/x/a.zip", 3, ""), ("/x/a.zip", 4, "bad line"),
                       ("/x/a.zip", 5, "3::11::5::978300762")]
    assert len(got) == 8


def test_feeds_are_consolidated_and_rejects_kept(spark, tmp_path):
    folder, out = str(tmp_path), str(tmp_path / "out")
    _write_archives(folder, _archive_rows())
    # Rows and lines made up for the test; the archives hold the first rating too.
    spark.createDataFrame([(1, 10, 2.0, 978300000), (5, 5, 1.0, 978300000), (9, 9, 9.9, 978300000)],
                          "user_id long, movie_id long, rating double, ts long").write.parquet(f"{folder}/movie_ratings.parquet")
    spark.createDataFrame([("log", 1, "1::10::4::978300760"), ("log", 2, "junk")],
                          "source string, line_no long, line string").write.parquet(
                              f"{folder}/rating_lines.parquet")
    found = archive_reports.consolidate_rating_feeds(spark, folder, out)
    assert found.columns[-3:] == ["in_table", "in_logs", "in_archives"]
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 10, 4.0, 978300760, 2, True, True, True),
        (2, 10, 3.5, 978300761, 1, False, False, True),
        (3, 11, 5.0, 978300762, 1, False, False, True),
        (4, 12, 2.0, 978300763, 1, False, False, True),
        (5, 5, 1.0, 978300000, 1, True, False, False)]
    rejected = read_table(spark, out, "feed_quarantine").where("reason IS NOT NULL")
    assert dict(rejected.groupBy("feed").count().collect()) == {"table": 1, "logs": 1, "archives": 3}


def test_archives_lead_to_the_leaderboard_of_their_ratings(spark, small_dir, tmp_path):
    ratings = pq.read_table(f"{small_dir}/movie_ratings.parquet").to_pylist()
    movies = pq.read_table(f"{small_dir}/movies.parquet").to_pylist()
    half = len(ratings) // 2
    archives = []
    for i, part in enumerate((ratings[:half], ratings[half:])):
        rows = [r for r in part if None not in r.values()]
        content = _zip({"x/ratings.dat": "".join(
            f"{r['user_id']}::{r['movie_id']}::{r['rating']}::{r['ts']}\n" for r in rows),
            "x/movies.dat": "".join(f"{m['movie_id']}::{m['title']}::{m['genres'] or ''}\n"
                                    for m in movies)})
        archives.append((f"/x/{i}.zip", datetime(2009, 5, i + 1, tzinfo=timezone.utc),
                         len(content), content))
    _write_archives(tmp_path, archives)
    found = archive_reports.archive_to_leaderboard(spark, str(tmp_path)).toPandas()
    spark.createDataFrame(movies, "movie_id long, title string, genres string").fillna(
        "", ["genres"]).write.parquet(f"{tmp_path}/movies.parquet")
    os.symlink(f"{small_dir}/movie_ratings.parquet", tmp_path / "movie_ratings.parquet")
    assert_same_rows(found, modelling.model_leaderboard(spark, str(tmp_path)).toPandas())


def _split_table(src: str, folder: str, prefix: str, parts: int) -> None:
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"{prefix}-{i}.parquet"))


@pytest.fixture(scope="module")
def split_ratings(small_dir):
    folder = tempfile.mkdtemp(prefix="ratings-parts-")
    _split_table(f"{small_dir}/movie_ratings.parquet", folder, "ratings", 4)
    return folder


def _staged(folder: str, prefix: str, upto: int) -> str:
    """A folder holding the first ``upto`` parts, linked from ``folder``."""
    stage = tempfile.mkdtemp(prefix="stage-")
    for i in range(upto):
        name = f"{prefix}-{i}.parquet"
        os.symlink(os.path.join(folder, name), os.path.join(stage, name))
    return stage


def test_unpack_reports_unreadable_archive(spark):
    rows = _archive_rows()
    df = spark.createDataFrame([(r[0], r[1], r[3]) for r in rows],
                               "path string, modified_at timestamp, content binary")
    status = {r.path: (r.readable, r.error is None) for r in
              zips.archive_status(zips.unpack_archives(df)).collect()}
    assert status == {"/x/a.zip": (True, True), "/x/b.zip": (True, True),
                      "/x/c.zip": (False, False)}


def test_large_members_are_read_in_bounded_memory():
    content = _zip({"x/ratings.dat": "1::10::4::978300760\r\n" * 3_000_000})
    tracemalloc.start()
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        (info,) = zips.checked_members(archive).values()
        with archive.open(info) as member:
            assert sum(map(len, zips.line_chunks(member, 1000))) == 3_000_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < info.file_size / 10


@pytest.mark.parametrize("raw", [b"", b"\n", b"a\r\n\nb", b"a\x85b\x0bc\rd\n", b"\xe2\x82\nx\xff\n\n"])
def test_lines_end_at_line_feeds_only(raw):
    expected = raw.decode("utf-8", errors="replace").split("\n")
    if expected[-1] == "":
        expected.pop()
    for size in (1, 2, 100):
        assert sum(zips.line_chunks(io.BytesIO(raw), size), []) == expected


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_modification_time_survives_the_repeated_autumn_hour(spark, new_york):
    folder = tempfile.mkdtemp(prefix="archives-")
    seconds = [1257053400, 1257057000]  # 01:30 local time, before and after the clock goes back
    rows = [(f"/x/{s}.zip", datetime.fromtimestamp(s, timezone.utc), 0, b"") for s in seconds]
    _write_archives(folder, rows)
    found = archive_reports.archive_inventory(spark, folder).select(F.unix_seconds("modified_at"))
    assert sorted(r[0] for r in found.collect()) == seconds


@pytest.fixture(scope="module")
def tables_as_folders(spark, small_dir):
    """The small tables, each a folder of several files, as Spark writes them."""
    folder = tempfile.mkdtemp(prefix="table-folders-")
    for name in TABLES:
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder
