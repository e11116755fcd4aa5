"""Ingest reports over raw text lines and zipped rating exports of one data folder.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
Jobs that must write tables and survive restarts live in
``ratecraft.streaming.archive_ingest``; the functions here that need them
write into a fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import cleaning
from ratecraft.sources import archives as zips
from ratecraft.sources import lines
from ratecraft.session import read_table, scratch_path, write_table
from ratecraft.streaming import archive_ingest

ARCHIVE_LINE_IDS = ["path", "member", "line_no"]
TEXT_LINE_IDS = ["source", "line_no"]


def ingest_rating_lines(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Typed rating rows from the raw rating log lines.

    Writes them as ``ratings`` and malformed lines as ``rating_line_quarantine``,
    to ``out_dir`` or else to a new folder under the shared checkpoint folder.
    """
    out_dir = out_dir or scratch_path(spark, "rating-lines")
    write_table(rating_line_quarantine(spark, data_dir), out_dir, "rating_line_quarantine")
    return write_table(lines.parse_rating_lines(
        read_table(spark, data_dir, "rating_lines"), TEXT_LINE_IDS), out_dir, "ratings")


def rating_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed non-blank rating log lines with the first rule they fail."""
    return lines.malformed_rating_lines(read_table(spark, data_dir, "rating_lines"),
                                        TEXT_LINE_IDS)


def ingest_movie_lines(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Catalogue rows from the raw catalogue lines.

    Writes them as ``catalogue`` and lines without a usable id as
    ``movie_line_quarantine``, to a folder chosen as for the rating lines.
    """
    out_dir = out_dir or scratch_path(spark, "movie-lines")
    raw = read_table(spark, data_dir, "movie_lines")
    write_table(lines.malformed_movie_lines(raw, TEXT_LINE_IDS), out_dir, "movie_line_quarantine")
    return write_table(lines.parse_movie_lines(raw, TEXT_LINE_IDS), out_dir, "catalogue")


def zip_member_lines(spark: SparkSession, data_dir: str, member: str = "ratings.dat") -> DataFrame:
    """Text lines of the members named ``member`` of every readable archive."""
    unpacked = zips.unpack_archives(read_table(spark, data_dir, "rating_archives"), [member])
    return zips.member_lines(unpacked, member).select("path", "line_no", "line")


def inventory(archives: DataFrame) -> DataFrame:
    """Per archive: readable, members, good and bad rating lines, catalogue present.

    Status and line outcomes come from one unpacking pass and are combined by
    one aggregation per archive.
    """
    unpacked = zips.unpack_archives(archives, [zips.RATINGS_MEMBER])
    outcomes = lines.rating_line_outcomes(unpacked, ["kind", "path", "modified_at", "readable",
                                                     "n_members", "has_catalogue"])
    is_line = F.col("kind") == "line"
    per = outcomes.groupBy("path", "modified_at").agg(
        F.max("readable").alias("readable"), F.max("n_members").alias("n_members"),
        F.max("has_catalogue").alias("has_catalogue"),
        F.sum(F.when(is_line & (F.col("outcome") == "good"), 1).otherwise(0)).alias("good"),
        F.sum(F.when(is_line & (F.col("outcome") == "bad"), 1).otherwise(0)).alias("bad"))
    readable = F.col("readable")
    return per.select(
        "path", "modified_at", "readable", F.when(readable, F.col("n_members")).alias("n_members"),
        F.when(readable, F.col("good")).cast("bigint").alias("good_lines"),
        F.when(readable, F.col("bad")).cast("bigint").alias("bad_lines"),
        F.when(readable, F.col("has_catalogue")).alias("has_catalogue"))


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of the export archives of one data folder."""
    return inventory(read_table(spark, data_dir, "rating_archives"))


def ingest_rating_archives(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rating rows of every readable archive, loaded by the restartable ingest job.

    Run again with the same ``out_dir``, it goes on where it stopped and loads
    no archive twice.
    """
    out = out_dir or scratch_path(spark, "archive-ingest")
    archive_ingest.run(spark, data_dir, out)
    return archive_ingest.read_output(spark, out, "ratings")


def archive_to_leaderboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job from export archives to the eleven-model leaderboard.

    Run again with the same ``out_dir``, it loads only archives that are new.
    """
    out = out_dir or scratch_path(spark, "archive-to-leaderboard")
    return archive_ingest.archive_to_leaderboard_job(spark, data_dir, out)


def consolidate_rating_feeds(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """One current rating per user and movie from typed rows, log lines and export archives.

    Writes it as ``consolidated_ratings``, and everything rejected as
    ``feed_quarantine``: the feed, the reason and whatever is known of the
    row, line or archive.  The tables of both ingest steps go to ``logs`` and
    ``archives`` in the same folder, chosen as for the rating lines.
    """
    out_dir = out_dir or scratch_path(spark, "rating-feeds")
    archives_dir = f"{out_dir}/archives"
    archive_ingest.run(spark, data_dir, archives_dir)
    loaded = partial(archive_ingest.read_output, spark, archives_dir)
    feeds = {"table": read_table(spark, data_dir, "movie_ratings"),
             "logs": ingest_rating_lines(spark, data_dir, f"{out_dir}/logs"),
             "archives": loaded("ratings")}
    rejected = [(name, cleaning.quarantined_rows(feed)) for name, feed in feeds.items()]
    rejected += [("logs", read_table(spark, f"{out_dir}/logs", "rating_line_quarantine")),
                 ("archives", loaded("bad_lines")), ("archives", loaded("bad_archives"))]
    write_table(reduce(partial(DataFrame.unionByName, allowMissingColumns=True),
                       [rows.withColumn("feed", F.lit(name)) for name, rows in rejected]),
                out_dir, "feed_quarantine")
    return write_table(cleaning.consolidate_feeds(feeds), out_dir, "consolidated_ratings")
