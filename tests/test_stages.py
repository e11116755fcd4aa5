"""Finished stages are read again; changed input, settings and interrupted stages are built anew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratecraft.plans.pipeline import RatingPipeline
from ratecraft.stages import StageStore


@pytest.fixture()
def built(spark):
    """A stage that records how often it is built."""
    calls = []

    def build():
        calls.append(1)
        return spark.range(3)

    build.calls = calls
    return build


def test_a_stage_is_built_once_per_input_and_settings(spark, tmp_path, built):
    table, root = str(tmp_path / "input.parquet"), str(tmp_path / "kept")
    spark.range(5).write.parquet(table)
    for _ in range(2):
        assert StageStore(spark, [table], {"seed": 1}, root).table("split", built).count() == 3
    assert len(built.calls) == 1
    StageStore(spark, [table], {"seed": 2}, root).table("split", built)
    assert len(built.calls) == 2
    spark.range(1).write.mode("append").parquet(table)
    StageStore(spark, [table], {"seed": 1}, root).table("split", built)
    assert len(built.calls) == 3


def test_a_job_goes_on_after_its_last_finished_stage(spark, tmp_path, built):
    table, root = str(tmp_path / "input.parquet"), str(tmp_path / "kept")
    spark.range(5).write.parquet(table)

    def stopped():
        raise KeyboardInterrupt

    first = StageStore(spark, [table], {}, root)
    first.table("split", built)
    with pytest.raises(KeyboardInterrupt):
        first.table("fit", stopped)
    again = StageStore(spark, [table], {}, root)
    again.table("split", stopped)
    assert again.table("fit", built).count() == 3 and len(built.calls) == 2


def test_reports_over_a_folder_share_one_split(spark, small_dir, monkeypatch):
    first = RatingPipeline(spark, small_dir)
    counts = first.train.count(), first.test.count()

    def rebuilt(self):
        raise AssertionError("the split was built again")

    monkeypatch.setattr(RatingPipeline, "enriched", property(rebuilt))
    second = RatingPipeline(spark, small_dir)
    assert (second.train.count(), second.test.count()) == counts
    given = RatingPipeline(spark, ratings=first.ratings.where(F.col("user_id") < 0), movies=first.movies)
    with pytest.raises(AssertionError):
        given.holdout.count()


def test_a_split_writes_neither_hashes_nor_a_row_per_genre(spark, small_dir):
    pipe = RatingPipeline(spark, small_dir)
    assert pipe.train.count() > 0

    def rebuilt():
        raise KeyError

    assert "_hash" not in pipe.keep("enriched", rebuilt).columns
    with pytest.raises(KeyError):
        pipe.keep("development-features", rebuilt)
