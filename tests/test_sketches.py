"""Approximate reports stay within their error bounds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ratecraft.operators import cleaning
from ratecraft.plans import curation
from ratecraft.session import read_table


def test_distinct_counts_are_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    valid = cleaning.valid_rows(read_table(spark, folder, "movie_ratings"))
    exact = valid.agg(F.count_distinct("user_id"), F.count_distinct("movie_id")).first()
    for found, true in zip(curation.approx_distinct_counts(spark, folder).first(), exact):
        assert abs(found - true) <= 0.05 * true


def test_quartiles_are_within_one_percent_of_their_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    clean = cleaning.clean_ratings(read_table(spark, folder, "movie_ratings")).cache()
    n = clean.count()
    rows = curation.approx_rating_quartiles(spark, folder).collect()
    assert sorted(r.column_name for r in rows) == ["rating", "ts"]
    for row in rows:
        for share, value in zip((0.25, 0.5, 0.75), row[1:]):
            below, upto = clean.agg(F.count_if(F.col(row.column_name) < value),
                                    F.count_if(F.col(row.column_name) <= value)).first()
            assert below - 0.01 * n <= share * n <= upto + 0.01 * n
