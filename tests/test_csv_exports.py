"""CSV exports: every value survives, and lines that don't fit are kept apart.  All rows are made up."""

from __future__ import annotations

import datetime

from tailwag import schemas
from tailwag.operators.stats import column_profile
from tailwag.plans import ingest
from tailwag.sources.sinks import write_csv
from tailwag.sources.tables import read_checked_csv, read_csv, read_table
from tests.helpers import assert_same, duck

TEXTS = [None, "", " ", " edge ", "\ttab\t", 'says "hi"', '"', '""', "a,b", "two\nlines", "win\r\nbreak", "old\rbreak", "\n", "back\\slash", "\\", 'x\\"y', "#1", "null",
         "NaN", "é 漢字 😀", " nbsp ", "'", ",", '",\n"']


def test_every_text_survives(spark, tmp_path):
    at = datetime.datetime(2024, 2, 29, 7, 15, 0, 123456)
    rows = [(f"R{i}", f"B{i}", "C1", None, None if i % 3 else 5, text, "", at) for i, text in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, schemas.REVIEWS)
    assert write_csv(table, f"{tmp_path}/reviews.csv")
    back = read_csv(spark, f"{tmp_path}/reviews.csv", schemas.REVIEWS).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)
    valid, rejects = read_checked_csv(spark, f"{tmp_path}/reviews.csv", schemas.REVIEWS)
    assert len(valid.collect()) == len(rows) and not rejects.collect()


def test_lines_that_do_not_fit_are_kept_apart(spark, tmp_path):
    (tmp_path / "pets.csv").write_text(
        "pet_id,owner_id,name,breed,weight_lb,energy,age_years\nP1,C1,Rex,,30,low,2.5\nP2,C1,Bo,,heavy,low,2.5\nP3,C1,Al,,3,low,\nP4,C1\n")
    valid, rejects = read_checked_csv(spark, f"{tmp_path}/pets.csv", schemas.PETS)
    assert sorted(r.pet_id for r in valid.collect()) == ["P1", "P3"]
    assert sorted(map(tuple, rejects.collect())) == [("not 7 fields", "P4,C1"), ("weight_lb is no int", "P2,C1,Bo,,heavy,low,2.5")]


def test_loaded_exports_equal_the_tables(spark, odd_dir, tmp_path):
    from tailwag.plans import artifacts

    for name in ingest.EXPORTED:
        write_csv(read_table(spark, odd_dir, name), f"{tmp_path}/{name}.csv")
    assert_same(ingest.load_csv_exports(spark, str(tmp_path)), duck(odd_dir), ingest.LOAD_CSV_EXPORTS_SQL)
    for name in ingest.EXPORTED:
        loaded, table = spark.read.parquet(f"{artifacts.path(spark, str(tmp_path), 'typed')}/{name}.parquet"), read_table(spark, odd_dir, name)
        assert loaded.dtypes == table.dtypes and loaded.exceptAll(table).isEmpty() and loaded.count() == table.count()


def test_columns_are_profiled_apart(spark):
    """No task holds the values of several columns, and no row is copied for each of them."""
    rows = spark.createDataFrame([("a", 1), ("a", None), (None, 2), ("é😀", 2)], "t string, i int")
    profile = column_profile(rows, "x")
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, profile.collect())) == [("x", "i", 4, 1, 2, None), ("x", "t", 4, 1, 2, 4)]
    assert sorted(map(tuple, column_profile(rows.limit(0), "x").collect())) == [("x", "i", 0, 0, 0, None), ("x", "t", 0, 0, 0, 0)]
