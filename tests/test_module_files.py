"""Module files with differing columns, made up for the test, read as one table."""

from __future__ import annotations

from pyspark.sql.types import StructType

from surveyloom.session import new_run_dir
from surveyloom.sources import modules
from surveyloom.sources.modules import read_modules, write_modules


def test_files_with_differing_columns_load_together(spark):
    path = new_run_dir(spark, "module-files")
    write_modules(spark.createDataFrame([("A_ALL.dta", 1, "1", 2.5), ("A_ALL.dta", 2, "two\nlines", None)],
                                        "source_file string, position long, hhid string, welfare double"), path)
    write_modules(spark.createDataFrame([("A_SPAT.dta", 1, "1", "x")], "source_file string, position long, hhid string, loc_id string"), path)
    got = read_modules(spark, path, StructType.fromDDL("hhid string, welfare double, loc_id string, absent int"))
    assert sorted(map(tuple, got.collect())) == [
        ("A_ALL.dta", 1, "1", 2.5, None, None), ("A_ALL.dta", 2, "two\nlines", None, None, None),
        ("A_SPAT.dta", 1, "1", None, "x", None)]


def test_a_large_file_comes_in_compressed_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(modules, "ROWS_PER_PART", 10)
    rows = spark.range(25, numPartitions=1).selectExpr("'A_ALL.dta' AS source_file", "id AS position", "CAST(id AS STRING) AS hhid")
    write_modules(rows, str(tmp_path / "files"))
    assert len(list((tmp_path / "files" / "source_file=A_ALL.dta").glob("part-*.gz"))) == 3
    assert sorted(map(tuple, read_modules(spark, str(tmp_path / "files"), rows.schema).collect())) == sorted(map(tuple, rows.collect()))
