"""Tables may be one Parquet file or a folder of them, and upstream files come
with headers and archives of many kinds."""

from __future__ import annotations

import zipfile

import pytest

from wayfarer import jobs
from wayfarer.functions.text import parse_decimal, parse_integer, strip_space
from wayfarer.sources.upstream_files import read_csv_folder, read_zip_archives


@pytest.fixture(scope="module")
def in_parts(spark, tiny_dir, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("parts"))
    for table, key in (("photos", "photo_id"), ("landing_lines", "src_file"), ("pois", "poi_id")):
        spark.read.parquet(f"{tiny_dir}/{table}.parquet").repartition(3, key).write.option(
            "maxRecordsPerFile", 100_000).parquet(f"{base}/{table}.parquet")
    return base


@pytest.mark.parametrize("job", [jobs.photo_match_stream, jobs.photo_sessions_stream, jobs.landing_stream_ingest])
def test_streams_read_files_and_folders(spark, tiny_dir, in_parts, job):
    one, parts = (sorted(map(str, job(spark, path).collect())) for path in (tiny_dir, in_parts))
    assert one == parts and one


def test_further_header_columns_and_missing_headers(spark, tmp_path):
    (tmp_path / "POI-Arvel.csv").write_text("poiID;note;poiName;lat;long;theme\n7;x;Old_Mill;1.5;2.5;Park\n")
    (tmp_path / "POI-Hollin.csv").write_text("8;Tower;1.5;2.5;Park\n")
    rows, rejected = read_csv_folder(spark, str(tmp_path), "pois")
    assert [tuple(r) for r in rows.collect()] == [(7, "Old_Mill", "1.5", "2.5", "Park", "POI-Arvel.csv")]
    assert [r.src_file for r in rejected.collect()] == ["POI-Hollin.csv"]


def test_archive_members_of_one_name(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        archive.writestr("old/POI-Arvel.csv", "poiID;poiName;lat;long;theme\n1;One line;1;2;Park\r\n")
        archive.writestr("new/POI-Arvel.csv", "theme;long;lat;poiName;poiID\nPark;2;1;Two;2\n")
    rows, _ = read_zip_archives(spark, str(tmp_path / "*.zip"), "pois")
    assert sorted(tuple(r) for r in rows.collect()) == [
        (1, "One line", "1", "2", "Park", "POI-Arvel.csv"), (2, "Two", "1", "2", "Park", "POI-Arvel.csv")]


def test_numbers_must_end_with_the_text(spark):
    df = spark.createDataFrame([("123\n",), ("123",), (" 1.5 ",)], "t string")
    got = df.select(parse_integer(df.t), parse_decimal(df.t), parse_decimal(strip_space(df.t))).collect()
    assert [tuple(r) for r in got] == [(None, None, 123.0), (123, 123.0, 123.0), (None, None, 1.5)]
