"""Reading upstream-style CSV folders and ZIP archives into the raw shapes."""

from __future__ import annotations

import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from wayfarer.plans import clean
from wayfarer.sources.upstream_files import read_csv_folder, read_zip_archives

# Small files in the upstream layout, made up for these tests.
POI_FILE = (
    "poiID;poiName;lat;long;theme\n"
    "1;Caf%C3%A9_Nord;0;0;Park\n"
    "2;Old_Gate;0; 0.01;Museum\n"
    "3;100%_Park;north;0.03;Park\n"
)
PLACES_FILE = "poiID;poiName;lat;long;theme\n7;Lone_Tree;1;1;Park\n"
ROUTE_FILE = (
    '"from";"to";"cost";"profit";"category"\n'
    '"1";"2";"1113.19";"2";"Museum"\n'
    '"2";"1";"1113.19";"2";"Park"\n'
)
VISITS = {
    "userVisits-Aa.csv": "photoID;userID;dateTaken;poiID;poiTheme;poiFreq;seqID\n1;u1;1262332800;1;Park;2;1\n",
    "userVisits-Aa-extra.csv": "photoID;userID;dateTaken;poiID;poiTheme;poiFreq;seqID\n2;u1;abc;2;Museum;2;1\n3;u2\n",
    "Aa.csv": "photoID;userID;dateTaken;poiID;poiTheme;poiFreq;seqID\n4;u3;0;1;Park;2;5\n",
    "userVisits-Bb.csv": "photoID;userID;dateTaken;poiID;poiTheme;poiFreq;seqID\n5;u4;1;1;Park;1;1\n6;u4;2;1;Park;1;1;extra\n",
}


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_folders_load_to_clean_tables(spark):
    base = tempfile.mkdtemp(prefix="upstream-")
    pois_dir, routes_dir, visits_dir = (os.path.join(base, x) for x in ("pois", "routes", "visits"))
    _write(pois_dir, "POI-Aa.csv", POI_FILE)
    _write(pois_dir, "places.csv", PLACES_FILE)
    _write(pois_dir, "README.txt", "notes, not data\n")
    _write(os.path.join(pois_dir, "nested-copy"), "POI-Aa.csv", POI_FILE)
    _write(routes_dir, "costProfCat-AaPOI-all.csv", ROUTE_FILE)
    for name, text in VISITS.items():
        _write(visits_dir, name, text)

    raw_pois, bad_pois = read_csv_folder(spark, pois_dir, "pois")
    pois = {(r.city, r.poi_id): r for r in clean.clean_pois(raw_pois).collect()}
    assert bad_pois.count() == 0
    assert set(pois) == {("Aa", 1), ("Aa", 2), ("Aa", 3), ("Unknown", 7)}
    assert pois[("Aa", 1)].poi_name == "Café Nord"
    assert pois[("Aa", 2)].lon == 0.01
    assert pois[("Aa", 3)].poi_name == "100% Park" and pois[("Aa", 3)].lat is None

    raw_routes, _ = read_csv_folder(spark, routes_dir, "routes")
    routes = sorted(tuple(r) for r in clean.clean_routes(raw_routes).collect())
    assert routes == [("Aa", 1, 2, 1113.19, 2, "Museum"), ("Aa", 2, 1, 1113.19, 2, "Park")]

    raw_visits, bad_visits = read_csv_folder(spark, visits_dir, "visits")
    assert [r.src_file for r in bad_visits.collect()] == ["userVisits-Bb.csv"]
    visits = {r.photo_id: r for r in clean.clean_visits(raw_visits).collect()}
    assert set(visits) == {1, 2, 3, 4}
    assert {r.city for r in visits.values()} == {"Aa"}
    assert visits[2].taken_at is None and visits[3].user_id == "u2" and visits[3].poi_id is None
    assert str(visits[4].taken_at) == "1970-01-01 00:00:00"


def test_csv_folder_aligns_reordered_and_missing_columns(spark):
    folder = tempfile.mkdtemp(prefix="reordered-")
    _write(folder, "POI-Aa.csv", "poiName;poiID;lat;long;theme\nOld_Gate;2;0;0;Museum\n")
    _write(folder, "POI-Bb.csv", "poiID;poiName;theme\n5;Big_Zoo;Zoo\n\n")
    raw, bad = read_csv_folder(spark, folder, "pois")
    assert bad.count() == 0
    assert sorted(tuple(r) for r in clean.clean_pois(raw).collect()) == [
        ("Aa", 2, "Old Gate", 0.0, 0.0, "Museum"), ("Bb", 5, "Big Zoo", None, None, "Zoo")]


def test_strict_csv_reader_rejects_reordered_header(spark):
    folder = tempfile.mkdtemp(prefix="reordered-")
    _write(folder, "POI-Aa.csv", "poiName;poiID;lat;long;theme\nOld_Gate;2;0;0;Museum\n")
    raw, _ = read_csv_folder(spark, folder, "pois", align_by_header=False)
    with pytest.raises(Exception):
        raw.collect()


def test_strict_csv_reader_loads_upstream_layout(spark):
    folder = tempfile.mkdtemp(prefix="strict-")
    _write(folder, "costProfCat-AaPOI-all.csv", ROUTE_FILE)
    _write(folder, "userVisits-Bb.csv", "")
    raw, bad = read_csv_folder(spark, folder, "routes", align_by_header=False)
    assert sorted(tuple(r) for r in clean.clean_routes(raw).collect()) == [
        ("Aa", 1, 2, 1113.19, 2, "Museum"), ("Aa", 2, 1, 1113.19, 2, "Park")]


def test_zip_archives_bind_columns_by_header(spark):
    base = tempfile.mkdtemp(prefix="zips-")
    with zipfile.ZipFile(os.path.join(base, "one.zip"), "w") as z:
        z.writestr("data/POI-Aa.csv", POI_FILE)
        z.writestr("data/README.txt", "notes, not data\n")
        z.writestr("data/userVisits-Aa.csv", VISITS["userVisits-Aa.csv"])
    with zipfile.ZipFile(os.path.join(base, "two.zip"), "w") as z:
        z.writestr("POI-Bb.csv", "theme;long;lat;poiName;poiID\nZoo;5;6;Big_Zoo;9\n")
        z.writestr("userVisits-Bb.csv", VISITS["userVisits-Bb.csv"])
    raw, status = read_zip_archives(spark, os.path.join(base, "*.zip"), "pois")
    assert "MapInPandas" not in raw._jdf.queryExecution().optimizedPlan().toString()  # unpacked once, not with every use
    pois = sorted(tuple(r) for r in clean.clean_pois(raw).collect())
    assert pois == [("Aa", 1, "Café Nord", 0.0, 0.0, "Park"), ("Aa", 2, "Old Gate", 0.0, 0.01, "Museum"),
                    ("Aa", 3, "100% Park", None, 0.03, "Park"), ("Bb", 9, "Big Zoo", 6.0, 5.0, "Zoo")]
    raw_v, status_v = read_zip_archives(spark, os.path.join(base, "*.zip"), "visits")
    rejected = status_v.where(F.col("status") == "rejected").select("src_file").collect()
    assert len(rejected) == 1 and rejected[0].src_file.endswith("userVisits-Bb.csv")
    assert sorted(r.photo_id for r in clean.clean_visits(raw_v).collect()) == [1]


def test_quoted_fields_keep_their_separators(spark):
    folder = tempfile.mkdtemp(prefix="quoted-")
    _write(folder, "POI-Aa.csv", 'poiID;poiName;lat;long;theme\n1;"A;B ""C"" ;";0;0;Park\n2;5" Gun;1;1;"Fort"\n3;"";2;2;\n;"x";1;1;Park\n')
    _write(folder, "POI-Bb.csv", "poiID;poiName\n1;a;b\n")
    raw, bad = read_csv_folder(spark, folder, "pois")
    rows = sorted((tuple(r) for r in raw.drop("src_file").collect()), key=str)
    assert rows == sorted([(1, 'A;B "C" ;', "0", "0", "Park"), (2, '5" Gun', "1", "1", "Fort"), (3, None, "2", "2", None),
                           (None, "x", "1", "1", "Park")], key=str)
    assert [r.src_file for r in bad.collect()] == ["POI-Bb.csv"]


def test_unreadable_archives_are_reported_and_skipped(spark):
    base = tempfile.mkdtemp(prefix="zips-")
    for name in ("good", "damaged"):
        with zipfile.ZipFile(os.path.join(base, f"{name}.zip"), "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr("POI-Aa.csv", POI_FILE)
            z.writestr("POI-Bb.csv", POI_FILE * 50)
    with open(os.path.join(base, "damaged.zip"), "r+b") as f:  # its second member is made unreadable
        content = f.read()
        f.seek(content.rindex(b"POI-Bb.csv", 0, content.index(b"PK\x01\x02")) + 14)
        f.write(b"\xff" * 12)
    _write(base, "no.zip", "not an archive")
    raw, status = read_zip_archives(spark, os.path.join(base, "*.zip"), "pois")
    assert {r.src_file for r in raw.collect()} == {"POI-Aa.csv", "POI-Bb.csv"} and raw.where("src_file = 'POI-Aa.csv'").count() == 3
    found = sorted((os.path.basename(r.src_file.split("!")[0]), r.status) for r in status.collect())
    assert found == [("damaged.zip", "unreadable"), ("good.zip", "accepted"), ("good.zip", "accepted"), ("no.zip", "unreadable")]
