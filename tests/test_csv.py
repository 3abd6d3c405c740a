"""The CSV export parser agrees with a plain-Python reading of the same rules."""

from __future__ import annotations

import os

import duckdb
import pytest

from reelhouse.sources import csv_export
from tests import csv_reference as ref

# Lines made up for the test: quoting, missing markers, bad numbers and a BOM.
ODD_LINES = [
    (1, "catalogue_export_t.csv", 1, "﻿ movie_id,movie_name , year,certificate,runtime,genre,rating,"
                                      "director,director_id,star,star_id,votes ,gross_in_dollars "),
    (2, "catalogue_export_t.csv", 2, 'tt1,"A ""Quoted"" Title",1999.0,NA,90 min,"Drama, War",7.5,D,n1,S,s1,100,'),
    (3, "catalogue_export_t.csv", 3, 'tt2,Bad,19x5,,,,,,,,,,'),
    (4, "catalogue_export_t.csv", 4, 'tt3,"Open quote,2000,,,,,,,,,,'),
    (5, "catalogue_export_t.csv", 5, '   '),
    (6, "catalogue_export_t.csv", 6, 'tt4,Over,2000,,,,10.5,,,,,,'),
    (7, "catalogue_export_t.csv", 7, 'tt5,Extra,2000,,,,,,,,,,,'),
    (8, "catalogue_export_t.csv", 8, 'tt6,Big,2000,,,,,,,,,"3,000,000,000",'),
    (9, "catalogue_export_t.csv", 9, 'tt7,Fine,nan,null,N/A,,8.0,,,,,3000000000,3000000000'),
    (10, "awards_export_t.csv", 1, "Ceremony,Year,Class,CanonicalCategory ,Category, NomId,Film,FilmId,Name,NomineeIds,Winner"),
    (11, "awards_export_t.csv", 2, '1,1927/28,Acting,A,A,an1,"F, The",tt1,N,nm1, YES '),
    (12, "awards_export_t.csv", 3, '1,1927/28,Acting,A,A,,F,tt1,N,nm1,True'),
    (13, "awards_export_t.csv", 4, '2.0,1929,Acting,A,A,an2,F,tt1,N,nm1,won'),
]


def test_very_long_quoted_field_is_quarantined(spark):
    long_name = (4, "catalogue_export_t.csv", 3, 'tt2,"' + 'long ""name"" ' * 10_000 + '",2000,,,,,,,,,,')
    lines = spark.createDataFrame([*ODD_LINES[:2], long_name], csv_export.CSV_LINES_SCHEMA)
    good, bad = csv_export.parse_catalogue(lines)
    assert [r["movie_id"] for r in good.collect()] == ["tt1"]
    assert [r["reason"] for r in bad.collect()] == ["movie_name longer than 100"]


def test_odd_lines(spark):
    lines = spark.createDataFrame(ODD_LINES, csv_export.CSV_LINES_SCHEMA)
    cat, cat_bad = csv_export.parse_catalogue(lines)
    got = {r["movie_id"]: r for r in cat.collect()}
    assert sorted(got) == ["tt1"]  # tt7's votes overflow int
    assert got["tt1"]["movie_name"] == 'A "Quoted" Title' and got["tt1"]["year"] == 1999
    assert got["tt1"]["certificate"] is None and got["tt1"]["gross_in_dollars"] is None
    assert sorted(r["line_id"] for r in cat_bad.collect()) == [3, 4, 6, 7, 8, 9]
    aw, aw_bad = csv_export.parse_awards(lines)
    rows = {r["nomid"]: r for r in aw.collect()}
    assert sorted(rows) == ["an1", "an2"] and rows["an2"]["ceremony"] == 2
    assert rows["an1"]["film"] == "F, The" and rows["an1"]["winner"] == " YES "
    assert [r["line_id"] for r in aw_bad.collect()] == [12]
    flags = {r["nomid"]: r["flag"] for r in csv_export.clean_winner_flag(aw).collect()}
    assert flags == {"an1": 1, "an2": 0}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_exports_match_reference(spark, scale):
    from tests.conftest import data_root
    path = os.path.join(data_root(), scale, "csv_lines.parquet")
    raw = [dict(zip(["line_id", "file", "line_no", "line"], r)) for r in duckdb.connect().execute(
        f"SELECT line_id, file, line_no, line FROM read_parquet('{path}')").fetchall()]
    lines = csv_export.read_lines(spark, path)
    for parse, prefix, spec, limits, lower, required in [
            (csv_export.parse_catalogue, "catalogue_export_", ref.CATALOGUE_SPEC, ref.CATALOGUE_LIMITS, False, ()),
            (csv_export.parse_awards, "awards_export_", ref.AWARDS_SPEC, ref.AWARDS_LIMITS, True, ("nomid",))]:
        want, want_bad = ref.parse(raw, prefix, spec, limits, lower, required)
        typed, bad = parse(lines)
        got = {(r["file"], r["line_no"]): r.asDict() for r in typed.collect()}
        assert len(got) == len(want)
        for row in want:
            have = got[(row["file"], row["line_no"])]
            assert all(have[c] == row[c] for c in spec), row
        assert sorted(r["line_id"] for r in bad.collect()) == sorted(want_bad)
        if prefix.startswith("awards"):
            flags = {(r["file"], r["line_no"]): r["flag"] for r in csv_export.clean_winner_flag(typed).collect()}
            assert all(flags[(r["file"], r["line_no"])] == ref.winner_flag(r["winner"]) for r in want)


def test_csv_files_on_storage(spark):
    import tempfile
    folder = tempfile.mkdtemp(prefix="csv-files-")
    # a small export made up for the test: padded header names, quotes, a marker
    with open(os.path.join(folder, "catalogue_export_1.csv"), "w", encoding="utf-8") as out:
        out.write(" movie_id,movie_name , year\n")
        out.write('tt1,"A ""Quoted"", Title",1999\n')
        out.write("tt2,NA,nan\n")
        out.write('tt3,short\ntt4,long,1999,x\ntt5,"open,1999\ntt6,open,"1999\n\n')
    rows, rejects = csv_export.read_csv_source(spark, folder, ["movie_id", "movie_name", "year"])
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [("tt1", 'A "Quoted", Title', "1999"), ("tt2", None, None)]
    assert sorted(r["line"][:3] for r in rejects.collect()) == ["tt3", "tt4", "tt5", "tt6"]
    typed, bad = csv_export.stage_raw(rows, {"movie_id": "string", "movie_name": "string", "year": "int"})
    assert typed.count() == 2 and bad.count() == 0


def test_load_jobs_store_typed_rows_and_quarantine(spark):
    from reelhouse.session import scratch_dir
    lines = spark.createDataFrame(ODD_LINES, csv_export.CSV_LINES_SCHEMA)
    out = scratch_dir(spark, "csv-test")
    assert [r["movie_id"] for r in csv_export.load_catalogue_csv(lines, out).collect()] == ["tt1"]
    awards = csv_export.load_awards_csv(lines, out)
    assert sorted(r["nomid"] for r in awards.collect()) == ["an1", "an2"]
    assert awards.columns == ["file", "line_no", *csv_export.AWARD_EXPORT_TYPES]
    bad = spark.read.parquet(f"{out}/catalogue_export").where("rejected = 'true'")
    assert sorted(r["line_id"] for r in bad.collect()) == [3, 4, 6, 7, 8, 9]
    assert bad.where("line is null or reason is null").count() == 0


def test_merged_exports_keep_every_title(spark, small_dir):
    from reelhouse.plans import jobs
    titles, _ = csv_export.parse_catalogue(csv_export.read_lines(spark, os.path.join(small_dir, "csv_lines.parquet")))
    awards, _ = csv_export.parse_awards(csv_export.read_lines(spark, os.path.join(small_dir, "csv_lines.parquet")))
    nominated = {}
    for r in csv_export.clean_winner_flag(awards).join(awards.select("file", "line_no", "film"), ["file", "line_no"]).collect():
        if r["film"] is not None:
            nominated.setdefault(r["film"].strip().lower(), []).append(r["flag"])
    want = sorted((r["movie_id"] or "", flag) for r in titles.collect()
                  for flag in nominated.get((r["movie_name"] or "").strip().lower(), [0]))
    got = sorted((r["movie_id"] or "", r["winner"]) for r in jobs.merge_csv_exports(spark, small_dir).collect())
    assert got == want


def test_quoted_and_padded_headers_are_recognised(spark, tmp_path):
    path = tmp_path / "films.csv"
    path.write_text('﻿"movie_id", "movie_name" ,"a, ""b"""\ntt1,"One, two",x\ntt2,Three,y\n', encoding="utf-8")
    one = tmp_path / "plain.csv"
    one.write_text('"movie_id","movie_name"\ntt1,"One, two"\n', encoding="utf-8")
    rows, rejects = csv_export.read_csv_source(spark, str(one), ["movie_id", "movie_name"])
    assert [tuple(r) for r in rows.collect()] == [("tt1", "One, two")] and rejects.count() == 0
    header = spark.createDataFrame([(path.read_text(encoding="utf-8").splitlines()[0].replace(' "movie_name" ', '"movie_name"'),)], "line string")
    assert header.select(csv_export._header_names(header.line, False)).first()[0] == ["movie_id", "movie_name", 'a, "b"']
    padded = spark.createDataFrame([(' "Film" , Name',)], "line string")
    assert padded.select(csv_export._header_names(padded.line, True)).first()[0] == ["film", "name"]


def test_export_with_a_quoted_header_is_parsed(spark):
    names = ",".join(f'"{c}"' for c in csv_export.LISTING_COLUMNS)
    record = "tt1,One,1999,,,,7.5,,,,,10,"
    lines = spark.createDataFrame([(1, "catalogue_export_1", 1, names), (2, "catalogue_export_1", 2, record)], csv_export.CSV_LINES_SCHEMA)
    rows, rejects = csv_export.parse_catalogue(lines)
    assert [(r.movie_id, r.year) for r in rows.collect()] == [("tt1", 1999)] and rejects.count() == 0
