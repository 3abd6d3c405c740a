"""The dashboard's CSV files, read back by Python's own reader."""

from __future__ import annotations

import csv
import os
from collections import Counter

from reelhouse.plans import jobs
from reelhouse.schemas import AWARD_HEADERS, LISTING_COLUMNS
from reelhouse.sources import csv_writer


def test_records_read_back_as_the_rows(spark, small_dir):
    records = jobs.export_dashboard_csvs(spark, small_dir)
    wh = jobs.warehouse_of(spark, small_dir)
    base = next(os.path.join(d, x) for d, folders, _ in os.walk(spark.conf.get("spark.checkpoint.dir"))
                for x in folders if x.startswith("dashboard-csvs"))
    for name, table, columns, headers in [
            ("imdb_final.csv", wh.catalogue, LISTING_COLUMNS, LISTING_COLUMNS),
            ("oscars_final.csv", wh.awards, list(AWARD_HEADERS), list(AWARD_HEADERS.values()))]:
        with open(os.path.join(base, name), encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        assert header == headers
        want = Counter(tuple("" if v is None else str(v) for v in r) for r in table.select(*columns).collect())
        assert Counter(map(tuple, rows)) == want
        assert records.where(records.file == name).count() == len(rows) + 1


def test_only_fields_that_need_quotes_have_them(spark, tmp_path):
    rows = [(" a b ", None, True), ('say "no"', 7, False), ("x,y", 0, None), ("line\nbreak", 1, True), ("", None, None)]
    df = spark.createDataFrame(rows, "name string, n int, ok boolean")
    out = csv_writer.write_single_csv(df, {"name": "Name", "ok": "OK", "n": "N"}, str(tmp_path), "t.csv")
    want = ["Name,OK,N", " a b ,True,", '"say ""no""",False,7', '"x,y",,0', '"line\nbreak",True,1', ",,"]
    assert sorted(r.record for r in out.collect()) == sorted(want)
    text = (tmp_path / "t.csv").read_text(encoding="utf-8")
    assert text.startswith("Name,OK,N\n") and len(text) == sum(len(r) + 1 for r in want)


def test_many_tasks_write_one_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_writer, "scratch_dir", lambda spark, purpose: str(tmp_path / purpose))
    df = spark.range(0, 5000, 1, 8).selectExpr("id", "concat('n\u00e9 ', id) AS name")
    csv_writer.write_single_csv(df, {"id": "Id", "name": "Name"}, str(tmp_path / "out"), "t.csv")
    header, *rows = (tmp_path / "out" / "t.csv").read_text(encoding="utf-8").splitlines()
    assert header == "Id,Name" and sorted(rows) == sorted(f"{i},n\u00e9 {i}" for i in range(5000))
    shares = [p.stat().st_size for p in (tmp_path / "csv-parts").glob("part-*")]
    assert len(shares) > 1 and max(shares) < (tmp_path / "out" / "t.csv").stat().st_size / 2
