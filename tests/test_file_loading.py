"""Loading from files: records over several lines and JSON documents. All files are made up for the tests."""

from __future__ import annotations

import csv
import io
import json
import random

from pyspark.sql import functions as F

from civicledger.functions.text import slug
from civicledger.sources.files import load_json_files, read_csv_lines, read_csv_records


def test_lines_end_at_line_feeds_alone(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"A,B\n1,x\ry\r\n\n2,z\x85\n")
    found = sorted((r.line_no, bytes(r.raw)) for r in read_csv_lines(spark, str(tmp_path)).collect())
    assert found == [(1, b"A,B"), (2, b"1,x\ry\r"), (3, b""), (4, b"2,z\x85")]


def test_records_over_several_lines_and_parts(spark, tmp_path):
    rng = random.Random(4)
    made = {}
    for name in ("a.csv", "b.csv"):
        rows = [["".join(rng.choice('ab",\n\r é') for _ in range(rng.randrange(12))) for _ in range(3)] for _ in range(1500)]
        out = io.StringIO()
        csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows(rows)
        (tmp_path / name).write_text(out.getvalue(), newline="")
        made |= {(name, i + 1): row for i, row in enumerate(rows)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        found = {(r.file_name, r.line_no): next(csv.reader(io.StringIO(r.text, newline=""))) for r in read_csv_records(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == made


def test_json_files_of_all_layouts(spark, tmp_path):
    files = {
        "plan-7.json": [{"id": "1", "nom": "a b"}, {"id": "1", "nom": None}],
        "index.json": {"items": [{"llistaobres2": [{"id": 3, "import": 1.50}]}]},
        "meta.json": {"data": [{"attributes": {"uid": "x"}}]},
        "3-new.json": {"items": [{"detallobrainv": [{"id": 3}, {"id": 4}]}]},
        "3.json": {"items": [{"detallobre2": [{"codi": "é"}]}]},
        "4.json": {"items": []}, "5.json": {"items": [{"detallobrainv": []}]}, "notes.json": [],
    }
    for name, content in files.items():
        (tmp_path / name).write_text(json.dumps(content))
    (tmp_path / "plan-8.json").write_text('[{"id": ')
    records, rejects = load_json_files(spark, str(tmp_path))
    found = {(r.source, r.file_name, r.position): json.loads(r.record) for r in records.collect()}
    assert found == {
        ("plan", "plan-7.json", 1): files["plan-7.json"][0], ("plan", "plan-7.json", 2): files["plan-7.json"][1],
        ("index", "index.json", 1): {"id": 3, "import": 1.5}, ("field", "meta.json", 1): {"uid": "x"},
        ("detail", "3-new.json", 1): {"id": 3}, ("detail", "3.json", 1): {"codi": "é"},
    }
    assert sorted(map(tuple, rejects.collect())) == [("4.json", "no_list"), ("5.json", "no_list"), ("notes.json", "unknown_name"), ("plan-8.json", "not_json")]


def test_json_files_are_read_once(spark, tmp_path):
    (tmp_path / "plan-7.json").write_text('[{"id": "1"}, null]')
    (tmp_path / "plan-8.json").write_text("[]")
    records, rejects = load_json_files(spark, str(tmp_path))
    (tmp_path / "plan-7.json").unlink()
    assert sorted((r.file_name, r.position, r.record) for r in records.collect()) == [("plan-7.json", 1, '{"id":"1"}'), ("plan-7.json", 2, "null")]
    assert rejects.isEmpty()


def test_slugs_fold_all_accented_letters(spark):
    texts = {"Košice": "kosice", "Erdő  útja": "erdo-utja", "Café València": "cafe-valencia", "Łódź": "lodz", "col·legi": "col-legi", "日本": ""}
    found = {r.t: r.s for r in spark.createDataFrame([(t,) for t in texts], "t string").select("t", slug("t").alias("s")).collect()}
    assert found == texts
