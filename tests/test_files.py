"""Files are read as landed tables. All files here are made up for the tests."""

from __future__ import annotations

from civicledger.sources import landed_csv as lc
from civicledger.sources.files import json_records, read_csv_lines, read_json_documents, read_project_details


def test_csv_lines_keep_bytes_and_numbers_over_several_parts(spark, tmp_path):
    lines = {"evolucio_1.csv": ["ANY,RATI"] + [f"{i},çà {i}" for i in range(3000)], "evolucio_2.csv": ["ANY,RATI", '2024,"1,5"', '2025,"x']}
    for name, text in lines.items():
        (tmp_path / name).write_bytes("\n".join(text).encode("iso-8859-1"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        landed = read_csv_lines(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 2
        found = {(r.file_name, r.line_no): r.text for r in lc.decoded(landed).collect()}
        rows, rejects = lc.bind_columns(lc.parsed(lc.decoded(landed)), ["RATI"])
        assert rows.where("RATI = '1,5'").count() == 1 and rows.count() == 3001
        assert [tuple(r) for r in rejects.collect()] == [("evolucio_2.csv", 3, "quote")]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {(name, i + 1): line for name, text in lines.items() for i, line in enumerate(text)}


def test_json_documents_records_and_rejects(spark, tmp_path):
    texts = {"7-new.json": '{"items": [{"id": 1, "codi": "a"},\n {"id": 2}]}', "7.json": "{}", "8.json": '{"items": [', "index.json": "[]"}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    documents, rejects = read_json_documents(spark, str(tmp_path))
    assert [tuple(r) for r in rejects.collect()] == [("8.json", "not_json")]
    records = json_records(documents, "$.items", "struct<id:bigint,codi:string>").orderBy("position")
    assert [tuple(r) for r in records.collect()] == [("7-new.json", 1, 1, "a"), ("7-new.json", 2, 2, None)]
    details, rejects = read_project_details(spark, str(tmp_path))
    assert sorted((r.project_id, r.layout) for r in details.collect()) == [(7, "new"), (7, "old")]
    assert sorted(tuple(r) for r in rejects.collect()) == [("8.json", "not_json"), ("index.json", "unknown_name")]
