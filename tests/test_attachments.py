"""Listing stored files."""

from __future__ import annotations

from campuslens.sources import io
from campuslens.sources.tables import Tables


def test_files_are_listed_by_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(io, "LISTED_AT_ONCE", 2)
    (tmp_path / "a b" / "deep").mkdir(parents=True)
    (tmp_path / "_hidden").mkdir()
    stored = [tmp_path / "1.png", tmp_path / "a b" / "2 é.png", *[tmp_path / "a b" / "deep" / f"{k}.jpg" for k in range(7)]]
    for path in [*stored, tmp_path / ".3.png", tmp_path / "_hidden" / "4.png"]:
        path.write_bytes(b"made up for the test")
    (tmp_path / "empty.png").touch()
    files = io.scan_attachments(spark, f"file:{tmp_path}")
    by_spark = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(str(tmp_path)).select("path", "length", "modificationTime")
    assert sorted(map(tuple, files.select("path", "size", "modified").collect())) == sorted(map(tuple, by_spark.collect()))
    assert files.count() == len(stored) and "binaryFile" not in files._jdf.queryExecution().toString()


def test_availability_needs_no_list_of_files_in_the_driver(spark, tmp_path):
    (tmp_path / "evidence").mkdir()
    (tmp_path / "evidence" / "here.png").write_bytes(b"made up for the test")
    t = Tables(spark, frames={
        "evidence": spark.createDataFrame([(1, 5, "here.png"), (2, 5, "gone.png")], "id long, incident_id long, file_name string"),
        "users": spark.createDataFrame([(7, "here.png"), (8, None)], "id long, photo string")})
    out = io.attachment_availability(t, io.scan_attachments(spark, f"file:{tmp_path}"))
    assert "binaryFile" not in out._jdf.queryExecution().toString()
    assert {(r.kind, r.row_id, r.available) for r in out.collect()} == {("evidence", 1, True), ("evidence", 2, False), ("photo", 7, True)}


def test_stored_names_are_never_broadcast(spark, tmp_path):
    (tmp_path / "here.png").write_bytes(b"made up for the test")
    t = Tables(spark, frames={
        "evidence": spark.createDataFrame([(1, 5, "here.png")], "id long, incident_id long, file_name string"),
        "users": spark.createDataFrame([(7, None)], "id long, photo string")})
    out = io.attachment_availability(t, io.scan_attachments(spark, f"file:{tmp_path}"))
    assert [r.available for r in out.collect()] == [True]
    assert "Broadcast" not in out._jdf.queryExecution().executedPlan().toString()
