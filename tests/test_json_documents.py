"""Loading made-up JSON documents, good and bad elements alike."""

from __future__ import annotations

import json

import pytest

from fareway.sources.json_documents import load_documents, read_elements
from fareway.workspace import new_run_dir


def test_documents_are_loaded_and_bad_elements_kept(spark, tmp_path):
    good = [
        {"id": 1, "name": "A", "rate": 2, "open": True, "at": "2026-01-01T00:00:00.5"}, {"id": 2, "extra": [1]},
        {"id": 2, "name": None, "rate": 1.25}, {"id": 2, "name": None, "rate": 1.25},
    ]
    bad = [
        "broken", {}, [1], None, 5, {"id": None, "name": "x"}, {"id": 1.5}, {"id": "1"}, {"id": 1, "name": 7}, {"id": 1, "rate": "2"},
        {"id": 1, "open": "true"}, {"id": 1, "at": "soon"}, '{"id": 1}',
    ]
    path, folder = tmp_path / "rates.json", new_run_dir(spark, "test-json")
    path.write_text(json.dumps(good + bad, indent=2))
    empty = spark.createDataFrame([], "id long, name string, rate double, open boolean, at timestamp")
    documents, schemas = dict.fromkeys(["rates", "past"], f"file://{path}"), dict.fromkeys(["rates", "past"], empty.schema)

    def load():
        report = load_documents(spark, documents, schemas, folder, once=("past",)).collect()
        rates = spark.read.parquet(f"{folder}/tables/rates")
        assert rates.dtypes == empty.dtypes
        rejected = spark.read.parquet(f"{folder}/rejected").where("table_name = 'rates'")
        return {tuple(r)[0]: tuple(r)[1:] for r in report}, sorted((r.id, r.name or "", r.rate or 0) for r in rates.collect()), rejected.count()

    rows = [(1, "A", 2.0), (2, "", 0), (2, "", 1.25), (2, "", 1.25)]
    assert load() == (dict.fromkeys(documents, (17, 4, 13)), rows, 13)
    path.write_text(json.dumps(good[:1]))
    assert load() == (dict.fromkeys(documents, (1, 1, 0)), rows[:1], 0)
    assert spark.read.parquet(f"{folder}/tables/past/load-*").count() == 4  # written once


def test_documents_with_whole_elements_on_each_line_are_split(spark, tmp_path):
    # Texts made up for the test, with brackets, quotes and commas in strings.
    elements = [{"id": i, "text": text} for i in range(50) for text in ("]", '{"[,', "a\\", "\n,", "x")] + ["broken,", {}, [1, [2]], None]
    lines = ",\n".join(json.dumps(e) for e in elements)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    spark.conf.set("spark.sql.files.openCostInBytes", 1000)

    def read(name, *parts):
        for i, part in enumerate(parts):
            (tmp_path / name).mkdir(exist_ok=True)
            (tmp_path / name / f"part-{i}.json").write_text(part)
        found = read_elements(spark, f"file://{tmp_path / name}")
        return found.rdd.getNumPartitions(), sorted(r[0] for r in found.selectExpr("to_json(element)").collect())

    try:
        want = sorted(json.dumps(e, separators=(",", ":")) for e in elements)
        cut = lines.index("\n", 5000) + 1
        for name, parts in {
            "lines": [f"[\n{lines}\n]\n"], "closed": [f"[{lines}]"], "parts": ["[\n", lines[:cut], f"{lines[cut:]}]"],
        }.items():
            tasks, got = read(name, *parts)
            assert tasks > 5 and got == want, name
        assert read("two", f"[{lines}]", f"[{lines}]")[1] == sorted(want * 2)
        # Laid out otherwise, a document is read whole.
        assert read("indented", json.dumps(elements, indent=1)) == (1, want)
        assert read("one-line", json.dumps(elements)) == (1, want)
        assert read("nested", "[[\n1,\n2\n],\n3]") == (1, ["3", "[1,2]"])
        assert read("empty", "[\n]")[1] == []
        for i, text in enumerate(["[\n1\n2\n]", "[\n1,\n]", "[\n1,\n2", "[1,\n,2]", '[\n"a\n",\n1]']):
            with pytest.raises(Exception, match="MALFORMED|Malformed|malformed"):
                print(text, read(f"bad-{i}", text))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
