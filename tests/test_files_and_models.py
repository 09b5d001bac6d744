"""Files, error texts and embeddings: values of small inputs built here."""

import datetime as dt
import json

import pytest

from tidemark.operators import decode as D
from tidemark.operators import outputs as O
from tidemark.plans import people, text
from tidemark.sources.files import read_delimited, read_json, read_lines

T0 = dt.datetime(2026, 3, 2)


def write_lines(spark, folder, lines):
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{folder}/lines")
    return f"{folder}/lines"


def test_json_lines_are_whole_objects_or_set_aside(spark, tmp_dir):
    good = ['{"name": "Ann", "salary": "4200"}', ' {"salary": 3, "name": "{b}", "x": {"y": [1]}} ', '{"name": null}', '{"name": "c", "salary": "x"}']
    bad = ['{"name": "Ann"} trailing', '{"name": "Ann"}] x', '{"name": "Ann"}}', '[{"name": "Ann"}]', '{"name": "A', "", "3", '{"name":"a"}, {"name":"b"}']
    path = write_lines(spark, tmp_dir, good + bad)
    rows, rejects = read_json(spark, path)
    assert sorted(map(str, rows.collect())) == sorted(f"Row(name={n!r}, salary={s})" for n, s in [("Ann", 4200), ("{b}", 3), (None, None), ("c", None)])
    assert sorted(x.line for x in rejects.collect()) == sorted(bad)
    assert people.load_employees(spark, path, f"{tmp_dir}/rejects").count() == 4
    assert sorted(x.value for x in read_lines(spark, f"{tmp_dir}/rejects").collect()) == sorted(bad)


def test_people_lines(spark, tmp_dir):
    path = write_lines(spark, tmp_dir, ["Ann, 30", " Bo ,x", "", "Cy", "Dee, 19 , more"])
    assert [tuple(x) for x in read_delimited(spark, path).collect()] == [("Ann", 30), (" Bo ", None), ("Cy", None), ("Dee", 19)]
    assert people.project_filter(spark, path).count() == 1
    assert [x.name for x in people.sql_over_views(spark, path).collect()] == ["Dee"]
    assert {x.age: x[1] for x in people.count_by(spark, path).collect()} == {30: 1, None: 2, 19: 1}


def test_error_log_keeps_the_text_as_written(spark):
    elements = ['{"stockCode": "A.B",  "userId": 1.50}', '{"stockCode":"}],{", "x":[1, {"y": "\\""}]}', "3 "]
    values = [f"[ {elements[0]} , {elements[1]},{elements[2]}]", "[1, ", '["[[[[[[1.0]]]]]]", [[[[[[1.0]]]]]]]']
    rows = [("stockPrice", 0, i, None, value, T0) for i, value in enumerate(values)]
    envelope = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key string, value string, ts timestamp")
    found = {(x.msg_offset, x.element): x.content for x in O.error_log(D.checked_candidates(envelope, "price"), check_stock=False).collect()}
    assert found == {(0, 0): elements[0], (0, 1): elements[1], (0, 2): "3", (1, None): values[1], (2, 0): '"[[[[[[1.0]]]]]]"', (2, 1): "[[[[[[1]]]]]]"}
    assert json.loads(found[0, 1])["x"][1] == {"y": '"'}


def test_line_vectors_are_the_means_of_the_word_vectors(spark, tmp_dir):
    lines = ["a b a", "b  c", "", "  ", "c d e f"] * 5
    rows = [(i, "words", line, T0) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "line_no bigint, stream string, value string, ts timestamp").write.parquet(f"{tmp_dir}/text_lines.parquet")
    vectors = {x.word: x.vector for x in text.word_vectors(spark, tmp_dir).collect()}
    assert set(vectors) == {"", *"abcdef"}
    for row in [*text.embed_documents(spark, tmp_dir).collect(), *text.document_embedding_job(spark, tmp_dir).collect()]:
        line = lines[row.line_no]
        words = line.rstrip(" ").split(" ") if line.strip() or not line else []
        mean = [sum(vectors[w][k] for w in words) / max(len(words), 1) for k in range(3)]
        assert row.vector == pytest.approx(mean, abs=1e-6)
