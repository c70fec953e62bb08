"""Shared lines go from all documents but one; everything else stays as it was."""

import time

import pytest

from helpers import assert_same, duck
from tickwork.llm.line_dedup import SHARED_LINES_SQL, drop_shared_lines, shared_line_report

LONG = "A line that is long enough to count."


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_equals_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    con = duck(folder)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    assert assert_same(shared_line_report(spark, folder), con, SHARED_LINES_SQL) > 0


def test_keeps_the_line_in_the_largest_document_only(spark):
    rows = [(1, f"one\n  {LONG.upper()}\t\ntwo\n{LONG}", 7), (2, LONG, 7), (3, f"\n{LONG}\n", 7), (4, None, 7), (5, "", 7),
            (None, LONG, 7), (6, "short\nÉcole", 7), (7, "short", 7), (8, "short", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone int")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped, r.gone) for r in drop_shared_lines(docs).collect()}
    assert got == {1: ("one\ntwo", 4, 2, 7), 2: ("", 1, 1, 7), 3: (f"\n{LONG}\n", 3, 0, 7), 4: ("", 1, 0, 7), 5: ("", 1, 0, 7),
                   None: (LONG, 1, 0, 7), 6: ("short\nÉcole", 2, 0, 7), 7: ("short", 1, 0, 7), 8: ("short", 1, 0, 7)}


def test_only_ascii_letters_are_folded(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["É" * 20 + "a", "é" * 20 + "a", "É" * 20 + "A"])], "doc_id int, text string")
    assert drop_shared_lines(docs).agg({"n_dropped": "sum"}).first()[0] == 0
    assert drop_shared_lines(docs, min_docs=2).filter("n_dropped = 1").select("doc_id").collect() == [(0,)]


def test_repeated_rows_are_one_document_and_no_rows_give_none(spark):
    docs = spark.createDataFrame([(1, LONG), (1, LONG), (2, LONG)], "doc_id long, text string")
    assert drop_shared_lines(docs).filter("n_dropped > 0").count() == 0
    assert drop_shared_lines(docs, min_docs=2).filter("n_dropped > 0").count() == 2
    assert drop_shared_lines(docs.limit(0)).count() == 0


def test_very_long_texts_take_linear_time(spark):
    long = "\n".join([LONG, *(f"line {i}" for i in range(100_000))])
    docs = spark.createDataFrame([(1, long), (2, LONG), (3, LONG)], "doc_id long, text string")
    start = time.monotonic()
    got = drop_shared_lines(docs).filter("doc_id = 1").first()
    assert got.text == long[len(LONG) + 1:] and (got.n_lines, got.n_dropped) == (100_001, 1)
    assert time.monotonic() - start < 60  # splitting the text for every line would take over half an hour
