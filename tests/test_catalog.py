"""Named tables: whole replacement, staging, and joins without a shuffle."""

import uuid

import pytest

from quarry.plans.catalog import build_book_catalog
from quarry.sources.catalog import create_table, drop_table, replace_table


@pytest.fixture
def name(spark):
    name = f"t{uuid.uuid4().hex}"
    yield name
    for table in spark.catalog.listTables():
        if table.name.startswith(name):
            drop_table(spark, table.name)


def left_over(spark, name):
    return [t.name for t in spark.catalog.listTables() if t.name.startswith(name) and t.name != name]


def test_books_come_back_unchanged(spark, tmp_path, name):
    # Made-up books with everything that CSV files garble.
    english, french = tmp_path / "english.csv", tmp_path / "french.csv"
    english.write_text('book_id,author,title,paragraphs\n1," A, ""B"" ",C:\\dir\\,"line\n\nline"\n2,,"","\\"\n')
    french.write_text("book_id,author,title,paragraphs\n3,É, e\u0301 ,\n")
    want = [
        (1, "English", ' A, "B" ', "C:\\dir\\", "line\n\nline"),
        (2, "English", None, "", "\\"),
        (3, "French", "É", " e\u0301 ", None),
    ]
    files = {"English": str(english), "French": str(french)}
    for _ in range(2):
        build_book_catalog(spark, files, name)
        assert sorted(map(tuple, spark.table(name).collect())) == want
        assert left_over(spark, name) == []
    french.write_text("book_id,author,title,paragraphs\nx,A,B,C\n")
    with pytest.raises(Exception):
        build_book_catalog(spark, files, name)
    assert sorted(map(tuple, spark.table(name).collect())) == want and left_over(spark, name) == []


def test_a_table_keeps_its_columns_and_buckets(spark, name):
    replace_table(spark.range(5), name, bucket_by="id", buckets=4)
    for other in (lambda: replace_table(spark.range(5).selectExpr("id AS x"), name), lambda: replace_table(spark.range(3), name)):
        with pytest.raises(ValueError):
            other()
    replace_table(spark.range(7), name, bucket_by="id", buckets=4)
    assert spark.table(name).count() == 7 and left_over(spark, name) == []


def test_tables_with_equal_buckets_join_without_a_shuffle(spark, name):
    for side, rows in (("a", 3000), ("b", 2000)):
        create_table(spark.range(rows).selectExpr("id AS loan_id", "id * 2 AS n"), f"{name}_{side}", bucket_by="loan_id", buckets=8)
    joined = spark.table(f"{name}_a").hint("merge").join(spark.table(f"{name}_b"), "loan_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert joined.count() == 2000
