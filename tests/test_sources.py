"""Tests for reading and writing feed files, landed files and scratch tables. All corrupt text is synthetic."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from orderloom.session import run_concurrently
from orderloom.sources import queries
from orderloom.sources.feeds import (
    FeedError,
    FeedFiles,
    read_csv_feed,
    read_feeds,
    read_rate_feed,
    write_feeds,
)
from orderloom.sources.files import exists
from orderloom.sources.scratch import materialize, get_shared_folder, working_space
from orderloom.sources.warehouse import Warehouse
from tests.support import bag, make_df, make_raw_feeds, rows

HEADER = "order_id,cust_id,order date,prod_id,quantity,status"
EDGE_CASE_STRINGS = [
    " pad\t",
    " ",
    "NA",
    "null",
    "007",
    'a, "b"',
    '"',
    "two\nlines",
    "back\\",
    "#hash",
    "\N{CANDY}",
    None,
]


def make_file_bodies_df(spark, *bodies):
    return make_df(spark, "file_id bigint, body string", list(enumerate(bodies)))


def test_feed_files_round_trip_without_loss(spark, tmp_path):
    feeds = make_raw_feeds(
        spark,
        orders=[(text, 2**63 - 1, text, None, 0.1, text) for text in EDGE_CASE_STRINGS]
        + [(None,) * 6],
        customers=[(-1, *[text] * 6) for text in EDGE_CASE_STRINGS],
        products=[(1, 2, "long " * 20_000, 1e-7, "USD")],
        rates=[
            (position, text, text, 1 / 3)
            for position, text in enumerate(EDGE_CASE_STRINGS)
        ][::-1],
    )
    write_feeds(feeds, FeedFiles(tmp_path))
    for feed_name, actual_df in read_feeds(spark, FeedFiles(tmp_path)).tables().items():
        assert actual_df.dtypes == feeds.tables()[feed_name].dtypes
        assert bag(actual_df) == bag(feeds.tables()[feed_name])


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_reader_resolves_columns_by_name_and_accepts_spreadsheet_exports(
    spark, tmp_path, multi_line
):
    header = (
        "\N{BYTE ORDER MARK}status,note,order date,order_id,prod_id,cust_id,quantity"
    )
    text = f"{header}\r\npaid,x,1/2/2025 3:04,A-1,5,7.0,2\r\n"
    (tmp_path / "export.csv").write_bytes(text.encode())
    orders_df = read_csv_feed(
        spark, FeedFiles(tmp_path, {"orders": "export.csv"}, multi_line), "orders"
    )
    assert rows(orders_df) == [("A-1", 7, "1/2/2025 3:04", 5, 2.0, "paid")]


@pytest.mark.parametrize("parent", ["Sweet\n2,x,y", "Sweet\n", 'say ""hi"",\n'])
def test_quoted_newline_parses_in_multiline_mode_and_raises_otherwise(
    spark, tmp_path, settings, parent
):
    (tmp_path / "categories.csv").write_text(
        "cat_id,child,parent\n" + f'1,"a,b","{parent}"\n' * 50
    )
    settings({"spark.sql.files.maxPartitionBytes": "64"})
    assert bag(read_csv_feed(spark, FeedFiles(tmp_path), "categories")) == {
        (1, "a,b", parent.replace('""', '"')): 50
    }
    with pytest.raises(FeedError, match="unclosed quote"):
        read_csv_feed(spark, FeedFiles(tmp_path, multi_line=False), "categories")


def test_single_line_mode_accepts_quoted_fields_and_unescaped_inch_marks(
    spark, tmp_path
):
    (tmp_path / "categories.csv").write_text(
        'cat_id,child,parent\n1,12" rolls,"a, ""b"""\n'
    )
    categories_df = read_csv_feed(
        spark, FeedFiles(tmp_path, multi_line=False), "categories"
    )
    assert rows(categories_df) == [(1, '12" rolls', 'a, "b"')]


def test_missing_feed_or_column_fails_fast(spark, tmp_path):
    with pytest.raises(FeedError, match="orders feed is missing"):
        read_csv_feed(spark, FeedFiles(tmp_path), "orders")
    (tmp_path / "orders.csv").write_text(HEADER.replace("order date", "when"))
    with pytest.raises(FeedError, match="order date"):
        read_csv_feed(spark, FeedFiles(tmp_path), "orders")


@pytest.mark.parametrize(
    "record", ["A-1,guest,,5,1,paid", "A-1,1,,5,two,paid", "A-1,1"]
)
def test_malformed_feed_record_raises_on_read(spark, tmp_path, record):
    (tmp_path / "orders.csv").write_text(f"{HEADER}\n{record}\n")
    with pytest.raises(Exception, match="Unreadable cust_id: guest|MALFORMED_RECORD"):
        read_csv_feed(spark, FeedFiles(tmp_path), "orders").collect()


@pytest.mark.parametrize("text", ["", '[{"date": "2024-01-01"', '{"error": "later"}'])
def test_rate_feed_without_json_array_fails_fast(spark, tmp_path, text):
    (tmp_path / "rates.json").write_text(text)
    with pytest.raises(FeedError, match="one JSON array"):
        read_rate_feed(spark, FeedFiles(tmp_path))


def test_csv_tables_distinguish_empty_string_from_null(spark, tmp_path):
    df = make_df(
        spark,
        "id bigint, text string",
        list(enumerate(["", *EDGE_CASE_STRINGS])) + [(None, None)],
    )
    assert bag(Warehouse(spark, tmp_path).write_csv("metric", "texts", df)) == bag(df)


def test_materialize_writes_to_configured_shared_folder(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_working_space_cleans_up_only_tables_created_in_its_scope(spark):
    outer_df = materialize(spark.range(3), "outside")
    with working_space():
        scoped_files = run_concurrently(
            spark, lambda: materialize(spark.range(3), "inside")
        )[0].inputFiles()
        assert all(exists(spark, path) for path in scoped_files)
    assert scoped_files and not any(exists(spark, path) for path in scoped_files)
    assert outer_df.count() == 3


def test_existing_feed_files_are_never_overwritten(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(HEADER)
    with pytest.raises(AnalysisException, match="already exists"):
        write_feeds(make_raw_feeds(spark), FeedFiles(tmp_path))
    assert (tmp_path / "orders.csv").read_text() == HEADER


def test_shared_folder_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
