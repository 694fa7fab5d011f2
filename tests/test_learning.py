"""Tests for model accuracy on held-out data, leakage of future data and handling of dirty input."""

from concurrent.futures import ThreadPoolExecutor
from itertools import islice

import numpy as np
import pytest

from orderloom.learning import queries
from orderloom.learning.queries import DEFAULT_CUTOFF
from orderloom.sources.warehouse import Warehouse
from tests.awkward_data import generate_dirty_tables
from tests.support import run_sql_definition, rows, write_tables


@pytest.fixture(scope="session")
def other_future_dir(tmp_path_factory):
    """Write the dirty tables with altered statuses and quantities on the last order date, after every cutoff."""
    tables = generate_dirty_tables()
    tables["raw_orders"] = [
        (
            (*order[:4], 77.0, "paid" if order[1] == 1 else "cancelled")
            if str(order[2]).startswith("12/")
            else order
        )
        for order in tables["raw_orders"]
    ]
    return write_tables(tmp_path_factory.mktemp("other-future"), **tables)


@pytest.fixture(scope="module")
def predict(request, spark):
    """Return a function that runs a query on several datasets concurrently and returns pandas DataFrames."""

    def run(query, *fixture_names):
        data_dirs = [request.getfixturevalue(name) for name in fixture_names]
        with ThreadPoolExecutor() as pool:
            return list(
                pool.map(
                    lambda data_dir: query(spark, data_dir).toArrow().to_pandas(),
                    data_dirs,
                )
            )

    return run


@pytest.fixture
def backtest(predict):
    """Return a function that checks common prediction invariants and returns the result for the realistic dataset."""

    def run(query, key_cols, label_col, pred_col):
        realistic, dirty, altered, empty = predict(
            query, "medium_dir", "awkward_dir", "other_future_dir", "empty_dir"
        )
        assert empty.empty
        for result in (realistic, dirty):
            assert not result.duplicated(key_cols).any()
            assert np.isfinite(result[pred_col]).all() and (result[pred_col] >= 0).all()
        merged = dirty.merge(altered, on=key_cols, suffixes=("", "_other"))
        assert len(merged) == len(dirty) > 0
        assert merged[pred_col].tolist() == pytest.approx(
            merged[f"{pred_col}_other"].tolist(), rel=1e-4
        )
        if label_col:
            assert (merged[label_col] != merged[f"{label_col}_other"]).any()
        return realistic

    return run


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def split_sales(data_dir, cutoff=DEFAULT_CUTOFF, name="valid_sales"):
    sales = run_sql_definition(name, data_dir).to_pandas()
    return sales[sales.date_key < cutoff], sales[sales.date_key >= cutoff]


def test_order_cancellation(backtest, medium_dir):
    result = backtest(
        queries.predict_order_cancellation,
        ["order_id"],
        "cancelled",
        "cancel_probability",
    )
    lines = run_sql_definition("normalize_order_lines", medium_dir).to_pandas()
    placed_at = lines.groupby("order_id").order_ts.min()
    assert (
        result.set_index("order_id").order_ts.to_dict()
        == placed_at[placed_at.dt.date >= DEFAULT_CUTOFF].to_dict()
    )
    assert (
        result.cancelled
        == result.order_id.isin(lines.order_id[lines.status == "cancelled"])
    ).all()
    assert area_under_roc(result.cancelled, result.cancel_probability) >= 0.65


def test_identical_customers_share_one_persisted_segment(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        raw_orders=[
            (f"A-{customer_id}", customer_id, "1/1/2024 9:00", 10, 1.0, "paid")
            for customer_id in range(3)
        ],
        raw_customers=[(customer_id, *[None] * 6) for customer_id in range(3)],
        raw_products=[(10, None, None, None, None)],
    )
    assert sorted(rows(queries.segment_customers(spark, data_dir, tmp_path))) == [
        (n, 0, 0, 0, 0) for n in range(3)
    ]
    assert rows(Warehouse(spark, tmp_path).read("models", "segment_centres")) == [
        (0, 0, 0, 0)
    ]


def test_product_categories_are_learned_from_names(predict):
    realistic, dirty, empty = predict(
        queries.predict_product_category, "medium_dir", "awkward_dir", "empty_dir"
    )
    assert empty.empty
    for result in (realistic, dirty):
        assert result.prod_id.is_unique
        assert set(result.predicted_category) <= set(
            result.known_category[result.role == "train"]
        )
    held_out = realistic[realistic.role == "test"]
    assert (held_out.prod_id % 5 == 0).all()
    assert (held_out.predicted_category == held_out.known_category).mean() >= 0.7


@pytest.mark.parametrize(
    ("labelled", "expected"),
    [
        (
            [
                (1, 1, "soft fudge"),
                (2, 1, "dark fudge"),
                (3, 2, "green tea"),
                (5, 3, "tea"),
            ],
            ["tea", "fudge"],
        ),
        ([(1, 2, None)], ["tea", "tea"]),
        ([(5, 1, "fudge")], [None, None]),
    ],
)
def test_category_prediction_uses_only_training_rows_and_ignores_case(
    spark, tmp_path, labelled, expected
):
    products = [
        (*product, 1.0, "USD")
        for product in [*labelled, (101, None, "GREEN TEA"), (102, None, None)]
    ]
    categories = [(1, "fudge", "all"), (2, "tea", "all"), (3, "held out", "all")]
    data_dir = write_tables(tmp_path, raw_products=products, raw_categories=categories)
    predicted = dict(
        rows(
            queries.predict_product_category(spark, data_dir),
            "prod_id",
            "predicted_category",
        )
    )
    assert [predicted[101], predicted[102]] == expected
