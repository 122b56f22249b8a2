import pytest

from qalens.plans import sales
from tests.oracle import assert_same

CASES = [
    ("metric_total", sales.metric_total, sales.METRIC_TOTAL_SQL),
    ("metric_average", sales.metric_average, sales.METRIC_AVERAGE_SQL),
    ("row_count", sales.row_count, sales.ROW_COUNT_SQL),
    ("category_distribution", sales.category_distribution, sales.CATEGORY_DISTRIBUTION_SQL),
    ("count_by_category", sales.count_by_category, sales.COUNT_BY_CATEGORY_SQL),
    ("count_by_product", sales.count_by_product, sales.COUNT_BY_PRODUCT_SQL),
    ("top_products_by_sales", sales.top_products_by_sales, sales.TOP_PRODUCTS_BY_SALES_SQL),
    ("bottom_products_by_sales", sales.bottom_products_by_sales, sales.BOTTOM_PRODUCTS_BY_SALES_SQL),
    ("top_products_by_stock", sales.top_products_by_stock, sales.TOP_PRODUCTS_BY_STOCK_SQL),
    ("top_sales_rows", sales.top_sales_rows, sales.TOP_SALES_ROWS_SQL),
    ("bottom_sales_rows", sales.bottom_sales_rows, sales.BOTTOM_SALES_ROWS_SQL),
    ("coerce_dates", sales.coerce_dates, sales.COERCE_DATES_SQL),
    ("prepare_sales_table", sales.prepare_sales_table, sales.PREPARE_SALES_TABLE_SQL),
    ("source_order_series", sales.source_order_series, sales.SOURCE_ORDER_SERIES_SQL),
    ("ledger_rows_to_text", sales.ledger_rows_to_text, sales.LEDGER_ROWS_TO_TEXT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, medium_dir, name, job, sql):
    assert_same(job(spark, medium_dir), medium_dir, sql)


def test_time_series_points(spark, medium_dir):
    # Points with equal x and y are interchangeable, so compare the multiset
    # of (x, y) and check that point_no follows the (x, y) order.
    got = sales.sales_time_series(spark, medium_dir).orderBy("point_no").collect()
    assert [r.point_no for r in got] == list(range(1, len(got) + 1))
    pairs = [(r.x, r.y) for r in got]
    assert pairs == sorted(pairs)
    assert_same(sales.sales_time_series(spark, medium_dir).select("x", "y"), medium_dir,
                "SELECT x, y FROM (" + sales.SALES_TIME_SERIES_SQL + ")")


