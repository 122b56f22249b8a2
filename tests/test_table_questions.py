"""Questions about named tables, on small tables of each layout. All rows are made up for these tests."""

from __future__ import annotations

import pytest

from qalens.plans import table_questions

SHEETS = {
    "named.csv": ["date,product,category,units,sales", "2025-01-02,Pipe,a,1,10.5", "2025-01-03,Pump,b,2,30",
                  "n/a,Pipe,a,3,4.5", ",,b,4,"],
    "plain.csv": ["date,sales", "2025-01-02,7", "2025-01-03,9", "2025-01-04,", "2025-01-05,9"],
    "empty.csv": ["date,sales"],
}
QUESTIONS = [
    ("named.csv", "Top 2 products by sales", "Top 2 by sales: Pump: 30, Pipe: 15"),
    ("named.csv", "bottom 1 by units", "Lowest 1 by units: Pump: 2"),
    ("named.csv", "What is the average sales?", "Average sales is 15."),
    ("named.csv", "total sales", "Total sales is 45."),
    ("named.csv", "category distribution", "category distribution: a: 2, b: 2"),
    ("named.csv", "sales trend", "sales by date (2 points)."),
    ("plain.csv", "top 2 sales", "Top 2 by sales: 1: 9, 3: 9"),
    ("plain.csv", "lowest sales", "Lowest 4 by sales: 0: 7, 1: 9, 3: 9, 2: no value"),
    ("plain.csv", "top 2000000000 sales", "Top 4 by sales: 1: 9, 3: 9, 0: 7, 2: no value"),
    ("plain.csv", "how many rows?", "Row count: 4."),
    ("catalog", "highest stock", "Top 2 by stock: Pump: 8, Pipe: 5"),
    ("ledger", "top 1 sales", "Top 1 by sales: Pipe: 6"),
    ("empty.csv", "total sales", None), ("missing.csv", "total sales", None), (None, "total sales", None),
    ("ledger", None, None), ("ledger", "hello", None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    tables = {
        "csv_lines": ([(name, i + 1, line) for name, lines in SHEETS.items() for i, line in enumerate(lines)],
                      "file_path string, line_no bigint, line string"),
        "ledger": ([(9, "2025-01-01", "Pipe", "a", 2.0), (8, "x", "Pipe", "a", 4.0), (7, None, "Pump", "b", float("nan"))],
                   "row_no bigint, date string, product string, category string, sales double"),
        "catalog": ([(99, "Pipe", 5), (98, "Pump", 8), (97, "Pump", None)], "product_id bigint, product string, stock bigint"),
        "table_questions": ([(i, *q[:2]) for i, q in enumerate(QUESTIONS)],
                            "question_id bigint, table_name string, question string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_every_question_has_an_answer_or_a_reason(spark, folder):
    found = {r.question_id: r for r in table_questions.answer_questions_by_table(spark, folder).collect()}
    assert [found[i].answer for i in range(len(QUESTIONS))] == [answer for _, _, answer in QUESTIONS]
    assert all((r.answer is None) != (r.reason is None) for r in found.values())
    assert (found[0].chart_type, found[0].x, found[0].y) == ("bar", ["Pump", "Pipe"], [30.0, 15.0])


def test_rankings(spark, folder):
    found = {r.question_id: tuple(r)[1:] for r in table_questions.answer_ranking_questions(spark, folder).collect()}
    assert found == {
        0: ("sales", "product", ["Pump", "Pipe"], [30.0, 15.0]),
        1: ("units", "product", ["Pump"], [2.0]),
        6: ("sales", None, ["1", "3"], [9.0, 9.0]),
        7: ("sales", None, ["0", "1", "3", "2"], [7.0, 9.0, 9.0, None]),
        8: ("sales", None, ["1", "3", "0", "2"], [9.0, 9.0, 7.0, None]),
        10: ("stock", "product", ["Pump", "Pipe"], [8.0, 5.0]),
        11: ("sales", "product", ["Pipe"], [6.0]),
    }


def test_values_of_a_long_table_stay_where_they_are(spark):
    columns = spark.createDataFrame([("t", "name"), ("u", None)], "table_name string, entity string")
    cells = spark.createDataFrame([("t", i, f"e{i % 3}", [("m", float(i))]) for i in range(9)] + [("u", 0, None, [("m", 1.0)])],
                                  "table_name string, position long, entity string, numbers array<struct<metric:string,value:double>>")
    asked = spark.createDataFrame([("t", "m", True, 2), ("t", "m", False, 1), ("u", "m", True, 5)],
                                  "table_name string, metric string, largest boolean, n int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = table_questions.rankings(asked, columns, cells)
        plan = found._jdf.queryExecution().executedPlan().toString()
        got = {(r.table_name, r.largest): [(p.label, p.value) for p in r.points] for r in found.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan
    assert got == {("t", True): [("e2", 15.0), ("e1", 12.0)], ("t", False): [("e0", 9.0)], ("u", True): [("0", 1.0)]}
