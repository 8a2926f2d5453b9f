"""A star kept current from arriving files: any order, restarts, corrections. All export lines are made up for the test."""

import csv
import itertools

from starmart.schema import ORDER_EXPORT
from starmart.streaming import star_refresh

COLUMNS = ORDER_EXPORT.fieldNames()


def drop(folder, name, day, *lines):
    """A delimited file of lines (row id, order date, customer, segment, product name, sales), exported on a day of June 2024."""
    folder.mkdir(exist_ok=True)
    with open(folder / f"{name}.csv", "w", newline="") as out:
        writer = csv.DictWriter(out, COLUMNS)
        writer.writeheader()
        for row_id, order_date, customer, segment, product, sales in lines:
            writer.writerow({
                "row_id": row_id, "order_id": f"O{row_id}", "order_date": order_date, "customer_id": customer, "segment": segment,
                "product_id": "P1", "product_name": product, "category": "Technology", "sales": sales, "profit": "1",
                "source_file": f"{name}.csv", "exported_at": f"2024-06-{day:02d} 10:00:00"})


FILES = {
    "a": (1, (1, "2024-05-01", "C1", "Consumer", "Desk, 18\" wide\nwith drawer", "10.00"), (2, "2024-05-02", "C2", "", "Desk", "20.00")),
    "b": (2, (1, "2024-05-03", "C1", "Corporate", " Désk ", "11.50"), (3, "2024-02-30", "C3", "Consumer", "Desk", "5")),
    "c": (3, (2, "2024-05-02", "C2", "Home Office", "Line one\nline two", "N/A"), (4, "2024-05-04", "C1", "Consumer", "Line one\nline two", "-3")),
}
RESULT = [(1, "C1", "Consumer", "Line one\nline two", "11.50"), (2, "C2", None, "Line one\nline two", "20.00"),
          (4, "C1", "Consumer", "Line one\nline two", "-3.00")]


def rows(lines):
    return sorted((r.row_id, r.customer_id, r.segment, r.product_name, str(r.sales)) for r in lines.collect())


def test_any_order_of_files_gives_the_same_star(spark, tmp_path):
    for order in itertools.islice(itertools.permutations(FILES), 0, 6, 2):
        source, target = tmp_path / f"in_{''.join(order)}", str(tmp_path / f"out_{''.join(order)}")
        for name in order:  # a restart after each file
            drop(source, name, *FILES[name])
            lines = star_refresh.refresh_star(spark, str(source), target)
        assert rows(lines) == RESULT
        assert rows(star_refresh.refresh_star(spark, str(source), target)) == RESULT  # nothing new
        rejected = spark.read.parquet(f"{target}/quarantine").select("row_id", "source_file", "reason").collect()
        assert sorted(map(tuple, rejected)) == [(2, "c.csv", "bad:sales"), (3, "b.csv", "bad:order_date")]
        assert star_refresh.current(spark, target, "dim_customers").count() == 2
        assert star_refresh.current(spark, target, "dim_date").count() == 4


def test_no_files_give_an_empty_result(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert star_refresh.refresh_star(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == 0
