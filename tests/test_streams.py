"""Streams that stop, go on with new files, and get rows in any order. All rows are made up."""

from starling.plans.quality import raw_quarantine
from starling.sources.raw import raw_schema
from starling.streaming import jobs as streams


def feed(spark, name, rows):
    schema = raw_schema(name)
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def arrive(spark, folder, name, number, rows):
    feed(spark, name, rows).coalesce(1).write.parquet(f"{folder}/{name}_{number}.parquet")


def test_landing_goes_on_with_new_files(spark, tmp_path):
    lines = [{"order_item_id": f"OI{i}", "order_id": "O1"} for i in range(3)]
    for number, line in enumerate(lines):
        arrive(spark, tmp_path, "raw_order_items", number, [line])
        landed = streams.stream_raw_landing(spark, str(tmp_path), str(tmp_path / "work"))
        assert sorted(r.order_item_id for r in landed.collect()) == [x["order_item_id"] for x in lines[:number + 1]]


def test_customer_history_is_the_same_in_any_order(spark, tmp_path):
    states = [{"customer_id": "C1", "city": city, "last_update_date": day}
              for city, day in (("Recife", "2023-03-01"), ("Natal", "2025-11-20"), ("Recife", "2025-12-20"))]
    expected = [("Recife", "2023-03-01", "2025-11-20", False), ("Natal", "2025-11-20", "2025-12-20", False),
                ("Recife", "2025-12-20", "9999-12-31", True)]
    for run, order in enumerate(([0, 1, 2], [2, 0, 1])):
        folder = tmp_path / str(run)
        for number, i in enumerate(order):
            arrive(spark, folder, "raw_customers", number, [states[i], states[i]])
            history = streams.stream_customer_scd(spark, str(folder), str(folder / "work"))
        rows = history.orderBy("effective_start").collect()
        assert [(r.city, str(r.effective_start)[:10], str(r.effective_end)[:10], r.is_current) for r in rows] == expected


def test_future_times_lose_no_later_line(spark, tmp_path):
    times = ["2027-01-01 10:00:00", "2025-12-30 10:05:00", "2025-12-30 10:15:00"]
    for number, time in enumerate(times):
        arrive(spark, tmp_path, "raw_order_items", number, [{"updated_at": time}])
        counts = streams.stream_hourly_lines_watermark(spark, str(tmp_path), str(tmp_path / "work"))
    assert sorted((str(r.hour_start), r.lines) for r in counts.collect()) == [("2025-12-30 10:00:00", 2), ("None", 1)]


def test_each_missing_key_is_quarantined(spark):
    found = raw_quarantine({"raw_order_items": feed(spark, "raw_order_items", [{"order_item_id": "OI1"}])})
    assert sorted((r.reason, r.column_name, r.raw_value) for r in found.collect()) == [
        ("null_key", "order_id", None), ("null_key", "product_id", None)]


def test_a_stream_writes_one_file_for_each_day(spark, tmp_path):
    orders = [{"order_id": f"O{i}", "order_date": f"2025-01-0{i % 3 + 1}"} for i in range(60)]
    arrive(spark, tmp_path, "raw_orders", 0, orders)
    stored = streams.stream_orders_clean(spark, str(tmp_path), str(tmp_path / "work"))
    assert stored.count() == 60 and len(stored.inputFiles()) == 3
