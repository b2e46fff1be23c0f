"""Jobs end to end: reload and reports, streaming restarts, ids, transfers, sketches, model."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerlake.plans import approx, loading, model, refresh, retail
from ledgerlake.schemas import ORDER_HEADERS, ORDER_LINES, PRODUCT_CATALOG, SHOPPERS
from ledgerlake.sources import embedded_url, read_current, read_table
from ledgerlake.streaming import (
    read_result,
    write_result,
)

RUN_TS = dt.datetime(2024, 3, 5, 6, 7, 8)


def _clean_inputs(spark, with_lines=True):
    # invented customers, orders, lines and products for the test
    d = dt.date
    shoppers = spark.createDataFrame(
        [
            (1, "Ann", "Lee", "F", d(1980, 1, 1), "Nurse", "Health", "Mass Customer", "N", "Yes",
             "1 Main St", "0042", "NSW", "Australia", 7),
            (2, "Bob", None, "M", None, None, "n/a", "High Net Worth", "N", "No",
             "2 Side St", "2000", "VIC", "Australia", 9),
            (3, "Cid", "Ray", "M", d(1990, 5, 5), "Clerk", "IT", "High Net Worth", "N", "Yes",
             "3 High St", "3000", "QLD", "Australia", 3),
        ],
        SHOPPERS,
    )
    orders = spark.createDataFrame(
        [(10, 1, d(2017, 1, 2), True, "Approved"), (11, 2, d(2017, 1, 3), None, "Cancelled"),
         (12, 3, d(2017, 1, 4), False, "Approved"), (13, 3, d(2017, 2, 4), True, "Approved")],
        ORDER_HEADERS,
    )
    lines = spark.createDataFrame(
        [(1, 10, 100, 2.0, 10.5, 5.0), (2, 11, 101, 1.0, 99.99, None), (3, 12, 100, 1.0, 10.5, 5.0),
         (4, 13, 101, 3.0, 99.99, 50.0)] if with_lines else [],
        ORDER_LINES,
    )
    products = spark.createDataFrame(
        [(100, "Alder Bikes", "Road", "high", "small", 10.5, 5.0),
         (101, "Corvo Cycles", "Road", "low", "large", 99.99, 50.0)],
        PRODUCT_CATALOG,
    )
    return {"shoppers": shoppers, "order_headers": orders, "order_lines": lines, "product_catalog": products}


def test_refresh_writes_tables_and_reports_and_reruns_cleanly(spark, out_dir):
    raw = _clean_inputs(spark)
    tables, reports = os.path.join(out_dir, "tables"), os.path.join(out_dir, "reports")
    manifest = {r.item: r for r in refresh.refresh_and_report(spark, raw, tables, reports, RUN_TS).collect()}
    assert all(r.ok for r in manifest.values())
    assert manifest["spend_extremes"].rows == 3 and manifest["top_customers_per_segment"].rows == 3
    assert sorted(os.listdir(reports)) == ["20240305_060708_spend_extremes", "20240305_060708_top_customers_per_segment"]
    assert manifest["order_lines"].rows == 4 and manifest["order_lines"].kind == "table"
    counts = {t: read_current(spark, os.path.join(tables, t)).count() for t in refresh.STORED_NAMES.values()}
    refresh.refresh_and_report(spark, raw, tables, reports, RUN_TS + dt.timedelta(days=1))
    again = {t: read_current(spark, os.path.join(tables, t)).count() for t in refresh.STORED_NAMES.values()}
    assert counts == again == {"retail_customer": 3, "retail_orders": 4, "retail_order_items": 4, "retail_product": 2}
    # the earlier version is kept, not deleted
    assert len(os.listdir(os.path.join(tables, "retail_orders"))) == 2
    with pytest.raises(Exception):
        refresh.refresh_and_report(spark, raw, tables, reports, RUN_TS)


def test_refresh_sets_failing_rows_aside(spark, out_dir):
    raw = _clean_inputs(spark)
    tables, reports = os.path.join(out_dir, "tables"), os.path.join(out_dir, "reports")
    again, other = raw["order_headers"].limit(1), raw["order_headers"].where("order_id = 13").withColumn("customer_id", F.lit(1).cast("long"))
    raw["order_headers"] = raw["order_headers"].unionByName(again).unionByName(other)  # an exact repeat, and a second order 13
    raw["shoppers"] = raw["shoppers"].withColumn("address", F.when(F.col("customer_id") == 2, F.lit("x" * 129)).otherwise(F.col("address")))
    manifest = {r.item: r for r in refresh.refresh_and_report(spark, raw, tables, reports, RUN_TS).collect()}
    assert manifest["order_headers:key"].rows == 2 and not manifest["order_headers:key"].ok
    assert manifest["shoppers:length"].rows == 1 and manifest["shoppers"].rows == 2
    assert sorted(r.order_id for r in read_current(spark, f"{tables}/retail_orders").collect()) == [10, 11, 12]
    aside = read_current(spark, f"{tables}/quarantine_order_headers").collect()
    assert [(r.order_id, r.failed) for r in aside] == [(13, ["key"])] * 2


def test_typed_tables_look_for_repeats_only_where_there_can_be_some(spark):
    raw = _clean_inputs(spark)
    tables = loading.typed_retail_tables(raw, unique_keys=True)
    for name in ("retail_customer", "retail_orders", "retail_order_items"):
        assert "Exchange" not in _plan(tables[name])
    # made-up keys that are different as texts only, and a product listed twice
    texts = raw["order_lines"].limit(1).withColumn("order_item_id", F.explode(F.array(F.lit("1"), F.lit("01"))))
    listed = raw["product_catalog"].unionByName(raw["product_catalog"])
    tables = loading.typed_retail_tables(raw | {"order_lines": texts, "product_catalog": listed}, unique_keys=True)
    assert tables["retail_order_items"].count() == 1 and tables["retail_product"].count() == 2


def test_refresh_replaces_all_tables_or_none(spark, out_dir, monkeypatch):
    raw = _clean_inputs(spark)
    tables, reports = os.path.join(out_dir, "tables"), os.path.join(out_dir, "reports")
    refresh.refresh_and_report(spark, raw, tables, reports, RUN_TS)
    state = lambda: {t: read_current(spark, f"{tables}/{t}").count() for t in refresh.STORED_NAMES.values()}
    before = state()
    empty = raw | {"order_lines": raw["order_lines"].limit(0), "order_headers": raw["order_headers"].limit(2)}
    manifest = {r.item: r for r in refresh.refresh_and_report(spark, empty, tables, reports, RUN_TS).collect()}
    assert not manifest["order_lines"].ok and "spend_extremes" not in manifest
    assert state() == before

    def stop(*_):
        raise RuntimeError("stopped between the writes and the commit")

    monkeypatch.setattr(refresh, "publish", stop)
    with pytest.raises(RuntimeError):
        refresh.refresh_and_report(spark, raw | {"order_headers": raw["order_headers"].limit(2)}, tables, reports, RUN_TS)
    assert state() == before


def test_few_repeated_keys_are_found_without_shuffling_the_rows_by_key(spark, monkeypatch):
    day = dt.date(2017, 1, 2)
    # made-up orders: 1 comes twice, 2 and the missing key have two different rows each
    rows = [(1, 1, day, True, "Approved")] * 2 + [(key, customer, day, None, "Approved") for key in (2, None) for customer in (1, 2)]
    orders = spark.createDataFrame(rows, ORDER_HEADERS)
    plans, checkpoint = [], type(orders).checkpoint
    monkeypatch.setattr(type(orders), "checkpoint", lambda df, *rest: plans.append(_plan(df)) or checkpoint(df, *rest))
    found = refresh.checked_rows(orders, "order_headers").collect()
    both = ["not_null", "key"]
    assert sorted((r.order_id or 0, r.customer_id, r.failed) for r in found) == [(0, 1, both), (0, 2, both), (1, 1, []), (2, 1, ["key"]), (2, 2, ["key"])]
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]


def test_refresh_sums_the_lines_once_for_both_reports(spark, out_dir, monkeypatch):
    plans, export = [], refresh.export_report
    monkeypatch.setattr(refresh, "export_report", lambda df, *rest: plans.append(_plan(df)) or export(df, *rest))
    refresh.refresh_and_report(spark, _clean_inputs(spark), f"{out_dir}/tables", f"{out_dir}/reports", RUN_TS)
    assert len(plans) == 2 and all("InMemoryTableScan" in plan for plan in plans)


def test_refresh_flags_an_empty_report(spark, out_dir):
    raw = _clean_inputs(spark)
    raw["order_lines"] = raw["order_lines"].withColumn("order_id", F.col("order_id") + 1000)  # lines of unknown orders
    tables, reports = os.path.join(out_dir, "tables"), os.path.join(out_dir, "reports")
    manifest = {r.item: r for r in refresh.refresh_and_report(spark, raw, tables, reports, RUN_TS).collect()}
    assert manifest["top_customers_per_segment"].rows == 0 and not manifest["top_customers_per_segment"].ok
    with pytest.raises(RuntimeError):
        refresh.refresh_and_report(spark, raw, tables, reports, RUN_TS + dt.timedelta(hours=1), fail_on_empty=True)


def _split_table(spark, src_dir, name, schema, dest, parts):
    df = read_table(spark, src_dir, name, schema).orderBy(*schema.fieldNames()[:1])
    rows = df.collect()
    size = len(rows) // parts + 1
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(os.path.join(dest, f"part{i}"))


def _move_parts(src, dest, names):
    for n in names:
        for f in os.listdir(os.path.join(src, n)):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, n, f), os.path.join(dest, f"{n}-{f}"))


def test_jdbc_round_trip_is_identical(spark, small_dir):
    url = embedded_url(spark)
    tables = {
        "shoppers": (read_table(spark, small_dir, "shoppers").dropDuplicates(), "customer_id"),
        "order_headers": (read_table(spark, small_dir, "order_headers").dropDuplicates(), "order_id"),
    }
    rows = loading.jdbc_round_trip(spark, tables, url, num_partitions=4).collect()
    assert all(r.identical and r.rows_written == r.rows_read for r in rows)


def test_approximate_quantiles_rank_within_one_percent(spark, odd_dir):
    spend = retail.customer_spend(retail.read_orders(spark, odd_dir), retail.read_lines(spark, odd_dir))
    amounts = sorted(r.amount for r in spend.collect())
    n = len(amounts)
    for r in approx.approx_spend_quantiles_job(spark, odd_dir).collect():
        lo = sum(1 for a in amounts if a < r.value) + 1
        hi = sum(1 for a in amounts if a <= r.value)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_cancellation_model_beats_chance_on_holdout(spark, odd_dir):
    scored = model.booking_cancellation_model_job(spark, odd_dir)
    assert scored.count() == read_table(spark, odd_dir, "stay_bookings").count()
    holdout = scored.where("holdout").withColumn("label", (F.col("status") == "Canceled").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability", labelCol="label").evaluate(holdout)
    assert auc > 0.65


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_use_no_python_udfs_and_limit_groups_early(spark, small_dir):
    for job in (retail.top_customers_per_segment_job, retail.spend_extremes_job,
                retail.customer_revenue_stats_job, retail.max_order_gap_job):
        plan = _plan(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(retail.top_customers_per_segment_job(spark, small_dir))
        assert "WindowGroupLimit" in plan
        extremes = _plan(retail.spend_extremes_job(spark, small_dir))
        assert extremes.count("TakeOrderedAndProject") == 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_dedupe_and_spend_combine_before_shuffling(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lines = retail.read_lines(spark, small_dir)
        plan = _plan(lines)
        # a HashAggregate sits below the exchange: copies collapse per map task first
        below_exchange = plan.split("Exchange hashpartitioning", 1)[1]
        assert "HashAggregate" in below_exchange
        spend = _plan(retail.customer_spend(retail.read_orders(spark, small_dir), lines))
        assert "partial_sum" in spend
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_line_stats_forms_agree_and_product_rule_is_idempotent(spark, odd_dir):
    s, o, l = retail.read_shoppers(spark, odd_dir), retail.read_orders(spark, odd_dir), retail.read_lines(spark, odd_dir)
    per_row = retail.customer_revenue_stats(s, o, l).distinct()
    per_customer = retail.customer_line_revenue_stats(s, o, l)
    assert per_row.exceptAll(per_customer).count() == 0 and per_customer.exceptAll(per_row).count() == 0
    catalog = retail.read_catalog(spark, odd_dir)
    once = retail.best_products(catalog)
    twice = retail.best_products(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == catalog.select("product_id").distinct().count()
    assert once.exceptAll(catalog).count() == 0


def test_replayed_batch_counts_once(spark, out_dir):
    from ledgerlake.streaming.running_totals import _write_batch

    write = _write_batch(out_dir)
    first = spark.createDataFrame([("m1", 2), ("m2", 1)], "movie_id string, comments bigint")
    write(first, 0)
    write(first, 0)  # the same batch again, as after a crash before the offset commit
    write(spark.createDataFrame([("m1", 5)], "movie_id string, comments bigint"), 1)
    result = {r.movie_id: r.comments for r in read_result(spark, out_dir, ["movie_id"], "movie_id string, comments bigint").collect()}
    assert result == {"m1": 5, "m2": 1}
    assert len(os.listdir(os.path.join(out_dir, "updates", "batch_id=0"))) == 2


def test_rows_are_shuffled_by_key_only_to_replace_older_ones(spark, out_dir):
    from ledgerlake.streaming.running_totals import _write_batch

    schema = "movie_id string, comments bigint"
    write = _write_batch(out_dir)
    read = lambda: read_result(spark, out_dir, ["movie_id"], schema)
    rows = lambda: {r.movie_id: r.comments for r in read().collect()}
    assert rows() == {}
    # made-up counts, one of them for comments without a film
    write(spark.createDataFrame([("m1", 2), (None, 1)], schema), 0)
    assert rows() == {"m1": 2, None: 1} and "max_by" not in _plan(read())
    write_result(spark, out_dir, ["movie_id"], schema)
    assert rows() == {"m1": 2, None: 1} and "max_by" not in _plan(read())
    write(spark.createDataFrame([(None, 4)], schema), 1)
    assert rows() == {"m1": 2, None: 4} and "max_by" in _plan(read())


def test_interrupted_writes_are_never_read(spark, out_dir):
    from ledgerlake.sources import write_version
    from ledgerlake.streaming.running_totals import _write_batch

    schema = "movie_id string, comments bigint"
    whole, part = [("m1", 2), ("m2", 1)], [("m1", 2)]
    _write_batch(out_dir)(spark.createDataFrame(whole, schema), 0)
    # an attempt whose name sorts first, stopped before its record was written
    spark.createDataFrame(part, schema).write.parquet(f"{out_dir}/updates/batch_id=0/attempt=0000")
    spark.createDataFrame(part, schema).write.parquet(f"{out_dir}/updates/batch_id=1/attempt=0000")
    read = lambda: sorted(tuple(r) for r in read_result(spark, out_dir, ["movie_id"], schema).collect())
    assert read() == whole
    write_result(spark, out_dir, ["movie_id"], schema)
    _write_batch(out_dir)(spark.createDataFrame([("m2", 9)], schema), 1)
    assert read() == [("m1", 2), ("m2", 9)]

    table = f"{out_dir}/t"
    write_version(spark.createDataFrame(whole, schema), table, "2024")
    spark.createDataFrame(part, schema).write.parquet(f"{table}/version=9999")
    assert read_current(spark, table).count() == 2
    with pytest.raises(FileNotFoundError):
        read_current(spark, f"{out_dir}/never_written")


def test_an_unreadable_folder_of_records_is_an_error(spark, out_dir):
    os.makedirs(f"{out_dir}/commits")
    with open(f"{out_dir}/commits/part-0.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_result(spark, out_dir, ["movie_id"], "movie_id string, comments bigint").collect()
