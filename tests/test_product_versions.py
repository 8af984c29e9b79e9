"""The version table follows the log, whatever the order of files; records are made up for the test."""

import os
import random

import pytest
from conftest import bag
from vitrina import schemas
from vitrina.sources.log import append_raw, scan_raw
from vitrina.streaming import product_versions as versions_module
from vitrina.streaming.product_versions import product_versions, stream_product_versions

MONTH = 31 * 86400


def _log(spark, rows):
    return spark.createDataFrame([(at, "s", name, price, None, stock, "") for at, name, price, stock in rows], schemas.RAW)


def _brute(rows):
    seconds = {}
    for at, name, price, stock in rows:
        if at is not None and name is not None:
            number = None if price is None or not price.isdigit() else float(price)
            low, available = seconds.get((name, at), (None, False))
            low = number if low is None else low if number is None else min(low, number)
            seconds[name, at] = low, available or bool(stock)
    versions = []
    for (name, at), state in sorted(seconds.items()):
        if versions and versions[-1][0] == name and versions[-1][4:] == list(state):
            versions[-1][3] = at
        else:
            if versions and versions[-1][0] == name:
                versions[-1][2] = at
            versions.append([name, at, None, at, *state])
    return [tuple(v) for v in versions]


def test_late_records_split_extend_and_join_versions(spark, scratch):
    files = [
        [(10, "a", "5", True), (30, "a", "5", True), (MONTH + 5, "a", "5", True), (10, "b", "5", True)],
        [(20, "a", "7", True)],  # splits
        [(20, "a", "5", False), (40, "a", "5", True)],  # a lower price in that second joins again; extends
        [(MONTH, "b", None, None), (5, "b", "x", False), (None, "b", "1", True), (7, None, "1", True)],
    ]
    log_dir, table, ckpt = (os.path.join(scratch, n) for n in ("log", "table", "ckpt"))
    os.makedirs(log_dir)
    stream_product_versions(spark, log_dir, table, ckpt)
    assert spark.read.parquet(f"{table}/versions").isEmpty()
    seen, sizes = [], []
    for rows in files:
        append_raw(_log(spark, rows), log_dir)
        stream_product_versions(spark, log_dir, table, ckpt)
        seen += rows
        got = spark.read.parquet(f"{table}/versions").collect()
        assert bag(got) == bag(_brute(seen))
        sizes.append(sum(r.name == "a" for r in got))
    assert sizes == [1, 3, 1, 1]


def test_any_file_order_and_batch_size_gives_the_same_table(spark, scratch):
    rng = random.Random(6)
    rows = [(rng.randint(0, 9) * MONTH // 4 + rng.randint(0, 3), rng.choice("abc"), rng.choice(["1", "2", None]), rng.choice([True, False])) for _ in range(200)]
    expected = bag(_brute(rows))
    for k, (step, batch) in enumerate([(200, 1), (50, 3)]):
        rng.shuffle(rows)
        log_dir, table, ckpt = (os.path.join(scratch, f"{n}-{k}") for n in ("log", "table", "ckpt"))
        for at in range(0, len(rows), step):
            append_raw(_log(spark, rows[at : at + step] + rows[at : at + 2]).coalesce(4), log_dir)
        stream_product_versions(spark, log_dir, table, ckpt, max_files_per_trigger=batch)
        assert bag(spark.read.parquet(f"{table}/versions").collect()) == expected
        assert bag(product_versions(scan_raw(spark, log_dir)).collect()) == expected


def test_the_table_is_written_once_for_all_that_has_arrived(spark, scratch, monkeypatch):
    log_dir, table, ckpt = (os.path.join(scratch, n) for n in ("log", "table", "ckpt"))
    rows = [(at, "a", str(at % 2), True) for at in range(6)]
    for row in rows:
        append_raw(_log(spark, [row]).coalesce(1), log_dir)
    written, versions_of = [], versions_module.versions_of
    monkeypatch.setattr(versions_module, "versions_of", lambda runs: written.append(1) or versions_of(runs))
    with monkeypatch.context() as stopped:
        # The call ends after its micro-batches, before the table is brought up to date.
        stopped.setattr(versions_module, "joined_runs", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stream_product_versions(spark, log_dir, table, ckpt, max_files_per_trigger=1)
    assert len(written) == 1  # the empty table
    stream_product_versions(spark, log_dir, table, ckpt, max_files_per_trigger=1)
    assert bag(spark.read.parquet(f"{table}/versions").collect()) == bag(_brute(rows))
    append_raw(_log(spark, [(9, "a", "7", True)]), log_dir)
    append_raw(_log(spark, [(7, "b", "7", True)]), log_dir)
    written.clear()
    stream_product_versions(spark, log_dir, table, ckpt, max_files_per_trigger=1)
    assert len(written) == 2  # the empty table and the new one
    assert bag(spark.read.parquet(f"{table}/versions").collect()) == bag(_brute([*rows, (9, "a", "7", True), (7, "b", "7", True)]))
