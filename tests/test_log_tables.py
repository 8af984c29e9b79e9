"""Tables that follow the log: without repeats, and price alerts; records are made up for the test."""

import json
import os
import random
from collections import Counter

from conftest import bag
from vitrina import schemas
from vitrina.sources.log import append_raw, scan_raw
from vitrina.streaming.compact_log import compact_records, read_compact_log, stream_compact_log
from vitrina.streaming.price_alerts import read_price_alerts, stream_price_alerts

DAY = 86400


def test_compact_log_sums_repeats_over_files(spark, scratch):
    rng = random.Random(3)
    texts, times = ["a", "", None], [5, DAY + 1, 9 * DAY, None]
    rows = [(rng.choice(times), "s", rng.choice(texts), rng.choice(["1", None]), None, rng.choice([True, None]), "") for _ in range(150)]
    rows += [(None,) * 7] * 5
    log_dir, table, ckpt = (os.path.join(scratch, n) for n in ("log", "table", "ckpt"))
    os.makedirs(log_dir)
    stream_compact_log(spark, log_dir, table, ckpt)
    assert read_compact_log(spark, table).isEmpty()
    for at in range(0, len(rows), 60):
        append_raw(spark.createDataFrame(rows[at : at + 60], schemas.RAW).coalesce(3), log_dir)
        stream_compact_log(spark, log_dir, table, ckpt, max_files_per_trigger=2)
    with open(os.path.join(log_dir, "part-damaged.json"), "w") as f:
        f.write('{"name": "a"\n')
    stream_compact_log(spark, log_dir, table, ckpt)
    got = read_compact_log(spark, table).collect()
    assert {tuple(r[:7]): r.copies for r in got} == Counter(r for r in rows if any(v is not None for v in r))
    assert len(got) == len({tuple(r[:7]) for r in got})
    assert bag(got) == bag(compact_records(scan_raw(spark, log_dir)).collect())


def test_compact_log_leaves_other_days_alone(spark, scratch):
    log_dir, table, ckpt = (os.path.join(scratch, n) for n in ("log", "table", "ckpt"))

    def add(at):
        append_raw(spark.createDataFrame([(at, "s", "a", "1", None, True, "")], schemas.RAW), log_dir)
        stream_compact_log(spark, log_dir, table, ckpt)
        return {d: sorted(os.listdir(os.path.join(table, "days", d))) for d in os.listdir(os.path.join(table, "days")) if "=" in d}

    first, second = add(5), add(DAY)
    assert first.items() <= second.items() and len(second) == 2
    third = add(6)
    assert third["day=1970-01-02"] == second["day=1970-01-02"] and third["day=1970-01-01"] != second["day=1970-01-01"]


def _brute_alerts(lines):
    lows, alerts = {}, []
    for file, number, line in sorted(lines):
        try:
            found = json.loads(line)
        except ValueError:
            continue
        for record in found if isinstance(found, list) else [found]:
            name, price = record.get("name"), record.get("price")
            if name is None or price is None or not price.isdigit():
                continue
            price = float(price)
            if name in lows and price < lows[name]:
                alerts.append((file, number, name, record.get("timestamp"), None, price, lows[name]))
            lows[name] = min(price, lows.get(name, price))
    return alerts


def test_alerts_once_per_new_lowest_price(spark, scratch):
    rng = random.Random(9)

    def record():
        return {"timestamp": rng.randint(1, 99), "name": rng.choice(["a", "b", None]), "price": rng.choice([str(rng.randint(1, 300)), "x"])}

    lines = [(f"f{k // 40}", k % 40, json.dumps([record(), record()] if k % 5 == 0 else record())) for k in range(200)]
    lines += [("f1", 50, '{"name": "a", "price": "0"'), ("f1", 51, "")]
    lines.sort()
    src, table, ckpt = (os.path.join(scratch, n) for n in ("lines", "table", "ckpt"))
    sizes = []
    for k, files in enumerate([("f0",), ("f1", "f2"), ("f3", "f4")]):
        arrived = [line for line in lines if line[0] in files]
        spark.createDataFrame(arrived, schemas.LOG_LINES).repartition(3).write.parquet(f"{src}/{k}")
        stream_price_alerts(spark, src, table, ckpt)
        stream_price_alerts(spark, src, table, ckpt)  # nothing new: no alert again
        sizes.append(read_price_alerts(spark, table).count())
    expected = _brute_alerts(lines)
    assert 0 < sizes[0] <= sizes[1] <= sizes[2] == len(expected)
    assert bag(read_price_alerts(spark, table).collect()) == bag(expected)
