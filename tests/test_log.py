"""The JSON-lines log: append, scan and the line-table parser."""

import json
import os

from conftest import bag
from vitrina import schemas
from vitrina.plans.tables import raw_listings
from vitrina.sources.log import append_raw, corrupt_log_lines, parse_log_lines, scan_raw


def test_append_twice_doubles_and_keeps_nulls(spark, odd, scratch):
    raw = raw_listings(spark, odd)
    log_dir = os.path.join(scratch, "log")
    append_raw(raw, log_dir)
    first = scan_raw(spark, log_dir)
    assert bag(first.collect()) == bag(raw.collect())
    append_raw(raw, log_dir)
    assert scan_raw(spark, log_dir).count() == 2 * raw.count()
    lines = [line for f in os.listdir(log_dir) if f.endswith(".json") for line in open(os.path.join(log_dir, f), encoding="utf-8")]
    objects = [json.loads(line) for line in lines]
    assert all(list(o) == schemas.RAW_COLUMNS for o in objects)
    assert any(all(v is None for v in o.values()) for o in objects)
    assert any("руб" in line for line in lines) and "\\u04" not in "".join(lines)


def test_line_parser_matches_file_scan(spark, scratch):
    # Made-up log lines: object, array, blank, truncated, escaped, extra field, scalar.
    lines = [
        '{"timestamp": 1, "source": "s", "name": "Процессор A", "price": "1 руб.", "price_with_off": null, "available": true, "description": "d"}',
        '[{"timestamp": 2}, {"timestamp": 3, "name": "\\u0421SD"}]',
        "",
        "   ",
        '{"timestamp": 4, "source": "s", "na',
        '{"timestamp": 5, "url": "http://x"}',
        "[1, 2]",
        "[]",
        '{"timestamp": 6}',
        '{"timestamp": 6}',
        " \t ",
        "\x0b",
        "\xa0",
        '{"timestamp": 7}{"timestamp": 8}',
        '{"timestamp": 7},{"timestamp": 8}',
        '{"timestamp": 7} tail',
        '[{"timestamp": 7}] tail',
        # Pieces of an array that was spread over lines, and text that is not JSON.
        '{"timestamp": 7}]',
        '{"timestamp": 7}] tail',
        '[{"timestamp": 7}]]',
        '{"timestamp": 7}], [{"timestamp": 7}',
        '{"timestamp": 7}], "items": [{"timestamp": 7}',
        "{'timestamp': 7}",
        '{"timestamp": 7},',
    ]
    path = os.path.join(scratch, "log")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.jsonl"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    table = spark.createDataFrame([("part-0.jsonl", i, line) for i, line in enumerate(lines)], schemas.LOG_LINES)
    from_files = scan_raw(spark, path).collect()
    from_table = parse_log_lines(table).collect()
    assert bag(from_files) == bag(from_table)
    assert len(from_table) == 19
    assert sorted(r.line_no for r in corrupt_log_lines(table).collect()) == [4, 6, *range(13, 24)]
    assert bag(parse_log_lines(table.where("line_no >= 13")).distinct().collect()) == [(None,) * 7]
