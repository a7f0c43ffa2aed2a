import random

import numpy as np
import pytest
from table_checks import assert_same, write_tables
from marketlens.plans import members

COUNT_SCHEMA = "dt string, member_id bigint, item_id bigint, num int, max_num int"


def _planted(spark):
    import random

    rnd = random.Random(2)
    rows = []
    for u in range(1, 41):
        group = u % 2
        for i in range(1, 31):
            if rnd.random() < 0.5:
                base = 90.0 if (i % 2) == group else 10.0
                rows.append((u, i, base + rnd.uniform(-3, 3)))
    # A made-up member who shares no item with anyone.
    rows += [(99, 1000, 80.0), (99, 1001, 20.0)]
    return spark.createDataFrame(rows, "member_id bigint, item_id bigint, rating double")


def test_member_scan_matches_sql(spark, sf, odd):
    assert_same(members.member_key_range_scan(spark, sf), sf, members.MEMBER_KEY_RANGE_SCAN_SQL)
    assert_same(members.member_key_range_scan(spark, odd), odd, members.MEMBER_KEY_RANGE_SCAN_SQL)


def test_member_scan_versions_and_bad_bytes(spark, tmp_path):
    import datetime as dt

    t = dt.datetime
    # Made-up cells: two versions of id, a tie broken by bytes, invalid UTF-8, a key outside the range.
    rows = [("100-1", "info", "id", b"7", t(2015, 1, 1)), ("100-1", "info", "id", b"8", t(2015, 2, 1)),
            ("100-1", "info", "level", b"a", t(2015, 1, 1)), ("100-1", "info", "level", b"b", t(2015, 1, 1)),
            ("150-2", "info", "city", b"\xff\xfe", t(2015, 1, 1)), ("150-2", "stat", "orders", b"3", t(2015, 1, 1)),
            ("200-3", "info", "id", b"9", t(2015, 1, 1)), ("099-4", "info", "id", b"1", t(2015, 1, 1)),
            ("160-5", "info", "id", b"x1", t(2015, 1, 1))]
    root = write_tables(spark, str(tmp_path), member_cells=(rows, "row_key string, family string, qualifier string, value binary, cell_ts timestamp_ntz"))
    got = {r["row_key"]: tuple(r)[1:] for r in members.member_key_range_scan(spark, root).collect()}
    assert got == {"100-1": (8, "b", None), "150-2": (None, None, None), "160-5": (None, None, None)}
