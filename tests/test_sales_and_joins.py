"""Order/line joins, user enrichment, map-side joins and the user merge."""

import random


from shopstream.operators import joins, orders, sales, users

from helpers import db_changes, image, users as user_rows


def order_img(oid, uid="1", ct="2020-07-15 10:00:00", amount="10.00"):
    return image(id=oid, user_id=uid, create_time=ct, total_amount=amount, order_status="1001",
                 consignee="Alice", consignee_tel="13812345678")


def line_img(lid, oid, name="Lumo Cup", price="9.90"):
    return image(id=lid, order_id=oid, sku_name=name, sku_id="s1", order_price=price, sku_num="1")


def test_interval_join_bounds(spark):
    # Order arrival / line arrival in seconds, as in the worked cases.
    ch = db_changes(spark, [
        (1, 0, "order_info", "INSERT", [order_img("o1")]), (2, 0, "order_detail", "INSERT", [line_img("l1", "o1")]),
        (3, 20, "order_info", "INSERT", [order_img("o2")]), (4, 5, "order_detail", "INSERT", [line_img("l2", "o2")]),
        (5, 0, "order_info", "INSERT", [order_img("o3")]), (6, 1800, "order_detail", "INSERT", [line_img("l3", "o3")]),
        (7, 0, "order_info", "INSERT", [order_img("o4")]), (8, 1801, "order_detail", "INSERT", [line_img("l4", "o4")]),
        (9, 0, "order_info", "INSERT", [order_img("o5")]),
        (10, 30, "order_detail", "INSERT", [line_img("l6", "o6")]),
        (11, 40, "order_info", "UPDATE", [order_img("o7")]), (12, 40, "order_detail", "INSERT", [line_img("l7", "o7")]),
    ])
    o = sales.latest_orders(orders.clean_orders(orders.order_headers(ch)))
    ln = sales.latest_lines(orders.order_lines(ch))
    pairs = {(r.order_id, r.order_detail_id) for r in sales.order_line_interval_join(o, ln).collect()}
    assert pairs == {("o1", "l1"), ("o2", "l2"), ("o3", "l3")}
    full = {(r.order_id, r.order_detail_id, r.match) for r in sales.order_line_full_join(o, ln).collect()}
    assert ("o5", None, "order_only") in full and ("o6", "l6", "line_only") in full
    assert ("o4", "l4", "both") in full and ("o7", "l7", "line_only") in full


def test_sale_detail_row(spark):
    ch = db_changes(spark, [
        (1, 0, "order_info", "INSERT", [order_img("o1", uid="1"), order_img("o2", uid="2")]),
        (2, 10, "order_detail", "INSERT", [line_img("l1", "o1", price="12,50"), line_img("l2", "o2")]),
    ])
    u = users.user_dimension(user_rows(spark, [(1, "F", "3", "2000-07-20")]))
    rows = sales.build_sale_detail(orders.clean_orders(orders.order_headers(ch)), orders.order_lines(ch), u,
                                   as_of="2020-07-15").collect()
    assert len(rows) == 1  # the second order's account is unknown
    r = rows[0]
    assert (r.order_detail_id, r.order_id, r.user_gender, r.user_age, r.user_level, r.sku_price, r.dt) == \
        ("l1", "o1", "F", 20, "3", None, "2020-07-15")


def kv(spark, rows):
    return spark.createDataFrame(rows, "k string, v string")


def test_joins_keep_repeated_keys(spark):
    left = kv(spark, [("gold", "3"), ("gold", "4"), ("gold", "5"), ("tin", "1")])
    right = kv(spark, [("gold", "8"), ("gold", "9"), ("iron", "7"), ("iron", "7")]).withColumnRenamed("v", "w")
    assert joins.broadcast_inner_join(left, right, "k").count() == 6  # three times two
    assert joins.broadcast_left_join(left, right, "k").count() == 7
    assert joins.broadcast_right_join(left, right, "k").count() == 8


def test_left_join_keeps_unmatched_and_null_keys(spark):
    left = kv(spark, [("a", "1"), (None, "2"), ("b", "3")])
    right = kv(spark, [("a", "x"), (None, "y")]).withColumnRenamed("v", "w")
    got = sorted(joins.broadcast_left_join(left, right, "k").collect(), key=str)
    assert [tuple(r) for r in got] == sorted([("a", "1", "x"), (None, "2", None), ("b", "3", None)], key=str)


def brute_force_merge(snapshot, entries):
    """The merge rule stated directly: per id, what follows its last delete counts."""
    ids = set(snapshot) | {i for _s, kind, i, _c in entries if kind != "DELETE"}
    out = {}
    for i in ids:
        mine = sorted((s, kind, cols) for s, kind, j, cols in entries if j == i)
        deletes = [s for s, kind, _c in mine if kind == "DELETE"]
        last_delete = max(deletes) if deletes else None
        if last_delete is not None and not any(k == "INSERT" and s > last_delete for s, k, _c in mine):
            continue
        row = dict(snapshot.get(i, {})) if last_delete is None else {}
        for s, kind, cols in mine:
            if kind != "DELETE" and (last_delete is None or s > last_delete):
                row.update(cols)
        out[i] = {c: row.get(c) for c in ("user_level", "gender", "email")}
    return out


def test_user_merge_matches_brute_force(spark):
    rnd = random.Random(3)
    snapshot = {i: {"user_level": "1", "gender": "M"} for i in range(1, 6)}
    snap_df = user_rows(spark, [(i, "M", "1", None) for i in snapshot])
    entries, rows = [], []
    for seq in range(1, 60):
        uid = rnd.randint(1, 8)
        kind = rnd.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"])
        if kind == "DELETE":
            entries.append((seq, kind, uid, {}))
            rows.append((seq, 0, "user_info", "DELETE", [(image(id=str(uid)), None)]))
            continue
        cols = {c: rnd.choice(["1", "2", None]) for c in rnd.sample(["user_level", "gender", "email"], 2)}
        entries.append((seq, kind, uid, cols))
        rows.append((seq, 0, "user_info", kind, [image(id=str(uid), **cols)]))
    merged = {r.id: {c: getattr(r, c) for c in ("user_level", "gender", "email")}
              for r in users.merge_user_changes(snap_df, db_changes(spark, rows)).collect()}
    assert merged == brute_force_merge(snapshot, entries)
