"""Shops built from a few rows."""

from __future__ import annotations

import datetime as dt

from bazaarlens.sources.shop import SCHEMAS, Shop


def T(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def make_shop(spark, posts=(), items=(), itemmeta=(), postmeta=(), users=(), usermeta=(), prefix="wp_") -> Shop:
    """A shop from small row lists.

    posts: (ID, post_author, post_date, post_type, post_status, post_parent[, post_title])
    items: (order_item_id, order_id[, order_item_type]); meta rows: (entity, key, value);
    users: (ID, display_name).
    """
    stamp = T("2020-01-01 00:00:00")
    post_rows = []
    for p in posts:
        pid, author, date, ptype, status, parent = p[:6]
        title = p[6] if len(p) > 6 else f"post {pid}"
        post_rows.append((pid, author, date, title, status, parent, stamp, ptype))
    item_rows = [(i[0], f"item {i[0]}", i[2] if len(i) > 2 else "line_item", i[1]) for i in items]
    user_rows = [(u[0], f"user{u[0]}", f"user{u[0]}@example.invalid", stamp, u[1]) for u in users]
    frames = {
        "posts": spark.createDataFrame(post_rows, SCHEMAS["posts"]),
        "order_items": spark.createDataFrame(item_rows, SCHEMAS["order_items"]),
        "order_itemmeta": spark.createDataFrame(list(itemmeta), SCHEMAS["order_itemmeta"]),
        "postmeta": spark.createDataFrame(list(postmeta), SCHEMAS["postmeta"]),
        "users": spark.createDataFrame(user_rows, SCHEMAS["users"]),
        "usermeta": spark.createDataFrame(list(usermeta), SCHEMAS["usermeta"]),
    }
    return Shop(prefix=prefix, **frames)
