"""Jobs without reference SQL, checked against plain Python over the same tables."""

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from shopworks.jobs import io, loads
from tests.conftest import data_dir, rows
from tests.test_loads import COLS, _order, key_of

UTC = dt.timezone.utc


def _table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _naive(t):
    return None if t is None else t.astimezone(UTC).replace(tzinfo=None)


def _feed_valid(root):
    """The validity rules of the order feed, written out in plain Python."""
    out = []
    ts_re = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)?$")
    for r in _table(root, "order_feed"):
        try:
            m = json.loads(r["payload"])
        except ValueError:
            continue
        if not isinstance(m, dict):
            continue
        text = {k: (None if v is None else (json.dumps(v) if not isinstance(v, str) else v)) for k, v in m.items()}
        if not text.get("id") or not text.get("store_id"):
            continue
        ts = (text.get("ordered_at") or "").strip()
        if not ts_re.match(ts):
            continue
        try:
            when = dt.datetime.fromisoformat(re.sub(r"(Z|\+00:00)$", "", ts).replace("T", " "))
        except ValueError:
            continue
        amounts, ok = {}, True
        for a in ("subtotal", "tax_paid", "order_total"):
            v = text.get(a)
            if v is not None and not re.match(r"^-?\d+$", v.strip()):
                ok = False
            amounts[a] = None if v is None else int(v.strip())
        if ok:
            out.append((r["feed_seq"], text["id"], text.get("customer"), when, text["store_id"],
                        amounts["subtotal"], amounts["tax_paid"], amounts["order_total"]))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_jobs_match_python(spark, scale):
    root = data_dir(scale)
    valid = _feed_valid(root)
    assert rows(io.append_order_feed(spark, root)) == rows(valid)
    orders = [(r["id"], r["customer"], _naive(r["ordered_at"]), r["store_id"], r["subtotal"], r["tax_paid"],
               r["order_total"]) for r in _table(root, "raw_orders")]
    mark = max(o[2] for o in orders if o[2] is not None)
    assert rows(io.incremental_filter(spark, root)) == rows([v for v in valid if v[3] > mark])
    batch_ids = {v[1] for v in valid}
    upserted = [o for o in orders if o[0] not in batch_ids] + [v[1:] for v in valid]
    assert rows(io.merge_upsert(spark, root)) == rows(upserted)


def test_land_sources_counts_match_python(spark):
    root = data_dir("odd")
    required = {"customers": ["id"], "items": ["id", "order_id"], "orders": ["id", "store_id"], "products": [],
                "stores": ["id"], "supplies": ["id"], "tweets": ["id", "user_id"]}
    want = []
    for name, cols in required.items():
        table = _table(root, f"raw_{name}")
        rejected = sum(1 for r in table if any(r[c] is None for c in cols))
        want.append((name, len(table), len(table) - rejected, rejected))
    assert rows(io.land_sources(spark, root)) == rows(want)


def _latest(profiles, t):
    best = {}
    for r in profiles:
        if r["extracted_at"] > t:
            continue
        k = r["customer_id"]
        rank = (-r["extracted_at"].timestamp(), r["customer_email"] is None, r["customer_email"] or "",
                r["customer_name"] is None, r["customer_name"] or "",
                r["customer_country_code"] is None, r["customer_country_code"] or "",
                r["customer_signup_at"] is None, r["customer_signup_at"] or dt.date.min)
        if k not in best or rank < best[k][0]:
            best[k] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def test_snapshot_check_matches_python(spark):
    root = data_dir("sf0.01")
    profiles = _table(root, "customer_profiles")
    t1, t2 = dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2025, 3, 1, tzinfo=UTC)
    first, second = _latest(profiles, t1), _latest(profiles, t2)
    versions = []
    for k, r in first.items():
        versions.append(dict(r, valid_from=t1, valid_to=None))
    checks = ["customer_email", "customer_country_code"]
    opened = {v["customer_id"]: v for v in versions}
    for k, r in second.items():
        o = opened.get(k)
        if o is None:
            versions.append(dict(r, valid_from=t2, valid_to=None))
        elif any(o[c] != r[c] for c in checks):
            o["valid_to"] = t2
            versions.append(dict(r, valid_from=t2, valid_to=None))
    cols = COLS + ["valid_from", "valid_to"]
    want = [tuple(_naive(v[c]) if c.startswith("valid") else v[c] for c in cols) for v in versions]
    assert rows(loads.snapshot_check(spark, root).select(*cols)) == rows(want)


def test_int_customers_matches_python(spark):
    root = data_dir("sf0.01")
    profiles = _table(root, "customer_profiles")
    split = dt.datetime(2024, 1, 1, tzinfo=UTC)
    from tests.test_loads import replay

    before, _ = replay([dict(r, extracted_at=_naive(r["extracted_at"])) for r in profiles if r["extracted_at"] < split])
    target = {t["customer_surrogate_key"]: t for t in before}
    mark = max(t["customer_signup_at"] for t in target.values() if t["customer_signup_at"] is not None)
    batch = [dict(r, customer_surrogate_key=key_of(r)) for r in profiles if r["extracted_at"] >= split]
    batch = [r for r in batch if r["customer_signup_at"] is not None and r["customer_signup_at"] > mark]
    best = {}
    for r in batch:
        k = r["customer_surrogate_key"]
        if k not in best or _order(r) < _order(best[k]):
            best[k] = r
    for k, r in best.items():
        target[k] = {c: r[c] for c in COLS + ["customer_surrogate_key"]}
    cols = COLS + ["customer_surrogate_key"]
    want = [tuple(t[c] for c in cols) for t in target.values()]
    assert rows(loads.int_customers(spark, root).select(*cols)) == rows(want)
