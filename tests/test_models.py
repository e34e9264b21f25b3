import datetime as dt
from decimal import Decimal


from shopworks.plans import landing, marts, staging
from tests.conftest import rows

ITEMS = "id string, order_id string, sku string"
ORDERS = ("id string, customer string, ordered_at timestamp, store_id string, subtotal bigint, tax_paid bigint, "
          "order_total bigint")
PRODUCTS = "sku string, name string, type string, price bigint, description string"
SUPPLIES = "id string, name string, cost bigint, perishable boolean, sku string"
STORES = "id string, name string, opened_at timestamp, tax_rate double"


def test_location_opening_truncated_to_day(spark):
    midnight, last = dt.datetime(2021, 3, 14), dt.datetime(2024, 2, 29, 23, 59, 59, 999999)
    stores = spark.createDataFrame([("a", "Quay", midnight, 0.05), ("b", "Mill Lane ", last, 0.07), ("c", None, None, None)], STORES)
    got = {r.location_id: (r.location_name, r.opened_at) for r in staging.stg_locations(stores).collect()}
    assert got == {"a": ("Quay", midnight), "b": ("Mill Lane ", dt.datetime(2024, 2, 29)), "c": (None, None)}


def test_supply_costs_summed_without_fan_out(spark):
    supplies = spark.createDataFrame([("s1", "x", 450, True, "1"), ("s2", "y", 350, True, "2"),
                                      ("s3", "z", 500, False, "2")], SUPPLIES)
    products = spark.createDataFrame([("1", "p1", "jaffle", 100, ""), ("2", "p2", "beverage", 100, "")], PRODUCTS)
    items = spark.createDataFrame([("i1", "1", "1"), ("i2", "2", "2"), ("i3", "2", "2")], ITEMS)
    orders = spark.createDataFrame([("1", "c", None, "s", 0, 0, 0), ("2", "c", None, "s", 0, 0, 0)], ORDERS)
    out = marts.mart_order_items(staging.stg_order_items(items), staging.stg_orders(orders),
                                 staging.stg_products(products), staging.stg_supplies(supplies))
    got = rows(out.select("order_id", "product_id", "supply_cost"))
    assert got == [("1", "1", Decimal("4.50")), ("2", "2", Decimal("8.50")), ("2", "2", Decimal("8.50"))]


def test_product_flags(spark):
    products = spark.createDataFrame([("a", "n", "ItemType.JAFFLE", 100, None), ("b", "n", "beverage", 100, None),
                                      ("c", "n", None, 100, None), ("d", "n", "other", None, None)], PRODUCTS)
    got = {r.product_id: (r.product_type, r.is_food_item, r.is_drink_item)
           for r in staging.stg_products(products).collect()}
    assert got == {"a": ("jaffle", 1, 0), "b": ("beverage", 0, 1), "c": (None, 0, 0), "d": ("other", 0, 0)}


def test_order_and_customer_marts_edge_cases(spark):
    t = dt.datetime(2024, 1, 5, 10)
    orders = spark.createDataFrame([
        ("o1", "c1", t, "s", 100, 6, 106), ("o2", "c2", t, "s", 100, 6, 106),
        ("o3", "c2", t + dt.timedelta(days=1), "s", 100, 6, 106),
        ("o4", "c2", t, "s", 100, 6, 106),  # same day as o2: order id breaks the tie
    ], ORDERS)
    items = spark.createDataFrame([("i1", "o1", "p"), ("i2", "o2", "p"), ("i3", "o3", "p")], ITEMS)
    products = spark.createDataFrame([("p", "n", "jaffle", 100, None)], PRODUCTS)
    supplies = spark.createDataFrame([], SUPPLIES)
    stg_o = staging.stg_orders(orders)
    items_mart = marts.mart_order_items(staging.stg_order_items(items), stg_o, staging.stg_products(products),
                                        staging.stg_supplies(supplies))
    om = {r.order_id: r for r in marts.mart_orders(stg_o, items_mart).collect()}
    assert om["o4"].count_order_items is None and om["o4"].is_food_order is None
    assert om["o1"].is_food_order is True and om["o1"].count_food_items == 1
    assert [om[o].customer_order_number for o in ("o2", "o4", "o3")] == [1, 2, 3]
    customers = spark.createDataFrame([("c0", "Zero"), ("c1", "One"), ("c2", "Two")], "customer_id string, customer_name string")
    cm = {r.customer_id: r for r in marts.mart_customers(customers, stg_o).collect()}
    assert (cm["c0"].customer_type, cm["c0"].count_lifetime_orders, cm["c0"].lifetime_spend) == ("new", None, None)
    assert (cm["c1"].customer_type, cm["c1"].count_lifetime_orders) == ("new", 1)
    assert (cm["c2"].customer_type, cm["c2"].count_lifetime_orders, cm["c2"].lifetime_spend) == ("returning", 3, Decimal("3.18"))
    assert cm["c2"].first_ordered_at == dt.datetime(2024, 1, 5)


def test_price_orders(spark):
    orders = spark.createDataFrame([("o1", "c", None, "s1", None, None, None), ("o2", "c", None, "s1", None, None, None),
                                    ("o3", "c", None, "zz", None, None, None)], ORDERS)
    items = spark.createDataFrame([("i1", "o1", "a"), ("i2", "o1", "b"), ("i3", "o1", "gone"), ("i4", "o3", "a")], ITEMS)
    products = spark.createDataFrame([("a", "n", "jaffle", 600, None), ("b", "n", "jaffle", 500, None),
                                      ("b", "n", "jaffle", 400, None)], PRODUCTS)
    stores = spark.createDataFrame([("s1", "n", None, 0.0625)], STORES)
    got = {r.id: (r.subtotal, r.tax_paid, r.order_total) for r in landing.price_orders(orders, items, products, stores).collect()}
    assert got == {"o1": (1100, 68, 1168), "o2": (0, 0, 0), "o3": (600, None, None)}


def test_flatten_and_expand_keep_repeats(spark):
    baskets = spark.createDataFrame([("o1", ["a", "a", None]), ("o2", [])], "order_id string, items array<string>")
    assert rows(landing.flatten_order_items(baskets)) == rows([("o1", 0, "a"), ("o1", 1, "a"), ("o1", 2, None)])
    lists = spark.createDataFrame([("s", "n", 5, True, ["x", "x", None])],
                                  "id string, name string, cost bigint, perishable boolean, skus array<string>")
    assert len(landing.expand_supply_skus(lists).collect()) == 3


def test_purchasing_customers_once_each(spark):
    customers = spark.createDataFrame([("c1", "A"), ("c1", "A"), ("c2", "B"), ("c3", None)], "id string, name string")
    orders = spark.createDataFrame([("o1", "c1", None, "s", 0, 0, 0), ("o2", "c1", None, "s", 0, 0, 0),
                                    ("o3", None, None, "s", 0, 0, 0), ("o4", "c3", None, "s", 0, 0, 0)], ORDERS)
    assert rows(landing.purchasing_customers(customers, orders)) == [("c1", "A"), ("c3", None)]


def test_trading_status(spark):
    stores = spark.createDataFrame([("s", "n", dt.datetime(2024, 1, 3, 9), 0.05)], STORES)
    orders = spark.createDataFrame([
        ("a", None, dt.datetime(2024, 1, 8, 7, 0), "s", 0, 0, 0),    # Monday 07:00
        ("b", None, dt.datetime(2024, 1, 1, 20, 0), "s", 0, 0, 0),   # before opening, Monday 20:00
        ("c", None, dt.datetime(2024, 1, 13, 7, 30), "x", 0, 0, 0),  # unknown shop, Saturday 07:30
    ], ORDERS)
    got = {r.id: (r.days_since_open, r.has_opened, r.in_hours) for r in landing.trading_status(orders, stores).collect()}
    assert got == {"a": (5, True, True), "b": (-2, False, False), "c": (None, None, False)}
