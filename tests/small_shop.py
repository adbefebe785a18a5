"""A twelve-order shop dataset, small enough to verify metrics by hand."""

from shopledger import Shop
from tests.support import table

STATES = {"u1": "SP", "u2": "RJ", "u3": "SP", "u4": "MG", "u5": "RJ", "u6": "PR"}
CATEGORIES = {"p1": "home_goods", "p2": "personal_care", "p3": "gifts"}
ORDERS = [
    ("o01", "u1", "2017-01-01T00:00:00", "delivered", [("p1", 40), ("p1", 60)]),
    ("o02", "u1", "2017-07-01T00:00:00", "delivered", [("p2", 150)]),
    ("o03", "u2", "2017-06-30T23:59:59", "delivered", [("p1", 50), ("p2", 50)]),
    ("o04", "u2", "2017-08-10T12:00:00", "canceled", [("p3", 70), ("p3", 30)]),
    ("o05", "u3", "2017-03-05T10:00:00", "delivered", [("p3", 80)]),
    ("o06", "u3", "2017-12-31T23:59:59", "delivered", [("p3", 80)]),
    ("o07", "u4", "2017-03-20T09:00:00", "delivered", []),
    ("o08", "u4", "2018-01-01T00:00:00", "delivered", [("p1", 999)]),
    (
        "o09",
        "u5",
        "2017-07-15T08:00:00",
        "delivered",
        [("p1", 40), ("p2", 35), ("p3", 25)],
    ),
    ("o10", "u5", "2017-09-01T00:00:00", "shipped", [("p2", 20)]),
    ("o11", "u5", "2017-09-02T00:00:00", "shipped", [("p2", 30)]),
    ("o12", "u6", "2017-10-01T00:00:00", "unavailable", []),
]


def build_shop(spark, orders=ORDERS):
    """Build a Shop from the fixed customers and products and the given orders and line items."""
    items = [
        (order_id, position, product_id, price)
        for order_id, *_, line_items in orders
        for position, (product_id, price) in enumerate(line_items, start=1)
    ]
    return Shop(
        table(
            spark,
            "shop_customers",
            [(customer_id, "town", state) for customer_id, state in STATES.items()],
        ),
        table(spark, "shop_orders", [order[:4] for order in orders]),
        table(spark, "shop_order_items", items),
        table(spark, "shop_products", CATEGORIES.items()),
    )
