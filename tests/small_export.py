"""A small raw CSV export with synthetic data quality issues."""

FILES = {
    "customers": """\
customer_state,customer_id,note,customer_unique_id,customer_city
SP,k1,,u1," alto, norte "
RJ,k2,,u1,baixo
XXX,k3,,u2,NA
,k4,,u2,baixo
""",
    "orders": """\
order_id,customer_id,order_status,order_purchase_timestamp
o1,k1, delivered,2017-01-05 10:00:00
o2,k2,delivered,2017-08-01
o3,k3,Delivered,2017-08-02 00:00:00
o4,k4,delivered,2017-02-30 00:00:00
o5,k9,delivered,2017-03-01 00:00:00
o6,k3,delivered,2018-03-01 00:00:00
""",
    "order_items": """\
order_id,order_item_id,product_id,price,freight_value
o1,1,p1,10.00,5
o1,2,p2,2.005,5
o2,1,p1,1e2,5
o2,2,p1,free,5
o3,1,p2,0.004,5
o5,1,p2,7,5
o6,1,p2,8,5
""",
    "products": "product_id,product_category_name\np1, casa\np2,novo\np3,\n",
    "category_translation": "product_category_name,product_category_name_english\ncasa,home_goods",
}


def write_export(output_dir, **overrides):
    """Write the CSV files with any content overrides (``None`` omits a file); return the path."""
    output_dir.mkdir(exist_ok=True)
    for name, text in (FILES | overrides).items():
        if text is not None:
            (output_dir / f"{name}.csv").write_text(text)
    return str(output_dir)
