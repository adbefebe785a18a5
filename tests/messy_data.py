"""Generate a small dataset with frequent nulls, ties, duplicates and malformed text.

All values, including the corrupted ones, are synthetic.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from shopledger.sources.dataset import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}
NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{EM SPACE}"
MARK = "\N{BYTE ORDER MARK}"
# The last two IDs sort differently by code point than by UTF-16 code unit.
EDGE_CASE_IDS = [
    None,
    None,
    "",
    " ",
    "NA",
    "null",
    "#1",
    'a"b',
    "a,b",
    "\N{FULLWIDTH TILDE}",
    "\N{CAT}",
]
CITIES = [
    "alto",
    " alto ",
    'o "rio"',
    "a,b",
    "c\\",
    "two\nlines",
    "x\r\ny",
    "são",
    "NA",
    "",
    None,
]
STATES = [
    "AA",
    "AA",
    "AA",
    "BB",
    "CC",
    "aa",
    "A",
    f"{NO_BREAK}BB\t",
    " NA ",
    "NA",
    " ",
    "",
    None,
]
STATUSES = 9 * ["delivered"] + [
    "canceled",
    "unavailable",
    "shipped",
    "Delivered",
    "",
    None,
]
CATEGORIES = [
    "home_goods",
    "home goods",
    "toys",
    "toys",
    "Toys",
    "tea",
    "a__b",
    "",
    None,
]
RAW_CATEGORIES = [
    "casa",
    " casa",
    "CASA",
    "chá",
    "jogo",
    "solo",
    "novo",
    " ",
    "",
    "nan",
    None,
]
PRICES = [
    "10",
    "10",
    "20",
    "20",
    "30",
    "0.01",
    "1.00",
    "100",
    "100.01",
    "5000",
    "0",
    "-10",
    "-30",
]
RAW_PRICES = PRICES + [
    " 1.5 ",
    "1e2",
    "2.005",
    "+.5",
    "7.",
    "0.004",
    "1,5",
    "$3",
    "inf",
    "1e30",
]
TIMES = [
    datetime(2016, 12, 31, 23, 59, 59, 999999),
    datetime(2017, 1, 1),
    datetime(2017, 6, 30, 23, 59, 59),
    datetime(2017, 7, 1),
    datetime(2017, 10, 15, 0, 30),
    datetime(2017, 12, 31, 23, 59, 59, 500000),
    datetime(2018, 1, 1),
    datetime(2019, 2, 3),
    None,
]
RAW_TIMES = [
    "2017-10-15 00:30:00",
    "2017-03-04T05:06:07",
    "2017-05-06",
    f"{WIDE_SPACE}2017-07-01 00:00:00 ",
    "2017-02-30 00:00:00",
    "2017-01-01 24:00:00",
    "2017-1-2",
    "2017",
    "NaN",
    None,
]


def write_messy_dataset(output_dir, seed, size=400):
    """Write all tables to Parquet, with ``size`` orders plus duplicates, and return the path."""
    for name, rows in _MessyDataGenerator(seed, size).all().items():
        fields = [column.split() for column in SCHEMAS[name].split(", ")]
        schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class _MessyDataGenerator:
    def __init__(self, seed, size):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.size = size

    def all(self):
        return {
            "shop_customers": self.rows(0.3, self.customer),
            "shop_orders": self.rows(1, self.order),
            "shop_order_items": self.rows(2, self.item),
            "shop_products": self.rows(
                0.15, lambda: (self.id("p"), self.pick(CATEGORIES))
            ),
            "raw_customers": self.numbered(self.rows(1, self.raw_customer)),
            "raw_orders": self.numbered(self.rows(1, self.raw_order)),
            "raw_order_items": self.numbered(self.rows(1, self.raw_item)),
            "raw_products": self.numbered(self.rows(0.15, self.raw_product)),
            "category_translation": self.translations(),
            "order_changes": self.numbered(self.rows(1.5, self.message)),
            "inbox_lines": self.inbox(),
        }

    def rows(self, scale_factor, make_row):
        rows = [make_row() for _ in range(int(self.size * scale_factor))]
        return rows + self.random.sample(rows, len(rows) // 10)

    def numbered(self, rows):
        row_ids = self.random.sample(range(-10, 10 * len(rows)), len(rows))
        return [(row_id, *row) for row_id, row in zip(row_ids, rows)]

    def id(self, prefix):
        random_value = self.random.random()
        if random_value < 0.08:
            return self.pick(EDGE_CASE_IDS)
        if random_value < 0.12:
            return f"{prefix}0"
        cardinality_ratio = {"c": 0.25, "o": 0.8, "p": 0.1, "k": 0.9}[prefix]
        return (
            f"{prefix}{self.random.randrange(int(self.size * cardinality_ratio) + 1)}"
        )

    def time(self):
        if self.random.random() < 0.2:
            return self.pick(TIMES)
        return datetime(2016, 10, 1) + timedelta(hours=self.random.randrange(24 * 550))

    def customer(self):
        return self.id("c"), self.pick(CITIES), self.pick(STATES)

    def order(self):
        return self.id("o"), self.id("c"), self.time(), self.pick(STATUSES)

    def item(self):
        price = self.pick([*map(Decimal, PRICES), None, None])
        return self.id("o"), self.pick([1, 1, 2, 3, None]), self.id("p"), price

    def raw_customer(self):
        return self.id("k"), self.id("c"), "01234", self.pick(CITIES), self.pick(STATES)

    def raw_order(self):
        timestamp = self.pick(
            [self.pick(RAW_TIMES), str(self.time()), str(self.time())]
        )
        return (
            self.id("o"),
            self.id("k"),
            self.pick([*STATUSES, " delivered\t"]),
            timestamp,
        )

    def raw_item(self):
        position = self.pick(["1", " 2", "+3", "1.0", "1b", "99999999999", None])
        return (
            self.id("o"),
            position,
            self.id("p"),
            self.pick([*RAW_PRICES, "", None]),
            "4.00",
        )

    def raw_product(self):
        measurements = [
            self.pick(["10", "25", " 300 ", "0", "?", "1e999", None]) for _ in range(4)
        ]
        return self.id("p"), self.pick(RAW_CATEGORIES), *measurements

    def translations(self):
        rows = [("casa", "home"), ("casa ", " house"), ("chá", "tea"), ("chá", "tea")]
        rows += [
            ("jogo", None),
            ("jogo", "game"),
            ("solo", "NA"),
            (None, "none"),
            (" ", "blank"),
        ]
        return rows if self.size else []

    def message(self):
        changed_at = datetime(2017, 9, 1) + timedelta(
            days=5 * self.random.randrange(14)
        )
        delay = timedelta(
            hours=self.pick([-1, 1, 72, 72, 500]), seconds=self.pick([0, 1])
        )
        return *self.order(), self.pick(9 * [changed_at] + [None]), changed_at + delay

    def inbox(self):
        customer_cols = [
            "customer_id",
            "customer_unique_id",
            "zip",
            "customer_city",
            "customer_state",
        ]
        item_cols = [
            "order_id",
            "order_item_id",
            "product_id",
            "price",
            "freight_value",
        ]
        sources = [
            ("customers", customer_cols, self.raw_customer),
            ("order_items", item_cols, self.raw_item),
        ]
        lines = []
        for source, columns, make_row in sources if self.size else []:
            headers = {
                f"{source}/plain.csv": ",".join(columns),
                f"{source}/_é 100%=[x].csv": MARK
                + ",".join(f'"{column}"' for column in columns),
                f"{source}/deep/twice.csv": ",".join(
                    [*columns, columns[3], '"a,""b"""']
                ),
                f"{source}/reversed.csv": ",".join(reversed(columns)),
                f"{source}/misnamed.csv": ",".join(columns).replace("_id", "_ID"),
                f"other/{source}.csv": "one,two",
            }
            lines.append((f"{source}/header_only.csv", 5, ",".join(columns)))
            for path, header in headers.items():
                texts = [
                    header,
                    *(self.line(make_row()) for _ in range(self.size // 10)),
                    header,
                ]
                lines += [(path, 3 * i - 4, text) for i, text in enumerate(texts)]
        self.random.shuffle(lines)
        return lines

    def line(self, row):
        fields = [(field or "").replace("\n", " ") for field in row]
        quoted = ['"' + field.replace('"', '""') + '"' for field in fields]
        intact = [",".join(fields), ",".join(quoted)]
        malformed = [
            "",
            " ",
            ",".join(quoted[:2]),
            intact[1] + ",,,",
            intact[1][:-1],
            intact[1] + "x",
        ]
        return self.pick(6 * intact + malformed)
