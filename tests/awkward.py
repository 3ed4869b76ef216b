"""Generate small source exports with edge cases in nearly every row and frequent key collisions.

All data is synthetic, including the email addresses and the deliberately corrupted text.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tillhouse.sources.schemas import SOURCE_TABLES, SourceTable

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "a||b",
    "a",
    "b||",
    'say "hi"',
    '"',
    '""',
    "x,y",
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\ronly",
    "crlf\r\nend\r\n",
    "\ttab",
    "#comment",
    "null",
    "\\N",
    "nul\0byte",
    "\0",
    "\ufeffmark",
    "café",
    "cafe\u0301",
    "İß漢😀",
]
INVALID_DATES = [
    None,
    "",
    "n/a",
    "1/9/2026",
    "31/02/2026",
    "2026-02-29",
    "2026-03-01T10:00:00",
    "2026-03-01 ",
    " 2026-03-01",
    "2026-03-01\n",
    "2026-03-01 24:00:00",
    "2026-03-01 23:59:60",
    "2026-03-01 10:00",
    "2026-03-01 10:00:00.5",
    "01/03/2026 10:00:00",
    "0000-01-01",
    "+2026-03-01",
    "２０２６-03-01",
]
# Sentinel dates, a date in the Julian-Gregorian cutover gap, and a time in the DST gap of some time zones.
_EDGE_CASE_DATES = [
    "1970-01-01",
    "31/12/2099",
    "0001-01-01",
    "9999-12-31 23:59:59",
    "1582-10-10",
    "2026-03-08 02:30:00",
]
_SNAPSHOT_DATES = [
    date(2025, 3, 1),
    date(2025, 9, 1),
    date(2025, 12, 31),
    *(date(2026, month, 1) for month in (1, 6, 9)),
]
# Dates at or near the cutoffs used by the jobs.
_BOUNDARY_DATES = [
    date(2025, 3, 1),
    date(2025, 8, 5),
    date(2026, 3, 1),
    *(date(2026, month, 1) for month in (5, 6, 7, 8, 9)),
]
_REGIONS = ["north", None, "south"]
_EXTREME_IDS = [0, -1, 2**63 - 1, -(2**63)]
_MONEY = [
    "0.00",
    "0.01",
    "0.50",
    "1.00",
    "2.00",
    "9.99",
    "10.00",
    "10.00",
    "25.00",
    "-1.00",
    "9999999999.99",
]
_DISCOUNTS = [
    "0.00",
    "0.00",
    "0.00",
    "0.01",
    "0.10",
    "0.11",
    "0.20",
    "0.30",
    "0.31",
    "1.00",
    "1.50",
    "-0.10",
]
_NUMBER_FIELDS = ["7", "-7", '"7"', "1.5", "1.234", "1.", "+1", " 1", "9" * 19]
_CSV_FIELDS = ["", '""', *_NUMBER_FIELDS, "x", '"a,""b"', 'a"b', '"open', "\r"]


class _EdgeCaseGenerator(random.Random):
    def mostly(self, typical_values, edge_cases=(None,), share=0.15):
        return self.choice(edge_cases if self.random() < share else typical_values)

    def day(self) -> date:
        return self.choice(_BOUNDARY_DATES) + timedelta(
            self.choice([-29, -28, -2, -1, 0, 0, 1, 2, 5, 27, 28])
        )

    def date_text(self, day: date) -> str | None:
        formatted_dates = [
            f"{day}",
            f"{day:%d/%m/%Y}",
            f"{day} 00:00:00",
            f"{day} 01:00:00",
            f"{day} 23:00:00",
        ]
        return self.mostly(formatted_dates, INVALID_DATES + _EDGE_CASE_DATES)

    def money(self, values=_MONEY) -> Decimal | None:
        return self.mostly([Decimal(value) for value in values], share=0.05)

    def code(self, *codes: str) -> str | None:
        return self.mostly(
            codes,
            [None, "", codes[0].upper(), f" {codes[-1]} ", f"{codes[0]}\t", "ONLİNE"],
            0.25,
        )

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 6)
        self.shuffle(rows)
        return rows

    def snapshots(self, keys: list[int], make_version) -> list[tuple]:
        rows = []
        versions_by_key = {
            key: [make_version() for _ in range(3)] for key in [*keys, None]
        }
        for snapshot_date in _SNAPSHOT_DATES:
            for key, versions in versions_by_key.items():
                for _ in range(self.choice([0, 0, 1, 1, 1, 2, 3])):
                    updated_date = self.choice(
                        [snapshot_date, snapshot_date - timedelta(30), self.day()]
                    )
                    rows.append(
                        (
                            key,
                            *self.choice(versions),
                            self.date_text(updated_date),
                            snapshot_date,
                        )
                    )
        self.shuffle(rows)
        return [(*row[:-1], row_id, row[-1]) for row_id, row in enumerate(rows)]

    def csv_file(self, table: SourceTable) -> str | None:
        header = list(table.columns)
        variants = [
            header[::-1],
            header[1:],
            [*header, "till_id"],
            [*header, header[0]],
            [c.upper() for c in header],
            [""],
        ]
        header = self.mostly([header], variants, 0.35)

        def make_field(column: str) -> str:
            if column in table.date_columns:
                return self.choice(
                    ["2026-03-01", '"2026-03-02"', self.date_text(self.day()) or ""]
                )
            return self.mostly([str(self.randrange(50))], _CSV_FIELDS, 0.12)

        def make_record() -> str:
            return ",".join(
                map(make_field, self.mostly([header], [[], header[1:], header * 2]))
            )

        records = [make_record() for _ in range(self.randrange(6))]
        line_ending = self.choice(["\n", "\r\n"])
        prefix = self.mostly([""], ["\ufeff"])
        suffix = self.mostly(["", line_ending], ["\r"])
        text = prefix + line_ending.join([",".join(header), *records]) + suffix
        return self.mostly([text], [None, "", "\n\r\n", "\ufeff"], 0.1)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows by table name. Only the key constraints of the source exports are guaranteed to hold."""
    gen = _EdgeCaseGenerator(seed)
    customer_ids = [*range(1, 25), *_EXTREME_IDS]
    product_ids = [*range(1, 14), *_EXTREME_IDS]
    store_ids = [1, 2, 3, 4, 5]
    emails = [f"{name}@shop.example" for name in ("a", " A", "b", "c", *range(60))]

    def make_customer() -> tuple:
        email = gen.mostly(
            emails, [None, "", " ", "none@till.invalid", "NONE@till.invalid"], 0.6
        )
        names = (gen.choice(EDGE_CASE_TEXTS), gen.choice(EDGE_CASE_TEXTS))
        return (*names, email, gen.date_text(gen.day()), gen.code("gold", "silver"))

    def make_product() -> tuple:
        return gen.choice(EDGE_CASE_TEXTS), gen.mostly(["games", "garden"]), gen.money()

    def make_order(order_date: date) -> tuple:
        foreign_keys = (
            gen.mostly([1] * 9 + customer_ids, [None, 999]),
            gen.mostly(store_ids[:4], [None, 999]),
        )
        ordered_at = gen.date_text(order_date)
        status = gen.code("completed", "completed", "cancelled")
        return (*foreign_keys, ordered_at, status, gen.code("in_store", "online"))

    def make_load_date(order_date: date) -> date:
        return order_date + timedelta(
            gen.choice([-1, 0, 1, 1, 1, 1, 2, 7, 8, 14, 15, 16, 70])
        )

    order_dates = {order_id: gen.day() for order_id in [*range(1, 120), *_EXTREME_IDS]}

    def pick_parent_order() -> tuple[int | None, date]:
        order_id = gen.mostly([7] * 15 + list(order_dates), [None, 999, 998], 0.1)
        return order_id, order_dates.get(order_id) or gen.day()

    order_items = []
    payments = []
    returns = []
    changes = []
    for item_id in range(1100):
        order_id, order_date = pick_parent_order()
        product_id = gen.mostly([1, 2, 3, 4] * 8 + product_ids, [None, 999], 0.05)
        quantity = gen.mostly([1, 1, 2, 3], [None, 0, -1, 2**31 - 1, -(2**31)], 0.06)
        order_items.append(
            (
                item_id,
                order_id,
                product_id,
                quantity,
                gen.money(),
                gen.money(_DISCOUNTS),
                make_load_date(order_date),
            )
        )
    for payment_id in gen.sample(range(-50, 500), 160):
        order_id, order_date = pick_parent_order()
        payment_date = order_date + timedelta(gen.choice([-1, 0, 0, 1, 3, 4]))
        timestamps = (
            gen.date_text(payment_date),
            gen.date_text(payment_date + timedelta(gen.choice([-2, 0, 0, 1, 5, 6]))),
        )
        payments.append(
            (
                payment_id,
                order_id,
                *timestamps,
                gen.money(),
                gen.code("card", "wallet"),
                make_load_date(order_date),
            )
        )
    for return_id in range(70):
        order_id, order_date = pick_parent_order()
        returned_at = gen.date_text(
            order_date + timedelta(gen.choice([-1, 0, 3, 3, 10]))
        )
        returns.append(
            (
                return_id,
                order_id,
                returned_at,
                gen.money(),
                gen.mostly(["faulty"], EDGE_CASE_TEXTS, 0.6),
                make_load_date(order_date),
            )
        )
    for change_id in gen.sample(range(-100_000, 200_000), 140):
        order_id, order_date = pick_parent_order()
        changes.append((change_id, order_id, *make_order(order_date), gen.day()))

    uploads = []
    for drop_id in range(14):
        for table in SOURCE_TABLES:
            for _ in range(gen.choice([0, 1, 1, 1, 1, 2])):
                file_name = gen.mostly(
                    [table.file_name],
                    [table.file_name.upper()],
                    1 if drop_id == 0 else 0.05,
                )
                landed_at = datetime.combine(
                    gen.day(), datetime.min.time()
                ) + timedelta(hours=gen.randrange(24))
                uploads.append(
                    (len(uploads), drop_id, file_name, landed_at, gen.csv_file(table))
                )
    return {
        "customers": gen.snapshots(customer_ids, make_customer),
        "products": gen.snapshots(product_ids, make_product),
        "stores": [
            (i, gen.choice(EDGE_CASE_TEXTS), _REGIONS[i % 3], gen.code("online"))
            for i in store_ids
        ],
        "orders": [
            (order_id, *make_order(order_date), make_load_date(order_date))
            for order_id, order_date in order_dates.items()
        ],
        "order_items": gen.with_copies(order_items),
        "payments": gen.with_copies(payments),
        "returns": gen.with_copies(returns),
        "order_changes": gen.with_copies(changes),
        "uploads": uploads,
    }
