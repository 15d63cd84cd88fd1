"""Test snapshot fixtures. All names, phone numbers and notes are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SYSTEM = 1000000000
ADMIN = 1000000001
ANONYMOUS = 1000000002

ID = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us")
DAY = pa.date32()
MONEY = pa.decimal128(12, 2)
DIOPTRE = pa.decimal128(4, 2)
EYE_TYPE = pa.struct({"sph": DIOPTRE, "cyl": DIOPTRE, "axis": pa.int32()})


def _schema(**columns: pa.DataType) -> pa.Schema:
    return pa.schema(columns)


SCHEMAS = {
    "franchise": _schema(id=ID, name=TEXT, type=TEXT, joined_on=DAY),
    "departments": _schema(
        id=ID, franchise=ID, department_type=TEXT, name=TEXT, city=TEXT
    ),
    "app_users": _schema(
        id=ID,
        department_id=ID,
        datasource=TEXT,
        can_login_without_certificate=pa.bool_(),
        full_name=TEXT,
        role_names=pa.list_(TEXT),
    ),
    "innersettings": _schema(name=TEXT, value=TEXT),
    "shop_clients": _schema(
        id=ID,
        franchise=ID,
        full_name=TEXT,
        phone=TEXT,
        city=TEXT,
        birth_date=DAY,
        bonus_balance=MONEY,
        tag_list=pa.list_(TEXT),
    ),
    "shop_orders": _schema(
        id=ID,
        department=ID,
        prescription_id=ID,
        client_id=ID,
        seller_id=ID,
        status=TEXT,
        total=MONEY,
        created_at=TIME,
        updated_at=TIME,
    ),
    "prescriptions": _schema(
        id=ID,
        order_id=ID,
        client_id=ID,
        right_eye=EYE_TYPE,
        left_eye=EYE_TYPE,
        note=TEXT,
        issued_at=TIME,
    ),
    "order_records": _schema(
        order_id=ID,
        kind=TEXT,
        user_id=ID,
        employee=ID,
        amount=MONEY,
        note=TEXT,
        created_at=TIME,
        synced_at=TIME,
    ),
    "stock_docs": _schema(
        id=ID,
        kind=TEXT,
        department=ID,
        order_id=ID,
        user_id=ID,
        note=TEXT,
        created_at=TIME,
    ),
    "stock_lines": _schema(
        doc_id=ID,
        kind=TEXT,
        dept_id=ID,
        user_id=ID,
        goods_id=ID,
        quantity=pa.int32(),
        price=MONEY,
        note=TEXT,
        created_at=TIME,
    ),
    "price_rules": _schema(
        id=ID, category=TEXT, brand=TEXT, price=MONEY, valid_from=DAY
    ),
    "price_grants": _schema(rule_id=ID, category=TEXT, franchise_type=TEXT),
}

Rows = Mapping[str, Sequence[tuple]]


def arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from tuples in schema order. Omitted trailing columns are null."""
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


class Snapshot:
    """A snapshot directory with a DuckDB view over each Parquet table."""

    def __init__(self, path: str):
        self.path = path
        self._duckdb = duckdb.connect()
        for table_path in Path(path).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            self._duckdb.sql(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )

    @classmethod
    def write(cls, directory: Path, tables: Rows) -> "Snapshot":
        """Write all twelve tables as Parquet. Tables missing from `tables` are written empty."""
        directory.mkdir(exist_ok=True)
        for name in SCHEMAS:
            pq.write_table(
                arrow_table(name, tables.get(name, ())), directory / f"{name}.parquet"
            )
        return cls(str(directory))

    def sql(self, statement: str) -> duckdb.DuckDBPyRelation:
        return self._duckdb.sql(statement)

    def rows(self, statement: str) -> list[tuple]:
        return self.sql(statement).fetchall()


def edge_case_rows() -> Rows:
    """Return hand-written rows that cover the edge cases.

    Velmora is franchise 1. Department 99 and ids from 900 up are dangling references.
    """
    return {
        "franchise": [
            (1, "Velmora", "gold"),
            (2, "Rival", "silver"),
            (3, "Supplier", "distributor"),
            (4, None, "gold"),
            (5, "Velmora", "silver"),
            (6, "Untyped", None),
        ],
        "departments": [
            (10, 5, "Офис"),
            (11, 1, "Магазин"),
            (12, 1, "Офис"),
            (20, 2, "Магазин"),
            (21, 2, None),
            (22, 2, "цех"),
            (30, 3, "Офис"),
            (31, 3, "Цех"),
            (40, None, "Магазин"),
            (41, 4, "Магазин"),
        ],
        "app_users": [(SYSTEM, 30), (ADMIN, 30), (1, 11), (2, 20), (3, 31), (4, None)],
        "innersettings": [
            ("hasFranchise", "true"),
            ("lightVersion1", None),
            ("other", "true"),
        ],
        "shop_clients": [(ANONYMOUS, 3), (7, 1), (8, 2), (9, None)],
        "shop_orders": [
            (100, 10, 500, 7, 1),
            (101, 20, 501, 8, 2),
            (102, None, None, ANONYMOUS),
            (103, 41),
            (104, 31),
            (105, 11, 501, 8, 2),
            (106, 99),
        ],
        "prescriptions": [(500, 100), (501, 101), (502, None)],
        "order_records": [
            (100, "orderscomments", 1),
            (100, "orderscomments", 1),
            (100, "orderscomments", 3),
            (100, "orderscomments", ADMIN),
            (100, "orderscomments", None),
            (100, "orderscomments", 900),
            (101, "orderscomments", 2),
            (None, "orderscomments", 2),
            (100, "services", None, 2),
        ],
        "stock_docs": [
            (60, "returns", 20, 100),
            (61, "returns", 10, 101),
            (70, "reevaluation"),
            (71, "reevaluation"),
            (72, "reevaluation"),
            (73, "reevaluation"),
            (80, "supplies", 11, None, 3),
        ],
        "stock_lines": [
            (60, "returnedgoods"),
            (61, "returnedgoods"),
            (70, "reevaluationgoods", 10),
            (70, "reevaluationgoods", 11),
            (71, "reevaluationgoods", 20),
            (72, "reevaluationgoods", 10),
            (72, "reevaluationgoods", 20),
        ],
        "price_rules": [*((n, "lenses") for n in range(1, 6)), (2, "glasses")],
        "price_grants": [
            (1, "lenses", "gold"),
            (2, "lenses", "silver"),
            (3, "lenses", "gold"),
            (3, "lenses", "silver"),
            (5, "lenses", None),
            (None, "lenses", "silver"),
        ],
    }


TENANT_NAMES = [
    "Velmora",
    "Rival",
    "velmora",
    "Velmora ",
    "",
    None,
    "Velmora",
    "a/b='%",
    "Цех",
    "007",
]
TYPES = ["gold", "silver", "bronze", "Gold", None]
CATEGORIES = ["accessories", "glasses", "lenses", "sunglasses", "Lenses"]
NOTES = [
    "",
    " ",
    "NULL",
    r"\N",
    "a\tb\r\nc",
    'say "so"',
    "back\\",
    r"\\n",
    "Привет",
    "x" * 5000,
]
RECORD_KINDS = [
    "orderscomments",
    "services",
    "orderspayments",
    "ordersframes",
    "returns",
]
DOCUMENT_KINDS = [
    "returns",
    "cancellations",
    "revisions",
    "reevaluation",
    "orderstosuppliers",
    "supplies",
]
LINE_KINDS = [
    "returnedgoods",
    "servicesreturns",
    "cancellationsgoods",
    "revisionslenses",
    "revisionsglasses",
    "orderstosuppliersgoods",
    "orderstosupplierscomments",
    *["reevaluationgoods"] * 3,
]


def generate_dirty_snapshot(seed: int, num_orders: int = 200) -> Rows:
    """Generate random rows that satisfy only primary key constraints; other columns may be dirty."""
    rng = random.Random(seed)
    choice = rng.choice

    def nullable(value):
        return None if rng.random() < 0.1 else value

    def random_fk(ids: Sequence[int], skew: float = 0.0):
        if rng.random() < skew:
            return ids[0]
        return nullable(choice(ids) if rng.random() < 0.9 else choice([-7, 2**62]))

    def random_amount():
        return nullable(Decimal(rng.randint(-500, 5000)) / 100)

    def random_timestamp():
        offset = timedelta(hours=rng.randint(-30, 30), microseconds=choice([0, 0, 1]))
        return nullable(choice([datetime(2023, 1, 1), datetime(2024, 7, 1)]) + offset)

    def random_eye():
        return nullable(
            {"sph": nullable(Decimal("-1.25")), "cyl": None, "axis": nullable(90)}
        )

    def random_text():
        return nullable(choice(NOTES))

    leap_day = date(2020, 2, 29)
    franchise_ids = range(len(TENANT_NAMES))
    department_ids = range(30)
    user_ids = [SYSTEM, ADMIN, *range(25)]
    client_ids = [ANONYMOUS, *range(num_orders // 2)]
    order_ids = range(num_orders)
    prescription_ids = range(num_orders * 3 // 4)
    document_ids = range(num_orders // 2)
    department_types = ["Офис", "Цех", "Магазин", "цех", "Офис "]
    cities = ["Москва", "москва", "Москва ", "Kaveldo"]
    setting_names = ["hasFranchise", "HasFranchise", None, "lightVersion1", "other"]

    def make_order_record():
        kind = choice(RECORD_KINDS)
        author_id = random_fk(user_ids, skew=0.3)
        return (
            random_fk(order_ids, skew=0.33),
            kind,
            author_id,
            random_fk(user_ids),
            random_amount(),
            random_text(),
            random_timestamp(),
            random_timestamp(),
        )

    def make_order(id_: int):
        foreign_keys = (
            random_fk(department_ids),
            random_fk(prescription_ids, 0.15),
            random_fk(client_ids, 0.3),
            random_fk(user_ids),
        )
        return (
            id_,
            *foreign_keys,
            nullable("issued"),
            random_amount(),
            random_timestamp(),
            random_timestamp(),
        )

    def make_client(id_: int):
        contact = (
            random_text(),
            nullable(f"+999 1{id_ % 3} 0000000"),
            nullable(choice(cities)),
        )
        return (
            id_,
            random_fk(franchise_ids),
            *contact,
            nullable(leap_day),
            random_amount(),
            nullable([None, "sms"]),
        )

    def make_stock_doc(id_: int):
        foreign_keys = (
            random_fk(department_ids),
            random_fk(order_ids),
            random_fk(user_ids),
        )
        return (
            id_,
            choice(DOCUMENT_KINDS),
            *foreign_keys,
            random_text(),
            random_timestamp(),
        )

    def make_stock_line():
        foreign_keys = (
            random_fk(department_ids),
            random_fk(user_ids),
            random_fk(range(40)),
        )
        kind = choice(LINE_KINDS)
        quantity = nullable(rng.randint(-2, 5))
        return (
            random_fk(document_ids, skew=0.33),
            kind,
            *foreign_keys,
            quantity,
            random_amount(),
            random_text(),
            random_timestamp(),
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 5)

    return {
        "franchise": [
            (n, TENANT_NAMES[n], choice(TYPES) if n else "gold", leap_day)
            for n in franchise_ids
        ],
        "departments": [
            (n, random_fk(franchise_ids, 0.2), nullable(choice(department_types)))
            for n in department_ids
        ],
        "app_users": [
            (
                n,
                random_fk(department_ids),
                nullable("main"),
                nullable(False),
                random_text(),
            )
            for n in user_ids
        ],
        "innersettings": with_duplicates(
            [(name, random_text()) for name in setting_names]
        ),
        "shop_clients": [make_client(n) for n in client_ids],
        "shop_orders": [make_order(n) for n in order_ids],
        "prescriptions": [
            (
                n,
                random_fk(order_ids),
                random_fk(client_ids),
                random_eye(),
                random_eye(),
                random_text(),
                random_timestamp(),
            )
            for n in prescription_ids
        ],
        "order_records": with_duplicates(
            [make_order_record() for _ in range(num_orders * 3)]
        ),
        "stock_docs": [make_stock_doc(n) for n in document_ids],
        "stock_lines": with_duplicates(
            [make_stock_line() for _ in range(num_orders * 4)]
        ),
        "price_rules": [
            (n, c, random_text(), random_amount(), nullable(leap_day))
            for c in CATEGORIES
            for n in range(12)
        ],
        "price_grants": with_duplicates(
            [
                (random_fk(range(14)), choice(CATEGORIES), choice([*TYPES, "platinum"]))
                for _ in range(110)
            ]
        ),
    }
