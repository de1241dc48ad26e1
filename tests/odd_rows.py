"""Generate small input tables in which nearly every row is an edge case.

All values, including password hashes and contact details, are synthetic. Each field is sampled
from a small pool of boundary values, so ties, duplicates, case variants and orphaned foreign keys
are common. Every nullable field is sometimes null, including arrays, array elements and whole
structs. Feeds contain redelivered rows, and some sales are duplicated under a new ID.
"""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

from pyspark.sql.types import ArrayType, DecimalType, StructType

from tallyhouse.sources.schemas import FEED_SCHEMAS, INPUT_SCHEMAS, id_column
from tests.support import utc

ROW_COUNTS = {
    "outlets": 14,
    "staff": 70,
    "patrons": 24,
    "fuel_sales": 400,
    "films": 30,
    "inventory": 260,
    "rentals": 420,
    "payments": 520,
    "fuel_prices": 300,
    "deliveries": 160,
    "app_requests": 2400,
    "applications": 360,
    "customer": 30,
    "part": 10,
    "nation": 6,
    "region": 3,
    "orders": 500,
    "lineitem": 1500,
    "film_edits": 300,
}
NON_NULLABLE_COLUMNS = {
    "outlets": "kind address city",
    "staff": "outlet_id first_name last_name is_active",
    "patrons": "first_name last_name is_active registered_at",
    "fuel_sales": """station_id fuel_type_name employee_id sale_timestamp quantity_l price_per_litre
        payment_method""",
    "films": "title language_name rental_duration rental_rate replacement_cost",
    "inventory": "film_id store_id last_update",
    "rentals": "rental_date inventory_id customer_id staff_id last_update",
    "payments": "customer_id staff_id rental_id amount payment_date",
    "fuel_prices": "received_at",
    "deliveries": "received_at",
    "app_requests": "received_at kind",
}
NULL_FRACTION = 0.06


def _generate_ids(table):
    """Return non-contiguous IDs for a table, some exceeding 32 bits where the type allows."""
    is_bigint = table not in ("nation", "region")
    return [
        3 * n + (2**33 if is_bigint and n % 4 == 3 else 0)
        for n in range(1, ROW_COUNTS[table] + 1)
    ]


def _generate_foreign_keys(table, hot=1):
    """Return skewed foreign keys: about a third are the first `hot` IDs, and some are orphans."""
    ids = _generate_ids(table)
    return ids + ids[:hot] * (len(ids) // (2 * hot)) + [1] * (1 + len(ids) // 20)


def _generate_boundary_timestamps(*boundaries):
    microsecond = timedelta(microseconds=1)
    return [
        utc(boundary) + offset * microsecond
        for boundary in boundaries
        for offset in (-1, 0, 0, 1)
    ]


_FIRST_NAMES = ["Ana", "ANA", "Ana", "Éva", "éva", "Bo", "Bo ", "Jo_Ann", ""]
_FIRST_NAMES += ["x" * 80, "é" * 81, "y" * 101]
_LAST_NAMES = ["Žak", "žak", "ŽAK", "Lund", "Lund", ""]
_EMAILS = [
    "a@b.example",
    "A@B.example",
    "é@c.example",
    "É@C.example",
    "@.",
    "a.b@c",
    "",
    "  ",
]
_EMAILS += [f"p{n}@d.example" for n in range(12)] + [
    "e" * 146 + "@b.cd",
    "e" * 251 + "@b.cd",
]
_PHONES = [f"+{n}" for n in range(16)]
_PHONES += ["+", " +1", "555", "", " ", "+" + "1" * 20, "+" + "2" * 30]
_CARDS = [f"LCD-{n:010}" for n in range(24)] + [
    "LCD-0000000001\n",
    "lcd-0000000002",
    "LCD-12",
    "",
]
_STATIONS = ["Nørd", "NØRD", "Süd", "süd", "East", "East ", "West"]
_FUELS = ["Diesel", "DIESEL", "Diesel", "Gås", "gås", "Petrol", "Petrol "]
_TITLES = ["Love", "LOVE", "Glove Élan", "love\nletter", " Love"]
_TITLES += ["Zed", "zed ", "Éa", "Fern", "Moss"]
_CITIES = ["Åby", "ÅBY", "Åby ", "Ost"]
_COUNTRIES = ["Veldoria", "veldoria", "Zanmeré", "Zanmere", "Ostrany Isles"]
_FUEL_TIMES = _generate_boundary_timestamps(
    "2026-01-01", "2026-02-15", "2026-04-01", "2026-05-31 12:00", "2026-07-01"
)
_RENTAL_TIMES = _generate_boundary_timestamps(
    "2017-01-01", "2017-04-01", "2017-04-01 00:30", "2017-07-01", "2018-01-01"
)
_APPLICATION_TIMES = [
    utc("1900-01-01"),
    *_generate_boundary_timestamps("2000-01-01", "2024-03-01", "2025-07-01"),
]
_DAYS = [
    date(1999, 12, 31),
    date(2000, 1, 1),
    date(2000, 1, 2),
    date(2026, 1, 1),
    date(2026, 1, 2),
]
_DAYS += [date(2025, month, day) for month in (2, 11) for day in (1, 2, 3, 20)]
_AMOUNTS = ["-0.01", "0", "0.01", "100", "100", "2500.50", "900"]
_PRICES = ["-1", "0", "0.005", "1.005", "2.45", "2.45", "2.451"]
_NEW_TITLES = ["", "  ", "Néw", "NÉW", " Néw ", *(f"Part {n}" for n in range(5))]
_NEW_VALUES = [
    *(
        "41.5",
        " +7 ",
        "0.0005",
        "0.00049",
        "-0",
        "-3",
        "999.9994",
        "999.9995",
        "99999.9995",
    ),
    *(
        "-100000",
        "9" * 45,
        "0" * 45 + "2",
        "1." + "4" * 45,
        "1e3",
        ".5",
        "5.",
        "1,5",
        "5\n",
        "٥",
    ),
    "Cash",
    "cash",
    "Cash ",
    "Loyalty",
    "",
    "NaN",
    "2026",
    "2026-03-01",
    "2026-03-01T10:00:00",
    *("2026-03-01 10:00:00", " 2026-01-01 04:00:00+04 ", "2026-01-01 03:59:59+04"),
    *("2025-12-31 23:45:00-00:30", "2026-02-30 10:00:00", "2026-03-01 24:00:00"),
    *("2026-03-01 10:00:60", "2026-03-01 10:00:00 +04", "2026-03-01 10:00:00+04:75"),
    *("0000-01-01 00:00:00", "2026-03-01 10:00:00Z"),
]
_REQUEST_KIND_WEIGHTS = {
    "sale": 120,
    "sale_fix": 120,
    "station": 24,
    "hire": 24,
    "signup": 24,
    "profile": 6,
    "catalog": 16,
    "new_film": 16,
    "checkout": 60,
    "return": 60,
    "erase": 1,
    "access": 9,
}

# Candidate values per field, keyed by 'table.field' when table-specific, otherwise by field name.
VALUE_POOLS = {
    "outlet_id station_id store_id": _generate_foreign_keys("outlets"),
    "staff_id employee_id": _generate_foreign_keys("staff"),
    "customer_id": _generate_foreign_keys("patrons", hot=3),
    "sale_id": _generate_foreign_keys("fuel_sales"),
    "film_id": _generate_foreign_keys("films"),
    "inventory_id": _generate_foreign_keys("inventory"),
    "rental_id": _generate_foreign_keys("rentals", hot=20),
    "outlets.kind": ["station", "station", "station", "store"],
    "app_requests.kind": [
        kind for kind, weight in _REQUEST_KIND_WEIGHTS.items() for _ in range(weight)
    ],
    "outlets.station_name": _STATIONS,
    "station_name": [*_STATIONS, "Neu", "NEU", "Far"],
    "outlets.region_name": ["Höhe", "HÖHE", "Vale"],
    "region_name": ["höhe", "Vale", "VALE", "Atlantis"],
    "outlets.fuel_type_name": _FUELS,
    "fuel_type_name": [*_FUELS, "Kerosene"],
    "address summary notes username job_position meeting_link c_name": [
        "one",
        "two",
        "",
    ],
    "address2": ["", "  ", " Unit 2 ", "\tB"],
    "city city_name preferred_city": _CITIES,
    "country country_name preferred_country supplier_country": _COUNTRIES,
    "first_name employee_first customer_first": _FIRST_NAMES,
    "last_name employee_last customer_last": _LAST_NAMES,
    "app_requests.last_name": [*_LAST_NAMES, "Novel", "NOVEL"],
    "email supplier_email rep_email": _EMAILS,
    "phone supplier_phone": _PHONES,
    "loyalty_card_number": _CARDS,
    "password_hash": ["ab" * 20, "AB" * 20, "cd" * 20 + "\n", "g" * 40, "G" * 40, ""]
    + [f"{n:040x}" for n in range(9)]
    + [f"salted${n}" for n in range(30)],
    "principal_name": [
        "client_ana_žak",
        "CLIENT_Ana_ŽAK",
        "x_ana_lund_y",
        "client_éva_lund",
        "client_bo _žak",
        "client_jo_ann_lund",
        "client_ana",
        "client",
        "",
        "client_no_body",
    ],
    "station_status": ["Active", "Inactive", "Under Maintenance", "active"],
    "role_name": ["Cashier", "cashier", "MANAGER", "Security", "Janitor"],
    "payment_method": ["Cash", "Card", "Mobile", "Loyalty", "cash"],
    "is_active": [True, True, False],
    "is_current": [False, False, True],
    "tank_capacity_l": ["-1", "0", "60", "60", "100", "100", "5000"],
    "stock_l": ["-0.01", "0", "10", "60", "60.01"],
    "quantity_l": ["-2", "0", "0.5", "1", "3", "10", "10", "33.33", "60"],
    "price_per_litre regular_price unit_cost": _PRICES,
    "discounted_price": [None, None, None, "0", "1.005", "2.45"],
    "salary salary_min salary_max salary_agreed placement_fee price": _AMOUNTS,
    "amount": ["-1.99", "0", "1.99", "1.99", "999.99"],
    "rental_rate replacement_cost": ["0.99", "1", "1.01", "99.99"],
    "sale_timestamp effective_from delivery_date registered_at received_at": _FUEL_TIMES,
    "rental_date return_date payment_date last_update": _RENTAL_TIMES,
    "applied_at posted_at closed_at changed_at scheduled_at active_from active_to": _APPLICATION_TIMES,
    "opened_date hire_date date_of_birth acquired_date start_date end_date": _DAYS,
    "reference_no": ["", "wb-1", *(f"WB-{n}" for n in range(90))],
    "supplier_name employer_name company_name": ["Öl AG", "öl ag", "Öl AG ", "Tank Co"],
    "column_name": ["quantity_l", "price_per_litre", "sale_timestamp", "payment_method"]
    * 3
    + ["Quantity_L", "total_amount"],
    "new_value": _NEW_VALUES,
    "films.title": _TITLES,
    "title film_title": _TITLES + _NEW_TITLES,
    "description": [
        "The well-known CAFÉ, 2nd_take ½ x² ٣",
        "a an and",
        "",
        "Über über ÜBER",
    ],
    "films.language_name": ["Élvish", "Élvish   ", " Orcish"],
    "language_name": [
        "élvish",
        "ÉLVISH",
        "Élvish ",
        "Orcish",
        " orcish",
        "klingon",
        "Entish",
        " ",
    ],
    "release_year": [
        1900,
        1901,
        1999,
        2014,
        2015,
        2016,
        2017,
        2017,
        2019,
        2020,
        2155,
        2156,
    ],
    "rental_duration length_min": [0, 3, 90],
    "rating": ["G", "PG", "PG-13", "R", "NC-17", "pg"],
    "films.categories": [
        "Animation",
        "ANIMATION",
        "Drama",
        "drama",
        "Drama ",
        "Travel",
        "Épic",
    ],
    "categories": ["animation", "DRAMA", "Travel", "épic", "Unheard"],
    "actor_id": [1, 2, 3, 4, 2**33],
    "job_title": ["Clerk", "CLERK", "Chéf"],
    "skill_name": [
        "Ledger Planning",
        "LEDGER PLANNING",
        "Freight Planning",
        "Freight Planning ",
    ],
    "service_name": ["Résumé", "RÉSUMÉ", *(f"Coaching {n}" for n in range(150))],
    "category": ["technical", "soft", "other", "Technical"],
    "proficiency_level": ["beginner"] * 6
    + ["intermediate", "advanced", "expert", "Expert"],
    "status": [
        "submitted",
        "review",
        "approved",
        "rejected",
        "assigned",
        "cancelled",
        "Review",
    ],
    "employment_type": [
        "full_time",
        "part_time",
        "contract",
        "internship",
        "Full Time",
    ],
    "work_mode": ["on_site", "remote", "hybrid", "field"],
    "interview_type": ["phone", "video", "final", "Phone"],
    "outcome": ["passed", "failed", "no_show", "pending", "ok"],
    "l_orderkey": _generate_foreign_keys("orders"),
    "l_partkey": _generate_foreign_keys("part"),
    "l_extendedprice": [
        math.nan,
        math.inf,
        -1500.5,
        0.0,
        0.125,
        2.675,
        0.5,
        1234.5,
        1234.5,
    ],
    "o_custkey": _generate_foreign_keys("customer"),
    "o_orderpriority": ["1-URGENT", "1-urgent", "5-LOW"],
    "o_orderdate": [datetime(year, 1, 1) for year in range(1998, 2003)]
    + [datetime(2000, month, 29, 23, 59, 59) for month in (2, 3, 4, 9, 12)],
    "c_nationkey": _generate_foreign_keys("nation"),
    "p_name": ["bolt", "Bolt", "nut", None],
    "p_type": ["PROMO", "PROMO", "promo", None],
}
_POOL_BY_FIELD = {
    field: pool for fields, pool in VALUE_POOLS.items() for field in fields.split()
}


def _sample_value(rng, table, field, data_type, nullable=True):
    if nullable and rng.random() < NULL_FRACTION:
        return None
    if isinstance(data_type, StructType):
        return {
            child.name: _sample_value(rng, table, child.name, child.dataType)
            for child in data_type
        }
    if isinstance(data_type, ArrayType):
        length = rng.randrange(5)
        return [
            _sample_value(rng, table, field, data_type.elementType)
            for _ in range(length)
        ]
    value = rng.choice(_POOL_BY_FIELD.get(f"{table}.{field}") or _POOL_BY_FIELD[field])
    return Decimal(value) if isinstance(data_type, DecimalType) and value else value


def _table(rng, table):
    non_nullable = NON_NULLABLE_COLUMNS.get(table, "l_orderkey").split()
    primary_key = None if table == "lineitem" else id_column(table)
    schema = StructType.fromDDL(INPUT_SCHEMAS[table])
    rows = [
        {
            field.name: (
                row_id
                if field.name == primary_key
                else _sample_value(
                    rng,
                    table,
                    field.name,
                    field.dataType,
                    field.name not in non_nullable,
                )
            )
            for field in schema
        }
        for row_id in _generate_ids(table)
    ]
    if table in FEED_SCHEMAS:
        rows += rng.choices(rows, k=len(rows) // 8)
    if table == "fuel_sales":
        for row in rows[-60:]:
            row |= rng.choice(rows[:40]) | {"sale_id": row["sale_id"]}
    if table == "applications":
        rows.append({"intake_id": 2})
    if table == "films":
        for row, (year, rate) in zip(
            rows, product((2016, 2017, 2019, 2020), ("1", "1.01"))
        ):
            row |= {"release_year": year, "rental_rate": Decimal(rate)}
            row["categories"] = [*(row["categories"] or []), "animation"]
    rng.shuffle(rows)
    return rows


def generate_edge_case_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    regions = list(zip(_generate_ids("region"), ("ASIA", "AMERICA", "EUROPE")))
    return {
        name: _table(rng, name)
        for name in ROW_COUNTS
        if name not in ("nation", "region")
    } | {
        "region": [{"r_regionkey": key, "r_name": name} for key, name in regions],
        "nation": [
            {"n_nationkey": key, "n_regionkey": regions[index % len(regions)][0]}
            for index, key in enumerate(_generate_ids("nation"))
        ],
    }
