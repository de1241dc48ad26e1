"""Validation rules for the fuel network's tables."""

from datetime import date

from tallyhouse.functions.dates import utc_midnight
from tallyhouse.operators.rules import (
    Rule,
    at_least,
    in_order,
    like,
    one_of,
    matches,
    max_length,
    not_negative,
    positive,
    required,
)

# Allowed values for sale, station and employee columns.
PAYMENT_METHODS = ("Cash", "Card", "Mobile", "Loyalty")
STATION_STATUSES = ("Active", "Inactive", "Under Maintenance")
ROLES = ("Cashier", "Manager", "Technician", "Security", "Supervisor")

# Contact formats and maximum column lengths.
EMAIL_PATTERN = "%@%.%"
PHONE_PATTERN = "+%"
CARD_REGEX = "LCD-[0-9]{10}"
NAME_LENGTH = 80
EMAIL_LENGTH = 150
PHONE_LENGTH = 20
CARD_LENGTH = 20


def since_ledger_start(field: str) -> Rule:
    """Require `field` to be on or after the ledger start, 2026-01-01 UTC."""
    return at_least(field, utc_midnight("2026-01-01")).named("from_2026")


def since_founding(field: str) -> Rule:
    """Require `field` to be on or after the company's founding date, 2000-01-01."""
    return at_least(field, date(2000, 1, 1)).named("from_2000")


PHONE_RULES = [like("phone", PHONE_PATTERN), max_length("phone", PHONE_LENGTH)]
CARD_RULES = [
    matches("loyalty_card_number", CARD_REGEX),
    max_length("loyalty_card_number", CARD_LENGTH),
]
CONTACT = [
    max_length("first_name", NAME_LENGTH),
    max_length("last_name", NAME_LENGTH),
    like("email", EMAIL_PATTERN),
    max_length("email", EMAIL_LENGTH),
    *PHONE_RULES,
]

STATION_RULES = [
    *required("station_name", "address", "city", "opened_date"),
    since_founding("opened_date"),
    one_of("station_status", STATION_STATUSES),
    like("phone", PHONE_PATTERN),
]
TANK_RULES = [
    *required("tank_capacity_l"),
    positive("tank_capacity_l"),
    not_negative("stock_l"),
    in_order("stock_l", "tank_capacity_l").named("stock_within_capacity"),
]
EMPLOYEE_RULES = [
    *required("first_name", "last_name", "hire_date", "salary"),
    not_negative("salary"),
    since_founding("hire_date"),
    like("email", EMAIL_PATTERN),
    like("phone", PHONE_PATTERN),
]
CUSTOMER_RULES = [
    *required("first_name", "last_name"),
    since_ledger_start("registered_at"),
    *CONTACT,
    *CARD_RULES,
]
SUPPLIER_RULES = [
    like("contact_phone", PHONE_PATTERN),
    like("contact_email", EMAIL_PATTERN),
]
PRICE_RULES = [
    *required("regular_price", "effective_from"),
    positive("regular_price"),
    positive("discounted_price"),
    in_order("discounted_price", "regular_price", strictly=True).named(
        "discount_below_regular"
    ),
    since_ledger_start("effective_from"),
]
DELIVERY_RULES = [
    *required("supplier_name", "delivery_date"),
    since_ledger_start("delivery_date"),
]
DELIVERY_LINE_RULES = [
    *required("quantity_l", "unit_cost"),
    positive("quantity_l"),
    positive("unit_cost"),
]
SALE_RULES = [
    *required("quantity_l", "price_per_litre", "sale_timestamp", "payment_method"),
    positive("quantity_l"),
    positive("price_per_litre"),
    since_ledger_start("sale_timestamp"),
    one_of("payment_method", PAYMENT_METHODS),
]
