"""Data quality audits for rule violations and inconsistent records."""

from tallyhouse.plans.quality.consistency import (
    duplicate_customer_clusters,
    duplicate_sale_audit,
    rental_payment_reconciliation,
    unstocked_fuel_audit,
)
from tallyhouse.plans.quality.constraints import (
    contact_format_audit,
    duplicate_key_audit,
    missing_value_audit,
    orphan_reference_audit,
)
from tallyhouse.plans.quality.screening import fuel_rule_audit, recruitment_rule_audit

JOBS = (
    missing_value_audit,
    duplicate_key_audit,
    orphan_reference_audit,
    contact_format_audit,
    fuel_rule_audit,
    recruitment_rule_audit,
    unstocked_fuel_audit,
    duplicate_sale_audit,
    rental_payment_reconciliation,
    duplicate_customer_clusters,
)
