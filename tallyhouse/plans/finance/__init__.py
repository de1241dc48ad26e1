"""Finance tables that span several jobs: the fuel sales ledger and materialized revenue totals."""

from tallyhouse.plans.finance.ledger import fuel_sales_ledger_run
from tallyhouse.plans.finance.totals import revenue_totals_upkeep

JOBS = (fuel_sales_ledger_run, revenue_totals_upkeep)
