"""The fuel station network: stations, people, prices, deliveries and pump sales."""

from tallyhouse.plans.fuel.analytics import (
    approx_active_customers,
    approx_fill_size_quantiles,
    latest_quarter_fuel_analytics,
    quarterly_summary_refresh,
)
from tallyhouse.plans.fuel.booking import fuel_sale_bulk_load, fuel_sale_ingest
from tallyhouse.plans.fuel.corrections import (
    fuel_sale_correction_merge,
    fuel_sale_correction_review,
)
from tallyhouse.plans.fuel.database import fuel_network_build
from tallyhouse.plans.fuel.deliveries import delivery_load, supplier_load
from tallyhouse.plans.fuel.forecast import fuel_demand_forecast
from tallyhouse.plans.fuel.people import employee_load, loyalty_customer_load
from tallyhouse.plans.fuel.prices import (
    current_fuel_price,
    fuel_price_load,
    fuel_price_periods,
    sale_price_audit,
)
from tallyhouse.plans.fuel.run import fuel_network_run
from tallyhouse.plans.fuel.stations import station_load, station_tank_load

JOBS = (
    fuel_network_build,
    fuel_network_run,
    station_load,
    station_tank_load,
    employee_load,
    loyalty_customer_load,
    supplier_load,
    delivery_load,
    fuel_price_load,
    fuel_sale_ingest,
    fuel_sale_bulk_load,
    fuel_sale_correction_review,
    fuel_sale_correction_merge,
    current_fuel_price,
    fuel_price_periods,
    sale_price_audit,
    latest_quarter_fuel_analytics,
    quarterly_summary_refresh,
    approx_active_customers,
    approx_fill_size_quantiles,
    fuel_demand_forecast,
)
