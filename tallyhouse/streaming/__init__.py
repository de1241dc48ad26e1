"""Structured Streaming jobs that incrementally update tables as input files arrive."""

from tallyhouse.streaming.fuel import (
    current_fuel_price_stream,
    daily_fuel_sales_stream,
    fuel_sale_ingest_stream,
)
from tallyhouse.streaming.rental import (
    category_revenue_stream,
    checkout_payment_match_stream,
)

JOBS = (
    fuel_sale_ingest_stream,
    current_fuel_price_stream,
    daily_fuel_sales_stream,
    category_revenue_stream,
    checkout_payment_match_stream,
)
