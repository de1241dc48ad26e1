"""Film rental jobs: catalogue, inventory, customers, rentals and payments."""

from tallyhouse.plans.rental.actors import (
    actor_inactivity,
    actor_longest_career_gap,
    top_actors_by_films,
)
from tallyhouse.plans.rental.catalogue import (
    film_catalog_load,
    new_film_ingest,
    store_inventory_load,
)
from tallyhouse.plans.rental.customers import (
    active_customer_candidates,
    customer_erasure_preview,
    customer_history_erasure,
    customer_profile_update,
)
from tallyhouse.plans.rental.edits import film_edit_merge
from tallyhouse.plans.rental.films import (
    films_in_category,
    films_in_stock_by_title,
    genre_counts_by_year,
    genre_counts_in_active_years,
    most_popular_film_by_country,
    top_rented_films_with_audience,
)
from tallyhouse.plans.rental.loans import rental_checkout, rental_return_update
from tallyhouse.plans.rental.maintenance import rental_maintenance_run
from tallyhouse.plans.rental.recommendations import (
    film_recommendation_backtest,
    film_recommendations,
)
from tallyhouse.plans.rental.revenue import (
    category_revenue_for_dates,
    current_quarter_category_revenue,
    store_revenue_since,
    top_staff_with_last_store,
)
from tallyhouse.plans.rental.search import (
    film_fulltext_lexemes,
    film_search_tokens,
    film_text_search,
)
from tallyhouse.plans.rental.tagging import film_cast_load, film_category_link_load

JOBS = (
    films_in_category,
    genre_counts_by_year,
    genre_counts_in_active_years,
    top_rented_films_with_audience,
    most_popular_film_by_country,
    films_in_stock_by_title,
    top_actors_by_films,
    actor_inactivity,
    actor_longest_career_gap,
    store_revenue_since,
    top_staff_with_last_store,
    current_quarter_category_revenue,
    category_revenue_for_dates,
    active_customer_candidates,
    customer_erasure_preview,
    film_recommendations,
    film_recommendation_backtest,
    rental_maintenance_run,
    film_catalog_load,
    film_cast_load,
    film_category_link_load,
    store_inventory_load,
    customer_profile_update,
    customer_history_erasure,
    rental_checkout,
    rental_return_update,
    new_film_ingest,
    film_edit_merge,
    film_search_tokens,
    film_fulltext_lexemes,
    film_text_search,
)
