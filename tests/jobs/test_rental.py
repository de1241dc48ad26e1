"""Tests for the rental jobs: output tables, arguments and results not expressible in SQL."""

from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from tallyhouse.plans import rental
from tallyhouse.plans.rental import maintenance, recommendations, revenue, tagging
from tallyhouse.sources.warehouse import Warehouse, read_table
from tests.support import (
    SimulatedCrash,
    bag,
    collect_by_key,
    compute_expected_result,
    run_duckdb_query,
    rows,
    snapshot_warehouse,
    utc,
    write_tables,
)


@pytest.mark.parametrize(
    "job, bad",
    [
        (job, bad)
        for job in (
            rental.most_popular_film_by_country,
            rental.films_in_stock_by_title,
            rental.category_revenue_for_dates,
        )
        for bad in (None, [], [None], "2017-01-01")
    ]
    + [(rental.category_revenue_for_dates, ["2025-Q5"])],
)
def test_invalid_list_arguments_are_rejected_before_using_spark(job, bad):
    with pytest.raises(ValueError):
        job(None, "nowhere", bad)


def test_years_without_selected_genres_can_be_dropped(spark, inputs):
    data_dir = inputs(
        films=[
            {"release_year": 2001, "categories": ["Sci-Fi", "SCI-FI"]},
            {"release_year": 2002, "categories": ["Ballet"]},
        ]
    )
    assert rows(rental.genre_counts_by_year(spark, data_dir, ["sci-fi"])) == [
        (2002, 0),
        (2001, 1),
    ]
    assert rows(rental.genre_counts_by_year(spark, data_dir, ["sci-fi"], False)) == [
        (2001, 1)
    ]


def test_reports_use_current_date_when_none_is_given(spark, inputs):
    now = datetime.now(timezone.utc)
    film = {"film_id": 1, "release_year": 2000, "categories": ["Drama"]}
    data_dir = inputs(
        films=[film | {"actors": [{"actor_id": 1}]}],
        inventory=[{"inventory_id": 1, "film_id": 1}],
        rentals=[{"rental_id": 1, "inventory_id": 1}],
        payments=[
            {"rental_id": 1, "amount": 3, "payment_date": now},
            {"rental_id": 1, "amount": 50, "payment_date": utc("2017-05-15")},
        ],
    )
    revenue.create_current_quarter_view(spark, data_dir, "this_quarter")

    assert rows(spark.table("this_quarter")) == [("drama", 3)]
    assert (
        rental.actor_inactivity(spark, data_dir, None).first().years_inactive
        == now.year - 2000
    )


def test_actors_stay_published_if_linking_fails(
    spark, odd_dir, out_dir, stop_at_commit
):
    stop_at_commit(2)
    with pytest.raises(SimulatedCrash):
        rental.film_cast_load(spark, odd_dir, out_dir)
    assert Warehouse(spark, out_dir).tables == ["actors"]

    links_df = rental.film_cast_load(spark, odd_dir, out_dir)

    assert bag(links_df) == bag(compute_expected_result(rental.film_cast_load, odd_dir))
    actors = collect_by_key(
        read_table(spark, out_dir, "actors"), "actor_id", *tagging.NAME_COLUMNS
    )
    linked_actor_ids = {
        actor_id for _, actor_id in rows(read_table(spark, out_dir, "film_actor"))
    }
    assert max(linked_actor_ids) > 2**33 and linked_actor_ids <= set(actors)


def test_later_request_reuses_actor_without_duplicating_links(spark, inputs, out_dir):
    def make_request(request_id, title, first_name):
        film = {
            "title": title,
            "actors": [{"first_name": first_name, "last_name": "Lund"}],
        }
        return {"request_id": request_id, "kind": "catalog", "film": film}

    films = [{"film_id": 1, "title": "Fern"}, {"film_id": 2, "title": "Moss"}]
    data_dir = inputs(films=films, app_requests=[make_request(1, "fern", "Éva")])
    rental.film_cast_load(spark, data_dir, out_dir)
    inputs(
        app_requests=[make_request(2, "Fern", "ÉVA"), make_request(3, "Moss", "éva")]
    )

    rental.film_cast_load(spark, data_dir, out_dir)

    assert rows(read_table(spark, out_dir, "actors")) == [(1, "Éva", "Lund")]
    assert sorted(rows(read_table(spark, out_dir, "film_actor"))) == [(1, 1), (2, 1)]


def test_warehouse_reports_include_new_actor_and_category_links(spark, inputs, out_dir):
    actor = {"first_name": "A", "last_name": "B"}
    film = {"title": "Moss", "categories": ["DRAMA"], "actors": [actor]}
    data_dir = inputs(
        films=[
            {
                "film_id": 1,
                "title": "Fern",
                "release_year": 2020,
                "categories": ["Drama"],
            },
            {"film_id": 2, "title": "Moss", "release_year": 2020},
        ],
        app_requests=[{"request_id": 1, "kind": "catalog", "film": film}],
    )
    rental.film_cast_load(spark, data_dir, out_dir)
    rental.film_category_link_load(spark, data_dir, out_dir)

    assert rows(rental.genre_counts_by_year(spark, out_dir, ["Drama"])) == [(2020, 2)]
    assert rows(rental.top_actors_by_films(spark, out_dir)) == [(1, "A", "B", 1)]


def test_duplicate_title_inserts_neither_film_nor_language(spark, inputs, out_dir):
    def make_request(request_id, **film):
        received_at = utc("2026-12-31 23:59")
        return {
            "request_id": request_id,
            "kind": "new_film",
            "received_at": received_at,
            "film": film,
        }

    data_dir = inputs(
        films=[{"film_id": 5, "title": "Straße", "language_name": "Elvish  "}],
        app_requests=[
            make_request(1, title="STRASSE", language_name="Orcish"),
            make_request(2, title=" A Reef "),
        ],
    )
    result_df = rental.new_film_ingest(spark, data_dir, out_dir)

    assert collect_by_key(result_df, "request_id", "outcome") == {
        1: "duplicate_title",
        2: "accepted",
    }
    films = collect_by_key(
        read_table(spark, out_dir, "films"), "film_id", "release_year", "tokens"
    )
    assert films == {5: (None, ("straße",)), 6: (2026, ("reef",))}
    languages_df = read_table(spark, out_dir, "languages")
    assert collect_by_key(languages_df, "language_id", "language_name") == {
        1: "Elvish",
        2: "Klingon",
    }


def test_each_checkout_inserts_open_rental_and_payment(spark, odd_dir, out_dir):
    rented_df = rental.rental_checkout(spark, odd_dir, out_dir).filter(
        "outcome = 'rented'"
    )

    def get_inserted_rows(table):
        return read_table(spark, out_dir, table).exceptAll(
            read_table(spark, odd_dir, table)
        )

    payment_columns = ("payment_id", "rental_id", "amount", "payment_date")
    assert (
        bag(get_inserted_rows("payments"), *payment_columns)
        == bag(rented_df, *payment_columns)
        != {}
    )
    rental_columns = ("rental_id", "inventory_id", "staff_id")
    assert bag(
        get_inserted_rows("rentals").filter("return_date IS NULL"), *rental_columns
    ) == bag(rented_df, *rental_columns)


def test_returns_update_only_closed_rentals(spark, odd_dir, out_dir):
    start_time = datetime.now(timezone.utc)
    closed_df = rental.rental_return_update(spark, odd_dir, out_dir).filter(
        "outcome = 'closed'"
    )

    before_df, after_df = (
        read_table(spark, directory, "rentals") for directory in (odd_dir, out_dir)
    )
    changed_df = after_df.exceptAll(before_df)
    assert after_df.count() == before_df.count()
    assert (
        bag(changed_df, "rental_id", "return_date")
        == bag(closed_df, "rental_id", "return_date")
        != {}
    )
    assert all(
        last_update >= start_time for (last_update,) in rows(changed_df, "last_update")
    )


def test_profile_updates_do_not_modify_other_customers(spark, odd_dir, out_dir):
    updated_df = rental.customer_profile_update(spark, odd_dir, out_dir).drop(
        "request_count"
    )

    before_df, after_df = (
        read_table(spark, directory, "patrons") for directory in (odd_dir, out_dir)
    )
    assert bag(after_df.filter("last_update IS NOT NULL"), *updated_df.columns) == bag(
        updated_df
    )
    unchanged_df = before_df.join(updated_df, "customer_id", "anti")
    assert (
        bag(after_df.filter("last_update IS NULL"), *before_df.columns)
        == bag(unchanged_df)
        != {}
    )


def test_resumed_maintenance_run_matches_uninterrupted_run(
    spark, odd_dir, tmp_path, stop_at_commit
):
    baseline_dir = tmp_path / "unbroken"
    interrupted_dir = tmp_path / "broken"
    expected_report = bag(rental.rental_maintenance_run(spark, odd_dir, baseline_dir))
    stages = list(maintenance.STAGES)

    for commit_number, after_commit, completed_count in [
        (2, False, 1),
        (2, False, 2),
        (4, True, 6),
        (2, False, 7),
    ]:
        stop_at_commit(commit_number, after_commit)
        with pytest.raises(SimulatedCrash):
            rental.rental_maintenance_run(spark, odd_dir, interrupted_dir)
        warehouse = Warehouse(spark, interrupted_dir)
        assert warehouse.mark(maintenance.FINISHED_STAGES) == stages[:completed_count]
        assert warehouse.holds("actors") == (completed_count > 1)
        assert warehouse.holds("film_actor") == (completed_count > 2)

    assert (
        bag(rental.rental_maintenance_run(spark, odd_dir, interrupted_dir))
        == expected_report
    )
    assert (
        bag(rental.rental_maintenance_run(spark, odd_dir, baseline_dir))
        == expected_report
    )
    assert snapshot_warehouse(
        spark, interrupted_dir, ["last_update"]
    ) == snapshot_warehouse(spark, baseline_dir, ["last_update"])


def test_fulltext_index_stays_in_sync_with_films(spark, tmp_path, out_dir):
    unchanged_film = {
        "film_id": 1,
        "title": "Misty Harbors",
        "description": "The harbor is running",
    }
    films = [
        unchanged_film,
        {"film_id": 2, "title": "Of The"},
        {"film_id": 3, "title": "Gone"},
    ]
    result_df = rental.film_fulltext_lexemes(
        spark, write_tables(tmp_path / "a", films=films), out_dir
    )
    expected = {1: "'harbor':2,4 'misti':1 'run':6", 2: "", 3: "'gone':1"}
    assert collect_by_key(result_df, "film_id", "fulltext") == expected

    next_extract_dir = write_tables(
        tmp_path / "b",
        films=[unchanged_film, {"film_id": 2, "title": "Of Foxes"}],
        app_requests=[
            {"request_id": 1, "kind": "new_film", "film": {"title": "Lonely Skies"}}
        ],
    )
    result_df = rental.film_fulltext_lexemes(spark, next_extract_dir, out_dir)
    assert collect_by_key(result_df, "film_id", "fulltext") == {
        1: expected[1],
        2: "'fox':2",
    }

    rental.new_film_ingest(spark, next_extract_dir, out_dir)
    lexemes = collect_by_key(
        read_table(spark, out_dir, "film_fulltext"), "film_id", "lexemes"
    )
    assert lexemes[3] == (("lone", (1,)), ("sky", (2,)))


def test_text_search_matches_all_stemmed_terms(spark, inputs, out_dir):
    data_dir = inputs(
        films=[
            {"film_id": 1, "title": "Harbor", "description": "mended"},
            {"film_id": 2, "title": "HARBORS", "description": "A harbor that mends."},
            {"film_id": 3, "title": "Harbor Harbor"},
        ]
    )
    rental.film_fulltext_lexemes(spark, data_dir, out_dir)

    for directory in (data_dir, out_dir):
        matches_df = rental.film_text_search(spark, directory, "mending the harbors")
        assert rows(matches_df) == [(2, "HARBORS", 3), (1, "Harbor", 2)]
    with pytest.raises(ValueError):
        rental.film_text_search(spark, data_dir, "of the")


WATCHED_FILMS_SQL = """SELECT DISTINCT customer_id, film_id
             FROM rentals JOIN inventory USING (inventory_id) JOIN films USING (film_id)
             JOIN patrons USING (customer_id)"""


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_recommendations_match_brute_force_scoring(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    watched_pairs = rows(run_duckdb_query(data_dir, WATCHED_FILMS_SQL))
    film_categories = {
        film: {
            category.lower() for category in categories or () if category is not None
        }
        for film, categories in rows(
            run_duckdb_query(data_dir, "SELECT film_id, categories FROM films")
        )
    }
    renter_counts = Counter(film for _, film in watched_pairs)
    watched_films = defaultdict(set)
    category_popularity = Counter()
    popularity = {
        film: renter_counts[film] + recommendations.PRIOR_RENTERS
        for film in film_categories
    }
    for customer, film in watched_pairs:
        watched_films[customer].add(film)
    for film, categories in film_categories.items():
        category_popularity.update(dict.fromkeys(categories, popularity[film]))
    prior = recommendations.PRIOR_RENTALS / sum(popularity.values())

    def recommend_top_five(customer):
        category_counts = Counter(
            category
            for film in watched_films[customer]
            for category in film_categories[film]
        )
        smoothed_rental_count = (
            len(watched_films[customer]) + recommendations.PRIOR_RENTALS
        )

        def score(film):
            affinity = max(
                (
                    category_counts[category] / category_popularity[category]
                    for category in film_categories[film]
                ),
                default=0,
            )
            return (affinity + prior) / smoothed_rental_count * popularity[film]

        ranked = sorted(
            film_categories.keys() - watched_films[customer],
            key=lambda film: (-score(film), film),
        )
        return [(customer, rank, film) for rank, film in enumerate(ranked[:5], 1)]

    customers = rows(
        run_duckdb_query(data_dir, "SELECT customer_id FROM patrons ORDER BY 1")
    )
    actual = rows(
        rental.film_recommendations(spark, data_dir), "customer_id", "rank", "film_id"
    )
    assert sorted(actual) == [
        row for (customer,) in customers for row in recommend_top_five(customer)
    ]


def test_recommendations_outperform_popularity_baseline_on_holdout(
    spark, sample_dir, inputs
):
    for table in ("inventory", "films", "patrons"):
        inputs(**{table: run_duckdb_query(sample_dir, f"FROM {table}").to_pylist()})
    train_rentals = run_duckdb_query(
        sample_dir, "FROM rentals WHERE rental_date < '2017-10-01'"
    )
    train_dir = inputs(rentals=train_rentals.to_pylist())
    train_pairs = set(rows(run_duckdb_query(train_dir, WATCHED_FILMS_SQL)))
    holdout_pairs = (
        set(rows(run_duckdb_query(sample_dir, WATCHED_FILMS_SQL))) - train_pairs
    )
    films_by_popularity = [
        film
        for film, _ in Counter(sorted(film for _, film in train_pairs)).most_common()
    ]
    baseline_pairs = {
        (customer, film)
        for customer in {customer for customer, _ in holdout_pairs}
        for film in [
            film for film in films_by_popularity if (customer, film) not in train_pairs
        ][:5]
    }

    recommended_pairs = set(
        rows(rental.film_recommendations(spark, train_dir), "customer_id", "film_id")
    )

    assert (
        len(recommended_pairs & holdout_pairs) > len(baseline_pairs & holdout_pairs) > 0
    )
    backtest_df = rental.film_recommendation_backtest(spark, sample_dir)
    assert collect_by_key(backtest_df, "method", "hit_count") == {
        "taste": len(recommended_pairs & holdout_pairs),
        "popularity": len(baseline_pairs & holdout_pairs),
    }
