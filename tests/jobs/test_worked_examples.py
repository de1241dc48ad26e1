"""Test reports and audits on small inputs with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

from tallyhouse.plans import quality, recruitment, rental
from tallyhouse.sources.schemas import INPUT_SCHEMAS
from tests.support import rows, utc

AMERICA, EUROPE, ASIA = 1, 2, 3


def write_star_schema(inputs, *order_lines):
    """Write one order per (customer, date, part, price). Customer IDs are also region keys."""
    region_names = {AMERICA: "AMERICA", EUROPE: "EUROPE", ASIA: "ASIA", 4: "AFRICA"}
    orders, line_items = [], []
    for key, (customer_key, order_date, part_key, price) in enumerate(order_lines):
        order_fields = {
            "o_custkey": customer_key,
            "o_orderdate": datetime.fromisoformat(order_date),
        }
        orders.append({"o_orderkey": key, "o_orderpriority": "web"} | order_fields)
        line_items.append(
            {"l_orderkey": key, "l_partkey": part_key, "l_extendedprice": price}
        )
    return inputs(
        region=[
            {"r_regionkey": key, "r_name": name} for key, name in region_names.items()
        ],
        nation=[{"n_nationkey": key, "n_regionkey": key} for key in region_names],
        customer=[
            {"c_custkey": key, "c_name": f"C{key}", "c_nationkey": key}
            for key in region_names
        ],
        part=[
            {"p_partkey": 1, "p_name": "lamp", "p_type": "PROMO"},
            {"p_partkey": 2, "p_name": "desk", "p_type": "LARGE"},
        ],
        orders=orders,
        lineitem=line_items,
    )


def only(inputs, **tables):
    return inputs(**dict.fromkeys(INPUT_SCHEMAS, []) | tables)


def make_application(intake_id, email="a@x.example", title="Clerk", **fields):
    return dict(
        intake_id=intake_id, email=email, company_name="Acme", job_title=title, **fields
    )


def test_funnel_counts_duplicate_applications_once_per_stage(spark, inputs):
    applications = [
        make_application(1, status_history=[{"status": "submitted"}]),
        make_application(
            2,
            "A@X.example",
            status_history=[{"status": "submitted"}, {"status": "approved"}],
        ),
        make_application(3, placement={"start_date": date(2025, 1, 1)}),
        make_application(4, title="Cook", status_history=[{"status": "Rejected"}]),
        make_application(5, None),
    ]
    funnel_df = recruitment.application_stage_funnel(
        spark, inputs(applications=applications)
    )
    assert rows(funnel_df) == [("ACME", 2, 2, 1, 0, 1, 0, 1, 0.5)]


def test_interview_pass_rate_uses_first_intake_and_excludes_no_shows(spark, inputs):
    def make_interview(day, outcome):
        return {
            "interview_type": "phone",
            "scheduled_at": utc(f"2025-01-0{day}"),
            "outcome": outcome,
        }

    applications = [
        make_application(
            2,
            interviews=[
                make_interview(1, "failed"),
                make_interview(2, "failed"),
                make_interview(3, "no_show"),
            ],
        ),
        make_application(1, interviews=[make_interview(1, "passed")]),
    ]
    rates_df = recruitment.interview_pass_rates(
        spark, inputs(applications=applications)
    )
    assert rows(rates_df) == [("ACME", "phone", 3, 1, 1, 1, 0.5)]


def test_tenure_merges_overlapping_jobs_and_ends_open_jobs_at_as_of_date(spark, inputs):
    intervals = [(1, 10), (5, 12), (30, None)]
    jobs = [
        {"start_date": date(2025, 12, start), "end_date": end and date(2025, 12, end)}
        for start, end in intervals
    ]
    tenure_df = recruitment.candidate_tenure(
        spark, inputs(applications=[make_application(1, experience=jobs)])
    )
    assert rows(tenure_df) == [
        ("A@X.EXAMPLE", date(2025, 12, 1), date(2026, 1, 1), 15, 17)
    ]


def test_skill_search_aggregates_candidate_skills_across_applications(spark, inputs):
    def make_skills(**levels):
        return [
            {"skill_name": name, "proficiency_level": level}
            for name, level in levels.items()
        ]

    applications = [
        make_application(1, skills=make_skills(sums="beginner", filing="expert")),
        make_application(2, skills=make_skills(SUMS="advanced")),
        make_application(
            3, "b@x.example", skills=make_skills(sums="expert", filing="beginner")
        ),
    ]
    candidates_df = recruitment.candidate_skill_search(
        spark, inputs(applications=applications), ["Sums", "Filing"]
    )
    assert rows(candidates_df) == [("A@X.EXAMPLE", "advanced", 2)]


def test_customer_audits_flag_duplicates_invalid_formats_and_orphans(spark, inputs):
    customers = [
        {"customer_id": 1, "email": "A@x.example", "loyalty_card_number": "LCD-123"},
        {"customer_id": 2, "email": "a@x.example", "phone": "555"},
        {"customer_id": 3, "phone": "555"},
        {"customer_id": 4},
    ]
    data_dir = only(
        inputs, patrons=customers, rentals=[{"rental_id": 7, "customer_id": 9}]
    )

    assert sorted(rows(quality.duplicate_key_audit(spark, data_dir))) == [
        ("patron_email", 1, 2, 1),
        ("patron_email", 2, 2, 1),
    ]
    assert sorted(rows(quality.contact_format_audit(spark, data_dir))) == [
        ("patrons", 1, "loyalty_card_number", "pattern", "LCD-123"),
        ("patrons", 2, "phone", "pattern", "555"),
        ("patrons", 3, "phone", "pattern", "555"),
    ]
    clusters = sorted(rows(quality.duplicate_customer_clusters(spark, data_dir)))
    assert clusters == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)]
    orphans_df = quality.orphan_reference_audit(spark, data_dir)
    assert rows(orphans_df) == [("rentals", "customer_id", 7, 9)]


def test_duplicate_walk_in_sales_reference_first_sale(spark, inputs):
    sale_fields = {
        "station_id": 1,
        "quantity_l": Decimal("2.5"),
        "price_per_litre": Decimal("1.01"),
    }
    sales = [{"sale_id": n} | sale_fields for n in (5, 3, 8)] + [
        {"sale_id": 9, "customer_id": 1} | sale_fields
    ]
    duplicates_df = quality.duplicate_sale_audit(spark, inputs(fuel_sales=sales))
    assert sorted(rows(duplicates_df)) == [
        (5, 3, 1, Decimal("2.53")),
        (8, 3, 1, Decimal("2.53")),
    ]


def test_reconciliation_flags_rental_and_payment_mismatches(spark, inputs):
    rental_fields = {"inventory_id": 1, "customer_id": 1}
    payment_fields = {
        "rental_id": 1,
        "customer_id": 2,
        "amount": 3,
        "payment_date": utc("2017-01-01"),
    }
    data_dir = inputs(
        rentals=[
            {"rental_id": n, "rental_date": utc(f"2017-01-0{n}")} | rental_fields
            for n in (1, 2)
        ],
        payments=[{"payment_id": n} | payment_fields for n in (1, 2)],
    )
    assert sorted(rows(quality.rental_payment_reconciliation(spark, data_dir))) == [
        (1, "double_charge", 2, 6),
        (1, "other_payer", 2, 6),
        (2, "copy_still_out", 0, 0),
        (2, "unpaid", 0, 0),
    ]


def test_title_pattern_treats_backslash_as_literal(spark, inputs):
    films = [{"film_id": 1, "title": r"A\B"}, {"film_id": 2, "title": "AB"}]
    inventory = [{"inventory_id": n, "film_id": n} for n in (1, 2)]
    matches_df = rental.films_in_stock_by_title(
        spark, only(inputs, films=films, inventory=inventory), [r"%a\b%"]
    )
    assert rows(matches_df, "film_title") == [(r"A\B",)]
