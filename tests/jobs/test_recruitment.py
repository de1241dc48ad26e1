"""Tests for tables written by the recruitment jobs and for the placement model."""

from datetime import date

import pytest

from tallyhouse.plans import recruitment
from tallyhouse.plans.recruitment import database, likelihood
from tallyhouse.sources.views import register_tables
from tallyhouse.sources.warehouse import Warehouse, read_table
from tests.support import (
    SimulatedCrash,
    bag,
    collect_by_key,
    rows,
    snapshot_warehouse,
    utc,
)


def make_application(intake_id, **fields):
    return {
        "intake_id": intake_id,
        "applied_at": utc("2025-01-10"),
        # Synthetic email address.
        "email": f"person{intake_id}@mail.example",
        "first_name": "Ana",
        "last_name": "Žak",
        "company_name": "Tank Co",
        "job_title": "Clerk",
        "job": {
            "city_name": "Åby",
            "country_name": "Veldoria",
            "employment_type": "contract",
            "work_mode": "remote",
            "posted_at": utc("2025-01-01"),
        },
    } | fields


def test_build_resolves_foreign_keys_and_recovers_from_crash(
    spark, inputs, out_dir, stop_at_commit
):
    interview = {
        "rep_email": "rep@tank.example",
        "scheduled_at": utc("2025-02-01"),
        "interview_type": "final",
        "city_name": "ÅBY",
    }
    data_dir = inputs(
        applications=[
            make_application(
                1,
                preferred_city="Åby",
                preferred_country="Zanmeré",
                interviews=[interview],
            ),
            make_application(2, first_name=None, interviews=[interview]),
        ]
    )
    stop_at_commit(1)
    with pytest.raises(SimulatedCrash):
        recruitment.recruitment_database_build(spark, data_dir, out_dir)
    assert Warehouse(spark, out_dir).tables == []

    recruitment.recruitment_database_build(spark, data_dir, out_dir)

    assert set(snapshot_warehouse(spark, out_dir)) == {
        *database.TABLE_COLUMNS,
        "quarantine",
    }
    register_tables(spark, out_dir, *database.TABLE_COLUMNS)
    interviews_df = spark.sql("""SELECT full_name, job_title, company_name, country_name
           FROM interviews JOIN cities USING (city_id) JOIN countries USING (country_id)
           JOIN applications USING (application_id) JOIN candidates USING (candidate_id)
           JOIN jobs USING (job_id) JOIN companies USING (company_id)""")
    assert rows(interviews_df) == [("Ana Žak", "Clerk", "Tank Co", "Veldoria")]
    quarantine_df = read_table(spark, out_dir, "quarantine")
    assert collect_by_key(quarantine_df, "target_table", "record_id", "reason") == {
        "candidates": (2, "invalid"),
        "applications": (2, "no_parent"),
        "interviews": (2, "no_parent"),
    }


def test_job_postings_reference_their_company_and_start_active(spark, odd_dir, out_dir):
    recruitment.job_posting_load(spark, odd_dir, out_dir)

    companies = collect_by_key(
        read_table(spark, out_dir, "companies"), "company_id", "company_key"
    )
    jobs = rows(
        read_table(spark, out_dir, "jobs"), "company_id", "company_key", "is_active"
    )
    assert sorted(companies) == list(range(1, len(companies) + 1))
    assert jobs and all(
        companies[company_id] == key and is_active
        for company_id, key, is_active in jobs
    )


def test_model_meets_holdout_auc_threshold_and_can_be_reloaded(
    spark, data_root, out_dir
):
    scored_df = recruitment.placement_likelihood(spark, data_root / "sf0.1", out_dir)

    positives, negatives = (
        rows(scored_df.filter(condition), "score")
        for condition in ("placed", "NOT placed")
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    auc = u_statistic / (len(positives) * len(negatives))
    warehouse = Warehouse(spark, out_dir)
    assert auc >= 0.7
    assert warehouse.read("placement_ranking_quality").first().auc == pytest.approx(auc)
    features_df = likelihood.build_application_features(warehouse.read("applications"))
    assert not bag(scored_df) - bag(
        likelihood.score(likelihood.load_model(warehouse), features_df)
    )


def test_holdout_labels_do_not_affect_scores_even_without_positive_training_labels(
    spark, inputs
):
    holdout_fields = {"applied_at": utc("2025-07-01"), "skills": [{}, None]}
    applications = [
        make_application(1, skills=[{}]),
        make_application(2, applied_at=None),
        make_application(3, **holdout_fields),
    ]
    (before,) = recruitment.placement_likelihood(
        spark, inputs(applications=applications)
    ).collect()

    placed_application = make_application(
        3, **holdout_fields, placement={"start_date": date(2025, 9, 1)}
    ) | {"intake_id": 4}
    (after,) = recruitment.placement_likelihood(
        spark, inputs(applications=[placed_application])
    ).collect()

    assert (before.intake_id, before.placed, after.intake_id, after.placed) == (
        3,
        False,
        3,
        True,
    )
    assert 0 < before.score == after.score < 0.5
