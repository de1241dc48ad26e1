"""Recruitment agency pipelines for candidates, vacancies, applications and placements."""

from tallyhouse.plans.recruitment.billing import agency_billing_run
from tallyhouse.plans.recruitment.database import recruitment_database_build
from tallyhouse.plans.recruitment.likelihood import placement_likelihood
from tallyhouse.plans.recruitment.loads import (
    application_load,
    application_status_load,
    candidate_load,
    candidate_service_load,
    candidate_skill_load,
    interview_load,
    job_posting_load,
    placement_load,
    recruitment_city_load,
    work_experience_load,
)
from tallyhouse.plans.recruitment.reports import (
    application_stage_funnel,
    candidate_skill_search,
    candidate_tenure,
    interview_pass_rates,
)

JOBS = (
    recruitment_database_build,
    agency_billing_run,
    recruitment_city_load,
    candidate_load,
    job_posting_load,
    candidate_skill_load,
    work_experience_load,
    candidate_service_load,
    application_load,
    application_status_load,
    interview_load,
    placement_load,
    application_stage_funnel,
    interview_pass_rates,
    candidate_tenure,
    candidate_skill_search,
    placement_likelihood,
)
