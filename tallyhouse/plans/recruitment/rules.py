"""Validation rules for the recruitment tables, grouped by intake form section."""

from datetime import date

from tallyhouse.functions.dates import utc_midnight
from tallyhouse.operators.rules import (
    Rule,
    greater_than,
    null_when,
    any_present,
    in_order,
    one_of,
    max_length,
    not_negative,
    positive,
    required,
)

# Allowed values for categorical fields. Order matters: levels ascend, statuses follow the workflow.
PROFICIENCY_LEVELS = ("beginner", "intermediate", "advanced", "expert")
SKILL_CATEGORIES = ("technical", "soft", "language", "domain", "other")
EMPLOYMENT_TYPES = ("full_time", "part_time", "contract", "internship")
WORK_MODES = ("on_site", "remote", "hybrid")
SERVICE_STATUSES = ("assigned", "in_progress", "completed", "cancelled")
APPLICATION_STATUSES = ("submitted", "review", "approved", "rejected")
INTERVIEW_TYPES = ("phone", "video", "on_site", "technical", "final")
INTERVIEW_OUTCOMES = ("passed", "failed", "no_show", "pending")

# Imported data uses this date or an earlier one as a placeholder for unknown dates.
PLACEHOLDER_CUTOFF_DATE = date(2000, 1, 1)


def _after_placeholder_cutoff(field: str) -> Rule:
    return greater_than(field, utc_midnight(PLACEHOLDER_CUTOFF_DATE)).named(
        "after_2000"
    )


CANDIDATE_RULES = [
    *required("first_name", "last_name"),
    max_length("email", 255),
    max_length("first_name", 100),
    max_length("last_name", 100),
    max_length("phone", 30),
]
JOB = [
    *required("employment_type", "work_mode", "posted_at"),
    one_of("employment_type", EMPLOYMENT_TYPES),
    one_of("work_mode", WORK_MODES),
    _after_placeholder_cutoff("posted_at"),
    not_negative("salary_min").named("amount"),
    in_order("salary_min", "salary_max"),
]
SKILL_RULES = [one_of("category", SKILL_CATEGORIES)]
CANDIDATE_SKILL_RULES = [
    *required("proficiency_level"),
    one_of("proficiency_level", PROFICIENCY_LEVELS),
]
EXPERIENCE_RULES = [
    *required("job_position", "start_date"),
    in_order("start_date", "end_date"),
    null_when("current_job", "is_current", "end_date"),
]
SERVICE_RULES = [*required("price"), not_negative("price").named("amount")]
CANDIDATE_SERVICE_RULES = [
    *required("active_from"),
    one_of("status", SERVICE_STATUSES),
    in_order("active_from", "active_to"),
]
APPLICATION_RULES = [*required("applied_at"), _after_placeholder_cutoff("applied_at")]
STATUS_CHANGE_RULES = [
    *required("changed_at"),
    one_of("status", APPLICATION_STATUSES),
    _after_placeholder_cutoff("changed_at"),
]
INTERVIEW_RULES = [
    *required("rep_email"),
    _after_placeholder_cutoff("scheduled_at"),
    one_of("interview_type", INTERVIEW_TYPES),
    one_of("outcome", INTERVIEW_OUTCOMES),
    any_present("place_or_link", "city_name", "meeting_link"),
]
PLACEMENT_RULES = [
    *required("start_date", "salary_agreed", "placement_fee"),
    greater_than("start_date", PLACEHOLDER_CUTOFF_DATE).named("after_2000"),
    in_order("start_date", "end_date", strictly=True),
    positive("salary_agreed").named("amount"),
    not_negative("placement_fee").named("amount"),
]
