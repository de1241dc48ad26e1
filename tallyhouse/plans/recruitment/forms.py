"""Recruitment entity definitions: extraction from intake forms, natural keys and validation rules.

Casing varies between forms, so every name has a `..._key` column: uppercased but not trimmed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import full_name
from tallyhouse.operators.changes import apply_defaults, apply_generated
from tallyhouse.operators.reshape import unnest
from tallyhouse.operators.rules import required
from tallyhouse.plans.entities import Entity
from tallyhouse.plans.recruitment import rules

# Key column -> source field on the form or on one of its array elements.
KEY_FIELDS = {
    "email_key": "email",
    "company_key": "company_name",
    "title_key": "job_title",
    "country_key": "country_name",
    "city_key": "city_name",
    "skill_key": "skill_name",
    "employer_key": "employer_name",
    "service_key": "service_name",
    "rep_key": "rep_email",
}
PLACE_KEY = ["country_key", "city_key"]
JOB_KEY = ["company_key", "title_key"]
APPLICATION_KEY = ["email_key", *JOB_KEY]

_FORM_ORDER = ["intake_id"]
_ENTRY_ORDER = ["intake_id", "entry_no"]


def keys(*names: str) -> list[Column]:
    """Build the named key columns by uppercasing their source fields."""
    return [F.upper(KEY_FIELDS[name]).alias(name) for name in names]


def explode_entries(
    forms: DataFrame, array_column: str, form_keys: Sequence[str], *entry_keys: str
) -> DataFrame:
    """Explode an array column into one row per entry, with form-level and entry-level keys."""
    entries = unnest(
        forms.select(*keys(*form_keys), "intake_id", array_column),
        array_column,
        "entry_no",
    )
    return entries.select(*keys(*entry_keys), "*")


def _places(forms: DataFrame) -> DataFrame:
    def build_location(country: str, city: str) -> Column:
        return F.struct(
            F.col(country).alias("country_name"), F.col(city).alias("city_name")
        )

    locations = F.array(
        build_location("preferred_country", "preferred_city"),
        build_location("job.country_name", "job.city_name"),
    )
    entries = explode_entries(
        forms.withColumn("places", locations), "places", [], *PLACE_KEY
    )
    return entries.dropna(subset=PLACE_KEY)


def _extract_countries(forms: DataFrame) -> DataFrame:
    return _places(forms).drop("city_key", "city_name")


def _extract_cities(forms: DataFrame) -> DataFrame:
    return _places(forms).drop("country_name")


def _optional_place_keys(country: str, city: str) -> list[Column]:
    is_complete = F.isnotnull(country) & F.isnotnull(city)
    key_sources = zip(PLACE_KEY, (country, city))
    return [
        F.when(is_complete, F.upper(field)).alias(key) for key, field in key_sources
    ]


def _extract_companies(forms: DataFrame) -> DataFrame:
    return forms.select(*keys("company_key"), "intake_id", "company_name")


def _extract_candidates(forms: DataFrame) -> DataFrame:
    candidates = forms.select(
        *keys("email_key"),
        "intake_id",
        "email",
        "first_name",
        "last_name",
        "phone",
        "date_of_birth",
        "summary",
        *_optional_place_keys("preferred_country", "preferred_city"),
    )
    return apply_generated(candidates, full_name=full_name())


def _extract_jobs(forms: DataFrame) -> DataFrame:
    location_keys = _optional_place_keys("job.country_name", "job.city_name")
    vacancies = forms.select(
        *keys(*JOB_KEY), "intake_id", "job_title", "job.*", *location_keys
    )
    return apply_defaults(vacancies, is_active=True)


def _extract_skills(forms: DataFrame) -> DataFrame:
    return explode_entries(forms, "skills", ["email_key"], "skill_key")


def _extract_experience(forms: DataFrame) -> DataFrame:
    entries = explode_entries(forms, "experience", ["email_key"], "employer_key")
    return apply_defaults(entries, is_current=False)


def _extract_services(forms: DataFrame) -> DataFrame:
    entries = explode_entries(forms, "services", ["email_key"], "service_key")
    return apply_defaults(entries, status="assigned")


def _extract_applications(forms: DataFrame) -> DataFrame:
    return forms.select(*keys(*APPLICATION_KEY), "intake_id", "applied_at")


def _extract_status_changes(forms: DataFrame) -> DataFrame:
    return explode_entries(forms, "status_history", APPLICATION_KEY)


def _extract_interviews(forms: DataFrame) -> DataFrame:
    return explode_entries(forms, "interviews", APPLICATION_KEY, "rep_key")


def _extract_placements(forms: DataFrame) -> DataFrame:
    placements = forms.select(*keys(*APPLICATION_KEY), "intake_id", "placement.*")
    return placements.dropna(how="all", subset=forms.schema["placement"].dataType.names)


COUNTRIES = Entity(
    "countries",
    _extract_countries,
    ["country_key"],
    _ENTRY_ORDER,
    id_column="country_id",
)
CITIES = Entity(
    "cities",
    _extract_cities,
    PLACE_KEY,
    _ENTRY_ORDER,
    id_column="city_id",
    parents=[COUNTRIES],
)
SKILLS = Entity(
    "skills",
    _extract_skills,
    ["skill_key"],
    _ENTRY_ORDER,
    rules.SKILL_RULES,
    "skill_id",
)
SERVICES = Entity(
    "services",
    _extract_services,
    ["service_key"],
    _ENTRY_ORDER,
    rules.SERVICE_RULES,
    "service_id",
)
COMPANIES = Entity(
    "companies",
    _extract_companies,
    ["company_key"],
    _FORM_ORDER,
    id_column="company_id",
)
REPRESENTATIVES = Entity(
    "company_representatives",
    _extract_interviews,
    ["rep_key"],
    _ENTRY_ORDER,
    required("company_key"),
    "rep_id",
    parents=[COMPANIES],
)
CANDIDATES = Entity(
    "candidates",
    _extract_candidates,
    ["email_key"],
    _FORM_ORDER,
    rules.CANDIDATE_RULES,
    "candidate_id",
)
VACANCIES = Entity(
    "jobs",
    _extract_jobs,
    JOB_KEY,
    _FORM_ORDER,
    rules.JOB,
    "job_id",
    parents=[COMPANIES],
)
CANDIDATE_SKILLS = Entity(
    "candidate_skills",
    _extract_skills,
    ["email_key", "skill_key"],
    _ENTRY_ORDER,
    rules.CANDIDATE_SKILL_RULES,
    parents=[CANDIDATES, SKILLS],
)
WORK_EXPERIENCE = Entity(
    "work_experience",
    _extract_experience,
    ["email_key", "employer_key"],
    _ENTRY_ORDER,
    rules.EXPERIENCE_RULES,
    parents=[CANDIDATES],
)
CANDIDATE_SERVICES = Entity(
    "candidate_services",
    _extract_services,
    ["email_key", "service_key", "status"],
    _ENTRY_ORDER,
    rules.CANDIDATE_SERVICE_RULES,
    parents=[CANDIDATES, SERVICES],
)
APPLICATIONS = Entity(
    "applications",
    _extract_applications,
    APPLICATION_KEY,
    _FORM_ORDER,
    rules.APPLICATION_RULES,
    "application_id",
    parents=[CANDIDATES, VACANCIES],
)
STATUS_HISTORY = Entity(
    "application_status_history",
    _extract_status_changes,
    [*APPLICATION_KEY, "status"],
    _ENTRY_ORDER,
    rules.STATUS_CHANGE_RULES,
    parents=[APPLICATIONS],
)
INTERVIEWS = Entity(
    "interviews",
    _extract_interviews,
    [*APPLICATION_KEY, "interview_type", "scheduled_at"],
    _ENTRY_ORDER,
    rules.INTERVIEW_RULES,
    parents=[APPLICATIONS, REPRESENTATIVES],
)
PLACEMENTS = Entity(
    "placements",
    _extract_placements,
    APPLICATION_KEY,
    _FORM_ORDER,
    rules.PLACEMENT_RULES,
    parents=[APPLICATIONS],
)
