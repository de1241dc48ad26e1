"""Pre-load validation of entire feeds against the rules of their target tables.

Uses the same rules as the load jobs, except for missing-value and format rules, which are
audited separately.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.dedupe import deduplicate_feed
from tallyhouse.operators.reshape import union_with_source
from tallyhouse.operators.rules import Rule, failed_rules, for_each, for_struct
from tallyhouse.plans.fuel import rules as fuel
from tallyhouse.plans.recruitment import rules as recruitment
from tallyhouse.sources.schemas import id_column
from tallyhouse.sources.warehouse import Replace, Warehouse, open_warehouse

AUDITED_ELSEWHERE = ("required", "pattern", "length")

FUEL_RULES = {
    "fuel_prices": fuel.PRICE_RULES,
    "deliveries": [
        *fuel.DELIVERY_RULES,
        *for_each("fuel_lines", fuel.DELIVERY_LINE_RULES),
    ],
    "app_requests": [
        *for_struct("sale", fuel.SALE_RULES),
        *for_struct("station", fuel.STATION_RULES),
        *for_each("station.tanks", fuel.TANK_RULES),
        *for_struct("hire", fuel.EMPLOYEE_RULES),
    ],
}
FORM_RULES = [
    *recruitment.APPLICATION_RULES,
    *for_struct("job", recruitment.JOB),
    *for_struct("placement", recruitment.PLACEMENT_RULES),
    *for_each("skills", [*recruitment.SKILL_RULES, *recruitment.CANDIDATE_SKILL_RULES]),
    *for_each("experience", recruitment.EXPERIENCE_RULES),
    *for_each(
        "services", [*recruitment.SERVICE_RULES, *recruitment.CANDIDATE_SERVICE_RULES]
    ),
    *for_each("status_history", recruitment.STATUS_CHANGE_RULES),
    *for_each("interviews", recruitment.INTERVIEW_RULES),
]


def screen_feeds(
    warehouse: Warehouse, rules_by_feed: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Validate each feed in one pass and publish it as `screened_<feed>`, partitioned by `is_valid`.

    Returns the `table_name`, `record_id` and `rule_name` of each violation.
    """

    def validate_feed(feed: str) -> Replace:
        rules = [
            rule for rule in rules_by_feed[feed] if rule.name not in AUDITED_ELSEWHERE
        ]
        records = (
            deduplicate_feed(warehouse.read(feed), id_column(feed))
            .withColumn(
                "broken_rules",
                F.array_distinct(failed_rules(rules, lambda rule: rule.name)),
            )
            .withColumn("is_valid", F.size("broken_rules") == 0)
        )
        return Replace(records, partition_by="is_valid")

    def read_violations(feed: str) -> DataFrame:
        invalid_records = warehouse.read(f"screened_{feed}").filter(~F.col("is_valid"))
        violations = invalid_records.select(id_column(feed), F.explode("broken_rules"))
        return violations.toDF("record_id", "rule_name")

    warehouse.publish(
        {f"screened_{feed}": validate_feed(feed) for feed in rules_by_feed}
    )
    return union_with_source(
        "table_name", {feed: read_violations(feed) for feed in rules_by_feed}
    )


def fuel_rule_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report range, allowed-value, cross-column and date rule violations in the fuel feeds.

    Valid and invalid prices, deliveries and app requests are written to separate partitions.
    """
    return screen_feeds(open_warehouse(spark, data_dir, out_dir), FUEL_RULES)


def recruitment_rule_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report allowed-value, amount, ordering, date and cross-column violations in intake forms.

    Valid and invalid forms are written to separate partitions.
    """
    violations = screen_feeds(
        open_warehouse(spark, data_dir, out_dir), {"applications": FORM_RULES}
    )
    return violations.select(F.col("record_id").alias("intake_id"), "rule_name")
