"""A model that predicts whether an application results in a placement."""

import logging
import uuid
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_midnight, utc_date
from tallyhouse.plans.recruitment.forms import APPLICATION_KEY, keys
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Replace, Warehouse, open_warehouse

logger = logging.getLogger(__name__)

MODEL_MARK = "placement_likelihood.model"
_METRICS_SCHEMA = "placed_count bigint, unplaced_count bigint, auc double"


def _feature_columns() -> dict[str, Column]:
    """Return the features available at intake time. Counts are log-scaled to limit outliers."""

    def log_count(entries: Column) -> Column:
        return F.log1p(F.array_size(entries))

    def filter_skill_levels(*levels: str) -> Column:
        return F.filter("skills.proficiency_level", lambda level: level.isin(*levels))

    def add_years(years: Column, job: Column) -> Column:
        end_date = F.coalesce(job.end_date, utc_date("job.posted_at"))
        return years + F.greatest(F.datediff(end_date, job.start_date), F.lit(0)) / 365

    features = {
        "skills": log_count(F.col("skills")),
        "strong_skills": log_count(filter_skill_levels("advanced", "expert")),
        "beginner_skills": log_count(filter_skill_levels("beginner")),
        "technical_skills": log_count(
            F.filter("skills.category", lambda category: category == "technical")
        ),
        "past_jobs": log_count(F.col("experience")),
        "years_worked": F.sqrt(F.aggregate("experience", F.lit(0.0), add_years)),
        "is_employed": F.array_contains("experience.is_current", True),
        "is_full_time": F.col("job.employment_type") == "full_time",
        "is_remote": F.col("job.work_mode") == "remote",
    }
    return {
        name: F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in features.items()
    }


def build_application_features(forms: DataFrame) -> DataFrame:
    """Return one labelled feature row per application.

    The ID, date and features come from its first form. `placed` is true if any of its forms has
    a placement.
    """
    features = (value.alias(name) for name, value in _feature_columns().items())
    first_form = F.min_by(F.struct("intake_id", "applied_at", *features), "intake_id")
    return (
        forms.groupBy(*keys(*APPLICATION_KEY))
        .agg(
            first_form.alias("first_form"),
            F.bool_or(F.isnotnull("placement.start_date")).alias("placed"),
        )
        .dropna(subset=APPLICATION_KEY)
        .select("first_form.*", "placed")
    )


def train_model(applications: DataFrame) -> PipelineModel:
    """Fit a logistic regression of `placed` on the features."""
    feature_names = list(_feature_columns())
    examples = applications.select(
        *feature_names, F.col("placed").cast("double").alias("label")
    )
    # One all-zero example per class acts as a prior, so the model can still be fitted on a cold
    # start with no placements or no training data at all.
    prior_rows = [[0.0] * len(feature_names) + [label] for label in (0.0, 1.0)]
    prior = create_literal_df(applications.sparkSession, prior_rows, examples.schema)
    assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
    regression = LogisticRegression(regParam=0.01, tol=1e-4)
    return Pipeline(stages=[assembler, regression]).fit(examples.union(prior))


def score(model: PipelineModel, applications: DataFrame) -> DataFrame:
    """Return each application's predicted placement probability as `score`."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(applications).select(
        "intake_id", "placed", probability.alias("score")
    )


def evaluate_ranking(predictions: DataFrame) -> dict[str, float | None]:
    """Return the class counts and the area under the ROC curve (`auc`).

    Placed/unplaced pairs with tied scores count as half. `auc` is None if either class is absent.
    """
    placed_count, unplaced_count = predictions.agg(
        F.count_if("placed"), F.count_if(~F.col("placed"))
    ).first()
    labelled = predictions.withColumn("label", F.col("placed").cast("double"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    auc = evaluator.evaluate(labelled) if placed_count and unplaced_count else None
    return {"placed_count": placed_count, "unplaced_count": unplaced_count, "auc": auc}


def load_model(warehouse: Warehouse) -> PipelineModel:
    """Load the latest model published to the warehouse by `placement_likelihood`."""
    return PipelineModel.load(f"{warehouse.folder}/{warehouse.mark(MODEL_MARK)}")


def placement_likelihood(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: date | str = "2025-07-01",
) -> DataFrame:
    """Train a placement model on applications before `train_before` and score the later ones.

    Publishes the model, `placement_scores` and `placement_ranking_quality` atomically.
    """
    is_training = F.col("applied_at") < utc_midnight(train_before)
    warehouse = open_warehouse(spark, data_dir, out_dir)
    applications = stage(build_application_features(warehouse.read("applications")))
    model = train_model(applications.filter(is_training))
    model_dir = f"_models/placement/{uuid.uuid4().hex}"
    model.save(f"{warehouse.folder}/{model_dir}")
    with warehouse.all_or_nothing():
        warehouse.publish(
            {
                "placement_scores": Replace(
                    score(model, applications.filter(~is_training))
                )
            }
        )
        metrics = evaluate_ranking(warehouse.read("placement_scores"))
        report = create_literal_df(spark, [metrics.values()], _METRICS_SCHEMA)
        warehouse.publish(
            {"placement_ranking_quality": Replace(report)}, {MODEL_MARK: model_dir}
        )
    logger.info("placement model: %s", metrics)
    return warehouse.read("placement_scores")
