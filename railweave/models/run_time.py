"""Predict the run time of each hop with a model trained only on other routes."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railweave.functions.aggregates import lower_median
from railweave.models.folds import ModelResult, cross_validate, with_feature_vector
from railweave.operators.links import LINK_KEY
from railweave.operators.ordered import Ordering
from railweave.operators.patterns import ROUTE
from railweave.operators.timetable import (
    TRIP_ORDERING,
    CALL_KEY,
    build_hops,
    with_distance,
)
from railweave.parallel import SharedPartitioning
from railweave.storage.workspace import materialize

# Log time is piecewise linear in log distance. A hop far longer than its route's median is
# more likely a misplaced station than a long run; the last two terms let the model learn this.
_FEATURES = (
    "log_distance",
    *(
        f"greatest(log_distance - ln({metres}), 0)"
        for metres in (1000, 3000, 8000, 20000)
    ),
    "log_spacing",
    *(f"greatest(log_distance - log_spacing - ln({factor}), 0)" for factor in (2, 5)),
)

# Group effects are estimated by averaging the regression residuals over each of these keys in turn.
_EFFECT_GROUP_KEYS = (["feed"], ["track"])

# Fallback when there are no other routes to train on: 30 seconds plus travel time at 60 km/h.
_HEURISTIC_RUN_TIME_SQL = "30 + 0.06D * distance_m"


def run_time_model(
    calls: DataFrame, positions: DataFrame, ordering: Ordering = TRIP_ORDERING
) -> ModelResult:
    """Return ``predicted_s`` for hops with a positive run time, and mean relative error versus a median baseline."""
    all_hops = materialize(
        build_hops(calls, ordering).drop("service_id", "departure_s")
    )
    by_route = SharedPartitioning(all_hops, *ROUTE)
    section_key = [*ROUTE, *LINK_KEY, *by_route.keys]
    # Compute each route's spacing over all its hops to avoid target leakage from its run times.
    masked_hops = by_route.place(all_hops).withColumn(
        "run_s", F.expr("if(run_s > 0, run_s, NULL)")
    )
    sections = (
        masked_hops.groupBy(*section_key)
        .agg(F.log(lower_median("run_s")).alias("log_time"))
        .drop(*by_route.keys)
    )
    sections = materialize(
        with_distance(sections, positions).selectExpr(
            "*", "ln(100 + distance_m) AS log_distance"
        )
    )
    spacing = sections.groupBy(*ROUTE).agg(
        F.percentile_approx("log_distance", 0.5).alias("log_spacing")
    )
    examples = (
        sections.dropna(subset="log_time")
        .join(spacing, ROUTE)
        .withColumn("track", F.sort_array(F.array(*LINK_KEY)))
    )

    section_predictions = by_route.place(
        materialize(cross_validate(examples, ROUTE, _predict))
    )
    scored_hops = by_route.place(all_hops.filter("run_s > 0")).join(
        section_predictions.hint("shuffle_hash"), section_key
    )
    predictions = materialize(scored_hops.select(*CALL_KEY, "run_s", "predicted_s"))
    median = predictions.agg(lower_median("run_s")).scalar()
    metrics = predictions.withColumn("median_s", median).selectExpr(
        "count(*) AS n_hops",
        "avg(abs(predicted_s - run_s) / run_s) AS model_error",
        "avg(abs(median_s - run_s) / run_s) AS baseline_error",
    )
    return ModelResult(predictions, metrics)


def _predict(training: DataFrame, sections: DataFrame) -> DataFrame:
    min_log_time, max_log_time = training.selectExpr(
        "min(log_time)", "max(log_time)"
    ).first()
    if min_log_time is None:
        return sections.selectExpr(
            *ROUTE, *LINK_KEY, f"{_HEURISTIC_RUN_TIME_SQL} AS predicted_s"
        )

    training = with_feature_vector(training, _FEATURES)
    model = LinearRegression(labelCol="log_time", solver="normal", regParam=1e-3).fit(
        training
    )
    training, sections = model.transform(training), model.transform(
        with_feature_vector(sections, _FEATURES)
    )
    for group_cols in _EFFECT_GROUP_KEYS:
        # Adding 1 to the count shrinks the effects of small groups towards zero.
        effects = training.groupBy(*group_cols).agg(
            F.expr("sum(log_time - prediction) / (count(*) + 1) AS effect")
        )
        training, sections = (
            _apply_group_effects(df, effects, group_cols) for df in (training, sections)
        )
    clipped_prediction = F.least(
        F.greatest("prediction", F.lit(min_log_time)), F.lit(max_log_time)
    )
    return sections.select(
        *ROUTE, *LINK_KEY, F.exp(clipped_prediction).alias("predicted_s")
    )


def _apply_group_effects(
    sections: DataFrame, effects: DataFrame, group_cols: list[str]
) -> DataFrame:
    adjusted = sections.join(effects, group_cols, "left").withColumn(
        "prediction", F.expr("prediction + coalesce(effect, 0)")
    )
    return adjusted.drop("effect")
