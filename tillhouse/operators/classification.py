"""Binary classification: stratified sampling, class-balanced logistic regression and evaluation metrics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.columns import create_literal_df, named_columns
from tillhouse.operators.ordering import add_stratified_row_numbers
from tillhouse.operators.ranks import rank_sums
from tillhouse.operators.scaling import Scale, fit_scales

_MAX_LOG_ODDS = 20.0


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression coefficients for standardised features, with their scaling parameters."""

    scales: dict[str, Scale]
    coefficients: dict[str, float]
    intercept: float
    is_fitted: bool = True

    @property
    def probability(self) -> str:
        """SQL expression for the probability of class 1, so that scoring needs only a projection."""
        terms = (
            f"({weight!r}D) * {self.scales[name].applied_to(name)}"
            for name, weight in self.coefficients.items()
        )
        return f"1 / (1 + exp(-({' + '.join([f'({self.intercept!r}D)', *terms])})))"


def stratified_split(
    df: DataFrame, label: str, key: str, test_fraction: float, seed: int
) -> DataFrame:
    """Add a ``split`` column: ``test`` for ``test_fraction`` of each class, to within one row, and ``train`` otherwise."""
    is_test = f"floor(draw * {test_fraction}BD) > floor((draw - 1) * {test_fraction}BD)"
    numbered = add_stratified_row_numbers(df, label, key, seed)
    return numbered.select(
        *df.columns, *named_columns(split=f"if({is_test}, 'test', 'train')")
    )


def stratified_folds(
    df: DataFrame, label: str, key: str, num_folds: int, seed: int
) -> DataFrame:
    """Add a 1-based ``fold`` column. Within each class, fold sizes differ by at most one row."""
    return add_stratified_row_numbers(df, label, key, seed).select(
        *df.columns, *named_columns(fold=f"int((draw - 1) % {num_folds}) + 1")
    )


def fit_balanced_logistic(
    train: DataFrame, features: Sequence[str], label: str, max_iterations: int = 500
) -> LogisticModel:
    """Fit a logistic regression that minimises summed class-balanced log loss plus half the squared L2 norm.

    With only one class the loss has no minimum, so return a constant model that predicts that class with
    near certainty and has ``is_fitted=False``. For empty input, the model always predicts 0.5.
    """
    scales = fit_scales(train, {name: name for name in features})
    total, positives = train.agg(
        *named_columns(total="count(*)", positives=f"count_if({label} = 1)")
    ).first()
    if not 0 < positives < total:
        intercept = _MAX_LOG_ODDS * ((positives > 0) - (positives < total))
        return LogisticModel(
            scales, dict.fromkeys(features, 0.0), intercept, is_fitted=False
        )
    scaled_features = expr(
        f"array({', '.join(scales[name].applied_to(name) for name in features)})"
    )
    class_weight_sql = (
        f"{total}L / (2 * if({label} = 1, {positives}L, {total - positives}L))"
    )
    examples = train.select(
        array_to_vector(scaled_features).alias("features"),
        *named_columns(label=f"double({label})", weight=class_weight_sql),
    )
    # MLlib averages the loss over the total weight, so scale down the penalty by the same factor.
    model = LogisticRegression(
        weightCol="weight",
        regParam=1 / total,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-8,
    ).fit(examples)
    return LogisticModel(
        scales,
        dict(zip(features, model.coefficients.toArray().tolist())),
        model.intercept,
    )


def roc_auc(
    scored: DataFrame, label: str, score: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``total``, ``positives`` and the exact ``roc_auc`` for each group. Tied scores count as half."""
    u_statistic_sql = "rank_sums[1] - double(sizes[1]) * (sizes[1] + 1) / 2"
    return rank_sums(scored, score, label, 2, group_by).select(
        *group_by,
        *named_columns(
            total="sizes[0] + sizes[1]",
            positives="sizes[1]",
            roc_auc=f"try_divide({u_statistic_sql}, double(sizes[0]) * sizes[1])",
        ),
    )


def classification_report(
    scored: DataFrame,
    label: str,
    prediction: str,
    score: str,
    class_names: Sequence[str],
) -> DataFrame:
    """Compute precision, recall and F1 for both classes, plus their macro and weighted averages.

    Every row also includes the overall ``accuracy`` and ``roc_auc``. Empty input produces an empty report.
    """
    confusion_counts = scored.groupBy(label, prediction).count().collect()
    total = sum(n for _, _, n in confusion_counts)
    count_cols = ("support", "predicted", "correct")
    metric_cols = ("precision", "recall", "f1")

    def compute_class_metrics(class_id: int) -> dict:
        support = sum(n for actual, _, n in confusion_counts if actual == class_id)
        num_predicted = sum(
            n for _, predicted, n in confusion_counts if predicted == class_id
        )
        num_correct = sum(
            n
            for actual, predicted, n in confusion_counts
            if actual == predicted == class_id
        )
        metrics = (
            (
                num_correct / num_predicted,
                num_correct / support,
                2 * num_correct / (num_predicted + support),
            )
            if num_correct
            else (0, 0, 0)
        )
        return {
            "label": class_names[class_id],
            **dict(
                zip(
                    count_cols + metric_cols,
                    (support, num_predicted, num_correct, *metrics),
                )
            ),
        }

    report = []
    if total:
        class_rows = [compute_class_metrics(0), compute_class_metrics(1)]
        totals = {name: sum(row[name] for row in class_rows) for name in count_cols}
        macro = {name: sum(row[name] for row in class_rows) / 2 for name in metric_cols}
        weighted = {
            name: sum(row[name] * row["support"] for row in class_rows) / total
            for name in metric_cols
        }
        overall = {
            "accuracy": totals["correct"] / total,
            "roc_auc": roc_auc(scored, label, score).first().roc_auc,
        }
        averages = [
            {"label": "macro", **totals, **macro},
            {"label": "weighted", **totals, **weighted},
        ]
        report = [row | overall for row in class_rows + averages]
    schema_fields = [f"{name} BIGINT" for name in count_cols] + [
        f"{name} DOUBLE" for name in (*metric_cols, "accuracy", "roc_auc")
    ]
    return create_literal_df(
        scored.sparkSession, report, ", ".join(["label STRING", *schema_fields])
    )
