"""Feature standardization and principal component analysis (PCA)."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tillhouse.functions.columns import named_columns


class Scale(NamedTuple):
    """The mean and divisor used to standardize a feature."""

    mean: float
    divisor: float

    def applied_to(self, expr: str) -> str:
        """Return SQL that standardizes ``expr``."""
        return f"((double({expr}) - ({self.mean!r}D)) / {self.divisor!r}D)"


def fit_scales(df: DataFrame, features: Mapping[str, str]) -> dict[str, Scale]:
    """Compute each feature expression's mean and population standard deviation. Constant features scale to 0."""

    def moments_sql(expr: str) -> str:
        mean_and_stddev = f"struct(avg({expr}), stddev_pop({expr}))"
        return f"if(min({expr}) < max({expr}), {mean_and_stddev}, struct(coalesce(min({expr}), 0D), 1D))"

    stats = df.agg(
        *named_columns(
            **{name: moments_sql(f"double({sql})") for name, sql in features.items()}
        )
    ).first()
    return {name: Scale(*stats[name]) for name in features}


def standardize(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Add a column for each feature expression, scaled to mean 0 and population standard deviation 1."""
    scales = fit_scales(df, features)
    return df.select(
        "*",
        *named_columns(
            **{name: scales[name].applied_to(sql) for name, sql in features.items()}
        ),
    )


def principal_components(
    df: DataFrame, features: Sequence[str], num_components: int
) -> DataFrame:
    """Add the score ``pca_<i>`` and explained variance ratio ``explained_<i>`` of each leading component.

    Components are numbered from 1. The covariance matrix is computed in a single aggregation. Each component's
    sign is chosen so that its largest loading is positive, which keeps plots from flipping between runs.
    """
    means_sql = ", ".join(f"coalesce(avg({name}), 0)" for name in features)
    covariances_sql = ", ".join(
        f"coalesce(covar_pop({min(a, b)}, {max(a, b)}), 0)"
        for a in features
        for b in features
    )
    means, covariances = df.agg(
        *named_columns(centre=f"array({means_sql})", matrix=f"array({covariances_sql})")
    ).first()
    variances, eigenvectors = np.linalg.eigh(
        np.reshape(covariances, (len(features), -1))
    )
    variances = variances.clip(min=0)[::-1].tolist()

    score_exprs, variance_ratio_exprs = {}, {}
    for component, vector in enumerate(eigenvectors.T[::-1][:num_components], 1):
        loadings = (vector * np.sign(vector[np.abs(vector).argmax()])).tolist()
        terms = (
            f"({name} - ({mean!r}D)) * ({weight!r}D)"
            for name, mean, weight in zip(features, means, loadings)
        )
        score_exprs[f"pca_{component}"] = " + ".join(terms)
        variance_ratio_exprs[f"explained_{component}"] = (
            f"try_divide({variances[component - 1]!r}D, {sum(variances)!r}D)"
        )
    return df.select("*", *named_columns(**score_exprs, **variance_ratio_exprs))
