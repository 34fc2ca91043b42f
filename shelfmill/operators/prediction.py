"""Models that impute missing catalog values. Both are fitted by aggregation and have a fixed size."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame

from shelfmill.functions.sql import literal, quoted
from shelfmill.functions.statistics import COLLINEAR_TOLERANCE, covariance
from shelfmill.functions.text import strip
from shelfmill.operators.relational import (
    aggregate,
    extend,
    keep_present,
    project,
    with_scalar_subquery,
)
from shelfmill.runtime import coalesce_for_aggregation

_WORD_PATTERN = literal(r"[\p{L}\p{M}\p{N}]+")


def with_regression_estimate(
    df: DataFrame, target: str, feature1: str, feature2: str, output_column: str
) -> DataFrame:
    """Fit ``target = a + b * feature1 + c * feature2`` by least squares and add the estimate.

    Rows with a null ``target`` get an estimate but are excluded from the fit. All estimates are
    null if the training rows do not uniquely determine a, b and c.
    """
    u, v = quoted(feature1), quoted(feature2)
    training_df = project(
        keep_present(df, target, feature1, feature2), u=u, v=v, t=quoted(target)
    )
    moments = aggregate(
        training_df,
        **{f"mean_{column}": f"avg({column})" for column in "uvt"},
        **{pair: covariance(*pair) for pair in ("uu", "uv", "vv", "ut", "vt")},
    )
    is_solvable = f"uv * uv < (1 - {COLLINEAR_TOLERANCE}) * uu * vv"
    determinant = f"if({is_solvable}, uu * vv - uv * uv, NULL)"
    coefficients = extend(
        moments,
        b=f"(ut * vv - vt * uv) / {determinant}",
        c=f"(vt * uu - ut * uv) / {determinant}",
    )
    estimate = (
        f"_fit.mean_t + _fit.b * ({u} - _fit.mean_u) + _fit.c * ({v} - _fit.mean_v)"
    )
    return extend(
        with_scalar_subquery(df, "_fit", coefficients), **{output_column: estimate}
    ).drop("_fit")


def with_predicted_category(
    books: DataFrame,
    training_df: DataFrame,
    n_features: int = 2**16,
    smoothing: float = 0.3,
) -> DataFrame:
    """Add ``predicted_category`` to ``books``, trained on the ``category`` of ``training_df``.

    The model is complement naive Bayes (Rennie et al., 2003), which avoids standard naive Bayes'
    bias towards large categories. Words and tags are hashed, so the model size is the number of
    categories times ``n_features``, regardless of catalog size. Counts are integers, so training is
    deterministic. The prediction is null if ``training_df`` is empty.
    """
    if training_df.isEmpty():
        return extend(books, predicted_category="string(NULL)")
    pipeline = Pipeline(
        stages=[
            StringIndexer(
                inputCol="category", outputCol="_label", stringOrderType="alphabetAsc"
            ),
            HashingTF(
                inputCol="_terms",
                outputCol="_features",
                numFeatures=n_features,
                binary=True,
            ),
            NaiveBayes(
                featuresCol="_features",
                labelCol="_label",
                predictionCol="_predicted",
                probabilityCol="",
                rawPredictionCol="",
                modelType="complement",
                smoothing=smoothing,
            ),
        ]
    )
    label_indexer, hashing_tf, model = pipeline.fit(
        _with_terms(coalesce_for_aggregation(training_df))
    ).stages
    label_decoder = IndexToString(
        inputCol="_predicted",
        outputCol="predicted_category",
        labels=label_indexer.labelsArray[0],
    )
    predictions = label_decoder.transform(
        model.transform(hashing_tf.transform(_with_terms(books)))
    )
    return project(predictions, *books.columns, "predicted_category")


def _with_terms(books: DataFrame) -> DataFrame:
    text = "lower(concat_ws(' ', book_name, annotation, description))"
    tags = (
        f"transform(array_compact(tags_all), tag -> concat('#', lower({strip('tag')})))"
    )
    words = f"regexp_extract_all({text}, {_WORD_PATTERN}, 0)"
    return extend(books, _terms=f"concat({words}, coalesce({tags}, array()))")
