"""Evaluation metrics and diagnostics for the saved model."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.frames import union_user_and_book
from shelfrank.operators import diagnostics, evaluation
from shelfrank.operators.preparation import rated_triples
from shelfrank.operators.ranking import compute_metrics_by_cutoff, user_metrics
from shelfrank.operators.scoring import predict, rating_errors
from shelfrank.plans.evaluate import evaluate
from shelfrank.sources.tables import DataFolder

CUTOFFS = (1, 10, 50, 100, 500)


def evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, precision at 500 and mean average precision on the test split."""
    report = evaluate(
        spark, DataFolder(spark, data_dir).path("test_interactions"), data_dir, data_dir
    )
    return report.select("n_scored", "rmse", "n_users", "precision_at_500", "mean_ap")


def rmse_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out RMSE by split and rating, to show how preference scores relate to star ratings."""
    data = DataFolder(spark, data_dir)
    return rating_errors(
        predict(data.held_out(), data.model()), "split_name", "rating"
    ).drop("zero_rmse")


def user_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and average precision per test user, to find users with poor recommendations."""
    data = DataFolder(spark, data_dir)
    hits = _compute_hits(data, "test_interactions").join(
        data.labels().user, "user_label"
    )
    return hits.select(
        "user_id",
        "n_truth",
        *(metric.alias(name) for name, metric in user_metrics().items())
    )


def hit_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each test user's top 500 with their ground truth and return the ranks of the held-out books."""
    return _compute_hits(DataFolder(spark, data_dir), "test_interactions")


def ranking_metrics_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics on the validation split at several cutoffs, to choose how many books to show."""
    return compute_metrics_by_cutoff(
        _compute_hits(DataFolder(spark, data_dir), "validation_interactions"), CUTOFFS
    )


def ranking_metrics_unshelved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics as served: shelved books are excluded, and only new positive ratings are hits."""
    data = DataFolder(spark, data_dir)
    return evaluation.evaluate_as_served(data.model(), *_read_history_and_test(data))


def ranking_metrics_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for users grouped by the size of their training history."""
    data = DataFolder(spark, data_dir)
    return evaluation.evaluate_by_history(data.model(), *_read_history_and_test(data))


def popularity_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for the baseline that recommends the most-rated books to every user."""
    data = DataFolder(spark, data_dir)
    return evaluation.evaluate_popularity(data.model(), *_read_history_and_test(data))


def book_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often each book is recommended and rated, to measure coverage and popularity bias."""
    data = DataFolder(spark, data_dir)
    return diagnostics.exposure(data.model(), data.read("interactions"))


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many held-out rows evaluation drops, and why."""
    data = DataFolder(spark, data_dir)
    return diagnostics.cold_start_outcomes(data.held_out(), data.model())


def saved_model_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the saved label mappings and factor vectors are consistent."""
    return diagnostics.audit_model(DataFolder(spark, data_dir).model())


def vector_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimensions of the saved user and book vectors. Fails if they vary within either side."""
    factors = DataFolder(spark, data_dir).factors()
    return union_user_and_book(lambda side: diagnostics.vector_length(factors[side]))


def saved_model_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's training loss on the current interactions, to measure staleness."""
    data = DataFolder(spark, data_dir)
    return diagnostics.model_loss(
        data.model(), rated_triples(data.read("interactions"))
    )


def _read_history_and_test(data: DataFolder) -> tuple[DataFrame, DataFrame]:
    return data.read("interactions"), data.read("test_interactions")


def _compute_hits(data: DataFolder, table_name: str) -> DataFrame:
    model = data.model()
    return evaluation.model_hits(
        model.factors, evaluation.held_out_truth(model, data.read(table_name))
    )
