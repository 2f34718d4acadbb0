"""Score streaming data with a saved model."""

from datetime import date, timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.ml.models import load_model
from tickloom.streaming.runner import append_to_folder, read_stream

SCORE_SCHEMA = "review_id bigint, spread_bp double, prediction double"


def stream_score_reviews(
    spark: SparkSession,
    reviews: str,
    model: str,
    output: str,
    checkpoint: str,
    since: date,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append a saved model's predicted spread for each review dated ``since`` or later."""
    incoming = read_stream(spark, reviews, "credit_reviews").filter(
        F.col("reviewed_on") >= since
    )
    scored = load_model(spark, model).transform(incoming)
    scores = scored.select("review_id", "spread_bp", "prediction")
    return append_to_folder(scores, output, checkpoint, every)
