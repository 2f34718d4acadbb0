"""Index encoding for categorical features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.lookup import LookupTable
from tickloom.operators.ranking import rank_cross_section
from tickloom.session import materialize


def encode(df: DataFrame, train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a 0-based ``<column>_index`` per string column, by descending frequency in ``train``.

    Ties are broken lexicographically. Nulls and unseen categories share the next unused index.
    Unlike MLlib's ``StringIndexer``, this keeps the vocabulary in a DataFrame, so it supports any
    cardinality.
    """
    unpivoted = train.unpivot([], list(columns), "column", "category").dropna()
    counts = unpivoted.groupBy("column", "category").count()
    ranked = materialize(
        rank_cross_section(counts, "count", ["column"], tiebreak="category")
    )
    vocab_sizes = dict(ranked.groupBy("column").count().collect())
    for name in columns:
        index_col = f"{name}_index"
        vocabulary = ranked.filter(F.col("column") == name).select(
            F.col("category").alias(name),
            (F.col("rank") - 1).cast("int").alias(index_col),
        )
        df = (
            LookupTable(vocabulary, [name])
            .attach(df)
            .fillna({index_col: vocab_sizes.get(name, 0)})
        )
    return df
