"""Classifier-based drift detection (adversarial validation) for drift that no rule covers."""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftmend.functions.columns import named
from driftmend.functions.keys import fingerprint
from driftmend.operators.diff import union_old_and_new
from driftmend.operators.schema import is_numeric
from driftmend.runtime import (
    checkpoint,
    configured,
    create_dataframe,
    get_shuffle_partitions,
)

NUM_FOLDS = 5
TEXT_BUCKETS = 1024
RANKING_SCHEMA = "place int, column_name string, importance double, holdout_auc double"
# The trainer caches each partition as one block and rereads it for every tree level.
# A cached row of 20 columns takes 300 bytes, over ten times its size in a Parquet file.
TRAINING_SPLIT_BYTES = 8 * 1024 * 1024
TRAINING_ROWS_PER_TASK = 1_000_000
# Declaring the number of classes saves the trainer a pass over the data.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def rank_drifting_columns(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    n_trees: int = 12,
    max_depth: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Train a random forest to distinguish the tables, and rank ``columns`` by feature importance.

    ``holdout_auc`` is about 0.5 if the tables are similar, in which case ``importance`` is
    meaningless. Every row is used: one of five folds for the AUC and the rest for training, split
    by ``keys`` so that duplicates fall in the same fold. If either table has too few rows to appear
    in both the training and holdout sets, no model is trained and the AUC is null.

    Training scales by adding tasks rather than enlarging them. Spark samples each tree's rows per
    partition, so a ``seed`` is reproducible only while the partitioning stays the same.
    """
    spark = baseline.sparkSession
    combined_df = union_old_and_new(
        baseline, current, list(dict.fromkeys([*columns, *keys]))
    )
    column_types = dict(combined_df.dtypes)
    features = [
        (name, feature)
        for name in columns
        for feature in _build_feature_columns(name, column_types[name])
    ]
    model_columns = [
        array_to_vector(F.array(*[feature for _, feature in features])).alias(
            "features"
        ),
        F.col("is_new").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
    ]
    is_holdout = F.pmod(fingerprint(keys), NUM_FOLDS) == 0
    split_counts = {
        row[:2]: row[2]
        for row in combined_df.groupBy("is_new", is_holdout).count().collect()
    }

    importance, auc = Counter(), None
    if len(split_counts) == 4:
        # Balance the class weights; otherwise the model could ignore a small load at little cost.
        weight = F.when(
            F.col("is_new"), split_counts[False, False] / split_counts[True, False]
        ).otherwise(1.0)
        classifier = RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="0.5",
            weightCol="weight",
            seed=seed,
        )
        with configured(
            spark, {"spark.sql.files.maxPartitionBytes": str(TRAINING_SPLIT_BYTES)}
        ):
            train_df = _repartition_if_oversized(combined_df.filter(~is_holdout))
            model = classifier.fit(
                train_df.select(*model_columns, weight.alias("weight"))
            )
        predictions = model.transform(
            combined_df.filter(is_holdout).select(*model_columns)
        )
        auc = BinaryClassificationEvaluator().evaluate(predictions)
        for (name, _), gain in zip(features, model.featureImportances.toArray()):
            importance[name] += float(gain)

    ranked_columns = sorted(columns, key=lambda name: (-importance[name], name))
    records = [
        {
            "place": rank,
            "column_name": name,
            "importance": importance[name],
            "holdout_auc": auc,
        }
        for rank, name in enumerate(ranked_columns, start=1)
    ]
    return create_dataframe(spark, records, RANKING_SCHEMA)


def _repartition_if_oversized(df: DataFrame) -> DataFrame:
    """Repartition ``df`` only if a partition is too large, e.g. because of a huge row group."""
    partition_counts = df.groupBy(F.spark_partition_id()).count()
    n_rows, max_partition_rows = partition_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    if max_partition_rows <= TRAINING_ROWS_PER_TASK:
        return df
    n_partitions = max(
        math.ceil(n_rows / TRAINING_ROWS_PER_TASK),
        get_shuffle_partitions(df.sparkSession),
    )
    # Row order after a shuffle is nondeterministic, and the trainer's sampling depends on it.
    sort_key = fingerprint([named(name) for name in df.columns])
    # Checkpoint because the trainer plans its input several times and would repeat the shuffle.
    return checkpoint(df.repartition(n_partitions).sortWithinPartitions(sort_key))


def _build_feature_columns(name: str, data_type: str) -> list[Column]:
    """Encode a column as a numeric feature and a null indicator."""
    column = named(name)
    if is_numeric(data_type):
        value = F.nanvl(column.cast("double"), F.lit(0.0))
    elif data_type.startswith("timestamp"):
        # Use only the hour: the date would leak the label even when nothing has drifted.
        value = F.hour(column)
    else:
        value = F.pmod(F.xxhash64(column), TEXT_BUCKETS)
    return [
        F.coalesce(value.cast("double"), F.lit(0.0)),
        column.isNull().cast("double"),
    ]
