"""Document quality scoring with a classifier trained on labelled documents.

A factorization machine captures feature interactions: a high symbol ratio is normal in source code but signals low
quality in prose, and repeated words matter less in a long text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from placewise.llm.corpus import rebatch_by_text_bytes, iter_text_slices
from placewise.llm.factorization import FactorizationMachine, SparseRows
from placewise.llm.quality_features import (
    FEATURE_FIELDS,
    extract_features,
    feature_count,
    feature_field_indices,
)
from placewise.llm.words import sizes_to_offsets
from placewise.plans.arrays import create_small_dataframe
from placewise.plans.checkpoints import checkpoint, measure
from placewise.plans.joins import lookup

_MODEL_SCHEMA = (
    "bias double, weights array<double>, factors array<double>, metadata array<string>"
)


@dataclass(frozen=True)
class QualityModel:
    """A factorization machine over text features and the columns listed in `metadata`."""

    machine: FactorizationMachine
    metadata: tuple[str, ...] = ()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory, so that later batches can be scored consistently."""
        row = (
            self.machine.bias,
            self.machine.weights,
            self.machine.factors.ravel(),
            self.metadata,
        )
        create_small_dataframe(spark, [row], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by `save`. It reproduces the original model's scores exactly."""
        bias, weights, factors, metadata = (
            column[0] for column in spark.read.parquet(path).toArrow().columns
        )
        if len(weights) != feature_count(len(metadata)):
            raise ValueError(f"The model at {path} was fitted to other features.")
        factors = factors.values.to_numpy().reshape(len(weights), -1)
        return cls(
            FactorizationMachine(bias.as_py(), weights.values.to_numpy(), factors),
            tuple(metadata.as_py()),
        )


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    metadata: Sequence[str] = (),
    sample_rows: int = 10_000,
    max_entries: int = 5_000_000,
) -> QualityModel:
    """Train on the `text` and `metadata` columns of the documents in `labels_df` (`doc_id`, `quality` 0 or 1).

    Samples about `sample_rows` whole documents by id hash, capped at `max_entries` feature entries in total. Null
    ids and labels are ignored, rows are deduplicated, and a document with conflicting labels counts as low quality.
    With only one class, every text gets the same score; with no labels, that score is 0.5.
    """
    input_df = docs_df.select(
        F.expr("bigint(doc_id) AS doc_id"),
        "text",
        _hashed(docs_df, metadata).alias("metadata"),
    )
    labelled = (
        labels_df.groupBy("doc_id")
        .agg((F.min(F.col("quality").cast("int")) > 0).alias("is_good"))
        .dropna()
    )
    labelled = measure(labelled.join(input_df, "doc_id", "left_semi"))
    sampled_df = labelled.frame.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(max(labelled.rows, 1))) < sample_rows
    )
    schema = "doc_id bigint, is_good boolean, features array<int>, values array<float>"
    features_df = checkpoint(
        lookup(input_df, sampled_df, ["doc_id"])
        .mapInArrow(_featurize_examples, schema)
        .distinct()
    )

    sizes = (
        features_df.groupBy("doc_id")
        .agg(F.sum(F.size("features")))
        .orderBy(F.hash("doc_id"), "doc_id")
        .toArrow()
    )
    sizes = sizes.filter(sizes[1].to_numpy() <= max_entries)
    train_ids_df = docs_df.sparkSession.createDataFrame(
        sizes.filter(np.cumsum(sizes[1]) <= max_entries).select(["doc_id"])
    )
    train_table = (
        features_df.join(F.broadcast(train_ids_df), "doc_id")
        .toArrow()
        .sort_by("doc_id")
    )
    features, values = (
        train_table[name].combine_chunks() for name in ("features", "values")
    )
    offsets = sizes_to_offsets(features.value_lengths().to_numpy())
    examples = SparseRows(
        offsets, features.flatten().to_numpy(), values.flatten().to_numpy()
    )
    machine = FactorizationMachine.fit(
        examples, train_table["is_good"].to_numpy(), feature_count(len(metadata))
    )
    return QualityModel(machine, tuple(metadata))


def score_quality(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the predicted probability that each document is high quality.

    The score depends only on the full, untruncated `text` and the model's metadata columns, so duplicate rows get
    the same score. Null text is treated as empty, and null metadata is its own category. An existing `score` column
    is overwritten, all other columns are preserved, and empty input returns no rows.
    """
    machine_bc = docs_df.sparkSession.sparkContext.broadcast(model.machine)
    n_metadata = len(model.metadata)

    @F.arrow_udf("double")
    def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        hashes = metadata.flatten().to_numpy().reshape(len(texts), n_metadata)
        scores = (
            machine_bc.value.probabilities(
                extract_features(texts[chunk], hashes[chunk])
            )
            for chunk in iter_text_slices(texts)
        )
        return pa.array(np.concatenate([[], *scores]))

    return docs_df.withColumn("score", score("text", _hashed(docs_df, model.metadata)))


def explain_quality(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add an `evidence` struct of additive contributions to the score's log odds. Negative values lower the score.

    Its fields are `bias`, the individual contributions of `words`, `structure` and `metadata`, and their pairwise
    interactions, such as `words_with_structure`. Averaged by source, they show why a filter drops that source. Edge
    cases are handled as in `score_quality`. An existing `evidence` column is overwritten; all others are preserved.
    """
    machine_bc = docs_df.sparkSession.sparkContext.broadcast(model.machine)
    n_metadata = len(model.metadata)
    field_names = [
        "bias",
        *FEATURE_FIELDS,
        *map("_with_".join, combinations(FEATURE_FIELDS, 2)),
    ]

    @F.arrow_udf(", ".join(f"{name} double" for name in field_names))
    def explain(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        machine = machine_bc.value
        hashes = metadata.flatten().to_numpy().reshape(len(texts), n_metadata)
        contributions = np.full((len(field_names), len(texts)), machine.bias)
        field_indices = feature_field_indices(n_metadata)
        for chunk in iter_text_slices(texts):
            contributions[1:, chunk] = machine.margin_parts(
                extract_features(texts[chunk], hashes[chunk]),
                field_indices,
                len(FEATURE_FIELDS),
            ).T
        return pa.StructArray.from_arrays(list(contributions), field_names)

    return docs_df.withColumn(
        "evidence", explain("text", _hashed(docs_df, model.metadata))
    )


def _hashed(docs_df: DataFrame, metadata: Sequence[str]) -> Column:
    """Return an array with one hash per metadata column. Numeric values are bucketed on a log scale first."""
    hashes = []
    for name in metadata:
        value = F.col(f"`{name.replace('`', '``')}`")
        if isinstance(docs_df.schema[name].dataType, NumericType):
            value = F.signum(value) * F.rint(F.log2(1 + F.abs(value.cast("double"))))
        hashes.append(F.xxhash64(value))
    return F.array(*hashes).cast("array<bigint>")


def _featurize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches):
        hashes = batch["metadata"].flatten().to_numpy()
        sparse_rows = extract_features(
            batch["text"], hashes.reshape(len(batch), len(hashes) // len(batch))
        )
        features = pa.ListArray.from_arrays(
            sparse_rows.bounds, sparse_rows.features.astype(np.int32)
        )
        values = pa.ListArray.from_arrays(
            sparse_rows.bounds, sparse_rows.values.astype(np.float32)
        )
        yield batch.select(["doc_id", "is_good"]).append_column(
            "features", features
        ).append_column("values", values)
