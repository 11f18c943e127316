"""Toxicity scoring on deobfuscated text."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placewise.llm.corpus import (
    select_texts_with_id,
    stratified_sample,
    iter_text_slices,
    row_as_struct,
)
from placewise.llm.cues import CueClassifier, ScanConfig
from placewise.llm.deobfuscation import Deobfuscator
from placewise.llm.minhash import MinHashConfig
from placewise.plans.joins import lookup


@dataclass(frozen=True)
class ToxicityModel:
    """Deobfuscates a text and then classifies it."""

    deobfuscator: Deobfuscator
    classifier: CueClassifier

    def scores(self, texts: Sequence[str | None]) -> list[float]:
        """Return the probability that each text is toxic."""
        return [
            self.classifier.score(text) for text in self.deobfuscator.restore(texts)
        ]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 5_000,
    chars_per_class: int = 16_000_000,
    scan_config: ScanConfig = ScanConfig(),
) -> ToxicityModel:
    """Fit the deobfuscator on all `docs`, and the classifier on those in `labels` (`doc_id`, `toxic` 0 or 1).

    The classifier is fitted on a sample of about `rows_per_class` untruncated documents per label, capped at
    `chars_per_class` characters. Null labels are ignored, and a document with both labels counts as toxic.
    If there are no toxic examples, every text scores 0.
    """
    deobfuscator = Deobfuscator.fit(docs)
    sample = _sample_training_data(
        select_texts_with_id(docs), labels, rows_per_class, chars_per_class
    )
    deobfuscated = deobfuscate_texts(sample, deobfuscator).select(
        "doc_id", "toxic", "class_rows", "restored"
    )
    rows = sorted(deobfuscated.collect())
    toxic_texts, clean_texts = (
        [row.restored for row in rows if row.toxic == label] for label in (True, False)
    )
    class_sizes = {row.toxic: row.class_rows for row in rows}
    base_rate = class_sizes.get(True, 0) / (sum(class_sizes.values()) + 1)
    return ToxicityModel(
        deobfuscator,
        CueClassifier.fit(
            list(_skip_near_duplicates(toxic_texts)),
            clean_texts,
            base_rate,
            scan_config,
        ),
    )


def deobfuscate_texts(docs: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Add `restored`, the text used for scoring: lowercase letters and spaces. Null text becomes an empty string."""
    broadcast_deobfuscator = docs.sparkSession.sparkContext.broadcast(deobfuscator)

    @F.arrow_udf("string")
    def deobfuscate_udf(texts: pa.Array) -> pa.Array:
        batches = (
            broadcast_deobfuscator.value.restore(texts[text_slice].to_pylist())
            for text_slice in iter_text_slices(texts)
        )
        return pa.array([text for batch in batches for text in batch], pa.string())

    return docs.withColumn("restored", deobfuscate_udf("text"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, based only on the text. Null and empty texts get the base rate.

    Texts are never truncated, and duplicate rows get the same score. Ties between equally likely deobfuscations go to
    the first found. An existing `score` column is replaced, other columns are kept, and empty input gives no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        batches = (
            broadcast_model.value.scores(texts[text_slice].to_pylist())
            for text_slice in iter_text_slices(texts)
        )
        return pa.array([score for batch in batches for score in batch], pa.float64())

    return docs.withColumn("score", score_udf("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    scored = score_toxicity(docs.select("text", row_as_struct(docs)), model)
    return scored.filter(F.col("score") < threshold).select("row.*")


def _sample_training_data(
    texts: DataFrame, labels: DataFrame, rows_per_class: int, chars_per_class: int
) -> DataFrame:
    """Sample untruncated `texts` with `toxic` and `class_rows`. The size cap is applied before any text is shuffled."""
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max(F.col("toxic").cast("int")) > 0).alias("toxic")
    )
    sampled_labels = stratified_sample(
        doc_labels.join(texts, "doc_id", "left_semi"), "toxic", rows_per_class
    )
    texts = texts.filter(F.octet_length("text") <= chars_per_class)
    lengths = lookup(texts, sampled_labels, ["doc_id"]).withColumns(
        {"chars": F.length("text"), "digest": F.xxhash64("text")}
    )
    cumulative_chars = F.sum("chars").over(
        Window.partitionBy("toxic").orderBy(F.hash("doc_id"), "doc_id")
    )
    within_budget = (
        lengths.drop("text")
        .distinct()
        .withColumn("so_far", cumulative_chars)
        .filter(F.col("so_far") <= chars_per_class)
    )
    return lookup(
        texts, within_budget.select(*sampled_labels.columns).distinct(), ["doc_id"]
    ).distinct()


def _skip_near_duplicates(texts: list[str]) -> Iterator[str]:
    """Yield the texts, skipping near-duplicates, which would otherwise make every word they share look like a cue."""
    minhash = MinHashConfig(bands=12, rows=4)
    seen_bands = set()
    for text in texts:
        bands = np.frombuffer(
            minhash.signature(minhash.shingles(text.encode())), np.uint64
        ).tolist()
        if seen_bands.isdisjoint(bands):
            yield text
        seen_bands.update(bands)
