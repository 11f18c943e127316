"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, drop exact duplicates, drop near duplicates, remove repeated passages and
pack the remaining text. Each stage runs on the full output of the previous one.

Every stage processes texts of any length without truncation and returns an empty table for empty input. All stages
but the last preserve their input columns, whatever their names; the last reads only `doc_id` and `text`.
"""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.llm.corpus import (
    small_arrow_batches,
    use_small_arrow_batches,
    row_as_struct,
)
from placewise.llm.exact_dedup import drop_exact_duplicates
from placewise.llm.near_dedup import drop_near_duplicates
from placewise.llm.packing import pack_pieces
from placewise.llm.queries import SEQUENCE_LENGTH
from placewise.llm.substring_dedup import remove_repeated_passages
from placewise.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from placewise.llm.toxicity import drop_toxic, fit_toxicity_model
from placewise.plans.checkpoints import checkpoint, new_scratch_dir
from placewise.sources.datasets import read_table
from placewise.sources.files import FileSystem


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents scored 0.5 or higher by a toxicity model trained on the `labels` table in `sf_dir`.

    Duplicate rows are kept or dropped together, and null text is scored as an empty string. If there are no toxic
    labels, all rows are kept.
    """
    use_small_arrow_batches(spark)
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id.

    Null and empty texts are treated as equal. Rows with a null id are kept.
    """
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near duplicates, choosing the smallest id. Rows with no words or a null id are kept."""
    use_small_arrow_batches(spark)
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of long repeated passages, update `n_chars`, and drop documents that become empty.

    Rows with no removed passages are returned unchanged, even if their text is null or empty.
    """
    use_small_arrow_batches(spark)
    cleaned_df = remove_repeated_passages(
        docs.select("doc_id", "text", row_as_struct(docs))
    )
    has_removed_spans = F.size("removed_spans") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(has_removed_spans, F.length("text")).otherwise(F.col("row.n_chars")),
        )
    return (
        cleaned_df.filter(~has_removed_spans | (F.col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document into pieces and pack them into sequences of 4,096 tokens.

    Returns one row per piece, with its token `ids`, `sequence_id` and `offset`. Null or empty text produces only the
    end token.
    """
    use_small_arrow_batches(spark)
    pieces_df = tokenize_into_pieces(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), SEQUENCE_LENGTH
    )
    # Packing materializes its rows twice, so drop the large token id arrays first and join them back afterwards.
    pieces_df = checkpoint(pieces_df.withColumn("key", F.monotonically_increasing_id()))
    return (
        pack_pieces(pieces_df.drop("ids"), SEQUENCE_LENGTH)
        .join(pieces_df.select("key", "ids"), "key")
        .drop("key")
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("substring_dedup", without_repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the output of the last stage.

    Each stage's output is written as Parquet under `out` (by default a new directory in `spark.checkpoint.dir`) and
    read back for the next stage. Reusing the `out` of an interrupted run resumes after its last completed stage, so
    use a different `out` for different input. Incomplete output is left in place, and the stage is rerun into a
    directory with a numeric suffix.
    """
    out = out or new_scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    fs = FileSystem(spark, out)
    for name, stage in STAGES:
        attempt_dirs = (
            f"{out}/{name}" + f"-{attempt}" * (attempt > 1)
            for attempt in itertools.count(1)
        )
        stage_dir = next(
            path
            for path in attempt_dirs
            if not fs.exists(path) or fs.exists(f"{path}/_SUCCESS")
        )
        if not fs.exists(stage_dir):
            with small_arrow_batches(spark):
                stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs
