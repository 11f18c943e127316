"""SentencePiece encoding with sampled segmentations (subword regularization), and lossless decoding."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.llm.corpus import rebatch_by_text_bytes, select_texts
from placewise.llm.piece_lattice import PieceLattice


def sample_pieces(
    docs_df: DataFrame, model_path: str, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Encode each row, returning `doc_id`, `ids`, `n_pieces` and `lossless` (whether the ids decode to the input).

    Segmentations are sampled in proportion to their probability to the power `alpha`: 0 samples uniformly, and a
    large value always picks the best. Sampling is deterministic given `seed`, `doc_id` and the text, regardless of
    partitioning, so retries and duplicate rows produce the same ids; change `seed` for each epoch. Rows with a null
    id share one sampling key. Null or empty text produces no ids. Executors do not need the model file. Texts are
    never truncated, even if they contain no spaces. No other columns are read, and empty input returns no rows.
    """
    if alpha < 0:
        raise ValueError("alpha must not be negative.")
    lattice_bc = docs_df.sparkSession.sparkContext.broadcast(
        PieceLattice(model_path, alpha)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            ids = lattice_bc.value.sample(
                batch["text"].to_pylist(), batch["key"].to_numpy()
            )
            lossless = pc.equal(
                lattice_bc.value.decode(ids), batch["text"].cast(pa.binary())
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "lossless": lossless}
            )

    keyed_df = select_texts(docs_df).withColumn(
        "key", F.xxhash64("doc_id", F.lit(seed))
    )
    encoded_df = keyed_df.mapInArrow(
        encode_batches, "doc_id bigint, ids array<int>, lossless boolean"
    )
    return encoded_df.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_pieces", "lossless"
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode `ids` into `text`, which is null if `ids` is null or contains a null. Invalid UTF-8 becomes U+FFFD.

    An existing `text` column is overwritten; all other columns are preserved.
    """
    lattice_bc = encoded_df.sparkSession.sparkContext.broadcast(
        PieceLattice(model_path, alpha=0)
    )

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return lattice_bc.value.decode(ids)

    return encoded_df.withColumn(
        "text", F.make_valid_utf8(decode_ids("ids").cast("string"))
    )
