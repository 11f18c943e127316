"""Filter documents by id without shuffling their text.

Deduplication operates on digests and ids, and its results must then be joined back to the full rows. A shuffle join
would move the whole corpus, so id sets are stored as bitmaps, with one row per non-empty range of 64 ids. With
consecutive ids, any subset of 67 million documents is then small enough to broadcast. The bitmap is exact and its
size is measured; one that is too large to broadcast falls back to a shuffle join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.llm.corpus import row_as_struct
from placewise.plans.checkpoints import measure
from placewise.plans.joins import can_broadcast, lookup

_WORD_INDEX_SQL = "shiftright(bigint(doc_id), 6)"
_BIT_MASK_SQL = "shiftleft(1L, int(doc_id & 63))"
_IS_MEMBER_SQL = f"coalesce(id_bits & {_BIT_MASK_SQL} != 0, false)"


class IdSet:
    """A bitmap of non-null `doc_id` values. DataFrames it filters must not have an `id_word` or `id_bits` column."""

    def __init__(self, ids: DataFrame):
        ids_by_word = ids.filter("doc_id IS NOT NULL").groupBy(
            F.expr(f"{_WORD_INDEX_SQL} AS id_word")
        )
        self.bitmap = measure(
            ids_by_word.agg(F.expr(f"bit_or({_BIT_MASK_SQL}) AS id_bits"))
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows whose `doc_id` is in the set (semi join)."""
        return self._filter(docs, "inner", _IS_MEMBER_SQL)

    def drop(self, docs: DataFrame) -> DataFrame:
        """Return the rows whose `doc_id` is null or not in the set (anti join)."""
        return self._filter(docs, "left", f"NOT {_IS_MEMBER_SQL}")

    def _filter(self, docs: DataFrame, how: str, condition: str) -> DataFrame:
        joined_df = lookup(
            docs.withColumn("id_word", F.expr(_WORD_INDEX_SQL)),
            self.bitmap,
            ["id_word"],
            how,
        )
        return joined_df.filter(condition).drop("id_word", "id_bits")


def join_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left-join `docs` to `annotations` on `doc_id`.

    If the annotations are too large to broadcast but their ids are not, only the annotated rows are shuffled.
    """
    measured = measure(annotations)
    if not can_broadcast(measured) and can_broadcast(
        (id_set := IdSet(measured.frame)).bitmap
    ):
        return lookup(id_set.keep(docs), measured, ["doc_id"]).unionByName(
            id_set.drop(docs), allowMissingColumns=True
        )
    return lookup(docs, measured, ["doc_id"], "left")


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Remove the rows of `docs` dropped by deduplication, keeping a single copy of any repeated row.

    `decisions` has `doc_id` and `kept` for each row of `docs` with a non-null id. Rows with a null id are preserved.
    """
    kept_counts_df = decisions.groupBy("doc_id").agg(
        F.count_if("kept").alias("kept_rows")
    )
    affected_ids = measure(
        kept_counts_df.filter("kept_rows != 1"),
        repeated=F.count_if(F.col("kept_rows") > 1),
    )
    rows_df = docs.select("doc_id", row_as_struct(docs))
    result_df = IdSet(affected_ids.frame).drop(rows_df)
    if affected_ids.figures.repeated:
        result_df = result_df.union(
            IdSet(affected_ids.frame.filter("kept_rows > 1"))
            .keep(rows_df)
            .dropDuplicates(["doc_id"])
        )
    return result_df.select("row.*")
