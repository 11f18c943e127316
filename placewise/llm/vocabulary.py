"""Per-language vocabularies and per-source term frequencies.

A *term* is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. The first pass over the texts
finds the terms that meet a minimum document frequency. These are numbered in byte order and built into a `Transducer`.
The second pass encodes the texts with it, so only integer ordinals are shuffled and rare terms are dropped.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.llm.corpus import BATCH_BYTES, rebatch_by_text_bytes, to_utf8_bytes
from placewise.llm.transducer import NOT_FOUND, Transducer
from placewise.llm.words import Words, make_byte_mask, count_pairs
from placewise.plans.checkpoints import Measured, checkpoint, measure
from placewise.plans.joins import can_broadcast, lookup
from placewise.plans.ordering import add_group_row_number
from placewise.plans.parallel import task_count

# Each task builds a transducer from about this many bytes of terms; larger vocabularies are hash-partitioned into shards.
SHARD_BYTES = 4 * 2**20
ROWS_PER_LANE = 1_000_000

_IS_TERM_BYTE = make_byte_mask(
    bytes(byte for byte in range(256) if byte > 127 or chr(byte).isalpha())
)
_COUNTS_SCHEMA = "lang string, source string, ordinal bigint, occurrences bigint"
_SHARD_SQL = "pmod(xxhash64(term), shards) AS shard"


@dataclass(frozen=True)
class Vocabulary:
    """`terms` has `lang`, `term` as bytes, and `ordinal`: the term's 0-based index in its language, in byte order.

    `languages` has `n_terms` and `shards` for each `lang` with at least one term. `transducers` has one row per `lang`
    and `shard`, with an `ordinals` array that maps the transducer's ranks to term ordinals.
    """

    terms: DataFrame
    languages: Measured
    transducers: Measured

    @classmethod
    def of(cls, docs: DataFrame, min_documents: int) -> "Vocabulary":
        """Build from the terms in at least `min_documents` rows of their language, read via `select_labelled_texts`."""
        doc_frequencies = (
            select_labelled_texts(docs)
            .drop("source")
            .mapInArrow(
                _count_document_frequencies, "lang string, term binary, n bigint"
            )
        )
        frequent_terms = measure(
            doc_frequencies.groupBy("lang", "term")
            .sum("n")
            .filter(F.col("sum(n)") >= min_documents)
            .drop("sum(n)")
        )
        terms = add_group_row_number(
            frequent_terms.frame, "ordinal", "lang", ["term"], frequent_terms.rows
        )
        num_shards = F.ceil(F.sum(F.length("term")) / SHARD_BYTES).alias("shards")
        languages = measure(
            frequent_terms.frame.groupBy("lang").agg(
                F.count("*").alias("n_terms"), num_shards
            ),
            all=F.sum("shards"),
        )

        sharded = lookup(terms, languages, ["lang"]).selectExpr(
            "lang", _SHARD_SQL, "term", "ordinal"
        )
        sharded = sharded.repartition(
            task_count(docs.sparkSession, languages.figures.all or 0, 1),
            "lang",
            "shard",
        )
        schema = (
            f"lang string, shard bigint, {Transducer.SCHEMA}, ordinals array<bigint>"
        )
        return cls(
            terms,
            languages,
            measure(
                sharded.groupBy("lang", "shard").applyInArrow(_build_transducer, schema)
            ),
        )

    def count(self, docs: DataFrame) -> DataFrame:
        """Count vocabulary terms per source, returning `lang`, `source`, `ordinal` and `occurrences`.

        Small, unsharded transducers are broadcast. Otherwise each term's counts are shuffled to its transducer shard.
        """
        use_broadcast = (
            can_broadcast(self.transducers)
            and self.transducers.rows == self.languages.rows
        )
        counts = (self._count_in_place if use_broadcast else self._count_at_shards)(
            select_labelled_texts(docs)
        )
        return counts.groupBy("lang", "source", "ordinal").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def _count_in_place(self, texts: DataFrame) -> DataFrame:
        table = self.transducers.frame.toArrow()
        transducers_by_lang = {
            lang: _deserialize_transducer(table, row)
            for row, lang in enumerate(to_utf8_bytes(table["lang"]))
        }
        broadcast_transducers = texts.sparkSession.sparkContext.broadcast(
            transducers_by_lang
        )

        def count_ordinals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for counts in _count_term_frequencies(batches):
                if len(counts) and (
                    entry := broadcast_transducers.value.get(
                        to_utf8_bytes(counts["lang"][:1])[0]
                    )
                ):
                    yield _add_ordinals(counts, *entry)

        return texts.mapInArrow(count_ordinals, _COUNTS_SCHEMA)

    def _count_at_shards(self, texts: DataFrame) -> DataFrame:
        def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for counts in _count_term_frequencies(batches):
                yield counts.set_column(2, "term", counts["term"].cast(pa.binary()))

        def encode_terms(counts: pa.Table, transducers: pa.Table) -> pa.Table:
            counts = counts.set_column(
                2, "term", counts["term"].combine_chunks().dictionary_encode()
            )
            return pa.table(
                _add_ordinals(
                    counts.combine_chunks().to_batches()[0],
                    *_deserialize_transducer(transducers, 0),
                )
            )

        columns = ["lang", "source", "term", "occurrences"]
        shard_keys = ["lang", "shard"]
        salted_keys = ["lang", "shard", "lane"]
        counts = texts.mapInArrow(
            count_terms, "lang string, source string, term binary, occurrences bigint"
        )
        counts = counts.groupBy(*columns[:3]).agg(
            F.sum("occurrences").alias("occurrences")
        )
        counts = checkpoint(
            lookup(counts, self.languages, ["lang"]).selectExpr(*columns, _SHARD_SQL)
        )
        salt_counts = measure(
            counts.groupBy(*shard_keys).agg(
                F.ceil(F.count("*") / ROWS_PER_LANE).alias("lanes")
            )
        )
        counts, transducers = (
            lookup(df, salt_counts, shard_keys)
            for df in (counts, self.transducers.frame)
        )
        salted = counts.selectExpr(
            *columns, "shard", "pmod(xxhash64(source, term), lanes) AS lane"
        )
        replicated_transducers = transducers.selectExpr(
            "*", "explode(sequence(0L, lanes - 1)) AS lane"
        )
        return (
            salted.groupBy(*salted_keys)
            .cogroup(replicated_transducers.groupBy(*salted_keys))
            .applyInArrow(encode_terms, _COUNTS_SCHEMA)
        )


def select_labelled_texts(docs: DataFrame) -> DataFrame:
    """Select `lang`, `source` and `text` as strings, replacing nulls with empty strings."""
    return docs.select(
        *(
            F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
            for c in ("lang", "source", "text")
        )
    )


def _iter_terms_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in rebatch_by_text_bytes(batches, 4 * BATCH_BYTES):
        lang_ids = batch["lang"].dictionary_encode().indices.to_numpy()
        for rows in np.split(
            np.argsort(lang_ids), np.cumsum(np.bincount(lang_ids))[:-1]
        ):
            lang_batch = batch.take(rows)
            yield lang_batch, Words.runs(
                pc.ascii_lower(lang_batch["text"]), _IS_TERM_BYTE
            )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for lang_batch, terms in _iter_terms_by_language(batches):
        doc_frequencies = np.bincount(count_pairs(terms.rows, terms.numbers)[1])
        lang = pa.repeat(lang_batch["lang"][0], len(doc_frequencies))
        yield pa.record_batch(
            {
                "lang": lang,
                "term": terms.distinct.cast(pa.binary()),
                "n": doc_frequencies,
            }
        )


def _count_term_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial term counts for one language at a time, with `term` dictionary-encoded."""
    for lang_batch, terms in _iter_terms_by_language(batches):
        sources = lang_batch["source"].dictionary_encode()
        source, term, occurrences = count_pairs(
            sources.indices.to_numpy()[terms.rows], terms.numbers
        )
        lang = pa.repeat(lang_batch["lang"][0], len(term))
        term = pa.DictionaryArray.from_arrays(term, terms.distinct)
        source = sources.dictionary.take(source)
        yield pa.record_batch(
            {"lang": lang, "source": source, "term": term, "occurrences": occurrences}
        )


def _add_ordinals(
    counts: pa.RecordBatch, transducer: Transducer, ordinals: np.ndarray
) -> pa.RecordBatch:
    ranks = transducer.ranks(counts["term"].dictionary)[
        counts["term"].indices.to_numpy()
    ]
    matched = counts.select(["lang", "source", "occurrences"]).filter(
        ranks != NOT_FOUND
    )
    return matched.add_column(
        2, "ordinal", pa.array(ordinals[ranks[ranks != NOT_FOUND]])
    )


def _build_transducer(terms: pa.Table) -> pa.Table:
    terms = terms.sort_by("ordinal")
    arrays = vars(Transducer.of(terms["term"].to_numpy())) | {
        "ordinals": terms["ordinal"].to_numpy()
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.table(
        {"lang": terms["lang"][:1], "shard": terms["shard"][:1], **list_columns}
    )


def _deserialize_transducer(
    transducers: pa.Table, row: int
) -> tuple[Transducer, np.ndarray]:
    columns = [*(field.name for field in fields(Transducer)), "ordinals"]
    *arrays, ordinals = (
        transducers[name][row].values.to_numpy(zero_copy_only=False) for name in columns
    )
    return Transducer(*arrays), ordinals
