"""Measure vocabulary divergence between the sources of a corpus and find each source's most distinctive terms.

A source that is far from all others in its language is often mislabelled, machine-generated or spam, and two very
similar sources may be mirrors. All arithmetic is in integers, so results do not depend on partitioning.

In a language with V terms, a term that accounts for `count` of a group's N occurrences has the smoothed frequency
`p = 1 + floor(FIXED_POINT_SCALE * (count + SMOOTHING) / (N + SMOOTHING * V))`. The distance between two frequencies is
`floor((p - q) ** 2 / (p + q))`, whose sum over all terms is the triangular discrimination.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placewise.llm.vocabulary import Vocabulary, select_labelled_texts
from placewise.plans.checkpoints import Measured, checkpoint, measure
from placewise.plans.joins import lookup
from placewise.plans.parallel import task_count

FIXED_POINT_SCALE = 10**9
SMOOTHING = 2

# Pairwise comparison is tiled: each tile covers about TILE_SOURCES sources per side and up to TILE_TERMS terms.
TILE_SOURCES = 64
TILE_TERMS = 16_384
DIFFERENCES_PER_TASK = 500_000_000

_GROUP_KEYS = ["lang", "source"]


def compute_source_divergence(
    docs: DataFrame, min_documents: int = 10, top_terms: int = 10
) -> DataFrame:
    """Return `lang`, `source`, `part`, `item`, `value` and `rank` for every (language, source) group in `docs`.

    A language's vocabulary is the terms found in at least `min_documents` of its rows. Where `part` is `pair`, the
    items are the language's other sources, and the value is the distance over the vocabulary (0 if it is empty). Where
    `part` is `term`, they are the group's `top_terms` terms whose frequency most exceeds that in the whole language.
    Ranks start at 1 in descending order of value; ties are broken by item in UTF-8 order.

    A null `text`, `lang` or `source` is treated as the empty string, and no other column is read. Texts are not
    truncated, and duplicate rows each count. A group without terms is still compared. Empty input returns no rows.
    """
    vocabulary = Vocabulary.of(docs, min_documents)
    counts = checkpoint(vocabulary.count(docs))
    groups = _compute_group_stats(docs, counts, vocabulary)
    frequencies = lookup(counts, groups, _GROUP_KEYS).withColumn(
        "p", _share("occurrences", "in_group")
    )

    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"), "item")
    )
    pairs = _compute_pairwise_distances(frequencies, groups).select(
        *_GROUP_KEYS, F.lit("pair").alias("part"), "item", "value", rank
    )
    terms = lookup(
        vocabulary.terms,
        _top_distinctive_terms(frequencies, top_terms),
        ["lang", "ordinal"],
    )
    terms = terms.selectExpr(
        *_GROUP_KEYS, "'term' AS part", "string(term) AS item", "value", "rank"
    )
    return terms.union(pairs)


def _share(count: str, total: str) -> Column:
    """Return a term's smoothed fixed-point frequency, using decimal arithmetic where a bigint would overflow."""
    smoothed_count = f"({count} + {SMOOTHING}L)"
    smoothed_total = f"greatest({total} + {SMOOTHING} * n_terms, 1)"
    bigint_expr, decimal_expr = (
        f"{factor} * {FIXED_POINT_SCALE}L DIV {smoothed_total}"
        for factor in (smoothed_count, f"CAST({smoothed_count} AS decimal(20))")
    )
    return F.expr(
        f"1 + IF({smoothed_count} <= {2**63 // FIXED_POINT_SCALE}, {bigint_expr}, {decimal_expr})"
    )


def _compute_group_stats(
    docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary
) -> Measured:
    """Return each group's occurrence totals (`in_group`, `in_lang`) and its language's `n_terms` and tile `chunks`."""
    zero_counts = select_labelled_texts(docs).select(
        *_GROUP_KEYS, F.lit(0).cast("bigint").alias("occurrences")
    )
    groups = (
        zero_counts.union(counts.drop("ordinal"))
        .groupBy(*_GROUP_KEYS)
        .agg(F.sum("occurrences").alias("in_group"))
    )
    groups = checkpoint(
        lookup(groups, vocabulary.languages, ["lang"], "left")
        .fillna(0, "n_terms")
        .drop("shards")
    )
    languages = groups.groupBy("lang").agg(
        F.sum("in_group").alias("in_lang"), F.count("*").alias("sources")
    )
    groups = lookup(groups, languages, ["lang"]).withColumn(
        "chunks", F.ceil(F.col("sources") / TILE_SOURCES)
    )
    return measure(
        groups, gaps=F.sum(F.col("sources").cast("double") * (F.col("n_terms") + 1))
    )


def _top_distinctive_terms(frequencies: DataFrame, top_terms: int) -> DataFrame:
    """Return each group's top terms, identified by `ordinal`, which breaks ties in the same order as the terms."""
    term_keys = ["lang", "ordinal"]
    # A term has at most one row per source, so frequent terms cannot skew this join.
    term_totals = frequencies.groupBy(*term_keys).agg(
        F.sum("occurrences").alias("overall")
    )
    overrepresented = (
        frequencies.join(term_totals, term_keys)
        .withColumn("q", _share("overall", "in_lang"))
        .filter("p > q")
    )
    scored = overrepresented.selectExpr(
        *_GROUP_KEYS, "ordinal", "(p - q) * (p - q) DIV (p + q) AS value"
    )
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"), "ordinal")
    )
    return scored.withColumn("rank", rank).filter(F.col("rank") <= top_terms)


def _compute_pairwise_distances(frequencies: DataFrame, groups: Measured) -> DataFrame:
    """Return the distance (`value`) from each group to every other source (`item`) in its language.

    Sources are hashed into chunks. Each tile compares two chunks over one block of terms and emits only partial sums.
    """
    block_keys = [*_GROUP_KEYS, "block"]
    sparse_blocks = frequencies.withColumn(
        "block", F.expr(f"ordinal DIV {TILE_TERMS}")
    ).groupBy(*block_keys)
    sparse_blocks = sparse_blocks.agg(
        F.expr(
            f"collect_list(shiftleft(p, 32) + ordinal % {TILE_TERMS}) AS shares_and_places"
        )
    )
    all_blocks_expr = f"explode(sequence(0L, (n_terms - 1) DIV {TILE_TERMS} * int(n_terms > 0))) AS block"
    source_blocks = groups.frame.withColumn(
        "unused_share", _share("0", "in_group")
    ).selectExpr("*", all_blocks_expr)
    source_blocks = source_blocks.join(sparse_blocks, block_keys, "left").selectExpr(
        *block_keys,
        f"least(n_terms - block * {TILE_TERMS}, {TILE_TERMS}) AS width",
        "unused_share",
        "shares_and_places",
        "pmod(xxhash64(source), chunks) AS own",
        "explode(sequence(0L, chunks - 1)) AS other",
    )
    tile_rows = source_blocks.withColumn(
        "sides", F.expr("sort_array(array(own, other))")
    )
    tile_keys = ["lang", "block", "sides"]
    tiles = tile_rows.repartition(
        task_count(
            frequencies.sparkSession, groups.figures.gaps or 0, DIFFERENCES_PER_TASK
        ),
        *tile_keys,
    )
    partial_sums = tiles.groupBy(*tile_keys).applyInArrow(
        _compare_tile, "lang string, source string, item string, value bigint"
    )
    return partial_sums.groupBy(*_GROUP_KEYS, "item").agg(F.sum("value").alias("value"))


def _compare_tile(tile: pa.Table) -> pa.Table:
    packed = tile["shares_and_places"].combine_chunks()
    observed_frequencies, term_indices = np.divmod(packed.flatten().to_numpy(), 2**32)
    observed_terms, columns = np.unique(term_indices, return_inverse=True)
    # The last column represents all terms in the block that no source in the tile uses.
    frequencies = np.repeat(
        tile["unused_share"].to_numpy()[:, None], len(observed_terms) + 1, axis=1
    )
    frequencies[packed.value_parent_indices().to_numpy(), columns] = (
        observed_frequencies
    )
    n_unused_terms = tile["width"][0].as_py() - len(observed_terms)

    chunk_ids, (low_chunk, high_chunk) = (
        tile["own"].to_numpy(),
        tile["sides"][0].as_py(),
    )
    pair_mask = np.triu(
        (chunk_ids[:, None] != chunk_ids) | (low_chunk == high_chunk), 1
    )
    distances = np.zeros(pair_mask.shape, np.int64)
    for row, p in enumerate(frequencies):
        q = frequencies[pair_mask[row]]
        term_distances = np.square(p - q) // (p + q)
        distances[row, pair_mask[row]] = (
            term_distances[:, :-1].sum(axis=1) + n_unused_terms * term_distances[:, -1]
        )
    left, right = np.nonzero(pair_mask | pair_mask.T)
    pairs = (
        tile.select(_GROUP_KEYS)
        .take(left)
        .append_column("item", tile["source"].take(right))
    )
    return pairs.append_column(
        "value", pa.array((distances + distances.T)[left, right])
    )
