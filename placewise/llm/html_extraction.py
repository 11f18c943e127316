"""Main text extraction from HTML: a conditional random field labels each leaf block as article or boilerplate."""

from collections.abc import Iterator, Sequence
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placewise.llm.corpus import iter_text_slices
from placewise.llm.crf import ChainModel, SequenceBatch
from placewise.llm.html_blocks import Page
from placewise.llm.html_features import FEATURE_BUCKETS, extract_page_features
from placewise.llm.html_layouts import generate_labelled_page
from placewise.plans.joins import with_size_bound, lookup
from placewise.plans.parallel import get_core_count

BLOCK_SEPARATOR = "\n\n"

_INT_LIST_TYPE = pa.list_(pa.int32())


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Add a `text` column with the article blocks of each row's `html`, in document order.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by a blank line.
    Null pages, empty pages and pages without an article yield an empty string. Pages are parsed in full regardless of
    length or depth, and a block is excluded when two labellings tie. Duplicate rows get the same text. An existing
    `text` column is replaced, all other columns are preserved, and empty input returns no rows.
    """
    model_bc = pages.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def main_text_udf(html: pa.Array) -> pa.Array:
        chunks = (
            predict_main_texts(html[rows].to_pylist(), model_bc.value)
            for rows in iter_text_slices(html)
        )
        return pa.array(list(chain.from_iterable(chunks)), pa.string())

    return pages.withColumn("text", main_text_udf("html"))


def predict_main_texts(html: Sequence[str | None], model: ChainModel) -> list[str]:
    """Return the predicted main text of each page."""
    pages = [Page(source or "") for source in html]
    sequences = _to_sequence_batch(*_featurize_pages(pages))
    labels = np.split(model.decode(sequences), np.cumsum(sequences.chain_lengths)[:-1])
    articles = (
        compress(page.blocks, page_labels) for page, page_labels in zip(pages, labels)
    )
    return [
        BLOCK_SEPARATOR.join(block.text for block in article) for article in articles
    ]


def fit_extractor(
    labelled_df: DataFrame, max_pages: int = 2_000, max_blocks: int = 200_000
) -> ChainModel:
    """Train an extractor on pages with `page_id`, `html` and the ground-truth `main_text`.

    Training uses a sample of at most `max_pages` complete pages with at most `max_blocks` blocks in total. Rows with
    null `html` or `main_text` are ignored. A model trained on no pages extracts nothing.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [Page(html) for html in batch["html"].to_pylist()]
            targets = (
                set(text.split(BLOCK_SEPARATOR))
                for text in batch["main_text"].to_pylist()
            )
            labels = [
                [int(block.text in target) for block in page.blocks]
                for page, target in zip(pages, targets)
            ]
            columns = [*_featurize_pages(pages), pa.array(labels, _INT_LIST_TYPE)]
            yield pa.record_batch(
                [batch["order"], *columns],
                names=["order", "features", "joints", "labels"],
            )

    valid_df = labelled_df.select(
        "html", "main_text", F.xxhash64("page_id", "html").alias("order")
    ).dropna()
    sample_df = (
        valid_df.orderBy("order")
        .limit(max_pages)
        .repartition(get_core_count(labelled_df.sparkSession))
    )
    schema = "order bigint, features array<int>, joints array<int>, labels array<int>"
    features_df = sample_df.mapInArrow(featurize_batches, schema)
    running_total = F.sum(F.size("labels")).over(
        Window.orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    )
    features_df = features_df.filter(F.size("labels") <= max_blocks).withColumn(
        "so_far", running_total
    )
    table = features_df.filter(F.col("so_far") <= max_blocks).toArrow()

    features, joints, labels = (
        table[name].combine_chunks() for name in ("features", "joints", "labels")
    )
    return ChainModel.fit(
        _to_sequence_batch(features, joints),
        labels.flatten().to_numpy(),
        FEATURE_BUCKETS,
    )


def generate_synthetic_pages(
    pages: DataFrame, size: int = 2_000, max_page_chars: int = 200_000
) -> DataFrame:
    """Generate about `size` labelled pages for `fit_extractor` when no labelled data is available.

    Samples at most `size` rows of `pages` (`page_id`, `html`) and renders their low-link-density paragraphs, intact,
    in layouts with a known article. If there are fewer pages, each is used for several variants. Pages with no such
    paragraphs, or longer than `max_page_chars` characters, get placeholder text instead.
    """

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, seed in zip(batch["html"], batch["seed"].to_pylist()):
                blocks = Page(source.as_py() or "").blocks
                paragraphs = [
                    block.text
                    for block in blocks
                    if 2 * block.link_chars < len(block.text)
                ]
                seeds = [seed ^ variant for variant in range(num_variants)]
                html, main_text = zip(
                    *(
                        generate_labelled_page(paragraphs, variant_seed)
                        for variant_seed in seeds
                    )
                )
                yield pa.record_batch(
                    {"page_id": seeds, "html": list(html), "main_text": list(main_text)}
                )

    seeded_df = pages.selectExpr(
        "xxhash64(page_id) AS seed",
        f"IF(length(html) <= {max_page_chars}, html, '') AS html",
    )
    num_variants = max(size // max(pages.count(), 1), 1)
    sampled_seeds = with_size_bound(
        seeded_df.select("seed").orderBy("seed").limit(size), size
    )
    sample_df = lookup(seeded_df, sampled_seeds, ["seed"], "left_semi")
    return sample_df.mapInArrow(
        generate_batches, "page_id bigint, html string, main_text string"
    )


def _featurize_pages(pages: Sequence[Page]) -> tuple[pa.ListArray, pa.ListArray]:
    """Return each page's flattened `(bucket, start, end)` features and its same-container flags (`Page.joints`)."""
    features = [
        np.fromiter(chain.from_iterable(extract_page_features(page)), np.int32)
        for page in pages
    ]
    return pa.array(features, _INT_LIST_TYPE), pa.array(
        [page.joints() for page in pages], _INT_LIST_TYPE
    )


def _to_sequence_batch(features: pa.ListArray, joints: pa.ListArray) -> SequenceBatch:
    lengths = joints.value_lengths().to_numpy().astype(np.int64)
    offsets = np.repeat(
        np.cumsum(lengths) - lengths, features.value_lengths().to_numpy() // 3
    )
    buckets, starts, ends = features.flatten().to_numpy().reshape(-1, 3).T
    return SequenceBatch(
        lengths,
        joints.flatten().to_numpy(),
        buckets.astype(np.int64),
        starts + offsets,
        ends + offsets,
    )
