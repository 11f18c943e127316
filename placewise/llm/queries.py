"""Predefined corpus queries. Each applies one operator, with production settings, to a full table in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.llm.corpus import (
    in_fold,
    use_small_arrow_batches,
    materialize_as_parquet,
)
from placewise.llm.exact_dedup import find_exact_duplicates
from placewise.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    generate_synthetic_pages,
)
from placewise.llm.language import fit_language_model, identify_languages
from placewise.llm.near_dedup import find_near_duplicates
from placewise.llm.packing import pack_pieces
from placewise.llm.piece_sampling import sample_pieces
from placewise.llm.quality import fit_quality_model, score_quality
from placewise.llm.sharding import assign_shards
from placewise.llm.source_divergence import compute_source_divergence
from placewise.llm.substring_dedup import remove_repeated_passages
from placewise.llm.token_alignment import (
    align_tokens,
    groups_digest,
    count_token_links,
    add_link_support,
)
from placewise.llm.tokenizer_pairs import TokenizerPair
from placewise.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from placewise.llm.top_k import search_top_k
from placewise.llm.toxicity import fit_toxicity_model, score_toxicity
from placewise.plans.parallel import repartition_small_scan
from placewise.sources.datasets import read_table

SEQUENCE_LENGTH = 4096


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language and language spans. A quarter of the documents are held out from training."""
    docs_df = _read_texts(spark, data_dir)
    is_held_out = in_fold(2, 4)
    predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences of 4,096 tokens and return the position of each document piece."""
    return packing_manifest(_read_texts(spark, data_dir))


def packing_manifest(docs_df: DataFrame) -> DataFrame:
    """Tokenize and pack `docs_df`, replacing each piece's token ids with their CRC-32 checksum."""
    pieces_df = tokenize_into_pieces(
        docs_df, resolve_tokenizer_path("word_bpe_49k.json"), SEQUENCE_LENGTH
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by row count and clustered by language, source and length."""
    metadata_df = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "lang",
        "source",
        "n_chars",
    )
    sharded_df = assign_shards(
        metadata_df,
        ["lang", "source", "n_chars"],
        shards=16,
        ties=["text_crc32", "doc_id"],
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that duplicate earlier text, and report the removed spans."""
    deduped_df = remove_repeated_passages(
        _read_texts(spark, data_dir).select("doc_id", "text")
    )
    removed_chars_sql = (
        "aggregate(removed_spans, 0L, (chars, span) -> chars + span.end - span.start)"
    )
    return deduped_df.selectExpr(
        "*",
        f"{removed_chars_sql} AS removed_chars",
        "size(removed_spans) > 0 AS has_repeats",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id among the documents with identical text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads, comments and other boilerplate."""
    pages_df = _read_texts(spark, data_dir, "pages")
    extracted_df = extract_main_text(
        pages_df, fit_extractor(generate_synthetic_pages(pages_df))
    )
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.75."""
    return find_near_duplicates(_read_texts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic. Labels for a fifth of the documents are held out."""
    docs_df = _read_texts(spark, data_dir)
    is_held_out = in_fold(0, 5)
    model = fit_toxicity_model(
        docs_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = score_toxicity(docs_df, model).select(
        "doc_id", is_held_out.alias("held_out"), "score"
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def best_matching_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is a multiple of 50, find the top five other embeddings by inner product."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return search_top_k(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), k=5, scale=256
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a reproducible SentencePiece encoding of each document and check that it round-trips."""
    return sample_pieces(
        _read_texts(spark, data_dir), resolve_tokenizer_path("piece_bpe_32k.model")
    )


def tokenizer_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report the corpus frequency of their links."""
    tokenizers = TokenizerPair(
        resolve_tokenizer_path("byte_bpe_50k.json"),
        resolve_tokenizer_path("piece_bpe_32k.model"),
    )
    aligned_df = materialize_as_parquet(
        align_tokens(_read_texts(spark, data_dir), tokenizers), "alignments"
    )
    size_columns = {"n_a": "a_ids", "n_b": "b_ids", "n_groups": "a_sizes"}
    return add_link_support(
        aligned_df, count_token_links(aligned_df, tokenizers), tokenizers
    ).select(
        "doc_id",
        *(
            F.size(array_col).cast("bigint").alias(name)
            for name, array_col in size_columns.items()
        ),
        "n_links",
        "n_best",
        "count_sum",
        groups_digest().alias("groups_sha256"),
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise term divergence between sources within each language, with the ten most distinctive terms."""
    return compute_source_divergence(
        _read_texts(spark, data_dir), min_documents=10, top_terms=10
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality from its text and length. Labels for a fifth of the documents are held out."""
    docs_df = _read_texts(spark, data_dir)
    is_held_out = in_fold(0, 5)
    model = fit_quality_model(
        docs_df,
        read_table(spark, data_dir, "labels").filter(~is_held_out),
        metadata=["n_chars"],
    )
    scored_df = score_quality(docs_df, model).select(
        "doc_id", is_held_out.alias("held_out"), "score"
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def _read_texts(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a text table. Text processing is CPU-heavy, so even one small file is repartitioned across all cores."""
    use_small_arrow_batches(spark)
    return repartition_small_scan(read_table(spark, data_dir, table_name))
