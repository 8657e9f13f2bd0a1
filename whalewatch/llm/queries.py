"""Predefined corpus reports with default settings, each a function of `(spark, sf_dir)`.

`sf_dir` is a catalog with the tables `documents`, `labels`, `embeddings` and `conversations`.
Reports return digests instead of transformed texts, so that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewatch.llm.chat import ChatTemplate, format_conversations, section_number
from whalewatch.llm.digests import compute_streaming_digests
from whalewatch.llm.exact_dedup import find_exact_duplicates
from whalewatch.llm.labels import is_held_out, get_training_labels
from whalewatch.llm.mixing import MixConfig, plan_mix
from whalewatch.llm.neighbours import nearest_neighbours
from whalewatch.llm.quality import fit_quality_model, with_statistics
from whalewatch.llm.simhash import SimHashSettings, find_near_duplicates
from whalewatch.llm.substring_dedup import remove_repeated_words
from whalewatch.llm.suffix_dedup import remove_repeated_bytes
from whalewatch.llm.tokenization import TokenizerFile, round_trip_documents
from whalewatch.llm.toxicity import fit_toxicity_model
from whalewatch.llm.workers import repartition_if_few_files
from whalewatch.operators.skew import join_lookup
from whalewatch.sizing import get_shuffle_partitions
from whalewatch.sources.catalog import Catalog
from whalewatch.storage import stored

MIN_REPEATED_WORDS = 35
MIN_REPEATED_BYTES = 400
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
NEAR_DUPLICATE_SETTINGS = SimHashSettings(shingle_words=3, max_distance=3)
SOURCE_MIX = MixConfig(weights=(1, 2, 3), total_share=1.0, max_copies=3)
TOKENIZER_FILENAME = "word_bpe_49k.json"
MAX_CONVERSATION_ROW_BYTES = 64 * 2**20


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning if needed for CPU-heavy text processing."""
    return repartition_if_few_files(Catalog(spark, sf_dir)["documents"])


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every repeated 35-word sequence and report removal statistics per document."""
    return remove_repeated_words(
        Catalog(spark, sf_dir)["documents"], MIN_REPEATED_WORDS
    ).select(
        "doc_id",
        F.col("size").alias("n_words"),
        _removed_size().alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every repeated 400-byte substring and report removal statistics per document."""
    return remove_repeated_bytes(
        Catalog(spark, sf_dir)["documents"], MIN_REPEATED_BYTES
    ).select(
        "doc_id",
        F.col("size").alias("n_bytes"),
        _removed_size().alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and flag the one to keep."""
    return find_exact_duplicates(Catalog(spark, sf_dir)["documents"])


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and its connected component at Hamming distance <= 3."""
    return find_near_duplicates(read_documents(spark, sf_dir), NEAR_DUPLICATE_SETTINGS)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, among all embeddings, of each whose id is divisible by 20."""
    vectors = Catalog(spark, sf_dir)["embeddings"]
    queries = vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return nearest_neighbours(vectors, queries, NUM_NEIGHBOURS)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training without held-out labels."""
    catalog = Catalog(spark, sf_dir)
    stats_df = with_statistics(catalog["documents"].select("doc_id", "text")).drop(
        "text"
    )
    stats_df = stored(stats_df, "text-statistics")
    model = fit_quality_model(
        stats_df, get_training_labels(catalog["labels"], "quality")
    )
    return _to_predictions(model.score(stats_df), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training without held-out labels."""
    docs = read_documents(spark, sf_dir)
    labels = Catalog(spark, sf_dir)["labels"]
    model = fit_toxicity_model(docs, get_training_labels(labels, "toxic"))
    return _to_predictions(model.score(docs), TOXICITY_THRESHOLD)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the words sampled from each document, with source weights cycling through 1, 2, 3."""
    plan = plan_mix(Catalog(spark, sf_dir)["documents"], SOURCE_MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenized = round_trip_documents(
        read_documents(spark, sf_dir), TokenizerFile.read(TOKENIZER_FILENAME)
    )
    return tokenized.select("doc_id", *token_digest_columns())


def token_digest_columns() -> list[Column]:
    """Build `n_tokens`, `ids_sha256` and `decoded_sha256` for `round_trip_documents` output."""
    return [
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def chat_round_trip(
    turns: DataFrame, row_bytes: int = MAX_CONVERSATION_ROW_BYTES
) -> DataFrame:
    """Format conversations, parse them back, and return digests of the parsed content.

    `turns_sha256` covers the role and text of each turn, each followed by a newline. The loss
    columns cover the unescaped text selected by the loss mask. Long conversations are formatted and
    parsed in sections across tasks. Sections are combined only for hashing, which is sequential:
    in a single row up to `row_bytes`, and streamed above that. Both paths give the same result.
    """
    # Wrap the join key in an array, which is never null, so equi-joins also match a null conv_id.
    turns = turns.select(
        "conv_id", "turn", "role", "text", F.array("conv_id").alias("key")
    )
    line_bytes = (F.zeroifnull(F.octet_length(name)) + 1 for name in ("role", "text"))
    sizes = turns.groupBy("conv_id").agg(F.sum(sum(line_bytes)).alias("bytes"))
    oversized = sizes.filter(F.col("bytes") > row_bytes).select(
        F.array("conv_id").alias("key")
    )
    if not oversized.count():
        return _digest_in_memory(turns)
    oversized = stored(oversized, "oversized-conversations")
    in_memory_digests = _digest_in_memory(
        join_lookup(turns, oversized, ["key"], "left_anti")
    )
    return in_memory_digests.unionByName(
        _digest_streaming(join_lookup(turns, oversized, ["key"], "left_semi"))
    )


def _digest_in_memory(turns: DataFrame) -> DataFrame:
    num_partitions = get_shuffle_partitions(turns.sparkSession)
    # Most conversations have one section. Partition by conv_id before formatting to shuffle it once.
    is_first = section_number("turn").eqNullSafe(0)
    first_sections = _parse_formatted_turns(
        turns.filter(is_first).repartition(num_partitions, "conv_id")
    )
    other_sections = _parse_formatted_turns(turns.filter(~is_first)).repartition(
        num_partitions, "conv_id"
    )
    conversations = (
        first_sections.union(other_sections)
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list("section")).alias("sections"),
            *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
        )
    )
    loss_text = F.array_join("sections.loss_text", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("sections.transcript", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _digest_streaming(turns: DataFrame) -> DataFrame:
    sum_cols = ["n_turns", "formatted_chars"]
    chunks = _parse_formatted_turns(turns).select("conv_id", *sum_cols, "section.*")
    digests = compute_streaming_digests(
        chunks.withColumn("loss_chars", F.length("loss_text")),
        key="conv_id",
        order=["is_unnumbered", "section", "piece"],
        texts=["transcript", "loss_text"],
        sums=[*sum_cols, "loss_chars"],
    )
    return digests.withColumnsRenamed(
        {"transcript": "turns_sha256", "loss_text": "loss_sha256"}
    )


def _parse_formatted_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format the turns, then parse each chunk using only its text and loss mask."""
    formatted = F.col("formatted")
    newline = F.lit("\n")
    sections = format_conversations(turns, template=template)
    lines = F.transform(
        "read", lambda t: F.concat(t["role"], newline, t["text"], newline)
    )
    loss_texts = template.read_loss_texts(formatted, F.col("loss_spans"))
    return sections.withColumn("read", template.read_turns(formatted)).select(
        "conv_id",
        F.size("read").alias("n_turns"),
        F.length(formatted).alias("formatted_chars"),
        F.struct(
            F.col("section").isNull().alias("is_unnumbered"),
            "section",
            "piece",
            F.array_join(lines, "").alias("transcript"),
            F.array_join(loss_texts, "").alias("loss_text"),
        ).alias("section"),
    )


def _removed_size() -> Column:
    return F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
