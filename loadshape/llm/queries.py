"""The corpus operators over the ``documents`` table of a data folder.

Every function takes the session and the folder, reads the whole table, and
returns one row per document (or per piece of one) with small columns only."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshape.llm.exact_dedup import equal_texts
from loadshape.llm.fill_in_middle import fill_in_middle, restored_text
from loadshape.llm.labelled import held_out
from loadshape.llm.line_rules import line_verdicts
from loadshape.llm.mixing import mix_sources
from loadshape.llm.near_dedup import near_copies
from loadshape.llm.packing import pack_pieces, token_pieces
from loadshape.llm.quality_model import scored_quality
from loadshape.llm.repeated_passages import without_repeated_passages
from loadshape.llm.secret_scan import BASE_KINDS, secret_spans
from loadshape.llm.sharding import shuffle_into_shards
from loadshape.llm.token_counts import token_counts
from loadshape.llm.toxicity import scored_toxicity
from loadshape.session import materialize, new_work_dir
from loadshape.sources.tables import read_table

SHARDS = 40
END_OF_TEXT = 2
SEQUENCE_TOKENS = 1024


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file from ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document remains without passages of 200 bytes that stand elsewhere too."""
    return without_repeated_passages(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of each document under a unigram tokenizer."""
    return token_counts(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document in a global shuffle over 40 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shuffle_into_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts of each document and whether it passes the line rules."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return line_verdicts(read_table(spark, data_dir, "documents")).select(*columns, "n_common_words")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which one stays."""
    groups = equal_texts(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document by a lexicon learnt from labels; a fifth of the documents is held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = scored_toxicity(documents, read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def packed_pieces(documents: DataFrame, with_ids: bool = False) -> DataFrame:
    """Documents as token pieces, packed into sequences of 1024 tokens; ``with_ids`` adds the tokens."""
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    pieces = token_pieces(documents, tokenizer, END_OF_TEXT, SEQUENCE_TOKENS, with_ids)
    return pack_pieces(materialize(pieces, new_work_dir(documents.sparkSession, "token_pieces")), SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence and offset of each piece of each document."""
    return packed_pieces(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document by a classifier trained on labels; a fifth of the documents is held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = scored_quality(documents, read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near copies that each document belongs to, on shingles of two words."""
    groups = near_copies(read_table(spark, data_dir, "documents"), words_each=2)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in each document: counts by pattern, and all spans as ``kind:start:end``."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return secret_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(of_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def filled_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with digests of the output and of the text restored from it."""
    rearranged = fill_in_middle(read_table(spark, data_dir, "documents"))
    return rearranged.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("form"), F.col("output")), 256).alias("restored_sha256"),
    )
