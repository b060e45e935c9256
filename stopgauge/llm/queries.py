"""Report queries that run each corpus operator on a directory of Parquet tables.

Reports contain digests instead of long texts so that runs can be compared row by row.
"""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, crc32, expr, sha2, sort_array

from stopgauge.llm.chat import format_conversations, parse_windows
from stopgauge.llm.decontamination import find_contamination
from stopgauge.llm.line_dedup import remove_shared_lines
from stopgauge.llm.near_dedup import group_near_duplicates
from stopgauge.llm.pii import replace_personal_data
from stopgauge.llm.quality import assess_quality
from stopgauge.llm.shingles import Similarity
from stopgauge.llm.substring_dedup import remove_repeated_substrings
from stopgauge.llm.token_shards import read_token_shards, write_token_shards
from stopgauge.llm.unigram import UnigramModel, decode_pieces, encode_pieces
from stopgauge.sources.scratch import new_scratch_path
from stopgauge.sources.tables import ParquetFolder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
GENERIC_SECRETS = ("assign", "access", "hex")
SURROGATE_KEY_SETTING = "spark.stopgauge.surrogate.secret"
TRIAL_KEY = b"trial"

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of ``table_name`` from ``data_dir``."""
    return ParquetFolder(spark, data_dir, extra_columns=True)[table_name]


def tokenizer_file(filename: str, folder: str | None = None) -> Path:
    """Return the path to a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], filename)


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece token IDs and whether they decode to the original text."""
    model = UnigramModel.from_file(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return decode_pieces(
        encode_pieces(read_table(spark, data_dir, "documents"), model), model
    ).select(
        "doc_id",
        "n_tokens",
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
        expr("decoded = coalesce(text, '') AS round_trip"),
    )


def token_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token shards, read them back, and report each document's offset and checksum."""
    shard_dir = new_scratch_path(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    write_token_shards(
        documents, shard_dir, tokenizer_file(WORD_TOKENIZER, tokenizer_dir), END_ID
    )
    return read_token_shards(spark, shard_dir, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, removed line counts per rule, and whether it is kept."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return assess_quality(documents).drop("text", "clean_text")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of shared lines dropped from each document and a digest of the remaining text."""
    return remove_shared_lines(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, based on word bigrams, and whether it is kept."""
    documents = read_table(spark, data_dir, "documents")
    return group_near_duplicates(documents, Similarity(shingle_words=2)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes of each document are in repeated 200-byte windows, and a digest of the rest."""
    documents = read_table(spark, data_dir, "documents")
    return remove_repeated_substrings(documents, keep_first=False).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items they match."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(concat_ws(',', items), 256) AS items_sha256",
        "contaminated",
        "n_near",
    )


def pii_surrogates(
    spark: SparkSession, data_dir: str, key: bytes | None = None
) -> DataFrame:
    """Report each document's text with PII replaced by surrogates, along with the replaced spans.

    ``key`` defaults to the value in the session config. If neither is set, log a warning and fall back
    to a public trial key, which anyone could use to verify guesses of the real values.
    """
    key = key or spark.conf.get(SURROGATE_KEY_SETTING, "").encode()
    if not key:
        log.warning(
            "%s is not set, so these surrogates are not fit for release",
            SURROGATE_KEY_SETTING,
        )
        key = TRIAL_KEY
    return replace_personal_data(
        read_table(spark, data_dir, "documents"), key
    ).selectExpr(
        "doc_id",
        "text",
        "bigint(size(entities)) AS n_entities",
        "concat_ws(',', transform(entities, e -> concat_ws(':', e.kind, e.start, e.end))) AS spans",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and report the sizes and digests of their turns and targets.

    Partial digests cannot be merged, so this report must collect each conversation's text into a
    single row. The formatting itself does not require this.
    """
    parts = parse_windows(format_conversations(turns)).selectExpr(
        "conv_id",
        "size(turns) AS n_turns",
        "length(formatted) AS n_chars",
        r"""struct(
            first_turn,
            concat_ws('', transform(turns, t -> t.role || '\n' || t.text || '\n')) AS spoken,
            concat_ws('', targets) AS target) AS part""",
    )
    return (
        parts.groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.sum("n_chars").alias("formatted_chars"),
            sort_array(collect_list("part")).alias("parts"),
        )
        .selectExpr(
            "conv_id",
            "n_turns",
            "sha2(concat_ws('', parts.spoken), 256) AS turns_sha256",
            "bigint(length(concat_ws('', parts.target))) AS loss_chars",
            "sha2(concat_ws('', parts.target), 256) AS loss_sha256",
            "formatted_chars",
            "bigint(size(parts)) AS n_windows",
        )
    )
