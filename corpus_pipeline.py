"""Corpus pipeline from raw documents to token ids: clean, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but the
last preserve the schema of ``docs`` and recompute ``n_chars`` when the text changes.

Every stage accepts an empty table. The quality filter drops null and empty texts, and near-deduplication
keeps one copy of duplicate rows. See ``stopgauge.llm.documents`` for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stopgauge.llm.decontamination import drop_contaminated
from stopgauge.llm.documents import rewrite_text
from stopgauge.llm.intermediates import store
from stopgauge.llm.line_dedup import remove_shared_lines
from stopgauge.llm.near_dedup import drop_near_duplicates
from stopgauge.llm.quality import filter_by_quality
from stopgauge.llm.queries import PIECE_MODEL, read_table, tokenizer_file
from stopgauge.llm.unigram import UnigramModel, encode_pieces
from stopgauge.sources.scratch import release


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines, and drop documents that are null, empty or fail the quality rules."""
    return _update_char_count(filter_by_quality(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in three or more documents. Documents that become empty are kept."""
    return _update_char_count(rewrite_text(docs, remove_shared_lines))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by 80% overlap of five-word shingles.

    Documents without words are never clustered and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def sentencepiece(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``token_ids`` and ``n_tokens``. Null or empty text produces no tokens."""
    return encode_pieces(docs, UnigramModel.from_file(tokenizer_file(PIECE_MODEL)))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("sentencepiece", sentencepiece),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))
