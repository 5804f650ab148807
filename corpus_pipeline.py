"""Pipeline that turns raw documents into a tokenised training mix.

Each stage reads the previous stage's full output from Parquet. All but the last preserve the ``documents`` schema
and pass any extra columns through unchanged. Every stage accepts null ids, languages and sources, texts are never
truncated, and empty input produces empty output.
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import filesystem
from cohortcast.cli import main
from cohortcast.llm import queries
from cohortcast.llm.frames import read_documents
from cohortcast.llm.line_dedup import drop_repeated_lines
from cohortcast.llm.mixing import cyclic_weights, mix_documents
from cohortcast.llm.near_duplicates import drop_near_duplicates
from cohortcast.llm.quality import QualityRules, drop_low_quality
from cohortcast.llm.resuming import materialize_once
from cohortcast.runtime import new_scratch_path, ensure_min_partitions
from cohortcast.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    A text exactly at a threshold passes. Rows are evaluated independently, so duplicates are all kept or all dropped.
    """
    return drop_low_quality(ensure_min_partitions(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and duplicate long or frequent lines, then drop documents that fall below
    the quality rules' minimum word count as a result.

    Null and empty texts are unchanged. Rows with the same id and text are not deduplicated against each other. Other
    id ties are broken by text hash, and null ids sort last. ``n_chars`` is recomputed.
    """
    return _recompute_char_counts(drop_repeated_lines(docs, QualityRules().min_words))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id.

    A near copy has by now lost the lines that made it one. So a document is linked both by its present text and by
    the one that it was cut from, if the folder's ``documents`` hold that.

    Null and wordless texts form one group. A hash of the text settles equal ids, null ids come last, and of
    repeated rows one stays.
    """
    has_originals = filesystem.exists(spark, table_path(sf_dir, "documents"))
    originals_df = read_documents(spark, sf_dir) if has_originals else None
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE, originals_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources with cyclic weights 1, 2, 3, emitting a row with the original id each time a document is sampled.

    Documents are never split, so a shard's word count can miss its target by half the longer of two documents.

    A null source is treated as a separate source and sorts last. Null texts and texts with no words are never
    sampled. Duplicate rows all count and are sampled identically.
    """
    return mix_documents(docs, cyclic_weights(docs), whole_documents=True)


def byte_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, plus digests of the ids and of the decoded bytes.

    Null or empty text yields no tokens. Duplicate rows are kept, and output columns overwrite any of the same name.
    """
    return queries.encode_and_verify(
        ensure_min_partitions(docs), queries.byte_vocabulary()
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("byte_bpe", byte_bpe),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result under ``out_dir`` or a shared scratch path.

    Rerunning with the same ``out_dir`` resumes after the last completed stage, or starts over if the ``documents``
    files have changed. Use a new ``out_dir`` after changing the stages themselves.
    """
    out_dir = out_dir or new_scratch_path(spark, "corpus-pipeline")
    path = table_path(sf_dir, "documents")
    for name, stage in STAGES:
        path = materialize_once(
            spark, path, partial(stage, spark, sf_dir=sf_dir), f"{out_dir}/{name}"
        )
    return spark.read.parquet(path)


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    main(modules=[sys.modules[__name__]])
