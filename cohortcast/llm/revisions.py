"""Fingerprint similarity between revised texts and their source documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.fingerprints import (
    count_neighbours,
    fingerprint_documents,
    likeness,
)
from cohortcast.llm.frames import (
    DOCUMENT_KEY,
    join_lookup,
    restore_columns,
    stash_columns,
    store,
    stored,
)

SOURCE_KEY = [f"source_{name}" for name in DOCUMENT_KEY]
CONTROL_KEY = [f"control_{name}" for name in DOCUMENT_KEY]
COMPARISON_COLUMNS = [
    "fingerprint",
    "revised_fingerprint",
    "revised_likeness",
    "control_likeness",
    "n_near",
    "first_near_id",
]


def compare_revisions(
    documents: DataFrame, revisions: DataFrame, radius: int = 3
) -> DataFrame:
    """Compare documents with their revisions, and with control documents that provide a similarity baseline.

    Each row of ``revisions`` holds the revised ``text`` and the ``document_key`` of its source and control documents,
    in the ``SOURCE_KEY`` and ``CONTROL_KEY`` columns. These are replaced with the source's ``fingerprint``, the
    ``revised_fingerprint``, the source's similarity scores ``revised_likeness`` and ``control_likeness``, and its
    ``n_near`` and ``first_near_id`` among all documents within Hamming distance ``radius``.

    Null text is treated as empty, and texts are never truncated. Values that depend on a missing document are null.
    Duplicate revisions are preserved, duplicate documents do not fan out the join, and a document may be the source
    or control of any number of revisions. Empty ``revisions`` produce an empty result. Input columns with the same
    name as an output column are overwritten.
    """
    join_keys = [*SOURCE_KEY, *CONTROL_KEY]
    passthrough_df = revisions.drop("text", *join_keys)
    stashed_df = stash_columns(
        revisions,
        *join_keys,
        "text",
        F.lit(0).alias("doc_id"),
        only=passthrough_df.columns,
    )
    revised_df = fingerprint_documents(
        stashed_df, keep=stashed_df.drop("text", "doc_id").columns
    ).drop("doc_id", *DOCUMENT_KEY)
    revised_df = store(
        revised_df.withColumnRenamed("fingerprint", "revised_fingerprint"),
        "revised-fingerprints",
    )

    fingerprints_df = _neighbourly_fingerprints(documents, radius)
    sources_df = fingerprints_df.withColumnsRenamed(
        dict(zip(DOCUMENT_KEY, SOURCE_KEY, strict=True))
    )
    controls_df = fingerprints_df.select(*DOCUMENT_KEY, "fingerprint").toDF(
        *CONTROL_KEY, "control_fingerprint"
    )
    joined_df = join_lookup(
        join_lookup(revised_df, sources_df, SOURCE_KEY), controls_df, CONTROL_KEY
    )
    source_fingerprint = F.col("fingerprint")
    similarity_cols = {
        f"{side}_likeness": likeness(source_fingerprint, F.col(f"{side}_fingerprint"))
        for side in ("revised", "control")
    }
    return restore_columns(
        joined_df.withColumns(similarity_cols), passthrough_df, COMPARISON_COLUMNS
    )


@stored
def _neighbourly_fingerprints(documents: DataFrame, radius: int) -> DataFrame:
    """Return fingerprints and neighbour statistics, deduplicated to one row per document key."""
    fingerprints_df = store(fingerprint_documents(documents), "fingerprints")
    return count_neighbours(fingerprints_df, radius).drop("doc_id").distinct()
