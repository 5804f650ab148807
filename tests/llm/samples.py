"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cohortcast.runtime import create_local_df

SYLLABLES = (
    "ka",
    "to",
    "mi",
    "Ré",
    "su",
    "lo",
    "ne",
    "ßa",
    "pi",
    "Du",
    "vo",
    "é",
    "ch",
    "日",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "One",
    "two  WORDS ",
    "ÉCOLE école École İi",
    "tabs\tand\vvertical\ffeeds\rand\u00a0no\u2003other\u0085blank\x1c",
    "nul\x00inside 😀😀 a\u0301 \U0001d7d8 ﬁ",
    "it's they'll I'M 'd' ''ll 12'345 x!'s <|endoftext|> <s> ▁mark",
    "same\nsame\n\n\nsame \nsame",
    "a a a a a a a a a a a a",
    "# * $ % & | < > " * 3,
    " " * 70 + "x" + "y" * 130 + "  ",
)


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int = 1) -> str:
    """Return the text after `n_edits` random word replacements."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of the texts, with document IDs starting at 0."""
    return create_local_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(3)


def collect_column_by_id(df: DataFrame, column: str) -> list:
    return [
        row[column] for row in df.select("doc_id", column).orderBy("doc_id").collect()
    ]


def make_clustered_fingerprints(
    rng: random.Random, n_clusters: int, per_cluster: int
) -> list[int]:
    """Generate signed 64-bit fingerprints at small Hamming distances from cluster centers, plus boundary values."""
    fingerprints = [0, 1, 2, 3, 2**63, 2**63 - 1, 2**64 - 1, 2**64 - 2]
    for _ in range(n_clusters):
        center, flippable_bits = rng.getrandbits(64), [
            0,
            63,
            *rng.sample(range(1, 63), 10),
        ]
        for _ in range(per_cluster):
            fingerprints.append(
                center
                ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(5)))
            )
    return [value - (value >> 63 << 64) for value in fingerprints]
