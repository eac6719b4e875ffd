"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.sources.small import create_small_df

_SYLLABLES = "ba ke li mo nu ra se ti vo zu ça ßo ñe dra kin pol 水 tes war fy".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "count row rank hash word line key size total before score label kept keep_id class_id position slot shard start "
    "end length piece ids seats spans suspects repeats copies leaders digest identifiers first _cell _size a.b"
).split()


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate pseudorandom words. Sequences from different seeds share no long n-grams."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(num_words)
    ]


def text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def replace_words(
    words: Sequence[str], positions: Sequence[int], suffix: object = ""
) -> list[str]:
    """Replace the word at each of the given positions with a new token."""
    return [
        f"new{position}x{suffix}" if position in positions else word
        for position, word in enumerate(words)
    ]


def split_words(content: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", (content or "").lower())


def ngrams(content: str | None, n: int = 5) -> set[tuple[str, ...]]:
    words = split_words(content)
    return {
        tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def corpus(
    spark: SparkSession, texts: Mapping[int, str | None] | Sequence[str | None]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_small_df(spark, rows, "doc_id long, text string").repartition(3)


LONG_TEXT = "\n".join(text(900 + line, 40) for line in range(1500))
EDGE_CASE_ROWS = [
    (None, text(1, 60), "web"),
    (None, None, None),
    (-(2**63), None, "web"),
    (-5, "", None),
    (0, " \t\r\n", "web"),
    (1, text(2, 80), "books"),
    (1, text(2, 80), "books"),
    (2, text(2, 80), "web"),
    (3, "a short rival", "web"),
    (3, text(3, 70), None),
    (4, LONG_TEXT, "books"),
    (5, "x" * 70_000, "web"),
    (6, "İ ẞ ΟΔΟΣ 🙂 e\u0301 a\u00a0b \x00 <|endoftext|>", "web"),
    (2**63 - 1, LONG_TEXT, ""),
]
# Expected texts after dropping null IDs and deduplicating by doc_id.
EDGE_CASE_TEXTS = {
    doc_id: content or "" for doc_id, content, _ in EDGE_CASE_ROWS if doc_id is not None
}


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Build a corpus with nulls, empty and long texts, ties, duplicate rows and IDs, and conflicting column names."""
    df = create_small_df(
        spark, EDGE_CASE_ROWS, "doc_id long, text string, source string"
    ).repartition(2)
    extra_columns = (
        F.lit(None if index % 2 else name).cast("string").alias(name)
        for index, name in enumerate(CONFLICTING_COLUMN_NAMES)
    )
    return df.select(F.lit(None).cast("string").alias("lang"), "*", *extra_columns)


def collect_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
