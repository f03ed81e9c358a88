"""Small test corpora. All texts are synthetic."""

import math
import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ner",
    "stra",
    "ü",
    "é",
    "한",
    "글",
    "po",
    "vin",
    "zu",
    "te",
    "ra",
    "sho",
    "bel",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "a\x00b a\x00 a",
    "no break　here \x1c\x85 either",
    "😀" * 40,
    "x" * 3000,
    "la " * 400,
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "#tag *star* $5 100% a&b |bar| <b>",
]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words, some with non-ASCII characters."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


def make_texts_with_duplicates(seed: int, count: int) -> list[str | None]:
    """Generate texts with exact and near duplicates, shared passages of varied length, edge cases and one very long text."""
    rng = random.Random(seed)
    passages = [words(rng, length) for length in (4, 6, 8, 12, 13, 14, 30, 60)]
    texts: list[list[str]] = []
    for _ in range(count):
        text = (
            list(rng.choice(texts))
            if texts and rng.random() < 0.35
            else words(rng, rng.randint(1, 150))
        )
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            index = rng.randrange(len(text))
            text[index : index + 1] = rng.choice([words(rng, 1), rng.choice(passages)])
        texts.append(text)
    texts.append(words(rng, 60_000) + passages[-1])
    corpus = [
        rng.choice([" ", " ", " ", "\n", "  "]).join(text) for text in texts
    ] + 2 * EDGE_CASE_TEXTS
    rng.shuffle(corpus)
    return corpus


def documents(
    spark: SparkSession,
    texts: list[str | None],
    ids: list[int | None] | None = None,
    **extra_cols,
) -> DataFrame:
    """Create a three-partition DataFrame with `doc_id`, `text` and any extra columns."""
    ids = list(range(len(texts))) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    } | extra_cols
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def embeddings(
    spark: SparkSession,
    vectors: list,
    ids: list[int | None] | None = None,
    **extra_cols,
) -> DataFrame:
    """Create a three-partition DataFrame with `vec_id`, `embedding` and any extra columns."""
    ids = list(range(len(vectors))) if ids is None else ids
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    } | extra_cols
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def make_invalid_vectors(dimensions: int) -> list:
    """Return vectors that are null, have the wrong dimension, or contain a null or non-finite component."""
    non_finite = [
        [1.0] * (dimensions - 1) + [value]
        for value in (None, math.nan, math.inf, -math.inf)
    ]
    return [None, [], [1.0] * (dimensions + 1), *non_finite]


def by_id(rows: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect rows as dictionaries indexed by `key`, asserting that the key is unique."""
    records = rows.toArrow().to_pylist()
    records_by_key = {row[key]: row for row in records}
    assert len(records_by_key) == len(records)
    return records_by_key
