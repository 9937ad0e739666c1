"""Small test corpora. All text, names, addresses and insults here are synthetic."""

import random
from collections.abc import Iterable, Sequence
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé zü".split()
WORDS = "the of and to a in is".split() + [
    "".join(parts) for n in (2, 3) for parts in product(_SYLLABLES, repeat=n)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(WORDS) + 1)))

# Column names that the operators use internally, and that could collide with input columns.
CONFLICTING_COLUMNS = (
    "key fingerprint component_id leader size count score features label probability prediction spans term "
    "replacements listed_key _salt id rank slot shard offset place link level"
).split()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random sentences and lines with Zipf-distributed word frequencies."""
    words = rng.choices(WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2], k=n_words)
    return (
        "".join(map("".join, zip(words, separators))).rstrip(",. \n").capitalize() + "."
    )


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with three partitions."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each missing column in ``CONFLICTING_COLUMNS``, using its name as its value."""
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def assert_conflicting_columns_preserved(
    df: DataFrame, but: Sequence[str] = ()
) -> None:
    """Assert that the columns from ``with_conflicting_columns``, except those in ``but``, are present and unchanged."""
    names = [name for name in CONFLICTING_COLUMNS if name not in but]
    assert [list(row) for row in df.select(*names).distinct().collect()] == [names]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
