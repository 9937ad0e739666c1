"""Tests for the shared text kernels and joins against simple reference implementations."""

import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pairsignal.llm.common.rows import skew_aware_join
from pairsignal.llm.common.words import (
    Words,
    make_blockwise_udf,
    hash_frequency_stats,
    iter_text_blocks,
)
from pairsignal.operators.joins import BROADCAST_LIMIT_SETTING
from tests.support import assert_same_rows

_TEXTS = st.lists(
    st.none() | st.text(st.sampled_from(list("aaabBÉßя中1 \n.— ")), max_size=60),
    max_size=8,
)


@settings(deadline=None)
@given(_TEXTS, st.integers(1, 80))
def test_word_frequency_stats_match_regex_tokenizer(texts, block_bytes):
    actual = []
    for block in iter_text_blocks(pa.array(texts, pa.string()), block_bytes):
        words = Words(block)
        actual += zip(
            words.counts, *hash_frequency_stats(words.hashes, words.text_no, len(block))
        )
    counters = [Counter(re.findall(r"\w+", (text or "").lower())) for text in texts]
    assert actual == [
        (counter.total(), len(counter), max(counter.values(), default=0))
        for counter in counters
    ]


def test_long_words_differing_at_any_position_have_distinct_hashes():
    variants = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(Words(pa.array(variants)).hashes)) == 41


def test_blockwise_udf_sanitizes_invalid_utf8_and_nulls(spark):
    # Deliberately invalid UTF-8.
    df = spark.sql(
        "SELECT string(bytes) AS text FROM VALUES (X'61FF62E2'), (NULL) AS stored(bytes)"
    )
    actual = df.select(
        make_blockwise_udf(lambda texts: texts, "string")("text")
    ).collect()
    assert [text for (text,) in actual] == ["a\ufffdb\ufffd", ""]


def test_skew_aware_join_salts_only_the_hot_key(spark, settings, many_partitions):
    skewed_df = spark.range(6000).selectExpr("id", "if(id % 3 = 0, -1, id) AS code")
    counts_df = skewed_df.filter("code < 3000").groupBy("code").count()
    settings(
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    joined_df = skew_aware_join(skewed_df, counts_df, "code", "count", 6000)
    assert_same_rows(joined_df, skewed_df.join(counts_df, "code", "left"))
    partition_sizes = Counter(
        row.task
        for row in joined_df.select(F.spark_partition_id().alias("task")).collect()
    )
    assert max(partition_sizes.values()) < 1400
