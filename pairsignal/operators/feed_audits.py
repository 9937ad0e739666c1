"""Data quality checks on the feed, so that a failed download isn't mistaken for a period of low activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsignal.functions.clock import SECONDS_PER_DAY, utc_day
from pairsignal.functions.parsing import parse_double, parse_file_timestamp
from pairsignal.operators.panel import Calendar
from pairsignal.settings import Lookback
from pairsignal.sources.manifest import file_name, tokenize_line

# The feed publishes one batch every 15 minutes.
SLOTS_PER_DAY = 96


def with_status(manifest: DataFrame, inspected: DataFrame) -> DataFrame:
    """Add the archive's ``status`` and ``n_lines`` to each manifest ``url``; ``missing`` if it wasn't downloaded."""
    return manifest.join(inspected, "url", "left").fillna(
        {"status": "missing", "n_lines": 0}
    )


def audit_checksums(manifest: DataFrame, archives: DataFrame) -> DataFrame:
    """Compare each selected manifest line's size and MD5 with those of the downloaded archive."""
    is_complete = F.expr(r"line RLIKE r'\A\s*[0-9]{1,18}\s+[0-9a-fA-F]{32}\s+\S+\s*\z'")
    expected = manifest.select(
        "line_no",
        "url",
        F.when(is_complete, tokenize_line()[0].cast("bigint")).alias("listed_size"),
        F.when(is_complete, F.lower(tokenize_line()[1])).alias("listed_md5"),
    )
    # Compute the size and checksum before the join to avoid shuffling archive contents.
    actual = archives.filter("http_status = 200").selectExpr(
        "url",
        "bigint(octet_length(content)) AS actual_size",
        "md5(content) AS actual_md5",
    )
    return expected.join(actual, "url", "left").selectExpr(
        *expected.columns,
        "actual_size",
        "actual_md5",
        """CASE WHEN actual_size IS NULL THEN 'not_fetched'
                WHEN listed_size IS NULL THEN 'unverifiable'
                WHEN listed_size <> actual_size THEN 'wrong_size'
                WHEN listed_md5 <> actual_md5 THEN 'wrong_checksum'
                ELSE 'match' END AS verdict""",
    )


def compute_feed_coverage(statuses: DataFrame, lookback: Lookback) -> DataFrame:
    """Report listed and failed archives, 15-minute slots covered and the longest gap for each day in the period.

    ``statuses`` must have one row per URL.
    """
    slot = f"int(pmod(unix_seconds(stamp), {SECONDS_PER_DAY}) DIV {SECONDS_PER_DAY // SLOTS_PER_DAY})"
    timestamped = statuses.withColumn("name", file_name()).withColumn(
        "stamp", parse_file_timestamp("name")
    )
    daily = timestamped.groupBy(utc_day("stamp").alias("feed_day")).agg(
        F.expr("count(*) AS n_listed"),
        F.expr("count_if(status <> 'ok') AS n_failed"),
        F.expr("sum(n_lines) AS n_lines"),
        F.expr(
            f"sort_array(collect_set({slot}) FILTER (WHERE status = 'ok')) AS slots"
        ),
    )
    calendar = Calendar(lookback.cutoff, lookback.run_date).days(
        statuses.sparkSession, "feed_day"
    )
    filled = (
        calendar.join(daily, "feed_day", "left")
        .fillna(0)
        .withColumn("slots", F.expr("coalesce(slots, array())"))
    )
    gaps = f"zip_with(array(-1) || slots, slots || array({SLOTS_PER_DAY}), (before, after) -> after - before - 1)"
    return filled.selectExpr(
        "* EXCEPT (slots)",
        "size(slots) AS slots_ok",
        f"array_max({gaps}) AS longest_gap",
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Profile the values at each field position of the archive lines, to verify that the right fields are read."""
    fields = lines.selectExpr(r"posexplode(split(line, '\t')) AS (field_no, text)")
    return (
        fields.withColumn("number", parse_double("text"))
        .groupBy("field_no")
        .agg(
            F.expr("count(*) AS n_present"),
            F.expr("count_if(text <> '') AS n_filled"),
            F.expr("count(number) AS n_numeric"),
            F.expr("count_if(number <> rint(number)) AS n_fractional"),
            F.expr("count_if(number IN (1, 2, 3, 4)) AS n_class_like"),
            F.expr("min(number) AS min_value"),
            F.expr("max(number) AS max_value"),
            F.expr("max(length(text)) AS max_length"),
        )
    )
