"""Link tool calls to their results across the messages of a conversation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsignal.llm.chat.json_schema import violations
from pairsignal.llm.chat.messages import block_pattern, parse_blocks
from pairsignal.llm.common.expressions import named_struct
from pairsignal.llm.common.rows import skew_aware_join, text_or_empty
from pairsignal.operators.joins import broadcast_if_small, skew_safe_join
from pairsignal.sources.scratch import materialize, materialize_measured


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one event per message, tool call and tool result, with its ``problems`` and canonical ``json``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``tools`` has ``name`` and ``parameters``, a
    JSON Schema. Other columns are ignored. Sorting by ``conv_id``, ``turn`` and ``step`` puts the events in
    topological order: a message's text, then its calls, each after its dependencies and immediately before
    its result, which is moved there from its ``source_turn``. Canonical JSON has sorted keys, no whitespace
    and no trailing zeros in decimals.

    Invalid events are flagged, never dropped. The first call with a given id is linked to the first result with
    that id; later ones stay in place and are flagged. Messages are deduplicated on all four columns. Null text
    is treated as empty, a null role as non-assistant, and all null conversation ids as one conversation. Null
    turns sort first, and ties between messages in a turn are broken by hash. If a tool has several schemas, the
    lexicographically smallest is used. A null or unparseable schema accepts any arguments.

    All shuffles are keyed by message or call id, so a conversation never has to fit in one partition.
    """
    distinct_messages = materialize(
        messages.select(
            "conv_id", "turn", "role", text_or_empty("text").alias("text")
        ).distinct()
    )
    blocks, metrics = materialize_measured(
        _explode_blocks(distinct_messages),
        n_blocks=F.count("*"),
        n_needs=F.sum(F.size("outside")),
    )
    call_index = materialize(_join_calls_to_results(blocks))
    linked = skew_aware_join(
        blocks, call_index, "link", "n_blocks", metrics["n_blocks"]
    )
    with_unmet_deps = linked.withColumn("unmet", F.col("outside"))
    if metrics["n_needs"]:
        unmet_deps = materialize(
            _find_unmet_dependencies(blocks, call_index, metrics["n_needs"])
        )
        with_unmet_deps = linked.join(broadcast_if_small(unmet_deps), "place", "left")
    schemas = materialize(
        tools.groupBy(F.col("name").alias("tool")).agg(
            F.min("parameters").alias("parameters")
        )
    )
    with_schemas = skew_safe_join(
        with_unmet_deps, schemas.withColumn("is_known", F.lit(True)), "tool", "left"
    )
    return _build_block_events(with_schemas).unionByName(
        _build_text_events(distinct_messages), allowMissingColumns=True
    )


def _explode_blocks(messages: DataFrame) -> DataFrame:
    """Return one row per call or result, with a unique ``place`` key that sorts in conversation order."""
    exploded = messages.filter(F.col("text").contains("<tool_")).select(
        named_struct(
            conv_id=F.col("conv_id"),
            turn=F.col("turn"),
            hash=F.xxhash64("role", "text"),
        ).alias("message"),
        F.col("role").eqNullSafe("assistant").alias("is_call"),
        F.posexplode(parse_blocks(F.col("role"), F.col("text"))).alias(
            "position", "block"
        ),
    )
    return exploded.select(
        F.struct("message", "position").alias("place"),
        _call_join_key(F.col("message.conv_id"), F.col("block.call_id")),
        "is_call",
        "block.*",
    )


def _call_join_key(conv_id: Column, call_id: Column) -> Column:
    return named_struct(conv_id=conv_id, call_id=call_id).alias("link")


def _join_calls_to_results(blocks: DataFrame) -> DataFrame:
    """Hash-join the first ``call`` to the first ``result`` for each call id, returning one row per id."""
    blocks_with_id = blocks.filter("call_id IS NOT NULL")
    calls = blocks_with_id.filter("is_call").groupBy("link")
    calls = calls.agg(
        F.expr("min(struct(place, tool, level)) AS call"), F.expr("count(*) AS n_calls")
    )
    results = blocks_with_id.filter("NOT is_call").groupBy("link")
    results = results.agg(
        F.expr("min(place) AS result"), F.expr("count(*) AS n_results")
    )
    return calls.join(results.hint("shuffle_hash"), "link", "full").selectExpr(
        "link",
        "call",
        "result",
        "coalesce(n_calls, 0) + coalesce(n_results, 0) AS n_blocks",
    )


def _find_unmet_dependencies(
    blocks: DataFrame, call_index: DataFrame, n_deps: int
) -> DataFrame:
    """Return the calls that depend on ids not called in the same or an earlier message, along with those ids.

    Each id is first checked once against its earliest dependent, so a widely shared dependency isn't a hot key.
    """
    deps = blocks.select("place", F.explode("outside").alias("need"))
    deps = deps.select(
        "place", _call_join_key(F.col("place.message.conv_id"), F.col("need"))
    )
    missing_or_late = (
        deps.groupBy("link")
        .agg(
            F.expr("count(*) AS n_needs"), F.expr("min(place.message) AS first_needed")
        )
        .join(
            call_index.selectExpr("link", "call.place.message AS called"),
            "link",
            "left",
        )
        .filter("called IS NULL OR called > first_needed")
    )
    return (
        skew_aware_join(deps, materialize(missing_or_late), "link", "n_needs", n_deps)
        .filter("n_needs IS NOT NULL AND (called IS NULL OR called > place.message)")
        .groupBy("place")
        .agg(F.sort_array(F.collect_list("link.call_id")).alias("unmet"))
    )


def _build_block_events(blocks: DataFrame) -> DataFrame:
    is_call = F.col("is_call")
    payload = F.try_parse_json("payload")
    is_matched_result = F.expr("call IS NOT NULL AND place <=> result")
    problem_conditions = {
        "malformed": "is_malformed",
        "no id": "call_id IS NULL AND NOT is_malformed",
        "repeated id": "place != if(is_call, call.place, result)",
        "unknown tool": "is_call AND is_known IS NULL AND NOT is_malformed",
        "dependency cycle": "level IS NULL",
        "no result": "place = call.place AND result IS NULL",
        "no call": "call_id IS NOT NULL AND call IS NULL",
        "result before call": "place = result AND result < call.place",
    }
    problems = F.concat(
        F.array_compact(
            F.array(
                *(
                    F.when(F.expr(condition), name)
                    for name, condition in problem_conditions.items()
                )
            )
        ),
        F.transform(
            F.coalesce("unmet", F.array()),
            lambda dep: F.concat(F.lit("unmet dependency: "), dep),
        ),
        F.when(is_call, violations(payload, F.try_parse_json("parameters"))).otherwise(
            F.array()
        ),
    )
    sort_key = F.when(is_matched_result, F.col("call.place")).otherwise(F.col("place"))
    kind = F.when(is_call, "tool_call").otherwise("tool_result")
    tool = F.when(is_call, F.col("tool")).when(is_matched_result, F.col("call.tool"))
    event = named_struct(
        arguments=F.when(is_call, payload),
        content=F.when(~is_call, payload),
        depends_on=F.when(F.size("depends_on") > 0, F.col("depends_on")),
        id=F.col("call_id"),
        name=tool,
        type=kind,
    )
    return blocks.select(
        F.col("place.message.conv_id").alias("conv_id"),
        sort_key.message.turn.alias("turn"),
        (2 * sort_key.position + F.when(is_call, 1).otherwise(2)).alias("step"),
        kind.alias("kind"),
        F.col("place.message.turn").alias("source_turn"),
        "call_id",
        tool.alias("tool"),
        F.when(is_call, F.col("level"))
        .when(is_matched_result, F.col("call.level"))
        .alias("level"),
        problems.alias("problems"),
        _to_canonical_json(event),
    )


def _build_text_events(messages: DataFrame) -> DataFrame:
    """Build an event from each message's text with its blocks removed, skipping messages that contain only blocks."""
    prose = F.regexp_replace("text", block_pattern(F.col("role")), F.lit(""))
    return (
        messages.withColumn("prose", prose)
        .filter((F.col("prose") == F.col("text")) | F.col("prose").rlike(r"\S"))
        .select(
            "conv_id",
            "turn",
            F.lit(0).alias("step"),
            F.lit("message").alias("kind"),
            F.col("turn").alias("source_turn"),
            F.array().cast("array<string>").alias("problems"),
            _to_canonical_json(
                named_struct(
                    content=F.col("prose"), role=F.col("role"), type=F.lit("message")
                )
            ),
        )
    )


def _to_canonical_json(event: Column) -> Column:
    """Serialize a struct to JSON. Its fields must be in alphabetical order; variant keys are already sorted."""
    return F.to_json(event, {"ignoreNullFields": "true"}).alias("json")
