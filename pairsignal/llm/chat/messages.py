"""Parse the tool calls and results in a single message.

An assistant writes ``<tool_call>{"id": ..., "name": ..., "arguments": {...}, "depends_on": [ids]}</tool_call>``,
and any other role responds with ``<tool_response>{"id": ..., "content": ...}</tool_response>``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairsignal.llm.common.expressions import bind, named_struct


def block_pattern(role: Column) -> Column:
    """Return the regex for the blocks this role may write. An unclosed block extends to the end of the text."""
    call, response = (
        rf"(?s)<{tag}>(.*?)(?:</{tag}>|\z)" for tag in ("tool_call", "tool_response")
    )
    return F.when(role == "assistant", call).otherwise(response)


def parse_blocks(role: Column, text: Column) -> Column:
    """Parse a message into topologically sorted blocks, each with a ``level`` and a canonical JSON ``payload``.

    A block with no dependencies within the message has level 0; otherwise its level is one more than the highest
    level among its dependencies. Blocks on the same level keep their original order. Blocks that are in a cycle or
    depend on one have a null level and sort last. ``outside`` lists the dependencies not found in the message. A
    block that isn't a JSON object is flagged ``is_malformed`` and keeps its raw text as the payload.
    """
    blocks = F.transform(
        F.regexp_extract_all(text, block_pattern(role), 1),
        lambda raw: _parse_block(role, raw),
    )

    def sort_topologically(parsed: Column) -> Column:
        def annotate_block(key: Column) -> Column:
            block = F.get(parsed, key.no)
            external_deps = F.filter(
                block.depends_on, lambda dep: F.array_position(parsed.call_id, dep) == 0
            )
            return block.withField("level", key.level).withField(
                "outside", external_deps
            )

        sort_keys = F.transform(
            _topological_levels(parsed),
            lambda level, i: named_struct(is_cyclic=level.isNull(), level=level, no=i),
        )
        return F.transform(F.sort_array(sort_keys), annotate_block)

    return bind(blocks, sort_topologically)


def _parse_block(role: Column, raw: Column) -> Column:
    def extract_fields(block: Column) -> Column:
        # Arguments may be an object or a JSON-encoded string.
        arguments = F.coalesce(
            F.try_parse_json(F.try_variant_get(block, "$.arguments", "string")),
            F.try_variant_get(block, "$.arguments", "variant"),
            F.parse_json(F.lit("{}")),
        )
        is_malformed = block.try_cast("map<string,variant>").isNull()
        payload = (
            F.when(is_malformed, raw.cast("variant"))
            .when(role == "assistant", arguments)
            .otherwise(F.try_variant_get(block, "$.content", "variant"))
        )
        dep_array, single_dep = (
            F.try_variant_get(block, "$.depends_on", dtype)
            for dtype in ("array<string>", "string")
        )
        deps = F.filter(
            F.coalesce(dep_array, F.array(single_dep)),
            lambda dep: dep.isNotNull() & (role == "assistant"),
        )
        return named_struct(
            call_id=F.try_variant_get(block, "$.id", "string"),
            tool=F.try_variant_get(block, "$.name", "string"),
            depends_on=F.sort_array(F.array_distinct(deps)),
            payload=F.to_json(payload),
            is_malformed=is_malformed,
        )

    return bind(F.try_parse_json(raw), extract_fields)


def _topological_levels(blocks: Column) -> Column:
    """Assign levels with Kahn's algorithm: each iteration resolves the blocks with no pending dependencies."""

    def make_state(block: Column, pending_deps: Column, level: Column) -> Column:
        return named_struct(call_id=block.call_id, waiting=pending_deps, level=level)

    def assign_level(states: Column, level: Column) -> Column:
        def resolve_ready(ready_ids: Column) -> Column:
            def update_state(state: Column) -> Column:
                new_level = F.coalesce(
                    state.level, F.when(F.size(state.waiting) == 0, level)
                )
                return make_state(
                    state,
                    F.filter(
                        state.waiting, lambda dep: F.array_position(ready_ids, dep) == 0
                    ),
                    new_level,
                )

            return F.when(
                F.size(ready_ids) > 0, F.transform(states, update_state)
            ).otherwise(states)

        return bind(
            F.filter(
                states,
                lambda state: state.level.isNull() & (F.size(state.waiting) == 0),
            ).call_id,
            resolve_ready,
        )

    def init_states(call_ids: Column) -> Column:
        def init_state(block: Column) -> Column:
            pending_deps = F.filter(
                block.depends_on, lambda dep: F.array_contains(call_ids, dep)
            )
            return make_state(block, pending_deps, F.lit(None).cast("int"))

        return F.transform(blocks, init_state)

    levels = F.sequence(
        F.lit(0), F.size(F.filter(blocks, lambda block: F.size(block.depends_on) > 0))
    )
    return F.aggregate(levels, bind(blocks.call_id, init_states), assign_level).level
