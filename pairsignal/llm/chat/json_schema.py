"""Validate JSON values against JSON Schemas, where both are variant columns.

A node pairs part of the value with one subschema that applies to it. The tree of nodes is built breadth-first
and then evaluated bottom-up. Both passes are folds over arrays, so the query plan doesn't grow with the depth.
"""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairsignal.llm.common.expressions import bind, named_struct, prefix_scan

MAX_DEPTH = 12
_MEMBERS = "map<string,variant>"
_ITEMS = "array<variant>"
_NODE_SCHEMA = "struct<path string, value variant, schema variant, via string>"
# The children of node i are the next level's nodes from bounds[i] up to, but excluding, bounds[i + 1].
_LEVELS_SCHEMA = f"array<struct<nodes array<{_NODE_SCHEMA}>, bounds array<int>>>"
# Maps the first character of a serialised JSON value to its type.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
# Keywords whose subschemas apply to the same value. Those in the second group don't all have to match.
_CONJUNCTS = ("allOf", "$ref")
_ALTERNATIVES = ("anyOf", "oneOf", "not")
# Standard JSON Schema assertions that this validator doesn't evaluate.
_UNSUPPORTED_KEYWORDS = (
    "$dynamicRef contains dependencies dependentRequired dependentSchemas if pattern patternProperties prefixItems "
    "propertyNames unevaluatedItems unevaluatedProperties"
).split()
_INCONCLUSIVE_PATTERN = r": (too deep|unchecked \S+)\z"


def violations(value: Column, schema: Column, max_depth: int = MAX_DEPTH) -> Column:
    """What is wrong with a value, as an array of texts like ``$.days: maximum``. A null schema allows anything.

    The keywords checked are type, enum, const, minimum, maximum, exclusiveMinimum, exclusiveMaximum, multipleOf,
    minLength, maxLength, minItems, maxItems, uniqueItems, minProperties, maxProperties, required, properties,
    additionalProperties, items, allOf, anyOf, oneOf, not, and $ref to a place in the same schema.

    Nothing passes unchecked. Any other assertion is reported like ``$.code: unchecked pattern``, and a schema
    more than ``max_depth`` steps down, where a reference or an alternative is a step too, as ``too deep``.
    """
    return bind(
        schema,
        lambda root_schema: bind(
            _build_validation_tree(value, root_schema, max_depth),
            lambda tree: _evaluate_validation_tree(tree, root_schema),
        ),
    )


def _build_validation_tree(
    value: Column, root_schema: Column, max_depth: int
) -> Column:
    """Return the tree's ``levels``, deepest first, and the ``open`` nodes left unexpanded at the depth limit."""

    def get_children_with_schema(node: Column) -> Column:
        return F.filter(
            _child_nodes(node, root_schema), lambda child: child.schema.isNotNull()
        )

    def expand_level(tree: Column, _: Column) -> Column:
        def prepend_level(children: Column) -> Column:
            offsets = prefix_scan(
                F.array_prepend(F.transform(children, F.array_size), 0), operator.add
            )
            level = named_struct(nodes=tree.open, bounds=offsets)
            return named_struct(
                open=F.flatten(children), levels=F.concat(F.array(level), tree.levels)
            )

        return F.when(
            F.size(tree.open) > 0,
            bind(F.transform(tree.open, get_children_with_schema), prepend_level),
        ).otherwise(tree)

    root_node = named_struct(
        path=F.lit("$"), value=value, schema=root_schema, via=F.lit("")
    )
    initial_tree = named_struct(
        open=F.array(root_node), levels=F.array().cast(_LEVELS_SCHEMA)
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(max_depth)), initial_tree, expand_level
    )


def _evaluate_validation_tree(tree: Column, root_schema: Column) -> Column:
    def evaluate_level(next_level_results: Column, level: Column) -> Column:
        def evaluate_node(node: Column, index: Column) -> Column:
            local_violations = bind(
                F.to_json(node.value),
                lambda value_json: _node_violations(node, root_schema, value_json),
            )
            child_results = F.slice(
                next_level_results,
                level.bounds[index] + 1,
                level.bounds[index + 1] - level.bounds[index],
            )
            return named_struct(
                via=node.via,
                found=F.concat(
                    local_violations,
                    bind(
                        child_results,
                        lambda results: _combine_child_results(node, results),
                    ),
                ),
            )

        return F.transform(level.nodes, evaluate_node)

    depth_limit_results = F.transform(
        tree.open,
        lambda node: named_struct(
            via=node.via, found=F.array(_format_violation(node, "too deep"))
        ),
    )
    return F.aggregate(tree.levels, depth_limit_results, evaluate_level)[0].found


def _node_violations(node: Column, root_schema: Column, value_json: Column) -> Column:
    """Check the type, then other keywords in name order, then required properties. Absent keywords aren't evaluated."""
    first_char = F.left(value_json, F.lit(1))
    json_type = F.coalesce(
        *(
            F.when(first_char == char, name)
            for char, name in _TYPE_BY_FIRST_CHAR.items()
        ),
        F.lit("number"),
    )
    number = F.when(json_type == "number", value_json.try_cast("double"))
    length = F.when(json_type == "string", F.length(node.value.try_cast("string")))
    items = node.value.try_cast(_ITEMS)
    property_names = F.map_keys(node.value.try_cast(_MEMBERS))

    def check_keyword(keyword: Column) -> Column:
        constraint = keyword.value
        bound = keyword.value.try_cast("double")
        quotient = F.try_divide(number, bound)
        failure_conditions = {
            "enum": ~F.exists(
                constraint.try_cast(_ITEMS),
                lambda choice: F.to_json(choice) == value_json,
            ),
            "const": F.to_json(constraint) != value_json,
            "minimum": number < bound,
            "maximum": number > bound,
            "exclusiveMinimum": number <= bound,
            "exclusiveMaximum": number >= bound,
            "multipleOf": F.abs(quotient - F.rint(quotient)) > 1e-15 * F.abs(quotient),
            "minLength": length < bound,
            "maxLength": length > bound,
            "minItems": F.array_size(items) < bound,
            "maxItems": F.array_size(items) > bound,
            "uniqueItems": constraint.try_cast("boolean") & _has_duplicates(items),
            "minProperties": F.array_size(property_names) < bound,
            "maxProperties": F.array_size(property_names) > bound,
        }
        is_unresolved = (keyword.key == "$ref") & _resolve_ref(
            constraint, root_schema
        ).isNull()
        violation = F.when(
            keyword.key.isin(_UNSUPPORTED_KEYWORDS) | is_unresolved,
            _format_violation(node, "unchecked ", keyword.key),
        )
        for name, condition in failure_conditions.items():
            violation = violation.when(
                keyword.key == name, F.when(condition, _format_violation(node, name))
            )
        return violation

    allowed_types = F.coalesce(
        _get_keyword(node, "type", "array<string>"),
        F.array(_get_keyword(node, "type", "string")),
    )
    is_integer = F.coalesce(F.rint(number) == number, F.lit(False))
    is_type_mismatch = ~(
        F.array_contains(allowed_types, json_type)
        | is_integer & F.array_contains(allowed_types, "integer")
    )
    is_forbidden = ~node.schema.try_cast("boolean")
    type_violations = F.array(
        F.when(is_forbidden, _format_violation(node, "not allowed")).when(
            is_type_mismatch, _format_violation(node, "type")
        )
    )
    keyword_violations = F.transform(
        F.map_entries(node.schema.try_cast(_MEMBERS)), check_keyword
    )
    missing_properties = F.array_except(
        _get_keyword(node, "required", "array<string>"), property_names
    )
    required_violations = F.transform(
        missing_properties,
        lambda name: F.concat(node.path, F.lit("."), name, F.lit(": required")),
    )
    return F.filter(
        _concat_arrays(type_violations, keyword_violations, required_violations),
        F.isnotnull,
    )


def _child_nodes(node: Column, root_schema: Column) -> Column:
    """Return child nodes for the value's properties or items, and for subschemas that apply to the value itself."""

    def build_property_node(entry: Column) -> Column:
        declared_schema = F.try_element_at(
            _get_keyword(node, "properties", _MEMBERS), entry.key
        )
        schema = F.coalesce(
            declared_schema, _get_keyword(node, "additionalProperties", "variant")
        )
        return named_struct(
            path=F.concat_ws(".", node.path, entry.key),
            value=entry.value,
            schema=schema,
            via=F.lit(""),
        )

    def build_item_node(value: Column, index: Column) -> Column:
        path = F.concat(node.path, F.lit("["), index.cast("string"), F.lit("]"))
        return named_struct(
            path=path,
            value=value,
            schema=_get_keyword(node, "items", "variant"),
            via=F.lit(""),
        )

    def build_branch_nodes(keyword: Column) -> Column:
        resolved_value = F.when(
            keyword.key == "$ref", _resolve_ref(keyword.value, root_schema)
        ).otherwise(keyword.value)
        subschemas = F.coalesce(
            resolved_value.try_cast(_ITEMS), F.array(resolved_value)
        )
        return F.transform(
            subschemas,
            lambda subschema: named_struct(
                path=node.path, value=node.value, schema=subschema, via=keyword.key
            ),
        )

    keywords = F.map_entries(node.schema.try_cast(_MEMBERS))
    branch_keywords = F.filter(
        keywords, lambda keyword: keyword.key.isin(*_CONJUNCTS, *_ALTERNATIVES)
    )
    return _concat_arrays(
        F.transform(F.map_entries(node.value.try_cast(_MEMBERS)), build_property_node),
        F.transform(node.value.try_cast(_ITEMS), build_item_node),
        F.flatten(F.transform(branch_keywords, build_branch_nodes)),
    )


def _combine_child_results(node: Column, child_results: Column) -> Column:
    """Combine child results into the parent's violations. From anyOf, oneOf and not, only inconclusive ones propagate."""

    def count_matches(keyword: str) -> Column:
        branch_results = F.filter(child_results, lambda result: result.via == keyword)
        return F.when(
            F.size(branch_results) > 0,
            F.size(F.filter(branch_results, lambda result: F.size(result.found) == 0)),
        )

    def propagate_violations(result: Column) -> Column:
        return F.filter(
            result.found,
            lambda message: ~result.via.isin(*_ALTERNATIVES)
            | message.rlike(_INCONCLUSIVE_PATTERN),
        )

    failure_conditions = {
        "anyOf": count_matches("anyOf") == 0,
        "oneOf": count_matches("oneOf") != 1,
        "not": count_matches("not") > 0,
    }
    combinator_violations = F.array(
        *(
            F.when(condition, _format_violation(node, name))
            for name, condition in failure_conditions.items()
        )
    )
    all_violations = F.concat(
        F.filter(combinator_violations, F.isnotnull),
        F.flatten(F.transform(child_results, propagate_violations)),
    )
    return F.when(F.size(child_results) > 0, all_violations).otherwise(F.array())


def _resolve_ref(reference: Column, root_schema: Column) -> Column:
    """Resolve a JSON Pointer like ``#/$defs/Name`` against the root schema, or return null if it can't be resolved."""

    def resolve_token(schema: Column, token: Column) -> Column:
        unescaped_token = F.replace(
            F.replace(token, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~")
        )
        return F.try_element_at(schema.try_cast(_MEMBERS), unescaped_token)

    tokens = F.split(reference.try_cast("string"), "/")
    return F.when(
        tokens[0] == "#",
        F.aggregate(F.slice(tokens, 2, F.size(tokens)), root_schema, resolve_token),
    )


def _has_duplicates(items: Column) -> Column:
    return F.array_size(
        F.array_distinct(F.transform(items, lambda item: F.to_json(item)))
    ) < F.array_size(items)


def _concat_arrays(*arrays: Column) -> Column:
    return F.concat(*(F.coalesce(array, F.array()) for array in arrays))


def _format_violation(node: Column, *message_parts: Column | str) -> Column:
    return F.concat(node.path, *map(F.lit, (": ", *message_parts)))


def _get_keyword(node: Column, name: str, data_type: str) -> Column:
    return F.try_variant_get(node.schema, f"$.{name}", data_type)
