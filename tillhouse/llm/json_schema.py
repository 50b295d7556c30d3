"""Validate a JSON column against a JSON Schema column using only built-in Spark functions.

The following keywords are validated at any depth:

- all types: ``type``, ``enum``, ``const``, ``allOf``, and the ``false`` schema;
- numbers: ``minimum``, ``maximum``, ``exclusiveMinimum``, ``exclusiveMaximum``, ``multipleOf``;
- strings: ``minLength``, ``maxLength``;
- arrays: ``items``, ``prefixItems``, ``minItems``, ``maxItems``, ``uniqueItems``;
- objects: ``properties``, ``required``, and ``additionalProperties`` (unless ``patternProperties`` is set).

``$ref`` can point to the root schema or into its ``$defs`` and ``definitions``, so recursive schemas
are supported. ``anyOf`` and ``oneOf`` are resolved by ``type``: a value must match the type of at least
one branch, and is validated against that branch if it is the only match. All other keywords, such as
``pattern`` and ``not``, are ignored, so a valid value never produces a violation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps variant types to JSON Schema type names. Any unlisted type is a number.
_TYPE_NAMES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}
# Nesting limit of Spark's JSON parser.
_MAX_NESTING_DEPTH = 1000


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Return a variant's schema violations as sorted messages such as ``wrong_type $.limit``.

    A *node* pairs part of the value with a schema that applies to it. Nodes are traversed breadth-first.
    """

    def make_state(nodes: Column, violations: Column) -> Column:
        return F.struct(nodes.alias("nodes"), violations.alias("problems"))

    def visit_level(state: Column, _: Column) -> Column:
        nodes = state["nodes"]
        next_nodes = F.flatten(
            F.transform(
                nodes,
                lambda node: _concat_arrays(
                    _get_child_nodes(node), _expand_subschemas(node, schema)
                ),
            )
        )
        violations = F.concat(
            state["problems"], F.flatten(F.transform(nodes, _validate_node))
        )
        next_state = make_state(
            F.filter(next_nodes, lambda node: node["schema"].isNotNull()), violations
        )
        return F.when(F.size(nodes) > 0, next_state).otherwise(state)

    max_depth = F.least(
        F.regexp_count(F.to_json(value), F.lit(r"[{\[]")), F.lit(_MAX_NESTING_DEPTH)
    )
    max_expansions = F.regexp_count(
        F.to_json(schema), F.lit(r'"(\$ref|allOf|anyOf|oneOf)":')
    )
    initial_state = make_state(
        F.array(_make_node(F.lit("$"), value, schema)), _empty_string_array()
    )
    final_state = F.aggregate(
        F.sequence(F.lit(1), (max_depth + 1) * (max_expansions + 1)),
        initial_state,
        visit_level,
    )
    return F.sort_array(F.array_distinct(final_state["problems"]))


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    type_names = F.map_from_arrays(
        F.lit(list(_TYPE_NAMES)), F.lit(list(_TYPE_NAMES.values()))
    )
    type_name = F.try_element_at(
        type_names, F.substring_index(F.schema_of_variant(value), "<", 1)
    )
    return F.struct(
        path.alias("path"),
        value.alias("value"),
        F.coalesce(type_name, F.lit("number")).alias("type"),
        schema.alias("schema"),
        _empty_string_array().alias("followed"),
    )


def _empty_string_array() -> Column:
    return F.array().cast("array<string>")


def _get_keyword(schema: Column, keyword: str, spark_type: str = "variant") -> Column:
    return F.try_variant_get(schema, f"$.{keyword}", spark_type)


def _get_typed_value(node: Column, json_type: str, spark_type: str) -> Column:
    """Cast the node's value to ``spark_type``, or return null if its type is not ``json_type``."""
    return F.when(
        node["type"] == json_type, F.try_variant_get(node["value"], "$", spark_type)
    )


def _concat_arrays(*arrays: Column) -> Column:
    """Concatenate array columns, skipping null arrays."""
    return F.flatten(F.filter(F.array(*arrays), lambda array: array.isNotNull()))


def _get_child_nodes(node: Column) -> Column:
    schema = node["schema"]

    def make_property_node(entry: Column) -> Column:
        property_schema = F.try_element_at(
            _get_keyword(schema, "properties", "map<string,variant>"), entry["key"]
        )
        additional_schema = F.when(
            _get_keyword(schema, "patternProperties").isNull(),
            _get_keyword(schema, "additionalProperties"),
        )
        return _make_node(
            F.concat_ws(".", node["path"], entry["key"]),
            entry["value"],
            F.coalesce(property_schema, additional_schema),
        )

    def make_item_node(value: Column, index: Column) -> Column:
        item_schema = F.coalesce(
            F.get(_get_keyword(schema, "prefixItems", "array<variant>"), index),
            _get_keyword(schema, "items"),
        )
        return _make_node(
            F.format_string("%s[%d]", node["path"], index), value, item_schema
        )

    property_nodes = F.transform(
        F.map_entries(_get_typed_value(node, "object", "map<string,variant>")),
        make_property_node,
    )
    return F.coalesce(
        property_nodes,
        F.transform(_get_typed_value(node, "array", "array<variant>"), make_item_node),
    )


def _expand_subschemas(node: Column, root_schema: Column) -> Column:
    """Return a node per applicable subschema. References already in ``followed`` are skipped to avoid cycles."""
    schema = node["schema"]
    reference = _get_keyword(schema, "$ref", "string")

    def select_branch(keyword: str) -> Column:
        """Select the sole branch matching the value's type. If none match, use the first to report the type error."""
        branches = _get_keyword(schema, keyword, "array<variant>")
        matches = F.filter(
            branches,
            lambda branch: _matches_type(branch, node)
            & _matches_type(_resolve_ref(branch, root_schema), node),
        )
        return F.when(F.size(matches) == 1, matches).when(
            F.size(matches) == 0, F.slice(branches, 1, 1)
        )

    ref_schemas = F.when(
        ~F.array_contains(node["followed"], reference),
        F.array(_resolve_ref(schema, root_schema)),
    )
    subschemas = _concat_arrays(
        ref_schemas,
        _get_keyword(schema, "allOf", "array<variant>"),
        select_branch("anyOf"),
        select_branch("oneOf"),
    )
    visited_refs = F.array_compact(F.concat(node["followed"], F.array(reference)))
    return F.transform(
        subschemas,
        lambda subschema: node.withField("schema", subschema).withField(
            "followed", visited_refs
        ),
    )


def _resolve_ref(schema: Column, root_schema: Column) -> Column:
    reference = _get_keyword(schema, "$ref", "string")
    target = F.when(reference == "#", root_schema)
    for section in ("$defs", "definitions"):
        name = F.substr(reference, F.lit(len(f"#/{section}/") + 1))
        definition = F.try_element_at(
            _get_keyword(root_schema, section, "map<string,variant>"), name
        )
        target = target.when(reference.startswith(f"#/{section}/"), definition)
    return target


def _matches_type(schema: Column, node: Column) -> Column:
    """Return whether the schema allows the node's type. A schema without ``type`` allows any type."""
    allowed_types = F.coalesce(
        _get_keyword(schema, "type", "array<string>"),
        F.array(_get_keyword(schema, "type", "string")),
    )
    is_integer = (_get_typed_value(node, "number", "double") % 1).eqNullSafe(0)
    is_allowed = F.array_contains(allowed_types, node["type"]) | (
        F.array_contains(allowed_types, "integer") & is_integer
    )
    return F.coalesce(is_allowed, F.lit(True))


def _validate_node(node: Column) -> Column:
    schema = node["schema"]
    value_json = F.to_json(node["value"])
    number = _get_typed_value(node, "number", "double")
    length = F.length(_get_typed_value(node, "string", "string"))
    elements = _get_typed_value(node, "array", "array<variant>")
    decimal_type = "decimal(38, 18)"
    n_distinct = F.size(
        F.array_distinct(F.transform(elements, lambda element: F.to_json(element)))
    )

    def get_bound(keyword: str) -> Column:
        """Read a numeric bound via string, so a boolean ``true`` from older schema drafts is not cast to 1."""
        return _get_keyword(schema, keyword, "string").try_cast("double")

    violation_conditions = {
        "unexpected": ~F.try_variant_get(schema, "$", "boolean"),
        "wrong_type": ~_matches_type(schema, node),
        "not_in_enum": ~F.exists(
            _get_keyword(schema, "enum", "array<variant>"),
            lambda member: F.to_json(member) == value_json,
        ),
        "not_the_constant": F.to_json(_get_keyword(schema, "const")) != value_json,
        "below_minimum": (get_bound("minimum") > number)
        | (get_bound("exclusiveMinimum") >= number),
        "above_maximum": (get_bound("maximum") < number)
        | (get_bound("exclusiveMaximum") <= number),
        "not_a_multiple": F.try_mod(
            _get_typed_value(node, "number", decimal_type),
            _get_keyword(schema, "multipleOf", decimal_type),
        )
        != 0,
        "too_short": (get_bound("minLength") > length)
        | (get_bound("minItems") > F.array_size(elements)),
        "too_long": (get_bound("maxLength") < length)
        | (get_bound("maxItems") < F.array_size(elements)),
        "repeated_item": F.when(
            _get_keyword(schema, "uniqueItems", "boolean"),
            n_distinct < F.array_size(elements),
        ),
    }
    present_keys = F.map_keys(_get_typed_value(node, "object", "map<string,variant>"))
    missing_keys = F.array_except(
        _get_keyword(schema, "required", "array<string>"), present_keys
    )
    return _concat_arrays(
        *(
            F.when(condition, F.array(F.concat(F.lit(f"{code} "), node["path"])))
            for code, condition in violation_conditions.items()
        ),
        F.transform(
            missing_keys,
            lambda key: F.concat(F.lit("missing "), node["path"], F.lit("."), key),
        ),
    )
