"""Convert chat turns with tool calls into linked, validated, canonical JSON messages using only Spark SQL.

An assistant turn may contain any number of

    <tool_call>{"id": ..., "name": ..., "arguments": ..., "depends_on": [ids]}</tool_call>

where the arguments are a JSON object or a string encoding one. A turn with the role ``tool`` may contain

    <tool_result>{"id": ..., "content": ...}</tool_result>

Nothing is grouped by conversation, so long conversations are distributed across all tasks. Turns without
these blocks are formatted during the scan. Only ids are joined; arguments and results are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    array_position,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    first,
    flatten,
    forall,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
    zip_with,
)

from claimloom.llm.json_schema import (
    concat_non_null,
    get_variant_field,
    find_schema_violations,
)
from claimloom.operators.lookup import Lookup, salted_join
from claimloom.scratch import materialize

CALLER, TOOL = "assistant", "tool"
BLOCK_PATTERNS = {
    CALLER: r"(?s)<tool_call>(.*?)</tool_call>",
    TOOL: r"(?s)<tool_result>(.*?)</tool_result>",
}
TURN_KEY = ("conv_id", "turn", "role")
# Step offset for calls blocked by a dependency cycle, so that they sort after all other calls.
UNRANKED = 1 << 30


def format_messages(
    turns: DataFrame, tools: DataFrame, schema_depth: int = 4
) -> DataFrame:
    """Return conv_id, turn, role, message, n_calls, n_results and errors for each row of ``turns``.

    ``turns`` has conv_id, turn, role and text; ``tools`` has name and parameters, a JSON Schema that is
    checked ``schema_depth`` levels deep. Other columns are ignored. If a tool has multiple schemas, the
    first in sort order is used. A schema that is null or invalid JSON accepts any object.

    The message is compact JSON with sorted keys: content, role, and tool_calls or tool_results. Null fields
    are omitted, except inside payloads. Calls are sorted topologically, with ties in source order, and each
    references the turn of its result. Results follow the order of their calls and include the tool name.
    Ids are scoped to a conversation; if an id is reused, only its first call and result are linked.
    ``errors`` is a sorted list of validation errors for the turn's blocks. Invalid blocks are never dropped,
    and malformed JSON is preserved as ``raw``.

    Null text is treated as empty, text is never truncated, and turns with a null role have no blocks. Null
    conv_ids form one conversation, and null turn numbers skip the ordering checks. Duplicate rows
    produce duplicate messages and do not count as id reuse.
    """
    turns = turns.select(*TURN_KEY, coalesce("text", lit("")).alias("text"))
    pattern = when(col("role") == CALLER, BLOCK_PATTERNS[CALLER]).when(
        col("role") == TOOL, BLOCK_PATTERNS[TOOL]
    )
    has_blocks = coalesce(
        col("text").contains("</tool_") & regexp_like("text", pattern), lit(False)
    )
    plain_messages = turns.filter(~has_blocks).select(
        *TURN_KEY,
        _to_canonical_json(content=col("text"), role=col("role")).alias("message"),
        lit(0).alias("n_calls"),
        lit(0).alias("n_results"),
        array().cast("array<string>").alias("errors"),
    )
    # Row ids distinguish duplicate rows. They are nondeterministic, so materialize before grouping by them.
    blocks = materialize(
        _extract_blocks(
            turns.filter(has_blocks).withColumn("row", monotonically_increasing_id()),
            pattern,
        )
    )
    return plain_messages.unionByName(
        _assemble_messages(
            _validate_blocks(blocks, tools, schema_depth),
            _link_calls_and_results(blocks),
        )
    )


def _extract_blocks(turns: DataFrame, pattern: Column) -> DataFrame:
    """Return one row per call or result, ranked by ``step``. Only one row per turn holds the non-block text."""

    def extract_fields(body: Column, parsed: Column) -> Column:
        is_call = col("role") == CALLER
        decoded_arguments = _parse_json(
            coalesce(get_variant_field(parsed, "arguments"), lit("{}"))
        )
        arguments = coalesce(
            decoded_arguments, get_variant_field(parsed, "arguments", "variant")
        )
        payload = when(is_call, arguments).otherwise(
            get_variant_field(parsed, "content", "variant")
        )
        dependencies = concat_non_null(
            when(is_call, get_variant_field(parsed, "depends_on", "array<string>"))
        )
        is_object = parsed.try_cast("map<string, variant>").isNotNull()
        return struct(
            get_variant_field(parsed, "id").alias("id"),
            get_variant_field(parsed, "name").alias("name"),
            when(is_object, to_json(payload)).alias("payload"),
            sort_array(array_distinct(dependencies)).alias("depends_on"),
            when(~is_object, body).alias("raw"),
        )

    parsed_blocks = zip_with("bodies", transform("bodies", _parse_json), extract_fields)
    return (
        turns.select(
            *TURN_KEY,
            "row",
            xxhash64("text").alias("text_hash"),
            btrim(regexp_replace("text", pattern, lit("")), lit(" \t\r\n")).alias(
                "content"
            ),
            regexp_extract_all("text", pattern, 1).alias("bodies"),
        )
        .withColumn("blocks", parsed_blocks)
        .withColumn("needs", _get_turn_dependencies("blocks"))
        .withColumn("ranks", _topological_ranks("needs"))
        .select(
            *TURN_KEY,
            "row",
            "text_hash",
            "content",
            posexplode(arrays_zip("blocks", "ranks")),
        )
        .withColumn("step", coalesce("col.ranks", col("pos") + UNRANKED))
        .select(
            *TURN_KEY,
            "row",
            "col.blocks.*",
            struct("turn", "text_hash", "step").alias("place"),
            when(col("pos") == 0, col("content")).alias("content"),
        )
    )


def _parse_json(text: Column) -> Column:
    """Parse JSON to a variant, or null if invalid. Wraps it in an object because Spark ignores trailing text."""
    return get_variant_field(
        try_parse_json(concat(lit('{"whole":'), text, lit("}"))), "whole", "variant"
    )


def _get_turn_dependencies(blocks_col: str) -> Column:
    """Return the indices of each block's dependencies within the same turn.

    Cross-turn dependencies must refer to earlier turns, so turn order already satisfies them.
    """

    def get_dependency_indices(block: Column) -> Column:
        indices = transform(
            block["depends_on"],
            lambda dep_id: array_position(col(blocks_col)["id"], dep_id) - 1,
        )
        return F.filter(indices.cast("array<int>"), lambda index: index >= 0)

    return transform(blocks_col, get_dependency_indices)


def _topological_ranks(deps_col: str) -> Column:
    """Rank blocks with Kahn's algorithm, breaking ties by source order. Blocks that depend on a cycle get null."""

    def rank_next(ranks: Column, rank: Column) -> Column:
        def is_ready(block_rank: Column, deps: Column) -> Column:
            return block_rank.isNull() & forall(
                deps, lambda index: get(ranks, index).isNotNull()
            )

        def assign_rank(position: Column) -> Column:
            return transform(
                ranks,
                lambda current, index: when(index + 1 == position, rank).otherwise(
                    current
                ),
            )

        # Wrap the position in a single-element array so it is evaluated once rather than once per block.
        return transform(
            array(array_position(zip_with(ranks, deps_col, is_ready), True)),
            assign_rank,
        )[0]

    source_order = transform(deps_col, lambda _, index: index)
    unranked = transform(deps_col, lambda _: lit(None).cast("int"))
    has_forward_dep = array_contains(
        transform(deps_col, lambda deps, index: array_max(deps) >= index), True
    )
    return when(
        has_forward_dep, aggregate(source_order, unranked, rank_next)
    ).otherwise(source_order)


def _validate_blocks(
    blocks: DataFrame, tools: DataFrame, schema_depth: int
) -> DataFrame:
    """Validate each block independently and add an ``errors`` column."""
    schemas = tools.groupBy("name").agg(
        coalesce(F.min("parameters"), lit("{}")).alias("parameters")
    )
    is_call = col("role") == CALLER
    has_object = col("payload").startswith("{")
    error_conditions = {
        "no id": col("id").isNull(),
        "circular dependency": col("place.step") >= UNRANKED,
        "unknown tool": is_call & col("parameters").isNull(),
        "arguments are not an object": is_call & ~has_object,
    }
    arguments, schema = (
        when(is_call & has_object, try_parse_json(name))
        for name in ("payload", "parameters")
    )
    violations = find_schema_violations(
        col("arguments"), col("schema"), lit("$"), schema_depth
    )
    errors = when(col("raw").isNotNull(), array(lit("not a JSON object"))).otherwise(
        concat_non_null(
            _collect_errors(error_conditions), when(is_call & has_object, violations)
        )
    )
    return (
        Lookup.of(schemas)
        .join(blocks, "name", "left")
        .withColumns({"arguments": arguments, "schema": schema})
        .withColumn("errors", _prefix_errors_with_id(errors))
    )


def _extract_id_references(blocks: DataFrame) -> DataFrame:
    """Return one row per block id (``mention`` 0) and dependency, with that id's first ``call`` and ``result``."""
    keyed_blocks = blocks.filter("id IS NOT NULL").withColumn(
        "key", struct("conv_id", "id")
    )
    calls, results = (
        keyed_blocks.filter(col("role") == role).groupBy("key")
        for role in (CALLER, TOOL)
    )
    first_calls = calls.agg(F.min(struct("place", "name")).alias("call"))
    first_uses = first_calls.join(
        results.agg(F.min("place").alias("result")).hint("shuffle_hash"), "key", "full"
    )
    referenced_ids = posexplode(concat(array("id"), "depends_on")).alias(
        "mention", "named_id"
    )
    join_key = struct("conv_id", col("named_id").alias("id")).alias("key")
    references = blocks.select("*", referenced_ids).select(
        join_key, "row", "role", "id", "place", "mention"
    )
    return salted_join(references, first_uses, ["key"], "left")


def _link_calls_and_results(blocks: DataFrame) -> DataFrame:
    """Return row, ``link`` (step and matching call or result, for a block's own id) and linking ``errors``."""
    is_call = col("role") == CALLER
    is_own_id = col("mention") == 0
    turn = col("place.turn")
    is_first = col("place") == when(is_call, col("call.place")).otherwise(col("result"))
    error_conditions = {
        "id used before": ~is_first,
        "no result": is_call & is_first & col("result").isNull(),
        "no call": ~is_call & is_first & col("call").isNull(),
        "result before its call": ~is_call & (turn < col("call.place.turn")),
    }
    is_unmet = col("call").isNull() | (col("call.place.turn") > turn)
    dependency_errors = array(concat(lit("unmet dependency "), "key.id"))
    link = struct(
        "place.step",
        when(is_first & ~is_call, col("call")).alias("call"),
        when(is_first & is_call, col("result.turn")).alias("result_turn"),
    )
    errors = _prefix_errors_with_id(
        when(is_own_id, _collect_errors(error_conditions)).otherwise(dependency_errors)
    )
    references = _extract_id_references(blocks).filter(is_own_id | is_unmet)
    return references.select(
        "row", when(is_own_id, link).alias("link"), errors.alias("errors")
    )


def _collect_errors(error_conditions: dict[str, Column]) -> Column:
    return array_compact(
        array(
            *(
                when(condition, message)
                for message, condition in error_conditions.items()
            )
        )
    )


def _prefix_errors_with_id(errors: Column) -> Column:
    return transform(errors, lambda error: concat_ws(": ", "id", error))


def _assemble_messages(blocks: DataFrame, links: DataFrame) -> DataFrame:
    """Build each turn's message by collecting its blocks and links, sorting both by step and zipping them."""
    is_call = col("role") == CALLER
    message_parts = blocks.select(
        "row",
        when(col("content").isNotNull(), struct(*TURN_KEY, "content")).alias("head"),
        struct("place.step", "id", "name", "payload", "depends_on", "raw").alias(
            "block"
        ),
        "errors",
    )

    def attach_link(block: Column, link: Column) -> Column:
        return struct(
            struct(link["call"].isNull(), link["call"]["place"], block["step"]).alias(
                "order"
            ),
            *(
                block[name].alias(name)
                for name in ("id", "payload", "depends_on", "raw")
            ),
            when(is_call, block["name"]).otherwise(link["call"]["name"]).alias("name"),
            link["result_turn"].alias("result_turn"),
        )

    aggregated_turns = (
        message_parts.unionByName(links, allowMissingColumns=True)
        .groupBy("row")
        .agg(
            first("head", ignorenulls=True).alias("head"),
            sort_array(collect_list("block")).alias("blocks"),
            sort_array(collect_list("link")).alias("links"),
            sort_array(flatten(collect_list("errors"))).alias("errors"),
        )
        .select("head.*", "blocks", "links", "errors")
        .withColumn("blocks", sort_array(zip_with("blocks", "links", attach_link)))
    )

    def format_call(call: Column) -> Column:
        depends_on = when(size(call["depends_on"]) > 0, call["depends_on"])
        fields = {name: call[name] for name in ("id", "name", "raw", "result_turn")}
        return _make_sorted_struct(
            arguments=try_parse_json(call["payload"]), depends_on=depends_on, **fields
        )

    def format_result(result: Column) -> Column:
        fields = {name: result[name] for name in ("id", "name", "raw")}
        return _make_sorted_struct(content=try_parse_json(result["payload"]), **fields)

    message = _to_canonical_json(
        content=col("content"),
        role=col("role"),
        tool_calls=when(is_call, transform("blocks", format_call)),
        tool_results=when(~is_call, transform("blocks", format_result)),
    )
    return aggregated_turns.select(
        *TURN_KEY,
        message.alias("message"),
        when(is_call, size("blocks")).otherwise(0).alias("n_calls"),
        when(is_call, 0).otherwise(size("blocks")).alias("n_results"),
        "errors",
    )


def _make_sorted_struct(**fields: Column) -> Column:
    return struct(*(fields[name].alias(name) for name in sorted(fields)))


def _to_canonical_json(**fields: Column) -> Column:
    """Serialize to canonical JSON. ``fields`` are sorted here; variants already sort their keys at every depth."""
    return to_json(_make_sorted_struct(**fields), {"ignoreNullFields": "true"})
