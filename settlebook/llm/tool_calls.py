"""Link, order and validate tool calls in chat logs, and serialize the chats as canonical JSON.

A log has one row per message: ``conv_id``, ``turn``, ``role`` and ``text``. Two roles contain JSON:

    tool_call    {"id": "b", "name": "fetch", "arguments": {...}, "depends_on": ["a"]}
    tool_result  {"id": "b", "content": ...}

``arguments`` may also be a JSON-encoded string. Agents log parallel calls and their results in
completion order, which is not the order a model should be trained on. This module uses only
built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    parse_json,
    size,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from settlebook.llm.columns import let, text_or_empty
from settlebook.llm.json_schema import Schema, schema_violations
from settlebook.operators.joins import lookup
from settlebook.workspace import materialize_with_stats

CALL, RESULT = "tool_call", "tool_result"

_CALL_KEY = ["conv_id", "call_id"]


def format_chats(
    messages_df: DataFrame,
    tool_schemas: Mapping[str, Schema],
    turns_per_part: int = 4096,
) -> DataFrame:
    """Serialize conversations to a ``json`` column with sorted keys, compact spacing and shortest-form numbers.

    A call keeps its turn unless one of its dependencies comes later, in which case it moves after
    that dependency. Each result directly follows its call. ``tool_schemas`` maps tool names to
    their argument schemas.

    Returns one row per ``conv_id`` and ``part`` (a range of ``turns_per_part`` turns), so that long
    conversations do not produce oversized rows. Each row also has ``n_messages``, ``n_calls``,
    ``n_linked`` (calls with a result), ``faults`` and ``valid`` (no faults). Possible faults are:

    - ``malformed``: a tool message that is not a JSON object with an id. It is kept as plain text.
    - ``duplicate_id``: more than one call or result with the same id. The earliest by turn is linked.
    - ``missing_result``, ``orphan_result``, ``unknown_tool``, ``unknown_dependency``.
    - ``dependency_cycle``: circular dependencies, which force a call to precede its dependency.
    - A violated schema keyword with its path, such as ``required:$.query``.
    - ``missing_role``, and ``unplaced`` for a message with a null ``conv_id`` or ``turn``, which is
      returned in its own row.

    Exact duplicate rows are deduplicated; no other message is dropped or truncated. Null text is
    treated as empty, messages within a turn are ordered by content, and other columns are ignored.
    Empty input produces empty output.
    """
    normalized_df = messages_df.select(
        "conv_id",
        col("turn").cast("long"),
        col("role").cast("string"),
        text_or_empty("text").alias("text"),
    )
    has_position = isnotnull("conv_id") & isnotnull("turn")
    is_tool = coalesce(col("role").isin(CALL, RESULT), lit(False)) & has_position
    tool_df = normalized_df.filter(is_tool).select(
        "conv_id", "turn", "role", inline(array(_parse_tool_message(tool_schemas)))
    )
    tool_df = tool_df.withColumn(
        "identity", struct("turn", xxhash64("json").alias("digest"))
    )
    linked_df = lookup(tool_df, _match_calls_to_results(tool_df), _CALL_KEY)

    plain_faults = _active_flags(unplaced=~has_position, missing_role=isnull("role"))
    plain_df = normalized_df.filter(~is_tool).select(
        "conv_id", _message_entry(col("turn"), _plain_message_json(), plain_faults)
    )
    entries_df = plain_df.unionByName(
        linked_df.select("conv_id", _tool_message_entry())
    )

    anchor = col("entry.anchor")
    part = floor(anchor / turns_per_part).alias("part")
    unplaced_key = when(isnull("conv_id") | isnull(anchor), xxhash64("entry")).alias(
        "alone"
    )
    chats_df = entries_df.groupBy("conv_id", part, unplaced_key).agg(
        sort_array(collect_set("entry")).alias("chat")
    )
    faults = sort_array(array_distinct(flatten("chat.faults")))
    return chats_df.select(
        "conv_id",
        "part",
        concat(lit('{"messages":['), array_join("chat.json", ","), lit("]}")).alias(
            "json"
        ),
        size("chat").alias("n_messages"),
        size(array_remove("chat.is_call", False)).alias("n_calls"),
        size(array_remove("chat.is_answer", False)).alias("n_linked"),
        faults.alias("faults"),
        (size(faults) == 0).alias("valid"),
    )


def order_calls(calls_df: DataFrame) -> DataFrame:
    """Compute a topological order for calls (``conv_id``, ``call_id``, ``turn``, ``depends_on``).

    Returns each call's sort key (``anchor`` turn, then ``depth`` after that turn) and any dependency
    errors in ``order_faults``. Each iteration moves calls after the dependencies that moved in the
    previous one, so an already ordered log needs no updates, however long its dependency chains
    are. Each update tracks its dependency path to avoid following cycles.
    """
    dependencies_df = calls_df.select(
        *_CALL_KEY, explode(array_distinct("depends_on")).alias("needed")
    )
    positions_df = calls_df.select(
        *_CALL_KEY, _position_struct(col("turn"), array().cast("array<string>"))
    )

    def join_dependency_positions(lookup_df: DataFrame, how: str) -> DataFrame:
        upstream_df = lookup_df.selectExpr(
            "conv_id", "call_id AS needed", "place AS needed_place"
        )
        return lookup(dependencies_df, upstream_df, ["conv_id", "needed"], how).join(
            positions_df, _CALL_KEY
        )

    is_out_of_order = expr(
        "(place.anchor, place.depth) <= (needed_place.anchor, needed_place.depth)"
    )
    path = array_append("needed_place.path", col("needed"))
    moved_df = positions_df
    while True:
        updates_df = join_dependency_positions(moved_df, "inner").filter(
            is_out_of_order & ~array_contains(path, col("call_id"))
        )
        moved_df = _get_latest_positions(
            updates_df.select(
                *_CALL_KEY, _position_struct(col("needed_place.anchor"), path)
            )
        )
        if moved_df.isEmpty():
            break
        positions_df = _get_latest_positions(positions_df.unionByName(moved_df))

    is_known = isnotnull("needed_place")
    faults = _active_flags(
        unknown_dependency=bool_or(~is_known),
        dependency_cycle=bool_or(is_known & is_out_of_order),
    )
    faults_df = (
        join_dependency_positions(positions_df, "left")
        .groupBy(*_CALL_KEY)
        .agg(faults.alias("order_faults"))
    )
    return positions_df.join(faults_df, _CALL_KEY, "left").select(
        *_CALL_KEY,
        "place.anchor",
        "place.depth",
        coalesce("order_faults", _active_flags()).alias("order_faults"),
    )


def _position_struct(anchor: Column, path: Column) -> Column:
    return struct(
        anchor.alias("anchor"), size(path).alias("depth"), path.alias("path")
    ).alias("place")


def _get_latest_positions(positions_df: DataFrame) -> DataFrame:
    return materialize_with_stats(
        positions_df.groupBy(*_CALL_KEY).agg(F.max("place").alias("place"))
    )


def _active_flags(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that are true."""
    names = array(*(when(condition, name) for name, condition in conditions.items()))
    return array_compact(names.cast("array<string>"))


def _json_object(**fields: Column) -> Column:
    """Serialize ``fields`` as a JSON object with sorted keys. Variant keys are already sorted at every level."""
    sorted_struct = struct(*(fields[name].alias(name) for name in sorted(fields)))
    return to_json(sorted_struct, {"ignoreNullFields": "false"})


def _plain_message_json() -> Column:
    return _json_object(content=col("text"), role=col("role"))


def _parse_tool_message(tool_schemas: Mapping[str, Schema]) -> Column:
    """Parse a tool message into ``call_id``, ``depends_on``, canonical ``json`` and message-level ``faults``."""
    is_call = col("role") == CALL
    role = col("role")

    def build_message_struct(body: Column, arguments: Column) -> Column:
        call_id, name = (
            try_variant_get(body, path, "string") for path in ("$.id", "$.name")
        )
        dependency_list = try_variant_get(body, "$.depends_on", "array<string>")
        single_dependency = array(try_variant_get(body, "$.depends_on", "string"))
        depends_on = sort_array(
            array_distinct(array_compact(coalesce(dependency_list, single_dependency)))
        )
        content = try_variant_get(body, "$.content", "variant")
        call_json = _json_object(
            arguments=arguments, depends_on=depends_on, id=call_id, name=name, role=role
        )
        message_json = (
            when(call_id.isNull(), _plain_message_json())
            .when(is_call, call_json)
            .otherwise(_json_object(content=content, id=call_id, role=role))
        )
        faults = when(call_id.isNull(), lit(["malformed"])).when(
            ~is_call, _active_flags()
        )
        for tool_name, schema in tool_schemas.items():
            faults = faults.when(
                name == tool_name, schema_violations(arguments, schema)
            )
        return struct(
            call_id.alias("call_id"),
            depends_on.alias("depends_on"),
            message_json.alias("json"),
            faults.otherwise(lit(["unknown_tool"])).alias("faults"),
        )

    def parse_arguments(body: Column) -> Column:
        return coalesce(
            try_parse_json(try_variant_get(body, "$.arguments", "string")),
            try_variant_get(body, "$.arguments", "variant"),
            parse_json(lit("{}")),
        )

    return let(
        try_parse_json("text"),
        lambda body: let(
            parse_arguments(body),
            lambda arguments: build_message_struct(body, arguments),
        ),
    )


def _match_calls_to_results(tool_df: DataFrame) -> DataFrame:
    """Return the first ``call`` and ``result`` for each call id, along with their sort position."""
    deduplicated_df = materialize_with_stats(
        tool_df.filter("call_id IS NOT NULL")
        .groupBy(*_CALL_KEY, "role")
        .agg(F.min(struct("identity", "depends_on")).alias("first"))
        .select(*_CALL_KEY, "role", "first.*")
    )
    calls_df = deduplicated_df.filter(col("role") == CALL).select(
        *_CALL_KEY, "identity.turn", "depends_on", col("identity").alias("call")
    )
    results_df = deduplicated_df.filter(col("role") == RESULT).select(
        *_CALL_KEY, col("identity").alias("result")
    )
    ordered_calls_df = calls_df.select(*_CALL_KEY, "call").join(
        order_calls(calls_df), _CALL_KEY
    )
    return ordered_calls_df.join(results_df.hint("shuffle_hash"), _CALL_KEY, "full")


def _message_entry(
    anchor: Column, message_json: Column, faults: Column, **tool_fields: Column
) -> Column:
    """Build a message struct whose field order defines its sort order within the conversation."""
    fields = {
        "anchor": anchor,
        "depth": lit(0),
        "call_id": lit(None).cast("string"),
        "is_answer": lit(False),
        "is_call": lit(False),
        **tool_fields,
        "json": message_json,
        "faults": faults,
    }
    return struct(*(value.alias(name) for name, value in fields.items())).alias("entry")


def _tool_message_entry() -> Column:
    has_id = isnotnull("call_id")
    is_call = has_id & (col("role") == CALL)
    is_result = has_id & (col("role") == RESULT)
    is_first = col("identity").eqNullSafe(
        when(is_call, col("call")).otherwise(col("result"))
    )
    is_ordered = is_first & isnotnull("call")
    link_faults = _active_flags(
        duplicate_id=has_id & ~is_first,
        missing_result=is_call & isnull("result"),
        orphan_result=is_result & isnull("call"),
    )
    return _message_entry(
        when(is_ordered, col("anchor")).otherwise(col("turn")),
        col("json"),
        concat(
            "faults",
            link_faults,
            when(is_ordered, col("order_faults")).otherwise(_active_flags()),
        ),
        depth=when(is_ordered, col("depth")).otherwise(0),
        call_id=when(is_ordered, col("call_id")),
        is_answer=is_result & is_ordered,
        is_call=is_call,
    )
