"""Convert tool-use conversation logs into canonical chat messages, with each result ordered right after its call.

In the log, an ``assistant`` turn contains calls and a ``tool`` turn contains results:

    <tool_call>{"id": "b", "name": "fetch", "arguments": {"url": {"$result": "a"}}}</tool_call>
    <tool_result>{"id": "b", "content": "..."}</tool_result>

``{"$result": id}`` references the result of another call. A call cannot depend on a later turn, so turns are already
in topological order and only the calls within a turn need sorting. As a result, no step has to load a whole
conversation into a single task.
"""

from collections.abc import Iterator, Mapping
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from apklake.llm.batches import make_row_udf
from apklake.llm.json_documents import (
    JsonSchema,
    to_canonical_json,
    check_schema,
    parse_json,
    iter_schema_violations,
)
from apklake.llm.rows import sanitized_text
from apklake.operators.joins import skew_safe_left_join
from apklake.session import materialize_as_table

_EVENT_SCHEMA = "step: int, kind: string, call_id: string, needs: array<string>, problems: array<string>, message: string"


def link_tool_calls(turns: DataFrame, tools: Mapping[str, JsonSchema]) -> DataFrame:
    """Return one row per message in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``); other columns are ignored.

    ``tools`` maps each tool name to the JSON Schema of its arguments. The output has ``role``, ``call_id`` (for tool
    results), ``message`` as canonical JSON, a sorted ``problems`` array and ``is_valid``. Sort it by ``conv_id``,
    ``turn``, ``tie`` and ``step``: a result inherits the turn of its call regardless of where it was logged, and
    ``tie`` is the tiebreaker between distinct input rows with the same turn.

    Invalid messages are flagged, never dropped. The problem codes are ``missing_role``, ``malformed_call`` and
    ``malformed_result`` (the block stays in the content), ``unknown_tool``, ``invalid_arguments`` (with path and rule),
    ``duplicate_call`` and ``duplicate_result`` (the first occurrence of an id wins), ``unanswered_call``,
    ``orphan_result``, ``unknown_dependency`` (the referenced call has not been made yet) and ``dependency_cycle`` (the
    calls keep their logged order).

    Null text is treated as empty, a null turn sorts first, rows with a null ``conv_id`` form one conversation,
    duplicate rows are removed, and empty input produces empty output.
    """
    for schema in tools.values():
        check_schema(schema)
    tool_turn_events = _events(turns.where(col("text").contains("<tool_")), tools)
    tool_events = materialize_as_table(
        tool_turn_events.where("kind != 'message'").drop("role", "problems", "message")
    )

    resolved_links = _resolve_links(tool_events)
    events = _events(turns, tools)
    # Cast the join key to the other side's exact type so the join reuses the dropDuplicates shuffle.
    message_key = (
        _message_key().cast(resolved_links.schema["address"].dataType).alias("address")
    )
    messages = events.where("kind != 'call'").select(
        message_key, "role", "call_id", "problems", "message"
    )
    problems = sort_array(array_union("problems", coalesce("link_problems", array())))
    return (
        messages.dropDuplicates(["address"])
        .join(resolved_links, "address", "left")
        .withColumns(
            {"place": coalesce("moved_to", "address.place"), "problems": problems}
        )
        .select("address.conv_id", "place.*", "role", "call_id", "message", "problems")
        .withColumn("is_valid", size("problems") == 0)
    )


def _message_key(position: Column | None = None) -> Column:
    return struct(
        "conv_id", (col("place") if position is None else position).alias("place")
    ).alias("address")


def _events(turns: DataFrame, tools: Mapping[str, JsonSchema]) -> DataFrame:
    """Explode each turn into message, call and result events, with their position in the conversation as ``place``."""
    parse_udf = make_row_udf(
        lambda text, role: list(_parse_turn(text, role, tools)),
        f"array<struct<{_EVENT_SCHEMA}>>",
    )
    sanitized = turns.select(
        "conv_id",
        "turn",
        make_valid_utf8("role").alias("role"),
        sanitized_text().alias("text"),
    )
    parsed = sanitized.withColumns(
        {"tie": xxhash64("role", "text"), "events": parse_udf("text", "role")}
    )
    events = parsed.select("conv_id", "turn", "tie", "role", inline("events"))
    return events.withColumn("place", struct("turn", "tie", "step")).drop(
        "turn", "tie", "step"
    )


def _resolve_links(tool_events: DataFrame) -> DataFrame:
    """Return the new position (``moved_to``) and the ``link_problems`` for each message key (``address``)."""
    keyed_events = tool_events.withColumn("id", struct("conv_id", "call_id"))
    is_call = col("kind") == "call"
    position = col("place")
    call_position = col("call")
    result_position = col("result")

    def get_first_positions(kind: str) -> DataFrame:
        return (
            keyed_events.where(col("kind") == kind)
            .groupBy("id")
            .agg(F.min("place").alias(kind))
        )

    # Both sides have one narrow row per id, so the hash tables are not skewed and the join cannot fan out.
    links = materialize_as_table(
        get_first_positions("call").join(
            get_first_positions("result").hint("shuffle_hash"), "id", "full"
        )
    )

    problem = (
        when(is_call & (position != call_position), "duplicate_call")
        .when(is_call, when(result_position.isNull(), "unanswered_call"))
        .when(call_position.isNull(), "orphan_result")
        .when(position != result_position, "duplicate_result")
    )
    # Report a call's problem on the message that contains the call (step 0).
    message_key = _message_key(
        when(is_call, position.withField("step", lit(0))).otherwise(position)
    )
    moved_to = when(~is_call & problem.isNull(), call_position)
    id_checks = skew_safe_left_join(keyed_events, links, ["id"]).select(
        message_key, problem.alias("problem"), moved_to.alias("moved_to")
    )

    dependencies = tool_events.withColumn("call_id", explode("needs")).withColumn(
        "id", struct("conv_id", "call_id")
    )
    unresolved = skew_safe_left_join(dependencies, links, ["id"]).where(
        call_position.isNull() | (call_position > position)
    )
    all_checks = id_checks.union(
        unresolved.select(message_key, lit("unknown_dependency"), lit(None))
    )
    aggregations = collect_set("problem").alias("link_problems"), F.max(
        "moved_to"
    ).alias("moved_to")
    return all_checks.groupBy("address").agg(*aggregations)


def _parse_turn(
    text: str, role: str | None, tools: Mapping[str, JsonSchema]
) -> Iterator[dict]:
    message = {"role": role, "content": text}
    problems = [] if role else ["missing_role"]
    if role == "tool":
        message["content"], results = _extract_tagged_blocks(
            text, "tool_result", ["id"]
        )
        for step, result in enumerate(results, 1):
            result_json = to_canonical_json(
                {
                    "role": role,
                    "tool_call_id": result["id"],
                    "content": result.get("content"),
                }
            )
            yield {
                "step": step,
                "kind": "result",
                "call_id": result["id"],
                "problems": [],
                "message": result_json,
            }
        if results and not message["content"]:
            return
        problems.append("malformed_result")
    if role == "assistant":
        message["content"], calls = _extract_tagged_blocks(
            text, "tool_call", ["id", "name"]
        )
        if "<tool_call>" in message["content"]:
            problems.append("malformed_call")
        calls = [
            {
                "id": call["id"],
                "name": call["name"],
                "arguments": _parse_arguments(call),
            }
            for call in calls
        ]
        try:
            calls = _topological_sort(calls)
        except CycleError:
            problems.append("dependency_cycle")
        turn_call_ids = {call["id"] for call in calls}
        for step, call in enumerate(calls, 1):
            violations = iter_schema_violations(
                call["arguments"], tools.get(call["name"], True), _is_result_reference
            )
            problems += (
                [f"invalid_arguments {violation}" for violation in violations]
                if call["name"] in tools
                else ["unknown_tool"]
            )
            yield {
                "step": step,
                "kind": "call",
                "call_id": call["id"],
                "needs": sorted(_get_dependencies(call) - turn_call_ids),
            }
        if calls:
            message["tool_calls"] = calls
    yield {
        "step": 0,
        "kind": "message",
        "problems": problems,
        "message": to_canonical_json(message),
    }


def _extract_tagged_blocks(
    text: str, tag: str, required_fields: list[str]
) -> tuple[str, list[dict]]:
    """Return the remaining text and the parsed well-formed blocks: JSON objects whose ``required_fields`` are strings."""
    prefix, *segments = text.split(f"<{tag}>")
    text_parts, blocks = [prefix], []
    for segment in segments:
        body, closing_tag, suffix = segment.rpartition(f"</{tag}>")
        block = _parse_json_or_raw(body)
        if (
            closing_tag
            and isinstance(block, dict)
            and all(isinstance(block.get(field), str) for field in required_fields)
        ):
            blocks.append(block)
            text_parts.append(suffix)
        else:
            text_parts.append(f"<{tag}>{segment}")
    return ("".join(text_parts).strip(), blocks) if blocks else (text, [])


def _parse_json_or_raw(text: str) -> object:
    try:
        return parse_json(text)
    except ValueError:
        return text


def _parse_arguments(call: dict) -> object:
    """Return the call's arguments, decoding them if the client logged them as a JSON string."""
    arguments = call.get("arguments", {})
    return _parse_json_or_raw(arguments) if isinstance(arguments, str) else arguments


def _is_result_reference(value: object) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get("$result"), str)
    )


def _get_dependencies(call: dict) -> set[str]:
    dependencies, stack = set(), [call["arguments"]]
    while stack:
        value = stack.pop()
        if _is_result_reference(value):
            dependencies.add(value["$result"])
        elif isinstance(value, dict | list):
            stack.extend(value.values() if isinstance(value, dict) else value)
    return dependencies


def _topological_sort(calls: list[dict]) -> list[dict]:
    """Sort calls by dependency with Kahn's algorithm. Calls that become ready together keep their logged order."""
    first_index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    predecessors = (
        [
            first_index_by_id[dep_id]
            for dep_id in _get_dependencies(call)
            if dep_id in first_index_by_id
        ]
        for call in calls
    )
    sorter, sorted_indices = TopologicalSorter(dict(enumerate(predecessors))), []
    sorter.prepare()
    while ready := sorted(sorter.get_ready()):
        sorted_indices += ready
        sorter.done(*ready)
    return [calls[index] for index in sorted_indices]
