"""Convert chat logs with tool use into ordered, validated, canonical training records.

A log row has ``conv_id``, ``turn``, ``role`` and ``text``. It may contain ``tool_calls``, or be the
result of the call referenced by its ``tool_call_id``. Results may be late, duplicated or missing,
and a message may list its calls in any order. Everything here uses the DataFrame API, and a
conversation is never collected into a single row or task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, to_column
from tickloom.functions.numeric import int_div
from tickloom.functions.parsing import parse_json
from tickloom.llm.batches import materialize_and_free_shuffles
from tickloom.llm.json_schema import canonical_json, find_violations
from tickloom.operators.lookup import join_null_safe
from tickloom.operators.running import WindowFrame, count, with_running_aggregates

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
# Event sort key: the parent message, the call's step within it, and whether the event is a result.
EVENT_ORDER_COLUMNS = ("turn", "message", "step", "is_result")


def link_tool_calls(log: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one event per message, call and result, with a 0-based ``position`` per ``conv_id``.

    A message is followed by its calls, topologically sorted by ``depends_on``, each directly
    followed by its result. An event has a ``kind``, a ``call_id``, its canonical ``json`` and its
    ``problems``. ``tools`` maps each tool's name to the JSON Schema of its arguments.

    Invalid events are kept and flagged with ``missing_id``, ``duplicate_id``, ``unknown_tool``,
    ``malformed_arguments``, a schema violation, ``cyclic_dependency``, ``unmet_dependency`` or
    ``no_result``. Only the first call and first result per id are linked; other results stay in
    arrival order, flagged as ``orphan_result`` or ``duplicate_result``.

    Identical rows are deduplicated. Null turns sort first, ties are broken by content hash, and
    rows with a null ``conv_id`` form one conversation. Other nulls are serialized as JSON null.
    The ``tool_calls`` and ``tool_call_id`` columns are optional, and extra columns are ignored.
    """
    messages = _prepare_messages(log)
    calls = materialize_and_free_shuffles(_extract_ordered_calls(messages))
    results = materialize_and_free_shuffles(
        messages.filter(F.col("is_result")).drop("tool_calls", "role")
    )
    first_calls = _first_occurrence_per_id(calls, "first_call")
    first_results = _first_occurrence_per_id(results, "first_result")
    links = materialize_and_free_shuffles(
        first_calls.join(first_results.hint("shuffle_hash"), "link", "full")
    )

    call_events = _build_call_events(
        _flag_unmet_dependencies(calls, links), links, tools
    )
    tool_events = materialize_and_free_shuffles(
        call_events.union(_build_result_events(results, links))
    )
    events = _build_message_events(messages.filter(~F.col("is_result"))).union(
        tool_events
    )
    # Sort only the keys. Payloads are shuffled once, for both deduplication and the position join.
    sort_keys = events.select("place").distinct().select("place.*")
    numbered = with_running_aggregates(
        sort_keys,
        ["conv_id"],
        EVENT_ORDER_COLUMNS,
        {"number": count(WindowFrame.UP_TO)},
    )
    positions = numbered.select(
        _event_sort_key(), (F.col("number") - 1).alias("position")
    )
    with_positions = events.dropDuplicates(["place"]).join(positions, "place")
    return with_positions.select(
        "place.conv_id", "position", "kind", "call_id", "json", "problems"
    )


def build_transcripts(events: DataFrame, max_events: int = 1000) -> DataFrame:
    """Serialize conversations as canonical JSON arrays, in ``part``s of up to ``max_events``."""
    part = int_div(F.col("position"), max_events).alias("part")
    ordered = F.sort_array(F.collect_list(F.struct("position", "json")))
    transcript = F.concat(F.lit("["), F.array_join(ordered["json"], ","), F.lit("]"))
    return events.groupBy("conv_id", part).agg(
        transcript.alias("json"), F.sum(F.size("problems")).alias("n_problems")
    )


def _event_sort_key() -> Column:
    return F.struct("conv_id", *EVENT_ORDER_COLUMNS).alias("place")


def _prepare_messages(log: DataFrame) -> DataFrame:
    missing_columns = {"tool_calls", "tool_call_id"} - set(log.columns)
    messages = log.withColumns(dict.fromkeys(missing_columns, F.lit(None))).select(
        "conv_id",
        "turn",
        "role",
        "text",
        F.col("tool_calls").cast(TOOL_CALLS_TYPE),
        F.col("tool_call_id").cast("string").alias("call_id"),
    )
    content = F.to_json(F.struct("role", "text", "tool_calls", "call_id"))
    is_result = F.col("call_id").isNotNull() | F.col("role").eqNullSafe("tool")
    return messages.withColumns(
        {"message": F.xxhash64(content), "step": F.lit(-1), "is_result": is_result}
    )


def _topological_order(calls: Column) -> Column:
    """Topologically sort one message's calls using Kahn's algorithm.

    Each pass emits the calls with no pending dependencies. Calls in or downstream of a cycle never
    become ready and are appended last.
    """
    local_ids = F.array_compact(F.transform(calls, lambda call: call["id"]))

    def make_entry(call: Column, pending: Column) -> Column:
        return F.struct(
            call.alias("call"), F.coalesce(pending, F.array()).alias("awaited")
        )

    def emit_ready(done: Column, waiting: Column) -> Column:
        ready = F.filter(waiting, lambda x: F.size(x["awaited"]) == 0)
        return F.struct(
            F.concat(done, ready).alias("done"),
            F.transform(ready, lambda x: x["call"]["id"]).alias("released"),
            F.filter(waiting, lambda x: F.size(x["awaited"]) > 0).alias("waiting"),
        )

    def resolve_deps(state: Column, _: Column) -> Column:
        resolved = state["released"]
        waiting = F.transform(
            state["waiting"],
            lambda x: make_entry(x["call"], F.array_except(x["awaited"], resolved)),
        )
        return F.when(
            F.size(resolved) > 0, emit_ready(state["done"], waiting)
        ).otherwise(state)

    entries = F.transform(
        calls, lambda x: make_entry(x, F.array_intersect(x["depends_on"], local_ids))
    )
    initial = emit_ready(F.slice(entries, 1, 0), entries)
    return F.aggregate(
        calls, initial, resolve_deps, lambda acc: F.concat(acc["done"], acc["waiting"])
    )


def _extract_ordered_calls(messages: DataFrame) -> DataFrame:
    ordered = F.posexplode(_topological_order(F.col("tool_calls"))).alias(
        "step", "entry"
    )
    calls = messages.filter(F.size("tool_calls") > 0).select(
        "conv_id", "turn", "message", ordered
    )
    dependencies = F.sort_array(
        F.array_distinct(F.array_compact("entry.call.depends_on"))
    )
    return calls.withColumn("is_result", F.lit(False)).select(
        "conv_id",
        *EVENT_ORDER_COLUMNS,
        F.col("entry.call.id").alias("call_id"),
        "entry.call.name",
        "entry.call.arguments",
        dependencies.alias("depends_on"),
        (F.size("entry.awaited") > 0).alias("is_cyclic"),
    )


def _first_occurrence_per_id(df: DataFrame, output_column: str) -> DataFrame:
    by_id = df.dropna(subset="call_id").groupBy(_call_join_key())
    return by_id.agg(F.min(F.struct(*EVENT_ORDER_COLUMNS)).alias(output_column))


def _call_join_key() -> Column:
    """Return the join key for calls and results. As a struct, it is null-safe on ``conv_id``."""
    return F.struct("conv_id", "call_id").alias("link")


def _join_links(df: DataFrame, links: DataFrame) -> DataFrame:
    """Hash-join each row to the single link for its id. Spark can split skewed keys freely."""
    return df.withColumn("link", _call_join_key()).join(
        links.hint("shuffle_hash"), "link", "left"
    )


def _flag_unmet_dependencies(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Flag calls with a dependency that is missing or first appears in a later message."""
    dependencies = calls.select(
        "conv_id", *EVENT_ORDER_COLUMNS, F.explode("depends_on").alias("call_id")
    )
    first_called_at = F.struct("first_call.turn", "first_call.message")
    is_unmet = F.col("first_call").isNull() | (
        first_called_at > F.struct("turn", "message")
    )
    unmet = (
        _join_links(dependencies, links)
        .filter(is_unmet)
        .select("conv_id", *EVENT_ORDER_COLUMNS)
        .distinct()
    )
    return join_null_safe(
        calls,
        unmet.withColumn("is_unmet", F.lit(True)),
        ["conv_id", *EVENT_ORDER_COLUMNS],
    )


def _problem_labels(**conditions: Column) -> Column:
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.array_compact(F.array(*labels).cast("array<string>"))


def _build_events(
    df: DataFrame, kind: str, problems: Column, **payload: ColumnOrName
) -> DataFrame:
    fields = {"type": F.lit(kind), **payload}
    record = F.struct(*[to_column(fields[name]).alias(name) for name in sorted(fields)])
    return df.select(
        _event_sort_key(),
        F.lit(kind).alias("kind"),
        "call_id",
        canonical_json(record).alias("json"),
        problems.alias("problems"),
    )


def _build_message_events(messages: DataFrame) -> DataFrame:
    return _build_events(
        messages, "message", _problem_labels(), role="role", content="text"
    )


def _build_call_events(
    calls: DataFrame, links: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    joined = _join_links(calls, links).withColumn("parsed", parse_json("arguments"))
    parsed = F.col("parsed")
    is_first = F.col("first_call") == F.struct(*EVENT_ORDER_COLUMNS)
    problems = _problem_labels(
        missing_id=F.col("call_id").isNull(),
        duplicate_id=~is_first,
        unknown_tool=F.col("name").isNull() | ~F.col("name").isin(list(tools)),
        malformed_arguments=parsed.isNull(),
        cyclic_dependency=F.col("is_cyclic"),
        unmet_dependency=F.col("is_unmet"),
        no_result=is_first & F.col("first_result").isNull(),
    )
    violations = [
        F.when(F.col("name") == name, find_violations(parsed, tools[name]))
        for name in tools
    ]
    # Arguments that cannot be parsed are kept as a JSON string.
    arguments = F.coalesce(parsed, F.col("arguments").cast("variant"))
    return _build_events(
        joined,
        "tool_call",
        F.concat(problems, F.coalesce(*violations, _problem_labels())),
        id="call_id",
        name="name",
        arguments=arguments,
        depends_on=F.coalesce("depends_on", F.array()),
    )


def _build_result_events(results: DataFrame, links: DataFrame) -> DataFrame:
    is_orphan = F.col("first_call").isNull()
    joined = _join_links(results, links).withColumn(
        "is_first", F.col("first_result") == F.struct(*EVENT_ORDER_COLUMNS)
    )
    problems = _problem_labels(
        orphan_result=is_orphan, duplicate_result=~F.col("is_first")
    )
    is_linked = ~is_orphan & F.col("is_first")
    sort_key = {
        n: F.when(is_linked, F.col("first_call")[n]).otherwise(F.col(n))
        for n in EVENT_ORDER_COLUMNS[:-1]
    }
    return _build_events(
        joined.withColumns(sort_key),
        "tool_result",
        problems,
        id="call_id",
        content="text",
    )
