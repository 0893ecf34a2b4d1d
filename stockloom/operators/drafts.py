"""Replay chat events through the product-entry workflow.

Only a draft's workflow state is computed sequentially. Once each event is labelled with its transition,
the drafts are built with plain aggregations, so no user's history is ever collected in a single task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct, when

from stockloom.functions.instants import add_duration
from stockloom.operators import workflow
from stockloom.operators.chat import SEND_ORDER
from stockloom.operators.folds import with_running_state
from stockloom.operators.joins import lookup_join, force_shuffle_join
from stockloom.operators.ordering import find_hot_groups, build_ordered_groups
from stockloom.operators.sessions import SESSION_TTL
from stockloom.operators.workflow import (
    FINAL_STATES,
    MAX_PHOTOS,
    WORKFLOW_STATES,
    SIGNALS,
    STATES,
    WorkflowState,
)

TEXT_FIELDS = ("sku", "name", "category", "price", "stock", "description")
DRAFT_COLUMNS = (
    "user_id",
    "draft_no",
    "first_at",
    "last_at",
    "state",
    *TEXT_FIELDS,
    "specs",
    "file_ids",
)
# The draft columns plus the state needed to resume a draft.
DRAFT_SCHEMA = (
    "user_id bigint, draft_no int, first_at timestamp, last_at timestamp, state string, paused_from string, "
    "sku string, name string, category string, price string, stock string, description string, "
    "specs array<string>, file_ids array<string>"
)

_EVENT_ORDER_KEY = f"struct({', '.join(SEND_ORDER)})"


def replay(
    events: DataFrame,
    earlier_drafts: DataFrame | None = None,
    awaited_only: bool = False,
) -> DataFrame:
    """Return one row per draft affected by the events, with the ``DRAFT_COLUMNS`` and the state needed to resume it.

    ``earlier_drafts`` holds at most one draft per user to resume from. With ``awaited_only``,
    a reply counts only if it answers the latest prompt sent to its user. An optional ``earlier_prompt`` column
    identifies the last prompt sent before these events.
    """
    drafts = _assemble_drafts(label_events(events, earlier_drafts, awaited_only))
    return (
        drafts.drop("restarted")
        if earlier_drafts is None
        else _merge_earlier_drafts(drafts, earlier_drafts)
    )


def label_events(
    events: DataFrame,
    earlier_drafts: DataFrame | None = None,
    awaited_only: bool = False,
) -> DataFrame:
    """Deduplicate events and label each with its ``draft_no`` and the states before and after its transition."""
    df = events.distinct()
    if earlier_drafts is None:
        df = df.selectExpr(
            "*",
            "CAST(NULL AS struct<place: int, last_at: timestamp, draft_no: int>) AS seed",
        )
    else:
        seeds = earlier_drafts.select(
            "user_id",
            struct(_workflow_state_index().alias("place"), "last_at", "draft_no").alias(
                "seed"
            ),
        )
        df = lookup_join(df, force_shuffle_join(seeds), "user_id")

    by_user = build_ordered_groups(
        df, ["user_id"], SEND_ORDER, find_hot_groups(events, ["user_id"])
    )
    if awaited_only:
        by_user = by_user.previous("prompt_id", "awaited")
        latest_prompt_sql = (
            "coalesce(awaited, earlier_prompt)"
            if "earlier_prompt" in events.columns
            else "awaited"
        )
        by_user = by_user.transform(
            lambda df: df.filter(
                f"event != 'next' OR reply_to_message_id = {latest_prompt_sql}"
            )
        )
    # Spark cannot prune columns through the fold, so drop those that are no longer needed here.
    columns_to_drop = (
        "awaited",
        "earlier_prompt",
        "reply_to_message_id",
        "previous_at",
    )
    by_user = by_user.previous("sent_at", "previous_at")
    by_user = by_user.transform(
        lambda df: df.withColumn("signal", _signal_index()).drop(*columns_to_drop)
    )

    transitions = _moves()
    next_states = [transition["next_place"] for transition in transitions]
    num_signals = 2 * len(SIGNALS)
    # A user without an earlier draft starts in a final state, so their first event opens a new draft.
    initial_state = expr(
        f"coalesce(seed.place, {WORKFLOW_STATES.index(WorkflowState(FINAL_STATES[0]))})"
    )
    by_user = with_running_state(
        by_user,
        "signal",
        lambda state, signal: next_states[state * num_signals + signal],
        initial_state,
        "place",
        len(WORKFLOW_STATES),
    )
    transition_table = _build_transition_table(events.sparkSession, transitions)
    by_user = by_user.transform(
        lambda df: df.join(broadcast(transition_table), ["place", "signal"])
    )
    by_user = by_user.running_sums(
        opened=expr("int(opens)"), attempt=expr("int(event = 'restart')")
    )
    labelled_events = by_user.result().withColumn(
        "draft_no", expr("int(coalesce(seed.draft_no, 0) + opened)")
    )
    return (
        _clear_discarded_values(labelled_events) if by_user.slices else labelled_events
    )


def compute_funnel(labelled_events: DataFrame) -> DataFrame:
    """For each state, count the drafts that reached it, the drafts that ended in it, and the events it received."""
    per_draft = labelled_events.groupBy("user_id", "draft_no").agg(
        expr(f"max_by(state, {_EVENT_ORDER_KEY}) AS final"),
        *(expr(f"count_if(met = '{state}') AS in_{state}") for state in STATES),
    )
    state_metrics_sql = ", ".join(
        f"""named_struct('state', '{state}', 'position', {position},
            'reached', count_if(in_{state} > 0 OR final = '{state}'),
            'ended', count_if(final = '{state}'),
            'events', coalesce(sum(in_{state}), 0))"""
        for position, state in enumerate(STATES, 1)
    )
    return per_draft.selectExpr(f"array({state_metrics_sql}) AS states").selectExpr(
        "inline(states)"
    )


def _moves() -> list[dict]:
    """List the transition for every state and signal. The upper half of the signal indices marks an expired session."""
    transitions = []
    for state_index, state in enumerate(WORKFLOW_STATES):
        for signal_index, signal in enumerate(SIGNALS * 2):
            opens_draft = state.state in FINAL_STATES or signal_index >= len(SIGNALS)
            from_state = WorkflowState("init") if opens_draft else state
            to_state, stores_value = workflow.apply_transition(from_state, signal)
            transitions.append(
                {
                    "place": state_index,
                    "signal": signal_index,
                    "next_place": WORKFLOW_STATES.index(to_state),
                    "opens": opens_draft,
                    "met": from_state.state,
                    "fills": from_state.state if stores_value else None,
                    "state": to_state.state,
                    "paused_from": to_state.paused_from,
                }
            )
    return transitions


def _build_transition_table(spark: SparkSession, transitions: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(transitions).drop_columns("next_place")
    )


def _signal_index() -> Column:
    """Return an event's index in ``SIGNALS``, offset by ``len(SIGNALS)`` if the session has expired."""
    text_type_sql = f"""CASE
        WHEN text RLIKE r'{workflow.INTEGER_PATTERN}' THEN {workflow.INTEGER}
        WHEN text RLIKE r'{workflow.DECIMAL_PATTERN}' THEN {workflow.DECIMAL}
        WHEN text != '' THEN {workflow.ANY_TEXT} ELSE {workflow.NO_TEXT} END"""
    non_reply_cases = " ".join(
        f"WHEN '{signal.event}' THEN {n}"
        for n, signal in enumerate(SIGNALS)
        if signal.event != "next"
    )
    base_index = expr(
        f"CASE event {non_reply_cases} ELSE 2 * {text_type_sql} + int(file_id IS NOT NULL) END"
    )
    is_expired = col("sent_at") >= add_duration(
        expr("coalesce(previous_at, seed.last_at)"), SESSION_TTL
    )
    return base_index + when(is_expired, len(SIGNALS)).otherwise(0)


def _workflow_state_index() -> Column:
    """Return the index of a draft's state in ``WORKFLOW_STATES``."""
    photo_count_sql = f"if(coalesce(paused_from, state) = 'images', least(size(file_ids), {MAX_PHOTOS}), 0)"
    all_keys_sql = ", ".join(
        f"'{state}/{paused_from or ''}/{count}'"
        for state, paused_from, count in WORKFLOW_STATES
    )
    state_key_sql = (
        f"concat_ws('/', state, coalesce(paused_from, ''), {photo_count_sql})"
    )
    return expr(f"int(array_position(array({all_keys_sql}), {state_key_sql}) - 1)")


def _clear_discarded_values(labelled_events: DataFrame) -> DataFrame:
    """Null out ``fills`` before a draft's last restart, so no task collects a high-volume user's discarded specs."""
    join_keys = ["user_id", "draft_no"]
    restarts = (
        labelled_events.filter("event = 'restart'")
        .groupBy(*join_keys)
        .agg(F.max("attempt").alias("last_attempt"))
    )
    fills = expr("if(attempt < last_attempt, NULL, fills)")
    return (
        lookup_join(labelled_events, restarts, join_keys)
        .withColumn("fills", fills)
        .select(*labelled_events.columns)
    )


def _assemble_drafts(labelled_events: DataFrame) -> DataFrame:
    """Aggregate stored values per attempt, then keep each draft's last attempt. A restart begins a new attempt."""

    def collect_values_sql(field: str, column: str) -> str:
        return f"sort_array(collect_list(struct({_EVENT_ORDER_KEY}, {column} AS entry)) FILTER (WHERE fills = '{field}')).entry"

    text_fields_sql = ", ".join(
        f"max(text) FILTER (WHERE fills = '{field}') AS {field}"
        for field in TEXT_FIELDS
    )
    array_fields_sql = f"{collect_values_sql('specs', 'text')} AS specs, {collect_values_sql('images', 'file_id')} AS file_ids"
    attempts = labelled_events.groupBy("user_id", "draft_no", "attempt").agg(
        expr("min(sent_at) AS first_at"),
        expr("count(*) AS events"),
        expr("bool_or(event = 'restart') AS restarted"),
        expr(
            "max(struct(sent_at AS last_at, update_id AS last_update_id, chat_id, state, paused_from)) AS ending"
        ),
        expr(
            f"max(struct({_EVENT_ORDER_KEY}, prompt_id)) FILTER (WHERE prompt_id IS NOT NULL) AS prompt"
        ),
        expr(f"struct({text_fields_sql}, {array_fields_sql}) AS content"),
    )
    drafts = attempts.groupBy("user_id", "draft_no").agg(
        expr("min(first_at) AS first_at"),
        expr("sum(events) AS events"),
        expr("bool_or(restarted) AS restarted"),
        expr("max(ending) AS ending"),
        expr("max(prompt).prompt_id AS prompt_id"),
        expr("max_by(content, attempt) AS content"),
    )
    return drafts.selectExpr("* EXCEPT (ending, content)", "ending.*", "content.*")


def _merge_earlier_drafts(drafts: DataFrame, earlier_drafts: DataFrame) -> DataFrame:
    """Merge earlier draft values with the new ones, prepending array entries, unless the draft was restarted."""
    earlier_values_sql = f"struct({', '.join(TEXT_FIELDS)}, specs, file_ids) AS held"
    join_keys = ["user_id", "draft_no"]
    joined = drafts.join(
        force_shuffle_join(
            earlier_drafts.selectExpr(
                *join_keys, "first_at AS began", earlier_values_sql
            )
        ),
        join_keys,
        "left",
    )
    photos_sql = f"slice(concat(held.file_ids, file_ids), 1, greatest(size(held.file_ids), {MAX_PHOTOS}))"
    merge_exprs = {
        field: f"coalesce({field}, held.{field})" for field in TEXT_FIELDS
    } | {
        "specs": "coalesce(concat(held.specs, specs), specs)",
        "file_ids": f"coalesce({photos_sql}, file_ids)",
        "first_at": "coalesce(began, first_at)",
    }
    restarts_applied = joined.withColumn("held", expr("if(restarted, NULL, held)"))
    return restarts_applied.withColumns(
        {name: expr(sql) for name, sql in merge_exprs.items()}
    ).drop("restarted", "began", "held")
