"""Build chat training samples from multi-party conversations, one per speaker.

Each sample treats one participant as the assistant and the others as named users. Loss is computed
only on assistant messages, so each participant's turn is a training target in exactly one sample.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    lit,
    nullif,
    regexp_replace,
    size,
    trim,
)

from vaultloom.functions.literals import text_literal
from vaultloom.llm.arrays import (
    SLICE_BYTES,
    counts_to_offsets,
    list_array,
    concat_ranges,
    iter_batch_slices,
    struct_array,
)
from vaultloom.llm.columns import configure_workers, sanitize_text, with_struct_fields
from vaultloom.llm.tokenization import Vocabulary
from vaultloom.operators.timeline import (
    Timeline,
    earliest,
    nulls_last,
    lag,
    running_sum,
)

# Approximate number of characters that the special tokens and header add to a message.
_MESSAGE_OVERHEAD = 32

_RENDERED_SCHEMA = """struct<text: string, loss_spans: array<struct<start: bigint, end: bigint>>,
    input_ids: array<int>, loss_mask: array<boolean>>"""


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: `opening`, a header line with role and name, content, `closing`, newline.

    The two special tokens use the first two ids after the vocabulary, so message content cannot
    inject them.
    """

    vocabulary: Vocabulary
    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"


def build_speaker_chats(
    turns: DataFrame,
    conversation: str = "conv_id",
    order: str = "turn",
    speaker: str = "role",
    text: str = "text",
    system_speaker: str = "system",
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Return one row per dialogue participant: (conv_id, part, speaker, messages, context).

    `messages` holds every turn as (role, name, content). The row's speaker has the `assistant`
    role, and other participants have the `user` role with their name. `system_speaker` has the
    `system` role and gets no row.

    A conversation is a single dialogue (part 0) unless it exceeds `part_chars` characters. Longer
    ones are split at turn boundaries into consecutive parts, each a dialogue among the speakers in
    that part. This avoids loading a whole conversation in one task, without dropping or truncating
    turns. `context` has the same schema as `messages` and is empty for part 0. For later parts it
    holds the conversation's first turn, if that is a system turn, and the turn before the split.

    Null text becomes an empty string, and a null or blank speaker becomes `unknown`. Whitespace in
    names is collapsed to one space. Turns with a null order sort last, with ties broken by speaker
    and then text. Exact duplicate turns are removed. Turns with a null conversation id are grouped
    into one conversation. Other columns are ignored.
    """
    speaker_name = trim(regexp_replace(sanitize_text(speaker), r"\s+", " "))
    normalized_df = turns.select(
        col(conversation).alias("conv_id"),
        col(order).alias("turn"),
        coalesce(nullif(speaker_name, lit("")), lit("unknown")).alias("name"),
        sanitize_text(text).alias("content"),
    )
    system_sql = text_literal(system_speaker)
    turn_sql = "struct(name, content)"
    length_sql = f"bigint(length(name) + length(content) + {_MESSAGE_OVERHEAD})"
    timeline = Timeline.of(
        normalized_df, ["conv_id"], [*nulls_last("turn"), "name", "content"], True
    )
    turns_with_parts = timeline.scan(
        so_far=running_sum(length_sql),
        opening=earliest(f"IF(name = {system_sql}, {turn_sql}, NULL)"),
        answered=lag(turn_sql),
        answered_cost=lag(length_sql),
    ).rows.selectExpr(
        "*",
        f"int((so_far - {length_sql}) DIV {part_chars}) AS part",
        f"so_far - {length_sql} - answered_cost AS answered_at",
    )
    # Only the first turn after a split adds context. Its previous turn may be the opening system
    # turn, which must not be included twice.
    context_sql = f"""IF(answered_at DIV {part_chars} < part,
        array_compact(array(IF(answered_at > 0, opening, NULL), answered)), NULL)"""
    dialogues = turns_with_parts.groupBy("conv_id", "part").agg(
        expr("sort_array(collect_list(struct(so_far, name, content))) AS said"),
        expr(f"flatten(collect_list({context_sql})) AS carried"),
    )
    role_sql = f"CASE t.name WHEN speaker THEN 'assistant' WHEN {system_sql} THEN 'system' ELSE 'user' END"
    message_sql = f"""t -> struct({role_sql} AS role,
        IF(t.name IN (speaker, {system_sql}), NULL, t.name) AS name, t.content AS content)"""
    participants_sql = (
        f"explode(array_remove(array_distinct(said.name), {system_sql})) AS speaker"
    )
    return dialogues.selectExpr("*", participants_sql).selectExpr(
        "conv_id",
        "part",
        "speaker",
        f"transform(said, {message_sql}) AS messages",
        f"transform(carried, {message_sql}) AS context",
    )


def render_chats(chats: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add training sample columns to the output of `build_speaker_chats`.

    `text` is the rendered dialogue. `loss_spans` holds the code point ranges (end exclusive) of
    each assistant message's content and closing token. `input_ids` and `loss_mask` are the
    token-level equivalents. Headers and contents are tokenized separately, so no token crosses a
    mask boundary. Existing columns with these names are replaced. `context` is rendered before
    `messages` and is excluded from the loss.
    """
    configure_workers(chats.sparkSession)

    def render(dialogues: pa.Array, context_counts: pa.Array) -> pa.Array:
        content_sizes = pc.binary_length(
            dialogues.flatten().field("content")
        ).to_numpy()
        message_counts = dialogues.value_lengths().to_numpy()
        batches = iter_batch_slices(
            _sum_runs(content_sizes + _MESSAGE_OVERHEAD, message_counts), SLICE_BYTES
        )
        rendered = [
            _render_dialogues(
                template, dialogues[batch], context_counts[batch].to_numpy()
            )
            for batch in batches
        ]
        return pa.concat_arrays(rendered)

    samples = arrow_udf(render, _RENDERED_SCHEMA)(
        concat("context", "messages"), size("context")
    )
    return with_struct_fields(chats, samples)


def _sum_runs(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of `values`, with run lengths given by `counts`."""
    return np.diff(counts_to_offsets(values)[counts_to_offsets(counts)])


def _render_dialogues(
    template: ChatTemplate, dialogues: pa.ListArray, context_counts: np.ndarray
) -> pa.Array:
    """Render samples, excluding each dialogue's first `context_counts` messages from the loss."""
    message_counts = dialogues.value_lengths().to_numpy()
    roles, names, contents = (
        field.cast(pa.string()) for field in dialogues.flatten().flatten()
    )
    role_labels = pc.binary_join_element_wise(
        roles, names, " name=", null_handling="skip"
    )
    headers = pc.binary_join_element_wise(role_labels, "", "\n")
    is_target = pc.equal(roles, "assistant").to_numpy(
        zero_copy_only=False, writable=True
    )
    is_target[concat_ranges(counts_to_offsets(message_counts)[:-1], context_counts)] = (
        False
    )

    sections = template.opening, headers, contents, template.closing + "\n"
    messages = pc.binary_join_element_wise(*sections, "")
    offsets = counts_to_offsets(pc.utf8_length(messages).to_numpy())
    ends = (
        offsets[1:]
        - 1
        - np.repeat(offsets[counts_to_offsets(message_counts)[:-1]], message_counts)
    )
    starts = ends - len(template.closing) - pc.utf8_length(contents).to_numpy()
    spans = struct_array(start=starts[is_target], end=ends[is_target])

    ids, mask, token_counts = _tokenize(
        template.vocabulary, headers, contents, is_target
    )
    return struct_array(
        text=pc.binary_join(list_array(message_counts, messages), ""),
        loss_spans=list_array(_sum_runs(is_target, message_counts), spans),
        input_ids=list_array(_sum_runs(token_counts, message_counts), ids),
        loss_mask=list_array(_sum_runs(token_counts, message_counts), mask),
    )


def _tokenize(
    vocabulary: Vocabulary, headers: pa.Array, contents: pa.Array, is_target: np.ndarray
):
    """Return the flattened token ids, their loss mask, and the token count of each message."""
    opening_id = vocabulary.tokenizer.get_vocab_size()
    unit_counts = np.ones(len(headers), np.int64)
    sections = [
        (opening_id, unit_counts, False),
        (*vocabulary.encode(headers), False),
        (*vocabulary.encode(contents), True),
        (opening_id + 1, unit_counts, True),
        (*vocabulary.encode(pa.repeat("\n", len(headers))), False),
    ]
    token_counts = sum(counts for _, counts, _ in sections)
    ids = np.empty(token_counts.sum(), np.int32)
    mask = np.empty(token_counts.sum(), bool)
    starts = accumulate(
        (counts for _, counts, _ in sections),
        initial=counts_to_offsets(token_counts)[:-1],
    )
    for (section_ids, counts, include_in_loss), start in zip(sections, starts):
        positions = concat_ranges(start, counts)
        ids[positions], mask[positions] = section_ids, np.repeat(
            is_target & include_in_loss, counts
        )
    return ids, mask, token_counts
