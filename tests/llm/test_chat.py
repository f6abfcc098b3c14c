"""Tests for building and rendering per-speaker chat samples. All turns are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import compress

import pytest

from tests.llm.corpus import generate_text, read_stored_rows, with_conflicting_columns
from tests.support import bag, create_df, collect_tuples
from vaultloom.llm import jobs
from vaultloom.llm.chat import ChatTemplate, render_chats, build_speaker_chats
from vaultloom.llm.tokenization import Vocabulary

OPENING_ID, CLOSING_ID = 50257, 50258


@pytest.fixture(scope="module")
def template() -> ChatTemplate:
    return ChatTemplate(Vocabulary.default(literal_specials=True), "<", ">")


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, jobs.SCHEMAS["conversations"], rows), "name", "speaker"
    )


def collect_dialogues(chats) -> dict[tuple, list[tuple]]:
    rows = collect_tuples(chats, ["conv_id", "part", "speaker", "messages"])
    return {
        tuple(key): [tuple(m.values()) for m in messages] for *key, messages in rows
    }


def test_each_speaker_is_the_assistant_in_one_sample(spark, template):
    utterances = [
        ("system", "Be brief."),
        ("ann", "hi 😀"),
        ("bo", "yes>"),
        ("cy", ""),
        ("ann", "bye"),
    ]
    turns = create_turns_df(
        spark, [(1, n, *turn) for n, turn in enumerate(utterances)][::-1]
    )

    rendered = render_chats(
        with_conflicting_columns(build_speaker_chats(turns), "text"), template
    )

    samples = {row["speaker"]: row for row in rendered.toArrow().to_pylist()}
    ann = samples["ann"]
    encode = template.vocabulary.tokenizer.encode
    assert samples.keys() == {"ann", "bo", "cy"}
    assert ann["text"] == (
        "<system\nBe brief.>\n<assistant\nhi 😀>\n<user name=bo\nyes>>\n<user name=cy\n>\n"
        "<assistant\nbye>\n"
    )
    assert [ann["text"][s["start"] : s["end"]] for s in ann["loss_spans"]] == [
        "hi 😀>",
        "bye>",
    ]
    target_ids = list(compress(ann["input_ids"], ann["loss_mask"]))
    assert target_ids == [
        *encode("hi 😀").ids,
        CLOSING_ID,
        *encode("bye").ids,
        CLOSING_ID,
    ]
    assert ann["input_ids"].count(CLOSING_ID) == ann["input_ids"].count(OPENING_ID) == 5
    special_to_plain = {OPENING_ID: encode("<").ids[0], CLOSING_ID: encode(">").ids[0]}
    plain_ids = [special_to_plain.get(token, token) for token in ann["input_ids"]]
    assert template.vocabulary.tokenizer.decode(plain_ids) == ann["text"]


def test_handles_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (None, None, None, None),
        (None, 1, "b\n c", "x"),
        *[(None, 1, "a", "y")] * 2,
    ]

    chats = collect_dialogues(
        build_speaker_chats(create_turns_df(spark, [*rows, (2, 0, "system", "alone")]))
    )

    assert chats.keys() == {(None, 0, "a"), (None, 0, "b c"), (None, 0, "unknown")}
    assert chats[None, 0, "a"] == [
        ("assistant", None, "y"),
        ("user", "b c", "x"),
        ("user", "unknown", ""),
    ]


def test_splits_long_conversation_at_turn_boundaries_without_data_loss(
    at_scale, template
):
    rows = [
        (1, n, f"p{n % 3}", generate_text(n, 30_000 if n == 7 else 5))
        for n in range(400)
    ]

    chats = build_speaker_chats(create_turns_df(at_scale, rows), part_chars=2000)

    parts = {
        part: messages for (_, part, _), messages in collect_dialogues(chats).items()
    }
    assert [m[2] for part in sorted(parts) for m in parts[part]] == [
        row[3] for row in rows
    ]
    assert max(map(len, parts.values())) < 50
    assert (
        render_chats(chats, template).selectExpr("sum(size(loss_spans))").first()[0]
        == 400
    )


@pytest.mark.parametrize("part_chars", [1, 200])
def test_later_parts_start_with_context_excluded_from_loss(
    at_scale, template, part_chars
):
    dialogue = [(f"p{n % 2}", f"line {n}") for n in range(90)]
    system_prompt = [("system", "Be brief.")]
    conversations = {
        1: system_prompt + dialogue,
        2: system_prompt + dialogue[:12],
        None: dialogue[:50] + system_prompt + dialogue[50:],
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]

    chats = build_speaker_chats(create_turns_df(at_scale, rows), part_chars=part_chars)

    target_counts = Counter()
    encode = template.vocabulary.tokenizer.encode
    for row in render_chats(chats, template).toArrow().to_pylist():
        turns = conversations[row["conv_id"]]
        part_start = [text for _, text in turns].index(row["messages"][0]["content"])
        expected_turns = turns[
            max(part_start - 1, 0) : part_start + len(row["messages"])
        ]
        expected_turns = (
            system_prompt + expected_turns
            if part_start > 1 and turns[:1] == system_prompt
            else expected_turns
        )
        roles = {"system": "system", row["speaker"]: "assistant"}
        assert row["text"] == "".join(
            f"<{roles.get(name, f'user name={name}')}\n{text}>\n"
            for name, text in expected_turns
        )
        responses = [
            row["text"][span["start"] : span["end"] - 1] for span in row["loss_spans"]
        ]
        expected_ids = [
            token for text in responses for token in (*encode(text).ids, CLOSING_ID)
        ]
        assert list(compress(row["input_ids"], row["loss_mask"])) == expected_ids
        target_counts.update(
            (row["conv_id"], row["speaker"], text) for text in responses
        )
    assert target_counts == Counter(
        (conv_id, name, text) for conv_id, _, name, text in rows if name != "system"
    )


def test_empty_input_produces_no_samples(spark, template):
    assert (
        bag(render_chats(build_speaker_chats(create_turns_df(spark, [])), template))
        == {}
    )


def test_job_includes_each_non_system_turn_in_loss_exactly_once(spark, sample_dir):
    turns = read_stored_rows(sample_dir, "conversations", "conv_id", "role", "text")

    samples = jobs.chat_samples(spark, sample_dir).toArrow().to_pylist()

    assert Counter(
        (row["conv_id"], row["speaker"], row["text"][span["start"] : span["end"]])
        for row in samples
        for span in row["loss_spans"]
    ) == Counter(
        (conv_id, role, text + "<|im_end|>")
        for conv_id, role, text in turns
        if role != "system"
    )
