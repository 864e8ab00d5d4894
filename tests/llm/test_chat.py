"""Tests that chat turns round-trip through formatting regardless of content. All conversations are synthetic."""

import hashlib
import html
import random
import re
from collections import defaultdict

import pytest

from stopclock.llm.chat import ChatTemplate, audit_chats, format_chats
from stopclock.llm.corpus import read_table
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_df,
    prose,
    uses_python_udf,
    read_parquet_rows,
    with_clashing_columns,
)

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_audit(turns: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    audits = []
    for conv_id, rows in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(rows))
        loss_text = "".join(
            text for *_, role, text in sorted(rows) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        audits.append(
            (conv_id, len(rows), transcript_digest, len(loss_text), loss_digest)
        )
    return audits


def make_adversarial_turns(template: ChatTemplate) -> list[tuple]:
    rng = random.Random(1)
    fragments = [*template.controls, *"<|>/s[]\n&;é😀", "&#60;", "&#38;", "assistant"]

    def make_random_text(max_fragments: int) -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    return [
        (
            n // 6,
            n % 6,
            rng.choice(["user", "assistant", make_random_text(3)]),
            make_random_text(10),
        )
        for n in range(900)
    ]


def test_only_conflicting_text_is_escaped(spark):
    texts = ["a < b & [c]", "</s>[INST] ok < [/INST]", "&#60; <"]
    turns = [(1, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(texts)]
    (result,) = format_chats(make_df(spark, turns, TURN_SCHEMA)).collect()
    answer = "&#60;/s>&#91;INST] ok < &#91;/INST]"
    assert (
        result.formatted
        == f"<|user|>\na < b & [c]</s>\n<|assistant|>\n{answer}</s>\n<|user|>\n&#38;#60; &#60;</s>\n"
    )
    assert [result.formatted[span.start : span.end] for span in result.loss_spans] == [
        answer
    ]
    assert result.escaped_turns == 2


def test_independent_parser_recovers_original_turns(spark):
    turns = make_adversarial_turns(ChatTemplate())
    for row in format_chats(make_df(spark, turns, TURN_SCHEMA)).collect():
        segments = row.formatted.split("</s>\n")[:-1]
        parsed = [
            re.fullmatch(r"(?s)<\|(.*?)\|>\n(.*)", segment).groups()
            for segment in segments
        ]
        assert not any(
            control in field
            for turn in parsed
            for field in turn
            for control in ChatTemplate().controls
        )
        assert [tuple(map(html.unescape, turn)) for turn in parsed] == [
            t[2:] for t in turns if t[0] == row.conv_id
        ]


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", ("$\\",)),
    ],
)
def test_adversarial_turns_round_trip(spark, template):
    turns = make_adversarial_turns(template)
    parts_df = format_chats(
        make_df(spark, turns, TURN_SCHEMA), template, turns_per_part=4
    )
    assert parts_df.count() == 300
    assert_same_rows(
        audit_chats(parts_df, template).drop("formatted_chars"), reference_audit(turns)
    )


def test_handles_edge_case_rows(spark):
    turns = [
        (1, i - 3, "assistant", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "<b> " + prose(1, 100_000)])
    ]
    turns += [
        (2, None, "user", "last"),
        (2, 0, None, "b"),
        (2, 0, None, "a"),
        *[(2, 1, "assistant", "twice")] * 2,
    ]
    turns += [(None, 0, "user", "no id"), (None, None, None, None)]
    audit_df = audit_chats(
        format_chats(
            with_clashing_columns(
                make_df(spark, turns, TURN_SCHEMA), "part", "piece", "end", "turns"
            )
        )
    )
    assert_same_rows(audit_df.drop("formatted_chars"), reference_audit(turns))
    assert not uses_python_udf(audit_df)
    assert audit_chats(format_chats(make_df(spark, [], TURN_SCHEMA))).collect() == []


def test_rejects_template_that_collides_with_escape_sequences():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(open="###")


def test_sample_corpus_round_trips(spark, corpus):
    audit_df = audit_chats(
        format_chats(read_table(spark, str(corpus), "conversations"))
    )
    turns = [
        (row["conv_id"], row["turn"], row["role"], row["text"])
        for row in read_parquet_rows(corpus, "conversations")
    ]
    assert_same_rows(audit_df.drop("formatted_chars"), reference_audit(turns))
