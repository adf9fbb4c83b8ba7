"""Tests for chat templates and conversation formatting. All chat turns are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from driftline.llm.chat import (
    INSTRUCTION_FORMAT,
    ChatFormat,
    ControlStringEscaper,
    format_conversations,
    parse_turns,
    audit_round_trip,
)
from driftline.llm.queries import read_table
from driftline.llm.template_compiler import Template
from driftline.llm.template_syntax import Node, TemplateError
from tests.comparing import assert_rows_equal
from tests.llm.corpus import stored, table

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONTROL_TOKENS = INSTRUCTION_FORMAT.controls
edge_case_texts = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"\\[]</ \ns", "INST]", "😀"])
).map("".join)


def digests(turns: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    rows = []
    for conv_id, conv_turns in conversations.items():
        full_text = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        target_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        full_digest, target_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (full_text, target_text)
        )
        rows.append(
            (conv_id, len(conv_turns), full_digest, len(target_text), target_digest)
        )
    return rows


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("a {# no #}{{ n + 1 }} {{ -n % 5 }} {{ '}}' ~ n }}", "a 3 3 }}2"),
        ("{{ '<' + name | trim | upper + '>' }}", "<ADA>"),
        (
            "{{ name | replace('a', 'o') | length }}{{ missing }}{{ missing.key | default('?') }}",
            "5?",
        ),
        (
            "{% for x in xs[1:] %}{{ loop.index }}{{ x }}{% if not loop.last %},{% endif %}{% endfor %}",
            "1b,2c",
        ),
        ("{% if n > 2 %}x{% elif n == 2 and 'b' in xs %}y{% else %}z{% endif %}", "y"),
        (
            "{% set m = xs[-1] or 'no' %}{% for x in xs %}{% set m = x %}{% endfor %}{{ m }}{{ xs[9] }}",
            "c",
        ),
        (" a \n {{- n -}} \n b {%- if true -%} c {%- endif %}", " a2bc"),
    ],
)
def test_renders_templates(source, expected):
    assert (
        Template(source).render(n=2, name=" ada ", xs=["a", "b", "c"]).text == expected
    )


def test_folds_constant_expressions():
    source = "{{ bos }}{% if short and 1 < 2 %}{{ (bos ~ 'x') | upper }}!{% else %}{{ text }}{% endif %}"
    folded_tree = Template(source, {"bos": "<s>", "short": True}).tree
    assert folded_tree.children == (
        Node("output", None, (Node("constant", "<s><S>X!"),)),
    )


def test_generation_spans_use_code_point_offsets():
    template = Template(
        "{% for x in xs %}😀{% generation %}{{ x }}{% endgeneration %}{% endfor %}"
    )
    assert template.render(xs=["ab", ""]).spans == [(1, 3), (4, 4)]


@pytest.mark.parametrize(
    "source",
    [
        "{{ x.upper() }}",
        "{{ x | attr }}",
        "{% import os %}",
        "{{ x",
        "{% if x %}",
        "{% endfor %}",
        "{{2**9}}",
        "{{}}",
    ],
)
def test_rejects_invalid_or_unsupported_syntax(source):
    with pytest.raises(TemplateError):
        Template(source)


def test_templates_cannot_access_python_attributes():
    assert (
        Template("{{ x.__class__ }}{{ ''.join }}{{ x['keys'] }}{{ __builtins__ }}")
        .render(x={})
        .text
        == ""
    )


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | edge_case_texts, edge_case_texts
        )
    )
)
def test_arbitrary_turns_round_trip(turns):
    escape = ControlStringEscaper(CONTROL_TOKENS).escape
    messages = [{"role": escape(role), "content": escape(text)} for role, text in turns]
    assert not any(
        token in text
        for message in messages
        for text in message.values()
        for token in CONTROL_TOKENS
    )
    rendered = Template(
        INSTRUCTION_FORMAT.template, INSTRUCTION_FORMAT.constants
    ).render(messages=messages)
    assert list(parse_turns(rendered.text)) == turns


def test_stored_conversations_round_trip(spark, medium_dir):
    audit_df = audit_round_trip(read_table(spark, medium_dir, "conversations"))
    turns = [tuple(turn.values()) for turn in stored(medium_dir, "conversations")]
    assert_rows_equal(audit_df.drop("formatted_chars"), digests(turns))


def test_edge_case_rows_and_multipart_conversations_round_trip(any_spark):
    turns = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]\\"),
        (1, 0, "user", None),
        (1, None, "assistant", "last"),
        (2, 0, None, ""),
        (2, 0, "assistant", "b"),
        (2, 0, "assistant", "a"),
        (2, 0, "assistant", "a"),
        (None, -3, "tool [/ROLE] ", "long é " * 700_000),
        *((3, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(95)),
        *((4, 0, "assistant", str(i)) for i in range(25)),
    ]
    turns_df = table(any_spark, TURN_SCHEMA, turns)
    part_counts_df = (
        format_conversations(turns_df, turns_per_part=10).groupBy("conv_id").count()
    )
    assert_rows_equal(part_counts_df, [(1, 1), (2, 1), (None, 1), (3, 10), (4, 3)])
    assert_rows_equal(
        audit_round_trip(turns_df, turns_per_part=10).drop("formatted_chars"),
        digests(turns),
    )


def test_custom_format_and_empty_input(spark):
    template = "{% for m in messages %}<|{{ m.role }}|>{% generation %}{{ m.content }}{% endgeneration %}{% endfor %}"
    formatted_df = format_conversations(
        table(spark, TURN_SCHEMA, [(1, 0, "bot", "a<|b")]),
        ChatFormat(template, ["<|", "|>"]),
    )
    assert [tuple(row) for row in formatted_df.collect()] == [
        (1, 0, 0, "<|bot|>a<\\|b", [(7, 12)])
    ]
    assert audit_round_trip(table(spark, TURN_SCHEMA, [])).collect() == []
