import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.llm.chat import (
    CHATML,
    INSTRUCT,
    ChatTemplate,
    format_conversations,
    parse_instruct_turns,
    unescape,
)
from sensorlake.llm.templates import (
    Node,
    Output,
    TemplateError,
    fold,
    compile_node,
    parse,
)
from tests.llm.support import text, with_conflicting_columns

# All chat turns in this file are synthetic test data.
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*INSTRUCT.control_strings, *"\\<[/ \né", "s>", "INST]"]),
    max_size=8,
).map("".join)


def run(tree: Node, **variables) -> Output:
    output = Output()
    compile_node(tree)(variables, output)
    return output


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("{{ 7 - 2 - 1 }} {{ 1 + 7 % 4 }} {{ (1 + 7) % 4 }}", "4 4 0"),
        (
            "{{ name | trim | upper + '!' }}{{ missing }}{{ missing.key }}{{ items[9] }}",
            "ADA!",
        ),
        (
            "{{ items[-1] }}{{ items | length }}{{ 'y' if 2 in items and 5 not in items else 'n' }}",
            "33y",
        ),
        (
            "{{ not 1 == 2 or missing }} {{ 'x' if false }}{{ 0 or 'default' }} {{ 2 in [1, 2] }}",
            "True default True",
        ),
        (
            "{% for i in items %}{% if loop.first %}<{% elif loop.last %}>{% else %}{{i}}{% endif %}{% endfor %}",
            "<2>",
        ),
        (
            "{% set x = 1 %}{% for i in items %}{% set x = x + i %}{{ x }}{% endfor %}{{ x }}{{ i }}",
            "2341",
        ),
        ("a \n{#- note -#}\n b {{- '}}\\n%}' -}} c", "ab}}\n%}c"),
        ("{% if false %}{{ 1 % 0 }}{% endif %}fine", "fine"),
    ],
)
def test_constant_folding_preserves_rendered_output(source, expected):
    variables = {"name": " Ada ", "items": [1, 2, 3]}
    assert run(parse(source), **variables).text == expected
    assert run(fold(parse(source), variables)).text == expected


def test_constant_folding_leaves_only_input_dependent_expressions():
    source = "{{ start | upper }}-{% if short and 1 < 2 %}a{% else %}{{ never }}{% endif %}{{ 1 + 1 }}{{ name }}"
    output_nodes = [
        statement.children[0]
        for statement in fold(parse(source), {"start": "s", "short": True}).children
    ]
    assert output_nodes == [Node("constant", "S-a2"), Node("name", "name")]


def test_template_cannot_access_attributes_or_builtins():
    assert (
        run(
            parse("{{ name.__class__ }}{{ name['upper'] }}{{ __import__ }}{{ open }}"),
            name="x",
        ).text
        == ""
    )


@pytest.mark.parametrize(
    "source",
    [
        "{{ f() }}",
        "{{ x | eval }}",
        "{% include 'f' %}",
        "{{ 'a' * 9 }}",
        "{% if x %}",
        "{% endif %}",
        "{{ x",
        "{{ }}",
    ]
    + ["{% for x in y z %}{% endfor %}", "{% set fixed = 2 %}"],
)
def test_rejects_invalid_templates_at_compile_time(source):
    with pytest.raises(TemplateError):
        fold(parse(source), {"fixed": 1})


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        ),
        max_size=5,
    )
)
def test_escaping_prevents_turn_injection(turns):
    output = run(
        INSTRUCT.tree(),
        messages=[{"role": role, "content": content} for role, content in turns],
    )
    assert list(parse_instruct_turns(output.text)) == turns
    loss_span_texts = [
        unescape(output.text[start:end]) for start, end in output.generated
    ]
    assert loss_span_texts == [
        content for role, content in turns if role == "assistant"
    ]


def test_edge_case_turns_are_ordered_and_rendered_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 1, "assistant", "b😀"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
    ]
    rows += [(1, 0, None, None), (None, 0, "assistant", text(1, 100_000))]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "key", "part", "messages"
    )
    parts = format_conversations(turns_df).orderBy("conv_id", "part").collect()
    assert [(row.conv_id, row.n_parts, row.text, row.loss_spans) for row in parts] == [
        (None, 1, f"<s>{rows[-1][3]}</s>", [(3, 3 + len(rows[-1][3]))]),
        (
            1,
            2,
            "<s>[ROLE][TEXT]  [/TEXT]a</s>a</s>b😀</s>",
            [(24, 25), (29, 30), (34, 36)],
        ),
        (1, 2, "[INST] last [/INST]", []),
    ]
    assert format_conversations(turns_df.limit(0)).collect() == []


def test_concatenated_parts_match_unsplit_conversation(spark):
    numbered_template = ChatTemplate(
        "<{% for m in messages %}{{ loop.index }}/{{ loop.length }}{{ m.content }}{% endfor %}>"
    )
    turns_df = spark.createDataFrame(
        [(7, i - 20, ["user", "assistant"][i % 2], f"t{i} ") for i in range(90)],
        TURNS_SCHEMA,
    )
    for template in (numbered_template, CHATML):
        parts = (
            format_conversations(turns_df, template, True, turns_per_part=8)
            .orderBy("part")
            .collect()
        )
        [unsplit] = format_conversations(
            turns_df, template, True, turns_per_part=0
        ).collect()
        assert len(parts) > 8 and "".join(part.text for part in parts) == unsplit.text
    assert unsplit.text.endswith("assistant\nt89 <|im_end|>\n<|im_start|>assistant\n")


def test_part_size_is_bounded_for_tied_duplicate_and_unnumbered_turns(spark):
    rows = [(None, i % 3, "user", f"t{i % 20}") for i in range(70)] + [
        (None, None, "assistant", "same")
    ] * 50
    turns_df = spark.createDataFrame(
        [*rows, (None, 9, "user", "between"), (1, 0, "user", "alone")], TURNS_SCHEMA
    )
    parts = (
        format_conversations(turns_df, turns_per_part=8)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert max(len(list(parse_instruct_turns(part.text))) for part in parts) == 8
    assert [(part.part, part.n_parts) for part in parts] == [
        *((i, 17) for i in range(17)),
        (0, 1),
    ]
    for unsplit in format_conversations(turns_df, turns_per_part=0).collect():
        assert (
            "".join(part.text for part in parts if part.conv_id == unsplit.conv_id)
            == unsplit.text
        )


def test_cross_turn_template_requires_unsplit_conversations(spark):
    template = ChatTemplate("{{ messages[-1].content }}")
    turns_df = spark.createDataFrame([(1, 0, "user", "hi")], TURNS_SCHEMA)
    assert (
        format_conversations(turns_df, template, turns_per_part=0).first().text == "hi"
    )
    with pytest.raises(TemplateError, match="whole conversations"):
        format_conversations(turns_df, template)
