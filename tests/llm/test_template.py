"""Tests for the template compiler, using synthetic chat turns."""

import pytest

from pitwall.llm.template import (
    Constant,
    Loop,
    TemplateError,
    Variable,
    Write,
    compile_template,
    fold,
    parse,
)

MESSAGES = [
    {"role": "system", "content": " be brief "},
    {"role": "user", "content": "hi 🏁"},
    {"role": "assistant", "content": "hello"},
]


def wrap_in_message_loop(body):
    return "{% for m in messages %}" + body + "{% endfor %}"


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        (
            "{{ m.role | upper }}:{{ m.content | trim }};",
            "SYSTEM:be brief;USER:hi 🏁;ASSISTANT:hello;",
        ),
        ("{{ loop.index }}/{{ loop.length }}{{ ',' if not loop.last }}", "1/3,2/3,3/3"),
        ("{{ 1 + loop.index0 % 2 ~ '!' }}", "1!2!1!"),
        (
            "{% if loop.first %}a{% elif m.role in ['user', 'tool'] %}b{% else %}c{% endif %}",
            "abc",
        ),
        (
            "{{ 'y' if loop.first or loop.last and m.content | length > 9 else 'n' }}",
            "ynn",
        ),
        (
            "{% set x = 'a' %}{% if loop.last %}{% set x = 'b' %}{% endif %}{{ x }}",
            "aab",
        ),
        (
            "{% set x = m.role | length %}{% if loop.first %}{% set x = 0 %}{% endif %}{{ (x - 1) }}",
            "-138",
        ),
        ("  {{- '}}%}\\n' -}}  {# it's ignored #}", "}}%}\n" * 3),
    ],
)
def test_renders_expected_text(body, expected):
    assert compile_template(wrap_in_message_loop(body)).render(MESSAGES)[0] == expected


def test_generation_blocks_produce_code_point_spans():
    body = "<{% if not loop.first %}{% generation %}{{ m.content }}{% endgeneration %}{% endif %}>"
    assert compile_template(wrap_in_message_loop(body)).render(MESSAGES) == (
        "<><hi 🏁><hello>",
        [(3, 7), (9, 14)],
    )


def test_per_turn_rendering_matches_full_rendering():
    source = (
        "{% set n = 0 %}["
        + wrap_in_message_loop(
            "{% set n = n + loop.index %}{{ n }}{{ '.' if loop.last }}"
        )
        + "]{{ n }}"
    )
    template = compile_template(source)
    rendered_turns = [
        template.render([message], offset, 3)[0]
        for offset, message in enumerate(MESSAGES)
    ]
    assert "".join(rendered_turns) == template.render(MESSAGES)[0] == "[123.]0"


def test_folds_constants_and_eliminates_dead_branches():
    source = "{% set open = start ~ (2 + 3) %}a{{ open | upper }}{% if loud %}{{ undefined }}{% else %}b{% endif %}"
    tree = parse(source + wrap_in_message_loop("{{ m.content if not loud else '' }}"))
    folded = fold(tree, {"start": Constant("s"), "loud": Constant(False)})
    assert repr(folded) == repr(
        [Write(Constant("aS5b")), Loop("m", [Write(Variable("m", "content"))])]
    )


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ m.__class__ }}"),
        wrap_in_message_loop("{{ m.content.__class__ }}"),
        wrap_in_message_loop("{{ open('file') }}"),
        wrap_in_message_loop("{{ m }}"),
        wrap_in_message_loop("{{ messages }}"),
        wrap_in_message_loop("{{ m.role | eval }}"),
        wrap_in_message_loop("{{ '%99999999d' % 1 }}"),
        wrap_in_message_loop("{% set m = 1 %}"),
        wrap_in_message_loop("{% if loop.first %}{% set x = 1 %}{% endif %}{{ x }}"),
        wrap_in_message_loop("{% set x = 'a' %}" + "{% set x = x ~ x %}" * 40),
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop("") * 2,
        wrap_in_message_loop("{% if true %}"),
        wrap_in_message_loop("{{ m.role"),
        wrap_in_message_loop("{% include 'file' %}"),
        "no loop",
    ],
)
def test_rejects_invalid_templates_at_compile_time(source):
    with pytest.raises(TemplateError):
        compile_template(source)


def test_rejects_arbitrary_objects_as_constants():
    with pytest.raises(TemplateError):
        compile_template(wrap_in_message_loop("{{ thing }}"), {"thing": object()})
