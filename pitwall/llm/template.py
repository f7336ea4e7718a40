"""A chat template compiler that parses source into an AST, folds constants, and generates Python closures.

The template language is a small, sandboxed dialect of Jinja::

    {{ value }}    {# comment #}    {% set name = value %}    {% generation %}...{% endgeneration %}
    {% if test %}...{% elif test %}...{% else %}...{% endif %}
    {% for message in messages %}...{% endfor %}

Values are strings, integers, ``true``, ``false``, lists, variables, ``message.role``, ``message.content`` and
``loop.index``, ``index0``, ``length``, ``first`` and ``last``. Expressions support the operators
``or and not in == != < <= > >= ~ + - %``, ``A if TEST else B`` and the filters ``trim lower upper capitalize
length``. A ``-`` just inside a tag strips the adjacent whitespace. The output of a ``generation`` block is recorded
as a loss span.

Templates cannot access Python objects: nothing is passed to ``eval``, there are no function calls, and fields are
plain dictionary keys validated at compile time. A template has exactly one loop, at the top level, and assignments
inside it are scoped to one turn. Rendering therefore always terminates, and turns can be rendered independently.
"""

from __future__ import annotations

import operator
import re
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

_TAG = re.compile(
    r"""\{#.*?#\}|(\{[{%])(-?)((?:'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|[^'"])*?)(-?)([%}]\})""",
    re.DOTALL,
)
_TOKEN = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|\w+|[=!<>]=|\S""", re.DOTALL
)
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_LITERALS = {"true": True, "false": False}
_FILTERS = {
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "capitalize": str.capitalize,
    "length": len,
}
_MESSAGE_FIELDS = frozenset({"role", "content"})
_LOOP_FIELDS = frozenset({"index", "index0", "length", "first", "last"})
_MAX_CONSTANT_LENGTH = 2**20
# Ordered from lowest to highest precedence. ``not`` comes between ``and`` and the comparisons.
_PRECEDENCE_LEVELS = (
    {"or": lambda left, right: left or right},
    {"and": lambda left, right: left and right},
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
        "in": lambda left, right: left in right,
    },
    {"~": lambda left, right: f"{left}{right}"},
    {"+": operator.add, "-": operator.sub},
    {"%": lambda left, right: operator.index(left) % right},
)
_NOT_PRECEDENCE = 2


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


class Constant(NamedTuple):
    value: Any


class Variable(NamedTuple):
    name: str
    field: str | None = None


class Apply(NamedTuple):
    function: Callable
    arguments: tuple


class ConditionalExpression(NamedTuple):
    test: Any
    then: Any
    otherwise: Any


class Write(NamedTuple):
    value: Any


class Assign(NamedTuple):
    name: str
    value: Any


class Branch(NamedTuple):
    test: Any
    then: list
    otherwise: list


class Generation(NamedTuple):
    body: list


class Loop(NamedTuple):
    name: str
    body: list


class Output:
    """A buffer of rendered text and its loss spans, stored as half-open code point ranges."""

    def __init__(self):
        self.pieces: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []


@dataclass(frozen=True)
class Template:
    """A compiled template, with closures that render the prefix, a single turn, and the suffix."""

    head: Callable
    message_name: str
    turn: Callable
    tail: Callable

    def render(
        self,
        messages: Sequence[Mapping[str, str]],
        offset: int = 0,
        total: int | None = None,
    ) -> tuple:
        """Return the text and loss spans of messages starting at ``offset`` in a conversation of ``total`` turns."""
        total = offset + len(messages) if total is None else total
        scope, output = {}, Output()
        self.head(scope, Output() if offset else output)
        for index, message in enumerate(messages, offset + 1):
            loop = {
                "index": index,
                "index0": index - 1,
                "length": total,
                "first": index == 1,
                "last": index == total,
            }
            self.turn({**scope, self.message_name: message, "loop": loop}, output)
        if offset + len(messages) == total:
            self.tail(scope, output)
        return "".join(output.pieces), output.spans


def compile_template(
    source: str, constants: Mapping[str, str | int | bool] | None = None
) -> Template:
    """Compile a template, binding its free variables to ``constants``."""
    if not all(isinstance(value, str | int) for value in (constants or {}).values()):
        raise TemplateError("constants must be strings, whole numbers or booleans")
    statements = fold(
        parse(source),
        {name: Constant(value) for name, value in (constants or {}).items()},
    )
    loop_indices = [
        index
        for index, statement in enumerate(statements)
        if isinstance(statement, Loop)
    ]
    if len(loop_indices) != 1:
        raise TemplateError("a template needs exactly one loop over messages")
    head, (loop, *tail) = statements[: loop_indices[0]], statements[loop_indices[0] :]
    return Template(
        _compile_block(head), loop.name, _compile_block(loop.body), _compile_block(tail)
    )


def parse(source: str) -> list:
    """Parse a template into an AST, represented as a list of statements."""
    return _parse_statements(_tokenize_template(source), ends=(), enclosing=())[0]


class _TagParser:
    """A recursive descent parser for the tokens inside a single tag."""

    def __init__(self, code: str):
        self._code = code
        self._tokens = deque(_TOKEN.findall(code))

    def accept(self, *options: str) -> str | None:
        return (
            self._tokens.popleft()
            if self._tokens and self._tokens[0] in options
            else None
        )

    def expect(self, token: str) -> None:
        if not self.accept(token):
            raise TemplateError(f"expected {token!r} in {self._code!r}")

    def name(self) -> str:
        if not self._tokens or not self._tokens[0].isidentifier():
            raise TemplateError(f"expected a name or a value in {self._code!r}")
        return self._tokens.popleft()

    def finish(self, result: Any = None) -> Any:
        if self._tokens:
            raise TemplateError(f"unexpected {self._tokens[0]!r} in {self._code!r}")
        return result

    def expression(self) -> Any:
        node = self._binary(0)
        if not self.accept("if"):
            return node
        return ConditionalExpression(
            self._binary(0),
            node,
            self.expression() if self.accept("else") else Constant(""),
        )

    def _binary(self, level: int) -> Any:
        if level == len(_PRECEDENCE_LEVELS):
            return self._filtered()
        if level == _NOT_PRECEDENCE and self.accept("not"):
            return Apply(operator.not_, (self._binary(level),))
        node = self._binary(level + 1)
        while symbol := self.accept(*_PRECEDENCE_LEVELS[level]):
            node = Apply(
                _PRECEDENCE_LEVELS[level][symbol], (node, self._binary(level + 1))
            )
        return node

    def _filtered(self) -> Any:
        node = self._atom()
        while self.accept("|"):
            if (name := self.name()) not in _FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            node = Apply(_FILTERS[name], (node,))
        return node

    def _atom(self) -> Any:
        if self.accept("("):
            node = self.expression()
            self.expect(")")
            return node
        if self.accept("["):
            items = [self.expression()]
            while self.accept(","):
                items.append(self.expression())
            self.expect("]")
            return Apply(lambda *values: values, tuple(items))
        if self._tokens and self._tokens[0].isdecimal():
            return Constant(int(self._tokens.popleft()))
        if self._tokens and self._tokens[0][0] in "'\"":
            literal = self._tokens.popleft()[1:-1]
            return Constant(
                re.sub(
                    r"\\(.)", lambda escape: _ESCAPES.get(escape[1], escape[1]), literal
                )
            )
        if (name := self.name()) in _LITERALS:
            return Constant(_LITERALS[name])
        return Variable(name, self.name() if self.accept(".") else None)


def _tokenize_template(source: str) -> Iterator[Write | _TagParser]:
    """Yield ``Write`` statements for plain text and ``{{ }}`` tags, and a parser for each ``{% %}`` tag."""
    position, strip_next = 0, False
    for tag in _TAG.finditer(source + "{##}"):
        opening, strip_before, code, strip_after, closing = tag.groups()
        text = source[position : tag.start()]
        if re.search(r"\{[{%#]", text) or (opening, closing) not in (
            ("{{", "}}"),
            ("{%", "%}"),
            (None, None),
        ):
            raise TemplateError(f"a tag after character {position} is not closed")
        text = text.lstrip() if strip_next else text
        yield Write(Constant(text.rstrip() if strip_before else text))
        if opening:
            parser = _TagParser(code)
            yield (
                Write(parser.finish(parser.expression())) if opening == "{{" else parser
            )
        position, strip_next = tag.end(), strip_after


def _parse_statements(
    tags: Iterator, ends: tuple[str, ...], enclosing: tuple[str, ...]
) -> tuple[list, str, _TagParser | None]:
    """Parse up to a tag in ``ends``. Return the statements, that tag's keyword and, for ``elif``, its parser."""
    statements = []
    for tag in tags:
        if isinstance(tag, Write):
            statements.append(tag)
        elif (keyword := tag.name()) in ends:
            return statements, keyword, tag if keyword == "elif" else tag.finish()
        else:
            statements.append(_parse_statement(keyword, tag, tags, enclosing))
    if ends:
        raise TemplateError(f"{ends[-1]} is missing")
    return statements, "", None


def _parse_statement(
    keyword: str, parser: _TagParser, tags: Iterator, enclosing: tuple[str, ...]
) -> Any:
    block_stack = (*enclosing, keyword)
    if keyword == "set":
        name = parser.name()
        parser.expect("=")
        return parser.finish(Assign(name, parser.expression()))
    if keyword == "if":
        test = parser.finish(parser.expression())
        then, end_keyword, elif_parser = _parse_statements(
            tags, ("elif", "else", "endif"), block_stack
        )
        if end_keyword == "elif":
            return Branch(
                test, then, [_parse_statement("if", elif_parser, tags, block_stack)]
            )
        return Branch(
            test,
            then,
            (
                _parse_statements(tags, ("endif",), block_stack)[0]
                if end_keyword == "else"
                else []
            ),
        )
    if keyword == "generation" and keyword not in enclosing:
        return parser.finish(
            Generation(_parse_statements(tags, ("endgeneration",), block_stack)[0])
        )
    if keyword == "for" and not enclosing:
        name = parser.name()
        parser.expect("in")
        parser.expect("messages")
        return parser.finish(
            Loop(name, _parse_statements(tags, ("endfor",), block_stack)[0])
        )
    raise TemplateError(f"{keyword!r} is not allowed here")


def fold(statements: list, symbols: dict[str, Constant | frozenset | None]) -> list:
    """Fold constants, eliminate dead branches, merge adjacent text, and validate all variable references.

    ``symbols`` is updated in place. It maps each name in scope to its constant, its fields, or None for other values.
    """
    folded: list = []
    for statement in statements:
        for node in _fold_statement(statement, symbols):
            match folded[-1:], node:
                case _, Write(Constant("")):
                    pass
                case [Write(Constant(text))], Write(Constant(next_text)):
                    folded[-1] = Write(Constant(f"{text}{next_text}"))
                case _:
                    folded.append(node)
    return folded


def _fold_statement(statement: Any, symbols: dict) -> list:
    match statement:
        case Write(value):
            return [Write(_fold_expression(value, symbols))]
        case Assign(name, value):
            if isinstance(symbols.get(name), frozenset):
                raise TemplateError(f"{name!r} cannot be set")
            value = _fold_expression(value, symbols)
            symbols[name] = value if isinstance(value, Constant) else None
            return [] if symbols[name] else [Assign(name, value)]
        case Generation(body):
            return [Generation(fold(body, symbols))]
        case Loop(name, body):
            return [
                Loop(
                    name,
                    fold(
                        body, {**symbols, name: _MESSAGE_FIELDS, "loop": _LOOP_FIELDS}
                    ),
                )
            ]
        case Branch(test, then, otherwise):
            test = _fold_expression(test, symbols)
            if isinstance(test, Constant):
                return fold(then if test.value else otherwise, symbols)
            return [Branch(test, *_fold_branches([then, otherwise], symbols))]


def _fold_branches(branches: list[list], symbols: dict) -> list[list]:
    """Fold both branches. A name bound differently in the two becomes a runtime variable assigned in each."""
    scopes = [dict(symbols) for _ in branches]
    branches = [fold(branch, scope) for branch, scope in zip(branches, scopes)]
    for name in scopes[0].keys() & scopes[1].keys():
        symbols[name] = scopes[0][name] if scopes[0][name] is scopes[1][name] else None
        for branch, scope in zip(branches, scopes):
            if symbols[name] is None and scope[name] is not None:
                branch.append(Assign(name, scope[name]))
    return branches


def _fold_expression(node: Any, symbols: dict) -> Any:
    match node:
        case Variable(name, field):
            if name not in symbols or field not in (
                symbols[name] if isinstance(symbols[name], frozenset) else {None}
            ):
                raise TemplateError(f"{'.'.join(filter(None, node))!r} is not defined")
            return symbols[name] if isinstance(symbols[name], Constant) else node
        case ConditionalExpression():
            test, then, otherwise = (_fold_expression(child, symbols) for child in node)
            return (
                (then if test.value else otherwise)
                if isinstance(test, Constant)
                else ConditionalExpression(test, then, otherwise)
            )
        case Apply(function, arguments):
            arguments = tuple(
                _fold_expression(argument, symbols) for argument in arguments
            )
            if all(isinstance(argument, Constant) for argument in arguments):
                return _evaluate_constant(
                    function, [argument.value for argument in arguments]
                )
            return Apply(function, arguments)
    return node


def _evaluate_constant(function: Callable, values: list) -> Constant:
    try:
        result = function(*values)
    except (TypeError, ZeroDivisionError) as error:
        raise TemplateError(f"cannot compute with {values}: {error}") from error
    if len(str(result)) > _MAX_CONSTANT_LENGTH:
        raise TemplateError("a constant is too long")
    return Constant(result)


def _compile_expression(node: Any) -> Callable[[dict], Any]:
    match node:
        case Constant(value):
            return lambda scope: value
        case Variable(name, None):
            return lambda scope: scope[name]
        case Variable(name, field):
            return lambda scope: scope[name][field]
        case ConditionalExpression():
            test, then, otherwise = map(_compile_expression, node)
            return lambda scope: then(scope) if test(scope) else otherwise(scope)
        case Apply(function, arguments):
            compiled_args = [_compile_expression(argument) for argument in arguments]
            return lambda scope: function(*[arg(scope) for arg in compiled_args])


def _compile_block(statements: list) -> Callable[[dict, Output], None]:
    actions = [_compile_statement(statement) for statement in statements]

    def run(scope: dict, output: Output) -> None:
        for action in actions:
            action(scope, output)

    return actions[0] if len(actions) == 1 else run


def _compile_statement(statement: Any) -> Callable[[dict, Output], None]:
    match statement:
        case Write(node):
            evaluate = _compile_expression(node)

            def action(scope: dict, output: Output) -> None:
                output.pieces.append(str(evaluate(scope)))
                output.length += len(output.pieces[-1])

        case Assign(name, node):
            evaluate = _compile_expression(node)

            def action(scope: dict, output: Output) -> None:
                scope[name] = evaluate(scope)

        case Branch():
            test = _compile_expression(statement.test)
            then = _compile_block(statement.then)
            otherwise = _compile_block(statement.otherwise)

            def action(scope: dict, output: Output) -> None:
                (then if test(scope) else otherwise)(scope, output)

        case Generation():
            body = _compile_block(statement.body)

            def action(scope: dict, output: Output) -> None:
                start = output.length
                body(scope, output)
                output.spans.append((start, output.length))

    return action
