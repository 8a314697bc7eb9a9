"""A sandboxed language for chat templates, compiled to Python closures.

The syntax is the subset of Jinja that chat templates use:

    {{ expression }}   {# comment #}   {% set name = expression %}
    {% if a %} ... {% elif b %} ... {% else %} ... {% endif %}
    {% for item in items %} ... {% endfor %}      with loop.index, index0, first, last and length
    {% generation %} ... {% endgeneration %}      marks the text that a model is trained to produce

A `-` inside a tag's delimiter strips the whitespace on that side. Expressions support literals, `a.b`, `a[b]`, `+`,
`-`, `%`, comparisons, `in`, `and`, `or`, `not`, `x if c else y` and filters without arguments (`text | trim`).

A template can access only the values and filters passed to it: `a.b` looks up a key and never an attribute, calls are
unsupported, and nothing is passed to `eval`. Undefined names and keys evaluate to `none`, which renders as empty text.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


class Node(NamedTuple):
    """An abstract syntax tree (AST) node.

    Expression kinds are `constant` and `name`, whose value is the literal or identifier; `apply`, which calls a function
    on its children; and `and`, `or` and `if`. Statement kinds are `block`, `print`, `if`, `generation`, `set` and
    `for`. For `set` and `for`, the value is the variable name.
    """

    kind: str
    value: Any = None
    children: tuple[Node, ...] = ()


class Excerpt(NamedTuple):
    """A contiguous slice of a longer list. When looping over it, `loop` variables are relative to the full list."""

    items: Sequence[Any]
    offset: int
    total: int


@dataclass
class Output:
    """Rendered text, and the half-open code point ranges written by `generation` blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.pieces)


Closure = Callable[[dict[str, Any], Output], Any]


def as_text(value: Any) -> str:
    return "" if value is None else str(value)


def _get_item(container: Any, key: Any) -> Any:
    if isinstance(container, dict):
        return container.get(key)
    in_range = (
        isinstance(container, (list, str))
        and isinstance(key, int)
        and -len(container) <= key < len(container)
    )
    return container[key] if in_range else None


FILTERS: Mapping[str, Callable[[Any], Any]] = {
    "trim": lambda value: as_text(value).strip(),
    "upper": lambda value: as_text(value).upper(),
    "lower": lambda value: as_text(value).lower(),
    "capitalize": lambda value: as_text(value).capitalize(),
    "string": as_text,
    "length": lambda value: len(value or ()),
}
# Binary operators, from lowest to highest precedence. `divmod` prevents `%` from formatting strings.
_OPERATORS = (
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
    }
    | {
        "in": lambda item, container: item in container,
        "not in": lambda item, container: item not in container,
    },
    {"+": operator.add, "-": operator.sub},
    {"%": lambda number, divisor: divmod(number, divisor)[1]},
)
_LITERALS = {"true": True, "false": False, "none": None}
_STRING_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_CONTENT = rf"""(?:{_STRING}|[^'"])*?"""
_TAG = re.compile(
    rf"(\{{\{{{_TAG_CONTENT}\}}\}}|\{{%{_TAG_CONTENT}%\}}|\{{#.*?#\}})", re.DOTALL
)
_TOKEN = re.compile(rf"{_STRING}|not in\b|\w+|[=!<>]=|\S", re.DOTALL)


def parse(source: str, filters: Mapping[str, Callable[[Any], Any]] = FILTERS) -> Node:
    """Parse a template into an AST."""
    return _Parser(source, filters).block()[0]


class _Parser:
    """A recursive descent parser over a template's tags and the tokens of the current tag."""

    def __init__(
        self, source: str, filters: Mapping[str, Callable[[Any], Any]]
    ) -> None:
        parts = _TAG.split(source)
        for i in range(1, len(parts), 2):
            if parts[i][2] == "-":
                parts[i - 1] = parts[i - 1].rstrip()
            if parts[i][-3] == "-":
                parts[i + 1] = parts[i + 1].lstrip()
        self._parts = enumerate(parts)
        self._filters = filters
        self._tokens: list[str] = []

    def block(self, *end_tags: str) -> tuple[Node, str]:
        """Parse statements until a tag starts with one of `end_tags`. Return the block and the matched tag name."""
        self._end_tag()
        statements = []
        for i, part in self._parts:
            if i % 2 == 0:
                if re.search(r"\{[{%#]", part):
                    raise TemplateError(f"A tag is not closed in {part!r}.")
                statements.append(Node("print", None, (Node("constant", part),)))
            elif not part.startswith("{#"):
                self._tokens = _TOKEN.findall(
                    part[2:-2].removeprefix("-").removesuffix("-")
                )[::-1]
                if part.startswith("{{"):
                    statements.append(Node("print", None, (self._expression(),)))
                elif end_tag := self._accept(*end_tags):
                    return Node("block", None, tuple(statements)), end_tag
                else:
                    statements.append(self._statement())
                self._end_tag()
        if end_tags:
            raise TemplateError(f"{end_tags[-1]!r} is missing.")
        return Node("block", None, tuple(statements)), ""

    def _statement(self) -> Node:
        keyword = self._expect("if", "for", "set", "generation")
        if keyword == "if":
            return self._branches()
        if keyword == "generation":
            return Node("generation", None, (self.block("endgeneration")[0],))
        name = self._name()
        if keyword == "set":
            self._expect("=")
            return Node("set", name, (self._expression(),))
        self._expect("in")
        return Node("for", name, (self._expression(), self.block("endfor")[0]))

    def _branches(self) -> Node:
        condition = self._expression()
        body, end_tag = self.block("elif", "else", "endif")
        if end_tag == "endif":
            return Node("if", None, (condition, body, Node("block")))
        return Node(
            "if",
            None,
            (
                condition,
                body,
                self._branches() if end_tag == "elif" else self.block("endif")[0],
            ),
        )

    def _expression(self) -> Node:
        value = self._either()
        if not self._accept("if"):
            return value
        condition = self._either()
        return Node(
            "if",
            None,
            (
                condition,
                value,
                self._expression() if self._accept("else") else Node("constant"),
            ),
        )

    def _either(self) -> Node:
        left = self._both()
        return Node("or", None, (left, self._either())) if self._accept("or") else left

    def _both(self) -> Node:
        left = self._negation()
        return Node("and", None, (left, self._both())) if self._accept("and") else left

    def _negation(self) -> Node:
        return (
            Node("apply", operator.not_, (self._negation(),))
            if self._accept("not")
            else self._binary(0)
        )

    def _binary(self, precedence: int) -> Node:
        if precedence == len(_OPERATORS):
            return self._postfix()
        left = self._binary(precedence + 1)
        while symbol := self._accept(*_OPERATORS[precedence]):
            left = Node(
                "apply",
                _OPERATORS[precedence][symbol],
                (left, self._binary(precedence + 1)),
            )
        return left

    def _postfix(self) -> Node:
        value = self._atom()
        while symbol := self._accept(".", "[", "|"):
            if symbol == "|":
                value = Node(
                    "apply", self._filters[self._expect(*self._filters)], (value,)
                )
            elif symbol == ".":
                value = Node(
                    "apply", _get_item, (value, Node("constant", self._name()))
                )
            else:
                value = Node("apply", _get_item, (value, self._expression()))
                self._expect("]")
        return value

    def _atom(self) -> Node:
        if self._accept("("):
            inner = self._expression()
            self._expect(")")
            return inner
        if self._accept("["):
            items = [self._expression()]
            while self._expect(",", "]") == ",":
                items.append(self._expression())
            return Node("apply", lambda *values: list(values), tuple(items))
        if self._accept("-"):
            return Node("apply", operator.neg, (self._atom(),))
        if re.fullmatch(_STRING, self._next, re.DOTALL):
            literal = self._tokens.pop()[1:-1]
            return Node(
                "constant",
                re.sub(
                    r"\\(.)",
                    lambda match: _STRING_ESCAPES.get(match[1], match[1]),
                    literal,
                ),
            )
        if self._next.isdecimal():
            return Node("constant", int(self._tokens.pop()))
        name = self._name()
        return (
            Node("constant", _LITERALS[name.lower()])
            if name.lower() in _LITERALS
            else Node("name", name)
        )

    @property
    def _next(self) -> str:
        return self._tokens[-1] if self._tokens else ""

    def _accept(self, *expected: str) -> str:
        return self._tokens.pop() if self._next in expected else ""

    def _expect(self, *expected: str) -> str:
        if self._next not in expected:
            raise TemplateError(
                f"Expected one of {', '.join(expected)}, but found {self._next!r}."
            )
        return self._tokens.pop()

    def _name(self) -> str:
        if not self._next.isidentifier():
            raise TemplateError(f"Expected a name, but found {self._next!r}.")
        return self._tokens.pop()

    def _end_tag(self) -> None:
        if self._tokens:
            raise TemplateError(
                f"Expected the end of the tag, but found {self._next!r}."
            )


def names(node: Node, *kinds: str) -> list[str]:
    """Collect the names from all nodes of the given kinds, one entry per node."""
    return [node.value] * (node.kind in kinds) + [
        name for child in node.children for name in names(child, *kinds)
    ]


def fold(tree: Node, constants: Mapping[str, Any]) -> Node:
    """Fold constant expressions, eliminate dead branches and merge adjacent text."""
    if assigned := constants.keys() & {"loop", *names(tree, "set", "for")}:
        raise TemplateError(
            f"Constants cannot be assigned to: {', '.join(sorted(assigned))}."
        )
    return _fold_constants(tree, constants)


def _fold_constants(node: Node, constants: Mapping[str, Any]) -> Node:
    children = tuple(_fold_constants(child, constants) for child in node.children)
    match node.kind, children:
        case "name", () if node.value in constants:
            return Node("constant", constants[node.value])
        case "apply", _ if all(child.kind == "constant" for child in children):
            try:
                return Node(
                    "constant", node.value(*(child.value for child in children))
                )
            except (TypeError, ArithmeticError):
                # Defer the error to render time, since this branch may never run.
                return node._replace(children=children)
        case "if", (Node("constant", condition), body, else_body):
            return body if condition else else_body
        case "and", (Node("constant", value) as left, right):
            return right if value else left
        case "or", (Node("constant", value) as left, right):
            return left if value else right
        case "block", _:
            return Node("block", None, _merge_text(children))
    return node._replace(children=children)


def _merge_text(statements: Sequence[Node]) -> tuple[Node, ...]:
    flattened = (
        inner
        for outer in statements
        for inner in (outer.children if outer.kind == "block" else [outer])
    )
    merged: list[Node] = []
    for statement in flattened:
        match merged[-1:], statement:
            case _, Node("print", _, (Node("constant", "" | None),)):
                continue
            case [Node("print", _, (Node("constant", left),))], Node(
                "print", _, (Node("constant", right),)
            ):
                merged[-1] = Node(
                    "print", None, (Node("constant", as_text(left) + as_text(right)),)
                )
            case _:
                merged.append(statement)
    return tuple(merged)


def compile_node(node: Node) -> Closure:
    """Compile a node to a closure taking (scope, output). Calling it does not traverse the AST again."""
    value = node.value
    match node.kind, [compile_node(child) for child in node.children]:
        case "constant", []:
            return lambda scope, out: value
        case "name", []:
            return lambda scope, out: scope.get(value)
        case "apply", operands:
            return lambda scope, out: value(
                *[operand(scope, out) for operand in operands]
            )
        case "and", [left, right]:
            return lambda scope, out: left(scope, out) and right(scope, out)
        case "or", [left, right]:
            return lambda scope, out: left(scope, out) or right(scope, out)
        case "if", [condition, body, else_body]:
            return lambda scope, out: (
                body(scope, out) if condition(scope, out) else else_body(scope, out)
            )
        case "set", [expression]:
            return lambda scope, out: scope.update({value: expression(scope, out)})
        case "block", statements:
            return lambda scope, out: [
                statement(scope, out) for statement in statements
            ]
        case "print", [expression]:
            return _compile_output(expression)
        case "generation", [body]:
            return _compile_generation_block(body)
        case "for", [items, body]:
            return _compile_loop(value, items, body)
    raise TemplateError(f"Unknown node {node.kind!r}.")


def _compile_output(expression: Closure) -> Closure:
    def render_output(scope: dict[str, Any], out: Output) -> None:
        out.pieces.append(as_text(expression(scope, out)))
        out.length += len(out.pieces[-1])

    return render_output


def _compile_generation_block(body: Closure) -> Closure:
    def render_generation_block(scope: dict[str, Any], out: Output) -> None:
        start = out.length
        n_prior_spans = len(out.generated)
        body(scope, out)
        out.generated[n_prior_spans:] = [(start, out.length)]

    return render_generation_block


def _compile_loop(name: str, items: Closure, body: Closure) -> Closure:
    def render_loop(scope: dict[str, Any], out: Output) -> None:
        iterable = items(scope, out) or ()
        values, offset, total = (
            iterable if isinstance(iterable, Excerpt) else (iterable, 0, len(iterable))
        )
        for i, item in enumerate(values, offset):
            loop = {
                "index": i + 1,
                "index0": i,
                "first": i == 0,
                "last": i == total - 1,
                "length": total,
            }
            body({**scope, name: item, "loop": loop}, out)

    return render_loop
