"""Parser for chat templates, which use a small subset of Jinja syntax.

    {{ value }}   {# comment #}   {% set name = value %}   {% for name in values %} {% endfor %}
    {% if test %} {% elif test %} {% else %} {% endif %}   {% generation %} {% endgeneration %}

A `-` just inside a tag delimiter strips the adjacent whitespace. Expressions support literals, names,
`a.b`, `a[b]`, `a[b:c]`, `a | filter(b)` and the operators below. Function calls, imports and
unbounded loops are not supported.
"""

from __future__ import annotations

import ast
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

_STRING_PATTERN = r""""(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'"""
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S", re.DOTALL)
_TAG_PATTERN = re.compile(
    rf"""\{{#.*?#\}}|\{{([{{%])(?:{_STRING_PATTERN}|[^"'])*?[}}%]\}}""", re.DOTALL
)
_KEYWORD_VALUES = {"true": True, "false": False, "none": None}
# Operators from lowest to highest precedence. `not` is a unary prefix operator.
_PRECEDENCE_LEVELS = (
    ["or"],
    ["and"],
    ["not"],
    ["==", "!=", "<", "<=", ">", ">=", "in"],
    ["+", "-"],
    ["~"],
    ["%"],
)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature the sandbox does not support."""


class Node(NamedTuple):
    """A syntax tree node with a `kind`, an optional literal or name as its `value`, and child nodes."""

    kind: str
    value: object = None
    children: tuple[Node, ...] = ()


def parse(source: str) -> Node:
    """Parse a template into a syntax tree."""
    parser = _StatementParser(source)
    tree = parser.block()
    if parser.pending:
        raise TemplateError(f"unexpected {parser.pending[0][0]}")
    return tree


def _tokenize_template(source: str) -> Iterator[tuple[str, str]]:
    """Yield a template's literal text and tags as (keyword, content) pairs."""
    position, strip_leading = 0, False
    for tag in [*_TAG_PATTERN.finditer(source), None]:
        text = source[position : tag.start() if tag else None]
        if re.search(r"\{[{%#]", text):
            raise TemplateError("a tag is not closed")
        text = text.lstrip() if strip_leading else text
        yield "text", text.rstrip() if tag and tag[0][2] == "-" else text
        if tag:
            position = tag.end()
            strip_leading = tag[0][-3] == "-"
            tag_body = tag[0][2:-2].removeprefix("-").removesuffix("-")
            if tag[1] == "{":
                yield "output", tag_body
            elif tag[1] == "%":
                yield re.fullmatch(r"\s*(\w*)(.*)", tag_body, re.DOTALL).groups()


class _StatementParser:
    def __init__(self, source: str):
        self.pending = deque(_tokenize_template(source))

    def block(self) -> Node:
        nodes = []
        while self.pending and not self.pending[0][0].startswith(
            ("end", "elif", "else")
        ):
            nodes.append(self._statement(*self.pending.popleft()))
        return Node("block", None, tuple(nodes))

    def _statement(self, keyword: str, content: str) -> Node:
        if keyword == "text":
            return Node("output", None, (Node("constant", content),))
        if keyword == "output":
            return Node("output", None, (_ExpressionParser(content).whole(),))
        if keyword == "generation":
            return Node("generation", None, (self._block_until("endgeneration"),))
        if keyword == "if":
            return self._condition(content)
        if keyword == "set" and (
            match := re.fullmatch(r"\s*(\w+)\s*=(.*)", content, re.DOTALL)
        ):
            return Node("set", match[1], (_ExpressionParser(match[2]).whole(),))
        if keyword == "for" and (
            match := re.fullmatch(r"\s*(\w+)\s+in\b(.*)", content, re.DOTALL)
        ):
            return Node(
                "for",
                match[1],
                (_ExpressionParser(match[2]).whole(), self._block_until("endfor")),
            )
        raise TemplateError(f"cannot read the statement {keyword}{content}")

    def _condition(self, condition: str) -> Node:
        then_branch = self.block()
        keyword, content = self._closing("elif", "else", "endif")
        if keyword == "elif":
            else_branch = self._condition(content)
        else:
            else_branch = (
                self._block_until("endif") if keyword == "else" else Node("block")
            )
        return Node(
            "if", None, (_ExpressionParser(condition).whole(), then_branch, else_branch)
        )

    def _block_until(self, keyword: str) -> Node:
        block = self.block()
        self._closing(keyword)
        return block

    def _closing(self, *keywords: str) -> tuple[str, str]:
        if not self.pending or self.pending[0][0] not in keywords:
            raise TemplateError(f"{keywords[-1]} is missing")
        return self.pending.popleft()


class _ExpressionParser:
    def __init__(self, source: str):
        self._source = source
        self._tokens = deque([*_TOKEN_PATTERN.findall(source), ""])

    def whole(self) -> Node:
        return self._closed_by("", self._operation())

    def _operation(self, level: int = 0) -> Node:
        if level == len(_PRECEDENCE_LEVELS):
            return self._with_suffixes(self._atom())
        if _PRECEDENCE_LEVELS[level] == ["not"]:
            return (
                Node("apply", "not", (self._operation(level),))
                if self._take("not")
                else self._operation(level + 1)
            )
        node = self._operation(level + 1)
        while self._tokens[0] in _PRECEDENCE_LEVELS[level]:
            op = self._tokens.popleft()
            node = Node(
                "logic" if op in ("and", "or") else "apply",
                op,
                (node, self._operation(level + 1)),
            )
        return node

    def _with_suffixes(self, node: Node) -> Node:
        while True:
            if self._take("."):
                node = Node("apply", "[]", (node, Node("constant", self._name())))
            elif self._take("["):
                node = self._closed_by("]", self._subscript(node))
            elif self._take("|"):
                node = Node("apply", f"|{self._name()}", (node, *self._arguments()))
            else:
                return node

    def _subscript(self, node: Node) -> Node:
        start = Node("constant") if self._tokens[0] == ":" else self._operation()
        if not self._take(":"):
            return Node("apply", "[]", (node, start))
        end = Node("constant") if self._tokens[0] == "]" else self._operation()
        return Node("apply", "[:]", (node, start, end))

    def _atom(self) -> Node:
        token = self._tokens[0]
        if self._take("("):
            return self._closed_by(")", self._operation())
        if self._take("-"):
            return Node("apply", "-", (Node("constant", 0), self._atom()))
        if re.fullmatch(rf"{_STRING_PATTERN}|0|[1-9][0-9]*", token, re.DOTALL):
            return Node(
                "constant",
                ast.literal_eval(self._tokens.popleft().replace("\n", r"\n")),
            )
        name = self._name()
        return (
            Node("constant", _KEYWORD_VALUES[name])
            if name in _KEYWORD_VALUES
            else Node("name", name)
        )

    def _arguments(self) -> list[Node]:
        arguments = []
        if self._take("("):
            while not self._take(")"):
                arguments.append(self._operation())
                self._take(",")
        return arguments

    def _name(self) -> str:
        if not self._tokens[0].isidentifier():
            raise TemplateError(
                f"expected a name at {self._tokens[0]!r} in {self._source}"
            )
        return self._tokens.popleft()

    def _take(self, token: str) -> bool:
        return self._tokens[0] == token and self._tokens.popleft() == token

    def _closed_by(self, closing_token: str, node: Node) -> Node:
        if not self._take(closing_token):
            raise TemplateError(f"unexpected {self._tokens[0]!r} in {self._source}")
        return node
