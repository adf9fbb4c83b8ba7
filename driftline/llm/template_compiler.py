"""Compiles a template's syntax tree into closures after constant folding.

Templates are sandboxed and can only access the data passed to them. `a.b` is a dictionary lookup,
never attribute access, and only registered functions can be called, so arbitrary Python objects
are not reachable.
"""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import groupby

from driftline.llm.template_syntax import Node, TemplateError, parse


@dataclass
class RenderResult:
    """Rendered template output. `spans` holds the half-open code point ranges of generation blocks."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.parts)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


# A compiled node, called with the variable scope and the output buffer. Expressions return their value.
Closure = Callable[[dict, RenderResult], object]


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


def _get_item(container: object, key: object) -> object:
    if isinstance(container, dict):
        return container.get(key)
    in_bounds = (
        isinstance(container, list | str)
        and isinstance(key, int)
        and -len(container) <= key < len(container)
    )
    return container[key] if in_bounds else None


_FUNCTIONS = {
    "not": operator.not_,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "+": operator.add,
    "-": operator.sub,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "%": lambda number, divisor: operator.index(number) % divisor,
    "[]": _get_item,
    "[:]": lambda values, start, end: values[start:end],
    "|default": lambda value, fallback: fallback if value is None else value,
    "|length": len,
    "|lower": str.lower,
    "|replace": str.replace,
    "|trim": str.strip,
    "|upper": str.upper,
}


class Template:
    """A compiled template. `constants` are folded at compile time, and `filters` extend the built-in filters."""

    def __init__(
        self,
        source: str,
        constants: Mapping[str, object] | None = None,
        filters: Mapping[str, Callable] | None = None,
    ):
        self._constants = dict(constants or {})
        self._functions = _FUNCTIONS | {
            f"|{name}": function for name, function in (filters or {}).items()
        }
        self.tree = self._fold(parse(source))
        self._run = self._compile(self.tree)

    def render(self, **variables: object) -> RenderResult:
        """Render the template with plain data. Missing names and keys evaluate to `none` and render as empty."""
        result = RenderResult()
        self._run(variables, result)
        return result

    def _fold(self, node: Node) -> Node:
        node = node._replace(children=tuple(map(self._fold, node.children)))
        match node:
            case Node("name", name) if name in self._constants:
                return Node("constant", self._constants[name])
            case Node("set" | "for", name) if name in self._constants:
                raise TemplateError(f"{name} is a constant")
            case Node("apply", name) if name not in self._functions:
                raise TemplateError(f"there is no filter {name[1:]}")
            case Node("apply", name, operands) if all(
                operand.kind == "constant" for operand in operands
            ):
                return Node(
                    "constant",
                    self._functions[name](*(operand.value for operand in operands)),
                )
            case Node("logic", op, (Node("constant") as left, right)):
                return right if bool(left.value) == (op == "and") else left
            case Node("if", _, (Node("constant", condition), then_branch, else_branch)):
                return then_branch if condition else else_branch
            case Node("block", _, statements):
                return _flatten_block(statements)
        return node

    def _compile(self, node: Node) -> Closure:
        value = node.value
        match node.kind, [self._compile(child) for child in node.children]:
            case "constant", _:
                return lambda scope, out: value
            case "name", _:
                return lambda scope, out: scope.get(value)
            case "apply", operands:
                function = self._functions[value]
                return lambda scope, out: function(
                    *[operand(scope, out) for operand in operands]
                )
            case "logic", [left, right] if value == "and":
                return lambda scope, out: left(scope, out) and right(scope, out)
            case "logic", [left, right]:
                return lambda scope, out: left(scope, out) or right(scope, out)
            case "output", [expression]:
                return lambda scope, out: out.write(_to_text(expression(scope, out)))
            case "set", [expression]:
                return lambda scope, out: scope.update({value: expression(scope, out)})
            case "if", [condition, then_branch, else_branch]:
                return lambda scope, out: (
                    then_branch(scope, out)
                    if condition(scope, out)
                    else else_branch(scope, out)
                )
            case "for", [iterable, body]:
                return _compile_loop(value, iterable, body)
            case "generation", [body]:
                return _compile_generation_block(body)
            case _, statements:
                return _compile_sequence(statements)


def _flatten_block(statements: tuple[Node, ...]) -> Node:
    """Flatten nested blocks and merge consecutive constant outputs."""
    flat = [
        node
        for stmt in statements
        for node in (stmt.children if stmt.kind == "block" else [stmt])
    ]
    merged = []
    for is_constant, run in groupby(
        flat, lambda node: node.kind == "output" and node.children[0].kind == "constant"
    ):
        if not is_constant:
            merged += run
        elif text := "".join(_to_text(node.children[0].value) for node in run):
            merged.append(Node("output", None, (Node("constant", text),)))
    return Node("block", None, tuple(merged))


def _compile_sequence(statements: list[Closure]) -> Closure:
    def run(scope: dict, out: RenderResult) -> None:
        for statement in statements:
            statement(scope, out)

    return run


def _compile_loop(loop_var: str, iterable: Closure, body: Closure) -> Closure:
    def run(scope: dict, out: RenderResult) -> None:
        values = iterable(scope, out) or []
        for index, item in enumerate(values):
            loop_context = {
                "index0": index,
                "index": index + 1,
                "first": index == 0,
                "last": index == len(values) - 1,
            }
            body(scope | {loop_var: item, "loop": loop_context}, out)

    return run


def _compile_generation_block(body: Closure) -> Closure:
    def run(scope: dict, out: RenderResult) -> None:
        start = out.length
        body(scope, out)
        out.spans.append((start, out.length))

    return run
