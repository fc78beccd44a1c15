"""A small template language for chat formats, compiled to Python closures.

Templates know ``{{ expression }}``, ``{% for x in list %}``, ``{% if %}``,
``{% else %}`` and ``{% generation %}``, each closed by ``{% end... %}``.
Expressions have names, strings, integers, ``x.key``, ``==``, ``!=``, ``not``,
``and``, ``or``, ``+`` and filters (``text|escape``). There are no calls and no access to
Python attributes, so a template can only read the values it is given, and its
loops run over given lists only. What a ``generation`` block writes is marked
by its character span: the text a model is trained to produce.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

#: Word joiner: invisible, and rare in texts.
ESCAPE = "\u2060"
TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
TOKENS = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|(\d+)|([A-Za-z_]\w*)|(==|!=|[.|+()]))")


class TemplateError(ValueError):
    """The template is not valid."""


@dataclass(frozen=True)
class Node:
    """``kind`` with its ``value`` (a constant, name or operator) and operands."""

    kind: str
    value: object = None
    parts: tuple = ()


@dataclass
class Output:
    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: object) -> None:
        self.parts.append(str(text))
        self.length += len(self.parts[-1])


class Controls:
    """Reversible escaping of control strings inside texts.

    An escape mark is put behind the first character of each control string,
    also where such marks are there already, and taken out again on reading.
    First characters may stand nowhere else in a control string, so two
    control strings can't overlap.
    """

    def __init__(self, strings: tuple[str, ...]):
        first = {s[0] for s in strings}
        if any(len(s) < 2 or first & set(s[1:]) for s in strings):
            raise TemplateError("the first character of a control string must occur in none of them again")
        marked = "|".join(f"(?<={re.escape(s[0])}){ESCAPE}*(?={re.escape(s[1:])})" for s in strings)
        self.marks = re.compile(marked)
        self.strings = re.compile("(" + "|".join(re.escape(s) for s in strings) + ")")

    def escape(self, text: str) -> str:
        return self.marks.sub(lambda m: m[0] + ESCAPE, text)

    def unescape(self, text: str) -> str:
        return self.marks.sub(lambda m: m[0][1:], text)


def _expression(source: str) -> Node:
    """Parse an expression; lower levels bind more tightly."""
    tokens, at = [], 0
    source = source.strip()
    while at < len(source):
        match = TOKENS.match(source, at)
        if not match:
            raise TemplateError(f"unexpected {source[at:]!r}")
        tokens.append(match.groups())
        at = match.end()

    def take(*wanted: str) -> str | None:
        if tokens and (tokens[0][2] in wanted or tokens[0][3] in wanted):
            return tokens.pop(0)[3] or wanted[0]
        return None

    def chain(operand: Callable[[], Node], *operators: str) -> Node:
        left = operand()
        while operator := next((o for o in operators if take(o)), None):
            left = Node("binary", operator, (left, operand()))
        return left

    def negation() -> Node:
        return Node("not", None, (negation(),)) if take("not") else chain(total, "==", "!=")

    def total() -> Node:
        return chain(item, "+")

    def item() -> Node:
        if take("("):
            node = either()
            if not take(")"):
                raise TemplateError(f"missing ) in {source!r}")
        elif not tokens or tokens[0][3]:
            raise TemplateError(f"a value is missing in {source!r}")
        else:
            text, number, name, _ = tokens.pop(0)
            node = Node("name", name) if name else Node("constant", int(number) if number else text[1:-1])
        while operator := take(".") or take("|"):
            if not tokens or not tokens[0][2]:
                raise TemplateError(f"a name is missing in {source!r}")
            node = Node("key" if operator == "." else "filter", tokens.pop(0)[2], (node,))
        return node

    def either() -> Node:
        return chain(lambda: chain(negation, "and"), "or")

    node = either()
    if tokens:
        raise TemplateError(f"unexpected end of {source!r}")
    return node


def parse(template: str) -> Node:
    """The syntax tree of a template."""
    root: list[Node] = []
    open_blocks: list[tuple[str, object, list[Node], list[Node]]] = []
    body = root
    for piece in TAGS.split(template):
        if piece.startswith("{{"):
            body.append(Node("write", None, (_expression(piece[2:-2]),)))
        elif not piece.startswith("{%"):
            body.append(Node("write", None, (Node("constant", piece),)))
        else:
            word, _, rest = piece[2:-2].strip().partition(" ")
            if word in ("for", "if", "generation"):
                head: object = None
                if word == "for":
                    name, _, items = rest.partition(" in ")
                    if not name.strip().isidentifier():
                        raise TemplateError(f"bad loop {piece!r}")
                    head = (name.strip(), _expression(items))
                elif word == "if":
                    head = _expression(rest)
                open_blocks.append((word, head, body, first := []))
                body = first
            elif word == "else" and open_blocks and open_blocks[-1][0] == "if":
                kind, head, outer, then = open_blocks.pop()
                open_blocks.append(("else", (head, then), outer, other := []))
                body = other
            elif word in ("endfor", "endif", "endgeneration") and open_blocks:
                kind, head, outer, inner = open_blocks.pop()
                if word != "end" + ("if" if kind == "else" else kind):
                    raise TemplateError(f"{piece!r} closes {kind!r}")
                if kind == "else":
                    node = Node("if", None, (head[0], _block(head[1]), _block(inner)))
                elif kind == "if":
                    node = Node("if", None, (head, _block(inner), _block([])))
                elif kind == "for":
                    node = Node("for", head[0], (head[1], _block(inner)))
                else:
                    node = Node("generation", None, (_block(inner),))
                outer.append(node)
                body = outer
            else:
                raise TemplateError(f"unexpected {piece!r}")
    if open_blocks:
        raise TemplateError(f"{open_blocks[-1][0]!r} isn't closed")
    return _block(root)


def _block(nodes: list[Node]) -> Node:
    return Node("block", None, tuple(nodes))


OPERATORS = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "+": lambda a, b: a + b,
}


def fold(node: Node, filters: dict[str, Callable]) -> Node:
    """Work out what doesn't depend on the conversation: constant expressions,
    decided branches, and neighbouring constant texts."""
    parts = tuple(fold(part, filters) for part in node.parts)
    node = Node(node.kind, node.value, parts)
    if node.kind == "filter" and node.value not in filters:
        raise TemplateError(f"no filter {node.value!r}")
    if node.kind in ("binary", "not", "filter") and all(part.kind == "constant" for part in parts):
        return Node("constant", _evaluator(node, filters)({}))
    if node.kind == "if" and parts[0].kind == "constant":
        return parts[1] if parts[0].value else parts[2]
    if node.kind == "block":
        merged: list[Node] = []
        for part in (inner for part in parts for inner in (part.parts if part.kind == "block" else (part,))):
            if merged and all(x.kind == "write" and x.parts[0].kind == "constant" for x in (merged[-1], part)):
                text = str(merged.pop().parts[0].value) + str(part.parts[0].value)
                part = Node("write", None, (Node("constant", text),))
            merged.append(part)
        return _block(merged)
    return node


def _evaluator(node: Node, filters: dict[str, Callable]) -> Callable[[dict], object]:
    operands = [_evaluator(part, filters) for part in node.parts]
    if node.kind == "constant":
        return lambda scope: node.value
    if node.kind == "name":
        return lambda scope: scope[node.value]
    if node.kind == "key":
        return lambda scope: operands[0](scope)[node.value]
    if node.kind == "not":
        return lambda scope: not operands[0](scope)
    function = filters[node.value] if node.kind == "filter" else OPERATORS[node.value]
    return lambda scope: function(*(operand(scope) for operand in operands))


def _writer(node: Node, filters: dict[str, Callable]) -> Callable[[dict, Output], None]:
    if node.kind == "write":
        value = _evaluator(node.parts[0], filters)
        return lambda scope, out: out.write(value(scope))
    if node.kind == "block":
        steps = [_writer(part, filters) for part in node.parts]

        def run_all(scope: dict, out: Output) -> None:
            for step in steps:
                step(scope, out)

        return run_all
    if node.kind == "generation":
        inner = _writer(node.parts[0], filters)

        def marked(scope: dict, out: Output) -> None:
            start = out.length
            inner(scope, out)
            out.spans.append((start, out.length))

        return marked
    value, *branches = node.parts
    given, steps = _evaluator(value, filters), [_writer(part, filters) for part in branches]
    if node.kind == "if":
        return lambda scope, out: steps[0 if given(scope) else 1](scope, out)

    def loop(scope: dict, out: Output) -> None:
        for item in given(scope):
            steps[0](scope | {node.value: item}, out)

    return loop


def compile_template(template: str, controls: Controls) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from messages (``role``, ``text``) to the formatted text and
    the spans of its generation blocks."""
    filters = {"escape": controls.escape, "trim": str.strip, "upper": str.upper}
    write = _writer(fold(parse(template), filters), filters)

    def render(messages: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        write({"messages": messages}, out)
        return "".join(out.parts), out.spans

    return render
