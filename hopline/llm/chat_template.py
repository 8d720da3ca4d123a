"""Compile chat templates into Python closures.

Templates use a small subset of Jinja::

    {{ value }}   {# comment #}   {% if %} {% elif %} {% else %} {% endif %}
    {% for message in messages %} {% endfor %}   {% generation %} {% endgeneration %}

Expressions support strings, integers, ``true``, ``false``, constants, ``message.role``, ``message.content`` and
``loop.index``, ``index0``, ``first`` and ``last``, with ``| filter``, ``% + ~ == != < >``, ``not``, ``and``, ``or``
and parentheses. A ``-`` just inside a tag delimiter strips the adjacent whitespace.

Templates are sandboxed: nothing is evaluated as Python code, field access is a plain dictionary lookup, and only the
functions allowlisted here can be called. A template's single loop sees one message at a time, so rendering takes
linear time and the parts of a long conversation can be rendered by separate tasks.
"""

import operator
import re
from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

_FILTERS = {
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "capitalize": str.capitalize,
    "length": len,
}
_FUNCTIONS = {
    **_FILTERS,
    **{
        "not": operator.not_,
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        ">": operator.gt,
    },
    **{
        "+": operator.add,
        "~": "{}{}".format,
        "%": lambda number, divisor: int(number) % divisor,
        ".": dict.__getitem__,
    },
}
_PRECEDENCE = {
    "or": 1,
    "and": 2,
    "==": 4,
    "!=": 4,
    "<": 4,
    ">": 4,
    "+": 5,
    "~": 6,
    "%": 7,
}
_NOT_PRECEDENCE = 3

_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_PATTERN = re.compile(
    rf"(?s)\{{#(?:.*?)#\}}|\{{([{{%])(-?)((?:{_STRING_PATTERN}|[^'\"])*?)(-?)[}}%]\}}"
)
_TOKEN_PATTERN = re.compile(rf"(?s){_STRING_PATTERN}|\w+|[=!]=|\S")
_ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """Raised when a template is invalid or uses unsupported syntax."""


class Node(NamedTuple):
    """A syntax tree node: a constant, name, call, choice, output, block, generation or loop."""

    kind: str
    value: Any = None
    children: tuple["Node", ...] = ()


def _consume_token(tokens: deque[str], expected: str | None = None) -> str:
    if not tokens or expected not in (None, tokens[0]):
        raise TemplateError(
            f"Expected {expected or 'more'} before {' '.join(tokens) or 'the end of the tag'}"
        )
    return tokens.popleft()


def _parse_operand(tokens: deque[str]) -> Node:
    token = _consume_token(tokens)
    if token == "not":
        return Node("call", token, (_parse_expression(tokens, _NOT_PRECEDENCE),))
    if token == "(":
        node = _parse_expression(tokens)
        _consume_token(tokens, ")")
    elif token[0] in "'\"":
        node = Node(
            "constant",
            re.sub(
                r"(?s)\\(.)",
                lambda escape: _ESCAPES.get(escape[1], escape[1]),
                token[1:-1],
            ),
        )
    else:
        node = (
            Node("constant", int(token)) if token.isdecimal() else Node("name", token)
        )
    while tokens and tokens[0] in (".", "[", "|"):
        match _consume_token(tokens):
            case ".":
                node = Node(
                    "call", ".", (node, Node("constant", _consume_token(tokens)))
                )
            case "[":
                node = Node("call", ".", (node, _parse_expression(tokens)))
                _consume_token(tokens, "]")
            case "|":
                node = Node("call", _consume_token(tokens), (node,))
                if node.value not in _FILTERS:
                    raise TemplateError(f"Unknown filter {node.value}")
    return node


def _parse_expression(tokens: deque[str], parent_precedence: int = 0) -> Node:
    node = _parse_operand(tokens)
    while tokens and _PRECEDENCE.get(tokens[0], 0) > parent_precedence:
        op = _consume_token(tokens)
        right = _parse_expression(tokens, _PRECEDENCE[op])
        short_circuit_ops = {"and": (node, right, node), "or": (node, node, right)}
        node = (
            Node("choice", None, short_circuit_ops[op])
            if op in short_circuit_ops
            else Node("call", op, (node, right))
        )
    return node


def _parse_full_expression(tokens: deque[str]) -> Node:
    node = _parse_expression(tokens)
    if tokens:
        raise TemplateError(f"Unexpected {' '.join(tokens)}")
    return node


def _tokenize_template(source: str) -> Iterable[Node | deque[str]]:
    """Yield an output node for each literal or expression, and a token queue for each statement, in source order."""
    position, strip_start = 0, False
    for tag in [*_TAG_PATTERN.finditer(source), None]:
        text = source[position : tag.start() if tag else None]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"Unclosed tag in {text!r}")
        text = text.lstrip() if strip_start else text
        yield Node(
            "output",
            None,
            (Node("constant", text.rstrip() if tag and tag[2] else text),),
        )
        if tag:
            position = tag.end()
            strip_start = bool(tag[4])
            tokens = deque(_TOKEN_PATTERN.findall(tag[3] or ""))
            if tag[1]:
                yield (
                    tokens
                    if tag[1] == "%"
                    else Node("output", None, (_parse_full_expression(tokens),))
                )


def _parse_block(
    segments: deque, *end_tags: str
) -> tuple[Node, str | None, deque[str]]:
    """Parse up to one of ``end_tags``, and return the block, the matched tag and that tag's remaining tokens."""
    nodes = []
    while segments:
        segment = segments.popleft()
        if isinstance(segment, Node):
            nodes.append(segment)
        elif (keyword := _consume_token(segment)) in end_tags:
            return Node("block", None, tuple(nodes)), keyword, segment
        else:
            nodes.append(_parse_statement(keyword, segment, segments))
    if end_tags:
        raise TemplateError(f"Missing {end_tags[-1]}")
    return Node("block", None, tuple(nodes)), None, deque()


def _parse_statement(keyword: str, tokens: deque[str], segments: deque) -> Node:
    match keyword, list(tokens):
        case "generation", []:
            return Node(
                "generation", None, (_parse_block(segments, "endgeneration")[0],)
            )
        case "for", [variable, "in", "messages"]:
            return Node("loop", variable, (_parse_block(segments, "endfor")[0],))
        case "if", _:
            then_branch, end_tag, remaining_tokens = _parse_block(
                segments, "elif", "else", "endif"
            )
            if end_tag == "elif":
                else_branch = _parse_statement("if", remaining_tokens, segments)
            else:
                else_branch = (
                    _parse_block(segments, "endif")[0]
                    if end_tag == "else"
                    else Node("block")
                )
            return Node(
                "choice",
                None,
                (_parse_full_expression(tokens), then_branch, else_branch),
            )
    raise TemplateError(f"Unknown statement {keyword} {' '.join(tokens)}")


def parse(source: str) -> Node:
    return _parse_block(deque(_tokenize_template(source)))[0]


def fold_constants(
    node: Node, constants: Mapping[str, Any], variables: frozenset[str] = frozenset()
) -> Node:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent literal text."""
    if node.kind == "loop":
        if variables:
            raise TemplateError("Loops cannot be nested")
        variables = frozenset({node.value, "loop"})
    children = tuple(
        fold_constants(child, constants, variables) for child in node.children
    )
    if node.kind == "name" and node.value not in variables:
        if node.value not in constants:
            raise TemplateError(f"Unknown name {node.value}")
        return Node("constant", constants[node.value])
    if node.kind == "call" and all(child.kind == "constant" for child in children):
        return Node(
            "constant", _call_function(node.value, [child.value for child in children])
        )
    if node.kind == "choice" and children[0].kind == "constant":
        return children[1] if children[0].value else children[2]
    if node.kind == "output" and children[0].kind == "constant":
        return Node("text", str(children[0].value))
    if node.kind == "block":
        merged: list[Node] = []
        for child in (
            inner
            for child in children
            for inner in (child.children if child.kind == "block" else [child])
        ):
            if child.kind == "text" and merged and merged[-1].kind == "text":
                merged[-1] = Node("text", merged[-1].value + child.value)
            elif child != Node("text", ""):
                merged.append(child)
        children = tuple(merged)
    return node._replace(children=children)


def _call_function(name: str, arguments: list) -> Any:
    try:
        return _FUNCTIONS[name](*arguments)
    except (TypeError, KeyError, ValueError, ZeroDivisionError) as error:
        raise TemplateError(f"Cannot apply {name}: {error}") from error


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the character spans written by ``generation`` blocks."""

    texts: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.texts.append(text)
        self.length += len(text)


Closure = Callable[[Mapping[str, Any], RenderBuffer], Any]


def compile_node(node: Node) -> Closure:
    """Compile a constant-folded syntax tree into a closure that takes a variable scope and an output buffer."""
    value = node.value
    children = [compile_node(child) for child in node.children]

    def eval_children(scope: Mapping[str, Any], out: RenderBuffer) -> list:
        return [child(scope, out) for child in children]

    def eval_generation(scope: Mapping[str, Any], out: RenderBuffer) -> None:
        start, n_spans = out.length, len(out.generated)
        eval_children(scope, out)
        out.generated[n_spans:] = [(start, out.length)]

    closures: dict[str, Closure] = {
        "constant": lambda scope, out: value,
        "name": lambda scope, out: scope[value],
        "call": lambda scope, out: _call_function(value, eval_children(scope, out)),
        "choice": lambda scope, out: children[1 if children[0](scope, out) else 2](
            scope, out
        ),
        "text": lambda scope, out: out.write(value),
        "output": lambda scope, out: out.write(str(children[0](scope, out))),
        "block": eval_children,
        "generation": eval_generation,
    }
    if node.kind not in closures:
        raise TemplateError(
            "A template needs exactly one loop over messages, outside all other statements"
        )
    return closures[node.kind]


def compile_template(
    source: str, constants: Mapping[str, Any]
) -> Callable[[Sequence[dict], int, bool], RenderBuffer]:
    """Compile a template into ``render(messages, start_index, is_last)``, which renders a slice of a conversation.

    Content before the loop is rendered only when ``start_index`` is 0, and content after it only when ``is_last``
    is true.
    """
    nodes = fold_constants(
        parse(source), {"true": True, "false": False, **constants}
    ).children
    if (
        loop_position := next(
            (index for index, node in enumerate(nodes) if node.kind == "loop"), None
        )
    ) is None:
        raise TemplateError(
            "A template needs exactly one loop over messages, outside all other statements"
        )
    loop_variable = nodes[loop_position].value
    sections = (
        nodes[:loop_position],
        nodes[loop_position].children,
        nodes[loop_position + 1 :],
    )
    render_prefix, render_body, render_suffix = (
        compile_node(Node("block", None, section)) for section in sections
    )

    def render(
        messages: Sequence[dict], start_index: int = 0, is_last: bool = True
    ) -> RenderBuffer:
        out = RenderBuffer()
        last_index = start_index + len(messages) - 1 if is_last else None
        if not start_index:
            render_prefix({}, out)
        for index, message in enumerate(messages, start_index):
            loop = {
                "index": index + 1,
                "index0": index,
                "first": index == 0,
                "last": index == last_index,
            }
            render_body({loop_variable: message, "loop": loop}, out)
        if is_last:
            render_suffix({}, out)
        return out

    return render
