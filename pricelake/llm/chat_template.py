"""Chat formatting with compiled templates.

A template is text with ``{{ expression }}`` and the blocks ``{% for x in y %}``,
``{% if expression %}`` / ``{% else %}`` and ``{% generation %}``, each closed by
``{% end... %}``.  Expressions know names, attributes of mappings, constants,
``+``, comparisons, ``and`` / ``or`` / ``not`` and filters (``value | escape``);
there are no calls and no access to Python objects.  Compiling parses the
template into a tree, folds what is constant, and turns each node into a Python
closure.  Rendering is lazy, so a conversation of any length streams through.

Conversations are sorted by turn inside their partition and rendered row by row;
none is ever held as a whole.
"""

from __future__ import annotations

import ast
import hashlib
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

#: Marks every turn; the text under the loss mask is what the assistant says.
TURN_TEMPLATE = (
    "{% for m in messages %}<|im_start|>{{ m.role | label }}\n"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}<|im_end|>\n{% endfor %}")
#: Characters after which a formatted row ends, at the next place outside a generation.
ROW_CHARS = 1 << 16

Piece = tuple[str, bool]


def escape(text: str | None) -> str:
    """Break control strings such as ``<|im_end|>`` inside a text, reversibly."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text or "")


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _label(text: str | None) -> str:
    """A value on one line: also without line ends."""
    return escape((text or "").replace("%", "%25").replace("\n", "%0A"))


def _unlabel(text: str) -> str:
    return unescape(text).replace("%0A", "\n").replace("%25", "%")


FILTERS: dict[str, Callable] = {"escape": escape, "label": _label, "trim": lambda x: (x or "").strip(),
                                "upper": lambda x: (x or "").upper()}
_COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.Gt: operator.gt,
            ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}


class Constant:
    """A folded expression."""

    def __init__(self, value):
        self.value = value

    def __call__(self, _names):
        return self.value


def _apply(function: Callable, *parts: Callable) -> Callable:
    if all(isinstance(p, Constant) for p in parts):
        return Constant(function(*(p.value for p in parts)))
    return lambda names: function(*(p(names) for p in parts))


def _expression(node: ast.AST) -> Callable:
    match node:
        case ast.Constant(value=value):
            return Constant(value)
        case ast.Name(id=name):
            return lambda names: names[name]
        case ast.Attribute(value=value, attr=name) if not name.startswith("_"):
            of = _expression(value)
            return lambda names: of(names)[name]
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            return _apply(operator.add, _expression(left), _expression(right))
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
            return _apply(FILTERS[name], _expression(left))
        case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in _COMPARE:
            return _apply(_COMPARE[type(op)], _expression(left), _expression(right))
        case ast.UnaryOp(op=ast.Not(), operand=value):
            return _apply(operator.not_, _expression(value))
        case ast.BoolOp(op=op, values=values):
            parts, stop = [_expression(v) for v in values], isinstance(op, ast.Or)
            if all(isinstance(p, Constant) for p in parts):
                return Constant((any if stop else all)(p.value for p in parts))
            return lambda names: (any if stop else all)(p(names) for p in parts)
    raise ValueError(f"not allowed in a template: {ast.unparse(node)}")


def _read(source: str) -> Callable:
    return _expression(ast.parse(source.strip(), mode="eval").body)


def _with_last(items: Iterable) -> Iterator[tuple[int, object, bool]]:
    items = iter(items)
    for now in items:
        index = 0
        for after in items:
            yield index, now, False
            now, index = after, index + 1
        yield index, now, True


class Template:
    """A compiled template; :meth:`render` yields pieces of text, each with its generation mark."""

    def __init__(self, source: str):
        self._tokens = [t for t in re.split(r"(\{%.*?%\}|\{\{.*?\}\})", source, flags=re.S) if t]
        self._at = 0
        self._run = self._block()
        if self._at < len(self._tokens):
            raise ValueError(f"unexpected {self._tokens[self._at]}")

    def render(self, **names) -> Iterator[Piece]:
        return self._run({**names, "_generation": False})

    def _end(self, *words: str) -> str:
        word = self._tokens[self._at][2:-2].strip() if self._at < len(self._tokens) else "the end"
        if word not in words:
            raise ValueError(f"expected {' or '.join(words)}, found {word}")
        self._at += 1
        return word

    def _block(self) -> Callable[[dict], Iterator[Piece]]:
        """Nodes up to a closing tag; neighbouring constants become one text."""
        nodes: list = []

        def add(node) -> None:
            if isinstance(node, str) and nodes and isinstance(nodes[-1], str):
                nodes[-1] += node
            elif node != "":
                nodes.append(node)

        while self._at < len(self._tokens):
            token = self._tokens[self._at]
            word = token[2:-2].strip() if token.startswith("{%") else ""
            if word == "else" or word.startswith("end"):
                break
            self._at += 1
            if token.startswith("{{"):
                value = _read(token[2:-2])
                add(str(value.value) if isinstance(value, Constant) else self._output(value))
            elif loop := re.fullmatch(r"for (\w+) in (.+)", word):
                add(self._loop(loop[1], _read(loop[2]), self._block()))
                self._end("endfor")
            elif word.startswith("if "):
                test, yes, no = _read(word[3:]), self._block(), lambda _names: iter(())
                if self._end("else", "endif") == "else":
                    no = self._block()
                    self._end("endif")
                add(((yes if test.value else no) if isinstance(test, Constant) else self._choice(test, yes, no)))
            elif word == "generation":
                add(self._generation(self._block()))
                self._end("endgeneration")
            elif word:
                raise ValueError(f"unknown block {word}")
            else:
                add(token)

        def run(names: dict) -> Iterator[Piece]:
            for node in nodes:
                if isinstance(node, str):
                    yield node, names["_generation"]
                else:
                    yield from node(names)
        return run

    @staticmethod
    def _output(value: Callable):
        def run(names):
            yield str(value(names)), names["_generation"]
        return run

    @staticmethod
    def _choice(test: Callable, yes: Callable, no: Callable):
        return lambda names: yes(names) if test(names) else no(names)

    @staticmethod
    def _generation(body: Callable):
        return lambda names: body({**names, "_generation": True})

    @staticmethod
    def _loop(name: str, items: Callable, body: Callable):
        def run(names):
            for index, item, last in _with_last(items(names)):
                yield from body({**names, name: item, "loop": {"index": index, "first": index == 0, "last": last}})
        return run


_ROWS = "conv_id {}, part int, text string, loss array<struct<start:int,end:int>>"
_LOSS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _format(source: str, kind: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = Template(source)
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist()
                                                         for c in ("conv_id", "turn", "role", "text"))))
        for conv, turns in groupby(rows, key=lambda row: row[0]):
            messages = ({"turn": t, "role": r, "text": x} for _, t, r, x in turns)
            part, text, size, loss = 0, [], 0, []

            def row():
                return pa.record_batch([pa.array([conv], kind), pa.array([part], pa.int32()),
                                        pa.array(["".join(text)]), pa.array([loss], _LOSS)],
                                       names=["conv_id", "part", "text", "loss"])
            for piece, generated in template.render(messages=messages):
                if size >= ROW_CHARS and not generated:
                    yield row()
                    part, text, size, loss = part + 1, [], 0, []
                if generated:
                    loss.append({"start": size, "end": size + len(piece)})
                text.append(piece)
                size += len(piece)
            yield row()
    return run


def format_conversations(conversations: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """Conversations rendered as training text.

    Takes ``conv_id, turn, role, text``; turns are ordered by ``turn`` (nulls
    first), then role and text.  Returns ``conv_id``, ``part``, ``text`` and
    ``loss`` (character ranges of the text to train on).  A conversation is one
    row, or several parts in order if it is long; the rows of a partition are in
    order too.  Null roles and texts count as empty, repeated turns are kept.
    """
    kind = conversations.schema["conv_id"].dataType
    return (conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_format(template, to_arrow_type(kind)), _ROWS.format(kind.simpleString())))


_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def _digest(kind: pa.DataType, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss"))))
    for conv, parts in groupby(rows, key=lambda row: row[0]):
        turns, loss, n, said, chars, rest = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, ""
        for _, text, spans in parts:
            chars += len(text)
            for span in spans:
                words = unescape(text[span["start"]:span["end"]])
                loss.update(words.encode())
                said += len(words)
            rest, end = rest + text, 0
            for turn in _TURN.finditer(rest):
                turns.update(f"{_unlabel(turn[1])}\n{unescape(turn[2])}\n".encode())
                n, end = n + 1, turn.end()
            rest = rest[end:]
        yield pa.record_batch([pa.array([conv], kind), *(pa.array([x]) for x in (
            n, turns.hexdigest(), said, loss.hexdigest(), chars))], names=[
                "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its turns and the text to train on."""
    formatted = format_conversations(conversations)
    kind = formatted.schema["conv_id"].dataType
    return formatted.mapInArrow(partial(_digest, to_arrow_type(kind)), f"conv_id {kind.simpleString()}, n_turns long, turns_sha256 string, "
                                         "loss_chars long, loss_sha256 string, formatted_chars long")
