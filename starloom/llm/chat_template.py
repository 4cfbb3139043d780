"""Chat templates: a small sandboxed template language compiled to Python closures.

A template is text with tags::

    {{ expression }}                          {% for m in messages %}...{% endfor %}
    {% if expression %}...{% else %}...{% endif %}    {% generation %}...{% endgeneration %}

Expressions know strings, numbers, names, ``name.field``, ``+``, ``==``, ``!=``, ``not``, ``and``,
``or``, parentheses and the filters ``escape`` and ``line``. Nothing else can be called or
reached, so a template can only rearrange what it is given. The source is parsed into a
syntax tree, constant expressions and branches are folded, neighbouring texts joined, and
each node becomes a closure that yields pieces of text. Text between the generation tags is
the part a model learns to produce; it is marked in the loss mask.

``escape`` makes control strings inside a text harmless: ``<|`` becomes ``<~|``, ``<~|`` becomes
``<~~|`` and so on, which :func:`unescape` takes back. ``line`` also keeps a text on one line.
"""

from __future__ import annotations

import hashlib
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import rows, to_batches

CHAT_TEMPLATE = (
    "{% for m in messages %}<|im_start|>{{ m.role | line }}\n"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)
PART_CHARS = 1 << 20

Piece = tuple[str, bool]  # text, whether it is under the loss mask
Render = Callable[[dict], Iterator[Piece]]


def escape(text: str) -> str:
    return re.sub(r"<(~*)\|", r"<~\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<~(~*)\|", r"<\1|", text)


def line(text: str) -> str:
    return escape(text).replace("\\", "\\\\").replace("\n", "\\n")


def unline(text: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text))


FILTERS = {"escape": escape, "line": line}


class TemplateError(ValueError):
    pass


@dataclass(frozen=True)
class Const:
    value: object


@dataclass(frozen=True)
class Name:
    path: tuple[str, ...]


@dataclass(frozen=True)
class Apply:
    """A pure operation on expressions; ``lazy`` marks and/or."""

    function: Callable
    parts: tuple
    lazy: str = ""


@dataclass(frozen=True)
class Output:
    value: object


@dataclass(frozen=True)
class Loop:
    name: str
    items: object
    body: tuple


@dataclass(frozen=True)
class Choice:
    test: object
    then: tuple
    other: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


TAGS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
LEXEMES = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\d+)|([A-Za-z_]\w*(?:\.[A-Za-z]\w*)*)|(==|!=|[+()|]))")
ESCAPES = {"n": "\n", "t": "\t"}


class _Expression:
    """Recursive descent over one expression; operations on constants are done at once."""

    def __init__(self, source: str):
        self._left: list[tuple[str, object]] = []
        at, end = 0, len(source.rstrip())
        while at < end:
            found = LEXEMES.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:].strip()!r}")
            text, number, name, sign = found.groups()
            if text:
                self._left.append(("const", re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), text[1:-1])))
            else:
                self._left.append(("const", int(number)) if number else ("name", name) if name else ("sign", sign))
            at = found.end()
        self._left.reverse()

    def parse(self):
        value = self._any()
        if self._left:
            raise TemplateError(f"unexpected {self._left[-1][1]!r}")
        return value

    def _take(self, *what: str) -> object:
        return self._left.pop()[1] if self._left and self._left[-1][0] != "const" and self._left[-1][1] in what else None

    def _any(self):
        value = self._all()
        while self._take("or"):
            value = _fold(Apply(bool, (value, self._all()), "or"))
        return value

    def _all(self):
        value = self._not()
        while self._take("and"):
            value = _fold(Apply(bool, (value, self._not()), "and"))
        return value

    def _not(self):
        if self._take("not"):
            return _fold(Apply(operator.not_, (self._not(),)))
        value = self._sum()
        while sign := self._take("==", "!="):
            value = _fold(Apply(operator.eq if sign == "==" else operator.ne, (value, self._sum())))
        return value

    def _sum(self):
        value = self._filtered()
        while self._take("+"):
            value = _fold(Apply(operator.add, (value, self._filtered())))
        return value

    def _filtered(self):
        if self._take("("):
            value = self._any()
            if not self._take(")"):
                raise TemplateError("a parenthesis isn't closed")
        elif not self._left or self._left[-1][0] == "sign":
            raise TemplateError("a value is missing")
        else:
            kind, found = self._left.pop()
            value = Const(found) if kind == "const" else Name(tuple(found.split(".")))
        while self._take("|"):
            name = self._left.pop()[1] if self._left else ""
            if name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            value = _fold(Apply(FILTERS[name], (value,)))
        return value


def _fold(node: Apply):
    if all(isinstance(p, Const) for p in node.parts):
        return Const(_value(node)({}))
    return node


def parse(source: str) -> tuple:
    """The template's folded syntax tree."""
    pieces: list[tuple[str, str]] = []
    at = 0
    for tag in TAGS.finditer(source):
        pieces += [("text", source[at:tag.start()]), ("value", tag[1]) if tag[1] is not None else ("tag", tag[2].strip())]
        at = tag.end()
    pieces = [p for p in [*pieces, ("text", source[at:])] if p[1] or p[0] != "text"][::-1]
    body, end = _block(pieces)
    if end:
        raise TemplateError(f"unexpected {end!r}")
    return body


def _block(pieces: list[tuple[str, str]]) -> tuple[tuple, str]:
    """Nodes up to the tag that ends the block, and that tag."""
    nodes: list = []

    def add(node) -> None:
        if isinstance(node, Output) and isinstance(node.value, Const):
            text = _text(node.value.value)
            if nodes and isinstance(nodes[-1], Output) and isinstance(nodes[-1].value, Const):
                text = nodes.pop().value.value + text
            node = Output(Const(text))
        nodes.append(node)

    while pieces:
        kind, source = pieces.pop()
        word, _, rest = source.partition(" ")
        if kind == "text":
            add(Output(Const(source)))
        elif kind == "value":
            add(Output(_Expression(source).parse()))
        elif word == "for":
            found = re.fullmatch(r"([A-Za-z]\w*)\s+in\s+(.+)", rest.strip(), re.DOTALL)
            if not found:
                raise TemplateError(f"can't read {source!r}")
            add(Loop(found[1], _Expression(found[2]).parse(), _closed(pieces, "endfor")))
        elif word == "generation":
            add(Generation(_closed(pieces, "endgeneration")))
        elif word == "if":
            test = _Expression(rest).parse()
            then, end = _block(pieces)
            other = _closed(pieces, "endif") if end == "else" else ()
            if end not in ("else", "endif"):
                raise TemplateError("an if isn't closed")
            for node in (then if test.value else other) if isinstance(test, Const) else (Choice(test, then, other),):
                add(node)
        else:
            return tuple(nodes), source
    return tuple(nodes), ""


def _closed(pieces: list[tuple[str, str]], tag: str) -> tuple:
    body, end = _block(pieces)
    if end != tag:
        raise TemplateError(f"{tag} is missing")
    return body


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _value(node) -> Callable[[dict], object]:
    if isinstance(node, Const):
        return lambda scope: node.value
    if isinstance(node, Name):
        first, *fields = node.path

        def look_up(scope: dict) -> object:
            value = scope.get(first)
            for field in fields:
                value = value.get(field) if isinstance(value, dict) else None
            return value

        return look_up
    parts = [_value(p) for p in node.parts]
    if node.lazy == "or":
        return lambda scope: parts[0](scope) or parts[1](scope)
    if node.lazy == "and":
        return lambda scope: parts[0](scope) and parts[1](scope)
    if node.function in FILTERS.values():
        return lambda scope: node.function(_text(parts[0](scope)))
    return lambda scope: node.function(*[p(scope) for p in parts])


def _closure(node) -> Render:
    if isinstance(node, Output):
        value = _value(node.value)
        return lambda scope: iter([(_text(value(scope)), False)])
    if isinstance(node, Generation):
        inner = _sequence(node.body)
        return lambda scope: ((text, True) for text, _ in inner(scope))
    if isinstance(node, Choice):
        test, then, other = _value(node.test), _sequence(node.then), _sequence(node.other)
        return lambda scope: (then if test(scope) else other)(scope)
    items, body = _value(node.items), _sequence(node.body)

    def loop(scope: dict) -> Iterator[Piece]:
        for item in items(scope) or ():
            yield from body({**scope, node.name: item})

    return loop


def _sequence(nodes: tuple) -> Render:
    closures = [_closure(n) for n in nodes]

    def run(scope: dict) -> Iterator[Piece]:
        for closure in closures:
            yield from closure(scope)

    return run


def compile_template(source: str) -> Render:
    """A function from the template's names to its pieces of text, made as they are asked for."""
    return _sequence(parse(source))


FORMATTED = "conv_id bigint, part int, text string, loss array<struct<start:int,end:int>>"
FORMATTED_ARROW = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()), (
    "loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def format_chats(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Render every conversation: conv_id, part, text and the loss mask as character spans.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    taken by ``turn``, then role and text, nulls first; repeated rows are turns of their own. A null role or
    text is empty. Turns without a ``conv_id`` form one conversation. An empty table gives no rows.
    Turns stream through a task in order, so a conversation of any length needs
    little memory; a long one is returned in several parts, in order within its partition.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from to_batches(_parts(rows(batches), compile_template(template)), FORMATTED_ARROW, 200)

    kept = turns.select(F.col("conv_id").cast("bigint"), "turn", "role", "text")
    ordered = kept.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(render, FORMATTED)


def _parts(records: Iterable[tuple], render: Render) -> Iterator[tuple]:
    for conv_id, turns in groupby(records, key=lambda r: r[0]):
        number, size, texts, loss = 0, 0, [], []
        for text, learned in render({"messages": ({"role": r or "", "text": t or ""} for _, r, t in turns)}):
            if size and size + len(text) > PART_CHARS:
                yield conv_id, number, "".join(texts), loss
                number, size, texts, loss = number + 1, 0, [], []
            if learned and text:
                loss.append({"start": size, "end": size + len(text)})
            texts.append(text)
            size += len(text)
        yield conv_id, number, "".join(texts), loss


TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
READ = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
READ_ARROW = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def read_chats(formatted: DataFrame) -> DataFrame:
    """Take the output of :func:`format_chats` with its default template apart again.

    Per conversation: turns; SHA-256 of role, line break, text, line break per turn; characters and
    SHA-256 of all text under the loss mask; characters of the formatted text.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from to_batches(_digests(rows(batches)), READ_ARROW)

    return formatted.mapInArrow(read, READ)


def _digests(records: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, parts in groupby(records, key=lambda r: r[0]):
        turns, learned = hashlib.sha256(), hashlib.sha256()
        count, chars, total, left = 0, 0, 0, ""
        for _, _, text, loss in parts:
            total += len(text)
            for span in loss:
                own = unescape(text[span["start"]:span["end"]])
                chars += len(own)
                learned.update(own.encode())
            left, at = left + text, 0
            for turn in TURN.finditer(left):
                count += 1
                turns.update(f"{unline(turn[1])}\n{unescape(turn[2])}\n".encode())
                at = turn.end()
            left = left[at:]
        if left:
            raise ValueError(f"conversation {conv_id} ends inside a turn")
        yield conv_id, count, turns.hexdigest(), chars, learned.hexdigest(), total
