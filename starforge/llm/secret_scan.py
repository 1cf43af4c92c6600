"""Finds credentials in whole texts, with one automaton for all rules, and masks them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.automaton import Automaton
from starforge.llm.storage import texts


class Rule(NamedTuple):
    """``pattern`` finds spans; one is kept if the pattern's ``group`` has ``least`` characters.

    A kept span also takes in what ``rest`` matches right behind it.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    rest: str = ""


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# What follows the header line of a private key in PEM form: all up to its last line, however the lines are
# indented, quoted or escaped. A key that is cut off has no last line; then its headers and base64 lines.
KEY_BODY = (r"[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
            r"|(?:\s*+(?:Proc-Type|DEK-Info):[^\r\n]*+)*+(?:[^A-Za-z0-9+/=]{0,40}+[A-Za-z0-9+/=]{16,}+)*+"
            r"(?:(?:\s*?[\r\n]|\\+[nr])\s*+[A-Za-z0-9+/=]++)?")
RULES = (*BASE_RULES, Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", rest=KEY_BODY))
MASK = "[secret]"
SLICE = 256
SCAN_SCHEMA = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"


class Scanner:
    def __init__(self, rules: Sequence[Rule] = RULES):
        self.rules = rules
        self.automaton = Automaton([r.pattern for r in rules])
        self.checks = [re.compile(r.pattern.encode("ascii")) if r.group else None for r in rules]
        self.rests = [re.compile(r.rest.encode("ascii")) if r.rest else None for r in rules]

    def _kept(self, rule: int, span: bytes) -> bool:
        check, of = self.checks[rule], self.rules[rule]
        return len(check.fullmatch(span)[of.group] if check else span) >= of.least

    def _end(self, rule: int, data: bytes, end: int) -> int:
        rest = self.rests[rule]
        return found.end() if rest and (found := rest.match(data, end)) else end

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule, end) of each secret, in characters, in order."""
        found = sorted((start, rule, self._end(rule, data, end)) for rule, start, end in self.automaton.find(data)
                       if self._kept(rule, data[start:end]))
        if not found or data.isascii():
            return found
        place, at, chars = {}, 0, 0
        for cut in sorted({x for start, _, end in found for x in (start, end)}):
            chars += len(data[at:cut].decode("utf-8"))
            place[cut], at = chars, cut
        return [(place[start], rule, place[end]) for start, rule, end in found]

    def masked(self, text: str, mask: str = MASK) -> str:
        out, at = [], 0
        for start, _, end in self.spans(text.encode("utf-8")):
            if start >= at:
                out += [text[at:start], mask]
            at = max(at, end)
        return "".join([*out, text[at:]])

    def masked_batch(self, batch: pa.Array, mask: str = MASK) -> pa.Array:
        """``masked`` for a batch of thousands of texts, of which only a few at a time become Python strings."""
        parts = [pa.array([None if t is None else self.masked(t, mask) for t in batch.slice(at, SLICE).to_pylist()], pa.string())
                 for at in range(0, len(batch), SLICE)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


@cache
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    """One per Python worker; its automaton takes a moment to build."""
    return Scanner(rules)


def _scan(rules: tuple[Rule, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(rules)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [[{"kind": rules[rule].kind, "start": start, "end": end} for start, rule, end in scanner.spans(data.as_py())]
                     for data in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])
    return run


def scan(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans): per row its secrets as structs of kind, start and end, by start, then rule.

    Positions count characters, the end exclusive. Null and empty texts have no spans; repeated rows
    are scanned one by one.
    """
    return texts(docs, id_col, text_col).mapInArrow(_scan(tuple(rules)), SCAN_SCHEMA)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The text with each secret replaced by a mark; null stays null."""
    rules = tuple(rules)

    @F.arrow_udf("string")
    def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _scanner(rules)
        for batch in batches:
            yield scanner.masked_batch(batch)

    return masked(text)
