"""Secret scans with linking of credentials that come in several parts.

Some parts give themselves away: assigned passwords, access identifiers, long
hexadecimal keys. Others, such as an account name, a random-looking string or
a host, mean something only together. Those weak parts are reported when the
parts that complete them lie in the same scope: near by, in the same paragraph.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewarden.llm.common import slices

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: Weak parts: what they are, and the roles of the other parts that each needs in its scope.
_WEAK = {
    "account": (re.compile(r"""(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]{3,})""",
                           re.ASCII | re.IGNORECASE), {"secret"}),
    "random": (re.compile(r"[A-Za-z0-9+/_-]{24,}={0,2}"), {"identifier"}),
    "endpoint": (re.compile(r"[a-z][a-z0-9+.-]{1,15}://[A-Za-z0-9._:@-]+"), {"identifier", "secret"}),
}
#: A text without its kind's sign has no such part; accounts may also have an equals sign.
_SIGNS = {"account": ":", "random": "", "endpoint": "://"}
#: The role each kind plays for others.
_ROLES = {"assign": "secret", "access": "identifier", "hex": "secret",
          "account": "identifier", "random": "secret", "endpoint": "endpoint"}
KINDS = tuple(_ROLES)
#: Characters between parts of one credential.
SCOPE = 300

Span = tuple[int, int, str]


def certain_parts(text: str) -> Iterator[Span]:
    """(start, end, kind) of parts that are reported in any case."""
    if "=" in text or ":" in text:
        for m in _ASSIGN.finditer(text):
            if len(m[1]) >= 6:
                yield m.start(), m.end(), "assign"
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for m in pattern.finditer(text):
            yield m.start(), m.end(), kind


def linked_parts(text: str, certain: list[Span]) -> Iterator[Span]:
    """Weak parts whose complements lie in their scope.

    An interval join over sorted places: for each role it needs, a weak part
    looks up the part that ends last before it and the one that starts first
    after it. No other part of that role can be nearer.
    """
    weak = [(m.start(), m.end(), kind) for kind, (pattern, _) in _WEAK.items()
            if _SIGNS[kind] in text or kind == "account" and "=" in text
            for m in pattern.finditer(text) if kind != "random" or _looks_random(m[0])]
    if not weak:
        return
    # Of a weak part inside a certain one there is nothing more to say.
    taken = _merged(certain)
    weak = [w for w in weak if not _overlaps(taken, w)]
    starts: dict[str, list[int]] = {}
    ends: dict[str, list[int]] = {}
    for start, end, kind in certain + weak:
        starts.setdefault(_ROLES[kind], []).append(start)
        ends.setdefault(_ROLES[kind], []).append(end)
    for places in (*starts.values(), *ends.values()):
        places.sort()
    for part in weak:
        if all(_completed(text, part, starts.get(role, []), ends.get(role, [])) for role in _WEAK[part[2]][1]):
            yield part


def _merged(spans: list[Span]) -> list[tuple[int, int]]:
    """The places that ``spans`` cover, as ranges that neither overlap nor touch."""
    ranges: list[tuple[int, int]] = []
    for start, end, _ in sorted(spans):
        if ranges and start <= ranges[-1][1]:
            ranges[-1] = (ranges[-1][0], max(end, ranges[-1][1]))
        else:
            ranges.append((start, end))
    return ranges


def _overlaps(ranges: list[tuple[int, int]], part: Span) -> bool:
    """Whether a range shares a character with ``part``; only the last one that starts before its end can."""
    at = bisect.bisect_left(ranges, (part[1],))
    return at > 0 and ranges[at - 1][1] > part[0]


def _completed(text: str, part: Span, starts: list[int], ends: list[int]) -> bool:
    """Whether a part with one of these sorted starts and ends lies in the scope of ``part``, beside it."""
    before, after = bisect.bisect_right(ends, part[0]), bisect.bisect_left(starts, part[1])
    return (before > 0 and _same_scope(text, ends[before - 1], part[0])
            or after < len(starts) and _same_scope(text, part[1], starts[after]))


def _looks_random(word: str) -> bool:
    """Small letters, capitals and digits mixed, as in a generated key."""
    return any(c.isdigit() for c in word) and word.lower() != word != word.upper()


def _same_scope(text: str, end: int, start: int) -> bool:
    """Whether parts are near each other, with ``end`` of the first and ``start`` of the second, in one paragraph."""
    return start - end <= SCOPE and "\n\n" not in text[end:start]


def secret_spans(text: Column) -> Column:
    """All spans of each whole text, by start and then kind; null is the empty text.

    ``start`` and ``end`` count code points, ``end`` is the first one after.
    """

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for batch in slices(texts):
            for t in batch:
                certain = list(certain_parts(t))
                spans = sorted(certain + list(linked_parts(t, certain)), key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
                rows.append([{"kind": k, "start": a, "end": b} for a, b, k in spans])
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return run(text)
